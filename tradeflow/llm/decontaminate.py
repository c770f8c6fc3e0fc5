"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: words stay, while numbers, names and units of
measure become typed placeholders.  Runs of thirteen template words are
hash-joined between benchmark and documents.  A run matches if its slots are
filled consistently: wherever the question repeats a value within the run, the
document repeats the value that stands in its place.  Each run is judged by itself,
so one changed repeat does not clear the rest of a copied question.  Runs are also
joined on their own words, which finds copies that are mostly numbers or names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tradeflow.llm import words as W
from tradeflow.llm.sieve import build_sieve, in_sieve

WINDOW_WORDS = 13
# Templates with fewer words that are no placeholders say too little.
LEAST_PLAIN_WORDS = 7

UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "lb", "oz", "l", "ml", "s", "ms", "min", "h", "mph", "kmh",
         "inch", "inches", "feet", "miles", "meters", "kilometers", "grams", "kilograms", "pounds", "liters",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent")

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.arange(256) >= 128
_LOWER[97:123] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[np.frombuffer(b".!?:;\n\"", np.uint8)] = True
_IN_NUMBERS = np.frombuffer(b".,", np.uint8)
_MIXER = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) for i in range(64)], dtype=np.uint64)


def _unit_hashes() -> np.ndarray:
    _, _, data, bounds = next(W.text_chunks(pa.array(UNITS)))
    return np.sort(W.word_hashes(data, bounds, W.PLAIN)[0])


def template_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word, original word, text number and whether it is a slot, for
    every word.  A name is a capitalised word that does not open a sentence and
    isn't in capitals throughout; a unit is a unit word right after a number.  A
    decimal or grouped number counts as one word, and so do neighbouring names."""
    # W.PLAIN lower-cases A-Z; this does the same for accented Latin letters.
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    folded = data.copy()
    folded[1:][accented] += 32
    words, rows, start = W.word_hashes(folded, bounds, W.PLAIN)
    if not len(words):
        return words, words, rows, np.zeros(0, bool)
    number = _DIGIT[data[start]]
    # Whether a sentence ends between the word before and this one.
    ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    before = np.concatenate([[0], start[:-1]])
    opens = (ends[start] > ends[before]) | np.concatenate([[True], rows[1:] != rows[:-1]])
    name = _UPPER[data[start]] & _LOWER[data[np.minimum(start + 1, len(data) - 1)]] & ~opens
    unit = np.isin(words, _unit_hashes())
    unit[1:] &= number[:-1] & (rows[1:] == rows[:-1])
    unit[:1] = False
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
    # Words that a single point, comma or space parts from one of their kind.
    gap = data[np.maximum(start - 1, 0)]
    parts = np.zeros(len(words), bool)
    parts[1:] = (rows[1:] == rows[:-1]) & (W.PLAIN[data[start[1:] - 2]] != 0)
    parts[1:] &= (number[1:] & number[:-1] & np.isin(gap[1:], _IN_NUMBERS)) | (name[1:] & name[:-1] & (gap[1:] == 32))
    first = np.flatnonzero(~parts)
    place = np.arange(len(words)) - first[np.cumsum(~parts) - 1]
    # A word by itself keeps its hash.
    whole = np.add.reduceat(words * (np.uint64(1) + place.astype(np.uint64) * _MIXER[1]), first)
    return template[first], whole, rows[first], (number | unit | name)[first]


def _windows(data: np.ndarray, bounds: np.ndarray, sizes: set[int] | None,
             sieve: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Text number, word position, size, hash and slot values of the windows
    of ``sizes`` words that may be in the sieve.  Without sizes, a text has windows
    of ``WINDOW_WORDS``, or is one window if it is shorter.

    A window that says enough has the hash of its template.  Each also has the
    hash of its own words, without slot values, so that a copy is always found.
    """
    template, words, rows, slot = template_words(data, bounds)
    n = len(template)
    lengths = np.bincount(rows, minlength=len(bounds) - 1)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    length, at = lengths[rows], np.arange(n)
    position = at - first[rows]
    slots = np.concatenate([[0], np.cumsum(slot)])
    sums = {"template": np.zeros(n, np.uint64), "words": np.zeros(n, np.uint64)}
    found = []

    def add(kind: str, size: int, keep: np.ndarray) -> None:
        places = np.flatnonzero(keep)
        hashes = W.mix(sums[kind][places] + np.uint64(size)).view(np.int64)
        if sieve is not None:
            held = in_sieve(sieve, hashes)
            places, hashes = places[held], hashes[held]
        values = [np.where(slot[k:k + size], words[k:k + size], 0).view(np.int64) if kind == "template" else [] for k in places]
        found.append((rows[places], position[places], np.full(len(places), size), hashes, values))

    for size in range(1, WINDOW_WORDS + 1):
        count = max(0, n - size + 1)
        sums["template"][:count] += template[size - 1:] * _MIXER[size - 1]
        sums["words"][:count] += words[size - 1:] * _MIXER[size - 1]
        if sizes is not None and size not in sizes:
            continue
        fits = position + size <= length
        if sizes is None:
            fits &= np.minimum(length, WINDOW_WORDS) == size
        plain = size - (slots[np.minimum(at + size, n)] - slots[at])
        # A short template says less within a longer text than as a whole one.
        whole = (length == size) | (size == WINDOW_WORDS)
        enough = plain >= np.where(whole, min(LEAST_PLAIN_WORDS, max(1, size // 2)), LEAST_PLAIN_WORDS)
        add("template", size, fits & enough)
        # Without slots, both hashes are the same.
        add("words", size, fits & ~(enough & (plain == size)))
    *columns, values = zip(*found)
    return *map(np.concatenate, columns), [v for vs in values for v in vs]


def _template_windows(sizes: set[int] | None, sieve: np.ndarray | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for low, high, data, bounds in W.text_chunks(texts, W.CHUNK_BYTES // 2):
                rows, position, size, hashes, values = _windows(data, bounds, sizes, sieve)
                yield pa.RecordBatch.from_arrays(
                    [ids[low:high].take(pa.array(rows)), pa.array(position, pa.int64()), pa.array(size, pa.int64()),
                     pa.array(hashes), pa.array(values, pa.list_(pa.int64()))], ["id", "position", "size", "template", "slots"])
    return find


_WINDOW = "id long, position long, size long, template long, slots array<long>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of ``docs`` (columns doc_id and text) that hold a passage of
    ``benchmark`` (columns item_id and text).

    Returns ``doc_id, item_ids, matched_windows``: one row per document with a
    match, the items found in it and the largest number of windows one item
    matches.  Equal items count as the one with the smallest id.  An item shorter
    than a window is looked for whole, however short it is: one of a single word
    matches every document with that word.  Within a longer document, its numbers,
    names and units may differ only if enough other words stand.  Null and empty
    texts match nothing; repeated documents give one row.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    asked = items.select("item_id", "text").mapInArrow(_template_windows(None, None), _WINDOW).select(
        F.col("id").alias("item_id"), F.col("position").alias("item_position"), "size", "template", F.col("slots").alias("item_slots"))
    sieve = build_sieve(asked, "template")
    sizes = {WINDOW_WORDS, *(r["size"] for r in asked.select("size").distinct().collect())}
    found = docs.select("doc_id", "text").mapInArrow(_template_windows(sizes, sieve), _WINDOW).withColumnRenamed("id", "doc_id")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    consistent = F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item_slots"])))
    lined_up = (found.join(asked, ["template", "size"]).where(consistent)
                .groupBy("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"))
                .agg(F.count_distinct("position").alias("windows")))
    return (lined_up.groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("windows").alias("matched_windows")))
