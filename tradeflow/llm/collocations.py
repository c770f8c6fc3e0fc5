"""Phrases whose words stand together more often than chance suggests.

Every word is counted once, as the start of a window of up to five words: itself and
the words that follow it in its piece of text.  All shorter phrases are prefixes of
such windows, so a ROLLUP over the window's columns gives their counts without
listing them.

Most windows can be short.  A phrase is at most as frequent as any two neighbours in
it, so a first pass counts words and pairs by hash, and a window ends before the first
pair that is too rare.  Tasks look pairs up in a bitmap of at most 16 MB.  Two pairs
that share a bit can only make a window longer than it needs to be; counts stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tradeflow.llm import words as W
from tradeflow.llm.work import WorkFolder

LONGEST = 5
NO_LANGUAGE = "und"
# Bits of the bitmap of frequent pairs: 16 for each, within these bounds.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 27

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = W.byte_values(_BREAKS + b" \t")
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[np.frombuffer(_BREAKS, np.uint8)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes of text read at once.  Hashing them takes some forty times as much memory.
_CHUNK = 2 << 20
# Hashes counted at once, and rows that a task hands over at once.
_KEYS, _ROWS = 4_000_000, 1 << 17
_FIRST, _SECOND = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


class _Words:
    """The words of a run of texts, in order."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        self.data, self.bounds = data, bounds
        self.hashes, self.text, self.start = W.word_hashes(data, bounds, _WORDS)
        breaks = np.cumsum(_IS_BREAK[data], dtype=np.int32)[self.start] if len(data) else self.start
        # Whether the next word follows in the same piece.
        self.joined = (self.text[1:] == self.text[:-1]) & (breaks[1:] == breaks[:-1])
        seed = seeds[self.text]
        self.word_keys = W.mix(self.hashes + seed)
        self.pair_keys = W.mix(self.hashes[:-1] * _FIRST + self.hashes[1:] * _SECOND + seed[:-1])

    def spell(self, places: np.ndarray) -> list[str]:
        """The words at ``places``, A-Z in lower case."""
        outside = np.append(np.flatnonzero(_WORDS[self.data] == 0), len(self.data))
        start = self.start[places]
        stop = np.minimum(outside[np.searchsorted(outside, start)], self.bounds[self.text[places] + 1])
        return [_LOWER[self.data[a:b]].tobytes().decode() for a, b in zip(start, stop)]


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, list[str], np.ndarray]]:
    """Words of runs of texts with the languages and each text's language."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        seeds = np.array([_seed(name) for name in names], np.uint64)
        for low, high, data, bounds in W.text_chunks(batch.column(1), _CHUNK):
            yield _Words(data, bounds, seeds[code[low:high]]), names, code[low:high]


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and pairs of neighbours, by hash."""
    held, size = np.empty(_KEYS, np.uint64), 0

    def counted() -> Iterator[pa.RecordBatch]:
        keys = held[:size]
        keys.sort()
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(first, append=size)
        for i in range(0, len(first), _ROWS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first[i:i + _ROWS]].view(np.int64)), pa.array(counts[i:i + _ROWS])], ["key", "n"])

    for words, _, _ in _read(batches):
        for keys in (words.word_keys, words.pair_keys[words.joined]):
            while len(keys):
                taken = keys[:_KEYS - size]
                held[size:size + len(taken)] = taken
                size, keys = size + len(taken), keys[len(taken):]
                if size == _KEYS:
                    yield from counted()
                    size = 0
    if size:
        yield from counted()


def _frequent_keys(texts: DataFrame, least: int, work: WorkFolder) -> np.ndarray:
    """Bitmap of the hashes of words and pairs that occur ``least`` times."""
    keys = (texts.mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("key"))
    keys = work.store(keys, "frequent")
    bits = 1 << int(np.clip(16 * keys.count(), LEAST_BITS, MOST_BITS) - 1).bit_length()
    place = F.col("key").bitwiseAND(bits - 1) + 1
    found = (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros((bits // 32768, 4096), np.uint8)
    for row in found:
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _windows(bitmap: np.ndarray):
    """Counts of distinct windows: language, five words (null from the end of the
    window on) and number.  Rare words count as windows without any word."""
    mask = np.uint64(len(bitmap) * 8 - 1)

    def frequent(keys: np.ndarray) -> np.ndarray:
        place = keys & mask
        return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, names, code in _read(batches):
            n = len(words.hashes)
            if not n:
                continue
            known, on = frequent(words.word_keys), np.zeros(n, bool)
            on[:-1] = words.joined & frequent(words.pair_keys)
            _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            lang = code[words.text].astype(np.int64)
            # Windows are told apart word by word; ``same`` numbers those alike so far.
            columns, langs, counts = [[] for _ in range(LONGEST)], [], []
            at, same = np.arange(n), lang
            for size in range(LONGEST + 1):
                longer = np.zeros(len(at), bool)
                if size < LONGEST:
                    longer = known[at] if size == 0 else on[at + size - 1]
                ended, where, number = np.unique(same[~longer], return_index=True, return_counts=True)
                begin = at[~longer][where]
                langs.append(lang[begin])
                counts.append(number)
                for i, column in enumerate(columns):
                    column.append(word[begin + i] if i < size else np.full(len(begin), -1))
                at, same = at[longer], same[longer]
                if not len(at):
                    break
                same = np.unique(same * len(first) + word[at + size], return_inverse=True)[1]
            used = np.unique(np.concatenate([c for column in columns for c in column]))
            used = used[used >= 0]
            texts = pa.array(words.spell(first[used]), pa.string())
            columns = [np.concatenate(column) for column in columns]
            yield pa.RecordBatch.from_arrays(
                [pc.take(pa.array(names, pa.string()), pa.array(np.concatenate(langs)))]
                + [pc.take(texts, pa.array(np.searchsorted(used, column), mask=column < 0)) for column in columns]
                + [pa.array(np.concatenate(counts))], ["lang", *_COLUMNS, "n"])

    return run


_COLUMNS = [f"w{i}" for i in range(LONGEST)]


def phrase_counts(docs: DataFrame, least: int, work: WorkFolder) -> DataFrame:
    """``lang, words, phrase, n``: every phrase of 1 to 5 words with at least ``least``
    places, as an array, and per language an empty phrase with its number of words."""
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    windows = texts.mapInArrow(_windows(_frequent_keys(texts, least, work)),
                               f"lang string, {', '.join(f'{c} string' for c in _COLUMNS)}, n long")
    summed = windows.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # The last columns are left out of a subtotal; what remains must be words.
    size = F.lit(LONGEST) - F.bit_count("left_out")
    phrase = F.filter(F.array(*_COLUMNS), lambda w: w.isNotNull())
    return (summed.select("lang", size.cast("int").alias("words"), phrase.alias("phrase"), "n")
            .where((F.col("words") == F.size("phrase")) & ((F.col("words") == 0) | (F.col("n") >= least))))


def collocations(docs: DataFrame, work: WorkFolder, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to 5 words of each language: ``lang, rank, phrase,
    a, l, r, n, score``.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs; A-Z count as a-z.  ``a`` is the number of places of the phrase, at
    least ``least``.  Cut in two, its parts have ``l`` and ``r`` places, and among the
    language's ``n`` words the score is ``floor(1000 * a * n / (l * r))``.  The cut with
    the lowest score counts, of equal ones the first.  A phrase is left out if a longer
    one holds it at every place.  Ties in score go to the greater ``a``, then to the
    lesser phrase by its UTF-8 bytes.

    A null text counts as empty and a null language as ``und``.  Repeated documents
    count each time, other columns are ignored, and no documents give no phrases.
    Words and pairs are told apart by 64-bit hashes.
    """
    counts = work.store(phrase_counts(docs, least, work), "phrases")
    joined = lambda words: F.array_join(words, " ")
    totals = counts.where("words = 0").select("lang", F.col("n").cast("decimal(19,0)").alias("n"))
    parts = counts.where("words > 0").select("lang", joined("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = counts.where("words > 1").select("lang", "words", F.col("phrase").alias("split"),
                                               joined("phrase").alias("phrase"), F.col("n").alias("a"))
    # A longer phrase with as many places has neighbours in length that have them too,
    # so phrases of one more word suffice.
    shorter = F.array(F.slice("split", F.lit(1), F.col("words") - 1), F.slice("split", F.lit(2), F.col("words") - 1))
    covered = (phrases.where("words > 2").select("lang", "a", F.explode(shorter).alias("inner"))
               .select("lang", "a", joined("inner").alias("phrase")))
    kept = phrases.join(covered, ["lang", "phrase", "a"], "left_anti")
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "k", joined(F.slice("split", F.lit(1), F.col("k"))).alias("left"),
                    joined(F.slice("split", F.col("k") + 1, F.col("words") - F.col("k"))).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "part_n": name}), ["lang", side])
    # Both products pass 64 bits; decimals hold them, and ``div`` rounds down.
    score = F.expr("(1000 * cast(a as decimal(15,0)) * n) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    cuts = cuts.join(totals, "lang").withColumn("score", score)
    best = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("n").cast("long").alias("n"), "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
