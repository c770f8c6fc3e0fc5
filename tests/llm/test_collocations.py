"""Phrases against a plain count of every run of words."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tradeflow.llm.collocations import _count_keys, collocations
from tradeflow.llm.work import WorkFolder

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, least, most):
    """The same phrases from one dictionary of counts per language."""
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + size] for q, b in frequent.items() for size in range(2, len(q))
                  for i in range(len(q) - size + 1) if b >= frequent[q[i:i + size]]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                 for i, (score, a, p, l, r) in enumerate(sorted(best)[:most], 1)]
    return sorted(rows)


def mined(spark, docs, **limits):
    frame = spark.createDataFrame([(i, *d, "x") for i, d in enumerate(docs)],
                                  "doc_id long, text string, lang string, phrase string")
    return sorted(map(tuple, collocations(frame, WorkFolder(spark, "test"), **limits).collect()))


# Texts made up for the test.
ODD = [
    ("to be or not to be, that is", "en"), ("To be or not to be! That is", "en"), ("TO BE\tor  not to be", "en"),
    ("a a a a a a a", "en"), ("a a a, a a", None), ("to be or not to be", None), (None, "en"), ("", None), (" .,; ", "de"),
    ("é É é É é\x0bé É", "fr"), ("é É é É", "fr"), ("not to be", "en"), ("x" * 5000 + " to be", "en"), ("a a", "und"),
]


@pytest.mark.parametrize("least", [1, 2, 3, 50])
def test_odd_texts(spark, least):
    assert mined(spark, ODD, least=least, most=7) == plain(ODD, least, 7)


def test_given_documents(spark, odd_dir):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    want = plain(docs, 40, 300)
    assert len(want) > 200 and mined(spark, docs, least=40, most=300) == want


def test_no_documents(spark):
    assert mined(spark, []) == []


def test_tasks_hand_over_small_batches():
    # A batch as large as a task's input would be held by the task and by its reader.
    texts = pa.array([" ".join(f"w{i}" for i in range(at, at + 1000)) for at in range(0, 400_000, 1000)])
    batch = pa.record_batch([pa.array(["en"] * len(texts)), texts], names=["lang", "text"])
    counted = list(_count_keys(iter([batch, batch])))
    assert max(b.num_rows for b in counted) <= 1 << 17
    assert sum(b.num_rows for b in counted) == 400_000 + 400 * 999
    assert {n for b in counted for n in b["n"].to_pylist()} == {2}
