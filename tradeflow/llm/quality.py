"""A text quality classifier that learns its own subword vectors.

Every word, every pair of neighbouring words and every run of three or four bytes
within a word (characters, for ASCII) is hashed to a row of a vector table.  A document is the average of its
rows, and a softmax layer turns that into class probabilities.  Table and layer
are learned together by stochastic gradient descent in numpy.

The layer is linear, so after training each row shrinks to one number per row:
what it adds to the log odds.  Scoring a text is then an average of looked-up
numbers, over the whole text and without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tradeflow.llm import words as W

ROWS = 1 << 18
DIMENSIONS = 12
EPOCHS = 12
RATE = 60.0
# Labelled documents that training reads, for each class.
TRAINING_ROWS = 2000

_CASED = W.byte_values(b" \t\n\r\x0b\x0c", fold_case=False)
_SPACE = _CASED == 0
_SPACE_VALUE = np.uint64(0x2545F4914F6CDD1D)


def feature_rows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table row and text number of every feature of the texts in ``data``.
    Row 0 stands for the text itself, so none is without a feature."""
    rows, texts = [np.zeros(len(bounds) - 1, np.int64)], [np.arange(len(bounds) - 1)]
    hashes, at, _ = W.word_hashes(data, bounds, _CASED)
    same = at[1:] == at[:-1]
    pairs = W.mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same]
    rows += [(h % np.uint64(ROWS - 1)).astype(np.int64) + 1 for h in (hashes, pairs)]
    texts += [at, at[1:][same]]
    space = _SPACE[data]
    coded = np.where(space, _SPACE_VALUE, _CASED[data])
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for size in (3, 4):
        n = len(data) - size + 1
        if n <= 0:
            continue
        total = np.full(n, size, np.uint64)
        whole = owner[size - 1:] == owner[:n]
        for i in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + coded[i:n + i]
            if 0 < i < size - 1:
                whole &= ~space[i:n + i]
        total = (total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append(((total[whole] >> np.uint64(32)) % np.uint64(ROWS - 1)).astype(np.int64) + 1)
        texts.append(owner[:n][whole])
    return np.concatenate(rows), np.concatenate(texts)


def train(examples: list[tuple[np.ndarray, np.ndarray, int, float]], seed: int = 7) -> np.ndarray:
    """Learn from examples of (table rows, their shares of the document, class,
    weight) and return what each table row adds to the log odds of class 1."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (ROWS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    steps = EPOCHS * max(1, len(examples))
    done = 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            rows, shares, label, weight = examples[i]
            rate = np.float32(weight * (1 - done / steps))
            done += 1
            vector = shares @ table[rows]
            odds = vector @ layer
            odds = np.exp(odds - odds.max())
            error = -odds / odds.sum()
            error[label] += 1
            back = layer @ error
            layer += rate * np.outer(vector, error)
            # Shares are small, so the table needs a larger rate than the layer.
            table[rows] += (rate * np.float32(RATE)) * shares[:, None] * back
    return (table @ (layer[:, 1] - layer[:, 0])).astype(np.float32)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        texts, labels, weights = batch.columns
        for low, high, data, bounds in W.text_chunks(texts):
            rows, at = feature_rows(data, bounds)
            order = np.argsort(at, kind="stable")
            cuts = W.row_slices(at[order], high - low)
            for i in range(high - low):
                own, count = np.unique(rows[order[cuts[i]:cuts[i + 1]]], return_counts=True)
                examples.append((own, (count / count.sum()).astype(np.float32),
                                 labels[low + i].as_py(), weights[low + i].as_py()))
    if examples:
        most = max(weight for *_, weight in examples)
        examples = [(*example, weight / most) for *example, weight in examples]
        yield pa.RecordBatch.from_arrays([pa.array([train(examples).tobytes()], pa.binary())], ["model"])


def fit_quality(sample: DataFrame) -> np.ndarray:
    """Train on documents with ``doc_id``, ``text``, ``label`` (0 or 1) and ``weight``.

    One task reads them all, so the sample must be bounded (see
    ``samples.labelled_sample``).  With no rows every text scores 0.5, with one class
    every text leans towards it.
    """
    found = (sample.coalesce(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("text", "label", "weight")
             .mapInArrow(_fit, "model binary").collect())
    return np.frombuffer(found[0]["model"], np.float32) if found else np.zeros(ROWS, np.float32)


def quality_score(model: np.ndarray, text: Column) -> Column:
    """Probability of class 1 for each whole text.  Null counts as empty; an
    empty text gets the score that the classes' sizes suggest."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for low, high, data, bounds in W.text_chunks(texts, W.CHUNK_BYTES // 4):
            rows, at = feature_rows(data, bounds)
            odds = np.bincount(at, model[rows], high - low) / np.bincount(at, minlength=high - low)
            parts.append(1 / (1 + np.exp(-np.clip(odds, -700, 700))))
        return pa.array(np.concatenate(parts))

    return score(text)
