"""Toxicity of documents, learned sentence by sentence from document labels.

A label says that a document is toxic, not where.  So each document is a bag of
sentences: every sentence gets a probability of its own, and a document is toxic
unless all its sentences are harmless (noisy-or).  Training passes a document's
error on to the sentences in proportion to their part in it, so the model learns
which sentences make a document toxic, and can point at them.

A sentence adds up the weights of its words.  A word's weight is the mean over its
spelling: runs of three to six bytes, and the word as a whole.  Words that were never
seen can thus be recognised by the parts they share with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tradeflow.llm import words as W

ROWS = 1 << 18
RUN = 4
STEPS = 60
RATE = 0.3
DECAY = 3e-6
# Labelled documents that training reads, for each class.
TRAINING_ROWS = 3000

_ENDS = np.zeros(256, bool)
_ENDS[np.frombuffer(b".!?\n", np.uint8)] = True
_BOUNDARY = np.uint64(0x2545F4914F6CDD1D)


@dataclass
class Sentences:
    """Words of a run of texts: for each occurrence its distinct word and its
    sentence, and for each sentence its text, first and last byte."""

    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    # Table row and distinct word of every spelling feature.
    rows: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray


def _spelling(data: np.ndarray, start: np.ndarray, length: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the spelling features of words, and the word of each."""
    rows, owners = [(hashes % np.uint64(ROWS)).astype(np.int64)], [np.arange(len(start))]
    # The words side by side, each with a mark before and after it.
    owner = np.repeat(np.arange(len(start)), length + 2)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(length + 2) - length - 2, length + 2)
    inner = (place > 0) & (place <= length[owner])
    letters = np.full(len(owner), _BOUNDARY)
    letters[inner] = W.PLAIN[data[(start[owner] + place - 1)[inner]]]
    n = max(0, len(letters) - RUN + 1)
    total = np.full(n, RUN, np.uint64)
    for i in range(RUN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + letters[i:n + i]
    whole = owner[len(owner) - n:] == owner[:n]
    rows.append((W.mix(total[whole]) % np.uint64(ROWS)).astype(np.int64))
    owners.append(owner[:n][whole])
    return np.concatenate(rows), np.concatenate(owners)


def read_sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    """Split the texts that begin at ``bounds`` into sentences and words."""
    hashes, text, start = W.word_hashes(data, bounds, W.PLAIN)
    # A word's sentence is told by its text and the sentence ends before it.
    ends = np.cumsum(_ENDS[data], dtype=np.int64)[start] if len(start) else start
    fresh = np.ones(len(start), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (ends[1:] != ends[:-1])
    sentence = np.cumsum(fresh) - 1
    outside = np.flatnonzero(np.append(W.PLAIN[data] == 0, True))
    stop = np.minimum(outside[np.searchsorted(outside, start)], bounds[text + 1]) if len(start) else start
    known, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    rows, owner = _spelling(data, start[first], (stop - start)[first], known)
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(start) - 1) if len(start) else start
    # A word counts once in a sentence, however often it is repeated there.
    once = np.unique(sentence * len(known) + word)
    return Sentences(once % max(1, len(known)), once // max(1, len(known)), text[fresh], start[fresh], stop[last],
                     rows, owner, known)


def _word_weights(table: np.ndarray, rows: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(owner, table[rows], count) / np.maximum(np.bincount(owner, minlength=count), 1)


def sentence_odds(model: np.ndarray, found: Sentences) -> np.ndarray:
    """Log odds of each sentence; the model's last number is the bias."""
    weights = _word_weights(model[:-1], found.rows, found.owner, len(found.hashes))
    return np.bincount(found.sentence, weights[found.word], len(found.text)) + model[-1]


def any_of(odds: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Probability that at least one sentence of each text is toxic."""
    return 0.0 - np.expm1(-np.bincount(text, np.logaddexp(0, odds), count))


def train(parts: list[Sentences], sizes: list[int], labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the table of spelling weights and the bias by gradient descent with
    adaptive steps on the labels of whole documents."""
    known, index = np.unique(np.concatenate([p.hashes for p in parts]), return_inverse=True)
    word_at = np.cumsum([0] + [len(p.hashes) for p in parts])
    sentence_at = np.cumsum([0] + [len(p.text) for p in parts])
    text_at = np.cumsum([0] + sizes)
    word = np.concatenate([index[p.word + w] for p, w in zip(parts, word_at)])
    sentence = np.concatenate([p.sentence + s for p, s in zip(parts, sentence_at)])
    text = np.concatenate([p.text + t for p, t in zip(parts, text_at)])
    owner = np.concatenate([index[p.owner + w] for p, w in zip(parts, word_at)])
    # A word that several parts hold brings its features along once.
    pairs = np.unique(owner * ROWS + np.concatenate([p.rows for p in parts]))
    owner, rows = pairs // ROWS, pairs % ROWS
    features = np.maximum(np.bincount(owner, minlength=len(known)), 1)
    model = np.zeros(ROWS + 1)
    model[-1] = -5
    speed, spread = np.zeros(ROWS + 1), np.zeros(ROWS + 1)
    positive = labels == 1
    weights = weights / weights.sum()
    for step in range(1, STEPS + 1):
        odds = np.bincount(sentence, _word_weights(model[:-1], rows, owner, len(known))[word], len(text)) + model[-1]
        toxic = any_of(odds, text, len(labels))
        # What a sentence's probability adds to the loss of its document.
        blame = np.where(positive, -(1 - toxic) / np.maximum(toxic, 1e-12), 1.0) * weights
        slope = blame[text] / (1 + np.exp(-np.clip(odds, -60, 60)))
        by_word = np.bincount(word, slope[sentence], len(known)) / features
        gradient = np.append(np.bincount(rows, by_word[owner], ROWS), slope.sum()) + DECAY * model
        speed = 0.9 * speed + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        model -= RATE * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return model


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, sizes, labels, weights = [], [], [], []
    for batch in batches:
        texts, label, weight = batch.columns
        labels.append(label.to_numpy(zero_copy_only=False))
        weights.append(weight.to_numpy(zero_copy_only=False))
        for low, high, data, bounds in W.text_chunks(texts):
            parts.append(read_sentences(data, bounds))
            sizes.append(high - low)
    if parts:
        model = train(parts, sizes, np.concatenate(labels), np.concatenate(weights)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])


def fit_toxicity(sample: DataFrame) -> np.ndarray:
    """Train on documents with ``text``, ``label`` (1 for toxic) and ``weight``.

    One task reads them all, so the sample must be bounded (see
    ``samples.labelled_sample``).  Without any rows every sentence gets the odds of
    an unknown one, about 1 in 3000.
    """
    found = (sample.coalesce(1).sortWithinPartitions("doc_id").select("text", "label", "weight")
             .mapInArrow(_fit, "model binary").collect())
    if not found:
        return np.append(np.zeros(ROWS, np.float32), np.float32(-8))
    return np.frombuffer(found[0]["model"], np.float32)


def score_documents(model: np.ndarray, docs: DataFrame) -> DataFrame:
    """Toxicity of each whole text and the sentence that adds most to it: ``doc_id,
    score, sentence_score, sentence``.

    A null text counts as empty.  A text without words scores 0 and has no sentence.
    Of equally toxic sentences the first is given.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for low, high, data, bounds in W.text_chunks(texts, W.CHUNK_BYTES // 2):
                found = read_sentences(data, bounds)
                odds = sentence_odds(model, found)
                # The first sentence of each text when sorted by falling odds.
                order = np.lexsort((-odds, found.text))
                with_words, first = np.unique(found.text[order], return_index=True)
                worst = np.full(high - low, -1)
                worst[with_words] = order[first]
                known = worst >= 0
                sentences = [data[found.begin[i]:found.end[i]].tobytes().decode() if i >= 0 else None for i in worst]
                own = np.zeros(high - low)
                own[known] = 1 / (1 + np.exp(-odds[worst[known]]))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(low, high - low), pa.array(any_of(odds, found.text, high - low)),
                     pa.array(own, mask=~known), pa.array(sentences, pa.string())],
                    ["doc_id", "score", "sentence_score", "sentence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, sentence_score double, sentence string")


def toxic_sentences(model: np.ndarray, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Every sentence with a probability of at least ``least``: ``doc_id, begin, end,
    sentence_score, sentence``.  ``begin`` and ``end`` are byte places in the text, from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for low, high, data, bounds in W.text_chunks(texts, W.CHUNK_BYTES // 2):
                found = read_sentences(data, bounds)
                score = 1 / (1 + np.exp(-sentence_odds(model, found)))
                hits = np.flatnonzero(score >= least)
                at = found.text[hits]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(low, high - low).take(pa.array(at)), pa.array(found.begin[hits] - bounds[at]),
                     pa.array(found.end[hits] - bounds[at]), pa.array(score[hits]),
                     pa.array([data[found.begin[i]:found.end[i]].tobytes().decode() for i in hits], pa.string())],
                    ["doc_id", "begin", "end", "sentence_score", "sentence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, begin long, end long, sentence_score double, sentence string")
