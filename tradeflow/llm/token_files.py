"""Token ids of documents in compact binary files with direct access.

A shard is a pair of files.  ``<name>.tok`` holds one zstandard frame per
document: its ids as little-endian unsigned integers of ``id_bytes`` each.  All
frames share one dictionary, trained on the id arrays of short documents, so that
a short document still compresses well by itself.  ``<name>.idx`` holds the
offset index: a header line of JSON with the dictionary's SHA-256, the id width
and the number of documents, then for each document its doc_id, the offset of its
frame and the number of ids before it, as little-endian signed 64-bit integers,
and a closing entry with both ends.  ``dictionary.zdict`` lies beside the shards.

Any document is read with two small reads: its index entries and its frame.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

DICTIONARY_BYTES = 64 << 10
# Short documents that the dictionary is trained on.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 4096
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("start", "<i8")])
# Words whose ids one task keeps at hand.
KNOWN_WORDS = 1_500_000
WORDS_AT_ONCE = 10_000
CHARS_AT_ONCE = 1 << 20
_SPACE = re.compile(r"\s")
# White space that can share a token with a line feed beside it.
_OTHER_SPACE = re.compile(r"[^\S\n]")
_NEITHER_SPACE_NOR_FEED = re.compile(r"[^\S \n]")
# White space across a place where the text would be cut (see ``WordCodec``).
_LOOSE_SPACE = re.compile(r"\s (?:\s|$)")


class WordCodec:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such tokenizers never join a space to what stands before it, so a text can
    be cut in front of single spaces and the ids of its pieces put together.
    Texts with longer white space around a cut are encoded whole.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.line_feed = np.frombuffer(self._ids("\n"), "<u4")[0]
        # Tokens that begin with a space, which byte-level vocabularies write as "Ġ".
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(tokens.values()) + 1, bool)
        self.spaced[[i for token, i in tokens.items() if token[:1] == "Ġ"]] = True

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn_joined(self, words: list[str], between: str) -> None:
        """Encode words without inner white space as one text, which is much faster
        than one by one.  A line feed between them is always a token of its own.
        Words that begin with a space need none: only their first tokens do so too."""
        for low in range(0, len(words), WORDS_AT_ONCE):
            part = words[low:low + WORDS_AT_ONCE]
            ids = np.frombuffer(self._ids(between.join(part)), "<u4")
            cuts = np.flatnonzero(ids == self.line_feed if between else self.spaced[ids])
            begins = np.concatenate([[0], cuts + 1]) if between else cuts
            ends = np.concatenate([cuts if between else cuts[1:], [len(ids)]])
            data = ids.tobytes()
            self.known.update(zip(part, [data[b:e] for b, e in zip((begins * 4).tolist(), (ends * 4).tolist())], strict=True))

    def _learn(self, words: set[str]) -> None:
        """Encode new words, those without inner white space together."""
        # A line feed within a word stands between pieces in the same way if the
        # word has no other white space, such as the carriage return of a line end.
        broken = {w: w.split("\n") for w in words
                  if "\n" in w and "\n\n" not in w and not _OTHER_SPACE.search(w, w[0] == " ")}
        pieces = {p for parts in broken.values() for p in parts if p and p not in self.known}
        words_and_pieces = words | pieces
        # Most texts have no white space but spaces, which lie between words, and
        # line feeds; one search then spares one for every word.
        if _NEITHER_SPACE_NOR_FEED.search("".join(words_and_pieces)):
            lines = [w for w in words_and_pieces if w not in ("", " ") and not _SPACE.search(w, w[0] == " ")]
        else:
            lines = [w for w in words_and_pieces if "\n" not in w and w not in ("", " ")]
        self._learn_joined([w for w in lines if w[0] == " "], "")
        self._learn_joined([w for w in lines if w[0] != " "], "\n")
        for word in words.difference(lines):
            parts = [self.known.get(p) if p else b"" for p in broken.get(word, ())]
            whole = parts and None not in parts and word[0] not in "\n" and word[:2] != " \n"
            self.known[word] = self.line_feed.tobytes().join(parts) if whole else self._ids(word)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one whole text and the end id."""
        return next(self._encode_group([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text and the end id.  Texts are taken in groups of
        about ``CHARS_AT_ONCE`` characters, whose new words are encoded together."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = []
        for text in texts:
            first, *rest = text.split(" ")
            cut.append(None if _LOOSE_SPACE.search(text) else [first, *[" " + w for w in rest]])
        new = set().union(*filter(None, cut)).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, set().union(*filter(None, cut))
        if new:
            self._learn(new)
        for text, words in zip(texts, cut):
            ids = b"".join(map(self.known.__getitem__, words)) if words else self._ids(text)
            yield np.frombuffer(ids + self.end, "<u4")


@lru_cache(maxsize=1)
def word_codec(tokenizer_file: str, end_id: int) -> WordCodec:
    """The codec of this Python process, which keeps its words between tasks."""
    return WordCodec(tokenizer_file, end_id)


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int, id_bytes: int) -> bytes:
    """A zstandard dictionary from the ids of at most ``SAMPLE_ROWS`` short
    documents, those with the smallest hash of their doc_id.  Empty if there are
    too few to train on."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(tokenizer_file, end_id)
        texts = (t for b in batches for t in b.column(0).to_pylist())
        samples = [ids.astype(f"<u{id_bytes}").tobytes() for ids in codec.encode_all(texts)]
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            trained = b""
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], ["dictionary"])

    sample = (docs.where(F.char_length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_ROWS))
    return bytes(sample.select("text").coalesce(1).mapInArrow(fit, "dictionary binary").collect()[0]["dictionary"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write the ids of every whole text of ``docs`` (columns doc_id and text)
    below ``path``, a new folder that all executors reach, in doc_id order.

    Returns one row per shard: ``shard`` (its files' name), ``first_id`` (its
    smallest doc_id), ``documents`` and ``tokens``.  A null text counts as empty and
    holds the end id only.  Repeated rows are separate documents.  A task that
    runs again writes files of another name, and only files of tasks that
    succeeded are in the returned rows.
    """
    id_bytes = 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer_file, end_id, id_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    store, folder = pafs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/dictionary.zdict") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pafs.FileSystem.from_uri(path)
        codec, name = word_codec(tokenizer_file, end_id), f"shard-{uuid.uuid4().hex}"
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        index, offset, start, out = [], 0, 0, None
        for batch in batches:
            ids, texts = batch.columns
            for doc_id, tokens in zip(ids.to_pylist(), codec.encode_all(text.as_py() or "" for text in texts)):
                out = out or store.open_output_stream(f"{folder}/{name}.tok")
                frame = packer.compress(tokens.astype(f"<u{id_bytes}").tobytes())
                out.write(frame)
                index.append((doc_id, offset, start))
                offset += len(frame)
                start += len(tokens)
        if out is None:
            return
        out.close()
        head = json.dumps({"dictionary_sha256": digest, "id_bytes": id_bytes, "documents": len(index)})
        with store.open_output_stream(f"{folder}/{name}.idx") as out:
            out.write(head.encode() + b"\n")
            out.write(np.array([*index, (index[-1][0], offset, start)], INDEX_ENTRY).tobytes())
        yield pa.RecordBatch.from_pylist([{"shard": name, "first_id": index[0][0], "documents": len(index), "tokens": start}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "shard string, first_id long, documents long, tokens long")


class TokenShard:
    """Reads single documents of one shard."""

    def __init__(self, path: str, shard: str):
        self.store, folder = pafs.FileSystem.from_uri(path)
        with self.store.open_input_stream(f"{folder}/{shard}.idx") as f:
            head, _, entries = f.read().partition(b"\n")
        self.head = json.loads(head)
        self.index = np.frombuffer(entries, INDEX_ENTRY)
        with self.store.open_input_stream(f"{folder}/dictionary.zdict") as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).hexdigest() != self.head["dictionary_sha256"]:
            raise ValueError(f"{shard} was written with another dictionary")
        self.unpacker = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        self.data = self.store.open_input_file(f"{folder}/{shard}.tok")

    def __len__(self) -> int:
        return self.head["documents"]

    def tokens(self, place: int) -> np.ndarray:
        """Ids of the document at ``place`` in the shard."""
        begin, end = self.index["offset"][place:place + 2]
        frame = self.data.read_at(int(end - begin), int(begin))
        return np.frombuffer(self.unpacker.decompress(frame), f"<u{self.head['id_bytes']}")

    def find(self, doc_id: int) -> np.ndarray:
        """Ids of the document with this doc_id."""
        place = int(np.searchsorted(self.index["doc_id"][:-1], doc_id))
        if place == len(self) or self.index["doc_id"][place] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(place)


def read_token_files(shards: DataFrame, path: str) -> DataFrame:
    """Read shards back, one task for each, as ``doc_id, start, n_tokens,
    ids_crc32``.  ``start`` counts the ids of all documents before; the CRC is of
    the ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(path, row["shard"])
                for low in range(0, len(shard), 10_000):
                    places = range(low, min(low + 10_000, len(shard)))
                    entries = shard.index[low:low + len(places) + 1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(entries["doc_id"][:len(places)]), pa.array(entries["start"][:len(places)] + row["before"]),
                        pa.array(np.diff(entries["start"])),
                        pa.array([zlib.crc32(shard.tokens(p).astype("<u4").tobytes()) for p in places], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per shard; shards are as many as the tasks that wrote them.
    rows, before = [], 0
    for row in sorted(shards.collect(), key=lambda r: r["first_id"]):
        rows.append((row["shard"], before))
        before += row["tokens"]
    listed = shards.sparkSession.createDataFrame(rows, "shard string, before long")
    return listed.repartition(max(1, len(rows)), "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
