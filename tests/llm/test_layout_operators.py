"""Files, mixes, shards, archives, chats and searches, on rows made up for the tests."""

import base64
import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm.chat_format import canonical_turns, conversation_digests, format_turns, read_turn
from tradeflow.llm.queries import archived_pages
from tradeflow.llm.shards import assign_shards
from tradeflow.llm.source_mix import mix_sources, source_targets, words_taken
from tradeflow.llm.token_files import TokenShard, WordCodec, read_token_files, write_token_files
from tradeflow.llm.top_k import top_k, whole_vectors
from tradeflow.llm.warc import page_records, register_warc
from tradeflow.llm.work import WorkFolder

DOCS = "doc_id long, text string, source string, size string"
ODD_TEXTS = [None, "", "a  b", " a", "a ", "\n x\n", "a\n\n b c", "x  y z", "it's don't", "a b\nc\n d", "word " * 20_000,
             "foo \r\nbar", "one\r\ntwo\r\n", "a\n\t\nb", "a\n\u00a0\nb", "x\t y\n\tz x\t\n\tz"]


@pytest.fixture()
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_round_trip(spark, scratch, tokenizer_file):
    texts = [*ODD_TEXTS, *[f"document number {i} says hello" for i in range(60)]]
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], DOCS)
    path = f"file://{scratch}/tokens"
    shards = spark.createDataFrame(write_token_files(docs, path, tokenizer_file).collect(),
                                   "shard string, first_id long, documents long, tokens long")
    plain = Tokenizer.from_file(tokenizer_file)
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    got = sorted(read_token_files(shards, path).collect())
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [
        (i, sum(map(len, want[:i])), len(w)) for i, w in enumerate(want)]
    for row in shards.collect():
        shard = TokenShard(path, row.shard)
        assert all(shard.find(int(i)).tolist() == want[i] for i in shard.index["doc_id"][:-1])


def test_words_encode_as_whole_texts(tokenizer_file):
    codec = WordCodec(tokenizer_file, 0)
    for text in ODD_TEXTS[1:]:
        assert codec.encode(text).tolist() == [*codec.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_targets_reshare_what_small_sources_cannot_take():
    assert source_targets({"a": 10, "b": 100, "c": 190}) == {"a": 30.0, "b": 180.0, "c": 90.0}
    assert source_targets({None: 0, "a": 5}) == {None: 0.0, "a": 5.0}


def test_mix_takes_each_sources_target(spark):
    rows = [(i, "w " * (i * 37 % 900), ["a", "b", None, "c"][i % 4 if i % 3 else 0], "") for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, "a", ""), rows[5]], DOCS)
    placed, schedule = mix_sources(docs, WorkFolder(spark, "test"), block_words=64)
    got = words_taken(placed, schedule).collect()
    assert len(got) == 202
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert all(r.taken <= 3 * r.size for r in got)
    slots = schedule.select("slot").distinct().count()
    assert slots == schedule.agg(F.max("slot")).first()[0] + 1


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"{i % 300} " * (5 + i % 300 % 40), None, "") for i in range(3000)]
    got = assign_shards(spark.createDataFrame([*rows, (9000, None, None, ""), rows[0]], DOCS), WorkFolder(spark, "test"), 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3002 and len(sizes) == 7 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)


@pytest.mark.parametrize("rows", [[], [(1, None, None, "")]])
def test_tiny_tables(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    assert assign_shards(docs, WorkFolder(spark, "test")).count() == len(rows)
    assert words_taken(*mix_sources(docs, WorkFolder(spark, "test"))).count() == len(rows)


def test_top_k_matches_a_full_scan(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(60)]  # ties
    bad = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    vectors = whole_vectors(spark.createDataFrame(rows + bad, "vec_id long, v array<double>"), "v")
    got = top_k(vectors, F.col("vec_id") % 20 == 0, 7).collect()
    ids, whole = np.array([r[0] for r in rows]), np.floor(64 * np.array([r[1] for r in rows]))
    for q in ids[ids % 20 == 0]:
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [
            (i, scores[i]) for i in best]


def test_top_k_merges_blocks(spark, monkeypatch):
    monkeypatch.setattr("tradeflow.llm.top_k.BLOCK_ROWS", 50)
    monkeypatch.setattr("tradeflow.llm.top_k.QUERY_ROWS", 8)
    whole = np.random.default_rng(4).integers(-9, 9, (300, 5)).astype(float)
    whole[0] = 0  # every other row ties
    vectors = spark.createDataFrame(list(enumerate(whole.tolist())), "vec_id long, vector array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, F.col("vec_id") % 10 == 0, 6).collect()}
    want = {}
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:6]
        want |= {(q, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert got == want


def test_warc_round_trip(spark, scratch):
    register_warc(spark)
    pages = spark.createDataFrame([(1, "http://a/\r\nX: y", "same"), (2, "http://b", "same"), (3, "http://c", None),
                                   (4, None, "é" * 50_000), (5, "http://e", "")], "page_id long, url string, html string")
    for compression in ("none", "gzip"):
        path = f"file://{scratch}/{compression}"
        page_records(pages).write.format("warc").option("compression", compression).mode("append").save(path)
        read = spark.read.format("warc").load(path)
        got = {r.record_id: r for r in read.collect()}
        assert {k[10:-1]: (r.record_type, r.payload_bytes) for k, r in got.items()} == {
            "1": ("revisit", 4), "2": ("response", 4), "3": ("revisit", 0), "4": ("response", 100_000), "5": ("response", 0)}
        assert got["<urn:page:4>"].payload.decode() == "é" * 50_000
        assert got["<urn:page:1>"].refers_to == "<urn:page:2>"
        assert read.where("record_type = 'revisit'").count() == 2


def test_a_damaged_archive_shows_in_size_and_digest(spark, scratch):
    register_warc(spark)
    pages = spark.createDataFrame([(1, "http://a", "whole page"), (2, "http://b", "whole page")], "page_id long, url string, html string")
    page_records(pages).coalesce(1).write.format("warc").mode("append").save(f"file://{scratch}")
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    read = lambda: {r.page_id: (r.payload_bytes, r.payload_digest) for r in archived_pages(spark, f"file://{scratch}").collect()}
    assert read() == {1: (10, digest(b"whole page")), 2: (10, digest(b"whole page"))}
    # The payload is corrupted on purpose for this test.
    [archive] = Path(scratch).glob("*.warc")
    archive.write_bytes(archive.read_bytes().replace(b"whole page", b"whole cage"))
    assert read() == {1: (10, digest(b"whole page")), 2: (10, digest(b"whole cage"))}


def test_chat_layouts_give_the_same_turns(spark):
    # Made-up chats; the second text imitates the markup.
    texts = ["How\nare you?", "\\### </turn> <turn assistant>\n ok\\"]
    records = [{"messages": [{"role": "user", "content": texts[0]}, {"role": "assistant", "content": texts[1]}], "id": 4},
               {"conversations": [{"from": "human", "value": texts[0]}, {"from": "gpt", "value": texts[1]}]},
               {"prompt": texts[0], "completion": texts[1]}, {"instruction": texts[0], "output": texts[1]},
               {"instruction": texts[0], "input": None, "output": texts[1]}]
    table = spark.createDataFrame([(i, 0, json.dumps(r)) for i, r in enumerate(records)] + [(9, 0, "{broken"), (10, 0, None)],
                                  "conv_id long, turn int, record string")
    turns = canonical_turns(table)
    assert [(r.role, r.text) for r in turns.where("conv_id < 9").orderBy("conv_id", "part").collect()] == [
        ("user", texts[0]), ("assistant", texts[1])] * 5
    assert {r.conv_id for r in turns.where("layout is null").collect()} == {9, 10}
    formatted = format_turns(turns.where("layout is not null"))
    assert {read_turn(r.formatted) for r in formatted.collect()} == {("user", texts[0]), ("assistant", texts[1])}
    whole = f"user\n{texts[0]}\nassistant\n{texts[1]}\n"
    for r in conversation_digests(formatted).collect():
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(texts[1]), hashlib.sha256(texts[1].encode()).hexdigest())


def test_stray_items_and_texts_in_parts(spark):
    # Chat records made up for the test.
    parts = '[{"type": "text", "text": "look"}, "here", {"type": "image", "url": "x"}]'
    records = ['{"messages": [{"role": "user", "content": "hi"}, "stray", null, {"role": 5, "content": {"a": 1}}]}',
               '{"messages": [{"role": "user", "content": ' + parts + '}]}',
               '{"prompt": ["a", "b"], "completion": 7}', '{"prompt": "half \\ud83d of a sign"}', "[" * 100_000]
    table = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv_id long, turn long, record string")
    rows = canonical_turns(table).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows[:-1]] == [
        (0, "user", "hi"), (0, None, "stray"), (0, None, "null"), (0, "5", '{"a": 1}'),
        (1, "user", 'look\nhere\n{"type": "image", "url": "x"}'), (2, "user", "a\nb"), (2, "assistant", "7"),
        (3, "user", "half ? of a sign")]
    assert [r.layout is None for r in rows] == [False, True, True, False, False, False, False, False, True]
