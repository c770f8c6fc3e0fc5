"""Each stage of the corpus pipeline on a few documents made up for the test."""

import random

import pytest

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string, source string, n_chars int, shard string"


def text(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Benchmark and labels: texts full of signs are bad."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("tables"))
    item = text(rng, 40)
    docs = [(i, text(rng, 60) if i % 3 else "$$ !! ## " * 20, "en", f"s{i % 2}", 0, "old") for i in range(120)]
    docs += [(200, docs[1][1], "en", "s0", 0, "old"), (201, docs[1][1] + " end", "en", None, 0, "old"),
             (202, f"{text(rng, 30)} {item}", "en", "s1", 0, "old"), (203, None, None, None, None, None), (204, "", "en", "s0", 0, None),
             (205, text(rng, 50), "en", "s0", 0, "b"), (205, text(rng, 50), "en", "s0", 0, "a"), (205, None, "en", "s0", 0, "c")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    frame = spark.createDataFrame(docs, DOCS)
    frame.write.parquet(f"{folder}/documents.parquet")
    return folder, frame


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_quality_keeps_clean_documents(spark, tables):
    kept = P.keep_good(spark, tables[1], tables[0])
    assert kept.columns == tables[1].columns
    assert [i for i in ids(kept) if i < 120] == [i for i in range(120) if i % 3]


def test_one_document_of_each_group_stays(spark, tables):
    kept = P.keep_distinct(spark, tables[1], tables[0])
    found = ids(kept)
    assert kept.columns == tables[1].columns and len(found) == len(set(found))
    # Document 0 stands for all texts of signs, 1 for its copies.
    assert found == [i for i in range(120) if i % 3 or i == 0] + [202, 203, 204, 205]
    assert kept.where("doc_id = 205").first().shard == "c"


def test_documents_with_benchmark_passages_go(spark, tables):
    kept = P.keep_unseen(spark, tables[1], tables[0])
    assert kept.columns == tables[1].columns and ids(kept) == [i for i in ids(tables[1]) if i != 202]


def test_mix_repeats_whole_documents(spark, tables):
    mixed = P.mix(spark, tables[1], tables[0])
    assert mixed.columns == tables[1].columns and set(ids(mixed)) <= set(ids(tables[1])) and mixed.count() > 20
    assert mixed.groupBy("doc_id", "shard").count().where("count > 3").count() == 0


def test_every_document_gets_a_shard(spark, tables):
    placed = P.shard(spark, tables[1], tables[0])
    assert ids(placed) == ids(tables[1])
    assert all(0 <= r.shard < 24 for r in placed.select("shard").collect())


@pytest.mark.parametrize("stage", [stage for _, stage in P.STAGES], ids=[name for name, _ in P.STAGES])
def test_no_documents(spark, tables, stage):
    assert stage(spark, tables[1].limit(0), tables[0]).count() == 0
