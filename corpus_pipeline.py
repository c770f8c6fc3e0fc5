"""From raw documents to training shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but
the last return the columns of ``documents``.

In every stage a null text counts as an empty one, other columns stay as they are,
and no documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tradeflow.llm.decontaminate import benchmark_matches
from tradeflow.llm.near_duplicates import near_duplicate_groups
from tradeflow.llm.quality import quality_score
from tradeflow.llm.queries import LEAST_QUALITY, quality_model
from tradeflow.llm.shards import assign_shards, text_checksum
from tradeflow.llm.source_mix import mix_sources, words_taken
from tradeflow.llm.work import WorkFolder
from tradeflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Repeated rows are judged alike;
    without labelled documents all stay."""
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group.  Of rows that share a doc_id the one
    with the least text stays, nulls first."""
    groups = near_duplicate_groups(docs, WorkFolder(spark, "near-duplicates"))
    kept = docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return kept.withColumn("_place", place).where("_place = 1").select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.  All rows of a doc_id go if one
    holds a passage."""
    matches = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(matches.select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources begins them: not at all in a
    source that gives up words, up to three times in one that gains.  A null source is
    a source of its own."""
    placed, schedule = mix_sources(docs, WorkFolder(spark, "source-mix"))
    copies = words_taken(placed, schedule).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard they belong to, shards nearly equal in bytes.  Columns
    named ``shard`` and ``text_crc32`` are replaced."""
    docs = docs.drop("shard", "text_crc32")
    placed = assign_shards(docs, WorkFolder(spark, "byte-shards"))
    # Copies of a document share its shard.
    places = placed.select("doc_id", "text_crc32", "shard").distinct()
    return docs.withColumn("text_crc32", text_checksum(F.col("text"))).join(places, ["doc_id", "text_crc32"])


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, each written
    to a new work folder and read back."""
    work = WorkFolder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, tables_dir), f"stage{number}")
    return docs
