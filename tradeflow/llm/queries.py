"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradeflow.llm.collocations import collocations
from tradeflow.llm.decontaminate import benchmark_matches
from tradeflow.llm.license_scan import scan_licenses
from tradeflow.llm.near_duplicates import near_duplicate_groups
from tradeflow.llm.quality import TRAINING_ROWS as QUALITY_ROWS, fit_quality, quality_score
from tradeflow.llm.samples import labelled_sample
from tradeflow.llm.shards import assign_shards
from tradeflow.llm.source_mix import mix_sources, words_taken
from tradeflow.llm.token_files import read_token_files, write_token_files
from tradeflow.llm.top_k import top_k, whole_vectors
from tradeflow.llm.toxicity import TRAINING_ROWS as TOXICITY_ROWS, fit_toxicity, score_documents
from tradeflow.llm.warc import base32, page_number, page_records, register_warc
from tradeflow.llm.whiten import whiten
from tradeflow.llm.work import WorkFolder
from tradeflow.sources.tables import read_table

LEAST_QUALITY = 0.3


def as_uri(path: str) -> str:
    """``path`` with a scheme; one without is a local or mounted folder."""
    return path if ":/" in path else f"file://{path}"


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document, with their places."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document and which document stays."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), WorkFolder(spark, "near-duplicates"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from every document."""
    placed, schedule = mix_sources(read_table(spark, tables_dir, "documents"), WorkFolder(spark, "source-mix"))
    return words_taken(placed, schedule).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document, shards equal in bytes."""
    rows = assign_shards(read_table(spark, tables_dir, "documents"), WorkFolder(spark, "byte-shards"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: Column) -> Column:
    """Documents of the fold that training never reads."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """A quality classifier trained on the labelled documents of the other folds."""
    return fit_quality(labelled_sample(docs, labels, "quality", QUALITY_ROWS, keep=~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place and checksum in binary token files, which are
    written to a new work folder and read back.  ``tokenizer_dir`` defaults to
    the environment variable TOKENIZER_DIR."""
    work = WorkFolder(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = as_uri(f"{work.path}/tokens")
    shards = work.store(write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer), "shards")
    return read_token_files(shards, path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    return top_k(WorkFolder(spark, "nearest-vectors").store(vectors, "vectors"), F.col("vec_id") % 20 == 0)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's WARC record, read back from archives in a new work folder."""
    register_warc(spark)
    path = as_uri(f"{WorkFolder(spark, 'page-archives').path}/warc")
    page_records(read_table(spark, tables_dir, "pages")).write.format("warc").option(
        "compression", "gzip").mode("append").save(path)
    return archived_pages(spark, path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages in the archives below ``path``.  Size and digest of a response are
    those of the payload read; a revisit has none and keeps its header values."""
    records = spark.read.format("warc").load(path)
    read = F.col("record_type") == "response"
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page_number(F.col("record_id")).alias("page_id"),
        F.when(read, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(read, base32(F.sha1("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page_number(F.col("refers_to")).alias("refers_to"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that hold together most."""
    return collocations(read_table(spark, tables_dir, "documents"), WorkFolder(spark, "collocations"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, whether it counts as toxic, and its worst sentence."""
    docs = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic", TOXICITY_ROWS,
                             keep=~held_out(F.col("doc_id")))
    scored = score_documents(fit_toxicity(sample), docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentence_score", "sentence")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding in its first 8 directions."""
    return whiten(read_table(spark, tables_dir, "embeddings"), "embedding")
