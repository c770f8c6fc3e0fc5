"""Topic input: Kafka, or a stored log with the same columns.

Both give the columns a Kafka reader returns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType`` and optionally
``headers``), so everything downstream runs unchanged on either.  A stored
log is read from its beginning, which is the earliest-offset start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradeflow.schemas import TOPIC_COLUMNS
from tradeflow.sources.tables import read_table, stream_table


def read_kafka(spark: SparkSession, servers: str, *, topic: str | None = None,
               topics: Sequence[str] | None = None, pattern: str | None = None,
               starting_offsets: str = "earliest", headers: bool = False,
               stream: bool = True,
               max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Subscribe to one topic, a list of topics or a name pattern.

    A micro-batch gets one task per topic partition unless
    ``min_partitions`` asks Spark to split the offset ranges further; set it
    near the cluster's core count when a topic has few partitions, so that
    parsing and enrichment use the whole cluster without a shuffle.  Needs
    the Spark Kafka connector on the class path.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        reader = reader.option("subscribe", topic)
    elif topics is not None:
        reader = reader.option("subscribe", ",".join(topics))
    elif pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        raise ValueError("give topic, topics or pattern")
    reader = reader.option("startingOffsets", starting_offsets)
    if headers:
        reader = reader.option("includeHeaders", "true")
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def topic_filter(topic: str | None = None, topics: Sequence[str] | None = None,
                 pattern: str | None = None) -> Column | None:
    """Predicate on ``topic`` for one name, a list of names or a regular
    expression that must match the whole name (case-sensitive)."""
    if topic is not None:
        return F.col("topic") == F.lit(topic)
    if topics is not None:
        return F.col("topic").isin(list(topics))
    if pattern is not None:
        return F.col("topic").rlike(f"^(?:{pattern})\\z")
    return None


def select_topics(log: DataFrame, *, topic: str | None = None,
                  topics: Sequence[str] | None = None,
                  pattern: str | None = None, headers: bool = False) -> DataFrame:
    """Keep the records of the chosen topics with the reader's columns."""
    cond = topic_filter(topic, topics, pattern)
    out = log if cond is None else log.where(cond)
    cols = TOPIC_COLUMNS + (["headers"] if headers else [])
    return out.select(*cols)


def read_topic_log(spark: SparkSession, tables_dir: str, *, stream: bool = False,
                   topic: str | None = None, topics: Sequence[str] | None = None,
                   pattern: str | None = None, headers: bool = False,
                   table: str = "topic_log",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored topic log from its earliest record, batch or stream."""
    log = (stream_table(spark, tables_dir, table, max_files_per_trigger)
           if stream else read_table(spark, tables_dir, table))
    return select_topics(log, topic=topic, topics=topics, pattern=pattern,
                         headers=headers)


def decode_messages(records: DataFrame) -> DataFrame:
    """Binary key and value as UTF-8 text, keeping position and broker time.

    NULL stays NULL and an empty value gives the empty string.
    """
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp")
