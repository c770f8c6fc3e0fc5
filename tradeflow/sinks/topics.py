"""Publishing keyed messages to a topic.

With ``servers`` the messages go to Kafka.  Without, they go to a stored log
folder ``<log_dir>/<topic>/batch=<n>``; a retried batch overwrites its own
folder, so publishing is idempotent per batch.  Reading the log back and
keeping the latest row per key gives what a compacted topic would hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def encode_messages(df: DataFrame, value: Column, key: Column | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and ``value`` strings (``key`` NULL when not given)."""
    k = key.cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(*keep, k.alias("key"), value.cast("string").alias("value"))


def publish(messages: DataFrame, topic: str, *, servers: str | None = None,
            log_dir: str | None = None, batch_id: int = 0) -> None:
    """Write ``key``/``value`` messages (and any extra columns, to a log) to
    ``topic``.  Raises on failure; nothing is printed and skipped."""
    if servers:
        (messages.select(F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if not log_dir:
        raise ValueError("give servers (Kafka) or log_dir (stored log)")
    (messages.write.mode("overwrite")
     .parquet(f"{log_dir.rstrip('/')}/{topic}/batch={int(batch_id)}"))


def read_published(spark: SparkSession, log_dir: str, topic: str) -> DataFrame:
    """All messages published to ``topic`` in a stored log, with ``batch``."""
    return spark.read.parquet(f"{log_dir.rstrip('/')}/{topic}")


def latest_per_key(published: DataFrame, key: list[str],
                   order: str = "batch") -> DataFrame:
    """The last published row of each key, as a compacted topic keeps it.

    An aggregate rather than a window: the latest row is picked partially on
    the map side, so a key published in many batches is combined before the
    shuffle.  NULL keys form one group.
    """
    others = [c for c in published.columns if c not in key and c != order]
    latest = F.max_by(F.struct(*others), F.col(order)).alias("_latest")
    return (published.groupBy(*key).agg(latest)
            .select(*key, *[F.col(f"_latest.{c}").alias(c) for c in others]))
