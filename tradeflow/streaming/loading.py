"""Load the trade message stream into a typed trade table.

Producers retry, so a trade may be delivered often, in any order, and sometimes an id
comes back with other values.  The table must hold each id once, with the values of
its earliest delivery, however late that one is read.

Each micro-batch writes down the deliveries it accepted, one row per distinct trade
with its earliest delivery, in partitions by range of ids.  These rows are the job's
state.  Then the table's partitions for the ranges that the batch touched are written
anew from all deliveries so far.  Ids rise with time, so old ranges come to rest and a
batch rewrites few of them.  Every write replaces what the same batch or range wrote
before, so a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.codes import rtrim_spaces
from tradeflow.operators.messages import parse_trade_messages
from tradeflow.operators.validation import check_trade_messages
from tradeflow.schemas import TRADE, TRADE_CODE_LENGTHS, TRADE_COLUMNS
from tradeflow.streaming.runner import start_batches, write_batch

# Ids per partition of the table.
ID_SPAN = 1 << 20

_FIRST = T.StructField("first", T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType())]))
_COUNT = T.StructField("deliveries", T.LongType())
_RANGE = T.StructField("id_range", T.LongType())
_STATE = T.StructType([*TRADE.fields, _FIRST, _COUNT, _RANGE])
TABLE = T.StructType([*TRADE.fields, _RANGE])
CONFLICTS = T.StructType([*TRADE.fields, _FIRST, _COUNT, _RANGE])


def deliveries(accepted: DataFrame, span: int = ID_SPAN) -> DataFrame:
    """One row per distinct trade: its earliest delivery, and how many there were."""
    return (accepted.groupBy(*TRADE_COLUMNS)
            .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.count(F.lit(1)).alias("deliveries"))
            .withColumn("id_range", F.floor(F.col("id") / F.lit(span)).cast("long")))


def settle(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct trades with ``outcome``: 'trade' for the earliest of an id that
    ``stored`` lacks, 'conflict' for a trade whose id is taken by one with other
    values, 'repeat' for one that ``stored`` holds already."""
    trade = F.struct(*TRADE_COLUMNS)
    merged = delivered.groupBy(*TRADE_COLUMNS, "id_range").agg(F.min("first").alias("first"),
                                                               F.sum("deliveries").alias("deliveries"))
    trimmed = stored.select(*[(rtrim_spaces(c) if c in TRADE_CODE_LENGTHS else F.col(c)).alias(c) for c in TRADE_COLUMNS])
    held = (trimmed.join(delivered.select("id").distinct(), "id", "left_semi").select(*TRADE_COLUMNS)
            .groupBy("id").agg(F.collect_set(trade).alias("_held")))
    place = F.row_number().over(Window.partitionBy("id").orderBy("first"))
    return (merged.join(held, "id", "left").withColumn("_place", place)
            .withColumn("outcome", F.when(F.array_contains("_held", trade), "repeat")
                        .when(F.col("_held").isNull() & (F.col("_place") == 1), "trade").otherwise("conflict"))
            .drop("_held", "_place"))


def start_trade_load(records: DataFrame, stored: DataFrame, out_dir: str, checkpoint: str, *,
                     span: int = ID_SPAN, trigger: str | None = "available_now") -> StreamingQuery:
    """Keep the trade table ``<out_dir>/trade_detail`` current with the trade stream.

    Trades whose id is in ``stored`` before the load are not loaded again.  Beside the
    table, ``rejected`` holds the messages that the table can't hold, with their reason
    and text, and ``conflicts`` the trades whose id was taken by one with other values.
    """
    out, spark = out_dir.rstrip("/"), records.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_trade_messages(parse_trade_messages(batch, ("partition", "offset", "timestamp", "value"))).persist()
        try:
            write_batch(checked.where("reason is not null")
                        .select("partition", "offset", "timestamp", "id", "reason", F.col("value").cast("string").alias("message")),
                        f"{out}/rejected", batch_id)
            (deliveries(checked.where("reason is null"), span).write.mode("overwrite").partitionBy("id_range")
             .parquet(f"{out}/deliveries/batch={int(batch_id)}"))
        finally:
            checked.unpersist()
        # Batches after this one exist only if it is run again; they count as well.
        known = spark.read.schema(_STATE).parquet(f"{out}/deliveries")
        touched = spark.read.schema(_STATE).parquet(f"{out}/deliveries/batch={int(batch_id)}").select("id_range").distinct()
        settled = settle(known.join(F.broadcast(touched), "id_range", "left_semi"), stored).persist()
        try:
            for outcome, name, schema in (("trade", "trade_detail", TABLE), ("conflict", "conflicts", CONFLICTS)):
                (settled.where(F.col("outcome") == outcome).select(*schema.fieldNames()).repartition("id_range")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range")
                 .parquet(f"{out}/{name}"))
        finally:
            settled.unpersist()

    return start_batches(records, handle, checkpoint, trigger=trigger)


def loaded_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trade table of :func:`start_trade_load`."""
    return spark.read.schema(TABLE).parquet(f"{out_dir.rstrip('/')}/trade_detail").select(*TRADE_COLUMNS)


def conflicting_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trades that reuse an id with other values, with their earliest delivery."""
    return spark.read.schema(CONFLICTS).parquet(f"{out_dir.rstrip('/')}/conflicts").drop("id_range")
