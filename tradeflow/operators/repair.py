"""Restore the primary key of a trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tradeflow.functions.codes import rtrim_spaces
from tradeflow.operators.ranking import DEFAULT_BUCKET_SPAN, sequence_numbers
from tradeflow.schemas import TRADE_CODE_LENGTHS, TRADE_COLUMNS

# A trade's place among those that share its id: by time, then by the other columns.
_ORDER = ["tradeTime", *[c for c in TRADE_COLUMNS if c not in ("id", "tradeTime")]]


def repaired_trades(trades: DataFrame) -> DataFrame:
    """One row per distinct trade with an id of its own, and its stored ``old_id``.

    Rows that are equal but for spaces at the end of codes are one trade.  Of
    different trades with one id the earliest keeps it.  The others are numbered on
    from the table's largest id, by old id and time; trades without an id come last.
    An id shared by very many trades is numbered day by day, not in one task.
    """
    distinct = trades.select(*[rtrim_spaces(F.col(c)).alias(c) if c in TRADE_CODE_LENGTHS else F.col(c)
                               for c in TRADE_COLUMNS]).distinct().withColumnRenamed("id", "old_id")
    # Nulls come last, so each column is led by whether it is null.
    place = F.struct(*[x for c in _ORDER for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    has_id = F.col("old_id").isNotNull()
    shared = (distinct.groupBy("old_id").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_more", F.col("_n") - has_id.cast("int")).where(F.col("_more") > 0))

    # New ids given to smaller old ids: within a range of ids, and in the ranges before.
    ranged = shared.select(F.col("old_id").alias("_id"), "_first", "_more",
                           F.coalesce(F.floor(F.col("old_id") / DEFAULT_BUCKET_SPAN), F.lit((1 << 63) - 1)).alias("_range"))
    earlier = lambda window: F.coalesce(F.sum("_more").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy("_range").agg(F.sum("_more").alias("_more")).select(
        "_range", earlier(Window.orderBy("_range")).alias("_ranges_before"))
    starts = (ranged.withColumn("_before", earlier(Window.partitionBy("_range").orderBy("_id")))
              .join(ranges, "_range").select("_id", "_first", (F.col("_before") + F.col("_ranges_before")).alias("_start")))

    joined = distinct.join(starts, F.col("old_id").eqNullSafe(F.col("_id")), "left")
    keeps = has_id & (F.col("_start").isNull() | place.eqNullSafe(F.col("_first")))
    top = trades.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    renumbered = sequence_numbers(
        joined.where(~keeps), ["old_id"], [F.asc_nulls_last(c) for c in _ORDER],
        [F.col("tradeTime").isNull(), F.to_date("tradeTime")], "_k")
    columns = ["id", "old_id", *TRADE_COLUMNS[1:]]
    return (joined.where(keeps).withColumn("id", F.col("old_id")).select(*columns)
            .unionByName(renumbered.withColumn("id", top + F.col("_start") + F.col("_k")).select(*columns)))
