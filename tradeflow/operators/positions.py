"""Booking: post clearing legs to the stock book.

Legs are netted per (security, investor, booking unit) before they meet the
positions, so the join sees one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tradeflow.functions.codes import prefixed_key, rtrim_spaces
from tradeflow.schemas import MONEY


def _zero(dtype: str | None = None):
    return F.lit(0).cast(dtype or MONEY)


def leg_movements(legs: DataFrame) -> DataFrame:
    """Net leg volume per trimmed (securityId, investorId, stockBookUnit);
    legs without a booking unit cannot be posted and are left out."""
    return (legs.where(F.col("bookUnit").isNotNull())
            .select(rtrim_spaces("securityId").alias("securityId"),
                    rtrim_spaces("investorId").alias("investorId"),
                    rtrim_spaces("bookUnit").alias("stockBookUnit"),
                    "tradeVolume")
            .groupBy("securityId", "investorId", "stockBookUnit")
            .agg(F.sum("tradeVolume").alias("movement")))


def daily_movements(legs: DataFrame) -> DataFrame:
    """Net leg volume and leg count per trimmed booking key and trade date,
    the movements a day-by-day posting of the stock book applies; legs
    without a booking unit cannot be posted and are left out."""
    return (legs.where(F.col("bookUnit").isNotNull())
            .select(rtrim_spaces("securityId").alias("securityId"),
                    rtrim_spaces("investorId").alias("investorId"),
                    rtrim_spaces("bookUnit").alias("stockBookUnit"),
                    "tradedate", "tradeVolume")
            .groupBy("securityId", "investorId", "stockBookUnit", "tradedate")
            .agg(F.sum("tradeVolume").alias("movement"),
                 F.count(F.lit(1)).alias("legs")))


def book_positions(legs: DataFrame, opening: DataFrame) -> DataFrame:
    """Closing balance per key in either input, with its rise/fall flag."""
    key = ["securityId", "investorId", "stockBookUnit"]
    moves = leg_movements(legs)
    opened = opening.select(*key, F.col("remainingBalance").alias("_open"))
    joined = moves.join(opened, key, "full_outer")
    before = F.coalesce(F.col("_open"), _zero())
    movement = F.coalesce(F.col("movement"), _zero("decimal(27,2)"))
    flag = F.when(movement > 0, F.lit("B")).when(movement < 0, F.lit("S")).otherwise(F.lit(" "))
    return joined.select(*key, before.alias("remainingBalanceBefore"),
                         movement.alias("movement"),
                         (before + movement).alias("remainingBalance"),
                         flag.alias("transactionFlag"))


def book_by_day(legs: DataFrame, opening: DataFrame) -> DataFrame:
    """Balance of each booking key before and after every day on which it moved.

    A leg's day is its trade date, else the date of its trade time; legs with
    neither are posted last.  Legs are netted per key and day first, so the running
    balance goes over days and not over legs.
    """
    key = ["securityId", "investorId", "stockBookUnit"]
    days = (daily_movements(legs.withColumn("tradedate", F.coalesce("tradedate", F.to_date("tradeTime"))))
            .withColumnRenamed("tradedate", "bookdate"))
    so_far = (Window.partitionBy(*key).orderBy(F.asc_nulls_last("bookdate"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = F.coalesce("_open", _zero()) + F.sum("movement").over(so_far)
    flag = F.when(F.col("movement") > 0, "B").when(F.col("movement") < 0, "S").otherwise(" ")
    return (days.join(opening.select(*key, F.col("remainingBalance").alias("_open")), key, "left")
            .withColumn("_closing", closing)
            .select(*key, "bookdate",
                    (F.col("_closing") - F.col("movement")).cast("decimal(28,2)").alias("remainingBalanceBefore"),
                    "movement", F.col("_closing").cast("decimal(28,2)").alias("remainingBalance"),
                    flag.alias("transactionFlag")))


def rebooked_legs(legs: DataFrame, units: DataFrame) -> DataFrame:
    """Net volume and clearing amount that leave each old booking unit for its new
    one, per security and investor.  ``units`` holds the changed keys only (see
    ``lookup.rebooked_units``)."""
    return (legs.join(units, prefixed_key("tradeUnit") == F.col("key"))
            .groupBy(rtrim_spaces("securityId").alias("securityId"), rtrim_spaces("investorId").alias("investorId"),
                     "old_book_unit", "new_book_unit")
            .agg(F.sum("tradeVolume").alias("volume"), F.sum("clearNet").alias("clear_net"),
                 F.count(F.lit(1)).alias("legs")))


def reconcile_positions(legs: DataFrame, positions: DataFrame) -> DataFrame:
    """Keys whose recorded balance change differs from the net volume their
    legs imply, with both figures and the difference."""
    key = ["securityId", "investorId", "stockBookUnit"]
    moves = leg_movements(legs)
    recorded = positions.select(
        *key, (F.col("remainingBalance") - F.col("remainingBalanceBefore")).alias("_rec"))
    joined = recorded.join(moves, key, "full_outer")
    rec = F.coalesce(F.col("_rec"), _zero("decimal(18,2)"))
    imp = F.coalesce(F.col("movement"), _zero("decimal(27,2)"))
    return (joined.select(*key, rec.alias("recorded"), imp.alias("implied"),
                          (rec - imp).alias("difference"))
            .where(F.col("recorded") != F.col("implied")))
