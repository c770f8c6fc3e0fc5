"""Trading sessions: runs of an investor's trades without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradeflow.functions.codes import rtrim_spaces


def trade_sessions(trades: DataFrame, gap_minutes: int) -> DataFrame:
    """``investorId, session_start, session_end, legs, gross_volume``.

    A trade counts for both its investors.  It belongs to the session of the
    investor's trade before it if it is at most ``gap_minutes`` later.  Legs without an
    investor or a time are left out.  ``gross_volume`` adds up volumes without their
    sign, NULL if none is known.

    Sessions are first found within a day, from one row per investor and second, and
    then joined across days, so no task holds all trades of a busy investor.
    """
    investor = F.explode(F.array("investorId", "counterpartyInvestorId"))
    moments = (trades.where("tradeTime is not null").select(investor.alias("investorId"), "tradeTime", "tradeVolume")
               .groupBy(rtrim_spaces("investorId").alias("investorId"), F.col("tradeTime").alias("start"))
               .agg(F.count(F.lit(1)).alias("legs"), F.sum(F.abs("tradeVolume")).alias("volume"))
               .where("investorId <> ''").withColumns({"end": F.col("start"), "day": F.to_date("start")}))
    days = _joined(moments, ["investorId", "day"], gap_minutes)
    return _joined(days, ["investorId"], gap_minutes).select(
        "investorId", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "legs",
        F.col("volume").cast("decimal(27,2)").alias("gross_volume"))


def _joined(runs: DataFrame, within: list[str], gap_minutes: int) -> DataFrame:
    """Runs that do not overlap, joined where the pause between them is short enough."""
    in_order = Window.partitionBy(*within).orderBy("start")
    pause: Column = F.col("start") - F.lag("end").over(in_order)
    fresh = F.coalesce(pause > F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True)).cast("int")
    return (runs.withColumn("_fresh", fresh).withColumn("_run", F.sum("_fresh").over(in_order))
            .groupBy(*within, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.sum("legs").alias("legs"), F.sum("volume").alias("volume")))
