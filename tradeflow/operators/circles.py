"""Circular trades: volume that comes back to an investor who had passed it on.

A circle of n trades is cut in two paths, so only paths of half the length are ever
listed: for circles of up to four trades, pairs of trades through one investor.  The
halves meet where both their ends fit.  Joins go by security, investor and slot of
time, so a busy security spreads over its investors and over the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tradeflow.functions.codes import rtrim_spaces


def passed_volumes(trades: DataFrame) -> DataFrame:
    """Distinct trades as paths of one step: ``securityId, giver, receiver, begins, ends,
    id, volume``.  A negative volume goes the other way.  Trades without volume, time,
    security or one of the investors are left out."""
    own, other = rtrim_spaces("investorId"), rtrim_spaces("counterpartyInvestorId")
    bought = F.col("tradeVolume") > 0
    return (trades.where("tradeVolume <> 0 and tradeTime is not null")
            .select(rtrim_spaces("securityId").alias("securityId"), F.when(bought, other).otherwise(own).alias("giver"),
                    F.when(bought, own).otherwise(other).alias("receiver"), F.col("tradeTime").alias("begins"),
                    F.col("tradeTime").alias("ends"), "id", F.abs("tradeVolume").alias("volume"))
            .where("securityId <> '' and giver <> '' and receiver <> ''").distinct())


def _follow(first: DataFrame, then: DataFrame, window_minutes: int, closing: bool) -> DataFrame:
    """Each path of ``first`` continued by one of ``then`` that starts later and ends
    in time: back where the first began if ``closing``, else elsewhere."""
    seconds = window_minutes * 60
    # Times without a zone, as seconds of their own clock.
    slot = lambda time: F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time) / seconds)
    a = first.withColumn("slot", F.explode(F.array(slot(F.col("ends")), slot(F.col("ends")) + 1))).alias("a")
    b = then.withColumn("slot", slot(F.col("begins"))).alias("b")
    back = F.col("b.receiver") == F.col("a.giver")
    meet = ((F.col("a.securityId") == F.col("b.securityId")) & (F.col("a.receiver") == F.col("b.giver"))
            & (F.col("a.slot") == F.col("b.slot")) & (back if closing else ~back) & (F.col("b.begins") > F.col("a.ends"))
            & (F.col("b.ends") <= F.col("a.begins") + F.make_dt_interval(mins=F.lit(window_minutes))))
    return a.join(b, meet).select("a.securityId", "a.giver", "b.receiver", "a.begins", "b.ends", "b.id",
                                  F.least("a.volume", "b.volume").alias("volume"))


def circular_trades(trades: DataFrame, window_minutes: int = 60, max_trades: int = 4) -> DataFrame:
    """Trades that end a circle of at most ``max_trades`` trades within
    ``window_minutes``: ``securityId, id, investorId, closed_at, trades, returned_volume``.

    In a circle each trade is later than the one before and passes on what that one
    gave.  ``trades`` is the least number of trades in a circle that the trade ends and
    ``returned_volume`` the most that came all the way round in one.  A longer circle
    that meets one of its investors twice holds a shorter one with the same end, so
    leaving out such detours changes nothing.
    """
    if window_minutes < 1 or max_trades < 1:
        raise ValueError("window_minutes and max_trades must be positive")
    steps = passed_volumes(trades)
    open_steps = steps.where("giver <> receiver")
    paths = {1: open_steps}
    for n in range(2, (max_trades + 1) // 2 + 1):
        paths[n] = _follow(paths[n - 1], open_steps, window_minutes, closing=False)
    found = steps.where("giver = receiver").withColumn("trades", F.lit(1))
    for n in range(2, max_trades + 1):
        circles = _follow(paths[(n + 1) // 2], paths[n // 2], window_minutes, closing=True)
        found = found.unionByName(circles.withColumn("trades", F.lit(n)))
    return (found.groupBy("securityId", "id", F.col("receiver").alias("investorId"), F.col("ends").alias("closed_at"))
            .agg(F.min("trades").alias("trades"), F.max("volume").alias("returned_volume")))
