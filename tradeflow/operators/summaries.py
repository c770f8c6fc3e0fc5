"""Mergeable summaries of trades: how many investors, and how prices spread.

A day's summary holds two sketches of bounded size, whatever the number of trades.
Sketches add up, so months and longer spans come from the stored days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tradeflow.functions.codes import rtrim_spaces

# Standard error of counted investors: 0.8 %; of the rank of a price: about 0.3 %.
INVESTOR_SKETCH = 14
PRICE_SKETCH = 1000
QUANTILES = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}


def daily_summaries(trades: DataFrame) -> DataFrame:
    """``securityId, day, trades, investors, prices``: the last two are sketches.

    Pad spaces of codes are removed, and blank investors are not counted.  Trades
    without a trade date share a row with a NULL day.
    """
    sketch = lambda c: F.hll_sketch_agg(F.nullif(rtrim_spaces(c), F.lit("")), F.lit(INVESTOR_SKETCH))
    cents = (F.col("tradePrice") * 100).cast("long")
    return (trades.groupBy(rtrim_spaces("securityId").alias("securityId"), F.col("tradedate").alias("day"))
            .agg(F.count(F.lit(1)).alias("trades"), sketch("investorId").alias("_own"), sketch("counterpartyInvestorId").alias("_other"),
                 F.kll_sketch_agg_bigint(cents, F.lit(PRICE_SKETCH)).alias("prices"))
            .select("securityId", "day", "trades", F.hll_union("_own", "_other").alias("investors"), "prices"))


def profiles(days: DataFrame) -> DataFrame:
    """Profiles per security for each day, each month and the whole span, from the
    summaries of days: ``period, period_start, trades, investors, price_p05, ...``."""
    dated = days.where("day is not null")
    spans = [(dated, "day", F.col("day")), (dated, "month", F.trunc("day", "month").cast("date")),
             (days, "all", F.lit(None).cast("date"))]
    parts = [_profile(rows.select("securityId", F.lit(period).alias("period"), start.alias("period_start"),
                                  "trades", "investors", "prices")) for rows, period, start in spans]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _profile(summaries: DataFrame) -> DataFrame:
    price: dict[str, Column] = {
        name: (F.kll_sketch_get_quantile_bigint("prices", F.lit(q)).cast("decimal(19,0)") / 100).cast("decimal(17,2)")
        for name, q in QUANTILES.items()}
    return (summaries.groupBy("securityId", "period", "period_start")
            .agg(F.sum("trades").alias("trades"), F.hll_union_agg("investors").alias("investors"),
                 F.kll_merge_agg_bigint("prices").alias("prices"))
            .select("securityId", "period", "period_start", "trades", F.hll_sketch_estimate("investors").alias("investors"),
                    *[c.alias(name) for name, c in price.items()]))
