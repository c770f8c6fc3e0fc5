"""Jobs that settle the clearing and look back on it: netting, lots, reports and
market surveillance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import circles as O
from tradeflow.operators import clearing as C
from tradeflow.operators import lots as K
from tradeflow.operators import netting as N
from tradeflow.operators import summaries as R
from tradeflow.operators import totals as TT
from tradeflow.operators import validation as V
from tradeflow.plans.clearing import _ENRICHED_SQL, _LEGS_SQL, enriched, trades
from tradeflow.plans.tables import positions
from tradeflow.session import new_run_folder


def booking_unit_netting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What booking units owe each other per day, before and after cancelling debts
    that run in a circle."""
    return N.net_circles(N.bilateral_debts(enriched(spark, tables_dir)))


def stock_book_lots(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """What each position sold matched with what it bought, first in, first out, with
    the gain on each match and the lots still open."""
    legs = C.clearing_legs(enriched(spark, tables_dir), columns=[
        "securityId", "investorId", "bookUnit", "tradeTime", "id", "tradePrice", "tradeVolume"])
    run = run_folder or new_run_folder(spark, "stock_book_lots")
    K.position_lots(legs, V.loadable_positions(positions(spark, tables_dir))).write.mode("overwrite").parquet(f"{run}/lots")
    return K.match_lots(spark.read.parquet(f"{run}/lots"))


def clearing_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumes and clearing amounts by trade date, booking unit and security, with all
    subtotals."""
    legs = C.clearing_legs(enriched(spark, tables_dir), columns=["tradedate", "bookUnit", "securityId", "tradeVolume", "clearNet"])
    return TT.totals_by_level(legs)


def security_trade_profiles(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Number of investors and spread of prices of each security by day, month and in
    all.  Only days are worked out from trades; their stored summaries give the rest."""
    run = run_folder or new_run_folder(spark, "security_trade_profiles")
    R.daily_summaries(trades(spark, tables_dir)).write.mode("overwrite").parquet(f"{run}/days")
    return R.profiles(spark.read.parquet(f"{run}/days"))


def circular_trades(spark: SparkSession, tables_dir: str, window_minutes: int = 60, max_trades: int = 4) -> DataFrame:
    """Trades by which a security's volume returns within minutes to an investor who
    had passed it on, for market surveillance."""
    return O.circular_trades(trades(spark, tables_dir), window_minutes, max_trades)


# What the jobs above return, stated in SQL over the stored tables (DuckDB).
BILATERAL_DEBTS_SQL = f"""
WITH d AS (
  SELECT coalesce(tradedate, CAST(tradeTime AS DATE)) AS day, bookUnit AS payer, counterpartyBookUnit AS receiver, clearNet
  FROM ({_ENRICHED_SQL}) e WHERE bookUnit <> counterpartyBookUnit),
b AS (
  SELECT day, payer, receiver, clearNet FROM d UNION ALL SELECT day, receiver, payer, -clearNet FROM d)
SELECT day, payer, receiver, CAST(sum(clearNet) AS DECIMAL(38,4)) AS owed
FROM b GROUP BY ALL HAVING sum(clearNet) > 0"""


CLEARING_TOTALS_BY_LEVEL_SQL = f"""
SELECT CASE GROUPING(tradedate, bookUnit, securityId)
         WHEN 0 THEN 'tradedate,bookUnit,securityId' WHEN 1 THEN 'tradedate,bookUnit' WHEN 2 THEN 'tradedate,securityId'
         WHEN 3 THEN 'tradedate' WHEN 4 THEN 'bookUnit,securityId' WHEN 5 THEN 'bookUnit' WHEN 6 THEN 'securityId'
         ELSE 'all' END AS level,
       tradedate, bookUnit, securityId, count(*) AS legs,
       CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS net_volume, CAST(sum(abs(tradeVolume)) AS DECIMAL(27,2)) AS gross_volume,
       CAST(sum(clearNet) AS DECIMAL(38,4)) AS net_clear_net, CAST(sum(abs(clearNet)) AS DECIMAL(38,4)) AS gross_clear_net
FROM ({_LEGS_SQL}) l GROUP BY CUBE (tradedate, bookUnit, securityId)"""
