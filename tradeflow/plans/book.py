"""Jobs that follow the stock book over time: prices, daily balances, values and
re-booking after changes to the unit map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import clearing as C
from tradeflow.operators import lookup as L
from tradeflow.operators import positions as P
from tradeflow.operators import prices as R
from tradeflow.operators import validation as V
from tradeflow.plans.clearing import _LEGS_SQL, enriched, trades, unit_map
from tradeflow.plans.tables import _LOADED_BOOK_SQL, UNIT_MAP_UPSERT_SQL, positions
from tradeflow.sources.tables import read_table


def security_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening, highest, lowest, closing and volume-weighted price per security
    and trading day, with the previous close."""
    return R.price_bars(trades(spark, tables_dir))


def stock_book_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock book position at its security's last close up to its date."""
    book = V.loadable_positions(positions(spark, tables_dir)).select(
        "securityId", "investorId", "stockBookUnit", "bookdate", "remainingBalance")
    return R.value_positions(book, security_price_bars(spark, tables_dir)).select(
        "securityId", "investorId", "stockBookUnit", "bookdate", "remainingBalance", "price", "price_date", "market_value")


def stock_book_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position's balance before and after every day on which it moved."""
    legs = C.clearing_legs(enriched(spark, tables_dir), columns=[
        "securityId", "investorId", "bookUnit", "tradedate", "tradeTime", "tradeVolume"])
    return P.book_by_day(legs, V.loadable_positions(positions(spark, tables_dir)))


def book_unit_rebooking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and clearing amount to move between booking units after the logged
    changes to the unit map."""
    legs = C.clearing_legs(C.with_clear_net(trades(spark, tables_dir)), columns=[
        "securityId", "investorId", "tradeUnit", "tradeVolume", "clearNet"])
    return P.rebooked_legs(legs, L.rebooked_units(unit_map(spark, tables_dir),
                                                  read_table(spark, tables_dir, "unit_updates")))


# What the jobs above return, stated in SQL over the stored tables (DuckDB).
SECURITY_PRICE_BARS_SQL = """
WITH t AS (
  SELECT rtrim(securityId, ' ') AS securityId, CAST(tradeTime AS DATE) AS day, tradePrice, tradeVolume,
         row_number() OVER (PARTITION BY rtrim(securityId, ' '), CAST(tradeTime AS DATE)
                            ORDER BY tradeTime, id NULLS FIRST, tradePrice NULLS FIRST) AS place,
         count(*) OVER (PARTITION BY rtrim(securityId, ' '), CAST(tradeTime AS DATE)) AS trades
  FROM trade_detail WHERE tradeTime IS NOT NULL),
b AS (
  SELECT securityId, day, max(tradePrice) FILTER (WHERE place = 1) AS open, max(tradePrice) AS high,
         min(tradePrice) AS low, max(tradePrice) FILTER (WHERE place = trades) AS close,
         CAST(sum(CAST(tradePrice AS DECIMAL(19,2)) * tradeVolume) AS DOUBLE)
           / nullif(CAST(sum(tradeVolume) AS DOUBLE), 0) AS vwap
  FROM t GROUP BY securityId, day)
SELECT *, lag(close) OVER (PARTITION BY securityId ORDER BY day) AS previous_close FROM b"""

STOCK_BOOK_VALUATION_SQL = f"""
SELECT k.securityId, k.investorId, k.stockBookUnit, k.bookdate, k.remainingBalance,
       p.close AS price, p.day AS price_date,
       CAST(CAST(k.remainingBalance AS DECIMAL(19,2)) * p.close AS DECIMAL(35,4)) AS market_value
FROM ({_LOADED_BOOK_SQL}) k ASOF LEFT JOIN ({SECURITY_PRICE_BARS_SQL}) p
  ON k.securityId = p.securityId AND k.bookdate >= p.day"""

STOCK_BOOK_BY_DAY_SQL = f"""
WITH d AS (
  SELECT rtrim(securityId, ' ') AS securityId, rtrim(investorId, ' ') AS investorId,
         rtrim(bookUnit, ' ') AS stockBookUnit, coalesce(tradedate, CAST(tradeTime AS DATE)) AS bookdate,
         sum(tradeVolume) AS movement
  FROM ({_LEGS_SQL}) l WHERE bookUnit IS NOT NULL GROUP BY ALL),
r AS (
  SELECT d.*, coalesce(o.remainingBalance, 0) + sum(movement) OVER (
           PARTITION BY d.securityId, d.investorId, d.stockBookUnit ORDER BY d.bookdate NULLS LAST) AS closing
  FROM d LEFT JOIN ({_LOADED_BOOK_SQL}) o
    ON d.securityId = o.securityId AND d.investorId = o.investorId AND d.stockBookUnit = o.stockBookUnit)
SELECT securityId, investorId, stockBookUnit, bookdate,
       CAST(closing - movement AS DECIMAL(28,2)) AS remainingBalanceBefore,
       CAST(movement AS DECIMAL(27,2)) AS movement, CAST(closing AS DECIMAL(28,2)) AS remainingBalance,
       CASE WHEN movement > 0 THEN 'B' WHEN movement < 0 THEN 'S' ELSE ' ' END AS transactionFlag
FROM r"""

BOOK_UNIT_REBOOKING_SQL = f"""
SELECT rtrim(l.securityId, ' ') AS securityId, rtrim(l.investorId, ' ') AS investorId,
       rtrim(l.bookUnit, ' ') AS old_book_unit, rtrim(m.value, ' ') AS new_book_unit,
       CAST(sum(l.tradeVolume) AS DECIMAL(27,2)) AS volume, CAST(sum(l.clearNet) AS DECIMAL(38,4)) AS clear_net,
       count(*) AS legs
FROM ({_LEGS_SQL}) l JOIN ({UNIT_MAP_UPSERT_SQL}) m ON m.key = 'tradeUnit:' || l.tradeUnit
WHERE m.value IS NOT NULL AND rtrim(m.value, ' ') IS DISTINCT FROM rtrim(l.bookUnit, ' ')
GROUP BY ALL"""
