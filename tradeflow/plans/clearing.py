"""Clearing jobs over the stored trade table and unit map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradeflow.functions.codes import prefixed_key
from tradeflow.functions.jsonenc import json_value
from tradeflow.functions.money import clear_net
from tradeflow.operators import clearing as C
from tradeflow.operators import lookup as L
from tradeflow.operators import totals as TT
from tradeflow.schemas import LEG_COLUMNS, TRADE_COLUMNS
from tradeflow.sources.tables import read_table


def trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trade table."""
    return read_table(spark, tables_dir, "trade_detail")


def unit_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored unit map."""
    return read_table(spark, tables_dir, "unit_params")


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trades with booking units and clearing amounts."""
    return C.enrich_trades(trades(spark, tables_dir), unit_map(spark, tables_dir))


def trade_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored trade with both booking units and its clearing amount."""
    return enriched(spark, tables_dir).select(
        *TRADE_COLUMNS, "bookUnit", "counterpartyBookUnit", "clearNet")


def clearing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per security: volume, clearing amount and trades with an unmapped unit."""
    return TT.clearing_summary(enriched(spark, tables_dir))


def trade_clear_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearing amount (price x volume, exact) of every stored trade."""
    return trades(spark, tables_dir).select("id", clear_net().alias("clearNet"))


def own_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The own party's leg of every stored trade."""
    return C.own_legs(enriched(spark, tables_dir))


def counterparty_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counterparty's leg of every stored trade, signs reversed."""
    return C.counterparty_legs(enriched(spark, tables_dir))


def clearing_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both signed legs of every stored trade, marked by side."""
    return C.clearing_legs(enriched(spark, tables_dir)).select("side", *LEG_COLUMNS)


def unit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking unit of each trade's own trading unit (NULL on a miss)."""
    return L.lookup(trades(spark, tables_dir), "tradeUnit", unit_map(spark, tables_dir),
                    "bookUnit").select("id", "tradeUnit", "bookUnit")


def book_unit_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking units of both sides of every trade, looked up independently."""
    return L.attach_book_units(trades(spark, tables_dir), unit_map(spark, tables_dir)) \
        .select("id", "tradeUnit", "bookUnit", "counterpartyTradeUnit",
                "counterpartyBookUnit")


def unit_lookup_fallback(spark: SparkSession, tables_dir: str,
                         map_available: bool = True) -> DataFrame:
    """Lookup that writes the prefixed key when the map cannot be read."""
    loader = (lambda: unit_map(spark, tables_dir)) if map_available else None
    return L.lookup_with_fallback(trades(spark, tables_dir), "tradeUnit", loader) \
        .select("id", "tradeUnit", "bookUnit", "fell_back")


def prefixed_unit_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map lookup key of each side of every stored trade."""
    return trades(spark, tables_dir).select(
        "id", prefixed_key("tradeUnit").alias("unit_key"),
        prefixed_key("counterpartyTradeUnit").alias("counterparty_unit_key"))


def volume_by_security(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time traded volume per security over the stored trades."""
    return TT.volume_by_security(trades(spark, tables_dir))


def totals_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security totals as messages keyed by security, JSON values."""
    totals = TT.volume_by_security(trades(spark, tables_dir))
    return totals.select(F.col("securityId").alias("key"),
                         json_value("securityId", "total_transaction_amount").alias("value"))


def daily_security_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, clearing amount and trade count per trade date and security."""
    return TT.daily_security_volume(trades(spark, tables_dir))


def net_position_by_book_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net signed volume and clearing amount per booking unit and security."""
    legs = C.clearing_legs(enriched(spark, tables_dir),
                           columns=["bookUnit", "securityId", "tradeVolume", "clearNet"])
    return TT.net_position_by_book_unit(legs)


def investor_security_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and gross volume per investor, booking unit and security."""
    legs = C.clearing_legs(enriched(spark, tables_dir),
                           columns=["investorId", "bookUnit", "securityId", "tradeVolume"])
    return TT.investor_security_totals(legs)


def unmapped_trade_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading units without a booking unit, with their use on each side."""
    return TT.unmapped_trade_units(trades(spark, tables_dir), unit_map(spark, tables_dir))


# What the jobs above return, stated in SQL over the stored tables (DuckDB
# dialect; one side of each product is widened so it cannot overflow).
_ENRICHED_SQL = """
  SELECT t.*, a.value AS bookUnit, b.value AS counterpartyBookUnit,
         CAST(CAST(t.tradePrice AS DECIMAL(19,2)) * t.tradeVolume AS DECIMAL(35,4)) AS clearNet
  FROM trade_detail t
  LEFT JOIN unit_params a ON a.key = 'tradeUnit:' || t.tradeUnit
  LEFT JOIN unit_params b ON b.key = 'tradeUnit:' || t.counterpartyTradeUnit"""

_LEGS_SQL = f"""
  SELECT 'own' AS side, id, securityId, investorId, tradeUnit, tradePrice, tradeVolume,
         tradeType, tradeTime, tradedate, bookUnit, clearNet FROM ({_ENRICHED_SQL}) e
  UNION ALL
  SELECT 'counterparty', id, securityId, counterpartyInvestorId, counterpartyTradeUnit,
         tradePrice, -tradeVolume, tradeType, tradeTime, tradedate, counterpartyBookUnit,
         -clearNet FROM ({_ENRICHED_SQL}) e"""

TRADE_ENRICH_SQL = f"""
SELECT id, securityId, investorId, tradeUnit, counterpartyInvestorId, counterpartyTradeUnit,
       tradePrice, tradeVolume, tradeType, tradeTime, tradedate, bookUnit,
       counterpartyBookUnit, clearNet
FROM ({_ENRICHED_SQL}) e"""

CLEARING_SUMMARY_SQL = f"""
SELECT securityId,
       CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS total_transaction_amount,
       CAST(sum(clearNet) AS DECIMAL(38,4)) AS total_clear_net,
       count(*) FILTER (WHERE bookUnit IS NULL OR counterpartyBookUnit IS NULL) AS unmapped_trades
FROM ({_ENRICHED_SQL}) e GROUP BY securityId"""

TRADE_CLEAR_NET_SQL = """
SELECT id, CAST(CAST(tradePrice AS DECIMAL(19,2)) * tradeVolume AS DECIMAL(35,4)) AS clearNet
FROM trade_detail"""

OWN_LEGS_SQL = f"""
SELECT id, securityId, investorId, tradeUnit, tradePrice, tradeVolume, tradeType,
       tradeTime, tradedate, bookUnit, clearNet FROM ({_LEGS_SQL}) l WHERE side = 'own'"""

COUNTERPARTY_LEGS_SQL = f"""
SELECT id, securityId, investorId, tradeUnit, tradePrice, tradeVolume, tradeType,
       tradeTime, tradedate, bookUnit, clearNet FROM ({_LEGS_SQL}) l
WHERE side = 'counterparty'"""

CLEARING_LEGS_SQL = f"SELECT * FROM ({_LEGS_SQL}) l"

UNIT_LOOKUP_SQL = """
SELECT t.id, t.tradeUnit, a.value AS bookUnit
FROM trade_detail t LEFT JOIN unit_params a ON a.key = 'tradeUnit:' || t.tradeUnit"""

BOOK_UNIT_ATTACH_SQL = f"""
SELECT id, tradeUnit, bookUnit, counterpartyTradeUnit, counterpartyBookUnit
FROM ({_ENRICHED_SQL}) e"""

UNIT_LOOKUP_FALLBACK_SQL = """
SELECT t.id, t.tradeUnit, a.value AS bookUnit, false AS fell_back
FROM trade_detail t LEFT JOIN unit_params a ON a.key = 'tradeUnit:' || t.tradeUnit"""

PREFIXED_UNIT_KEY_SQL = """
SELECT id, 'tradeUnit:' || tradeUnit AS unit_key,
       'tradeUnit:' || counterpartyTradeUnit AS counterparty_unit_key
FROM trade_detail"""

VOLUME_BY_SECURITY_SQL = """
SELECT securityId, CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS total_transaction_amount
FROM trade_detail GROUP BY securityId"""

DAILY_SECURITY_VOLUME_SQL = """
SELECT tradedate, securityId, CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS volume,
       CAST(sum(CAST(tradePrice AS DECIMAL(19,2)) * tradeVolume) AS DECIMAL(38,4)) AS clear_net,
       count(*) AS trades
FROM trade_detail GROUP BY tradedate, securityId"""

NET_POSITION_BY_BOOK_UNIT_SQL = f"""
SELECT bookUnit, securityId, CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS net_volume,
       CAST(sum(clearNet) AS DECIMAL(38,4)) AS net_clear_net, count(*) AS legs
FROM ({_LEGS_SQL}) l GROUP BY bookUnit, securityId"""

INVESTOR_SECURITY_TOTALS_SQL = f"""
SELECT investorId, bookUnit, securityId, CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS net_volume,
       CAST(sum(abs(tradeVolume)) AS DECIMAL(27,2)) AS gross_volume, count(*) AS legs
FROM ({_LEGS_SQL}) l GROUP BY investorId, bookUnit, securityId"""

UNMAPPED_TRADE_UNITS_SQL = """
WITH uses AS (
  SELECT tradeUnit AS unit, 1 AS own, 0 AS cp FROM trade_detail
  UNION ALL
  SELECT counterpartyTradeUnit, 0, 1 FROM trade_detail)
SELECT unit, CAST(sum(own) AS BIGINT) AS own_trades, CAST(sum(cp) AS BIGINT) AS counterparty_trades
FROM uses WHERE unit IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM unit_params p WHERE p.key = 'tradeUnit:' || uses.unit)
GROUP BY unit"""
