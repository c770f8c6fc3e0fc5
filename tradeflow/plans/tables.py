"""Jobs over the stored trade table, stock book, load files and unit map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradeflow.functions.jsonenc import json_value
from tradeflow.operators import clearing as C
from tradeflow.operators import lookup as L
from tradeflow.operators import positions as P
from tradeflow.operators import repair as R
from tradeflow.operators import validation as V
from tradeflow.plans.clearing import enriched, trades
from tradeflow.schemas import STOCK_BOOK_COLUMNS, STOCK_BOOK_TOPIC, TRADE_COLUMNS, TRADE_TOPIC
from tradeflow.session import new_run_folder
from tradeflow.sinks.tables import (load_stock_book, load_trades, prepared_load, read_current_version,
                                    replace_versioned)
from tradeflow.sinks.topics import publish, read_published
from tradeflow.sources.tables import read_jdbc_table, read_table


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored stock book."""
    return read_table(spark, tables_dir, "book_positions")


def loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trade load lines."""
    return read_table(spark, tables_dir, "trade_loads")


def trade_table_scan(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                     jdbc_table: str = "trade_detail", num_partitions: int = 8,
                     jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Every stored trade, read in parallel.

    From a database (``jdbc_url``) the scan is split into ``num_partitions``
    contiguous id ranges that together cover every id (NULL ids go to the
    first range), so no row is lost at a range edge or read twice.  From the
    Parquet table the reader splits the files instead.
    """
    if jdbc_url:
        return read_jdbc_table(spark, jdbc_url, jdbc_table, jdbc_properties,
                               partition_column="id", num_partitions=num_partitions)
    return trades(spark, tables_dir).select(*TRADE_COLUMNS)


def position_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored stock book row, unchanged."""
    return positions(spark, tables_dir).select(*STOCK_BOOK_COLUMNS)


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.check_trade_loads(loads(spark, tables_dir),
                               trades(spark, tables_dir).select("id"))


def trade_load_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load lines that pass the trade table's rules, typed."""
    return V.accepted_loads(_checked(spark, tables_dir))


def trade_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load lines that fail, with the first failing column."""
    return V.rejected_loads(_checked(spark, tables_dir))


def trade_table_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the trade load lines into the typed trade table below ``target``
    (default: a new work folder), with rejects in a quarantine table beside it.
    Returns the accepted lines with their trade ids, read back."""
    target = target or new_run_folder(spark, "trade_table_load")
    done = load_trades(spark, loads(spark, tables_dir), f"{target}/trade_detail",
                       f"{target}/trade_rejects", stored=trades(spark, tables_dir))
    return spark.read.parquet(f"{prepared_load(f'{target}/trade_detail', done['load_id'])}/accepted")


def trade_id_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New contiguous ids after the largest stored id, in line order."""
    top = V.max_trade_id(trades(spark, tables_dir).select("id"))
    return V.assign_new_ids(loads(spark, tables_dir).select(
        "load_line", "source_file", "line_no"), top).select("load_line", "new_id")


def trade_id_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade ids held by more than one row, telling repeats from conflicts."""
    return V.trade_id_violations(trades(spark, tables_dir))


def trade_table_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the trade table so that every trade is there once, under an id of its own.

    The repaired table replaces the one below ``target`` (default: a new work folder)
    as a whole.  Beside it, ``renumbered`` lists old and new ids and ``repair_report``
    says how many repeated rows were dropped.  Returns the repaired table."""
    target = target or new_run_folder(spark, "trade_table_repair")
    stored = trades(spark, tables_dir)
    replace_versioned(spark, R.repaired_trades(stored), f"{target}/trade_detail")
    repaired = read_current_version(spark, f"{target}/trade_detail")
    repaired.where(~F.col("id").eqNullSafe(F.col("old_id"))).select("old_id", "id").write.mode(
        "overwrite").parquet(f"{target}/renumbered")
    count = lambda rows: rows.select(F.count(F.lit(1))).scalar()
    spark.range(1).select(count(stored).alias("stored_rows"), count(repaired).alias("trades")).withColumn(
        "repeats_dropped", F.col("stored_rows") - F.col("trades")).write.mode("overwrite").parquet(f"{target}/repair_report")
    return repaired


def position_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock book keys held by more than one row, after trimming pad spaces."""
    return V.position_key_violations(positions(spark, tables_dir))


def stock_book_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the positions into the typed stock book below ``target`` (default: a
    new work folder), with conflicting rows in a quarantine table beside it.
    Returns the loaded rows, read back."""
    target = target or new_run_folder(spark, "stock_book_load")
    load_stock_book(spark, positions(spark, tables_dir), f"{target}/book_positions", f"{target}/book_conflicts")
    return spark.read.parquet(f"{target}/book_positions")


def position_flag_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock book rows whose rise/fall flag contradicts their balances."""
    return V.position_flag_mismatches(positions(spark, tables_dir))


def unit_map_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply every logged write to the unit map and replace the map stored in
    ``target`` (default: a new work folder) as a whole.  Returns the new map."""
    target = target or new_run_folder(spark, "unit_map_upsert")
    replace_versioned(spark, L.upsert_map(read_table(spark, tables_dir, "unit_params"),
                                          read_table(spark, tables_dir, "unit_updates")), target)
    return read_current_version(spark, target)


def unit_map_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged map write that changed a unit's booking unit, with the
    value before and after it."""
    return L.map_changes(read_table(spark, tables_dir, "unit_params"),
                         read_table(spark, tables_dir, "unit_updates"))


def _replayed(spark: SparkSession, rows: DataFrame, topic: str, log_dir: str | None,
              servers: str | None) -> DataFrame:
    """Publish one unkeyed JSON message per row; returns the messages, read
    back from the log when there is one."""
    messages = rows.select(F.lit(None).cast("binary").alias("key"),
                           json_value(*rows.columns).cast("binary").alias("value"))
    if servers:
        publish(messages, topic, servers=servers)
        return messages
    log_dir = log_dir or new_run_folder(spark, f"replay-{topic}")
    publish(messages, topic, log_dir=log_dir)
    return read_published(spark, log_dir, topic).select("key", "value")


def trade_table_replay(spark: SparkSession, tables_dir: str, log_dir: str | None = None,
                       servers: str | None = None) -> DataFrame:
    """Publish every stored trade to the trade topic as one unkeyed JSON
    message, to Kafka (``servers``) or to a stored log."""
    return _replayed(spark, trades(spark, tables_dir).select(*TRADE_COLUMNS), TRADE_TOPIC, log_dir, servers)


def stock_book_replay(spark: SparkSession, tables_dir: str, log_dir: str | None = None,
                      servers: str | None = None) -> DataFrame:
    """Publish every stock book row to the position topic as one unkeyed JSON
    message, to Kafka (``servers``) or to a stored log."""
    return _replayed(spark, positions(spark, tables_dir).select(*STOCK_BOOK_COLUMNS), STOCK_BOOK_TOPIC, log_dir, servers)


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clearing_legs(enriched(spark, tables_dir),
                           columns=["securityId", "investorId", "bookUnit", "tradeVolume"])


def position_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balances after posting every trade's legs to the opening book."""
    return P.book_positions(_legs(spark, tables_dir),
                            V.loadable_positions(positions(spark, tables_dir)))


def position_movement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net signed leg volume per booking key and trade date."""
    legs = C.clearing_legs(enriched(spark, tables_dir),
                           columns=["securityId", "investorId", "bookUnit", "tradedate",
                                    "tradeVolume"])
    return P.daily_movements(legs)


def position_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position keys whose recorded change differs from their legs."""
    return P.reconcile_positions(_legs(spark, tables_dir),
                                 V.loadable_positions(positions(spark, tables_dir)))


# What the jobs above return, stated in SQL over the stored tables (DuckDB).
TRADE_TABLE_SCAN_SQL = """
SELECT id, securityId, investorId, tradeUnit, counterpartyInvestorId, counterpartyTradeUnit,
       tradePrice, tradeVolume, tradeType, tradeTime, tradedate FROM trade_detail"""

POSITION_TABLE_SCAN_SQL = """
SELECT securityId, investorId, stockBookUnit, remainingBalance, remainingBalanceBefore,
       transactionFlag, bookdate FROM book_positions"""

_CHECKED_LOADS_SQL = r"""
WITH l AS (
  SELECT *, (id IS NOT NULL AND id <> '') AS has_id,
         CASE WHEN id IS NOT NULL AND id <> '' AND regexp_full_match(id, '[0-9]+')
              THEN TRY_CAST(id AS BIGINT) END AS idv
  FROM trade_loads),
h AS (SELECT idv, count(*) AS holders FROM l WHERE idv IS NOT NULL GROUP BY idv),
e AS (SELECT DISTINCT id AS idv FROM trade_detail),
c AS (
  SELECT l.load_line, l.source_file, l.line_no, l.idv AS id,
    (NOT l.has_id OR (l.idv IS NOT NULL AND e.idv IS NULL AND h.holders = 1)) AS ok_id,
    CASE WHEN securityId IS NULL THEN ' ' ELSE rtrim(securityId, ' ') END AS securityId,
    CASE WHEN investorId IS NULL THEN ' ' ELSE rtrim(investorId, ' ') END AS investorId,
    CASE WHEN tradeUnit IS NULL THEN ' ' ELSE rtrim(tradeUnit, ' ') END AS tradeUnit,
    CASE WHEN counterpartyInvestorId IS NULL THEN ' '
         ELSE rtrim(counterpartyInvestorId, ' ') END AS counterpartyInvestorId,
    CASE WHEN counterpartyTradeUnit IS NULL THEN ' '
         ELSE rtrim(counterpartyTradeUnit, ' ') END AS counterpartyTradeUnit,
    CASE WHEN tradeType IS NULL THEN ' ' ELSE rtrim(tradeType, ' ') END AS tradeType,
    tradePrice AS rawPrice, tradeVolume AS rawVolume, tradeTime AS rawTime, tradedate AS rawDate
  FROM l LEFT JOIN h ON h.idv = l.idv LEFT JOIN e ON e.idv = l.idv),
m AS (
  SELECT c.*,
    CASE WHEN rawPrice IS NULL THEN CAST(0 AS DECIMAL(17,2))
         WHEN regexp_full_match(trim(rawPrice, ' '), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(rawPrice, ' ') AS DECIMAL(17,2)) END AS tradePrice,
    CASE WHEN rawVolume IS NULL THEN CAST(0 AS DECIMAL(17,2))
         WHEN regexp_full_match(trim(rawVolume, ' '), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(rawVolume, ' ') AS DECIMAL(17,2)) END AS tradeVolume,
    CASE WHEN rawTime IS NULL OR rawTime = 'None' THEN NULL
         WHEN regexp_full_match(rawTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(rawTime AS TIMESTAMP) END AS tradeTime,
    CASE WHEN rawDate IS NULL OR rawDate = 'None' THEN NULL
         WHEN regexp_full_match(rawDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(rawDate AS DATE) END AS tradedate
  FROM c),
r AS (
  SELECT m.*,
    CASE WHEN NOT coalesce(ok_id, false) THEN 'id'
         WHEN length(securityId) > 8 THEN 'securityId'
         WHEN length(investorId) > 20 THEN 'investorId'
         WHEN length(tradeUnit) > 8 THEN 'tradeUnit'
         WHEN length(counterpartyInvestorId) > 20 THEN 'counterpartyInvestorId'
         WHEN length(counterpartyTradeUnit) > 8 THEN 'counterpartyTradeUnit'
         WHEN tradePrice IS NULL THEN 'tradePrice'
         WHEN tradeVolume IS NULL THEN 'tradeVolume'
         WHEN length(tradeType) > 20 THEN 'tradeType'
         WHEN NOT (rawTime IS NULL OR rawTime = 'None') AND tradeTime IS NULL THEN 'tradeTime'
         WHEN NOT (rawDate IS NULL OR rawDate = 'None') AND tradedate IS NULL THEN 'tradedate'
    END AS reason
  FROM m)"""

TRADE_LOAD_CONFORM_SQL = _CHECKED_LOADS_SQL + """
SELECT load_line, id, securityId, investorId, tradeUnit, counterpartyInvestorId,
       counterpartyTradeUnit, tradePrice, tradeVolume, tradeType, tradeTime, tradedate
FROM r WHERE reason IS NULL"""

TRADE_LOAD_REJECTS_SQL = _CHECKED_LOADS_SQL + """
SELECT load_line, source_file, line_no, reason FROM r WHERE reason IS NOT NULL"""

TRADE_TABLE_LOAD_SQL = _CHECKED_LOADS_SQL + """,
a AS (SELECT * FROM r WHERE reason IS NULL),
top AS (SELECT greatest(coalesce((SELECT max(id) FROM trade_detail), 0),
                        coalesce((SELECT max(id) FROM a), 0)) AS m)
SELECT load_line,
       coalesce(id, (SELECT m FROM top)
                + row_number() OVER (PARTITION BY id IS NULL
                                     ORDER BY source_file, line_no, load_line)) AS id,
       securityId, investorId, tradeUnit, counterpartyInvestorId, counterpartyTradeUnit,
       tradePrice, tradeVolume, tradeType, tradeTime, tradedate
FROM a"""

TRADE_ID_ASSIGN_SQL = """
SELECT load_line,
       (SELECT coalesce(max(id), 0) FROM trade_detail)
       + row_number() OVER (ORDER BY source_file, line_no, load_line) AS new_id
FROM trade_loads"""

TRADE_ID_VIOLATIONS_SQL = """
WITH d AS (
  SELECT id, count(*) AS n FROM trade_detail
  GROUP BY id, securityId, investorId, tradeUnit, counterpartyInvestorId, counterpartyTradeUnit,
           tradePrice, tradeVolume, tradeType, tradeTime, tradedate)
SELECT id, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS distinct_rows
FROM d GROUP BY id HAVING sum(n) > 1"""

_TRADE_ORDER_SQL = """tradeTime NULLS LAST, securityId NULLS LAST, investorId NULLS LAST, tradeUnit NULLS LAST,
  counterpartyInvestorId NULLS LAST, counterpartyTradeUnit NULLS LAST, tradePrice NULLS LAST,
  tradeVolume NULLS LAST, tradeType NULLS LAST, tradedate NULLS LAST"""

TRADE_TABLE_REPAIR_SQL = f"""
WITH d AS (
  SELECT DISTINCT id AS old_id, rtrim(securityId, ' ') AS securityId, rtrim(investorId, ' ') AS investorId,
         rtrim(tradeUnit, ' ') AS tradeUnit, rtrim(counterpartyInvestorId, ' ') AS counterpartyInvestorId,
         rtrim(counterpartyTradeUnit, ' ') AS counterpartyTradeUnit, tradePrice, tradeVolume,
         rtrim(tradeType, ' ') AS tradeType, tradeTime, tradedate
  FROM trade_detail),
r AS (
  SELECT *, old_id IS NOT NULL
         AND row_number() OVER (PARTITION BY old_id ORDER BY {_TRADE_ORDER_SQL}) = 1 AS keeps
  FROM d)
SELECT CASE WHEN keeps THEN old_id
            ELSE (SELECT coalesce(max(id), 0) FROM trade_detail)
                 + row_number() OVER (PARTITION BY keeps ORDER BY old_id NULLS LAST, {_TRADE_ORDER_SQL})
       END AS id, *  EXCLUDE (keeps)
FROM r"""

_TRIMMED_BOOK_SQL = """
  SELECT rtrim(securityId, ' ') AS securityId, rtrim(investorId, ' ') AS investorId,
         rtrim(stockBookUnit, ' ') AS stockBookUnit, remainingBalance, remainingBalanceBefore,
         rtrim(transactionFlag, ' ') AS transactionFlag, bookdate
  FROM book_positions"""

_BOOK_GROUPS_SQL = f"""
  SELECT securityId, investorId, stockBookUnit, CAST(sum(n) AS BIGINT) AS "rows",
         count(*) AS distinct_rows,
         any_value(remainingBalance) AS remainingBalance,
         any_value(remainingBalanceBefore) AS remainingBalanceBefore,
         any_value(transactionFlag) AS transactionFlag, any_value(bookdate) AS bookdate
  FROM (SELECT securityId, investorId, stockBookUnit, remainingBalance, remainingBalanceBefore,
               transactionFlag, bookdate, count(*) AS n
        FROM ({_TRIMMED_BOOK_SQL}) t
        GROUP BY ALL) d
  GROUP BY securityId, investorId, stockBookUnit"""

POSITION_KEY_VIOLATIONS_SQL = f"""
SELECT securityId, investorId, stockBookUnit, "rows", distinct_rows
FROM ({_BOOK_GROUPS_SQL}) g WHERE "rows" > 1"""

_LOADED_BOOK_SQL = f"""
  SELECT securityId, investorId, stockBookUnit, remainingBalance, remainingBalanceBefore,
         transactionFlag, bookdate
  FROM ({_BOOK_GROUPS_SQL}) g WHERE distinct_rows = 1"""

STOCK_BOOK_LOAD_SQL = f"SELECT * FROM ({_LOADED_BOOK_SQL}) b"

POSITION_FLAG_CHECK_SQL = """
SELECT securityId, investorId, stockBookUnit, transactionFlag, expected FROM (
  SELECT *, CASE WHEN remainingBalance > remainingBalanceBefore THEN 'B'
                 WHEN remainingBalance < remainingBalanceBefore THEN 'S' END AS expected
  FROM book_positions) b
WHERE (expected IS NULL AND rtrim(transactionFlag, ' ') <> '')
   OR (expected IS NOT NULL AND rtrim(transactionFlag, ' ') IS DISTINCT FROM expected)"""

UNIT_MAP_UPSERT_SQL = """
WITH latest AS (
  SELECT key, arg_max(value, (updated_at, seq)) AS value FROM unit_updates GROUP BY key)
SELECT coalesce(l.key, p.key) AS key, coalesce(l.value, p.value) AS value
FROM unit_params p FULL OUTER JOIN latest l ON p.key = l.key"""

UNIT_MAP_CHANGES_SQL = """
WITH w AS (
  SELECT key, seq, updated_at, value,
         lag(value) OVER (PARTITION BY key ORDER BY updated_at, seq) AS prev
  FROM unit_updates)
SELECT w.key, w.seq, w.updated_at, coalesce(w.prev, p.value) AS before, w.value AS after
FROM w LEFT JOIN unit_params p ON p.key = w.key
WHERE coalesce(w.prev, p.value) IS DISTINCT FROM w.value"""

_MOVES_SQL = """
  SELECT rtrim(securityId, ' ') AS securityId, rtrim(investorId, ' ') AS investorId,
         rtrim(bookUnit, ' ') AS stockBookUnit, CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS movement
  FROM ({legs}) l WHERE bookUnit IS NOT NULL GROUP BY ALL"""

POSITION_BOOKING_SQL = """
WITH mv AS ({moves}), op AS ({loaded})
SELECT coalesce(mv.securityId, op.securityId) AS securityId,
       coalesce(mv.investorId, op.investorId) AS investorId,
       coalesce(mv.stockBookUnit, op.stockBookUnit) AS stockBookUnit,
       CAST(coalesce(op.remainingBalance, 0) AS DECIMAL(17,2)) AS remainingBalanceBefore,
       CAST(coalesce(mv.movement, 0) AS DECIMAL(27,2)) AS movement,
       CAST(coalesce(op.remainingBalance, 0) + coalesce(mv.movement, 0) AS DECIMAL(28,2))
         AS remainingBalance,
       CASE WHEN coalesce(mv.movement, 0) > 0 THEN 'B'
            WHEN coalesce(mv.movement, 0) < 0 THEN 'S' ELSE ' ' END AS transactionFlag
FROM mv FULL OUTER JOIN op
  ON mv.securityId = op.securityId AND mv.investorId = op.investorId
 AND mv.stockBookUnit = op.stockBookUnit"""

POSITION_MOVEMENT_BY_DAY_SQL = """
SELECT rtrim(securityId, ' ') AS securityId, rtrim(investorId, ' ') AS investorId,
       rtrim(bookUnit, ' ') AS stockBookUnit, tradedate,
       CAST(sum(tradeVolume) AS DECIMAL(27,2)) AS movement, count(*) AS legs
FROM ({legs}) l WHERE bookUnit IS NOT NULL GROUP BY ALL"""

POSITION_RECONCILIATION_SQL = """
WITH mv AS ({moves}), op AS ({loaded}),
j AS (
  SELECT coalesce(mv.securityId, op.securityId) AS securityId,
         coalesce(mv.investorId, op.investorId) AS investorId,
         coalesce(mv.stockBookUnit, op.stockBookUnit) AS stockBookUnit,
         CAST(coalesce(op.remainingBalance - op.remainingBalanceBefore, 0) AS DECIMAL(18,2))
           AS recorded,
         CAST(coalesce(mv.movement, 0) AS DECIMAL(27,2)) AS implied
  FROM mv FULL OUTER JOIN op
    ON mv.securityId = op.securityId AND mv.investorId = op.investorId
   AND mv.stockBookUnit = op.stockBookUnit)
SELECT securityId, investorId, stockBookUnit, recorded, implied,
       CAST(recorded - implied AS DECIMAL(28,2)) AS difference
FROM j WHERE recorded <> implied"""


def _with_legs(template: str) -> str:
    from tradeflow.plans.clearing import _LEGS_SQL
    return template.format(moves=_MOVES_SQL.format(legs=_LEGS_SQL), loaded=_LOADED_BOOK_SQL,
                           legs=_LEGS_SQL)


POSITION_BOOKING_SQL = _with_legs(POSITION_BOOKING_SQL)
POSITION_MOVEMENT_BY_DAY_SQL = _with_legs(POSITION_MOVEMENT_BY_DAY_SQL)
POSITION_RECONCILIATION_SQL = _with_legs(POSITION_RECONCILIATION_SQL)
