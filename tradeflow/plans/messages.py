"""Jobs over the stored message log, read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import messages as M
from tradeflow.operators.totals import amount_by_card_type as _amount_by_card_type
from tradeflow.plans.clearing import unit_map
from tradeflow.schemas import (CARD_TOPIC, PEOPLE_TOPIC, STOCK_BOOK_TOPIC, TRADE_COLUMNS,
                               TRADE_TOPIC)
from tradeflow.session import new_run_folder
from tradeflow.sources.topics import decode_messages, read_topic_log
from tradeflow.streaming.clearing import book_detail, book_detail_messages


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One topic of the stored log, read as a table."""
    return read_topic_log(spark, tables_dir, topic=name)


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record with key and value as UTF-8 text."""
    return decode_messages(read_topic_log(spark, tables_dir))


def trade_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade messages as typed trades; corrupt ones keep their raw text."""
    return M.parse_trade_messages(topic(spark, tables_dir, TRADE_TOPIC)).select(
        "partition", "offset", "timestamp", *TRADE_COLUMNS, "corrupt_record")


def card_payment_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card payment messages as typed payment columns."""
    return M.parse_card_payments(topic(spark, tables_dir, CARD_TOPIC)).drop(
        "corrupt_reason", "corrupt_record")


def people_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person messages as flat name, age and sex columns."""
    return M.parse_people(topic(spark, tables_dir, PEOPLE_TOPIC)).drop(
        "corrupt_reason", "corrupt_record")


def stock_book_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position messages as typed stock book columns."""
    return M.parse_stock_book_messages(topic(spark, tables_dir, STOCK_BOOK_TOPIC)).drop(
        "corrupt_reason", "corrupt_record")


def amount_by_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment total per card type over all stored payment messages."""
    return _amount_by_card_type(M.parse_card_payments(topic(spark, tables_dir, CARD_TOPIC)))


def corrupt_trade_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write trade messages whose value is not a readable JSON object to the
    ``quarantine`` table (default: in a new work folder) and return them."""
    quarantine = quarantine or f"{new_run_folder(spark, 'corrupt_trade_messages')}/messages"
    M.corrupt_messages(topic(spark, tables_dir, TRADE_TOPIC)).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def message_chunks(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Log records grouped into chunks of ``size`` per topic partition."""
    return M.message_chunks(read_topic_log(spark, tables_dir), size)


def book_detail_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trade messages encoded as keyed JSON messages."""
    detail = book_detail(topic(spark, tables_dir, TRADE_TOPIC), unit_map(spark, tables_dir))
    return book_detail_messages(detail)


# What the jobs above return, stated in SQL over the stored tables (DuckDB).
MESSAGE_DECODE_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM topic_log"""

PEOPLE_MESSAGE_PARSE_SQL = """
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v FROM topic_log WHERE topic = 'testtopic2'),
p AS (SELECT *, CASE WHEN v <> '' AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok
      FROM m)
SELECT "partition", "offset",
       CASE WHEN ok THEN json_extract_string(v, '$.name') END AS name,
       CASE WHEN ok THEN json_extract_string(v, '$.age') END AS age,
       CASE WHEN ok THEN json_extract_string(v, '$.sex') END AS sex
FROM p"""

CORRUPT_TRADE_MESSAGES_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS raw
  FROM topic_log WHERE topic = 'tradeDetail')
SELECT "partition", "offset", "timestamp",
       CASE WHEN raw IS NULL THEN 'null' WHEN raw = '' THEN 'empty' ELSE 'malformed' END AS reason,
       raw
FROM m
WHERE raw IS NULL OR raw = ''
   OR NOT CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END"""

MESSAGE_CHUNKS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset",
         row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rk,
         count(*) OVER (PARTITION BY topic, "partition") AS n
  FROM topic_log)
SELECT topic, "partition", "offset", CAST((rk - 1) // 10 AS BIGINT) AS chunk_no,
       ((rk - 1) // 10) < (n // 10) AS complete
FROM r"""

_TOPIC_COLUMNS_SQL = 'key, value, topic, "partition", "offset", "timestamp", timestampType'

TOPIC_READ_SQL = f"SELECT {_TOPIC_COLUMNS_SQL} FROM topic_log WHERE topic = 'tradeDetail'"

TOPICS_READ_SQL = (f"SELECT {_TOPIC_COLUMNS_SQL} FROM topic_log "
                   "WHERE topic IN ('tradeDetail', 'testtopic')")

TOPIC_PATTERN_READ_SQL = (f"SELECT {_TOPIC_COLUMNS_SQL} FROM topic_log "
                          "WHERE regexp_full_match(topic, 'trad.*Detail')")

TOPIC_READ_WITH_HEADERS_SQL = (f"SELECT {_TOPIC_COLUMNS_SQL}, headers FROM topic_log "
                               "WHERE topic = 'tradeDetail'")

TRADE_MESSAGE_DEDUP_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v
  FROM topic_log WHERE topic = 'tradeDetail'),
o AS (
  SELECT *, CASE WHEN v <> '' AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok
  FROM m),
p AS (
  SELECT *, CASE WHEN ok THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id
  FROM o)
SELECT id,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*) AS deliveries
FROM p WHERE id IS NOT NULL GROUP BY id"""
