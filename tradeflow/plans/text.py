"""Jobs over stored text lines and the score file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.functions.ratio import safe_average as _safe_average
from tradeflow.operators import text as X
from tradeflow.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored text lines."""
    return read_table(spark, tables_dir, "text_lines")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every stored line with its position."""
    return X.line_tokens(lines(spark, tables_dir))


def capitalize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line with each word's first letter upper-cased."""
    return X.capitalized_lines(lines(spark, tables_dir))


def lines_with_needle(spark: SparkSession, tables_dir: str, needle: str = "a") -> DataFrame:
    """Stored lines containing ``needle`` literally."""
    return X.lines_with_needle(lines(spark, tables_dir), needle).select("line_id", "value")


def line_needle_counts(spark: SparkSession, tables_dir: str,
                       needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Number of stored lines containing each needle, in one pass."""
    return X.line_needle_counts(lines(spark, tables_dir), needles)


def sorted_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence paired with 1, sorted by token."""
    return X.sorted_pairs(lines(spark, tables_dir))


def word_count_per_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts within each one-second arrival batch."""
    return X.word_count_per_second(lines(spark, tables_dir))


def text_file_read(spark: SparkSession, tables_dir: str,
                   source: str | None = None) -> DataFrame:
    """Lines of one stored file in line order."""
    return X.file_lines(lines(spark, tables_dir), source)


def safe_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average score per person for every score row, 0.0 when undefined."""
    scores = read_table(spark, tables_dir, "scores")
    return scores.select("id", _safe_average("total_score", "total_people").alias("avg_score"))


# What the jobs above return, stated in SQL over the stored tables (DuckDB).
_TOKENS_SQL = """
  SELECT line_id, arrived_at, CAST(i AS INTEGER) AS pos, parts[i] AS token
  FROM (SELECT line_id, arrived_at, string_split(value, ' ') AS parts FROM text_lines) s,
       range(1, len(parts) + 1) AS r(i)"""

LINE_TOKENS_SQL = f"SELECT line_id, pos, token FROM ({_TOKENS_SQL}) t"

LINES_WITH_NEEDLE_SQL = """
SELECT line_id, value FROM text_lines WHERE contains(value, 'a')"""

LINE_NEEDLE_COUNTS_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS lines FROM text_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(value, 'b')) FROM text_lines"""

SORTED_PAIRS_SQL = f"SELECT token AS word, 1 AS one FROM ({_TOKENS_SQL}) t ORDER BY word"

WORD_COUNT_PER_TRIGGER_SQL = f"""
SELECT date_trunc('second', arrived_at) AS batch_start, token AS word, count(*) AS count
FROM ({_TOKENS_SQL}) t GROUP BY ALL"""

STREAMING_WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS count FROM ({_TOKENS_SQL}) t GROUP BY token"""

LINE_STREAM_READ_SQL = "SELECT value FROM text_lines"

TEXT_FILE_READ_SQL = """
SELECT line_no, value FROM text_lines
WHERE source = (SELECT arg_min(source, line_id) FROM text_lines) ORDER BY line_no"""

SAFE_AVERAGE_SQL = r"""
SELECT id,
  CASE WHEN regexp_full_match(trim(total_score, ' '), '[+-]?[0-9]+')
        AND regexp_full_match(trim(total_people, ' '), '[+-]?[0-9]+')
        AND CAST(trim(total_people, ' ') AS DOUBLE) <> 0
       THEN CAST(trim(total_score, ' ') AS DOUBLE) / CAST(trim(total_people, ' ') AS DOUBLE)
       ELSE 0.0 END AS avg_score
FROM scores"""
