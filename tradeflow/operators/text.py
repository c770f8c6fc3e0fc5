"""Text operators: filters, needle counts, tokens and word counts.

Tokens are the pieces between single spaces, so case, punctuation, tabs and
empty tokens are kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tradeflow.functions.text import capitalize_words, tokens


def lines_with_needle(lines: DataFrame, needle: str = "a") -> DataFrame:
    """Lines containing ``needle`` as a case-sensitive literal substring."""
    return lines.where(F.col("value").contains(F.lit(needle)))


def line_needle_counts(lines: DataFrame, needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """Number of lines containing each needle, all needles in one pass."""
    counts = lines.agg(*[
        F.count_if(F.col("value").contains(F.lit(n))).alias(f"_c{i}")
        for i, n in enumerate(needles)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"_c{i}").alias("lines"))
        for i, n in enumerate(needles)])))


def line_tokens(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return lines.select(id_col, F.posexplode(tokens("value")).alias("_p", "token")) \
        .select(id_col, (F.col("_p") + 1).cast("int").alias("pos"), "token")


def words(lines: DataFrame, *carry: str) -> DataFrame:
    """One row per token occurrence, column ``word``."""
    return lines.select(*carry, F.explode(tokens("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token; works on a stream (complete or
    update mode) as on a table."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_second(lines: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Counts within each whole second of arrival, nothing carried over."""
    return (lines.select(F.date_trunc("second", F.col(time_col)).alias("batch_start"),
                         F.explode(tokens("value")).alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))


def sorted_pairs(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Every token paired with 1, sorted by token in code-point order
    (a distributed range sort; duplicates kept).

    Equal words are ordered by a hash of their position, so the range
    partitioner can split a very frequent word over several tasks instead of
    sending all its occurrences to one.
    """
    occ = lines.select(id_col, F.posexplode(tokens("value")).alias("_p", "word"))
    return (occ.orderBy("word", F.xxhash64(id_col, "_p"))
            .select("word", F.lit(1).alias("one")))


def capitalized_lines(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Every line with its words capitalised."""
    return lines.select(id_col, capitalize_words("value").alias("capitalized"))


def file_lines(lines: DataFrame, source: str | None = None) -> DataFrame:
    """Lines of one file in line order.  Without ``source``, the file of the
    line with the smallest ``line_id`` (found by a scalar subquery)."""
    if source is None:
        chosen = lines.select(F.min_by("source", "line_id")).scalar()
    else:
        chosen = F.lit(source)
    return (lines.where(F.col("source") == chosen)
            .select("line_no", "value").orderBy("line_no"))
