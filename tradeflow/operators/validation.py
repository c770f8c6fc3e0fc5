"""Table rules: conform raw load lines, enforce primary keys, assign ids.

The stored tables do not enforce their column rules, so loads are checked
here before anything is appended: codes are stored without pad spaces and
within their lengths, money fits ``decimal(17,2)`` exactly, times and dates
are real and in the feed's layouts, and trade ids are unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tradeflow.functions.codes import rtrim_spaces
from tradeflow.functions.money import money_text_valid
from tradeflow.functions.times import strict_date, strict_timestamp_ntz
from tradeflow.operators.ranking import DEFAULT_BUCKET_SPAN, sequence_numbers
from tradeflow.schemas import (MONEY, STOCK_BOOK_CODES, STOCK_BOOK_COLUMNS,
                               STOCK_BOOK_KEY, TRADE_CODE_LENGTHS, TRADE_COLUMNS)

# Order in which a load line's columns are checked; a reject names the first.
CHECK_ORDER = ["id", "securityId", "investorId", "tradeUnit",
               "counterpartyInvestorId", "counterpartyTradeUnit", "tradePrice",
               "tradeVolume", "tradeType", "tradeTime", "tradedate"]
CODE_DEFAULT = " "
MONEY_DEFAULT = "0.00"


def _code(raw: Column, max_len: int) -> tuple[Column, Column]:
    value = F.when(raw.isNull(), F.lit(CODE_DEFAULT)).otherwise(rtrim_spaces(raw))
    return value, F.length(value) <= max_len


def _money(raw: Column) -> tuple[Column, Column]:
    text = F.trim(raw)
    ok = raw.isNull() | F.coalesce(money_text_valid(text), F.lit(False))
    value = F.when(raw.isNull(), F.lit(MONEY_DEFAULT).cast(MONEY)) \
        .otherwise(text.try_cast(MONEY))
    return F.when(ok, value), ok


def _time(raw: Column, parse) -> tuple[Column, Column]:
    absent = raw.isNull() | (raw == "None")
    parsed = parse(raw)
    return F.when(~absent, parsed), absent | parsed.isNotNull()


def check_trade_loads(loads: DataFrame, trade_ids: DataFrame) -> DataFrame:
    """Every load line with its typed values and ``reason``: the first
    column whose rule fails, NULL for an accepted line.

    ``trade_ids`` is the ``id`` column of the trade table.  Only the load's
    explicit ids are looked up there: the table side is reduced by a semi
    join on those ids before it meets the load lines.
    """
    raw_id = F.col("id")
    has_id = raw_id.isNotNull() & (raw_id != "")
    id_value = F.when(has_id & raw_id.rlike(r"^[0-9]+\z"), raw_id.try_cast("bigint"))
    lines = loads.withColumn("_id", id_value).withColumn("_has_id", has_id)

    # Only lines with an explicit id meet the id checks; the others (most
    # lines) skip the joins instead of hashing their NULL ids to one task.
    with_id = lines.where(F.col("_id").isNotNull())
    explicit = with_id.select("_id")
    held = explicit.groupBy("_id").agg(F.count(F.lit(1)).alias("_holders"))
    in_table = (trade_ids.select(F.col("id").alias("_id"))
                .join(explicit.distinct(), "_id", "left_semi").distinct()
                .withColumn("_in_table", F.lit(True)))
    lines = (with_id.join(held, "_id", "left").join(in_table, "_id", "left")
             .unionByName(lines.where(F.col("_id").isNull())
                          .withColumns({"_holders": F.lit(None).cast("long"),
                                        "_in_table": F.lit(None).cast("boolean")})))
    id_ok = ~F.col("_has_id") | (
        F.col("_id").isNotNull() & F.col("_in_table").isNull()
        & (F.col("_holders") == 1))

    typed: dict[str, Column] = {"id": F.col("_id")}
    ok: dict[str, Column] = {"id": id_ok}
    for c, n in TRADE_CODE_LENGTHS.items():
        typed[c], ok[c] = _code(F.col(c), n)
    for c in ("tradePrice", "tradeVolume"):
        typed[c], ok[c] = _money(F.col(c))
    typed["tradeTime"], ok["tradeTime"] = _time(F.col("tradeTime"), strict_timestamp_ntz)
    typed["tradedate"], ok["tradedate"] = _time(F.col("tradedate"), strict_date)

    reason = F.coalesce(*[F.when(~F.coalesce(ok[c], F.lit(False)), F.lit(c))
                          for c in CHECK_ORDER])
    return lines.select("load_line", "source_file", "line_no",
                        *[typed[c].alias(c) for c in TRADE_COLUMNS],
                        reason.alias("reason"))


def check_trade_messages(trades: DataFrame) -> DataFrame:
    """Parsed trade messages with trimmed codes and ``reason``: why the trade table
    can't hold one, NULL for an accepted message.

    The reason is that of an unreadable value, else the first column, in table order,
    that is absent or too long.  Only times and dates may be absent.
    """
    typed = {c: rtrim_spaces(c) if c in TRADE_CODE_LENGTHS else F.col(c) for c in TRADE_COLUMNS}
    bad = [F.when(typed[c].isNull() | (F.length(typed[c]) > TRADE_CODE_LENGTHS[c]) if c in TRADE_CODE_LENGTHS
                  else typed[c].isNull(), F.lit(c))
           for c in TRADE_COLUMNS if c not in ("tradeTime", "tradedate")]
    others = [c for c in trades.columns if c not in TRADE_COLUMNS]
    return trades.select(*others, *[v.alias(c) for c, v in typed.items()], F.coalesce("corrupt_reason", *bad).alias("reason"))


def accepted_loads(checked: DataFrame) -> DataFrame:
    """Checked load lines that pass every rule, typed."""
    return checked.where(F.col("reason").isNull()).select("load_line", *TRADE_COLUMNS)


def rejected_loads(checked: DataFrame) -> DataFrame:
    """Checked load lines that fail, with the first failing column."""
    return checked.where(F.col("reason").isNotNull()).select(
        "load_line", "source_file", "line_no", "reason")


def line_order_numbers(lines: DataFrame, name: str = "k",
                       bucket_span: int = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Number lines 1, 2, ... in (source_file, line_no, load_line) order,
    exactly, without sending all lines or a whole file to one task."""
    return sequence_numbers(
        lines, group_cols=[], order_cols=["source_file", "line_no", "load_line"],
        bucket_cols=[F.col("source_file"),
                     F.floor(F.col("line_no") / F.lit(bucket_span))],
        name=name)


def max_trade_id(trade_ids: DataFrame) -> Column:
    """Largest stored trade id as a scalar subquery (0 for an empty table)."""
    return trade_ids.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def assign_new_ids(lines: DataFrame, start_after: Column, name: str = "new_id") -> DataFrame:
    """Contiguous new ids after ``start_after`` in line order."""
    numbered = line_order_numbers(lines, "_k")
    return numbered.withColumn(name, start_after + F.col("_k")).drop("_k")


def loads_with_ids(checked: DataFrame, trade_ids: DataFrame) -> DataFrame:
    """Accepted lines with their trade id: explicit ids kept, the others
    numbered after the largest stored or explicit id, in line order."""
    accepted = checked.where(F.col("reason").isNull())
    top = F.greatest(
        max_trade_id(trade_ids),
        accepted.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar())
    explicit = accepted.where(F.col("id").isNotNull())
    implicit = assign_new_ids(accepted.where(F.col("id").isNull()), top, "_new") \
        .withColumn("id", F.col("_new")).drop("_new")
    return explicit.unionByName(implicit).select("load_line", *TRADE_COLUMNS)


def trade_id_violations(trades: DataFrame) -> DataFrame:
    """Ids held by more than one row, with the number of rows and of
    distinct rows (all eleven columns, NULLs equal).

    Both counts aggregate partially before their shuffle, so exact repeats
    collapse map-side and an id held by very many rows never reaches one
    task as raw rows.
    """
    return (trades.select(*TRADE_COLUMNS)
            .groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("id").agg(F.sum("_n").alias("rows"),
                               F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def trimmed_positions(book: DataFrame) -> DataFrame:
    """Stock book rows with trailing pad spaces removed from the codes."""
    return book.select(*[rtrim_spaces(c).alias(c) if c in STOCK_BOOK_CODES else F.col(c)
                         for c in STOCK_BOOK_COLUMNS])


def position_groups(book: DataFrame) -> DataFrame:
    """Per trimmed key: rows, distinct rows and the values of a key whose
    rows all agree.  Both levels aggregate partially before shuffling, so a
    key held by very many rows is combined map-side."""
    distinct = (trimmed_positions(book)
                .groupBy(*STOCK_BOOK_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    others = [c for c in STOCK_BOOK_COLUMNS if c not in STOCK_BOOK_KEY]
    return distinct.groupBy(*STOCK_BOOK_KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        *[F.first(c).alias(c) for c in others])


def position_key_violations(book: DataFrame) -> DataFrame:
    """Keys held by more than one row; ``distinct_rows`` = 1 means repeats."""
    return (position_groups(book).where(F.col("rows") > 1)
            .select(*STOCK_BOOK_KEY, "rows", "distinct_rows"))


def loadable_positions(book: DataFrame) -> DataFrame:
    """One row per key whose rows agree after trimming; conflicting keys
    (rows that still differ) are left out entirely."""
    return (position_groups(book).where(F.col("distinct_rows") == 1)
            .select(*STOCK_BOOK_COLUMNS))


def conflicting_positions(book: DataFrame) -> DataFrame:
    """Every trimmed row of a conflicting key, for quarantine."""
    bad = position_groups(book).where(F.col("distinct_rows") > 1).select(*STOCK_BOOK_KEY)
    return trimmed_positions(book).join(bad, STOCK_BOOK_KEY, "left_semi")


def position_flag_mismatches(book: DataFrame) -> DataFrame:
    """Rows whose rise/fall flag contradicts their balances: 'B' expected
    for a rise, 'S' for a fall, no flag when equal."""
    after, before = F.col("remainingBalance"), F.col("remainingBalanceBefore")
    expected = F.when(after > before, F.lit("B")).when(after < before, F.lit("S"))
    flag = rtrim_spaces("transactionFlag")
    wrong = F.when(expected.isNull(), flag != "").otherwise(
        ~flag.eqNullSafe(expected))
    return (book.select(*STOCK_BOOK_KEY, "transactionFlag", expected.alias("expected"),
                        wrong.alias("_wrong"))
            .where(F.col("_wrong")).drop("_wrong"))
