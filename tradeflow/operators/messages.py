"""Message operators: parse feed records, set aside corrupt ones, chunk and
de-duplicate deliveries.

Values are parsed as UTF-8 JSON with case-sensitive field names; missing
fields give NULL and extra fields are ignored.  Money is read as an exact
decimal from bare or quoted numbers, ids through text, and times only in the
feed's layouts.  A null, empty or malformed value gives NULL in every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tradeflow.functions.money import exact_money
from tradeflow.functions.times import strict_date, strict_timestamp_ntz
from tradeflow.operators.ranking import DEFAULT_BUCKET_SPAN, sequence_numbers

CORRUPT = "_corrupt_record"

# Field kinds of each feed, in message order.
TRADE_FIELDS = [
    ("id", "bigint"), ("securityId", "string"), ("investorId", "string"),
    ("tradeUnit", "string"), ("counterpartyInvestorId", "string"),
    ("counterpartyTradeUnit", "string"), ("tradePrice", "money"),
    ("tradeVolume", "money"), ("tradeType", "string"),
    ("tradeTime", "timestamp_ntz"), ("tradedate", "date"),
]
STOCK_BOOK_FIELDS = [
    ("securityId", "string"), ("investorId", "string"),
    ("stockBookUnit", "string"), ("remainingBalance", "money"),
    ("remainingBalanceBefore", "money"), ("transactionFlag", "string"),
    ("bookdate", "date"),
]
CARD_PAYMENT_FIELDS = [
    ("transaction_id", "string"), ("transaction_card_type", "string"),
    ("transaction_amount", "money"), ("transaction_datetime", "timestamp_ntz"),
]
PERSON_FIELDS = [("name", "string"), ("age", "string"), ("sex", "string")]

# A variant keeps every digit of a bare number, which a string would not, and
# quoted text as it is, which a decimal would not.
_READ_TYPE = {"string": T.StringType(), "bigint": T.StringType(),
              "money": T.VariantType(), "timestamp_ntz": T.StringType(),
              "date": T.StringType()}


def _convert(kind: str, c: Column) -> Column:
    if kind == "string":
        return c
    if kind == "bigint":
        return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))
    if kind == "money":
        return exact_money(c.cast("string"))
    if kind == "timestamp_ntz":
        return strict_timestamp_ntz(c)
    if kind == "date":
        return strict_date(c)
    raise ValueError(kind)


def corrupt_reason(value: Column) -> Column:
    """'null', 'empty' or 'malformed' for a value that is not one whole JSON
    object in UTF-8, else NULL.

    A field that fails its type does not make the record malformed.  The JSON
    functions stop reading after the first value, so the text is set between
    brackets, and between braces: anything after the object then breaks the
    one or the other.  They also accept single quotes around names, so texts with
    single quotes go through a strict parse.
    """
    text = value.cast("string")
    whole = (F.is_valid_utf8(text) & text.rlike(r"^\s*\{")
             & F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(F.lit(1))
             & F.json_object_keys(F.concat(F.lit('{"w":'), text, F.lit("}"))).eqNullSafe(F.array(F.lit("w"))))
    strict = F.from_json(text, f"{CORRUPT} string", {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})
    whole &= ~text.contains("'") | strict[CORRUPT].isNull()
    return (F.when(text.isNull(), F.lit("null"))
            .when(text == "", F.lit("empty"))
            .when(~whole, F.lit("malformed")))


def parse_fields(records: DataFrame, fields: list[tuple[str, str]],
                 keep: list[str]) -> DataFrame:
    """Parse ``value`` of topic records into typed ``fields``.

    Returns ``keep`` columns, the fields, ``corrupt_reason`` and
    ``corrupt_record`` (the raw text of a corrupt value).
    """
    schema = T.StructType(
        [T.StructField(n, _READ_TYPE[k]) for n, k in fields]
        + [T.StructField(CORRUPT, T.StringType())])
    text = F.col("value").cast("string")
    record = F.from_json(text, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    # Spark moves later filters below a projection, and would parse again in
    # them; it does not move them below a generator.
    parsed = records.select(*keep, F.inline(F.array(F.struct(
        text.alias("_text"), record.alias("_r"), corrupt_reason(text).alias("corrupt_reason")))))
    ok = F.col("corrupt_reason").isNull()
    return parsed.select(
        *keep,
        *[F.when(ok, _convert(k, F.col(f"_r.{n}"))).alias(n) for n, k in fields],
        "corrupt_reason",
        F.when(~ok, F.col("_text")).alias("corrupt_record"))


def parse_trade_messages(records: DataFrame,
                         keep: tuple[str, ...] = ("partition", "offset", "timestamp")
                         ) -> DataFrame:
    """Trade messages as typed trades beside ``keep`` record columns."""
    return parse_fields(records, TRADE_FIELDS, list(keep))


def parse_stock_book_messages(records: DataFrame,
                              keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Position messages as typed stock book rows."""
    return parse_fields(records, STOCK_BOOK_FIELDS, list(keep))


def parse_card_payments(records: DataFrame,
                        keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Card payment messages as typed payment rows."""
    return parse_fields(records, CARD_PAYMENT_FIELDS, list(keep))


def parse_people(records: DataFrame,
                 keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Person messages as name, age and sex text."""
    return parse_fields(records, PERSON_FIELDS, list(keep))


def corrupt_messages(records: DataFrame) -> DataFrame:
    """Records whose value is not a readable JSON object, with the reason
    and the raw text (NULL for a NULL value)."""
    return (records
            .select("partition", "offset", "timestamp", F.inline(F.array(F.struct(
                corrupt_reason(F.col("value")).alias("reason"), F.col("value").cast("string").alias("raw")))))
            .where(F.col("reason").isNotNull()))


def message_chunks(records: DataFrame, size: int = 10,
                   bucket_span: int = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Consecutive chunks of ``size`` messages per topic partition, in
    offset order; ``complete`` is false for a shorter last chunk.

    Offset gaps do not matter, only order.  Ranking is exact and never puts
    a whole topic partition into one task.
    """
    if size < 1:
        raise ValueError("size must be positive")
    ranked = sequence_numbers(
        records.select("topic", "partition", "offset"),
        group_cols=["topic", "partition"], order_cols=["offset"],
        bucket_cols=[F.floor(F.col("offset") / F.lit(bucket_span))],
        name="_rank", total_name="_total")
    chunk = F.floor((F.col("_rank") - 1) / F.lit(size)).cast("long")
    return ranked.select(
        "topic", "partition", "offset",
        chunk.alias("chunk_no"),
        (chunk < F.floor(F.col("_total") / F.lit(size))).alias("complete"))


def first_deliveries(trades: DataFrame) -> DataFrame:
    """One row per trade id: the earliest delivery by broker time (then
    lower partition, lower offset) and how many deliveries the id had.

    The aggregate is partial on the map side, so retries of a hot id are
    combined before the shuffle.  Messages without an id are left out.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (trades.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
            .select("id",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"),
                    "deliveries"))


def late_messages(trades: DataFrame, exchange_zone: str, min_delay_seconds: int) -> DataFrame:
    """Trade messages whose broker time is ``min_delay_seconds`` or more after
    their trade time, a wall clock in ``exchange_zone``.

    ``delay_seconds`` counts whole seconds.  Messages without a trade time, or
    with one after the broker time, are left out.
    """
    traded = F.concat(F.col("tradeTime").cast("string"), F.lit(f" {exchange_zone}")).cast("timestamp")
    delay = F.timestamp_diff("SECOND", traded, F.col("timestamp"))
    return (trades.where((traded <= F.col("timestamp")) & (delay >= min_delay_seconds))
            .select("partition", "offset", "id", "tradeTime", "timestamp", delay.alias("delay_seconds")))


def first_arrivals(trades: DataFrame) -> DataFrame:
    """On a stream: each trade id once, the first delivery to arrive.

    The seen ids are kept in the state store, so an id is emitted exactly
    once however often the producer retries it.  Arrival order can differ
    from broker-time order for late deliveries; :func:`first_deliveries`
    gives the earliest by broker time instead.
    """
    return trades.where(F.col("id").isNotNull()).dropDuplicates(["id"])
