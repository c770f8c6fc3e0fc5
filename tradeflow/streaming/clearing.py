"""The clearing job: trade stream in, book detail, legs and totals out.

Detail and legs come from one read of the trade stream: each micro-batch is
parsed and enriched once, kept in memory, and written to the ``bookDetail``
and ``clearDetail`` topics.  The unit map is loaded for every batch, so map
writes apply from the next batch on without a restart, and a map that
cannot be read fails the batch (it is retried from the checkpoint) instead
of publishing wrong units.

Security totals are all-time running sums kept in the checkpointed state
store (they never expire) and published on every change to ``bookSum``.
Both queries start together, each with its own checkpoint
(:func:`start_clearing`).  :func:`start_single_read_clearing` instead feeds
all three outputs from one query, carrying the totals from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.jsonenc import json_value
from tradeflow.operators.clearing import clearing_legs, enrich_trades
from tradeflow.operators.messages import corrupt_messages, parse_trade_messages
from tradeflow.operators.totals import amount_by_card_type, volume_by_security
from tradeflow.schemas import (BOOK_DETAIL_TOPIC, BOOK_SUM_TOPIC, CARD_TOTALS_TOPIC,
                               CLEAR_DETAIL_TOPIC, ENRICHED, ENRICHED_COLUMNS,
                               LEG_COLUMNS)
from tradeflow.sinks.tables import path_exists
from tradeflow.sinks.topics import encode_messages, latest_per_key, publish, read_published
from tradeflow.streaming.runner import start_batches, write_batch

DETAIL_COLUMNS = ["partition", "offset"] + ENRICHED_COLUMNS
LEG_OUTPUT_COLUMNS = ["partition", "offset", "side"] + LEG_COLUMNS[:-2] + [
    "timestamp", "bookUnit", "clearNet"]

_POSITION = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
DETAIL_SCHEMA = T.StructType(_POSITION + ENRICHED.fields)
LEG_SCHEMA = T.StructType(
    _POSITION + [T.StructField("side", T.StringType())]
    + [ENRICHED[c] for c in LEG_COLUMNS[:-2]]
    + [ENRICHED["timestamp"], ENRICHED["bookUnit"], ENRICHED["clearNet"]])


def book_detail(records: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Enriched trade per trade message (batch or one micro-batch)."""
    trades = parse_trade_messages(records)
    return enrich_trades(trades, unit_map).select(*DETAIL_COLUMNS)


def book_detail_messages(detail: DataFrame) -> DataFrame:
    """Keyed ``bookDetail`` messages: key the trade id, value the fifteen
    enriched fields as JSON with nulls written."""
    return encode_messages(detail, json_value(*ENRICHED_COLUMNS),
                           key=F.col("id").cast("string"),
                           keep=("partition", "offset"))


def detail_legs(detail: DataFrame) -> DataFrame:
    """Both signed legs of each enriched message."""
    return clearing_legs(detail, carry=("partition", "offset", "timestamp")) \
        .select(*LEG_OUTPUT_COLUMNS)


def leg_messages(legs: DataFrame) -> DataFrame:
    """Keyed ``clearDetail`` messages: key the trade id, value the leg."""
    return encode_messages(
        legs, json_value(*[c for c in LEG_OUTPUT_COLUMNS if c not in ("partition", "offset")]),
        key=F.col("id").cast("string"), keep=("partition", "offset"))


def totals_messages(totals: DataFrame, group: str, constant_key: str | None = None) -> DataFrame:
    """Totals keyed by their group, value JSON {group, total}.

    Keying by group spreads totals over the topic's partitions and lets a
    compacted topic keep the latest total per group; ``constant_key`` sends
    every total under one key instead (one partition, strict order).
    """
    key = F.col(group) if constant_key is None else F.lit(constant_key)
    return encode_messages(totals, json_value(group, "total_transaction_amount"), key=key)


def start_detail(records: DataFrame, load_map: Callable[[], DataFrame],
                 checkpoint: str, *, servers: str | None = None,
                 log_dir: str | None = None, detail_dir: str | None = None,
                 legs_dir: str | None = None,
                 with_detail: bool = True, with_legs: bool = True,
                 quarantine_dir: str | None = None,
                 trigger: str | None = "available_now") -> StreamingQuery:
    """Detail and legs from one read of the trade records stream.

    With ``quarantine_dir`` the batch's unreadable messages are also written
    there with their reason; the detail and legs still carry them as rows
    of NULL fields, so the clearing outputs do not depend on the quarantine.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if quarantine_dir:
            write_batch(corrupt_messages(batch), quarantine_dir, batch_id)
        detail = book_detail(batch, load_map()).persist()
        try:
            if with_detail:
                publish(book_detail_messages(detail), BOOK_DETAIL_TOPIC,
                        servers=servers, log_dir=log_dir, batch_id=batch_id)
            if detail_dir:
                write_batch(detail, detail_dir, batch_id)
            if with_legs:
                legs = detail_legs(detail)
                publish(leg_messages(legs), CLEAR_DETAIL_TOPIC,
                        servers=servers, log_dir=log_dir, batch_id=batch_id)
                if legs_dir:
                    write_batch(legs, legs_dir, batch_id)
        finally:
            detail.unpersist()

    return start_batches(records, handle, checkpoint, trigger=trigger)


def start_running_totals(totals: DataFrame, group: str, topic: str, checkpoint: str, *,
                         servers: str | None = None, log_dir: str | None = None,
                         totals_dir: str | None = None,
                         trigger: str | None = "available_now") -> StreamingQuery:
    """Publish every changed running total (update mode) to ``topic``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish(totals_messages(batch, group), topic, servers=servers,
                    log_dir=log_dir, batch_id=batch_id)
            if totals_dir:
                write_batch(batch, totals_dir, batch_id)
        finally:
            batch.unpersist()

    return start_batches(totals, handle, checkpoint, mode="update", trigger=trigger)


def start_security_totals(records: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """All-time traded volume per security from the trade records stream."""
    totals = volume_by_security(parse_trade_messages(records))
    return start_running_totals(totals, "securityId", BOOK_SUM_TOPIC, checkpoint, **kw)


def start_card_totals(payments: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """All-time payment amount per card type from a parsed payment stream."""
    return start_running_totals(amount_by_card_type(payments), "transaction_card_type",
                                CARD_TOTALS_TOPIC, checkpoint, **kw)


def start_clearing(records_for_detail: DataFrame, records_for_totals: DataFrame,
                   load_map: Callable[[], DataFrame], checkpoint_root: str, *,
                   servers: str | None = None, log_dir: str | None = None,
                   out_dir: str | None = None,
                   trigger: str | None = "available_now") -> dict[str, StreamingQuery]:
    """Start detail+legs and security totals together; returns both queries.

    Pass the same topic read twice (a streaming DataFrame can feed only one
    query); each query keeps its own offsets in its own checkpoint.
    """
    root = checkpoint_root.rstrip("/")
    detail = start_detail(
        records_for_detail, load_map, f"{root}/detail", servers=servers,
        log_dir=log_dir,
        detail_dir=f"{out_dir}/detail" if out_dir else None,
        legs_dir=f"{out_dir}/legs" if out_dir else None, trigger=trigger)
    totals = start_security_totals(
        records_for_totals, f"{root}/totals", servers=servers, log_dir=log_dir,
        totals_dir=f"{out_dir}/totals" if out_dir else None, trigger=trigger)
    return {"detail": detail, "totals": totals}


SINGLE_READ_OUTPUTS = (BOOK_DETAIL_TOPIC, CLEAR_DETAIL_TOPIC, BOOK_SUM_TOPIC)


def start_single_read_clearing(records: DataFrame, load_map: Callable[[], DataFrame],
                               checkpoint: str, out_dir: str, *, servers: str | None = None,
                               trigger: str | None = "available_now") -> StreamingQuery:
    """Detail, legs and security totals from one read of the trade stream.

    One query reads the stream; each micro-batch is parsed and enriched
    once and published to three topics (``bookDetail``, ``clearDetail`` and
    ``bookSum``): on Kafka with ``servers``, else as stored logs below
    ``out_dir``, where a replayed batch overwrites rather than repeats.
    Running totals (one row per security) are carried from each batch to the
    next in two folders ``<out_dir>/totals/slot=<0 or 1>`` that take turns, so
    a batch that is replayed still finds the totals before it.  ``bookSum``
    receives the totals that changed in the batch.
    """
    out = out_dir.rstrip("/")
    spark = records.sparkSession
    to_topic = {"servers": servers, "log_dir": out}

    def handle(batch: DataFrame, batch_id: int) -> None:
        detail = book_detail(batch, load_map()).persist()
        try:
            publish(book_detail_messages(detail), BOOK_DETAIL_TOPIC, batch_id=batch_id, **to_topic)
            publish(leg_messages(detail_legs(detail)), CLEAR_DETAIL_TOPIC, batch_id=batch_id, **to_topic)
            moved = detail.groupBy("securityId").agg(
                F.sum("tradeVolume").alias("total_transaction_amount"))
            changed = moved.select("securityId")
            if batch_id > 0:
                prev = spark.read.parquet(f"{out}/totals/slot={(batch_id - 1) % 2}")
                moved = (prev.unionByName(moved).groupBy("securityId")
                         .agg(F.sum("total_transaction_amount")
                              .cast("decimal(27,2)").alias("total_transaction_amount")))
            totals = moved.persist()
            try:
                totals.write.mode("overwrite").parquet(f"{out}/totals/slot={batch_id % 2}")
                touched = totals.join(
                    changed, totals["securityId"].eqNullSafe(changed["securityId"]),
                    "left_semi")
                publish(totals_messages(touched, "securityId"), BOOK_SUM_TOPIC, batch_id=batch_id, **to_topic)
            finally:
                totals.unpersist()
        finally:
            detail.unpersist()

    return start_batches(records, handle, checkpoint, trigger=trigger)


RECORD_SCHEMA = T.StructType(
    [T.StructField("output", T.StringType())] + _POSITION + [T.StructField("side", T.StringType())]
    + [ENRICHED[c] for c in ("id", "securityId", "investorId", "bookUnit", "tradeVolume", "clearNet")]
    + [T.StructField("total_transaction_amount", T.DecimalType(27, 2))])


def published_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the three topics of :func:`start_single_read_clearing` hold, read back
    from their stored logs, one row per record.

    ``bookSum`` counts as a compacted topic: the last total of each security.
    Columns that an output does not have are NULL.
    """
    def read(topic: str) -> DataFrame | None:
        if not path_exists(spark, f"{out_dir.rstrip('/')}/{topic}"):
            return None
        log = read_published(spark, out_dir, topic)
        if topic == BOOK_SUM_TOPIC:
            log = latest_per_key(log, ["key"])
        value = T.StructType([f for f in RECORD_SCHEMA if f.name not in log.columns + ["output"]])
        log = log.withColumn("_v", F.from_json("value", value)).withColumn("output", F.lit(topic))
        return log.select(*[(F.col(c) if c in log.columns else F.col(f"_v.{c}")).alias(c)
                            for c in RECORD_SCHEMA.fieldNames()])

    found = [part for part in map(read, SINGLE_READ_OUTPUTS) if part is not None]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], RECORD_SCHEMA))


def first_delivery_schema(values: tuple[str, ...]) -> T.StructType:
    """What :func:`start_first_deliveries` writes for these trade columns."""
    first = [T.StructField("timestamp", T.TimestampType()), *_POSITION, *[ENRICHED[c] for c in values]]
    return T.StructType([T.StructField("id", T.LongType()), T.StructField("first", T.StructType(first)),
                         T.StructField("deliveries", T.LongType())])


def start_first_deliveries(records: DataFrame, out_dir: str, checkpoint: str,
                           values: tuple[str, ...] = ("securityId", "tradeVolume"), *,
                           trigger: str | None = "available_now") -> StreamingQuery:
    """Per trade id, the earliest delivery so far (by broker time, then
    partition, then offset) with the trade columns ``values``, and the number
    of deliveries, kept in the checkpointed state store.

    Every change is written to ``<out_dir>/batch=<id>``; the latest row per
    id across batches is the current state.  Messages without an id share one
    row of state, which is not written.
    """
    parsed = parse_trade_messages(records)
    state = (parsed.groupBy("id")
             .agg(F.min(F.struct("timestamp", "partition", "offset", *values)).alias("first"),
                  F.count(F.lit(1)).alias("deliveries")))
    return start_batches(state, lambda b, i: write_batch(b.where("id is not null"), out_dir, i), checkpoint,
                         mode="update", trigger=trigger)
