"""Streaming jobs over the stored message log and text lines.

Each job starts a Structured Streaming query on the stored log (its files
are the stream, read from the earliest record), runs it until everything
available is processed, and returns the final result read back from the
query's output.  The query's checkpoint and outputs live in ``run_folder``, by
default a fresh folder below ``spark.checkpoint.dir``.  Calling a job again with
the folder of an earlier call resumes it: only records that arrived since are
processed, and the result covers all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tradeflow.operators import messages as M
from tradeflow.operators.lookup import TRADE_SIDES, units_as_of
from tradeflow.operators.prices import value_messages
from tradeflow.operators.ranking import DEFAULT_BUCKET_SPAN, sequence_numbers
from tradeflow.operators.sessions import trade_sessions
from tradeflow.operators.totals import daily_amount_by_card_type
from tradeflow.plans.clearing import trades, unit_map
from tradeflow.schemas import CARD_TOPIC, STOCK_BOOK_TOPIC, TRADE, TRADE_COLUMNS, TRADE_TOPIC
from tradeflow.session import new_run_folder
from tradeflow.sinks.tables import path_exists
from tradeflow.sinks.topics import latest_per_key
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.sources.topics import read_topic_log
from tradeflow.streaming import clearing as SC
from tradeflow.streaming import loading as SL
from tradeflow.streaming import text as ST
from tradeflow.streaming.runner import drain, start_batches, start_files, write_batch


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Per-batch outputs of a query (empty when the stream had no rows)."""
    if path_exists(spark, folder):
        return spark.read.parquet(folder)
    return spark.createDataFrame(
        [], T.StructType(schema.fields + [T.StructField("batch", T.IntegerType())]))


def _trade_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_log(spark, tables_dir, stream=True, topic=TRADE_TOPIC)


def clearing_book_detail(spark: SparkSession, tables_dir: str,
                         run_folder: str | None = None) -> DataFrame:
    """Stream trade messages, enrich them and publish to bookDetail."""
    run = run_folder or new_run_folder(spark, "clearing_book_detail")
    q = SC.start_detail(_trade_stream(spark, tables_dir), lambda: unit_map(spark, tables_dir),
                        f"{run}/checkpoint", log_dir=f"{run}/topics",
                        detail_dir=f"{run}/detail", with_legs=False)
    drain([q])
    return _read_batches(spark, f"{run}/detail", SC.DETAIL_SCHEMA).select(*SC.DETAIL_COLUMNS)


def clearing_detail_legs(spark: SparkSession, tables_dir: str,
                         run_folder: str | None = None) -> DataFrame:
    """Stream trade messages and publish both signed legs to clearDetail."""
    run = run_folder or new_run_folder(spark, "clearing_detail_legs")
    q = SC.start_detail(_trade_stream(spark, tables_dir), lambda: unit_map(spark, tables_dir),
                        f"{run}/checkpoint", log_dir=f"{run}/topics",
                        legs_dir=f"{run}/legs", with_detail=False)
    drain([q])
    return _read_batches(spark, f"{run}/legs", SC.LEG_SCHEMA).select(*SC.LEG_OUTPUT_COLUMNS)


def clearing_security_totals(spark: SparkSession, tables_dir: str,
                             run_folder: str | None = None) -> DataFrame:
    """Running volume per security, published to bookSum on every change;
    returns the last published total of each security."""
    run = run_folder or new_run_folder(spark, "clearing_security_totals")
    q = SC.start_security_totals(_trade_stream(spark, tables_dir), f"{run}/checkpoint",
                                 log_dir=f"{run}/topics", totals_dir=f"{run}/totals")
    drain([q])
    schema = T.StructType([T.StructField("securityId", T.StringType()),
                           T.StructField("total_transaction_amount", T.DecimalType(27, 2))])
    return latest_per_key(_read_batches(spark, f"{run}/totals", schema), ["securityId"])


def card_payment_totals(spark: SparkSession, tables_dir: str,
                        run_folder: str | None = None) -> DataFrame:
    """Running payment total per card type, published to outputtopic."""
    run = run_folder or new_run_folder(spark, "card_payment_totals")
    payments = M.parse_card_payments(
        read_topic_log(spark, tables_dir, stream=True, topic=CARD_TOPIC))
    q = SC.start_card_totals(payments, f"{run}/checkpoint", log_dir=f"{run}/topics",
                             totals_dir=f"{run}/totals")
    drain([q])
    schema = T.StructType([T.StructField("transaction_card_type", T.StringType()),
                           T.StructField("total_transaction_amount", T.DecimalType(27, 2))])
    return latest_per_key(_read_batches(spark, f"{run}/totals", schema),
                          ["transaction_card_type"])


def _first_delivery_state(spark: SparkSession, tables_dir: str, job: str, run_folder: str | None,
                          values: tuple[str, ...] = ("securityId", "tradeVolume")) -> DataFrame:
    """Per trade id, the earliest delivery and the delivery count, from the
    stream's checkpointed state."""
    run = run_folder or new_run_folder(spark, job)
    drain([SC.start_first_deliveries(_trade_stream(spark, tables_dir), f"{run}/ids",
                                     f"{run}/checkpoint", values)])
    return latest_per_key(_read_batches(spark, f"{run}/ids", SC.first_delivery_schema(values)), ["id"])


def trade_message_dedup(spark: SparkSession, tables_dir: str,
                        run_folder: str | None = None) -> DataFrame:
    """One row per trade id: its kept (earliest) delivery and delivery count."""
    ids = _first_delivery_state(spark, tables_dir, "trade_message_dedup", run_folder)
    return ids.select("id", F.col("first.partition").alias("first_partition"),
                      F.col("first.offset").alias("first_offset"), "deliveries")


def deduplicated_security_totals(spark: SparkSession, tables_dir: str,
                                 run_folder: str | None = None) -> DataFrame:
    """Volume per security counting each trade id once."""
    ids = _first_delivery_state(spark, tables_dir, "deduplicated_security_totals", run_folder)
    return (ids.groupBy(F.col("first.securityId").alias("securityId"))
            .agg(F.sum("first.tradeVolume").alias("total_transaction_amount"),
                 F.count(F.lit(1)).alias("trades")))


def investor_trade_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30,
                            run_folder: str | None = None) -> DataFrame:
    """Each investor's runs of trades without a pause of more than ``gap_minutes``,
    counting each trade id once, however late it arrives."""
    ids = _first_delivery_state(spark, tables_dir, "investor_trade_sessions", run_folder,
                                ("investorId", "counterpartyInvestorId", "tradeVolume", "tradeTime"))
    return trade_sessions(ids.select("first.*"), gap_minutes)


def position_feed_valuation(spark: SparkSession, tables_dir: str, max_age_minutes: int = 60,
                            run_folder: str | None = None) -> DataFrame:
    """Each position message at the latest price its security traded at in the
    ``max_age_minutes`` before it, counting each trade id once.

    Both topics are read as streams.  Their outputs are matched when the result is
    read, so a price that arrives late still reaches the positions after it."""
    run = run_folder or new_run_folder(spark, "position_feed_valuation")
    traded = _first_delivery_state(spark, tables_dir, "position_feed_valuation", f"{run}/trades", ("securityId", "tradePrice"))
    held = M.parse_stock_book_messages(read_topic_log(spark, tables_dir, stream=True, topic=STOCK_BOOK_TOPIC),
                                       ("partition", "offset", "timestamp"))
    held = _stream_to_files(spark, held, "position_feed_valuation", f"{run}/positions")
    return value_messages(held, traded.select("first.*"), max_age_minutes)


def card_payment_daily_totals(spark: SparkSession, tables_dir: str,
                              run_folder: str | None = None) -> DataFrame:
    """Payment total and count per card type and day of payment.  Days never
    close, so a late payment still reaches its own day."""
    run = run_folder or new_run_folder(spark, "card_payment_daily_totals")
    totals = daily_amount_by_card_type(M.parse_card_payments(
        read_topic_log(spark, tables_dir, stream=True, topic=CARD_TOPIC)))
    drain([start_batches(totals, lambda b, i: write_batch(b, f"{run}/totals", i),
                         f"{run}/checkpoint", mode="update")])
    return latest_per_key(_read_batches(spark, f"{run}/totals", totals.schema),
                          ["transaction_date", "transaction_card_type"])


def late_trade_messages(spark: SparkSession, tables_dir: str, exchange_zone: str = "UTC",
                        min_delay_seconds: int = 60, run_folder: str | None = None) -> DataFrame:
    """Trade messages that reached the broker at least ``min_delay_seconds``
    after their trade, with the delay, to watch producers that lag."""
    late = M.late_messages(M.parse_trade_messages(_trade_stream(spark, tables_dir)),
                           exchange_zone, min_delay_seconds)
    return _stream_to_files(spark, late, "late_trade_messages", run_folder)


def streaming_word_count(spark: SparkSession, tables_dir: str,
                         run_folder: str | None = None) -> DataFrame:
    """Cumulative word counts, the complete table emitted on every trigger;
    returns the table of the last trigger."""
    run = run_folder or new_run_folder(spark, "streaming_word_count")
    lines = stream_table(spark, tables_dir, "text_lines").select("value")
    drain([ST.start_word_counts(lines, f"{run}/counts", f"{run}/checkpoint")])
    schema = T.StructType([T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType())])
    out = _read_batches(spark, f"{run}/counts", schema)
    last = out.select(F.max("batch")).scalar()
    return out.where(F.col("batch") == last).select("word", "count")


def _stream_to_files(spark: SparkSession, stream: DataFrame, job: str,
                     run_folder: str | None) -> DataFrame:
    run = run_folder or new_run_folder(spark, job)
    q = start_files(stream, f"{run}/out", f"{run}/checkpoint")
    drain([q])
    if not path_exists(spark, f"{run}/out"):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def line_stream_read(spark: SparkSession, tables_dir: str,
                     run_folder: str | None = None) -> DataFrame:
    """Arriving text lines as a replayable stream; every line once."""
    lines = stream_table(spark, tables_dir, "text_lines").select("value")
    return _stream_to_files(spark, lines, "line_stream_read", run_folder)


def topic_read(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC,
               run_folder: str | None = None) -> DataFrame:
    """One topic of the log, streamed from its earliest record."""
    s = read_topic_log(spark, tables_dir, stream=True, topic=topic)
    return _stream_to_files(spark, s, "topic_read", run_folder)


def topics_read(spark: SparkSession, tables_dir: str,
                topics: tuple[str, ...] = (TRADE_TOPIC, CARD_TOPIC),
                run_folder: str | None = None) -> DataFrame:
    """Several topics of the log as one stream, from the earliest record."""
    s = read_topic_log(spark, tables_dir, stream=True, topics=list(topics))
    return _stream_to_files(spark, s, "topics_read", run_folder)


def topic_pattern_read(spark: SparkSession, tables_dir: str,
                       pattern: str = "trad.*Detail",
                       run_folder: str | None = None) -> DataFrame:
    """Every topic whose whole name matches ``pattern``, streamed."""
    s = read_topic_log(spark, tables_dir, stream=True, pattern=pattern)
    return _stream_to_files(spark, s, "topic_pattern_read", run_folder)


def topic_read_with_headers(spark: SparkSession, tables_dir: str,
                            topic: str = TRADE_TOPIC,
                            run_folder: str | None = None) -> DataFrame:
    """One topic streamed with its record headers."""
    s = read_topic_log(spark, tables_dir, stream=True, topic=topic, headers=True)
    return _stream_to_files(spark, s, "topic_read_with_headers", run_folder)


def as_of_units(batch: DataFrame, base_map: DataFrame, updates: DataFrame) -> DataFrame:
    """Booking units of both parties of each trade message in effect at its
    broker time."""
    found = units_as_of(M.parse_trade_messages(batch), base_map, updates, TRADE_SIDES, "timestamp")
    return found.select("partition", "offset", "id", "bookUnit", "counterpartyBookUnit")


def book_unit_as_of(spark: SparkSession, tables_dir: str,
                    run_folder: str | None = None) -> DataFrame:
    """Streamed trades with the booking units in effect at their broker
    time.  The map and its writes are re-read for every micro-batch, so
    writes landing between batches apply without a restart."""
    run = run_folder or new_run_folder(spark, "book_unit_as_of")

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = as_of_units(batch, unit_map(spark, tables_dir),
                          read_table(spark, tables_dir, "unit_updates"))
        write_batch(out, f"{run}/units", batch_id)

    q = start_batches(_trade_stream(spark, tables_dir), handle, f"{run}/checkpoint")
    drain([q])
    schema = T.StructType([T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("id", T.LongType()),
                           T.StructField("bookUnit", T.StringType()),
                           T.StructField("counterpartyBookUnit", T.StringType())])
    return _read_batches(spark, f"{run}/units", schema).drop("batch")


def clearing_run(spark: SparkSession, tables_dir: str,
                 run_folder: str | None = None) -> DataFrame:
    """Detail, legs and security totals from one read of the trade stream.

    Returns the records of all three outputs, read back from what was published.
    """
    run = run_folder or new_run_folder(spark, "clearing_run")
    q = SC.start_single_read_clearing(_trade_stream(spark, tables_dir),
                                      lambda: unit_map(spark, tables_dir),
                                      f"{run}/checkpoint", f"{run}/out")
    drain([q])
    return SC.published_records(spark, f"{run}/out")


def trade_message_load(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Load the trade stream into a typed trade table, each trade once, with
    unusable messages and reused ids set aside.  Returns the table."""
    run = run_folder or new_run_folder(spark, "trade_message_load")
    drain([SL.start_trade_load(_trade_stream(spark, tables_dir), trades(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")])
    if not path_exists(spark, f"{run}/out/trade_detail"):
        return spark.createDataFrame([], TRADE)
    return SL.loaded_trades(spark, f"{run}/out")


def paced_schedule(rows: DataFrame, per_trigger: int, order_cols: list[str],
                   bucket: Column) -> DataFrame:
    """The micro-batch each row is released in when at most ``per_trigger``
    rows go out per trigger: batch ids are consecutive from 0 and every batch
    but the last is full.  Exact distributed numbering, no single task;
    ``bucket`` must not decrease along ``order_cols``."""
    if per_trigger < 1:
        raise ValueError("per_trigger must be positive")
    numbered = sequence_numbers(rows, group_cols=[], order_cols=order_cols,
                                bucket_cols=[bucket], name="_k")
    return numbered.withColumn(
        "batch_id", F.floor((F.col("_k") - 1) / F.lit(per_trigger)).cast("long")).drop("_k")


def paced_trade_replay(spark: SparkSession, tables_dir: str, per_trigger: int = 1) -> DataFrame:
    """Stored trades with the micro-batch that releases each of them when
    replayed at ``per_trigger`` rows per trigger, in id order (identical
    repeated rows are interchangeable).  ``streaming.pacing`` runs the same
    release as a live stream."""
    sched = paced_schedule(trades(spark, tables_dir).select(*TRADE_COLUMNS), per_trigger,
                           TRADE_COLUMNS, F.floor(F.col("id") / F.lit(DEFAULT_BUCKET_SPAN)))
    return sched.select("batch_id", *TRADE_COLUMNS)
