"""Streams equal batches, across micro-batches and a restart."""

import os
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute
from tradeflow.operators import messages as M
from tradeflow.operators import totals as TT
from tradeflow.plans import streams as PS
from tradeflow.schemas import TOPIC_RECORD, TRADE_TOPIC
from tradeflow.sinks.topics import latest_per_key, read_published
from tradeflow.streaming import clearing as SC
from tradeflow.streaming.runner import drain, start_batches


def split_log(odd_dir, folder, parts):
    """Write the stored log as ``parts`` files, oldest records first."""
    table = pq.read_table(f"{odd_dir}/topic_log.parquet").sort_by("timestamp")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       f"{folder}/part-{i:03d}.parquet")


def stream_log(spark, folder):
    return (spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", "1")
            .parquet(folder).where(F.col("topic") == TRADE_TOPIC))


def test_totals_stream_equals_batch_across_restart(spark, odd_dir, scratch):
    src = f"{scratch}/log"
    split_log(odd_dir, f"{scratch}/all", 4)
    os.makedirs(src)
    for i in range(2):
        os.link(f"{scratch}/all/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    drain([SC.start_security_totals(stream_log(spark, src), ck, log_dir=f"{out}/log",
                                    totals_dir=f"{out}/totals")])
    # more files arrive; the restarted query resumes from its checkpoint
    for i in range(2, 4):
        os.link(f"{scratch}/all/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    drain([SC.start_security_totals(stream_log(spark, src), ck, log_dir=f"{out}/log",
                                    totals_dir=f"{out}/totals")])
    batches = spark.read.parquet(f"{out}/totals").select("batch").distinct().count()
    assert batches == 4
    streamed = {r.securityId: r.total_transaction_amount for r in
                latest_per_key(spark.read.parquet(f"{out}/totals"), ["securityId"]).collect()}
    batch = {r.securityId: r.total_transaction_amount for r in
             TT.volume_by_security(M.parse_trade_messages(
                 spark.read.parquet(f"{scratch}/all").where(F.col("topic") == TRADE_TOPIC)))
             .collect()}
    assert streamed == batch
    published = latest_per_key(read_published(spark, f"{out}/log", "bookSum"), ["key"])
    parsed = {r.key: r.value for r in published.collect()}
    assert len(parsed) == len(batch)


def test_detail_stream_publishes_every_message_once(spark, odd_dir, scratch):
    split_log(odd_dir, f"{scratch}/log", 3)
    units = lambda: spark.read.parquet(f"{odd_dir}/unit_params.parquet")
    q = SC.start_detail(stream_log(spark, f"{scratch}/log"), units, f"{scratch}/ck",
                        log_dir=f"{scratch}/topics", detail_dir=f"{scratch}/detail",
                        quarantine_dir=f"{scratch}/quarantine")
    drain([q])
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    corrupt = M.corrupt_messages(spark.read.parquet(f"{scratch}/log")
                                 .where(F.col("topic") == TRADE_TOPIC))
    assert quarantined.count() == corrupt.count() > 0
    trades = brute.topic_rows(odd_dir, TRADE_TOPIC)
    detail = spark.read.parquet(f"{scratch}/detail")
    assert detail.count() == len(trades)
    assert detail.select("partition", "offset").distinct().count() == len(trades)
    book = read_published(spark, f"{scratch}/topics", "bookDetail")
    legs = read_published(spark, f"{scratch}/topics", "clearDetail")
    assert book.count() == len(trades) and legs.count() == 2 * len(trades)
    # values are valid JSON that read back to the enriched row
    from tradeflow.schemas import ENRICHED
    back = book.select("partition", "offset",
                       F.from_json("value", ENRICHED).alias("v")).select("partition", "offset", "v.*")
    joined = back.join(detail.drop("batch"), ["partition", "offset"])
    for c in ("id", "securityId", "tradePrice", "tradeVolume", "tradeTime", "tradedate",
              "bookUnit", "clearNet"):
        assert joined.where(~back[c].eqNullSafe(detail[c])).count() == 0, c


def test_map_outage_fails_the_batch(spark, odd_dir, scratch):
    split_log(odd_dir, f"{scratch}/log", 1)

    def unreadable():
        return spark.read.parquet(f"{scratch}/no-such-map")

    q = SC.start_detail(stream_log(spark, f"{scratch}/log"), unreadable, f"{scratch}/ck",
                        log_dir=f"{scratch}/topics")
    try:
        drain([q])
    except Exception:
        pass
    else:
        raise AssertionError("batch should fail when the map cannot be read")
    assert not os.path.exists(f"{scratch}/topics/bookDetail")


def cleared_records(tables_dir):
    """The records of all three clearing outputs, worked out message by message."""
    units, rows, totals = brute.unit_map(tables_dir), [], {}
    for r in brute.topic_rows(tables_dir, TRADE_TOPIC).itertuples():
        p = brute.parse(r.value, M.TRADE_FIELDS)
        price, volume = p["tradePrice"], p["tradeVolume"]
        net = None if price is None or volume is None else price * volume
        own = (p["investorId"], units.get(f"tradeUnit:{p['tradeUnit']}"), volume, net)
        other = (p["counterpartyInvestorId"], units.get(f"tradeUnit:{p['counterpartyTradeUnit']}"),
                 None if volume is None else -volume, None if net is None else -net)
        for output, side, leg in (("bookDetail", None, own), ("clearDetail", "own", own), ("clearDetail", "counterparty", other)):
            rows.append((output, r.partition, r.offset, side, p["id"], p["securityId"], *leg, None))
        known = totals.get(p["securityId"])
        totals[p["securityId"]] = volume if known is None else known if volume is None else known + volume
    rows += [("bookSum", *[None] * 4, security, *[None] * 4, total) for security, total in totals.items()]
    return sorted(rows, key=str)


def test_clearing_run_returns_every_record(spark, odd_dir):
    got = PS.clearing_run(spark, odd_dir)
    assert got.dtypes[-2:] == [("clearNet", "decimal(35,4)"), ("total_transaction_amount", "decimal(27,2)")]
    assert sorted(map(_plain, got.collect()), key=str) == sorted(map(_plain, cleared_records(odd_dir)), key=str)


def _plain(row):
    """Decimals without trailing zeros, so that equal amounts compare as texts."""
    return tuple(format(v.normalize() + 0, "f") if isinstance(v, Decimal) else v for v in row)


def test_as_of_units_match_plain_search(spark, odd_dir):
    params = brute.unit_map(odd_dir)
    upd = pd.read_parquet(f"{odd_dir}/unit_updates.parquet")
    writes = {}
    for r in upd.itertuples():
        writes.setdefault(r.key, []).append((r.updated_at, r.seq, r.value))

    def value(unit, t):
        if unit is None:
            return None
        key = "tradeUnit:" + unit
        best = max((w for w in writes.get(key, []) if w[0] <= t), default=None)
        return best[2] if best else params.get(key)

    want = {}
    for r in brute.topic_rows(odd_dir, TRADE_TOPIC).itertuples():
        p = brute.parse(r.value, M.TRADE_FIELDS)
        want[(r.partition, r.offset)] = (value(p["tradeUnit"], r.timestamp),
                                         value(p["counterpartyTradeUnit"], r.timestamp))
    got = {(r.partition, r.offset): (r.bookUnit, r.counterpartyBookUnit)
           for r in PS.book_unit_as_of(spark, odd_dir).collect()}
    assert got == want


def test_as_of_with_writes_on_the_request_day(spark):
    import datetime as dt
    utc = dt.timezone.utc
    t = lambda d, h: dt.datetime(2026, 9, d, h, tzinfo=utc)
    # map writes and lookups made up for the test
    base = spark.createDataFrame([("tradeUnit:000001", "B0")], "key string, value string")
    upd = spark.createDataFrame(
        [(1, "tradeUnit:000001", "U1", t(1, 10)), (2, "tradeUnit:000001", "U2", t(3, 12)),
         (3, "tradeUnit:000001", "U3", t(3, 12)), (4, "tradeUnit:000002", "N1", t(2, 9))],
        "seq bigint, key string, value string, updated_at timestamp")
    req = spark.createDataFrame(
        [(1, "000001", t(1, 9)), (2, "000001", t(1, 10)), (3, "000001", t(3, 11)),
         (4, "000001", t(3, 12)), (5, "000001", t(9, 0)), (6, "000002", t(1, 0)),
         (7, "000002", t(5, 0)), (8, None, t(5, 0)), (9, "000003", t(5, 0))],
        "_rid bigint, unit string, at timestamp")
    from tradeflow.operators.lookup import units_as_of
    got = {r._rid: r.value for r in units_as_of(req, base, upd).collect()}
    assert got == {1: "B0", 2: "U1", 3: "U1", 4: "U3", 5: "U3", 6: None, 7: "N1", 8: None,
                   9: None}


def test_paced_schedule_batches(spark, tiny_dir):
    rows = PS.paced_trade_replay(spark, tiny_dir, per_trigger=7).collect()
    sizes = pd.Series([r.batch_id for r in rows]).value_counts().sort_index()
    assert list(sizes.index) == list(range(len(sizes)))
    assert (sizes.iloc[:-1] == 7).all() and 1 <= sizes.iloc[-1] <= 7
    assert len(rows) == pq.read_metadata(f"{tiny_dir}/trade_detail.parquet").num_rows


def test_live_paced_replay_releases_rows_in_bounded_batches(spark, scratch):
    from tradeflow.streaming.pacing import stage_numbered, start_paced_replay, wait_for_batches
    rows = spark.range(23).select(F.col("id"), (F.col("id") % 5).alias("g"))
    total = stage_numbered(rows, f"{scratch}/staged", ["id"], F.floor(F.col("id") / 8))
    assert total == 23
    q, batches = start_paced_replay(
        spark, f"{scratch}/staged", total, 10,
        lambda b, i: b.write.mode("overwrite").parquet(f"{scratch}/out/batch={i}"),
        f"{scratch}/ck")
    wait_for_batches(q, batches, timeout=120)
    out = spark.read.parquet(f"{scratch}/out")
    sizes = {r.batch_id: r["count"] for r in out.groupBy("batch_id").count().collect()}
    assert sizes == {0: 10, 1: 10, 2: 3}
    assert sorted(r.id for r in out.collect()) == list(range(23))


def test_single_read_clearing_carries_totals_across_batches_and_restart(spark, odd_dir, scratch):
    src = f"{scratch}/log"
    split_log(odd_dir, f"{scratch}/all", 3)
    os.makedirs(src)
    units = lambda: spark.read.parquet(f"{odd_dir}/unit_params.parquet")
    os.link(f"{scratch}/all/part-000.parquet", f"{src}/part-000.parquet")
    drain([SC.start_single_read_clearing(stream_log(spark, src), units, f"{scratch}/ck",
                                         f"{scratch}/out")])
    for i in (1, 2):
        os.link(f"{scratch}/all/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    drain([SC.start_single_read_clearing(stream_log(spark, src), units, f"{scratch}/ck",
                                         f"{scratch}/out")])
    last = spark.read.parquet(f"{scratch}/out/totals/slot=0")  # the third batch's
    want = TT.volume_by_security(M.parse_trade_messages(
        spark.read.parquet(f"{scratch}/all").where(F.col("topic") == TRADE_TOPIC)))
    assert sorted(last.collect(), key=str) == sorted(want.collect(), key=str)
    records = SC.published_records(spark, f"{scratch}/out").collect()
    assert sorted(map(_plain, records), key=str) == sorted(map(_plain, cleared_records(odd_dir)), key=str)
    # the last published total of each security equals the batch answer
    sums = latest_per_key(spark.read.parquet(f"{scratch}/out/bookSum"), ["key"])
    schema = "securityId string, total_transaction_amount decimal(27,2)"
    got = sums.select(F.from_json("value", schema).alias("v")).select("v.*")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_first_arrivals_emit_each_id_once(spark, odd_dir, scratch):
    split_log(odd_dir, f"{scratch}/log", 3)
    from tradeflow.streaming.runner import start_files
    firsts = M.first_arrivals(M.parse_trade_messages(stream_log(spark, f"{scratch}/log")))
    drain([start_files(firsts.select("id", "partition", "offset"), f"{scratch}/out",
                       f"{scratch}/ck")])
    out = spark.read.parquet(f"{scratch}/out")
    ids = M.parse_trade_messages(spark.read.parquet(f"{scratch}/log")
                                 .where(F.col("topic") == TRADE_TOPIC)) \
        .where(F.col("id").isNotNull()).select("id").distinct().count()
    assert out.count() == ids == out.select("id").distinct().count()


def test_totals_can_share_one_key(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2)], "securityId string, total_transaction_amount int")
    keys = {r.key for r in SC.totals_messages(df, "securityId", constant_key="100").collect()}
    assert keys == {"100"}


def test_start_clearing_runs_both_queries_together(spark, odd_dir, scratch):
    split_log(odd_dir, f"{scratch}/log", 2)
    units = lambda: spark.read.parquet(f"{odd_dir}/unit_params.parquet")
    queries = SC.start_clearing(stream_log(spark, f"{scratch}/log"),
                                stream_log(spark, f"{scratch}/log"), units,
                                f"{scratch}/ck", log_dir=f"{scratch}/topics",
                                out_dir=f"{scratch}/out")
    assert set(queries) == {"detail", "totals"}
    assert all(q.isActive or q.exception() is None for q in queries.values())
    drain(queries.values())
    n = len(brute.topic_rows(odd_dir, TRADE_TOPIC))
    assert spark.read.parquet(f"{scratch}/out/detail").count() == n
    assert spark.read.parquet(f"{scratch}/out/legs").count() == 2 * n
    streamed = latest_per_key(spark.read.parquet(f"{scratch}/out/totals"), ["securityId"])
    batch = TT.volume_by_security(M.parse_trade_messages(
        spark.read.parquet(f"{scratch}/log").where(F.col("topic") == TRADE_TOPIC)))
    assert sorted(streamed.collect(), key=str) == sorted(batch.collect(), key=str)


def test_first_deliveries_resume_without_double_counting(spark, odd_dir, scratch):
    src = f"{scratch}/log"
    split_log(odd_dir, f"{scratch}/all", 3)
    os.makedirs(src)
    os.link(f"{scratch}/all/part-000.parquet", f"{src}/part-000.parquet")
    drain([SC.start_first_deliveries(stream_log(spark, src), f"{scratch}/ids", f"{scratch}/ck")])
    for i in (1, 2):
        os.link(f"{scratch}/all/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    drain([SC.start_first_deliveries(stream_log(spark, src), f"{scratch}/ids", f"{scratch}/ck")])
    got = {r.id: (r.first.partition, r.first.offset, r.deliveries) for r in
           latest_per_key(spark.read.parquet(f"{scratch}/ids"), ["id"]).collect()}
    want = {r.id: (r.first_partition, r.first_offset, r.deliveries) for r in
            M.first_deliveries(M.parse_trade_messages(
                spark.read.parquet(f"{scratch}/all").where(F.col("topic") == TRADE_TOPIC)))
            .collect()}
    assert got == want


def test_word_counts_resume_after_restart(spark, scratch):
    from tradeflow.operators.text import word_count
    from tradeflow.streaming.text import start_word_counts
    src = f"{scratch}/lines"
    os.makedirs(src)
    # made-up text files arriving in two rounds
    texts = ["a b  a", "B b.\tb", "", " a "]
    def write(i):
        with open(f"{src}/f{i}.txt", "w") as fh:
            fh.write(texts[i] + "\n")
    write(0)
    write(1)
    lines = lambda: spark.readStream.option("maxFilesPerTrigger", "1").text(src)
    drain([start_word_counts(lines(), f"{scratch}/out", f"{scratch}/ck")])
    write(2)
    write(3)
    drain([start_word_counts(lines(), f"{scratch}/out", f"{scratch}/ck")])
    out = spark.read.parquet(f"{scratch}/out")
    last = out.agg(F.max("batch")).first()[0]
    got = {r.word: r["count"] for r in out.where(F.col("batch") == last).collect()}
    want = {r.word: r["count"] for r in word_count(spark.read.text(src)).collect()}
    assert got == want and last == 3


def test_line_stream_replays_from_checkpoint_without_loss_or_repeats(spark, scratch):
    from tradeflow.sources.text import read_line_stream
    from tradeflow.streaming.runner import start_files
    src = f"{scratch}/lines"
    os.makedirs(src)
    # made-up text files arriving in two rounds, with empty and repeated lines
    files = {0: "x y\n\nx y\n", 1: "\tz \n", 2: "last\n"}
    for i in (0, 1):
        with open(f"{src}/f{i}.txt", "w") as fh:
            fh.write(files[i])
    run = lambda: drain([start_files(read_line_stream(spark, src, max_files_per_trigger=1),
                                     f"{scratch}/out", f"{scratch}/ck")])
    run()
    with open(f"{src}/f2.txt", "w") as fh:
        fh.write(files[2])
    run()
    got = sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted(["x y", "", "x y", "\tz ", "last"])


@pytest.mark.parametrize("job", [PS.clearing_detail_legs, PS.clearing_security_totals,
                                 PS.deduplicated_security_totals, PS.card_payment_daily_totals])
def test_jobs_resume_in_their_run_folder(spark, odd_dir, scratch, job):
    tables, run = f"{scratch}/tables", f"{scratch}/run"
    split_log(odd_dir, f"{scratch}/all", 3)
    os.makedirs(f"{tables}/topic_log.parquet")
    os.symlink(f"{odd_dir}/unit_params.parquet", f"{tables}/unit_params.parquet")

    def arrive(i):
        os.link(f"{scratch}/all/part-{i:03d}.parquet", f"{tables}/topic_log.parquet/part-{i:03d}.parquet")

    arrive(0)
    first = job(spark, tables, run_folder=run).collect()
    arrive(1)
    arrive(2)
    resumed = job(spark, tables, run_folder=run).collect()
    assert first and sorted(resumed, key=str) == sorted(job(spark, tables).collect(), key=str)
    assert resumed != first
    if job is PS.clearing_detail_legs:
        assert os.listdir(f"{run}/topics") == ["clearDetail"]


def test_drain_stops_the_others_when_one_fails(spark, scratch):
    rate = lambda: spark.readStream.format("rate").load()

    def broken(batch, batch_id):
        raise ValueError("made up for the test")

    live = start_batches(rate(), lambda b, i: None, f"{scratch}/live", trigger="1 second")
    bad = start_batches(rate(), broken, f"{scratch}/bad", trigger="1 second")
    with pytest.raises(StreamingQueryException):
        drain([live, bad], timeout=60)
    assert not live.isActive


def test_drain_reports_queries_that_it_cuts(spark, scratch):
    live = start_batches(spark.readStream.format("rate").load(), lambda b, i: None, f"{scratch}/live",
                         trigger="1 second", name="endless")
    with pytest.raises(TimeoutError, match="endless"):
        drain([live], timeout=1)
    assert not live.isActive
