"""Jobs that follow the feeds over time, against message-by-message versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from tests import brute
from tests.test_streaming import split_log
from tradeflow.operators import messages as M
from tradeflow.operators.prices import value_messages
from tradeflow.operators.sessions import trade_sessions
from tradeflow.plans import streams as PS
from tradeflow.schemas import STOCK_BOOK_TOPIC, TRADE_TOPIC


def kept_trades(tables_dir):
    """The earliest delivery of each trade id: (timestamp, partition, offset), fields."""
    kept = {}
    for r in brute.topic_rows(tables_dir, TRADE_TOPIC).itertuples():
        p, place = brute.parse(r.value, M.TRADE_FIELDS), (r.timestamp, r.partition, r.offset)
        if p["id"] is not None and (p["id"] not in kept or place < kept[p["id"]][0]):
            kept[p["id"]] = (place, p)
    return list(kept.values())


def plain_sessions(trades, gap_minutes):
    legs = defaultdict(list)
    for p in trades:
        for investor in (p["investorId"], p["counterpartyInvestorId"]):
            if investor and investor.strip(" ") and p["tradeTime"]:
                legs[investor.rstrip(" ")].append((p["tradeTime"], p["tradeVolume"]))
    rows = []
    for investor, found in legs.items():
        last = None
        for time, volume in sorted(found, key=lambda leg: leg[0]):
            if last is None or time - last > dt.timedelta(minutes=gap_minutes):
                rows.append([investor, time, time, 0, None])
            last = rows[-1][2] = time
            rows[-1][3] += 1
            if volume is not None:
                rows[-1][4] = (rows[-1][4] or 0) + abs(volume)
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessions_of_the_given_log(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(map(tuple, PS.investor_trade_sessions(spark, tables).collect()), key=str)
    assert got == plain_sessions([p for _, p in kept_trades(tables)], 30) and got


def test_sessions_join_across_days_and_gaps(spark):
    # Trades made up for the test: a session past midnight, one bridged by a late trade,
    # a pause of just the gap, and legs without investor or time.
    day = dt.datetime(2026, 9, 1)
    at = lambda *hm: day + dt.timedelta(hours=hm[0], minutes=hm[1])
    rows = [("A ", "B", "5.00", at(23, 50)), ("A", " ", "-2.00", at(24, 10)), ("A", None, None, at(24, 40)),
            ("A", "A", "1.00", at(25, 11)), ("C", "D", None, at(9, 0)), ("C", "E", None, at(10, 0)), ("C", "F", None, at(9, 30)),
            ("C", "D", "1.00", None)]
    rows = [{"investorId": a, "counterpartyInvestorId": b, "tradeVolume": brute.money(v), "tradeTime": t} for a, b, v, t in rows]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "investorId string, counterpartyInvestorId string, "
                                                                    "tradeVolume decimal(17,2), tradeTime timestamp_ntz")
    got = sorted(map(tuple, trade_sessions(frame, 30).collect()), key=str)
    assert got == plain_sessions(rows, 30)
    assert [r[1:4] for r in got if r[0] in "AC"] == [
        (at(23, 50), at(24, 40), 3), (at(25, 11), at(25, 11), 2), (at(9, 0), at(10, 0), 3)]


def plain_values(tables_dir, minutes):
    prices = defaultdict(list)
    for (time, partition, offset), p in kept_trades(tables_dir):
        if p["securityId"] is not None and p["tradePrice"] is not None:
            prices[p["securityId"].rstrip(" ")].append((time, partition, offset, p["tradePrice"]))
    rows = {}
    for r in brute.topic_rows(tables_dir, STOCK_BOOK_TOPIC).itertuples():
        p = brute.parse(r.value, M.STOCK_BOOK_FIELDS)
        near = [t for t in prices.get((p["securityId"] or "\0").rstrip(" "), [])
                if dt.timedelta(0) <= r.timestamp - t[0] <= dt.timedelta(minutes=minutes)]
        time, _, _, price = max(near, default=(None,) * 4)
        value = None if price is None or p["remainingBalance"] is None else price * p["remainingBalance"]
        rows[r.partition, r.offset] = (p["securityId"], p["remainingBalance"], price, time and time.to_pydatetime().replace(tzinfo=None), value)
    return rows


@pytest.mark.parametrize("scale,minutes", [("sf0.001", 60), ("odd", 60), ("odd", 7), ("odd", 3000)])
def test_position_values(spark, scale, minutes):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = PS.position_feed_valuation(spark, tables, minutes).collect()
    got = {(r.partition, r.offset): (r.securityId, r.remainingBalance, r.price, r.price_time and r.price_time.astimezone(dt.timezone.utc)
                                     .replace(tzinfo=None), r.market_value) for r in rows}
    want = plain_values(tables, minutes)
    assert len(rows) == len(want) and got == want and any(v[2] is not None for v in got.values())


def test_feeds_resume_and_take_any_order(spark, odd_dir, scratch):
    split_log(odd_dir, f"{scratch}/all", 4)
    os.makedirs(f"{scratch}/tables/topic_log.parquet")
    runs = {PS.investor_trade_sessions: f"{scratch}/sessions", PS.position_feed_valuation: f"{scratch}/values"}
    for parts in ((3, 1), (0, 2)):  # latest records first
        for i in parts:
            os.link(f"{scratch}/all/part-{i:03d}.parquet", f"{scratch}/tables/topic_log.parquet/part-{i:03d}.parquet")
        got = {job: sorted(map(str, job(spark, f"{scratch}/tables", run_folder=run).collect())) for job, run in runs.items()}
    for job, rows in got.items():
        assert rows == sorted(map(str, job(spark, odd_dir).collect()))
