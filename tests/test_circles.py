"""Circular trades against a search that follows every path."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tradeflow.operators.circles import circular_trades
from tradeflow.plans import settlement as PN
from tradeflow.plans.clearing import trades


def plain_circles(rows, minutes, most):
    """``rows``: (security, id, investor, counterparty, volume, time)."""
    steps, out = set(), defaultdict(set)
    for security, number, own, other, volume, time in rows:
        security, own, other = (c.rstrip(" ") for c in (security, own, other))
        if volume and time and security and own and other:
            giver, receiver = (other, own) if volume > 0 else (own, other)
            steps.add((security, giver, receiver, time, number, abs(volume)))
    for step in steps:
        out[step[0], step[1]].add(step)
    found = {}

    def follow(first, last, count, volume):
        if last[2] == first[1]:
            key = (last[0], last[4], last[2], last[3])
            fewest, best = found.get(key, (count, volume))
            found[key] = (min(fewest, count), max(best, volume))
        if count < most:
            for step in out[last[0], last[2]]:
                if last[3] < step[3] <= first[3] + dt.timedelta(minutes=minutes):
                    follow(first, step, count + 1, min(volume, step[5]))

    for step in steps:
        follow(step, step, 1, step[5])
    return found


def as_found(df):
    rows = df.collect()
    found = {(r.securityId, r.id, r.investorId, r.closed_at): (r.trades, r.returned_volume) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("minutes,most", [(60, 4), (60, 1), (30, 5), (7, 3)])
def test_random_trades(spark, minutes, most):
    # Trades made up for the test: few investors, a busy security, ties and repeats.
    rng, start, rows = random.Random(minutes), dt.datetime(1969, 12, 31, 22), []
    for i in range(260):
        time = None if rng.random() < 0.02 else start + dt.timedelta(minutes=rng.randrange(600), seconds=rng.choice([0, 30]))
        own, other = (rng.choice(["A", "B ", "C", "D", "E", "F", "G", " "]) for _ in range(2))
        rows.append((rng.choice(["S1", "S1 ", "S1", "S2", " "]), i // 2, own, other, Decimal(rng.randrange(-300, 900)) / 100, time))
    rows += rows[:30]
    frame = spark.createDataFrame(rows, "securityId string, id long, investorId string, counterpartyInvestorId string, "
                                        "tradeVolume decimal(17,2), tradeTime timestamp_ntz")
    want = plain_circles(rows, minutes, most)
    assert want and as_found(circular_trades(frame, minutes, most)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_given_trades(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [(t.securityId, t.id, t.investorId, t.counterpartyInvestorId, t.tradeVolume, t.tradeTime)
            for t in trades(spark, tables).collect()]
    assert as_found(PN.circular_trades(spark, tables)) == plain_circles(rows, 60, 4)
