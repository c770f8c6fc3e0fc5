"""First-in-first-out matching against a matcher that goes lot by lot."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tradeflow.operators import lots as K
from tradeflow.operators import clearing as C
from tradeflow.operators import validation as V
from tradeflow.plans import settlement as PN
from tradeflow.plans import tables as PT
from tradeflow.plans.clearing import enriched


def plain_match(lots):
    """Matches per position from ``lots``: (key, side, opens, time, id, price, volume)."""
    last = dt.datetime.max
    queues = defaultdict(lambda: {"bought": [], "sold": []})
    for key, side, opens, time, number, price, volume in lots:
        queues[key][side].append([(not opens, time or last, number or 0, price or 0), (time, number, price), volume])
    rows = []
    for key, sides in queues.items():
        bought, sold = (sorted(sides[s]) for s in ("bought", "sold"))
        while bought and sold:
            volume = min(bought[0][2], sold[0][2])
            a, b = bought[0][1], sold[0][1]
            gain = None if a[2] is None or b[2] is None else volume * (b[2] - a[2])
            rows.append((*key, True, *a, *b, volume, gain))
            for side in (bought, sold):
                side[0][2] -= volume
                if not side[0][2]:
                    side.pop(0)
        rows += [(*key, False, *lot, None, None, None, volume, None) for _, lot, volume in bought]
        rows += [(*key, False, None, None, None, *lot, volume, None) for _, lot, volume in sold]
    return sorted(rows, key=str)


def as_lots(df):
    return [((r.securityId, r.investorId, r.stockBookUnit), r.side, r.opens, r.time, r.id, r.price, r.volume) for r in df.collect()]


def shown(rows):
    return sorted((tuple(format(v.normalize() + 0, "f") if isinstance(v, Decimal) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_given_trades(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    legs = C.clearing_legs(enriched(spark, tables))
    lots = K.position_lots(legs, V.loadable_positions(PT.positions(spark, tables)))
    got = PN.stock_book_lots(spark, tables).collect()
    assert shown(map(tuple, got)) == shown(plain_match(as_lots(lots)))
    # Bought less sold is the booked balance, matched volume aside.
    left = defaultdict(Decimal)
    for key, side, _, _, _, _, volume in as_lots(lots):
        left[key] += volume if side == "bought" else -volume
    booked = PT.position_booking(spark, tables).where("remainingBalance <> 0").collect()
    assert {k: v for k, v in left.items() if v} == {
        (r.securityId, r.investorId, r.stockBookUnit): r.remainingBalance for r in booked}


@pytest.mark.parametrize("block_lots", [1, 7, 20_000])
def test_a_busy_position_spreads_over_blocks(spark, block_lots):
    # Trades made up for the test: one position with most of them, ties in time and id,
    # missing times, and repeated legs.
    rng = random.Random(4)
    start, rows = dt.datetime(2026, 9, 1, 10), []
    for i in range(600):
        time = None if rng.random() < 0.05 else start + dt.timedelta(hours=rng.randrange(200))
        rows.append(("S1", "A" if i % 6 else f"B{i}", "K1 ", time, rng.randrange(300), Decimal(rng.randrange(1, 900)) / 100,
                     Decimal(rng.choice([-1, 1]) * rng.randrange(0, 50_000)) / 100))
    rows += rows[:20]
    legs = spark.createDataFrame(rows, "securityId string, investorId string, bookUnit string, tradeTime timestamp_ntz, id long, "
                                       "tradePrice decimal(17,2), tradeVolume decimal(17,2)")
    opening = spark.createDataFrame([("S1", "A", "K1", Decimal("-777.77")), ("S1", "Z", "K1", Decimal("5.00"))],
                                    "securityId string, investorId string, stockBookUnit string, remainingBalance decimal(17,2)")
    lots = K.position_lots(legs, opening)
    want = plain_match(as_lots(lots))
    assert len(want) > 600 and shown(map(tuple, K.match_lots(lots, block_lots).collect())) == shown(want)


def test_positions_with_few_lots_are_shuffled_once(spark, tiny_dir, scratch):
    PN.stock_book_lots(spark, tiny_dir, scratch)
    matches = K.match_lots(spark.read.parquet(f"{scratch}/lots"))
    assert matches.collect()
    plan = matches._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(securityId") == 1
