"""Netting between booking units: balances stay, circles go."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.compare import diff, duck
from tradeflow.operators.netting import without_circles
from tradeflow.plans import settlement as PN


def balances(debts, amounts):
    total = defaultdict(int)
    for (payer, receiver, _), amount in zip(debts, amounts):
        total[payer] -= amount
        total[receiver] += amount
    return {unit: t for unit, t in total.items() if t}


def has_circle(debts, amounts):
    """Whether units can't be put in order by taking away those that owe nothing."""
    edges = {(p, r) for (p, r, _), amount in zip(debts, amounts) if amount}
    while edges:
        payers = {p for p, _ in edges}
        rest = {(p, r) for p, r in edges if r in payers}
        if rest == edges:
            return True
        edges = rest
    return False


@pytest.mark.parametrize("seed", range(60))
def test_random_debts(seed):
    rng = random.Random(seed)
    units = rng.randrange(2, 14)
    pairs = {tuple(rng.sample(range(units), 2)) for _ in range(rng.randrange(1, 90))}
    debts = [(p, r, rng.randrange(1, 50)) for p, r in pairs if (r, p) not in pairs or p < r]
    left = without_circles(debts)
    assert all(0 <= now <= before for now, (_, _, before) in zip(left, debts))
    assert balances(debts, left) == balances(debts, [a for *_, a in debts])
    assert not has_circle(debts, left)


def test_one_circle_and_a_chain():
    assert without_circles([("A", "B", 5), ("B", "C", 3), ("C", "A", 4), ("C", "D", 9)]) == [2, 0, 1, 9]
    assert without_circles([("A", "B", 1), ("B", "C", 2)]) == [1, 2] and without_circles([]) == []


class Counted(int):
    """An amount that counts how often something is taken off one."""
    times = 0

    def __sub__(self, other):
        Counted.times += 1
        return Counted(int(self) - int(other))


def test_work_grows_with_the_debts():
    rng = random.Random(7)
    pairs = {tuple(sorted(rng.sample(range(1500), 2))) for _ in range(30000)}
    debts = [(*rng.sample(pair, 2), Counted(rng.randrange(1, 10**6))) for pair in sorted(pairs)]
    Counted.times = 0
    left = without_circles(debts)
    assert Counted.times < 5 * len(debts)
    assert balances(debts, left) == balances(debts, [a for *_, a in debts]) and not has_circle(debts, left)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_given_trades(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    netted = PN.booking_unit_netting(spark, tables)
    assert diff(netted.drop("remaining"), duck(tables), PN.BILATERAL_DEBTS_SQL) is None
    days = defaultdict(list)
    for r in netted.collect():
        days[r.day].append(((r.payer, r.receiver, r.owed), r.remaining))
    assert len(days) > 5
    for rows in days.values():
        debts, left = zip(*rows)
        assert all(Decimal(0) <= now <= owed for now, (_, _, owed) in zip(left, debts))
        assert balances(debts, left) == balances(debts, [owed for *_, owed in debts]) and not has_circle(debts, left)


def test_debts_are_set_off_within_the_day(spark):
    # Trades made up for the test.
    from tradeflow.operators.netting import bilateral_debts, net_circles
    day = dt.date(2026, 9, 1)
    rows = [("K1", "K2", "5.00", day), ("K2", "K1", "3.00", day), ("K1", "K2", "-4.00", day), ("K2", "K3", "9.00", day),
            ("K3", "K1", "1.50", day), ("K1", "K2", "7.00", None), ("K1", "K1", "7.00", day), (None, "K1", "7.00", day),
            ("K4", "K5", "2.00", day), ("K5", "K4", "2.00", day)]
    trades = spark.createDataFrame([(a, b, Decimal(v), d, None) for a, b, v, d in rows],
                                   "bookUnit string, counterpartyBookUnit string, clearNet decimal(35,4), tradedate date, "
                                   "tradeTime timestamp_ntz")
    got = {(r.day, r.payer, r.receiver): (str(r.owed), str(r.remaining)) for r in net_circles(bilateral_debts(trades)).collect()}
    # K1 owes K2 5 - 3 - 4 = -2, so K2 owes K1 2, and no circle is left.
    assert got == {(day, "K2", "K1"): ("2.0000", "2.0000"), (day, "K2", "K3"): ("9.0000", "9.0000"),
                   (day, "K3", "K1"): ("1.5000", "1.5000"), (None, "K1", "K2"): ("7.0000", "7.0000")}
