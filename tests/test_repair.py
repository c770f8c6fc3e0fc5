"""Repair of a trade table whose ids are shared, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from tradeflow.operators.repair import repaired_trades
from tradeflow.schemas import TRADE, TRADE_COLUMNS


def trade(id, hour, security="S1", day=1):
    time = None if hour is None else dt.datetime(2024, 1, day, hour)
    return (id, security, "A", "U1", "B", "U2", Decimal("1.00"), Decimal("2.00"), " ", time, dt.date(2024, 1, day))


def test_shared_ids_are_resolved_once(spark):
    far = 5 << 20
    rows = [trade(1, 9), trade(1, 9, "S1  "), trade(1, 8), trade(1, None), trade(1, 7, day=2),  # one repeat, four trades
            trade(2, 9), trade(far, 9), trade(far, 9, "S0"), trade(None, 9), trade(None, 10)]
    repaired = repaired_trades(spark.createDataFrame(rows, TRADE))
    got = {r.id: (r.old_id, r.securityId, r.tradeTime and (r.tradeTime.day, r.tradeTime.hour)) for r in repaired.collect()}
    assert got == {
        1: (1, "S1", (1, 8)), 2: (2, "S1", (1, 9)), far: (far, "S0", (1, 9)),
        far + 1: (1, "S1", (1, 9)), far + 2: (1, "S1", (2, 7)), far + 3: (1, "S1", None),
        far + 4: (far, "S1", (1, 9)), far + 5: (None, "S1", (1, 9)), far + 6: (None, "S1", (1, 10))}
    again = repaired_trades(repaired.select(*TRADE_COLUMNS)).collect()
    assert {r.id for r in again} == set(got) and all(r.id == r.old_id for r in again)


def test_empty_table(spark):
    assert repaired_trades(spark.createDataFrame([], TRADE)).collect() == []
