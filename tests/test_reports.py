"""The clearing report and the summaries of trades."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal, localcontext

import pytest

from tests.compare import diff, duck
from tradeflow.operators import totals as TT
from tradeflow.plans import settlement as PN
from tradeflow.plans.clearing import trades


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_totals_by_level(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    report = PN.clearing_totals_by_level(spark, tables)
    assert diff(report, duck(tables), PN.CLEARING_TOTALS_BY_LEVEL_SQL) is None
    legs = defaultdict(int)
    for r in report.collect():
        legs[r.level] += r.legs
    assert len(legs) == 8 and len(set(legs.values())) == 1


def test_totals_by_level_are_exact_at_the_ends_of_the_range(spark):
    volumes = [Decimal(v) for v in ("999999999999999.99", "-999999999999999.99", "0.01", "-12345678.90")] + [None]
    nets = [Decimal(c) for c in ("9999999999999999999999999999999.9999", "-9999999999999999999999999999999.9999",
                                 "99999999999999.9999", "-100000000000000.0000", "-0.0001", "99999.9999")] + [None]
    rows = [(unit, v, c) for unit, v, c in zip(["a", "b", "a", None, "b", "a", "c"] * 10, volumes * 14, nets * 10)]
    legs = spark.createDataFrame(rows, "bookUnit string, tradeVolume decimal(17,2), clearNet decimal(35,4)")
    groups = defaultdict(list)
    for unit, v, c in rows:
        groups["bookUnit", unit].append((v, c))
        groups["all", None].append((v, c))
    expected = {}
    with localcontext(prec=60):
        for group, found in groups.items():
            amounts = [[r[i] for r in found if r[i] is not None] for i in (0, 1)]
            expected[group] = (len(found), *[sum(map(f, a)) if a else None for a in amounts for f in (lambda x: x, Decimal.copy_abs)])
    got = TT.totals_by_level(legs, ["bookUnit"]).collect()
    assert {(r.level, r.bookUnit): tuple(r)[2:] for r in got} == expected and len(got) == len(expected) == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_keep_their_error_bounds(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    groups = defaultdict(lambda: (set(), []))
    for t in trades(spark, tables).collect():
        keys = [("all", None)] + ([("day", t.tradedate), ("month", t.tradedate.replace(day=1))] if t.tradedate else [])
        for key in keys:
            investors, prices = groups[t.securityId.rstrip(" "), *key]
            investors.update({t.investorId.rstrip(" "), t.counterpartyInvestorId.rstrip(" ")} - {""})
            prices.append(t.tradePrice)
    got = PN.security_trade_profiles(spark, tables).collect()
    assert {(r.securityId, r.period, r.period_start) for r in got} == set(groups) and len(got) == len(groups)
    for r in got:
        investors, prices = groups[r.securityId, r.period, r.period_start]
        prices.sort()
        assert r.trades == len(prices)
        assert abs(r.investors - len(investors)) <= max(1, 0.05 * len(investors))
        for price, q in ((r.price_p05, 0.05), (r.price_p50, 0.5), (r.price_p95, 0.95)):
            assert price in prices
            assert bisect_left(prices, price) <= (q + 0.02) * len(prices)
            assert bisect_right(prices, price) >= (q - 0.02) * len(prices)
