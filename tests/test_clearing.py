"""Clearing on a hand-built trade set: amounts, lookups and balanced legs."""

import datetime as dt
import decimal
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tradeflow.operators import clearing as C
from tradeflow.operators import lookup as L
from tradeflow.operators import totals as TT
from tradeflow.schemas import TRADE


# Trades made up for the test: id, security, own unit, other unit, price, volume.
TRADES = [
    (11, "300750", "000004", "000009", "12.34", "700.00"),
    (12, "300750", "000009", "000017", "12.50", "15.50"),
    (13, "688001", "000017", "000004", "0.07", "90000.00"),
    (14, "002415", "000004", "000017", "250.01", "3.00"),
    (15, "688001", "000009", "000004", "0.08", "1.25"),
]


def seed_trades(spark):
    t = dt.datetime(2026, 10, 6, 14, 5)
    rows = [(i, security, f"77{i}", own, f"88{i}", other, Decimal(price), Decimal(volume), "auction", t, t.date())
            for i, security, own, other, price, volume in TRADES]
    return spark.createDataFrame(rows, TRADE)


def unit_map(spark, n=10000):
    """Unit i (six digits) maps to booking unit 600000 + i."""
    return spark.range(n).select(
        F.concat(F.lit("tradeUnit:"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("key"),
        (F.col("id") + 600000).cast("string").alias("value"))


def test_clear_net_units_and_totals(spark):
    enriched = C.enrich_trades(seed_trades(spark), unit_map(spark))
    assert {r.id: (r.bookUnit, r.counterpartyBookUnit, r.clearNet) for r in enriched.collect()} == {
        11: ("600004", "600009", Decimal("8638.0000")), 12: ("600009", "600017", Decimal("193.7500")),
        13: ("600017", "600004", Decimal("6300.0000")), 14: ("600004", "600017", Decimal("750.0300")),
        15: ("600009", "600004", Decimal("0.1000"))}
    totals = {r.securityId: r.total_transaction_amount for r in TT.volume_by_security(enriched).collect()}
    assert totals == {"300750": Decimal("715.50"), "688001": Decimal("90001.25"), "002415": Decimal("3.00")}


def test_legs_sum_to_zero_per_trade(spark):
    legs = C.clearing_legs(C.enrich_trades(seed_trades(spark), unit_map(spark)))
    assert legs.count() == 10
    other = legs.where((F.col("side") == "counterparty") & (F.col("id") == 12)).first()
    assert (other.tradeVolume, other.clearNet, other.tradePrice, other.bookUnit) == (
        Decimal("-15.50"), Decimal("-193.7500"), Decimal("12.50"), "600017")
    sums = legs.groupBy("id").agg(F.sum("tradeVolume").alias("v"), F.sum("clearNet").alias("n"))
    assert {(r.v, r.n) for r in sums.collect()} == {(Decimal("0.00"), Decimal("0.0000"))}


def test_legs_union_equals_one_pass_legs(spark):
    enriched = C.enrich_trades(seed_trades(spark), unit_map(spark, 3))
    one_pass = C.clearing_legs(enriched).drop("side")
    union = C.own_legs(enriched).unionByName(C.counterparty_legs(enriched))
    assert sorted(one_pass.collect()) == sorted(union.collect())


def test_lookup_edges_keep_rows_and_compare_exactly(spark):
    # units at the map's edges, outside it, padded, unpadded and NULL
    df = spark.createDataFrame(
        [(1, "000000"), (2, "009999"), (3, "010000"), (4, "000001 "), (5, "1"), (6, None)],
        "id bigint, tradeUnit string")
    got = {r.id: r.bookUnit for r in L.lookup(df, "tradeUnit", unit_map(spark), "bookUnit").collect()}
    assert got == {1: "600000", 2: "609999", 3: None, 4: None, 5: None, 6: None}


def test_one_side_miss_does_not_touch_the_other(spark):
    df = spark.createDataFrame([(1, "000001", "999999"), (2, "777777", "000002")],
                               "id bigint, tradeUnit string, counterpartyTradeUnit string")
    got = {r.id: (r.bookUnit, r.counterpartyBookUnit)
           for r in L.attach_book_units(df, unit_map(spark, 10)).collect()}
    assert got == {1: ("600001", None), 2: (None, "600002")}


def test_repeated_map_keys_are_refused_when_verified(spark):
    dup = spark.createDataFrame([("tradeUnit:000001", "1"), ("tradeUnit:000001", "2")],
                                "key string, value string")
    with pytest.raises(L.DuplicateKeyError):
        L.checked_map(dup, verify_unique=True)


def test_map_is_broadcast_by_its_size(spark, tiny_dir):
    from tradeflow.plans import clearing as PC
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    physical = lambda: PC.book_unit_attach(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical()
    spark.conf.set(setting, "1k")
    try:
        assert "BroadcastHashJoin" not in physical()
    finally:
        spark.conf.set(setting, before)


def test_fallback_covers_outages_only(spark):
    df = spark.createDataFrame([(1, "000001")], "id bigint, tradeUnit string")
    missing = L.lookup_with_fallback(df, "tradeUnit", lambda: spark.read.parquet("/no/such/map"))
    assert missing.first().fell_back

    def misspelt():
        return unit_map(spark, 10).select("kee")

    with pytest.raises(AnalysisException):
        L.lookup_with_fallback(df, "tradeUnit", misspelt)


def test_fallback_puts_prefixed_key_when_map_unreadable(spark):
    df = spark.createDataFrame([(1, "000001"), (2, "123456"), (3, None)],
                               "id bigint, tradeUnit string")

    def broken():
        raise OSError("map store unreachable")

    down = {r.id: (r.bookUnit, r.fell_back)
            for r in L.lookup_with_fallback(df, "tradeUnit", broken).collect()}
    assert down == {1: ("tradeUnit:000001", True), 2: ("tradeUnit:123456", True), 3: (None, True)}
    up = {r.id: (r.bookUnit, r.fell_back)
          for r in L.lookup_with_fallback(df, "tradeUnit", lambda: unit_map(spark, 10)).collect()}
    assert up == {1: ("600001", False), 2: (None, False), 3: (None, False)}


def test_money_edges_stay_exact(spark):
    rows = [(1, Decimal("0.10"), Decimal("3.00")), (2, Decimal("999999999999999.99"),
                                                     Decimal("999999999999999.99")),
            (3, Decimal("5.00"), Decimal("-2.00")), (4, Decimal("0.00"), Decimal("7.00"))]
    df = spark.createDataFrame(rows, "id bigint, tradePrice decimal(17,2), tradeVolume decimal(17,2)")
    got = {r.id: r.clearNet for r in C.with_clear_net(df).collect()}
    assert got[1] == Decimal("0.3000")
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        assert got[2] == Decimal("999999999999999.99") ** 2
    assert got[3] == Decimal("-10.0000") and got[4] == Decimal("0.0000")


def test_clearing_plan_uses_broadcast_joins_and_no_python(spark, tiny_dir):
    from tradeflow.plans import clearing as PC
    plan = PC.clearing_summary(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
