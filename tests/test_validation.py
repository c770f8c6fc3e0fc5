"""Load rules, key checks and id numbering."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window, functions as F

from tradeflow.operators import validation as V
from tradeflow.operators.ranking import sequence_numbers
from tradeflow.schemas import STOCK_BOOK, TRADE_COLUMNS

LOAD_COLS = ["load_line", "source_file", "line_no"] + TRADE_COLUMNS


def load_line(n, **over):
    """A load line made up for the test, with ``over`` replacing fields."""
    base = dict(load_line=n, source_file="f1.csv", line_no=n, id=None, securityId="000001",
                investorId="1000000001", tradeUnit="000001", counterpartyInvestorId="2000000001",
                counterpartyTradeUnit="000002", tradePrice="10.50", tradeVolume="100",
                tradeType="matchmaking", tradeTime="2026-09-01 10:00:00", tradedate="2026-09-01")
    base.update(over)
    return tuple(base[c] for c in LOAD_COLS)


def test_load_rules_and_first_failing_column(spark):
    lines = [
        load_line(1),
        load_line(2, securityId=None, tradePrice=None, tradeTime="None", tradedate=None),
        load_line(3, securityId="123456789"),
        load_line(4, tradePrice="1.234"),
        load_line(5, tradeVolume=" 1,000 "),
        load_line(6, tradeVolume=" -5.5 "),
        load_line(7, tradeTime="2026/09/01 10:00:00"),
        load_line(8, tradedate="2026-02-30"),
        load_line(9, id="55"),            # already in the table
        load_line(10, id="77"), load_line(11, id="77"),   # held twice in the load
        load_line(12, id="x1"),
        load_line(13, id="", investorId="1" * 21),
        load_line(14, tradeType="t" * 21, tradePrice="12345678901234567.5"),
        load_line(15, tradePrice="1234567890123456"),
        load_line(16, investorId="1000000001          ", id="88"),
        load_line(17, tradePrice="12.50\n"),
        load_line(18, id="99\n"),
        load_line(19, tradeTime="2026-09-01 10:00:00\n"),
    ]
    loads = spark.createDataFrame(lines, ", ".join(f"{c} {'bigint' if c in ('load_line', 'line_no') else 'string'}" for c in LOAD_COLS))
    table_ids = spark.createDataFrame([(55,), (60,)], "id bigint")
    checked = {r.load_line: r for r in V.check_trade_loads(loads, table_ids).collect()}
    reasons = {k: r.reason for k, r in checked.items()}
    assert reasons == {1: None, 2: None, 3: "securityId", 4: "tradePrice", 5: "tradeVolume",
                       6: None, 7: "tradeTime", 8: "tradedate", 9: "id", 10: "id", 11: "id",
                       12: "id", 13: "investorId", 14: "tradePrice", 15: "tradePrice", 16: None,
                       17: "tradePrice", 18: "id", 19: "tradeTime"}
    assert checked[2].securityId == " " and checked[2].tradePrice == Decimal("0.00")
    assert checked[2].tradeTime is None and checked[6].tradeVolume == Decimal("-5.50")
    assert checked[16].investorId == "1000000001" and checked[16].id == 88
    assert checked[1].tradeTime == dt.datetime(2026, 9, 1, 10) and checked[13].id is None

    with_ids = {r.load_line: r.id for r in V.loads_with_ids(
        V.check_trade_loads(loads, table_ids), table_ids).collect()}
    # largest stored or explicit accepted id is 88; others follow in line order
    assert with_ids == {1: 89, 2: 90, 6: 91, 16: 88}


def test_sequence_numbers_match_row_number_with_tiny_buckets(spark):
    rnd = random.Random(7)
    rows = [(f"f{rnd.randint(0, 3)}", rnd.randint(0, 500), i) for i in range(400)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, load_line bigint")
    got = sequence_numbers(df, [], ["source_file", "line_no", "load_line"],
                           [F.col("source_file"), F.floor(F.col("line_no") / 37)], "k")
    want = df.withColumn("k", F.row_number().over(
        Window.orderBy("source_file", "line_no", "load_line")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_trade_id_violations_tell_repeats_from_conflicts(spark):
    t = dt.datetime(2026, 9, 1, 10)
    base = (1, "000001", "1", "000001", "2", "000002", Decimal("1.00"), Decimal("1.00"), "m", t,
            t.date())
    other = (1, "000009",) + base[2:]
    nulls = (2, "000001", "1", "000001", "2", "000002", Decimal("1.00"), Decimal("1.00"), "m",
             None, None)
    single = (3,) + base[1:]
    from tradeflow.schemas import TRADE
    df = spark.createDataFrame([base, base, other, nulls, nulls, single], TRADE)
    got = {r.id: (r.rows, r.distinct_rows) for r in V.trade_id_violations(df).collect()}
    assert got == {1: (3, 2), 2: (2, 1)}


def test_position_keys_trimmed_loaded_and_quarantined(spark):
    d = dt.date(2026, 9, 1)
    rows = [
        ("000001", "1", "600001", Decimal("5.00"), Decimal("1.00"), "B", d),
        ("000001  ", "1", "600001", Decimal("5.00"), Decimal("1.00"), "B ", d),   # repeat after trim
        ("000002", "1", "600001", Decimal("5.00"), Decimal("1.00"), "B", d),
        ("000002", "1", "600001", Decimal("6.00"), Decimal("1.00"), "B", d),      # conflict
        ("000003", "1", " ", Decimal("1.00"), Decimal("1.00"), " ", None),
    ]
    book = spark.createDataFrame(rows, STOCK_BOOK)
    viol = {(r.securityId, r.stockBookUnit): (r.rows, r.distinct_rows)
            for r in V.position_key_violations(book).collect()}
    assert viol == {("000001", "600001"): (2, 1), ("000002", "600001"): (2, 2)}
    loaded = {(r.securityId, r.stockBookUnit): r for r in V.loadable_positions(book).collect()}
    assert set(loaded) == {("000001", "600001"), ("000003", "")}
    assert loaded[("000003", "")].transactionFlag == "" and loaded[("000003", "")].bookdate is None
    assert V.conflicting_positions(book).count() == 2


def test_flag_check(spark):
    d = dt.date(2026, 9, 1)
    rows = [("a", "1", "u", Decimal("5"), Decimal("1"), "B", d),
            ("b", "1", "u", Decimal("5"), Decimal("1"), "S", d),
            ("c", "1", "u", Decimal("1"), Decimal("5"), "S ", d),
            ("d", "1", "u", Decimal("1"), Decimal("1"), " ", d),
            ("e", "1", "u", Decimal("1"), Decimal("1"), "B", d),
            ("f", "1", "u", Decimal("1"), Decimal("5"), "", d)]
    got = {r.securityId: r.expected for r in
           V.position_flag_mismatches(spark.createDataFrame(rows, STOCK_BOOK)).collect()}
    assert got == {"b": "B", "e": None, "f": "S"}


def test_sequence_numbers_keep_rows_with_null_order_keys(spark):
    df = spark.createDataFrame([(None, 1, 1), ("a", None, 2), ("a", 3, 3), (None, None, 4)],
                               "source_file string, line_no bigint, load_line bigint")
    got = sequence_numbers(df, [], ["source_file", "line_no", "load_line"],
                           [F.col("source_file"), F.floor(F.col("line_no") / 2)], "k")
    assert sorted((r.load_line, r.k) for r in got.collect()) == [(1, 2), (2, 3), (3, 4), (4, 1)]


def test_map_changes_with_tiny_buckets_and_ties(spark):
    from tradeflow.operators.lookup import map_changes
    utc = dt.timezone.utc
    t = lambda d, h: dt.datetime(2026, 9, d, h, tzinfo=utc)
    # made-up map and writes
    base = spark.createDataFrame([("k1", "A"), ("k2", "B")], "key string, value string")
    upd = spark.createDataFrame(
        [(1, "k1", "A", t(1, 9)), (2, "k1", "C", t(1, 9)), (3, "k1", "C", t(3, 9)),
         (4, "k1", "D", t(5, 9)), (5, "k3", "E", t(2, 9)), (6, "k2", "B ", t(2, 9))],
        "seq bigint, key string, value string, updated_at timestamp")
    got = sorted((r.seq, r.before, r.after) for r in map_changes(base, upd, "hour").collect())
    assert got == [(2, "A", "C"), (4, "C", "D"), (5, None, "E"), (6, "B", "B ")]
