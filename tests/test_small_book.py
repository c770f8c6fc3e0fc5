"""Whole jobs on a few rows made up for the test, with every result worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from tradeflow.plans import book as PB
from tradeflow.plans import clearing as PC
from tradeflow.plans import messages as PM
from tradeflow.plans import tables as PT
from tradeflow.schemas import STOCK_BOOK, TOPIC_RECORD, TRADE, UNIT_MAP

MON, TUE, FRI = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 6)


def at(day, hour):
    return dt.datetime.combine(day, dt.time(hour))


# Units u3 and u4 are not in the map; trade 4 has neither.  "A1 " is investor A1, padded.
TRADES = [
    (1, "600100", "A1", "u1", "B1", "u2", D("2.00"), D("10.00"), "auction", at(MON, 10), MON),
    (2, "600100", "A1", "u1", "B2", "u3", D("3.00"), D("5.00"), "auction", at(MON, 11), MON),
    (3, "600100", "B1", "u2", "A1 ", "u1", D("2.50"), D("4.00"), "auction", at(TUE, 10), TUE),
    (4, "000777", "A2", "u3", "B1", "u4", D("1.00"), D("100.00"), "block", at(TUE, 15), None),
]
MAP = [("tradeUnit:u1", "K1"), ("tradeUnit:u2", "K2")]
# u1 is written twice at one time; u2 keeps its unit but for a pad space; u9 is new.
WRITES = [(1, "tradeUnit:u1", "X1", at(TUE, 9)), (2, "tradeUnit:u1", "X2", at(TUE, 9)),
          (3, "tradeUnit:u2", "K2 ", at(TUE, 9)), (4, "tradeUnit:u9", "N9", at(MON, 9))]
# The two rows of B1 contradict each other, so neither counts.
POSITIONS = [
    ("600100", "A1", "K1", D("50.00"), D("40.00"), "B", MON),
    ("600100", "B1", "K2", D("1.00"), D("0.00"), "B", MON),
    ("600100", "B1", "K2", D("2.00"), D("3.00"), "S", MON),
    ("000777", "Z9", "K9", D("7.00"), D("7.00"), " ", MON),
    ("600100", "C1", "K1", D("2.00"), D("2.00"), " ", FRI),
    ("600100", "C2", "K1", D("2.00"), D("2.00"), " ", None),
]
PEOPLE = ['{"name": "Ida", "age": "41", "sex": "f"}', '{"name": "Bo"}', "{broken"]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    people = [(None, bytearray(v.encode()), "testtopic2", 0, i, at(MON, 9), 0, None) for i, v in enumerate(PEOPLE)]
    for name, rows, schema in [
            ("trade_detail", TRADES, TRADE), ("unit_params", MAP, UNIT_MAP), ("book_positions", POSITIONS, STOCK_BOOK),
            ("unit_updates", WRITES, "seq long, key string, value string, updated_at timestamp"),
            ("topic_log", people, TOPIC_RECORD)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = [
    (PC.clearing_summary, {("600100", D("19.00"), D("45.0000"), 1), ("000777", D("100.00"), D("100.0000"), 1)}),
    (PC.daily_security_volume, {
        (MON, "600100", D("15.00"), D("35.0000"), 2), (TUE, "600100", D("4.00"), D("10.0000"), 1),
        (None, "000777", D("100.00"), D("100.0000"), 1)}),
    (PC.net_position_by_book_unit, {
        ("K1", "600100", D("11.00"), D("25.0000"), 3), ("K2", "600100", D("-6.00"), D("-10.0000"), 2),
        (None, "600100", D("-5.00"), D("-15.0000"), 1), (None, "000777", D("0.00"), D("0.0000"), 2)}),
    (PC.investor_security_totals, {
        ("A1", "K1", "600100", D("15.00"), D("15.00"), 2), ("A1 ", "K1", "600100", D("-4.00"), D("4.00"), 1),
        ("B1", "K2", "600100", D("-6.00"), D("14.00"), 2), ("B2", None, "600100", D("-5.00"), D("5.00"), 1),
        ("A2", None, "000777", D("100.00"), D("100.00"), 1), ("B1", None, "000777", D("-100.00"), D("100.00"), 1)}),
    (PC.unmapped_trade_units, {("u3", 1, 1), ("u4", 0, 1)}),
    (PC.totals_encode, {("600100", '{"securityId":"600100","total_transaction_amount":19.00}'),
                        ("000777", '{"securityId":"000777","total_transaction_amount":100.00}')}),
    (PM.people_message_parse, {(0, 0, "Ida", "41", "f"), (0, 1, "Bo", None, None), (0, 2, None, None, None)}),
    (PT.unit_map_upsert, {("tradeUnit:u1", "X2"), ("tradeUnit:u2", "K2 "), ("tradeUnit:u9", "N9")}),
    (PT.position_booking, {
        ("600100", "A1", "K1", D("50.00"), D("11.00"), D("61.00"), "B"),
        ("600100", "B1", "K2", D("0.00"), D("-6.00"), D("-6.00"), "S"),
        ("000777", "Z9", "K9", D("7.00"), D("0.00"), D("7.00"), " "),
        ("600100", "C1", "K1", D("2.00"), D("0.00"), D("2.00"), " "),
        ("600100", "C2", "K1", D("2.00"), D("0.00"), D("2.00"), " ")}),
    (PT.position_reconciliation, {("600100", "A1", "K1", D("10.00"), D("11.00"), D("-1.00")),
                                  ("600100", "B1", "K2", D("0.00"), D("-6.00"), D("6.00"))}),
    (PT.position_movement_by_day, {
        ("600100", "A1", "K1", MON, D("15.00"), 2), ("600100", "A1", "K1", TUE, D("-4.00"), 1),
        ("600100", "B1", "K2", MON, D("-10.00"), 1), ("600100", "B1", "K2", TUE, D("4.00"), 1)}),
    (PB.stock_book_by_day, {
        ("600100", "A1", "K1", MON, D("50.00"), D("15.00"), D("65.00"), "B"),
        ("600100", "A1", "K1", TUE, D("65.00"), D("-4.00"), D("61.00"), "S"),
        ("600100", "B1", "K2", MON, D("0.00"), D("-10.00"), D("-10.00"), "S"),
        ("600100", "B1", "K2", TUE, D("-10.00"), D("4.00"), D("-6.00"), "B")}),
    (PB.security_price_bars, {
        ("600100", MON, D("2.00"), D("3.00"), D("2.00"), D("3.00"), 35 / 15, None),
        ("600100", TUE, D("2.50"), D("2.50"), D("2.50"), D("2.50"), 2.5, D("3.00")),
        ("000777", TUE, D("1.00"), D("1.00"), D("1.00"), D("1.00"), 1.0, None)}),
    # Z9 is dated before its security first traded, C1 after its last trade.
    (PB.stock_book_valuation, {
        ("600100", "A1", "K1", MON, D("50.00"), D("3.00"), MON, D("150.0000")),
        ("000777", "Z9", "K9", MON, D("7.00"), None, None, None),
        ("600100", "C1", "K1", FRI, D("2.00"), D("2.50"), TUE, D("5.0000")),
        ("600100", "C2", "K1", None, D("2.00"), None, None, None)}),
    (PB.book_unit_rebooking, {("600100", "A1", "K1", "X2", D("11.00"), D("25.0000"), 3)}),
]


@pytest.mark.parametrize("job,expected", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_job_gives_the_worked_out_rows(spark, tables, job, expected):
    rows = [tuple(r) for r in job(spark, tables).collect()]
    assert len(rows) == len(expected)
    assert set(rows) == expected
