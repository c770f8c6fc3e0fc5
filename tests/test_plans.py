"""Physical plan properties the jobs rely on at scale."""

import re

from tradeflow.operators.messages import parse_trade_messages
from tradeflow.plans import clearing as PC
from tradeflow.plans import messages as PM
from tradeflow.plans import settlement as PN
from tradeflow.plans import tables as PT
from tradeflow.plans.streams import as_of_units
from tradeflow.sources.tables import read_table
from tradeflow.sources.topics import read_topic_log


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(text, table):
    found = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*" + table, text)
    return [set(c.split("#")[0] for c in cols.split(",")) for cols in found]


def test_leg_aggregates_read_only_needed_columns(spark, tiny_dir):
    p = plan(PC.net_position_by_book_unit(spark, tiny_dir))
    assert read_schema(p, "trade_detail") == [
        {"securityId", "tradeUnit", "counterpartyTradeUnit", "tradePrice", "tradeVolume"}]
    p = plan(PC.investor_security_totals(spark, tiny_dir))
    assert read_schema(p, "trade_detail") == [
        {"securityId", "investorId", "tradeUnit", "counterpartyInvestorId",
         "counterpartyTradeUnit", "tradeVolume"}]


def test_totals_aggregate_partially_before_the_shuffle(spark, tiny_dir):
    for df in (PC.clearing_summary(spark, tiny_dir), PC.volume_by_security(spark, tiny_dir),
               PT.trade_id_violations(spark, tiny_dir)):
        p = plan(df)
        assert "partial_" in p and "Exchange hashpartitioning" in p


def test_totals_by_level_add_up_longs(spark, tiny_dir):
    summed = re.findall(r"sum\(([^ ]*)\)", plan(PN.clearing_totals_by_level(spark, tiny_dir)))
    assert summed and all(re.fullmatch(r"\w+#\d+L", s) for s in summed)


def test_totals_by_level_shuffle_the_legs_once(spark, tiny_dir):
    report = PN.clearing_totals_by_level(spark, tiny_dir)
    report.collect()
    final = plan(report).split("Initial Plan")[0]
    assert "ReusedExchange" in final and len(read_schema(final, "trade_detail")) == 1


def test_row_numbering_windows_are_bucketed(spark, tiny_dir):
    for df in (PT.trade_id_assign(spark, tiny_dir), PM.message_chunks(spark, tiny_dir)):
        p = plan(df)
        windows = re.findall(r"Window \[row_number\(\) windowspecdefinition\(([^)]*)", p)
        assert windows and all("_bucket" in w for w in windows)


def test_filters_do_not_parse_messages_again(spark, tiny_dir):
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
    trades = parse_trade_messages(read_topic_log(spark, tiny_dir))
    assert parses(trades.where("id > 5 and tradeVolume > 0")) == parses(trades) > 0
    assert parses(PM.corrupt_trade_messages(spark, tiny_dir)) <= 1


def test_as_of_lookup_parses_once_and_does_not_sort_messages(spark, tiny_dir):
    log = read_topic_log(spark, tiny_dir)
    found = as_of_units(log, read_table(spark, tiny_dir, "unit_params"), read_table(spark, tiny_dir, "unit_updates"))
    p = plan(found)
    assert len(read_schema(p, "topic_log")) == 1
    windows = re.findall(r"Window \[.*", p)
    assert windows and not any("offset" in w or "tradeUnit" in w for w in windows)
