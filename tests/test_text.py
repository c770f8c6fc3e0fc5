"""Text jobs: tokens, capitalisation, needles, ratios."""

import pandas as pd

from tradeflow.functions.ratio import safe_average
from tradeflow.operators import text as X
from tradeflow.plans import text as PX


def lines(spark, values):
    """Text lines made up for the test."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                 "line_id bigint, value string")


def test_tokens_keep_empty_tabs_and_case(spark):
    df = lines(spark, ["a  b", " x ", "", "Word\tword word."])
    got = {}
    for r in X.line_tokens(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    assert got[0] == [(1, "a"), (2, ""), (3, "b")]
    assert got[1] == [(1, ""), (2, "x"), (3, "")]
    assert got[2] == [(1, "")]
    assert got[3] == [(1, "Word\tword"), (2, "word.")]


def test_capitalize_words_keeps_tail_case(spark):
    df = lines(spark, ["mcDonald and  ßtraße", "", None, "ünder x"])
    got = {r.line_id: r.capitalized for r in X.capitalized_lines(df).collect()}
    assert got == {0: "McDonald And  SStraße ", 1: " ", 2: None, 3: "Ünder X "}


def _py_capitalize(v):
    if v is None:
        return None
    return " ".join((t[:1].upper() + t[1:]) for t in v.split(" ")) + " "


def test_capitalize_words_matches_python_on_stored_lines(spark, odd_dir):
    want = {r.line_id: _py_capitalize(r.value) for r in
            pd.read_parquet(f"{odd_dir}/text_lines.parquet").itertuples()}
    got = {r.line_id: r.capitalized for r in PX.capitalize_words(spark, odd_dir).collect()}
    assert got == want


def test_needles_are_literal_and_case_sensitive(spark):
    df = lines(spark, ["a.b", "A", "aa", "x*y", None])
    assert [r.line_id for r in X.lines_with_needle(df, ".").collect()] == [0]
    counts = {r.needle: r.lines for r in X.line_needle_counts(df, ["a", "A", "*", "zz"]).collect()}
    assert counts == {"a": 2, "A": 1, "*": 1, "zz": 0}


def test_safe_average_rules(spark):
    rows = [(1, "2", "3"), (2, " 7 ", "2"), (3, "7.9", "1"), (4, "5", "0"), (5, None, "1"),
            (6, "", "1"), (7, "abc", "1"), (8, "1e3", "1"), (9, "-6", "+4"), (10, "5", " -0 "),
            (11, "7\n", "1")]
    df = spark.createDataFrame(rows, "id bigint, total_score string, total_people string")
    got = {r.id: r.a for r in df.select("id", safe_average("total_score", "total_people")
                                        .alias("a")).collect()}
    assert got[1] == 2 / 3 and got[2] == 3.5 and got[9] == -1.5
    assert all(got[i] == 0.0 for i in (3, 4, 5, 6, 7, 8, 10, 11))


def test_per_second_counts_add_up_to_cumulative_counts(spark, odd_dir):
    per = PX.word_count_per_trigger(spark, odd_dir).groupBy("word").sum("count")
    total = X.word_count(PX.lines(spark, odd_dir))
    a = {r[0]: r[1] for r in per.collect()}
    b = {r.word: r["count"] for r in total.collect()}
    assert a == b
