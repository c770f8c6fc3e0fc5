"""Tokens, capitalisation and guarded division against plain Python on
many generated strings at once."""

import random

from pyspark.sql import functions as F

from tradeflow.functions.ratio import safe_average
from tradeflow.functions.text import capitalize_words, tokens

ALPHABET = ["a", "B", " ", " ", "\t", ".", ",", "ß", "ﬁ", "é", "Ω", "ŉ", "1", "-", "+", "0"]


def _strings(n, seed):
    """Random strings made up for the test."""
    rnd = random.Random(seed)
    out = [None, "", " ", "  "]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))))
    return out


def test_tokens_and_capitalisation_match_python(spark):
    values = _strings(3000, 11)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.t, r.c) for r in df.select("i", tokens("v").alias("t"),
                                               capitalize_words("v").alias("c")).collect()}
    for i, v in enumerate(values):
        want_t = None if v is None else v.split(" ")
        want_c = None if v is None else " ".join(w[:1].upper() + w[1:] for w in v.split(" ")) + " "
        assert got[i] == (want_t, want_c), repr(v)


def _py_average(s, p):
    import re
    def read(x):
        if x is None:
            return None
        x = x.strip(" ")
        return int(x) if re.fullmatch(r"[+-]?[0-9]+", x) else None
    a, b = read(s), read(p)
    if a is None or b is None or b == 0:
        return 0.0
    return a / b


def test_safe_average_matches_python(spark):
    rnd = random.Random(5)
    pool = ["0", "1", "-3", "+4", " 12 ", "7.9", "", None, "abc", "1e3", "00", "-0", "99999"]
    rows = [(i, rnd.choice(pool), rnd.choice(pool)) for i in range(2000)]
    df = spark.createDataFrame(rows, "i int, s string, p string")
    got = {r.i: r.a for r in df.select("i", safe_average("s", "p").alias("a")).collect()}
    for i, s, p in rows:
        assert abs(got[i] - _py_average(s, p)) < 1e-12, (s, p)
    assert df.select(safe_average("s", "p").isNull().alias("n")).where(F.col("n")).count() == 0
