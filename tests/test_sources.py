"""Source helpers: id-range splits and topic selection."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tradeflow.schemas import UNIT_MAP
from tradeflow.sinks.console import preview
from tradeflow.sources.tables import from_rows, id_range_predicates
from tradeflow.sources.text import read_lines
from tradeflow.sources.topics import select_topics


def _cover(preds, lo, hi):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT * FROM range({lo}, {hi}) r(id) UNION ALL SELECT NULL")
    return [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in preds]


@pytest.mark.parametrize("lower,upper,n", [(5, 5, 4), (0, 3, 10), (10, 1, 3), (-50, 50, 7),
                                           (1, 10 ** 12, 16)])
def test_ranges_cover_every_id_once(lower, upper, n):
    preds = id_range_predicates(lower, upper, n)
    assert 1 <= len(preds) <= n
    counts = _cover(preds, min(lower, upper) - 3, min(max(lower, upper), 10 ** 4) + 3)
    total = (min(max(lower, upper), 10 ** 4) + 3) - (min(lower, upper) - 3) + 1
    assert sum(counts) == total


def test_ranges_reject_non_positive_counts():
    with pytest.raises(ValueError):
        id_range_predicates(1, 10, 0)


def test_topic_selection_is_exact_and_anchored(spark):
    rows = [(None, b"v", t, 0, i, None, 0, None) for i, t in
            enumerate(["tradeDetail", "tradingDetail", "testtopic", "testtopic2",
                       "xtradeDetail", "tradeDetails", "TradeDetail"])]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                      "offset bigint, timestamp timestamp, timestampType int, "
                                      "headers array<struct<key:string,value:binary>>")
    pick = lambda **kw: sorted(r.topic for r in select_topics(log, **kw).collect())
    assert pick(topic="tradeDetail") == ["tradeDetail"]
    assert pick(topics=["testtopic", "nope"]) == ["testtopic"]
    assert pick(pattern="trad.*Detail") == ["tradeDetail", "tradingDetail"]
    assert pick(pattern="test.*") == ["testtopic", "testtopic2"]
    assert "headers" in select_topics(log, topic="x", headers=True).columns
    assert "headers" not in select_topics(log, topic="x").columns


def test_stream_reads_one_table_only(spark, scratch):
    from tradeflow.sources.tables import stream_table
    rows = spark.range(5)
    for name in ("lines.parquet", "lines.parquet_old"):
        rows.write.parquet(f"{scratch}/{name}")
    query = (stream_table(spark, scratch, "lines").writeStream.format("memory").queryName("one_table")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("one_table").count() == 5


def test_text_files_give_one_row_per_line(spark, scratch):
    with open(f"{scratch}/lines.txt", "w", encoding="utf-8", newline="") as f:
        f.write("first  line\n\n tab\there \r\nlast é")
    assert [r.value for r in read_lines(spark, f"{scratch}/lines.txt").collect()] == ["first  line", "", " tab\there ", "last é"]


def test_local_rows_keep_their_declared_types_and_can_be_shown(spark, capsys):
    rows = from_rows(spark, [("tradeUnit:000001", "000007"), ("tradeUnit:000002", None)], UNIT_MAP)
    assert rows.schema == UNIT_MAP and [r.value for r in rows.collect()] == ["000007", None]
    preview(rows, rows=1)
    shown = capsys.readouterr().out
    assert "key: string" in shown and "tradeUnit:000001" in shown and "tradeUnit:000002" not in shown
