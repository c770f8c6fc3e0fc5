"""Table and topic outputs really write and read back."""

import os

from pyspark.sql import functions as F

from tradeflow.plans import tables as PT
from tradeflow.schemas import STOCK_BOOK_COLUMNS, TRADE_COLUMNS
from tradeflow.sinks import tables as ST
from tradeflow.sinks.topics import latest_per_key, publish, read_published
from tradeflow.sources.tables import id_range_predicates, read_jdbc_table


def test_trade_load_appends_once_and_quarantines(spark, tiny_dir, scratch):
    table, quarantine = f"{scratch}/trades", f"{scratch}/rejects"
    stored = spark.read.parquet(f"{tiny_dir}/trade_detail.parquet")
    ST.append_table(stored.withColumn("load_id", F.lit("initial")), table,
                    ["tradedate", "load_id"])
    loads = spark.read.parquet(f"{tiny_dir}/trade_loads.parquet")
    first = ST.load_trades(spark, loads, table, quarantine)
    expect = PT.trade_table_load(spark, tiny_dir)
    assert first["accepted"] == expect.count()
    assert first["accepted"] + first["rejected"] == loads.count()
    after = spark.read.parquet(table)
    after_rows = after.collect()
    assert len(after_rows) == stored.count() + expect.count()
    loaded_ids = after.where(F.col("load_id") != "initial").select("id")
    assert sorted(loaded_ids.collect()) == sorted(expect.select("id").collect())
    # the same load again rewrites the same rows: nothing is appended twice
    second = ST.load_trades(spark, loads, table, quarantine)
    assert (second["accepted"], second["rejected"]) == (first["accepted"], first["rejected"])
    again = spark.read.parquet(table).collect()
    assert sorted(again, key=str) == sorted(after_rows, key=str)
    assert spark.read.parquet(quarantine).count() == first["rejected"]


def test_trade_load_recovers_from_a_partial_write(spark, tiny_dir, scratch):
    table, quarantine = f"{scratch}/trades", f"{scratch}/rejects"
    stored = spark.read.parquet(f"{tiny_dir}/trade_detail.parquet")
    ST.append_table(stored.withColumn("load_id", F.lit("initial")), table,
                    ["tradedate", "load_id"])
    loads = spark.read.parquet(f"{tiny_dir}/trade_loads.parquet")
    load_id = ST.load_identity(loads)
    # a run that died after writing part of its rows (made up for the test)
    partial = (PT.trade_table_load(spark, tiny_dir).drop("load_line").limit(5)
               .withColumn("load_id", F.lit(load_id)))
    partial.write.mode("append").partitionBy("tradedate", "load_id").parquet(table)
    ST.load_trades(spark, loads, table, quarantine)
    final = spark.read.parquet(table)
    assert final.count() == stored.count() + PT.trade_table_load(spark, tiny_dir).count()


def test_repeated_loads_keep_their_ids(spark, scratch):
    table, quarantine = f"{scratch}/trades", f"{scratch}/rejects"

    def load(volumes):  # load lines made up for the test; both files share a name
        lines = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "trade_loads.parquet"))
        return lines.orderBy("load_line").limit(40).withColumn("source_file", F.lit("one-name")).where(volumes)

    def ids():
        return {(r.load_id, r.id) for r in spark.read.parquet(table).select("load_id", "id").collect()}

    first, second = load("load_line % 2 = 0"), load("load_line % 2 = 1")
    ST.load_trades(spark, first, table, quarantine)
    before = ids()
    ST.load_trades(spark, second, table, quarantine)
    both = ids()
    ST.load_trades(spark, first, table, quarantine)
    assert before and before < both == ids()


def test_stock_book_load_counts(spark, odd_dir, scratch):
    book = spark.read.parquet(f"{odd_dir}/book_positions.parquet")
    stats = ST.load_stock_book(spark, book, f"{scratch}/book", f"{scratch}/quarantine")
    loaded = spark.read.parquet(f"{scratch}/book")
    assert stats["loaded"] == loaded.count() == PT.stock_book_load(spark, odd_dir).count()
    assert loaded.select(*STOCK_BOOK_COLUMNS[:3]).distinct().count() == stats["loaded"]
    assert stats["loaded"] + stats["collapsed"] + stats["quarantined"] == book.count()


def test_map_versions_replace_as_a_whole(spark, tiny_dir, scratch):
    folder = f"{scratch}/unit_map"
    old = spark.read.parquet(f"{tiny_dir}/unit_params.parquet")
    ST.replace_versioned(spark, old, folder)
    new = PT.unit_map_upsert(spark, tiny_dir)
    ST.replace_versioned(spark, new, folder)
    current = ST.read_current_version(spark, folder)
    assert sorted(current.collect()) == sorted(new.collect())
    assert current.groupBy("key").count().where("count > 1").count() == 0


def test_topic_log_keeps_latest_per_key_and_overwrites_a_replayed_batch(spark, scratch):
    # messages made up for the test
    m1 = spark.createDataFrame([("a", "1"), ("b", "1")], "key string, value string")
    m2 = spark.createDataFrame([("a", "2")], "key string, value string")
    publish(m1, "bookSum", log_dir=scratch, batch_id=0)
    publish(m2, "bookSum", log_dir=scratch, batch_id=1)
    publish(m2, "bookSum", log_dir=scratch, batch_id=1)   # a retried batch
    log = read_published(spark, scratch, "bookSum")
    assert log.count() == 3
    assert {r.key: r.value for r in latest_per_key(log, ["key"]).collect()} == {"a": "2", "b": "1"}


def test_replayed_messages_parse_back_to_the_table(spark, odd_dir):
    from tradeflow.schemas import STOCK_BOOK, TRADE
    msgs = PT.trade_table_replay(spark, odd_dir)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    back = msgs.select(F.from_json(F.col("value").cast("string"), TRADE,
                                   {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}).alias("t")) \
        .select("t.*")
    table = spark.read.parquet(f"{odd_dir}/trade_detail.parquet").select(*TRADE_COLUMNS)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    book = PT.stock_book_replay(spark, odd_dir).select(
        F.from_json(F.col("value").cast("string"), STOCK_BOOK).alias("b")).select("b.*")
    stored = spark.read.parquet(f"{odd_dir}/book_positions.parquet")
    assert book.exceptAll(stored).count() == 0 and stored.exceptAll(book).count() == 0


def test_id_ranges_cover_every_id_once():
    preds = id_range_predicates(1, 100, 7)
    assert len(preds) == 7
    import duckdb
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM range(-5, 120) r(id) UNION ALL SELECT NULL")
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in preds]
    assert sum(counts) == 126


def test_jdbc_scan_split_by_id_ranges(spark, tiny_dir):
    # embedded in-memory Derby: no server, no port
    url = "jdbc:derby:memory:tradeflow_scan;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    stored = spark.read.parquet(f"{tiny_dir}/trade_detail.parquet").select(
        "id", "securityId", "tradeVolume")
    stored.write.jdbc(url, "TRADES", mode="overwrite", properties=props)
    scanned = read_jdbc_table(spark, url, "TRADES", props, partition_column='"id"',
                              num_partitions=5)
    assert scanned.rdd.getNumPartitions() == 5
    assert scanned.exceptAll(stored).count() == 0 and stored.exceptAll(scanned).count() == 0


def test_tables_created_once_with_their_types(spark, scratch):
    ST.create_tables(spark, "clearing_test", f"{scratch}/warehouse")
    ST.create_tables(spark, "clearing_test", f"{scratch}/warehouse")
    cols = {c.name: c.dataType for c in spark.table("clearing_test.trade_detail").schema}
    assert cols["tradePrice"] == "decimal(17,2)" or str(cols["tradePrice"]).startswith("Decimal")
    assert spark.table("clearing_test.book_positions").count() == 0


def test_generated_unit_map_and_scalar_function(spark):
    from tradeflow.functions.generate import build_unit_map
    from tradeflow.functions.udf import apply_scalar
    m = {r.key: r.value for r in build_unit_map(spark).collect()}
    assert len(m) == 10000 and m["tradeUnit:000000"] == "600000"
    assert m["tradeUnit:009999"] == "609999"
    df = spark.createDataFrame([(1, 2.0), (2, None)], "id bigint, x double")
    vec = apply_scalar(df, lambda s: s * 2, "double", ["x"], "y")
    row = apply_scalar(df, lambda v: None if v is None else v * 2, "double", ["x"], "y",
                       vectorized=False)
    assert {r.id: r.y for r in vec.collect()} == {r.id: r.y for r in row.collect()} == {1: 4.0, 2: None}


def test_word_count_per_batch_stream_carries_nothing_over(spark, scratch):
    import os
    from tradeflow.streaming.text import start_word_count_per_batch
    from tradeflow.streaming.runner import drain
    src = f"{scratch}/lines"
    os.makedirs(src)
    for i, text in enumerate(["a b a", "b  c"]):
        with open(f"{src}/f{i}.txt", "w") as fh:
            fh.write(text + "\n")
    lines = spark.readStream.option("maxFilesPerTrigger", "1").text(src)
    drain([start_word_count_per_batch(lines, f"{scratch}/out", f"{scratch}/ck",
                                      trigger="available_now")])
    per_batch = {}
    for r in spark.read.parquet(f"{scratch}/out").collect():
        per_batch.setdefault(r.batch, {})[r.word] = r["count"]
    assert sorted(per_batch) == [0, 1]
    assert sorted(per_batch.values(), key=len) == [{"a": 2, "b": 1}, {"b": 1, "": 1, "c": 1}]


def test_trade_table_scan_from_a_database_by_id_ranges(spark, tiny_dir):
    # embedded in-memory Derby: no server, no port
    url = "jdbc:derby:memory:tradeflow_trades;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    stored = spark.read.parquet(f"{tiny_dir}/trade_detail.parquet").select(
        F.col("id").alias("ID"), F.col("securityId").alias("SECURITYID"),
        F.col("tradeVolume").alias("TRADEVOLUME"))
    stored.write.jdbc(url, "TRADE_DETAIL", mode="overwrite", properties=props)
    scanned = PT.trade_table_scan(spark, tiny_dir, jdbc_url=url, num_partitions=4,
                                  jdbc_properties=props)
    assert scanned.rdd.getNumPartitions() == 4
    assert scanned.exceptAll(stored).count() == 0 and stored.exceptAll(scanned).count() == 0
