"""Typed tables: trade table, stock book, quarantine and the unit map.

Loads validate first and raise on any write failure.  A map replacement is
written to a new version folder that becomes visible in one step, so readers
see the old or the new map, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradeflow.operators import validation as V
from tradeflow.schemas import STOCK_BOOK_KEY


TRADE_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  id BIGINT, securityId STRING, investorId STRING, tradeUnit STRING,
  counterpartyInvestorId STRING, counterpartyTradeUnit STRING,
  tradePrice DECIMAL(17,2), tradeVolume DECIMAL(17,2), tradeType STRING,
  tradeTime TIMESTAMP_NTZ, tradedate DATE, load_id STRING)
USING parquet PARTITIONED BY (tradedate, load_id) LOCATION '{location}'"""

STOCK_BOOK_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  securityId STRING, investorId STRING, stockBookUnit STRING,
  remainingBalance DECIMAL(17,2), remainingBalanceBefore DECIMAL(17,2),
  transactionFlag STRING, bookdate DATE)
USING parquet LOCATION '{location}'"""


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the typed trade table (partitioned by trade
    date, then by the load that wrote the rows) and stock book if they are
    absent.  Codes are ``STRING``: a
    fixed-width char column would come back space-padded and break exact
    lookups.  Column rules are enforced by the loaders, not the tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    root = location.rstrip("/")
    spark.sql(TRADE_TABLE_DDL.format(name=f"{database}.trade_detail",
                                     location=f"{root}/trade_detail"))
    spark.sql(STOCK_BOOK_DDL.format(name=f"{database}.book_positions",
                                    location=f"{root}/book_positions"))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append to a Parquet table, creating it on first write."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(s, d):
        raise IOError(f"could not publish {src} as {dst}")


def load_identity(loads: DataFrame) -> str:
    """A stable id of a load, from all its lines: their number, and the sum and
    the exclusive or of their hashes, which combine before any shuffle."""
    line = F.xxhash64(*[F.col(c) for c in sorted(loads.columns)])
    found = loads.agg(F.count(F.lit(1)).alias("n"), F.sum(line.cast("decimal(38,0)")).alias("s"),
                      F.bit_xor(line).alias("x"))
    return found.select(F.sha2(F.concat_ws(",", "n", "s", "x"), 256)).first()[0]


def prepared_load(trade_table: str, load_id: str) -> str:
    """Folder with a load's numbered rows (``accepted``) and rejects."""
    return f"{trade_table.rstrip('/')}_loads/{load_id}"


def load_trades(spark: SparkSession, loads: DataFrame, trade_table: str,
                quarantine: str, load_id: str | None = None,
                stored: DataFrame | None = None) -> dict[str, int | str]:
    """Validate load lines, append accepted ones with ids to the trade table
    and write rejects with their reason to the quarantine table.

    A load is checked and numbered once, against the trade table and ``stored``
    (trades kept elsewhere), and the outcome is put beside the table in one
    step.  From there it is published to the load's own partitions, which are
    overwritten.  Running a load again, after a success, a failure part-way or
    other loads, therefore publishes the same rows under the same ids.  Any
    write failure raises.
    """
    load_id = load_id or load_identity(loads)
    prepared = prepared_load(trade_table, load_id)
    if not path_exists(spark, prepared):
        ids = spark.createDataFrame([], "id bigint") if stored is None else stored.select("id")
        if path_exists(spark, trade_table):
            trades = spark.read.parquet(trade_table)
            if "load_id" in trades.columns:
                trades = trades.where(F.col("load_id").isNull() | (F.col("load_id") != load_id))
            ids = ids.unionByName(trades.select("id"))
        checked = V.check_trade_loads(loads, ids).checkpoint()
        staging = f"{trade_table.rstrip('/')}_loads/_staging-{uuid.uuid4().hex}"
        V.loads_with_ids(checked, ids).write.parquet(f"{staging}/accepted")
        V.rejected_loads(checked).write.parquet(f"{staging}/rejected")
        _rename(spark, staging, prepared)
    accepted = spark.read.parquet(f"{prepared}/accepted")
    rejected = spark.read.parquet(f"{prepared}/rejected")
    # Adaptive execution gives a trading day as many tasks as its size needs.  Sorted
    # files let readers skip row groups when filtering by security or investor.
    rows = (accepted.drop("load_line").withColumn("load_id", F.lit(load_id))
            .hint("rebalance", "tradedate").sortWithinPartitions("securityId", "investorId"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tradedate", "load_id").parquet(trade_table))
    (rejected.withColumn("load_id", F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(quarantine))
    return {"accepted": accepted.count(), "rejected": rejected.count(), "load_id": load_id}


def load_stock_book(spark: SparkSession, book: DataFrame, table: str,
                    quarantine: str) -> dict[str, int]:
    """Load trimmed positions, one row per key; every row of a conflicting
    key goes to quarantine.  Both outputs are replaced as a whole, so a
    re-run gives the same tables.  Returns loaded, collapsed and
    quarantined counts."""
    groups = V.position_groups(book).checkpoint()
    loaded = groups.where(F.col("distinct_rows") == 1)
    loaded.select(*V.STOCK_BOOK_COLUMNS).write.mode("overwrite").parquet(table)
    bad = groups.where(F.col("distinct_rows") > 1).select(*STOCK_BOOK_KEY)
    conflicts = V.trimmed_positions(book).join(bad, STOCK_BOOK_KEY, "left_semi")
    conflicts.write.mode("overwrite").parquet(quarantine)
    stats = loaded.agg(F.count(F.lit(1)).alias("keys"),
                       F.sum(F.col("rows") - 1).alias("collapsed")).first()
    return {"loaded": int(stats["keys"] or 0), "collapsed": int(stats["collapsed"] or 0),
            "quarantined": conflicts.count()}


def replace_versioned(spark: SparkSession, df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next version of ``folder`` and return its path.

    The data is written to a hidden staging folder and renamed into place
    only when complete, so a reader never sees a half-written version.
    """
    folder = folder.rstrip("/")
    version = f"version={uuid.uuid1().time:020d}"
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    target = f"{folder}/{version}"
    _rename(spark, staging, target)
    return target


def read_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version written by :func:`replace_versioned`."""
    allv = spark.read.parquet(folder.rstrip("/"))
    newest = allv.select(F.max("version")).scalar()
    return allv.where(F.col("version") == newest).drop("version")
