"""Stored tables: Parquet folders and JDBC databases.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Reads go through
Spark's Parquet reader so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A stream takes about this much of a backlog at a time; the rest follows in
# further micro-batches.
BATCH_BYTES = 4 << 30


def from_rows(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small local collection as a DataFrame with a declared schema."""
    return spark.createDataFrame(rows, schema)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one stored table, oldest first.

    The stream source wants a folder or a pattern.  The pattern here matches
    only the table's own name, so one call works for a table that is one file
    and for one that is a folder, and neighbours are left alone.
    """
    schema = read_table(spark, tables_dir, name).schema
    limit = (("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
             else ("maxBytesPerTrigger", BATCH_BYTES))
    reader = spark.readStream.schema(schema).option(limit[0], str(limit[1]))
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")


def id_range_predicates(lower: int, upper: int, num_partitions: int,
                        column: str = "id") -> list[str]:
    """WHERE clauses that split ``column`` into contiguous ranges.

    The first range is open below and also takes NULLs, the last is open
    above, and each boundary belongs to exactly one range, so every row is
    read once whatever ids the table holds.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be positive")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower + 1
    n = max(1, min(num_partitions, span))
    bounds = [lower + (span * i) // n for i in range(1, n)]
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    num_partitions: int = 1) -> DataFrame:
    """Parallel JDBC scan, split into ``num_partitions`` ranges of
    ``partition_column`` when one is given."""
    props = dict(properties or {})
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
            f"FROM {table}) b",
            properties=props).first()
        lower, upper = bounds[0], bounds[1]
        if lower is None:
            return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table,
        predicates=id_range_predicates(int(lower), int(upper), num_partitions,
                                       partition_column),
        properties=props)
