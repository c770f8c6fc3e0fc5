"""Exact row numbering without a single-task window.

``row_number()`` over one large group sends the whole group to one task.
Here rows are numbered inside small buckets that follow the order, and each
bucket is shifted by the row counts of the buckets before it.  Only the
per-bucket count table, whose size is bounded by the number of buckets, is
ever ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Offsets or line numbers per bucket: bounds the rows one window task sorts.
DEFAULT_BUCKET_SPAN = 1 << 20


def sequence_numbers(df: DataFrame, group_cols: Sequence[str],
                     order_cols: Sequence[str | Column],
                     bucket_cols: Sequence[Column], name: str = "seq",
                     total_name: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside ``group_cols``
    in ``order_cols`` order, exactly as ``row_number`` would give.

    ``bucket_cols`` must never decrease along the order within a group (for
    example ``offset div span``).  ``order_cols`` should be unique within a
    group so the numbering is deterministic and survives task retries.
    With ``total_name`` the group's row count is added too.
    """
    bucket_names = [f"_bucket{i}" for i in range(len(bucket_cols))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(bucket_cols, bucket_names)])
    inner = Window.partitionBy(*group_cols, *bucket_names).orderBy(*order_cols)
    local = keyed.withColumn("_local", F.row_number().over(inner))

    counts = keyed.groupBy(*group_cols, *bucket_names).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy(*bucket_names)
    counts = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(
            running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if total_name:
        counts = counts.withColumn(
            total_name, F.sum("_n").over(Window.partitionBy(*group_cols)))
    # Null-safe join back: a NULL group or bucket value is a bucket too.
    keys = [*group_cols, *bucket_names]
    c = counts.drop("_n").select(*[F.col(k).alias(f"_c_{k}") for k in keys], "_before",
                                 *([total_name] if total_name else []))
    cond = [local[k].eqNullSafe(c[f"_c_{k}"]) for k in keys]
    out = local.join(c, cond, "inner").drop(*[f"_c_{k}" for k in keys])
    out = out.withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
    return out.drop("_local", "_before", *bucket_names)
