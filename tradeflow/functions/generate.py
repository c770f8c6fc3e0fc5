"""Tables generated from a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradeflow.schemas import UNIT_KEY_PREFIX


def build_unit_map(spark: SparkSession, n: int = 10000, base: int = 600000,
                   prefix: str = UNIT_KEY_PREFIX) -> DataFrame:
    """Unit map whose unit i (six digits, zero-padded) books to ``base + i``,
    for i from 0 to n - 1, keyed as the lookup expects.  Generated in
    parallel by ``spark.range``."""
    return spark.range(n).select(
        F.concat(F.lit(prefix), F.lpad(F.col("id").cast("string"), 6, "0")).alias("key"),
        (F.col("id") + F.lit(base)).cast("string").alias("value"))
