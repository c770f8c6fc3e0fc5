"""A bit map of fixed size that tells which keys may be in a set.

It lets a large table drop most rows before a shuffle join: a key outside the
set passes only when its bit is taken by another key, and the join that
follows is exact.  The map has 2**24 bits (2 MB) whatever the size of the set,
so it is safe to send to every task; a set far larger than that lets most
rows pass and costs only the saving.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

BITS = 1 << 24


def build_sieve(df: DataFrame, key: str) -> np.ndarray:
    """The bit map of the 64-bit integers in column ``key``, as 64-bit words."""
    bit = F.pmod(F.col(key), F.lit(BITS))
    words = (df.where(F.col(key).isNotNull())
             .select((bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
             .toPandas())
    sieve = np.zeros(BITS // 64, dtype=np.int64)
    sieve[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return sieve.view(np.uint64)


def in_sieve(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (as a signed 64-bit integer) may be in the set."""
    bit = np.mod(keys.astype(np.int64, copy=False), BITS).astype(np.uint64)
    return (sieve[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def may_hold(sieve: np.ndarray, key: Column) -> Column:
    """``in_sieve`` as a column expression."""
    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(in_sieve(sieve, keys.fill_null(0).to_numpy(zero_copy_only=False)))

    return test(key)
