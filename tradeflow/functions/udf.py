"""Applying a caller's own Python function to columns.

The library's operators need no Python per row; this is for callers whose
rule has no built-in expression.  The vectorised form (a pandas UDF, Arrow
batches) is the default; the row form exists for functions that cannot take
a whole column at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DataType


def apply_scalar(df: DataFrame, fn: Callable, return_type: DataType | str,
                 columns: Sequence[str], out: str, vectorized: bool = True) -> DataFrame:
    """Add column ``out`` = ``fn`` over ``columns``.

    With ``vectorized`` the function receives one pandas Series per column
    and returns a Series; otherwise it receives plain values per row.
    """
    if vectorized:
        def batch(*series: pd.Series) -> pd.Series:
            return fn(*series)
        udf = F.pandas_udf(batch, return_type)
    else:
        udf = F.udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in columns]))
