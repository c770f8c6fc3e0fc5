"""Code columns: lookup keys and pad-space handling."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tradeflow.schemas import UNIT_KEY_PREFIX


def prefixed_key(unit: Column | str, prefix: str = UNIT_KEY_PREFIX) -> Column:
    """``prefix`` followed by the unit text exactly as stored; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(unit))


def rtrim_spaces(code: Column | str) -> Column:
    """Remove trailing pad spaces (only U+0020), as a fixed-width char column
    would; a lone ``' '`` becomes the empty string."""
    return F.rtrim(_col(code))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
