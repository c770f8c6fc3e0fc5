"""Guarded division of two whole-number texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Whole-number text: optional sign and decimal digits.
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+\z"


def safe_average(score: Column | str, people: Column | str) -> Column:
    """``score / people`` as a double when both are whole-number texts
    (surrounding spaces ignored) and ``people`` is not zero; 0.0 otherwise,
    never NULL."""
    s = F.trim(_col(score))
    p = F.trim(_col(people))
    readable = s.rlike(WHOLE_NUMBER_TEXT) & p.rlike(WHOLE_NUMBER_TEXT)
    s_num = s.try_cast("double")
    p_num = p.try_cast("double")
    return F.coalesce(
        F.when(readable & (p_num != 0), s_num / p_num),
        F.lit(0.0)).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
