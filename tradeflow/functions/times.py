"""Strict parsing of the clearing system's time and date texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_timestamp_ntz(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a wall-clock time; anything else (other
    layouts, ``None``, impossible dates) gives NULL."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as a date; anything else gives NULL."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
