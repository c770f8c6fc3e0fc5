"""JSON encoding of rows as message values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Nulls are written, never dropped; trade times and dates use the feed's
# layouts; instants keep their microseconds so a value reads back unchanged.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def json_value(*columns: Column | str) -> Column:
    """A JSON object of ``columns`` in the given order.

    Decimals are written as exact JSON numbers, strings are escaped and NULL
    fields appear as ``null`` without nulling the whole value.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)
