"""Booking-unit lookup: the unit map as a dimension table.

The map holds keys ``tradeUnit:<unit>`` and booking units as values.  A
lookup is a many-to-one left equi-join on the prefixed key, so a miss keeps
the row with NULL.  The map is broadcast only when its size is known to be
small: by Spark's size estimate against ``spark.sql.autoBroadcastJoinThreshold``,
re-checked at run time by adaptive execution.  A larger map is joined by shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, functions as F

from tradeflow.functions.codes import prefixed_key, rtrim_spaces
from tradeflow.schemas import UNIT_KEY_PREFIX

# (trading-unit column, booking-unit column) of each party of a trade.
TRADE_SIDES = (("tradeUnit", "bookUnit"),
               ("counterpartyTradeUnit", "counterpartyBookUnit"))


class DuplicateKeyError(ValueError):
    """A lookup map holds a key more than once, so a join would multiply rows."""


def checked_map(unit_map: DataFrame, verify_unique: bool = False) -> DataFrame:
    """The map ready for lookups: ``key`` and ``value`` only.

    Keys must be unique (the stored map and :func:`upsert_map` guarantee it);
    with ``verify_unique`` a map with repeated keys is refused rather than
    silently multiplying rows.
    """
    m = unit_map.select("key", "value")
    if verify_unique:
        stats = m.agg(F.count_distinct("key").alias("k"), F.count("key").alias("nn")).first()
        if stats["k"] != stats["nn"]:
            raise DuplicateKeyError(
                f"lookup map has {stats['nn'] - stats['k']} repeated keys; "
                "apply upsert_map or latest_writes first")
    return m


def lookup(df: DataFrame, unit_col: str, unit_map: DataFrame, out_col: str,
           prefix: str = UNIT_KEY_PREFIX, checked: bool = False) -> DataFrame:
    """Add ``out_col``: the map value for ``prefix + df[unit_col]``, compared
    exactly (no trimming, case-sensitive), NULL on a miss.

    ``checked`` means ``unit_map`` already went through :func:`checked_map`.
    """
    m = (unit_map if checked else checked_map(unit_map)).alias(f"_m_{out_col}")
    joined = df.join(m, prefixed_key(df[unit_col], prefix)
                     == F.col(f"_m_{out_col}.key"), "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.col(f"_m_{out_col}.value").alias(out_col))


def attach_book_units(trades: DataFrame, unit_map: DataFrame,
                      sides: Sequence[tuple[str, str]] = TRADE_SIDES) -> DataFrame:
    """Look up both parties independently: ``bookUnit`` from ``tradeUnit``
    and ``counterpartyBookUnit`` from ``counterpartyTradeUnit``.

    Both joins read the same map; a broadcast of it is built once and reused.
    """
    m = checked_map(unit_map)
    out = trades
    for unit_col, out_col in sides:
        out = lookup(out, unit_col, m, out_col, checked=True)
    return out


def lookup_with_fallback(df: DataFrame, unit_col: str,
                         load_map: Callable[[], DataFrame] | None,
                         out_col: str = "bookUnit",
                         prefix: str = UNIT_KEY_PREFIX) -> DataFrame:
    """Lookup that survives a map outage.

    ``load_map`` returns the map.  When it is ``None``, or its store cannot be
    reached or holds no map, ``out_col`` holds the prefixed key itself for
    every row.  ``fell_back`` records which case applied.  A plain miss still
    gives NULL.  Other errors are raised, and so is a failure while the rows of
    a map that was found are read.
    """
    unit_map = None
    if load_map is not None:
        try:
            unit_map = load_map()
            unit_map.schema  # resolve now so a missing map is seen here
        except (OSError, Py4JJavaError):
            unit_map = None
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            unit_map = None
    if unit_map is None:
        return df.withColumns({out_col: prefixed_key(F.col(unit_col), prefix),
                               "fell_back": F.lit(True)})
    return lookup(df, unit_col, unit_map, out_col).withColumn("fell_back", F.lit(False))


def latest_writes(updates: DataFrame) -> DataFrame:
    """The latest write per key: greatest ``updated_at``, ties broken by the
    greatest ``seq``.  Partial aggregation combines a hot key's writes on the
    map side."""
    return (updates.groupBy("key")
            .agg(F.max_by("value", F.struct("updated_at", "seq")).alias("value")))


def _with_latest_write(current: DataFrame, updates: DataFrame) -> DataFrame:
    """``key, _old, _new``: the map's value and the latest write of every key."""
    latest = latest_writes(updates).select("key", F.col("value").alias("_new"))
    return current.select("key", F.col("value").alias("_old")).join(latest, "key", "full_outer")


def upsert_map(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The map after applying logged writes: a key's latest write replaces
    its value, keys without writes keep theirs, new keys are added."""
    return _with_latest_write(current, updates).select("key", F.coalesce("_new", "_old").alias("value"))


def rebooked_units(base: DataFrame, updates: DataFrame) -> DataFrame:
    """``key, old_book_unit, new_book_unit`` of the keys whose booking unit differs
    after all logged writes, pad spaces aside.  A key that was changed and changed
    back is not among them; one that is new has no old unit."""
    old, new = rtrim_spaces("_old"), rtrim_spaces("_new")
    return (_with_latest_write(base, updates).where(new.isNotNull() & ~new.eqNullSafe(old))
            .select("key", old.alias("old_book_unit"), new.alias("new_book_unit")))


def map_changes(base: DataFrame, updates: DataFrame, bucket: str = "day") -> DataFrame:
    """Each logged write that changed its key's value, with the value before
    and after.

    Writes of a key are ordered by (``updated_at``, ``seq``); the value
    before a write is the previous write's, or the base map's for a key's
    first write (NULL when the key is new).  Writes that repeat the current
    value are left out.  Skew-safe: writes are ordered inside (key, time
    bucket) and the first write of a bucket takes the last value of the
    key's earlier buckets from a table bounded by keys x buckets.
    """
    u = updates.select("key", "seq", "updated_at", "value",
                       F.date_trunc(bucket, F.col("updated_at")).alias("_slot"))
    local = u.withColumn("_prev", F.lag("value").over(
        Window.partitionBy("key", "_slot").orderBy("updated_at", "seq")))
    last = (u.groupBy("key", "_slot")
            .agg(F.max_by("value", F.struct("updated_at", "seq")).alias("_last")))
    carry = last.select("key", "_slot", F.lag("_last").over(
        Window.partitionBy("key").orderBy("_slot")).alias("_carry"))
    prior = base.select("key", F.col("value").alias("_base"))
    before = F.coalesce("_prev", "_carry", "_base")
    return (local.join(carry, ["key", "_slot"], "left").join(prior, "key", "left")
            .select("key", "seq", "updated_at", before.alias("before"),
                    F.col("value").alias("after"))
            .where(~F.col("before").eqNullSafe(F.col("after"))))


def _writes_by_day(updates: DataFrame) -> DataFrame:
    """``key, day, writes, carried``: a key's writes of each day, and its last
    write before that day.  Days between two writes are there too, so the table
    grows with keys and days, never with what is looked up in it."""
    writes = updates.groupBy("key", _day(F.col("updated_at")).alias("written")).agg(
        F.collect_list(F.struct("updated_at", "seq", "value")).alias("writes"))
    in_order = Window.partitionBy("key").orderBy("written")
    last = F.array_max("writes")
    days = writes.select("key", "written", "writes", last.alias("last"), F.lag(last).over(in_order).alias("before"),
                         F.coalesce(F.lead("written").over(in_order) - 1, "written").alias("until"))
    same = F.col("day") == F.col("written")
    return (days.withColumn("day", F.explode(F.sequence("written", "until")))
            .select("key", "day", F.when(same, F.col("writes")).alias("writes"),
                    F.when(same, F.col("before")).otherwise(F.col("last")).alias("carried")))


def _day(at: Column) -> Column:
    """Day number in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(at) / 86400)


def units_as_of(requests: DataFrame, unit_map: DataFrame, updates: DataFrame,
                sides: Sequence[tuple[str, str]] = (("unit", "value"),), at: str = "at",
                prefix: str = UNIT_KEY_PREFIX) -> DataFrame:
    """Add the booking unit in effect at time ``at`` for each (unit column, new
    column) of ``sides``.

    The value in effect for unit u at time t is the write with key
    ``prefix + u`` and the greatest (``updated_at``, ``seq``) not after t;
    without one, the base map's value; else NULL.  ``requests`` are only joined,
    by key and by key and day, so their rows are neither sorted nor gathered.
    """
    updates = updates.where("key is not null and updated_at is not null")
    latest = updates.groupBy("key").agg(
        F.max(F.struct("updated_at", "seq", "value")).alias("latest"))
    units = checked_map(unit_map).withColumnRenamed("value", "base").join(latest, "key", "full_outer")
    days = _writes_by_day(updates)
    out = requests
    for unit, name in sides:
        key, time = prefixed_key(F.col(f"r.{unit}"), prefix), F.col(f"r.{at}")
        earlier = F.array_max(F.filter("d.writes", lambda w: w["updated_at"] <= time))
        value = (F.when(earlier.isNotNull(), earlier["value"])
                 .when(F.col("d.carried").isNotNull(), F.col("d.carried.value"))
                 .when(F.col("u.latest.updated_at") <= time, F.col("u.latest.value"))
                 .otherwise(F.col("u.base")))
        out = (out.alias("r").join(units.alias("u"), key == F.col("u.key"), "left")
               .join(days.alias("d"), (key == F.col("d.key")) & (_day(time) == F.col("d.day")), "left")
               .select("r.*", value.alias(name)))
    return out
