"""First-in-first-out matching of what each position bought and sold.

Lots of one side follow each other, so each covers a stretch of the position's total
volume on that side: the n-th hundredth sold belongs to the n-th hundredth bought.  Two
lots match where their stretches overlap.

Most positions have few lots and are matched whole, after one shuffle.  In busy ones,
running totals are taken within a day and shifted by the days before, and stretches
meet in blocks of volume, so that even a position with very many trades spreads over
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradeflow.functions.codes import rtrim_spaces
from tradeflow.schemas import STOCK_BOOK_KEY

# Lots of a position that meet in one block, on average.
BLOCK_LOTS = 20_000
# Groups in which positions are counted to find busy ones.
GROUPS = 1 << 17
LOT = ["time", "id", "price"]
_VOLUME = "decimal(27,2)"


def position_lots(legs: DataFrame, opening: DataFrame) -> DataFrame:
    """Lots bought and sold per position: ``side, opens, time, id, price, volume``.

    The opening balance is the first lot of its side, without time, id and price.
    Legs of a side that agree in all three are one lot.  Legs without a booking unit
    or volume are left out.
    """
    side = lambda volume: F.when(volume > 0, "bought").otherwise("sold")
    traded = (legs.where("bookUnit is not null and tradeVolume <> 0")
              .select(rtrim_spaces("securityId").alias("securityId"), rtrim_spaces("investorId").alias("investorId"),
                      rtrim_spaces("bookUnit").alias("stockBookUnit"), side(F.col("tradeVolume")).alias("side"),
                      F.lit(False).alias("opens"), F.col("tradeTime").alias("time"), "id", F.col("tradePrice").alias("price"),
                      F.abs("tradeVolume").alias("volume")))
    first = (opening.where("remainingBalance <> 0")
             .select(*STOCK_BOOK_KEY, side(F.col("remainingBalance")).alias("side"), F.lit(True).alias("opens"),
                     F.lit(None).cast("timestamp_ntz").alias("time"), F.lit(None).cast("long").alias("id"),
                     F.lit(None).cast("decimal(17,2)").alias("price"), F.abs("remainingBalance").alias("volume")))
    return (traded.unionByName(first).groupBy(*STOCK_BOOK_KEY, "side", "opens", *LOT)
            .agg(F.sum("volume").cast(_VOLUME).alias("volume")))


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition &= a[c].eqNullSafe(b[f"_{c}"])
    return condition


def _stretches(lots: DataFrame) -> DataFrame:
    """Add ``begin`` and ``end``, the stretch of its side's volume that a lot covers."""
    side = [*STOCK_BOOK_KEY, "side"]
    # Days in order: the opening lot, dated lots, lots without a time.
    day = (F.when(F.col("opens"), F.lit(-(1 << 30))).when(F.col("time").isNull(), F.lit(1 << 30))
           .otherwise(F.unix_date(F.to_date("time"))))
    lots = lots.withColumn("day", day)
    days = lots.groupBy(*side, "day").agg(F.sum("volume").alias("_volume"))
    earlier = Window.partitionBy(*side).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*[F.col(c).alias(f"_{c}") for c in [*side, "day"]],
                       F.coalesce(F.sum("_volume").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(*side, "day").orderBy(*[F.asc_nulls_last(c) for c in LOT])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = lots.withColumn("_so_far", F.sum("volume").over(within))
    end = (F.col("_before") + F.col("_so_far")).cast(_VOLUME)
    return (local.join(days, _same(local, days, [*side, "day"]))
            .select(*side, *LOT, (end - F.col("volume")).cast(_VOLUME).alias("begin"), end.alias("end")))


def _shares(pieces: DataFrame, *within: str) -> DataFrame:
    """Volume between neighbouring ends and the lots that cover it.  ``pieces`` reach
    from ``floor`` up to their ``end``, in each position and ``within``."""
    # Going down from the top, the last lot seen on a side is the one that covers the
    # stretch below each end.
    down = Window.partitionBy(*STOCK_BOOK_KEY, *within).orderBy(F.desc("end"))
    lot = F.struct(*LOT)
    covering = lambda side: F.last(F.when(F.col("side") == side, lot), ignorenulls=True).over(down)
    below = F.coalesce(F.lead("end").over(down), F.col("floor"))
    return pieces.select(*STOCK_BOOK_KEY, covering("bought").alias("bought"), covering("sold").alias("sold"),
                         (F.col("end") - below).cast(_VOLUME).alias("volume")).where("volume > 0")


def _whole_shares(lots: DataFrame) -> DataFrame:
    """Shares of positions that one task can hold: one shuffle serves all steps."""
    so_far = (Window.partitionBy(*STOCK_BOOK_KEY, "side").orderBy(F.desc("opens"), *[F.asc_nulls_last(c) for c in LOT])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = lots.repartition(*STOCK_BOOK_KEY).select(
        *STOCK_BOOK_KEY, "side", *LOT, F.sum("volume").over(so_far).cast(_VOLUME).alias("end"), F.lit(0).cast(_VOLUME).alias("floor"))
    return _shares(ends)


def _block_shares(lots: DataFrame, block_lots: int) -> DataFrame:
    """Shares of busy positions, which are cut into blocks of volume."""
    lots = _stretches(lots)
    # Blocks of a position are equally wide, and as many as its lots need.
    sizes = (lots.groupBy(*[F.col(c).alias(f"_{c}") for c in STOCK_BOOK_KEY])
             .agg(F.max("end").alias("_total"), F.ceil(F.count(F.lit(1)) / F.lit(block_lots)).alias("_blocks")))
    width = F.greatest(F.lit("0.01").cast(_VOLUME), F.ceil(F.col("_total") / F.col("_blocks")).cast(_VOLUME))
    placed = lots.join(sizes, _same(lots, sizes, STOCK_BOOK_KEY)).withColumn("width", width)
    blocks = F.sequence(F.expr("begin div width"), F.expr("(end - 0.01) div width"))
    pieces = placed.withColumn("block", F.explode(blocks))
    floor = (F.col("block") * F.col("width")).cast(_VOLUME)
    pieces = pieces.withColumns({"floor": floor, "end": F.least(F.col("end"), (floor + F.col("width")).cast(_VOLUME))})
    # Lots that share volume on both sides of a block's edge are one match.
    return (_shares(pieces, "block").groupBy(*STOCK_BOOK_KEY, "bought", "sold")
            .agg(F.sum("volume").cast(_VOLUME).alias("volume")))


def match_lots(lots: DataFrame, block_lots: int = BLOCK_LOTS) -> DataFrame:
    """Matches between lots bought and sold, and what is left of each lot:
    ``matched, bought_time, bought_id, bought_price, sold_..., volume, gain``.

    ``lots`` is what :func:`position_lots` gives; it is read several times, so store it
    if it is large.  ``gain`` is the volume times the difference in price, exact, NULL
    where a price is missing.
    """
    # Positions are counted in groups, which are few.  A group with more than
    # ``block_lots`` lots may hold a busy position; its others are matched alike.
    lots = lots.withColumn("_group", F.pmod(F.xxhash64(*STOCK_BOOK_KEY), F.lit(GROUPS)))
    busy = F.broadcast(lots.groupBy("_group").agg(F.count(F.lit(1)).alias("_lots")).where(F.col("_lots") > block_lots).select("_group"))
    shares = (_whole_shares(lots.join(busy, "_group", "left_anti"))
              .unionByName(_block_shares(lots.join(busy, "_group", "left_semi").drop("_group"), block_lots)))
    price = F.col("sold.price") - F.col("bought.price")
    return shares.select(*STOCK_BOOK_KEY, (F.col("bought").isNotNull() & F.col("sold").isNotNull()).alias("matched"),
                         *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("bought", "sold") for c in LOT],
                         "volume", (F.col("volume") * price).cast("decimal(38,4)").alias("gain"))
