"""Daily prices per security, and positions valued at them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tradeflow.functions.codes import rtrim_spaces
from tradeflow.functions.money import clear_net


def price_bars(trades: DataFrame) -> DataFrame:
    """Opening, highest, lowest, closing and volume-weighted price per security
    (pad spaces removed) and day of trade, with the close of its day before.

    Trades of a day are ordered by time, id and price.  Trades without a time are
    left out.  ``vwap`` is NULL when the day's volumes add up to zero.  The window
    runs over one row per security and day, never over trades.
    """
    order = F.struct("tradeTime", "id", "tradePrice")
    bars = (trades.where(F.col("tradeTime").isNotNull())
            .withColumns({"securityId": rtrim_spaces("securityId"), "day": F.to_date("tradeTime")})
            .groupBy("securityId", "day")
            .agg(F.min_by("tradePrice", order).alias("open"), F.max("tradePrice").alias("high"),
                 F.min("tradePrice").alias("low"), F.max_by("tradePrice", order).alias("close"),
                 F.try_divide(F.sum(clear_net()).cast("double"), F.sum("tradeVolume").cast("double")).alias("vwap")))
    return bars.withColumn("previous_close", F.lag("close").over(Window.partitionBy("securityId").orderBy("day")))


def value_positions(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``price``, ``price_date`` and ``market_value`` to positions: the close
    of the latest day not after ``bookdate`` on which the security traded.

    Positions without a date or without such a close keep their row, with NULLs.
    Closes are first carried over the days between two trading days, so a position
    meets exactly one of them in an equi-join; dates after a security's last
    trading day look up that day.
    """
    closes = bars.select("securityId", F.col("day").alias("price_date"), F.col("close").alias("price"))
    following = F.lead("price_date").over(Window.partitionBy("securityId").orderBy("price_date"))
    carried = (closes.withColumn("_until", F.coalesce(F.date_sub(following, 1), "price_date"))
               .withColumn("_day", F.explode(F.sequence("price_date", "_until"))).drop("_until"))
    last = closes.groupBy("securityId").agg(F.max("price_date").alias("_last"))
    day = F.when(F.col("bookdate").isNotNull(), F.least("bookdate", "_last"))
    return (positions.join(last, "securityId", "left").withColumn("_day", day)
            .join(carried, ["securityId", "_day"], "left")
            .select(*positions.columns, "price", "price_date",
                    (F.col("remainingBalance") * F.col("price")).alias("market_value")))


def value_messages(positions: DataFrame, trades: DataFrame, max_age_minutes: int) -> DataFrame:
    """Position messages with ``price``, ``price_time`` and ``market_value``: the price of
    the latest trade of their security, by broker time, that is neither after them nor
    more than ``max_age_minutes`` before.

    Of trades at one time the one with the higher partition, then offset, counts.
    Pad spaces of securities are ignored.  Messages without such a trade, or without a
    security, keep their row, with NULLs.  Time is cut into slots as long as the maximum
    age, and each trade is put in its slot and the next, so a position looks at its own
    slot only and a busy security spreads over tasks by time.
    """
    if max_age_minutes < 1:
        raise ValueError("max_age_minutes must be positive")
    age = max_age_minutes * 60_000_000
    slot = F.floor(F.unix_micros("timestamp") / F.lit(age))
    place = ["timestamp", "partition", "offset"]
    prices = (trades.where("securityId is not null and tradePrice is not null")
              .select(rtrim_spaces("securityId").alias("_security"), F.explode(F.array(slot, slot + 1)).alias("_slot"),
                      *place, F.struct(F.col("tradePrice").alias("price"), F.col("timestamp").alias("at")).alias("_trade")))
    asked = positions.select(rtrim_spaces("securityId").alias("_security"), slot.alias("_slot"), *place,
                             F.struct(*[c for c in positions.columns if c not in place]).alias("_position"))
    so_far = (Window.partitionBy("_security", "_slot").orderBy("timestamp", F.col("_position").isNotNull(), "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (asked.unionByName(prices, allowMissingColumns=True)
             .withColumn("_last", F.last("_trade", ignorenulls=True).over(so_far)).where("_position is not null"))
    fresh = F.unix_micros("timestamp") - F.unix_micros("_last.at") <= age
    price = F.when(fresh, F.col("_last.price"))
    return found.select("partition", "offset", *[F.col(f"_position.{c}").alias(c) for c in (
        "securityId", "investorId", "stockBookUnit", "remainingBalance")], price.alias("price"),
        F.when(fresh, F.col("_last.at")).alias("price_time"),
        (F.col("_position.remainingBalance") * price).cast("decimal(35,4)").alias("market_value"))
