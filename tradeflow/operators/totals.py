"""Totals over trades, legs and payments.

Every total is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a hot security or unit is combined on the map side and the
shuffle carries one row per key and task.  Sums of money are exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, functions as F

from tradeflow.functions.money import clear_net, join_parts, whole_parts
from tradeflow.operators.lookup import checked_map
from tradeflow.schemas import UNIT_KEY_PREFIX


def volume_by_security(trades: DataFrame) -> DataFrame:
    """All-time traded volume per security.  ``total_transaction_amount``
    is a volume despite its name; every row counts, repeats included."""
    return trades.groupBy("securityId").agg(
        F.sum("tradeVolume").alias("total_transaction_amount"))


def clearing_summary(enriched: DataFrame) -> DataFrame:
    """Per security: volume, total clearing amount and the number of trades
    with at least one unmapped trading unit."""
    unmapped = F.col("bookUnit").isNull() | F.col("counterpartyBookUnit").isNull()
    return enriched.groupBy("securityId").agg(
        F.sum("tradeVolume").alias("total_transaction_amount"),
        F.sum("clearNet").alias("total_clear_net"),
        F.count_if(unmapped).alias("unmapped_trades"))


def amount_by_card_type(payments: DataFrame) -> DataFrame:
    """All-time payment total per card type text (exact; NULL is a group)."""
    return payments.groupBy("transaction_card_type").agg(
        F.sum("transaction_amount").alias("total_transaction_amount"))


def daily_security_volume(trades: DataFrame) -> DataFrame:
    """Volume, clearing amount and trade count per trade date and security."""
    return trades.groupBy("tradedate", "securityId").agg(
        F.sum("tradeVolume").alias("volume"),
        F.sum(clear_net()).alias("clear_net"),
        F.count(F.lit(1)).alias("trades"))


def net_position_by_book_unit(legs: DataFrame) -> DataFrame:
    """Net signed volume and clearing amount per booking unit and security.
    Over all legs the nets sum to zero."""
    return legs.groupBy("bookUnit", "securityId").agg(
        F.sum("tradeVolume").alias("net_volume"),
        F.sum("clearNet").alias("net_clear_net"),
        F.count(F.lit(1)).alias("legs"))


def investor_security_totals(legs: DataFrame) -> DataFrame:
    """Net and gross volume per investor, booking unit and security,
    counting the investor on whichever side of a trade it stands."""
    return legs.groupBy("investorId", "bookUnit", "securityId").agg(
        F.sum("tradeVolume").alias("net_volume"),
        F.sum(F.abs("tradeVolume")).alias("gross_volume"),
        F.count(F.lit(1)).alias("legs"))


def unmapped_trade_units(trades: DataFrame, unit_map: DataFrame,
                         prefix: str = UNIT_KEY_PREFIX) -> DataFrame:
    """Trading-unit texts with no map entry, with their use on each side.

    Units are counted first (one row per unit after partial aggregation),
    then checked against the map, so the join sees only distinct units.
    """
    uses = trades.select(F.inline(F.array(
        F.struct(F.col("tradeUnit").alias("unit"), F.lit(1).alias("own"),
                 F.lit(0).alias("cp")),
        F.struct(F.col("counterpartyTradeUnit").alias("unit"), F.lit(0).alias("own"),
                 F.lit(1).alias("cp")))))
    counted = (uses.where(F.col("unit").isNotNull()).groupBy("unit")
               .agg(F.sum("own").cast("long").alias("own_trades"),
                    F.sum("cp").cast("long").alias("counterparty_trades")))
    keys = checked_map(unit_map).select("key")
    return counted.join(keys, F.concat(F.lit(prefix), F.col("unit")) == F.col("key"),
                        "left_anti")


def daily_amount_by_card_type(payments: DataFrame) -> DataFrame:
    """Payment total and number of payments per card type and day of payment.
    Unreadable payments count in the group without day and type."""
    return (payments.groupBy(F.to_date("transaction_datetime").alias("transaction_date"), "transaction_card_type")
            .agg(F.sum("transaction_amount").alias("total_transaction_amount"),
                 F.count(F.lit(1)).alias("payments")))


def totals_by_level(legs: DataFrame, columns: Sequence[str] = ("tradedate", "bookUnit", "securityId")) -> DataFrame:
    """Volumes and clearing amounts of every combination of ``columns``, with ``level``
    naming the columns that a row is for ('all' for none).

    A column outside a row's level is NULL, and so is a group whose value is NULL; the
    level tells them apart.  Legs are added up at the finest level first, and the other
    levels start from its groups.  There may be nearly as many of these as legs, so they
    aren't grouped again for their own level, and amounts are added up as whole numbers
    that become decimals again at the end.
    """
    sums = {"net_volume": "decimal(27,2)", "gross_volume": "decimal(27,2)",
            "net_clear_net": "decimal(38,4)", "gross_clear_net": "decimal(38,4)"}
    parts, totals = {}, {}
    for name, column in (("volume", "tradeVolume"), ("clear_net", "clearNet")):
        money = legs.schema[column].dataType
        signed = whole_parts(column, money.precision, money.scale)
        for total, values in ((f"net_{name}", signed), (f"gross_{name}", [F.abs(p) for p in signed])):
            own = {f"{total}_{i}": p for i, p in enumerate(values)}
            parts |= own
            totals[total] = join_parts(list(own), money.scale)
    finest = (legs.select(*columns, *[p.alias(n) for n, p in parts.items()]).groupBy(*columns)
              .agg(F.count(F.lit(1)).alias("legs"), *[F.sum(n).alias(n) for n in parts]))
    subtotals = [list(some) for size in range(len(columns)) for some in combinations(columns, size)]
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    coarser = finest.groupingSets(subtotals, *columns).agg(
        chosen.alias("level"), *[F.sum(n).alias(n) for n in ("legs", *parts)])
    return (coarser.unionByName(finest.withColumn("level", F.lit(",".join(columns))))
            .select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *columns, "legs",
                    *[totals[total].cast(t).alias(total) for total, t in sums.items()]))
