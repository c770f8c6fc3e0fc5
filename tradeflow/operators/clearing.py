"""Clearing: enrich trades and split them into signed legs.

A trade holds both parties.  Its own leg carries the investor's side as
stored; the counterparty leg carries the other investor, unit and booking
unit with volume and clearing amount negated (price is not negated), so the
two legs of a trade always sum to zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tradeflow.functions.money import clear_net, negate
from tradeflow.operators.lookup import attach_book_units
from tradeflow.schemas import LEG_COLUMNS


def with_clear_net(trades: DataFrame) -> DataFrame:
    """Add ``clearNet`` = price x volume, exact ``decimal(35,4)``."""
    return trades.withColumn("clearNet", clear_net())


def enrich_trades(trades: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Trades with ``bookUnit``, ``counterpartyBookUnit`` and ``clearNet``.

    Row count is unchanged: lookups are left joins on a unique-key map.
    """
    return with_clear_net(attach_book_units(trades, unit_map))


def _leg_expr(side: str, column: str):
    """Expression of one leg column for ``side`` ('own' or 'counterparty')."""
    if side == "own":
        return F.col(column)
    swapped = {"investorId": "counterpartyInvestorId",
               "tradeUnit": "counterpartyTradeUnit",
               "bookUnit": "counterpartyBookUnit"}
    if column in swapped:
        return F.col(swapped[column])
    if column in ("tradeVolume", "clearNet"):
        return negate(column)
    return F.col(column)


def _leg(side: str, columns: Sequence[str], carry: Sequence[str]) -> list:
    return ([F.col(c) for c in carry] + [F.lit(side).alias("side")]
            + [_leg_expr(side, c).alias(c) for c in columns])


def own_legs(enriched: DataFrame, carry: Sequence[str] = (),
             columns: Sequence[str] = LEG_COLUMNS) -> DataFrame:
    """The own party's leg of each enriched trade."""
    return enriched.select(*_leg("own", columns, carry)).drop("side")


def counterparty_legs(enriched: DataFrame, carry: Sequence[str] = (),
                      columns: Sequence[str] = LEG_COLUMNS) -> DataFrame:
    """The counterparty's leg of each enriched trade, signs reversed."""
    return enriched.select(*_leg("counterparty", columns, carry)).drop("side")


def clearing_legs(enriched: DataFrame, carry: Sequence[str] = (),
                  columns: Sequence[str] = LEG_COLUMNS) -> DataFrame:
    """Both legs of every trade in one pass, marked by ``side``.

    The same rows as the union of :func:`own_legs` and
    :func:`counterparty_legs`, but each trade is read once and expanded by a
    generator inside the same code-generated stage.  ``carry`` names extra
    columns (such as a message's partition and offset) kept on both legs;
    ``columns`` limits the leg columns, so an aggregate over a few of them
    lets the scan read only what it needs.
    """
    own = F.struct(*_leg("own", columns, carry))
    other = F.struct(*_leg("counterparty", columns, carry))
    return enriched.select(F.inline(F.array(own, other)))
