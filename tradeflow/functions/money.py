"""Exact money arithmetic on ``decimal(17,2)`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, functions as F

from tradeflow.schemas import CLEAR_NET, MONEY

# Money text as the trade table accepts it: optional minus, digits and at
# most two decimals.  Range is checked separately by the cast.
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# A JSON number without exponent that is exact with two decimals, and one with exponent.
_TWO_DECIMALS = r"^-?[0-9]+(\.[0-9]{1,2}0*)?\z"
_EXPONENT = r"^-?[0-9]+(\.[0-9]+)?[eE][-+]?[0-9]+\z"


def clear_net(price: Column | str = "tradePrice",
              volume: Column | str = "tradeVolume") -> Column:
    """Clearing amount of a trade: price x volume, exact, ``decimal(35,4)``.

    No rounding, fee or netting; NULL when either input is NULL.
    """
    return (_col(price) * _col(volume)).cast(CLEAR_NET)


def negate(c: Column | str) -> Column:
    """Unary minus that keeps the decimal type; NULL stays NULL."""
    return -_col(c)


def whole_parts(amount: Column | str, precision: int, scale: int) -> list[Column]:
    """A decimal of up to 36 digits as whole numbers of up to nine digits each, lowest
    first and all with its sign; NULL gives NULLs.

    Sums of these are sums of longs, which take far less time than sums of wide
    decimals and are exact over billions of rows.  :func:`join_parts` turns them back.
    """
    amount, low_end = _col(amount), F.lit(Decimal(10 ** (18 - scale)))
    low = amount if precision <= 18 else amount % low_end
    numbers = [(low * F.lit(10 ** scale)).cast("long")]
    if precision > 18:
        numbers.append(((amount - low) / low_end).cast("long"))
    return [part for n in numbers for part in (n % 10 ** 9, F.call_function("div", n, F.lit(10 ** 9)))]


def join_parts(parts: Sequence[Column | str], scale: int) -> Column:
    """The exact decimal that sums of :func:`whole_parts` add up to."""
    parts = [_col(p) for p in parts]
    places = [F.lit(Decimal(1).scaleb(9 * i - scale)) for i in range(len(parts))]
    exact = reduce(add, [p.cast("decimal(19,0)") * place for p, place in zip(parts, places, strict=True)])
    # Most amounts fit in one long, which needs a single decimal operation.
    fits = reduce(and_, [p == 0 for p in parts[2:]], (F.abs(parts[0]) < 10 ** 18) & (F.abs(parts[1]) < 10 ** 9))
    return F.when(fits, (parts[1] * 10 ** 9 + parts[0]).cast("decimal(19,0)") * places[0]).otherwise(exact)


def exact_money(text: Column) -> Column:
    """``decimal(17,2)`` from the text of a JSON number, only when no digit is lost.

    Values with more than two decimals or more than fifteen integer digits
    give NULL instead of being rounded, and so does text that is no such number,
    as with grouped digits (``1,234.50``) or a trailing point.
    """
    wide = text.try_cast("decimal(38,18)")
    narrowed = wide.try_cast(MONEY)
    return (F.when(text.rlike(_TWO_DECIMALS), text.try_cast(MONEY))
            .when(text.rlike(_EXPONENT) & (narrowed == wide), narrowed))


def money_text_valid(text: Column) -> Column:
    """True when ``text`` (already trimmed) is money the table accepts."""
    return text.rlike(MONEY_TEXT) & text.try_cast(MONEY).isNotNull()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
