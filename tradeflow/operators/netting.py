"""Multilateral netting: settle what booking units owe each other with less money.

What two units owe each other on a day is set off first.  Then debts that run in a
circle are cancelled: if A owes B, B owes C and C owes A, the least of the three debts
comes off all of them, and no unit's balance changes.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Context, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

AMOUNT = "decimal(38,4)"
EXACT = Context(prec=40)


def bilateral_debts(enriched: DataFrame) -> DataFrame:
    """``day, payer, receiver, owed``: what is left between two booking units after
    setting off all clearing amounts of the day.

    The day is the trade date, else the date of the trade time, else NULL.  Trades
    with an unmapped unit or within one unit owe nothing.  Amounts are summed before
    the shuffle, so a busy pair costs one row per task.
    """
    payer, receiver = F.col("bookUnit"), F.col("counterpartyBookUnit")
    # One row per pair, its units in order; a positive sum is owed by the first.
    signed = F.when(payer < receiver, F.col("clearNet")).otherwise(-F.col("clearNet"))
    pairs = (enriched.where(payer != receiver)
             .groupBy(F.coalesce("tradedate", F.to_date("tradeTime")).alias("day"),
                      F.least(payer, receiver).alias("a"), F.greatest(payer, receiver).alias("b"))
             .agg(F.sum(signed).cast(AMOUNT).alias("owed")).where("owed <> 0"))
    forward = F.col("owed") > 0
    return pairs.select("day", F.when(forward, F.col("a")).otherwise(F.col("b")).alias("payer"),
                        F.when(forward, F.col("b")).otherwise(F.col("a")).alias("receiver"), F.abs("owed").alias("owed"))


def without_circles(debts: list[tuple[str, str, int]]) -> list[int]:
    """What is left of each debt (payer, receiver, amount) once no circle remains.

    Only what units owe in balance has to be paid.  It is sent along the debts by short
    ways, and what no way needs ran in circles.  Ways that together form a circle are rare
    and are cancelled one by one.
    """
    paid = _balances_paid(debts)
    used = [i for i, amount in enumerate(paid) if amount]
    for i, amount in zip(used, _cancelled([(*debts[i][:2], paid[i]) for i in used])):
        paid[i] = amount
    return paid


def _balances_paid(debts: list[tuple[str, str, int]]) -> list[int]:
    """The part of each debt that is needed to pay every unit's balance.

    ``steps`` is how far a unit is at least from one that is still to receive money.  It
    only grows, so a unit's debts are looked through once for every step.  What isn't sent
    yet always leads on to such a unit, since the debts as a whole settle all balances.
    """
    payers, receivers, left = (list(column) for column in zip(*debts)) if debts else ([], [], [])
    balance: dict[str, int] = defaultdict(int)
    out: dict[str, list[int]] = defaultdict(list)
    for i, payer in enumerate(payers):
        balance[payer] += left[i]
        balance[receivers[i]] -= left[i]
        out[payer].append(i)
    steps = dict.fromkeys(balance, 0)
    closer: dict[str, list[int]] = {unit: [] for unit in balance}
    for start in balance:
        path, unit = [], start
        while balance[start] > 0:
            if balance[unit] < 0:
                amount = min(balance[start], -balance[unit], min(left[i] for i in path))
                for i in path:
                    left[i] -= amount
                balance[start] -= amount
                balance[unit] += amount
                path, unit = [], start
                continue
            ways, here = closer[unit], steps[unit]
            while ways and not (left[ways[-1]] and steps[receivers[ways[-1]]] < here):
                ways.pop()
            if ways:
                path.append(ways[-1])
                unit = receivers[ways[-1]]
                continue
            out[unit] = still_open = [i for i in out[unit] if left[i]]
            far = [steps[receivers[i]] for i in still_open]
            nearest = min(far)
            closer[unit] = [i for i, n in zip(still_open, far) if n == nearest]
            steps[unit] = nearest + 1
            if path:
                unit = payers[path.pop()]
    return [amount - rest for (_, _, amount), rest in zip(debts, left)]


def _cancelled(debts: list[tuple[str, str, int]]) -> list[int]:
    """What is left of each debt after cancelling circle by circle.

    A walk follows open debts.  Where it meets itself, the circle's least debt comes
    off all of it; where it can't go on, the unit is done, for no circle leads through
    it.  Each debt is followed once for every circle it is part of.
    """
    left = [amount for _, _, amount in debts]
    out: dict[str, list[int]] = {}
    for i, (payer, _, _) in enumerate(debts):
        out.setdefault(payer, []).append(i)
    done: set[str] = set()
    for start in out:
        path, place = [], {start: 0}
        unit = start
        while unit not in done:
            open_debts = out.get(unit, [])
            while open_debts and (not left[open_debts[-1]] or debts[open_debts[-1]][1] in done):
                open_debts.pop()
            if not open_debts:
                done.add(unit)
                del place[unit]
                if path:
                    unit = debts[path.pop()][0]
                continue
            debt = open_debts[-1]
            path.append(debt)
            unit = debts[debt][1]
            if unit not in place:
                place[unit] = len(path)
                continue
            circle = path[place[unit]:]
            least = min(left[i] for i in circle)
            for i in circle:
                left[i] -= least
            # Go on from the payer of the first debt that is settled.
            keep = next(k for k in range(place[unit], len(path)) if not left[path[k]])
            for i in path[keep + 1:]:
                del place[debts[i][0]]
            unit = debts[path[keep]][0]
            del path[keep:]
    return left


def net_circles(debts: DataFrame) -> DataFrame:
    """Add ``remaining``, what is left of ``owed`` after cancelling circles within the day.

    ``debts`` is what :func:`bilateral_debts` gives.  One task holds one day's debts:
    one row per pair of units, however many trades there were, so its size is bounded by
    the units and not by the trades.
    """
    def run(day: pa.Table) -> pa.Table:
        payers, receivers = (day[c].to_pylist() for c in ("payer", "receiver"))
        owed = [int(amount.scaleb(4, EXACT)) for amount in day["owed"].to_pylist()]
        left = without_circles(list(zip(payers, receivers, owed)))
        remaining = pa.array([Decimal(cents).scaleb(-4, EXACT) for cents in left], pa.decimal128(38, 4))
        return day.append_column("remaining", remaining)

    return debts.groupBy("day").applyInArrow(run, f"day date, payer string, receiver string, owed {AMOUNT}, remaining {AMOUNT}")
