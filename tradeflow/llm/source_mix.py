"""A training mix that gives each source its share of the words.

Each source's documents are shuffled and laid end to end, and the line is cut
into blocks of equal length.  The mix is a row of slots.  Slot n takes the point
n times the golden ratio, modulo 1, on a line divided by the sources' shares;
the points spread evenly, so every stretch of the mix holds the sources close to
their shares.  The k-th slot of a source gets its k-th block, starting over when
a source is used more than once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradeflow.llm.work import WorkFolder
from tradeflow.operators.ranking import sequence_numbers

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
GOLDEN = (math.sqrt(5) - 1) / 2
# Rows per ranking bucket among the slots.
SLOT_SPAN = 1 << 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.  Sources in code point order, null last,
    get the weights in turn and share the total of all sizes.  No target passes
    ``most_repeats`` times its source's size; what is over goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = float(sum(sizes.values())), set(order), {}
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * each >= most_repeats * sizes[s]}
        if not full:
            target |= {s: weight[s] * each for s in open_sources}
            break
        target |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def _placed(sized: DataFrame) -> DataFrame:
    """Where each document begins in its source's shuffled line of words.

    Documents are summed inside 1,024 ranges of the shuffling hash, and each
    range is shifted by the ranges before it, so a source of any size spreads
    over many tasks."""
    ranged = sized.withColumn("_order", F.xxhash64("doc_id")).withColumn("_range", F.shiftright("_order", 54))
    inner = Window.partitionBy("source_no", "_range").orderBy("_order", "doc_id", "size")
    line = Window.partitionBy("source_no").orderBy("_range")
    before = (ranged.groupBy("source_no", "_range").agg(F.sum("size").alias("_words"))
              .withColumn("_before", F.sum("_words").over(line) - F.col("_words")).drop("_words"))
    return (ranged.withColumn("_inside", F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(before, ["source_no", "_range"])
            .withColumn("start", F.col("_before") + F.col("_inside"))
            .drop("_order", "_range", "_before", "_inside"))


def mix_sources(docs: DataFrame, work: WorkFolder, weights: tuple[int, ...] = WEIGHTS,
                most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (columns doc_id, text and source).

    Returns two tables.  Documents: one row per row of ``docs`` with ``doc_id,
    source, size`` (words), ``source_size, target`` and ``source_no, start``, its
    place in the source's line.  Schedule: the pieces of the mix, ``slot,
    source_no, start, from_word, words`` where ``source_no, start`` names the
    document.  A source's pieces add up to its target, rounded to a word.

    Mixing weights are set per source, so the list of sources is handled on the
    driver; documents never are.  A null text has size 0 and is never taken; a
    null source is a source.  Repeated rows are separate documents.  The order
    depends on doc_id only, so the same table gives the same mix again.
    """
    sized = work.store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = source_targets(sizes, weights, most_repeats)
    plan, first_slot = [], 0
    for number, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        size, words = sizes[source], round(target[source])
        blocks = -(-size // block_words)
        rounds, rest = divmod(words, size) if size else (0, 0)
        slots = rounds * blocks + -(-rest // block_words)
        last_take = rest - (-(-rest // block_words) - 1) * block_words if rest else block_words
        plan.append((number, source, size, target[source], blocks, first_slot, slots, last_take))
        first_slot += slots
    shares = docs.sparkSession.createDataFrame(
        plan, "source_no int, source string, source_size long, target double, blocks long, "
              "first_slot long, slots long, last_take long")
    total = first_slot

    named = sized.join(shares.select("source_no", F.col("source").alias("_source"), "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = work.store(_placed(named), "placed")

    # Golden-ratio points on a grid of as many places as there are slots: each
    # place is hit once, so every source gets exactly its number of slots.
    step = max(1, round(total * GOLDEN))
    while math.gcd(step, max(total, 1)) > 1:
        step += 1
    slots = docs.sparkSession.range(total).select(
        F.col("id").alias("slot"),
        (F.col("id").cast("decimal(19,0)") * F.lit(step).cast("decimal(19,0)") % F.lit(max(total, 1))).cast("long").alias("point"))
    begins = F.array(*[F.lit(p[5]).cast("long") for p in plan if p[6]] or [F.lit(0).cast("long")])
    numbers = F.array(*[F.lit(p[0]) for p in plan if p[6]] or [F.lit(0)])
    slots = slots.withColumn("source_no", F.element_at(
        numbers, F.size(F.filter(begins, lambda b: b <= F.col("point"))))).drop("point")
    ranked = sequence_numbers(slots, ["source_no"], ["slot"], [F.floor(F.col("slot") / SLOT_SPAN)], name="turn")
    taken = (ranked.join(F.broadcast(shares.drop("source")), "source_no")
             .select("slot", "source_no", ((F.col("turn") - 1) % F.col("blocks")).alias("block"),
                     F.when(F.col("turn") == F.col("slots"), F.col("last_take")).otherwise(F.lit(block_words)).alias("take")))

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("take"))
    schedule = (pieces.join(taken, ["source_no", "block"])
                .select("slot", "source_no", "start", (low - F.col("start")).alias("from_word"), (high - low).alias("words"))
                .where("words > 0"))
    return placed, schedule


def words_taken(placed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add to each document the words the mix takes from it, repeats counted
    (``taken``), and how often it takes its first word (``copies``)."""
    sums = schedule.groupBy("source_no", "start").agg(
        F.sum("words").alias("taken"), F.count_if(F.col("from_word") == 0).alias("copies"))
    # Wordless documents share a start with the next one but are never taken.
    return (placed.join(sums, ["source_no", "start"], "left")
            .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long"))
            .withColumn("copies", F.when(F.col("size") > 0, F.coalesce("copies", F.lit(0))).otherwise(0).cast("long")))
