"""Shards of nearly equal size from a k-d tree over document metadata.

The tree starts with all documents in one cell.  Every level splits each cell
across its widest dimension, at the weighted quantile that gives both sides
their share of the bytes, until a cell is one shard.  Quantiles come from counts
by bin, summed on the executors; the driver only sees one split per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradeflow.llm.work import WorkFolder
from tradeflow.operators.ranking import sequence_numbers

BINS = 4096
# A group of equal texts is cut between shards only if keeping it whole would
# put a shard off its size by more than this share.
GROUP_SHARE = 0.01


def stored_size(text: Column) -> Column:
    """Bytes of a stored record: the UTF-8 text and an 8-byte length."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def _crossing(rows: DataFrame, bin_column: Column, want: dict[int, float]) -> dict[int, tuple[int, int, int]]:
    """For each cell the bin in which the running weight passes ``want``, the
    weight before that bin and the bin's own weight."""
    order = Window.partitionBy("cell").orderBy("bin")
    sums = (rows.groupBy("cell", bin_column.alias("bin")).agg(F.sum("size").alias("own"))
            .withColumn("upto", F.sum("own").over(order)))
    wanted = _by_cell(want, "double")
    passing = sums.where(F.col("upto") >= wanted).groupBy("cell").agg(
        F.min_by(F.struct("bin", (F.col("upto") - F.col("own")).alias("before"), "own"), "bin").alias("at"))
    return {r["cell"]: (r["at"]["bin"], r["at"]["before"], r["at"]["own"]) for r in passing.collect()}


def _by_cell(values: dict[int, object], kind: str) -> Column:
    """A literal for each cell.  There are never more cells than shards."""
    pairs = [x for cell, value in values.items() for x in (F.lit(cell), F.lit(value).cast(kind))]
    return F.element_at(F.create_map(*pairs), F.col("cell")) if pairs else F.lit(None).cast(kind)


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int, work: WorkFolder) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``rows``, which hold ``size``,
    ``group_hash`` (equal for rows that should stay together), ``row_hash`` and
    the numeric ``dimensions``; nulls count as 0.  Rows that agree in all of
    these always get the same shard.  Each level's cells are stored, so plans
    stay one level deep."""
    columns = rows.columns
    rows = rows.select("*", F.lit(0).alias("cell"))
    leaves = {0: shards}
    group_bin = F.pmod(F.col("group_hash"), F.lit(BINS * 16)).cast("int")
    row_bin = F.pmod(F.col("row_hash"), F.lit(BINS * 16)).cast("int")
    span: list[float] | None = None
    while any(n > 1 for n in leaves.values()):
        open_cells = [c for c, n in leaves.items() if n > 1]
        ends = [f(F.coalesce(F.col(d).cast("double"), F.lit(0.0))).alias(f"{name}{i}")
                for i, d in enumerate(dimensions) for name, f in (("low", F.min), ("high", F.max))]
        stats = {r["cell"]: r for r in rows.where(F.col("cell").isin(open_cells)).groupBy("cell").agg(
            F.sum("size").alias("bytes"), *ends).collect()}
        if span is None:
            span = [max(r[f"high{i}"] - r[f"low{i}"], 1e-300) for r in stats.values() for i in range(len(dimensions))]
        if not stats:
            break
        widest = {c: max(range(len(dimensions)), key=lambda i: (r[f"high{i}"] - r[f"low{i}"]) / span[i])
                  for c, r in stats.items()}
        want = {c: r["bytes"] * (leaves[c] // 2) / leaves[c] for c, r in stats.items()}
        value = F.lit(None).cast("double")
        for i, d in enumerate(dimensions):
            value = F.when(_by_cell(widest, "int") == i, F.coalesce(F.col(d).cast("double"), F.lit(0.0))).otherwise(value)
        low = _by_cell({c: r[f"low{widest[c]}"] for c, r in stats.items()}, "double")
        width = _by_cell({c: max(r[f"high{widest[c]}"] - r[f"low{widest[c]}"], 1e-300) for c, r in stats.items()}, "double")
        rows = rows.withColumn("value_bin", F.least(F.floor((value - low) / width * BINS), F.lit(BINS - 1)).cast("int"))
        value_bin = F.col("value_bin")

        # The cut falls into a bin of the dimension, within it into a bin of
        # groups, and only for a large group into a bin of single rows.
        cut = {}
        current, left = rows.where(F.col("cell").isin(list(stats))), want
        for depth, part in enumerate((value_bin, group_bin, row_bin)):
            found = _crossing(current, part, left)
            for c, (at, before, own) in found.items():
                cut.setdefault(c, []).append(at)
                left = left | {c: left[c] - before}
                slack = GROUP_SHARE * stats[c]["bytes"] / leaves[c]
                if depth and own <= slack:
                    # Small enough to stay whole: all of it goes left.
                    cut[c] += [BINS * 16] * (2 - depth)
            going_on = [c for c in found if len(cut[c]) == depth + 1 and depth < 2]
            if not going_on:
                break
            current = current.where(F.col("cell").isin(going_on) & (part == _by_cell({c: cut[c][depth] for c in going_on}, "int")))
            left = {c: left[c] for c in going_on}
        cut_at = [_by_cell({c: v[i] for c, v in cut.items()}, "int") for i in range(3)]
        goes_left = (value_bin < cut_at[0]) | (value_bin == cut_at[0]) & (
            (group_bin < cut_at[1]) | (group_bin == cut_at[1]) & (row_bin <= cut_at[2]))
        half = _by_cell({c: leaves[c] // 2 for c in stats}, "int")
        rows = rows.withColumn("cell", F.when(F.coalesce(goes_left, F.lit(True)), F.col("cell")).otherwise(F.col("cell") + half))
        rows = work.store(rows.select(*columns, "cell"), f"level{len(leaves)}")
        for c in open_cells:
            n = leaves[c]
            leaves[c] = n // 2
            leaves[c + n // 2] = n - n // 2
    return rows.withColumnRenamed("cell", "shard")


def assign_shards(docs: DataFrame, work: WorkFolder, shards: int = 24) -> DataFrame:
    """Put every row of ``docs`` (columns doc_id and text) into a shard.

    Returns ``doc_id, size`` (stored bytes), ``text_crc32, shard`` and ``slot``,
    the row's place in its shard from 0.  Shards are nearly equal in bytes.  The
    tree's dimensions are the text's length and its bytes per character, so a
    shard holds texts of like length and script, and equal texts share a shard
    unless their group is too large for that.  A null text has size 8.  Repeated
    rows share a shard and get slots of their own.  Fewer rows than shards leave
    shards empty; an empty table gives no rows.
    """
    size = stored_size(F.col("text"))
    narrow = work.store(docs.select(
        "doc_id", size.alias("size"), text_checksum(F.col("text")).alias("text_crc32"),
        F.xxhash64("text").alias("group_hash"), F.xxhash64("doc_id").alias("row_hash"),
        F.log2(size).alias("length"),
        F.coalesce(F.octet_length("text") / F.nullif(F.char_length("text"), F.lit(0)), F.lit(1.0)).alias("script")), "rows")
    placed = kd_shards(narrow, ["length", "script"], shards, work)
    numbered = sequence_numbers(placed, ["shard"], ["row_hash", "doc_id", "group_hash"],
                                [F.shiftright("row_hash", 54)], name="place")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot"))
