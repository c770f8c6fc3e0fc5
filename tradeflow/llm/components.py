"""Connected groups of a graph whose links are rows of a DataFrame.

Union-find runs inside each task on that task's links.  It leaves one link
from every node to the smallest node it found, so only nodes that several
tasks saw with different results need another look; they form a smaller graph
that goes through the same step until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tradeflow.llm.work import WorkFolder

STAR = "node long, root long"


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over links a-b: every node and the smallest node of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(ends[:len(a)].tolist(), ends[len(a):].tolist()):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return nodes, nodes[[root(x) for x in range(len(nodes))]]


# Links per union-find call.  A task with more links goes through them in
# several calls, which only leaves more for the next step.
LINKS_AT_ONCE = 1 << 20


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.Table.from_batches(parts)
        found = smallest_reachable(links["a"].to_numpy(), links["b"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "root"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= LINKS_AT_ONCE:
            yield solve(held)
            held, rows = [], 0
    if rows:
        yield solve(held)


def connected_groups(links: DataFrame, work: WorkFolder, name: str) -> DataFrame:
    """``node, root``: every node of ``links`` (columns a and b, 64-bit
    integers) with the smallest node reachable from it.  No links give no rows."""
    levels = []
    while True:
        stars = work.store(links.select("a", "b").repartition(F.col("b")).mapInArrow(_stars, STAR),
                           f"{name}-stars{len(levels)}")
        least = work.store(stars.groupBy("node").agg(F.min("root").alias("root")), f"{name}-level{len(levels)}")
        levels.append(least)
        links = (stars.withColumnRenamed("root", "a").join(least.withColumnRenamed("root", "b"), "node")
                 .where("a <> b").select("a", "b").distinct())
        links = work.store(links, f"{name}-links{len(levels)}")
        if links.isEmpty():
            break
    # A node's root may itself have been linked to a smaller one a level later.
    groups = levels.pop()
    while levels:
        above = groups.select(F.col("node").alias("root"), F.col("root").alias("top"))
        groups = levels.pop().join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return groups
