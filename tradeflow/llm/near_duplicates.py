"""Groups of documents that share at least three quarters of their word shingles.

Every document gets a SuperMinHash signature: each shingle visits the slots of
the signature in an order of its own, its rank in that order leads the value
it offers, and a slot keeps the smallest offer.  Since the ranks of one shingle
are all different, slots are less alike by chance than with independent hashes,
and a text is finished as soon as every slot is taken, because later ranks can
only lose.  The visiting orders are the affine maps modulo a prime, under which
any two slots get every pair of ranks equally often.

Documents with equal shingle sets are one node from the start.  Nodes that
agree on a band of slots are candidates; each candidate link is confirmed on
the full shingle sets, and union-find turns confirmed links into groups.
Each node is first linked to its likeliest partner.  After that links are only
looked for between groups that meet in a bucket, and one link joins two groups, so
a large group of copies costs about one link per member and not one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tradeflow.llm import words as W
from tradeflow.llm.components import connected_groups
from tradeflow.llm.sieve import build_sieve, may_hold
from tradeflow.llm.work import WorkFolder

SHINGLE_WORDS = 5
MIN_SHARED_PERCENT = 75
SLOTS = 257                # a prime, for the affine visiting orders
BAND_SLOTS = 4
BANDS = 36                 # misses one pair in a million at 75 percent
# Signatures of pairs at 75 percent agree on 0.75 +- 0.027 of their slots.
# Pairs below this share are not worth a look at the full sets.
LEAST_AGREEMENT = 0.64
# Rows, or shingles of all rows, in one block of a bucket.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 400_000
PAIRS_AT_ONCE = 256

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(shingles: np.ndarray, rows: np.ndarray, count: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash of ``count`` texts as 16-bit slot values.  ``rows`` names
    the text of each shingle.  A text without shingles keeps free slots."""
    held = np.full(count * slots, _FREE)
    step_size = (shingles % np.uint64(slots - 1) + np.uint64(1)).astype(np.int64)
    slot = ((shingles >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)
    base = rows * slots
    for rank in range(slots):
        if not len(shingles):
            break
        offer = (W.mix(shingles + np.uint64(rank * 0x632BE59BD9B4E019 % (1 << 64))) >> np.uint64(10)
                 | np.uint64(rank) << np.uint64(54))
        np.minimum.at(held, base + slot, offer)
        unfinished = (held.reshape(count, slots) == _FREE).any(axis=1)[rows]
        if not unfinished.all():
            shingles, rows, base, step_size, slot = (
                x[unfinished] for x in (shingles, rows, base, step_size, slot))
        slot = slot + step_size
        slot[slot >= slots] -= slots
    return (held & np.uint64(0xFFFF)).astype("<u2").reshape(count, slots)


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for low, high, data, bounds in W.text_chunks(texts):
            count = high - low
            hashes, rows, _ = W.word_hashes(data, bounds, W.SPACED)
            hashes, rows = W.shingle_hashes(hashes, rows, SHINGLE_WORDS)
            cuts = W.row_slices(rows, count)
            sets = [np.unique(hashes[cuts[i]:cuts[i + 1]]) for i in range(count)]
            signed = signatures(hashes, rows, count)
            yield pa.RecordBatch.from_arrays([
                ids[low:high], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in signed], pa.binary())],
                ["doc_id", "n_shingles", "set_digest", "signature"])


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingles of each text."""
    sets = []
    for low, high, data, bounds in W.text_chunks(texts):
        hashes, rows, _ = W.word_hashes(data, bounds, W.SPACED)
        hashes, rows = W.shingle_hashes(hashes, rows, SHINGLE_WORDS)
        cuts = W.row_slices(rows, high - low)
        sets += [np.unique(hashes[cuts[i]:cuts[i + 1]]) for i in range(high - low)]
    return sets


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets overlap enough."""
    for batch in batches:
        a, b, left, right = batch.columns
        keep = np.zeros(len(a), bool)
        for low in range(0, len(a), PAIRS_AT_ONCE):
            sides = [_shingle_sets(texts[low:low + PAIRS_AT_ONCE]) for texts in (left, right)]
            for i, (x, y) in enumerate(zip(*sides)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - both
                keep[low + i] = union > 0 and 100 * both >= MIN_SHARED_PERCENT * union
        keep = pa.array(keep)
        yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])


def texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, text`` for the documents in column ``node``; only their texts are
    moved.  Rows that repeat a doc_id carry the same text; one is enough."""
    return (docs.select(F.col("doc_id").alias("node"), "text")
            .where(may_hold(build_sieve(nodes, "node"), F.col("node")))
            .join(nodes.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("text").alias("text")))


def confirmed_links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (columns a and b) that hold on the full texts."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs)
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(_confirm, "a long, b long"))


def _by_signature(rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which rows have a signature close to row i's."""
    signed = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(len(rows), SLOTS)
    return lambda i, others: (signed[others] == signed[i]).sum(axis=1) >= LEAST_AGREEMENT * SLOTS


def _by_shingles(rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which rows' full shingle sets overlap enough with row i's."""
    sets = _shingle_sets(rows["text"])
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(distinct), bool)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[starts[i]:starts[i + 1]]
        present[own] = True
        both = np.add.reduceat(present[codes], starts[:-1], dtype=np.int64)[others]
        present[own] = False
        return 100 * both >= MIN_SHARED_PERCENT * (sizes[i] + sizes[others] - both)

    return linked


def _spanning_links(alike: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]):
    """Links that join the groups of each block pair wherever two of its rows
    are alike: one link for each pair of groups that meets, not for each pair of
    rows.  Rows arrive sorted by bucket and block pair."""
    keys = ["bucket", "low", "high"]

    def join(rows: pa.Table) -> tuple[list[int], list[int]]:
        node, root, block = rows["node"].to_numpy(), rows["root"].to_numpy().copy(), rows["block"].to_numpy()
        test, within = None, rows["low"][0].as_py() == rows["high"][0].as_py()
        a, b = [], []
        for i in range(len(node)):
            others = np.flatnonzero((root != root[i]) & (within | (block != block[i])))
            if len(others):
                test = test or alike(rows)
                others = others[test(i, others)]
                met, first = np.unique(root[others], return_index=True)
                a += [node[i]] * len(met)
                b += node[others[first]].tolist()
                root[np.isin(root, met)] = root[i]
        return a, b

    def closed(rows: pa.Table) -> pa.RecordBatch:
        key = np.stack([rows[c].to_numpy() for c in keys])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        a, b = [], []
        for x, y in zip([0, *cuts], [*cuts, len(rows)]):
            if y - x > 1:
                more = join(rows.slice(x, y - x))
                a += more[0]
                b += more[1]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = np.stack([batch[c].to_numpy() for c in keys])
            last = int(np.argmax((key == key[:, -1:]).all(axis=0)))
            if last or (held and [held[-1][c][-1].as_py() for c in keys] != key[:, 0].tolist()):
                yield closed(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
                held = []
            held.append(batch.slice(last))
        if held:
            yield closed(pa.Table.from_batches(held).combine_chunks())

    return run


def links_between_groups(rows: DataFrame, payload: DataFrame, block_weight: int, alike) -> DataFrame:
    """Links between the groups that meet in a bucket.

    ``rows`` holds ``bucket, node, root`` (the node's group so far) and ``weight``;
    ``payload`` what ``alike`` compares, by node.  A bucket is dealt into blocks of
    about ``block_weight``, and each pair of blocks is one unit of work.  The
    bucket's largest group is known to belong together, so its blocks only meet
    those of the other rows.
    """
    by_root = rows.groupBy("bucket", "root").agg(F.sum("weight").alias("weight"))
    parts = (by_root.groupBy("bucket").agg(F.max_by("root", F.struct("weight", "root")).alias("core"),
                                           F.max("weight").alias("core_weight"), F.sum("weight").alias("all_weight"))
             .where("all_weight > core_weight")
             .select("bucket", "core", F.ceil(F.col("core_weight") / block_weight).cast("int").alias("core_blocks"),
                     F.ceil((F.col("all_weight") - F.col("core_weight")) / block_weight).cast("int").alias("loose_blocks")))
    is_core, dealt = F.col("root") == F.col("core"), F.xxhash64("node")
    last = F.col("core_blocks") + F.col("loose_blocks") - 1
    keys = ["bucket", "low", "high"]
    return (rows.join(parts, "bucket")
            .withColumn("block", F.when(is_core, F.pmod(dealt, "core_blocks"))
                        .otherwise(F.col("core_blocks") + F.pmod(dealt, "loose_blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.when(is_core, F.col("core_blocks")).otherwise(0), last)))
            .join(payload, "node")
            .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "root", *[c for c in payload.columns if c != "node"])
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_spanning_links(alike), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, work: WorkFolder) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text; others are ignored).

    Returns ``doc_id, n_shingles, component_id, kept``.  Words are what stands
    between ASCII white space, with A-Z lower-cased; a document's set holds its
    distinct runs of five words, or all its words as one run if it has fewer.
    Documents are linked when their sets overlap by 75 percent or more, and
    ``component_id`` is the smallest doc_id reachable over links.  ``kept`` marks
    the document that stands for its group.  A null or wordless text has an
    empty set and is linked with nothing, so it is kept.  A repeated row gives
    its result again.  An empty table gives no rows.
    """
    prints = work.store(docs.select("doc_id", "text").mapInArrow(
        _fingerprint, "doc_id long, n_shingles long, set_digest binary, signature binary"), "prints")
    classes = prints.where("n_shingles > 0").groupBy("set_digest").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles"))
    classes = work.store(classes, "classes")

    width = 2 * BAND_SLOTS
    slices = F.array(*[F.substring("signature", width * b + 1, width) for b in range(BANDS)])
    placed = (classes.select("node", F.posexplode(slices).alias("band", "part"))
              .select("node", "band", F.xxhash64("band", "part").alias("bucket")))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("members"))
    members = work.store(placed.join(shared.where("members > 1"), "bucket"), "members")

    # First link: to the pivot with which a node shares most bands.
    first = (members.where("node <> pivot").groupBy("node", "pivot").agg(F.count(F.lit(1)).alias("bands"))
             .groupBy("node").agg(F.max_by("pivot", F.struct("bands", -F.col("pivot"))).alias("b"))
             .select(F.col("node").alias("a"), "b"))
    links = work.store(confirmed_links(work.store(first, "first-pairs"), docs), "first-links")
    groups = work.store(connected_groups(links, work, "first"), "first-groups")

    # Then rows of one bucket that are not in one group yet.  Close signatures
    # gather them into clusters, and a cluster is settled on the full sets.
    rooted = lambda rows: (rows.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    close = work.store(links_between_groups(
        rooted(members.select("bucket", "node", F.lit(1).alias("weight"))), classes.select("node", "signature"),
        BLOCK_ROWS, _by_signature), "close")
    clusters = work.store(connected_groups(links.unionByName(close), work, "close"), "clusters")
    # Clusters that signatures added nothing to are settled already.
    unsettled = close.join(clusters, F.col("a") == F.col("node")).select(F.col("root").alias("bucket")).distinct()
    loose = work.store(rooted(clusters.withColumnRenamed("root", "bucket").join(unsettled, "bucket", "left_semi"))
                       .join(classes.select("node", F.col("n_shingles").alias("weight")), "node"), "loose")
    more = work.store(links_between_groups(loose, texts_of(loose, docs), BLOCK_SHINGLES, _by_shingles), "more-links")
    groups = connected_groups(links.unionByName(more), work, "all")

    named = classes.select("set_digest", "node").join(groups, "node", "left").select(
        "set_digest", F.coalesce("root", "node").alias("component_id"))
    return (prints.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_digest")).alias("set_digest"))
            .join(named, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))
