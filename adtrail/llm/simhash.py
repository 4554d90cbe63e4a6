"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Each document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Links are searched among the distinct fingerprints. Two fingerprints within
``r`` bits differ in at most ``r // 2`` bits in one of their 32-bit halves, so a
vantage-point tree is built over each half from a bounded sample. A node holds a
vantage point and a radius; fingerprints inside the ball go to one branch, the
others to the other, and those whose distance lies within ``r // 2`` of the
boundary go to both. By the triangle inequality every pair in reach then meets in
at least one leaf. Leaves that the sample leaves too large are split again, each by a
tree of its own, so what a leaf holds doesn't grow with the corpus. Leaves are the
shards of a grouped search that compares whole fingerprints, and return a spanning
set of links in place of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .common import keep_rows, slices

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints a leaf of the search tree should hold, and how many sampled
# fingerprints place its boundaries. The sample is bounded by SAMPLE_MOST. Beyond
# SAMPLE_MOST / SAMPLE_PER_LEAF leaves, each leaf is split again by a tree over at most
# the first SPLIT_ROWS of its fingerprints in random order.
LEAF_SIZE = 2000
SAMPLE_PER_LEAF = 24
SAMPLE_MOST = 400_000
SPLIT_ROWS = 500_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set when over half the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= size:
        return xxh64_intdigest(line, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    ends = (ends[size - 1:] - 1).tolist()
    seed = HASH_SEED
    hashes = np.array([xxh64_intdigest(line[a:b], seed) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # long texts in parts: 64 bytes per shingle
        bits = np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the whole text) and ``fp``, the fingerprint's 64 bits as a signed long, per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = np.fromiter((fingerprint(t.as_py(), size) for t in part.column("text")), np.uint64, part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, fp long")


def build_tree(points: np.ndarray, leaves: int, seed: int = 7) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree over 32-bit points: nodes (vantage, radius, inner, outer).

    A branch is the index of its node, or minus one minus the number of its leaf.
    The radius is the median distance of the sample, and the vantage point the one of
    a few candidates whose boundary the fewest points lie on.
    """
    rng, nodes, found = np.random.default_rng(seed), [], [0]

    def grow(own: np.ndarray, wanted: int) -> int:
        best = None
        if wanted > 1 and len(own) > 1:
            for vantage in rng.choice(own, min(8, len(own)), replace=False):
                far = np.bitwise_count(own ^ vantage)
                radius = int(np.median(far))
                radius -= int((far <= radius).all())
                inner = (far <= radius).mean()
                if 0 < inner < 1:
                    worse = (far == radius).mean() + abs(inner - 0.5)
                    if best is None or worse < best[0]:
                        best = (worse, int(vantage), radius, far <= radius)
        if best is None:
            found[0] += 1
            return -found[0]
        at = len(nodes)
        nodes.append(None)
        _, vantage, radius, inside = best
        nodes[at] = (vantage, radius, grow(own[inside], wanted // 2), grow(own[~inside], wanted - wanted // 2))
        return at

    root = grow(points, leaves)
    return nodes if root >= 0 else []


def route(nodes: list[tuple[int, int, int, int]], points: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves each point belongs to, as (position of the point, leaf) pairs.

    Points inside a ball but within ``slack`` of its boundary also go to the outer branch.
    """
    if not nodes:
        return np.arange(len(points)), np.zeros(len(points), np.int64)
    where, leaf, todo = [], [], [(0, np.arange(len(points)))]
    while todo:
        at, own = todo.pop()
        vantage, radius, inner, outer = nodes[at]
        far = np.bitwise_count(points[own] ^ np.uint32(vantage)).astype(np.int64)
        for branch, part in ((inner, own[far <= radius]), (outer, own[far > radius - slack])):
            if branch >= 0:
                todo.append((branch, part))
            else:
                where.append(part)
                leaf.append(np.full(len(part), -branch - 1))
    return np.concatenate(where), np.concatenate(leaf)


def spanning_links(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected by steps of up to ``most`` bits, fewer than there are points."""
    near = np.zeros(len(points), bool)
    for at in range(0, len(points), 128):
        own = points[at: at + 128]
        near[at: at + 128] = (np.bitwise_count(own[:, None] ^ points[None, :]) <= most).sum(axis=1) > 1
    rest, a, b = points[near], [], []
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            hit = np.zeros(len(rest), bool)
            for at in range(0, len(front), 128):
                hit |= (np.bitwise_count(front[at: at + 128, None] ^ rest[None, :]) <= most).any(axis=0)
            front, rest = rest[hit], rest[~hit]
            a.append(np.full(len(front), root))
            b.append(front)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def split_leaves(leaves: DataFrame, slack: int, leaf_size: int = LEAF_SIZE, rows: int = SPLIT_ROWS) -> DataFrame:
    """Split each leaf (``tree``, ``leaf``, ``fp``) that holds over ``leaf_size`` fingerprints by a tree of its own.

    A leaf's fingerprints arrive in random order. The first ``rows`` of them are held back to place the
    boundaries; the others are dealt out as they come, so memory stays bounded however large a leaf is.
    """
    most = max(2, rows // leaf_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, nodes = None, [], None

        def deal(fp: np.ndarray) -> pa.RecordBatch:
            tree, leaf = key
            where, part = route(nodes, (fp >> np.uint64(32 * tree)).astype(np.uint32), slack)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), tree, np.int32)), pa.array(leaf * most + part), pa.array(fp[where].view(np.int64))],
                ["tree", "leaf", "fp"])

        def plant() -> pa.RecordBatch:
            nonlocal nodes, held
            own, held = np.concatenate(held), []
            wanted = min(most, -(-len(own) // leaf_size))
            half = (own[: wanted * SAMPLE_PER_LEAF] >> np.uint64(32 * key[0])).astype(np.uint32)
            nodes = build_tree(half, wanted)
            return deal(own)

        for batch in batches:
            tree, leaf, fp = (batch.column(c).to_numpy() for c in ("tree", "leaf", "fp"))
            edges = np.flatnonzero((np.diff(tree) != 0) | (np.diff(leaf) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(fp)]):
                if a == b:
                    continue
                if key != (int(tree[a]), int(leaf[a])):
                    if held:
                        yield plant()
                    key, nodes = (int(tree[a]), int(leaf[a])), None
                if nodes is not None:
                    yield deal(fp[a:b].view(np.uint64))
                    continue
                held.append(fp[a:b].view(np.uint64))
                if sum(map(len, held)) >= rows:
                    yield plant()
        if held:
            yield plant()

    return (leaves.repartition("tree", "leaf").sortWithinPartitions("tree", "leaf", F.xxhash64("fp", F.lit("split")))
            .mapInArrow(run, "tree int, leaf long, fp long"))


def in_leaves(prints: DataFrame, most: int, leaf_size: int, sample_most: int, split_rows: int) -> DataFrame:
    """``tree``, ``leaf``, ``fp``: the leaves of both trees with all distinct fingerprints (``fp``) that belong there."""
    spark = prints.sparkSession
    leaves = -(-prints.count() // leaf_size)
    reached = min(leaves, max(1, sample_most // SAMPLE_PER_LEAF))
    wanted = reached * SAMPLE_PER_LEAF
    sample = np.array([r.fp for r in prints.orderBy(F.xxhash64("fp"), "fp").limit(wanted).collect()] if reached > 1 else [],
                      np.int64).view(np.uint64)
    halves = [(sample & np.uint64(0xFFFFFFFF)).astype(np.uint32), (sample >> np.uint64(32)).astype(np.uint32)]
    trees = spark.sparkContext.broadcast([build_tree(h, reached) for h in halves])

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            for tree, nodes in enumerate(trees.value):
                half = (fp >> np.uint64(32 * tree)).astype(np.uint32)
                where, leaf = route(nodes, half, most // 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(leaf), tree, np.int32)), pa.array(leaf.astype(np.int64)), pa.array(fp[where].view(np.int64))],
                    ["tree", "leaf", "fp"])

    found = prints.select("fp").mapInArrow(to_leaves, "tree int, leaf long, fp long")
    while reached < leaves:
        found = split_leaves(found, most // 2, leaf_size, split_rows)
        reached *= max(2, split_rows // leaf_size)
    return found


def near_links(prints: DataFrame, most: int = MAX_BITS, leaf_size: int = LEAF_SIZE, sample_most: int = SAMPLE_MOST,
               split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (``fp``) that connect all within ``most`` bits of each other."""

    def search(table: pa.Table) -> pa.Table:
        a, b = spanning_links(table.column("fp").to_numpy().view(np.uint64), most)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return in_leaves(prints, most, leaf_size, sample_most, split_rows).groupBy("tree", "leaf").applyInArrow(search, "a long, b long")


def near_groups(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints are linked, one row per document.

    Returns ``doc_id``, ``fp``, ``component_id`` (the smallest id reachable), ``group_fp`` (the group's smallest
    fingerprint, which tells groups apart even where ids repeat) and ``text_key``.
    Texts without words (null, empty, blank) have fingerprint 0 and are linked like
    any other. Rows that repeat an id are returned as often; null ids never name a
    group that has another id. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, size).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(near_links(nodes, most), src="a", dst="b").withColumnsRenamed({"id": "fp"})
    # Fingerprints without a link are groups of their own; only linked ones are relabelled.
    linked = labels.join(nodes, "fp")
    groups = linked.groupBy("component").agg(F.min("first_id").alias("group_id")).checkpoint()
    named = labels.join(groups, "component").select("fp", "group_id", "component")
    named = nodes.join(named, "fp", "left").select(
        "fp", F.coalesce("group_id", "first_id").alias("component_id"), F.coalesce("component", "fp").alias("group_fp")).checkpoint()
    # Both sides come straight from storage, so adaptive execution can split the partition of a hot fingerprint.
    return prints.join(named, "fp").select("doc_id", "fp", "component_id", "group_fp", "text_key")


def fingerprint_hex(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def drop_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, with all its columns.

    Texts that share an id but are no near copies of each other all stay. A null id comes after all others.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    kept = near_groups(docs, size, most).groupBy("group_fp").agg(first).select("first.doc_id", "first.text_key")
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id").cast("long"), "text_key": F.xxhash64("text")})
