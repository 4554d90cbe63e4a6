"""Connected components of an undirected graph held as an edge DataFrame.

The labelling is the alternating large-star / small-star method of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is
a handful of grouped minimums and equi-joins, so every step partitions by
vertex and runs in parallel; it needs O(log^2 n) rounds, independent of the
graph's diameter, where plain label propagation would need one round per hop.

Most vertices of a graph of ids hang on one other vertex. Before the first round each
edge therefore moves to the smallest neighbours of its two ends, which leaves one edge of
a star. The rounds run on this smaller graph, and every vertex then takes
the label of its smallest neighbour.

Neighbourhood minimums are partial aggregates, so a hub vertex (a shared
placeholder id seen with a large share of all records) costs one row per task
before the exchange. Rows are never collected per vertex. The join of a hub's
edges with its single minimum row is the one skewed step. Adaptive execution
(``spark.sql.adaptive.skewJoin.enabled``) splits a join's partition only when both
sides come straight from a shuffle, so the minimums are checkpointed before it.

Each round's edges are checkpointed to the session's checkpoint folder, which
cuts the lineage and lets a lost executor be replaced without recomputing
earlier rounds. The loop ends when the edges form stars around each group's
smallest vertex, which is checked exactly with one aggregate per round. There is
no limit on rounds; a round that changes nothing before that is an error.

Vertex ids may be of any orderable type (strings compare by code point); a
component is labelled by its smallest vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


class ConvergenceError(RuntimeError):
    """Raised when a round leaves the edges as they are before they form stars."""


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``hi > lo``; self-loops and nulls drop."""
    e = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _nearest(pairs: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``u, m``: every known vertex with its smallest neighbour other than itself, null if it has none."""
    ends = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select("u"), allowMissingColumns=True)
    return ends.where(F.col("u").isNotNull()).groupBy("u").agg(F.min(F.when(F.col("v") != F.col("u"), F.col("v"))).alias("m"))


def _contracted(pairs: DataFrame, nearest: DataFrame) -> DataFrame:
    """The edges with both ends replaced by their smallest neighbours, as ``(hi, lo)``.

    The ends of an edge have neighbours in the same group, and the smallest vertex of a group is the smallest neighbour of
    all its own neighbours. So the groups and their smallest vertices stay, while all edges of a star become one.
    """
    sides = {end: nearest.select(F.col("u").alias(end), F.col("m").alias(f"{end}_m")) for end in ("a", "b")}
    # The neighbours of a hub mostly share their smallest neighbour, so its edges are few once repeats are gone.
    e = pairs.where(F.col("a") != F.col("b")).join(sides["a"], "a").select("a_m", "b").distinct()
    return _canonical(e.join(sides["b"], "b").select(F.col("a_m").alias("a"), F.col("b_m").alias("b")))


def _minimums(e: DataFrame) -> DataFrame:
    """``u, m``: the closed-neighbourhood minimum of each vertex that has a larger neighbour.

    The others, most of all vertices, have no edge to pass it on.
    """
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("m"), F.bool_or(F.col("v") > F.col("u")).alias("has_larger"))
    return mins.where("has_larger").select("u", F.least("u", "m").alias("m"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every vertex to the smallest vertex of each larger-labelled neighbour's neighbourhood.

    For each vertex u with closed-neighbourhood minimum m(u), every neighbour
    v > u gets the edge (v, m(u)).
    """
    # Stored, so that the join reads two plain tables and a hub's edges can be split between tasks.
    mins = _minimums(e).checkpoint()
    return (e.join(mins, F.col("lo") == F.col("u"))
            .select("hi", F.col("m").alias("lo")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Re-point each vertex and its smaller neighbours to the smallest of them.

    For each vertex u with smaller neighbours N, m = min(N); emit (u, m) and
    (v, m) for every v in N other than m.
    """
    mins = e.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    leaves = (e.join(mins, "hi").where(F.col("lo") != F.col("m"))
              .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    centres = mins.select("hi", F.col("m").alias("lo"))
    return leaves.unionByName(centres).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when each larger end has one smaller end and no smaller end is a larger end."""
    ends = e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo")))
    per_node = ends.groupBy("node").agg(F.sum("as_hi").alias("n_hi"), F.max("as_lo").alias("is_lo"))
    bad = per_node.where((F.col("n_hi") > 1) | ((F.col("n_hi") >= 1) & (F.col("is_lo") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, src: str = "src",
                         dst: str = "dst", vertex: str = "id") -> DataFrame:
    """Label each vertex with the smallest vertex of its connected group: ``id, component``.

    ``edges`` holds ``src`` and ``dst``, taken as undirected; self-loops only
    make their vertex known. ``vertices`` (column ``vertex``) adds vertices
    that may have no edge; they, and any vertex seen only in self-loops, label
    themselves. The result has one row per distinct vertex.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # The input pairs are stored first: later steps then plan over a plain
    # scan, however large the expression that derived the edges.
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).checkpoint(eager=True)
    nearest = _nearest(pairs, vertices.select(F.col(vertex).alias("u")) if vertices is not None else None).checkpoint()
    e = _contracted(pairs, nearest).checkpoint()
    before = None
    while True:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _is_star_forest(e):
            break
        state = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            raise ConvergenceError("a round changed no edge, but the edges are not stars")
        before = state

    # A vertex belongs where its nearest one does; the smallest vertex of a group has no label of its own.
    return (nearest.join(e.select(F.col("hi").alias("m"), F.col("lo").alias("component")), "m", "left")
            .select(F.col("u").alias("id"), F.coalesce("component", "m", "u").alias("component")))
