"""Mixing sources to target weights by temperature.

Sources are drawn with weights proportional to their token share raised to an
exponent between 0 (all alike) and 1 (as they are). The exponent is found by
bisection, either as the largest that reaches a target entropy, or as the smallest that
repeats no source more often than allowed. The weights are then realised by block
permutations: each source's documents are dealt into blocks, whole passes over
all blocks use up the whole part of its token budget, and one last pass takes blocks
in a pseudo-random order until the rest of the budget is spent.

By default the budget is the smallest for which every source is used in full at
least once, so mixing repeats documents of small sources and drops none.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import words_expr

MAX_REPEATS = 2.0
BLOCK_DOCS = 1000
# Each pass over the source table halves the bracket this many times.
HALVINGS = 5
PASSES = 4


def find_exponent(sources: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS,
                  budget: float | None = None) -> float:
    """The exponent for sources with ``share`` (above 0) and ``tokens``, by bisection.

    With ``target_entropy`` (in nats) it is the largest exponent whose weights have at
    least that entropy, else the smallest that repeats no source over ``max_repeats`` times.
    Where none does, it is the end of the range that comes nearest.
    """
    low, high, steps = 0.0, 1.0, 2 ** HALVINGS
    log_share = F.ln("share")
    for _ in range(PASSES):
        grid = [low + (high - low) * k / steps for k in range(steps + 1)]
        tried = sources.select("share", "tokens", F.posexplode(F.array(*[F.lit(a) for a in grid])).alias("step", "a"))
        power = F.exp(F.col("a") * log_share)
        rows = tried.groupBy("step").agg(
            F.sum(power).alias("norm"), F.sum(power * log_share * F.col("a")).alias("logs"), F.sum("tokens").alias("tokens"),
            F.max(power / F.col("share")).alias("most"), F.min(power / F.col("share")).alias("least")).collect()
        good = {}
        for r in rows:
            if target_entropy is not None:
                good[r.step] = math.log(r.norm) - r.logs / r.norm >= target_entropy
            else:
                good[r.step] = (r.most / r.least if budget is None else r.most / r.norm * budget / r.tokens) <= max_repeats
        if target_entropy is not None:
            edge = max((k for k, ok in good.items() if ok), default=0)
            low, high = grid[edge], grid[min(edge + 1, steps)]
        else:
            edge = min((k for k, ok in good.items() if ok), default=steps)
            low, high = grid[max(edge - 1, 0)], grid[edge]
    return low if target_entropy is not None else high


def draw(docs: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS,
         budget: float | None = None, seed: int = 17) -> DataFrame:
    """How often each document (``doc_id``, ``source``, ``text``) is used, one row per document.

    Returns ``doc_id``, ``source``, ``n_tokens`` (words), ``weight`` (the source's target
    share of all tokens drawn), ``passes`` (how often the document is used, 0 for a
    document that a given ``budget`` leaves out) and ``block``. Documents without a
    source form a source of their own. A source without words has weight 0 and is
    used once. Repeated rows count as often as they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.size(words_expr(F.col("text"))).cast("long").alias("n_tokens")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    full = sources.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(total or 1))
    exponent = find_exponent(full, target_entropy, max_repeats, budget) if total else 1.0
    power = F.exp(F.lit(exponent) * F.ln("share"))
    norm = full.agg(F.sum(power).alias("norm"), F.min(power / F.col("share")).alias("least")).first()
    spend = budget if budget is not None else total * (norm.norm or 1) / (norm.least or 1)
    weight = F.coalesce(F.when(F.col("tokens") > 0, F.exp(F.lit(exponent) * F.ln(F.col("tokens") / F.lit(total or 1)))
                               / F.lit(norm.norm or 1)), F.lit(0.0))
    # How many passes over a source its budget pays for; a hair is added so that whole numbers stay whole.
    repeats = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(float(spend)) / F.col("tokens") + 1e-9).otherwise(1.0)
    plan = (sources.withColumn("weight", weight).withColumn("repeats", repeats)
            .withColumn("whole", F.floor("repeats"))
            .select("source", "weight", "whole", ((F.col("repeats") - F.col("whole")) * F.col("tokens")).alias("rest"),
                    F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks")).checkpoint())

    dealt = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    blocks = dealt.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    blocks = blocks.select("source", "block", (F.sum("block_tokens").over(shuffled) - F.col("block_tokens")).alias("before")).checkpoint()
    # Only the block where the budget ends is cut, by its own running total.
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "n_tokens")
    dealt = dealt.withColumn("upto", F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    out = dealt.join(blocks, dealt["source"].eqNullSafe(blocks["source"]) & (dealt["block"] == blocks["block"]))
    last = ((F.col("rest") > 0) & (F.col("before") + F.col("upto") <= F.col("rest"))).cast("long")
    return out.select("doc_id", dealt["source"], "n_tokens", "weight", (F.col("whole") + last).alias("passes"), dealt["block"])


def schedule(drawn: DataFrame, seed: int = 17) -> DataFrame:
    """One row per use of a document: read in order of ``epoch``, ``block_order`` and ``doc_order``."""
    used = drawn.where("passes > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int"))))
    return (used.withColumn("block_order", F.xxhash64("epoch", "source", "block", F.lit(seed)))
            .withColumn("doc_order", F.xxhash64("epoch", "doc_id", F.lit(seed))).drop("passes"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents, each as often as :func:`draw` uses it, with all their columns.

    Rows that share an id are used equally often, as often as the most used of them.
    """
    drawn = draw(docs, **options).groupBy("doc_id").agg(F.max("passes").alias("passes")).checkpoint()
    drawn = drawn.select(F.col("doc_id").alias("drawn_id"), F.sequence(F.lit(1), F.col("passes").cast("int")).alias("drawn_uses"),
                         "passes").where("passes > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("row_id"))
    rows = rows.join(drawn, rows["row_id"].eqNullSafe(drawn["drawn_id"])).select("row", F.explode("drawn_uses"))
    return rows.select([F.col("row").getField(c).alias(c) for c in docs.columns])
