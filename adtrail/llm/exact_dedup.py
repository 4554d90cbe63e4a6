"""Exact deduplication by sorting the texts themselves.

Sampled splitters range-partition the normalised texts, each partition is
sorted (spilling to disk as needed), and a single pass compares every text with
its neighbour in full. Equal texts are therefore found without a group ever
being gathered: a group of copies that fills many partitions is split by
document id, and only the first and last run of each partition, two rows per
partition, are matched with those of the partitions beside it. Their hashes meet
in one task; their texts are compared where the hashes agree, spread over tasks.

Splitters hold the first 32 characters and the SHA-256 of a text rather than
all of it, so what Spark samples for them stays small however long texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import SPACE, keep_rows

RUNS = ("doc_id long, text_sha256 string, keep_id long, group_size long, first boolean, "
        "part int, edge int, edge_text string")


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def text_hash(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


class _Runs:
    """Collects runs of equal neighbours in one sorted partition."""

    def __init__(self, part: int):
        self.part, self.ids, self.text, self.sha, self.closed = part, [], None, None, 0

    def close(self, last: bool) -> pa.RecordBatch | None:
        """The rows of the open run; the first and last runs of a partition carry their text once."""
        if self.text is None:
            return None
        ids = pa.concat_arrays(self.ids)
        n, edge = len(ids), 0 if self.closed == 0 else 1 if last else None
        self.closed += 1
        first = np.arange(n) == 0
        return pa.RecordBatch.from_arrays([
            ids, pa.repeat(self.sha, n), pa.repeat(ids[0], n), pa.repeat(pa.scalar(n, pa.int64()), n), pa.array(first),
            pa.repeat(pa.scalar(self.part, pa.int32()), n), pa.repeat(pa.scalar(edge, pa.int32()), n),
            pa.array([self.text if edge is not None else None] + [None] * (n - 1), pa.string())],
            ["doc_id", "text_sha256", "keep_id", "group_size", "first", "part", "edge", "edge_text"])


def mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with the one before it and label the runs of equals."""
    runs = _Runs(TaskContext.get().partitionId() if TaskContext.get() else 0)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, sha, text = batch.column("doc_id"), batch.column("sha"), batch.column("norm")
        same = pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[runs.text is None or text[0].as_py() != runs.text], ~same]))
        if not len(starts):
            runs.ids.append(ids)
            continue
        if starts[0]:
            runs.ids.append(ids[: starts[0]])
        done = runs.close(last=False)
        if done is not None:
            yield done
        if len(starts) > 1:
            head = 0
            if runs.closed == 0:  # the partition's first run lies within this batch
                runs.ids, runs.text, runs.sha = [ids[starts[0]: starts[1]]], text[int(starts[0])].as_py(), sha[int(starts[0])]
                yield runs.close(last=False)
                head = 1
            a, b = starts[head:-1], starts[head + 1:]
            if len(a):
                size, rows = b - a, int(b[-1] - a[0])
                where = pa.array(np.repeat(a, size))
                first = np.zeros(rows, bool)
                first[a - a[0]] = True
                runs.closed += len(a)
                yield pa.RecordBatch.from_arrays([
                    ids[int(a[0]): int(b[-1])], sha[int(a[0]): int(b[-1])], ids.take(where),
                    pa.array(np.repeat(size, size), pa.int64()), pa.array(first),
                    pa.repeat(pa.scalar(runs.part, pa.int32()), rows), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.string())],
                    ["doc_id", "text_sha256", "keep_id", "group_size", "first", "part", "edge", "edge_text"])
        last = int(starts[-1])
        runs.ids, runs.text, runs.sha = [ids[last:]], text[last].as_py(), sha[last]
    done = runs.close(last=True)
    if done is not None:
        yield done


def content_groups(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by equal normalised text, one row per document.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` (true for exactly one row per group) and ``text_sha256``. A null
    text counts as empty, so all empty texts are one group. Rows that repeat an
    id are rows of their own, of which one stays. A null id sorts last, and
    stays only where the group has no other. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("norm"))
    keyed = keyed.select("doc_id", "norm", F.substring("norm", 1, 32).alias("head"),
                         F.sha2(F.col("norm").cast("binary"), 256).alias("sha"))
    order = F.col("doc_id").asc_nulls_last()
    runs = (keyed.repartitionByRange("head", "sha", order).sortWithinPartitions("head", "sha", "norm", order)
            .select("doc_id", "norm", "sha").mapInArrow(mark_runs, RUNS).checkpoint())
    # Two rows per partition at most: a run that goes on in the next partition joins up here.
    ends = runs.where("edge_text IS NOT NULL").select(
        F.struct("part", "edge").alias("place"), "keep_id", "group_size", "text_sha256", "edge_text").checkpoint()
    # They are put in line by their hashes. Only texts with the hash of the one above are fetched, and compared in full.
    line = Window.orderBy("place")
    edges = ends.select("place", "keep_id", "group_size", F.lag("place").over(line).alias("above"),
                        (F.lag("text_sha256").over(line) == F.col("text_sha256")).alias("alike"))
    own = ends.select("place", "edge_text")
    over = ends.select(F.col("place").alias("above"), F.col("edge_text").alias("text_above"))
    equal = (edges.where("alike").select("place", "above").join(own, "place").join(over, "above")
             .where(F.col("edge_text") == F.col("text_above")).select("place", F.lit(True).alias("equal")))
    edges = edges.join(equal, "place", "left").withColumn("goes_on", F.coalesce("equal", F.lit(False)))
    edges = edges.withColumn("chain", F.sum((~F.col("goes_on")).cast("long")).over(line))
    chain = Window.partitionBy("chain")
    edges = edges.select("place.part", "place.edge", "goes_on", F.min("keep_id").over(chain).alias("chain_keep"),
                         F.sum("group_size").over(chain).alias("chain_size"))
    return runs.join(F.broadcast(edges), ["part", "edge"], "left").select(
        "doc_id", F.coalesce("chain_keep", "keep_id").alias("keep_id"),
        F.coalesce("chain_size", "group_size").alias("group_size"),
        (F.col("first") & ~F.coalesce("goes_on", F.lit(False))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns; see :func:`content_groups`."""
    kept = content_groups(docs).where("kept").select("doc_id", "text_sha256")
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id").cast("long"), "text_sha256": text_hash(F.col("text"))})
