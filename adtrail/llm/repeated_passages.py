"""Removes passages that repeat earlier text, found by building suffix arrays column by column.

A byte is removed when it lies in a string of ``WINDOW`` bytes that also starts earlier, in
a document with a smaller id or earlier in the same one. This happens in three steps.

1. Anchors. Of the short strings inside each window, the one with the smallest hash is its
   anchor. Equal windows have equal anchors at the same place, so only anchors that occur
   more than once can lie in a repeated window, and the rest of the text is left out.
2. Columns. The bytes around each repeated anchor form one short document. Shards of
   these are sorted by inserting one symbol per document each round, from the last column
   to the first. The symbols in the order of the suffixes that follow them are the
   round's Burrows-Wheeler transform: sorting it stably gives the next order, and the
   common prefixes follow from the minimum between neighbours. Columns are written to and read
   from a temporary file in sequence, so a shard's text isn't held in memory. Where a
   common prefix reaches ``WINDOW``, two windows are equal, byte for byte.
3. Removal. Each document's repeated ranges are joined and cut from its text.

A passage that very many documents share is reduced before it is shuffled: of equal anchors in
one piece of a task, one goes on to meet those of other tasks. Of equal surroundings only the
earliest goes on, as the others are known to repeat it. Surroundings are handled in ``ROUNDS``
parts, by anchor, of which only one is on disk at a time.

Where a common passage ends, the text after its last anchors differs by document, so nothing can
be left out and all of them would meet in one shard. Surroundings of an anchor that fills a shard
by itself are therefore halved: each half answers for half of the windows, and goes to a shard by the
bytes that all of these windows cover, which are more than the anchor. Equal windows still
meet. Halves that still fill a shard are halved again, down to single windows.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, remove_own_folder
from .common import free_shuffles, slices, store

WINDOW = 100
ANCHOR = 40
# Short documents that one shard sorts.
SHARD_ROWS = 60_000
ROUNDS = 2
NO_ID = -(2 ** 63)
# Rows to compare (``around``), and those already known to repeat (``start`` to ``end``).
SURROUNDINGS = "doc_id long, place long, key long, start long, end long, around binary"

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2 ** 64)
PLACE_BITS = 20


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def anchors(data: np.ndarray, powers: tuple[np.ndarray, np.ndarray], window: int = WINDOW,
            size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows in a text of bytes.

    The anchor is the leftmost string of ``size`` bytes with the smallest hash, so it depends on
    the window's bytes alone.
    """
    span = window - size + 1
    step = (1 << PLACE_BITS) - window
    places, keys = [], []
    for at in range(0, len(data) - window + 1, step):
        part = data[at: at + step + window - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * powers[0][: len(part)], dtype=np.uint64)])
        key = (sums[size:] - sums[:-size]) * powers[1][: len(part) - size + 1]
        key ^= key >> np.uint64(31)
        key *= np.uint64(MULTIPLIER)
        key ^= key >> np.uint64(29)
        least = key >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(key), dtype=np.uint64)
        reach = 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[: len(least) - (span - reach)], least[span - reach:])
        place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        place = place[np.concatenate([[True], place[1:] != place[:-1]])]
        places.append(place + at)
        keys.append(key[place])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(keys)[first].view(np.int64)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors; ``known`` marks those that occur more than once in one piece of a task.

    One of these keeps its key, to meet the same anchor of other pieces. The others have nothing more to
    find out, so they get keys that spread them over all partitions.
    """
    powers = _powers(MULTIPLIER, 1 << PLACE_BITS), _powers(INVERSE, 1 << PLACE_BITS)
    for batch in batches:
        for part in slices(batch, "data"):
            found = [anchors(np.frombuffer(d.as_buffer(), np.uint8), powers) for d in part.column("data")]
            doc = np.repeat(part.column("doc_id").to_numpy(), [len(p) for p, _ in found])
            place, key = (np.concatenate(x) for x in zip(*found))
            _, first, which, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            spread = np.ones(len(key), bool)
            spread[first] = False
            key[spread] = ((doc[spread].view(np.uint64) * np.uint64(MULTIPLIER)) ^ place[spread].view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, place, key, n[which] > 1)], ["doc_id", "place", "key", "known"])


def _keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those known to repeat or whose neighbour has the same key.

    The first and last row of a batch stay as well, as their neighbours aren't in sight.
    A row too many does no harm: windows are compared in full later.
    """
    for batch in batches:
        key = batch.column("key").to_numpy()
        same = key[1:] == key[:-1]
        keep = np.concatenate([[True], same]) | np.concatenate([same, [True]]) | batch.column("known").to_numpy(zero_copy_only=False)
        yield batch.filter(pa.array(keep))


def _surroundings(rounds: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the bytes around each repeated anchor of one round, zero-padded at a document's ends.

    Rows that repeat surroundings of the same piece of a task come out resolved: the whole range repeats.
    """
    left, width = WINDOW - ANCHOR, 2 * WINDOW - ANCHOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "data", 4 << 20):
                rows, docs, places, sizes = [], [], [], []
                for doc, data, own in zip(part.column("doc_id").to_pylist(), part.column("data"), part.column("places")):
                    text = np.frombuffer(data.as_buffer(), np.uint8)
                    own = own.values.to_numpy().astype(np.int64)
                    own = np.unique(own[own <= len(text) - ANCHOR])
                    padded = np.concatenate([np.zeros(left, np.uint8), text, np.zeros(WINDOW, np.uint8)])
                    rows.append(np.lib.stride_tricks.sliding_window_view(padded, width)[own])
                    docs.append(np.full(len(own), doc, np.int64))
                    places.append(own)
                    sizes.append(np.full(len(own), len(text), np.int64))
                around, doc, place, size = (np.concatenate(x) for x in (rows, docs, places, sizes))
                key = _anchor_shard(around[:, left: left + ANCHOR])
                own = np.flatnonzero((key.view(np.uint64) >> np.uint64(40)) % np.uint64(rounds) == turn)
                if not len(own):
                    continue
                around, doc, place, size, key = (x[own] for x in (around, doc, place, size, key))
                before, after = np.minimum(place, left), np.minimum(size - place, WINDOW)
                full = np.ascontiguousarray(np.column_stack([around, before.astype(np.uint8), after.astype(np.uint8)]))
                order = np.lexsort((place, doc))
                _, first, which = np.unique(full[order].view(f"V{width + 2}").ravel(), return_index=True, return_inverse=True)
                earliest = order[first][which]  # for each row in order, the earliest with the same bytes
                repeat = np.zeros(len(doc), bool)
                # Rows that share an id are the same document, so a row at the same place repeats nothing.
                repeat[order] = (doc[order] != doc[earliest]) | (place[order] != place[earliest])
                known = np.flatnonzero(repeat & (before + after >= WINDOW))
                # Ranges of one document lie apart from those of the next on this line, so all are joined at once.
                nth = np.cumsum(np.diff(doc, prepend=doc[:1]) != 0)
                shift = (nth * (int(size.max()) + 2))[known]
                start, end = joined_ranges((place - before)[known] + shift, (place + after)[known] + shift)
                first = order[first]
                owner = known[np.searchsorted(shift + (place - before)[known], start)]
                start, end = start - nth[owner] * (int(size.max()) + 2), end - nth[owner] * (int(size.max()) + 2)
                around = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width + 2), len(first), [None, pa.py_buffer(full[first])]).cast(pa.binary())
                none, names = np.zeros(len(first), np.int64), ["doc_id", "place", "key", "start", "end", "around"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    doc[first], place[first], key[first], none, none)] + [around], names)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    doc[owner], none[:1].repeat(len(owner)), doc[owner], start, end)] + [pa.nulls(len(owner), pa.binary())], names)

    return run


def _anchor_shard(strings: np.ndarray) -> np.ndarray:
    """A hash of each anchor string (rows of bytes)."""
    words = np.ascontiguousarray(strings).view("<u8")
    key = np.zeros(len(words), np.uint64)
    for column in words.T:
        key = (key ^ column) * np.uint64(MULTIPLIER)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def _halve(windows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Halves surroundings that answer for ``windows`` window starts, the first of which is in ``start``.

    Bytes outside a half's windows become zero. Of equal halves in a batch only the earliest goes on; the
    others come out resolved, as in :func:`_surroundings`. Halves without a whole window are left out.
    """
    left, width, half = WINDOW - ANCHOR, 2 * WINDOW - ANCHOR, windows // 2
    column = np.arange(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = np.frombuffer(b"".join(batch.column("around").to_pylist()), np.uint8).reshape(batch.num_rows, width + 2)
            for shift in (0, half):
                first = batch.column("start").to_numpy() + shift
                last = np.minimum(first + half - 1, left)
                before = np.minimum(full[:, width], left - first)
                after = np.minimum(full[:, width + 1], last + WINDOW - left)
                own = np.flatnonzero((first <= left) & (before + after >= WINDOW))
                if not len(own):
                    continue
                first, last, before, after = (x[own] for x in (first, last, before, after))
                doc, place = (batch.column(c).to_numpy()[own] for c in ("doc_id", "place"))
                around = np.where((column >= first[:, None]) & (column < last[:, None] + WINDOW), full[own, :width], np.uint8(0))
                shared = np.where((column >= last[:, None]) & (column < first[:, None] + WINDOW), around, np.uint8(0))
                key = _anchor_shard(shared) ^ (first + 1) * half
                rows = np.ascontiguousarray(np.column_stack([around, before.astype(np.uint8), after.astype(np.uint8)]))
                order = np.lexsort((place, doc))
                _, earliest, which = np.unique(rows[order].view(f"V{width + 2}").ravel(), return_index=True, return_inverse=True)
                keep, original = order[earliest], order[earliest][which]
                known = order[(doc[order] != doc[original]) | (place[order] != place[original])]
                none, names = np.zeros(len(own), np.int64), ["doc_id", "place", "key", "start", "end", "around"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[keep], place[keep], key[keep], first[keep], none[keep])] + [
                    pa.array([row.tobytes() for row in rows[keep]], pa.binary())], names)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    doc[known], none[known], doc[known], (place - before)[known], (place + after)[known])] + [pa.nulls(len(known), pa.binary())], names)

    return run


def repeated_windows(columns, many: int, rank: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which windows of short documents repeat an earlier one: a row per document, a column per window start.

    ``columns`` yields the symbols of all documents at one place, last place first. ``rank``
    orders documents in time. ``before`` and ``after`` say how much of each is text
    on either side of its anchor's start; the rest is padding.
    """
    left, width = WINDOW - ANCHOR, 2 * WINDOW - ANCHOR
    order, common = np.arange(many), np.zeros(many + 1, np.uint8)
    repeats = np.zeros((many, left + 1), bool)
    for at, symbols in zip(range(width - 1, -1, -1), columns):
        transform = symbols[order]  # what precedes each suffix, in the order of the suffixes
        moved = np.argsort(transform, kind="stable")
        order, sorted_symbols = order[moved], transform[moved]
        # Common prefix with the neighbour above: one more than the least between the two before this round.
        least = np.minimum.reduceat(common, moved + 1)[:-1]
        common = np.zeros(many + 1, np.uint8)
        common[1:-1] = np.where(sorted_symbols[1:] == sorted_symbols[:-1], np.minimum(least, WINDOW - 1) + 1, 0)
        if at <= left:
            inside = (at >= left - before[order]) & (at + WINDOW <= left + after[order])
            starts = np.flatnonzero(common[:-1] < WINDOW)
            own = np.where(inside, rank[order], many)
            earliest = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, many)))
            repeats[order, at] = inside & (own > earliest)
    return repeats


def _sort_shard(table: pa.Table) -> pa.Table:
    """Ranges (``doc_id``, ``start``, ``end``) of the windows that repeat an earlier one in a shard, known ones included."""
    known = table.filter(pc.greater(table.column("end"), 0)).select(["doc_id", "start", "end"])
    table = table.filter(pc.is_valid(table.column("around")))
    left, width, many = WINDOW - ANCHOR, 2 * WINDOW - ANCHOR, table.num_rows
    if not many:
        return known
    doc, place = table.column("doc_id").to_numpy(), table.column("place").to_numpy()
    with tempfile.TemporaryFile() as file:
        full = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(many, width + 2)
        before, after = full[:, width].astype(np.int64), full[:, width + 1].astype(np.int64)
        for at in range(width - 1, -1, -1):
            file.write(full[:, at].tobytes())
        del full, table
        file.seek(0)
        order = np.lexsort((place, doc))
        new = np.concatenate([[False], (np.diff(doc[order]) != 0) | (np.diff(place[order]) != 0)])
        rank = np.empty(many, np.int64)
        rank[order] = np.cumsum(new)
        columns = (np.frombuffer(file.read(many), np.uint8) for _ in range(width))
        repeats = repeated_windows(columns, many, rank, before, after)
    edge = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    last = np.nonzero(edge == -1)[1] - 1
    return pa.concat_tables([known, pa.table(
        {"doc_id": doc[row], "start": place[row] - left + first, "end": place[row] - left + last + WINDOW})])


def joined_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that overlapping or touching ranges make up."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each document's ranges from its bytes."""
    for batch in batches:
        for part in slices(batch, "data"):
            rows = []
            for data, ranges in zip(part.column("data"), part.column("ranges")):
                data = data.as_py()
                if ranges.is_valid and len(ranges):
                    start, end = joined_ranges(ranges.values.field("start").to_numpy(), ranges.values.field("end").to_numpy())
                    edges = [0, *np.column_stack([start, end]).ravel().tolist(), len(data)]
                    rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                else:
                    start, rest = (), data
                rows.append((len(data), len(data) - len(rest), len(start), rest))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _repeated_anchors(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``places``: where each document has anchors that occur more than once."""
    row = "doc_id long, place long, key long, known boolean"
    found = texts.where(F.octet_length("data") >= WINDOW).mapInArrow(_find_anchors, row)
    return (found.repartition("key").sortWithinPartitions("key").mapInArrow(_keep_repeated, row)
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.col("place").cast("int"))).alias("places")))


def _spread(rows: DataFrame, shard_rows: int) -> tuple[list[DataFrame], list[str]]:
    """Surroundings of which no more than ``shard_rows`` share a key, as tables, and the folders made for them."""
    spark, done, paths = rows.sparkSession, [], []
    windows = 1 << (WINDOW - ANCHOR).bit_length()
    while True:
        often = (rows.where("around IS NOT NULL").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > shard_rows).select(F.col("key").alias("often")).checkpoint())
        if often.isEmpty():
            return [*done, rows], paths
        crowded = (F.col("key") == F.col("often")) & F.col("around").isNotNull()
        done.append(rows.join(often, crowded, "left_anti"))
        rows = rows.join(often, crowded, "left_semi")
        if windows == 1:
            # Equal keys now mean equal windows, so the earliest of each is found by a grouped minimum.
            first = rows.groupBy("around").agg(F.min(F.struct("doc_id", "place")).alias("first")).checkpoint()
            start = F.col("place") - (WINDOW - ANCHOR) + F.col("start")
            again = rows.join(first, "around").where(F.struct("doc_id", "place") != F.col("first"))
            return [*done, again.select("doc_id", F.lit(0).cast("long").alias("place"), F.col("doc_id").alias("key"), start.alias("start"),
                                        (start + WINDOW).alias("end"), F.lit(None).cast("binary").alias("around"))], paths
        rows, path = store(rows.mapInArrow(_halve(windows), SURROUNDINGS), "halved-surroundings")
        paths.append(path)
        free_shuffles(spark)
        windows //= 2


def _repeated_ranges(texts: DataFrame, places: DataFrame, rounds: int, turn: int, shard_rows: int) -> tuple[DataFrame, str]:
    """``doc_id``, ``start``, ``end``: the windows of one round that repeat earlier text, overlaps included, and the path they are stored at."""
    spark = texts.sparkSession
    around, path = store(texts.join(places, "doc_id").mapInArrow(_surroundings(rounds, turn), SURROUNDINGS), "surroundings")
    free_shuffles(spark)
    parts, paths = _spread(around, shard_rows)
    rows = reduce(DataFrame.unionByName, parts)
    shards = 1 + rows.count() // shard_rows
    found = store(rows.select(F.pmod("key", F.lit(shards)).alias("shard"), "doc_id", "place", "start", "end", "around")
                  .groupBy("shard").applyInArrow(_sort_shard, "doc_id long, start long, end long"), "repeated-ranges")
    for own in (path, *paths):
        remove_own_folder(spark, own)
    return found


def remove_repeats(docs: DataFrame, rounds: int = ROUNDS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Documents (``doc_id``, ``text``) without the passages that repeat earlier text, one row each.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (ranges removed) and ``kept`` (the
    remaining bytes). Null texts count as empty; texts shorter than a window stay as they
    are. A null id comes before all others. Rows that share an id count as one
    document, so they don't repeat each other. Other columns are ignored. Repeated anchors are
    compared in ``rounds`` parts, of which only one is on disk at a time, in shards of about ``shard_rows``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    places, path = store(_repeated_anchors(texts), "repeated-anchors")
    free_shuffles(spark)
    found, paths = [], [path]
    for turn in range(rounds):
        part, path = _repeated_ranges(texts, places, rounds, turn, shard_rows)
        found.append(part)
        paths.append(path)
        free_shuffles(spark)
    ranges = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")).checkpoint()
    for path in paths:
        remove_own_folder(spark, path)
    free_shuffles(spark)
    cut = texts.join(ranges, "doc_id", "left").select("doc_id", "data", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
