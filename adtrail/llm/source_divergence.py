"""How the sources of a language differ in the words they use.

A source's use of a term is its smoothed share of all kept terms, in parts of a thousand
million and in exact integers:

    p = 1 + floor(10^9 * (count + 5) / (N + 5 * V))

N is the source's count of all V kept terms of its language. Two sources differ by the sum
of ``|p - q|`` over the vocabulary, and a source stands out from its language by the terms
whose ``p`` exceeds the language's own.

Most terms are rare, so most counts of a source are equal. The vocabulary is therefore
ordered by total count, cut into ranges that are spread over tasks, and in each range
reordered so that terms with equal counts stand together. Each source's column of counts
is then run-length encoded. For a pair of sources the borders of both columns' runs are
merged, and ``|p - q|`` is worked out once per merged run and multiplied by its length.
Sums over the ranges are added up by Spark.

Every task holds the list of sources with their N. The result has a row for each pair of
sources of a language, so that list is small beside it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import remove_own_folder
from .common import coded_words, slices, store, term_table, translated

MIN_DOCS = 30
TOP_TERMS = 50
PRIOR = 5
# Counts that one range of the vocabulary may hold, as rows and as cells of all sources' columns.
RANGE_ROWS = 400_000
RANGE_CELLS = 4_000_000

_LETTERS = term_table(string.ascii_lowercase)


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + 5) / (total + 5 * terms))`` in exact 64-bit steps, for counts up to 9 * 10^13."""
    below = np.asarray(total, np.int64) + PRIOR * terms
    whole, rest = np.divmod((counts + PRIOR) * 100_000, below)
    return 1 + whole * 10_000 + rest * 10_000 // below


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a column: the start of each run of equal values, and its value."""
    starts = np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1])
    return starts, column[starts]


def differences(columns: np.ndarray, totals: np.ndarray, terms: int) -> Iterator[tuple[int, int, int]]:
    """For each pair of rows of ``columns``, the sum of the differences of their shares, from merged runs."""
    # Sorting by the first column, then the second and so on brings equal counts together.
    columns = columns[:, np.lexsort(columns[::-1])]
    encoded = []
    for column, total in zip(columns, totals.tolist()):
        starts, values = runs(column)
        encoded.append((starts, shares(values, total, terms)))
    width = columns.shape[1]
    for b, (starts_b, shares_b) in enumerate(encoded):
        for a, (starts_a, shares_a) in enumerate(encoded[:b]):
            borders = np.union1d(starts_a, starts_b)
            lengths = np.diff(borders, append=width)
            p = shares_a[np.searchsorted(starts_a, borders, "right") - 1]
            q = shares_b[np.searchsorted(starts_b, borders, "right") - 1]
            yield a, b, int((np.abs(p - q) * lengths).sum())


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term per source.

    Each source also has a row for the term ``''``, without occurrences. Counts are summed within
    stretches of text, then within tasks, then over all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, words = coded_words(translated(part.column("text"), _LETTERS))
                keys = pa.table({"lang": part.column("lang"), "source": part.column("source"), "row": pa.array(range(part.num_rows))})
                groups = keys.group_by(["lang", "source"]).aggregate([("row", "list")])
                rows = groups.column("row_list").combine_chunks()
                group = np.empty(part.num_rows, np.int64)
                group[rows.flatten().to_numpy()] = np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy()))
                size = max(1, len(words))
                in_doc, times = np.unique(np.repeat(np.arange(part.num_rows), np.diff(starts)) * size + codes, return_counts=True)
                found, which, n_docs = np.unique(group[in_doc // size] * size + in_doc % size, return_inverse=True, return_counts=True)
                n = np.bincount(which, times, len(found)).astype(np.int64)
                own, term = np.concatenate([found // size, np.arange(len(rows))]), words.take(pa.array(found % size))
                none = np.zeros(len(rows), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [groups.column("lang").combine_chunks().take(pa.array(own)), groups.column("source").combine_chunks().take(pa.array(own)),
                     pa.concat_arrays([term.cast(pa.string()), pa.array([""] * len(rows), pa.string())]),
                     pa.array(np.concatenate([n, none])), pa.array(np.concatenate([n_docs, none]))], ["lang", "source", "term", "n", "docs"])

    plain = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    found = plain.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


FOUND = "part string, lang string, source string, item string, value long"


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows into tables of whole terms of one language, of about ``RANGE_ROWS`` rows."""
    held: list[pa.RecordBatch] = []

    def borders(table: pa.Table, columns: list[str]) -> list[int]:
        changed = np.zeros(table.num_rows - 1, bool)
        for c in columns:
            column = table.column(c)
            changed |= pc.not_equal(column.slice(1), column.slice(0, table.num_rows - 1)).to_numpy()
        return (np.flatnonzero(changed) + 1).tolist()

    def by_language(table: pa.Table) -> Iterator[pa.Table]:
        edges = [0, *borders(table, ["lang"]), table.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield table.slice(a, b - a)

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= RANGE_ROWS:
            table = pa.Table.from_batches(held)
            if cuts := borders(table, ["lang", "term"]):
                yield from by_language(table.slice(0, cuts[-1]))
                held = table.slice(cuts[-1]).to_batches()
    if sum(x.num_rows for x in held):
        yield from by_language(pa.Table.from_batches(held))


def _compared(entries: DataFrame, languages, top: int) -> DataFrame:
    """Per range of the vocabulary, the differences of all pairs of sources and each source's leading terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _ranges(batches):
            lang = table.column("lang")[0].as_py()
            sources, totals, terms = languages.value[lang]
            coded = table.column("term").combine_chunks().dictionary_encode()
            term, words = coded.indices.to_numpy(), coded.dictionary
            source = pc.index_in(table.column("source").combine_chunks(), pa.array(sources, pa.string())).to_numpy()
            n, everywhere = table.column("n").to_numpy(), table.column("total").to_numpy()
            found: list[tuple[str, str, str, int]] = []
            width = max(1, RANGE_CELLS // len(sources))
            for first in range(0, len(words), width):
                own = (term >= first) & (term < first + width)
                columns = np.zeros((len(sources), min(width, len(words) - first)), np.int64)
                columns[source[own], term[own] - first] = n[own]
                found += [("pair", sources[a], sources[b], f) for a, b, f in differences(columns, totals, terms)]
            more = shares(n, totals[source], terms) - shares(everywhere, int(totals.sum()), terms)
            at = np.empty(len(words), np.int64)
            at[pc.sort_indices(words.cast(pa.binary())).to_numpy()] = np.arange(len(words))
            order = np.lexsort((at[term], -more, source))
            place = np.arange(len(order)) - np.searchsorted(source[order], source[order])
            leading = order[(place < top) & (more[order] > 0)]
            found += zip(["term"] * len(leading), [sources[k] for k in source[leading].tolist()],
                         words.take(pa.array(term[leading])).to_pylist(), more[leading].tolist())
            part, one, item, value = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([lang] * len(part), pa.string()), pa.array(one, pa.string()),
                                              pa.array(item, pa.string()), pa.array(value, pa.int64())], ["part", "lang", "source", "item", "value"])

    return entries.mapInArrow(run, FOUND)


def compare(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Reads ``text``, ``lang`` and ``source``; nulls read as ''. Terms are runs of letters and of
    characters beyond ASCII, with A-Z in lower case. A language keeps the terms found in at least
    ``min_docs`` of its documents. ``part`` is ``pair`` (``item`` is another source of the language, ``value``
    their difference, 0 where the language keeps no term) or ``term`` (``item`` is a term the source uses more
    than its language does, ``value`` by how much; the first ``top`` of them). Ranks begin at 1 in each source and part,
    by falling value, then by item. An empty table gives no rows; repeated rows count each time.
    """
    spark = docs.sparkSession
    counts, counts_path = store(term_counts(docs), "term-counts")
    of_term = Window.partitionBy("lang", "term")
    entries = counts.where("term != ''").withColumns({"in_docs": F.sum("docs").over(of_term), "total": F.sum("n").over(of_term)})
    entries, entries_path = store(entries.where(F.col("in_docs") >= min_docs).select("lang", "term", "total", "source", "n"), "kept-terms")

    groups = counts.where("term = ''").select("lang", "source")
    sums = entries.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = entries.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    languages: dict[str, tuple] = {}
    for r in groups.join(kept, "lang").join(sums, ["lang", "source"], "left").sort("lang", "source").collect():
        languages.setdefault(r.lang, ([], [], r.terms))[0].append(r.source)
        languages[r.lang][1].append(r.n or 0)
    shared = spark.sparkContext.broadcast({k: (s, np.array(n, np.int64), v) for k, (s, n, v) in languages.items()})

    ordered = entries.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total", "term")
    found, found_path = store(_compared(ordered, shared, top), "source-differences")
    pairs = found.where("part = 'pair'")
    # A language without kept terms has its pairs too.
    none = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    both = pairs.select("lang", "source", "item", "value").unionByName(
        pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")).unionByName(none)
    summed = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    every = summed.unionByName(found.where("part = 'term'"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    result = every.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank").checkpoint()
    for path in (counts_path, entries_path, found_path):
        remove_own_folder(spark, path)
    return result
