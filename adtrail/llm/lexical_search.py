"""Ranked search: the documents that share the most telling words with each query.

A document's score for a query adds up, over the query's terms, the term's weight times a
part that grows with its occurrences in the document and falls with the document's length.
All is in integers, so scores do not depend on how the work is divided:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    part   = 10^9 * tf div (1000 * tf + 20 * m),    m = 50 + (50 * n * N) div L

The corpus is read once and stored as blocks of postings: for a stretch of documents, the
documents and occurrences of each term that some query holds. N, L and df are summed over all blocks.

Queries are then answered term at a time in each block, rarest term first. Each document met
gets an accumulator for its partial score. Once the best that the remaining terms could add
is below the k-th best score so far, a document not yet met cannot reach the first k, so no
accumulator is created any more. The survivors go on to get their exact scores by looking
them up in the remaining, long posting lists. Blocks of one task share their k-th best
score. Spark ranks the best documents of all tasks.

Queries are handled in sets of bounded size, so any number of them can be asked.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, remove_own_folder
from .common import coded_words, slices, store, term_table, translated

TOP = 50
# Characters of query text that are held in every task at once.
QUERY_SET = 8_000_000
NO_ID = -(2 ** 63)

_TERMS = term_table(string.ascii_lowercase + string.digits)

BLOCK = ("ids array<long>, sizes array<int>, terms array<int>, starts array<int>, docs array<int>, times array<int>, "
         "n_docs long, n_terms long, holding array<struct<term:int,df:long>>")


def query_terms(texts: list[str | None]) -> tuple[list[np.ndarray], pa.Array]:
    """The distinct terms of each text as positions in the list of all terms, and that list."""
    codes, starts, words = coded_words(translated(pa.array(texts, pa.string()), _TERMS))
    used, codes = np.unique(codes, return_inverse=True)
    return [np.unique(codes[a:b]) for a, b in zip(starts, starts[1:])], words.take(pa.array(used, pa.int64()))


def postings(docs: DataFrame, vocabulary) -> DataFrame:
    """One row per stretch of documents: their ids and sizes, and the posting lists of the given terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, words = coded_words(translated(part.column("text"), _TERMS))
                sizes = np.diff(starts)
                doc = np.repeat(np.arange(part.num_rows), sizes)
                term = pc.fill_null(pc.index_in(words, vocabulary.value), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
                doc, term = doc[term >= 0], term[term >= 0]
                pairs, times = np.unique(term * part.num_rows + doc, return_counts=True)
                term, doc = pairs // part.num_rows, pairs % part.num_rows
                terms, first = np.unique(term, return_index=True)
                df = np.diff(first, append=len(term))
                row = {"ids": part.column("doc_id"), "sizes": sizes.astype(np.int32), "terms": terms.astype(np.int32),
                       "starts": first.astype(np.int32), "docs": doc.astype(np.int32), "times": times.astype(np.int32)}
                arrays = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in row.values()]
                held = pa.StructArray.from_arrays([pa.array(terms.astype(np.int32)), pa.array(df.astype(np.int64))], ["term", "df"])
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
                     pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), held)],
                    [*row, "n_docs", "n_terms", "holding"])

    return docs.mapInArrow(run, BLOCK)


def impacts(times: np.ndarray, size: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each posting adds to a score for one unit of its term's weight."""
    # Python's integers, as 50 * n * N can pass 64 bits on a large corpus.
    sizes, which = np.unique(size, return_inverse=True)
    m = np.array([50 + 50 * n * n_docs // n_terms for n in sizes.tolist()], np.int64)[which]
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 20 * m)


def best(lists: list[tuple[int, np.ndarray, np.ndarray, int]], n_docs: int, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the first ``top`` of a query, with their exact scores.

    ``lists`` has each term's weight, documents (ascending), impacts and largest impact, rarest term first. Documents
    whose score is below ``floor`` may be left out.
    """
    left = sum(weight * most for weight, _, _, most in lists)
    scores = np.zeros(n_docs, np.int64)
    for k, (weight, docs, impact, most) in enumerate(lists):
        scores[docs] += weight * impact
        left -= weight * most
        held = scores[scores > 0]
        kth = int(np.partition(held, len(held) - top)[len(held) - top]) if len(held) >= top else 0
        if left < max(kth, floor):
            break
    alive = np.flatnonzero(scores)
    scores = scores[alive]
    for weight, docs, impact, _ in lists[k + 1:] if lists else []:
        at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
        scores += np.where(docs[at] == alive, weight * impact[at], 0)
    return alive, scores


def first(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores above 0 and their ids, equal scores by ascending id."""
    order = np.lexsort((ids, -scores))[:top]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def _answers(blocks: DataFrame, asked, weights, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Each task's first documents for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = asked.value, weights.value
        answers = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, terms, starts, docs, times = (
                    batch.column(c)[row].values.to_numpy() for c in ("ids", "sizes", "terms", "starts", "docs", "times"))
                impact = impacts(times, sizes[docs], n_docs, n_terms)
                ends = np.append(starts[1:], len(docs))
                most = np.maximum.reduceat(impact, starts) if len(starts) else starts
                place = np.full(len(weight), -1)
                place[terms] = np.arange(len(terms))
                for q, wanted in enumerate(queries):
                    own = place[wanted]
                    lists = [(int(weight[terms[p]]), docs[starts[p]: ends[p]], impact[starts[p]: ends[p]], int(most[p])) for p in own[own >= 0].tolist()]
                    known, scores = answers[q]
                    found, found_scores = best(lists, len(ids), top, int(scores[-1]) if len(scores) == top else 0)
                    answers[q] = first(np.concatenate([known, ids[found]]), np.concatenate([scores, found_scores]), top)
        n = [len(a) for a, _ in answers]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(n)), n)), *(pa.array(np.concatenate([a[k] for a in answers])) for k in (0, 1))], ["query", "doc_id", "score"])

    return blocks.select("ids", "sizes", "terms", "starts", "docs", "times").mapInArrow(run, "query long, doc_id long, score long")


def _ranked(docs: DataFrame, rows: list, top: int) -> DataFrame:
    """Answer one set of queries (rows of ``item_id, text``)."""
    spark = docs.sparkSession
    queries, vocabulary = query_terms([r.text for r in rows])
    blocks, path = store(postings(docs, spark.sparkContext.broadcast(vocabulary)), "postings")
    size = blocks.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = size.docs or 0, size.terms or 0
    df = np.zeros(len(vocabulary), np.int64)
    for r in blocks.select(F.explode("holding").alias("h")).groupBy("h.term").agg(F.sum("h.df").alias("df")).collect():
        df[r.term] = r.df
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    # A term of every document may weigh nothing, and then adds nothing.
    asked = [q[weight[q] > 0] for q in queries]
    asked = [q[np.argsort(df[q], kind="stable")] for q in asked]
    found = _answers(blocks, spark.sparkContext.broadcast(asked), spark.sparkContext.broadcast(weight), n_docs, n_terms, top)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    items = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)], "query long, item_id string")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(items), "query").select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score").checkpoint()
    remove_own_folder(spark, path)
    return ranked


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Rank documents (``doc_id, text``) for each query (``item_id, text``): ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case. Each query gets the ``top``
    documents with the highest scores above 0, equal scores by ascending id (a null id comes first). Null and empty texts have no
    terms: such documents are never found, and such queries find nothing. Rows that repeat a document's id
    are documents of their own; queries that share an id are asked as one text. Empty tables give no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    kind = queries.schema["item_id"].dataType
    asked = queries.select(F.col("item_id").cast("string").alias("item_id"), "text").groupBy("item_id").agg(
        F.array_join(F.collect_list("text"), " ").alias("text")).where("text != ''")
    sets = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_SET))
    found = []
    for k in range(sets):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == k).sort("item_id").collect()
        if rows or sets == 1:
            found.append(_ranked(docs, rows, top))
    return reduce(DataFrame.unionByName, found).withColumn("item_id", F.col("item_id").cast(kind))
