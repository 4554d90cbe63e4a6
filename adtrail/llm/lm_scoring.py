"""Language-model scores by stupid backoff, from count tables joined to exploded word pairs.

Documents are exploded into pairs of neighbouring words, v and w, and scored by counts over
the whole corpus:

    S(w | v) = n(v w) / n(v)               if the pair occurs often enough
             = BACKOFF * n(w) / N          otherwise

Here n(v) is the number of all occurrences of v, also at the end of a text, and N that of all
words. Scores are logarithms, summed per document. A pair counts from ``min_count``
occurrences on, so no text is predicted by itself alone.

Words are known by a 64-bit hash. Pairs are partitioned by the hash of their first word:
each partition counts its pairs and joins the counts back to them. Pairs that are too
rare go on, partitioned by their second word, to meet the table of word counts. The few
words that make up a large share of all text are in a table of bounded size that every
task has. Their pairs are spread by the second word, so no partition gets them all. Pairs
that are as frequent themselves are counted by sums within tasks first, and scored where
the text is read.

Pairs travel as blocks, one row per task, partition and stretch of text, since a row per
pair would take several times the space and time. They are handled in ``ROUNDS`` parts, of
which only one is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, remove_own_folder
from .common import coded_words, free_shuffles, slices, small_batches, store

BACKOFF = 0.4
MIN_COUNT = 2
# Words and pairs with at least this share of all words are frequent, and all that would fill a partition by themselves.
FREQUENT = 0.002
ROUNDS = 2
# Pairs that one partition holds.
PARTITION_PAIRS = 500_000
# Words of the documents whose sums are added up together.
HOME_WORDS = 2_000_000
# Text and rows that a Python worker handles at once.
SLICE = 2 << 20
BATCH_ROWS = 2000
NO_ID = -(2 ** 63)
MIX = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """64-bit values as bytes, all lowest bytes first and so on, which compresses well for sorted or small values."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The values that :func:`packed` took."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; 0 is left free for the start of a text."""
    keys = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))
    return np.maximum(keys, 1).view(np.int64)


def _counted(docs: DataFrame) -> DataFrame:
    """``word``, ``n``: how often each word occurs, summed within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                codes, starts, words = coded_words(part.column("text"))
                n = np.bincount(codes, minlength=len(words))
                # The start of a text counts as the word before its first one.
                keys = np.append(word_keys(words)[n > 0], 0)
                n = np.append(n[n > 0], (np.diff(starts) > 0).sum())
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Frequent:
    """Counts of the frequent words or pairs, 0 for all others."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = np.append(words[order], np.iinfo(np.int64).max), np.append(counts[order], 0)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, keys)
        return np.where(self.words[at] == keys, self.counts[at], 0)


def _neighbours(text: pa.RecordBatch, ends: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's document, the word before it (0 for a text's first one) and the word itself.

    With ``ends``, the last word of each text also stands before a 0.
    """
    codes, starts, words = coded_words(text.column("text"))
    word = word_keys(words)[codes]
    before = np.concatenate([np.zeros(1, np.int64), word[:-1]])[: len(word)]
    held = np.diff(starts) > 0
    before[starts[:-1][held]] = 0
    doc = np.repeat(text.column("doc_id").to_numpy(), np.diff(starts))
    if ends:
        last = starts[1:][held] - 1
        doc, before, word = (np.concatenate(x) for x in ((doc, doc[last]), (before, word[last]), (word, np.zeros(len(last), np.int64))))
    return doc, before, word


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair."""
    return (before.view(np.uint64) * MIX ^ word.view(np.uint64)).view(np.int64)


def _frequent_pairs(docs: DataFrame, frequent, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the pairs that occur ``least`` times or more; both their words are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = Frequent(*frequent.value)
        for batch in batches:
            for text in slices(batch, "text", SLICE):
                _, before, word = _neighbours(text)
                both = often(word) > 0
                both[both] = often(before[both]) > 0
                keys, n = np.unique(pair_keys(before[both], word[both]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], ["pair", "n"])

    rows = docs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= F.lit(least)).collect()
    return np.array([r.pair for r in rows], np.int64), np.array([r.n for r in rows], np.int64)


def _frequent_scores(docs: DataFrame, frequent, pairs, floor: float, min_count: int) -> DataFrame:
    """Each text's sums over its frequent pairs, 0 where it has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, together = Frequent(*frequent.value), Frequent(*pairs.value)
        for batch in batches:
            for text in slices(batch, "text", SLICE):
                doc, before, word = _neighbours(text)
                n = together(pair_keys(before, word))
                doc, before, word, n = doc[n > 0], before[n > 0], word[n > 0], n[n > 0]
                rare = n < min_count
                score = np.where(rare, np.log(often(word)) + floor, np.log(n / often(before)))
                # Every document has a row, also one without such pairs.
                ids, which = np.unique(np.concatenate([text.column("doc_id").to_numpy(), doc]), return_inverse=True)
                which = which[text.num_rows:]
                sums = [np.bincount(which, w, len(ids)) for w in (np.ones(len(doc)), rare, score)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), *(pa.array(x.astype(np.int64)) for x in sums[:2]), pa.array(sums[2].astype(np.float64))],
                    ["doc_id", "n_words", "n_backed_off", "log_score"])

    return docs.mapInArrow(run, SUMS)


def blocks(doc: np.ndarray, part: np.ndarray, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Cut rows into one block per part, each sorted by its first column."""
    order = np.lexsort((first, part))
    doc, part, first, second = doc[order], part[order], first[order], second[order]
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(part[a]), packed(doc[a:b]), packed(first[a:b]), second[a:b].tobytes()


def _table(rows: list[tuple[int, bytes, bytes, bytes]]) -> dict:
    columns = list(zip(*rows)) or [()] * 4
    return {"part": pa.array(columns[0], pa.int64()), **{
        name: pa.array(c, pa.binary()) for name, c in zip(("doc", "first", "second"), columns[1:])}}


SUMS = "doc_id long, n_words long, n_backed_off long, log_score double"
BLOCKS = "part long, doc binary, first binary, second binary"


def _pairs(docs: DataFrame, frequent, pairs, parts: int, rounds: int, turn: int) -> DataFrame:
    """Blocks of (document, word before, word) by part, without the frequent pairs.

    The word before a text's first one is 0, and so is the word after its last one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, together = Frequent(*frequent.value), Frequent(*pairs.value)
        for batch in batches:
            for text in slices(batch, "text", SLICE):
                doc, before, word = _neighbours(text, ends=True)
                part = (before.view(np.uint64) ^ np.where(often(before) > 0, word, 0).view(np.uint64) * MIX) % np.uint64(parts * rounds)
                # The count of a frequent word is known, so the ends of texts matter only for the others.
                own = (part % np.uint64(rounds) == turn) & ((word != 0) | (often(before) == 0))
                own[own] = together(pair_keys(before[own], word[own])) == 0
                yield pa.RecordBatch.from_pydict(_table(list(blocks(doc[own], (part[own] // np.uint64(rounds)).astype(np.int64), before[own], word[own]))))

    return docs.mapInArrow(run, BLOCKS)


def _sums(doc: np.ndarray, score: np.ndarray, rare: bool, homes: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Each document's number of words, with whether they are backed off, and summed score, in a block per part of the documents.

    Parts of the documents are numbered from -1 down.
    """
    ids, which = np.unique(doc, return_inverse=True)
    n = np.bincount(which, minlength=len(ids)).astype(np.int64) * 2 + rare
    total = np.bincount(which, score, minlength=len(ids)).astype(np.float64)
    home = ((ids.view(np.uint64) * MIX >> np.uint64(32)) % np.uint64(homes)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    edges = np.flatnonzero(np.diff(home[order], prepend=-1, append=-1)).tolist()
    for a, b in zip(edges, edges[1:]):
        own = order[a:b]
        yield -1 - int(home[own[0]]), packed(ids[own]), packed(n[own]), total[own].tobytes()


def _added_up(table: pa.Table) -> pa.Table:
    """The blocks of one part of the documents as a row per document."""
    doc, n = (np.concatenate([unpacked(x.as_py()) for x in table.column(c)]) for c in ("doc", "first"))
    score = np.concatenate([np.frombuffer(x.as_py(), np.float64) for x in table.column("second")])
    ids, which = np.unique(doc, return_inverse=True)
    words, backed_off = (np.bincount(which, w, len(ids)).astype(np.int64) for w in (n // 2, n // 2 * (n % 2)))
    return pa.table({"doc_id": ids, "n_words": words, "n_backed_off": backed_off, "log_score": np.bincount(which, score, len(ids))})


def _part_scores(docs: DataFrame, words: DataFrame, frequent, pairs, total: int, min_count: int, floor: float, rounds: int,
                 turn: int) -> DataFrame:
    """Each document's sums over the pairs of one round."""
    parts = max(1, -(-total // (PARTITION_PAIRS * rounds)))
    homes = max(1, total // HOME_WORDS)

    def join_counts(table: pa.Table) -> pa.Table:
        """Score a part's pairs by their counts in it; pairs too rare go on, by their word."""
        often = Frequent(*frequent.value)
        doc, before = (np.concatenate([unpacked(x.as_py()) for x in table.column(c)]) for c in ("doc", "first"))
        word = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table.column("second")])
        _, which, n = np.unique(pair_keys(before, word), return_inverse=True, return_counts=True)
        pair = n[which]
        _, which, n = np.unique(before, return_inverse=True, return_counts=True)
        known = often(before)
        alone = np.where(known > 0, known, n[which])
        # The ends of texts are counted, not scored.
        doc, word, pair, alone = (x[word != 0] for x in (doc, word, pair, alone))
        found = pair >= min_count
        rows = list(_sums(doc[found], np.log(pair[found] / alone[found]), False, homes))
        doc, word = doc[~found], word[~found]
        known = often(word)
        rows += _sums(doc[known > 0], np.log(known[known > 0]) + floor, True, homes)
        doc, word = doc[known == 0], word[known == 0]
        rare = blocks(doc, (word.view(np.uint64) % np.uint64(parts)).astype(np.int64), doc, word)
        return pa.table(_table(rows + [(part, docs, b"", words) for part, docs, _, words in rare]))

    def join_words(rare: pa.Table, counts: pa.Table) -> pa.Table:
        """Score the pairs that are too rare by the counts of their words."""
        if not rare.num_rows:
            return pa.table(_table([]))
        doc = np.concatenate([unpacked(x.as_py()) for x in rare.column("doc")])
        word = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in rare.column("second")])
        counts = counts.sort_by("word")
        n = counts.column("n").to_numpy()[np.searchsorted(counts.column("word").to_numpy(), word)]
        return pa.table(_table(list(_sums(doc, np.log(n) + floor, True, homes))))

    joined, path = store(_pairs(docs, frequent, pairs, parts, rounds, turn).groupBy("part").applyInArrow(join_counts, BLOCKS), "word-pairs")
    free_shuffles(docs.sparkSession)
    # A word's part is its hash modulo the number of parts, taken as unsigned as in the blocks.
    of = F.pmod(F.pmod("word", F.lit(parts)) + F.when(F.col("word") < 0, F.lit(2 ** 64 % parts)).otherwise(0), F.lit(parts))
    rare = joined.where("part >= 0").groupBy("part").cogroup(
        words.select(of.alias("part"), "word", "n").groupBy("part")).applyInArrow(join_words, BLOCKS)
    sums = joined.where("part < 0").unionByName(rare).groupBy("part").applyInArrow(_added_up, SUMS).checkpoint()
    remove_own_folder(docs.sparkSession, path)
    return sums


def score(docs: DataFrame, min_count: int = MIN_COUNT, backoff: float = BACKOFF, rounds: int = ROUNDS) -> DataFrame:
    """Score documents (``doc_id``, ``text``) by a model of all of them, one row per id.

    Returns ``doc_id``, ``n_words``, ``n_backed_off`` (words whose pair is too rare),
    ``log_score`` (natural logarithm, summed over words) and ``mean_log_score``. Texts
    without words score 0 and have no mean. Rows that share an id are scored as texts
    of their own and summed; other columns are ignored. Pairs are handled in ``rounds``
    parts, by first word, of which only one is on disk at a time.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    with small_batches(spark, BATCH_ROWS):
        sums = _scores(docs, min_count, backoff, rounds)
    return sums.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def _scores(docs: DataFrame, min_count: int, backoff: float, rounds: int) -> DataFrame:
    """Each document's sums over all its words."""
    spark = docs.sparkSession
    words, path = store(_counted(docs), "word-counts")
    total = words.where("word != 0").agg(F.sum("n")).first()[0] or 0
    least = min(FREQUENT * total, PARTITION_PAIRS)
    # At most total / least words, and the start of texts.
    rows = words.where((F.col("n") >= F.lit(least)) | (F.col("word") == 0)).collect()
    frequent = spark.sparkContext.broadcast((np.array([r.word for r in rows], np.int64), np.array([r.n for r in rows], np.int64)))
    pairs = spark.sparkContext.broadcast(_frequent_pairs(docs, frequent, least))
    floor = math.log(backoff / max(total, 1))
    sums = [_frequent_scores(docs, frequent, pairs, floor, min_count).checkpoint()]
    for turn in range(rounds):
        sums.append(_part_scores(docs, words, frequent, pairs, total, min_count, floor, rounds, turn))
        free_shuffles(spark)
    remove_own_folder(spark, path)
    return reduce(DataFrame.unionByName, sums).groupBy("doc_id").agg(
        *[F.sum(c).alias(c) for c in ("n_words", "n_backed_off", "log_score")])
