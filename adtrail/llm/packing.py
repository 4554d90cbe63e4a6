"""Best-fit packing of documents into training sequences of a fixed number of tokens.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared lengths). Documents go, longest first, to the sequence whose residual
capacities they fit best: either the smallest weighted norm of what is left over, or
the largest weighted dot product of demand and residual. Both rules are tried and the
one that needs fewer sequences is used.

Only the number of pieces of each length matters for this, so it is decided for the
whole corpus at once from a histogram with at most one entry per length up to the
capacity, however many documents there are. Spark tokenises the documents, counts
and ranks the pieces of each length, and places every piece by its rank.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import coded_words, slices

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Weights of tokens, documents and attention cost, each taken as a share of its capacity.
WEIGHTS = (1.0, 0.01, 0.01)
# Pieces per bucket when pieces of one length are ranked.
BUCKET_ROWS = 50_000
# Distinct words whose ids a Python worker keeps, about 150 bytes each.
CACHED_WORDS = 1_000_000


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def stem(word: str) -> tuple[str, str]:
    """A word without the case and the final mark that make no difference to its other ids.

    The tokenizer lowers all letters and cuts between a letter or digit and a full stop or comma.
    """
    mark = word[-1] if word.endswith((".", ",")) and word[-2:-1].isalnum() and word[-2].isascii() else ""
    base = word[:-1] if mark else word
    return (base.lower() if base.isascii() and "<" not in base else base), mark


class WordIds:
    """The ids of words met so far, each encoded once, until there are ``most`` of them."""

    def __init__(self, tokenizer, most: int = CACHED_WORDS):
        self.tokenizer, self.most = tokenizer, most
        self.clear()

    def clear(self) -> None:
        self.known, self.first, self.size, self.ids = {}, array("q"), array("q"), array("I")

    def _encode(self, words: list[str]) -> None:
        for at in range(0, len(words), 10_000):
            part = words[at: at + 10_000]
            for word, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = len(self.first)
                self.first.append(len(self.ids))
                self.size.append(len(coded.ids))
                self.ids.extend(coded.ids)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each word start, how many there are, and all ids."""
        if len(self.known) > self.most:
            self.clear()
        new = [w for w in words if w not in self.known]
        stems = [stem(w) for w in new]
        self._encode([w for w in dict.fromkeys([s for s, _ in stems] + [".", ","]) if w not in self.known])
        for word, (base, mark) in zip(new, stems):
            if word in self.known:
                continue
            at = self.known[base]
            first, size = self.first[at], self.size[at]
            self.known[word] = len(self.first)
            if mark:
                ids = self.ids[first: first + size]
                ids.append(self.ids[self.first[self.known[mark]]])
                first, size = len(self.ids), size + 1
                self.ids.extend(ids)
            self.first.append(first)
            self.size.append(size)
        own = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return np.array(self.first, np.int64)[own], np.array(self.size, np.int64)[own], np.array(self.ids, np.uint32)


def worker_cache(model: str) -> WordIds:
    """The words this Python worker has encoded, also by earlier tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    kept = sys.modules.setdefault("adtrail_worker_cache", ModuleType("adtrail_worker_cache"))
    key = zlib.crc32(model.encode())
    if getattr(kept, "key", None) != key:
        kept.key, kept.words = key, WordIds(tokenizers.Tokenizer.from_str(model))
    return kept.words


def token_ids(texts: pa.Array, word_ids) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and where each text starts in it (one entry more than texts).

    The tokenizer drops white space, so ids of a text are those of its words one
    after the other.
    """
    codes, starts, words = coded_words(texts)
    first, size, ids = word_ids(words.to_pylist())
    first, size = first[codes], size[codes]
    ends = np.cumsum(size)
    flat = ids[np.repeat(first - (ends - size), size) + np.arange(int(size.sum()))]
    return flat, np.concatenate([[0], ends])[starts]


def pieces(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and cut those over ``capacity`` tokens into pieces.

    Every document ends with the end token, so an empty or null text has one token.
    """
    with open(path, encoding="utf-8") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = worker_cache(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                flat, starts = token_ids(part.column("text"), word_ids)
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    ids = np.append(flat[a:b], np.uint32(END_ID)).astype("<u4")
                    for k, at in enumerate(range(0, len(ids), capacity)):
                        own = ids[at: at + capacity]
                        rows.append((doc, k, at, len(own), zlib.crc32(own)))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


@dataclass
class Placement:
    """Where the pieces of each length go, by rank.

    Row k says that the pieces of ``length[k]`` from ``rank[k]`` on fill sequences from
    ``sequence[k]`` on, ``per[k]`` in each, from ``offset[k]`` on.
    """

    length: np.ndarray
    rank: np.ndarray
    per: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def best_fit(counts: dict[int, int], capacity: int = CAPACITY, max_docs: int | None = None,
             max_cost: int | None = None, weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm") -> Placement:
    """Place ``counts[length]`` pieces of each length, longest first, in the best-fitting sequences.

    Sequences with the same contents form a range that is handled at once. ``rule``
    is ``norm`` (smallest weighted norm of the residual left) or ``dot`` (largest
    weighted dot product of demand and residual). Without ``max_docs`` and
    ``max_cost`` only tokens limit a sequence. A piece whose own cost is over ``max_cost`` gets a sequence to itself.
    """
    caps = np.array([capacity, max_docs or capacity, max_cost or capacity * capacity], np.int64)
    scale = np.sqrt(weights) / caps
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    # Ranges of alike sequences: residual capacities, first sequence, how many, tokens used.
    residual, first, many = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, sequences = [], 0
    for length in lengths:
        demand = np.array([length, 1, length * length], np.int64)
        if length > capacity:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        if demand[2] > caps[2]:
            rows.append((length, 0, 1, sequences, 0))
            sequences += counts[length]
            continue
        live = residual[:, 0] >= lengths[-1]
        residual, first, many = residual[live], first[live], many[live]
        left, rank = counts[length], 0
        while left:
            fits = np.flatnonzero((residual >= demand).all(axis=1))
            if not len(fits):
                room = int((caps // demand).min())
                new = -(-left // room)
                residual, first, many = np.vstack([residual, caps]), np.append(first, sequences), np.append(many, new)
                sequences += new
                fits = np.array([len(many) - 1])
            if rule == "norm":
                best = fits[np.argmin((((residual[fits] - demand) * scale) ** 2).sum(axis=1))]
            else:
                best = fits[np.argmax(((residual[fits] * scale) * (demand * scale)).sum(axis=1))]
            own, at, n = residual[best].copy(), int(first[best]), int(many[best])
            room = int((own // demand).min()) if rule == "norm" else 1
            placed = min(left, room * n)
            full, rest = divmod(placed, room)
            rows.append((length, rank, room, at, capacity - int(own[0])))
            parts = [(own - demand * room, at, full), (own - demand * rest, at + full, int(rest > 0)),
                     (own, at + full + (rest > 0), n - full - (rest > 0))]
            parts = [p for p in parts if p[2]]
            residual[best], first[best], many[best] = parts[0]
            for r, f, m in parts[1:]:
                residual, first, many = np.vstack([residual, r]), np.append(first, f), np.append(many, m)
            left, rank = left - placed, rank + placed
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return Placement(*table.T, sequences)


def _ranked(parts: DataFrame, rows: int) -> DataFrame:
    """Number the pieces of each length from 0, in buckets so that a frequent length spreads over tasks."""
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, rows // BUCKET_ROWS)))
    parts = parts.withColumn("bucket", bucket)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (parts.withColumn("own", F.row_number().over(own) - 1).join(starts, ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.col("own")).drop("bucket", "own", "before"))


def pack(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, max_docs: int | None = None,
         max_cost: int | None = None) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into as few sequences as best fit can, one row per piece.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Only documents over ``capacity`` tokens are cut.
    Null and empty texts have the end token alone. Repeated rows are packed as
    often as they occur. An empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = pieces(docs, path or tokenizer_path(), capacity).checkpoint()
    counts = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    plans = [best_fit(counts, capacity, max_docs, max_cost, rule=rule) for rule in ("norm", "dot")]
    best = min(plans, key=lambda p: p.sequences)
    plan = docs.sparkSession.sparkContext.broadcast((best.length, best.rank, best.per, best.sequence, best.offset))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, per, sequence, offset = plan.value
        keys = (lengths << 44) + ranks
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            k = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            nth = rank - ranks[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[k] + nth // per[k]), pa.array(offset[k] + nth % per[k] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return _ranked(parts, sum(counts.values())).select(*columns, "rank").mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
