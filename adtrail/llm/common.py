"""Helpers the corpus operators share: reading tables, word splitting, row selection."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

# The ASCII white space that separates words in every text operator.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores put before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def words_expr(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, which may use it any number of times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 16 << 20):
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space: word codes, the start of each text in them, distinct words.

    The starts have one entry more than there are texts. Null texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    starts = np.concatenate([[0], np.cumsum(filled)])[ends]
    return codes[filled], starts, coded.dictionary


def term_table(kept: str) -> bytes:
    """A table for :func:`translated`: capitals become small letters, ASCII characters not in ``kept`` become spaces."""
    return bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).lower() in kept else 0x20 for b in range(256))


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Texts with each ASCII byte replaced by its entry in ``table``; null texts become empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts) or texts.buffers()[2] is None:
        return texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1]
    body = memoryview(texts.buffers()[2])[offsets[0]: offsets[-1]].tobytes().translate(table)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(body)])


def store(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a large intermediate table as Parquet to the shared work folder: the stored table and its path.

    Parquet compresses what a checkpoint writes plainly. ``remove_own_folder`` deletes it after use.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python workers at most so many rows at once in the queries that run meanwhile, which bounds their memory for long texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are over.

    It does so once the driver has collected the objects that stand for them, which on a
    driver with memory to spare may not happen before the job ends. The first collection
    finds them, the second one what they held.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def keep_rows(docs: DataFrame, chosen: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of ``docs`` whose keys appear in ``chosen``, one row per key, with the columns of ``docs``.

    ``keys`` maps each column of ``chosen`` to its expression over ``docs``; nulls match nulls.
    """
    names = {k: free_name(docs, f"key_{k}") for k in keys}
    keyed = docs.withColumns({names[k]: v for k, v in keys.items()})
    right = chosen.select([F.col(k).alias(f"chosen_{names[k]}") for k in keys])
    on = [keyed[n].eqNullSafe(right[f"chosen_{n}"]) for n in names.values()]
    return keyed.join(right, on, "left_semi").dropDuplicates(list(names.values())).drop(*names.values())
