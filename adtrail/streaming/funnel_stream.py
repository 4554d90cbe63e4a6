"""A running funnel report per province and city over a stream of log records.

The stream keeps the nine measures' partial sums per ``(provincename,
cityname)`` in Structured Streaming's state store. Counts are bigint and money
is an exact decimal, so the running totals do not depend on arrival order or
batch size. After every micro-batch the complete current totals are published
as a Parquet folder of its own, and readers take the newest complete one, so they
find totals at any time. Replaying a batch after a failure publishes the same totals again.

Progress (source offsets and state) lives in the checkpoint folder: stopping
and restarting the query with the same checkpoint resumes where it stopped,
without losing or double-counting a record. Arrival time plays no part in
grouping, so no watermark is needed; the state holds one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import MEASURES, finish_measure_columns, partial_measure_aggs
from ..functions.text import log_with_defaults
from ..schema import LOG_SCHEMA

_KEYS = ("provincename", "cityname")


def running_totals(stream: DataFrame, rules: str = "core") -> DataFrame:
    """Streaming aggregate of the measures' partial sums per province and city."""
    return log_with_defaults(stream).groupBy(*_KEYS).agg(*partial_measure_aggs(rules))


def start_funnel_stream(spark: SparkSession, source: str, publish_path: str, checkpoint: str,
                        rules: str = "core", max_files_per_trigger: int | None = None,
                        available_now: bool = False, file_pattern: str | None = None) -> StreamingQuery:
    """Start the running report over Parquet log files arriving in the folder ``source``.

    ``file_pattern`` (a glob on file names) limits which files of the folder
    are log files, for a folder that holds other tables too.
    ``publish_path`` receives the complete current totals after every batch;
    ``checkpoint`` holds progress and state and must be on shared storage on a
    cluster. With ``available_now`` the query processes what has arrived and
    stops, which suits scheduled runs.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    totals = running_totals(reader.parquet(source), rules)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(publish_path, batch_id))

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def batch_path(publish_path: str, batch_id: int) -> str:
    """The folder for the totals after one batch; later batches sort after earlier ones."""
    return f"{publish_path}/batch-{batch_id:012d}"


def newest_batch(spark: SparkSession, publish_path: str, before: int | None = None) -> str | None:
    """The folder of the last batch, or of the last one before batch ``before``, whose totals are complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{publish_path}/batch-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() for f in found]
    if before is not None:
        folders = [f for f in folders if f.getName() < batch_path("", before)[1:]]
    return max((f.toString() for f in folders), default=None)


def newest_totals(spark: SparkSession, publish_path: str) -> DataFrame:
    """The totals after the last complete batch."""
    newest = newest_batch(spark, publish_path)
    if newest is None:
        raise FileNotFoundError(f"nothing published in {publish_path} yet")
    return spark.read.parquet(newest)


def published_report(spark: SparkSession, publish_path: str, rules: str = "core") -> DataFrame:
    """The latest published totals as a finished report (bigint counts, double money)."""
    return newest_totals(spark, publish_path).select(*_KEYS, *finish_measure_columns(rules))


def finished_columns() -> list[str]:
    """Columns of the published report, in order."""
    return [*_KEYS, *MEASURES]
