"""Each advertiser's impressions, and the clicks they earned, over a stream of log records.

A click is credited to the advertiser of the latest impression of its session at or before it.
Records may arrive in any order and however late, so a click can come before its impression,
and a late impression can take clicks from another advertiser. The stream therefore keeps each
session's impressions and clicks, with the time of the batch that brought them. When records of a
session arrive, its credits are worked out with and without them, and only the changes are passed on.

After each batch the changes are added to the totals of the batch before and published as a
folder of their own. A batch that is replayed after a failure has the same time, finds the same state and
the same earlier totals, so it publishes the same totals again.

State and credits are a Spark aggregate and a window, so a session costs no call of Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import seconds_of, valid_time
from ..operators.clicks import is_click, is_impression
from ..schema import LOG_SCHEMA
from .funnel_stream import batch_path, newest_batch, newest_totals

TOTALS = "advertisersid int, impressions bigint, clicks bigint"


def touched_sessions(stream: DataFrame) -> DataFrame:
    """``sessionid, records, now``: all impressions and clicks so far of each session that a batch of log records adds to.

    A record has its second ``t`` (null without a valid time), its ``advertiser`` (null for clicks) and the time its batch ``arrived``.
    """
    time = valid_time("requestdate")
    # A click without a time is never credited.
    events = stream.where(is_impression() | (is_click() & time.isNotNull())).select("sessionid", F.struct(
        seconds_of(time).alias("t"), F.when(is_impression(), F.coalesce("advertisersid", F.lit(0))).alias("advertiser"),
        F.current_timestamp().alias("arrived")).alias("record"))
    return events.groupBy("sessionid").agg(F.collect_list("record").alias("records")).withColumn("now", F.current_timestamp())


def campaign_changes(sessions: DataFrame) -> DataFrame:
    """What the newest records change in the advertisers' totals, several rows per advertiser, from :func:`touched_sessions`."""
    records = sessions.select("sessionid", "now", F.inline("records")).withColumn("new", F.col("arrived") == F.col("now"))
    so_far = Window.partitionBy("sessionid").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Of several advertisers in one second the smallest counts, in whatever order they come.
    shown = F.when(F.col("advertiser").isNotNull() & F.col("t").isNotNull(), F.struct("t", (-F.col("advertiser").cast("bigint")).alias("minus")))
    credited = records.withColumns({"after": -F.max(shown).over(so_far)["minus"], "before": -F.max(F.when(~F.col("new"), shown)).over(so_far)["minus"]})

    def change(when: Column, advertiser: str, impressions: int, clicks: int) -> Column:
        return F.struct(F.when(when, F.col(advertiser)).cast("int").alias("advertisersid"),
                        F.lit(impressions).cast("bigint").alias("impressions"), F.lit(clicks).cast("bigint").alias("clicks"))

    click = F.col("advertiser").isNull()
    return credited.select(F.inline(F.array(
        change(F.col("new"), "advertiser", 1, 0), change(click, "after", 0, 1), change(click & ~F.col("new"), "before", 0, -1),
    ))).where(F.col("advertisersid").isNotNull())


def start_campaign_stream(spark: SparkSession, source: str, publish_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = False, file_pattern: str | None = None) -> StreamingQuery:
    """Start the running totals over Parquet log files arriving in the folder ``source``.

    The arguments are those of :func:`adtrail.streaming.funnel_stream.start_funnel_stream`. Totals and progress
    belong together: a new ``publish_path`` needs a new ``checkpoint``.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = newest_batch(batch.sparkSession, publish_path, before=batch_id)
        changes = campaign_changes(batch)
        every = changes if earlier is None else changes.unionByName(batch.sparkSession.read.schema(TOTALS).parquet(earlier))
        totals = every.groupBy("advertisersid").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
        totals.write.mode("overwrite").parquet(batch_path(publish_path, batch_id))

    writer = touched_sessions(reader.parquet(source)).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def published_clicks(spark: SparkSession, publish_path: str) -> DataFrame:
    """The latest published totals: ``advertisersid, impressions, clicks``."""
    return newest_totals(spark, publish_path)
