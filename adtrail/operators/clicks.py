"""Clicks and the impressions they came from.

An impression is an effective record with ``requestmode`` 2, a click one with
``requestmode`` 3. A click belongs to the latest impression of its session at or before it.

The match is an as-of join by one sort per session, so no pairs of clicks and
impressions are formed. Records are first summed per session and second, which keeps a
session that holds a large share of all records down to one row per second of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import seconds_of, valid_time

# Copies of a row that one array may stand for.
_BLOCK = 10_000


def is_impression() -> Column:
    return (F.col("requestmode") == F.lit(2)) & (F.col("iseffective") == F.lit(1))


def is_click() -> Column:
    return (F.col("requestmode") == F.lit(3)) & (F.col("iseffective") == F.lit(1))


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, which is dropped; in blocks, so no array grows with it."""
    starts = df.withColumn("__from", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times), F.lit(_BLOCK).cast("bigint"))))
    size = F.least(F.col(times) - F.col("__from") + 1, F.lit(_BLOCK)).cast("int")
    return starts.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), size))).drop(times, "__from", "__copy")


def click_attribution(log: DataFrame) -> DataFrame:
    """``sessionid, click_time, display_time, delay_seconds``: one row per click.

    ``display_time`` is the time of the latest impression of the click's session at or
    before it, and ``delay_seconds`` the time between them. Both are null when there is none or
    the click has no valid time.
    """
    time = valid_time("requestdate")
    events = log.where(is_impression() | is_click()).groupBy("sessionid", "requestdate").agg(
        F.max(F.when(is_impression(), time)).alias("display"), F.count_if(is_click()).alias("clicks"))
    # Frames by value include all rows of the same second. Rows without a time come first and meet no impression.
    so_far = Window.partitionBy("sessionid").orderBy(F.asc_nulls_first("__time")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("__time", time).withColumn("display_time", F.max("display").over(so_far))
    clicks = matched.where(F.col("clicks") > 0).select(
        "sessionid", F.col("requestdate").alias("click_time"), "display_time",
        (seconds_of("__time") - seconds_of("display_time")).alias("delay_seconds"), "clicks")
    return repeat_rows(clicks, "clicks")
