"""Longer-term views of the stored daily profiles.

A stored profile is one text cell, ``tag,weight,tag,weight,...``. Tags may hold commas
themselves, so a tag goes on until the next part that can be a weight: 1 to 18 digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import valid_day

_WEIGHT = r"[0-9]{1,18}(?:,|\z)"
# A pair begins where the last one ended: one part, further parts that are no weight, and the weight. Nothing in it
# is tried twice, so long texts without weights cost no more than others.
_PAIR = rf"\G([^,]*+(?:,(?!{_WEIGHT})[^,]*+)*+,[0-9]{{1,18}})(?:,|\z)"

# Precision of the distinct-count sketches: a standard error of 0.8 %.
SKETCH_LOG_SIZE = 14


def stored_tags(history: DataFrame) -> DataFrame:
    """``user_id, day, tag, weight``: one row per tag and weight in the stored text, in any order."""
    pairs = history.select("user_id", "day", F.explode(F.regexp_extract_all("tags", F.lit(_PAIR), F.lit(1))).alias("pair"))
    weight = F.substring_index("pair", ",", -1)
    return pairs.select("user_id", "day", F.expr("left(pair, length(pair) - length(substring_index(pair, ',', -1)) - 1)").alias("tag"),
                        weight.cast("bigint").alias("weight"))


def profile_rollup(history: DataFrame) -> DataFrame:
    """``user_id, tag, weight, days, last_day``: each user's tags over all stored days.

    ``weight`` is the sum over all days, ``days`` the number of days that hold the tag and ``last_day`` the latest of them.
    """
    daily = stored_tags(history).groupBy("user_id", "tag", "day").agg(F.sum("weight").alias("weight"))
    return daily.groupBy("user_id", "tag").agg(
        F.sum("weight").alias("weight"), F.count("day").alias("days"), F.max("day").alias("last_day"))


def audience_trend(history: DataFrame, span: int = 7) -> DataFrame:
    """``tag, day, users, week_users``: a tag's users on each day, and in the ``span`` days up to it.

    ``users`` is exact. ``week_users`` comes from distinct-count sketches, one per tag and day, that are
    merged over the days, so no user is counted once per day or kept beyond it. Rows whose day is no real date are left out.
    """
    held = stored_tags(history.where(valid_day("day").isNotNull())).select("tag", "day", "user_id").distinct()
    daily = held.groupBy("tag", "day").agg(
        F.count("user_id").alias("users"), F.hll_sketch_agg("user_id", F.lit(SKETCH_LOG_SIZE)).alias("sketch"))
    # Each day's sketch is sent to the days whose span holds it.
    sent = daily.select("tag", F.posexplode(F.sequence(F.col("day").cast("date"), F.date_add(F.col("day").cast("date"), span - 1))).alias("later", "on"),
                        "users", "sketch")
    merged = sent.groupBy("tag", "on").agg(
        F.max(F.when(F.col("later") == 0, F.col("users"))).alias("users"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_users"))
    return merged.where(F.col("users").isNotNull()).select(
        "tag", F.date_format("on", "yyyy-MM-dd").alias("day"), "users", F.greatest("week_users", "users").alias("week_users"))
