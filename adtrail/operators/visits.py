"""What single users do over time: their visits, and how often they see an advertiser.

A user is the first device id of a record. Placeholder ids are shared by a large share of all
records, so records are summed per user and second before they are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import seconds_of, valid_time
from .clicks import is_click, is_impression
from .profiles import identified_records

VISIT_GAP = 30 * 60


def user_visits(log: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """``user_id, visit_start, visit_end, records, clicks``: each user's records, cut where over ``gap`` seconds pass without one."""
    timed = identified_records(log).where(valid_time("requestdate").isNotNull())
    moments = timed.groupBy("user_id", "requestdate").agg(F.count(F.lit(1)).alias("records"), F.count_if(is_click()).alias("clicks"))
    # Times are whole seconds: half a second more keeps a record exactly ``gap`` seconds later in the visit.
    visit = F.session_window(F.col("requestdate").cast("timestamp_ntz"), f"{1000 * gap + 500} milliseconds")
    visits = moments.groupBy("user_id", visit).agg(
        F.min("requestdate").alias("visit_start"), F.max("requestdate").alias("visit_end"), F.sum("records").alias("records"), F.sum("clicks").alias("clicks"))
    return visits.select("user_id", "visit_start", "visit_end", "records", "clicks")


def frequency_cap(log: DataFrame, cap: int = 3, window: int = 24 * 3600) -> DataFrame:
    """``advertisersid, impressions, withheld, capped_users``: what a frequency cap would have withheld.

    A user's impression of an advertiser is shown if fewer than ``cap`` of those shown before it are
    less than ``window`` seconds older. Withheld ones do not count against later ones, so each
    decision depends on the ones before it: a fold over the user's seconds, in order of time, that keeps the last shown times.
    """
    if cap < 1 or window < 1:
        raise ValueError("cap and window must be at least 1")
    shown = identified_records(log).where(is_impression() & valid_time("requestdate").isNotNull())
    moments = shown.groupBy("user_id", "advertisersid", seconds_of("requestdate").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    per_user = moments.groupBy("user_id", "advertisersid").agg(
        F.sum("n").alias("impressions"), F.array_sort(F.collect_list(F.struct("t", "n"))).alias("moments"))

    def decide(state, now):
        recent = F.filter(state["shown"], lambda t: now["t"] - t < F.lit(window))
        show = F.least(now["n"], F.lit(cap) - F.size(recent))
        return F.struct(F.concat(recent, F.array_repeat(now["t"], show.cast("int"))).alias("shown"), (state["withheld"] + now["n"] - show).alias("withheld"))

    start = F.struct(F.array().cast("array<bigint>").alias("shown"), F.lit(0).cast("bigint").alias("withheld"))
    counted = per_user.select("advertisersid", "impressions", F.aggregate("moments", start, decide, lambda s: s["withheld"]).alias("withheld"))
    return counted.groupBy("advertisersid").agg(
        F.sum("impressions").alias("impressions"), F.sum("withheld").alias("withheld"), F.count_if(F.col("withheld") > 0).alias("capped_users"))
