"""Tagging and profile jobs over a folder of tables.

Tag jobs return one ``sessionid, tag, weight`` row per tag occurrence; the
profile jobs key tags by the record's primary device id and sum them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo, profiles, tags
from ..session import path_exists, read_table, work_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def tags_ad_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_ad_slot(_t(spark, tables_dir, "ad_log"))


def tags_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_app(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "app_dict"))


def tags_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_channel(_t(spark, tables_dir, "ad_log"))


def tags_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_os(_t(spark, tables_dir, "ad_log"))


def tags_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_network(_t(spark, tables_dir, "ad_log"))


def tags_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_carrier(_t(spark, tables_dir, "ad_log"))


def tags_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_keywords(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "stop_words"))


def tags_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_location(_t(spark, tables_dir, "ad_log"))


def tags_business_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_business_area(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "area_cache"),
                                   _t(spark, tables_dir, "geo_responses"))


def tags_business_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tags_business_direct(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "geo_responses"))


def _refreshed_cache(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Refresh the area cache from the responses, store it, and return the stored table.

    Storing it cuts the lineage before the tag joins and gives the size check
    of the later broadcast a plain table to count.
    """
    log = _t(spark, tables_dir, "ad_log")
    refreshed = geo.area_cache_refresh(log, _t(spark, tables_dir, "area_cache"),
                                       _t(spark, tables_dir, "geo_responses"))
    out_path = out_path or work_path(spark, "area-cache")
    refreshed.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def record_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag of every identified record under its user id, business areas included."""
    cache = _refreshed_cache(spark, tables_dir)
    return profiles.record_tags(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "app_dict"),
                                _t(spark, tables_dir, "stop_words"), cache)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each identified user's tag weights summed over the whole log."""
    cache = _refreshed_cache(spark, tables_dir)
    return profiles.user_profiles(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "app_dict"),
                                  _t(spark, tables_dir, "stop_words"), cache)


def profile_serialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's profile as one text cell of ``tag,weight`` pairs in tag order."""
    return profiles.profile_serialize(user_profiles(spark, tables_dir))


def daily_profile_job(spark: SparkSession, tables_dir: str, day: str = "2026-05-01",
                      store_path: str | None = None) -> DataFrame:
    """Build the day's profiles from the whole log and upsert them into the profile store.

    Only identified records count; missing area-cache cells are refreshed
    first. The store is a Parquet table partitioned by ``day``; when it does
    not exist yet it is created from the ``profile_history`` table. Returns
    the whole store after the upsert.
    """
    store_path = store_path or work_path(spark, "profile-store")
    if not path_exists(spark, store_path):
        profiles.profile_store_init(spark, _t(spark, tables_dir, "profile_history"), store_path)
    serialized = profiles.profile_serialize(user_profiles(spark, tables_dir))
    profiles.profile_store(spark, serialized, store_path, day)
    return profiles.read_profile_store(spark, store_path).select("user_id", "day", "tags")


def custom_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller-supplied tag rules applied to the log: here a column rule and a side-table rule.

    The column rule tags the ad slot; the side-table rule tags keywords that
    are not stop words, showing both kinds of rule a caller can pass.
    """
    log = _t(spark, tables_dir, "ad_log")
    words = _t(spark, tables_dir, "stop_words")

    def slot_rule(records: DataFrame):
        return tags.ad_slot_tags()

    def keyword_rule(records: DataFrame):
        return tags.tags_keywords(records, words).select("sessionid", "tag", "weight")

    def channel_rule(records: DataFrame):
        return F.concat(F.lit("CN"), F.coalesce(F.col("channelid"), F.lit("")))

    return tags.custom_tags(log, [slot_rule, keyword_rule, channel_rule], key="sessionid")
