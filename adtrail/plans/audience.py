"""Audience and campaign jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audience, click_model, clicks, history, visits
from ..session import ensure_checkpoint_dir, read_table, work_path
from .identity import identity_components, unified_profile_area_job
from .tagging import user_profiles


def audience_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many persons each tag reaches, business areas included."""
    return audience.audience_reach(unified_profile_area_job(spark, tables_dir))


def lookalike_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the tags of users who never clicked match those of users who did."""
    return audience.lookalikes(read_table(spark, tables_dir, "ad_log"), user_profiles(spark, tables_dir))


def campaign_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many persons saw each advertiser's ads once, twice and so on, over all their devices."""
    return audience.campaign_reach(read_table(spark, tables_dir, "ad_log"), identity_components(spark, tables_dir))


def media_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users that each two apps share."""
    return audience.media_overlap(read_table(spark, tables_dir, "ad_log"))


def profile_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One longer-term tag profile per user from the stored daily ones."""
    return history.profile_rollup(read_table(spark, tables_dir, "profile_history"))


def audience_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's users per day, and over the week up to that day."""
    return history.audience_trend(read_table(spark, tables_dir, "profile_history"))


def click_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with the impression before it and the delay between them."""
    return clicks.click_attribution(read_table(spark, tables_dir, "ad_log"))


def click_chance_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How likely each kind of impression is to be clicked.

    The learned model is saved to ``model_path``, where ``PipelineModel.load`` finds it to score later
    impressions with :func:`adtrail.operators.click_model.click_chances`. A log without impressions gives no rows and no model.
    """
    ensure_checkpoint_dir(spark)
    examples = click_model.click_examples(read_table(spark, tables_dir, "ad_log")).checkpoint()
    if examples.isEmpty():
        return examples.selectExpr("*", "double(null) AS chance")
    model = click_model.fit_click_model(examples)
    model.save(model_path or work_path(spark, "click-model"))
    return click_model.click_chances(examples, model)


def user_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits: records without a break of over 30 minutes."""
    return visits.user_visits(read_table(spark, tables_dir, "ad_log"))


def frequency_cap_job(spark: SparkSession, tables_dir: str, cap: int = 3, window: int = 24 * 3600) -> DataFrame:
    """How many of each advertiser's impressions a cap of ``cap`` per ``window`` seconds and user would have withheld."""
    return visits.frequency_cap(read_table(spark, tables_dir, "ad_log"), cap, window)
