"""Identity and unified-profile jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import identity, profiles
from ..session import ensure_checkpoint_dir, read_table, work_path
from ..sources import ingest, sinks
from .tagging import _refreshed_cache


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def identity_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_vertices(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "app_dict"),
                                      _t(spark, tables_dir, "stop_words"))


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_edges(_t(spark, tables_dir, "ad_log"))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_components(_t(spark, tables_dir, "ad_log"))


def component_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex row with the person its id belongs to."""
    return identity.component_attach(identity_components(spark, tables_dir), identity_vertices(spark, tables_dir))


def unified_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per person: tags of all records of the person's ids, ids as weight-0 tags."""
    return identity.unified_profiles(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "app_dict"),
                                     _t(spark, tables_dir, "stop_words"))


def unified_profile_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`unified_profile_job`, adding business-area tags from the refreshed area cache."""
    cache = _refreshed_cache(spark, tables_dir)
    return identity.unified_profiles(_t(spark, tables_dir, "ad_log"), _t(spark, tables_dir, "app_dict"),
                                     _t(spark, tables_dir, "stop_words"), cache)


def profile_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified profiles of the 20 persons with the lowest component labels.

    The preview reads the profiles twice (to choose the persons, then to keep
    their rows), so the profiles are stored once in the checkpoint folder
    instead of being computed twice.
    """
    ensure_checkpoint_dir(spark)
    return profiles.profile_preview(unified_profile_job(spark, tables_dir).checkpoint(eager=True), 20)


def record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.record_linkage(_t(spark, tables_dir, "id_records"))


def identity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_map(_t(spark, tables_dir, "id_records"))


def component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.component_members(_t(spark, tables_dir, "id_records"))


def merge_profile_lines(spark: SparkSession, id_records: DataFrame, lines: DataFrame, out_path: str) -> DataFrame:
    """Link records into persons, merge earlier per-id counts per person, write them as text lines."""
    merged = profiles.merge_profiles(ingest.profile_lines_parse(lines), identity.identity_map(id_records))
    merged = merged.checkpoint(eager=True)
    sinks.write_text_lines(profiles.profile_text_lines(merged), out_path)
    return merged


def profile_merge_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merged per-person tag counts from id records and earlier profile lines."""
    out_path = out_path or work_path(spark, "merged-profiles")
    return merge_profile_lines(spark, _t(spark, tables_dir, "id_records"), _t(spark, tables_dir, "profile_lines"),
                               out_path)


def shared_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other ids each device id was seen with, to find placeholder ids."""
    return identity.shared_ids(_t(spark, tables_dir, "ad_log"))


def identity_update_job(spark: SparkSession, tables_dir: str, day: str = "2026-05-07", labels_path: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Add one day's records to the stored person labels: the ids whose label is new or has changed.

    ``labels_path`` holds the labels stored before (``id, component``). Without it they are first built and stored from
    all records of other days. The labels of all ids after the update are written to ``out_path``, a new table, so a failed
    run leaves the old one as it was.
    """
    log = _t(spark, tables_dir, "ad_log")
    is_new = F.coalesce(F.col("requestdate").startswith(day), F.lit(False))
    if labels_path is None:
        labels_path = work_path(spark, "person-labels")
        identity.identity_components(log.where(~is_new)).write.parquet(labels_path)
    out_path = out_path or work_path(spark, "person-labels")
    # The earlier label stays beside the new one, so the changes can be read from the stored table.
    identity.update_labels(spark.read.parquet(labels_path).select("id", "component"), log.where(is_new)).write.parquet(out_path)
    return spark.read.parquet(out_path).where("old_component IS NULL OR old_component != component").select("id", "old_component", "component")
