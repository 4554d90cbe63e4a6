"""Place jobs: geohash cells, the business-area cache and geocoder POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import geo, poi
from ..session import read_table, work_path


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_log")


def geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-box record's 8-character geohash cell."""
    return geo.geo_cells(_log(spark, tables_dir))


def area_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached business areas of each in-box record's cell."""
    return geo.area_lookup(_log(spark, tables_dir), read_table(spark, tables_dir, "area_cache"))


def area_cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that still need a geocoder lookup, one point per cell."""
    return geo.area_cache_misses(_log(spark, tables_dir), read_table(spark, tables_dir, "area_cache"))


def refreshed_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area cache with missing cells filled from the geocoder responses (not stored)."""
    return geo.area_cache_refresh(_log(spark, tables_dir), read_table(spark, tables_dir, "area_cache"),
                                  read_table(spark, tables_dir, "geo_responses"))


def area_cache_refresh(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Refresh the area cache and write it to ``out_path``; returns the stored cache.

    The refreshed cache is a new table version: the input cache is never
    overwritten in place, so a failed run leaves it intact.
    """
    out_path = out_path or work_path(spark, "area-cache")
    refreshed_cache(spark, tables_dir).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def geocode_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-area names of each geocoder response."""
    return poi.geocode_areas(read_table(spark, tables_dir, "geo_responses"))


def poi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of interest of each successful geocoder response."""
    return poi.poi_rows(read_table(spark, tables_dir, "geo_responses"))


def poi_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-area names carried by points of interest, one row per occurrence."""
    return poi.poi_areas(read_table(spark, tables_dir, "geo_responses"))


def poi_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of interest per business area over all responses."""
    return poi.poi_area_counts(read_table(spark, tables_dir, "geo_responses"))


def tags_poi_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``BT`` category tags of each response's points of interest."""
    return poi.tags_poi_type(read_table(spark, tables_dir, "geo_responses"))


def poi_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category tag occurrences over all responses."""
    return poi.poi_type_counts(read_table(spark, tables_dir, "geo_responses"))
