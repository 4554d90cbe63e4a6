"""Points of interest and business areas in reverse-geocoder responses.

Each response row carries ``long, lat, body``. Bodies are parsed once per row
(see :mod:`adtrail.functions.geocoder`) and everything else is array functions
and ``explode``; the counts are ordinary grouped aggregates with partial
aggregation before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geocoder import business_areas, category_parts, comma_parts, parsed_body, poi_entries
from ..functions.text import non_blank

# Prefix of point-of-interest category tags.
POI_TYPE_PREFIX = "BT"


def geocode_areas(responses: DataFrame) -> DataFrame:
    """``long, lat, areas`` per response: business-area names in order, duplicates kept."""
    return responses.select("long", "lat", business_areas(parsed_body("body")).alias("areas"))


def poi_rows(responses: DataFrame) -> DataFrame:
    """``long, lat, businessarea, type``: one row per POI object of each successful response."""
    pois = responses.select("long", "lat", F.explode(poi_entries(parsed_body("body"))).alias("poi"))
    return pois.select("long", "lat", F.col("poi.businessarea").alias("businessarea"),
                       F.col("poi.type").alias("type"))


def poi_areas(responses: DataFrame) -> DataFrame:
    """``long, lat, area``: one row per comma part of each POI's non-blank business area."""
    rows = poi_rows(responses).where(non_blank("businessarea"))
    return rows.select("long", "lat", F.explode(comma_parts(F.col("businessarea"))).alias("area"))


def poi_area_counts(responses: DataFrame) -> DataFrame:
    """``area, ct``: POI business-area occurrences per name over all responses."""
    return poi_areas(responses).groupBy("area").agg(F.count(F.lit(1)).alias("ct"))


def tags_poi_type(responses: DataFrame) -> DataFrame:
    """``long, lat, tag, weight``: ``BT`` plus each category part of each POI type."""
    rows = poi_rows(responses).where(F.col("type").isNotNull())
    parts = rows.select("long", "lat", F.explode(category_parts(F.col("type"))).alias("part"))
    return parts.select("long", "lat", F.concat(F.lit(POI_TYPE_PREFIX), "part").alias("tag"),
                        F.lit(1).cast("bigint").alias("weight"))


def poi_type_counts(responses: DataFrame) -> DataFrame:
    """``tag, ct``: category tag occurrences over all responses."""
    return tags_poi_type(responses).groupBy("tag").agg(F.count(F.lit(1)).alias("ct"))
