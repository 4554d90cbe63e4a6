"""Places: the box filter, geohash cells and the business-area cache.

The area cache maps a geohash cell to the names of its business areas; ``[]``
means the cell was looked up and has none, null that it was never filled. A
refresh looks up only the cells that miss, taking one representative point per
cell, and takes the names from a table of geocoder responses. Responses are
data here, so the refresh is a join, not a service call per record.

Most records sit on a few venue points, so a handful of cells carry most rows.
Lookups therefore join the cache (one row per cell) to the records and leave
hot cells to the broadcast or to adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geocoder import business_areas, parsed_body
from ..functions.geohash import with_geohash8
from ..functions.numbers import java_double
from .sizing import broadcast_if_small

# Box of valid record coordinates (degrees): mainland China and nearby seas.
LONG_MIN, LONG_MAX = 73.0, 135.0
LAT_MIN, LAT_MAX = 3.0, 54.0

def _empty_areas() -> F.Column:
    return F.array().cast("array<string>")


def parsed_point(log: DataFrame) -> DataFrame:
    """Add ``long_d`` and ``lat_d``: the coordinates parsed as log doubles (0.0 when invalid)."""
    return log.withColumn("long_d", java_double("long")).withColumn("lat_d", java_double("lat"))


def in_box(long_col: str = "long_d", lat_col: str = "lat_d") -> F.Column:
    """True for points with 73 <= long <= 135 and 3 <= lat <= 54."""
    return (F.col(long_col).between(LONG_MIN, LONG_MAX) & F.col(lat_col).between(LAT_MIN, LAT_MAX))


def geo_filter(log: DataFrame) -> DataFrame:
    """Records whose parsed coordinates lie in the box, with ``long_d`` and ``lat_d``."""
    return parsed_point(log).where(in_box())


def with_cells(log: DataFrame) -> DataFrame:
    """In-box records with their 8-character ``geohash`` cell."""
    return with_geohash8(geo_filter(log), "long_d", "lat_d")


def geo_cells(log: DataFrame) -> DataFrame:
    """``sessionid, long, lat, geohash`` for every in-box record, repeats kept."""
    return with_cells(log).select(
        "sessionid", F.col("long_d").alias("long"), F.col("lat_d").alias("lat"), "geohash")


def area_lookup(log: DataFrame, cache: DataFrame) -> DataFrame:
    """``sessionid, geohash, areas``: the cached areas of each in-box record's cell.

    ``[]`` and a stored null are returned as stored; a cell without a cache row
    gives null.
    """
    cells = geo_cells(log).select("sessionid", "geohash")
    side, _ = broadcast_if_small(cache.select("geohash", "areas"))
    return cells.join(side, "geohash", "left").select("sessionid", "geohash", "areas")


def cell_points(log: DataFrame) -> DataFrame:
    """``geohash, long, lat``: each in-box cell with the smallest ``(long, lat)`` of its records.

    The per-cell minimum is a partial aggregate, so a hot cell costs one row
    per task before the exchange.
    """
    points = (with_cells(log).groupBy("geohash")
              .agg(F.min(F.struct(F.col("long_d").alias("long"), F.col("lat_d").alias("lat"))).alias("p")))
    return points.select("geohash", F.col("p.long").alias("long"), F.col("p.lat").alias("lat"))


def area_cache_misses(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of in-box records that need a lookup: ``geohash, long, lat``.

    A cell misses when it has no cache row or its areas are null or ``[]``.
    The point of each miss is the smallest ``(long, lat)`` among the cell's
    records.
    """
    filled = cache.where(F.size("areas") > F.lit(0)).select("geohash")
    return cell_points(log).join(filled, "geohash", "left_anti")


def areas_at_points(responses: DataFrame) -> DataFrame:
    """``long, lat, areas``: the distinct area names geocoded per exact point, sorted.

    All responses for one point (retries) are merged; a point whose responses
    all fail has ``[]``.
    """
    names = responses.select("long", "lat", business_areas(parsed_body("body")).alias("areas"))
    return (names.select("long", "lat", F.explode_outer("areas").alias("area"))
            .groupBy("long", "lat")
            .agg(F.array_sort(F.collect_set("area")).alias("areas")))


def area_cache_refresh(log: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The cache with every missing cell filled from the geocoder responses.

    Non-empty entries are never replaced. A miss takes the distinct names
    geocoded at its representative point, sorted by code point, or ``[]`` when
    no response for the point succeeds. Running it again over its own output
    only revisits cells that are still empty.

    One full outer join of the cache with the log's cells decides, per cell,
    whether it is kept or looked up, so the log is scanned once. Geocoded
    points are keyed by their own cell as well as the point: rows that need no
    lookup then carry a null point but still spread over partitions by cell.
    """
    cells = (cache.select("geohash", F.col("areas").alias("__cached"))
             .join(cell_points(log), "geohash", "full_outer"))
    filled = F.coalesce(F.size("__cached") > F.lit(0), F.lit(False))
    miss = F.col("long").isNotNull() & ~filled
    cells = cells.select("geohash", "__cached", miss.alias("__miss"),
                         F.when(miss, F.col("long")).alias("__long"), F.when(miss, F.col("lat")).alias("__lat"))
    found = with_geohash8(areas_at_points(responses), "long", "lat", "__cell").select(
        "__cell", F.col("long").alias("__flong"), F.col("lat").alias("__flat"), F.col("areas").alias("__found"))
    key = ((F.col("geohash") == F.col("__cell")) & (F.col("__long") == F.col("__flong"))
           & (F.col("__lat") == F.col("__flat")))
    looked_up = cells.join(found, key, "left")
    areas = F.when(F.col("__miss"), F.coalesce("__found", _empty_areas())).otherwise(F.col("__cached"))
    return looked_up.select("geohash", areas.alias("areas"))
