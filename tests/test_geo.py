"""Geohash cells and the area-cache refresh against brute-force versions."""

from __future__ import annotations

import random

from adtrail.functions.geohash import GEOHASH_ALPHABET, with_geohash8
from adtrail.operators import geo, poi
from adtrail.session import read_table


def bisect_geohash(long: float, lat: float, chars: int = 8) -> str:
    """Plain geohash by repeated halving; a value on the midpoint goes up."""
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    value = [long, lat]
    bits = []
    for i in range(chars * 5):
        axis = i % 2
        mid = (lo[axis] + hi[axis]) / 2
        if value[axis] >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, len(bits), 5))


def test_geohash_matches_bisection(spark):
    rng = random.Random(7)
    points = [(rng.uniform(73, 135), rng.uniform(3, 54)) for _ in range(2000)]
    # Cell boundaries, box edges, the poles and the antimeridian.
    width_x, width_y = 360 / 2 ** 20, 180 / 2 ** 20
    points += [(-180 + k * width_x, -90 + j * width_y) for k, j in ((0, 0), (1, 1), (2 ** 19, 2 ** 19), (777777, 123456))]
    points += [(73.0, 3.0), (135.0, 54.0), (180.0, 90.0), (-180.0, -90.0), (0.0, 0.0), (116.397128, 39.916527)]
    df = spark.createDataFrame(points, "long double, lat double")
    got = {(r.long, r.lat): r.geohash for r in with_geohash8(df, "long", "lat").collect()}
    for long, lat in points:
        assert got[(long, lat)] == bisect_geohash(long, lat), (long, lat)


def _brute_refresh(log_rows, cache_rows, names_at_point):
    cells = {}
    for long, lat in log_rows:
        if 73 <= long <= 135 and 3 <= lat <= 54:
            cell = bisect_geohash(long, lat)
            cells[cell] = min(cells.get(cell, (long, lat)), (long, lat))
    out = {}
    for cell, areas in cache_rows:
        out[cell] = areas
    for cell, point in cells.items():
        if not out.get(cell):
            out[cell] = sorted(set(names_at_point.get(point, [])))
    return out


def _check_refresh(spark, tables_dir):
    log = read_table(spark, tables_dir, "ad_log")
    cache = read_table(spark, tables_dir, "area_cache")
    responses = read_table(spark, tables_dir, "geo_responses")
    parsed = geo.parsed_point(log).select("long_d", "lat_d").collect()
    names = {}
    for r in poi.geocode_areas(responses).collect():
        names.setdefault((r.long, r.lat), []).extend(r.areas or [])
    expected = _brute_refresh([(r.long_d, r.lat_d) for r in parsed],
                              [(r.geohash, r.areas) for r in cache.collect()], names)
    got = geo.area_cache_refresh(log, cache, responses).collect()
    assert len(got) == len({r.geohash for r in got})
    assert {r.geohash: r.areas for r in got} == expected


def test_area_cache_refresh_matches_brute_force(spark, sf001):
    _check_refresh(spark, sf001)


def test_area_cache_refresh_on_odd_rows(spark, odd):
    _check_refresh(spark, odd)


def test_area_cache_refresh_is_idempotent_on_filled_cells(spark, sf001, scratch):
    log = read_table(spark, sf001, "ad_log")
    responses = read_table(spark, sf001, "geo_responses")
    # As the refresh job does, the refreshed cache is stored and read back.
    geo.area_cache_refresh(log, read_table(spark, sf001, "area_cache"), responses).write.parquet(scratch + "/cache")
    once = spark.read.parquet(scratch + "/cache")
    first = {r.geohash: r.areas for r in once.collect()}
    again = {r.geohash: r.areas for r in geo.area_cache_refresh(log, once, responses).collect()}
    assert first == again
    assert all(again[c] == first[c] for c in first if first[c])
    log_cells = {r.geohash for r in geo.geo_cells(log).collect()}
    assert geo.area_cache_misses(log, once).count() == sum(1 for c, a in first.items() if not a and c in log_cells)
