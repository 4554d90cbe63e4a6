"""Unified profiles and business-area tags against plain-Python versions."""

from __future__ import annotations

from collections import Counter

import pytest

from adtrail.operators import geo, identity, poi, tags
from adtrail.session import read_table

from test_components import union_find_labels
from test_geo import bisect_geohash


def _tables(spark, tables_dir):
    return (read_table(spark, tables_dir, "ad_log"), read_table(spark, tables_dir, "app_dict"),
            read_table(spark, tables_dir, "stop_words"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_unified_profiles_match_union_find(spark, request, tables):
    log, app_dict, words = _tables(spark, request.getfixturevalue(tables))
    # The tag-carrying vertex of each record lists the record's tags and, at weight 0, its ids.
    records = [r.tags for r in identity.identity_vertices(log, app_dict, words).collect() if r.tags]
    ids_of = [[t.tag for t in rec if t.weight == 0] for rec in records]
    edges = [(ids[0], i) for ids in ids_of for i in ids]
    label = union_find_labels(edges)
    expected = Counter()
    for rec, ids in zip(records, ids_of):
        for t in rec:
            expected[(label[ids[0]], t.tag)] += t.weight
    rows = identity.unified_profiles(log, app_dict, words).collect()
    assert len(rows) == len({(r.component, r.tag) for r in rows})
    assert {(r.component, r.tag): r.weight for r in rows} == dict(expected)


def test_business_area_tags(spark, sf001):
    log, _, _ = _tables(spark, sf001)
    cache = read_table(spark, sf001, "area_cache")
    responses = read_table(spark, sf001, "geo_responses")
    refreshed = {r.geohash: r.areas for r in geo.area_cache_refresh(log, cache, responses).collect()}
    expected = Counter()
    for r in geo.geo_filter(log).select("sessionid", "long_d", "lat_d").collect():
        for area in refreshed.get(bisect_geohash(r.long_d, r.lat_d)) or []:
            for part in area.split(","):
                if part:
                    expected[(r.sessionid, part)] += 1
    got = Counter((r.sessionid, r.tag) for r in tags.tags_business_area(log, cache, responses).collect())
    assert got == expected


def test_business_direct_tags(spark, sf001):
    log, _, _ = _tables(spark, sf001)
    responses = read_table(spark, sf001, "geo_responses")
    names = {}
    for r in poi.geocode_areas(responses).collect():
        names.setdefault((r.long, r.lat), set()).update(r.areas)
    expected = Counter()
    for r in geo.parsed_point(log).select("sessionid", "long_d", "lat_d").collect():
        for name in names.get((r.long_d, r.lat_d), ()):
            expected[(r.sessionid, "BN" + name)] += 1
    got = Counter((r.sessionid, r.tag) for r in tags.tags_business_direct(log, responses).collect())
    assert got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_one_scan_tags_equal_tags_by_kind(spark, request, tables, scratch):
    tables_dir = request.getfixturevalue(tables)
    log, app_dict, words = _tables(spark, tables_dir)
    geo.area_cache_refresh(log, read_table(spark, tables_dir, "area_cache"),
                           read_table(spark, tables_dir, "geo_responses")).write.parquet(scratch + "/cache")
    cache = spark.read.parquet(scratch + "/cache")
    recs = identity.identified_records(log)
    stops = words.select(words.word.alias("__stop")).distinct()
    one = tags.tagged_records_one_scan(recs, app_dict, stops, ["user_id"], tags.cell_area_tags(cache))
    by_kind = tags.tagged_records_by_kind(recs, app_dict, words, ["user_id"], cache)
    assert Counter(tuple(r) for r in one.collect()) == Counter(tuple(r) for r in by_kind.collect())


def test_every_tagging_plan_gives_the_same_tags(spark, sf001, scratch):
    log, app_dict, words = _tables(spark, sf001)
    geo.area_cache_refresh(log, read_table(spark, sf001, "area_cache"),
                           read_table(spark, sf001, "geo_responses")).write.parquet(scratch + "/cache")
    cache = spark.read.parquet(scratch + "/cache")
    recs = identity.identified_records(log)
    n_stops = words.distinct().count()
    assert n_stops < tags.cell_area_tags(cache).count()
    results = [Counter(tuple(r) for r in tags.tagged_records(recs, app_dict, words, ["user_id"], cache, rows).collect())
               for rows in (10 ** 6, n_stops, 0)]
    assert results[0] == results[1] == results[2]
