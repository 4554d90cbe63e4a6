"""Identity graph queries, area lookups and appending jobs against plain-Python versions."""

from __future__ import annotations

from collections import Counter

from adtrail.operators import geo, identity, profiles
from adtrail.plans import ingest, reports
from adtrail.session import read_table
from adtrail.sources import sinks

from compare import assert_same_rows
from test_components import _brute_linkage, union_find_labels
from test_geo import bisect_geohash


def test_identity_edges_and_components(spark, odd):
    log = read_table(spark, odd, "ad_log")
    ids_per_record = [r.user_ids for r in profiles.identified_records(log).select("user_ids").collect()]
    edges = {(ids[0], i) for ids in ids_per_record for i in ids}
    assert {tuple(r) for r in identity.identity_edges(log).collect()} == edges
    got = identity.identity_components(log).collect()
    assert {r.id: r.component for r in got} == union_find_labels(sorted(edges))
    assert len(got) == len({r.id for r in got})


def test_component_members_and_preview(spark, odd):
    id_records = read_table(spark, odd, "id_records")
    record_comp, id_comp = _brute_linkage([(r.record_id, r.ids) for r in id_records.collect()])
    members = {c: [] for c in record_comp.values()}
    for i, c in id_comp.items():
        members[c].append(i)
    got = {r.component: r.ids for r in identity.component_members(id_records).collect()}
    assert got == {c: sorted(ids) for c, ids in members.items()}

    unified = identity.unified_profiles(read_table(spark, odd, "ad_log"), read_table(spark, odd, "app_dict"),
                                        read_table(spark, odd, "stop_words"))
    rows = [tuple(r) for r in unified.collect()]
    chosen = set(sorted({r[0] for r in rows})[:20])
    assert_same_rows([tuple(r) for r in profiles.profile_preview(unified, 20).collect()],
                     [r for r in rows if r[0] in chosen])


def test_area_lookup_and_misses(spark, sf001):
    log = read_table(spark, sf001, "ad_log")
    cache = read_table(spark, sf001, "area_cache")
    cached = {r.geohash: r.areas for r in cache.collect()}
    points = geo.geo_filter(log).select("sessionid", "long_d", "lat_d").collect()
    expected_lookup = []
    cells = {}
    for r in points:
        cell = bisect_geohash(r.long_d, r.lat_d)
        areas = cached.get(cell)
        expected_lookup.append((r.sessionid, cell, tuple(areas) if areas is not None else None))
        cells[cell] = min(cells.get(cell, (r.long_d, r.lat_d)), (r.long_d, r.lat_d))
    got = [(r.sessionid, r.geohash, tuple(r.areas) if r.areas is not None else None)
           for r in geo.area_lookup(log, cache).collect()]
    assert Counter(got) == Counter(expected_lookup)
    misses = {c: p for c, p in cells.items() if not cached.get(c)}
    assert {r.geohash: (r.long, r.lat) for r in geo.area_cache_misses(log, cache).collect()} == misses


def test_location_report_appends(spark, sf001, scratch):
    target = sinks.TableTarget(path=scratch + "/locationrpt")
    first = reports.location_report_job(spark, sf001, target)
    once = Counter(tuple(r) for r in first.collect())
    again = Counter(tuple(r) for r in reports.location_report_job(spark, sf001, target).collect())
    assert again == once
    stored = spark.read.parquet(scratch + "/locationrpt")
    assert Counter(tuple(r) for r in stored.collect()) == Counter({k: 2 * v for k, v in once.items()})
    assert "province" in stored.columns


def test_geo_counts_job_and_partitioned(spark, sf001, scratch):
    log = read_table(spark, sf001, "ad_log")
    expected = Counter((r.provincename or "", r.cityname or "") for r in log.select("provincename", "cityname").collect())
    got = ingest.geo_counts_job(spark, sf001, sinks.TableTarget(path=scratch + "/ct"), scratch + "/json")
    assert {(r.provincename, r.cityname): r.ct for r in got.collect()} == dict(expected)
    assert spark.read.json(scratch + "/json").count() == log.count()
    back = ingest.geo_counts_partitioned(spark, sf001, scratch + "/parts").collect()
    assert {(r.provincename, r.cityname): r.ct for r in back} == {
        (p or None, c or None): n for (p, c), n in expected.items()}
