"""Unified profiles equal the vertex payloads summed per component, and SQL over the stored log."""

from __future__ import annotations

from adtrail.operators import identity
from adtrail.session import read_table, table_path
from adtrail.sources.ingest import log_sql


def test_attached_vertices_sum_to_unified_profiles(spark, odd):
    log = read_table(spark, odd, "ad_log")
    app_dict, words = read_table(spark, odd, "app_dict"), read_table(spark, odd, "stop_words")
    attached = identity.component_attach(identity.identity_components(log),
                                         identity.identity_vertices(log, app_dict, words))
    from_vertices = {(r.component, r.tag): r.weight for r in identity.profiles_from_vertices(attached).collect()}
    unified = {(r.component, r.tag): r.weight for r in identity.unified_profiles(log, app_dict, words).collect()}
    assert from_vertices == unified


def test_log_sql_runs_over_the_stored_log(spark, sf001):
    df = log_sql(spark, table_path(sf001, "ad_log"),
                 "SELECT provincename, count(*) AS ct FROM log GROUP BY provincename")
    assert df.agg({"ct": "sum"}).first()[0] == read_table(spark, sf001, "ad_log").count()
