"""Hand-worked results, and inputs that break loose parsing."""

from __future__ import annotations

import math

from adtrail.functions import geocoder
from adtrail.functions.text import java_trim
from adtrail.operators.components import _contracted, _large_star, _nearest, connected_components
from adtrail.operators.funnel import record_measures, report_location
from adtrail.schema import LOG_SCHEMA
from adtrail.sources import ingest
from pyspark.sql import functions as F


def log_rows(spark, *rows):
    return spark.createDataFrame([{f.name: r.get(f.name) for f in LOG_SCHEMA.fields} for r in rows], LOG_SCHEMA)


WIN = {"requestmode": 2, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 7, "provincename": "p", "cityname": "c"}


def test_measures_worked_by_hand(spark):
    log = log_rows(spark, WIN | {"winprice": 3000.0, "adpayment": 1000.0}, WIN | {"isbid": 0, "winprice": 500.0},
                   {"requestmode": 1, "processnode": 3, "provincename": "p", "cityname": "c"}, {"requestmode": 3, "iseffective": 1, "provincename": "p", "cityname": "c"})
    r = report_location(log, "core").first()
    assert (r.amt_all_rpt, r.amt_eff_rpt, r.amt_adr_rpt, r.amt_display, r.amt_click) == (1, 1, 1, 2, 1)


def test_report_sums_include_money_no_decimal_holds(spark):
    for amounts in ([1e30, 2.5], [math.inf, 1.0], [1e300, 1e300], [0.1, 0.2]):
        log = log_rows(spark, *[WIN | {"winprice": a, "adpayment": a} for a in amounts])
        total = sum(r.amt_100perWinprice for r in record_measures(log, "core").collect())
        assert math.isclose(report_location(log, "core").first().amt_100perWinprice, total), amounts


def test_geocoder_status_and_body(spark):
    good = '"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}'
    cases = {'{"status":10000000000000000000000,' + good: ["A"], '{"status":"-1",' + good: ["A"], '{"status":0.5,' + good: [],
             '{"status":1,' + good + " x": [], '{"status":1,' + good + ",{}": [], '{"status":"NaN",' + good: [], '{"status":1,' + good + " ": ["A"], "": [],
             '{"status":1,' + good + ",0] junk": [], '{"status":1,' + good + ",0],[0": [], '{"status":0,"status":1,' + good: ["A"], '[{"status":1,' + good + "]": []}
    rows = spark.createDataFrame([(b,) for b in cases], "body string")
    got = {r.body: r.areas for r in rows.select("body", geocoder.business_areas(geocoder.parsed_body("body")).alias("areas")).collect()}
    assert got == cases


def test_json_lines_and_patterns(spark):
    lines = ['{"provincename":"a"}', '{"provincename":"a"} x', "{'provincename':'a'}", '{"provincename":"a"},{"provincename":"b"}', "3"]
    assert [r.provincename for r in ingest.json_fields(spark.createDataFrame([(x,) for x in lines], "value string")).collect()] == [
        "a", None, None, None, None]
    assert ingest.profile_lines_parse(spark.createDataFrame([("u (b,2)\r",), ("u (b,2)",)], "value string")).count() == 1
    assert spark.createDataFrame([("\ta  ",)], "v string").select(java_trim("v")).first()[0] == "a  "


def test_numbers_in_json_lines_stay_as_written(spark):
    cases = {'{"provincename":1.50,"cityname":1e3}': ("1.50", "1e3"), '{"provincename" : -0 , "cityname":"1.50"}': ("-0", "1.50"),
             '{"cityname":{"a":1.5,"b":[2,"3"]},"provincename":7}': ("7", '{"a":1.5,"b":[2,"3"]}'), '{"provincename":[1,2],"cityname":1E+2}': ("[1,2]", "1E+2"),
             '{"provincename":"say \\"5\\": 6","cityname":12345678901234567890.10}': ('say "5": 6', "12345678901234567890.10"), '{"provincename":1.5.2}': (None, None),
             '{"provincename":01}': (None, None), '{"provincename":true,"cityname":null}': ("true", None), '{"provincenam\\u0065":2.0}': ("2.0", None), "5": (None, None)}
    lines = spark.createDataFrame([(v,) for v in cases], "value string").coalesce(1)
    got = dict(zip(cases, map(tuple, ingest.json_fields(lines).collect())))
    assert got == cases


def test_hub_edges_are_split_between_tasks(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        ids = spark.range(1, 60_000).repartition(12)
        edges = ids.select(F.col("id").alias("hi"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") - 1).alias("lo")).where("hi > lo").checkpoint()
        out = _large_star(edges)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
        pairs = edges.selectExpr("lo AS a", "hi AS b").checkpoint()
        moved = _contracted(pairs, _nearest(pairs).checkpoint())
        moved.collect()
        assert "skew=true" in moved._jdf.queryExecution().executedPlan().toString()
        labels = connected_components(edges, src="hi", dst="lo")
        assert labels.where("component != 0").count() == 0 and labels.count() == 60_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
