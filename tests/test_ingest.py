"""Parsing of raw log lines and JSON log lines on made-up lines with odd cases."""

from __future__ import annotations

from adtrail.plans import ingest as ingest_jobs
from adtrail.schema import LOG_SCHEMA
from adtrail.sources.ingest import json_fields, log_parse

from compare import assert_same_rows

NAMES = [f.name for f in LOG_SCHEMA.fields]


def _line(n_fields: int = 85, **values) -> str:
    fields = [""] * n_fields
    for name, value in values.items():
        fields[NAMES.index(name)] = value
    return ",".join(fields)


def test_log_parse_keeps_full_lines_only(spark):
    # Made-up log lines, some deliberately short or malformed.
    lines = [
        _line(sessionid="s1", provincename="北京市", cityname="", requestmode="1", winprice="2.5"),
        _line(90, sessionid="s2", adorderid="abc", winprice=" 1.25 "),  # extra fields are ignored
        _line(84, sessionid="short"),                                   # one field short: dropped
        "",                                                             # empty line: dropped
        _line(sessionid="s3", requestmode="+7", processnode="-3", iseffective="1.0"),
    ]
    df = log_parse(spark.createDataFrame([(v,) for v in lines], "value string"))
    rows = {r.sessionid: r for r in df.collect()}
    assert set(rows) == {"s1", "s2", "s3"}
    assert df.columns == NAMES
    assert rows["s1"].provincename == "北京市" and rows["s1"].cityname == ""
    assert rows["s1"].requestmode == 1 and rows["s1"].winprice == 2.5
    assert rows["s2"].adorderid == 0 and rows["s2"].winprice == 1.25
    assert rows["s3"].requestmode == 7 and rows["s3"].processnode == -3 and rows["s3"].iseffective == 0


def test_log_parse_lines_of_bare_commas(spark):
    # Made-up lines holding only commas: as many fields as characters at most.
    lines = spark.createDataFrame([("," * 84,), ("," * 85,), ("," * 86,)], "value string")
    got = log_parse(lines).collect()
    assert len(got) == 2
    assert all(r.mediatype == 0 and r.sessionid == "" for r in got)


def test_json_fields_reads_every_line(spark):
    # Made-up JSON log lines, some of them deliberately broken.
    lines = [
        '{"provincename": "广东省", "cityname": "深圳市"}',
        '{"provincename": "\\u5e7f\\u4e1c\\u7701", "cityname": " 广州市 "}',
        '{"provincename": 12, "cityname": {"a": [1, 2]}}',
        '{"provincename": null}',
        '{"provincename": "浙江省", "cityname": "杭州',
        '["not", "an", "object"]',
        "",
        '{"provincename": "广东省", "cityname": "深圳市"}',
    ]
    df = json_fields(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = [tuple(r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted([
        ("广东省", "深圳市"), ("广东省", " 广州市 "), ("12", '{"a":[1,2]}'), (None, None),
        (None, None), (None, None), (None, None), ("广东省", "深圳市"),
    ], key=repr)


def test_java_number_rules(spark):
    from adtrail.functions.numbers import java_double, java_int

    # Made-up field texts with Java's parseInt / parseDouble results.
    cases = [
        (" 1", 0, 1.0), ("+1", 1, 1.0), ("1.0", 0, 1.0), ("2147483648", 0, 2147483648.0),
        ("-2147483648", -2147483648, -2147483648.0), ("１", 1, 0.0), ("١٢", 12, 0.0), ("1d", 0, 1.0),
        ("inf", 0, 0.0), ("nan", 0, 0.0), ("Infinity", 0, float("inf")), ("1\r", 0, 1.0), (" 2.5 ", 0, 2.5),
        ("1e3", 0, 1000.0), (".5", 0, 0.5), ("0x10", 0, 0.0), ("", 0, 0.0), ("+", 0, 0.0),
    ]
    df = spark.createDataFrame([(v,) for v, _, _ in cases], "v string")
    got = {r.v: (r.i, r.d) for r in df.select("v", java_int("v").alias("i"), java_double("v").alias("d")).collect()}
    assert got == {v: (i, d) for v, i, d in cases}
    nan = spark.createDataFrame([("NaN",)], "v string").select(java_double("v").alias("d")).first().d
    assert nan != nan


def test_stored_log_equals_the_parsed_one(spark, odd, scratch):
    stored = ingest_jobs.log_store_job(spark, odd, f"{scratch}/log")
    assert stored.schema == LOG_SCHEMA
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in ingest_jobs.log_ingest(spark, odd).collect()])
