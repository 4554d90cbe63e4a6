"""Caller-supplied tag rules: column rules, array rules and side-table rules."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from adtrail.operators.tags import custom_tags


def test_rules_of_each_kind(spark):
    # Made-up records; one has a null channel and one a repeated key.
    records = spark.createDataFrame(
        [("s1", "c1", "a|b"), ("s2", None, "b"), ("s1", "c3", "")], "sessionid string, channelid string, kw string")
    side = spark.createDataFrame([("c1", "gold"), ("c3", "silver"), ("c3", "bronze")], "channelid string, level string")

    def channel(r):
        return F.concat(F.lit("CN"), F.col("channelid"))

    def words(r):
        return F.filter(F.split("kw", r"\|"), lambda w: w != F.lit(""))

    def levels(r):
        return (r.join(side, "channelid").select("sessionid", F.concat(F.lit("LV"), "level").alias("tag"),
                                                  F.lit(2).alias("weight")))

    got = Counter(tuple(r) for r in custom_tags(records, [channel, words, levels]).collect())
    assert got == Counter([
        ("s1", "CNc1", 1), ("s1", "CNc3", 1),
        ("s1", "a", 1), ("s1", "b", 1), ("s2", "b", 1),
        ("s1", "LVgold", 2), ("s1", "LVsilver", 2), ("s1", "LVbronze", 2),
    ])
