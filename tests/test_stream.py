"""The streaming location report resumes after a stop and matches the batch report."""

from __future__ import annotations

from adtrail.operators.funnel import report_location
from adtrail.session import read_table
from adtrail.streaming.funnel_stream import published_report, start_funnel_stream

from compare import assert_same_rows


def _run_once(spark, source, publish, checkpoint):
    query = start_funnel_stream(spark, source, publish, checkpoint, available_now=True)
    query.awaitTermination(300)
    assert not query.isActive and query.exception() is None


def test_stream_restart_matches_batch(spark, odd, scratch):
    log = read_table(spark, odd, "ad_log")
    first, second = log.randomSplit([0.6, 0.4], seed=3)
    source, publish, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"
    first.write.parquet(f"{source}/part=1")
    _run_once(spark, source, publish, checkpoint)
    partial = [tuple(r) for r in published_report(spark, publish).collect()]
    assert_same_rows(partial, [tuple(r) for r in report_location(spark.read.parquet(f"{source}/part=1"), "core").collect()])

    # More files arrive; the restarted query adds only them to the kept state.
    second.write.parquet(f"{source}/part=2")
    _run_once(spark, source, publish, checkpoint)
    got = [tuple(r) for r in published_report(spark, publish).collect()]
    everything = spark.read.parquet(f"{source}/part=1").unionByName(spark.read.parquet(f"{source}/part=2"))
    assert_same_rows(got, [tuple(r) for r in report_location(everything, "core").collect()])
