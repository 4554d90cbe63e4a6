"""The streaming campaign totals match a plain count, whatever the order of arrival and through a restart."""

from __future__ import annotations

from collections import Counter

from adtrail.operators.clicks import click_attribution
from adtrail.session import read_table
from adtrail.streaming.campaign_clicks import published_clicks, start_campaign_stream

from compare import assert_same_rows
from log_rows import is_click, is_impression, log_of, seconds
from test_audience_jobs import made_up_rows


def plain_totals(rows) -> list[tuple]:
    impressions, clicks = Counter(r["advertisersid"] for r in rows if is_impression(r)), Counter()
    for r in filter(is_click, rows):
        t = seconds(r["requestdate"])
        before = [(seconds(s["requestdate"]), -s["advertisersid"]) for s in rows if t is not None and is_impression(s) and s["sessionid"] == r["sessionid"]
                  and seconds(s["requestdate"]) is not None and seconds(s["requestdate"]) <= t]
        if before:
            clicks[-max(before)[1]] += 1
    return [(a, n, clicks[a]) for a, n in impressions.items()]


def run(spark, source, publish, checkpoint):
    query = start_campaign_stream(spark, source, publish, checkpoint, max_files_per_trigger=1, available_now=True)
    query.awaitTermination(600)
    assert not query.isActive and query.exception() is None
    return [tuple(r) for r in published_clicks(spark, publish).collect()]


def test_late_records_and_a_restart(spark, scratch):
    rows = made_up_rows(900)
    # Clicks arrive first, and the earliest impressions last.
    rows.sort(key=lambda r: (is_impression(r), r["requestdate"]), reverse=False)
    rows = rows[:300] + rows[300:][::-1]
    source, publish, checkpoint = (f"{scratch}/{x}" for x in ("in", "out", "state"))
    for k in range(2):
        log_of(spark, rows[k * 300: k * 300 + 300]).coalesce(1).write.parquet(f"{source}/part={k}")
    assert_same_rows(run(spark, source, publish, checkpoint), plain_totals(rows[:600]))
    log_of(spark, rows[600:]).coalesce(1).write.parquet(f"{source}/part=2")
    want = plain_totals(rows)
    assert_same_rows(run(spark, source, publish, checkpoint), want)
    assert_same_rows(run(spark, source, publish, checkpoint), want)
    credited = click_attribution(log_of(spark, rows)).where("display_time IS NOT NULL").count()
    assert sum(n for *_, n in want) == credited > 0


def test_totals_of_the_log(spark, odd, scratch):
    log = read_table(spark, odd, "ad_log")
    log.repartition(2).write.parquet(f"{scratch}/in")
    assert_same_rows(run(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"), plain_totals(log.collect()))


def test_a_session_costs_no_python_call(spark, scratch, capsys):
    """One call per session took minutes for tens of thousands of sessions."""
    rows = [{"sessionid": str(k % 20_000), "advertisersid": 1 + k % 2, "requestmode": 2 + k // 20_000, "iseffective": 1,
             "requestdate": f"2026-05-01 10:00:0{k // 20_000}"} for k in range(40_000)]
    log_of(spark, rows).write.parquet(f"{scratch}/in")
    query = start_campaign_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", available_now=True)
    query.awaitTermination(600)
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
    assert_same_rows([tuple(r) for r in published_clicks(spark, f"{scratch}/out").collect()], [(1, 10_000, 10_000), (2, 10_000, 10_000)])
