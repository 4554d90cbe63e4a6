"""Click, audience, visit and identity-update jobs against plain-Python versions.

Each runs on the regular tables, on the odd copy and on a small log made up here, in which one user, one
session and one second hold a large share of all rows.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adtrail.operators import audience, click_model, clicks, history, identity, visits
from adtrail.plans import audience as jobs
from adtrail.plans import identity as identity_jobs
from adtrail.plans.tagging import user_profiles
from adtrail.session import read_table

from compare import assert_same_rows
from log_rows import device_ids, is_click, is_impression, log_of, seconds
from test_components import union_find_labels

TIMES = ["", "2026-02-30 10:00:00", "2026-05-01 24:00:00", "2026-05-01 10:00", " 2026-05-01 10:00:00", "2026-05-01 10:00:00\n", "２026-05-01 10:00:00"]


def made_up_rows(size: int = 3000) -> list[dict]:
    rng = random.Random(12)

    def time() -> str:
        if rng.random() < 0.05:
            return rng.choice(TIMES)
        return f"2026-05-0{rng.randrange(1, 8)} {rng.choice([0, 9, 10, 23]):02d}:{rng.choice([0, 0, 29, 30, 59]):02d}:{rng.choice([0, 0, 1, 59]):02d}"

    return [{
        "sessionid": rng.choice(["hot", "hot", *(f"s{k}" for k in range(300))]), "requestmode": rng.choice([1, 2, 2, 2, 3]), "iseffective": rng.choice([1, 1, 1, 0]),
        "requestdate": time(), "advertisersid": rng.randrange(4), "appid": rng.choice(["", "a", "b", "B", "c d"]), "adspacetype": rng.randrange(3), "client": rng.randrange(4),
        "imei": rng.choice(["000000000000000", "", "　", *(f"i{k}" for k in range(40))]), "mac": rng.choice(["", "", " ", *(f"m{k}" for k in range(60))]),
        "idfasha1": rng.choice(["", "", " ", *(f"x{k}" for k in range(60))]), "keywords": "好好好|abc", "channelid": str(rng.randrange(3)),
    } for _ in range(size)]


@pytest.fixture(scope="module", params=["sf001", "odd", "made up"])
def log(request, spark):
    if request.param == "made up":
        return log_of(spark, made_up_rows()).checkpoint()
    return read_table(spark, request.getfixturevalue(request.param), "ad_log")


@pytest.fixture(scope="module")
def rows(log):
    return log.collect()


def test_clicks_meet_the_latest_impression(log, rows):
    shown = defaultdict(list)
    for r in rows:
        if is_impression(r) and seconds(r.requestdate) is not None:
            shown[r.sessionid].append(r.requestdate)
    want = []
    for r in filter(is_click, rows):
        before = [t for t in shown[r.sessionid] if seconds(r.requestdate) is not None and t <= r.requestdate]
        display = max(before, default=None)
        want.append((r.sessionid, r.requestdate, display, seconds(r.requestdate) - seconds(display) if display else None))
    assert_same_rows([tuple(r) for r in clicks.click_attribution(log).collect()], want)


def test_rows_are_repeated_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(clicks, "_BLOCK", 7)
    counts = spark.createDataFrame([("a", 1), ("b", 7), ("c", 8), ("d", 50)], "k string, n long")
    assert Counter(r.k for r in clicks.repeat_rows(counts, "n").collect()) == {"a": 1, "b": 7, "c": 8, "d": 50}


def test_shared_ids(log, rows):
    records, partners = Counter(), defaultdict(set)
    for ids in map(device_ids, rows):
        records.update(ids)
        for i in ids:
            partners[i].update(ids)
    assert_same_rows([tuple(r) for r in identity.shared_ids(log).collect()], [(i, n, len(partners[i]) - 1) for i, n in records.items()])


def test_campaign_reach(log, rows):
    labels = union_find_labels([(ids[0], i) for ids in map(device_ids, rows) for i in ids])
    seen = Counter((r.advertisersid, labels[device_ids(r)[0]]) for r in rows if is_impression(r) and device_ids(r))
    want = Counter((advertiser, n) for (advertiser, _), n in seen.items())
    got = audience.campaign_reach(log, identity.identity_components(log)).collect()
    assert_same_rows([tuple(r) for r in got], [(*k, n) for k, n in want.items()])


def test_media_overlap(log, rows):
    users = defaultdict(set)
    for r in rows:
        if is_impression(r) and device_ids(r):
            users[r.appid].add(device_ids(r)[0])
    want = [(a, b, len(users[a]), len(users[b]), len(users[a] & users[b])) for a in users for b in users if a < b and users[a] & users[b]]
    assert_same_rows([tuple(r) for r in audience.media_overlap(log).collect()], want)


def test_apps_of_a_shared_user_id_are_paired_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(audience, "_BLOCK_APPS", 20, raising=False)
    monkeypatch.setattr(audience, "_TASK_PAIRS", 1000, raising=False)
    users = {"shared": range(300), "one": range(0, 300, 100), "two": range(0, 300, 50), "none": [7]}
    log = log_of(spark, [{"imei": user, "appid": f"a{k:03d}", "requestmode": 2, "iseffective": 1} for user, apps in users.items() for k in apps])
    pairs = audience.media_overlap(log).withColumn("task", F.spark_partition_id()).collect()
    seen = {f"a{k:03d}": {user for user, apps in users.items() if k in apps} for k in range(300)}
    assert_same_rows([tuple(r)[:-1] for r in pairs], [(a, b, len(seen[a]), len(seen[b]), len(seen[a] & seen[b])) for a in seen for b in seen if a < b])
    assert max(Counter(r["task"] for r in pairs).values()) < 2000


def test_user_visits(log, rows):
    times = defaultdict(list)
    for r in rows:
        if device_ids(r) and seconds(r.requestdate) is not None:
            times[device_ids(r)[0]].append((r.requestdate, is_click(r)))
    want = []
    for user, events in times.items():
        visit: list = []
        for event in [*sorted(events), None]:
            if visit and (event is None or seconds(event[0]) - seconds(visit[-1][0]) > 1800):
                want.append((user, visit[0][0], visit[-1][0], len(visit), sum(c for _, c in visit)))
                visit = []
            visit.append(event)
    assert_same_rows([tuple(r) for r in visits.user_visits(log).collect()], want)


@pytest.mark.parametrize(("cap", "window"), [(3, 86400), (1, 1800)])
def test_frequency_cap(log, rows, cap, window):
    times = defaultdict(list)
    for r in rows:
        if is_impression(r) and device_ids(r) and seconds(r.requestdate) is not None:
            times[r.advertisersid, device_ids(r)[0]].append(seconds(r.requestdate))
    totals = defaultdict(lambda: [0, 0, 0])
    for (advertiser, _), moments in times.items():
        shown: list[int] = []
        for t in sorted(moments):
            if sum(t - s < window for s in shown) < cap:
                shown.append(t)
        for k, n in enumerate((len(moments), len(moments) - len(shown), len(moments) > len(shown))):
            totals[advertiser][k] += n
    got = visits.frequency_cap(log, cap, window).collect()
    assert_same_rows([tuple(r) for r in got], [(a, *t) for a, t in totals.items()])


def test_click_chances_are_the_best_ones(log, rows, scratch):
    examples = click_model.click_examples(log).checkpoint()
    clicked = {r.sessionid for r in rows if is_click(r)}
    assert examples.agg({"impressions": "sum", "clicks": "sum"}).first().asDict() == {
        "sum(impressions)": sum(map(is_impression, rows)), "sum(clicks)": sum(is_impression(r) and r.sessionid in clicked for r in rows)}

    model = click_model.fit_click_model(examples)
    model.save(f"{scratch}/model")
    found = click_model.click_chances(examples, PipelineModel.load(f"{scratch}/model")).collect()
    # Newton's method on the same sum of losses and penalties.
    values = sorted({(c, r[c]) for r in found for c in click_model.CATEGORIES}, key=str)
    x = np.array([[1.0, *(r[c] == v for c, v in values)] for r in found])
    n, k = (np.array([r[c] for r in found], float) for c in ("impressions", "clicks"))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (n * p - k) + w)
    assert np.allclose([r.chance for r in found], 1 / (1 + np.exp(-x @ w)), atol=1e-6)


def test_lookalikes(spark, log, rows):
    rng = random.Random(3)
    users = sorted({device_ids(r)[0] for r in rows if device_ids(r)})
    profiles = {u: {f"t{min(rng.randrange(40), rng.randrange(40))}": rng.randrange(1, 9) for _ in range(5)} for u in users}
    profiles[users[0]] = {"only here": 1}
    seeds = {device_ids(r)[0] for r in rows if is_click(r) and device_ids(r)}
    seed = Counter()
    for u in seeds:
        seed.update(profiles[u])

    def score(own):
        lengths = math.sqrt(sum(n * n for n in own.values())) * math.sqrt(sum(n * n for n in seed.values()))
        return sum(n * seed[t] for t, n in own.items()) / lengths if lengths else 0.0

    stored = spark.createDataFrame([(u, t, n) for u, p in profiles.items() for t, n in p.items()], "user_id string, tag string, weight long")
    got = {r.user_id: r.score for r in audience.lookalikes(log, stored).collect()}
    assert got.keys() == set(users) - seeds and all(math.isclose(got[u], score(profiles[u]), abs_tol=1e-12) for u in got)
    none = audience.lookalikes(log.where("requestmode != 3"), stored).collect()
    assert len(none) == len(users) and {r.score for r in none} == {0.0}


def test_reach_and_lookalikes_keep_their_laws(spark, odd):
    total = user_profiles(spark, odd).agg({"weight": "sum"}).first()[0]
    reach = jobs.audience_reach_job(spark, odd).collect()
    assert sum(r.weight for r in reach) == total and all(1 <= r.persons <= r.weight for r in reach) and len({r.tag for r in reach}) == len(reach)
    assert all(0 <= r.score <= 1 for r in jobs.lookalike_job(spark, odd).collect())


def plain_pairs(text: str) -> list[tuple[str, int]]:
    found, tag = [], []
    for part in text.split(","):
        if tag and part.isascii() and part.isdigit() and len(part) <= 18:
            found.append((",".join(tag), int(part)))
            tag = []
        else:
            tag.append(part)
    return found


def histories(spark, request) -> list:
    rng = random.Random(8)
    parts = ["A", "B", "", "1", "22", "007", "1" * 18, "1" * 19, "好 ", "x\ny", "３", "-1", "1 "]
    texts = ["A,B,2,CN7,3", "", ",", "5", "5,5", "5,5,5", ",5", "A", "A," * 50_000, "1," * 999 + "1"] + [",".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(600)]
    days = ["2026-05-01", "2026-05-02", "2026-05-08", "2026-05-09", "2026-02-30", "", "2026-5-1", "9999-12-28"]
    made_up = spark.createDataFrame([(f"u{k % 90}", rng.choice(days), t) for k, t in enumerate(texts)], "user_id string, day string, tags string")
    return [made_up, *(read_table(spark, request.getfixturevalue(t), "profile_history") for t in ("sf001", "odd"))]


def test_stored_profiles_are_rolled_up(spark, request):
    for table in histories(spark, request):
        weights, days = Counter(), defaultdict(set)
        for r in table.collect():
            for tag, n in plain_pairs(r.tags):
                weights[r.user_id, tag] += n
                days[r.user_id, tag].add(r.day)
        want = [(*k, n, len(days[k]), max(days[k])) for k, n in weights.items()]
        assert_same_rows([tuple(r) for r in history.profile_rollup(table).collect()], want)


def test_audience_trend(spark, request):
    for table in histories(spark, request):
        users = defaultdict(set)
        for r in table.collect():
            if seconds(f"{r.day} 00:00:00") is not None:
                for tag, _ in plain_pairs(r.tags):
                    users[tag, seconds(f"{r.day} 00:00:00") // 86400].add(r.user_id)
        got = {(r.tag, seconds(f"{r.day} 00:00:00") // 86400): r for r in history.audience_trend(table).collect()}
        assert got.keys() == users.keys()
        for (tag, day), r in got.items():
            week = len(set().union(*(users.get((tag, day - k), ()) for k in range(7))))
            assert r.users == len(users[tag, day]) and abs(r.week_users - week) <= max(2, 0.05 * week) and r.week_users >= r.users


def test_week_users_of_a_large_audience(spark):
    rows = spark.range(120_000).selectExpr("concat('u', id % 90000) AS user_id", "date_format(date_add(date'2026-05-01', int(id % 4)), 'yyyy-MM-dd') AS day", "'A,1' AS tags")
    got = {r.day: r for r in history.audience_trend(rows).collect()}
    assert got["2026-05-04"].users == 22_500 and abs(got["2026-05-04"].week_users - 90_000) < 0.03 * 90_000


def test_new_records_update_stored_labels(spark, log, rows, scratch):
    day = "2026-05-07"
    is_new = [r.requestdate is not None and r.requestdate.startswith(day) for r in rows]

    def labels(chosen):
        return union_find_labels([(ids[0], i) for ids in map(device_ids, chosen) for i in ids])

    before, after = labels(r for r, new in zip(rows, is_new) if not new), labels(rows)
    stored = identity.identity_components(log.where(~log.requestdate.startswith(day)))
    updated = identity.update_labels(stored, log.where(log.requestdate.startswith(day))).checkpoint()
    assert_same_rows([tuple(r) for r in updated.collect()], [(i, before.get(i), after[i]) for i in after])
    again = identity.update_labels(updated.select("id", "component"), log.where(log.requestdate.startswith(day)))
    assert again.where("old_component IS NULL OR old_component != component").count() == 0


def test_update_job_starts_from_its_stored_labels(spark, odd, scratch):
    first = identity_jobs.identity_update_job(spark, odd, out_path=f"{scratch}/first")
    assert first.count() > 0
    assert identity_jobs.identity_update_job(spark, odd, labels_path=f"{scratch}/first", out_path=f"{scratch}/second").count() == 0
    everyone = identity_jobs.identity_components(spark, odd)
    assert_same_rows([tuple(r) for r in spark.read.parquet(f"{scratch}/second").select("id", "component").collect()], [tuple(r) for r in everyone.collect()])
