"""Profile laws: weights add up, the text form reads back, and a day's upsert is repeatable."""

from __future__ import annotations

from collections import Counter

from adtrail.operators import profiles
from adtrail.plans import tagging
from adtrail.session import read_table


def test_weights_add_up_and_text_form_matches(spark, odd):
    tags = tagging.record_tags(spark, odd)
    summed = tagging.user_profiles(spark, odd)
    rows = summed.collect()
    assert sum(r.weight for r in rows) == tags.count()
    assert len(rows) == len({(r.user_id, r.tag) for r in rows})
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append((r.tag, r.weight))
    # Python orders strings by code point, as the text form requires.
    expected = {u: ",".join(f"{t},{w}" for t, w in sorted(pairs)) for u, pairs in per_user.items()}
    assert {r.user_id: r.tags for r in profiles.profile_serialize(summed).collect()} == expected


def test_daily_upsert_keeps_other_rows_and_repeats(spark, odd, scratch):
    day = "2026-05-01"
    store = f"{scratch}/store"
    first = {(r.user_id, r.day): r.tags for r in tagging.daily_profile_job(spark, odd, day, store).collect()}
    history = read_table(spark, odd, "profile_history").collect()
    produced = {r.user_id: r.tags for r in tagging.profile_serialize(spark, odd).collect()}
    expected = {(r.user_id, r.day): r.tags for r in history if not (r.day == day and r.user_id in produced)}
    expected.update({(u, day): t for u, t in produced.items()})
    assert first == expected
    again = tagging.daily_profile_job(spark, odd, day, store).collect()
    assert Counter((r.user_id, r.day, r.tags) for r in again) == Counter(
        (u, d, t) for (u, d), t in first.items())
