"""Earlier profile text, the per-person merge and the province/city counts."""

from __future__ import annotations

import json
import re
from collections import Counter

from adtrail.operators import identity
from adtrail.plans import identity as identity_jobs
from adtrail.plans import ingest
from adtrail.session import read_table

_TOKEN = re.compile(r"^\(([^,]+),([0-9]+)\)$")


def _parse(lines):
    out = []
    for line in lines:
        tokens = line.split(" ")
        for token in tokens[1:]:
            m = _TOKEN.match(token)
            if m and int(m.group(2)) <= 2 ** 31 - 1:
                out.append((tokens[0], m.group(1), int(m.group(2))))
    return out


def test_profile_lines_parse_and_merge(spark, odd):
    lines = [r.value for r in read_table(spark, odd, "profile_lines").collect()]
    expected = _parse(lines)
    got = [tuple(r) for r in ingest.profile_lines_parse(spark, odd).collect()]
    assert Counter(got) == Counter(expected)

    id_map = {r.id: r.component for r in identity.identity_map(read_table(spark, odd, "id_records")).collect()}
    merged = Counter()
    for user, tag, weight in expected:
        if user in id_map:
            merged[(id_map[user], tag)] += weight
    result = identity_jobs.profile_merge_job(spark, odd).collect()
    assert {(r.component, r.tag): r.weight for r in result} == {k: v for k, v in merged.items()}


def test_counts_and_text_form(spark, sf001):
    lines = [r.value for r in read_table(spark, sf001, "json_log_lines").collect()]
    counts = Counter()
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        if not isinstance(value, dict):
            counts[(None, None)] += 1
            continue

        def text(v):
            if v is None or isinstance(v, str):
                return v
            return json.dumps(v, ensure_ascii=False, separators=(",", ":"))

        counts[(text(value.get("provincename")), text(value.get("cityname")))] += 1
    got = {(r.provincename, r.cityname): r.ct for r in ingest.geo_counts_json(spark, sf001).collect()}
    assert got == dict(counts)
    text_lines = Counter(r.value for r in ingest.geo_counts_text(spark, sf001).collect())
    def as_text(v):
        return "null" if v is None else v

    assert text_lines == Counter(f"({as_text(p)},{as_text(c)},{n})" for (p, c), n in counts.items())
