"""Geocoder response parsing against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from adtrail.operators import poi
from adtrail.session import read_table

from compare import assert_same_rows


def _obj(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _succeeded(body) -> bool:
    status = body.get("status")
    if isinstance(status, bool) or status is None:
        return False
    if isinstance(status, (int, float)):
        return int(status) != 0
    if isinstance(status, str):
        try:
            return int(float(status)) != 0
        except ValueError:
            return False
    return False


def _parts(text, seps=","):
    for sep in seps[1:]:
        text = text.replace(sep, seps[0])
    return [p for p in text.split(seps[0]) if p != ""]


def _areas(text):
    body = _obj(text)
    if body is None or not _succeeded(body):
        return []
    reg = body.get("regeocode")
    if not isinstance(reg, dict) or not reg:
        return []
    comp = reg.get("addressComponent")
    if not isinstance(comp, dict) or not comp:
        return []
    areas = comp.get("businessAreas")
    if not isinstance(areas, list):
        return []
    out = []
    for a in areas:
        if isinstance(a, dict) and isinstance(a.get("name"), str):
            out.extend(_parts(a["name"]))
    return out


def _pois(text):
    body = _obj(text)
    if body is None or not _succeeded(body):
        return []
    reg = body.get("regeocode")
    if not isinstance(reg, dict) or not reg or not isinstance(reg.get("pois"), list):
        return []
    return [(p.get("businessarea") if isinstance(p.get("businessarea"), str) else None,
             p.get("type") if isinstance(p.get("type"), str) else None)
            for p in reg["pois"] if isinstance(p, dict)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_geocoder_queries_match_python(spark, request, tables):
    responses = read_table(spark, request.getfixturevalue(tables), "geo_responses")
    rows = responses.collect()
    assert_same_rows([(r.long, r.lat, tuple(r.areas)) for r in poi.geocode_areas(responses).collect()],
                     [(r.long, r.lat, tuple(_areas(r.body))) for r in rows])
    expected_pois = [(r.long, r.lat, a, t) for r in rows for a, t in _pois(r.body)]
    assert_same_rows([tuple(r) for r in poi.poi_rows(responses).collect()], expected_pois)
    area_counts = Counter(part for _, _, a, _ in expected_pois if a is not None for part in _parts(a))
    assert {r.area: r.ct for r in poi.poi_area_counts(responses).collect()} == dict(area_counts)
    type_counts = Counter("BT" + part for _, _, _, t in expected_pois if t is not None for part in _parts(t, ";,"))
    assert {r.tag: r.ct for r in poi.poi_type_counts(responses).collect()} == dict(type_counts)
