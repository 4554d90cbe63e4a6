"""Connected components and record linkage against a union-find on small graphs."""

from __future__ import annotations

import random

from adtrail.operators.components import _contracted, _minimums, _nearest, connected_components
from adtrail.operators.identity import identity_map, record_linkage
from adtrail.session import read_table


def union_find_labels(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for v in vertices:
        if v is not None:
            find(v)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _labels(df):
    return {r.id: r.component for r in df.collect()}


def test_random_graphs(spark):
    rng = random.Random(11)
    for n, m in ((30, 20), (200, 150), (500, 700)):
        edges = [(f"v{rng.randrange(n):04d}", f"v{rng.randrange(n):04d}") for _ in range(m)]
        df = spark.createDataFrame(edges, "src string, dst string")
        assert _labels(connected_components(df)) == union_find_labels(edges)


def test_long_chain_hub_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    hub = [(1000, 1000 + k) for k in range(1, 200)]
    odd = [(5000, 5000), (None, 7), (8, None), (2, 1), (1, 2), (1, 2)]
    edges = chain + hub + odd
    df = spark.createDataFrame(edges, "src long, dst long")
    vertices = spark.createDataFrame([(9999,), (0,)], "id long")
    expected = union_find_labels(edges, [9999, 0, 7, 8])
    assert _labels(connected_components(df, vertices)) == expected


def test_a_star_becomes_one_edge(spark):
    stars = [(f"m{s}", f"{'a' if k % 2 else 'z'}{s}-{k}") for s in range(3) for k in range(40)]
    pairs = spark.createDataFrame(stars, "a string, b string")
    edges = {(r.hi, r.lo) for r in _contracted(pairs, _nearest(pairs)).collect()}
    assert edges == {(f"m{s}", f"a{s}-1") for s in range(3)}
    assert _labels(connected_components(pairs, src="a", dst="b")) == union_find_labels(stars)


def test_only_vertices_with_larger_neighbours_pass_on_a_minimum(spark):
    edges = [(f"x{k}", "c") for k in range(30)] + [("c", "b")]
    found = _minimums(spark.createDataFrame(edges, "hi string, lo string")).collect()
    assert sorted((r.u, r.m) for r in found) == [("b", "b"), ("c", "b")]


def test_null_blank_alone_and_repeated_ends(spark):
    edges = [("b", "a"), ("a", "b"), ("b", "a"), ("c", "c"), (None, None), (None, "d"), ("e", None), ("", "f"), ("b", None)]
    df = spark.createDataFrame(edges, "src string, dst string")
    vertices = spark.createDataFrame([("a",), ("g",), ("g",), (None,)], "id string")
    got = connected_components(df, vertices).collect()
    assert sorted((r.id, r.component) for r in got) == [
        ("", ""), ("a", "a"), ("b", "a"), ("c", "c"), ("d", "d"), ("e", "e"), ("f", ""), ("g", "g")]
    none = connected_components(df.where("src = 'c'"))
    assert _labels(none) == {"c": "c"}


def _brute_linkage(rows):
    edges, records = [], []
    for record_id, ids in rows:
        records.append(("r", record_id))
        for i in ids or []:
            if i:
                edges.append((("r", record_id), ("i", i)))
    labels = union_find_labels(edges, records)
    # A person is labelled by its smallest record id.
    smallest = {}
    for (kind, value), root in labels.items():
        if kind == "r":
            smallest[root] = min(smallest.get(root, value), value)
    record_comp = {value: smallest[labels[(kind, value)]] for kind, value in labels if kind == "r"}
    id_comp = {value: smallest[labels[(kind, value)]] for kind, value in labels if kind == "i"}
    return record_comp, id_comp


def _check_linkage(spark, tables_dir):
    id_records = read_table(spark, tables_dir, "id_records")
    rows = [(r.record_id, r.ids) for r in id_records.collect()]
    record_comp, id_comp = _brute_linkage(rows)
    linkage = record_linkage(id_records)
    assert {r.record_id: r.component for r in linkage.collect()} == record_comp
    assert {r.id: r.component for r in identity_map(id_records).collect()} == id_comp


def test_record_linkage_matches_union_find(spark, sf001):
    _check_linkage(spark, sf001)


def test_record_linkage_on_odd_rows(spark, odd):
    _check_linkage(spark, odd)
