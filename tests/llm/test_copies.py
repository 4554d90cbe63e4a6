"""Exact and near copies against plain-Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from adtrail.llm import exact_dedup, simhash

DOCS = "doc_id long, text string, source string, norm string, key_doc_id int"


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def rows(texts):
    return [(i, t, "a", "x", 1) for i, t in enumerate(texts)]


LONG = "many words that go on " * 3000
TEXTS = ["a b", "a  b", " a b", None, "", " \t\n", "  ", "a b", "A b", "a b", LONG, LONG, "ß\x85é", "a\x0bb"] + ["copy"] * 300 + [
    f"row {i} of many" for i in range(50)]


@pytest.mark.parametrize("parts", [1, 13])
def test_exact_groups_match_plain_python(spark, parts):
    docs = spark.createDataFrame(rows(TEXTS), DOCS).repartition(parts, "doc_id")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a group of copies spans partitions
    try:
        got = {r.doc_id: r for r in exact_dedup.content_groups(docs).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert len(got) == len(TEXTS)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (ids[0], len(ids), i == ids[0])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_drop_copies_keeps_one_row_each_and_all_columns(spark):
    data = [(1, "x y", "s", "n", 0), (1, "x y", "s", "n", 0), (1, "z", "s", "n", 0), (None, "q", None, None, None), (7, "x  y", "s", "n", 0)]
    out = exact_dedup.drop_copies(spark.createDataFrame(data, DOCS))
    assert out.columns == ["doc_id", "text", "source", "norm", "key_doc_id"]
    assert sorted((str(r.doc_id), r.text) for r in out.collect()) == [("1", "x y"), ("1", "z"), ("None", "q")]
    assert exact_dedup.drop_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprint_matches_plain_python():
    for text in [*TEXTS[:14], "One", "one TWO", "ÀB c D e", "x " * 200 + "y", "the quick brown fox jumps over the lazy dog"]:
        assert simhash.fingerprint(text) == plain_print(text), text and text[:40]


def test_near_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(list("abcdefghijklmnop"), 60)) for _ in range(120)]
    texts = base + [b + " end" for b in base] + [b.replace("a", "q", 1) for b in base] + ["same text here"] * 40 + [None, "", "  "]
    docs = spark.createDataFrame(rows(texts), DOCS)
    got = {r.doc_id: r for r in simhash.near_groups(docs).collect()}
    prints = np.array([plain_print(t) for t in texts], np.uint64)
    group = np.arange(len(texts))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    while True:
        least = np.where(near, group[None, :], len(texts)).min(axis=1)
        if (least == group).all():
            break
        group = least
    assert len(set(group)) < len(set(prints))  # some different fingerprints are linked
    assert [got[i].component_id for i in range(len(texts))] == group.tolist()
    kept = simhash.drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.tolist()))
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_unrelated_texts_with_one_id_stay(spark):
    rng = np.random.default_rng(8)
    one, two = (" ".join(rng.choice(list("abcdefghijklmnop"), 80)) for _ in range(2))
    docs = spark.createDataFrame([(i, t, "a", "x", 1) for i, t in [(0, one), (0, two), (2, two + " end"), (5, one)]], DOCS)
    assert sorted((r.doc_id, r.text) for r in simhash.drop_near_copies(docs).collect()) == sorted([(0, one), (0, two)])


def test_tree_search_meets_every_near_pair():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (3, 3000)).astype(np.uint64))
    points = np.unique(np.concatenate([points, points ^ flips[0] ^ flips[1] ^ flips[2], points ^ flips[0]]))
    met = set()
    for half in range(2):
        own = (points >> np.uint64(32 * half)).astype(np.uint32)
        nodes = simhash.build_tree(own[::7], 40)
        assert len(nodes) > 20
        where, leaf = simhash.route(nodes, own, 1)
        for k in np.unique(leaf):
            inside = np.sort(where[leaf == k])
            a, b = np.nonzero(np.triu(np.bitwise_count(points[inside][:, None] ^ points[inside][None, :]) <= 3, 1))
            met |= set(zip(inside[a].tolist(), inside[b].tolist()))
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3, 1))
    assert met == set(zip(a.tolist(), b.tolist()))


def test_large_leaves_are_split_by_trees_of_their_own(spark):
    """With a sample for two leaves, leaves stay small and every near pair still meets in one."""
    rng = np.random.default_rng(11)
    points = rng.integers(0, 2 ** 63, 6000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 6000)).astype(np.uint64)
    points = np.unique(np.concatenate([points, points ^ flips[0] ^ flips[1] ^ flips[2]]))
    prints = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fp long")
    found = simhash.in_leaves(prints, 3, leaf_size=200, sample_most=48, split_rows=1000).toPandas()
    sizes = found.groupby(["tree", "leaf"]).size()
    assert sizes.max() < 1000 and len(sizes) > 60
    near = {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3, 1)))}
    at = {int(p): k for k, p in enumerate(points.view(np.int64))}
    met = set()
    for _, own in found.groupby(["tree", "leaf"]):
        inside = np.sort([at[p] for p in own.fp])
        a, b = np.nonzero(np.triu(np.bitwise_count(points[inside][:, None] ^ points[inside][None, :]) <= 3, 1))
        met |= set(zip(inside[a].tolist(), inside[b].tolist()))
    assert len(near) > 5000 and met == near
