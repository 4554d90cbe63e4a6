"""Packing and mixing: exact round trips, capacities and target weights."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adtrail.llm import mixing, packing

DOCS = "doc_id long, text string, source string, length int, passes int"


def test_pieces_tile_documents_and_fill_sequences(spark):
    texts = ["One's two", None, "", "¿Qué? ΑΣ Σ", "tok " * 9000, "a<|endoftext|>b", "é ́x", "x y　z"] + [
        f"word {i} " * (i % 40) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "s", 1, 1) for i, t in enumerate(texts)], DOCS)
    out = packing.pack(docs).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 4096)))
        for r in own:
            assert r.start == r.piece * 4096
            assert r.length == len(ids[r.start: r.start + 4096])
            assert r.ids_crc32 == zlib.crc32(ids[r.start: r.start + 4096].tobytes())
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert len(by_sequence) == -(-sum(r.length for r in out) // 4096)
    assert packing.pack(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    rng = np.random.default_rng(1)
    counts = Counter(rng.integers(1, 101, 3000).tolist())
    plan = packing.best_fit(counts, 100, max_docs=4, max_cost=5000, weights=(1, 1, 1), rule=rule)
    bins = defaultdict(list)
    for length, n in counts.items():
        for rank in range(n):
            k = max(k for k in range(len(plan.rank)) if plan.length[k] == length and plan.rank[k] <= rank)
            nth = rank - plan.rank[k]
            bins[plan.sequence[k] + nth // plan.per[k]].append((plan.offset[k] + nth % plan.per[k] * length, length))
    assert set(bins) == set(range(plan.sequences))
    for own in bins.values():
        # A piece of over 70 tokens costs more than the limit, and stands alone.
        assert len(own) <= 4 and (sum(n * n for _, n in own) <= 5000 or len(own) == 1)
        assert [o for o, _ in sorted(own)] == np.cumsum([0] + [n for _, n in sorted(own)])[:-1].tolist()
        assert sum(n for _, n in own) <= 100


def sources(spark, sizes):
    data = [(i, "w " * (3 + i % 5), source, 1, 1) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(data, DOCS)


def test_mixing_meets_the_repetition_limit_and_drops_nothing(spark):
    docs = sources(spark, {"big": 4000, "mid": 1000, None: 500})
    drawn = mixing.draw(docs, max_repeats=2.0).collect()
    assert len(drawn) == 5500 and min(r.passes for r in drawn) == 1 and max(r.passes for r in drawn) == 2
    used, weight = Counter(), {}
    for r in drawn:
        used[r.source] += r.passes * r.n_tokens
        weight[r.source] = r.weight
    total = sum(used.values())
    assert math.isclose(sum(weight.values()), 1)
    for source, n in used.items():
        assert abs(n / total - weight[source]) < 0.002
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.passes for r in drawn)
    order = mixing.schedule(mixing.draw(docs)).select("epoch", "doc_id")
    assert order.count() == order.distinct().count() == mixed.count()


def test_mixing_meets_the_target_entropy_and_budget(spark):
    docs = sources(spark, {"big": 3000, "mid": 300, "low": 30})
    drawn = mixing.draw(docs, target_entropy=1.0, budget=9000.0).collect()
    weight = {r.source: r.weight for r in drawn}
    assert abs(-sum(w * math.log(w) for w in weight.values()) - 1.0) < 1e-4
    assert abs(sum(r.passes * r.n_tokens for r in drawn) - 9000) < 30
    assert min(r.passes for r in drawn) == 0 and max(r.passes for r in drawn) > 5


def test_mixing_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, "a", 1, 1), (1, "x y", "a", 1, 1), (None, "z", None, 1, 1), (3, "", "b", 1, 1)], DOCS)
    assert mixing.mix(odd).count() >= 4
    assert mixing.mix(odd.limit(0)).count() == 0
    assert mixing.mix(odd.where("text IS NULL")).count() == 1
