"""Ranked search and the comparison of sources against plain-Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from adtrail.llm import lexical_search, source_divergence
from adtrail.llm.common import read

DOCS = "doc_id long, text string, lang string, source string, rank int, part string, term string"
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def frame(spark, rows):
    """Documents (doc_id, text, lang, source) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCS)


def plain_comparison(rows, min_docs: int, top: int) -> set:
    counts, groups, holding = defaultdict(Counter), set(), defaultdict(Counter)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(CAPITALS) for t in LETTERS.findall(text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    found = set()
    for lang, source in groups:
        kept = [t for t, n in holding[lang].items() if n >= min_docs]
        sources = [s for g, s in groups if g == lang]

        def share(count, total):
            return 1 + 10 ** 9 * (count + 5) // (total + 5 * len(kept))

        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        pairs = sorted((-sum(abs(share(counts[lang, source][t], total[source]) - share(counts[lang, s][t], total[s])) for t in kept), s.encode(), s)
                       for s in sources if s != source)
        found |= {(lang, source, "pair", s, -v, k + 1) for k, (v, _, s) in enumerate(pairs)}
        terms = []
        for t in kept:
            more = share(counts[lang, source][t], total[source]) - share(sum(counts[lang, s][t] for s in sources), sum(total.values()))
            if counts[lang, source][t] and more > 0:
                terms.append((-more, t.encode(), t))
        found |= {(lang, source, "term", t, -v, k + 1) for k, (v, _, t) in enumerate(sorted(terms)[:top])}
    return found


def corpus(seed: int, size: int):
    rng = random.Random(seed)
    words = ["the", "The", "é𝒳", "x1y", "don't", "ß", " "] + [f"{a}{b}" for a in "abcdefgh" for b in "xyzäö"]
    rows = [(i, " ".join(rng.choice(words[: rng.choice([8, 20, 47])]) for _ in range(rng.randrange(60))), rng.choice(["en", "en", "fr", None, ""]),
             rng.choice(["s1", "s1", "s2", "S3", "é", None])) for i in range(size)]
    return rows + [rows[0], rows[0], (size, None, "en", "only null"), (size + 1, "", "xx", "a"), (size + 2, " 12 \n", "xx", "b"), (size + 3, "the " * 50_000, "en", "s1")]


@pytest.mark.parametrize(("min_docs", "range_rows"), [(30, 400_000), (3, 50)])
def test_sources_match_plain_python(spark, monkeypatch, min_docs, range_rows):
    monkeypatch.setattr(source_divergence, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(source_divergence, "RANGE_CELLS", range_rows)
    rows = corpus(5, 400)
    got = [tuple(r) for r in source_divergence.compare(frame(spark, rows), min_docs, 10).collect()]
    want = plain_comparison(rows, min_docs, 10)
    assert len(got) == len(want) and set(got) == want
    assert {r[2] for r in got} == {"pair", "term"} and ("xx", "a", "pair", "b", 0, 1) in want


def test_sources_of_an_empty_table(spark):
    assert source_divergence.compare(frame(spark, []), 2).count() == 0


def test_merged_runs_give_the_sum_over_all_terms():
    rng = source_divergence.np.random.default_rng(3)
    columns = rng.poisson(0.3, (5, 1000)) * rng.integers(1, 10 ** 12, 1000)
    totals = columns.sum(1)
    for a, b, found in source_divergence.differences(columns, totals, 1000):
        p, q = ([1 + 10 ** 9 * (int(c) + 5) // (int(totals[k]) + 5000) for c in columns[k]] for k in (a, b))
        assert found == sum(abs(x - y) for x, y in zip(p, q))


def plain_search(rows, queries, top: int) -> set:
    terms = [(i, Counter(t.translate(CAPITALS) for t in TERMS.findall(text or ""))) for i, text, *_ in rows]
    sizes = [sum(c.values()) for _, c in terms]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in terms for t in c)
    found = set()
    for item, text in queries:
        asked = {t.translate(CAPITALS) for t in TERMS.findall(text or "")}
        ranked = []
        for (i, c), n in zip(terms, sizes):
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) *
                        (10 ** 9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * n_docs // n_terms))) for t in asked if c[t])
            if score > 0:
                ranked.append((-score, i))
        found |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(ranked)[:top])}
    return found


@pytest.mark.parametrize(("top", "query_set"), [(50, 8_000_000), (3, 300)])
def test_search_matches_plain_python(spark, monkeypatch, top, query_set):
    monkeypatch.setattr(lexical_search, "QUERY_SET", query_set)
    rows = corpus(8, 500)
    rng = random.Random(1)
    queries = [(k, " ".join(rng.choice(rows)[1].split()[:30] if rng.random() < 0.8 else ["The", "zz", "x1y"])) for k in range(40)]
    queries += [(100, None), (101, ""), (102, "?!"), (103, "unknown")]
    got = [tuple(r) for r in lexical_search.search(frame(spark, rows), spark.createDataFrame(queries, "item_id long, text string"), top).collect()]
    want = plain_search(rows, queries, top)
    assert len(got) == len(want) and set(got) == want


def test_search_of_real_passages(spark, sf001):
    docs, asked = read(spark, sf001, "documents"), read(spark, sf001, "benchmark")
    got = {tuple(r) for r in lexical_search.search(docs, asked).collect()}
    assert got == plain_search([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in asked.select("item_id", "text").collect()], 50)


def test_search_with_nothing_to_find(spark):
    asked = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(frame(spark, []), asked).count() == 0
    assert lexical_search.search(frame(spark, corpus(1, 9)), asked.limit(0)).count() == 0
    nameless = frame(spark, [(None, "the cat", "en", "a"), (4, "a dog", "en", "a"), (5, "a cat", "en", "a")])
    assert [r.doc_id for r in lexical_search.search(nameless, asked).collect()] == [None]


def test_no_new_accumulators_once_the_rest_cannot_matter():
    np = lexical_search.np
    rare, common = np.arange(10), np.arange(100_000)
    lists = [(9000, rare, np.full(10, 500), 500), (10, common, np.full(100_000, 400), 400)]
    found, scores = lexical_search.best(lists, 100_000, 10, 0)
    assert found.tolist() == rare.tolist() and set(scores.tolist()) == {9000 * 500 + 10 * 400}
