"""Quality counts, secret scans and language-model scores against plain-Python versions."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pytest

from adtrail.llm import lm_scoring, quality_rules, secret_scan
from adtrail.llm.common import read

DOCS = "doc_id long, text string, words int, n_words int, base_failed string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


ODD = [None, "", " \n\t", "a", "a b", "a b c a b c", "x x x x x", "a\x0bb\x85c d", "𝒳 # | <b> 𝒳𝒴\n𝒳𝒴 \n𝒳𝒴 ", "same line\nsame line\n\n\nsame line ", "w " * 30_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 1, "x") for i, t in enumerate(texts)], DOCS)


def test_quality_counts_match_plain_python(spark, sf001):
    texts = ODD + [r.text for r in read(spark, sf001, "documents").where("doc_id < 300").select("text").collect()]
    got = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text), text and text[:60]
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(frame(spark, texts).limit(0)).count() == 0


def test_quality_keeps_good_documents_and_rejects_most_bad_ones(spark, sf001):
    judged = quality_rules.judge(read(spark, sf001, "documents")).join(read(spark, sf001, "labels"), "doc_id").where("NOT base_failed")
    share = {r.quality: r.kept for r in judged.selectExpr("quality", "int(kept) AS kept").groupBy("quality").avg("kept")
             .withColumnRenamed("avg(kept)", "kept").collect()}
    assert share[1] > 0.99 and share[0] < 0.3


def test_rules_are_ordered_by_rejections_for_their_cost(spark):
    F = quality_rules.F
    slow = F.length(F.regexp_replace(F.repeat("text", 200), "(a|b)+", "")) >= 0
    rules = [quality_rules.Rule("never", F.col("n_words") < 0), quality_rules.Rule("slow", slow), quality_rules.Rule("quick", F.col("n_words") >= 0)]
    sample = quality_rules.base_counts(frame(spark, ["a b " * 200] * 300)).checkpoint()
    assert [r.name for r in quality_rules.order_rules(sample, rules)] == ["quick", "slow", "never"]


def test_a_slow_rule_moves_back_on_a_small_sample(spark):
    """The slow rule rejects twice as many documents, but takes far more than twice as long."""
    F = quality_rules.F
    slow = F.length(F.regexp_replace(F.repeat("text", 4), "(a|b)+", "")) >= 0
    rules = [quality_rules.Rule("slow", slow), quality_rules.Rule("quick", F.col("doc_id") % 2 == 0)]
    sample = quality_rules.base_counts(frame(spark, ["a b " * 200] * 200)).checkpoint()
    assert [r.name for r in quality_rules.order_rules(sample, rules)] == ["quick", "slow"]


# All credentials below are made up for these tests.
def test_known_formats_match_plain_python(spark):
    texts = [None, "", "password: hunter22 API-key", 'Token = "abc" secret=abcdefg.h', "api_key='k-1_2' apikey:: x", "PASSWD=" + "x" * 9,
             "AKIA" + "A1" * 8 + " AKIASHORT xAKIA" + "Z" * 40, "0123456789abcdef01234567 0123456789abcdef0123456",
             "é𝒳 token = \"" + "0123456789abcdef" * 3 + "\"", "ſecret=abcdefgh toKen:abcdefgh", "token=token=abcdef"]
    got = {r.doc_id: r for r in secret_scan.scan(frame(spark, texts)).collect()}
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        want = ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert got[i].base_spans == want
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))
    assert sum(r.n_assign for r in got.values()) > 5 and sum(r.n_access for r in got.values()) == 2


def test_random_strings_are_told_from_words(spark):
    rng = random.Random(4)
    letters = secret_scan.ALPHABETS["base64url"]
    keys = ["".join(rng.choice(letters) for _ in range(44)) for _ in range(200)]
    names = ["_".join(rng.choice(["customer", "order", "report", "total", "value", "index", "config"]) for _ in range(6)) for _ in range(200)]
    got = {r.doc_id: r.spans for r in secret_scan.scan(frame(spark, [f"see {x} here" for x in keys + names])).collect()}
    assert sum("random:4:48" in got[i] for i in range(200)) >= 190
    assert sum("random" in got[i] for i in range(200, 400)) <= 4


def test_random_strings_are_found_in_addresses(spark):
    rng = random.Random(6)

    def key(alphabet: str, signs: str) -> str:
        return signs.join("".join(rng.choice(secret_scan.ALPHABETS[alphabet]) for _ in range(21)) for _ in range(2))

    texts = [f"https://a.example.com/reset/{key('base64url', '-')} now" for _ in range(100)]
    texts += [f"see user-key_{key('base64', '/')} now" for _ in range(100)]
    texts += [f"https://a.example.com/{'-'.join(rng.choice(['customer', 'order', 'report', 'total', 'value']) for _ in range(8))}/index_page" for _ in range(200)]
    got = {r.doc_id: r.spans for r in secret_scan.scan(frame(spark, texts)).collect()}
    assert sum(f"random:28:{len(texts[i]) - 4}" in got[i] for i in range(100)) >= 90
    assert sum(f"random:13:{len(texts[i]) - 4}" in got[i] for i in range(100, 200)) >= 90
    assert sum("random" in got[i] for i in range(200, 400)) <= 4


def test_a_long_text_of_keys_takes_time_in_proportion():
    rng = random.Random(2)
    for letters in ("0123456789abcdef", secret_scan.ALPHABETS["base64url"] + "+/"):
        times = []
        for size in (2000, 8000):
            text = " ".join("".join(rng.choice(letters) for _ in range(32)) for _ in range(size))
            start = time.perf_counter()
            secret_scan.find(text, {"hex", "random"})
            times.append(time.perf_counter() - start)
        assert times[1] < 8 * times[0] + 0.2


@pytest.mark.parametrize("repeat", [1, 40])
def test_scores_match_plain_python(spark, repeat):
    rng = random.Random(9)
    words = ["the"] * 30 + [f"w{i}" for i in range(80)]
    texts = [None, "", "  ", "alone"] + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(60)] * repeat
    got = {r.doc_id: r for r in lm_scoring.score(frame(spark, texts)).collect()}
    split = [["<s>", *(t or "").split()] for t in texts]
    one = Counter(w for s in split for w in s[1:])
    one["<s>"] = sum(len(s) > 1 for s in split)
    pair = Counter(p for s in split for p in zip(s, s[1:]))
    total = sum(one.values()) - one["<s>"]
    for i, s in enumerate(split):
        score = sum(math.log(pair[v, w] / one[v]) if pair[v, w] > 1
                    else math.log(0.4 * one[w] / total) for v, w in zip(s, s[1:]))
        assert math.isclose(got[i].log_score, score, abs_tol=1e-6), (i, s)
        assert got[i].n_words == len(s) - 1
        assert got[i].n_backed_off == sum(pair[p] < 2 for p in zip(s, s[1:]))
    assert len(got) == len(texts) and got[0].mean_log_score is None


@pytest.mark.parametrize("texts", [[None, ""], [" "], ["only rare words here"], ["the end"] * 3 + [None] * 5, [f"a{i} b{i} c{i}" for i in range(2000)]])
def test_scores_of_texts_without_frequent_pairs(spark, texts):
    got = lm_scoring.score(frame(spark, texts).repartition(7)).collect()
    assert sorted((r.doc_id, r.n_words) for r in got) == [(i, len((t or "").split())) for i, t in enumerate(texts)]


def test_unrelated_texts_do_not_change_the_count_of_a_word(spark):
    texts = ["foo bar"] * 4 + ["x foo"] * 4

    def chance(more: list[str]) -> float:
        r = next(r for r in lm_scoring.score(frame(spark, texts + more)).collect() if r.doc_id == 0)
        # The first word follows the start of a text in 4 of all texts.
        return r.log_score - math.log(4 / (8 + len(more)))

    assert math.isclose(chance([]), math.log(0.5)) and math.isclose(chance([f"a{i} b{i} c{i}" for i in range(3000)]), math.log(0.5))


def test_a_frequent_pair_does_not_fill_one_partition(spark, monkeypatch):
    rng = random.Random(3)
    texts = ["of the " * 50 + " ".join(f"w{rng.randrange(3000)}" for _ in range(100)) for _ in range(300)]
    sizes, plain = [], lm_scoring._pairs

    def measured(*args):
        pairs = plain(*args)
        sizes.extend(r.n for r in pairs.groupBy("part").agg(lm_scoring.F.expr("sum(length(second)) / 8 AS n")).collect())
        return pairs

    monkeypatch.setattr(lm_scoring, "_pairs", measured)
    monkeypatch.setattr(lm_scoring, "PARTITION_PAIRS", 2000)
    got = lm_scoring.score(frame(spark, texts)).collect()
    assert max(sizes) < 4000 and all(r.n_words == 200 for r in got)
