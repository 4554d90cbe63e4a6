"""Personal data: the usual forms against plain patterns, the model on sentences it has not seen.

All addresses and numbers below are made up for these tests.
"""

from __future__ import annotations

import itertools
import random
import re
import time

import pytest

from adtrail.llm import personal_data

DOCS = "doc_id long, text string, spans int, n_ip string"
EVERY = {"email", "ip", "card", "phone", "other"}


def plain_luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(digits[::-1]):
        d = int(d) * (2 if k % 2 else 1)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(0, m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 16, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or plain_luhn(digits)):
                found.append((kind, m))
    return sorted((k, m.start(), m.end()) for k, m in found)


ODD = [None, "", " ", "@", "a@b", "a@b.c", "@a.b@c.d x@a.b@c.d", "x@a.b.@c.d", "𝒳é a.b+c@d-e.f.g, ü@x.de", "1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1 1.2.3", "1.2.3.4@5.6",
       "4111 1111 1111 1111 4111-1111-1111-1111", "4111111111111112", "+1 (555) 010-0199. +1", "++49 30 1234567-", "+123456 7", "+1" + "2" * 30, "mail\n" * 1000 + "a@b.c"]


def test_usual_forms_match_plain_patterns(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("ab@..@ 0123456789+-()%é") for _ in range(rng.randrange(80))) for _ in range(3000)]
    texts += ["".join(rng.choice(["4111", "1111", " ", "-", "+1", "@", "a.b", "25", ".", "5"]) for _ in range(12)) for _ in range(2000)]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in personal_data.scan(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        assert got[i].base_spans == ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in want), text
        assert [got[i][f"n_{kind}"] for kind in personal_data.KINDS] == [sum(s[0] == k for s in want) for k in range(4)]
        assert set(got[i].base_spans.split(",")) <= set(got[i].spans.split(",")) or not want
    assert personal_data.scan(rows.limit(0)).count() == 0


def test_model_finds_unseen_spans():
    model, rng = personal_data.trained(), random.Random(2024)
    right = found = wanted = 0
    for text, spans in (personal_data.sentence(rng) for _ in range(1000)):
        got = set(model.best(personal_data.Tokens(text)))
        right, found, wanted = right + len(got & set(spans)), found + len(got), wanted + len(spans)
    assert right > 0.97 * found and right > 0.97 * wanted and wanted > 500


@pytest.mark.parametrize(("text", "spans"), [
    ("Call 555-010-4567 now", ["phone:5:17"]),
    ("write to anna [at] mail [dot] example [dot] com today", ["email:9:47"]),
    ("Visa 4111.1111.1111.1111.", ["card:5:24"]),
    ("On 2024-01-02 at 10:30:15 we sold 1,200 of 4500 for 12.50", []),
    ("isbn 978-3-16-148410-0, version 10.2.3.4567", []),
])
def test_model_on_sentences_of_other_words(text, spans):
    known, more = personal_data.find(text, EVERY, personal_data.trained())
    assert not known and [f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in more] == spans


def test_best_choice_of_spans_matches_trying_all():
    model, rng = personal_data.trained(), random.Random(5)
    for _ in range(60):
        tokens = personal_data.Tokens(personal_data.sentence(rng)[0])
        scores = model.weights[model.coded(tokens.features())].sum(1)
        good = [(int(a), int(b), float(s.max())) for a, b, s in zip(tokens.first, tokens.last, scores) if s.max() > 0]
        best = max(sum(s for *_, s in chosen) for n in range(min(5, len(good)) + 1) for chosen in itertools.combinations(good, n)
                   if all(b < c or d < a for (a, b, _), (c, d, _) in itertools.combinations(chosen, 2)))
        place = {(int(tokens.at[a]), int(tokens.at[b])): s for a, b, s in good}
        assert abs(sum(place[a, b] for _, a, b in model.best(tokens)) - best) < 1e-9


def test_long_texts_take_time_in_proportion():
    model = personal_data.trained()
    for piece in ("1 2 3 4 ", "a.b.c", "@a", "+1 5", "12345.", "anna@x.org "):
        times = []
        for size in (20_000, 80_000):
            start = time.perf_counter()
            personal_data.find(piece * (size // len(piece)), EVERY, model)
            times.append(time.perf_counter() - start)
        assert times[1] < 10 * times[0] + 0.5, piece
