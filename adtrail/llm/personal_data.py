"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Plain patterns find the usual forms. Other forms, such as ``anna [at] example [dot] org``, phone
numbers without a country code or card numbers in unusual groups, are found by a semi-Markov
conditional random field. It scores whole spans, not single words: a candidate's features
describe its shape, its digits, its check digit, what stands around it and whether it cuts a
longer number. Candidates hold at most ``MOST_TOKENS`` tokens. Dynamic programming over the
text then chooses the boundaries and kinds that together have the highest score, where no two
spans touch. Spans of the plain patterns are fixed beforehand.

The model is trained when the job starts, by the likelihood of sentences that :func:`sentence` makes up by rule:
spans of each kind in many forms, and numbers that are no personal data (dates, times, versions, order numbers, cards with a wrong check digit).
It does not depend on the corpus, so a document always gets the same result.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

KINDS = ["email", "ip", "card", "phone"]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What a text must hold for a pattern, or for the model, to have a chance.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9]([ -]?[0-9]){15}", "phone": r"\+[0-9]",
         "other": r"[0-9]([ ()./-]{0,3}[0-9]){6}|(?i:[(\[]at[)\]]|\sdot\s)|[0-9A-Fa-f]?:[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]"}

SIGN = re.compile(HINTS["other"])

# An at-sign or a dot may be written out, which makes it one token with its brackets and spaces.
TOKEN = re.compile(r"(?P<at>@|\s?[(\[]at[)\]]\s?|\sat\s(?=[\w-]+\sdot\s))|(?P<dot>\s?[(\[]dot[)\]]\s?|\sdot\s)|(?P<word>[^\W_]+)|.", re.S | re.I)
INNER = set(" ()./-+_%:")
MOST_TOKENS = 15
MOST_CHARACTERS = 64
FEATURES = 12
SENTENCES = 2000
PASSES = 3


def passes_luhn(digits: str) -> bool:
    """True when the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def known_spans(text: str, kinds: set[str]) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of the usual forms."""
    spans = []
    if "email" in kinds:
        free = 0
        for m in DOMAIN.finditer(text):
            # The part before the sign is the longest that holds no earlier address or sign.
            start = free + len(text[free: m.start()].rstrip(LOCAL))
            free = m.start() + 1
            if start < m.start():
                spans.append((0, start, m.end()))
                free = m.end()
    if "ip" in kinds:
        spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
    if "card" in kinds:
        spans += [(2, m.start(), m.end()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "phone" in kinds:
        spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


@lru_cache(maxsize=100_000)
def _of_shape(shape: str, tokens: int) -> tuple[str, ...]:
    """The features that depend only on a span's shape: its signs and the lengths of its numbers."""
    coarse = re.sub("[0-9]+", "9", shape)
    return ("", f"shape {shape}", f"coarse {coarse}", f"groups {coarse.count('9')} {tokens}", f"signs {''.join(sorted(set(shape) & INNER))}",
            f"colons {min(8, shape.count(':'))} {'::' in shape} {'@' in shape}")


class Tokens:
    """The tokens of a text, and the spans of them that may be personal data."""

    def __init__(self, text: str, fixed: list[tuple[int, int, int]] = ()):
        found = [(m.start(), m.lastgroup, m[0]) for m in TOKEN.finditer(text)]
        self.text, self.words = text, [w for _, _, w in found]
        self.at = np.array([a for a, _, _ in found] + [len(text)])
        kinds = [k for _, k, _ in found]
        word = np.array([k == "word" for k in kinds], bool)
        number = np.array([w.isascii() and w.isdigit() for w in self.words], bool)
        outer = np.array([k is None and w not in INNER for k, w in zip(kinds, self.words)], bool)
        for _, a, b in fixed:
            outer[max(0, np.searchsorted(self.at, a, "right") - 1): np.searchsorted(self.at, b)] = True

        def upto(values) -> np.ndarray:
            return np.concatenate([[0], np.cumsum(np.asarray(values, np.int64))])

        sums = {"digits": upto(np.where(number, np.diff(self.at), 0)), "words": upto(word & ~number), "outer": upto(outer),
                "at": upto([k == "at" for k in kinds]), "dots": upto([k == "dot" or w == "." for k, w in zip(kinds, self.words)]),
                "colons": upto([w == ":" for w in self.words]), "spaces": upto([w == " " for w in self.words]),
                "not hex": upto([k == "word" and re.fullmatch("[0-9A-Fa-f]{1,4}", w) is None for k, w in zip(kinds, self.words)])}
        self.digits = sums["digits"]
        opens = word | np.array([w in "+(:" for w in self.words], bool)
        closes = word | np.array([w == ":" for w in self.words], bool)
        first, last = [], []
        for n in range(1, min(MOST_TOKENS, len(self.words)) + 1):
            held = {k: v[n:] - v[:-n] for k, v in sums.items()}
            numeric = (held["words"] == 0) & (held["digits"] >= 7) & (held["digits"] <= 19) & (held["colons"] + held["at"] == 0)
            address = (held["at"] == 1) & (held["dots"] >= 1) & (held["spaces"] + held["colons"] == 0)
            groups = (held["colons"] >= 2) & (held["not hex"] + held["at"] + held["spaces"] + held["dots"] == 0)
            fits = (held["outer"] == 0) & opens[: len(opens) - n + 1] & closes[n - 1:] & (self.at[n:] - self.at[:-n] <= MOST_CHARACTERS)
            own = np.flatnonzero(fits & (numeric | address | groups))
            first.append(own)
            last.append(own + n)
        self.first, self.last = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (first, last))

    def _side(self, k: int, step: int) -> str:
        """What kind of token stands at ``k``, and whether a number goes on beyond it."""
        if not 0 <= k < len(self.words):
            return "edge"
        own, beyond = self.words[k], self.words[k + step] if 0 <= k + step < len(self.words) else ""
        kind = "9" if own[0].isdigit() else "a" if own.isalnum() else own if own in INNER else "s" if own.isspace() else "."
        return kind + "9" * beyond[:1].isdigit()

    def features(self) -> list[tuple[str, ...]]:
        """``FEATURES`` values for each candidate span, each about the span as a whole."""
        shapes = [str(min(len(w), 9)) if w.isascii() and w.isdigit() else re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", w)) for w in self.words]
        sides: dict[tuple[int, int], str] = {}
        out = []
        for a, b in zip(self.first.tolist(), self.last.tolist()):
            parts = self.words[a:b]
            shape = _of_shape("".join(shapes[a:b]), len(parts))
            n = int(self.digits[b] - self.digits[a])
            for k, step in ((a - 1, -1), (b, 1)):
                if (k, step) not in sides:
                    sides[k, step] = self._side(k, step)
            cue = next((w.lower() for w in reversed(self.words[max(0, a - 4): a]) if w.isalpha()), "")
            check = f"check {min(n, 13)}"
            if n > 12:
                check += f" {passes_luhn(_digits(''.join(parts)))}"
            elif len(parts) == 7 and parts[1] == parts[3] == parts[5] == ".":
                check += f" {all(len(g) <= 3 and int(g) <= 255 for g in parts[::2] if g.isdigit())}"
            start = "".join(parts[:2])[:2]
            out.append((*shape, f"digits {n}", check, f"cue {cue}", f"before {sides[a - 1, -1]}", f"after {sides[b, 1]}",
                        f"starts {start if start[0] in '+(0:' else start[0].isdigit()}"))
        return out


class Model:
    """Weights of span features for each kind of personal data."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        # The last row is for features not met in training, and stays 0.
        self.weights = np.zeros((len(features) + 1, len(KINDS)))

    def coded(self, features: list[tuple[str, ...]]) -> np.ndarray:
        rows = [[self.features.get(f, len(self.features)) for f in row] for row in features]
        return np.array(rows, np.int64).reshape(-1, FEATURES)

    def best(self, tokens: Tokens) -> list[tuple[int, int, int]]:
        """The spans (kind, start, end) that together have the highest score, none touching another."""
        scores = self.weights[self.coded(tokens.features())].sum(1)
        kind = scores.argmax(1)
        top = scores.max(1) if len(scores) else scores.sum(1)
        # Text outside spans scores 0, so only spans above 0 can be part of the best choice.
        good = [k for k in np.lexsort((tokens.first, tokens.last)).tolist() if top[k] > 0]
        ends, values, chosen = [-1], [0.0], [()]
        for k in good:
            a, b = int(tokens.first[k]), int(tokens.last[k])
            before = bisect_left(ends, a) - 1
            if values[before] + top[k] > values[-1]:
                ends.append(b)
                values.append(values[before] + top[k])
                chosen.append((k, chosen[before]))
        spans, rest = [], chosen[-1]
        while rest:
            k, rest = rest
            spans.append((int(kind[k]), int(tokens.at[tokens.first[k]]), int(tokens.at[tokens.last[k]])))
        return spans[::-1]


def _step(model: Model, coded: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, truth: list[tuple[int, int]], sums: np.ndarray, rate: float) -> None:
    """Move the weights towards a higher likelihood of the true spans (candidate, kind) of one sentence."""
    scores = model.weights[coded].sum(1)
    by_last, by_first = {}, {}
    for k, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
        by_last.setdefault(b, []).append(k)
        by_first.setdefault(a, []).append(k)
    spans = np.logaddexp.reduce(scores, 1)
    # Sums over all segmentations up to, and from, each place: with free text next to it, and in total.
    free, upto = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, size + 1):
        free[t] = upto[t - 1]
        upto[t] = np.logaddexp.reduce([free[t], *(free[first[k]] + spans[k] for k in by_last.get(t, ()))])
    free_after, after = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(size - 1, -1, -1):
        free_after[t] = after[t + 1]
        after[t] = np.logaddexp.reduce([free_after[t], *(free_after[last[k]] + spans[k] for k in by_first.get(t, ()))])
    chance = np.exp(scores + (free[first] + free_after[last] - upto[size])[:, None])
    for k, kind in truth:
        chance[k, kind] -= 1
    change = np.zeros_like(model.weights)
    np.add.at(change, coded.ravel(), np.repeat(chance, FEATURES, 0))
    used = np.unique(coded)
    used = used[used < len(model.features)]
    change = change[used] + 1e-4 * model.weights[used]
    sums[used] += change ** 2
    model.weights[used] -= rate * change / np.sqrt(sums[used] + 1e-8)


def _number(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(n))


def _card(rng: random.Random, n: int, right: bool = True) -> str:
    body = rng.choice("3456") + _number(rng, n - 2)
    check = next(d for d in "0123456789" if passes_luhn(body + d))
    return body + (check if right else str((int(check) + rng.randrange(1, 10)) % 10))


def _grouped(digits: str, sizes: list[int], sign: str) -> str:
    edges = np.cumsum([0, *sizes]).tolist()
    return sign.join(digits[a:b] for a, b in zip(edges, edges[1:]))


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiouäé") for _ in range(rng.randrange(1, 5)))


def _plain(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randrange(3, 9)))


def _forms(rng: random.Random) -> list[list[str]]:
    """Made-up personal data of each kind, in the forms the model is to know."""
    at, dot = rng.choice([(" (at) ", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" at ", " dot "), ("[at]", "."), ("@", ".")])
    user = rng.choice([_plain(rng), f"{_plain(rng)}.{_plain(rng)}", f"{_plain(rng)}_{_number(rng, 2)}"])
    hosts = [_plain(rng), rng.choice(["com", "org", "net", "de", "fr", "info"])]
    groups = [f"{rng.randrange(1, 65536):x}" for _ in range(8)]
    gap = rng.randrange(1, 5)
    area = _number(rng, 3)
    line, four = _number(rng, 3), _number(rng, 4)
    return [
        [user + at + dot.join(hosts), user + at + dot.join([_plain(rng), *hosts])],
        [":".join(groups), ":".join(groups[:gap]) + "::" + ":".join(groups[gap + 2:]), ".".join(str(rng.randrange(256)) for _ in range(4))],
        [_grouped(_card(rng, 15), [4, 6, 5], rng.choice(" -")), _grouped(_card(rng, 16), [4] * 4, rng.choice("./- ")), _card(rng, 16)],
        [f"({area}) {line}-{four}", f"({area}) {line} {four}", f"{area}-{line}-{four}", f"{area}.{line}.{four}", f"{area} {line} {four}", f"0{_number(rng, 3)}/{_number(rng, 7)}",
         f"0{_number(rng, 2)} {_number(rng, 4)} {_number(rng, 4)}", f"00{_number(rng, 2)} {_number(rng, 3)} {_number(rng, 7)}", f"+{_number(rng, 2)} {area} {line} {four}",
         "0" + " ".join(_number(rng, 2) for _ in range(5))[1:]],
    ]


def _others(rng: random.Random) -> str:
    """A made-up number or name that is no personal data."""
    year, month, day = rng.randrange(1900, 2100), rng.randrange(1, 13), rng.randrange(1, 29)
    time = f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:{rng.randrange(60):02d}"
    return rng.choice([
        f"{year}-{month:02d}-{day:02d}", f"{day:02d}.{month:02d}.{year}", f"{month}/{day}/{year}", f"{year}-{month:02d}-{day:02d} {time}", time, f"{year}{month:02d}{day:02d}",
        f"{year}-{year + 5}", f"{year} {year + 1} {year + 2}", _number(rng, rng.randrange(7, 20)), _card(rng, 16, False), _grouped(_card(rng, 16, False), [4] * 4, rng.choice(" -")),
        f"978-{_number(rng, 1)}-{_number(rng, 2)}-{_number(rng, 6)}-{_number(rng, 1)}", ".".join(_number(rng, rng.randrange(1, 4)) for _ in range(3)) + "." + _number(rng, 4),
        " ".join(_number(rng, rng.randrange(1, 4)) for _ in range(rng.randrange(4, 12))), " ".join(_number(rng, rng.randrange(3, 7)) for _ in range(rng.randrange(2, 6))),
        f"{_number(rng, 2)}.{_number(rng, 4)} {_number(rng, 2)}.{_number(rng, 4)}", f"{_number(rng, 3)}.{_number(rng, 3)}.{_number(rng, 3)}", f"{_number(rng, 5)}-{_number(rng, 5)}",
        ":".join(f"{rng.randrange(256):02x}" for _ in range(6)), ":".join(_number(rng, rng.randrange(1, 3)) for _ in range(rng.randrange(3, 6))), f"@{_plain(rng)}. {_plain(rng)}",
        f"{_number(rng, 4)}/{_number(rng, 4)}", f"{_number(rng, 1)}.{_number(rng, 9)}", f"{_plain(rng)} at {_plain(rng)}. {_word(rng)}"])


# Words that often stand before personal data of each kind.
CUES = [["mail", "email", "contact", "write", "kontakt"], ["ip", "host", "address", "server", "from"], ["card", "visa", "paid", "karte", "carte"],
        ["phone", "tel", "call", "fax", "mobile", "telefon"]]


def sentence(rng: random.Random) -> tuple[str, list[tuple[int, int, int]]]:
    """A made-up sentence and its spans (kind, start, end) of personal data."""
    text, spans = " ".join(_word(rng) for _ in range(rng.randrange(4))), []
    for _ in range(rng.randrange(1, 3)):
        if rng.random() < 0.55:
            kind = rng.randrange(len(KINDS))
            item, cue = rng.choice(_forms(rng)[kind]), rng.choice([rng.choice(CUES[kind]), _word(rng)])
        else:
            kind, item, cue = -1, _others(rng), rng.choice([_word(rng), _word(rng), "number", "order", "date", "version", "isbn", "id"])
        text += f" {cue}{rng.choice([' ', ' ', ': ', ' ('])}"
        if kind >= 0:
            spans.append((kind, len(text), len(text) + len(item)))
        text += item + rng.choice([" ", " ", ". ", ", ", ") ", "\n"]) + " ".join(_word(rng) for _ in range(rng.randrange(1, 4)))
    return text, spans


@lru_cache(maxsize=1)
def trained(sentences: int = SENTENCES, passes: int = PASSES, seed: int = 7) -> Model:
    """A model trained on made-up sentences; the same each time."""
    rng = random.Random(seed)
    examples = []
    for text, spans in (sentence(rng) for _ in range(sentences)):
        tokens = Tokens(text)
        places = {(int(tokens.at[a]), int(tokens.at[b])): k for k, (a, b) in enumerate(zip(tokens.first, tokens.last))}
        # A span that is no candidate, such as one with too many tokens, can't be learned.
        if len(places) and all(s[1:] in places for s in spans):
            examples.append((tokens, tokens.features(), [(places[s[1:]], s[0]) for s in spans]))
    seen: dict[str, int] = {}
    for _, rows, _ in examples:
        for f in {f for row in rows for f in row}:
            seen[f] = seen.get(f, 0) + 1
    # Features met once or twice tell nothing that would hold elsewhere.
    model = Model({f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n > 2))})
    coded = [model.coded(rows) for _, rows, _ in examples]
    sums = np.zeros_like(model.weights)
    for _ in range(passes):
        for k in rng.sample(range(len(examples)), len(examples)):
            tokens, _, truth = examples[k]
            _step(model, coded[k], tokens.first, tokens.last, len(tokens.words), truth, sums, 0.2)
    return model


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def surroundings(text: str) -> Iterator[tuple[int, int]]:
    """The stretches of a text that may hold what the model looks for, wide enough for any span with such a sign and what is around it."""
    start = end = 0
    for m in SIGN.finditer(text):
        if m.start() - 2 * MOST_CHARACTERS > end:
            if end:
                yield start, end
            start = m.start() - 2 * MOST_CHARACTERS
        end = min(len(text), m.end() + 2 * MOST_CHARACTERS)
    if end:
        yield start, end


def find(text: str, kinds: set[str], model: Model) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans of the usual forms, and the further ones that the model finds between them."""
    known, more = sorted(known_spans(text, kinds), key=lambda s: s[1]), []
    starts = [s[1] for s in known]
    if "other" in kinds:
        for a, b in surroundings(text):
            # Known spans are of four kinds that may overlap, so the search for the first begins a little earlier.
            near = [(k, max(0, c - a), min(b, d) - a) for k, c, d in known[max(0, bisect_left(starts, a) - 8): bisect_left(starts, b)] if d > a]
            more += [(k, a + c, a + d) for k, c, d in model.best(Tokens(text[a:b], near))]
    return known, more


def scan(docs: DataFrame, make_model: Callable[[], Model] = trained) -> DataFrame:
    """Find personal data in documents (``doc_id, text``), one row each.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_spans`` (the usual forms) and ``spans`` (these and
    what the model adds), each as ``kind:start:end`` in characters, by kind and then start, joined by commas. Null and
    empty texts have no spans. Texts are scanned whole, repeated rows alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(make_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                hints = {k: pc.match_substring_regex(texts, h).to_numpy(zero_copy_only=False) for k, h in HINTS.items()}
                found = [([], [])] * part.num_rows
                for i in np.flatnonzero(np.logical_or.reduce(list(hints.values()))).tolist():
                    found[i] = find(texts[i].as_py(), {k for k, h in hints.items() if h[i]}, shared.value)
                counts = [pa.array([sum(s[0] == k for s in known) for known, _ in found], pa.int64()) for k in range(len(KINDS))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array([_joined(known) for known, _ in found], pa.string()),
                     pa.array([_joined(known + more) for known, more in found], pa.string())],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")
