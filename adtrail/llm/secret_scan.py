"""Secret scans: known formats, and strings that pass tests of randomness.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Beyond them, any long run of encoding characters may be a key. Its encoding is
inferred (the smallest alphabet that holds it) and three tests ask whether its characters
could have been drawn at random from that alphabet: a chi-squared test of uniformity over
parts of the alphabet, a runs test about its middle, and the serial correlation of
neighbours. Fisher's method combines the three.

Ordinary words and names fail these tests. Which strings are set aside as not random is
decided for the corpus as a whole with Benjamini and Hochberg's control of false
discoveries: of the strings set aside, at most a share ``FALSE_SHARE`` should be random
after all. P-values are weighted by length, since tests say more about longer strings.
The threshold comes from a histogram of p-values, so it covers all candidates.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
LONG_HEX = re.compile("[0-9a-f]{24,}")
# The tests set few ordinary words aside that are much shorter, and would report the others as random.
CANDIDATE = re.compile("[A-Za-z0-9+/_-]{24,}")
# No alphabet has signs of both kinds, so in a run with both, those of one kind are borders, as in an address.
PARTS = [re.compile("[A-Za-z0-9_-]{24,}"), re.compile("[A-Za-z0-9+/]{24,}")]

# What a text must hold for each pattern to have a chance, as scanned for in whole batches.
HINTS = {"assign": "[pP][aA][sS][sS][wW]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]",
         "access": "AKIA", "hex": "[0-9a-f]{24}", "random": "[A-Za-z0-9+/_-]{24}"}

KINDS = ["assign", "access", "hex", "random"]
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
FALSE_SHARE = 0.01
# P-values are counted in steps of a tenth of a power of ten.
STEPS = 10
LEAST_POWER = 30


def _alphabet(text: str) -> str | None:
    """The smallest alphabet that holds all characters of the text."""
    own = set(text)
    return next((a for a in ALPHABETS.values() if own <= set(a)), None)


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_tail(x: float, freedom: int) -> float:
    """Upper tail of the chi-squared distribution, by Wilson and Hilferty's approximation."""
    if x <= 0 or freedom < 1:
        return 1.0
    z = ((x / freedom) ** (1 / 3) - (1 - 2 / (9 * freedom))) / math.sqrt(2 / (9 * freedom))
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(text: str) -> float:
    """The chance that random characters look at least as unlike chance as these; 0 where no alphabet holds them."""
    alphabet = _alphabet(text)
    if alphabet is None:
        return 0.0
    n, size = len(text), len(alphabet)
    at = np.array([alphabet.index(c) for c in text])
    # Capitals, small letters and the rest are told apart, each in so many parts that about five characters are expected in one.
    kinds = [c.isupper() - c.islower() for c in alphabet]
    borders = [0, *(k for k in range(1, size) if kinds[k] != kinds[k - 1]), size]
    each = max(1, min(n // 5, size) // (len(borders) - 1))
    edges = np.array(sorted({a + (b - a) * k // each for a, b in zip(borders, borders[1:]) for k in range(each + 1)}))
    expected = np.diff(edges) * n / size
    seen = np.histogram(at, edges)[0]
    uniform = _chi_tail(float(((seen - expected) ** 2 / expected).sum()), len(expected) - 1)
    high = at >= size // 2
    share = 1 - (size // 2) / size
    runs = 1 + int((high[1:] != high[:-1]).sum())
    change = 2 * share * (1 - share)
    wanted, spread = 1 + (n - 1) * change, math.sqrt((n - 1) * change * (1 - change) + 1e-9)
    order = _normal_tail((runs - wanted) / spread)
    middle = at - (size - 1) / 2
    serial = _normal_tail(float((middle[1:] * middle[:-1]).sum()) / ((size * size - 1) / 12 * math.sqrt(n - 1)))
    # Fisher's method: six degrees of freedom, whose tail has a closed form.
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, order, serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def weight(length: int) -> float:
    """How much the tests can say about a string of this length, against one of 40 characters."""
    return min(length, 160) / 40


def candidates(text: str, start: int, end: int) -> list[tuple[int, int, float]]:
    """The strings to test in a run of encoding characters, as (start, end, weighted p-value), none overlapping."""
    if _alphabet(text[start:end]) is not None:
        return [(start, end, randomness(text[start:end]) / weight(end - start))]
    parts = [(m.start(), m.end(), randomness(m[0]) / weight(m.end() - m.start())) for p in PARTS for m in p.finditer(text, start, end)]
    chosen: list[tuple[int, int, float]] = []
    # Of overlapping parts, one that looks random comes before one that does not, then the longer one.
    for part in sorted(parts, key=lambda x: (x[2] <= FALSE_SHARE, x[0] - x[1], x[0])):
        # Chosen parts stay in order and apart, so only the two neighbours can overlap.
        at = bisect_left(chosen, part)
        if (not at or chosen[at - 1][1] <= part[0]) and (at == len(chosen) or part[1] <= chosen[at][0]):
            chosen.insert(at, part)
    return chosen


def find(text: str, kinds: set[str]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, float]]]:
    """Spans (start, kind, end) of the known formats, and candidates (start, end, weighted p-value) outside them."""
    spans = []
    if "assign" in kinds:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "access" in kinds:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if "hex" in kinds:
        # A long run found from its first character on is a whole run of the plain pattern.
        spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    spans.sort()
    tested = []
    if "random" in kinds:
        # A candidate is free of known spans if those that begin before its end all end before its start.
        starts, ends = [a for a, _, _ in spans], [0, *accumulate((b for _, _, b in spans), max)]
        for m in CANDIDATE.finditer(text):
            tested += [(c, d, p) for c, d, p in candidates(text, m.start(), m.end()) if ends[bisect_left(starts, d)] <= c]
    return spans, tested


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def step_of(p: float) -> int:
    """The histogram step of a p-value: 0 for 1 and above, one more for each tenth of a power of ten below."""
    return min(LEAST_POWER * STEPS, max(0, math.floor(-math.log10(max(p, 1e-300)) * STEPS)))


def threshold(counts: dict[int, int], share: float = FALSE_SHARE) -> int:
    """The first histogram step whose strings are set aside as not random.

    A step's strings have p-values of at most ``10 ** (-step / STEPS)``. The largest such
    value that stays under ``share`` times the part of strings at or below it is the cut.
    """
    total, upto, cut = sum(counts.values()), 0, LEAST_POWER * STEPS + 1
    for step in sorted(counts, reverse=True):
        upto += counts[step]
        if 10 ** (-step / STEPS) <= share * upto / total:
            cut = step
    return cut


def scan(docs: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """Find secrets in documents (``doc_id``, ``text``), one row each.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` (known formats) and
    ``spans`` (these and random strings), each as ``kind:start:end`` in characters, by start and
    then kind, joined by commas. Null and empty texts have no spans. Repeated rows
    are scanned alike; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                hints = {k: pc.match_substring_regex(texts, h).to_numpy(zero_copy_only=False) for k, h in HINTS.items()}
                found = [((), ())] * part.num_rows
                for i in np.flatnonzero(np.logical_or.reduce(list(hints.values()))).tolist():
                    found[i] = find(texts[i].as_py(), {k for k, h in hints.items() if h[i]})
                counts = [[sum(s[1] == k for s in spans) for spans, _ in found] for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array([_joined(s) for s, _ in found]),
                     pa.array([[{"start": a, "end": b, "step": step_of(p)} for a, b, p in t] for _, t in found],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("step", pa.int32())])))],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "tested"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, "
             "tested array<struct<start:long,end:long,step:int>>").checkpoint()
    steps = found.select(F.explode("tested").alias("t")).groupBy("t.step").count().collect()
    cut = threshold({r["step"]: r["count"] for r in steps}, share)
    random = F.transform(F.filter("tested", lambda t: t["step"] < cut), lambda t: F.struct(
        t["start"].alias("start"), F.lit(3).alias("kind"), F.concat_ws(":", F.lit("random"), t["start"], t["end"]).alias("span")))
    order = F.create_map(*[F.lit(x) for k, name in enumerate(KINDS) for x in (name, k)])
    known = F.transform(F.filter(F.split("base_spans", ","), lambda s: s != ""), lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("long").alias("start"), order[F.split_part(s, F.lit(":"), F.lit(1))].alias("kind"),
        s.alias("span")))
    spans = F.when(F.size(random) == 0, F.col("base_spans")).otherwise(
        F.array_join(F.transform(F.sort_array(F.concat(known, random)), lambda s: s["span"]), ","))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_spans", spans.alias("spans"))

