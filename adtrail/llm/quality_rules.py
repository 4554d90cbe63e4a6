"""Quality rules for documents, applied as a short-circuit cascade.

Counts that every caller gets (words, symbols, repeated lines and words) are computed
for each document. The rules that follow are ordered by what they are worth: each
rule's cost and the share of documents it rejects are measured on a small sample of those
that the counts let pass, and
the rule that rejects most per second goes first. A document that fails a rule skips
the rest. The order changes only the cost, never the verdict.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import SPACE_CHARS, let, words_expr

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SAMPLE_ROWS = 400
PASSES = 16


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected, over ``text`` and the base counts."""

    name: str
    fails: Column


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    rest = text
    for c in chars:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.length(text) - F.length(rest)


def repeat_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more."""

    def covered(keys: Column) -> Column:
        # Sorted by window, equal windows are neighbours; their positions, sorted again, give the words covered.
        places = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        repeated = let(places, lambda s: F.sort_array(F.transform(F.filter(
            F.transform(s, lambda x, i: F.struct(x["i"].alias("i"), (
                F.coalesce(F.get(s, i - 1)["k"] == x["k"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["k"] == x["k"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])))
        return let(repeated, lambda r: F.aggregate(
            F.transform(r, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(r, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda a, b: a + b))

    def windows(w: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(windows(w))).cast("long")


def base_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the base counts of each document; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), words_expr(F.col("text")).alias("words"))
    return split.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_chars(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeat_words(F.col("words")).alias("n_repeat_words"))


def default_rules() -> list[Rule]:
    """The rules behind ``kept``, each a share that ordinary prose stays well clear of."""
    n = F.col("n_words")
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    upper = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    lines = F.size(F.split("text", "\n"))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > n),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * lines),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("letters", 10 * letters < 6 * F.col("word_chars")),
        Rule("capitals", 10 * upper > 4 * F.greatest(letters, F.lit(1))),
        Rule("exclamations", 10 * count_chars(F.col("text"), "!") > 3 * n),
        Rule("ellipses", 10 * F.size(F.filter(F.split("text", "\n"), lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")))
             > 5 * lines),
    ]


def base_failed() -> Column:
    """Whether the base counts alone reject a document."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _seconds(query: DataFrame) -> float:
    """The time a query takes once it is compiled, the lesser of two runs."""
    times = []
    for _ in range(3):
        start = time.perf_counter()
        query.first()
        times.append(time.perf_counter() - start)
    return min(times[1:])


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejected documents per second on a sample that has the base counts, best first.

    A rule's cost is what it adds to a query that reads the same rows without it. Where one pass over the
    sample is too short to tell, each row is judged ``PASSES`` times.
    """
    rejected = sample.agg(*[F.count(F.when(rule.fails, 1)) for rule in rules]).first()
    runs = {}
    for passes in (1, PASSES):
        rows = sample.coalesce(1).withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
        runs[passes] = rows, _seconds(rows.agg(F.count(F.when(F.octet_length("text") < 0, 1))))
    worth = {}
    for rule, many in zip(rules, rejected):
        for passes, (rows, empty) in runs.items():
            full = _seconds(rows.agg(F.count(F.when(rule.fails, 1))))
            if full > 2 * empty:
                break
        worth[rule.name] = many * passes / max(full - empty, empty / 10)
    return sorted(rules, key=lambda r: -worth[r.name])


def judge(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge documents (``doc_id``, ``text``), one row each.

    Returns ``doc_id``, the base counts, ``base_failed`` (under 50 words, or over half of
    them in repeated three-word windows) and ``kept``, true when neither the base nor any
    rule rejects the text. Null and empty texts have no words and fail. Repeated rows
    are judged alike; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rules = default_rules() if rules is None else rules
    counted = base_counts(docs).withColumn("base_failed", base_failed())
    # take() reads from the first partitions only, as a draw from everywhere would read the whole table once more.
    # The sample decides the order of the rules, not their result.
    sample = docs.sparkSession.createDataFrame(docs.select("doc_id", "text").take(sample_rows), docs.select("doc_id", "text").schema)
    rules = order_rules(base_counts(sample).where(~base_failed()).checkpoint(), rules)
    kept = F.when(F.col("base_failed"), False)
    for rule in rules:
        kept = kept.when(rule.fails, False)
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                          kept.otherwise(True).alias("kept"))
