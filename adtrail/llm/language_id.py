"""Language identification that weighs the text against what is known about its origin.

The text gives a likelihood per language from character trigrams. The declared
language (a page's markup, a dataset's label), the address suffix and the host add
what they have been seen with over the whole corpus:

    log P(language | all) = text + declared | language + prior of the host

How often each declared value and each host goes with a language is counted by grouped
aggregation over all documents. Host priors are smoothed hierarchically: a host with few
documents follows its address suffix, and a suffix with few follows the whole corpus.

One more class, ``und``, expects all trigrams alike. Texts it explains best, such
as noise or languages the model has not seen, are not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import coded_words, slices

UNKNOWN = "und"
BUCKET_BITS = 14
# Labelled rows that each language's trigram model is fitted on: about as many are drawn, or all where there are fewer.
SAMPLE_ROWS = 1000
# Neighbouring trigrams overlap, so a text counts as a third as many observations.
TEXT_WEIGHT = 1 / 3
# Documents' worth of belief that a host or suffix takes from the level above.
PRIOR_DOCS = 20.0


def _word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams of lower-cased words with a space either side, and each word's start in them."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    if not len(padded):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    ends = np.frombuffer(padded.buffers()[1], np.int32)[padded.offset: padded.offset + len(padded) + 1].astype(np.int64)
    data = np.frombuffer(padded.buffers()[2], np.uint8)[ends[0]: ends[-1]].astype(np.uint32)
    ends -= ends[0]
    code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(len(code), bool)
    for skip in (2, 1):  # trigrams that would span two words
        at = ends[1:-1] - skip
        inside[at[at < len(inside)]] = False
    size = np.diff(ends) - 2
    return code[inside].astype(np.int64), np.concatenate([[0], np.cumsum(size)])


def _train(docs: DataFrame, rows: int) -> tuple[list[str], np.ndarray]:
    """Languages, ``und`` last, and the log probability of each trigram bucket in each of them.

    Every declared language is modelled, from about ``rows`` of its rows, however rare it is.
    """
    labelled = docs.where("declared IS NOT NULL").withColumn("draw", F.abs(F.xxhash64("doc_id", F.lit("sample")) / float(2 ** 63)))
    # The lowest draw is always in, so no language is left without a row.
    chances = labelled.groupBy("declared").agg(F.greatest(rows / F.count(F.lit(1)), F.min("draw")).alias("chance"))
    sample = labelled.join(F.broadcast(chances), "declared").where("draw <= chance")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch.column("declared")):
                own = batch.filter(pc.equal(batch.column("declared"), label))
                seen = np.zeros(2 ** BUCKET_BITS, np.int64)
                for part in slices(own, "text"):
                    codes, _, words = coded_words(part.column("text"))
                    grams, starts = _word_grams(words)
                    often = np.repeat(np.bincount(codes, minlength=len(words)), np.diff(starts))
                    seen += np.bincount(grams, weights=often, minlength=len(seen)).astype(np.int64)
                used = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(label, len(used) + 1), pa.array(np.append(used, -1)), pa.array(np.append(seen[used], own.num_rows))],
                    ["declared", "bucket", "n"])

    counts = (sample.select("declared", "text").mapInArrow(count, "declared string, bucket long, n long")
              .groupBy("declared", "bucket").agg(F.sum("n").alias("n")).checkpoint())
    seen = counts.toArrow()
    names = sorted(pc.unique(seen.column("declared")).to_pylist())
    own = pc.index_in(seen.column("declared"), pa.array(names, pa.string())).to_numpy()
    bucket, n = seen.column("bucket").to_numpy(), seen.column("n").to_numpy()
    tables = np.full((len(names), 2 ** BUCKET_BITS), 0.05)
    tables[own[bucket >= 0], bucket[bucket >= 0]] += n[bucket >= 0]
    tables = [*np.log(tables / tables.sum(axis=1, keepdims=True))]
    tables.append(np.full(2 ** BUCKET_BITS, -BUCKET_BITS * np.log(2)))
    return [*names, UNKNOWN], np.array(tables)


def language_code(value: Column) -> Column:
    """The primary language of a declared tag, such as ``en`` for ``en-GB``; null where there is none."""
    code = F.regexp_extract(F.lower(F.trim(value.cast("string"))), "^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(code != "", code)


def identify(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Identify the language of documents: ``doc_id``, ``text``, ``declared``, ``suffix``, ``host``.

    Any of ``declared``, ``suffix`` and ``host`` may be null: missing evidence counts
    as a value of its own. Returns ``doc_id``, ``language``, ``confidence`` (its posterior
    probability), ``text_language`` (by the text alone) and ``kept``, false for texts
    in no known language. Texts without words are not kept. Repeated rows are
    judged alike. Without any labelled row every text is ``und``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", language_code(F.col("declared")).alias("declared"),
                       F.col("suffix").cast("string").alias("suffix"), F.col("host").cast("string").alias("host"))
    names, tables = _train(docs, sample_rows)
    model = spark.sparkContext.broadcast(tables)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, words = coded_words(part.column("text"))
                grams, ends = _word_grams(words)
                likely = np.zeros((part.num_rows, len(model.value)))
                for k, table in enumerate(model.value):
                    word = np.diff(np.concatenate([[0.0], np.cumsum(table[grams])])[ends])
                    likely[:, k] = np.diff(np.concatenate([[0.0], np.cumsum(word[codes])])[starts])
                best = np.where(np.diff(starts) > 0, likely.argmax(axis=1), len(model.value) - 1)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(0, likely.size + 1, likely.shape[1], dtype=np.int32)),
                                                pa.array(likely.ravel() * TEXT_WEIGHT))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "declared", "suffix", "host")), rows, pa.array(best.astype(np.int32)),
                     pa.array(np.diff(starts) > 0)], ["doc_id", "declared", "suffix", "host", "likely", "best", "filled"])

    scored = docs.mapInArrow(score, "doc_id long, declared string, suffix string, host string, likely array<double>, "
                                    "best int, filled boolean").checkpoint()
    counts = F.array(*[F.sum((F.col("best") == k).cast("double")) for k in range(len(names))])
    size = F.count(F.lit(1)).cast("double")

    def smooth(own: Column, many: Column, above: Column) -> Column:
        return F.zip_with(own, above, lambda n, p: (n + PRIOR_DOCS * p) / (many + PRIOR_DOCS))

    every = scored.agg(counts.alias("n"), size.alias("many")).first()
    overall = [((n or 0.0) + 1) / ((every.many or 0.0) + len(names)) for n in every.n]
    whole = F.array(*[F.lit(p) for p in overall])
    suffixes = scored.groupBy("suffix").agg(counts.alias("n"), size.alias("many")).select(
        F.col("suffix").alias("of_suffix"), smooth(F.col("n"), F.col("many"), whole).alias("suffix_prior")).checkpoint()
    hosts = scored.groupBy("host", "suffix").agg(counts.alias("n"), size.alias("many"))
    hosts = hosts.join(suffixes, hosts["suffix"].eqNullSafe(suffixes["of_suffix"])).select(
        F.col("host").alias("of_host"), "of_suffix", smooth(F.col("n"), F.col("many"), F.col("suffix_prior")).alias("prior")).checkpoint()
    # P(declared | language): how often texts of a language carry the declared value, smoothed by how frequent that value is.
    labels = scored.groupBy("declared").agg(counts.alias("n"), size.alias("many")).select(
        F.col("declared").alias("of_declared"),
        F.zip_with("n", F.array(*[F.lit(float(n or 0.0)) for n in every.n]),
                   lambda n, m: (n + F.col("many") / F.lit(max(every.many or 0.0, 1.0))) / (m + 1.0)).alias("declared_given")).checkpoint()

    joined = (scored.join(hosts, scored["host"].eqNullSafe(hosts["of_host"]) & scored["suffix"].eqNullSafe(hosts["of_suffix"]))
              .join(labels, scored["declared"].eqNullSafe(labels["of_declared"])))
    belief = F.zip_with("likely", F.zip_with("prior", "declared_given", lambda p, d: F.ln(p) + F.ln(d)), lambda a, b: a + b)
    top = joined.select("doc_id", "best", "filled", belief.alias("belief")).withColumn("most", F.array_max("belief"))
    spread = F.aggregate("belief", F.lit(0.0), lambda s, b: s + F.exp(b - F.col("most")))
    names_array = F.array(*[F.lit(n) for n in names])
    language = F.when(F.col("filled"), F.get(names_array, F.array_position("belief", F.col("most")).cast("int") - 1)).otherwise(UNKNOWN)
    return top.select("doc_id", language.alias("language"), F.when(F.col("filled"), 1 / spread).otherwise(1.0).alias("confidence"),
                      F.get(names_array, F.col("best")).alias("text_language")).withColumn("kept", F.col("language") != UNKNOWN)


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence of labelled documents: their language label and, as the host, their source."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                       F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence of web pages (``page_id``, ``url``, ``html``): the markup's language, address suffix and host."""
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return pages.select(F.col("page_id").alias("doc_id"), text.alias("text"),
                        F.regexp_extract(html, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z_-]+)", 1).alias("declared"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"), host.alias("host"))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents (``doc_id``, ``text``, ``lang``, ``source``) in a known language, with all their columns.

    Rows that share an id are kept when one of them is.
    """
    kept = identify(document_evidence(docs)).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")), "left_semi")
