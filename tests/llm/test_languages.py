"""Language identification: held-out accuracy and the weight of other evidence."""

from __future__ import annotations

from adtrail.llm import language_id
from adtrail.llm.common import read

EVIDENCE = "doc_id long, text string, declared string, suffix string, host string, best int, likely string"


def test_held_out_accuracy_without_labels(spark, sf001):
    docs = language_id.document_evidence(read(spark, sf001, "documents"))
    # Labels are hidden for odd ids, so those are judged by the text and the host alone.
    hidden = docs.withColumn("declared", language_id.F.when(docs["doc_id"] % 2 == 0, docs["declared"]))
    got = language_id.identify(hidden).join(docs.select("doc_id", "declared"), "doc_id").where("doc_id % 2 = 1")
    right, every = got.where("language = declared").count(), got.count()
    assert every > 400 and right / every > 0.98


def test_evidence_of_pages(spark, sf001):
    pages = language_id.page_evidence(read(spark, sf001, "pages")).cache()
    assert pages.where("suffix IN ('com', 'org', 'net') AND length(declared) = 2 AND host LIKE '%.example.%'").count() == pages.count()
    assert language_id.identify(pages).where("kept").count() == pages.count()


def test_weak_texts_follow_their_host_and_odd_rows_have_a_result(spark):
    german = "und die der das nicht ein wird auch nach bei einer über haben sein wurde mit für".split()
    english = "and the of that which with from this have been were their would there about for".split()
    data = [(i, " ".join(w[(i + k) % 16] for k in range(30)), code, "x", host, 0, "")
            for i in range(200) for w, code, host in [((german, "de-AT", "h1") if i % 2 else (english, "EN", "h2"))]]
    data += [(1001, "42", None, "x", "h1", 0, ""), (1002, "42", None, "x", "h2", 0, ""), (1003, None, "de", None, None, 0, ""),
             (1004, "  ", None, None, None, 0, ""), (1005, "жщы эюя " * 50, None, None, None, 0, ""), (None, "the of that", None, None, None, 0, "")]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(data, EVIDENCE)).collect()}
    assert len(got) == 206 and all(got[i].language == ("de" if i % 2 else "en") for i in range(200))
    assert not got[1003].kept and not got[1004].kept and not got[1005].kept and got[None].language == "en"
    assert got[1001].language != "en" and got[1002].language != "de"
    assert language_id.identify(spark.createDataFrame([], EVIDENCE)).count() == 0
    assert not language_id.identify(spark.createDataFrame([(1, "a b", None, None, None, 0, "")], EVIDENCE)).first().kept


def test_rare_and_many_languages_are_modelled(spark):
    """Made-up languages of their own letters: one with 3 of 6,000 documents, and 250 with a few each."""
    def text(first: int, i: int) -> str:
        return " ".join("".join(chr(first + (i * 7 + k * 5 + j * 3) % 12) for j in range(4)) for k in range(30))

    data = [(i, text(0x61, i), "en", "x", "h", 0, "") for i in range(6000)]
    data += [(10_000 + i, text(0x10D0, i), "ka" if i < 3 else None, "x", "h", 0, "") for i in range(6)]
    got = language_id.identify(spark.createDataFrame(data, EVIDENCE)).where("doc_id >= 10000").collect()
    assert [(r.language, r.kept) for r in got] == [("ka", True)] * 6
    codes = [f"{a}{b}" for a in "abcdefghijklm" for b in "abcdefghijklmnopqrst"][:250]
    data = [(k * 4 + i, text(0x4E00 + 12 * k, i), code, "x", "h", 0, "") for k, code in enumerate(codes) for i in range(4)]
    got = language_id.identify(spark.createDataFrame(data, EVIDENCE)).collect()
    assert sum(r.language == codes[r.doc_id // 4] for r in got) == len(data)
