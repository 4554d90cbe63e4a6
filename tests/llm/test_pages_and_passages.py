"""Main texts of pages, and repeated passages against a brute-force search."""

from __future__ import annotations

import html
import random
import re

import pytest

from adtrail.llm import html_extraction, repeated_passages
from adtrail.llm.common import read

DOCS = "doc_id long, text string, data string, places int, `end` int"
PAGES = "page_id long, url string, html string, text string"


def plain_removal(rows: list[tuple[int | None, str | None]]) -> dict:
    seen, out = {}, {}
    for key, text in sorted(((i if i is not None else -1, t or "") for i, t in rows), key=lambda r: r[0]):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if seen.setdefault(data[at: at + 100], (key, at)) != (key, at):
                gone[at: at + 100] = b"\1" * 100
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(2)

    def text(n):
        return "".join(rng.choice("abcdé \n\0") for _ in range(n))

    shared, long_text = text(300), text(9000)
    rows = [(i, text(rng.randrange(0, 400)) + shared[rng.randrange(0, 150): rng.randrange(200, 300)] + text(80)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * 99), (103, "x" * 100), (104, "x" * 101), (105, "ab " * 500), (106, "b a" * 200),
             (107, long_text), (108, long_text[1000:3000] + long_text[:99]), (None, shared), (109, shared[:100]), (110, shared[1:100])]
    rows += [(200 + i, shared) for i in range(100)]
    docs = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in rows], DOCS).repartition(7)
    got = {-1 if r.doc_id is None else r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_passages.remove_repeats(docs).collect()}
    want = plain_removal(rows)
    assert {i for i in want if got[i] != want[i]} == set()
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_passages_that_fill_many_shards(spark):
    """A passage in most documents, with other text around it or the same for a few, in shards far smaller than its rows."""
    rng = random.Random(4)

    def text(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    common, tails = text(260), [text(70) for _ in range(4)]
    rows = [(i, text(rng.randrange(90)) + common[rng.choice([0, 0, 0, 7, 90]):] + rng.choice([*tails, "", text(80), text(80)])) for i in range(160)]
    rows += [(200 + i, text(150)) for i in range(20)] + [(None, common), (300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    widths, halve = [], repeated_passages._halve
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repeated_passages, "_halve", lambda windows: widths.append(windows) or halve(windows))
        got = {-1 if r.doc_id is None else r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
               for r in repeated_passages.remove_repeats(docs, rounds=1, shard_rows=4).collect()}
    assert widths == [64, 32, 16, 8, 4, 2]
    assert got == plain_removal(rows)


def test_rows_with_one_id_do_not_remove_each_other(spark):
    docs = spark.createDataFrame([(1, "abcdefghij" * 9 + "0123456789klm", "x", 1, 1)] * 2, DOCS)
    assert [r.n_removed for r in repeated_passages.remove_repeats(docs).collect()] == [0, 0]


def test_texts_longer_than_one_piece(monkeypatch):
    import numpy as np

    data = np.frombuffer(bytes(random.Random(1).choices(b"abc", k=5000)), np.uint8)
    powers = [repeated_passages._powers(m, 1 << 20) for m in (repeated_passages.MULTIPLIER, repeated_passages.INVERSE)]
    whole = repeated_passages.anchors(data, powers)[1]
    monkeypatch.setattr(repeated_passages, "PLACE_BITS", 10)
    place, keys = repeated_passages.anchors(data, powers)
    assert len(place) >= 5000 / 61 and np.diff(place).max() <= 61 and len(set(whole) & set(keys)) > 0.9 * len(set(whole))


PAGE = """<html lang=en><head><title>No</title><style>p{}</style></head><body><header><p>Site name</p></header>
<nav><ul><li><a href="/a">One</a></li><li><a href='/b>'>Two</a></li></ul></nav><div class="cookie-banner">We use cookies.</div>
<article><h1>A &amp; B</h1><p><b>First  line<br>goes&nbsp;on.<p>Second &lt;line&gt; with <a href="x">a link</a>.</p>
<script>var x = "</p><p>no";</script><!-- <p>no</p> --><form><p>Search</p></form><div class="comments"><p>Nice text!</p></div></article>
<aside><p>Related stories</p></aside><footer>&copy; us</footer></body></html>"""


def test_blocks_of_a_page():
    got = html_extraction.blocks(PAGE)
    assert [b.text for b in got] == ["Site name", "One", "Two", "We use cookies.", "A & B", "First line goes on.",
                                     "Second <line> with a link.", "Search", "Nice text!", "Related stories", "© us"]
    assert [b.text for b in got if b.form] == ["Search"]
    assert [got[k].linked for k in (0, 1, 6)] == [0, 3, 6]
    assert html_extraction.blocks(None) == html_extraction.blocks("<p> <!-- ") == []


def test_no_text_is_lost_to_forms_open_heads_and_custom_tags():
    def texts(page: str) -> list[str]:
        return [b.text for b in html_extraction.blocks(page)]

    assert texts("<html><head><title>No</title><meta name=a><body><p>One</p></body></html>") == ["One"]
    assert texts("<head><title>No</title><p>One<p>Two") == ["One", "Two"]
    assert texts("<p>One</p><svg-icon></svg-icon><title-bar>Two</title-bar><template-x>Three</template-x><svg a='>'/><p>Four</p><svg><text>no</text></svg>") == [
        "One", "Two", "Three", "Four"]
    wrapped = html_extraction.blocks("<body><form><div><p>" + "A sentence of some length. " * 5 + "</p></div></form></body>")
    assert len(wrapped) == 1 and not html_extraction.in_forms(wrapped).any()


@pytest.mark.parametrize(("page", "texts"), [
    ("<p title=don't>One</p><p>Two isn't here</p><p>Three</p>", ["One", "Two isn't here", "Three"]),
    ('<p><a href="x"">link</a> and more</p>', ["link and more"]),
    ("<p a=\"1>2\" b='>' c = \">\" d>One</p><p class=a\"b>Two</p><p =>Three</p><p a=>Four</p>", ["One", "Two", "Three", "Four"]),
    ("<p a='open>One</p><p>Two</p>", ["One", "Two"]),
    ("<p>5 < 6 and 7 > 3</p>", ["5 < 6 and 7 > 3"]),
])
def test_quotes_in_tags(page, texts):
    assert [b.text for b in html_extraction.blocks(page)] == texts


def test_side_names_of_wrappers_do_not_cover_the_article():
    long = "A sentence of some length. " * 5
    inner = f"<article><p>{long}</p></article><div class='relatedStories'><article><p>Other story</p></article></div><div id=comments><p>Nice</p></div>"
    for page in (f"<body class='has-sidebar modal'>{inner}</body>", f"<div class=content-with-sidebar>{inner}</div>", f"<div class=sidebar>{inner}</div>"):
        cut = html_extraction.blocks(page)
        assert html_extraction.labels(cut)[[0, 2]].tolist() == [True, False], page
    assert html_extraction.labels(html_extraction.blocks(f"<body class=has-sidebar>{inner}")).tolist() == [True, False, False]


def test_main_text_of_known_pages(spark, sf001):
    pages = read(spark, sf001, "pages").select("page_id", "url", "html").limit(60).collect()
    rows = [(r.page_id, r.url, r.html, "x") for r in pages] + [(-1, "u", PAGE, "x"), (-2, None, None, None), (-3, "u", "", None), (None, "u", "<p>", None)]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[-1] == "A & B\nFirst line goes on.\nSecond <line> with a link."
    assert got[-2] == got[-3] == got[None] == ""
    for r in pages:
        # These articles hold only headings, paragraphs, bold text and line breaks.
        inside = r.html[r.html.index("<article>"): r.html.index("</article>")]
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in x else "", x)).split()) for x in re.split("<(?:article|/?h1|/?p)>", inside)]
        assert got[r.page_id].split("\n") == [x for x in lines if x]


def test_pages_without_a_marked_main_part(spark):
    long = ("A sentence of some length. " * 5).strip()
    menu = "<ul><li><a href=x>Home</a></li><li><a href=x>News</a></li><li><a href=x>Contact us</a></li></ul>"
    pages = {
        f"<div><a href=x>Home</a></div><div>{long}</div>": long,
        f"<body><nav>{menu}</nav><div><h1>A title</h1><p>{long}</p><h2>Why</h2><p>Because.</p><p>{long}</p></div><footer><p>&copy; us</p></footer>": f"A title\n{long}\nWhy\nBecause.\n{long}",
        f"<body><div>{menu}</div><div><h1>Short news</h1><p>It rains today.</p><p>Take a coat.</p></div><div class=comments><p>Thanks!</p></div>": "Short news\nIt rains today.\nTake a coat.",
    }
    out = html_extraction.extract(spark.createDataFrame([(k, "u", page, "x") for k, page in enumerate(pages)], PAGES)).collect()
    assert {r.page_id: r.text for r in out} == dict(enumerate(pages.values()))
    assert html_extraction.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_training_finds_the_few_pages_that_mark_their_main_part(spark, monkeypatch):
    pages = [(i, "u", f"<div><p>Page {i} has text.</p></div>", "x") for i in range(2000)]
    pages += [(i, "u", f"<article><p>Page {i} has text.</p></article>", "x") for i in range(2000, 2012)]
    seen = []
    monkeypatch.setattr(html_extraction.Labeller, "train", lambda self, x, wanted: seen.append(len(x)))
    for most in (5, 20):
        assert html_extraction.train(spark.createDataFrame(pages, PAGES), most) is not None
    assert seen == [5, 12]
    assert html_extraction.train(spark.createDataFrame(pages[:2000], PAGES), 20) is None


def test_held_out_blocks_without_markup(spark, sf001):
    """The network tells main text from the rest on unseen pages whose path names are hidden."""
    pages = read(spark, sf001, "pages")
    model = html_extraction.Labeller(html_extraction.PATH_BUCKETS + html_extraction.WORD_BUCKETS + 7)
    model.weights = html_extraction.train(pages.where("page_id % 5 != 0"))
    cut = [html_extraction.blocks(r.html) for r in pages.where("page_id % 5 = 0").select("html").collect()]
    seen = html_extraction._by_page(cut)
    for x in seen:
        x[:, : html_extraction.PATH_BUCKETS] = 0
        x[:, -2:] = 0
    pairs = [(a, b) for page, own in zip(cut, model.predict(seen)) for a, b in zip(html_extraction.labels(page), own)]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.9
