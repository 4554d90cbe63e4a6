"""Main text of web pages, by a recurrent network that labels every block of a page.

A page is cut into blocks, the leaves of text between block-level tags. Each block is
described by the tags, classes and ids above it, by hashed word counts, and by a few
measures such as its length and share of link text. A bidirectional LSTM reads the
blocks of a page in order, so each is judged in the context of the whole page.

The network is trained on a bounded sample of the pages it is applied to. Labels
come from pages that mark their main part (``article``, ``main``); for part of the training
pages that markup is hidden, so that the network also learns to do without. Where no page marks
its main part, the network is trained on pages made up by rule.
"""

from __future__ import annotations

import html as entities
import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import coded_words, slices

# Pages the network is trained on at most, and rounds over them.
TRAIN_PAGES = 300
ROUNDS = 25
HIDDEN = 12
PATH_BUCKETS, WORD_BUCKETS = 48, 16

# The inside of a tag, up to its end. A quote opens a value only after an equals sign; anywhere else it is a sign like others.
INSIDE = r"""(?>[^>=]+|=\s*+(?>"[^"]*"|'[^']*'|[^\s>]*+))*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/]){INSIDE}(?<=/)>"""
    r"""|<(script|style|noscript|template|svg|iframe|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    rf"""|<(/?)([a-z][^\s/>]*)({INSIDE})>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Their text is never part of the page's main text.
DROPPED = set("select button".split())
SELF_CLOSING = set("p li dt dd tr td th option".split())
MAIN = re.compile(r"^(article|main|post|entry|story)\b|^content$|article-?body|post-?(body|content)|entry-?content")
# Side parts are known by whole words of a name. Names such as has-sidebar describe what is around the text, not the text.
ASIDE = re.compile(
    r"^(?:nav|aside|header|footer|dialog)$|^(?!(?:.*[-_])?(?:has|with|without|no|layout)(?:[-_]|$))(?:.*[-_])?(?:(?:sub)?menus?|side[-_]?bars?|ads?|"
    r"advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|promos?|promotions?|promoted|banners?|cookies?|consent|notices?|alerts?|comments?|reply|replies|"
    r"shares?|sharing|social|related|recommend(?:ed|ations?)?|breadcrumbs?|newsletters?|subscri(?:be|ptions?)|login|popups?|modals?)(?:[-_].*)?$")
CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


@dataclass
class Block:
    """A block's text, the tag, class and id names of each element above it, how many of its characters are links, and whether it is in a form."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: int
    form: bool = False


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space collapsed."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    state = {"links": 0, "dropped": 0, "linked": 0}

    def flush() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            path = tuple(names for tag, names in stack if tag not in INLINE)
            out.append(Block(text, path, min(state["linked"], len(text)), any(tag == "form" for tag, _ in stack)))
        parts.clear()
        state["linked"] = 0

    def add(text: str) -> None:
        if text and not state["dropped"]:
            parts.append(text)
            state["linked"] += len(text) if state["links"] else 0

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            tag = stack[-1][0]
            if tag not in INLINE:
                flush()
            stack.pop()
            state["dropped"] -= tag in DROPPED
            state["links"] -= tag == "a"

    page, at = page or "", 0
    for m in TOKEN.finditer(page):
        add(page[at: m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
        else:
            flush()
            if stack and stack[-1][0] == "head" and tag not in VOID:  # what cannot be in a head ends it, closed or not
                close(len(stack) - 1)
            if tag in SELF_CLOSING:  # <p> ends an open <p>, also one with unclosed <b> in it
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        close(k)
                    elif stack[k][0] in INLINE:
                        continue
                    break
        if tag not in VOID and not m[4].endswith("/"):
            # Names of the whole page say nothing about its parts.
            given = NAMES.findall(m[4]) if m[4] and tag not in ("html", "body") else []
            names = [n for v in given for n in CAMEL.sub("-", "".join(v)).lower().split()]
            stack.append((tag, (tag, *names)))
            state["dropped"] += tag in DROPPED
            state["links"] += tag == "a"
    add(page[at:])
    close(0)
    flush()
    return out


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_BUCKETS


@lru_cache(1 << 14)
def _marks(path: tuple[tuple[str, ...], ...]) -> tuple[bool, bool, bool]:
    """Whether a main-part name and a side name are above a block, and whether no main-part name is nearer than the side name."""
    main = side = near = False
    for names in path:
        own = any(MAIN.search(n) for n in names)
        main |= own
        if any(ASIDE.search(n) for n in names):
            side = near = True
        elif own:
            near = False
    return main, side, near


def marked(page: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks are in a part named as main, and which in one named as a side part.

    A main part may lie in an element with a side name. Where most main text does, that element
    wraps the page, and the nearer name decides. Otherwise it is a side part, such as a list of related articles.
    """
    main, side, near = np.array([_marks(b.path) for b in page], bool).reshape(-1, 3).T
    size = np.array([len(b.text) for b in page], np.int64)
    return main, near if size[main & side & ~near].sum() > size[main & ~side].sum() else side


def in_forms(page: list[Block]) -> np.ndarray:
    """Which blocks are part of a form; none where forms hold most of the text, as where one wraps the whole page."""
    form = np.array([b.form for b in page], bool)
    size = np.array([len(b.text) for b in page], np.int64)
    return form & (2 * size[form].sum() <= size.sum())


def features(pages: list[list[Block]]) -> np.ndarray:
    """One row per block of all pages: path names, hashed words, and measures of the block."""
    every = [b for page in pages for b in page]
    x = np.zeros((len(every), PATH_BUCKETS + WORD_BUCKETS + 7), np.float32)
    if not every:
        return x
    known: dict[tuple[tuple[str, ...], ...], np.ndarray] = {}
    for k, b in enumerate(every):
        row = known.get(b.path)
        if row is None:
            row = known[b.path] = np.zeros(PATH_BUCKETS, np.float32)
            row[[_bucket(n) for n in [n for names in b.path for n in names][-12:] if n != "form"]] = 1
        x[k, :PATH_BUCKETS] = row
    codes, starts, words = coded_words(pa.array([b.text for b in every]))
    bucket = np.array([zlib.crc32(w.lower().encode()) % WORD_BUCKETS for w in words.to_pylist()], np.int64)[codes]
    n = np.diff(starts)
    owner = np.repeat(np.arange(len(every)), n)
    counts = np.bincount(owner * WORD_BUCKETS + bucket, minlength=len(every) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    x[:, PATH_BUCKETS: PATH_BUCKETS + WORD_BUCKETS] = counts / np.maximum(n, 1)[:, None]
    x[:, -7] = np.minimum(np.log1p(n) / 4, 2)
    x[:, -6] = [b.linked / len(b.text) for b in every]
    x[:, -5] = [b.text[-1] in ".!?…\"”»" for b in every]
    x[:, -4] = np.concatenate([np.arange(len(p)) / len(p) for p in pages if p])
    x[:, -3] = np.concatenate([in_forms(p) for p in pages])
    x[:, -2:] = np.concatenate([np.transpose(marked(p)) for p in pages])
    return x


def labels(page: list[Block]) -> np.ndarray | None:
    """Which blocks lie in the part a page marks as its main one; None where it marks none."""
    main, side = marked(page)
    wanted = main & ~side & ~in_forms(page)
    return wanted if wanted.any() else None


class Labeller:
    """A bidirectional LSTM over the blocks of a page with one output per block."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = []
        for _ in range(2):
            bias = np.zeros(4 * hidden, np.float32)
            bias[hidden: 2 * hidden] = 1  # remember by default
            self.weights += [rng.normal(0, inputs ** -0.5, (inputs, 4 * hidden)).astype(np.float32),
                             rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden)).astype(np.float32), bias]
        self.weights += [rng.normal(0, 0.1, 2 * hidden).astype(np.float32), np.zeros(1, np.float32)]

    def _direction(self, x: np.ndarray, mask: np.ndarray, w: list[np.ndarray]) -> tuple[np.ndarray, list]:
        """States after each block, for pages side by side (time, page, input), and what training needs."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        states, kept = [], []
        given = x @ w[0] + w[2]
        for t in range(len(x)):
            gates = given[t] + h @ w[1]
            i, f, o = (1 / (1 + np.exp(-np.clip(g, -30, 30))) for g in np.split(gates[:, : 3 * self.hidden], 3, axis=1))
            g = np.tanh(gates[:, 3 * self.hidden:])
            m = mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            kept.append((h, c, i, f, o, g, squashed, m))
            c = np.where(m, new, c)
            h = np.where(m, o * squashed, h)
            states.append(h)
        return np.stack(states), kept

    def _both(self, x: np.ndarray, mask: np.ndarray):
        ahead, kept_a = self._direction(x, mask, self.weights[:3])
        back, kept_b = self._direction(x[::-1], mask[::-1], self.weights[3:6])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states, kept_a, kept_b, states @ self.weights[6] + self.weights[7]

    def _gradients(self, x: np.ndarray, kept: list, w: list[np.ndarray], out: np.ndarray) -> list[np.ndarray]:
        """Gradients of one direction's weights, given those of its states."""
        dh = dc = np.zeros_like(kept[0][0])
        dgates = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        recurrent = np.zeros_like(w[1])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed, m = kept[t]
            dh = dh + out[t]
            here = np.where(m, dh, 0)
            dnew = np.where(m, dc, 0) + here * o * (1 - squashed ** 2)
            own = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), here * squashed * o * (1 - o), dnew * i * (1 - g ** 2)], axis=1)
            dgates[t] = own
            recurrent += h.T @ own
            dh = np.where(m, own @ w[1].T, dh)
            dc = np.where(m, dnew * f, dc)
        flat = dgates.reshape(-1, 4 * self.hidden)
        return [x.reshape(-1, x.shape[2]).T @ flat, recurrent, flat.sum(axis=0)]

    def train(self, pages: list[np.ndarray], wanted: list[np.ndarray], rounds: int = ROUNDS, seed: int = 5) -> None:
        """Fit the weights with Adam; main-part markup is hidden in a third of the pages of each round."""
        rng = np.random.default_rng(seed)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 16):
                chosen = order[at: at + 16]
                x, mask = side_by_side([pages[k] for k in chosen])
                y, _ = side_by_side([wanted[k][:, None].astype(np.float32) for k in chosen])
                unmarked = rng.random(len(chosen)) < 1 / 3
                x[:, unmarked, :PATH_BUCKETS] = 0
                x[:, unmarked, -2:] = 0
                states, kept_a, kept_b, logits = self._both(x, mask)
                error = np.where(mask, 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[:, :, 0], 0) / mask.sum()
                out = error[:, :, None] * self.weights[6]
                slopes = [*self._gradients(x, kept_a, self.weights[:3], out[:, :, : self.hidden]),
                          *self._gradients(x[::-1], kept_b, self.weights[3:6], out[::-1, :, self.hidden:]),
                          np.einsum("tp,tph->h", error, states), error.sum(keepdims=True)[0]]
                step += 1
                for w, g, a, b in zip(self.weights, slopes, first, second):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= 0.01 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks belong to its main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        at = 0
        while at < len(order):
            # Pages of like length side by side, fewer of them the longer they are.
            many = max(1, min(256, 40_000 // max(1, len(pages[order[min(at + 255, len(order) - 1)]]))))
            chosen = order[at: at + many]
            at += many
            if not len(pages[chosen[-1]]):
                continue
            x, mask = side_by_side([pages[k] for k in chosen])
            main = self._both(x, mask)[3] > 0
            for j, k in enumerate(chosen):
                out[k] = main[: len(pages[k]), j]
        return out


def side_by_side(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages padded to one length as (time, page, value), and where they have blocks."""
    most = max(map(len, pages))
    x = np.zeros((most, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((most, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
        mask[: len(page), k] = True
    return x, mask


def _by_page(pages: list[list[Block]]) -> list[np.ndarray]:
    return np.split(features(pages), np.cumsum([len(p) for p in pages])[:-1]) if pages else []


def _text(rng: random.Random, words: int, end: str = ".") -> str:
    """Made-up words; only their number and signs tell anything."""
    return " ".join("".join(rng.choice(["ba", "de", "ki", "lo", "mu", "sta", "ren", "ti", "o", "an"]) for _ in range(rng.randrange(1, 4))) for _ in range(words)).capitalize() + end


def made_up_page(rng: random.Random) -> str:
    """A page with an ``article`` and some of the parts that usually surround one."""

    def links(tag: str) -> str:
        return "".join(f"<{tag}><a href=x>{_text(rng, rng.randrange(1, 5), '')}</a></{tag}>" for _ in range(rng.randrange(1, 10)))

    before = [f"<header><p>{_text(rng, 2, '')}</p></header>", f"<nav><ul>{links('li')}</ul></nav>", f"<div>{links('div')}</div>", f"<div class=menu>{links('span')}</div>",
              f"<div class=ad><p>{_text(rng, rng.randrange(3, 15))}</p></div>", f"<div class=cookie-notice>{_text(rng, rng.randrange(5, 30))}</div>", "<form><p>Search</p></form>"]
    after = [f"<aside><p>{_text(rng, 2, '')}</p><ul>{links('li')}</ul></aside>", f"<div class=comments><p>{_text(rng, rng.randrange(2, 40))}</p></div>",
             f"<div class=related><p>{_text(rng, rng.randrange(2, 5), '')}</p>{links('p')}</div>", f"<footer><p>&copy; {_text(rng, 3)}</p></footer>", f"<div>{links('div')}</div>",
             f"<div><p>&copy; 2020 {_text(rng, 2, '')}</p></div>"]
    inside = [f"<h1>{_text(rng, rng.randrange(1, 9), '')}</h1>"] * rng.randrange(2)
    for _ in range(rng.randrange(1, 12)):
        link = f"<a href=x>{_text(rng, 2, '')}</a> " * (rng.random() < 0.2)
        inside.append(rng.choice([f"<p>{link}{_text(rng, rng.randrange(1, 80))}</p>"] * 5 + [
            f"<h2>{_text(rng, rng.randrange(1, 6), '')}</h2>", f"<p>{_text(rng, rng.randrange(1, 6), rng.choice('.!?:'))}</p>", f"<div>{_text(rng, rng.randrange(5, 90))}</div>",
            "<ul>" + "".join(f"<li>{_text(rng, rng.randrange(1, 12), '')}</li>" for _ in range(rng.randrange(1, 6))) + "</ul>"]))
    return (f"<body>{''.join(rng.sample(before, rng.randrange(5)))}<article>{''.join(inside)}</article>"
            f"{''.join(rng.sample(after, rng.randrange(5)))}</body>")


@lru_cache(maxsize=1)
def default_weights(pages: int = 2 * TRAIN_PAGES, seed: int = 3) -> list[np.ndarray]:
    """Weights for pages that mark no main part, fitted on made-up ones whose ``article`` is replaced by a plain element."""
    rng = random.Random(seed)
    made_up = [made_up_page(rng) for _ in range(pages)]
    model = Labeller(PATH_BUCKETS + WORD_BUCKETS + 7)
    model.train(_by_page([blocks(p.replace("article>", "div>")) for p in made_up]), [labels(blocks(p)) for p in made_up])
    return model.weights


def train(pages: DataFrame, most: int = TRAIN_PAGES) -> list[np.ndarray] | None:
    """Weights fitted on up to ``most`` pages that mark their main part; None where no page does.

    A share of all pages is searched for them, and a larger one until it holds enough.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 4 << 20):
                cut = [blocks(h.as_py()) for h in part.column("html")]
                wanted = [labels(page) for page in cut]
                own = [k for k, y in enumerate(wanted) if y is not None]
                x = _by_page([cut[k] for k in own])
                yield pa.RecordBatch.from_arrays(
                    [part.column("draw").take(pa.array(own, pa.int64())), pa.array([v.tobytes() for v in x], pa.binary()),
                     pa.array([wanted[k].tobytes() for k in own], pa.binary())], ["draw", "x", "y"])

    drawn = pages.select("html", (F.xxhash64("html") / float(2 ** 64) + 0.5).alias("draw"))
    share = min(1.0, 2 * most / max(pages.count(), 1))
    while True:
        rows = drawn.where(F.col("draw") <= share).mapInArrow(describe, "draw double, x binary, y binary").orderBy("draw", "x").limit(most).collect()
        if len(rows) == most or share == 1:
            break
        share = min(1.0, 4 * share)
    if not rows:
        return None
    wanted = [np.frombuffer(r.y, bool) for r in rows]
    model = Labeller(PATH_BUCKETS + WORD_BUCKETS + 7)
    model.train([np.frombuffer(r.x, np.float32).reshape(len(y), -1) for r, y in zip(rows, wanted)], wanted)
    return model.weights


def extract(pages: DataFrame, weights: list[np.ndarray] | None = None) -> DataFrame:
    """The main text of pages (``page_id``, ``url``, ``html``), one row each.

    Returns ``page_id``, ``url`` and ``text``: the blocks of the main part, one per line,
    empty for pages without any (null and empty ones among them). The network is trained
    on the given pages unless ``weights`` are passed, or on made-up ones where none marks its main part. Repeated rows are read alike;
    other columns are ignored.
    """
    weights = weights or train(pages) or default_weights()
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Labeller(PATH_BUCKETS + WORD_BUCKETS + 7)
        model.weights = shared.value
        for batch in batches:
            for part in slices(batch, "html", 4 << 20):
                cut = [blocks(h.as_py()) for h in part.column("html")]
                main = model.predict(_by_page(cut))
                text = ["\n".join(b.text for b, m in zip(page, own) if m) for page, own in zip(cut, main)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
