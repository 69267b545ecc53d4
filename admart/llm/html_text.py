"""Main text of web pages, by a recurrent labeller that reads all blocks of a page in order.

A page is cut into leaf blocks of text. Each is described by the tags, classes
and ids above it, by hashed vectors of its words and by its length, and a
bidirectional LSTM marks the blocks that belong to the article, with the whole
page as context. It learns from pages whose own markup names their parts
(``article``, ``nav``, ``aside`` ...) and from layouts composed of such parts
with the class names that sites use for them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages of the table that the labeller learns from, chosen by a hash of their text, and blocks used of each.
SAMPLE_PAGES, SAMPLE_BLOCKS = 120, 64
COMPOSED_PAGES = 300
PATH_SIZE, WORD_SIZE, HIDDEN = 48, 12, 16
#: Pages labelled side by side.
PAGES_AT_ONCE = 256

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*+)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
_BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead tr ul".split()
)
#: Open elements that a new one of the given name ends, up to the nearest list or table.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"ul", "ol", "dl", "menu", "table", "select"}


class Block(NamedTuple):
    """A leaf block: names of the elements above it, with their classes and ids, and its text."""

    path: tuple[str, ...]
    text: str


def read_blocks(page: str) -> list[Block]:
    """A page's blocks in order, character references decoded and white space made single spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()

    def finish() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(path, text))
        parts.clear()

    def add(raw: str) -> None:
        nonlocal path
        if raw:
            if not parts:
                path = tuple(label for _, label in stack)
            parts.append(html.unescape(raw))

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        closing, name, attributes = token.group(2, 3, 4) if token[3] else token.group(5, 6, 7)
        if not name:
            continue
        name = name.lower()
        if name in _BLOCK:
            finish()
        elif name == "br":
            parts.append(" " if parts else "")
        if closing:
            if any(n == name for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in _VOID and not attributes.endswith("/"):
            ended = _ENDS.get(name, set()) | ({"p"} if name in _BLOCK else set())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ended:
                    del stack[i:]
                elif stack[i][0] in _HOLDS:
                    break
            named = " ".join(" ".join(x) for x in _NAMED.findall(attributes)) if attributes else ""
            stack.append((name, f"{name} {named}".strip().lower()))
    add(page[at:])
    finish()
    return blocks


#: Containers of the article and of everything around it, as sites write them.
MAIN_PARTS = ["article", "main", "div content", "div post", "div entry", "section article", "div main", "div story", "div body text"]
OTHER_PARTS = [
    "nav", "footer", "aside", "form", "header", "div ad", "div ads banner", "div advert", "div sponsored promo", "div sidebar", "div menu",
    "ul nav menu", "div navbar", "div breadcrumb", "div cookie notice", "div consent banner", "div alert notice", "div popup modal",
    "section comments", "div comments", "div comment", "ol commentlist", "div reply respond", "div related", "div share social",
    "div newsletter subscribe", "div footer", "div header", "div login", "div search", "div widget", "div copyright", "div pagination",
]
_MAIN_NAMES = {"article", "main"}
_OTHER_NAMES = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
_OTHER_WORDS = {w for p in OTHER_PARTS for w in p.split()[1:]}


def named_part(path: tuple[str, ...]) -> float:
    """What the markup itself says of a block: 1 article, 0 anything else on the page, NaN if it says nothing."""
    verdict = np.nan
    for label in path:
        name, *words = re.findall(r"[a-z0-9]+", label) or [""]
        if name in _OTHER_NAMES or _OTHER_WORDS.intersection(words) or (name == "header" and verdict != 1):
            return 0.0
        if name in _MAIN_NAMES or label in MAIN_PARTS:
            verdict = 1.0
    return verdict


def compose(rng: np.random.Generator, words: list[str]) -> list[Block]:
    """A page layout with an article among and around other parts, filled with the given words."""
    say = lambda low, high: " ".join(rng.choice(words, rng.integers(low, high)))

    def other(above: tuple[str, ...]) -> list[Block]:
        part = (*above, rng.choice(OTHER_PARTS))
        inner = [("ul", "li", "a"), ("p",), ("div",), ("a",), (), ("div", "p"), ("label",), ("h3",), ("span",)][rng.integers(9)]
        return [Block((*part, *inner), say(1, 40 if rng.random() < 0.3 else 9)) for _ in range(rng.integers(1, 7))]

    frame = ("html", "body", *[["div page", "div wrapper", "div"][rng.integers(3)]] * rng.integers(0, 2))
    blocks = [b for _ in range(rng.integers(0, 5)) for b in other(frame)]
    article = (*frame, rng.choice(MAIN_PARTS[:2] if rng.random() < 0.6 else MAIN_PARTS))
    blocks.append(Block((*article, "h1"), say(2, 12)))
    for _ in range(rng.integers(1, 12)):
        inner = [("p",), ("p",), ("p", "b"), ("h2",), ("ul", "li"), ("blockquote", "p"), ("div", "p"), ("table", "tr", "td"), ("pre",), ()][rng.integers(10)]
        blocks.append(Block((*article, *inner), say(1, 80 if rng.random() < 0.7 else 6)))
        if rng.random() < 0.1:
            blocks += other(article)
    return blocks + [b for _ in range(rng.integers(0, 5)) for b in other(frame)]


def _token_vector(token: str, size: int) -> np.ndarray:
    return np.random.default_rng(crc32(token.encode())).normal(size=size)


_WORD_VECTORS = np.random.default_rng(5).normal(size=(4096, WORD_SIZE)).astype(np.float32)


class Describer:
    """Input vectors of blocks; paths that were seen before are remembered."""

    def __init__(self) -> None:
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def path(self, path: tuple[str, ...]) -> np.ndarray:
        if path not in self.paths:
            if len(self.paths) > 20_000:
                self.paths.clear()
            tokens = sorted({t for label in path for t in re.findall(r"[a-z0-9]+", label)} - {"html", "body"})
            self.paths[path] = sum((_token_vector(t, PATH_SIZE) for t in tokens), np.zeros(PATH_SIZE)) / 2
        return self.paths[path]

    def describe(self, blocks: list[Block]) -> np.ndarray:
        found = np.empty((len(blocks), PATH_SIZE + WORD_SIZE + 2))
        for i, block in enumerate(blocks):
            words = block.text.encode("utf-8", "replace").split()
            slots = np.fromiter(map(crc32, words), np.int64, len(words)) & 4095
            found[i, :PATH_SIZE] = self.path(block.path)
            found[i, PATH_SIZE:-2] = _WORD_VECTORS[slots].mean(0) if words else 0
            found[i, -2:] = np.log1p(len(words)) / 3, block.text[-1:] in ".!?"
        return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM with one output per block; weights are one matrix per direction and an output vector."""

    def __init__(self, seed: int = 7):
        rng, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 2
        self.weights = [rng.normal(size=(size + HIDDEN + 1, 4 * HIDDEN)) / np.sqrt(size) for _ in range(2)] + [rng.normal(size=2 * HIDDEN + 1) / 4]

    @staticmethod
    def _run(x: np.ndarray, real: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction over (step, page, input); padding keeps the state."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        out, kept = np.empty((*x.shape[:2], HIDDEN)), []
        for t in range(len(x)):
            given = np.concatenate([x[t], h, np.ones((len(h), 1))], 1)
            gates = given @ w
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            kept.append((given, i, f, o, g, c, new))
            h, c = np.where(real[t], o * np.tanh(new), h), np.where(real[t], new, c)
            out[t] = h
        return out, kept

    @staticmethod
    def _run_back(error: np.ndarray, real: np.ndarray, w: np.ndarray, kept: list) -> np.ndarray:
        """Gradient of one direction's weights from the errors at its states."""
        slope, dh, dc = np.zeros_like(w), np.zeros(error.shape[1:]), np.zeros(error.shape[1:])
        for t in reversed(range(len(error))):
            given, i, f, o, g, old, new = kept[t]
            dh = dh + error[t]
            th, on = np.tanh(new), real[t]
            dnew = np.where(on, dc + dh * o * (1 - th * th), 0)
            gates = np.concatenate([dnew * g * i * (1 - i), dnew * old * f * (1 - f), np.where(on, dh * th, 0) * o * (1 - o), dnew * i * (1 - g * g)], 1)
            slope += given.T @ gates
            dh = np.where(on, (gates @ w.T)[:, -HIDDEN - 1 : -1], dh)
            dc = np.where(on, dnew * f, dc)
        return slope

    def _pad(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]))
        real = np.zeros((*x.shape[:2], 1), bool)
        for j, page in enumerate(pages):
            x[: len(page), j], real[: len(page), j] = page, True
        return x, real

    def _forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        ahead, kept = self._run(x, real, self.weights[0])
        back, kept_back = self._run(x[::-1], real[::-1], self.weights[1])
        states = np.concatenate([ahead, back[::-1], np.ones((*x.shape[:2], 1))], 2)
        return _sigmoid(states @ self.weights[2]), states, [kept, kept_back]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, seed: int = 9) -> None:
        """Adam steps on the mean log loss of blocks with a label (NaN has none)."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        by_length = np.argsort([len(p) for p in pages], kind="stable")
        batches = [by_length[a : a + 24] for a in range(0, len(pages), 24)]
        for _ in range(rounds):
            for batch in rng.permutation(len(batches)):
                x, real = self._pad([pages[i] for i in batches[batch]])
                truth, _ = self._pad([labels[i][:, None] for i in batches[batch]])
                found, states, kept = self._forward(x, real)
                known = real[:, :, 0] & ~np.isnan(truth[:, :, 0])
                error = np.where(known, found - np.nan_to_num(truth[:, :, 0]), 0) / max(1, known.sum())
                spread = error[:, :, None] * self.weights[2]
                slopes = [
                    self._run_back(spread[:, :, :HIDDEN], real, self.weights[0], kept[0]),
                    self._run_back(spread[::-1, :, HIDDEN:-1], real[::-1], self.weights[1], kept[1]),
                    np.einsum("tp,tph->h", error, states),
                ]
                step += 1
                for w, m, s, d in zip(self.weights, mean, square, slopes, strict=True):
                    m += 0.1 * (d - m)
                    s += 0.01 * (d * d - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability of every block to be part of the article."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for at in range(0, len(order), PAGES_AT_ONCE):
            part = order[at : at + PAGES_AT_ONCE]
            scores = self._forward(*self._pad([pages[i] for i in part]))[0]
            for j, i in enumerate(part):
                found[i] = scores[: len(pages[i]), j]
        return found


def learn(pages: DataFrame) -> Labeller:
    """Fit a labeller to composed layouts and to a bounded sample of pages whose markup names their parts."""
    given = pages.select(F.col("html").cast("string").alias("html")).where("html is not null").withColumn("draw", F.xxhash64("html"))
    last = given.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES).agg(F.max("draw")).first()[0]
    sample = given.where(F.col("draw") <= last).groupBy("draw").agg(F.min("html").alias("html")).orderBy("draw").collect() if last is not None else []
    read = [read_blocks(r.html)[:SAMPLE_BLOCKS] for r in sample]
    words = sorted({w for blocks in read for b in blocks for w in b.text.split()[:30]}) or ["word", "text", "more"]
    rng, describer, labeller = np.random.default_rng(21), Describer(), Labeller()
    read = [b for b in read if b] + [compose(rng, words) for _ in range(COMPOSED_PAGES)]
    labeller.fit([describer.describe(b) for b in read], [np.array([named_part(x.path) for x in b]) for b in read])
    return labeller


def main_text(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """(page_id, url, text, n_chars): each page's article, one line per block; a null or empty page has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller or learn(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = Describer()
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                read = [read_blocks(page or "") for page in part["html"].to_pylist()]
                scores = shared.value.predict([describer.describe(b) for b in read])
                texts = ["\n".join(b.text for b, s in zip(blocks, found, strict=True) if s > 0.5) for blocks, found in zip(read, scores, strict=True)]
                columns = [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    given = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return given.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
