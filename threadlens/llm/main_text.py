"""Extract the main text of web pages with a recurrent block labeller.

A page is read as a sequence of text blocks. A bidirectional LSTM, written and trained in
numpy, reads for each block a hashed vector of its tag path, one of its words, and its
length, links and punctuation, and labels every block with the whole page as context.

There are no labelled pages to learn from, so the teacher is markup that names its parts:
blocks in an article or main element count as main text, those in menus, footers, forms and
the like don't. Training pages also appear in variants in which the article has another
container and made-up side parts hold text of other pages, so that the network learns more
layouts than the sample has.

Defined cases: a null or empty page has an empty text; rows with the same id are separate
pages; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.blocks import Block, page_blocks

PATH_SIZE, WORD_SIZE, EXTRA_SIZE = 64, 12, 5
# Names on a tag path that mark main text, and those that mark other parts of a page.
MAIN = frozenset("article main .article .content .post .entry .story".split())
ASIDE = frozenset(
    "head nav footer aside form button select menu dialog noscript iframe textarea label "
    ".nav .menu .footer .sidebar .ad .ads .advert .advertisement .banner .cookie .consent .notice .alert "
    ".comment .comments .share .social .related .promo .popup .newsletter .subscribe .breadcrumb .sponsored "
    ".form .login .search .widget .disclaimer .legal".split())
# Containers for the variants of training pages.
MAIN_PATHS = [("article",), ("main",), ("div", ".content"), ("div", ".post"), ("section", ".entry"),
              ("div", ".article"), ("main", "article"), ("div", ".story"), ("div",), ()]
ASIDE_PATHS = [(tag,) for tag in ("nav", "footer", "aside", "form", "header", "dialog", "noscript")] + [
    ("div", name) for name in sorted(ASIDE) if name.startswith(".")] + [
    ("section", ".comments"), ("aside", ".sidebar"), ("ul", ".menu"), ("form", "label"), ("form", "button")]


_path_vectors: dict[tuple[str, ...], np.ndarray] = {}


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Sum of a fixed random vector for each name on the path."""
    if path not in _path_vectors:
        if len(_path_vectors) >= 1 << 14:
            _path_vectors.clear()
        _path_vectors[path] = sum((np.random.default_rng(crc32(name.encode())).standard_normal(PATH_SIZE) / 4
                                   for name in sorted(set(path))), np.zeros(PATH_SIZE))
    return _path_vectors[path]


def block_vector(block: Block) -> np.ndarray:
    """What the network reads of one block."""
    words = block.text.split()
    slots = np.bincount([crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
    size = len(block.text)
    stops = sum(block.text.count(c) for c in ".,;?!")
    extra = [np.log1p(size) / 4, min(1.0, block.linked / size), 4 * stops / (len(words) + 1),
             float(size > 200), float("h1" in block.path)]
    return np.concatenate([_path_vector(block.path), slots / len(words), extra])


def teacher_label(block: Block, within_main: bool) -> bool:
    """Whether markup says that a block is main text; ``within_main``: the page has such a part."""
    path = set(block.path)
    if path & ASIDE or ("header" in path or ".header" in path) and not path & MAIN:
        return False
    return bool(path & MAIN) or not within_main


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Weights of an LSTM for each direction (``w``, ``b``) and of the output layer (``v``, ``c``)."""

    weights: dict[str, np.ndarray]
    hidden: int

    def _run(self, x: np.ndarray, mask: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states over time; x is (time, pages, features), mask is 0 after a page's end."""
        w, b, n = self.weights["w" + side], self.weights["b" + side], self.hidden
        h, c, out = np.zeros((x.shape[1], n)), np.zeros((x.shape[1], n)), np.zeros((*x.shape[:2], n))
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            z = np.concatenate([x[t], h], axis=1)
            a = z @ w + b
            gates, g = _sigmoid(a[:, :3 * n]), np.tanh(a[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            new_c = (f * c + i * g) * mask[t][:, None]
            new_h = o * np.tanh(new_c)
            if keep is not None:
                keep.append((t, z, i, f, o, g, c, new_c))
            h, c = new_h, new_c
            out[t] = h
        return out

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, mask, "f"), self._run(x, mask, "r")], axis=2)
        return _sigmoid(both @ self.weights["v"] + self.weights["c"])

    def slopes(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy, by backpropagation through time."""
        tapes = {"f": [], "r": []}
        both = np.concatenate([self._run(x, mask, s, tapes[s]) for s in "fr"], axis=2)
        miss = (_sigmoid(both @ self.weights["v"] + self.weights["c"]) - labels) * mask / mask.sum()
        out = {"v": np.einsum("tp,tph->h", miss, both), "c": miss.sum()}
        n = self.hidden
        for k, side in enumerate("fr"):
            w = self.weights["w" + side]
            dw, db = np.zeros_like(w), np.zeros(4 * n)
            dh_next = dc_next = np.zeros((x.shape[1], n))
            for t, z, i, f, o, g, c, new_c in reversed(tapes[side]):
                dh = miss[t][:, None] * self.weights["v"][k * n:(k + 1) * n] + dh_next
                squashed = np.tanh(new_c)
                dc = (dc_next + dh * o * (1 - squashed ** 2)) * mask[t][:, None]
                da = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                     dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                dw += z.T @ da
                db += da.sum(axis=0)
                dh_next, dc_next = (da @ w.T)[:, x.shape[2]:], dc * f
            out["w" + side], out["b" + side] = dw, db
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    size = PATH_SIZE + WORD_SIZE + EXTRA_SIZE
    x = np.zeros((max(map(len, pages)), len(pages), size))
    mask = np.zeros(x.shape[:2])
    for k, page in enumerate(pages):
        x[:len(page), k] = page
        mask[:len(page), k] = 1
    return x, mask


def _variant(blocks: list[Block], labels: list[bool], texts: list[Block], random) -> tuple[list[Block], list[bool]]:
    """The page with another main container and added side parts, made up for training."""
    main = MAIN_PATHS[random.integers(len(MAIN_PATHS))]
    leaf = lambda b: tuple(n for n in b.path[-2:] if n not in MAIN and n not in ("html", "body"))
    page = [(Block(b.text, ("html", "body", *main, *leaf(b)), b.linked) if y else b, y)
            for b, y in zip(blocks, labels)]
    for _ in range(random.integers(1, 5)):
        side = ASIDE_PATHS[random.integers(len(ASIDE_PATHS))]
        around = main if random.random() < 0.3 and side != ("header",) else ()
        at = random.integers(len(page) + 1)
        page[at:at] = [(Block(b.text, ("html", "body", *around, *side, *random.choice(["p", "li", "div", "h3"], 1)), b.linked), False)
                       for b in (texts[random.integers(len(texts))] for _ in range(random.integers(1, 4)))]
    return [b for b, _ in page], [y for _, y in page]


def fit_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = 240,
                 sample_chars: int = 60_000, variants: int = 3, hidden: int = 16, epochs: int = 50,
                 seed: int = 3) -> BlockLabeller:
    """Train on at most ``sample_pages`` pages of up to ``sample_chars`` characters, drawn by id."""
    random = np.random.default_rng(seed)
    rows = (pages.where(F.length(html_col).between(1, sample_chars))
            .select(F.col(html_col).alias("html"), F.xxhash64(F.lit(seed), id_col).alias("draw"))
            .orderBy("draw", "html").limit(sample_pages).collect())
    inputs, size = PATH_SIZE + WORD_SIZE + EXTRA_SIZE, hidden
    weights = {f"{kind}{side}": value for side in "fr" for kind, value in (
        ("w", random.standard_normal((inputs + size, 4 * size)) / np.sqrt(inputs + size)),
        ("b", np.repeat([0.0, 1.0, 0.0, 0.0], size)))}
    model = BlockLabeller(weights | {"v": random.standard_normal(2 * size) / 8, "c": np.zeros(())}, hidden)
    sequences = [s for s in (page_blocks(r["html"]) for r in rows) if s]
    if not sequences:
        return model
    texts = [b for s in sequences for b in s]
    examples = []
    for blocks in sequences:
        within = any(set(b.path) & MAIN for b in blocks)
        labels = [teacher_label(b, within) for b in blocks]
        examples += [(blocks, labels)] + [_variant(blocks, labels, texts, random) for _ in range(variants)]
    examples.sort(key=lambda e: len(e[0]))
    batches = []
    for at in range(0, len(examples), 64):
        part = examples[at:at + 64]
        x, mask = _padded([np.stack([block_vector(b) for b in blocks]) for blocks, _ in part])
        labels = np.zeros(mask.shape)
        for k, (_, own) in enumerate(part):
            labels[:len(own), k] = own
        batches.append((x, mask, labels))
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    steps = 0
    for epoch in range(epochs):
        for at in random.permutation(len(batches)):
            steps += 1
            rate = 0.01 * (1 - epoch / epochs) + 1e-4
            for k, slope in model.slopes(*batches[at]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9 ** steps)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** steps)) + 1e-8)
    return model


def main_texts(htmls: list[str | None], model: BlockLabeller) -> list[str]:
    """The main text of each page: its blocks labelled so, joined by spaces."""
    pages = [page_blocks(html) for html in htmls]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    while order:
        longest = len(pages[order[-1]])
        group = order[-max(1, min(256, 20_000 // longest)):]
        del order[-len(group):]
        x, mask = _padded([np.stack([block_vector(b) for b in pages[k]]) for k in group])
        chosen = model.probabilities(x, mask) >= 0.5
        for column, k in enumerate(group):
            texts[k] = " ".join(b.text for b, keep in zip(pages[k], chosen[:, column]) if keep)
    return texts


def extract_main_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html",
                      keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``keep`` of every page with its main ``text``."""
    names = [f"_keep{k}" for k in range(len(keep))]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                yield part[names].assign(text=main_texts(part["_html"].tolist(), model))

    kinds = [f"{n} {pages.schema[c].dataType.simpleString()}" for n, c in zip(names, keep)]
    return (pages.select(*[F.col(c).alias(n) for n, c in zip(names, keep)], F.col(html_col).alias("_html"))
            .mapInPandas(extract, ", ".join([*kinds, "text string"]))
            .select(*[F.col(n).alias(c) for n, c in zip(names, keep)], "text"))
