"""Main text of web pages, by a linear-chain conditional random field over text blocks.

A page is a sequence of leaf blocks.  Their ancestors' tags and names and the
shape of their text speak for or against main text, and neighbours tend to
agree; Viterbi decoding finds the likeliest sequence of labels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.layouts import MARK, labelled_pages

#: Labelled pages that the default model is fitted on.
TRAINING_PAGES = 500

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
SILENT = frozenset("head title script style noscript template textarea select option button svg iframe object canvas audio video math".split())
SECTIONS = frozenset("article main section nav header footer aside form".split())
LEXICON = frozenset(
    "cookie cookies accept subscribe newsletter sign log login copyright © rights reserved privacy terms advertisement sponsored reply comments share tweet follow search password email".split()
)


class Context(NamedTuple):
    """What the ancestors of a block say: all their tags and names, and the innermost of each sort."""

    seen: frozenset[str] = frozenset()
    tag: str = ""
    sections: tuple[str, ...] = ()
    last: tuple[str, ...] = ()

    def within(self, tag: str, names: str) -> "Context":
        """The context inside one more element; repeated tags and names cost nothing."""
        words = tuple(re.findall(r"[a-z]{2,20}", names))
        new = {f"in:{tag}", *(f"name:{word}" for word in words)}
        seen = self.seen if new <= self.seen else self.seen | new
        return Context(seen, tag, (*self.sections, tag)[-2:] if tag in SECTIONS else self.sections, words if names else self.last)

    def features(self) -> list[str]:
        return [*self.seen, f"tag:{self.tag}", f"section:{'>'.join(self.sections)}", *{f"last:{word}" for word in self.last}]


class Block(NamedTuple):
    text: str
    context: Context
    linked: int


class _Blocks(HTMLParser):
    """Cuts a page into leaf blocks: text between the borders of block-level elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Context]] = []
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.silent = self.links = self.linked = 0
        self.text: list[str] = []
        self.blocks: list[Block] = []

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def border(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append(Block(text, self.around(), self.linked))
            self.text, self.linked = [], 0

    def around(self) -> Context:
        return self.open[-1][1] if self.open else Context()

    def leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.depths[tag].pop()
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.border()
            if tag == "body":
                self.leave(0)
            elif self.depths["p"]:
                self.leave(self.depths["p"][0])
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        self.depths[tag].append(len(self.open))
        self.open.append((tag, self.around() if tag in INLINE else self.around().within(tag, names)))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.border()
        if self.depths.get(tag):
            self.leave(self.depths[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space reduced to single spaces.

    Scripts, styles, comments and the head have no blocks; nor has a null page.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.border()
    return parser.blocks


def text_features(block: Block) -> list[str]:
    """What the shape of a block's text says."""
    text = block.text
    words = text.count(" ") + 1
    size = 0 if words < 3 else 1 if words < 6 else 2 if words < 12 else 3 if words < 30 else 4
    share = block.linked / len(text)
    found = ["always", f"size:{size}", f"links:{0 if share < 0.1 else 1 if share < 0.6 else 2}", f"ends:{text[-1] in '.!?:;'}"]
    return found + [f"says:{word}:{size}" for word in LEXICON.intersection(text.lower().split())]


class Model(NamedTuple):
    """Evidence of each feature for main text, and for each pair of neighbouring labels (other, main)."""

    weights: dict[str, float]
    pairs: tuple[tuple[float, float], tuple[float, float]]


def fit(pages: list[tuple[list[Block], list[bool]]], turns: int = 200, rate: float = 0.2, penalty: float = 1e-5) -> Model:
    """Fit the field to labelled pages by gradient ascent on the conditional log-likelihood.

    Features seen in fewer than 5 blocks are left out.
    """
    pages = [(blocks, labels) for blocks, labels in pages if blocks]
    features = [[b.context.features() + text_features(b) for b in blocks] for blocks, _ in pages]
    seen = Counter(f for page in features for block in page for f in block)
    names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= 5))}
    n, longest = len(pages), max(len(blocks) for blocks, _ in pages)
    y, real = np.zeros((n, longest), dtype=int), np.zeros((n, longest), dtype=bool)
    for i, (_, labels) in enumerate(pages):
        real[i, : len(labels)] = True
        y[i, : len(labels)] = labels
    x = np.zeros((int(real.sum()), len(names)), dtype=np.float32)
    for row, block in zip(x, (block for page in features for block in page)):
        row[[names[f] for f in block if f in names]] = 1
    parameters = np.zeros(len(names) + 4)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    both = real[:, 1:] & real[:, :-1]
    truth = np.zeros((2, 2))
    np.add.at(truth, (y[:, :-1][both], y[:, 1:][both]), 1)
    for turn in range(1, turns + 1):
        pairs = parameters[-4:].reshape(2, 2)
        scores = np.zeros((n, longest, 2))
        scores[..., 1][real] = x @ parameters[:-4].astype(np.float32)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + pairs, axis=1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(pairs + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        main = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
        joint = np.exp(
            forward[:, :-1, :, None] + pairs + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        )[both].sum(axis=0)
        slope = np.concatenate(((y - main)[real].astype(np.float32) @ x, (truth - joint).ravel())) / real.sum()
        slope -= penalty * parameters
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        parameters += rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    return Model({f: float(parameters[i]) for f, i in names.items()}, tuple(map(tuple, parameters[-4:].reshape(2, 2).tolist())))


def labelled(html: str) -> tuple[list[Block], list[bool]]:
    """Blocks and labels of a page whose main text is marked."""
    blocks = leaf_blocks(html)
    return [b._replace(text=b.text.replace(MARK, "") or " ") for b in blocks], [MARK in b.text for b in blocks]


@lru_cache(maxsize=1)
def default_model() -> Model:
    """The model fitted on TRAINING_PAGES made-up pages, the same in every run."""
    return fit([labelled(page) for page in labelled_pages(TRAINING_PAGES)])


def decode(blocks: list[Block], model: Model, known: dict | None = None) -> list[bool]:
    """The likeliest labels: which blocks are main text.  ``known`` keeps what ancestors add up to."""
    known = {} if known is None else known
    weights, ((oo, om), (mo, mm)) = model
    other = main = 0.0
    came: list[tuple[bool, bool]] = []
    for block in blocks:
        if (context := known.get(block.context)) is None:
            context = known[block.context] = sum(weights.get(f, 0.0) for f in block.context.features())
        score = context + sum(weights.get(f, 0.0) for f in text_features(block))
        if came:
            came.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        else:
            came.append((False, False))
            main = score
    labels, label = [], main > other
    for back in reversed(came):
        labels.append(label)
        label = back[label]
    return labels[::-1]


def main_text(html: str | None, model: Model, known: dict | None = None) -> str:
    """The main text of one page, a line per block; empty if there is none."""
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, decode(blocks, model, known)) if main)


def extract(pages: DataFrame, model: Model | None = None, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, the page's main text.

    One row per page, whatever its other columns hold; a column named text is
    replaced.  Null and empty pages have an empty text.  Pass a model from
    ``fit`` to use labelled pages of your own.
    """
    fitted = model or default_model()

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict = {}
        for batch in batches:
            yield pd.Series([main_text(page, fitted, known) for page in batch], dtype=object)
            if len(known) > 100_000:
                known.clear()

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")]
    return pages.select(*kept, F.pandas_udf(texts, "string")(F.col(html)).alias("text"))
