"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks. Features of a block are the tags, classes and
roles of its ancestors and the shape of its text. The chain also learns how likely main text and
page furniture follow each other; Viterbi decoding finds the most likely labels of a whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.llm.batches import slices
from marketframe.llm.labelled_pages import labelled_pages

TRAINING_PAGES = 400
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|template|noscript|title|textarea|svg|iframe)(?=[\s/>])[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that close an open element of the same group.
CLOSING = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
           "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
#: Tags that say nothing about what a page uses them for.
PLAIN = frozenset("html body div span table tbody thead tr".split()) | INLINE


#: Lists and tables, whose items don't close those of a list or table around them.
NESTS, ITEMS = ("table", "ul", "ol", "dl"), frozenset(("li", "td", "tr", "th", "dt", "dd"))


@lru_cache(maxsize=1 << 14)
def _features(tag: str, rest: str) -> tuple[str, ...]:
    """What an element's tag, classes, id and role say about the blocks inside it."""
    names = {part for found in NAMES.findall(rest) for part in NAME_PARTS.findall("".join(found).lower())}
    return (*([] if tag in PLAIN else [f"in {tag}"]), *(f"name {n}" for n in sorted(names)))


class OpenElements:
    """The elements that are open at a place of a page, each with the sum of what they all say.

    Positions by tag make every step independent of the depth.
    """

    def __init__(self, measure, nothing):
        self.measure, self.sums = measure, [nothing]
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []

    def last(self, *tags: str) -> int:
        """Position of the innermost open element with one of the tags, or -1."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def open(self, tag: str, rest: str) -> None:
        self.places[tag].append(len(self.tags))
        if tag not in INLINE:
            self.blocks.append(len(self.tags))
        self.tags.append(tag)
        # The header of an article holds its title, that of a page its logo and menu.
        own = tag in ("header", "footer") and self.last("article", "main") >= 0
        self.sums.append(self.sums[-1] + self.measure(_features(f"own {tag}" if own else tag, rest)))

    def close(self, *tags: str) -> None:
        """Close the innermost element with one of the tags and all inside it.

        An inline element around open blocks only stops counting as open itself.
        """
        at = self.last(*tags)
        if at < 0 or (tags[0] in ITEMS and at < self.last(*NESTS)):
            return
        if tags[0] in INLINE and self.blocks and self.blocks[-1] > at:
            self.places[tags[0]].pop()
            return
        for place in range(len(self.tags) - 1, at - 1, -1):
            places = self.places[self.tags.pop()]
            if places and places[-1] == place:
                places.pop()
            if self.blocks and self.blocks[-1] == place:
                self.blocks.pop()
        del self.sums[at + 1:]


def _shape(text: str, linked: int) -> list[str]:
    """Features of a block's text; ``linked`` is the number of its characters inside links."""
    words = text.count(" ") + 1
    size = next((n for n in (2, 5, 12, 30) if words <= n), 99)
    share = 0 if not linked else 1 + min(2, 3 * linked // (len(text) + 1))
    return [f"words {size}", f"links {share}", f"ends {text[-1] in '.!?:;…。'}"]


def page_blocks(page: str, measure=tuple, nothing=()) -> list[tuple]:
    """The texts of a page's leaf blocks in order, each with what its features amount to.

    ``measure`` turns features into values that are added up from the page's root to the block,
    beginning with ``nothing``; by default they are the features themselves.
    """
    blocks, parts = [], []
    elements = OpenElements(measure, nothing)
    linked = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((text, elements.sums[-1] + measure(_shape(text, linked))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * bool(elements.places["a"])

    for token in TOKENS.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if token["end"] or tag == "a":
                elements.close(tag)
            if not token["end"] and tag not in VOID:
                elements.open(tag, token["rest"])
        else:
            close_block()
            if token["end"]:
                elements.close(tag)
            elif tag not in VOID:
                elements.close(*CLOSING.get(tag, ("p",)))
                elements.open(tag, token["rest"])
    add(page[at:])
    close_block()
    return blocks


@dataclass(frozen=True)
class ChainModel:
    """Weights for main text: of every feature, and of each pair of labels in a row."""

    features: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def weigh(self, features: Iterable[str]) -> float:
        return sum(self.features.get(f, 0.0) for f in features)

    def decode(self, scores: list[float]) -> list[bool]:
        """The most likely labels of blocks with these sums of weights (Viterbi)."""
        (oo, om), (mo, mm) = self.steps
        choices = []
        other = main = 0.0
        for at, score in enumerate(scores):
            if at:
                choices.append((mo + main > oo + other, mm + main > om + other))
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
            main += score
        labels = [main > other] if scores else []
        for choice in reversed(choices):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[str, str]], rounds: int = 150, penalty: float = 1e-3) -> ChainModel:
    """Fit the chain to labelled pages by gradient ascent on their likelihood.

    A block is main text if the page's main text has it at the current place.
    """
    rows, labels = [], []
    for page, main in pages:
        blocks, at, marks = page_blocks(page), 0, []
        for text, _ in blocks:
            marks.append(main.startswith(text, at))
            at += (len(text) + 1) * marks[-1]
        if blocks:
            rows.append([features for _, features in blocks])
            labels.append(marks)
    known = {name: i for i, name in enumerate(sorted({f for page in rows for b in page for f in b}))}
    n, length = len(rows), max(map(len, rows))
    real, truth = np.zeros((n, length)), np.zeros((n, length), int)
    for i, marks in enumerate(labels):
        real[i, :len(marks)], truth[i, :len(marks)] = 1, marks
    blocks = [features for page in rows for features in page]
    inputs, filled = np.zeros((len(blocks), len(known))), real > 0
    for i, features in enumerate(blocks):
        for name, count in Counter(features).items():
            inputs[i, known[name]] = count
    both = real[:, 1:] * real[:, :-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1], truth[:, 1:]), both)
    weights, steps = np.zeros(len(known)), np.zeros((2, 2))
    scale = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    for _ in range(rounds):
        emit = np.zeros((n, length, 2))
        emit[filled, 1] = inputs @ weights
        ahead, back = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            new = emit[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
            ahead[:, t] = np.where(real[:, t, None] > 0, new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = np.logaddexp.reduce(steps + (emit[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None] > 0, new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - total) * real
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (emit + back)[:, 1:, None, :]
                       - total[:, :, None, None]) * both[:, :, None, None]
        slopes = ((truth - chance)[filled] @ inputs / n - penalty * weights,
                  (seen - pairs.sum(axis=(0, 1))) / n - penalty * steps)
        for value, slope, size in zip((weights, steps), slopes, scale, strict=True):
            size += slope ** 2
            value += 0.5 * slope / np.sqrt(size)
    return ChainModel({name: float(weights[i]) for name, i in known.items()},
                      tuple(map(tuple, steps.tolist())))


def main_text(page: str, model: ChainModel) -> str:
    """The main text of a page, its blocks joined by a space."""
    blocks = page_blocks(page, model.weigh, 0.0)
    labels = model.decode([score for _, score in blocks])
    return " ".join(text for (text, _), main in zip(blocks, labels, strict=True) if main)


def extract_pages(pages: DataFrame, model: ChainModel | None = None, page: str = "html",
                  keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every whole page: the columns ``keep`` and ``text``.

    Without a ``model``, one is trained on TRAINING_PAGES pages made by rule. A null or empty page,
    or one without main text, has an empty text. Null keys and repeated rows are kept.
    """
    model = model or train(labelled_pages(TRAINING_PAGES))
    source = pages.select(*(pages[name] for name in keep), pages[page].alias("_page"))

    def run(batches):
        for batch in slices(batches, "_page"):
            texts = [main_text(p or "", model) for p in batch.column("_page").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*keep, "text"])

    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in source.schema.fields[:-1]]
    return source.mapInArrow(run, ", ".join([*kinds, "text string"]))
