"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

Each block of a page is main text or not. The field weighs what stands around a block (tags and the
words of their classes and ids), the shape of its text, and how the labels of neighbours follow each
other. It is trained on labelled pages, which :func:`labelled_pages` writes in the ways that sites lay
out their pages; since words of the text are no features, what the pages say doesn't matter.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.html_blocks import Block, leaf_blocks
from orderlake.llm.stored import read_table

TRAINING_PAGES = 600
PASSES = 8

#: Classes, ids and tags that sites give to the article and to what stands beside it.
ARTICLE_NAMES = "content post entry story article body text main page single".split()
ASIDE_NAMES = (
    "ad ads advert advertisement sponsored promo banner sidebar related share social menu nav navbar "
    "navigation footer header masthead cookie consent notice alert popup newsletter subscribe signup "
    "form search login breadcrumb breadcrumbs widget toolbar pagination tags recommended"
).split()
#: Names that only lay out a page and stand around anything.
LAYOUT_NAMES = "wrapper row col container grid inner outer wrap layout site block group section box column panel".split()
COMMENT_NAMES = "comment comments reply replies respond discussion disqus thread".split()


def text_features(block: Block) -> Iterator[str]:
    """The shape of a block's text: its length, share of links, and ending."""
    size = len(block.text)
    yield f"length {min(size.bit_length(), 10)}"
    # Links beside an article are menus; in it they may be what it lists.
    inside = "inside" if block.around & {"<article>", "<main>"} else "outside"
    yield f"linked {min(4, 4 * block.linked // max(size, 1))} {inside}"
    yield "sentence" if block.text[-1] in ".!?" else "no sentence"


@dataclass(frozen=True)
class BlockLabeller:
    """Weights of a trained field: a block's features speak for or against main text."""

    weights: dict[str, float]
    follow: tuple[float, float, float, float]

    def scores(self, blocks: list[Block]) -> list[float]:
        known, around = self.weights, {}
        found = []
        for block in blocks:
            if block.around not in around:
                around[block.around] = sum(known.get(f, 0.0) for f in sorted(block.around))
            found.append(around[block.around] + sum(known.get(f, 0.0) for f in text_features(block)))
        return found

    def label(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        other_other, other_main, main_other, main_main = self.follow
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        for score in self.scores(blocks):
            to_other = (other + other_other, main + main_other)
            to_main = (other + other_main, main + main_main)
            came.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
            other, main = max(to_other), max(to_main) + score
        labels, now = [], main > other
        for before in reversed(came):
            labels.append(now)
            now = before[now]
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page)
        labels = self.label(blocks)
        return " ".join(b.text for b, main in zip(blocks, labels, strict=True) if main)


def marginals(scores: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text for each block, and expected counts of label pairs."""
    size = len(scores)
    own = np.stack([np.zeros(size), scores], 1)
    ahead, back = np.zeros((size, 2)), np.zeros((size, 2))
    ahead[0] = own[0]
    for i in range(1, size):
        ahead[i] = own[i] + np.logaddexp(*(ahead[i - 1][:, None] + follow))
    for i in range(size - 2, -1, -1):
        back[i] = np.logaddexp(*(follow + own[i + 1] + back[i + 1]).T)
    total = np.logaddexp(*ahead[-1])
    pairs = ahead[:-1, :, None] + follow + (own + back)[1:, None, :] - total
    return np.exp(ahead + back - total)[:, 1], np.exp(pairs).sum(0)


def train(pages: list[tuple[list[Block], list[bool]]], passes: int = PASSES) -> BlockLabeller:
    """Fit the field to pages of blocks and labels by adaptive gradient steps on the likelihood."""
    features = [[[*sorted(b.around), *text_features(b)] for b in blocks] for blocks, _ in pages]
    index = {f: i for i, f in enumerate(sorted({f for page in features for b in page for f in b}))}
    weights, squares = np.zeros(len(index)), np.full(len(index), 1e-3)
    follow, follow_squares = np.zeros((2, 2)), np.full((2, 2), 1e-3)
    for turn in range(passes):
        for page, (_, labels) in zip(features, pages, strict=True):
            if not page:
                continue
            columns = np.array([index[f] for block in page for f in block])
            rows = np.repeat(np.arange(len(page)), [len(block) for block in page])
            scores = np.bincount(rows, weights[columns], len(page))
            chance, pairs = marginals(scores, follow)
            truth = np.array(labels, int)
            step = np.bincount(columns, (truth - chance)[rows], len(index)) - 1e-3 * weights
            squares += step**2
            weights += 0.3 * step / np.sqrt(squares)
            seen = np.bincount(2 * truth[:-1] + truth[1:], minlength=4).reshape(2, 2)
            follow_step = seen - pairs - 1e-3 * follow
            follow_squares += follow_step**2
            follow += 0.3 * follow_step / np.sqrt(follow_squares)
    return BlockLabeller(
        {f: float(weights[i]) for f, i in index.items()}, tuple(follow.ravel().tolist())
    )


class PageWriter:
    """Writes one page and remembers the label of each block; the words are made up."""

    def __init__(self, chance: random.Random):
        self.chance, self.parts, self.labels = chance, [], []

    def words(self, low: int, high: int) -> str:
        sizes = (self.chance.randint(2, 9) for _ in range(self.chance.randint(low, high)))
        return " ".join("".join(self.chance.choices("aeinorst", k=size)) for size in sizes)

    def block(self, tag: str, text: str, main: bool) -> None:
        self.parts.append(f"<{tag}>{text}</{tag.split()[0]}>")
        self.labels.append(main)

    def box(self, names: list[str], tags: str = "div section") -> str:
        """Open an element with one or two of the names as class or id; returns its tag."""
        tag = self.chance.choice(tags.split())
        named = "-".join(self.chance.sample(names, self.chance.randint(1, 2)))
        self.parts.append(f'<{tag} {self.chance.choice(["class", "id"])}="{named}">')
        return tag

    def close(self, tag: str) -> None:
        self.parts.append(f"</{tag}>")

    def links(self) -> None:
        self.parts.append("<ul>")
        for _ in range(self.chance.randint(2, 7)):
            self.block("li", f'<a href="/">{self.words(1, 4)}</a>', False)
        self.parts.append("</ul>")

    def aside(self) -> None:
        """A menu, notice, advert, form or the like."""
        kind = self.chance.random()
        linked = self.chance.random() < 0.4
        if kind < 0.3:
            tag = self.chance.choice(["nav", "header", "footer", "aside", "form"])
            self.parts.append(f"<{tag}>")
        elif linked and kind < 0.5:
            # Links in a row need no telling name.
            tag = self.box(LAYOUT_NAMES)
        else:
            tag = self.box(ASIDE_NAMES)
        if linked:
            self.links()
        else:
            for _ in range(self.chance.randint(1, 3)):
                end = self.chance.choice([".", ""])
                self.block(self.chance.choice(["p", "div", "span", "h3"]), self.words(2, 40) + end, False)
                self.parts.append("<br>")
        self.close(tag)

    def comments(self) -> None:
        tag = self.box(COMMENT_NAMES)
        for _ in range(self.chance.randint(1, 5)):
            inner = self.box(COMMENT_NAMES, "div article li")
            self.block("p", self.words(4, 60) + ".", False)
            self.close(inner)
        self.close(tag)

    def article(self) -> None:
        kind = self.chance.random()
        if kind < 0.5:
            tag = self.chance.choice(["article", "article", "main"])
            self.parts.append(f"<{tag}>")
        elif kind < 0.75:
            tag = self.box(ARTICLE_NAMES, "div section article")
        else:
            tag = self.box(LAYOUT_NAMES)
        self.block("h1", self.words(3, 12), True)
        if kind < 0.5 and self.chance.random() < 0.2:
            # An article may be a list of links.
            self.parts.append("<ul>")
            for _ in range(self.chance.randint(2, 9)):
                self.block("li", f'<a href="/">{self.words(1, 12)}</a>', True)
            self.parts.append("</ul>")
        for _ in range(self.chance.randint(1, 12)):
            kind = self.chance.random()
            if kind < 0.75:
                self.block("p", self.words(3, 120) + self.chance.choice([".", ".", "", ":"]), True)
            elif kind < 0.9:
                tags = ["h2", "h3", "blockquote", "li", "td", "pre", "figcaption", "div"]
                self.block(self.chance.choice(tags), self.words(1, 30), True)
            else:
                self.aside()
        if self.chance.random() < 0.2:
            self.comments()
        self.close(tag)


def labelled_pages(count: int = TRAINING_PAGES, seed: int = 7) -> list[tuple[str, list[bool]]]:
    """Pages as sites lay them out, with the label of each of their blocks."""
    chance, pages = random.Random(seed), []
    for _ in range(count):
        page = PageWriter(chance)
        page.parts.append("<html><body>")
        for _ in range(chance.randint(0, 3)):
            page.aside()
        for _ in range(chance.randint(0, 3)):
            page.box(LAYOUT_NAMES)
        page.article()
        if chance.random() < 0.3:
            page.comments()
        for _ in range(chance.randint(0, 3)):
            page.aside()
        pages.append(("".join(page.parts), page.labels))
    return pages


def trained_labeller() -> BlockLabeller:
    return train([(leaf_blocks(page), labels) for page, labels in labelled_pages()])


def extract_text(
    pages: DataFrame, labeller: BlockLabeller | None = None, column: str = "text"
) -> DataFrame:
    """``pages`` with the main text of each row's ``html`` in ``column`` instead of ``html``.

    Blocks are joined by one space. A null or empty page and one without main text give an empty text.
    A column named as ``column`` is replaced; all others stay.
    """
    labeller = labeller or trained_labeller()
    kept = pages.drop(column)
    others = [c for c in kept.columns if c != "html"]
    fields = ", ".join(f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in others)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [labeller.main_text(page.as_py()) for page in batch.column("html")]
            rest = batch.select(others)
            yield rest.append_column(column, pa.array(texts, pa.string()))

    return kept.mapInArrow(extract, f"{fields}{', ' * bool(others)}`{column}` string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
