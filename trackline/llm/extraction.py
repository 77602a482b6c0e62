"""The main text of web pages, by sequence labelling of their text blocks.

A page is read as a sequence of leaf blocks: texts between the tags that begin or
end a block, each with the elements around it. A linear-chain conditional random
field tells for the whole sequence at once which blocks belong to the article,
from the names of those elements and the look of the text. It is trained on
labelled pages in a few seconds.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.labelled_pages import NEUTRAL_NAMES, labelled_pages
from trackline.llm.tables import read_texts

TRAINING_PAGES = 600
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Never text for readers.
_HIDDEN = set("script style noscript template head title textarea select option button iframe svg object canvas audio video".split())
# All that can stand in a head; anything else ends it, as its end tag may be left out.
_IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# An element that ends where another of its group begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Elements whose tags tell what they hold.
_TELLING = set("article aside footer form header main nav".split())
_NEUTRAL = set(NEUTRAL_NAMES.split())
# Controls hold no blocks; where one begins, the end tag of a control was left out.
_CONTROLS = {"button", "option", "select"}
_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    tags: list[str]
    names: set[str]
    holder: list[str]  # the tag and names of the innermost element that tells what it holds


@dataclass
class _Element:
    tag: str
    names: list[str] = field(default_factory=list)


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Element] = []
        self.hidden = self.links = self.linked = 0
        self.pieces: list[str] = []

    def _flush(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                names = {name for element in self.open for name in element.names}
                telling = (e for e in reversed(self.open) if e.names or e.tag in _TELLING)
                holder = next(telling, _Element(""))
                self.blocks.append(Block(text, self.linked, [e.tag for e in self.open], names, [holder.tag, *holder.names]))
        self.pieces, self.linked = [], 0

    def _close(self, down_to: int) -> None:
        for element in self.open[down_to:]:
            self.hidden -= element.tag in _HIDDEN
            self.links -= element.tag == "a"
        del self.open[down_to:]

    def handle_starttag(self, tag, attrs):
        if self.open and self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close(len(self.open) - 1)
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag not in _INLINE:
            self._flush()
            if tag not in _HIDDEN and tag not in _VOID:
                unclosed = (at for at, element in enumerate(self.open) if element.tag in _CONTROLS)
                self._close(next(unclosed, len(self.open)))
            for at in range(len(self.open) - 1, -1, -1):
                around = self.open[at].tag
                # A paragraph ends where any block begins.
                if around == "p" or tag in _ENDED_BY.get(around, ()):
                    self._close(at)
                    break
                if around not in _INLINE:
                    break
        if tag not in _VOID:
            told = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self.open.append(_Element(tag, [name for name in _NAME.findall(told.lower()) if name not in _NEUTRAL]))
            self.hidden += tag in _HIDDEN
            self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self._close(at)
                break

    def handle_data(self, data):
        if self.open and self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def text_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order. Broken markup gives the blocks that are
    there; character references are decoded and white space is collapsed."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.blocks


def block_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    share = block.linked / len(block.text)
    around = [tag for tag in block.tags if tag not in ("html", "body")]
    return [
        "any",
        f"words:{min(words.bit_length(), 6)}",
        f"long:{words > 12 and share < 0.3}",
        f"links:{0 if not share else 1 if share < 0.5 else 2}",
        f"sentence:{block.text[-1] in '.!?:'}",
        f"copyright:{'©' in block.text or 'copyright' in block.text.lower()}",
        f"last:{around[-1] if around else ''}",
        *{f"in:{tag}" for tag in around},
        *{f"named:{name}" for name in block.names},
        *{f"held by:{name}" for name in block.holder},
    ]


@dataclass(frozen=True)
class BlockField:
    """A chain over two labels, boilerplate 0 and article 1. Unknown features count
    nothing."""

    weights: dict[str, tuple[float, float]]
    steps: tuple[tuple[float, float], tuple[float, float]]  # from label, to label

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest sequence of labels (Viterbi)."""
        best, back = (0.0, 0.0), []
        for at, block in enumerate(blocks):
            known = [self.weights[f] for f in block_features(block) if f in self.weights]
            own = sum(w[0] for w in known), sum(w[1] for w in known)
            if at:
                came = [int(best[1] + self.steps[1][to] > best[0] + self.steps[0][to]) for to in (0, 1)]
                best = tuple(best[came[to]] + self.steps[came[to]][to] + own[to] for to in (0, 1))
                back.append(came)
            else:
                best = own
        label = int(best[1] > best[0])
        out = [label]
        for came in reversed(back):
            label = came[label]
            out.append(label)
        return out[::-1] if blocks else []


def train_field(pages: list[tuple[list[Block], list[int]]], turns: int = 150, rate: float = 0.5, l2: float = 1e-3) -> BlockField:
    """Fit the field to labelled pages by gradient ascent on their likelihood."""
    pages = [page for page in pages if page[0]]
    index: dict[str, int] = {}
    rows = [[[index.setdefault(f, len(index)) for f in block_features(b)] for b in blocks] for blocks, _ in pages]
    n, length = len(pages), max(len(blocks) for blocks, _ in pages)
    x = np.zeros((n, length, len(index)), dtype=np.float32)
    truth = np.zeros((n, length), dtype=np.int64)
    there = np.zeros((n, length), dtype=bool)
    for i, (_, labels) in enumerate(pages):
        truth[i, : len(labels)], there[i, : len(labels)] = labels, True
        for t, features in enumerate(rows[i]):
            x[i, t, features] = 1
    flat = x.reshape(n * length, -1)
    real = np.eye(2)[truth] * there[..., None]
    real_steps = np.einsum("ita,itb->ab", real[:, :-1], real[:, 1:])
    w, steps = np.zeros((len(index), 2)), np.zeros((2, 2))
    w_speed, steps_speed = np.full_like(w, 1e-8), np.full_like(steps, 1e-8)

    for _ in range(turns):
        own = (flat @ w.astype(np.float32)).reshape(n, length, 2).astype(np.float64)
        ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = own[:, 0]
        for t in range(1, length):
            moved = np.logaddexp(*np.moveaxis(ahead[:, t - 1, :, None] + steps, 1, 0)) + own[:, t]
            ahead[:, t] = np.where(there[:, t, None], moved, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            moved = np.logaddexp(*np.moveaxis(steps + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2, 0))
            behind[:, t] = np.where(there[:, t + 1, None], moved, 0)
        total = np.logaddexp(*ahead[:, -1].T)[:, None]
        chance = np.exp(ahead + behind - total[..., None]) * there[..., None]
        pair = ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[..., None, None]
        pair = np.exp(np.where(there[:, 1:, None, None], pair, -np.inf))
        w_slope = flat.T @ (real - chance).reshape(n * length, 2) / n - l2 * w
        steps_slope = (real_steps - pair.sum(axis=(0, 1))) / n - l2 * steps
        w_speed += w_slope**2
        steps_speed += steps_slope**2
        w += rate * w_slope / np.sqrt(w_speed)
        steps += rate * steps_slope / np.sqrt(steps_speed)
    return BlockField({f: (float(w[i, 0]), float(w[i, 1])) for f, i in index.items()}, tuple(map(tuple, steps.tolist())))


@lru_cache(maxsize=1)
def default_field(pages: int = TRAINING_PAGES) -> BlockField:
    read = [(text_blocks(html), article) for html, article in labelled_pages(pages)]
    return train_field([(blocks, [int(b.text in article) for b in blocks]) for blocks, article in read])


def page_text(html: str, model: BlockField) -> str:
    blocks = text_blocks(html)
    return "\n".join(block.text for block, label in zip(blocks, model.labels(blocks)) if label)


def main_text(html: Column, model: BlockField | None = None) -> Column:
    """The article of each page, its blocks in page order, one a line; empty if
    there is none. NULL counts as an empty page."""
    model = model or default_field()

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: page_text(page or "", model))

    return texts(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    pages = read_texts(spark, sf_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
