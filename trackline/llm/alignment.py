"""How the tokens of two tokenizers line up on the same text.

Both tokenizers read a space and the text. Wherever a token of each ends at the
same byte, the text is cut, which gives the smallest groups of tokens that stand
for the same bytes.

A text is read in ranges of characters, each by whatever task has it. A range
knows neither where its first group began nor where its last one ends, so it
yields a fragment: an open head, closed groups and an open tail. Two neighbouring
fragments compose to one, and in whatever order they are composed, the result is
the same. Long texts are therefore spread over tasks and their fragments composed
as a tree, a bounded number at a time.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.merge_tree import load_tree
from trackline.llm.tables import broadcast_if_small, list_array, read_texts, staged, whole_text
from trackline.llm.vocabulary import piece_file, rank_file

# Characters of a range. Shorter texts are aligned in one go.
RANGE_CHARS = 100_000
# Neighbouring fragments that one task composes at a time. Two levels of the tree
# reach 2.25 billion characters, more than a value in Spark can hold.
FAN_IN = 150
LEVELS = 2

# In both vocabularies a space only ever begins a token, so a single space between
# words always ends the tokens before it.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")

# A token is one number: the byte at which it ends, its tokenizer, its id.
ID_BITS = 17
END_SHIFT = ID_BITS + 1
_NO_TOKENS = np.array([], dtype=np.int64)


def _ids(tokens: np.ndarray) -> np.ndarray:
    return tokens & ((1 << ID_BITS) - 1)


def _is_b(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> ID_BITS) & 1 == 1


class Fragment(NamedTuple):
    """The alignment of a range of text. ``head`` holds the tokens up to the first
    place where both tokenizers end a token, or all if there is none (not ``cut``);
    ``tail`` those after the last such place."""

    head: np.ndarray
    tail: np.ndarray = _NO_TOKENS
    cut: bool = False
    groups: str = ""  # of closed groups, each ended by ";"
    links: np.ndarray = _NO_TOKENS  # id of A, id of B, for each overlapping pair
    n_a: int = 0  # tokens of A in closed groups
    same_bytes: bool = True


@lru_cache(maxsize=1)
def _id_texts() -> list[str]:
    """Every id followed by each of the marks, in that order."""
    return [f"{i}{mark}" for i in range(1 << ID_BITS) for mark in ",|;"]


def closed_groups(tokens: np.ndarray) -> tuple[str, np.ndarray, int]:
    """Whole groups, given as tokens in order: their text, links and tokens of A."""
    if not len(tokens):
        return "", _NO_TOKENS, 0
    ends, is_b, ids = tokens >> END_SHIFT, _is_b(tokens), _ids(tokens)
    # Where both end a token, that of B comes second and closes the group.
    closes = np.append(False, ends[1:] == ends[:-1])
    group = np.cumsum(closes) - closes
    order = np.argsort(2 * group + is_b, kind="stable")
    side, last = is_b[order], np.append(group[order][1:] != group[order][:-1], True)
    mark = np.where(last, 2, np.append(side[1:], True) != side)
    text = "".join(map(_id_texts().__getitem__, (3 * ids[order] + mark).tolist()))
    # Two tokens overlap in one stretch without ends inside; each end closes one.
    a_id = ids[~is_b][(np.cumsum(~is_b) - ~is_b)[~closes]]
    b_id = ids[is_b][(np.cumsum(is_b) - is_b)[~closes]]
    return text, a_id << ID_BITS | b_id, len(tokens) - int(is_b.sum())


def fragment(tokens: np.ndarray) -> Fragment:
    """The fragment of a range whose tokens are given in order."""
    ends = tokens >> END_SHIFT
    cuts = np.flatnonzero(ends[1:] == ends[:-1]) + 2
    if not len(cuts):
        return Fragment(tokens)
    first, last = cuts[0], cuts[-1]
    return Fragment(tokens[:first], tokens[last:], True, *closed_groups(tokens[first:last]))


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges together."""
    same_bytes = left.same_bytes and right.same_bytes
    if not left.cut:
        return right._replace(head=np.concatenate([left.head, right.head]), same_bytes=same_bytes)
    if not right.cut:
        return left._replace(tail=np.concatenate([left.tail, right.head]), same_bytes=same_bytes)
    groups, links, n_a = closed_groups(np.concatenate([left.tail, right.head]))
    return Fragment(
        left.head,
        right.tail,
        True,
        left.groups + groups + right.groups,
        np.concatenate([left.links, links, right.links]),
        left.n_a + n_a + right.n_a,
        same_bytes,
    )


class TokenizerPair:
    """Tokenizer A, byte-level, and B, of pieces, with the bytes of their tokens."""

    def __init__(self, ranks: str, pieces: str):
        self.a = load_tree(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.a_length = np.array([len(self.a.tokens[i]) for i in range(len(self.a.tokens))])
        self.b_length = np.array([len(piece) for piece in self.b_bytes])

    def fragment(self, text: str, offset: int = 0, skip: int = 0, keep: int | None = None) -> Fragment:
        """The fragment of the tokens of a space and ``text`` that end after byte
        ``skip`` and not after byte ``keep``. ``offset`` is where the space stands in
        the whole text."""
        if not text:
            return Fragment(_NO_TOKENS)
        a, b = np.array(self.a.encode(" " + text)), np.array(self.b.encode(text))
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != b" " + text.encode():
            return Fragment(_NO_TOKENS, same_bytes=False)
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        tokens = np.concatenate([a_ends << END_SHIFT | a, b_ends << END_SHIFT | 1 << ID_BITS | b])
        tokens.sort()
        if keep is not None:
            tokens = tokens[np.searchsorted(tokens, skip + 1 << END_SHIFT) : np.searchsorted(tokens, keep + 1 << END_SHIFT)]
        return fragment(tokens + (offset << END_SHIFT))


@lru_cache(maxsize=1)
def load_pair(ranks: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(ranks, pieces)


def text_ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[int, str, int, int, int]]:
    """A text as ranges of ``size`` characters: the number of each, and what
    :meth:`TokenizerPair.fragment` takes. The text given with a range reaches to the
    nearest word starts outside it, where tokens must begin. A range without any word
    start is made longer, so that no stretch is given more than three times."""
    whole = " " + text
    n = begin = start = begin_byte = start_byte = 0
    while start < len(whole):
        stop, last = start, None
        while last is None and stop < len(whole):
            last = max((m.start() for m in _WORD_START.finditer(whole, max(stop, 1), stop + size)), default=None)
            stop += size
        after = _WORD_START.search(whole, stop) if last else None
        stop, end = (stop, after.start()) if after else (min(stop, len(whole)), len(whole))
        stop_byte = start_byte + len(whole[start:stop].encode())
        yield n, whole[begin + 1 : end], begin_byte, start_byte - begin_byte, stop_byte - begin_byte
        if last:
            begin, begin_byte = last, begin_byte + len(whole[begin:last].encode())
        n, start, start_byte = n + 1, stop, stop_byte


FRAGMENT = (
    "head array<long>, tail array<long>, cut boolean, groups string, links array<long>, n_a long, same_bytes boolean"
)
ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>"


def _aligned(whole: Fragment) -> tuple:
    """What is kept of a whole text, in the order of ALIGNED: each link once, with the
    number of times it occurs."""
    if not whole.same_bytes or not whole.cut:
        return 0, 0, 0, "", _NO_TOKENS, _NO_TOKENS
    # A text begins where both tokenizers do, so its head is a group of its own.
    head, links, n_a = closed_groups(whole.head)
    groups, links, n_a = head + whole.groups, np.concatenate([links, whole.links]), n_a + whole.n_a
    n_groups = groups.count(";")
    n_b = groups.count(",") + 2 * n_groups - n_a
    digest = hashlib.sha256(groups[:-1].encode()).hexdigest()
    links, times = np.unique(links, return_counts=True)
    return n_a, n_b, n_groups, digest, links, times.astype(np.int32)


def _align_long(texts: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """ALIGNED per ``key`` of long texts, their ranges dealt out over tasks. Rows with
    the same key hold the same text."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for part in text_ranges(text):
                    yield pd.DataFrame([(key, *part)])

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = load_pair(ranks, pieces)
        for batch in batches:
            for key, n, *part in batch.itertuples(index=False):
                yield pd.DataFrame([(key, n, *pair.fragment(*part))])

    def composed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts = group.sort_values("n").drop(columns=["key", "n"]).itertuples(index=False)
        return pd.DataFrame([(*key, *reduce(compose, (Fragment(*part) for part in parts)))])

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, _, *part in batch.itertuples(index=False):
                yield pd.DataFrame([(key, *_aligned(Fragment(*part)))])

    found = texts.mapInPandas(ranges, "key string, n int, text string, begin long, skip long, keep long")
    found = found.dropDuplicates(["key", "n"]).mapInPandas(fragments, f"key string, n int, {FRAGMENT}")
    for _ in range(LEVELS):
        above = F.floor(F.col("n") / FAN_IN).cast("int")
        found = found.groupBy("key", above).applyInPandas(composed, f"key string, n int, {FRAGMENT}")
    return found.mapInPandas(finished, f"key string, {ALIGNED}")


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` its id, as ``doc_id``, and:

    - ``n_a``, ``n_b``, ``n_groups``: tokens of each tokenizer and groups of both;
    - ``groups_sha256``: digest of all ids, as ``a1,a2|b1;a3|b2,b3``;
    - ``links``, ``times``: each pair of ids whose tokens overlap somewhere, as one
      number, and how often they do.

    A NULL or empty text, or one whose tokens do not give its bytes back, has no
    tokens: zeros, an empty string and empty arrays.
    """
    ranks, pieces = rank_file(folder), piece_file(folder)

    @F.arrow_udf(ALIGNED)
    def aligned(texts: pa.Array) -> pa.Array:
        pair = load_pair(ranks, pieces)
        *counts, digests, links, times = zip(*(_aligned(pair.fragment(text)) for text in texts.to_pylist()))
        columns = [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string())]
        columns += [list_array(links, np.int64), list_array(times, np.int32)]
        return pa.StructArray.from_arrays(columns, [field.split()[0] for field in ALIGNED.split(", ")])

    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    is_long = F.length("text") > RANGE_CHARS
    short = texts.where(~is_long).select("doc_id", aligned("text").alias("found")).select("doc_id", "found.*")
    long = texts.where(is_long).withColumn("key", F.sha2(F.col("text").cast("binary"), 256))
    found = _align_long(long.select("key", "text"), ranks, pieces)
    return short.unionByName(long.select("key", "doc_id").join(found, "key").drop("key"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per ``link`` of all texts: ``count``, how often it occurs, and ``best``, whether
    no other link of the same id of B occurs more often."""
    links = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l"))
    counts = links.groupBy(F.col("l.links").alias("link")).agg(F.sum("l.times").alias("count"))
    b_id = F.col("link").bitwiseAND((1 << ID_BITS) - 1).alias("b_id")
    # One row for each id of B, of which the vocabulary has some ten thousand.
    highest = counts.groupBy(b_id).agg(F.max("count").alias("highest"))
    counts = counts.select("link", "count", b_id).join(F.broadcast(highest), "b_id")
    return counts.select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_summary(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``docs``: the counts and digest of :func:`align`, ``n_links``,
    ``n_best``, the links that are the most frequent of their id of B, and
    ``count_sum``, over all links how often each occurs in all texts."""
    # The links are needed for the counts and again for the sums. Ids can be missing or
    # used again, so rows get numbers.
    aligned = staged(align(docs, folder=folder).withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = broadcast_if_small(staged(link_counts(aligned), "alignment"))
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l"))
    links = links.select("row", F.col("l.links").alias("link"), F.col("l.times").cast("long").alias("times"))
    sums = links.join(counts, "link").groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    sums = aligned.drop("links", "times").join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    return sums.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How byte-level tokens and pieces line up in all of ``documents``."""
    return alignment_summary(read_texts(spark, sf_dir, "documents"))
