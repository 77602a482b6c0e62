"""Byte-level BPE as a tree of joins.

A text is halved until its parts are short, the parts are encoded, and the ids of
neighbours are joined back up the tree. Joining keeps the tokens of both sides but
for a window around the seam, which is widened until nothing outside it can change
and then encoded anew.

The vocabulary's split pattern cuts a text into matches, each encoded on its own,
and no match holds a space after another character, or a digit or punctuation after
a letter. These therefore begin a match wherever the halves were cut, and the window
reaches from the last one on the left to the first one on the right. Texts in
scripts without spaces, and encoded data, have such places too.

Where there is none, as in a megabyte of letters or of spaces, a match is a tree of
its own: it is halved until its parts are short. A row of tokens is the encoding
of its bytes exactly if each token and the one after it are the encoding of theirs.
Both sides have that property, so the joined row has it once the window does and
meets the tokens outside it on the left and on the right. Both kinds of join are
associative, and take almost linear time.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.tables import list_array, read_texts, whole_text
from trackline.llm.vocabulary import SPLIT_PATTERN, rank_file, read_ranks

# Characters of a leaf, which is encoded in one go.
LEAF_CHARS = 1024
# Bytes of a part of a long match that is encoded in one go.
MATCH_BYTES = 128
# Pairs of tokens that a Python worker keeps the encoding of.
KEPT_PAIRS = 500_000

# Python takes more characters for white space than the split pattern does. Letters
# are those of Latin, Chinese, Japanese and Korean; others only get wider windows.
_MATCH_START = re.compile(r"(?<=\S)[ \n]|(?<=[A-Za-zぁ-ゖァ-ヺ一-鿋가-힣])[!-@\[-`{-~、。「」！-＠]")


class MergeTree:
    """Encodes by the ranks of a vocabulary that holds every single byte and in
    which every token's own encoding is that token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.leaves = tiktoken.Encoding("leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pairs: dict[tuple[int, int], list[int]] = {}

    def merged(self, window: bytes) -> list[int]:
        """The encoding of a short run of bytes: again and again, of all neighbours
        that make up a token, the leftmost ones of the lowest rank are merged."""
        parts = [window[i : i + 1] for i in range(len(window))]
        ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < np.inf:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], np.inf)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], np.inf)
        return [self.ranks[part] for part in parts]

    def pair(self, left: int, right: int) -> list[int]:
        """The encoding of the bytes of two tokens. If it is these two, they may
        stand side by side: they are settled."""
        found = self.pairs.get((left, right))
        if found is None:
            found = self.merged(self.tokens[left] + self.tokens[right])
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = found
        return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of ``left`` and ``right`` together; ``left`` is
        used up. The window takes in one more token of the right side at a time, and
        as many of the left side as it then needs."""
        for at, token in enumerate(right):
            window = self.pair(left[-1], token)
            if window == [left[-1], token]:
                return left + right[at:]
            left.pop()
            while left and self.pair(left[-1], window[0]) != [left[-1], window[0]]:
                window = self.merged(self.decode([left.pop(), *window]))
            left += window
        return left

    def encode_match(self, match: bytes) -> list[int]:
        """The encoding of one match of the split pattern, as a new list. A part of a
        long match is a match too, so short parts are encoded in one go."""
        if match in self.ranks:
            return [self.ranks[match]]
        if len(match) <= MATCH_BYTES:
            return self.leaves.encode_ordinary(match.decode())
        # Left parts of 128, 256 ... bytes cut long repetitions at like places, but
        # no character is cut in two.
        half = 1 << ((len(match) - 1).bit_length() - 1)
        while match[half] & 0xC0 == 0x80:
            half -= 1
        return self.join(self.encode_match(match[:half]), self.encode_match(match[half:]))

    def encode_window(self, window: str) -> list[int]:
        """The encoding of a text that is short or has few places to halve it at."""
        if len(window) <= LEAF_CHARS:
            return self.leaves.encode_ordinary(window)
        return [i for match in self.pattern.findall(window) for i in self.encode_match(match.encode())]

    def join_at(self, text: str, start: int, seam: int, stop: int, left: list[int], right: list[int]) -> list[int]:
        """The encoding of ``text[start:stop]`` from those of its parts before and after
        ``seam``; ``left`` is used up."""
        begin, reach = None, 32
        while begin is None and seam - reach // 4 > start:
            places = _MATCH_START.finditer(text, max(start + 1, seam - reach), seam)
            begin, reach = max((m.start() for m in places), default=None), 4 * reach
        begin = start if begin is None else begin
        after = _MATCH_START.search(text, seam, stop)
        end = after.start() if after else stop
        if end == seam:
            return left + right
        dropped = len(text[begin:seam].encode())
        while dropped:
            dropped -= len(self.tokens[left.pop()])
        at, dropped = 0, len(text[seam:end].encode())
        while dropped:
            dropped -= len(self.tokens[right[at]])
            at += 1
        return left + self.encode_window(text[begin:end]) + right[at:]

    def encode(self, text: str, start: int = 0, stop: int | None = None) -> list[int]:
        """The ids of ``text[start:stop]``."""
        stop = len(text) if stop is None else stop
        if stop - start <= LEAF_CHARS or not _MATCH_START.search(text, start + 1, stop):
            return self.encode_window(text[start:stop])
        half = (start + stop) // 2
        return self.join_at(text, start, half, stop, self.encode(text, start, half), self.encode(text, half, stop))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of any row of tokens: those of its parts, one after the other."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_tree(path: str) -> MergeTree:
    """The tree for the ranks in a file."""
    return MergeTree(read_ranks(path))


def encode(text: Column, path: str) -> Column:
    """The ids of each text as an array. Strings of special tokens are plain text.
    NULL gives NULL, an empty text an empty array."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        tree = load_tree(path)
        return list_array([None if t is None else np.array(tree.encode(t), dtype=np.int32) for t in texts.to_pylist()], np.int32)

    # Ids are used more than once; Spark would encode anew for every use.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that ids stand for. NULL gives NULL."""

    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        tree = load_tree(path)
        rows = (row.values for row in batch)
        return pa.array([None if ids is None else tree.decode(ids.to_numpy().tolist()) for ids in rows], pa.binary())

    return decoded(ids)


def merged_text_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per row of ``documents``: the number of tokens and SHA-256 digests of its ids,
    in decimal and joined by spaces, and of the bytes decoded from them. A NULL
    text counts as empty."""
    path = rank_file()
    docs = read_texts(spark, sf_dir, "documents").select("doc_id", encode(whole_text(), path).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
