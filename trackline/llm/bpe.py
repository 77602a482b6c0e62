"""Byte-level BPE encoding that reuses the work on repeated passages.

Texts are cut where a rolling hash of the last characters falls below a
threshold, so the same passage is cut at the same places in every document that
holds it. The inside of each chunk is encoded once per Python worker and then
taken from a cache; a worker serves many tasks, so passages shared by many
documents are rarely encoded again. No text is shuffled for it.

A cut may fall inside a token. Each join is therefore encoded anew over a span
that is widened on both sides until it begins and ends where encoding the whole
text must also put a token boundary: between a letter or digit and white space.
From such a place on, both encodings agree exactly, so the joined ids equal
those of the whole text.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.merge_tree import load_tree
from trackline.llm.tables import read_texts, whole_text
from trackline.llm.vocabulary import END_OF_TEXT, SPLIT_PATTERN, rank_file, read_ranks, tokenizer_folder

HASH_WINDOW = 16
MEAN_CHUNK = 1024
LEAST_CHUNK = 256
CACHED_CHARS = 12_000_000

# White space too long for the matcher of tiktoken, which gives up at a million.
_LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")
# Scripts written with spaces; others only get wider joins.
_SYNC = re.compile(r"[A-Za-z0-9À-ÖØ-öø-ʯΑ-Ρα-ωА-я][ \n]")


@lru_cache(maxsize=2)
def load_encoding(folder: str) -> tiktoken.Encoding:
    ranks = read_ranks(rank_file(folder))
    return tiktoken.Encoding(
        "byte_bpe_50k",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: len(ranks)},
    )


def cut_points(text: str) -> list[int]:
    """Offsets at which ``text`` is cut, set by the characters just before them."""
    if len(text) <= LEAST_CHUNK:
        return []
    hashed = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").copy()
    factor, reach = 0x9E3779B1, 1
    while reach < HASH_WINDOW:
        # Each pass doubles the number of characters that a hash covers.
        hashed[reach:] = hashed[reach:] + hashed[:-reach] * np.uint32(factor)
        factor, reach = factor * factor & 0xFFFFFFFF, 2 * reach
    found = np.flatnonzero(hashed * np.uint32(0x85EBCA6B) < np.uint32(2**32 // MEAN_CHUNK)) + 1
    cuts, last = [], 0
    for cut in found.tolist():
        if cut - last >= LEAST_CHUNK and cut < len(text):
            cuts.append(cut)
            last = cut
    return cuts


def spans(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` as consecutive pieces, each with whether it is the inside of a
    chunk (worth keeping) or a join. Every piece begins and ends at a place where
    the whole text has a token boundary, or at an end of the text."""
    edges = [0, *cut_points(text), len(text)]
    done = 0
    for start, end in zip(edges, edges[1:]):
        first = _SYNC.search(text, start, end) if start else None
        if start and not first:
            continue  # no safe place in this chunk: it becomes part of the join
        begin = first.start() + 1 if first else 0
        stop = end
        if end < len(text):
            # The last safe place lies close to the end; look in ever longer tails.
            tail, stop = 32, begin
            while stop == begin:
                low = max(begin, end - tail)
                places = [m.start() + 1 for m in _SYNC.finditer(text, low, end)]
                if places:
                    stop = places[-1]
                elif low == begin:
                    break
                tail *= 4
        if begin > done:
            yield text[done:begin], False
        if stop > begin:
            yield text[begin:stop], True
        done = max(begin, stop)
    if done < len(text):
        yield text[done:], False


class ChunkCache:
    """Ids of recently used chunks, holding at most about ``limit`` characters."""

    def __init__(self, limit: int = CACHED_CHARS):
        self.limit, self.size = limit, 0
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def get(self, chunk: str) -> bytes | None:
        ids = self.young.get(chunk)
        if ids is None and (ids := self.old.get(chunk)) is not None:
            self.put(chunk, ids)
        return ids

    def put(self, chunk: str, ids: bytes) -> None:
        if self.size + len(chunk) > self.limit // 2:
            self.old, self.young, self.size = self.young, {}, 0
        if len(chunk) <= self.limit // 2:
            self.young[chunk] = ids
            self.size += len(chunk)


_CACHE: dict[str, ChunkCache] = {}


def encode_whole(text: str, folder: str, special: bool = True) -> np.ndarray:
    """Ids of a text, without reusing any. Unless ``special``, the strings of special
    tokens are plain text."""
    encoding = load_encoding(folder)
    if not _LONG_SPACE.search(text):
        return encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    tree, ids = load_tree(rank_file(folder)), []
    for part in text.split(END_OF_TEXT) if special else [text]:
        ids += [*tree.encode(part), encoding.eot_token]
    return np.array(ids[:-1])


def encode_text(text: str, folder: str) -> bytes:
    """Ids of the whole text as little-endian unsigned 32-bit integers."""
    cache = _CACHE.setdefault(folder, ChunkCache())

    def encode(piece: str) -> bytes:
        return encode_whole(piece, folder).astype("<u4").tobytes()

    out = []
    for piece, inside in spans(text):
        ids = cache.get(piece) if inside else encode(piece)
        if ids is None:
            ids = encode(piece)
            cache.put(piece, ids)
        out.append(ids)
    return b"".join(out)


def encode(text: Column, folder: str | None = None) -> Column:
    """The ids of each text, special token strings included, as binary: unsigned
    32-bit little-endian integers. NULL gives NULL, an empty text no bytes."""
    folder = tokenizer_folder(folder)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else encode_text(t, folder))

    # Ids are used more than once; Spark would encode anew for every use.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, folder: str | None = None, with_ids: bool = False) -> Column:
    """The text of ids as :func:`encode` gives them, special tokens included.
    NULL gives NULL.

    ``with_ids`` gives a struct of ``ids`` and ``text`` instead. Where both are used,
    ``decode(encode(text), with_ids=True)`` does all in one Python process a task and
    loads the vocabulary once; otherwise Spark starts a second one to decode."""
    folder = tokenizer_folder(folder)

    def texts_of(batch: pd.Series) -> pd.Series:
        encoding = load_encoding(folder)
        return batch.map(
            lambda b: None if b is None else encoding.decode(np.frombuffer(b, dtype="<u4").tolist())
        )

    @F.pandas_udf("string")
    def decoded(batch: pd.Series) -> pd.Series:
        return texts_of(batch)

    @F.pandas_udf("ids binary, text string")
    def decoded_with_ids(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"ids": batch, "text": texts_of(batch)})

    return decoded_with_ids(ids) if with_ids else decoded(ids)


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the number of tokens and SHA-256 digests of its ids and of
    the text decoded from them. Every row of ``documents`` gives a row; a NULL
    text counts as empty."""
    docs = read_texts(spark, sf_dir, "documents").select("doc_id", encode(whole_text()).alias("ids"))
    return docs.select(
        "doc_id",
        n_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )
