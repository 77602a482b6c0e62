"""Fixed-length training rows packed from documents of any length.

Every document's ids, ended by the end-of-text id, are split losslessly into
segments no longer than a row. Segments are then packed best-fit-decreasing: the
longest first, each into the row with the least room that still holds it, found
by descending a tree over the rows' free lengths. Each task packs its own share
of documents in windows of bounded size, so at most one row per window stays
noticeably unfilled.

A packed row carries its id matrix row, the cumulative lengths that attention
kernels take to keep segments apart, and position ids that restart with each
segment.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from trackline.llm.bpe import encode_whole, load_encoding
from trackline.llm.tables import read_texts, whole_text
from trackline.llm.vocabulary import tokenizer_folder

ROW_TOKENS = 2048
# Tokens that a task packs at a time.
WINDOW_TOKENS = 4_000_000


class FreeLengths:
    """How many rows have each free length, with the smallest length that fits
    found through a segment tree over the lengths."""

    def __init__(self, row_tokens: int):
        self.leaves = 1 << row_tokens.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, length: int, change: int) -> None:
        node = length + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, row: int, length: int) -> None:
        self.rows[length].append(row)
        self._add(length, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a row with the least free length of at least
        ``length``, and that free length; None if no row has room."""
        node = length + self.leaves
        while not self.counts[node]:
            # Up until a right neighbour holds rows, all of them with more room.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        row = self.rows[free].pop()
        self._add(free, -1)
        return row, free


def best_fit_decreasing(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Rows as lists of positions in ``lengths``, each at most ``row_tokens`` in
    all. Lengths must be from 1 to ``row_tokens``; equal ones keep their order."""
    rows: list[list[int]] = []
    free = FreeLengths(row_tokens)
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[at])
        if found is None:
            found = len(rows), row_tokens
            rows.append([])
        row, room = found
        rows[row].append(at)
        if room > lengths[at]:
            free.put(row, room - lengths[at])
    return rows


def _packed(ids: list, parts: list[np.ndarray], offsets: list[int], row_tokens: int, end: int) -> Iterator[dict]:
    for row in best_fit_decreasing([len(p) for p in parts], row_tokens):
        lengths = np.array([len(parts[i]) for i in row])
        tokens = np.full(row_tokens, end, dtype="<u2")
        tokens[: lengths.sum()] = np.concatenate([parts[i] for i in row])
        # Padding is a segment of its own in the position ids, not in the lengths.
        runs = np.append(lengths, row_tokens - lengths.sum())
        positions = np.arange(row_tokens) - np.repeat(np.cumsum(runs) - runs, runs)
        yield {
            "input_ids": tokens.tobytes(),
            "position_ids": positions.astype("<u2").tobytes(),
            "cu_seqlens": [0, *np.cumsum(lengths).tolist()],
            "doc_ids": [ids[i] for i in row],
            "doc_offsets": [offsets[i] for i in row],
            "n_tokens": int(lengths.sum()),
        }


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_tokens: int = ROW_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per packed row of ``row_tokens`` ids (at most 65,536):

    - ``input_ids`` and ``position_ids``: unsigned 16-bit little-endian integers;
    - ``cu_seqlens``: cumulative segment lengths, from 0 to ``n_tokens``; the rest
      of the row is filled with the end-of-text id;
    - ``doc_ids`` and ``doc_offsets``: each segment's document and its place there.

    A NULL or empty text gives one segment, the end-of-text id alone. No token is
    lost or repeated. Special token strings in a text are encoded as plain text.
    """
    if not 0 < row_tokens <= 65_536:
        raise ValueError("row_tokens must be from 1 to 65536")
    folder = tokenizer_folder(tokenizer_dir)
    ids_type = ArrayType(docs.schema[id_col].dataType)
    schema = StructType(
        [
            StructField("input_ids", BinaryType()),
            StructField("position_ids", BinaryType()),
            StructField("cu_seqlens", ArrayType(IntegerType())),
            StructField("doc_ids", ArrayType(StringType())),
            StructField("doc_offsets", ArrayType(LongType())),
            StructField("n_tokens", IntegerType()),
        ]
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = load_encoding(folder).eot_token
        ids, parts, offsets, held = [], [], [], 0

        def flush() -> Iterator[pd.DataFrame]:
            rows = []
            for row in _packed(ids, parts, offsets, row_tokens, end):
                rows.append(row)
                if len(rows) == 1000:
                    yield pd.DataFrame(rows, columns=schema.names)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=schema.names)

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                tokens = np.append(encode_whole(text, folder, special=False), end).astype("<u2")
                for at in range(0, len(tokens), row_tokens):
                    ids.append(doc_id)
                    parts.append(tokens[at : at + row_tokens])
                    offsets.append(at)
                held += len(tokens)
                if held >= window_tokens:
                    yield from flush()
                    ids, parts, offsets, held = [], [], [], 0
        yield from flush()

    # Ids travel as strings, which keep NULL and large numbers as they are.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInPandas(pack, schema).withColumn("doc_ids", F.col("doc_ids").cast(ids_type))


def packed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All of ``documents`` packed into rows of 2048 ids."""
    return pack_documents(read_texts(spark, sf_dir, "documents"))
