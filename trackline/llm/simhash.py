"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint summarises a text's word shingles in 64 bits. Two fingerprints at
most ``2 * r`` bits apart share a value that lies within ``r`` bits of both. So
every distinct fingerprint emits all values within half the distance, the
values are shuffled, and fingerprints that meet on a value are linked. Any two
at one value lie within the distance of each other, so each is linked to the
smallest of them only, never all with all. Links are verified once more.
"""

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.components import components
from trackline.llm.tables import read_texts, staged, whole_text

SEED = 42
BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Shingles whose bits are counted at a time.
BLOCK = 65_536


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    A-Z count as lower case; words are separated by ASCII white space. A bit is
    set if more than half of all shingles, repeats included, have it set in
    their XXH64 hash. A text of fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[-n:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, BLOCK):
        block = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of each text as a long; NULL counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (u, v) between the distinct fingerprints in column ``fp``, such that
    any two at most ``max_distance`` bits apart are joined by a path of links."""
    radius = max_distance // 2
    masks = F.array(*[F.lit(mask) for mask in _ball(radius)])
    variants = prints.select("fp", F.explode(masks).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant")
    )
    first = F.min("fp").over(Window.partitionBy("variant"))
    met = variants.withColumn("first", first).where("fp != first")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("first"))) <= max_distance
    return met.where(near).select(F.col("fp").alias("u"), F.col("first").alias("v")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Per document (id_col, fp, component_id): documents whose fingerprints are
    joined by steps of at most ``max_distance`` bits (an even number) form a
    component, named by its smallest id. Texts without words share fingerprint 0
    and are grouped like any others. Repeated ids give repeated rows."""
    if max_distance % 2:
        raise ValueError("max_distance must be even, as half of it is searched on either side")
    prints = staged(docs.select(id_col, fingerprint(F.col(text_col), shingle_words).alias("fp")), "simhash")
    # Copies share a fingerprint: they are one node, however many they are.
    nodes = staged(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "simhash")
    member = components(fingerprint_links(nodes, max_distance), "simhash")
    member = member.select(F.col("node").alias("fp"), F.col("component").alias("root"))
    rooted = nodes.join(member, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(id_col, "fp", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per row of ``documents``: its fingerprint in hex and the smallest doc_id
    among its near-duplicates, itself included."""
    docs = read_texts(spark, sf_dir, "documents").select("doc_id", whole_text().alias("text"))
    groups = near_duplicate_groups(docs)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
