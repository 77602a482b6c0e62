"""Exact nearest neighbours of binary codes by Hamming distance.

Codes and queries are dealt into blocks, and every block of queries meets every
block of codes once, in a task of bounded size. Inside, codes are indexed by each
of their 16-bit segments. A code at most ``segments * (r + 1) - 1`` bits from the
query has a segment at most ``r`` bits from the query's. So the search looks up
segment values 0, 1, 2, ... bits away, verifies whole codes, and stops once the
k-th smallest distance found is within that bound: nothing nearer, nor any tie,
can be missing.
"""

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trackline.llm.tables import read_texts, shuffle_partitions

SEGMENT_BITS = 16
NEIGHBOURS = 10
# Codes and queries that one task holds at most, on average.
BLOCK_CODES = 262_144
BLOCK_QUERIES = 65_536
LEAST_BLOCK = 4_096


def sign_code(vector: Column) -> Column:
    """One bit per component, set where it is above 0 (NULL and NaN are not), as
    binary padded to whole 64-bit words. NULL for a NULL or empty vector."""

    @F.pandas_udf("binary")
    def codes(vectors: pd.Series) -> pd.Series:
        def code(vector):
            if vector is None or len(vector) == 0:
                return None
            packed = np.packbits(np.asarray(vector, dtype=np.float64) > 0).tobytes()
            return packed.ljust(-(-len(packed) // 8) * 8, b"\0")

        return vectors.map(code)

    return codes(vector)


@lru_cache(maxsize=None)
def _masks(radius: int) -> np.ndarray:
    """Segment values with exactly ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)


class SegmentIndex:
    """Codes of one length, given as rows of 64-bit words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.segments = words.view("<u2").reshape(len(words), -1)
        self.orders, self.offsets = [], []
        for values in self.segments.T:
            self.orders.append(np.argsort(values, kind="stable"))
            self.offsets.append(np.concatenate(([0], np.bincount(values, minlength=1 << SEGMENT_BITS).cumsum())))

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Distances of all codes, or a larger number where not looked at, and the
        distance up to which none is missing: at least the k-th smallest."""
        unseen = 64 * self.words.shape[1] + 1
        distances = np.full(len(self.words), unseen, dtype=np.int64)
        parts, covered = query.view("<u2").astype(np.int64), -1
        for radius in range(SEGMENT_BITS + 1):
            for part, order, offsets in zip(parts, self.orders, self.offsets):
                values = part ^ _masks(radius)
                starts = offsets[values]
                lengths = offsets[values + 1] - starts
                before = np.cumsum(lengths) - lengths
                found = order[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]
                distances[found] = np.bitwise_count(self.words[found] ^ query).sum(axis=1)
            covered = len(parts) * (radius + 1) - 1
            if len(distances) >= k and np.partition(distances, k - 1)[k - 1] <= covered:
                break
        return distances, covered


def nearest_codes(
    codes: DataFrame, queries: DataFrame, id_col: str, code_col: str = "code", k: int = NEIGHBOURS
) -> DataFrame:
    """For every query its ``k`` nearest codes, as (query_id, neighbour_id,
    distance, rank); of equal distances the smaller id comes first.

    Codes are binary, in whole 64-bit words; only codes of equal length are
    compared. A code with the query's own id is not its neighbour, an equal code
    with another id is. Rows with a NULL id or code are left out. Repeated query
    ids are answered once for each distinct code.
    """
    usable = F.col(id_col).isNotNull() & F.col(code_col).isNotNull()
    columns = [F.col(id_col).alias("id"), F.col(code_col).alias("code"), F.octet_length(code_col).alias("size")]
    codes, queries = codes.where(usable).select(*columns), queries.where(usable).select(*columns).distinct()
    n_codes, n_queries = codes.count(), queries.count()
    per_block = min(BLOCK_CODES, max(LEAST_BLOCK, n_codes // shuffle_partitions(codes.sparkSession)))
    code_blocks, query_blocks = n_codes // per_block + 1, n_queries // BLOCK_QUERIES + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    codes = codes.select("*", block(code_blocks).alias("code_block"), every(query_blocks).alias("query_block"))
    queries = queries.select("*", block(query_blocks).alias("query_block"), every(code_blocks).alias("code_block"))
    keys = ["size", "code_block", "query_block"]

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            ids = rows["id"].to_numpy()
            index = SegmentIndex(np.frombuffer(b"".join(rows["code"]), dtype="<u8").reshape(len(rows), -1))
            for query_id, code in zip(asked["id"], asked["code"]):
                own = int((ids == query_id).sum())
                distances, covered = index.nearest(np.frombuffer(code, dtype="<u8"), k + own)
                at = np.flatnonzero((distances <= covered) & (ids != query_id))
                at = at[np.lexsort((ids[at], distances[at]))[:k]]
                out.append(pd.DataFrame({"query_id": query_id, "code": [code] * len(at), "neighbour_id": ids[at], "distance": distances[at]}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in schema.names})

    id_type = codes.schema["id"].dataType
    schema = StructType(
        [
            StructField("query_id", id_type),
            StructField("code", codes.schema["code"].dataType),
            StructField("neighbour_id", id_type),
            StructField("distance", IntegerType()),
        ]
    )
    # Blocks are small in bytes but long to search: keep them in tasks of their own.
    tasks = shuffle_partitions(codes.sparkSession)
    codes, queries = codes.repartition(tasks, *keys), queries.repartition(tasks, *keys)
    found = codes.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id", "code").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).drop("code")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest sign codes of every hundredth row of ``embeddings``, among all rows."""
    vectors = read_texts(spark, sf_dir, "embeddings")
    codes = vectors.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"), "vec_id")
