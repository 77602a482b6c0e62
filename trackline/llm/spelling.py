"""Groups of words that are spelling variants of each other.

Misspellings are found as rare words one edit away from a frequent one. Comparing
all words with all others is out of the question, so the vocabulary, as a minimal
automaton, is composed with a transducer that makes one edit and with itself again;
the paths that the result accepts are the pairs.

The work is split by the state that the automaton reaches after the first half of a
word. Two words one edit apart share their first or their last half, so every pair
starts in the same state of the vocabulary or of the reversed vocabulary.
"""

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.llm.automata import Acceptor, one_edit_pairs
from trackline.llm.tables import staged

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A variant's form occurs at least so many times as often.
FORM_RATIO = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of LEAST_LENGTH or more Latin letters, with
    A-Z in lower case. NULL texts have no words."""
    lowered = F.translate(F.col(text_col), UPPER, LOWER)
    runs = F.regexp_extract_all(lowered, F.lit(rf"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}"), 0)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` for those in column ``word`` with LEAST_LENGTH letters and
    LEAST_COUNT occurrences or more."""
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of distinct words in column ``word`` that differ by one letter
    inserted, deleted or replaced: once, as ``left`` and ``right``."""
    # A word meets words of its own length and the next; pairs are sought where the
    # shorter one has ``length`` letters, and share that many // 2 at one end or more.
    word, length = F.col("word"), F.col("length")
    starts = words.select("word", F.explode(F.array(F.length(word), F.length(word) - 1)).alias("length"))
    ways = [F.struct(F.lit(back).alias("reversed"), w.alias("letters")) for back, w in ((False, word), (True, F.reverse(word)))]
    starts = starts.select("length", F.explode(F.array(*ways)).alias("w"))
    half = F.floor(length / 2).cast("int")
    starts = starts.select(
        "length",
        "w.reversed",
        F.substring("w.letters", F.lit(1), half).alias("shared"),
        F.substring("w.letters", half + 1, F.length("w.letters")).alias("rest"),
    )
    state = ["length", "reversed", "shared"]
    starts = starts.repartition(*state).sortWithinPartitions(*state, "rest")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found: list[tuple[str, str]] = []
        for (length, backward, shared), group in groupby(rows, key=lambda row: row[:3]):
            rest = [row[3] for row in group]
            short, half = length - len(shared), len(shared)
            if len(rest) == 1 or min(map(len, rest)) > short:
                continue
            for pair in one_edit_pairs(Acceptor(rest)):
                a, b = sorted((rest[i] for i in pair), key=len)
                # Pairs of two longer words have a state of their own, and those that
                # share both halves are found from the front.
                if len(a) > short or backward and (shared + a)[-half:] == (shared + b)[-half:]:
                    continue
                a, b = shared + a, shared + b
                found.append((a[::-1], b[::-1]) if backward else (a, b))
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["left", "right"])
                found = []
        yield pd.DataFrame(found, columns=["left", "right"])

    return starts.mapInPandas(pairs, "left string, right string")


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words that have a ``form``: the last one reached by
    following forms. Forms grow more frequent, so there are no circles, and each round
    doubles the number of steps taken."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(onward, "root", "left")
        moved = moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = staged(moved, "spelling")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def variant_groups(words: DataFrame) -> DataFrame:
    """For distinct words with their number of occurrences ``n``: ``n_near``, how many
    others are one edit away; ``form`` and ``form_n``, the most frequent of them if it
    occurs FORM_RATIO times as often; and ``root``, the form of the form and so on, or
    the word itself."""
    words = staged(words.select("word", "n"), "spelling")
    pairs = staged(near_words(words), "spelling")
    both = pairs.unionByName(pairs.select(F.col("right").alias("left"), F.col("left").alias("right")))
    counted = both.join(words.select(F.col("word").alias("right"), F.col("n").alias("near_n")), "right")
    # The largest count first, then the smallest word.
    near = counted.groupBy(F.col("left").alias("word")).agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("right").alias("form"))).alias("best"),
    )
    near = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    near = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    near = staged(near, "spelling")
    roots = with_roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
