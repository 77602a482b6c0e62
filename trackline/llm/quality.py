"""Text quality scores from boosted trees over statistics of the whole text.

The trees are trained on a bounded sample of labelled documents; the statistics
are shares and ratios of characters, words and lines, so a long text is judged
like a short one. Scoring runs in one pass over the documents, without a shuffle.
"""

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.boosting import BoostedTrees, train
from trackline.llm.tables import read_texts, whole_text

# At most so many labelled documents are used to train; fewer if fewer exist.
TRAINING_ROWS = 20_000
ACCEPTED_FROM = 0.7

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r\n\x0b\x0c",
    "stop": b".?",
    "comma": b",;:",
    "shout": b"!",
    "bar": b"|<>{}[]\\/_=~^`",
    "symbol": b"#$%&*+@",
    "quote": b"\"'()-",
}
_CHAR_CLASS = np.full(256, len(_CLASSES), dtype=np.int64)
for _at, _chars in enumerate(_CLASSES.values()):
    _CHAR_CLASS[np.frombuffer(_chars, dtype=np.uint8)] = _at

STATISTICS = [
    *_CLASSES,
    "other",
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_words",
    "distinct_lines",
    "line_words",
    "unended_lines",
]


def text_statistics(text: str) -> list[float]:
    """The numbers in STATISTICS for one text; all 0 for a text without words."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    shares = np.bincount(_CHAR_CLASS, counts, len(_CLASSES) + 1) / len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        *shares.tolist(),
        float(np.log(len(words))),
        sum(map(len, words)) / len(words),
        # Vocabulary grows about as a power of the length.
        len(set(words)) / len(words) ** 0.8,
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        float(np.log(len(words) / len(lines))),
        sum(not line.endswith((b".", b"?", b":", b'"')) for line in lines) / len(lines),
    ]


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def computed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_statistics(t or ""))

    return computed(text)


def train_quality(
    labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id", max_rows: int = TRAINING_ROWS
) -> BoostedTrees:
    """Train on ``labelled``, whose label is 0 or 1; rows with another or no label
    are left out. Of more than ``max_rows`` rows, those with the lowest hash of
    their id are used."""
    usable = labelled.where(F.col(label_col).isin(0, 1))
    sample = usable.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    rows = sample.select(statistics(F.col(text_col)).alias("x"), F.col(label_col).alias("y")).toPandas()
    table = np.array(rows["x"].tolist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    return train(table, rows["y"].to_numpy(dtype=np.float64))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The chance, 0 to 1, that a text is good; NULL counts as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t or "") for t in texts], dtype=np.float64)
        return pd.Series(model.predict(rows.reshape(-1, len(STATISTICS))))

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def corpus_model(spark: SparkSession, sf_dir: str, max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Train on the labelled documents of a folder, without those held out."""
    labels = read_texts(spark, sf_dir, "labels").select("doc_id", "quality")
    chosen = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    # A bounded list of ids, so that the texts are neither shuffled nor sorted.
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    docs = read_texts(spark, sf_dir, "documents").select("doc_id", "text")
    return train_quality(docs.join(F.broadcast(chosen), "doc_id"), max_rows=2 * max_rows)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per row of ``documents``: whether it was held out from training, its score
    and the decision; an empty or NULL text is scored too."""
    model = corpus_model(spark, sf_dir)
    docs = read_texts(spark, sf_dir, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_FROM).cast("int"))
