"""From raw documents to training tokens, in five stages.

Poor documents go, one of each group of near-duplicates stays, documents that
repeat benchmark passages go, personal data is replaced, and what is left is
encoded. Each stage reads what the one before it wrote, so executors lost on the
way cost no earlier stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm import bpe, decontamination, pii, quality, simhash
from trackline.llm.tables import broadcast_if_small, read_texts, row_key, whole_text
from trackline.session import new_run_dir, remove_folder


# Ids can be missing or used again, so rows are told apart by id and text.
def _key() -> Column:
    return row_key("doc_id", "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are listed in column ``key``."""
    return docs.withColumn("key", _key()).join(broadcast_if_small(keys.select("key")), "key", "left_anti").select(*docs.columns)


def _without_copied_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with rows of the same id and text once. Only texts of rows that
    occur more than once are shuffled."""
    keyed = docs.withColumn("key", _key())
    repeated = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = broadcast_if_small(repeated.select("key"))
    copied = keyed.join(repeated, "key", "left_semi").dropDuplicates(["doc_id", "text"])
    return keyed.join(repeated, "key", "left_anti").unionByName(copied).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.corpus_model(spark, sf_dir)
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.ACCEPTED_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; one
    without an id only if none has any."""
    ranked = F.struct(F.col("doc_id").isNull().alias("no_id"), _key().alias("key"))
    groups = simhash.near_duplicate_groups(docs.select(ranked.alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select("doc_id.key").distinct()
    return _without_copied_rows(_without(docs, others))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    keyed = docs.select(_key().alias("key"), "text")
    found = decontamination.contamination(keyed, read_texts(spark, sf_dir, "benchmark"), id_col="key")
    return _without(docs, found.where("contaminated").select(F.col("doc_id").alias("key")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data in their texts."""
    replaced = docs.withColumn("text", pii.pseudonymised(F.col("text"))["text"])
    return replaced.withColumn("n_chars", F.length(whole_text()).cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ids of their texts, and whether decoding the ids
    gives the text back."""
    encoded = docs.withColumn("encoded", bpe.decode(bpe.encode(whole_text()), with_ids=True))
    ids, lossless = F.col("encoded.ids"), F.col("encoded.text") == whole_text()
    return encoded.select(
        "doc_id", "lang", "source", bpe.n_tokens(ids).alias("n_tokens"), lossless.alias("lossless"), ids.alias("token_ids")
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("bpe encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    docs, folder = read_texts(spark, sf_dir, "documents"), new_run_dir(spark, "pipeline")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if at:
            remove_folder(spark, f"{folder}/{at - 1}")
    return docs
