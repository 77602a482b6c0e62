"""The stages of the corpus pipeline, each on rows that include odd ones."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from trackline.llm import bpe

PROSE = "The old harbour town kept its market on the square, and every week farmers came down from the hills to sell bread. "
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def make(spark):
    def rows(*texts):
        table = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts]
        return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long")

    return rows


def _ids(docs):
    assert docs.columns == COLUMNS
    return sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))


def test_one_of_each_group_stays(spark, make):
    docs = make((5, PROSE), (3, PROSE.upper()), (3, PROSE.upper()), (9, "something else"), (9, "something else"), (1, None), (2, ""), (None, "no id"))
    assert _ids(pipeline.keep_one_of_near_duplicates(spark, docs, "")) == [1, 3, 9, None]
    assert _ids(pipeline.keep_one_of_near_duplicates(spark, docs.limit(0), "")) == []


def test_rows_with_shared_or_missing_ids_are_judged_apart(spark, make, small_dir):
    other = "Quite different words about ships, storms and lost cargo fill this second made-up text from end to end."
    docs = make((3, PROSE), (5, PROSE), (5, other), (7, other), (None, PROSE), (None, "alone"), (None, "alone"))
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "alone"), (3, PROSE), (5, other)]
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    kept = pipeline.drop_benchmark_copies(spark, make((1, item), (1, PROSE), (None, item), (None, other)), small_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other), (1, PROSE)]


def test_benchmark_copies_go(spark, make, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    docs = make((1, item), (2, PROSE), (3, None), (4, ""), (5, PROSE + item), (6, PROSE * 200))
    assert _ids(pipeline.drop_benchmark_copies(spark, docs, small_dir)) == [2, 3, 4, 6]


def test_personal_data_is_replaced_and_lengths_follow(spark, make):
    # A made-up address.
    docs = make((1, "write to jo@mail.example.com"), (2, None), (3, ""), (3, ""))
    rows = pipeline.replace_personal_data(spark, docs, "")
    assert _ids(rows) == [1, 2, 3, 3]
    assert "jo@mail" not in rows.where("doc_id = 1").first().text
    assert rows.where("n_chars != length(coalesce(text, ''))").count() == 0


def test_texts_are_encoded_and_checked_in_one_python_process(spark, make):
    docs = make((1, PROSE), (2, None), (3, ""), (None, "<|endoftext|> né\n"), (None, "<|endoftext|> né\n"))
    done = pipeline.encode_texts(spark, docs, "")
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\w*EvalPython", plan)) == 1
    assert done.columns == ["doc_id", "lang", "source", "n_tokens", "lossless", "token_ids"]
    rows = {r.doc_id: r for r in done.collect()}
    assert done.count() == 5 and all(r.lossless and r.n_tokens * 4 == len(r.token_ids) for r in rows.values())
    assert rows[2].n_tokens == rows[3].n_tokens == 0 < rows[1].n_tokens
    back = done.select("doc_id", bpe.decode(F.col("token_ids")).alias("text")).where("doc_id is null").distinct().collect()
    assert [r.text for r in back] == ["<|endoftext|> né\n"]


def test_all_stages_in_turn(spark, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 0")
    done = pipeline.run(spark, small_dir)
    assert 0 < done.count() < given.count()
    assert done.join(given, "doc_id", "left_anti").count() == 0
    assert done.where("not lossless or n_tokens * 4 != octet_length(token_ids)").count() == 0
    assert done.join(labels, "doc_id").count() < 0.2 * labels.count()
