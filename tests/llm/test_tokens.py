"""Encoding against the reference tokenizer library, and packing round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from trackline.llm import bpe, merge_tree, packing
from trackline.llm.vocabulary import rank_file, tokenizer_folder

PIECES = ["a", "don't", " ", "  ", "\n", "'l", "l ", "<|endoftext|>", "é", "日本", "9", "!", " я ", "🙂", "\t", "the of "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))


def _texts():
    rng = random.Random(3)
    long = ["".join(rng.choices(PIECES, k=2000)) for _ in range(30)]
    shared = " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(3000))
    return ["", " ", "a" * 20_000, " " * 5_000, "don't", *long, shared, "x" + shared, shared[500:] + "y " + shared]


def test_ids_equal_those_of_whole_texts(spark, tokenizer):
    texts = _texts()
    # An extra column may have any name, also those used inside.
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, ids string")
    ids = rows.select("doc_id", "text", bpe.encode(F.col("text")).alias("found"))
    for row in ids.withColumn("back", bpe.decode(F.col("found"))).collect():
        if row.text is None:
            assert row.found is None and row.back is None
            continue
        assert np.frombuffer(row.found, "<u4").tolist() == tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row.back == row.text


def test_white_space_of_any_length(spark, tokenizer):
    texts = [" " * 2_000_000 + "end", "a" + "\n" * 2_000_000, "<|endoftext|>" + " \n" * 600_000 + "<|endoftext|>"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in rows.select("text", bpe.encode(F.col("text")).alias("found")).collect():
        assert np.frombuffer(row.found, "<u4").tolist() == tokenizer.encode(row.text, add_special_tokens=False).ids
    packed = packing.pack_documents(rows.where("doc_id = 0")).agg(F.sum("n_tokens")).first()[0]
    assert packed == len(tokenizer.encode(texts[0]).ids) + 1


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(bpe.decode(bpe.encode(F.col("text")))).count() == 0
    assert none.select(merge_tree.encode(F.col("text"), rank_file())).count() == 0


def test_joined_halves_equal_the_encoding_of_the_whole():
    encoding, tree = bpe.load_encoding(tokenizer_folder()), merge_tree.load_tree(rank_file())
    rng = random.Random(8)
    letters = ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for alphabet in ("ab", "the ", "aeiourstln", " \n", "-=") for _ in range(200)]
    for text in [*_texts(), *letters, "ab" * 300_000, " " * 700_000]:
        ids = tree.encode(text)
        assert ids == encoding.encode_ordinary(text) and tree.decode(ids).decode() == text


def test_texts_without_spaces_are_halved_too(monkeypatch):
    """Made-up lines of Chinese and of base64, and one word of mixed scripts."""
    encoding, tree, windows = bpe.load_encoding(tokenizer_folder()), merge_tree.load_tree(rank_file()), []
    whole = tree.encode_window
    monkeypatch.setattr(tree, "encode_window", lambda window: windows.append(len(window)) or whole(window))
    for text in ("天地玄黄，宇宙洪荒。日月盈昃" * 1000, "Zm9v+YmFy/x7Q" * 1000):
        assert tree.encode(text) == encoding.encode_ordinary(text)
    assert max(windows) <= merge_tree.LEAF_CHARS
    for text in ("aé一" * 5000, "a" * 127 + "一é" * 700):
        assert tree.encode(text) == encoding.encode_ordinary(text)


def test_joining_is_associative():
    tree, rng = merge_tree.load_tree(rank_file()), random.Random(9)
    for _ in range(300):
        word = "".join(rng.choices("aeinrst", k=30)).encode()
        first, second = sorted(rng.sample(range(1, 30), 2))
        a, b, c = (tree.encode_match(part) for part in (word[:first], word[first:second], word[second:]))
        assert tree.join(tree.join([*a], b), c) == tree.join([*a], tree.join([*b], c)) == tree.merged(word)


def test_merge_tree_columns(spark):
    rows = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "it's <|endoftext|>", 0)], "doc_id long, text string, ids int")
    found = rows.withColumn("found", merge_tree.encode(F.col("text"), rank_file()))
    found = found.withColumn("back", merge_tree.decode(F.col("found"), rank_file())).collect()
    assert [row.back if row.back is None else bytes(row.back).decode() for row in found] == [row.text for row in found]
    assert found[0].found is None and found[1].found == [] and 50256 not in found[2].found


def test_shared_passages_are_cut_alike():
    passage = _texts()[-3]
    whole, moved = set(bpe.spans(passage)), set(bpe.spans("Something else before it. " + passage))
    inside = {piece for piece, kept in whole if kept}
    assert len(inside & {piece for piece, kept in moved if kept}) > 0.8 * len(inside)


def test_cache_stays_within_its_limit():
    cache = bpe.ChunkCache(limit=100)
    for i in range(1000):
        cache.put(f"{i:010d}", b"")
    assert sum(map(len, [*cache.young, *cache.old])) <= 100
    assert cache.get("0000000999") == b"" and cache.get("0000000000") is None


def test_best_fit_decreasing():
    rng = random.Random(5)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    rows = packing.best_fit_decreasing(lengths, 100)
    assert sorted(i for row in rows for i in row) == list(range(500))
    free: list[int] = []
    for length in sorted(lengths, reverse=True):  # the plain way, trying every row
        fits = [i for i, room in enumerate(free) if room >= length]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= length
        else:
            free.append(100 - length)
    assert sorted(100 - sum(lengths[i] for i in row) for row in rows) == sorted(free)


def test_packed_rows_hold_every_token_once(spark):
    texts = ["", None, "one two", "one two", "long " * 700, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    packed = packing.pack_documents(docs, row_tokens=128, window_tokens=500).collect()
    encoding = bpe.load_encoding(tokenizer_folder())
    parts: dict[int, list] = {}
    for row in packed:
        ids, places = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(places) == 128 and row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens :] == encoding.eot_token).all()
        for start, end, doc, offset in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_offsets):
            assert places[start:end].tolist() == list(range(end - start))
            parts.setdefault(doc, []).append((offset, ids[start:end].tolist()))
    for doc, text in enumerate(texts):
        tokens = [t for _, part in sorted(parts[doc]) for t in part]
        assert tokens[-1] == encoding.eot_token and encoding.decode(tokens[:-1]) == (text or "")
    assert packing.pack_documents(docs.limit(0)).count() == 0
