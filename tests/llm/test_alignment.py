"""Aligned tokens against a plain search over all pairs of tokens."""

import hashlib
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from trackline.llm import alignment
from trackline.llm.vocabulary import piece_file, rank_file


@pytest.fixture(scope="module")
def pair():
    return alignment.load_pair(rank_file(), piece_file())


def _texts():
    rng = random.Random(4)
    words = ["the", "tokenizers", " ", "  ", "naïve", "日本語", "\n\n", "🙂", "x=1;", "<s>", "<|endoftext|>", "\x00", "don't"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)] + [" ", "a", "\n", "a" * 500]


def _plain(pair, text):
    """Groups and links of a text, by comparing all tokens of one with all of the other."""
    a, b = ([] if not text else ids for ids in (pair.a.encode(" " + text), pair.b.encode(text)))
    if b"".join(pair.b_bytes[i] for i in b) != pair.a.decode(a):
        return [], Counter(), 0, 0
    spans = []
    for ids, length in ((a, pair.a_length), (b, pair.b_length)):
        ends = np.cumsum([length[i] for i in ids]).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [
        "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans)
        for low, high in zip([0, *cuts], cuts)
    ]
    return groups, links, len(a), len(b)


def test_composed_ranges_equal_the_whole(pair):
    text = "".join(_texts()) + "no" * 300 + " end"
    whole = alignment._aligned(pair.fragment(text))
    rng = random.Random(1)
    for size in (1, 7, 50, 333, 10_000):
        parts = [pair.fragment(*part) for _, *part in alignment.text_ranges(text, size)]
        while len(parts) > 1:  # in any order
            at = rng.randrange(len(parts) - 1)
            parts[at : at + 2] = [alignment.compose(*parts[at : at + 2])]
        found = alignment._aligned(reduce(alignment.compose, parts))
        assert all(np.array_equal(x, y) for x, y in zip(found, whole))


def test_summary_equals_plain_search(spark, pair, monkeypatch):
    monkeypatch.setattr(alignment, "RANGE_CHARS", 150)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    monkeypatch.setattr(alignment, "LEVELS", 4)
    texts = [*_texts(), _texts()[0], _texts()[0], None, "", "a ▁ b"]
    # Ids repeat, one is missing, and extra columns have names that are used inside.
    ids = [None, 1, 1, *range(3, len(texts))]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, key string, n int")
    plain = [_plain(pair, text or "") for text in texts]
    count = sum((links for _, links, *_ in plain), Counter())
    highest: dict[int, int] = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = []
    for doc_id, (groups, links, n_a, n_b) in zip(ids, plain):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(n for link, n in links.items() if count[link] == highest[link[1]])
        total = sum(n * count[link] for link, n in links.items())
        expected.append((doc_id, n_a, n_b, len(groups), sum(links.values()), best, total, digest))
    found = alignment.alignment_summary(rows).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert alignment.alignment_summary(rows.limit(0)).count() == 0
