"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter
from itertools import product

from trackline.llm import spelling
from trackline.llm.automata import Acceptor, one_edit_pairs


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_composition_finds_each_pair_once():
    rng = random.Random(2)
    for letters, longest in (("ab", 7), ("abc", 5), ("aé", 9)):
        every = ["".join(p) for n in range(longest) for p in product(letters, repeat=n)]
        words = sorted(rng.sample(every, len(every) // 2))
        found = [tuple(sorted((words[i], words[j]))) for i, j in one_edit_pairs(Acceptor(words))]
        assert sorted(found) == sorted((a, b) for a in words for b in words if a < b and _near(a, b))


def test_acceptor_shares_endings():
    acceptor = Acceptor(sorted(a + "ing" for a in "abcdefgh"))
    assert len(acceptor.next) == 5 and acceptor.words[acceptor.start] == 8


def test_groups_equal_plain_comparison(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(400)]
    words += ["running", "runnings", "Running", "runing", "a" * 30_000, "a" * 15_000 + "b" + "a" * 14_999, "×÷" * 3]
    weights = [rng.choice([1, 1, 1, 8, 60]) for _ in words]
    texts = [rng.choice([" ", ", ", "0"]).join(rng.choices(words[:-4], weights[:-4], k=60)) for _ in range(500)]
    texts += [" ".join(words[-4:])] * 6 + [None, "", "   "]
    ids = [None if i == 5 else i // 2 for i in range(len(texts))]  # some ids repeat
    counts: Counter = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            counts[run] += 1
    counts = Counter({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and _near(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    expected = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        expected[word] = (form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None)
    assert any(root != form for form, root, *_ in expected.values() if form)

    # Extra columns may have the names that are used inside.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, word string, n int")
    found = spelling.variant_groups(spelling.count_words(spelling.text_words(docs)))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == expected
    assert found.count() == len(expected)
    assert spelling.variant_groups(spelling.count_words(spelling.text_words(docs.limit(0)))).count() == 0
