"""Near-duplicates, components and code search against brute force."""

import random
import re

import numpy as np
import xxhash

from pyspark.sql import functions as F
from trackline.llm import components, hamming, simhash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (1, 0), (1, 0)]
    links += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    found = components.components(spark.createDataFrame(links, "u long, v long"))
    pairs = {*links, *((b, a) for a, b in links)}
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    assert {r.node: r.component for r in found.collect()} == _groups(nodes, lambda a, b: (a, b) in pairs)
    assert components.components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(8)]
    texts = [t + end for t in base for end in ("", " one", " one two", " Zz")] + base[:2] * 3
    texts += ["", None, " \n\t", "É", "é", "a b", "A B", "x" * 100_000]
    ids = rng.sample(range(1000), len(texts))
    # Extra columns may have the names used inside.
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, fp long")
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: _fingerprint(t) for i, t in zip(ids, texts)}
    near = _groups(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert found == {i: (prints[i], near[i]) for i in ids}
    assert len(set(near.values())) < len(ids) - 10
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_fingerprints_within_two_bits_are_linked(spark):
    prints = [0, 1, 3, 7, -1, -2, 1 << 40, (1 << 40) + 3, 0x5555, 0x5555 ^ (1 << 62) ^ 1]
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    member = {r.node: r.component for r in components.components(found).collect()}
    expected = _groups(sorted(prints), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {p: member.get(p, p) for p in prints} == expected


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.where(rng.random((300, 70)) < 0.5, -1.0, 1.0)
    vectors[50:120] = vectors[0]  # many equal codes: ties go to the smaller id
    rows = [(int(i), v.tolist(), 0) for i, v in enumerate(vectors)] + [(900, None, 0), (901, [], 0), (None, [1.0] * 70, 0), (902, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, distance int")
    codes = table.select("vec_id", hamming.sign_code(F.col("v")).alias("code"), "distance")
    queries = codes.where("vec_id % 100 = 0 or vec_id = 902")
    found: dict[int, list] = {}
    for r in hamming.nearest_codes(codes, queries, "vec_id", k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    bits = vectors > 0
    for q in (0, 100, 200):
        every = sorted((int((bits[q] != bits[i]).sum()), i) for i in range(300) if i != q)
        assert found[q] == every[:7]
    assert set(found) == {0, 100, 200}
    assert hamming.nearest_codes(codes.limit(0), queries, "vec_id").count() == 0
