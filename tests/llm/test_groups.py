"""Near-duplicate groups and repeated passages against brute force, on texts and vectors made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from housegap.llm.common import components
from housegap.llm.repeated_passages import LENGTH, without_repeats
from housegap.llm.simhash_groups import golay_keys, simhash_groups
from housegap.llm.vector_groups import similar_pairs, vector_groups

DOCS = "doc_id long, text string, fp string"


def _groups(ids, linked):
    """Smallest id reachable from each id, by repeated merging."""
    least = {i: i for i in ids}
    while True:
        new = {i: min([least[i], *(least[j] for j in ids if linked(i, j))]) for i in ids}
        if new == least:
            return least
        least = new


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_words_two_bits_apart_share_a_golay_key():
    rng = random.Random(3)
    for _ in range(300):
        word = rng.getrandbits(23)
        other = word ^ (1 << rng.randrange(23)) ^ (1 << rng.randrange(23))
        rows, keys = golay_keys(np.array([word, other]))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def _simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = " ".join(rng.choice(["red", "Blue", "höher", "seven", "kite"]) for _ in range(900))
    texts = [None, "", "  \t", "one", "One two", base, base]
    texts += [base.replace("seven", f"nine{i}", 1 + i % 3) for i in range(12)] + [f"{i} other text {i * 7}" for i in range(5)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    prints = {i: _simhash(t) for i, t in enumerate(texts)}
    want = _groups(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    for crowd in (200, 1):
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs, crowd=crowd).collect()}
        assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 32))
    near = [centres[i % 12] + rng.standard_normal(32) * 0.12 for i in range(60)]
    vectors = [v.astype(np.float32).tolist() for v in [*near, near[0], near[0], 3 * near[1]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    ids = range(len(rows))
    linked = lambda i, j: i != j and max(i, j) < len(vectors) and cosine[i, j] >= 0.95
    want = _groups(ids, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups(table).collect()}
    assert got == {i: (sum(linked(i, j) for j in ids), want[i], want[i] == i) for i in ids}
    assert vector_groups(table.limit(0)).count() == 0


def test_similar_vectors_are_found_among_vectors_that_lean_one_way(spark):
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    lean = np.eye(1, 64) * np.sqrt(0.85)
    own = unit(lean + np.sqrt(0.15) * unit(rng.standard_normal((1500, 64))))
    away = rng.standard_normal(own.shape)
    away = unit(away - (away * own).sum(axis=1, keepdims=True) * own)
    rows = np.concatenate([own, 0.955 * own + np.sqrt(1 - 0.955 ** 2) * away])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "node long, embedding array<double>")
    found = similar_pairs(table).select("a", "b").toPandas()
    cosine = np.triu(rows @ rows.T, 1) >= 0.95
    assert cosine[found["a"], found["b"]].all() and cosine.sum() >= 1500
    assert len(found) >= 0.99 * cosine.sum()


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    parts = ["".join(rng.choice("abc dé") for _ in range(rng.randint(90, 400))) for _ in range(5)]
    texts = [None, "", "short", "ab" * 300, "x" * 199]
    texts += ["".join(rng.choice(parts)[rng.randint(0, 60):] for _ in range(4)) for _ in range(20)]
    texts += [texts[-1], "".join(rng.choice("uvwxyz") for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, gram string")
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + LENGTH] for t in data for i in range(len(t) - LENGTH + 1))
    want = {}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), dtype=bool)
        for at in range(len(t) - LENGTH + 1):
            gone[at:at + LENGTH] |= seen[t[at:at + LENGTH]] > 1
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i] = (len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    for crowd in (2000, 1):
        got = without_repeats(docs, crowd).withColumn("sha", F.sha2("kept", 256)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in got} == want
    assert without_repeats(docs.limit(0)).count() == 0
