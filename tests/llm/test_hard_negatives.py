"""Hard negatives against brute force, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from housegap.llm.hard_negatives import hard_negatives
from housegap.llm.split_tree import SplitTree

SCHEMA = "vec_id long, embedding array<float>, label int, data string"


def _expected(vectors, labels, anchors):
    table = np.floor(256 * vectors.astype(np.float32).astype(float))
    scores = (table @ table.T).astype(int)
    want = set()
    for a in anchors:
        order = sorted((i for i in range(len(labels)) if i != a), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[a, p] <= 100 * scores[a, i] <= 90 * scores[a, p]]
            want |= {(a, p, k, i, scores[a, p], scores[a, i]) for k, i in enumerate(fits[:10], 1)}
    return want


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 12))
    vectors = centres[rng.integers(8, size=900)] + 0.4 * rng.standard_normal((900, 12))
    vectors[300:600] = vectors[300]  # a third of the rows are copies, so many scores tie
    labels = rng.integers(4, size=900)
    labels[0] = 99  # an anchor without positives
    rows = [(i, v.tolist(), int(x), "clash") for i, (v, x) in enumerate(zip(vectors, labels))]
    sound = vectors[0].tolist()
    odd = [(900, None, 1, ""), (910, sound, None, ""), (920, [*sound[:11], float("nan")], 1, ""), (930, [None] * 12, 1, ""),
           (940, [float("inf")] * 12, 1, ""), (None, sound, 1, "")]
    table = spark.createDataFrame(rows + rows[:200] + odd, SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = _expected(vectors, labels, range(0, 900, 10))
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_branches_left_out_hold_nothing_in_the_window():
    rng = np.random.default_rng(4)
    rows = np.concatenate([centre + rng.standard_normal((200, 6)) for centre in 20 * rng.standard_normal((15, 6))]).round(3)
    tree = SplitTree(rows, branches=5, leaf_sample=40)
    leaves = tree.leaves(rows)
    tree.set_ranges({leaf: tree.spans(leaf, rows[leaves == leaf]) for leaf in set(leaves.tolist())})
    asked = rows[::50]
    scores = asked @ rows.T
    least = np.quantile(scores, [0.5, 0.97], axis=1).T
    most = least + np.quantile(scores, 0.02)  # windows may be empty
    most[:, 1] = np.inf
    reached = tree.reached(asked, least, most)
    searched = 0
    for i in range(len(asked)):
        inside = ((scores[i] >= least[i][:, None]) & (scores[i] <= most[i][:, None])).any(0)
        able = {leaf for leaf, found in enumerate(reached) if i in found}
        assert set(leaves[inside].tolist()) <= able
        searched += len(able)
    assert searched < 0.5 * len(asked) * len(set(leaves.tolist()))
