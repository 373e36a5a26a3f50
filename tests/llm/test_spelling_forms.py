"""Spelling variants against brute force, on words made up for the test."""

import random
import re
from collections import Counter

from housegap.llm.spelling_forms import near_counts, near_words, spelling_forms


def _is_near(a, b):
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return b in edits or (len(b) == len(a) + 1 and a in {b[:i] + b[i + 1:] for i in range(len(b))})


def _words(rng, n):
    return sorted({"".join(rng.choices("abÿ", k=rng.randint(6, 9))) for _ in range(n)})


def test_bitsets_find_all_words_one_edit_away():
    words = _words(random.Random(1), 150)
    everything = (1 << len(words)) - 1
    found = list(near_words(words, [everything] * len(words)))
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if a != b and _is_near(a, b)}
    assert set(found) == want and len(found) == len(want)


def test_forms_match_brute_force(spark):
    rng = random.Random(2)
    words = _words(rng, 250)
    texts = []
    for word in words:
        texts += [f"{word.upper()}, 1{word} {word}x" if rng.random() < 0.1 else f"{word} short"] * rng.choice([1, 4, 5, 9, 30, 200])
    rng.shuffle(texts)
    texts += [None, "", "...", "long" * 20_000, "tail " * 3]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if v != w and _is_near(w, v)] for w in known}
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {w: (form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(docs).collect()}
    assert got == want
    assert spelling_forms(docs.limit(0)).count() == 0
    # The same pairs are found where a crowded half is dealt into several blocks.
    vocabulary = spark.createDataFrame(list(known.items()), "word string, n long")
    assert {r.word: r.n_near for r in near_counts(vocabulary, block_rows=4).collect()} == {w: len(v) for w, v in near.items() if v}
