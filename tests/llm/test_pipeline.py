"""The corpus stages in sequence, on rows made up for the test."""

import random

import corpus_pipeline


def test_a_repeated_row_keeps_its_text_once(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(9000)}" for _ in range(120)) for _ in range(3)]
    rows = [(i, t, len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    got = corpus_pipeline.drop_repeated_passages(spark, kept, "").collect()
    assert sorted(map(tuple, got)) == rows


def test_stages_take_any_columns_and_odd_rows(spark):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh ", k=301)) + "é"
    other = [" ".join(f"v{rng.randrange(9000)}" for _ in range(90)) for _ in range(4)]
    # The passage ends within a character: the second text goes on with another one of the same first byte.
    texts = [f"{other[0]} \ufffd {passage} {other[1]}", f"{other[2]} {passage[:-1]}è {other[3]}", None, "", "short", "short"]
    docs = spark.createDataFrame([(i, t, "clash", "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, id string, spans int")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.drop_repeated_passages):
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "kept", "id", "spans"]
    got = {r.doc_id: r.text for r in docs.collect()}
    assert got == {0: f"{other[0]} \ufffd {other[1]}", 1: f"{other[2]} {other[3]}", 2: None, 4: "short"}
