"""Hard negatives for training embeddings: rows of other labels that score high, but below a positive.

A tree of split points deals all rows into leaves. Scores in a window are distances
in an annulus, so whole branches are left out by the distances that the tree has
stored for them; what remains is compared exactly. Every search runs twice: the leaf
of the anchor itself gives a first list, and its last score narrows the window in
which the other leaves are searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housegap.llm.common import stored
from housegap.llm.split_tree import SplitTree
from housegap.session import ship_package

POSITIVES = 5
NEGATIVES = 10
#: Per cent of the positive's score that a negative has at least and at most.
WINDOW = (30, 90)
#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
#: Larger components (after scaling) would not give exact scores in up to 4,096 dimensions.
LARGEST = 1 << 20
#: Rows that split points are chosen from; the tree holds every row.
TREE_SAMPLE = 20_000
#: Rows of a leaf, and anchors, that are compared at a time.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 512

_QUERY = "anchor long, label int, data binary, tags array<long>, least array<double>, most array<double>"


def _matrix(packed: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.int32).reshape(len(packed), size).astype(np.float64)


def _filer(tree: SplitTree, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[["vec_id", "label", "data"]].assign(leaf=tree.leaves(_matrix(pdf["data"], size)))

    return file


def _spans(tree: SplitTree, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for leaf, part in pdf.groupby("leaf"):
                low, high = tree.spans(leaf, _matrix(part["data"], size))
                yield pd.DataFrame({"leaf": leaf, "place": np.arange(len(low)), "low": low, "high": high})

    return measure


def _packer(size: int) -> Callable[[pd.Series], pd.Series]:
    def pack(vectors: pd.Series) -> pd.Series:
        rows = np.zeros((len(vectors), size), dtype=np.int32)
        for i, v in enumerate(vectors):
            rows[i, :len(v)] = np.floor(SCALE * np.asarray(v, dtype=np.float64))
        return pd.Series([row.tobytes() for row in rows], dtype=object)

    return pack


def _router(tree: SplitTree, size: int, at_home: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not len(pdf):
                continue
            vectors = _matrix(pdf["data"], size)
            home = tree.leaves(vectors)
            if at_home:
                yield pdf.assign(leaf=home)
                continue
            width = pdf["least"].str.len().max()
            ends = [np.array([[*w, *[empty] * (width - len(w))] for w in pdf[side]])
                    for side, empty in (("least", np.inf), ("most", -np.inf))]
            for leaf, rows in enumerate(tree.reached(vectors, *ends)):
                rows = rows[home[rows] != leaf]
                if len(rows):
                    yield pdf.iloc[rows].assign(leaf=leaf)

    return route


def _scorer(size: int, most: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def score(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        # Repeated rows share a block; they count once.
        rows = rows.sort_values(["vec_id", "label", "data"]).drop_duplicates("vec_id")
        ids, labels, found = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), []
        if len(rows) and len(anchors):
            table = _matrix(anchors["data"], size) @ _matrix(rows["data"], size).T
            for anchor, label, tags, least, top, scores in zip(*(anchors[c] for c in ("anchor", "label", "tags", "least", "most")),
                                                               table):
                able = np.flatnonzero(((labels == label) == same_label) & (ids != anchor))
                values = scores[able]
                for tag, lo, hi in zip(tags, least, top):
                    inside = np.flatnonzero((values >= lo) & (values <= hi))
                    if len(inside) > most:
                        last = np.partition(values[inside], len(inside) - most)[len(inside) - most]
                        inside = inside[values[inside] >= last]
                    best = inside[np.lexsort((ids[able[inside]], -values[inside]))][:most]
                    found.append((np.full(len(best), anchor), np.full(len(best), tag), ids[able[best]], values[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 4
        return pd.DataFrame({name: c.astype(np.int64) for name, c in zip(("anchor", "tag", "vec_id", "score"), columns)})

    return score


class _Index:
    """All rows in the leaves of a tree."""

    def __init__(self, rows: DataFrame, size: int):
        drawn = rows.select("data", F.xxhash64("vec_id").alias("draw")).orderBy("draw").limit(TREE_SAMPLE).toPandas()
        self.size, self.tree = size, SplitTree(_matrix(drawn["data"], size))
        filed = stored(rows.mapInPandas(_filer(self.tree, size), "vec_id long, label int, data binary, leaf int"), "negatives-filed")
        spans = (filed.select("leaf", "data").mapInPandas(_spans(self.tree, size), "leaf int, place int, low double, high double")
                 .groupBy("leaf", "place").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas())
        self.tree.set_ranges({leaf: (s["low"].to_numpy(), s["high"].to_numpy())
                              for leaf, s in spans.sort_values("place").groupby("leaf")})
        blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        self.rows = filed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
        self.blocks = blocks.select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).toDF("leaf", "block")

    def _scores(self, queries: DataFrame, at_home: bool, most: int, same_label: bool) -> DataFrame:
        parts = queries.count() // BLOCK_ANCHORS + 1
        sent = stored(queries.mapInPandas(_router(self.tree, self.size, at_home), f"{_QUERY}, leaf int")
                      .withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts))), "negatives-sent")
        keys = ["leaf", "block", "part"]
        rows = self.rows.join(sent.select("leaf", "part").distinct().toDF("leaf", "part"), "leaf")
        return (sent.join(self.blocks, "leaf").groupBy(*keys).cogroup(rows.groupBy(*keys))
                .applyInPandas(_scorer(self.size, most, same_label), "anchor long, tag long, vec_id long, score long"))

    def search(self, queries: DataFrame, most: int, same_label: bool) -> DataFrame:
        """The first ``most`` rows (anchor, tag, vec_id, score, rank) in each window (tag, least, most) of each anchor."""
        order = Window.partitionBy("anchor", "tag").orderBy(F.desc("score"), "vec_id")

        def first(scores: DataFrame) -> DataFrame:
            return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

        near = stored(first(self._scores(queries, True, most, same_label)), "negatives-near")
        full = near.filter(F.col("rank") == most).groupBy("anchor").agg(
            F.map_from_entries(F.collect_list(F.struct("tag", F.col("score").cast("double")))).alias("last"))
        least = F.zip_with("tags", "least", lambda tag, least: F.greatest(least, F.element_at("last", tag)))
        narrowed = queries.join(full, "anchor", "left").withColumn("least", F.when(F.col("last").isNull(), F.col("least"))
                                                                   .otherwise(least)).drop("last")
        others = self._scores(narrowed, False, most, same_label)
        return stored(first(near.drop("rank").unionByName(others)), "negatives-found")


def hard_negatives(rows: DataFrame, is_anchor: F.Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``rows`` has the columns vec_id, embedding and label; ``is_anchor`` is a condition
    on them. A score is the inner product of two vectors whose components were
    scaled and rounded down. Of equal scores, the smaller vec_id comes first. An
    anchor's positives are its best-scoring other rows of the same label. Its
    negatives for a positive are the best rows of other labels whose score lies
    within ``window``, in per cent of the positive's. Anchors without positives or
    negatives give no rows.

    Rows take no part if vec_id, label or the vector is null, or if a component is
    null, not finite or over 4,096 in size. Shorter vectors count as padded with zeros.
    Repeated rows count once, and rows never pair with others of the same vec_id.
    """
    ship_package(rows.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE))
    rows = rows.filter(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    packed = F.pandas_udf(_packer(size), "binary")("embedding")
    index = _Index(rows.select("vec_id", F.col("label").cast("int").alias("label"), packed.alias("data")), size)
    anchors = stored(rows.filter(is_anchor).select("vec_id", F.struct(F.col("label").cast("int").alias("label"), packed.alias("data"))
                                                   .alias("row"))
                     .groupBy(F.col("vec_id").alias("anchor")).agg(F.min("row").alias("row")).select("anchor", "row.*"),
                     "negatives-anchors")
    any_score = [F.array(F.lit(x)) for x in (0, float("-inf"), float("inf"))]
    best = index.search(anchors.select("anchor", "label", "data", *[
        c.alias(n) for c, n in zip(any_score, ("tags", "least", "most"))]).withColumn("tags", F.col("tags").cast("array<long>")),
        positives, True).select("anchor", F.col("vec_id").alias("tag"), F.col("score").alias("positive_score"))
    low, high = window
    windows = best.groupBy("anchor").agg(F.collect_list(F.struct(
        "tag", F.ceil(F.lit(low) * F.col("positive_score") / 100).cast("double").alias("least"),
        F.floor(F.lit(high) * F.col("positive_score") / 100).cast("double").alias("most"))).alias("w"))
    wanted = anchors.join(windows, "anchor").select("anchor", "label", "data", F.col("w.tag").alias("tags"), "w.least", "w.most")
    return index.search(wanted, negatives, False).join(best, ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
