"""Near-duplicate vectors by learnt binary codes, multi-index Hamming tables and exact cosine.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates make balanced bits. The code is cut into chunks, one hash table each.
A vector is filed in every table under its chunk and all values one bit away, so
vectors whose chunks differ by up to two bits meet. Every pair that meets in any
table is then compared by the cosine of the original vectors.

How many bits of similar vectors differ depends on the data: where all vectors lean
towards one direction, even similar ones look far apart once that is taken away. So the
size and number of the tables follow from differences measured on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import components, stored
from housegap.session import ship_package
from housegap.sources.tables import read_table

MIN_COSINE = 0.95
#: Expected share of pairs at just the lowest linked cosine that meet in no table.
MISSED_PAIRS = 0.001
#: Sizes that a chunk may have, in bits.
CHUNK_SIZES = range(8, 33, 4)
#: Chunks that would need so many tables are too long; shorter ones do with fewer.
MOST_TABLES = 1_000
#: Bits and pairs by which differences are measured.
MEASURED_BITS = 512
MEASURED_PAIRS = 4_000
#: Vectors that the rotations are learnt from; the index holds every vector.
TRAINING_VECTORS = 20_000
TRAINING_PASSES = 30


def learn_rotations(vectors: np.ndarray, bits: int, passes: int = TRAINING_PASSES, seed: int = 7) -> np.ndarray:
    """Matrix (dimensions x bits) of rotations that bring unit vectors close to the corners of a cube."""
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    parts = []
    for _ in range(-(-bits // size)):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(passes):
            corners = np.where(vectors @ turn >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(vectors.T @ corners)
            turn = left @ right
        parts.append(turn)
    return np.concatenate(parts, axis=1)[:, :bits]


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Unit row vectors in double precision, shorter ones padded with zeros."""
    rows = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _meeting(differ: np.ndarray, bits: int) -> np.ndarray:
    """Chance that chunks differ by two bits at most, if each bit does with probability ``differ``."""
    return sum(math.comb(bits, k) * differ ** k * (1 - differ) ** (bits - k) for k in range(3))


def table_plan(unit: np.ndarray, rows: int, min_cosine: float = MIN_COSINE, seed: int = 11) -> tuple[int, int]:
    """Bits of a chunk and number of tables that find similar pairs among ``rows`` vectors with the least work.

    Every sampled unit vector gets a partner at just ``min_cosine``, half of them in a
    random direction and half towards another vector of the sample.
    """
    rng = np.random.default_rng(seed)
    centre = unit.mean(axis=0)
    turn = learn_rotations(unit - centre, MEASURED_BITS, passes=5)
    own = unit[rng.integers(len(unit), size=MEASURED_PAIRS)]
    other = unit[rng.integers(len(unit), size=MEASURED_PAIRS)]
    away = other + 1e-9 * rng.standard_normal(other.shape)
    away[::2] = rng.standard_normal(away[::2].shape)
    away -= (away * own).sum(axis=1, keepdims=True) * own
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    partner = min_cosine * own + math.sqrt(max(0.0, 1 - min_cosine ** 2)) * away
    signs, near, far = ((v - centre) @ turn >= 0 for v in (own, partner, other))
    similar, any_two = (signs != near).mean(axis=1), (signs != far).mean(axis=1)
    plans = []
    for bits in CHUNK_SIZES:
        missed, tables = 1 - _meeting(similar, bits), 1
        while (missed ** tables).mean() > MISSED_PAIRS and tables < MOST_TABLES:
            tables += 1
        # Work for each vector: the slots it is filed in, and the vectors that it meets there.
        work = tables * (bits + 1 + rows * _meeting(any_two, bits).mean())
        plans.append((work if tables < MOST_TABLES else math.inf, bits, tables))
    return min(plans)[1:]


def _filer(turn: np.ndarray, centre: np.ndarray, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Files vectors under chunks of ``size`` bits."""
    flips = np.concatenate([[0], 1 << np.arange(size)])

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bits = (_matrix(pdf["embedding"], len(centre)) - centre) @ turn >= 0
            node = np.repeat(pdf["node"].to_numpy(), len(flips))
            for table in range(turn.shape[1] // size):
                chunk = bits[:, table * size:(table + 1) * size] @ (1 << np.arange(size))
                yield pd.DataFrame({"slot": (chunk[:, None] ^ flips).ravel() | table << size,
                                    "chunk": np.repeat(chunk, len(flips)) | table << size, "node": node})

    return file


def _cosines(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cosine = np.einsum("ij,ij->i", _matrix(pdf["va"], size), _matrix(pdf["vb"], size))
            yield pd.DataFrame({"a": pdf["a"], "b": pdf["b"], "cosine": cosine})

    return compare


def similar_pairs(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Pairs (a, b, cosine), a < b, of distinct vectors (node, embedding) at or above a cosine."""
    sample = (classes.select("embedding", F.xxhash64("node").alias("draw")).orderBy("draw")
              .limit(TRAINING_VECTORS).select("embedding").toPandas()["embedding"])
    size = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    unit = _matrix(sample, size) if len(sample) else np.eye(size)
    centre = unit.mean(axis=0)
    bits, tables = table_plan(unit, classes.count(), min_cosine)
    turn = learn_rotations(unit - centre, bits * tables)
    filed = stored(classes.mapInPandas(_filer(turn, centre, bits), "slot long, chunk long, node long"), "vector-slots")
    a, b = filed.alias("a"), filed.alias("b")
    differ = F.col("a.chunk").bitwiseXOR(F.col("b.chunk"))
    # Vectors may share many slots of a table; the one on the lowest differing bit stands for all.
    one_slot = F.col("a.chunk").bitwiseXOR(differ.bitwiseAND(-differ)) == F.col("a.slot")
    met = (a.join(b, (F.col("a.slot") == F.col("b.slot")) & (F.col("a.node") < F.col("b.node")) & one_slot)
           .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    left = classes.select(F.col("node").alias("a"), F.col("embedding").alias("va"))
    right = classes.select(F.col("node").alias("b"), F.col("embedding").alias("vb"))
    return (met.join(left, "a").join(right, "b").mapInPandas(_cosines(size), "a long, b long, cosine double")
            .filter(F.col("cosine") >= min_cosine))


def vector_groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of ``embeddings``.

    n_links counts the other vectors at or above the cosine, component_id is the
    smallest vec_id reachable over links, and kept marks the row that carries it.
    Equal vectors are searched once and counted in full. Vectors that are null,
    empty, all zero or hold a null or non-finite component link with nothing.
    Shorter vectors count as padded with zeros. Only vec_id and embedding are read.
    """
    ship_package(embeddings.sparkSession)
    sound = (F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = embeddings.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
    classes = stored(rows.filter("embedding IS NOT NULL AND vec_id IS NOT NULL").groupBy("embedding")
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    pairs = stored(similar_pairs(classes.select("node", "embedding"), min_cosine), "vector-pairs")
    ends = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = classes.select(F.col("node").alias("b"), "copies")
    links = ends.join(sizes, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("near"))
    named = (classes.join(links, "node", "left").join(components(pairs, "vectors"), "node", "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return (rows.join(named, "embedding", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return vector_groups(read_table(spark, root, "embeddings"))
