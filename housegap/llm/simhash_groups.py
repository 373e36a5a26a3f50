"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint is cut into three segments, each read as a word of the binary
Golay code of length 23. Every such word lies within three bits of a codeword,
so two words at most two bits apart (whose midpoint is one bit from each) share
a codeword within four bits of both. A segment therefore gets the indices of all
codewords within four bits as its fuzzy keys, one or about six of them.

With at most two differing bits over three segments, one segment is equal in
both fingerprints. Fingerprints are joined on (an exact segment, a fuzzy key of
the next one), a key of about 33 bits, and every candidate pair is verified.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import components, documents, stored
from housegap.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Buckets of more fingerprints than this are linked through shared one-bit neighbours instead of pairs.
CROWD = 200
HASH_SEED = 42
#: Offset and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: str | None, words_per_shingle: int) -> int:
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = words[at:min(n, at + _HASHES_AT_ONCE) + words_per_shingle - 1]
        shingles = zip(*(part[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: F.Column, words_per_shingle: int = SHINGLE_WORDS) -> F.Column:
    """SimHash of a text's word shingles as a long; null and wordless texts give zero."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return simhash(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@functools.cache
def _errors_by_syndrome() -> list[np.ndarray]:
    """For each syndrome, every error pattern of at most four bits that causes it."""
    bits = [1 << i for i in range(23)]
    patterns = [0]
    last = [(0, 0)]
    for _ in range(4):
        last = [(p | bits[i], i + 1) for p, start in last for i in range(start, 23)]
        patterns += [p for p, _ in last]
    patterns = np.array(patterns, dtype=np.int64)
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    return np.split(patterns[order], np.searchsorted(syndromes[order], np.arange(1, 2048)))


def golay_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and 12-bit codeword indices of all codewords within four bits of each word."""
    errors = _errors_by_syndrome()
    syndromes = _syndrome(words)
    counts = np.array([len(e) for e in errors])[syndromes]
    rows = np.repeat(np.arange(len(words)), counts)
    flips = np.concatenate([errors[s] for s in syndromes]) if len(words) else np.zeros(0, dtype=np.int64)
    return rows, (words[rows] ^ flips) >> 11


def _bucket_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        prints = pdf["fp"].to_numpy(dtype=np.int64)
        parts = [(prints >> at) & ((1 << width) - 1) for at, width in SEGMENTS]
        for exact in range(3):
            rows, index = golay_keys(parts[(exact + 1) % 3])
            yield pd.DataFrame({"key": (parts[exact][rows] << 14) | (index << 2) | exact,
                                "fp": prints[rows], "node": pdf["node"].to_numpy()[rows]})


def _links(classes: DataFrame, crowd: int) -> DataFrame:
    """Edges (a, b) that connect all classes whose fingerprints differ by at most two bits."""
    keys = stored(classes.mapInPandas(_bucket_keys, "key long, fp long, node long"), "simhash-keys")
    sizes = keys.groupBy("key").count().filter("count > 1")
    shared = stored(keys.join(sizes, "key"), "simhash-shared")
    few = shared.filter(F.col("count") <= crowd)
    left, right = few.alias("l"), few.alias("r")
    pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.fp") < F.col("r.fp"))
                      & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= MAX_DISTANCE))
    # Two fingerprints lie within two bits exactly if some value lies within one bit of both.
    near = F.concat(F.array(F.col("fp")),
                    F.expr("transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i))"))
    around = (shared.filter(F.col("count") > crowd).select("fp", "node").distinct()
              .select("node", F.explode(near).alias("value")))
    centres = around.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return (pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
            .unionByName(around.join(centres, "value").select(F.col("node").alias("a"), "b")))


def simhash_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    Documents whose fingerprints differ by at most two bits are linked;
    component_id is the smallest doc_id reachable over links. Only doc_id and
    text are read. Documents with equal fingerprints are one node of the graph,
    so a group of copies of any size costs one row. A null or wordless text has
    fingerprint zero and links like any other; a null doc_id is grouped but never
    names a component unless the whole group has none (then it is null).
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fp")), "simhash-prints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    found = components(_links(classes.filter("node IS NOT NULL"), crowd), "simhash")
    named = classes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(named, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return simhash_groups(documents(spark, root))
