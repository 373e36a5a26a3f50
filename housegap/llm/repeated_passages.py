"""Removal of long passages that occur more than once anywhere in a corpus.

Every byte covered by a string of 200 bytes that also starts elsewhere goes. A
suffix array over the whole corpus would show those strings, but it would need
many times the corpus in memory. Three steps keep the work small:

1. Each 200-byte window elects the smallest hash among its 64-byte grams. Equal
   windows elect equal grams, so only windows whose gram occurs again can repeat.
2. Neighbouring windows that elect one and the same gram form a stretch. Equal stretches are
   counted by hash; text is fetched once for each distinct stretch that shares its
   gram with another.
3. The suffixes of those stretches are sorted in blocks of whole grams, one block
   at a time, with a difference cover against long common prefixes.

A gram that very many stretches share, such as one from a frequent line, is too much
for one block. Its windows are then divided by where they hold the gram, and each part
is dealt out by the bytes that all windows of the part have in common. Parts with
common bytes of their own are done, equal ones are merged, and the rest is divided
again while it is too much for a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import documents, in_bitmap, prepare_text_workers, slot_bitmap, stored
from housegap.llm.suffix_blocks import PREFIX, mixed, prefix_hashes, repeated_starts

LENGTH = 200
#: Texts are hashed in parts of so many bytes, whose places fit into so many bits.
PART_BYTES = 1 << 17
PLACE_BITS = np.uint64(18)
#: Text that is sorted at once. Sorting takes some two hundred times as much memory.
BLOCK_BYTES = 1 << 18
#: Texts whose stretches a task holds before it passes them on.
SLICE = 500
#: Grams with more distinct stretches than this are divided.
CROWD = 2_000

_STRETCHES = "row long, start int, n int, gram long, body long"


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    base = 0xC2B2AE3D27D4EB4F
    size = PART_BYTES + LENGTH
    up = np.full(size, base, dtype=np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` neighbours."""
    out, have = values, 1
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    stop = len(values) - width + 1
    return np.minimum(out[:stop], out[width - have:width - have + stop])


def _table(found: list[tuple]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*found)]
    found.clear()
    return pd.DataFrame(dict(zip(("row", "start", "n", "gram", "body"), columns)))


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    up, down = _powers()
    found: list[tuple] = []
    for pdf in batches:
        for row, text in zip(pdf["row"], pdf["text"]):
            data = np.frombuffer(text, dtype=np.uint8)
            for at in range(0, len(data) - LENGTH + 1, PART_BYTES):
                codes = data[at:at + PART_BYTES + LENGTH - 1]
                hashes = mixed(prefix_hashes(codes))
                # The place in the low bits makes the leftmost of equal hashes win and tells where it is.
                place = np.arange(len(hashes), dtype=np.uint64)
                elected = _minimum(hashes >> PLACE_BITS << PLACE_BITS | place, LENGTH - PREFIX + 1)
                cuts = np.flatnonzero(np.concatenate([[True], elected[1:] != elected[:-1]]))
                sizes = np.diff(np.append(cuts, len(elected)))
                gram = hashes[elected[cuts] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))]
                total = np.concatenate([[0], np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)])])
                total = total.astype(np.uint64)
                body = mixed((total[cuts + sizes + LENGTH - 1] - total[cuts]) * down[cuts] + sizes.astype(np.uint64))
                found.append((np.full(len(cuts), row), cuts + at, sizes, gram.view(np.int64), body.view(np.int64)))
            if len(found) >= SLICE:
                yield _table(found)
    if found:
        yield _table(found)


def _sorted_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of repeated windows in stretches, or parts of them from ``shift`` on, that arrive ordered by ``key``."""
    def solve(block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for gram, body, shift, hit in zip(block["gram"], block["body"], block["shift"],
                                          repeated_starts(block["text"].tolist(), LENGTH)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
            rows += [(gram, body, shift + lo, shift + hi) for lo, hi in edges.reshape(-1, 2).tolist()]
        return pd.DataFrame(rows, columns=["gram", "body", "low", "high"])

    waiting: list[pd.DataFrame] = []
    for pdf in batches:
        waiting.append(pdf)
        if sum(int(w["text"].str.len().sum()) for w in waiting) >= BLOCK_BYTES:
            rows = pd.concat(waiting, ignore_index=True)
            last = rows["key"] == rows["key"].iloc[-1]  # more of this key may follow
            ready, waiting = rows[~last], [rows[last]]
            sizes = ready["text"].str.len().groupby(ready["key"], sort=False).sum().cumsum() // BLOCK_BYTES
            for _, block in ready.groupby(ready["key"].map(sizes), sort=False):
                yield solve(block)
    if waiting:
        yield solve(pd.concat(waiting, ignore_index=True))


_RANGE = "gram long, body long, low int, high int"
_PART = "key long, whole long, gram long, body long, place int, shift int, text binary"


def _sorted_ranges(parts: DataFrame) -> DataFrame:
    """Ranges of windows that occur again among parts (key, gram, body, shift, text) of one key."""
    ordered = parts.select("key", "gram", "body", "shift", "text").repartition("key").sortWithinPartitions("key")
    return ordered.mapInPandas(_sorted_blocks, _RANGE)


def _place(text: bytes, gram: int) -> int:
    """Where a stretch holds the gram that its windows elect."""
    hashes = mixed(prefix_hashes(np.frombuffer(text, dtype=np.uint8))).view(np.int64)
    return int(np.argmax(hashes == gram))


def _divider(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cuts parts so that each holds the windows with the gram at one of ``width`` neighbouring offsets."""
    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for gram, body, place, shift, text in zip(*(pdf[c] for c in ("gram", "body", "place", "shift", "text"))):
                place = _place(text, gram) if place < 0 else place
                windows = len(text) - LENGTH + 1
                for cell in range((place - windows + 1) // width, place // width + 1):
                    first, last = place - (cell + 1) * width + 1, place - cell * width
                    low, high = max(first, 0), min(last, windows - 1)
                    part = text[low:high + LENGTH]
                    # All windows of the cell hold these bytes, whichever of them a stretch has.
                    key = xxhash.xxh3_64_intdigest(text[last:first + LENGTH], (gram + cell * width) % (1 << 64))
                    whole = xxhash.xxh3_64_intdigest(part, low - first)
                    rows.append((key - (1 << 63), whole - (1 << 63), gram, body, place - low, shift + low, part))
            yield pd.DataFrame(rows, columns=["key", "whole", "gram", "body", "place", "shift", "text"])

    return divide


def _crowded_repeats(bodies: DataFrame, crowd: int) -> DataFrame:
    """Ranges of repeated windows in the stretches of crowded grams."""
    parts = bodies.select("gram", "body", F.lit(-1).alias("place"), F.lit(0).alias("shift"), "text")
    found, width = [], LENGTH - PREFIX + 1
    while width > 1:
        width = -(-width // 2)
        cut = stored(parts.mapInPandas(_divider(width), _PART), "passage-parts")
        unlike = stored(cut.groupBy("key", "whole").agg(F.count("*").alias("seen"), F.min(F.struct(
            "gram", "body", "place", "shift", "text")).alias("part")), "passage-unlike")
        # Parts that are equal as a whole repeat as a whole; one of them stands for all from here on.
        found.append(cut.join(unlike.filter("seen > 1").select("key", "whole"), ["key", "whole"], "left_semi").select(
            "gram", "body", F.col("shift").alias("low"), (F.col("shift") + F.octet_length("text") - LENGTH + 1).alias("high")))
        sizes = unlike.groupBy("key").agg(F.count("*").alias("parts")).filter("parts > 1")
        shared = stored(unlike.join(sizes, "key").select("key", "parts", "part.*"), "passage-divided")
        found.append(_sorted_ranges(shared.filter(F.col("parts") <= crowd)))
        parts = shared.filter(F.col("parts") > crowd)
        if parts.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def _repeats(bodies: DataFrame, crowd: int) -> DataFrame:
    """Ranges (gram, body, low, high) of windows that occur again in another stretch or place."""
    crowded = stored(bodies.groupBy("gram").count().filter(F.col("count") > crowd).select("gram"), "passage-crowded")
    few = bodies.join(crowded, "gram", "left_anti").withColumns({"key": F.col("gram"), "shift": F.lit(0)})
    if crowded.isEmpty():
        return _sorted_ranges(few)
    return _sorted_ranges(few).unionByName(_crowded_repeats(bodies.join(crowded, "gram", "left_semi"), crowd))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        kept, at, n = [], 0, 0
        if found is not None:
            low, high = np.array([(s["low"], s["high"]) for s in found], dtype=np.int64).T
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate(high[order])
            fresh = np.concatenate([[True], low[1:] > high[:-1]])
            for lo, hi in zip(low[fresh], high[np.append(np.flatnonzero(fresh)[1:] - 1, len(high) - 1)]):
                kept.append(text[at:lo])
                at, n = hi, n + 1
        kept.append(text[at:])
        rows.append((b"".join(kept), n))
    return pd.DataFrame(rows, columns=["kept", "n_spans"])


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Documents with the columns ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` added.

    Texts are taken as UTF-8 bytes, null ones as empty; strings never cross
    documents and are judged on the input. Repeated rows count as repeats of each
    other. All columns of ``docs`` stay as they are, so none may have an added name.
    """
    prepare_text_workers(docs.sparkSession)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    row = F.xxhash64("doc_id", "text")
    long = docs.select(row.alias("row"), data.alias("text")).filter(F.octet_length("text") >= LENGTH)
    stretches = stored(long.mapInPandas(_stretches, _STRETCHES), "passage-stretches")
    grams = (stretches.groupBy("gram").agg(F.count("*").alias("seen"), F.min("body").alias("a"), F.max("body").alias("b"))
             .filter("seen > 1").select("gram", (F.col("a") != F.col("b")).alias("is_mixed")))
    shared = stored(stretches.join(grams, "gram"), "passage-shared")
    # One place for the text of each distinct stretch; a stretch found twice repeats as a whole.
    distinct = (shared.filter("is_mixed").groupBy("gram", "body")
                .agg(F.count("*").alias("seen"), F.min(F.struct("row", "start", "n")).alias("at")))
    wanted = stored(distinct.groupBy("at.row").agg(
        F.collect_list(F.struct("gram", "body", "seen", "at.start", "at.n")).alias("wanted")), "passage-wanted")
    source = long.filter(in_bitmap(F.col("row"), slot_bitmap(wanted.select("row"))))
    bodies = stored(source.join(wanted, "row").select("text", F.explode("wanted").alias("w")).select(
        "w.gram", "w.body", "w.seen", "w.n",
        F.substr("text", F.col("w.start") + 1, F.col("w.n") + LENGTH - 1).alias("text")), "passage-bodies")
    found = _repeats(bodies, crowd).unionByName(
        bodies.filter("seen > 1").select("gram", "body", F.lit(0).alias("low"), F.col("n").alias("high")))
    hits = (shared.filter("NOT is_mixed").select("row", "start", F.lit(0).alias("low"), F.col("n").alias("high"))
            .unionByName(shared.filter("is_mixed").join(found, ["gram", "body"]).select("row", "start", "low", "high")))
    spans = stored(hits.groupBy("row").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + LENGTH - 1).alias("high")))
        .alias("spans")), "passage-spans")
    touched = in_bitmap(row, slot_bitmap(spans.select("row")))
    cut = F.pandas_udf(_cut, "kept binary, n_spans long")
    some = (docs.filter(touched).withColumn("_row", row).join(spans.withColumnRenamed("row", "_row"), "_row", "left")
            .withColumn("_cut", cut(data, F.col("spans"))))
    rest = docs.filter(~touched).withColumn("_cut", F.struct(data.alias("kept"), F.lit(0).cast("long").alias("n_spans")))
    both = some.select(*docs.columns, "_cut").unionByName(rest)
    size = F.octet_length(data).cast("long")
    return both.select(*docs.columns, "_cut.kept", size.alias("n_bytes"),
                       (size - F.octet_length("_cut.kept")).alias("n_removed"), "_cut.n_spans")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each document of the documents table."""
    return without_repeats(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
