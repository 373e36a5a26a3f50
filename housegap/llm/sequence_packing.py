"""Packing documents into as few token sequences of fixed length as possible.

Only the lengths of documents matter for packing, and there are at most as many
as a sequence has tokens. So the packing is searched over a table of lengths and
counts, which stays small for any corpus: each found filling of a sequence is used
as often as the counts allow. Documents then take their places by their rank among
those of equal length, in parallel.

The search completes one sequence at a time around the longest document left. It
tries the fillings with the least waste first, with long documents before short
ones, and gives up a branch once its waste excludes a better solution than the best
one so far, which at first is that of best fit.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from housegap.llm.common import documents, prepare_text_workers, stored
from housegap.llm.byte_bpe import SPLIT_PATTERN, read_ranks

SEQUENCE_TOKENS = 1024
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Recognised inside texts as one token.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 2
#: Fillings that the search may try before it settles for the best solution found.
SEARCH_STEPS = 5_000
#: Pieces of equal length are ranked in parts of about so many at most.
RANKED_AT_ONCE = 500_000

#: A filling: documents by length and number, and how many sequences are filled so.
Filling = tuple[tuple[tuple[int, int], ...], int]


def _reachable(sizes: list[int], counts: dict[int, int], room: int) -> list[int]:
    """For each place in ``sizes``, the totals up to ``room`` that documents from there on can make, as bits."""
    mask = (1 << (room + 1)) - 1
    sums = [1] * (len(sizes) + 1)
    for i in range(len(sizes) - 1, -1, -1):
        reach, size, left = sums[i + 1], sizes[i], min(counts[sizes[i]], room // sizes[i])
        step = 1
        while left > 0:  # one, two, four ... copies at once reach every number of copies
            step = min(step, left)
            reach |= reach << (size * step) & mask
            left -= step
            step *= 2
        sums[i] = reach
    return sums


def _fillings(room: int, counts: dict[int, int], most_waste: int) -> Iterator[tuple[tuple[int, int], ...]]:
    """Undominated ways to fill ``room``, the least waste first and long documents before short ones.

    A filling is dominated if a document that it leaves out would fit into its waste. So
    one that wastes some tokens must hold all documents that are no longer than that.
    """
    sizes = sorted((s for s in counts if s <= room), reverse=True)
    short: tuple[tuple[int, int], ...] = ()
    sums = _reachable(sizes, counts, room)

    def parts(i: int, total: int) -> Iterator[tuple[tuple[int, int], ...]]:
        while total and i < len(sizes) and (sizes[i] > total or not sums[i] >> total & 1):
            i += 1
        if not total:
            yield short
            return
        if i == len(sizes):
            return
        for n in range(min(counts[sizes[i]], total // sizes[i]), -1, -1):
            rest = total - n * sizes[i]
            if sums[i + 1] >> rest & 1:
                for more in parts(i + 1, rest):
                    yield ((sizes[i], n), *more) if n else more

    for waste in range(min(room, most_waste) + 1):
        if sizes and sizes[-1] <= waste:
            short = ((sizes[-1], counts[sizes[-1]]), *short)
            sizes.pop()
            sums = _reachable(sizes, counts, room)
        filled = room - waste - sum(size * n for size, n in short)
        if filled < 0:
            return
        if sums[0] >> filled & 1:
            yield from parts(0, filled)


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Packs the longest documents first, each into the fullest sequence with room for it."""
    # Sequences with equal contents are handled together: by room, their fillings and numbers.
    opened: dict[int, list[Filling]] = {capacity: []}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        for room in sorted(r for r in opened if r >= size):
            each, groups = room // size, opened[room]
            while left and (groups or room == capacity):
                filling, times = groups.pop() if groups else ((), left)
                full = min(times, left // each)
                last = left - full * each if full < times else 0
                for n, used in ((each, full), (last, int(last > 0)), (0, times - full - (last > 0))):
                    if used > 0 and (n or filling):
                        opened.setdefault(room - n * size, []).append(((*filling, (size, n)) if n else filling, used))
                left -= full * each + last
    return [group for groups in opened.values() for group in groups]


def pack_lengths(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings that hold ``counts`` documents of each length in as few sequences as the search finds.

    The search starts from the best-fit solution and so never needs more sequences than that.
    """
    total = sum(size * n for size, n in counts.items())
    fewest = -(-total // capacity)
    best = best_fit(counts, capacity)
    best_used = sum(times for _, times in best)
    if best_used == fewest:
        return best
    # One entry for each open choice: counts left, waste so far, sequences so far, fillings to try.
    path: list[Filling] = []

    def choices(left: dict[int, int], waste: int) -> Iterator[tuple[tuple[int, int], ...]]:
        longest = max(left)
        spare = {s: n - (s == longest) for s, n in left.items() if n > (s == longest)}
        for filling in _fillings(capacity - longest, spare, (best_used - 1) * capacity - total - waste):
            merged = dict(filling)
            merged[longest] = merged.get(longest, 0) + 1
            yield tuple(sorted(merged.items(), reverse=True))

    stack = [(counts, 0, 0, choices(counts, 0))]
    while stack and steps > 0:
        left, waste, used, options = stack[-1]
        filling = next(options, None)
        if filling is None:
            stack.pop()
            if path:
                path.pop()
            continue
        steps -= 1
        times = min(left[s] // n for s, n in filling)
        wasted = waste + times * (capacity - sum(s * n for s, n in filling))
        if total + wasted > (best_used - 1) * capacity:
            continue
        rest = {s: n - times * dict(filling).get(s, 0) for s, n in left.items()}
        rest = {s: n for s, n in rest.items() if n}
        path.append((filling, times))
        if rest:
            stack.append((rest, wasted, used + times, choices(rest, wasted)))
            continue
        best, best_used = list(path), used + times
        path.pop()
        if best_used == fewest:
            break
    return best


@functools.lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A worker's tokenizer, kept for its later tasks."""
    entries = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, special_tokens=SPECIAL_TOKENS,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in entries})


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: (doc_id, piece, start, length, ids_crc32).

    Every document ends with the end token, so an empty or null text is one token
    long. Longer documents are cut so that only their first piece may be shorter.
    """
    prepare_text_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                ids = tokenizer.encode_to_numpy(text or "", allowed_special="all").tobytes() + end
                size = len(ids) // 4
                starts = [0, *range(size % capacity or capacity, size, capacity)]
                rows += [(doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]))
                         for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], size]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, ranked_at_once: int = RANKED_AT_ONCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces (doc_id, piece, length, ...) of 1 to ``capacity`` tokens.

    A piece of full length is a sequence of its own and gets a negative number.
    """
    spark = pieces.sparkSession
    short = pieces.filter(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in short.groupBy("length").count().collect()}
    parts = max(counts.values(), default=0) // ranked_at_once + 1
    parted = short.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    places, base = [], 0
    taken = dict.fromkeys(counts, 0)
    for filling, times in pack_lengths(counts, capacity):
        at = 0
        for size, n in filling:
            for _ in range(n):
                places.append((size, taken[size], taken[size] + times, base - taken[size], at))
                taken[size] += times
                at += size
        base += times
    # A length adds a few kinds of fillings at most, so the capacity bounds this table.
    table = spark.createDataFrame(places, "length long, low long, high long, shift long, offset long")
    before = F.coalesce(F.sum("count").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = parted.groupBy("length", "part").count().select("length", "part", before.alias("before"))
    ranked = (parted.withColumn("rank", F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
              .join(starts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    placed = (ranked.join(F.broadcast(table), "length").filter("rank >= low AND rank < high")
              .select(*pieces.columns, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"))
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row (doc_id, piece, start, length, ids_crc32, sequence_id, offset) per piece of a document.

    Only doc_id and text are read. Repeated rows are packed once each; an empty
    table gives no rows. The tokenizer's folder defaults to the environment's TOKENIZER_DIR.
    """
    return pack(stored(token_pieces(docs, read_ranks(tokenizer_dir, RANK_FILE)), "token-pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole documents table packed into sequences."""
    return pack_documents(documents(spark, root))
