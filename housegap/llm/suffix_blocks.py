"""Blockwise suffix sorting with a difference cover.

A block holds some texts and the positions whose suffixes are to be ordered. The
suffixes are first bucketed by their first and last 64 bytes. Within a bucket, any two
suffixes are compared at the nearest offset where both fall on a position of the
cover; only cover positions are ranked by their text, so the memory needed stays
a small multiple of the block, however long the common prefixes are.
"""

from __future__ import annotations

import numpy as np

#: A difference cover: every difference modulo the period occurs between two of its members.
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
PREFIX = 64
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of hashes so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def prefix_hashes(codes: np.ndarray, size: int = PREFIX) -> np.ndarray:
    """Hash of the ``size`` (a power of two) bytes from each position on."""
    hashes, factor, have = mixed(codes.astype(np.uint64) + np.uint64(1)), _BASE, 1
    while have < size:
        hashes = hashes[:-have] * np.uint64(factor) + hashes[have:]
        factor = factor * factor % (1 << 64)
        have *= 2
    return hashes


def _offsets() -> np.ndarray:
    """For each pair of residues, the least offset that moves both into the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    both = [[inside[i:i + PERIOD] & inside[j:j + PERIOD] for j in range(PERIOD)] for i in range(PERIOD)]
    return np.argmax(np.array(both), axis=2)


_OFFSETS = _offsets()


def suffix_order(codes: np.ndarray, starts: np.ndarray, labels: np.ndarray, depth: int) -> np.ndarray:
    """Those of ``starts`` that share a bucket, with equal first ``depth`` bytes standing together.

    ``codes`` are bytes from 1 on with zeros between texts, ``labels`` the prefix hashes.
    """
    ends = mixed(labels[starts] + mixed(labels[starts + depth - PREFIX]))
    order = np.argsort(ends, kind="stable")
    at, ends = starts[order], ends[order]
    bucket = np.concatenate([[0], np.cumsum(ends[1:] != ends[:-1])])
    together = np.bincount(bucket)[bucket] > 1
    at, bucket = at[together], bucket[together]
    near = np.zeros(len(codes) + 1, dtype=np.int32)
    np.add.at(near, at, 1)
    np.add.at(near, at + PERIOD, -1)
    sampled = np.flatnonzero(np.cumsum(near)[:-1])
    sampled = sampled[np.isin(sampled % PERIOD, COVER)]
    if not len(at):
        return at
    words = np.lib.stride_tricks.sliding_window_view(codes, depth)[sampled]
    rank = np.zeros(len(codes), dtype=np.int64)
    rank[sampled] = np.unique(np.ascontiguousarray(words).view(f"S{depth}").ravel(), return_inverse=True)[1]
    open_, out = np.arange(len(at)), at.copy()
    while len(open_):
        # Split every open bucket by its middle suffix into smaller, equal and larger ones.
        first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        sizes = np.diff(np.append(first, len(bucket)))
        pivot = np.repeat(at[first + sizes // 2], sizes)
        offset = _OFFSETS[at % PERIOD, pivot % PERIOD]
        side = np.sign(rank[at + offset] - rank[pivot + offset]) + 1
        order = np.argsort(np.repeat(np.arange(len(first)), sizes) * 3 + side, kind="stable")
        at, side = at[order], side[order]
        out[open_] = at
        part = np.repeat(np.arange(len(first)), sizes) * 3 + side
        alone = np.bincount(part)[part] == 1
        keep = (side != 1) & ~alone
        open_, at, bucket = open_[keep], at[keep], part[keep]
    return out


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text (UTF-8), which of its ``length``-byte substrings start anywhere else in the block."""
    gap = PERIOD + length
    offsets = np.cumsum([0] + [len(t) + gap for t in texts])
    codes = np.zeros(offsets[-1] + 2 * gap, dtype=np.uint8)
    for at, text in zip(offsets, texts):
        codes[at:at + len(text)] = np.frombuffer(text, dtype=np.uint8) + 1  # UTF-8 has no byte 255
    counts = np.array([len(t) - length + 1 for t in texts])
    starts = np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    labels = prefix_hashes(codes)
    order = suffix_order(codes, starts, labels, length)
    left, right = order[:-1], order[1:]
    same = np.ones(len(left), dtype=bool)
    for shift in [*range(0, length - PREFIX, PREFIX), length - PREFIX]:
        same &= labels[left + shift] == labels[right + shift]
    hit = np.zeros(len(codes), dtype=bool)
    hit[left[same]] = hit[right[same]] = True
    return np.split(hit[starts], np.cumsum(counts)[:-1])
