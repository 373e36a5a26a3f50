"""Exact byte-level BPE encoding in linear time, and decoding.

Instead of merging pairs, the encoder walks through the bytes from left to right
and takes the longest token that may stand next to the previous one. Two tokens
may be neighbours if merging their bytes together would leave exactly these two.
Where no token fits, the walk steps back and marks the place, so that no place is
tried twice. Every sequence whose neighbours all fit is the one that merging gives.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import documents
from housegap.llm.token_memo import Remembered, TokenMemo
from housegap.session import ship_package

#: How texts are split before BPE: contractions, words, numbers and other runs with a leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Documents whose ids a worker holds at once.
ROWS_AT_ONCE = 500


class ByteBpe:
    """A vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in entries}
        top = max(self.ids.values()) + 1
        self.tokens: list[bytes] = [b""] * top
        self._pattern = regex.compile(pattern)
        self._pieces = Remembered(lambda piece: array("I", self.encode_piece(piece.encode("utf-8"))).tobytes())
        self._matcher = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.tokens[rank] = token
            self._matcher.add_word(token.decode("latin-1"), rank)
        self._sizes = [len(t) for t in self.tokens]
        self._reach = max(self._sizes)
        self._shorter = [next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), -1)
                         for t in self.tokens]
        self._fits = Remembered(lambda pair: self._neighbours(*pair, top))
        self._halves: list[tuple[int, int]] = [(i, i) for i in range(top)]
        for rank, token in enumerate(self.tokens):
            left = self._shorter[rank] if token else -1
            while left >= 0:
                right = self.ids.get(token[self._sizes[left]:], top)
                if left < rank and right < rank and self._neighbours(left, right, rank):
                    self._halves[rank] = (left, right)
                    break
                left = self._shorter[left]

    def _neighbours(self, left: int, right: int, before: int) -> bool:
        """Whether no merge ranked below ``before`` would join bytes of both tokens.

        Undoes the merges that made the two tokens, latest first, and looks at
        the parts that touch at every stage.
        """
        while True:
            if self.ids.get(self.tokens[left] + self.tokens[right], before) < before:
                return False
            inner_left, inner_right = self._halves[left][1], self._halves[right][0]
            if inner_left == left and inner_right == right:
                return True
            # Of merges with equal rank the left one comes first, so a part of the right token is undone earlier.
            if inner_right == right or (inner_left != left and left > right):
                left, before = inner_left, left
            else:
                right, before = inner_right, right + 1

    def _longest(self, letters: str) -> int:
        """The longest token that ``letters`` (bytes as Latin-1) begins with; every single byte is one."""
        size = self._matcher.longest_prefix(letters)
        while (token := self._matcher.get(letters[:size], -1)) < 0:
            size -= 1
        return token

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        sizes, shorter, fits, stop = self._sizes, self._shorter, self._fits, len(piece)
        letters, reach = piece.decode("latin-1"), self._reach
        dead = bytearray(stop + 1)
        out: list[int] = []
        at, token = 0, self._longest(letters[:reach])
        while at < stop:
            if token < 0:
                dead[at] = 1
                token = out.pop()
                at -= sizes[token]
            elif not dead[at + sizes[token]] and (not out or fits[out[-1], token]):
                out.append(token)
                at += sizes[token]
                token = self._longest(letters[at:at + reach]) if at < stop else -1
                continue
            token = shorter[token]
        return out

    def packed(self, text: str) -> bytes:
        """Token ids of a text, little-endian, 32 bits each."""
        return b"".join(map(self._pieces.__getitem__, self._pattern.findall(text)))


@functools.lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> TokenMemo:
    """A worker's encoder, kept for its later tasks."""
    return TokenMemo(ByteBpe(rank_lines).packed)


@functools.lru_cache(maxsize=2)
def _tokens(rank_lines: bytes) -> dict[int, bytes]:
    """Bytes of each id: all that decoding needs, so that its workers stay small."""
    entries = (line.split() for line in rank_lines.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in entries}


def _joined(ids: np.ndarray, rank_lines: bytes) -> bytes:
    return b"".join(map(_tokens(rank_lines).__getitem__, ids.tolist()))


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A vocabulary file of ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """One row (doc_id, ids) per document; null and empty texts have no ids.

    With ``decoded``, the bytes that the ids stand for are added in the same pass, which
    needs half the Python workers of a later ``decode_ids``.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = _encoder(vocabulary.value)
        for pdf in batches:
            for at in range(0, len(pdf), ROWS_AT_ONCE):
                part = pdf.iloc[at:at + ROWS_AT_ONCE]
                out = {"doc_id": part["doc_id"],
                       "ids": [np.frombuffer(memo.packed_ids(t), dtype="<i4") for t in part["text"]]}
                if decoded:
                    out["decoded"] = [_joined(ids, vocabulary.value) for ids in out["ids"]]
                yield pd.DataFrame(out)

    shape = "doc_id long, ids array<int>" + (", decoded binary" if decoded else "")
    return docs.select("doc_id", "text").mapInPandas(encode, shape)


def decode_ids(ids: F.Column, spark: SparkSession, ranks: bytes) -> F.Column:
    """The bytes that token ids stand for."""
    vocabulary = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([_joined(ids, vocabulary.value) for ids in rows])

    return decode(ids)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = read_ranks(tokenizer_dir)
    return encode_texts(documents(spark, root), ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
