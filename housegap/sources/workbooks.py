"""Permit workbooks in the binary .xls format, read into headerless grids.

A workbook is a compound file whose ``Workbook`` stream holds records: the sheets'
places, the shared strings, then each sheet's cells. Spark spreads the files over
tasks; a task decodes one workbook at a time. Formulas, dates and booleans don't
occur in these reports and are read as empty cells.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame

from housegap.session import ship_package

MAGIC = bytes.fromhex("d0cf11e0a1b11ae1")
LAST_SECTOR = 0xFFFFFFFA
# Record numbers of the format.
SHEET_PLACE, SHARED_STRINGS, CONTINUED, END = 0x85, 0xFC, 0x3C, 0x0A
SHARED_TEXT, OWN_TEXT, NUMBER, SHORT_NUMBER, SHORT_NUMBERS = 0xFD, 0x204, 0x203, 0x27E, 0xBD


def _chain(links: list[int], at: int) -> list[int]:
    found = []
    while at < LAST_SECTOR and len(found) <= len(links):
        found.append(at)
        at = links[at]
    return found


def workbook_stream(data: bytes) -> bytes:
    """The stream of records inside a compound file."""
    if not data.startswith(MAGIC):
        raise ValueError("not a compound file")
    size = 1 << struct.unpack_from("<H", data, 30)[0]
    directory, _, cutoff, small_links, _, more, _ = struct.unpack_from("<7I", data, 48)

    def sector(n: int) -> bytes:
        return data[(n + 1) * size:(n + 2) * size]

    def numbers(raw: bytes) -> list[int]:
        return list(struct.unpack(f"<{len(raw) // 4}I", raw))

    places = numbers(data[76:512])
    while more < LAST_SECTOR:
        *rest, more = numbers(sector(more))
        places += rest
    links = numbers(b"".join(sector(n) for n in places if n < LAST_SECTOR))

    def stream(at: int) -> bytes:
        return b"".join(sector(n) for n in _chain(links, at))

    entries = {}
    listing = stream(directory)
    for at in range(0, len(listing), 128):
        length = struct.unpack_from("<H", listing, at + 64)[0]
        name = listing[at:at + max(length - 2, 0)].decode("utf-16-le")
        entries[name] = struct.unpack_from("<II", listing, at + 116)
    start, length = entries.get("Workbook") or entries["Book"]
    if length >= cutoff:
        return stream(start)[:length]
    small = stream(entries["Root Entry"][0])
    return b"".join(small[n * 64:n * 64 + 64] for n in _chain(numbers(stream(small_links)), start))[:length]


def _records(stream: bytes, at: int = 0) -> Iterator[tuple[int, bytes]]:
    while at + 4 <= len(stream):
        kind, size = struct.unpack_from("<HH", stream, at)
        if kind == END:
            return
        yield kind, stream[at + 4:at + 4 + size]
        at += 4 + size


def _shared_strings(blocks: list[bytes]) -> list[str]:
    """Strings that may run on from one block to the next, there behind a new width byte."""
    found, b, at = [], 0, 8
    for _ in range(struct.unpack_from("<I", blocks[0], 4)[0]):
        if at >= len(blocks[b]):
            b, at = b + 1, 0
        left, flags = struct.unpack_from("<HB", blocks[b], at)
        at += 3
        extra = 0
        if flags & 8:
            extra += 4 * struct.unpack_from("<H", blocks[b], at)[0]
            at += 2
        if flags & 4:
            extra += struct.unpack_from("<I", blocks[b], at)[0]
            at += 4
        width, parts = 1 + (flags & 1), []
        while left:
            if len(blocks[b]) - at < width:
                b, at = b + 1, 1
                width = 1 + (blocks[b][0] & 1)
            n = min(left, (len(blocks[b]) - at) // width)
            part = blocks[b][at:at + n * width]
            parts.append(part if width == 2 else part.decode("latin-1").encode("utf-16-le"))
            at, left = at + n * width, left - n
        found.append(b"".join(parts).decode("utf-16-le", "replace"))
        while extra > len(blocks[b]) - at:
            extra -= len(blocks[b]) - at
            b, at = b + 1, 0
        at += extra
    return found


def _short_number(raw: int) -> float:
    if raw & 2:
        value = float((raw - (1 << 32) if raw >> 31 else raw) >> 2)
    else:
        value = struct.unpack("<d", struct.pack("<Q", (raw & ~3) << 32))[0]
    return value / 100 if raw & 1 else value


def _plain(value: float) -> str:
    """A number as plain decimal text, whole ones without a fraction."""
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")


def first_sheet(data: bytes) -> list[list[str | None]]:
    """The first sheet's rows down to the last value, each up to its own last value."""
    stream = workbook_stream(data)
    sheet, blocks, in_strings = None, [], False
    for kind, body in _records(stream):
        if kind == SHEET_PLACE and sheet is None:
            sheet = struct.unpack_from("<I", body)[0]
        in_strings = kind == SHARED_STRINGS or in_strings and kind == CONTINUED
        if in_strings:
            blocks.append(body)
    if sheet is None:
        raise ValueError("no sheet")
    strings = _shared_strings(blocks) if blocks else []
    cells: dict[int, dict[int, str]] = {}
    for kind, body in _records(stream, sheet):
        if kind not in (SHARED_TEXT, OWN_TEXT, NUMBER, SHORT_NUMBER, SHORT_NUMBERS):
            continue
        row, column = struct.unpack_from("<HH", body)
        if kind == SHORT_NUMBERS:
            values = [_plain(_short_number(struct.unpack_from("<I", body, at)[0])) for at in range(6, len(body) - 2, 6)]
        elif kind == SHARED_TEXT:
            values = [strings[struct.unpack_from("<I", body, 6)[0]]]
        elif kind == NUMBER:
            values = [_plain(struct.unpack_from("<d", body, 6)[0])]
        elif kind == SHORT_NUMBER:
            values = [_plain(_short_number(struct.unpack_from("<I", body, 6)[0]))]
        else:
            values = [body[9:].decode("utf-16-le" if body[8] & 1 else "latin-1")]
        cells.setdefault(row, {}).update({column + i: v for i, v in enumerate(values) if v != ""})
    filled = {row: found for row, found in cells.items() if found}
    return [[filled[row].get(c) for c in range(max(filled[row]) + 1)] if row in filled else []
            for row in range(max(filled, default=-1) + 1)]


def _grids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                rows = [(path, i, row, None) for i, row in enumerate(first_sheet(bytes(content or b"")))]
            except (ValueError, KeyError, IndexError, struct.error) as e:
                rows = [(path, None, None, f"{type(e).__name__}: {e}")]
            yield pd.DataFrame(rows, columns=["path", "row_no", "cells", "problem"]).astype({"row_no": "Int64"})


def read_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows (path, row_no from 0, cells) and one row with a ``problem`` per unreadable file."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(
        _grids, "path string, row_no long, cells array<string>, problem string")
