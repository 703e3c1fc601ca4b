"""Whole texts inside tasks: Arrow columns as byte arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Words are what lies between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
PART_BYTES = 64 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[bounds[0] : bounds[-1]], bounds - bounds[0]


def sliced(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `size` bytes of text at most, or one longer row."""
    for batch in batches:
        ends = utf8(batch[text])[1][1:]
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def unused(name: str, columns: list[str]) -> str:
    """The name, lengthened until no column has it, in capitals or not."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def text_parts(texts: DataFrame, text: str = "text", size: int = PART_BYTES) -> int:
    """In how many parts to shuffle what is derived from texts, so that each comes from about `size` bytes of them.

    There are as many as the session has shuffle partitions at least.
    """
    total = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // size))


def _byte_values(fold: bool, seed: int = 20) -> np.ndarray:
    """A random number for each byte, 0 for white space; with fold, the same for A-Z as for a-z."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


_EXACT, _FOLDED, _SECOND = _byte_values(False), _byte_values(True), _byte_values(False, seed=21)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over all places."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, fold: bool = False, second: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts in a byte array, and the n + 1 offsets of the texts' words.

    fold takes A-Z for a-z. second gives other hashes, independent of the first.
    """
    values = (_FOLDED if fold else _SECOND if second else _EXACT)[data]
    inside = np.append(False, values != 0)
    opens = inside[1:] & ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    opens[edges] = inside[1:][edges]
    starts = np.flatnonzero(opens)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    values = values[starts[0] :]
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(len(values)) - np.repeat(starts - starts[0], sizes)
    powers = np.full(int(sizes.max()), _BASE, np.uint64).cumprod(dtype=np.uint64)
    values *= powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), bounds


def share_of(key: Column, parts: int) -> Column:
    """The part, from 0, that a row falls in by the CRC-32 of its key as text; the same in every run."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(parts)).cast("int")

