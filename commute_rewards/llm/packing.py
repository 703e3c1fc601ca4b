"""Packed rows: many small entries for one part of a shuffle as byte arrays in a single row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from commute_rewards.llm.text import mix


def part_of(names: np.ndarray, parts: int) -> np.ndarray:
    return ((mix(names.astype(np.uint64)) >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)


def pack(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with the bytes of its entries in every column."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    firsts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    spans = list(zip(firsts.tolist(), np.append(firsts[1:], len(part)).tolist(), strict=True)) if len(part) else []
    packed = {name: pa.array([column[a:b].tobytes() for a, b in spans], pa.binary())
              for name, column in ((name, column[order]) for name, column in columns.items())}
    return pa.RecordBatch.from_pydict({"part": pa.array(part[firsts])} | packed)


def unpack(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The entries of all rows; a null row has none."""
    return np.frombuffer(b"".join(row for row in column.to_pylist() if row), kind)


def add_up(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, with the sum of their counts."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    firsts = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
    return names[firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else counts[:0]
