"""Find word sequences that occur more than once anywhere in a corpus, and cut them out.

Texts are recompressed: rounds replace runs of a token and pairs of tokens by new symbols, whose names depend on
nothing but what they replace. Equal passages so get equal symbols, but for a few at their ends. A passage that holds a
symbol which occurs nowhere else can't be repeated, which settles most of a corpus with few symbols to compare. What is
left is verified window by window, with a second, independent hash of the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from commute_rewards.llm.packing import pack, part_of, unpack
from commute_rewards.llm.text import mix, sliced, text_parts, utf8, word_hashes

ROUNDS = ("runs", "pairs", "pairs", "pairs", "pairs", "pairs", "pairs")
FAR = 1 << 40
#: What a packed row holds: names met once in a slice of texts with the text's id; names met there more than once, for
#: the others to know; and these again with their texts' ids, which need no other slice.
MET_ONCE, MET_AGAIN, SETTLED = range(3)
PACKED = "part int, kind int, names binary, ids binary"
Batches = Iterator[pa.RecordBatch]


@dataclass
class Symbols:
    """Symbols in text order. Any text that holds the words from low up to high has the same symbol there."""

    names: np.ndarray
    texts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(words: np.ndarray, bounds: np.ndarray, rounds: tuple[str, ...] = ROUNDS) -> Symbols:
    """Replace the words of the texts in an array (with n + 1 offsets) by symbols for longer and longer passages."""
    place = np.arange(len(words))
    symbols = Symbols(words, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), place, place + 1)
    for number, kind in enumerate(rounds):
        if len(symbols.names):
            symbols = _runs(symbols) if kind == "runs" else _pairs(symbols, number)
    return symbols


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Up to where each symbol's left neighbour, and its right one, depend on the text; FAR at a text's ends."""
    same = s.texts[1:] == s.texts[:-1]
    before, after = np.full(len(s.low), -FAR), np.full(len(s.low), FAR)
    before[1:][same], after[:-1][same] = s.low[:-1][same], s.high[1:][same]
    return before, after


def _runs(s: Symbols) -> Symbols:
    before, after = _neighbours(s)
    starts = np.flatnonzero(np.append(True, (s.names[1:] != s.names[:-1]) | (s.texts[1:] != s.texts[:-1])))
    lengths = np.diff(np.append(starts, len(s.names)))
    names = s.names[starts]
    names = np.where(lengths > 1, mix(names + lengths.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)), names)
    return Symbols(names, s.texts[starts], before[starts], after[starts + lengths - 1])


def _pairs(s: Symbols, number: int) -> Symbols:
    """Join each symbol of one half of all names with a next one of the other half."""
    opens = (s.names >> np.uint64(7 * number)) & np.uint64(1) == 0
    joined = np.append(opens[:-1] & ~opens[1:] & (s.texts[1:] == s.texts[:-1]), False)
    before, after = _neighbours(s)
    low, high = np.where(opens, s.low, before), np.where(opens, after, s.high)
    following = np.roll(s.names, -1)
    names = np.where(joined, mix(s.names * np.uint64(0x9E3779B97F4A7C15) + following), s.names)
    stays = ~np.append(False, joined[:-1])
    return Symbols(names[stays], s.texts[stays], low[stays], high[stays])


def remove_repeats(documents: DataFrame, *, text: str = "text", key: str = "doc_id", window: int = 35) -> DataFrame:
    """Cut every word that lies in a window of `window` words that also starts anywhere else in the corpus.

    Words are compared unchanged. "Anywhere else" includes the same text, and all windows are judged on the input.
    Returns key (as a long), n_words, n_removed and kept, the other words joined by single spaces. A null text has no
    words. Rows with equal keys are texts of their own. Windows are equal if two independent 64-bit hashes of all their
    words are. One of these then finds the repeated windows in their texts again.
    """
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-FAR)).alias("id"), F.col(text).alias("text"))
    parts = text_parts(texts)
    symbols = _repeated(texts.mapInArrow(_symbols(window, parts), PACKED), parts, 1)
    windows = _repeated(texts.join(symbols, "id", "left").mapInArrow(_windows(window, parts), PACKED), parts, 2)
    kept = texts.join(windows, "id", "left").mapInArrow(
        _cutter(window), "id long, n_words long, n_removed long, kept string")
    return kept.select(F.nullif("id", F.lit(-FAR)).alias(key), "n_words", "n_removed", "kept")


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of the `window` words from each word on; the last window - 1 places are missing."""
    out, done, power, size = np.zeros(len(words), np.uint64), 0, words, 1
    while done < window:
        if window & size:
            out = mix(out[: len(words) - window + 1] * np.uint64(0x9E3779B97F4A7C15)
                      + power[done : done + max(len(words) - window + 1, 0)])
            done += size
        power = mix(power[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + power[size:]) if len(power) > size else power[:0]
        size *= 2
    return out


def _two_hashes(batch: pa.RecordBatch, words: np.ndarray, window: int) -> np.ndarray:
    """Both hashes of the `window` words from each word on, given the words' first ones."""
    second, _ = word_hashes(*utf8(batch["text"]), second=True)
    return np.stack([window_hashes(words, window), window_hashes(second, window)], axis=1)


def _whole_windows(bounds: np.ndarray, window: int) -> np.ndarray:
    """Which words of the texts have window - 1 more words after them."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + window <= ends


def _symbols(window: int, parts: int) -> Callable[[Batches], Batches]:
    def compress(batches: Batches) -> Batches:
        for batch in sliced(batches, "text"):
            symbols = recompress(*word_hashes(*utf8(batch["text"])))
            usable = symbols.high - symbols.low <= window
            yield from _pack(symbols.names[usable, None], batch["id"].to_numpy()[symbols.texts[usable]], parts)

    return compress


def _windows(window: int, parts: int) -> Callable[[Batches], Batches]:
    """The windows that hold no symbol of their own text alone."""

    def survive(batches: Batches) -> Batches:
        for batch in sliced(batches, "text"):
            words, bounds = word_hashes(*utf8(batch["text"]))
            symbols = recompress(words, bounds)
            alone = (symbols.high - symbols.low <= window) & ~_listed(symbols.names, symbols.texts, batch["names"])
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, np.maximum(symbols.high[alone] - window, 0), 1)
            np.add.at(change, symbols.low[alone] + 1, -1)
            left = np.flatnonzero(_whole_windows(bounds, window) & (np.cumsum(change)[:-1] == 0))
            texts = np.searchsorted(bounds, left, side="right") - 1
            yield from _pack(_two_hashes(batch, words, window)[left], batch["id"].to_numpy()[texts], parts)

    return survive


def _cutter(window: int) -> Callable[[Batches], Batches]:
    def cut(batches: Batches) -> Batches:
        for batch in sliced(batches, "text"):
            words, bounds = word_hashes(*utf8(batch["text"]))
            gone = np.zeros(len(words), bool)
            touched = batch["names"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(_whole_windows(bounds, window) & np.repeat(touched, np.diff(bounds)))
            texts = np.searchsorted(bounds, starts, side="right") - 1
            starts = starts[_listed(window_hashes(words, window)[starts], texts, batch["names"])]
            change = np.zeros(len(words) + 1, np.int64)
            change[starts] += 1
            np.subtract.at(change, starts + window, 1)
            gone = np.cumsum(change)[:-1] > 0
            removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
            kept = []
            for i, content in enumerate(batch["text"].to_pylist()):
                parts = (content or "").encode().split()
                if removed[i]:
                    parts = [parts[j] for j in np.flatnonzero(~gone[bounds[i] : bounds[i + 1]]).tolist()]
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    return cut


def _listed(names: np.ndarray, texts: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each name is in the packed list of its text."""
    packed = [np.frombuffer(row, np.uint64) for row in lists.fill_null(b"").to_pylist()]
    owner = np.repeat(np.arange(len(packed)), [len(p) for p in packed])
    every = np.concatenate([*packed, np.zeros(0, np.uint64)])
    asked, held = (mix(place.astype(np.uint64) + np.uint64(1)) for place in (texts, owner))
    return np.isin(names + asked, every + held)


def _repeated(packed: DataFrame, parts: int, width: int) -> DataFrame:
    """Columns id and names: for each text, its names that were met more than once anywhere.

    Names are compared by `width` hashes, and the packed lists hold the first of these.
    """
    found = packed.groupBy("part").applyInArrow(_matcher(parts, width), PACKED)
    return found.groupBy("part").applyInArrow(_by_text, "id long, names binary")


def _in_order(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal names together, and which are the first of their kind in it."""
    order = np.lexsort(names.T[::-1])
    names = names[order]
    return order, np.append(True, (names[1:] != names[:-1]).any(1))[: len(names)]


def _pack(names: np.ndarray, ids: np.ndarray, parts: int) -> Batches:
    """Rows for the names of a slice. However often a name is met here, other slices get one entry for it."""
    order, fresh = _in_order(names)
    names, ids = names[order], ids[order]
    again = ~fresh | ~np.append(fresh[1:], True)[: len(names)]
    yield from _rows(MET_ONCE, names[~again], ids[~again], names[~again, 0], parts)
    yield from _rows(MET_AGAIN, names[fresh & again], np.zeros_like(ids[fresh & again]), names[fresh & again, 0], parts)
    yield from _rows(SETTLED, names[again, :1], ids[again], ids[again].astype(np.uint64), parts)


def _rows(kind: int, names: np.ndarray, ids: np.ndarray, by: np.ndarray, parts: int) -> Batches:
    order = np.argsort(ids, kind="stable")
    batch = pack(part_of(by[order], parts), names=names[order], ids=ids[order])
    yield pa.RecordBatch.from_arrays([batch["part"], pa.array(np.full(len(batch), kind, np.int32)), batch["names"],
                                      batch["ids"]], ["part", "kind", "names", "ids"])


def _unpack(table: pa.Table, kind: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = table.filter(pa.array(table["kind"].to_numpy() == kind))
    return unpack(rows["names"], np.uint64).reshape(-1, width), unpack(rows["ids"], np.int64)


def _matcher(parts: int, width: int) -> Callable[[pa.Table], pa.Table]:
    def match(table: pa.Table) -> pa.Table:
        names, ids = _unpack(table, MET_ONCE, width)
        order, fresh = _in_order(np.concatenate([names, _unpack(table, MET_AGAIN, width)[0]]))
        alone = fresh & np.append(fresh[1:], True)[: len(fresh)]
        shared = order[~alone]
        shared = shared[shared < len(names)]
        settled, texts = _unpack(table, SETTLED, 1)
        names, ids = np.concatenate([names[shared, :1], settled]), np.append(ids[shared], texts)
        return pa.Table.from_batches(_rows(SETTLED, names, ids, ids.astype(np.uint64), parts))

    return match


def _by_text(table: pa.Table) -> pa.Table:
    names, ids = _unpack(table, SETTLED, 1)
    order, fresh = _in_order(np.column_stack([ids.view(np.uint64), names]))
    names, ids = names[order][fresh], ids[order][fresh]
    firsts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
    ends = np.append(firsts[1:], len(ids)).tolist()
    return pa.table({"id": pa.array(ids[firsts]), "names": pa.array(
        [names[a:b].tobytes() for a, b in zip(firsts.tolist(), ends, strict=True)], pa.binary())})
