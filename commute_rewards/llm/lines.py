"""Remove lines that repeat or nearly repeat an earlier line of the corpus.

Exact repeats are found by a hash of the whole line, near ones as follows.

How many edits two lines may be apart follows from the length of the shorter one. Two lines within `most` edits share,
exactly and nearly in place, at least one of the most + 1 segments of the shorter one. Segments of all lines form an index by length, position and content; each line probes it with the few substrings
that could match. Candidates are verified by edit distance, with the diagonals of a narrow band as bits of one word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from commute_rewards.llm.packing import pack, part_of, unpack
from commute_rewards.llm.storage import stored
from commute_rewards.llm.text import mix, sliced, text_parts, utf8

PAIRS = 2_000_000
CELLS = 16 << 20
BROADCAST = 2_000_000
#: A line is common if it stands in more than one of so many places; there can't be more common lines than that.
COMMON = 10_000
_VALUES = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
Batches = Iterator[pa.RecordBatch]


@dataclass
class Lines:
    """The lines of texts in a byte array, with hashes of any part of them."""

    texts: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> Lines:
        breaks = np.flatnonzero(data == ord("\n"))
        owner = np.searchsorted(bounds, breaks, side="right") - 1
        texts = np.append(np.arange(len(bounds) - 1), owner)
        starts = np.append(bounds[:-1], breaks + 1)
        order = np.lexsort((starts, texts))
        texts, starts = texts[order], starts[order]
        counts = np.bincount(texts, minlength=len(bounds) - 1)
        firsts = np.cumsum(counts) - counts
        last = np.append(texts[1:] != texts[:-1], True)[: len(texts)]
        ends = np.where(last, bounds[1:][texts], np.append(starts[1:], 0)[: len(texts)] - 1)
        longest = int((ends - starts).max(initial=0)) + 2
        powers = np.full(longest, _BASE, np.uint64).cumprod(dtype=np.uint64)
        inverse = np.full(longest, pow(_BASE, -1, 1 << 64), np.uint64).cumprod(dtype=np.uint64)
        following = np.diff(np.append(starts, len(data)))
        place = np.arange(len(data)) - np.repeat(starts, following)
        sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * powers[place], dtype=np.uint64))
        return cls(texts, np.arange(len(texts)) - firsts[texts], starts, ends - starts, sums, inverse)

    def part(self, lines: np.ndarray, start: np.ndarray | int, size: np.ndarray) -> np.ndarray:
        """The hash of `size` bytes from `start` on in each line."""
        low = self.starts[lines] + start
        return mix((self.sums[low + size] - self.sums[low]) * self.inverse[start] + size.astype(np.uint64))


def segment(sizes: np.ndarray, number: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of a segment of lines of these sizes cut into most + 1 even ones."""
    short, longer = sizes // (most + 1), sizes % (most + 1)
    extra = np.maximum(0, number - (most + 1 - longer))
    return number * short + extra, short + (number >= most + 1 - longer)


def segment_keys(lines: Lines, chosen: np.ndarray, most: int) -> Iterator[tuple[bool, np.ndarray]]:
    """Keys of the chosen lines' own segments (True), then of the substrings to look up in the index (False)."""
    sizes = lines.sizes[chosen]
    for shorter in range(most + 1):
        for number in range(most + 1):
            start, length = segment(sizes - shorter, number, most)
            lowest = max(-number, shorter - (most - number))
            highest = min(number, shorter + (most - number))
            for shift in range(lowest, highest + 1):
                name = lines.part(chosen, start + shift, length)
                name = mix(name * np.uint64(_BASE) + ((sizes - shorter) * (most + 1) + number).astype(np.uint64))
                yield not shorter and not shift, name


def sketches(data: np.ndarray, lines: Lines, chosen: np.ndarray) -> np.ndarray:
    """How often each of 16 classes of bytes occurs in a line, as the digits of one number to base 16."""
    digits = np.uint64(1) << ((_VALUES >> np.uint64(40)) % np.uint64(16) * np.uint64(4))
    sums = np.append(np.uint64(0), np.cumsum(digits[data], dtype=np.uint64))
    return sums[lines.starts[chosen] + lines.sizes[chosen]] - sums[lines.starts[chosen]]


_MIDDLE = np.uint64(0x8888888888888888)
_DISTANCE = sum(np.abs((np.arange(1 << 16) >> shift & 15) - 8) for shift in (0, 4, 8, 12)).astype(np.uint8)


def could_match(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """False if the sketches of two lines differ by more than `most` edits can explain; each changes two digits."""
    moved = a - b + _MIDDLE
    total = sum(_DISTANCE[(moved >> np.uint64(shift)) & np.uint64(0xFFFF)] for shift in (0, 16, 32, 48))
    return total <= 2 * most


def within_distance(first: list[bytes], second: list[bytes], most: int) -> np.ndarray:
    """Whether each pair of lines has an edit distance of `most` or less.

    The band of 2 * most + 1 diagonals stands in the top bits of a word, and all pairs advance together by a byte.
    Differences along the band's lower edge add up to the distance, first down the diagonal, then along the last row.
    """
    swap = [len(a) < len(b) for a, b in zip(first, second, strict=True)]
    rows = [b if s else a for a, b, s in zip(first, second, swap, strict=True)]
    columns = [a if s else b for a, b, s in zip(first, second, swap, strict=True)]
    heights, widths = np.array(list(map(len, rows))), np.array(list(map(len, columns)))
    out = np.zeros(len(rows), bool)
    live = np.flatnonzero(heights - widths <= most)
    live = live[np.argsort(-widths[live], kind="stable")]
    step = max(1, CELLS // (int(widths[live].max(initial=0)) + 1))
    for start in range(0, len(live), step):
        some = live[start : start + step]
        out[some] = _banded([rows[i] for i in some], [columns[i] for i in some], heights[some], widths[some], most)
    return out


def _banded(
    rows: list[bytes], columns: list[bytes], heights: np.ndarray, widths: np.ndarray, most: int,
) -> np.ndarray:
    size = int(widths.max(initial=0)) + 2 * most + 1
    down = np.frombuffer(b"".join(b"\xff" * most + row[:size].ljust(size, b"\xff") for row in rows), np.uint8)
    across = np.frombuffer(b"".join(column.ljust(size, b"\0") for column in columns), np.uint8)
    out = heights <= most
    going = np.flatnonzero(~out)
    down = np.ascontiguousarray(down.reshape(len(rows), -1)[going].T)  # padded with what no UTF-8 text holds
    across = np.ascontiguousarray(across.reshape(len(rows), -1)[going].T)
    one, top = np.uint64(1), np.uint64(63)
    up = np.full(len(going), ((1 << 64) - 1) << (63 - most) & ((1 << 64) - 1), np.uint64)  # where a row adds one
    fall = np.zeros(len(going), np.uint64)  # where a row takes one off
    distance = np.full(len(going), most)
    for at in range(size):
        done = widths[going] == at
        stays = ~done & (distance - np.maximum(widths[going] - np.maximum(at, heights[going] - most), 0) <= most)
        out[going[done]] = distance[done] <= most
        if not stays.all():
            going, up, fall, distance = going[stays], up[stays], fall[stays], distance[stays]
            down, across = down[:, stays], across[:, stays]
        if not len(going):
            break
        same = np.zeros(len(going), np.uint64)
        for back in range(2 * most + 1):
            same |= (down[at + 2 * most - back] == across[at]).astype(np.uint64) << (top - np.uint64(back))
        level = (((same & up) + up) ^ up) | same | fall
        right, left = fall | ~(level | up), level & up
        past = np.maximum(at - (heights[going] - most), -1)
        edge = top - np.minimum(past + 1, 63).astype(np.uint64)
        along = ((right >> edge) & one).astype(np.int64) - ((left >> edge) & one).astype(np.int64)
        distance = distance + np.where(past < 0, 1 - (level >> top).astype(np.int64), along)
        up = left | ~((level >> one) | right)
        fall = (level >> one) & right
    return out


def remove_repeated_lines(
    documents: DataFrame, *, text: str = "text", key: str = "doc_id", most: int = 2, spacing: int = 12,
) -> DataFrame:
    """Drop each line that equals a line earlier in the corpus or is within a few edits of one.

    Earlier means a smaller key or, in one text, further up. Two lines may differ by one edit for every `spacing` bytes
    of the shorter one, and by `most` edits; edits are those of UTF-8 bytes. Lines of white space always stay. An input
    column n_lines, n_removed or n_links is replaced; all others are kept, the text without its dropped lines. n_links counts the different lines elsewhere that are close to lines of the text. A null
    text stays null, has no lines and loses none. Rows of one key should be one text; further copies are treated alike.
    """
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    parts = 2 * text_parts(texts)
    kind = texts.schema["id"].dataType.simpleString()
    met = texts.mapInArrow(_places, f"line long, id {kind}, number int").transform(stored)
    lines = met.groupBy("line").agg(F.min(F.struct("id", "number")).alias("first"), F.count("*").alias("times"))
    links = _close_lines(texts, lines, most, spacing, parts).transform(stored)
    first = lines.select("line", "first")
    ordered = links.join(first, F.col("a") == F.col("line")).select("a", "b", F.col("first").alias("of_a")).join(
        first, F.col("b") == F.col("line")).select("a", "b", "of_a", F.col("first").alias("of_b"))
    both = ordered.select("a", F.col("of_b") < F.col("of_a")).union(ordered.select("b", F.col("of_a") < F.col("of_b")))
    near = both.toDF("line", "late").groupBy("line").agg(F.max("late").alias("late"), F.count("*").alias("links"))
    known = lines.join(near, "line", "left").where("times > 1 or links > 0").transform(stored)
    dropped = _with_known(met, known).groupBy("id").agg(
        F.collect_set(F.when(F.coalesce("late", F.lit(False)) | (F.struct("id", "number") != F.col("first")),
                             F.col("number"))).alias("dropped"),
        F.coalesce(F.sum("links"), F.lit(0)).alias("n_links")).transform(stored)
    dropped = _sent(dropped, F.size("dropped") + 2)
    kept = documents.drop("n_lines", "n_removed", "n_links")
    rows = kept.select(F.struct("*").alias("document"), F.col(key).alias("id"))
    content = F.col("document")[text]
    every = F.split(content, "\n", -1)
    stays = F.filter(every, lambda line, number: ~F.array_contains("dropped", number))
    cut = F.when(F.size("dropped") > 0, F.array_join(stays, "\n")).otherwise(content)
    return rows.join(dropped, "id", "left").select(
        *[(cut if name == text else F.col("document")[name]).alias(name) for name in kept.columns],
        F.coalesce(F.size(every), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_removed"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _with_known(met: DataFrame, known: DataFrame) -> DataFrame:
    """What is known of the line at each place, if anything.

    The few common lines go to every task, so that their many places don't meet in one.
    """
    common = F.col("times") > met.count() / COMMON
    often = F.broadcast(known.where(common))
    seldom = met.join(often.select("line"), "line", "left_anti").join(known.where(~common), "line")
    return met.join(often, "line").union(seldom)


def _sent(stored: DataFrame, numbers: Column) -> DataFrame:
    """The rows of a stored table, marked to go to every task if they hold BROADCAST numbers at most.

    Whole texts then need no shuffle to meet them; otherwise both sides are shuffled.
    """
    total = stored.agg(F.sum(numbers)).first()[0] or 0
    return F.broadcast(stored) if total <= BROADCAST else stored


def _hashed(batch: pa.RecordBatch, least: int) -> tuple[np.ndarray, Lines, np.ndarray, np.ndarray]:
    """The bytes and lines of a batch, which of them have `least` bytes or more, and their hashes."""
    data, bounds = utf8(batch["text"])
    lines = Lines.of(data, bounds)
    chosen = np.flatnonzero(lines.sizes >= least)
    return data, lines, chosen, lines.part(chosen, 0, lines.sizes[chosen])


def _places(batches: Batches) -> Batches:
    """Where each line stands that is more than white space."""
    for batch in sliced(batches, "text"):
        data, lines, chosen, names = _hashed(batch, 1)
        written = np.append(0, np.cumsum((data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))))
        starts = lines.starts[chosen]
        full = written[starts + lines.sizes[chosen]] > written[starts]
        chosen, names = chosen[full], names[full]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), batch["id"].take(pa.array(lines.texts[chosen])),
             pa.array(lines.numbers[chosen].astype(np.int32))], ["line", "id", "number"])


def _close_lines(texts: DataFrame, lines: DataFrame, most: int, spacing: int, parts: int) -> DataFrame:
    """All pairs a, b of different lines, by hash, that are as close as their length asks for."""
    keys = texts.select("text").mapInArrow(_keys(most, spacing, parts),
                                           "part int, keys binary, lines binary, sketches binary")
    pairs = keys.groupBy("part").applyInArrow(_candidates(most), "a long, b long").distinct().transform(stored)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(lines, "line").groupBy(
        F.col("first.id").alias("id")).agg(F.collect_list("line").alias("lines")).transform(stored)
    found = texts.join(_sent(wanted, F.size("lines") + 1), "id").mapInArrow(
        _contents(spacing), "line long, content binary").dropDuplicates(["line"])
    both = pairs.join(found, F.col("a") == F.col("line")).select("a", "b", F.col("content").alias("first")).join(
        found, F.col("b") == F.col("line")).select("a", "b", "first", F.col("content").alias("second"))

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            first, second = batch["first"].to_pylist(), batch["second"].to_pylist()
            allowed = np.array([min(len(a), len(b), most * spacing) // spacing for a, b in zip(first, second, strict=True)])
            close = np.zeros(len(batch), bool)
            for edits in range(1, most + 1):
                some = np.flatnonzero(allowed == edits)
                close[some] = within_distance([first[i] for i in some], [second[i] for i in some], edits)
            yield batch.select(["a", "b"]).filter(pa.array(close))

    return both.mapInArrow(verify, "a long, b long")


def _keys(most: int, spacing: int, parts: int) -> Callable[[Batches], Batches]:
    """Index entries, marked by an odd key, and look-ups for the different lines of each slice.

    Lines that may differ by one edit are cut into two segments, and so on, each with slightly longer ones beside them.
    """

    def emit(batches: Batches) -> Batches:
        for batch in sliced(batches, "text"):
            data, lines, chosen, names = _hashed(batch, spacing)
            names, at = np.unique(names, return_index=True)
            chosen = chosen[at]
            marks = sketches(data, lines, chosen)
            found, asking = [], []
            for edits in range(1, most + 1):
                sizes = lines.sizes[chosen]
                some = np.flatnonzero((sizes >= edits * spacing) & ((edits == most) | (sizes < (edits + 1) * spacing + edits)))
                for own, keys in segment_keys(lines, chosen[some], edits):
                    found.append((keys & ~np.uint64(1)) | np.uint64(own))
                    asking.append(some)
            keys, asking = np.concatenate(found), np.concatenate(asking)
            yield pack(part_of(keys >> np.uint64(1), parts), keys=keys, lines=names[asking], sketches=marks[asking])

    return emit


def _candidates(most: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs of an indexed line and another that looked up its key, if their sketches allow a match.

    Pairs are tried in blocks of bounded size, and only those that may match leave.
    """

    def match(table: pa.Table) -> pa.Table:
        keys, lines, marks = (unpack(table[name], np.uint64) for name in ("keys", "lines", "sketches"))
        indexed, keys = keys & np.uint64(1) == 1, keys >> np.uint64(1)
        order = np.lexsort((~indexed, keys))
        keys, lines, marks, indexed = keys[order], lines[order], marks[order], indexed[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        sizes = np.diff(np.append(firsts, len(keys)))
        held = np.add.reduceat(indexed.astype(np.int64), firsts) if len(firsts) else sizes
        first, held = np.repeat(firsts, sizes), np.repeat(held, sizes)
        asks = np.flatnonzero((held > 0) & (np.repeat(sizes, sizes) > 1))
        met = np.cumsum(held[asks])
        found = [np.zeros((0, 2), np.int64)]
        start = 0
        while start < len(asks):
            end = max(start + 1, int(np.searchsorted(met, (met[start - 1] if start else 0) + PAIRS, side="right")))
            some = asks[start:end]
            counts = held[some]
            one = np.repeat(some, counts)
            other = np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts, counts) + first[one]
            able = (lines[one] != lines[other]) & could_match(marks[one], marks[other], most)
            a, b = lines[one[able]].view(np.int64), lines[other[able]].view(np.int64)
            found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0))
            start = end
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return match


def _contents(spacing: int) -> Callable[[Batches], Batches]:
    """The content of the wanted lines of each text."""

    def read(batches: Batches) -> Batches:
        for batch in sliced(batches, "text"):
            data, lines, chosen, names = _hashed(batch, spacing)
            wanted = np.unique(batch["lines"].flatten().to_numpy()).view(np.uint64)
            found = np.isin(names, wanted)
            starts, sizes = lines.starts[chosen[found]], lines.sizes[chosen[found]]
            content = [data[a : a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(names[found].view(np.int64)), pa.array(content, pa.binary())],
                                             ["line", "content"])

    return read
