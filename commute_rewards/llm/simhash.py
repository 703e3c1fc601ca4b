"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are found in a hierarchy of masked bit patterns. Its top says which segments of the bits two close
fingerprints must share; the shuffle brings the members of each such pattern together. Below it fingerprints stand in
Gray code order, where neighbours share most bits, and each node holds the bits that all below it agree on. A search
adds up the differences on its way down and leaves a whole node as soon as there are too many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from commute_rewards.llm.components import connected_components
from commute_rewards.llm.storage import stored
from commute_rewards.llm.text import sliced

BITS = 64
SEED = 42
FANOUT = 8
QUERIES = 20_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is in over half of the XXH64 hashes of the word shingles.

    Words lie between ASCII white space, with A-Z in lower case. Fewer words than a shingle are one shingle; no
    word gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[start:end], SEED) for start, end in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, *, text: str = "text", key: str = "doc_id", shingle: int = 3) -> DataFrame:
    """Columns key and fingerprint, the 64 bits as a long, for each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found.view(np.int64))], ["key", "fingerprint"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the sequence where every step flips one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Codes in Gray order under nodes that hold the bits on which all codes below agree."""

    def __init__(self, codes: np.ndarray):
        self.values, self.masks = [codes], [np.full(len(codes), ~np.uint64(0))]
        while len(self.values[-1]) > 1:
            firsts = np.arange(0, len(self.values[-1]), FANOUT)
            every = np.bitwise_and.reduceat(self.values[-1], firsts)
            some = np.bitwise_or.reduceat(self.values[-1], firsts)
            mask = np.bitwise_and.reduceat(self.masks[-1], firsts) & ~(every ^ some)
            self.values.append(every & mask)
            self.masks.append(mask)

    def search(self, queries: np.ndarray, first: np.ndarray, last: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's number and the place, from first to last, of a code that differs in `most` bits or fewer."""
        scale = np.zeros(len(queries), np.int64)
        while (wide := (last // FANOUT**scale - first // FANOUT**scale) >= FANOUT).any():
            scale[wide] += 1
        query, node, differing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for level in reversed(range(int(scale.max(initial=0)) + 1)):
            size = FANOUT**level
            if len(query):
                query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
                parent, node = np.repeat(node, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = (node >= first[query] // size) & (node <= last[query] // size)
                query, differing, parent, node = query[inside], differing[inside], parent[inside], node[inside]
                fresh = self.masks[level][node] & ~self.masks[level + 1][parent]
                differing = differing + np.bitwise_count((queries[query] ^ self.values[level][node]) & fresh)
            entering = np.flatnonzero((scale == level) & (first <= last))
            low = first[entering] // size
            counts = last[entering] // size - low + 1
            begun = np.repeat(entering, counts)
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
            at_once = np.bitwise_count((queries[begun] ^ self.values[level][at]) & self.masks[level][at])
            query, node = np.append(query, begun), np.append(node, at)
            differing = np.append(differing, at_once)
            close = differing <= most
            query, node, differing = query[close], node[close], differing[close]
        return query, node


def close_fingerprints(distinct: DataFrame, most: int = 2) -> DataFrame:
    """All pairs a, b of distinct fingerprints (column fingerprint) that differ in `most` bits or fewer.

    Cut into most + 2 segments, two such fingerprints share at least two. Every fingerprint is registered once for
    each pair of segments. A fingerprint has a bounded number of others so close, so pairs grow in proportion to
    the fingerprints.
    """
    cuts = np.linspace(0, BITS, most + 3).astype(int)
    segments = [sum(1 << bit for bit in range(low, high)) for low, high in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(segments, 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    patterns = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared"))
                         for i, mask in enumerate(signed)])
    registered = distinct.select("fingerprint", F.explode(patterns).alias("pattern")).select("fingerprint", "pattern.*")
    return registered.repartition("mask", "shared").mapInArrow(_links(most), "a long, b long").distinct()


def _links(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not sum(map(len, parts)):
            return
        table = pa.Table.from_batches(parts)
        codes = table["fingerprint"].to_numpy().view(np.uint64)
        shared, mask = table["shared"].to_numpy(), table["mask"].to_numpy()
        order = np.lexsort((gray_rank(codes), shared, mask))
        codes, shared, mask = codes[order], shared[order], mask[order]
        borders = np.flatnonzero(np.append((shared[1:] != shared[:-1]) | (mask[1:] != mask[:-1]), True))
        last = borders[np.searchsorted(borders, np.arange(len(codes)))]
        index = GrayIndex(codes)
        paired = np.flatnonzero(last > np.arange(len(codes)))
        for start in range(0, len(paired), QUERIES):
            some = paired[start : start + QUERIES]
            query, found = index.search(codes[some], some + 1, last[some], most)
            a, b = codes[some[query]].view(np.int64), codes[found].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return link


def near_duplicates(
    documents: DataFrame, *, text: str = "text", key: str = "doc_id", shingle: int = 3, most: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of `most` differing bits or fewer.

    Returns key, fingerprint (a long) and component_id, the smallest key of the group. Null and empty texts have the
    fingerprint 0 and are linked like any other.
    """
    marked = fingerprints(documents, text=text, key=key, shingle=shingle).transform(stored)
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), most))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
