"""Approximate nearest neighbours by multiprobe locality-sensitive hashing.

Each table projects a vector on a few random Gaussian directions and cuts every projection into slots; the slots make
its bucket. A query visits its own bucket in each table and then those next to it, in the order in which they are
expected to hold neighbours. What it meets there is ranked by exact distance. Queries that meet too few rows, as those
far from all others do, are compared with the whole table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from commute_rewards.llm.storage import stored
from commute_rewards.llm.text import mix
from commute_rewards.llm.vectors import LARGEST, best_of_each, fewest_copies, keep_best, matrix, usable_vectors

TABLES = 6
SLOT = 2.0  # in standard deviations of a projection
BUCKET_ROWS = 64
PART_ROWS = 1 << 16  # of the index, in one task; larger buckets are spread over several
PROBES = 256  # in each table
MOST_TABLES = 16
ASKED = 100  # rows whose true neighbours are looked up to fit the hashing
COMPARED = 1 << 13  # rows that a task compares with these
SENT = 1024
PAIRS = 100_000
QUERIES = 1 << 12  # compared with a part of the whole table at once


@dataclass
class Hashing:
    """directions (tables, hashes, width), offsets (tables, hashes), the slot width and the visits to make.

    visits (probes, 2 * hashes) marks which of the nearest slot borders a probe crosses, by rank of nearness.
    """

    directions: np.ndarray
    offsets: np.ndarray
    slot: float
    visits: np.ndarray

    def _places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (vectors @ self.directions[table].T) / self.slot + self.offsets[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return self._name(np.floor(self._places(vectors, table)).astype(np.int64))

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The buckets (vectors, probes) to visit in a table, the most promising first."""
        places = self._places(vectors, table)
        slots = np.floor(places)
        inside = places - slots
        hashes = places.shape[1]
        order = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1)
        rank = np.argsort(order, axis=1)
        out = np.empty((len(vectors), len(self.visits)), np.int64)
        for i, crossed in enumerate(self.visits):
            moves = crossed[rank]
            out[:, i] = self._name((slots - moves[:, :hashes] + moves[:, hashes:]).astype(np.int64))
        return out

    @staticmethod
    def _name(slots: np.ndarray) -> np.ndarray:
        """One number for the slots of a bucket. Two buckets that share it only add candidates."""
        name = np.zeros(len(slots), np.int64)
        for column in slots.T:
            name = (name ^ column) * np.int64(0x5851F42D4C957F2D) + np.int64(0x14057B7E)
            name ^= name >> 29
        return name


def visiting_order(hashes: int, count: int) -> np.ndarray:
    """The `count` sets of border crossings, by rank of nearness, that likeliest lead to neighbours.

    Of 2 * hashes borders sorted by distance, the j-th is expected at a known distance; a set's score is the sum of
    the squares. A set can't cross both borders of one slot.
    """
    j = np.arange(1, 2 * hashes + 1)
    near = j * (j + 1) / (4 * (hashes + 1) * (hashes + 2))
    far = 1 - (2 * hashes + 1 - j) / (hashes + 1) + (2 * hashes + 1 - j) * (2 * hashes + 2 - j) / (
        4 * (hashes + 1) * (hashes + 2))
    cost = np.where(j <= hashes, near, far)
    out = np.zeros((count, 2 * hashes), bool)
    found, queue = 1, [(cost[0], (0,))]
    while queue and found < count:
        score, borders = heapq.heappop(queue)
        last = borders[-1]
        if len({min(b, 2 * hashes - 1 - b) for b in borders}) == len(borders):
            out[found, list(borders)] = True
            found += 1
        if last + 1 < 2 * hashes:
            heapq.heappush(queue, (score + cost[last + 1], (*borders, last + 1)))
            heapq.heappush(queue, (score + cost[last + 1] - cost[last], (*borders[:-1], last + 1)))
    return out[:found]


def fit_hashing(
    sample: np.ndarray, rows: int, asked: np.ndarray, owner: np.ndarray, near: np.ndarray, *, recall: float = 0.96,
    seed: int = 5,
) -> Hashing:
    """Choose slots, probes and tables so that known neighbours meet.

    near: vectors that are among the nearest of the whole table to the row `owner` of `asked`. Hashes grow with the
    logarithm of the table's rows, so that buckets keep their size. Probes double until the share `recall` of the
    neighbours lies in a visited bucket, up to PROBES; then tables are added, and from MOST_TABLES on buckets grow
    instead. So neither grows without bound, and the work here does not depend on the size of the table.
    """
    rng = np.random.default_rng(seed)
    hashes, tables = max(2, round(math.log2(max(rows, 2) / BUCKET_ROWS))), TABLES
    while True:
        directions = rng.normal(size=(tables, hashes, sample.shape[1]))
        slot = SLOT * float(np.std(sample @ directions[0].T)) or 1.0
        hashing = Hashing(directions, rng.random((tables, hashes)), slot, visiting_order(hashes, PROBES))
        first = np.full(len(near), PROBES)  # at which probe each neighbour is met
        for table in range(tables):
            met = hashing.probes(asked, table)[owner] == hashing.buckets(near, table)[:, None]
            first = np.minimum(first, np.where(met.any(axis=1), met.argmax(axis=1), PROBES))
        count = 8
        while count < PROBES and (first < count).mean() < recall:
            count *= 2
        if not len(near) or (first < count).mean() >= recall or hashes == 1:
            hashing.visits = hashing.visits[:count]
            return hashing
        if tables < MOST_TABLES:
            tables += 2
        else:
            hashes -= 1


def nearest_neighbours(
    embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding", every: int = 100, most: int = 10,
    sample_rows: int = 10_000,
) -> DataFrame:
    """For each query, the `most` nearest other rows found, by Euclidean distance.

    Queries are the rows whose key is divisible by `every`; the index holds every row. Ties go to the smaller key.
    Each query gets `most` rows, or all others if there are fewer. Returns query_id, rank, vec_id and score, the exact
    distance. The hashing is fitted on about `sample_rows` rows, chosen by a hash of the key, and on the true neighbours
    of ASKED of them in the whole table. Of rows that share a key the one with the least vector counts. Vectors of zeros take no
    part, nor do null, empty or non-finite ones and those of another length than most.
    """
    rows = stored(usable_vectors(embeddings, key=key, vector=vector, nonzero=True, largest=math.inf))
    queries = rows.where(F.col("id") % every == 0)
    candidates = stored(fewest_copies(rows, most + 1))
    count = candidates.count()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < min(1.0, sample_rows / max(count, 1)) * (1 << 20)
    usual = F.forall("vector", lambda x: F.abs(x) < LARGEST)  # others would widen the slots for all
    sample = candidates.where(chosen & usual).orderBy(F.xxhash64("id"), "id").select("id", "vector").toArrow()
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(count / PART_ROWS))
    if len(sample) < 2:
        return _nearest_of_all(queries, candidates, parts, most)
    asked = sample.slice(0, ASKED)
    true = _nearest_of_all(candidates.where(F.col("id").isin(asked["id"].to_pylist())), candidates,
                            math.ceil(count / COMPARED), most)
    pairs = true.select("query_id", "vec_id").toArrow()
    near = candidates.where(F.col("id").isin(pairs["vec_id"].unique().to_pylist())).toArrow()  # most * ASKED rows
    owner, place = (_where(ids.to_numpy(), every["id"].to_numpy()) for ids, every in (
        (pairs["query_id"], asked), (pairs["vec_id"], near)))
    hashing = fit_hashing(matrix(sample["vector"]), count, matrix(asked["vector"]), owner,
                          matrix(near["vector"])[place])
    tables = len(hashing.directions)
    schema = "part long, id long, vector array<double>, places array<long>"

    def own(vectors: np.ndarray, table: int) -> np.ndarray:
        return hashing.buckets(vectors, table)[:, None]

    crowded = _crowded(candidates, own, tables) if count > PART_ROWS else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    left = queries.mapInArrow(_placer(hashing.probes, parts, tables, crowded, everywhere=True), schema)
    held = candidates.mapInArrow(_placer(own, parts, tables, crowded, everywhere=False), schema)
    found = left.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(
        _searcher(most), "query_id long, vec_id long, score double")
    best = best_of_each(found.distinct(), F.asc("score"), most).transform(stored)
    served = best.where(F.col("rank") == most).select(F.col("query_id").alias("id"))
    lacking = queries.join(served, "id", "left_anti").transform(stored)
    if lacking.isEmpty():
        return best
    return best.join(served, best["query_id"] == served["id"], "left_semi").union(
        _nearest_of_all(lacking, candidates, parts, most))


def _where(ids: np.ndarray, every: np.ndarray) -> np.ndarray:
    """The place of each id among all of them."""
    order = np.argsort(every)
    return order[np.searchsorted(every[order], ids)]


def _nearest_of_all(queries: DataFrame, candidates: DataFrame, parts: int, most: int) -> DataFrame:
    """Compare each query with every row, in blocks of both."""
    rounds = max(1, math.ceil(queries.count() / QUERIES))
    right = candidates.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
                              F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    every = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    left = queries.select("*", F.explode(every).alias("part"),
                          F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int").alias("round"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query_ids = asked["id"].to_numpy()
        if len(asked) and len(held):
            vectors, others, ids = matrix(asked["vector"]), matrix(held["vector"]), held["id"].to_numpy()
            step = max(1, PAIRS // len(asked))
            for start in range(0, len(ids), step):
                some = ids[start : start + step]
                query, near = np.nonzero(query_ids[:, None] != some[None])
                distances = _distances(vectors[query], others[start + near])
                best = keep_best(np.append(best[0], query), np.append(best[1], some[near]),
                                 np.append(best[2], distances), most)
        return pa.table({"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]})

    found = left.groupBy("part", "round").cogroup(right.groupBy("part", "round")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    return best_of_each(found, F.asc("score"), most)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows; very long differences are scaled, as their squares would overflow."""
    apart = a - b
    scale = np.abs(apart).max(axis=1, initial=0)
    scale = np.where((scale > 1e150) & np.isfinite(scale), scale, 1.0)
    return scale * np.sqrt(((apart / scale[:, None]) ** 2).sum(1))


def _all_places(find: Callable[[np.ndarray, int], np.ndarray], vectors: np.ndarray, tables: int) -> np.ndarray:
    return np.concatenate([find(vectors, table) * tables + table for table in range(tables)], axis=1)


def _crowded(rows: DataFrame, find: Callable[[np.ndarray, int], np.ndarray], tables: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of more than PART_ROWS rows, in order, and how many parts each needs."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                places, counts = np.unique(_all_places(find, matrix(batch["vector"]), tables), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts)], ["place", "rows"])

    found = rows.select("vector").mapInArrow(tally, "place long, rows long").groupBy("place").agg(
        F.sum("rows").alias("rows")).where(F.col("rows") > PART_ROWS).orderBy("place").toArrow()
    return found["place"].to_numpy(), -(-found["rows"].to_numpy() // PART_ROWS)


def _placer(
    find: Callable[[np.ndarray, int], np.ndarray], parts: int, tables: int, crowded: tuple[np.ndarray, np.ndarray], *,
    everywhere: bool,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send a vector once to each part of the index that has buckets of it, with these buckets.

    A crowded bucket lies in several parts. A vector goes to one of them or, with everywhere, to all.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), SENT):
                batch = whole.slice(start, SENT)
                vectors = matrix(batch["vector"])
                places = _all_places(find, vectors, tables)
                row, places = np.repeat(np.arange(len(batch)), places.shape[1]), places.ravel()
                spread = np.ones(len(places), np.int64)
                if len(crowded[0]):
                    at = np.minimum(np.searchsorted(crowded[0], places), len(crowded[0]) - 1)
                    spread = np.where(crowded[0][at] == places, crowded[1][at], 1)
                if everywhere:
                    row, places = np.repeat(row, spread), np.repeat(places, spread)
                    turn = np.arange(len(places)) - np.repeat(np.cumsum(spread) - spread, spread)
                else:
                    names = mix(batch["id"].to_numpy().astype(np.uint64))[row]
                    turn = (names % spread.astype(np.uint64)).astype(np.int64)
                part = (places % parts + turn) % parts
                order = np.lexsort((places, part, row))
                row, part, places = row[order], part[order], places[order]
                firsts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])))
                lists = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(row)), pa.int32()), pa.array(places))
                which = pa.array(row[firsts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[firsts]), batch["id"].take(which), batch["vector"].take(which), lists],
                    ["part", "id", "vector", "places"])

    return place


def _searcher(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query_ids = asked["id"].to_numpy()
        if len(asked) and len(held):
            queries, vectors, ids = matrix(asked["vector"]), matrix(held["vector"]), held["id"].to_numpy()
            place, row = _flat(held["places"])
            order = np.argsort(place, kind="stable")
            place, row = place[order], row[order]
            probe, query = _flat(asked["places"])
            first, last = np.searchsorted(place, probe), np.searchsorted(place, probe, side="right")
            met = np.cumsum(last - first)
            start = 0
            while start < len(query):
                end = max(start + 1, int(np.searchsorted(met, (met[start - 1] if start else 0) + PAIRS, side="right")))
                counts = (last - first)[start:end]
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                near = row[np.repeat(first[start:end], counts) + within]
                asker = np.repeat(query[start:end], counts)
                other = query_ids[asker] != ids[near]
                asker, near = asker[other], near[other]
                distances = _distances(queries[asker], vectors[near])
                best = keep_best(np.append(best[0], asker), np.append(best[1], ids[near]),
                                 np.append(best[2], distances), most)
                start = end
        return pa.table({"query_id": pa.array(query_ids[best[0]]), "vec_id": pa.array(best[1]),
                         "score": pa.array(best[2])})

    return search


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All items of a column of lists, with the row of each."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
