"""Exact search for the greatest inner products.

Vectors are scanned from the longest to the shortest, so that by Cauchy-Schwarz a query can stop at the first one too
short to reach its current k-th best score. Until then whole blocks are multiplied at once: products of whole numbers
are exact in floating point while the lengths allow, so only scores that reach the bar are ever looked at one by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from commute_rewards.llm.storage import stored
from commute_rewards.llm.vectors import best_of_each, fewest_copies, keep_best, matrix, usable_vectors

CANDIDATES = 1 << 16  # in one task
QUERIES = 1 << 16
BLOCK = 256  # queries looked at together
PAIRS = 1 << 20  # multiplied together
RANGES = 16
LONGEST = 2048
SMALL = 1 << 28  # products of vectors with smaller components are exact in 64 bits


def top_inner_products(
    embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding", every: int = 50, most: int = 5,
    scale: int = 256,
) -> DataFrame:
    """For each query, the `most` other rows with the greatest inner product of floor(scale * x) vectors.

    Queries are the rows whose key is divisible by `every`. Ties go to the smaller key. A query with fewer other rows
    gets all of them. Returns query_id, rank, vec_id and score, a long; a result that does not fit one is an error.
    `usable_vectors` says which rows take part, and which of those that share a key.

    The longest vectors give each query a first bar. The others are split by length, and a query goes only to those
    ranges whose longest vector could reach its bar. Each task holds up to CANDIDATES rows and QUERIES queries, and
    looks at PAIRS of them at a time.
    """
    rows = usable_vectors(embeddings, key=key, vector=vector, largest=math.inf)
    rows = stored(rows.select("id", F.transform("vector", lambda x: _whole(x * scale)).alias("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    candidates = stored(fewest_copies(rows, most + 1).withColumn("length", length))
    cuts = candidates.agg(F.percentile_approx("length", [i / RANGES for i in range(1, RANGES)], 1000)).first()[0] or []
    range_of = sum((F.when(F.col("length") > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    ranged = candidates.withColumn("range", range_of)
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy("range").collect()
    total = sum(r["n"] for r in sizes)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = {r["range"]: max(math.ceil(r["n"] / CANDIDATES), round(tasks * r["n"] / total)) or 1 for r in sizes}
    firsts = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    shard = F.coalesce(*[F.when(F.col("range") == r, F.pmod(F.xxhash64("id"), F.lit(n)) + firsts[r])
                         for r, n in parts.items()], F.lit(0)).cast("long")
    reach = [(r["longest"], range(firsts[r["range"]], firsts[r["range"]] + parts[r["range"]])) for r in sizes]
    longest = candidates.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "vector").toArrow()

    queries = rows.where(F.col("id") % every == 0)
    rounds = max(1, math.ceil(queries.count() / QUERIES))
    left = queries.mapInArrow(_first_bars(longest, reach, most), "id long, vector array<double>, bar double, shards array<long>")
    left = left.select("id", "vector", "bar", F.explode("shards").alias("shard"),
                       F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int").alias("round"))
    right = ranged.select("id", "vector", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    found = left.groupBy("shard", "round").cogroup(right.groupBy("shard", "round")).applyInArrow(
        _searcher(most), "query_id long, vec_id long, score long")
    return best_of_each(found, F.desc("score"), most)


def _whole(x: Column) -> Column:
    """A number rounded down, as a double; from 2 ** 52 on all of them are whole."""
    return F.when(F.abs(x) < F.lit(float(1 << 52)), F.floor(x).cast("double")).otherwise(x)


def _first_bars(longest: pa.Table, reach: list[tuple[float, range]], most: int) -> Callable:
    """Each query's `most`-th best score among the longest vectors, and the shards that may hold as good ones."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, ids = matrix(longest["vector"]), longest["id"].to_numpy()
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.slice(start, BLOCK)
                asked = matrix(some["vector"])
                lengths = np.linalg.norm(asked, axis=1)
                bar = np.full(len(some), -np.inf)
                if len(ids) > most:
                    scores = np.where(some["id"].to_numpy()[:, None] == ids, -np.inf, asked @ vectors.T)
                    bar = np.partition(scores, -most, axis=1)[:, -most] - 0.5 - 1e-12 * lengths * reach[-1][0]
                shards = [[shard for far, held in reach if length * far * (1 + 1e-12) >= least for shard in held]
                          for length, least in zip(lengths.tolist(), bar.tolist())]
                yield pa.RecordBatch.from_arrays([some["id"], some["vector"], pa.array(bar), pa.array(
                    shards, pa.list_(pa.int64()))], ["id", "vector", "bar", "shards"])

    return judge


def _searcher(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = np.zeros((3, 0), np.int64)
        if len(left) and len(right):
            query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            query, near, scores = scan(matrix(left["vector"]), query_ids, matrix(right["vector"]), ids, most,
                                       left["bar"].to_numpy())
            found = query_ids[query], near, scores
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    return search


def scan(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int, bar: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best `most` vectors for each query, of those that reach its bar: query number, id and score."""
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    if not np.isfinite(lengths).all():
        raise OverflowError("the inner products of these vectors do not fit 64 bits")
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    # No sum on the way to a product exceeds the product of both lengths.
    kind = np.float32 if max(1, query_lengths.max()) * max(1, lengths[0]) < 1 << 24 else np.float64
    factors, query_factors = vectors.astype(kind, copy=False), queries.astype(kind, copy=False)
    parts = [_scan_some(np.arange(at, min(at + BLOCK, len(queries))), queries, query_factors, query_ids, query_lengths,
                        vectors, factors, ids, lengths, most, bar) for at in range(0, len(queries), BLOCK)]
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _scan_some(
    some: np.ndarray, queries: np.ndarray, query_factors: np.ndarray, query_ids: np.ndarray, query_lengths: np.ndarray,
    vectors: np.ndarray, factors: np.ndarray, ids: np.ndarray, lengths: np.ndarray, most: int, given: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`scan` for the queries numbered in `some`, all against one block of vectors after the other."""
    first, bar = some[0], given[some]
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    start = 0
    while start < len(vectors):
        slack = 0.5 + 1e-12 * query_lengths[some] * lengths[start]
        able = np.flatnonzero(query_lengths[some] * lengths[start] >= bar - slack)
        if not len(able):
            break
        # Small blocks at first, until there is a bar worth comparing with.
        end = min(len(vectors), start + (max(1, min(PAIRS // len(able), 4 * start)) if start else 8 * most))
        scores = query_factors[some[able]] @ factors[start:end].T
        at = np.flatnonzero(scores >= (bar - slack)[able, None].astype(scores.dtype))
        query, near = some[able[at // (end - start)]], at % (end - start) + start
        other = query_ids[query] != ids[near]
        query, near = query[other], near[other]
        if len(query):
            found = query, ids[near], -exact_products(queries[query], vectors[near])
            best = keep_best(*(np.concatenate(columns) for columns in zip(best, found)), most)
            full = np.bincount(best[0] - first, minlength=len(some)) == most
            worst = np.full(len(some), np.inf)
            np.minimum.at(worst, best[0] - first, -best[2].astype(float))
            bar = np.where(full, np.maximum(worst, given[some]), given[some])
        start = end
    return best[0], best[1], -best[2]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, as 64-bit integers; wider ones on the way are exact too."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) < SMALL:
        return np.einsum("ij,ij->i", a.astype(np.int64), b.astype(np.int64))
    products = [sum(int(x) * int(y) for x, y in zip(u, v)) for u, v in zip(a.tolist(), b.tolist())]
    if any(abs(product) >= 1 << 63 for product in products):
        raise OverflowError("the inner products of these vectors do not fit 64 bits")
    return np.array(products, np.int64)
