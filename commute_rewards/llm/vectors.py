"""What the searches over embedding tables share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

LARGEST = float(1 << 20)


def usable_vectors(
    embeddings: DataFrame, *, key: str, vector: str, nonzero: bool = False, largest: float = LARGEST,
) -> DataFrame:
    """Columns id and vector (array of double) of the rows that a search can use.

    Vectors that are null, empty, hold a null or non-finite component or one of `largest` and more, or differ in length
    from most others take no part, nor do rows with a null id. With nonzero, vectors of zeros don't either. Of rows
    that share an id only the one with the least vector counts.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(x) < largest, F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & fine)
    if nonzero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (widths["width"] if widths else 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def fewest_copies(rows: DataFrame, most: int) -> DataFrame:
    """Of equal vectors, keep the `most` smallest ids: with ties going to smaller ids, no other can be in a result."""
    # The hash comes first, so that sorting seldom compares whole vectors.
    place = F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id"))
    return rows.withColumn("place", place).where(F.col("place") <= most).drop("place")


def best_of_each(found: DataFrame, order: Column, most: int) -> DataFrame:
    """Rank what all parts of a search found for a query: query_id, rank, vec_id, score."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def keep_best(
    query: np.ndarray, ids: np.ndarray, costs: np.ndarray, most: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query's rows the `most` of least cost, ties by id; an id counts once."""
    order = np.lexsort((ids, costs, query))
    query, ids, costs = query[order], ids[order], costs[order]
    fresh = np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (costs[1:] != costs[:-1]))[: len(query)]
    query, ids, costs = query[fresh], ids[fresh], costs[fresh]
    firsts = np.flatnonzero(np.append(True, query[1:] != query[:-1])[: len(query)])
    rank = np.arange(len(query)) - np.repeat(firsts, np.diff(np.append(firsts, len(query))))
    return query[rank < most], ids[rank < most], costs[rank < most]
