"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each key in ``order``, with its columns unchanged.

    Written as a grouped minimum over a struct that starts with the order
    columns. The aggregate is combined map-side, so a key holding a large share
    of the rows never reaches a single task as raw rows.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in others]))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL counting as equal to NULL."""
    return ~a.eqNullSafe(b)


def count_true(c: Column) -> Column:
    """Number of rows where a flag is true; NULL counts as false."""
    return F.count_if(F.coalesce(c, F.lit(False)))


# Rows up to which a small result is sent to every task.
SMALL_SIDE_ROWS = 100_000


def small_side(df: DataFrame, most: int = SMALL_SIDE_ROWS) -> DataFrame:
    """A result that is small as a rule, marked for broadcast once its size is known.

    At most ``most`` rows are read here; a larger result is returned as it is, and its join shuffles.
    """
    rows = df.limit(most + 1).collect()
    return df if len(rows) > most else F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def running_total(df: DataFrame, value: Column, keys: Sequence[str], coarse: Column, order: Sequence[str],
                  name: str) -> DataFrame:
    """Add the running total of ``value`` within ``keys``, in the order of ``coarse``, then ``order``.

    ``coarse`` is a non-NULL range of the order, wide enough to hold many rows and narrow enough for one task. Each
    range is added up on its own, and the totals of the ranges before it come from one row per range, so a key that
    holds a large share of the rows is spread over many tasks.
    """
    ranged = df.withColumn("_range", coarse).withColumn("_value", value)
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))]).orderBy("_r").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_r"))
              .agg(F.sum("_value").alias("_sum")).withColumn("_before", F.sum("_sum").over(before)).drop("_sum"))
    same = F.col("_range") == F.col("_r")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (ranged.withColumn("_within", F.sum("_value").over(within)).join(ranges, same)
            .select(*df.columns, (F.col("_within") + F.coalesce("_before", F.lit(0))).alias(name)))
