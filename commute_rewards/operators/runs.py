"""Choosing stored runs: the latest run, or the two latest for a comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_run_id(reward_history: DataFrame) -> str | None:
    """Run ID of the stored reward with the latest ``created_at``.

    One global aggregate over two pruned columns; only that scalar reaches the
    driver.
    """
    row = reward_history.agg(F.max_by("run_id", "created_at").alias("run_id")).first()
    return None if row is None else row["run_id"]


def two_latest_runs(reward_history: DataFrame) -> tuple[str | None, str | None]:
    """The second latest and the latest run, ranked by their greatest ``created_at``."""
    rows = (reward_history.groupBy("run_id").agg(F.max("created_at").alias("last_created"))
            .orderBy(F.desc("last_created"), F.desc("run_id")).limit(2).collect())
    ids = [r["run_id"] for r in rows]
    if not ids:
        return None, None
    if len(ids) == 1:
        return ids[0], ids[0]
    return ids[1], ids[0]


def run_rows(reward_history: DataFrame, run_id: str | None) -> DataFrame:
    """Rewards of one run, compared exactly as text; an unknown run gives no rows.

    The literal filter reaches the Parquet scan, and prunes the ``run_id``
    partition of a partitioned store.
    """
    if run_id is None:
        return reward_history.where(F.lit(False))
    return reward_history.where(F.col("run_id") == F.lit(run_id))
