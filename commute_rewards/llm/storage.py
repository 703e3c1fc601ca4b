"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commute_rewards.session import checkpoint_root


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them from there from now on."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
