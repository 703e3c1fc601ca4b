"""Rewards that changed between runs although the employee's inputs did not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from commute_rewards.operators.common import null_safe_differs, small_side

REWARD = {"prime": "prime_amount", "days": "wellness_days", "category": "reward_category"}


def rehash_unchanged_runs(rewards: DataFrame) -> DataFrame:
    """Pairs of runs in which an employee has the same fingerprint but another reward.

    Each row meets the row of the latest earlier run with its employee and fingerprint, whatever lies between. Runs
    follow each other by their latest ``created_at``. A window over (employee, fingerprint) finds the earlier row in
    one shuffle; no run is joined to another. ``unrecorded`` tells a change of the rules without a new version.
    """
    runs = small_side(rewards.groupBy("run_id").agg(F.max("created_at").alias("finished_at")))
    earlier = Window.partitionBy("employee_id", "row_hash").orderBy("finished_at", "run_id")
    row = F.struct(F.col("run_id").alias("run"), *[F.col(c).alias(name) for name, c in REWARD.items()],
                   F.col("pipeline_version").alias("version"))
    pairs = (rewards.where("employee_id IS NOT NULL AND row_hash IS NOT NULL").join(runs, "run_id")
             .select("employee_id", row.alias("after"), F.lag(row).over(earlier).alias("before"))
             .where("before IS NOT NULL"))
    differs = [null_safe_differs(F.col(f"before.{name}"), F.col(f"after.{name}")) for name in REWARD]
    return pairs.where(differs[0] | differs[1] | differs[2]).select(
        "employee_id", *[F.col(f"{side}.{name}").alias(f"{name}_{side}")
                         for name in ("run", *REWARD, "version") for side in ("before", "after")],
        F.col("before.version").eqNullSafe(F.col("after.version")).alias("unrecorded"))


# DuckDB reference SQL.
REHASH_UNCHANGED_RUNS_SQL = """
WITH runs AS (SELECT run_id, max(created_at) AS finished_at FROM audited_rewards GROUP BY 1),
ranked AS (
  SELECT a.*, row_number() OVER (PARTITION BY employee_id, row_hash ORDER BY finished_at, run_id) AS n
  FROM audited_rewards a JOIN runs USING (run_id)
)
SELECT a.employee_id, b.run_id AS run_before, a.run_id AS run_after, b.prime_amount AS prime_before,
       a.prime_amount AS prime_after, b.wellness_days AS days_before, a.wellness_days AS days_after,
       b.reward_category AS category_before, a.reward_category AS category_after,
       b.pipeline_version AS version_before, a.pipeline_version AS version_after,
       a.pipeline_version IS NOT DISTINCT FROM b.pipeline_version AS unrecorded
FROM ranked a JOIN ranked b ON a.employee_id = b.employee_id AND a.row_hash = b.row_hash AND a.n = b.n + 1
WHERE a.prime_amount IS DISTINCT FROM b.prime_amount OR a.wellness_days IS DISTINCT FROM b.wellness_days
   OR a.reward_category IS DISTINCT FROM b.reward_category"""
