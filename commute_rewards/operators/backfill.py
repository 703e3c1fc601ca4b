"""Rewards replayed for past dates with the activities known then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from commute_rewards.operators.rewards import COMPUTE_REWARDS_SQL, REWARD_COLUMNS, apply_reward_rules, employee_inputs
from commute_rewards.policy import DEFAULT_POLICY, Policy

# Two o'clock on the first of each month from February 2025 to January 2026.
MONTHLY_RUNS = tuple(dt.datetime(2025 + month // 12, month % 12 + 1, 1, 2) for month in range(1, 13))


def run_id_at(run_date: dt.datetime) -> str:
    return run_date.strftime("%Y%m%d%H%M%S")


def replayed_rewards(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame, geocode_cache: DataFrame,
                     run_dates: Sequence[dt.datetime] = MONTHLY_RUNS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every employee's rewards at each run date, counting the activities that had arrived by then.

    Activities are read once: the first arrival of each is compared with all run dates in one aggregate, so each employee
    has one row with a count per run, which is spread over the runs after the join. Other inputs are today's.
    """
    arrivals = (activities.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "activity_id")
                .agg(F.min("loaded_at").alias("arrived")))
    dates = [F.lit(date).cast("timestamp_ntz") for date in run_dates]
    counts = arrivals.groupBy("employee_id").agg(F.array(*[F.count_if(F.col("arrived") <= d) for d in dates]).alias("counts"))
    runs = F.array(*[
        F.struct(F.lit(run_id_at(date)).alias("run_id"), as_time.alias("created_at"),
                 F.coalesce(F.col("counts")[i], F.lit(0)).cast("int").alias("nb_activities"))
        for i, (date, as_time) in enumerate(zip(run_dates, dates, strict=True))])
    inputs = employee_inputs(hr_rows, sport_rows, geocode_cache, policy)
    each_run = inputs.join(counts, "employee_id", "left").select(*inputs.columns, F.inline(runs))
    return (apply_reward_rules(each_run, policy).withColumn("pipeline_version", F.lit(policy.pipeline_version))
            .select(*REWARD_COLUMNS))


# DuckDB reference SQL: the rewards query once per run, over the activities that had arrived.
HISTORY_BACKFILL_SQL = " UNION ALL ".join(f"""
SELECT '{run_id_at(date)}' AS run_id, * EXCLUDE (pipeline_version) FROM (
  WITH activities AS (SELECT * FROM main.activities WHERE loaded_at <= TIMESTAMP '{date}')
  SELECT * FROM ({COMPUTE_REWARDS_SQL}))""" for date in MONTHLY_RUNS)
