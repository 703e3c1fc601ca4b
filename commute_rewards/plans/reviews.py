"""Jobs that look back over stored runs, or publish what a change of the data means."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, functions as F

from commute_rewards.operators.anonymous import RELEASE_SCHEMA, anonymous_release
from commute_rewards.operators.backfill import MONTHLY_RUNS, replayed_rewards, run_id_at
from commute_rewards.operators.bonus_changes import BONUS_CHANGES_SCHEMA, bonus_change_reasons, totals_by_reason
from commute_rewards.operators.misspellings import id_repairs, repaired_employees, repaired_mode, with_repaired_ids
from commute_rewards.operators.rewards import compute_rewards
from commute_rewards.operators.timeline import reward_timeline, rewards_of_run, run_order
from commute_rewards.plans.warehouse import (
    ANONYMOUS_RELEASE, BONUS_CHANGES, MISSPELT_CLAIMS, REWARD_PERIODS, REWARDS, RUN_ORDER, Warehouse,
)
from commute_rewards.policy import DEFAULT_POLICY, Policy

log = logging.getLogger("commute_rewards")


def store_reward_timeline(wh: Warehouse, reward_history: DataFrame) -> DataFrame:
    """Store the periods without a change of reward, with the order of the runs, and return the periods.

    The order is stored beside them, because a run in which nobody's reward changed leaves no trace in the periods.
    """
    runs = run_order(reward_history)
    periods = reward_timeline(reward_history, runs)
    wh.store.replace_tables({RUN_ORDER: runs, REWARD_PERIODS: periods}, note="reward timeline")
    return wh.store.read(REWARD_PERIODS, periods.schema)


def rewards_from_timeline(wh: Warehouse, run_id: str) -> DataFrame:
    """One run's rewards, rebuilt from the stored periods without the reward store."""
    runs = wh.store.read(RUN_ORDER, "run_id string, place int, finished_at timestamp_ntz, replaced_at timestamp_ntz")
    periods = wh.store.read(REWARD_PERIODS, "employee_id string, first_run string, last_run string, n_runs int, "
                            "prime_amount decimal(10,2), wellness_days int, reward_category string, "
                            "valid_from timestamp_ntz, valid_to timestamp_ntz")
    return rewards_of_run(periods, runs, run_id)


def backfill_history(wh: Warehouse, hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                     geocode_cache: DataFrame, run_dates: Sequence[dt.datetime] = MONTHLY_RUNS,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store the rewards of past run dates as runs of their own and return them.

    All are replaced in one commit, so a replay that stops changes nothing and a second one gives the same store. Other
    stored runs stay.
    """
    replayed = replayed_rewards(hr_rows, sport_rows, activities, geocode_cache, run_dates, policy)
    run_ids = [run_id_at(date) for date in run_dates]
    wh.store.replace_slices_by(REWARDS, replayed, "run_id", note="replay past runs", keys=run_ids)
    return wh.rewards(run_ids)


def explain_bonus_changes(wh: Warehouse, hr_rows: DataFrame, geocode_cache: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store whose bonus the new HR source changes and why, and report the totals per reason."""
    changes = bonus_change_reasons(wh.employees(), hr_rows, geocode_cache, policy)
    wh.store.replace_tables({BONUS_CHANGES: changes}, note="bonus changes")
    stored = wh.store.read(BONUS_CHANGES, BONUS_CHANGES_SCHEMA)
    for row in totals_by_reason(stored).collect():  # at most one row per reason
        log.info("bonus changes, %s: %d employees, %s in all", row["reason"], row["n_employees"], row["difference"])
    return stored


def release_anonymous_figures(wh: Warehouse, hr_rows: DataFrame, least: int = 5,
                              policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, int]:
    """Store the anonymous figures; returns them and how many employees were left out."""
    left_out = Observation("left out")
    wh.store.replace_tables({ANONYMOUS_RELEASE: anonymous_release(hr_rows, least, policy, left_out)},
                            note="anonymous figures")
    log.info("anonymous figures: %d employees left out", left_out.get["employees"])
    return wh.store.read(ANONYMOUS_RELEASE, RELEASE_SCHEMA), left_out.get["employees"]


def store_misspelt_claims(wh: Warehouse, hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                          geocode_cache: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store the rewards, before and after, of employees whose mode or ID was typed differently somewhere.

    The repairs and the employees concerned are found first and kept on disk while the rewards are computed, for these
    employees alone.
    """
    with (wh.store.staged("id_repairs", id_repairs(hr_rows, sport_rows, activities)) as repairs,
          wh.store.staged("repaired_employees", repaired_employees(hr_rows, repairs, policy)) as concerned):
        def rewards(side: str, hr: DataFrame, *tables: DataFrame) -> DataFrame:
            theirs = [rows.join(concerned, "employee_id", "left_semi") for rows in (hr, *tables)]
            return compute_rewards(*theirs, geocode_cache, side, policy).select(
                "employee_id", F.col("prime_amount").alias(f"prime_{side}"), F.col("wellness_days").alias(f"days_{side}"),
                F.col("reward_category").alias(f"category_{side}"))

        before = rewards("before", hr_rows, sport_rows, activities)
        after = rewards("after", hr_rows.withColumn("transport_mode", repaired_mode(policy)),
                        with_repaired_ids(sport_rows, repairs), with_repaired_ids(activities, repairs))
        claims = concerned.join(before, "employee_id").join(after, "employee_id").select(
            "employee_id", "mode_repaired", "rows_repaired",
            *[f"{name}_{side}" for name in ("prime", "days", "category") for side in ("before", "after")])
        wh.store.replace_tables({MISSPELT_CLAIMS: claims}, note="misspelt claims")
    return wh.store.read(MISSPELT_CLAIMS, claims.schema)
