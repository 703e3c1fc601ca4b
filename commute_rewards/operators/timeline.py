"""Stored rewards condensed into periods without a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from commute_rewards.operators.common import small_side

REWARD = ("prime_amount", "wellness_days", "reward_category")
PERIOD_COLUMNS = ("employee_id", "first_run", "last_run", "n_runs", *REWARD, "valid_from", "valid_to")


def run_order(reward_history: DataFrame) -> DataFrame:
    """Every run with its place in time, by its latest ``created_at``, and the time of the run after it."""
    in_time = Window.orderBy("finished_at", "run_id")  # one row per run
    return (reward_history.groupBy("run_id").agg(F.max("created_at").alias("finished_at"))
            .select("run_id", F.row_number().over(in_time).alias("place"), "finished_at",
                    F.lead("finished_at").over(in_time).alias("replaced_at")))


def reward_timeline(reward_history: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per longest series of consecutive runs in which an employee has the same reward.

    ``runs`` comes from ``run_order``. Among the rows of one employee and reward, the place of the run less the row's own
    number is the same as long as no run is left out. That number names the series, so one shuffle is enough.
    """
    rewards = reward_history.select("employee_id", "run_id", *REWARD).join(small_side(runs), "run_id")
    same_reward = Window.partitionBy("employee_id", *REWARD).orderBy("place")
    run = F.struct("place", "run_id", "finished_at", "replaced_at")
    return (rewards.withColumn("series", F.col("place") - F.row_number().over(same_reward))
            .groupBy("employee_id", *REWARD, "series")
            .agg(F.min(run).alias("first"), F.max(run).alias("last"), F.count("*").cast("int").alias("n_runs"))
            .withColumns({"first_run": F.col("first.run_id"), "last_run": F.col("last.run_id"),
                          "valid_from": F.col("first.finished_at"), "valid_to": F.col("last.replaced_at")})
            .select(*PERIOD_COLUMNS))


def rewards_of_run(periods: DataFrame, runs: DataFrame, run_id: str) -> DataFrame:
    """The rewards of one run, rebuilt from the periods that it falls in; an unknown run has none."""
    run = runs.where(F.col("run_id") == F.lit(run_id)).select("place").first()
    if run is None:
        return periods.where(F.lit(False)).select("employee_id", *REWARD)
    begun = small_side(runs.where(F.col("place") <= run["place"]).select(F.col("run_id").alias("first_run")))
    not_over = small_side(runs.where(F.col("place") >= run["place"]).select(F.col("run_id").alias("last_run")))
    return (periods.join(begun, "first_run", "left_semi").join(not_over, "last_run", "left_semi")
            .select("employee_id", *REWARD))


# DuckDB reference SQL.
REWARD_TIMELINE_SQL = """
WITH runs AS (
  SELECT run_id, max(created_at) AS finished_at, row_number() OVER (ORDER BY max(created_at), run_id) AS place,
         lead(max(created_at)) OVER (ORDER BY max(created_at), run_id) AS replaced_at
  FROM reward_history GROUP BY run_id
),
marked AS (
  SELECT h.*, r.place, r.finished_at, r.replaced_at,
         lag(r.place) OVER w IS DISTINCT FROM r.place - 1 OR lag(prime_amount) OVER w IS DISTINCT FROM prime_amount
         OR lag(wellness_days) OVER w IS DISTINCT FROM wellness_days
         OR lag(reward_category) OVER w IS DISTINCT FROM reward_category AS starts
  FROM reward_history h JOIN runs r USING (run_id) WINDOW w AS (PARTITION BY employee_id ORDER BY r.place)
),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY employee_id ORDER BY place) AS series FROM marked)
SELECT employee_id, arg_min(run_id, place) AS first_run, arg_max(run_id, place) AS last_run,
       CAST(count(*) AS INTEGER) AS n_runs, first(prime_amount) AS prime_amount, first(wellness_days) AS wellness_days,
       first(reward_category) AS reward_category, min(finished_at) AS valid_from,
       CASE WHEN max(place) < (SELECT max(place) FROM runs) THEN arg_max(replaced_at, place) END AS valid_to
FROM numbered GROUP BY employee_id, series"""
