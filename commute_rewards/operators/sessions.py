"""Activities that overlap in time, merged into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from commute_rewards.operators.rewards import COMPUTE_REWARDS_SQL
from commute_rewards.policy import DEFAULT_POLICY, Policy


def session_counts(activities: DataFrame) -> DataFrame:
    """Sessions per employee: activities whose times overlap or touch count as one.

    An activity without an end, or with one before its start, covers its start only. In order of time a session starts
    with each activity that begins after everything before it has ended. The latest end so far is kept for each day
    and carried over from the days before, so that an account with very many activities is spread over many tasks.
    """
    end = F.when(F.col("end_date") >= F.col("start_date"), F.col("end_date")).otherwise(F.col("start_date"))
    starts = (activities.where(F.col("employee_id").isNotNull() & F.col("start_date").isNotNull())
              .groupBy("employee_id", F.to_date("start_date").alias("day"), "start_date").agg(F.max(end).alias("end")))
    in_day = Window.partitionBy("employee_id", "day").orderBy("start_date").rowsBetween(
        Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("employee_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (starts.groupBy("employee_id", "day").agg(F.max("end").alias("day_end"))
            .select("employee_id", "day", F.max("day_end").over(days_before).alias("ended_before")))
    ended = F.greatest(F.max("end").over(in_day), F.col("ended_before"))  # skips NULLs
    return (starts.join(days, ["employee_id", "day"]).withColumn("ended", ended)
            .groupBy("employee_id")
            .agg(F.count_if(F.col("ended").isNull() | (F.col("start_date") > F.col("ended"))).alias("n_sessions")))


def wellness_overlap_audit(rewards: DataFrame, activities: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether each employee with wellness days still earns them when double recordings count once."""
    entitled = rewards.where("eligible_wellness").select(
        "employee_id", F.col("nb_activities").cast("bigint").alias("nb_activities"))
    return entitled.join(session_counts(activities), "employee_id").select(
        "employee_id", "nb_activities", "n_sessions",
        (F.col("n_sessions") >= F.lit(policy.min_activities)).alias("still_eligible"))


# DuckDB reference SQL.
WELLNESS_OVERLAP_AUDIT_SQL = f"""WITH r AS ({COMPUTE_REWARDS_SQL}),
spans AS (
  SELECT employee_id, start_date AS s, CASE WHEN end_date >= start_date THEN end_date ELSE start_date END AS e
  FROM activities WHERE employee_id IS NOT NULL
),
marked AS (
  SELECT employee_id, s, max(e) OVER (PARTITION BY employee_id ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM spans
),
sessions AS (
  SELECT employee_id, CAST(count_if(ended IS NULL OR s > ended) AS BIGINT) AS n_sessions FROM marked GROUP BY 1
)
SELECT r.employee_id, CAST(r.nb_activities AS BIGINT) AS nb_activities, s.n_sessions, s.n_sessions >= 15 AS still_eligible
FROM r JOIN sessions s USING (employee_id) WHERE r.eligible_wellness"""
