"""When the activity minimum for wellness days is reached, lost, or reached without the company knowing yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from commute_rewards.operators.common import running_total
from commute_rewards.operators.employees import EMPLOYEES_WITH_SPORT_CTE, employees_with_sport
from commute_rewards.policy import DEFAULT_POLICY, Policy


def first_times(activities: DataFrame) -> DataFrame:
    """Each activity of an employee once, with its earliest start and earliest arrival."""
    return (activities.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "activity_id")
            .agg(F.min("start_date").alias("started"), F.min("loaded_at").alias("arrived")))


def _with_sport(hr_rows: DataFrame, sport_rows: DataFrame, policy: Policy) -> DataFrame:
    """IDs of the employees who declared a sport; nobody else can earn wellness days."""
    return employees_with_sport(hr_rows, sport_rows, policy).where("declared_sport IS NOT NULL").select("employee_id")


def wellness_periods(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame, days: int = 365,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unbroken spans of time in which enough of an employee's activities count.

    An activity counts from its start for ``days`` times 24 hours. Each start adds one and each expiry takes one off;
    changes at one moment are netted, so an activity that replaces another leaves no gap. The count at every moment is
    a running total kept per day, so an account with very many activities is spread over many tasks. For the same
    reason only the spans found meet the employees: a join by employee would first bring an account's activities
    together in one task.
    """
    expires = F.col("started") + F.make_dt_interval(F.lit(days))
    changes = F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("change")),
                      F.struct(expires.alias("at"), F.lit(-1).alias("change")))
    moments = (first_times(activities).where("started IS NOT NULL").select("employee_id", F.inline(changes))
               .withColumn("day", F.to_date("at")).where("day IS NOT NULL").repartition("employee_id", "day")
               .groupBy("employee_id", "day", "at").agg(F.sum("change").alias("change")))
    day = F.col("day")
    totals = running_total(moments, F.col("change"), ["employee_id"], day, ["at"], "n")
    enough = F.col("n") >= policy.min_activities
    had_enough = F.col("n") - F.col("change") >= policy.min_activities
    spans = running_total(totals.where(enough | had_enough), (enough & ~had_enough).cast("int"), ["employee_id"], day,
                          ["at"], "span")
    return (spans.groupBy("employee_id", "span")
            .agg(F.min("at").alias("valid_from"), F.min(F.when(~enough, F.col("at"))).alias("valid_to"),
                 F.max("n").alias("n_peak"))
            .drop("span").join(_with_sport(hr_rows, sport_rows, policy), "employee_id", "left_semi"))


def _counted_until(claims: DataFrame, moments: DataFrame, name: str) -> DataFrame:
    """Add to each claim how many of its employee's moments are not after its ``created_at``."""
    claim = F.struct(*claims.columns)
    events = (moments.groupBy("employee_id", "at").agg(F.count("*").alias("n"))
              .select("employee_id", "at", "n", F.lit(None).cast(claims.select(claim).schema[0].dataType).alias("claim"))
              .unionByName(claims.select("employee_id", F.col("created_at").alias("at"), F.lit(0).cast("long").alias("n"),
                                         claim.alias("claim"))))
    # NULL claims, which are the moments, come first among equals.
    ordered = events.withColumn("run", F.col("claim.run_id"))
    return (running_total(ordered, F.col("n"), ["employee_id"], F.to_date("at"), ["at", "run"], "total")
            .where("claim IS NOT NULL").select("claim.*", F.col("total").alias(name)))


def late_activity_claims(reward_history: DataFrame, hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored rewards that missed the wellness minimum only because activities already done had not arrived.

    What was done and what was known at each run are running totals over time, so no run meets an employee's single
    activities. Only the few claims found are joined to the activities that arrived after them, to see which of these
    completed the minimum.
    """
    done = first_times(activities).where("started IS NOT NULL")
    claims = reward_history.select("run_id", "employee_id", "created_at", "eligible_wellness").join(
        _with_sport(hr_rows, sport_rows, policy), "employee_id", "left_semi")
    enough = _counted_until(claims, done.select("employee_id", F.col("started").alias("at")), "n_done").where(
        F.col("n_done") >= policy.min_activities)
    known = done.select("employee_id", F.greatest("started", "arrived").alias("at"))
    short = _counted_until(enough, known, "n_known").where(F.col("n_known") < policy.min_activities)
    late = short.join(done, "employee_id").where("started <= created_at AND arrived > created_at")
    by_arrival = Window.partitionBy("run_id", "employee_id").orderBy("arrived", "activity_id")
    return (late.withColumn("place", F.row_number().over(by_arrival)).where(F.col("place") <= policy.min_activities)
            .where(F.col("place") + F.col("n_known") == policy.min_activities)
            .select("run_id", "employee_id", "n_known", "n_done", F.col("arrived").alias("complete_at"),
                    (~F.coalesce("eligible_wellness", F.lit(False))).alias("owed")))


# DuckDB reference SQL.
FIRST_TIMES_SQL = f"""{EMPLOYEES_WITH_SPORT_CTE},
done AS (
  SELECT employee_id, activity_id, min(start_date) AS started, min(loaded_at) AS arrived
  FROM activities WHERE employee_id IN (SELECT employee_id FROM employees_with_sport WHERE declared_sport IS NOT NULL)
  GROUP BY ALL
)"""

WELLNESS_PERIODS_SQL = f"""WITH {FIRST_TIMES_SQL},
changes AS (
  SELECT employee_id, started AS moment, 1 AS change FROM done
  UNION ALL SELECT employee_id, started + INTERVAL 365 DAY, -1 FROM done
),
counts AS (
  SELECT employee_id, moment, sum(sum(change)) OVER (PARTITION BY employee_id ORDER BY moment) AS n
  FROM changes GROUP BY employee_id, moment
),
marked AS (
  SELECT *, n >= 15 AS enough, coalesce(lag(n) OVER (PARTITION BY employee_id ORDER BY moment), 0) >= 15 AS had_enough
  FROM counts
),
spans AS (
  SELECT *, count_if(enough AND NOT had_enough) OVER (PARTITION BY employee_id ORDER BY moment) AS span FROM marked
)
SELECT employee_id, min(moment) AS valid_from, min(moment) FILTER (NOT enough) AS valid_to, CAST(max(n) AS BIGINT) AS n_peak
FROM spans WHERE span > 0 GROUP BY employee_id, span"""

LATE_ACTIVITY_CLAIMS_SQL = f"""WITH {FIRST_TIMES_SQL}
SELECT r.run_id, r.employee_id, count_if(d.arrived <= r.created_at) AS n_known, count(*) AS n_done,
       list_sort(list(d.arrived))[15] AS complete_at, NOT coalesce(any_value(r.eligible_wellness), false) AS owed
FROM reward_history r JOIN done d ON d.employee_id = r.employee_id AND d.started <= r.created_at
GROUP BY r.run_id, r.employee_id
HAVING count(*) >= 15 AND count_if(d.arrived <= r.created_at) < 15"""
