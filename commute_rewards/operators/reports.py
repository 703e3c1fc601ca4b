"""Per-run reports and activity listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import completed_years, parse_typed_date, rounded_salary
from commute_rewards.operators.employees import (
    FIRST_SPORT_SQL, KEPT_EMPLOYEES_SQL, first_sport_per_employee, kept_employees,
)
from commute_rewards.operators.geo import VALIDATE_COMMUTES_CTE, commute_checks
from commute_rewards.operators.ingest import duck_date_sql, activity_ingest
from commute_rewards.operators.runs import latest_run_id, run_rows
from commute_rewards.policy import DEFAULT_POLICY, STATUS_ALERT, Policy

EMPLOYEE_REPORT_COLUMNS = [
    "employee_id", "last_name", "first_name", "business_unit", "contract_type", "gross_salary", "age",
    "seniority_years", "transport_mode", "distance_km", "geo_status", "geo_reason", "declared_sport",
    "nb_activities", "eligible_prime", "prime_amount", "geo_alert_prime", "eligible_wellness",
    "wellness_days", "reward_category", "row_hash", "pipeline_version", "pipeline_run_date",
]
BONUS_REPORT_COLUMNS = ["employee_id", "last_name", "first_name", "business_unit", "gross_salary",
                        "transport_mode", "distance_km", "geo_status", "declared_sport", "nb_activities",
                        "eligible_prime", "prime_amount", "reward_category"]
WELLNESS_REPORT_COLUMNS = ["employee_id", "last_name", "first_name", "business_unit", "declared_sport",
                           "nb_activities", "eligible_wellness", "wellness_days", "reward_category"]
GEO_ALERT_COLUMNS = ["employee_id", "last_name", "first_name", "transport_mode", "distance_km", "geo_reason"]
RUN_HISTORY_COLUMNS = ["run_id", "employee_id", "last_name", "first_name", "eligible_prime", "prime_amount",
                       "eligible_wellness", "wellness_days", "nb_activities", "reward_category", "row_hash",
                       "pipeline_version", "created_at"]
ACTIVITY_COLUMNS = ["activity_id", "employee_id", "start_date", "end_date", "sport_type", "distance_m",
                    "elapsed_seconds", "comment", "loaded_at"]


def employee_report(hr_rows, sport_rows, geocode_cache, reward_history, run_id: str | None = None,
                    policy: Policy = DEFAULT_POLICY, sort: bool = True) -> DataFrame:
    """The full per-employee report of one run.

    Rewards are filtered to the run before the left join, so employees without
    a reward in the run stay, with NULL reward columns.
    """
    run_id = run_id or latest_run_id(reward_history)
    emp = kept_employees(hr_rows, "last_name", "first_name", "business_unit", "contract_type", "gross_salary",
                         "birth_date", "hire_date", "transport_mode", "address")
    emp = commute_checks(emp, geocode_cache, policy)
    sports = first_sport_per_employee(sport_rows, policy)
    rewards = run_rows(reward_history, run_id).select(
        "employee_id", "nb_activities", "eligible_prime", "prime_amount", "geo_alert_prime",
        "eligible_wellness", "wellness_days", "reward_category", "row_hash", "pipeline_version",
        F.col("created_at").alias("pipeline_run_date"))
    as_of = F.lit(policy.as_of)
    hire = parse_typed_date("hire_date")
    out = (emp.select("employee_id", "last_name", "first_name", "business_unit", "contract_type",
                      rounded_salary("gross_salary").alias("gross_salary"),
                      completed_years(parse_typed_date("birth_date"), policy.as_of).alias("age"),
                      # whole days / 365.25, half away from zero to one decimal
                      F.round(F.datediff(as_of, hire) / F.lit(365.25), 1).alias("seniority_years"),
                      "transport_mode", "distance_km", "geo_status", "geo_reason")
           .join(sports, "employee_id", "left")
           .join(rewards, "employee_id", "left")
           .select(*EMPLOYEE_REPORT_COLUMNS))
    return out.orderBy("employee_id") if sort else out


def bonus_report(report: DataFrame) -> DataFrame:
    """Employees eligible for the bonus, largest amount first."""
    return (report.where(F.col("eligible_prime")).select(*BONUS_REPORT_COLUMNS)
            .orderBy(F.desc_nulls_last("prime_amount"), F.asc("employee_id")))


def wellness_report(report: DataFrame) -> DataFrame:
    """Employees eligible for wellness days, most activities first."""
    return (report.where(F.col("eligible_wellness")).select(*WELLNESS_REPORT_COLUMNS)
            .orderBy(F.desc_nulls_last("nb_activities"), F.asc("employee_id")))


def geo_alert_report(hr_rows, geocode_cache, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employees whose declared active commute is implausible for their distance."""
    emp = kept_employees(hr_rows, "last_name", "first_name", "transport_mode", "address")
    return (commute_checks(emp, geocode_cache, policy).where(F.col("geo_status") == F.lit(STATUS_ALERT))
            .select(*GEO_ALERT_COLUMNS).orderBy("employee_id"))


def activity_feed(activities: DataFrame, cleaned: bool = False) -> DataFrame:
    """Every stored activity, newest first; ``cleaned`` tells that they come from the activities table."""
    return (activities if cleaned else activity_ingest(activities)).orderBy(F.desc("start_date"), F.desc("activity_id"))


def run_history(reward_history: DataFrame, hr_rows: DataFrame) -> DataFrame:
    """Every stored reward of every run with names, newest run first."""
    names = kept_employees(hr_rows, "last_name", "first_name").select("employee_id", "last_name", "first_name")
    return (reward_history.join(names, "employee_id").select(*RUN_HISTORY_COLUMNS)
            .orderBy(F.desc("created_at"), F.asc("employee_id"), F.asc("run_id")))


def latest_activities(activities: DataFrame, hr_rows: DataFrame, n: int = 3, cleaned: bool = False) -> DataFrame:
    """The n newest activities of known employees, with names and unit.

    Unknown employees are dropped by the join before ranking, and the sort with
    a limit plans as a per-partition top-n, so only n rows per task are shuffled.
    Of stored activities only recent ones reach the join: the newest activities
    of n known employees show how far back the n newest of all can lie.
    """
    names = kept_employees(hr_rows, "first_name", "last_name", "business_unit").select(
        "employee_id", "first_name", "last_name", "business_unit")
    if cleaned:
        newest = (activities.groupBy("employee_id").agg(F.max("start_date").alias("newest")).where("newest IS NOT NULL")
                  .join(names.select("employee_id"), "employee_id").orderBy(F.desc("newest")).limit(n))
        since = newest.agg(F.when(F.count("*") == n, F.min("newest")).alias("since")).first()["since"]
        recent = activities if since is None else activities.where(F.col("start_date") >= F.lit(since))
    else:
        recent = activity_ingest(activities)
    return (recent.join(names, "employee_id")
            .orderBy(F.desc("start_date"), F.desc("activity_id")).limit(n)
            .select("activity_id", "employee_id", "start_date", "sport_type", "distance_m",
                    "elapsed_seconds", "comment", "first_name", "last_name", "business_unit"))


def run_scan(reward_history: DataFrame, run_id: str | None = None) -> DataFrame:
    """Stored rewards of one run (default: the latest)."""
    return run_rows(reward_history, run_id or latest_run_id(reward_history))


def run_rewards_named(reward_history: DataFrame, hr_rows: DataFrame, run_id: str | None = None) -> DataFrame:
    """One run's rewards with today's names and business unit."""
    names = kept_employees(hr_rows, "first_name", "last_name", "business_unit").select(
        "employee_id", "first_name", "last_name", "business_unit")
    return (run_scan(reward_history, run_id).join(names, "employee_id")
            .select("run_id", "employee_id", "first_name", "last_name", "business_unit", "eligible_prime",
                    "prime_amount", "eligible_wellness", "wellness_days", "nb_activities", "reward_category"))


# DuckDB reference SQL. Ties on the earliest arrival are broken like the struct minimum
# used by ``first_arrival``: column by column, NULL first.
FIRST_ARRIVAL_ORDER_SQL = ("loaded_at, employee_id NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST, "
                           "sport_type NULLS FIRST, distance_m NULLS FIRST, elapsed_seconds NULLS FIRST, "
                           "comment NULLS FIRST")

ACTIVITY_INGEST_SQL = f"""
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY {FIRST_ARRIVAL_ORDER_SQL}) AS rn_
  FROM activities
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
    AND (elapsed_seconds IS NULL OR elapsed_seconds >= 0)
) WHERE rn_ = 1"""

ACTIVITY_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY {FIRST_ARRIVAL_ORDER_SQL}) AS rn_ FROM activities
) WHERE rn_ = 1"""

RUN_HISTORY_SQL = f"""WITH {KEPT_EMPLOYEES_SQL}
SELECT r.run_id, r.employee_id, k.last_name, k.first_name, r.eligible_prime, r.prime_amount,
       r.eligible_wellness, r.wellness_days, r.nb_activities, r.reward_category, r.row_hash,
       r.pipeline_version, r.created_at
FROM reward_history r JOIN kept k USING (employee_id)"""

LATEST_RUN_SQL = "(SELECT arg_max(run_id, created_at) FROM reward_history)"

EMPLOYEE_REPORT_SQL = f"""WITH {VALIDATE_COMMUTES_CTE}, {FIRST_SPORT_SQL},
run AS (SELECT * FROM reward_history WHERE run_id = {LATEST_RUN_SQL})
SELECT k.employee_id, k.last_name, k.first_name, k.business_unit, k.contract_type,
       CAST(round(k.gross_salary, 2) AS DECIMAL(10,2)) AS gross_salary,
       CAST(date_sub('year', {duck_date_sql('k.birth_date')}, DATE '2026-06-01') AS INTEGER) AS age,
       round(date_diff('day', {duck_date_sql('k.hire_date')}, DATE '2026-06-01') / 365.25, 1) AS seniority_years,
       k.transport_mode, v.distance_km, v.geo_status, v.geo_reason, s.declared_sport,
       r.nb_activities, r.eligible_prime, r.prime_amount, r.geo_alert_prime, r.eligible_wellness, r.wellness_days,
       r.reward_category, r.row_hash, r.pipeline_version, r.created_at AS pipeline_run_date
FROM kept k LEFT JOIN validate_commutes v USING (employee_id) LEFT JOIN first_sport s USING (employee_id)
LEFT JOIN run r USING (employee_id)"""

BONUS_REPORT_SQL = f"""SELECT {', '.join(BONUS_REPORT_COLUMNS)} FROM ({EMPLOYEE_REPORT_SQL}) WHERE eligible_prime"""
WELLNESS_REPORT_SQL = f"""SELECT {', '.join(WELLNESS_REPORT_COLUMNS)} FROM ({EMPLOYEE_REPORT_SQL}) WHERE eligible_wellness"""

GEO_ALERT_REPORT_SQL = f"""WITH {VALIDATE_COMMUTES_CTE}
SELECT v.employee_id, k.last_name, k.first_name, v.transport_mode, v.distance_km, v.geo_reason
FROM validate_commutes v JOIN kept k USING (employee_id) WHERE v.geo_status = 'ALERTE'"""

LATEST_ACTIVITIES_SQL = f"""WITH {KEPT_EMPLOYEES_SQL}, ing AS ({ACTIVITY_INGEST_SQL})
SELECT a.activity_id, a.employee_id, a.start_date, a.sport_type, a.distance_m, a.elapsed_seconds, a.comment,
       k.first_name, k.last_name, k.business_unit
FROM ing a JOIN kept k USING (employee_id) ORDER BY a.start_date DESC, a.activity_id DESC LIMIT 3"""

RUN_SCAN_SQL = f"SELECT * FROM reward_history WHERE run_id = {LATEST_RUN_SQL}"

RUN_REWARDS_NAMED_SQL = f"""WITH {KEPT_EMPLOYEES_SQL}
SELECT r.run_id, r.employee_id, k.first_name, k.last_name, k.business_unit, r.eligible_prime, r.prime_amount,
       r.eligible_wellness, r.wellness_days, r.nb_activities, r.reward_category
FROM reward_history r JOIN kept k USING (employee_id) WHERE r.run_id = {LATEST_RUN_SQL}"""
