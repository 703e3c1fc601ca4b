"""Pseudonymous views for analysts: no names, addresses, birth dates or raw IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import completed_years, parse_typed_date, pseudo_id, rounded_salary
from commute_rewards.operators.employees import KEPT_EMPLOYEES_SQL, kept_employees
from commute_rewards.operators.geo import VALIDATE_COMMUTES_CTE, commute_checks
from commute_rewards.operators.ingest import duck_date_sql
from commute_rewards.policy import DEFAULT_POLICY, Policy

EMPLOYEES_PSEUDO_COLUMNS = ["pseudo_id", "business_unit", "contract_type", "age", "seniority_years",
                            "gross_salary", "transport_mode", "distance_km", "geo_status"]
REWARDS_PSEUDO_COLUMNS = ["pseudo_id", "run_id", "business_unit", "nb_activities", "eligible_prime",
                          "prime_amount", "eligible_wellness", "wellness_days", "reward_category",
                          "row_hash", "pipeline_version", "created_at"]


def years_since(typed_date: str, policy: Policy) -> F.Column:
    """Whole years since a typed date, 0 when it cannot be read."""
    return F.coalesce(completed_years(parse_typed_date(typed_date), policy.as_of), F.lit(0))


def employees_pseudo(hr_rows: DataFrame, geocode_cache: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employees under a pseudonymous ID, with age and seniority in whole years (0 when unknown).

    The hash is unsalted, so short IDs can be enumerated: the view is
    pseudonymous, not anonymous.
    """
    emp = kept_employees(hr_rows, "business_unit", "contract_type", "birth_date", "hire_date", "gross_salary",
                         "transport_mode", "address")
    return commute_checks(emp, geocode_cache, policy).select(
        pseudo_id("employee_id").alias("pseudo_id"), "business_unit", "contract_type",
        years_since("birth_date", policy).alias("age"), years_since("hire_date", policy).alias("seniority_years"),
        rounded_salary("gross_salary").alias("gross_salary"), "transport_mode", "distance_km",
        "geo_status")


def reidentification_risk(hr_rows: DataFrame, least: int = 5, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Groups of published employees so small that colleagues could recognise the people in them.

    A group shares business unit, contract type and age, as ``employees_pseudo`` publishes them; exact text counts, and
    NULL is a value of its own. Groups with fewer than ``least`` employees are listed.
    """
    people = kept_employees(hr_rows, "business_unit", "contract_type", "birth_date")
    return (people.groupBy("business_unit", "contract_type", years_since("birth_date", policy).alias("age"))
            .agg(F.count("*").alias("n_employees")).where(F.col("n_employees") < least))


def rewards_pseudo(reward_history: DataFrame, hr_rows: DataFrame) -> DataFrame:
    """Every run's rewards under the pseudonymous ID with today's business unit."""
    units = kept_employees(hr_rows, "business_unit").select("employee_id", "business_unit")
    return (reward_history.join(units, "employee_id")
            .withColumn("pseudo_id", pseudo_id("employee_id"))
            .select(*REWARDS_PSEUDO_COLUMNS))


# DuckDB reference SQL.
REWARDS_PSEUDO_SQL = f"""WITH {KEPT_EMPLOYEES_SQL}
SELECT substr(sha256(r.employee_id), 1, 16) AS pseudo_id, r.run_id, k.business_unit, r.nb_activities,
       r.eligible_prime, r.prime_amount, r.eligible_wellness, r.wellness_days, r.reward_category,
       r.row_hash, r.pipeline_version, r.created_at
FROM reward_history r JOIN kept k USING (employee_id)"""

EMPLOYEES_PSEUDO_SQL = f"""WITH {VALIDATE_COMMUTES_CTE}
SELECT substr(sha256(k.employee_id), 1, 16) AS pseudo_id, k.business_unit, k.contract_type,
       CAST(coalesce(date_sub('year', {duck_date_sql('k.birth_date')}, DATE '2026-06-01'), 0) AS INTEGER) AS age,
       CAST(coalesce(date_sub('year', {duck_date_sql('k.hire_date')}, DATE '2026-06-01'), 0) AS INTEGER) AS seniority_years,
       CAST(round(k.gross_salary, 2) AS DECIMAL(10,2)) AS gross_salary, k.transport_mode, v.distance_km, v.geo_status
FROM kept k LEFT JOIN validate_commutes v USING (employee_id)"""

REIDENTIFICATION_RISK_SQL = f"""
SELECT business_unit, contract_type, age, CAST(count(*) AS BIGINT) AS n_employees FROM ({EMPLOYEES_PSEUDO_SQL})
GROUP BY ALL HAVING count(*) < 5"""
