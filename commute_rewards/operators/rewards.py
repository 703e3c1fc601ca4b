"""Reward rules: activity counts, inputs, fingerprints and the two benefits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import salary_token, text_token
from commute_rewards.operators.employees import (
    EMPLOYEES_WITH_SPORT_CTE, REWARD_COLUMNS as HR_REWARD_COLUMNS, employees_with_sport, kept_employees,
)
from commute_rewards.operators.geo import VALIDATE_COMMUTES_BODY, commute_checks
from commute_rewards.policy import (
    CATEGORY_BONUS_ONLY, CATEGORY_BOTH, CATEGORY_NONE, CATEGORY_WELLNESS_ONLY, DEFAULT_POLICY,
    STATUS_ALERT, STATUS_NOT_CHECKED, STATUS_OK, Policy,
)

REWARD_COLUMNS = [
    "run_id", "employee_id", "nb_activities", "eligible_prime", "prime_amount",
    "eligible_wellness", "wellness_days", "reward_category", "geo_alert_prime", "row_hash",
    "pipeline_version", "created_at",
]


def activity_counts(activities: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct activities per employee ID, over all dates unless a window is given.

    Planned as a two-level aggregate: the first level groups by
    (employee, activity), so one very active account is spread over many tasks.
    """
    acts = activities.where(F.col("employee_id").isNotNull())
    if start is not None:
        acts = acts.where(F.col("start_date") >= F.lit(start))
    if end is not None:
        acts = acts.where(F.col("start_date") < F.lit(end))
    return acts.groupBy("employee_id").agg(F.count_distinct("activity_id").alias("nb_activities"))


def reward_inputs(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                  geocode_cache: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Salary, mode, sport, commute status and activity count of every employee.

    Activities are counted before the join, so only one row per employee meets
    the employee table.
    """
    base = employee_inputs(hr_rows, sport_rows, geocode_cache, policy)
    return (base.join(activity_counts(activities), "employee_id", "left")
            .select("employee_id", "gross_salary", "transport_mode", "declared_sport", "geo_status",
                    F.coalesce(F.col("nb_activities"), F.lit(0)).cast("int").alias("nb_activities"),
                    "business_unit"))


def employee_inputs(hr_rows: DataFrame, sport_rows: DataFrame, geocode_cache: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What the reward rules use of every employee, except for the activity count."""
    emp = commute_checks(kept_employees(hr_rows, *HR_REWARD_COLUMNS), geocode_cache, policy)
    return employees_with_sport(hr_rows, sport_rows, policy, employees=emp, extra=("geo_status",))


def fingerprint_text() -> F.Column:
    """``employee_id|salary|transport_mode|declared_sport|nb_activities`` as a fingerprint prints it."""
    return F.concat_ws("|", text_token("employee_id"), salary_token("gross_salary"),
                       text_token("transport_mode"), text_token("declared_sport"),
                       F.col("nb_activities").cast("string"))


def row_hash() -> F.Column:
    """Lower-case hex MD5 of the fingerprint text; rates and statuses do not enter it."""
    return F.md5(fingerprint_text())


def row_fingerprint(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    base = employees_with_sport(hr_rows, sport_rows, policy)
    counts = activity_counts(activities)
    joined = base.join(counts, "employee_id", "left").withColumn(
        "nb_activities", F.coalesce(F.col("nb_activities"), F.lit(0)).cast("int"))
    return joined.select("employee_id", fingerprint_text().alias("fingerprint_text"),
                         row_hash().alias("row_hash"))


def commute_bonus(policy: Policy = DEFAULT_POLICY) -> tuple[F.Column, F.Column]:
    """Whether the commute earns the bonus, and its amount, from salary, mode and commute status.

    A NULL mode or status earns nothing. The amount is computed in doubles and rounded half to even to the cent,
    which is how the amounts have always been paid.
    """
    eligible = F.coalesce(F.col("transport_mode").isin(*policy.active_modes)
                          & F.col("geo_status").isin(STATUS_OK, STATUS_NOT_CHECKED), F.lit(False))
    amount = F.rint(F.col("gross_salary").cast("double") * F.lit(float(policy.bonus_rate))
                    * F.lit(100.0)) / F.lit(100.0)
    return eligible, F.when(eligible, amount.cast("decimal(10,2)")).otherwise(F.lit(0).cast("decimal(10,2)"))


def apply_reward_rules(inputs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Both benefits, the category and the alert flag, as one projection.

    Flags are two-valued: a NULL mode, status or sport makes a flag false.
    """
    active = F.coalesce(F.col("transport_mode").isin(*policy.active_modes), F.lit(False))
    alert = F.coalesce(F.col("geo_status") == F.lit(STATUS_ALERT), F.lit(False))
    eligible_prime, prime = commute_bonus(policy)
    wellness = F.col("declared_sport").isNotNull() & (F.col("nb_activities") >= policy.min_activities)
    category = (F.when(eligible_prime & wellness, F.lit(CATEGORY_BOTH))
                .when(eligible_prime, F.lit(CATEGORY_BONUS_ONLY))
                .when(wellness, F.lit(CATEGORY_WELLNESS_ONLY))
                .otherwise(F.lit(CATEGORY_NONE)))
    return inputs.select(
        "*",
        eligible_prime.alias("eligible_prime"),
        prime.alias("prime_amount"),
        wellness.alias("eligible_wellness"),
        F.when(wellness, F.lit(policy.wellness_days)).otherwise(F.lit(0)).alias("wellness_days"),
        category.alias("reward_category"),
        (active & alert).alias("geo_alert_prime"),
        row_hash().alias("row_hash"),
    )


def compute_rewards(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                    geocode_cache: DataFrame, run_id: str, policy: Policy = DEFAULT_POLICY,
                    created_at: dt.datetime | None = None, keep_unit: bool = False) -> DataFrame:
    """One reward row per employee for a run; a new rate or threshold is a new run."""
    created = created_at or dt.datetime.now().replace(microsecond=0)
    ruled = apply_reward_rules(reward_inputs(hr_rows, sport_rows, activities, geocode_cache, policy), policy)
    cols = [F.lit(run_id).alias("run_id")] + [F.col(c) for c in REWARD_COLUMNS[1:10]] + [
        F.lit(policy.pipeline_version).alias("pipeline_version"),
        F.lit(created).cast("timestamp_ntz").alias("created_at")]
    if keep_unit:
        cols.append(F.col("business_unit"))
    return ruled.select(*cols)


def unit_costs(rewards_with_unit: DataFrame) -> DataFrame:
    """Headcount, eligible counts, cost and days per business unit of freshly computed rewards."""
    return rewards_with_unit.groupBy("business_unit").agg(
        F.count("*").alias("n_employees"),
        F.count_if(F.col("eligible_prime")).alias("n_eligible_prime"),
        F.count_if(F.col("eligible_wellness")).alias("n_eligible_wellness"),
        F.sum("prime_amount").cast("decimal(20,2)").alias("total_prime_cost"),
        F.sum("wellness_days").cast("long").alias("total_wellness_days"),
    )


def current_kpi_by_bu(hr_rows, sport_rows, activities, geocode_cache,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What the rewards cost per business unit on today's inputs, without storing a run."""
    rewards = compute_rewards(hr_rows, sport_rows, activities, geocode_cache, "current", policy,
                              created_at=dt.datetime(2000, 1, 1), keep_unit=True)
    return unit_costs(rewards)


def bonus_rate_scenarios(hr_rows, sport_rows, activities, geocode_cache, rates=(0.05, 0.07),
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible counts and annual bonus cost per business unit at several bonus rates.

    Eligibility does not depend on the rate, so the inputs are assembled once
    and each rate is a projection over them. The amount is rounded per
    employee, so every employee row is expanded once per rate (a generator,
    no join) before the per-unit sums.
    """
    inputs = reward_inputs(hr_rows, sport_rows, activities, geocode_cache, policy)
    ruled = apply_reward_rules(inputs, policy)
    exploded = ruled.select("business_unit", "eligible_prime", "gross_salary",
                            F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("rate"))
    amount = F.rint(F.col("gross_salary").cast("double") * F.col("rate") * F.lit(100.0)) / F.lit(100.0)
    prime = F.when(F.col("eligible_prime"), amount.cast("decimal(10,2)")).otherwise(
        F.lit(0).cast("decimal(10,2)"))
    return (exploded.withColumn("prime_amount", prime)
            .groupBy("rate", "business_unit").agg(
                F.count("*").alias("n_employees"),
                F.count_if(F.col("eligible_prime")).alias("n_eligible_prime"),
                F.coalesce(F.sum("prime_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_prime_cost")))


# DuckDB reference SQL.
REWARD_INPUTS_CTE = f"""{EMPLOYEES_WITH_SPORT_CTE},
{VALIDATE_COMMUTES_BODY},
counts AS (
  SELECT employee_id, count(DISTINCT activity_id) AS n FROM activities
  WHERE employee_id IS NOT NULL GROUP BY 1
),
reward_inputs AS (
  SELECT e.employee_id, e.gross_salary, e.transport_mode, e.declared_sport, v.geo_status,
         CAST(coalesce(c.n, 0) AS INTEGER) AS nb_activities, e.business_unit
  FROM employees_with_sport e
  LEFT JOIN validate_commutes v USING (employee_id)
  LEFT JOIN counts c USING (employee_id)
)"""

REWARD_INPUTS_SQL = f"""WITH {REWARD_INPUTS_CTE}
SELECT employee_id, gross_salary, transport_mode, declared_sport, geo_status, nb_activities FROM reward_inputs"""

ACTIVITY_COUNTS_SQL = """
SELECT employee_id, CAST(count(DISTINCT activity_id) AS BIGINT) AS nb_activities
FROM activities WHERE employee_id IS NOT NULL GROUP BY 1"""

FINGERPRINT_TEXT_SQL = """(coalesce(employee_id, 'None') || '|' ||
   coalesce(regexp_replace(CAST(CAST(gross_salary AS DECIMAL(10,2)) AS VARCHAR), '0$', ''), 'nan') || '|' ||
   coalesce(transport_mode, 'None') || '|' || coalesce(declared_sport, 'None') || '|' ||
   CAST(nb_activities AS VARCHAR))"""

ROW_FINGERPRINT_SQL = f"""WITH {REWARD_INPUTS_CTE}
SELECT employee_id, {FINGERPRINT_TEXT_SQL} AS fingerprint_text, md5({FINGERPRINT_TEXT_SQL}) AS row_hash
FROM reward_inputs"""


def rules_sql(rate: str = "0.05", suffix: str = "") -> str:
    """DuckDB projection of the reward rules over ``reward_inputs``."""
    return f"""
ruled{suffix} AS (
  SELECT *,
    coalesce(transport_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
             AND geo_status IN ('OK', 'N/A'), false) AS eligible_prime,
    coalesce(transport_mode IN ('Marche/running', 'Vélo/Trottinette/Autres')
             AND geo_status = 'ALERTE', false) AS geo_alert_prime,
    (declared_sport IS NOT NULL AND nb_activities >= 15) AS eligible_wellness
  FROM reward_inputs
),
rewards{suffix} AS (
  SELECT employee_id, nb_activities, eligible_prime,
    CASE WHEN eligible_prime THEN CAST(round_even(CAST(gross_salary AS DOUBLE) * {rate} * 100.0, 0) / 100.0 AS DECIMAL(10,2))
         ELSE CAST(0 AS DECIMAL(10,2)) END AS prime_amount,
    eligible_wellness, CASE WHEN eligible_wellness THEN 5 ELSE 0 END AS wellness_days,
    CASE WHEN eligible_prime AND eligible_wellness THEN 'Prime + Bien-être'
         WHEN eligible_prime THEN 'Prime uniquement'
         WHEN eligible_wellness THEN 'Bien-être uniquement' ELSE 'Aucun avantage' END AS reward_category,
    geo_alert_prime, md5({FINGERPRINT_TEXT_SQL}) AS row_hash, business_unit
  FROM ruled{suffix}
)"""


COMPUTE_REWARDS_SQL = f"""WITH {REWARD_INPUTS_CTE}, {rules_sql()}
SELECT employee_id, nb_activities, eligible_prime, prime_amount, eligible_wellness, wellness_days,
       reward_category, geo_alert_prime, row_hash, '3.1.0' AS pipeline_version FROM rewards"""

# The same rows stamped as run 20260601020000, created at 2026-06-01 02:00.
COMPUTE_REWARDS_RUN_SQL = f"""SELECT '20260601020000' AS run_id, *,
       TIMESTAMP '2026-06-01 02:00:00' AS created_at FROM ({COMPUTE_REWARDS_SQL})"""

CURRENT_KPI_BY_BU_SQL = f"""WITH {REWARD_INPUTS_CTE}, {rules_sql()}
SELECT business_unit, CAST(count(*) AS BIGINT) AS n_employees,
       CAST(count_if(eligible_prime) AS BIGINT) AS n_eligible_prime,
       CAST(count_if(eligible_wellness) AS BIGINT) AS n_eligible_wellness,
       CAST(sum(prime_amount) AS DECIMAL(20,2)) AS total_prime_cost,
       CAST(sum(wellness_days) AS BIGINT) AS total_wellness_days
FROM rewards GROUP BY 1"""

BONUS_RATE_SCENARIOS_SQL = f"""WITH {REWARD_INPUTS_CTE}, {rules_sql('0.05')}, r5 AS (SELECT 0.05::DOUBLE AS rate, * FROM rewards),
{rules_sql('0.07', '7')},
r7 AS (SELECT 0.07::DOUBLE AS rate, * FROM rewards7)
SELECT rate, business_unit, CAST(count(*) AS BIGINT) AS n_employees,
       CAST(count_if(eligible_prime) AS BIGINT) AS n_eligible_prime,
       CAST(coalesce(sum(prime_amount), 0) AS DECIMAL(20,2)) AS total_prime_cost
FROM (SELECT * FROM r5 UNION ALL SELECT * FROM r7) GROUP BY 1, 2"""
