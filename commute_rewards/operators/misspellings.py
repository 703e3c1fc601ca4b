"""Commute modes and employee IDs that were typed differently somewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from commute_rewards.functions import blank_id, typed_alike
from commute_rewards.operators.employees import KEPT_EMPLOYEES_SQL, kept_employees
from commute_rewards.operators.rewards import COMPUTE_REWARDS_SQL
from commute_rewards.policy import DEFAULT_POLICY, VALID_TRANSPORT_MODES, Policy


def repaired_mode(policy: Policy = DEFAULT_POLICY) -> Column:
    """The valid commute mode that is typed like ``transport_mode``; any other text stays."""
    mode = F.col("transport_mode")
    repaired = F.when(mode.isin(*policy.valid_transport_modes), mode)
    for valid in policy.valid_transport_modes:
        repaired = repaired.when(typed_alike(mode) == typed_alike(F.lit(valid)), F.lit(valid))
    return repaired.otherwise(mode)


def id_repairs(hr_rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """IDs in the tables that no employee has, with the employee whose ID alone is typed like it."""
    employees = kept_employees(hr_rows, "transport_mode").select("employee_id")
    typed = tables[0].select("employee_id")
    for table in tables[1:]:
        typed = typed.unionByName(table.select("employee_id"))
    unknown = typed.where(~blank_id("employee_id")).distinct().join(employees, "employee_id", "left_anti")
    alike = (employees.groupBy(typed_alike("employee_id").alias("form"))
             .agg(F.count("*").alias("n"), F.min("employee_id").alias("employee_id")).where("n = 1"))
    return (unknown.select(F.col("employee_id").alias("typed_id"), typed_alike("employee_id").alias("form"))
            .join(alike, "form").select("typed_id", "employee_id"))


def repaired_employees(hr_rows: DataFrame, repairs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The employees whose mode or whose rows elsewhere need a repair, and which of the two."""
    changed = F.coalesce(repaired_mode(policy) != F.col("transport_mode"), F.lit(False))
    owners = repairs.select("employee_id").distinct().withColumn("rows_repaired", F.lit(True))
    return (kept_employees(hr_rows, "transport_mode").select("employee_id", changed.alias("mode_repaired"))
            .join(owners, "employee_id", "left")
            .withColumn("rows_repaired", F.coalesce("rows_repaired", F.lit(False)))
            .where("mode_repaired OR rows_repaired"))


def with_repaired_ids(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The same rows, those with a repaired ID under their employee's."""
    right = repairs.select(F.col("typed_id").alias("employee_id"), F.col("employee_id").alias("_right_id"))
    return (rows.join(right, "employee_id", "left")
            .withColumn("employee_id", F.coalesce("_right_id", "employee_id")).select(*rows.columns))


# DuckDB reference SQL.
_MODES = ", ".join(f"('{mode}')" for mode in VALID_TRANSPORT_MODES)
MISSPELT_CLAIMS_SQL = rf"""WITH {KEPT_EMPLOYEES_SQL},
modes AS (SELECT mode, lower(strip_accents(regexp_replace(mode, '\s|\p{{Z}}', '', 'g'))) AS form FROM (VALUES {_MODES}) m(mode)),
forms AS (SELECT employee_id, lower(strip_accents(regexp_replace(employee_id, '\s|\p{{Z}}', '', 'g'))) AS form FROM kept),
typed AS (
  SELECT employee_id AS typed_id, lower(strip_accents(regexp_replace(employee_id, '\s|\p{{Z}}', '', 'g'))) AS form
  FROM (SELECT employee_id FROM main.sport_rows UNION SELECT employee_id FROM main.activities)
  WHERE trim(employee_id) <> '' AND employee_id NOT IN (SELECT employee_id FROM kept)
),
repairs AS (
  SELECT typed_id, min(f.employee_id) AS employee_id FROM typed JOIN forms f USING (form) GROUP BY 1 HAVING count(*) = 1
),
hr_after AS (
  SELECT h.* REPLACE (CASE WHEN h.transport_mode IN (SELECT mode FROM modes) THEN h.transport_mode
                           ELSE coalesce(m.mode, h.transport_mode) END AS transport_mode)
  FROM main.hr_rows h LEFT JOIN modes m
    ON m.form = lower(strip_accents(regexp_replace(h.transport_mode, '\s|\p{{Z}}', '', 'g')))
),
sports_after AS (
  SELECT s.* REPLACE (coalesce(r.employee_id, s.employee_id) AS employee_id)
  FROM main.sport_rows s LEFT JOIN repairs r ON r.typed_id = s.employee_id
),
activities_after AS (
  SELECT s.* REPLACE (coalesce(r.employee_id, s.employee_id) AS employee_id)
  FROM main.activities s LEFT JOIN repairs r ON r.typed_id = s.employee_id
),
before AS ({COMPUTE_REWARDS_SQL}),
after AS (
  WITH hr_rows AS (FROM hr_after), sport_rows AS (FROM sports_after), activities AS (FROM activities_after)
  SELECT r.*, k.transport_mode FROM ({COMPUTE_REWARDS_SQL}) r
  JOIN (WITH {KEPT_EMPLOYEES_SQL} SELECT employee_id, transport_mode FROM kept) k USING (employee_id)
)
SELECT employee_id, k.transport_mode IS DISTINCT FROM a.transport_mode AS mode_repaired,
       employee_id IN (SELECT employee_id FROM repairs) AS rows_repaired,
       b.prime_amount AS prime_before, a.prime_amount AS prime_after, b.wellness_days AS days_before,
       a.wellness_days AS days_after, b.reward_category AS category_before, a.reward_category AS category_after
FROM before b JOIN after a USING (employee_id) JOIN kept k USING (employee_id)
WHERE k.transport_mode IS DISTINCT FROM a.transport_mode OR employee_id IN (SELECT employee_id FROM repairs)"""
