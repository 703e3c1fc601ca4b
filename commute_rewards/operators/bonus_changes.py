"""Why the yearly bonus cost differs between the stored employees and a new HR source."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import rounded_salary
from commute_rewards.operators.common import null_safe_differs
from commute_rewards.operators.employees import kept_employees
from commute_rewards.operators.geo import VALIDATE_COMMUTES_CTE, commute_checks
from commute_rewards.operators.rewards import commute_bonus
from commute_rewards.policy import DEFAULT_POLICY, Policy

JOINED, LEFT, SALARY, MODE, ADDRESS, CHECK = "joined", "left", "salary", "mode", "address", "check"
BONUS_CHANGES_SCHEMA = ("employee_id string, reason string, bonus_before decimal(10,2), bonus_after decimal(10,2), "
                        "difference decimal(11,2)")


def _bonuses(employees: DataFrame, side: str, policy: Policy) -> DataFrame:
    eligible, amount = commute_bonus(policy)
    return employees.select("employee_id", F.struct(
        eligible.alias("eligible"), amount.alias("amount"), "transport_mode", "address").alias(side))


def bonus_change_reasons(stored_employees: DataFrame, hr_rows: DataFrame, geocode_cache: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employees whose yearly bonus changes, each with the first reason that explains it.

    Joiners and leavers come first; then a new salary, for those eligible before and after; then whatever made them gain
    or lose the bonus: the commute mode, the address, or only the commute's check. A missing amount counts as nothing.
    """
    delivered = commute_checks(kept_employees(hr_rows, "gross_salary", "transport_mode", "address"), geocode_cache, policy)
    delivered = delivered.withColumn("gross_salary", rounded_salary("gross_salary"))
    both = _bonuses(stored_employees, "before", policy).join(_bonuses(delivered, "after", policy), "employee_id", "full")
    before, after = (F.coalesce(F.col(f"{side}.amount"), F.lit(0).cast("decimal(10,2)")) for side in ("before", "after"))
    reason = (F.when(F.col("before").isNull(), JOINED).when(F.col("after").isNull(), LEFT)
              .when(F.col("before.eligible") & F.col("after.eligible"), SALARY)
              .when(null_safe_differs(F.col("before.transport_mode"), F.col("after.transport_mode")), MODE)
              .when(null_safe_differs(F.col("before.address"), F.col("after.address")), ADDRESS).otherwise(CHECK))
    return both.where(before != after).select(
        "employee_id", reason.alias("reason"), before.alias("bonus_before"), after.alias("bonus_after"),
        (after - before).cast("decimal(11,2)").alias("difference"))


def totals_by_reason(changes: DataFrame) -> DataFrame:
    """Employees and total difference for each reason."""
    return changes.groupBy("reason").agg(F.count("*").alias("n_employees"), F.sum("difference").alias("difference"))


# DuckDB reference SQL.
BONUS_CHANGE_REASONS_SQL = f"""WITH {VALIDATE_COMMUTES_CTE},
sides AS (
  SELECT 0 AS side, employee_id, gross_salary, transport_mode, address, geo_status FROM stored_employees
  UNION ALL
  SELECT 1, k.employee_id, CAST(round(k.gross_salary, 2) AS DECIMAL(10,2)), k.transport_mode, k.address, v.geo_status
  FROM kept k JOIN validate_commutes v USING (employee_id)
),
paid AS (
  SELECT *, coalesce(transport_mode IN ('Marche/running', 'Vélo/Trottinette/Autres') AND geo_status IN ('OK', 'N/A'),
                     false) AS eligible,
         CASE WHEN eligible AND gross_salary IS NOT NULL
              THEN CAST(round_even(CAST(gross_salary AS DOUBLE) * 0.05 * 100.0, 0) / 100.0 AS DECIMAL(10,2))
              ELSE CAST(0 AS DECIMAL(10,2)) END AS amount
  FROM sides
)
SELECT coalesce(b.employee_id, a.employee_id) AS employee_id,
       CASE WHEN b.employee_id IS NULL THEN 'joined' WHEN a.employee_id IS NULL THEN 'left'
            WHEN b.eligible AND a.eligible THEN 'salary'
            WHEN b.transport_mode IS DISTINCT FROM a.transport_mode THEN 'mode'
            WHEN b.address IS DISTINCT FROM a.address THEN 'address' ELSE 'check' END AS reason,
       coalesce(b.amount, 0) AS bonus_before, coalesce(a.amount, 0) AS bonus_after,
       coalesce(a.amount, 0) - coalesce(b.amount, 0) AS difference
FROM (FROM paid WHERE side = 0) b FULL JOIN (FROM paid WHERE side = 1) a USING (employee_id)
WHERE coalesce(b.amount, 0) <> coalesce(a.amount, 0)"""
