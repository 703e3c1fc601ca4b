"""What a new HR source changes in the stored employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.operators.common import null_safe_differs
from commute_rewards.operators.geo import VALIDATE_COMMUTES_CTE, commute_checks
from commute_rewards.policy import DEFAULT_POLICY, Policy

JOINED, LEFT, CHANGED, UNCHANGED = "joined", "left", "changed", "unchanged"
COMPARED = ("address", "gross_salary", "transport_mode")
CHECK = ("distance_km", "geo_status", "geo_reason")
CHANGE_COLUMNS = ["employee_id", "change", *COMPARED, *CHECK]


def employee_changes(stored: DataFrame, employees: DataFrame) -> DataFrame:
    """Every stored or new employee with what changed, and whether their commute needs a new check.

    Columns come from the new employees, the commute check and ``loaded_at`` from the stored ones. The check is due
    for joiners, for a new address or mode, and where none was ever stored.
    """
    old = stored.select("employee_id", *[F.col(c).alias(f"_old_{c}") for c in COMPARED], *CHECK, "loaded_at",
                        F.lit(True).alias("_stored"))
    rows = employees.withColumn("_new", F.lit(True)).join(old, "employee_id", "full_outer")
    differs = {c: null_safe_differs(F.col(c), F.col(f"_old_{c}")) for c in COMPARED}
    change = (F.when(F.col("_new").isNull(), F.lit(LEFT)).when(F.col("_stored").isNull(), F.lit(JOINED))
              .when(differs["address"] | differs["gross_salary"] | differs["transport_mode"], F.lit(CHANGED))
              .otherwise(F.lit(UNCHANGED)))
    due = F.col("_new").isNotNull() & (F.col("_stored").isNull() | differs["address"] | differs["transport_mode"]
                                       | F.col("geo_status").isNull())
    return rows.select(*employees.columns, *CHECK, "loaded_at", change.alias("change"), due.alias("check_due"))


def checked_changes(changes: DataFrame, geocode_cache: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The changes with new commute checks where they are due; leavers lose theirs.

    Only the employees due for a check meet the geocode cache. ``changes`` is read twice, so pass stored rows.
    """
    due = commute_checks(changes.where("check_due").drop(*CHECK), geocode_cache, policy)
    kept = changes.where("NOT check_due")
    for c in CHECK:
        kept = kept.withColumn(c, F.when(F.col("change") != F.lit(LEFT), F.col(c)))
    return due.unionByName(kept)


# DuckDB reference SQL.
INCREMENTAL_HR_REFRESH_SQL = f"""WITH {VALIDATE_COMMUTES_CTE},
fresh AS (
  SELECT k.employee_id, k.address, CAST(round(k.gross_salary, 2) AS DECIMAL(10,2)) AS gross_salary,
         k.transport_mode, v.distance_km, v.geo_status, v.geo_reason
  FROM kept k JOIN validate_commutes v USING (employee_id)
),
j AS (
  SELECT coalesce(f.employee_id, s.employee_id) AS employee_id,
    CASE WHEN f.employee_id IS NULL THEN 'left' WHEN s.employee_id IS NULL THEN 'joined'
         WHEN (f.address, f.gross_salary, f.transport_mode)
              IS DISTINCT FROM (s.address, s.gross_salary, s.transport_mode) THEN 'changed'
         ELSE 'unchanged' END AS change,
    f.address, f.gross_salary, f.transport_mode,
    s.employee_id IS NULL OR f.address IS DISTINCT FROM s.address OR s.geo_status IS NULL
      OR f.transport_mode IS DISTINCT FROM s.transport_mode AS due,
    f.distance_km AS d1, f.geo_status AS s1, f.geo_reason AS r1, s.distance_km AS d0, s.geo_status AS s0, s.geo_reason AS r0
  FROM fresh f FULL JOIN stored_employees s ON f.employee_id = s.employee_id
)
SELECT employee_id, change, address, gross_salary, transport_mode,
       CASE WHEN change = 'left' THEN NULL WHEN due THEN d1 ELSE d0 END AS distance_km,
       CASE WHEN change = 'left' THEN NULL WHEN due THEN s1 ELSE s0 END AS geo_status,
       CASE WHEN change = 'left' THEN NULL WHEN due THEN r1 ELSE r0 END AS geo_reason
FROM j"""
