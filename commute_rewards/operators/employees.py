"""The employee population and the sport each employee declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import blank_id, rounded_salary
from commute_rewards.operators.common import first_row_per_key
from commute_rewards.policy import DEFAULT_POLICY, Policy

SOURCE_ORDER = ("source_file", "source_row")


def kept_employees(hr_rows: DataFrame, *columns: str) -> DataFrame:
    """First HR row of every non-blank employee ID, in source order.

    Later rows of a repeated ID are dropped, so a salary change typed on a
    second row has no effect; that is how the HR workbook is meant to be read.
    Name the columns needed: the first row is picked through a struct, which
    hides the other columns from scan pruning, so only those are read. Stored employees, which have no source order, are
    unique already and pass with all their columns.
    """
    rows = hr_rows.where(~blank_id("employee_id"))
    if not set(SOURCE_ORDER) <= set(hr_rows.columns):
        return rows
    if columns:
        rows = rows.select("employee_id", *[c for c in columns if c != "employee_id"], *SOURCE_ORDER)
    return first_row_per_key(rows, ["employee_id"], SOURCE_ORDER)


# Columns of the kept HR row that the reward and commute steps read.
REWARD_COLUMNS = ("gross_salary", "transport_mode", "business_unit", "address")


def fix_sport_label(declared_sport, policy: Policy = DEFAULT_POLICY):
    """Whole-value, case-sensitive label fixes (``Runing`` becomes ``Running``)."""
    c = F.col(declared_sport) if isinstance(declared_sport, str) else declared_sport
    out = c
    for wrong, right in policy.sport_label_fixes.items():
        out = F.when(c == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def first_sport_per_employee(sport_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The first sport row of every employee ID, with the label fix applied."""
    firsts = first_row_per_key(
        sport_rows.where(F.col("employee_id").isNotNull())
        .select("employee_id", "declared_sport", *SOURCE_ORDER),
        ["employee_id"], SOURCE_ORDER)
    return firsts.select("employee_id", fix_sport_label("declared_sport", policy).alias("declared_sport"))


def employees_with_sport(hr_rows: DataFrame, sport_rows: DataFrame,
                         policy: Policy = DEFAULT_POLICY, employees: DataFrame | None = None,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Every employee with the sport they declared first, or NULL.

    ``extra`` names further columns of ``employees`` to carry through.
    """
    emp = (kept_employees(hr_rows, "gross_salary", "transport_mode", "business_unit")
           if employees is None else employees).select(
        "employee_id", rounded_salary("gross_salary").alias("gross_salary"),
        "transport_mode", "business_unit", *extra)
    sports = first_sport_per_employee(sport_rows, policy)
    return emp.join(sports, "employee_id", "left").select(
        "employee_id", "gross_salary", "transport_mode", "business_unit", "declared_sport", *extra)


# DuckDB reference SQL over the source tables registered as views.
KEPT_EMPLOYEES_SQL = """
kept AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY source_file, source_row) AS rn_
    FROM hr_rows WHERE employee_id IS NOT NULL AND trim(employee_id) <> ''
  ) WHERE rn_ = 1
)"""

FIRST_SPORT_SQL = """
first_sport AS (
  SELECT employee_id,
         CASE WHEN declared_sport = 'Runing' THEN 'Running' ELSE declared_sport END AS declared_sport
  FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY source_file, source_row) AS rn_
    FROM sport_rows WHERE employee_id IS NOT NULL
  ) WHERE rn_ = 1
)"""

EMPLOYEES_WITH_SPORT_CTE = f"""{KEPT_EMPLOYEES_SQL},
{FIRST_SPORT_SQL},
employees_with_sport AS (
  SELECT k.employee_id, CAST(round(k.gross_salary, 2) AS DECIMAL(10,2)) AS gross_salary,
         k.transport_mode, k.business_unit, s.declared_sport
  FROM kept k LEFT JOIN first_sport s USING (employee_id)
)"""

EMPLOYEES_WITH_SPORT_SQL = f"WITH {EMPLOYEES_WITH_SPORT_CTE} SELECT * FROM employees_with_sport"
