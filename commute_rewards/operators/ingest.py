"""Cleaning of the decoded sources: header contract, labels, dates, keys and storage rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import blank_id, parse_typed_date, postal_code, rounded_salary
from commute_rewards.operators.common import first_row_per_key
from commute_rewards.operators.employees import SOURCE_ORDER, fix_sport_label
from commute_rewards.policy import DEFAULT_POLICY, Policy

# Canonical headers each source must carry; a missing one stops the load.
HR_HEADERS = ("employee_id", "last_name", "first_name", "birth_date", "hire_date", "address",
              "contract_type", "business_unit", "gross_salary", "transport_mode")
SPORT_HEADERS = ("employee_id", "declared_sport")

# Maximum stored text lengths of the employee, sport and activity tables.
TEXT_LIMITS = {"employee_id": 32, "last_name": 128, "first_name": 128, "contract_type": 16,
               "business_unit": 64, "transport_mode": 64}
SPORT_TEXT_LIMITS = {"employee_id": 32, "declared_sport": 64}
ACTIVITY_TEXT_LIMITS = {"employee_id": 32, "sport_type": 64}

EMPLOYEE_COLUMNS = ["employee_id", "last_name", "first_name", "birth_date", "hire_date", "address",
                    "postal_code", "contract_type", "business_unit", "gross_salary", "transport_mode"]


class MissingColumnsError(ValueError):
    """A source lacks one or more expected headers."""


def header_verdicts(columns, expected) -> list[tuple[str, str]]:
    """(column, verdict) for every expected and present header; exact, case-sensitive."""
    present = list(columns)
    rows = [(c, "ok" if c in present else "missing") for c in expected]
    rows += [(c, "extra") for c in present if c not in expected]
    return rows


def check_columns(df: DataFrame, expected, source: str) -> list[str]:
    """Raise on a missing header; return the unexpected ones, which only warrant a warning."""
    verdicts = header_verdicts(df.columns, expected)
    missing = [c for c, v in verdicts if v == "missing"]
    if missing:
        raise MissingColumnsError(f"{source}: missing columns {missing}")
    return [c for c, v in verdicts if v == "extra"]


def column_contract(hr_rows: DataFrame, sport_rows: DataFrame) -> DataFrame:
    """Header verdicts of both sources. Works on the schemas only; no data is read."""
    rows = []
    for source, df, expected in (("hr", hr_rows, HR_HEADERS), ("sport", sport_rows, SPORT_HEADERS)):
        verdicts = header_verdicts(df.columns, expected)
        blocking = any(v == "missing" for _, v in verdicts)
        rows += [(source, c, v, blocking) for c, v in verdicts]
    return hr_rows.sparkSession.createDataFrame(
        rows, "source string, column_name string, verdict string, blocking boolean")


def postal_codes(hr_rows: DataFrame) -> DataFrame:
    return hr_rows.select("source_file", "source_row", "address",
                          postal_code("address").alias("postal_code"))


def coerce_dates(hr_rows: DataFrame) -> DataFrame:
    """Typed birth and hire dates parsed, with a flag where a value could not be read."""
    b, h = parse_typed_date("birth_date"), parse_typed_date("hire_date")
    return hr_rows.select("source_file", "source_row", b.alias("birth_date"), h.alias("hire_date"),
                          (F.col("birth_date").isNotNull() & b.isNull()).alias("birth_bad"),
                          (F.col("hire_date").isNotNull() & h.isNull()).alias("hire_bad"))


def _group_id():
    """Employee ID as grouped by the HR cleaning: every blank ID is one NULL group."""
    return F.when(~blank_id("employee_id"), F.col("employee_id"))


def clean_employees(hr_rows: DataFrame) -> DataFrame:
    """Employees table from decoded HR rows; fails when an expected header is missing."""
    check_columns(hr_rows, HR_HEADERS, "hr")
    rows = hr_rows.select(*HR_HEADERS, *SOURCE_ORDER).withColumn("_gid", _group_id())
    firsts = first_row_per_key(rows, ["_gid"], SOURCE_ORDER)
    return firsts.select(
        "employee_id", "last_name", "first_name",
        parse_typed_date("birth_date").alias("birth_date"),
        parse_typed_date("hire_date").alias("hire_date"), "address",
        postal_code("address").alias("postal_code"), "contract_type", "business_unit",
        rounded_salary("gross_salary").alias("gross_salary"), "transport_mode")


def clean_sports(sport_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employee sports table: every row kept, label fix applied; fails on a missing header."""
    check_columns(sport_rows, SPORT_HEADERS, "sport")
    return sport_rows.select("employee_id", fix_sport_label("declared_sport", policy).alias("declared_sport"),
                             *SOURCE_ORDER)


def activity_rule_breaks() -> F.Column:
    """Array of the storage rules an activity row breaks (empty when valid)."""
    rules = [
        ("not_null_start_date", F.col("start_date").isNull()),
        ("not_null_end_date", F.col("end_date").isNull()),
        ("end_after_start", F.col("end_date") < F.col("start_date")),
        ("elapsed_nonnegative", F.col("elapsed_seconds") < 0),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())


def split_activities(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their broken rules)."""
    tagged = activities.withColumn("_broken", activity_rule_breaks())
    valid = tagged.where(F.size("_broken") == 0).drop("_broken")
    rejected = tagged.where(F.size("_broken") > 0).withColumnRenamed("_broken", "broken_rules")
    return valid, rejected


def first_arrival(activities: DataFrame) -> DataFrame:
    """One row per activity: its earliest delivery by ``loaded_at``.

    A grouped minimum over a struct led by ``loaded_at``; partial aggregation
    keeps re-sent copies from crossing the shuffle.
    """
    cols = activities.columns
    order = ["loaded_at"] + [c for c in cols if c not in ("activity_id", "loaded_at")]
    return first_row_per_key(activities, ["activity_id"], order).select(*cols)


def activity_ingest(activities: DataFrame) -> DataFrame:
    """Activities table: rule-breaking rows set aside, then the first arrival of each activity."""
    valid, _ = split_activities(activities)
    return first_arrival(valid)


def hr_duplicates(hr_rows: DataFrame) -> DataFrame:
    """HR IDs on more than one row, which row is kept and whether the rows disagree."""
    payload = [c for c in hr_rows.columns if c not in SOURCE_ORDER]
    rows = hr_rows.withColumn("_gid", _group_id())
    body = F.struct(*[F.col(c) for c in payload])
    first = F.struct(*[F.col(c) for c in SOURCE_ORDER])
    agg = rows.groupBy("_gid").agg(
        F.count("*").alias("n_rows"), F.min(first).alias("_first"),
        F.min(body).alias("_lo"), F.max(body).alias("_hi"))
    return agg.where(F.col("n_rows") >= 2).select(
        F.col("_gid").alias("employee_id"), "n_rows", (F.col("n_rows") - 1).alias("n_dropped"),
        F.col("_first.source_file").alias("kept_file"), F.col("_first.source_row").alias("kept_row"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differs"))


def orphan_sports(sport_rows: DataFrame, hr_rows: DataFrame) -> DataFrame:
    """Sport declarations whose exact employee ID is absent from HR."""
    hr_ids = hr_rows.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    return (sport_rows.where(F.col("employee_id").isNotNull()).select("employee_id")
            .join(hr_ids, "employee_id", "left_anti")
            .groupBy("employee_id").agg(F.count("*").alias("n_rows")))


def normalize_labels(sport_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Raw sport labels with their fixed form and row counts."""
    return (sport_rows.groupBy(F.col("declared_sport").alias("label")).agg(F.count("*").alias("n_rows"))
            .select("label", fix_sport_label("label", policy).alias("fixed_label"), "n_rows",
                    F.coalesce(F.col("label") != fix_sport_label("label", policy), F.lit(False))
                    .alias("changed")))


def _ref(file_col="source_file", row_col="source_row"):
    return F.concat_ws(":", F.col(file_col), F.col(row_col).cast("string"))


def _length_rules(limits: dict) -> list:
    return [(f"length_{c}", F.length(F.col(c)) > n) for c, n in limits.items()]


def _explode_rules(df: DataFrame, table: str, ref, rules) -> DataFrame:
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), ref.alias("row_ref"),
                     F.explode(broken).alias("rule"))


def _duplicate_flag(df: DataFrame, key: str) -> DataFrame:
    """Mark rows whose key occurs more than once, via an aggregate joined back on the key."""
    dup_keys = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    return df.join(dup_keys, key, "left").withColumn("_dup", F.coalesce(F.col("_dup"), F.lit(False)))


def storage_violations(employees: DataFrame, sports: DataFrame, activities: DataFrame) -> DataFrame:
    """Every (table, row, rule) of the given rows that storage would reject.

    Employees and sports carry ``source_file`` and ``source_row``; activities
    are referenced by ID. NULL passes every rule but the key and NOT NULL rules.
    """
    salary = F.col("gross_salary")
    emp_rules = [
        ("pk_null", F.col("employee_id").isNull()),
        ("not_null_last_name", F.col("last_name").isNull()),
        ("not_null_first_name", F.col("first_name").isNull()),
        ("salary_positive", salary <= 0),
        ("salary_precision", (F.round(salary, 2) != salary) | (salary > F.lit(99999999.99))),
    ] + _length_rules(TEXT_LIMITS)
    out = _explode_rules(employees, "employees", _ref(), emp_rules)

    emp_ids = employees.where(F.col("employee_id").isNotNull()).select(
        "employee_id", F.lit(True).alias("_known"))
    sp = _duplicate_flag(sports, "employee_id").join(emp_ids, "employee_id", "left")
    sport_rules = [
        ("pk_null", F.col("employee_id").isNull()),
        ("pk_duplicate", F.col("_dup")),
        ("fk_missing", F.col("employee_id").isNotNull() & F.col("_known").isNull()),
    ] + _length_rules(SPORT_TEXT_LIMITS)
    out = out.unionByName(_explode_rules(sp, "employee_sports", _ref(), sport_rules))

    acts = _duplicate_flag(activities, "activity_id").join(emp_ids, "employee_id", "left")
    act_rules = [
        ("pk_null", F.col("activity_id").isNull()),
        ("pk_duplicate", F.col("_dup")),
        ("fk_missing", F.col("employee_id").isNotNull() & F.col("_known").isNull()),
        ("not_null_start_date", F.col("start_date").isNull()),
        ("not_null_end_date", F.col("end_date").isNull()),
        ("elapsed_nonnegative", F.col("elapsed_seconds") < 0),
        ("end_after_start", F.col("end_date") < F.col("start_date")),
    ] + _length_rules(ACTIVITY_TEXT_LIMITS)
    return out.unionByName(_explode_rules(acts, "activities", F.col("activity_id").cast("string"), act_rules))


def constraint_violations(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Storage-rule breaks of the cleaned inputs: first HR row per exact ID (NULL as one
    group), every sport row with the label fix, every activity row."""
    employees = first_row_per_key(hr_rows, ["employee_id"], SOURCE_ORDER)
    sports = sport_rows.select("employee_id", fix_sport_label("declared_sport", policy).alias("declared_sport"),
                               *SOURCE_ORDER)
    return storage_violations(employees, sports, activities)


# DuckDB reference SQL.
POSTAL_CODE_SQL = r"""
SELECT source_file, source_row, address,
       nullif(regexp_extract(address, '(?:^|[^\pL\p{Nd}_])(\p{Nd}{5})(?:[^\pL\p{Nd}_]|$)', 1), '') AS postal_code
FROM hr_rows"""


def duck_date_sql(c: str) -> str:
    """DuckDB expression parsing a typed date the way ``parse_typed_date`` does."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


COERCE_DATES_SQL = f"""
SELECT source_file, source_row, {duck_date_sql('birth_date')} AS birth_date, {duck_date_sql('hire_date')} AS hire_date,
       birth_date IS NOT NULL AND {duck_date_sql('birth_date')} IS NULL AS birth_bad,
       hire_date IS NOT NULL AND {duck_date_sql('hire_date')} IS NULL AS hire_bad
FROM hr_rows"""

HR_DUPLICATES_SQL = """
WITH g AS (SELECT *, CASE WHEN trim(employee_id) <> '' THEN employee_id END AS gid FROM hr_rows),
firsts AS (
  SELECT gid, source_file, source_row,
         row_number() OVER (PARTITION BY gid ORDER BY source_file, source_row) AS rn FROM g
)
SELECT g.gid AS employee_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS n_dropped,
       any_value(f.source_file) AS kept_file, any_value(f.source_row) AS kept_row,
       count(DISTINCT (g.employee_id, g.last_name, g.first_name, g.birth_date, g.hire_date, g.address,
                       g.contract_type, g.business_unit, g.gross_salary, g.transport_mode, g.remark)) > 1 AS differs
FROM g JOIN firsts f ON f.gid IS NOT DISTINCT FROM g.gid AND f.rn = 1
GROUP BY g.gid HAVING count(*) >= 2"""

ORPHAN_SPORTS_SQL = """
SELECT employee_id, CAST(count(*) AS BIGINT) AS n_rows FROM sport_rows
WHERE employee_id IS NOT NULL
  AND employee_id NOT IN (SELECT employee_id FROM hr_rows WHERE employee_id IS NOT NULL)
GROUP BY 1"""

NORMALIZE_LABELS_SQL = """
SELECT declared_sport AS label, CASE WHEN declared_sport = 'Runing' THEN 'Running' ELSE declared_sport END AS fixed_label,
       CAST(count(*) AS BIGINT) AS n_rows, coalesce(declared_sport = 'Runing', false) AS changed
FROM sport_rows GROUP BY 1"""

SPORTS_INGEST_SQL = """
SELECT employee_id, CASE WHEN declared_sport = 'Runing' THEN 'Running' ELSE declared_sport END AS declared_sport,
       source_file, source_row FROM sport_rows"""

HR_INGEST_SQL = f"""
WITH g AS (
  SELECT *, row_number() OVER (PARTITION BY CASE WHEN trim(employee_id) <> '' THEN employee_id END
                               ORDER BY source_file, source_row) AS rn_
  FROM hr_rows
)
SELECT employee_id, last_name, first_name, {duck_date_sql('birth_date')} AS birth_date,
       {duck_date_sql('hire_date')} AS hire_date, address,
       nullif(regexp_extract(address, '(?:^|[^\\pL\\p{{Nd}}_])(\\p{{Nd}}{{5}})(?:[^\\pL\\p{{Nd}}_]|$)', 1), '') AS postal_code,
       contract_type, business_unit, CAST(round(gross_salary, 2) AS DECIMAL(10,2)) AS gross_salary, transport_mode
FROM g WHERE rn_ = 1"""
