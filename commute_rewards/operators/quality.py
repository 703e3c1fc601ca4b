"""Data quality: advisory expectation suites, weighted business checks and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import blank_id, parse_typed_date
from commute_rewards.operators.geo import VALIDATE_COMMUTES_CTE, validate_commutes
from commute_rewards.operators.ingest import duck_date_sql
from commute_rewards.policy import DEFAULT_POLICY, STATUS_ALERT, Policy

# The seven weighted checks, in report order: (ordinal, name, weight, detail).
CHECKS = (
    (1, "Doublons ID salarie (RH)", 20, None),
    (2, "IDs Sport sans correspondance RH", 10, None),
    (3, "Salaires invalides (null / <= 0)", 20, None),
    (4, "Modes de deplacement inconnus", 5, None),
    (5, "Dates d'embauche dans le futur", 5, None),
    (6, "Activites distance negative", 10, "Controle coherence physique"),
    (7, "Declarations geo suspectes", 5,
     "Mode de transport incoherent avec la distance domicile/entreprise"),
)
# A failed check at or above this weight is an error, below it a warning.
ERROR_WEIGHT = 15

SUITE_SCHEMA = "suite string, rule_no int, rule string, column_name string, n_failing bigint"


def _between_fails(c, lo, hi) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.between(lo, hi)


# The advisory rules: (suite, rule number, expectation, column, fact column holding its failures).
SUITE_RULES = (
    ("employees", 1, "not_null", "employee_id", "hr_id_null"),
    ("employees", 2, "unique", "employee_id", "hr_id_dup"),
    ("employees", 3, "not_null", "gross_salary", "sal_null"),
    ("employees", 4, "between", "gross_salary", "sal_range"),
    ("employees", 5, "in_set", "transport_mode", "mode_bad"),
    ("activities", 1, "unique", "activity_id", "act_id_dup"),
    ("activities", 2, "not_null", "employee_id", "emp_null"),
    ("activities", 3, "not_null", "start_date", "start_null"),
    ("activities", 4, "not_null", "end_date", "end_null"),
    ("activities", 5, "not_null", "sport_type", "sport_null"),
    ("activities", 6, "between", "elapsed_seconds", "elapsed_bad"),
    ("activities", 7, "between", "distance_m", "dist_bad"),
    ("sports", 1, "unique", "employee_id", "sp_id_dup"),
)


def people_facts(hr_rows: DataFrame, sport_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row of HR and sport failure counts, from a single grouping of both tables by employee ID.

    HR and sport rows are tagged and unioned, then grouped by the raw ID with
    map-side combining, so a repeated ID is pre-counted in every task and
    orphan sport IDs fall out of the same groups as HR duplicates.
    """
    modes = list(policy.valid_transport_modes)
    hr = hr_rows.select("employee_id", "gross_salary", "transport_mode", "hire_date", F.lit(True).alias("_hr"))
    sp = sport_rows.select("employee_id", F.lit(False).alias("_hr"))
    is_hr = F.col("_hr")
    salary, mode = F.col("gross_salary"), F.col("transport_mode")
    groups = hr.unionByName(sp, allowMissingColumns=True).groupBy("employee_id").agg(
        F.count_if(is_hr).alias("n_hr"),
        F.count_if(~is_hr).alias("n_sp"),
        F.count_if(is_hr & salary.isNull()).alias("sal_null"),
        F.count_if(is_hr & _between_fails(salary, 1, 500000)).alias("sal_range"),
        F.count_if(is_hr & mode.isNotNull() & ~mode.isin(*modes)).alias("mode_bad"),
        F.count_if(is_hr & (salary.isNull() | (salary <= 0))).alias("sal_invalid"),
        F.count_if(is_hr & ~F.coalesce(mode.isin(*modes), F.lit(False))).alias("mode_unknown"),
        F.count_if(is_hr & (parse_typed_date("hire_date") > F.lit(policy.as_of))).alias("hire_future"))
    has_id, blank = F.col("employee_id").isNotNull(), blank_id("employee_id")
    in_hr, n_hr, n_sp = F.col("n_hr") > 0, F.col("n_hr"), F.col("n_sp")
    return groups.agg(
        F.sum(F.when(~has_id, n_hr)).alias("hr_id_null"),
        F.sum(F.when(has_id & (n_hr > 1), n_hr)).alias("hr_id_dup"),
        *[F.sum(c).alias(c) for c in ("sal_null", "sal_range", "mode_bad")],
        F.sum(F.when(has_id & (n_sp > 1), n_sp)).alias("sp_id_dup"),
        # Rows beyond the first of each ID, all blank IDs counting as one ID.
        (F.coalesce(F.sum(n_hr), F.lit(0)) - F.count_if(in_hr & ~blank)
         - F.coalesce(F.max(F.when(in_hr & blank, 1)), F.lit(0))).alias("v1"),
        F.count_if(has_id & (n_sp > 0) & ~in_hr).alias("v2"),
        F.sum("sal_invalid").alias("v3"), F.sum("mode_unknown").alias("v4"), F.sum("hire_future").alias("v5"))


def activity_facts(activities: DataFrame) -> DataFrame:
    """One row of activity failure counts, from a single grouping by activity ID."""
    groups = activities.groupBy("activity_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("employee_id").isNull()).alias("emp_null"),
        F.count_if(F.col("start_date").isNull()).alias("start_null"),
        F.count_if(F.col("end_date").isNull()).alias("end_null"),
        F.count_if(F.col("sport_type").isNull()).alias("sport_null"),
        F.count_if(_between_fails("elapsed_seconds", 0, 86400)).alias("elapsed_bad"),
        F.count_if(_between_fails("distance_m", 0, 200000)).alias("dist_bad"),
        F.count_if(F.col("distance_m") < 0).alias("dist_negative"))
    return groups.agg(
        F.sum(F.when(F.col("activity_id").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("act_id_dup"),
        *[F.sum(c).alias(c) for c in ("emp_null", "start_null", "end_null", "sport_null",
                                      "elapsed_bad", "dist_bad")],
        F.sum("dist_negative").alias("v6"))


def _facts(hr_rows, sport_rows, activities, geocode_cache, policy, commutes, with_alerts=True) -> DataFrame:
    """The one-row facts of every check and rule, the three one-row aggregates side by side."""
    facts = people_facts(hr_rows, sport_rows, policy).crossJoin(activity_facts(activities))
    if with_alerts:
        geo = validate_commutes(hr_rows, geocode_cache, policy) if commutes is None else commutes
        facts = facts.crossJoin(geo.agg(F.count_if(F.col("geo_status") == F.lit(STATUS_ALERT)).alias("v7")))
    return facts


def _count(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _suite_struct(suite, no, rule, column, fact) -> F.Column:
    return F.struct(F.lit(suite).alias("suite"), F.lit(no).alias("rule_no"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"), _count(fact).alias("n_failing"))


def _check_struct(ordinal, name, weight, detail, with_success=False) -> F.Column:
    """A check row; with ``with_success`` it also carries the NULL ``success`` of a rule row."""
    value = _count(f"v{ordinal}")
    status = (F.when(value == 0, F.lit("OK"))
              .when(F.lit(weight >= ERROR_WEIGHT), F.lit("ERREUR")).otherwise(F.lit("WARNING")))
    fields = [F.lit(ordinal).cast("int").alias("ordinal"), F.lit(name).alias("name"), value.alias("value"),
              status.alias("status"), F.lit(weight).cast("int").alias("weight"),
              F.lit(detail).cast("string").alias("detail")]
    if with_success:
        fields.append(F.lit(None).cast("boolean").alias("success"))
    return F.struct(*fields)


def _rule_part_struct(fact: str) -> F.Column:
    """A rule row shaped like a check row: only ``success`` is set."""
    return F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (
        ("ordinal", "int"), ("name", "string"), ("value", "long"), ("status", "string"), ("weight", "int"),
        ("detail", "string"))], (_count(fact) == 0).alias("success"))


def expectation_suites(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per advisory rule of the employees, activities and sports suites.

    HR and sport rows are grouped once together by employee ID and activities
    once by activity ID; the row rules are counted inside those groupings and
    the uniqueness rules come from the group sizes.
    """
    facts = _facts(hr_rows, sport_rows, activities, None, policy, None, with_alerts=False)
    return (facts.select(F.inline(F.array(*[_suite_struct(*r) for r in SUITE_RULES])))
            .withColumn("success", F.col("n_failing") == 0)
            .select("suite", "rule_no", "rule", "column_name", "success", "n_failing"))


def quality_checks(hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                   geocode_cache: DataFrame, policy: Policy = DEFAULT_POLICY,
                   commutes: DataFrame | None = None) -> DataFrame:
    """The seven weighted business checks, in their fixed order.

    They reduce the same groupings as the expectation suites: duplicates are
    rows beyond the first of each ID (blank IDs as one), orphans are distinct
    sport IDs with no HR row.
    """
    facts = _facts(hr_rows, sport_rows, activities, geocode_cache, policy, commutes)
    return facts.select(F.inline(F.array(*[_check_struct(*c) for c in CHECKS]))).select(
        F.col("ordinal").cast("int").alias("ordinal"), "name", "value", "status",
        F.col("weight").cast("int").alias("weight"), "detail")


def score_report(checks: DataFrame, suites: DataFrame | None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One-row report: score, gate verdict, failed checks, suite summary and JSON details.

    Checks and suite rows are unioned and reduced by a single aggregate, so the
    two summaries need no join. Weights are counted once per failing check; the
    gate compares the unfloored score with the threshold.
    """
    c = checks.select("ordinal", "name", "value", "status", "weight", "detail",
                      F.lit(None).cast("boolean").alias("success"))
    parts = c
    if suites is not None:
        s = suites.select(*[F.lit(None).cast(t).alias(n) for n, t in (
            ("ordinal", "int"), ("name", "string"), ("value", "long"), ("status", "string"),
            ("weight", "int"), ("detail", "string"))], F.col("success"))
        parts = c.unionByName(s)
    return _score(parts, policy)


def _score(parts: DataFrame, policy: Policy) -> DataFrame:
    """Reduce check rows (``ordinal`` set) and rule rows (``success`` set) to the one-row report."""
    failed = F.col("value") > 0
    rows = F.array_sort(F.collect_list(F.when(F.col("ordinal").isNotNull(), F.struct(
        "ordinal", "name", "value", "status", "weight", "detail"))))
    agg = parts.agg(
        (F.lit(100) - F.coalesce(F.sum(F.when(failed, F.col("weight")).otherwise(0)), F.lit(0)))
        .cast("int").alias("raw_score"),
        F.count_if(failed).cast("int").alias("n_failed"),
        rows.alias("_checks"),
        F.count("success").cast("int").alias("ge_total"),
        F.count_if(F.col("success")).cast("int").alias("ge_passed"))
    checks_out = F.transform("_checks", lambda x: F.struct(
        x["name"].alias("name"), x["value"].alias("value"), x["status"].alias("status"),
        x["weight"].alias("weight"), x["detail"].alias("detail")))
    failed_names = F.transform(F.filter("_checks", lambda x: x["value"] > 0), lambda x: x["name"])
    score = F.greatest(F.col("raw_score"), F.lit(0)).cast("int")
    blocking = F.col("raw_score") < F.lit(policy.quality_threshold)
    out = agg.select(score.alias("score"), blocking.alias("blocking"), "n_failed",
                     failed_names.alias("failed_checks"), "ge_total", "ge_passed",
                     checks_out.alias("checks"))
    details = F.to_json(F.struct(
        F.col("score"), F.col("blocking"), F.col("checks"),
        F.struct(F.col("ge_total").alias("total"), F.col("ge_passed").alias("passed")).alias("ge_summary")),
        {"ignoreNullFields": "false"})
    return out.withColumn("details_json", details)


def quality_report(hr_rows, sport_rows, activities, geocode_cache,
                   policy: Policy = DEFAULT_POLICY, commutes: DataFrame | None = None) -> DataFrame:
    """Score, verdict, checks and suite summary, with each table grouped once.

    Check rows and rule rows are generated from one row of facts by a single
    ``inline``, so no aggregate is computed twice.
    """
    facts = _facts(hr_rows, sport_rows, activities, geocode_cache, policy, commutes)
    parts = [_check_struct(*c, with_success=True) for c in CHECKS] + [_rule_part_struct(r[4]) for r in SUITE_RULES]
    return _score(facts.select(F.inline(F.array(*parts))), policy)


# DuckDB reference SQL.
EXPECTATION_SUITES_SQL = """
WITH hr AS (SELECT employee_id, count(*) AS n FROM hr_rows GROUP BY 1),
act AS (SELECT activity_id, count(*) AS n FROM activities GROUP BY 1),
sp AS (SELECT employee_id, count(*) AS n FROM sport_rows GROUP BY 1),
r AS (
  SELECT 'employees' AS suite, 1 AS rule_no, 'not_null' AS rule, 'employee_id' AS column_name,
         (SELECT count(*) FROM hr_rows WHERE employee_id IS NULL) AS n_failing
  UNION ALL SELECT 'employees', 2, 'unique', 'employee_id',
         (SELECT coalesce(sum(n), 0) FROM hr WHERE employee_id IS NOT NULL AND n > 1)
  UNION ALL SELECT 'employees', 3, 'not_null', 'gross_salary',
         (SELECT count(*) FROM hr_rows WHERE gross_salary IS NULL)
  UNION ALL SELECT 'employees', 4, 'between', 'gross_salary',
         (SELECT count(*) FROM hr_rows WHERE gross_salary NOT BETWEEN 1 AND 500000)
  UNION ALL SELECT 'employees', 5, 'in_set', 'transport_mode',
         (SELECT count(*) FROM hr_rows WHERE transport_mode NOT IN
            ('Marche/running', 'Vélo/Trottinette/Autres', 'véhicule thermique/électrique', 'Transports en commun'))
  UNION ALL SELECT 'activities', 1, 'unique', 'activity_id',
         (SELECT coalesce(sum(n), 0) FROM act WHERE activity_id IS NOT NULL AND n > 1)
  UNION ALL SELECT 'activities', 2, 'not_null', 'employee_id',
         (SELECT count(*) FROM activities WHERE employee_id IS NULL)
  UNION ALL SELECT 'activities', 3, 'not_null', 'start_date',
         (SELECT count(*) FROM activities WHERE start_date IS NULL)
  UNION ALL SELECT 'activities', 4, 'not_null', 'end_date',
         (SELECT count(*) FROM activities WHERE end_date IS NULL)
  UNION ALL SELECT 'activities', 5, 'not_null', 'sport_type',
         (SELECT count(*) FROM activities WHERE sport_type IS NULL)
  UNION ALL SELECT 'activities', 6, 'between', 'elapsed_seconds',
         (SELECT count(*) FROM activities WHERE elapsed_seconds NOT BETWEEN 0 AND 86400)
  UNION ALL SELECT 'activities', 7, 'between', 'distance_m',
         (SELECT count(*) FROM activities WHERE distance_m NOT BETWEEN 0 AND 200000)
  UNION ALL SELECT 'sports', 1, 'unique', 'employee_id',
         (SELECT coalesce(sum(n), 0) FROM sp WHERE employee_id IS NOT NULL AND n > 1)
)
SELECT suite, CAST(rule_no AS INTEGER) AS rule_no, rule, column_name, n_failing = 0 AS success,
       CAST(n_failing AS BIGINT) AS n_failing FROM r"""

QUALITY_CHECKS_SQL = f"""WITH {VALIDATE_COMMUTES_CTE},
v AS (
  SELECT 1 AS ordinal, (SELECT count(*) - count(DISTINCT CASE WHEN trim(employee_id) <> '' THEN employee_id END)
                              - max(CASE WHEN trim(employee_id) <> '' THEN 0 ELSE 1 END) FROM hr_rows) AS value
  UNION ALL SELECT 2, (SELECT count(DISTINCT employee_id) FROM sport_rows WHERE employee_id IS NOT NULL
                       AND employee_id NOT IN (SELECT employee_id FROM hr_rows WHERE employee_id IS NOT NULL))
  UNION ALL SELECT 3, (SELECT count(*) FROM hr_rows WHERE gross_salary IS NULL OR gross_salary <= 0)
  UNION ALL SELECT 4, (SELECT count(*) FROM hr_rows WHERE transport_mode IS NULL OR transport_mode NOT IN
       ('Marche/running', 'Vélo/Trottinette/Autres', 'véhicule thermique/électrique', 'Transports en commun'))
  UNION ALL SELECT 5, (SELECT count(*) FROM hr_rows WHERE {duck_date_sql('hire_date')} > DATE '2026-06-01')
  UNION ALL SELECT 6, (SELECT count(*) FROM activities WHERE distance_m < 0)
  UNION ALL SELECT 7, (SELECT count(*) FROM validate_commutes WHERE geo_status = 'ALERTE')
),
meta(ordinal, name, weight, detail) AS (VALUES
  (1, 'Doublons ID salarie (RH)', 20, NULL), (2, 'IDs Sport sans correspondance RH', 10, NULL),
  (3, 'Salaires invalides (null / <= 0)', 20, NULL), (4, 'Modes de deplacement inconnus', 5, NULL),
  (5, 'Dates d''embauche dans le futur', 5, NULL), (6, 'Activites distance negative', 10, 'Controle coherence physique'),
  (7, 'Declarations geo suspectes', 5, 'Mode de transport incoherent avec la distance domicile/entreprise'))
SELECT CAST(m.ordinal AS INTEGER) AS ordinal, m.name, CAST(coalesce(v.value, 0) AS BIGINT) AS value,
       CASE WHEN coalesce(v.value, 0) = 0 THEN 'OK' WHEN m.weight >= 15 THEN 'ERREUR' ELSE 'WARNING' END AS status,
       CAST(m.weight AS INTEGER) AS weight, m.detail
FROM meta m JOIN v USING (ordinal)"""

QUALITY_REPORT_SQL = f"""WITH c AS ({QUALITY_CHECKS_SQL}), s AS ({EXPECTATION_SUITES_SQL})
SELECT CAST(greatest(100 - coalesce(sum(CASE WHEN value > 0 THEN weight ELSE 0 END), 0), 0) AS INTEGER) AS score,
       100 - coalesce(sum(CASE WHEN value > 0 THEN weight ELSE 0 END), 0) < 80 AS blocking,
       CAST(count_if(value > 0) AS INTEGER) AS n_failed,
       coalesce(list(name ORDER BY ordinal) FILTER (WHERE value > 0), []) AS failed_checks,
       (SELECT CAST(count(*) AS INTEGER) FROM s) AS ge_total,
       (SELECT CAST(count_if(success) AS INTEGER) FROM s) AS ge_passed
FROM c"""
