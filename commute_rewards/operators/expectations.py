"""Expectation suites that the caller supplies, each rule with the share of values that must pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import NumericType, StringType

RESULT_SCHEMA = "suite string, rule_no int, rule string, column_name string, success boolean, n_failing bigint"


@dataclass(frozen=True)
class Rule:
    """One expectation on a column. ``mostly`` is the share of the considered rows that must pass."""

    kind: str
    column: str
    mostly: float = 1.0
    low: object = None
    high: object = None
    values: tuple = field(default=())


def _between(c: Column, rule: Rule, is_text: bool) -> Column:
    if is_text:  # text that is no number lies in no range
        c = c.try_cast("double")
    return F.coalesce(c.between(F.lit(rule.low), F.lit(rule.high)), F.lit(False))


# How each kind of row rule tells a passing value. ``not_null`` looks at every row, the others skip NULLs.
ROW_RULES = {
    "not_null": lambda c, rule, is_text: c.isNotNull(),
    "between": _between,
    "in_set": lambda c, rule, is_text: c.isin(*rule.values),
}
UNIQUE = "unique"


def _can_run(rule: Rule, table: DataFrame) -> bool:
    """False for an unknown kind, an absent column, or a range that does not fit the column's type."""
    if rule.column not in table.columns or rule.kind not in {*ROW_RULES, UNIQUE}:
        return False
    if rule.kind == "between":
        kind = table.schema[rule.column].dataType
        numbers = all(isinstance(b, (int, float, Decimal)) for b in (rule.low, rule.high))
        return numbers if isinstance(kind, (NumericType, StringType)) else None not in (rule.low, rule.high)
    return True


def _outcomes(suite: str, rules: Sequence[Rule], table: DataFrame) -> list[DataFrame]:
    """Failing and considered rows per rule: one aggregate for all row rules, and one grouping per unique column."""
    rows, out = [], []
    for number, rule in enumerate(rules, 1):
        head = (F.lit(suite).alias("suite"), F.lit(number).alias("rule_no"))
        if not _can_run(rule, table):
            continue
        c = F.col(f"`{rule.column}`")
        if rule.kind == UNIQUE:
            sizes = table.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count("*").alias("n"))
            out.append(sizes.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n_failing"),
                                 F.coalesce(F.sum("n"), F.lit(0)).alias("n_considered"))
                       .select(*head, "n_failing", "n_considered"))
            continue
        is_text = isinstance(table.schema[rule.column].dataType, StringType)
        considered = F.lit(True) if rule.kind == "not_null" else c.isNotNull()
        rows.append(F.struct(*head, F.count_if(considered & ~ROW_RULES[rule.kind](c, rule, is_text)).alias("n_failing"),
                             F.count_if(considered).alias("n_considered")))
    if rows:
        out.append(table.agg(F.array(*rows).alias("outcomes")).select(F.inline("outcomes")))
    return out


def caller_expectations(tables: Mapping[str, DataFrame],
                        suites: Mapping[str, tuple[str, Sequence[Rule]]]) -> DataFrame:
    """Every rule of every suite with its outcome, and each suite's totals.

    ``suites`` maps a suite's name to a table name and its rules. A rule succeeds if the passing rows are at least
    ``mostly`` times the considered ones, compared in exact decimals; none considered is a success. A rule that cannot
    run fails with NULL ``n_failing`` and leaves the others alone.
    """
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame(
        [(suite, n, rule.kind, rule.column, Decimal(str(rule.mostly))) for suite, (_, rules) in suites.items()
         for n, rule in enumerate(rules, 1)],
        "suite string, rule_no int, rule string, column_name string, mostly decimal(12,10)")
    outcomes = spark.createDataFrame([], "suite string, rule_no int, n_failing bigint, n_considered bigint")
    for suite, (table, rules) in suites.items():
        for part in _outcomes(suite, rules, tables[table]):
            outcomes = outcomes.unionByName(part)
    passing = (F.col("n_considered") - F.col("n_failing")).cast("decimal(20,0)")
    success = F.coalesce(passing >= F.col("mostly") * F.col("n_considered").cast("decimal(20,0)"), F.lit(False))
    of_suite = Window.partitionBy("suite")  # holds the caller's rules, not data
    return (listed.join(outcomes, ["suite", "rule_no"], "left").withColumn("success", success)
            .select("suite", "rule_no", "rule", "column_name", "success", "n_failing",
                    F.count("*").over(of_suite).cast("int").alias("suite_total"),
                    F.count_if("success").over(of_suite).cast("int").alias("suite_passed")))


# Suites that a team can start from: HR rows as delivered, and the activity feed.
STARTER_SUITES = {
    "hr": ("hr_rows", (
        Rule("not_null", "address", 0.95),
        Rule("between", "gross_salary", 0.9, low=15_000, high=150_000),
        Rule("in_set", "contract_type", 0.95, values=("CDI", "CDD")),
        Rule("unique", "employee_id"),
        Rule("is_email", "last_name"),
    )),
    "feed": ("activities", (
        Rule("between", "distance_m", 0.99, low=0, high=100_000),
        Rule("not_null", "heart_rate"),
    )),
}

# DuckDB reference SQL of the starter suites.
CALLER_EXPECTATIONS_SQL = """
WITH ids AS (SELECT employee_id, count(*) AS n FROM hr_rows WHERE employee_id IS NOT NULL GROUP BY 1),
r(suite, rule_no, rule, column_name, mostly, n_failing, n_considered) AS (
  SELECT 'hr', 1, 'not_null', 'address', 0.95, count_if(address IS NULL), count(*) FROM hr_rows
  UNION ALL SELECT 'hr', 2, 'between', 'gross_salary', 0.9,
    count_if(gross_salary NOT BETWEEN 15000 AND 150000), count(gross_salary) FROM hr_rows
  UNION ALL SELECT 'hr', 3, 'in_set', 'contract_type', 0.95,
    count_if(contract_type NOT IN ('CDI', 'CDD')), count(contract_type) FROM hr_rows
  UNION ALL SELECT 'hr', 4, 'unique', 'employee_id', 1.0, coalesce(sum(n) FILTER (WHERE n > 1), 0), coalesce(sum(n), 0)
    FROM ids
  UNION ALL SELECT 'hr', 5, 'is_email', 'last_name', 1.0, NULL, NULL
  UNION ALL SELECT 'feed', 1, 'between', 'distance_m', 0.99,
    count_if(distance_m NOT BETWEEN 0 AND 100000), count(distance_m) FROM activities
  UNION ALL SELECT 'feed', 2, 'not_null', 'heart_rate', 1.0, NULL, NULL
),
s AS (SELECT *, coalesce(n_considered - n_failing >= mostly * n_considered, false) AS success FROM r)
SELECT suite, rule_no, rule, column_name, success, CAST(n_failing AS BIGINT) AS n_failing,
       CAST(count(*) OVER (PARTITION BY suite) AS INTEGER) AS suite_total,
       CAST(count_if(success) OVER (PARTITION BY suite) AS INTEGER) AS suite_passed FROM s"""
