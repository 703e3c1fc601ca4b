"""Run ledger: quality records, finished runs, finalisation, stalled runs and retention.

These functions return the whole ledger after a change; the jobs in
``commute_rewards.plans`` write it back atomically.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from commute_rewards.operators.kpis import run_kpi_columns
from commute_rewards.policy import DEFAULT_POLICY, Policy
from commute_rewards.schemas import RUN_LEDGER

LEDGER_COLUMNS = [f.name for f in RUN_LEDGER.fields]
STATUS_DQ_CHECKED = "DQ_CHECKED"
STATUS_SUCCESS = "SUCCESS"

# Fields read back from the JSON details; other layouts simply leave them NULL.
DETAILS_SCHEMA = ("struct<score:int,blocking:boolean,"
                  "checks:array<struct<name:string,value:bigint,status:string,weight:int,detail:string>>,"
                  "ge_summary:struct<total:int,passed:int>>")


class RunAlreadyRecordedError(ValueError):
    """A run ID is already present in the ledger."""


def upsert_quality(ledger: DataFrame, report: DataFrame, run_id: str, run_date: dt.datetime,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Insert the run as ``DQ_CHECKED`` with its score and details, or update only those fields.

    ``report`` is the one-row quality report. A full outer join on ``run_id``
    chooses each column: other runs pass through unchanged.
    """
    new = report.select(F.lit(run_id).alias("run_id"),
                        F.lit(run_date).cast("timestamp_ntz").alias("new_run_date"),
                        F.lit(policy.pipeline_version).alias("new_version"),
                        F.col("score").cast("int").alias("new_score"),
                        F.col("details_json").alias("new_details"), F.lit(True).alias("_new"))
    j = ledger.join(new, "run_id", "full_outer")
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    pick = lambda new_col, old: F.when(is_new, F.col(new_col)).otherwise(F.col(old))
    return j.select(
        "run_id",
        F.coalesce(F.col("run_date"), F.col("new_run_date")).alias("run_date"),
        F.coalesce(F.col("pipeline_version"), F.col("new_version")).alias("pipeline_version"),
        F.when(is_new, F.lit(STATUS_DQ_CHECKED)).otherwise(F.col("status")).alias("status"),
        pick("new_score", "dq_score").alias("dq_score"),
        *[F.col(c) for c in ("n_employees", "n_prime", "n_wellness", "total_cost_eur", "n_geo_alerts",
                             "duration_seconds")],
        pick("new_details", "details_json").alias("details_json"))


def fetch_quality(ledger: DataFrame, run_ids: list[str] | None = None) -> DataFrame:
    """Stored score, suite summary and check counts per requested run, with defaults.

    Unparsable or missing details count as an empty object; a run absent from
    the ledger gives zeros.
    """
    if run_ids is None:
        wanted = ledger.select("run_id")
    else:
        wanted = ledger.sparkSession.createDataFrame([(r,) for r in run_ids], "run_id string")
    d = F.from_json(F.col("details_json"), DETAILS_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = ledger.select("run_id", "dq_score", d.alias("d"))
    j = wanted.join(parsed, "run_id", "left")
    checks = F.col("d.checks")
    return j.select(
        "run_id",
        F.coalesce(F.col("dq_score"), F.lit(0)).cast("int").alias("score"),
        F.coalesce(F.col("d.ge_summary.total"), F.lit(0)).cast("int").alias("ge_total"),
        F.coalesce(F.col("d.ge_summary.passed"), F.lit(0)).cast("int").alias("ge_passed"),
        F.when(checks.isNull(), F.lit(0)).otherwise(F.size(checks)).cast("int").alias("n_checks"),
        F.when(checks.isNull(), F.lit(0)).otherwise(F.size(F.filter(
            checks, lambda x: ~F.coalesce(x["status"] == F.lit("OK"), F.lit(False))))).cast("int")
        .alias("n_checks_failed"),
    )


def ensure_new_run(ledger: DataFrame, run_id: str) -> None:
    """Raise when the ledger already holds the run; reads only that key."""
    if ledger.where(F.col("run_id") == F.lit(run_id)).limit(1).count() > 0:
        raise RunAlreadyRecordedError(f"run {run_id!r} is already recorded")


def record_run(ledger: DataFrame, rewards: DataFrame, report: DataFrame, run_id: str,
               run_date: dt.datetime, status: str = STATUS_SUCCESS, duration_seconds: float = 0.0,
               policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """The ledger plus one finished run, and the run's JSON audit record.

    Raises ``RunAlreadyRecordedError`` before anything is computed when the run
    is already in the ledger.
    """
    ensure_new_run(ledger, run_id)
    kpis = rewards.agg(*run_kpi_columns())
    facts = kpis.unionByName(report.select("score", "details_json"), allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("n_employees", "n_prime", "n_wellness", "cost_eur", "n_alerts",
                                      "score", "details_json")])
    row = facts.select(
        F.lit(run_id).alias("run_id"), F.lit(run_date).cast("timestamp_ntz").alias("run_date"),
        F.lit(policy.pipeline_version).alias("pipeline_version"), F.lit(status).alias("status"),
        F.col("score").cast("int").alias("dq_score"),
        F.col("n_employees").cast("int").alias("n_employees"), F.col("n_prime").cast("int").alias("n_prime"),
        F.col("n_wellness").cast("int").alias("n_wellness"),
        F.col("cost_eur").cast("decimal(12,2)").alias("total_cost_eur"),
        F.col("n_alerts").cast("int").alias("n_geo_alerts"),
        F.lit(duration_seconds).cast("decimal(8,2)").alias("duration_seconds"),
        "details_json")
    return ledger.unionByName(row), audit_record(row)


def audit_record(ledger_rows: DataFrame) -> DataFrame:
    """The JSON audit record of ledger rows: identity, figures grouped as KPIs, parsed details.

    Built from stored ledger rows, an audit written after the ledger commit
    does not recompute the run.
    """
    return ledger_rows.select(
        "run_id", "run_date", "pipeline_version", "status", "dq_score", "duration_seconds",
        F.struct("n_employees", "n_prime", "n_wellness", "total_cost_eur", "n_geo_alerts").alias("kpis"),
        F.from_json("details_json", DETAILS_SCHEMA).alias("details"))


def finalize_runs(ledger: DataFrame, reward_history: DataFrame, run_ids: list[str] | None = None,
                  duration_seconds: float = 0.0) -> DataFrame:
    """Mark runs successful with figures from their stored rewards.

    By default every ``DQ_CHECKED`` run that has stored rewards. A run without
    a ledger row or without rewards is left as it is, so finalising twice gives
    the same ledger.
    """
    if run_ids is None:
        chosen = ledger.where(F.col("status") == F.lit(STATUS_DQ_CHECKED)).select("run_id")
    else:
        chosen = ledger.sparkSession.createDataFrame([(r,) for r in run_ids], "run_id string")
    kpis = reward_history.join(chosen, "run_id", "left_semi").groupBy("run_id").agg(*run_kpi_columns())
    kpis = kpis.select("run_id", *[F.col(c).alias(f"_k_{c}") for c in kpis.columns if c != "run_id"],
                       F.lit(True).alias("_fin"))
    j = ledger.join(kpis, "run_id", "left")
    fin = F.coalesce(F.col("_fin"), F.lit(False))
    pick = lambda new, old, t: F.when(fin, F.col(f"_k_{new}").cast(t)).otherwise(F.col(old)).alias(old)
    return j.select(
        "run_id", "run_date", "pipeline_version",
        F.when(fin, F.lit(STATUS_SUCCESS)).otherwise(F.col("status")).alias("status"), "dq_score",
        pick("n_employees", "n_employees", "int"), pick("n_prime", "n_prime", "int"),
        pick("n_wellness", "n_wellness", "int"), pick("cost_eur", "total_cost_eur", "decimal(12,2)"),
        pick("n_alerts", "n_geo_alerts", "int"),
        F.when(fin, F.lit(duration_seconds).cast("decimal(8,2)")).otherwise(F.col("duration_seconds"))
        .alias("duration_seconds"),
        "details_json")


def stalled_runs(ledger: DataFrame, reward_history: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Runs that did not finish, with whether the gate blocked them and whether rewards exist."""
    stored = reward_history.select("run_id").distinct().withColumn("has_rewards", F.lit(True))
    open_runs = ledger.where(~F.coalesce(F.col("status") == F.lit(STATUS_SUCCESS), F.lit(False)))
    reason = (F.when(F.col("dq_score").isNull(), F.lit("unknown"))
              .when(F.col("dq_score") < policy.quality_threshold, F.lit("blocked"))
              .otherwise(F.lit("stopped")))
    return open_runs.join(stored, "run_id", "left").select(
        "run_id", "run_date", "status", "dq_score",
        F.coalesce(F.col("has_rewards"), F.lit(False)).alias("has_rewards"), reason.alias("reason"))


def retention_cutoff(as_of: dt.datetime, years: int) -> dt.datetime:
    """``as_of`` minus whole calendar years (29 February falls back to the 28th)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def retain_runs(ledger: DataFrame, as_of: dt.datetime = dt.datetime(2026, 6, 1), years: int = 3) -> DataFrame:
    """Ledger rows whose run date is on or after the retention cutoff."""
    return ledger.where(F.col("run_date") >= F.lit(retention_cutoff(as_of, years)))


# DuckDB reference SQL.
STALLED_RUNS_SQL = """
SELECT l.run_id, l.run_date, l.status, l.dq_score,
       l.run_id IN (SELECT run_id FROM reward_history) AS has_rewards,
       CASE WHEN l.dq_score IS NULL THEN 'unknown' WHEN l.dq_score < 80 THEN 'blocked' ELSE 'stopped' END AS reason
FROM run_ledger l WHERE l.status IS DISTINCT FROM 'SUCCESS'"""

LEDGER_RETENTION_SQL = """
SELECT run_id, run_date, pipeline_version, status, dq_score FROM run_ledger
WHERE run_date >= TIMESTAMP '2023-06-01 00:00:00'"""

LEDGER_FETCH_QUALITY_SQL = """
WITH p AS (SELECT run_id, dq_score, CASE WHEN json_valid(details_json) THEN details_json END AS d FROM run_ledger)
SELECT run_id, CAST(coalesce(dq_score, 0) AS INTEGER) AS score,
       CAST(coalesce(json_extract(d, '$.ge_summary.total'), 0) AS INTEGER) AS ge_total,
       CAST(coalesce(json_extract(d, '$.ge_summary.passed'), 0) AS INTEGER) AS ge_passed,
       CAST(coalesce(json_array_length(d, '$.checks'), 0) AS INTEGER) AS n_checks,
       CAST(coalesce(len(list_filter(CAST(json_extract_string(d, '$.checks[*].status') AS VARCHAR[]),
                                     lambda x: x IS DISTINCT FROM 'OK')), 0) AS INTEGER) AS n_checks_failed
FROM p"""
