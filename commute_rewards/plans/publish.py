"""Publishing: the report bundle of a run, the privacy layers and the notification outbox."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from commute_rewards.operators import kpis, ledger as ledger_ops, messages, privacy, reports
from commute_rewards.operators.alerts import failure_alerts
from commute_rewards.operators.employees import kept_employees
from commute_rewards.operators.runs import run_rows
from commute_rewards.policy import DEFAULT_POLICY, Policy
from commute_rewards.sources.store import COMPRESSION, TableStore, _FileSystem

# Report datasets in publication order.
REPORT_DATASETS = ("employee_report", "bonus_report", "wellness_report", "geo_alert_report",
                   "kpi_summary", "activity_feed", "quality_sheet", "run_history")

# Datasets each audience may read, with the only columns published for each.
LAYER_COLUMNS = {
    "kpi_by_bu": ["business_unit", "run_id", "n_employees", "n_eligible_prime", "n_eligible_wellness",
                  "total_prime_cost", "total_wellness_days"],
    "kpi_global": ["run_id", "run_date", "pipeline_version", "dq_score", "total_employees",
                   "n_eligible_prime", "n_eligible_wellness", "n_both", "total_annual_cost", "n_geo_alerts"],
    "employees_pseudo": privacy.EMPLOYEES_PSEUDO_COLUMNS,
    "rewards_pseudo": privacy.REWARDS_PSEUDO_COLUMNS,
}
AUDIENCES = {
    "managers": ("kpi_by_bu", "kpi_global"),
    "analysts": ("kpi_by_bu", "kpi_global", "employees_pseudo", "rewards_pseudo"),
}
# Columns that must never reach a published layer.
FORBIDDEN_COLUMNS = {"employee_id", "last_name", "first_name", "address", "postal_code", "birth_date",
                     "hire_date", "remark"}


class BundleExistsError(RuntimeError):
    """A report bundle with the same name already exists."""


def quality_sheet(ledger: DataFrame, run_id: str) -> DataFrame:
    """The run's stored checks as (name, value, status, weight, detail) rows, in check order."""
    d = F.from_json("details_json", ledger_ops.DETAILS_SCHEMA)
    return (ledger.where(F.col("run_id") == F.lit(run_id)).select(d.alias("d"))
            .select(F.inline(F.coalesce(F.col("d.checks"), F.array().cast(
                "array<struct<name:string,value:bigint,status:string,weight:int,detail:string>>")))))


def report_kpi_summary(employee_report: DataFrame, run_ledger: DataFrame, run_id: str,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The eleven-row summary of a run's employee report, with its stored quality figures.

    Every row of the report counts. The run's quality row is the one small
    record read on the driver.
    """
    quality = ledger_ops.fetch_quality(run_ledger, [run_id]).first()
    return kpis.kpi_summary(employee_report, quality["score"],
                            quality["ge_passed"], quality["ge_total"], run_id, policy)


def report_bundle(spark: SparkSession, out_root: str, run_id: str, hr_rows, sport_rows, activities,
                  geocode_cache, reward_history, run_ledger, policy: Policy = DEFAULT_POLICY,
                  stamp: dt.datetime | None = None, cleaned: bool = False) -> str:
    """Publish the eight report datasets of a run together, under a timestamped name.

    ``cleaned`` tells that the activities come from the activities table.

    Everything is written into a staging folder first; the employee report is
    written once and read back to derive the three reports built on it. Only
    when all eight are written is the folder renamed to its final name, so a
    reader finds either the whole bundle or none. A failure removes the
    staging folder this job created.
    """
    stamp = stamp or dt.datetime.now()
    fs = _FileSystem(spark, out_root)
    staging = f"_staging-{uuid.uuid4().hex[:12]}"
    final = f"report_{run_id}_{stamp.strftime('%Y%m%d_%H%M%S')}"
    if fs.exists(final):
        raise BundleExistsError(final)
    base = f"{out_root.rstrip('/')}/{staging}"
    try:
        t1 = reports.employee_report(hr_rows, sport_rows, geocode_cache, reward_history, run_id, policy)
        t1.write.parquet(f"{base}/employee_report", compression=COMPRESSION)
        t1 = spark.read.parquet(f"{base}/employee_report")
        datasets = {
            "bonus_report": reports.bonus_report(t1),
            "wellness_report": reports.wellness_report(t1),
            "geo_alert_report": t1.where(F.col("geo_status") == F.lit("ALERTE")).select(
                *reports.GEO_ALERT_COLUMNS).orderBy("employee_id"),
            "kpi_summary": report_kpi_summary(t1, run_ledger, run_id, policy),
            "activity_feed": reports.activity_feed(activities, cleaned),
            "quality_sheet": quality_sheet(run_ledger, run_id),
            "run_history": reports.run_history(reward_history, hr_rows),
        }
        # The seven datasets are independent: write them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=4) as pool:
            for f in [pool.submit(df.write.parquet, f"{base}/{name}", compression=COMPRESSION) for name, df in datasets.items()]:
                f.result()
        if not fs.fs.rename(fs.path(staging), fs.path(final)):
            raise RuntimeError(f"could not publish {final}")
    except Exception:
        if fs.exists(staging):
            fs.delete_own(staging)
        raise
    return f"{out_root.rstrip('/')}/{final}"


def layer_frames(hr_rows, sport_rows, activities, geocode_cache, reward_history, run_ledger,
                 policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """The four publishable datasets, restricted to their allowed columns."""
    frames = {
        "kpi_by_bu": kpis.kpi_by_bu(reward_history, hr_rows),
        "kpi_global": kpis.kpi_global(reward_history, run_ledger),
        "employees_pseudo": privacy.employees_pseudo(hr_rows, geocode_cache, policy),
        "rewards_pseudo": privacy.rewards_pseudo(reward_history, hr_rows),
    }
    out = {}
    for name, df in frames.items():
        allowed = LAYER_COLUMNS[name]
        leaked = FORBIDDEN_COLUMNS.intersection(allowed)
        if leaked:
            raise ValueError(f"{name} would publish {sorted(leaked)}")
        out[name] = df.select(*allowed)
    return out


def publish_layers(spark: SparkSession, out_root: str, hr_rows, sport_rows, activities, geocode_cache,
                   reward_history, run_ledger, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write each audience's datasets to its own location, one commit per audience.

    Each dataset is computed once, written for the analysts and then copied
    from that written version for the managers. Returns (audience, dataset,
    n_rows) for every dataset an audience may read.
    """
    frames = layer_frames(hr_rows, sport_rows, activities, geocode_cache, reward_history, run_ledger, policy)
    root = out_root.rstrip("/")
    analysts = TableStore(spark, f"{root}/analysts")
    analysts.replace_tables({n: frames[n] for n in AUDIENCES["analysts"]}, note="publish analysts")
    written = {n: analysts.read(n, frames[n].schema) for n in AUDIENCES["analysts"]}
    managers = TableStore(spark, f"{root}/managers")
    managers.replace_tables({n: written[n] for n in AUDIENCES["managers"]}, note="publish managers")
    rows = []
    for audience, names in AUDIENCES.items():
        store = analysts if audience == "analysts" else managers
        for n in names:
            rows.append((audience, n, store.read(n, frames[n].schema).count()))
    return spark.createDataFrame(rows, "audience string, dataset string, n_rows bigint")


def outbox_rows(run_id: str, reward_history, hr_rows, activities, run_ledger, run_date=None,
                policy: Policy = DEFAULT_POLICY, cleaned: bool = False) -> DataFrame:
    """One recap, then the newest activity messages; no rows when the run has no rewards."""
    names = kept_employees(hr_rows, "first_name", "last_name", "business_unit").select("employee_id", "first_name", "last_name", "business_unit")
    run_rewards = run_rows(reward_history, run_id).join(names, "employee_id")
    score = ledger_ops.fetch_quality(run_ledger, [run_id]).select("score")
    when = run_date or dt.datetime.now().replace(microsecond=0)
    recap = messages.recap_message(run_rewards, score, run_id, when, policy)
    latest = reports.latest_activities(activities, hr_rows, policy.individual_messages, cleaned)
    ranked = messages.render_activity_message(latest, policy).withColumn(
        "seq", F.row_number().over(_newest_first()))
    acts = (ranked.select(F.lit(run_id).alias("run_id"), "seq", F.lit("activity").alias("kind"),
                          "activity_id", "text", "payload")
            .join(recap.select("run_id"), "run_id", "left_semi"))
    head = recap.select("run_id", F.lit(0).alias("seq"), F.lit("recap").alias("kind"),
                        F.lit(None).cast("bigint").alias("activity_id"), "text", "payload")
    return head.unionByName(acts)


def _newest_first():
    # Applied after the top-n limit, so this single-partition window sees n rows.
    return Window.orderBy(F.desc("start_date"), F.desc("activity_id"))


def notification_outbox(spark: SparkSession, out_root: str, run_id: str, reward_history, hr_rows, activities,
                        run_ledger, run_date=None, policy: Policy = DEFAULT_POLICY, cleaned: bool = False) -> DataFrame:
    """Write a run's messages as that run's slice of the outbox and return them read back."""
    rows = outbox_rows(run_id, reward_history, hr_rows, activities, run_ledger, run_date, policy, cleaned)
    store = TableStore(spark, out_root)
    store.replace_slices("outbox", {run_id: rows}, note=f"outbox of run {run_id}")
    return store.read("outbox", rows.schema, [run_id])


# DuckDB reference SQL for the latest stored run's KPI summary and quality sheet.
_LATEST_QUALITY_SQL = f"""SELECT CAST(coalesce(q.score, 0) AS INTEGER) AS score,
       CAST(coalesce(q.ge_passed, 0) AS INTEGER) AS ge_passed, CAST(coalesce(q.ge_total, 0) AS INTEGER) AS ge_total
FROM (SELECT {reports.LATEST_RUN_SQL} AS run_id) x LEFT JOIN ({ledger_ops.LEDGER_FETCH_QUALITY_SQL}) q USING (run_id)"""

KPI_SUMMARY_SQL = f"""WITH t1 AS ({reports.EMPLOYEE_REPORT_SQL}),
a AS (SELECT count(*) AS n, count_if(eligible_prime) AS n_prime, count_if(geo_alert_prime) AS n_alert,
             count_if(eligible_wellness) AS n_well, count_if(eligible_prime AND eligible_wellness) AS n_both,
             CAST(coalesce(sum(prime_amount), 0) AS DECIMAL(20,2)) AS cost
      FROM t1),
m AS (SELECT *, CASE WHEN n_prime = 0 THEN CAST(0 AS DECIMAL(20,2))
                     ELSE CAST((CAST(cost * 100 AS HUGEINT) * 2 + n_prime) // (2 * n_prime) AS DECIMAL(20,0)) / 100
                END AS mean FROM a),
q AS ({_LATEST_QUALITY_SQL})
SELECT 1 AS ordinal, 'run' AS indicator, {reports.LATEST_RUN_SQL} AS value, CAST(NULL AS VARCHAR) AS unit
UNION ALL SELECT 2, 'rules version', '3.1.0', NULL
UNION ALL SELECT 3, 'employees in the report', CAST(n AS VARCHAR), 'people' FROM m
UNION ALL SELECT 4, 'with a commute bonus', CAST(n_prime AS VARCHAR), 'people' FROM m
UNION ALL SELECT 5, 'with wellness days', CAST(n_well AS VARCHAR), 'people' FROM m
UNION ALL SELECT 6, 'with both', CAST(n_both AS VARCHAR), 'people' FROM m
UNION ALL SELECT 7, 'refused for their distance', CAST(n_alert AS VARCHAR), 'people' FROM m
UNION ALL SELECT 8, 'bonuses in a year', CAST(cost AS VARCHAR), 'EUR' FROM m
UNION ALL SELECT 9, 'average bonus', CAST(CAST(mean AS DECIMAL(20,2)) AS VARCHAR), 'EUR' FROM m
UNION ALL SELECT 10, 'data quality', CAST(score AS VARCHAR), 'points of 100' FROM q
UNION ALL SELECT 11, 'data rules passed', ge_passed || ' of ' || ge_total, 'rules' FROM q"""

QUALITY_SHEET_SQL = f"""WITH d AS (
  SELECT CASE WHEN json_valid(details_json) THEN details_json END AS j FROM run_ledger WHERE run_id = {reports.LATEST_RUN_SQL}),
c AS (SELECT unnest(from_json(json_extract(j, '$.checks'),
        '[{{"name": "VARCHAR", "value": "BIGINT", "status": "VARCHAR", "weight": "INTEGER", "detail": "VARCHAR"}}]')) AS c
      FROM d)
SELECT c.name AS name, c.value AS value, c.status AS status, c.weight AS weight, c.detail AS detail FROM c"""


def alert_outbox(spark: SparkSession, out_root: str, run_ledger: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the alerts of all unfinished runs to an outbox of their own and return them read back."""
    alerts = failure_alerts(run_ledger, policy)
    store = TableStore(spark, out_root)
    store.replace_tables({"alerts": alerts}, note="failure alerts")
    return store.read("alerts", alerts.schema)
