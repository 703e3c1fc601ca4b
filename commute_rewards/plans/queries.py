"""Ready-to-run queries over a folder of source tables, one function per query.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Queries whose work is a write (ingest, snapshots, ledger
updates, publishing) run the job into a new folder under the shared checkpoint
folder and return what was written, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession, functions as F

from commute_rewards.operators import (
    employees as emp_ops, erasure, geo, ingest, ledger as ledger_ops, privacy,
    quality, reports, rewards,
)
from commute_rewards.operators.employees import kept_employees
from commute_rewards.operators.runs import latest_run_id, run_rows
from commute_rewards.operators.expectations import STARTER_SUITES, caller_expectations as run_suites
from commute_rewards.operators.refresh import CHANGE_COLUMNS
from commute_rewards.operators.rule_changes import rehash_unchanged_runs as changed_rewards
from commute_rewards.operators.sessions import wellness_overlap_audit as overlap_audit
from commute_rewards.operators.wellness_dates import (
    late_activity_claims as late_claims, wellness_periods as periods_with_wellness,
)
from commute_rewards.plans import delivery, gated, jobs, publish, reviews, upkeep
from commute_rewards.plans.warehouse import (
    ACTIVITY_FEED, EMPLOYEES, GEOCODE_CACHE, HR_ROWS, LEDGER, REWARDS, SEEDED_TABLES, SPORT_ROWS, Warehouse, seed_warehouse,
)
from commute_rewards.policy import DEFAULT_POLICY
from commute_rewards.session import scratch_folder
from commute_rewards.sources.tables import Sources

# Fixed run identity used when a query records or stores a new run.
NEW_RUN_ID = "20260601020000"
NEW_RUN_DATE = dt.datetime(2026, 6, 1, 2, 0, 0)


def _src(spark: SparkSession, sf_dir: str) -> Sources:
    return Sources(spark, sf_dir)


def _warehouse(spark: SparkSession, sf_dir: str, name: str, tables=SEEDED_TABLES) -> Warehouse:
    """A fresh store under the checkpoint folder, seeded with the tables the job reads."""
    return seed_warehouse(spark, sf_dir, scratch_folder(spark, name), tables)


# -- commute validation -----------------------------------------------------
def validate_commutes(spark, sf_dir):
    """Validate every commute and store it on the stored employees; returns the stored checks."""
    wh = Warehouse(spark, scratch_folder(spark, "validate_commutes"))
    s = _src(spark, sf_dir)
    jobs.hr_ingest_job(wh, s.hr_rows)
    checks, _ = jobs.validate_commutes_job(wh, s.hr_rows, s.geocode_cache)
    return checks


def geocode_cache_misses(spark, sf_dir):
    s = _src(spark, sf_dir)
    return geo.geocode_cache_misses(s.hr_rows, s.geocode_cache)


def geocode_lookup(spark, sf_dir):
    s = _src(spark, sf_dir)
    return geo.geocode_lookup(kept_employees(s.hr_rows, "address"), s.geocode_cache).select(
        "employee_id", "lookup_address", "cached", "lat", "lon")


def haversine_distance(spark, sf_dir):
    return geo.haversine_distances(_src(spark, sf_dir).geocode_cache)


def commute_status(spark, sf_dir):
    s = _src(spark, sf_dir)
    return geo.commute_status_counts(s.hr_rows, s.geocode_cache)


def geocode_cache_fill(spark, sf_dir):
    """Fill the google cache from the addresses another provider already resolved."""
    wh = _warehouse(spark, sf_dir, "geocode_cache_fill", {GEOCODE_CACHE, HR_ROWS})
    cache = wh.geocode_cache()
    gazetteer = cache.where(F.col("provider") != F.lit(DEFAULT_POLICY.provider)).select(
        "address", "lat", "lon")
    jobs.geocode_cache_fill(wh, wh.hr_rows(), gazetteer=gazetteer)
    return wh.geocode_cache().join(cache.select("cache_key"), "cache_key", "left_anti")


# -- quality ------------------------------------------------------------------
def quality_checks(spark, sf_dir):
    s = _src(spark, sf_dir)
    return quality.quality_checks(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)


def quality_report(spark, sf_dir):
    """Score the sources and record the report in the run ledger; returns the stored report."""
    wh = _warehouse(spark, sf_dir, "quality_report", {LEDGER})
    s = _src(spark, sf_dir)
    report = quality.quality_report(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)
    return jobs.record_quality(wh, report, NEW_RUN_ID, NEW_RUN_DATE).select(
        "score", "blocking", "n_failed", "failed_checks", "ge_total", "ge_passed")


def expectation_suites(spark, sf_dir):
    s = _src(spark, sf_dir)
    return quality.expectation_suites(s.hr_rows, s.sport_rows, s.activities)


def ledger_upsert_quality(spark, sf_dir):
    wh = _warehouse(spark, sf_dir, "ledger_upsert_quality", {LEDGER})
    s = _src(spark, sf_dir)
    report = quality.quality_report(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)
    return jobs.replace_ledger(wh, ledger_ops.upsert_quality(wh.ledger(), report, NEW_RUN_ID, NEW_RUN_DATE),
                               note="quality upsert")


def ledger_fetch_quality(spark, sf_dir):
    return ledger_ops.fetch_quality(_src(spark, sf_dir).run_ledger)


# -- cleaning -----------------------------------------------------------------
def hr_ingest(spark, sf_dir):
    wh = Warehouse(spark, scratch_folder(spark, "hr_ingest"))
    jobs.hr_ingest_job(wh, _src(spark, sf_dir).delivered_hr_rows)
    return wh.employees().select(*ingest.EMPLOYEE_COLUMNS)


def sports_ingest(spark, sf_dir):
    wh = Warehouse(spark, scratch_folder(spark, "sports_ingest"))
    jobs.sports_ingest_job(wh, _src(spark, sf_dir).delivered_sport_rows)
    return wh.sports().select("employee_id", "declared_sport", "source_file", "source_row")


def activity_ingest(spark, sf_dir):
    wh = Warehouse(spark, scratch_folder(spark, "activity_ingest"))
    jobs.activity_ingest_job(wh, _src(spark, sf_dir).activities)
    return wh.activities()


def full_refresh(spark, sf_dir):
    """Rows written per table, or, when storage rules are broken, what blocked the refresh."""
    wh = Warehouse(spark, scratch_folder(spark, "full_refresh"))
    s = _src(spark, sf_dir)
    try:
        written = jobs.full_refresh(wh, s.delivered_hr_rows, s.delivered_sport_rows, s.activities)
        return written.select("table_name", F.lit("written").alias("outcome"), F.lit(None).cast("string")
                              .alias("rule"), F.col("rows_written").alias("n_rows"))
    except jobs.StorageRulesError as err:
        return spark.createDataFrame([(t, "refused", r, n) for t, r, n in err.violations],
                                     "table_name string, outcome string, rule string, n_rows bigint")


def constraint_violations(spark, sf_dir):
    s = _src(spark, sf_dir)
    return ingest.constraint_violations(s.hr_rows, s.sport_rows, s.activities)


def column_contract(spark, sf_dir):
    s = _src(spark, sf_dir)
    return ingest.column_contract(s.delivered_hr_rows, s.delivered_sport_rows)


def postal_code(spark, sf_dir):
    return ingest.postal_codes(_src(spark, sf_dir).hr_rows)


def coerce_dates(spark, sf_dir):
    return ingest.coerce_dates(_src(spark, sf_dir).hr_rows)


def hr_duplicates(spark, sf_dir):
    return ingest.hr_duplicates(_src(spark, sf_dir).hr_rows)


def orphan_sports(spark, sf_dir):
    s = _src(spark, sf_dir)
    return ingest.orphan_sports(s.sport_rows, s.hr_rows)


def normalize_labels(spark, sf_dir):
    return ingest.normalize_labels(_src(spark, sf_dir).sport_rows)


def bonus_rate_scenarios(spark, sf_dir):
    s = _src(spark, sf_dir)
    return rewards.bonus_rate_scenarios(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)


def current_kpi_by_bu(spark, sf_dir):
    s = _src(spark, sf_dir)
    return rewards.current_kpi_by_bu(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)


# -- privacy ------------------------------------------------------------------
def employees_pseudo(spark, sf_dir):
    s = _src(spark, sf_dir)
    return privacy.employees_pseudo(s.hr_rows, s.geocode_cache)


def rewards_pseudo(spark, sf_dir):
    s = _src(spark, sf_dir)
    return privacy.rewards_pseudo(s.reward_history, s.hr_rows)


def publish_layers(spark, sf_dir):
    s = _src(spark, sf_dir)
    return publish.publish_layers(spark, scratch_folder(spark, "publish_layers"), s.hr_rows, s.sport_rows,
                                  s.activities, s.geocode_cache, s.reward_history, s.run_ledger)


def personal_data_export(spark, sf_dir, employee_id: str = "E00000042"):
    """Write the export as one JSON-lines file and return its records read back."""
    s = _src(spark, sf_dir)
    out = scratch_folder(spark, "personal_data_export")
    export = erasure.personal_data_export(s.hr_rows, s.sport_rows, s.activities, s.reward_history, employee_id)
    export.repartition(1).write.json(out)
    return spark.read.schema(export.schema).json(out)


# -- ledger -------------------------------------------------------------------
def ledger_record_run(spark, sf_dir):
    wh = _warehouse(spark, sf_dir, "ledger_record_run", {LEDGER})
    s = _src(spark, sf_dir)
    run = rewards.compute_rewards(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, NEW_RUN_ID,
                                  created_at=NEW_RUN_DATE)
    report = quality.quality_report(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)
    new_ledger, _ = ledger_ops.record_run(wh.ledger(), run, report, NEW_RUN_ID, NEW_RUN_DATE)
    out = jobs.replace_ledger(wh, new_ledger, note="record run")
    audit = ledger_ops.audit_record(out.where(F.col("run_id") == F.lit(NEW_RUN_ID)))
    audit.repartition(1).write.json(f"{wh.store.root}/audit/{NEW_RUN_ID}")
    return out


def ledger_finalize(spark, sf_dir):
    wh = _warehouse(spark, sf_dir, "ledger_finalize", {LEDGER, REWARDS})
    return jobs.replace_ledger(wh, ledger_ops.finalize_runs(wh.ledger(), wh.rewards()), note="finalize")


def stalled_runs(spark, sf_dir):
    s = _src(spark, sf_dir)
    return ledger_ops.stalled_runs(s.run_ledger, s.reward_history)


def ledger_retention(spark, sf_dir):
    wh = _warehouse(spark, sf_dir, "ledger_retention", {LEDGER})
    kept = jobs.replace_ledger(wh, ledger_ops.retain_runs(wh.ledger()), note="retention")
    return kept.select("run_id", "run_date", "pipeline_version", "status", "dq_score")


# -- reports ------------------------------------------------------------------
def _employee_report(spark, sf_dir, sort=True):
    s = _src(spark, sf_dir)
    return reports.employee_report(s.hr_rows, s.sport_rows, s.geocode_cache, s.reward_history, sort=sort)


def employee_report(spark, sf_dir):
    return _employee_report(spark, sf_dir)


def bonus_report(spark, sf_dir):
    return reports.bonus_report(_employee_report(spark, sf_dir, sort=False))


def wellness_report(spark, sf_dir):
    return reports.wellness_report(_employee_report(spark, sf_dir, sort=False))


def geo_alert_report(spark, sf_dir):
    s = _src(spark, sf_dir)
    return reports.geo_alert_report(s.hr_rows, s.geocode_cache)


def activity_feed(spark, sf_dir):
    return reports.activity_feed(_src(spark, sf_dir).activities)


def run_history(spark, sf_dir):
    s = _src(spark, sf_dir)
    return reports.run_history(s.reward_history, s.hr_rows)


def latest_activities(spark, sf_dir):
    s = _src(spark, sf_dir)
    return reports.latest_activities(s.activities, s.hr_rows)


def run_scan(spark, sf_dir):
    return reports.run_scan(_src(spark, sf_dir).reward_history)


def run_rewards_named(spark, sf_dir):
    s = _src(spark, sf_dir)
    return reports.run_rewards_named(s.reward_history, s.hr_rows)


def report_bundle(spark, sf_dir):
    """Publish the latest run's bundle; returns each dataset's row count read back."""
    s = _src(spark, sf_dir)
    run_id = latest_run_id(s.reward_history)
    path = publish.report_bundle(spark, scratch_folder(spark, "report_bundle"), run_id, s.hr_rows,
                                 s.sport_rows, s.activities, s.geocode_cache, s.reward_history, s.run_ledger)
    rows = [(i + 1, name, spark.read.parquet(f"{path}/{name}").count())
            for i, name in enumerate(publish.REPORT_DATASETS)]
    return spark.createDataFrame(rows, "ordinal int, dataset string, n_rows bigint")


def kpi_summary(spark, sf_dir):
    """The eleven-row KPI summary of the latest stored run, as its report bundle holds it."""
    s = _src(spark, sf_dir)
    run_id = latest_run_id(s.reward_history)
    report = reports.employee_report(s.hr_rows, s.sport_rows, s.geocode_cache, s.reward_history, run_id,
                                     sort=False)
    return publish.report_kpi_summary(report, s.run_ledger, run_id)


def quality_sheet(spark, sf_dir):
    """The seven stored checks of the latest run's quality report, in check order."""
    s = _src(spark, sf_dir)
    return publish.quality_sheet(s.run_ledger, latest_run_id(s.reward_history))


def notification_outbox(spark, sf_dir):
    s = _src(spark, sf_dir)
    run_id = latest_run_id(s.reward_history)
    return publish.notification_outbox(spark, scratch_folder(spark, "notification_outbox"), run_id,
                                       s.reward_history, s.hr_rows, s.activities, s.run_ledger, NEW_RUN_DATE)


# -- rewards ------------------------------------------------------------------
def employees_with_sport(spark, sf_dir):
    s = _src(spark, sf_dir)
    return emp_ops.employees_with_sport(s.hr_rows, s.sport_rows)


def activity_counts(spark, sf_dir):
    return rewards.activity_counts(_src(spark, sf_dir).activities)


def reward_inputs(spark, sf_dir):
    s = _src(spark, sf_dir)
    return rewards.reward_inputs(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache).drop("business_unit")


def compute_rewards(spark, sf_dir):
    s = _src(spark, sf_dir)
    return rewards.compute_rewards(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, NEW_RUN_ID,
                                   created_at=NEW_RUN_DATE)


def row_fingerprint(spark, sf_dir):
    s = _src(spark, sf_dir)
    return rewards.row_fingerprint(s.hr_rows, s.sport_rows, s.activities)


def run_snapshot_write(spark, sf_dir):
    wh = _warehouse(spark, sf_dir, "run_snapshot_write", {REWARDS})
    s = _src(spark, sf_dir)
    run = rewards.compute_rewards(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, NEW_RUN_ID,
                                  created_at=NEW_RUN_DATE)
    jobs.run_snapshot_write(wh, run, NEW_RUN_ID)
    return wh.rewards()


# -- whole job and maintenance -------------------------------------------------
def gated_run(spark, sf_dir, policy=DEFAULT_POLICY):
    root = scratch_folder(spark, "gated_run")
    wh = seed_warehouse(spark, sf_dir, f"{root}/warehouse")
    return gated.gated_run(wh, NEW_RUN_ID, f"{root}/published", policy, run_date=NEW_RUN_DATE)


def advisory_run(spark, sf_dir):
    """The whole job where quality is scored and recorded but never stops the rewards."""
    return gated_run(spark, sf_dir, DEFAULT_POLICY.with_(quality_threshold=0))


def reset_results(spark, sf_dir):
    return jobs.reset_results(_warehouse(spark, sf_dir, "reset_results", {LEDGER, REWARDS}))


def cascade_erase(spark, sf_dir):
    return jobs.cascade_erase_job(_warehouse(spark, sf_dir, "cascade_erase",
                                                 {HR_ROWS, SPORT_ROWS, ACTIVITY_FEED, REWARDS}))


# -- upkeep of the stored employees -----------------------------------------------
def _employee_store(spark, sf_dir, name) -> Warehouse:
    """A fresh store that holds the employees as the previous load left them."""
    wh = Warehouse(spark, scratch_folder(spark, name))
    wh.store.replace_tables({EMPLOYEES: _src(spark, sf_dir).stored_employees}, note="previous load")
    return wh


def incremental_hr_refresh(spark, sf_dir):
    """Refresh the stored employees from the HR rows; returns what became of each employee."""
    wh, s = _employee_store(spark, sf_dir, "incremental_hr_refresh"), _src(spark, sf_dir)
    upkeep.refresh_employees(wh, s.hr_rows, s.geocode_cache, NEW_RUN_DATE)
    return wh.employee_changes().select(*CHANGE_COLUMNS)


def store_commute_checks(spark, sf_dir):
    """Write today's commute checks onto the stored employees; returns the stored table."""
    wh, s = _employee_store(spark, sf_dir, "store_commute_checks"), _src(spark, sf_dir)
    jobs.validate_commutes_job(wh, s.hr_rows, s.geocode_cache)
    return wh.employees().select(*s.stored_employees.columns)


def regeocode(spark, sf_dir):
    """Rebuild the geocode cache from the gazetteer; returns each commute before and after."""
    wh, s = _warehouse(spark, sf_dir, "regeocode", {GEOCODE_CACHE}), _src(spark, sf_dir)
    return upkeep.rebuild_geocode_cache(wh, s.hr_rows, s.gazetteer, NEW_RUN_DATE)


def rectify_employee(spark, sf_dir, employee_id="E00000042", corrections=None):
    """Correct one employee and reprocess; returns the new run's rewards, with the corrected employee marked."""
    wh, s = _warehouse(spark, sf_dir, "rectify_employee", {HR_ROWS, SPORT_ROWS}), _src(spark, sf_dir)
    if corrections is None:
        corrections = {"gross_salary": 52_000.00, "transport_mode": "Marche/running"}
    return upkeep.rectify_employee(wh, s.activities, s.geocode_cache, employee_id, corrections, NEW_RUN_ID,
                                   NEW_RUN_DATE).select(
        "employee_id", "rectified", "nb_activities", "eligible_prime", "prime_amount", "eligible_wellness",
        "wellness_days", "reward_category", "geo_alert_prime", "row_hash")


# -- audits and alerts --------------------------------------------------------------
def wellness_overlap_audit(spark, sf_dir):
    return overlap_audit(compute_rewards(spark, sf_dir), _src(spark, sf_dir).activities)


def rehash_unchanged_runs(spark, sf_dir):
    return changed_rewards(_src(spark, sf_dir).audited_rewards)


def caller_expectations(spark, sf_dir, suites=STARTER_SUITES):
    s = _src(spark, sf_dir)
    return run_suites({"hr_rows": s.delivered_hr_rows, "sport_rows": s.delivered_sport_rows,
                       "activities": s.delivered_activities}, suites)


def reidentification_risk(spark, sf_dir):
    return privacy.reidentification_risk(_src(spark, sf_dir).hr_rows)


def failure_alerts(spark, sf_dir):
    return publish.alert_outbox(spark, scratch_folder(spark, "failure_alerts"), _src(spark, sf_dir).run_ledger)


def outbox_delivery_state(spark, sf_dir):
    """Store the delivery state of every outbox message and return it."""
    wh, s = Warehouse(spark, scratch_folder(spark, "outbox_delivery_state")), _src(spark, sf_dir)
    return delivery.store_delivery_state(wh, s.outbox, s.delivery_log)


# -- reviews of stored runs and of new data -------------------------------------------
def reward_timeline(spark, sf_dir):
    wh = Warehouse(spark, scratch_folder(spark, "reward_timeline"))
    return reviews.store_reward_timeline(wh, _src(spark, sf_dir).reward_history)


def history_backfill(spark, sf_dir):
    """Replay every month of a year into a store that holds other runs already; returns the replayed runs."""
    wh, s = _warehouse(spark, sf_dir, "history_backfill", {REWARDS}), _src(spark, sf_dir)
    return reviews.backfill_history(wh, s.hr_rows, s.sport_rows, s.activities, s.geocode_cache).drop(
        "pipeline_version", "created_at")


def bonus_change_reasons(spark, sf_dir):
    wh, s = _employee_store(spark, sf_dir, "bonus_change_reasons"), _src(spark, sf_dir)
    return reviews.explain_bonus_changes(wh, s.hr_rows, s.geocode_cache)


def late_activity_claims(spark, sf_dir):
    s = _src(spark, sf_dir)
    return late_claims(s.reward_history, s.hr_rows, s.sport_rows, s.activities)


def wellness_periods(spark, sf_dir):
    s = _src(spark, sf_dir)
    return periods_with_wellness(s.hr_rows, s.sport_rows, s.activities)


def anonymous_release(spark, sf_dir):
    wh = Warehouse(spark, scratch_folder(spark, "anonymous_release"))
    return reviews.release_anonymous_figures(wh, _src(spark, sf_dir).hr_rows)[0]


def misspelt_claims(spark, sf_dir):
    wh, s = Warehouse(spark, scratch_folder(spark, "misspelt_claims")), _src(spark, sf_dir)
    return reviews.store_misspelt_claims(wh, s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)
