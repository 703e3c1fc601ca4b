"""The whole rewards job: clean, validate, gate on quality, reward, publish, record."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Row, functions as F

from commute_rewards.operators import ledger as ledger_ops
from commute_rewards.operators.quality import quality_report
from commute_rewards.operators.rewards import compute_rewards
from commute_rewards.plans import jobs, publish
from commute_rewards.plans.warehouse import REWARDS, Warehouse
from commute_rewards.policy import DEFAULT_POLICY, Policy

RUN_SUMMARY_SCHEMA = ("run_id string, status string, dq_score int, blocking boolean, n_employees bigint, "
                      "n_prime bigint, n_wellness bigint, cost_eur decimal(20,2), n_alerts bigint, "
                      "bundle string, n_messages bigint, duration_seconds double")


def gated_run(wh: Warehouse, run_id: str, out_root: str, policy: Policy = DEFAULT_POLICY,
              run_date: dt.datetime | None = None) -> DataFrame:
    """Run the job end to end on the warehouse's current inputs.

    Steps: clean and store the sources; validate commutes and store the
    results on employees; score quality and record it in the ledger; stop
    there when the score blocks. Otherwise compute and store the run's
    rewards, publish the report bundle and the outbox from the stored tables,
    and mark the run successful with its figures and real duration. Each source
    is cleaned once; every later step reads the stored employees, sports and
    activities. Only the one-row verdict and small summaries reach the driver.

    A run that stopped half-way is resumed by calling this again with its ID
    and date. Once its rewards are stored they stay as they are, whatever has
    become of the inputs, so that reports, messages and ledger agree; before
    that, it starts from the current inputs again.
    """
    started = time.monotonic()
    run_date = run_date or dt.datetime.now().replace(microsecond=0)
    spark = wh.spark
    if run_id not in wh.store.slices(REWARDS):
        verdict = _prepare(wh, run_id, run_date, policy)
        if verdict["blocking"]:
            return spark.createDataFrame(
                [(run_id, ledger_ops.STATUS_DQ_CHECKED, verdict["score"], True, None, None, None, None, None,
                  None, None, time.monotonic() - started)], RUN_SUMMARY_SCHEMA)
        rewards = compute_rewards(wh.employees(), wh.sports(), wh.activity_feed(), wh.geocode_cache(), run_id, policy,
                                  created_at=run_date)
        jobs.run_snapshot_write(wh, rewards, run_id)
    stored, employees, activities = wh.rewards([run_id]), wh.employees(), wh.activities()
    ledger = wh.ledger()
    reports_root = f"{out_root.rstrip('/')}/reports"
    try:
        bundle = publish.report_bundle(spark, reports_root, run_id, employees, wh.sports(), activities,
                                       wh.geocode_cache(), wh.rewards(), ledger, policy, stamp=run_date, cleaned=True)
    except publish.BundleExistsError as published:
        bundle = f"{reports_root}/{published.args[0]}"
    outbox = publish.notification_outbox(spark, f"{out_root.rstrip('/')}/outbox", run_id, stored,
                                         employees, activities, ledger, run_date, policy, cleaned=True)
    n_messages = outbox.count()
    duration = round(time.monotonic() - started, 2)
    jobs.replace_ledger(wh, ledger_ops.finalize_runs(wh.ledger(), stored, [run_id], duration),
                        note=f"finalize run {run_id}")
    figures = wh.ledger().where(F.col("run_id") == F.lit(run_id)).first()
    return spark.createDataFrame(
        [(run_id, figures["status"], figures["dq_score"], False, figures["n_employees"], figures["n_prime"],
          figures["n_wellness"], figures["total_cost_eur"], figures["n_geo_alerts"], bundle, n_messages,
          float(duration))], RUN_SUMMARY_SCHEMA)


def _prepare(wh: Warehouse, run_id: str, run_date: dt.datetime, policy: Policy) -> Row:
    """Clean and check the current inputs, record their quality and return the verdict."""
    hr, sports, feed, cache = wh.hr_rows(), wh.sport_rows(), wh.activity_feed(), wh.geocode_cache()
    jobs.hr_ingest_job(wh, hr)
    jobs.sports_ingest_job(wh, sports, policy)
    jobs.activity_ingest_job(wh, feed)
    commutes, _ = jobs.validate_commutes_job(wh, hr, cache, policy)
    report = quality_report(hr, sports, feed, cache, policy, commutes=commutes)
    return jobs.record_quality(wh, report, run_id, run_date, policy).select("score", "blocking").first()


__all__ = ["gated_run"]
