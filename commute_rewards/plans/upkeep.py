"""Jobs that keep the stored employees right: refreshes, corrections on request, and a rebuilt geocode cache."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import blank_id
from commute_rewards.operators.employees import kept_employees
from commute_rewards.operators.geo import commute_checks, gazetteer_cache, recheck_commutes
from commute_rewards.operators.ingest import clean_employees
from commute_rewards.operators.rectify import HR_FIELDS, corrected, corrected_sources
from commute_rewards.operators.refresh import (
    CHANGE_COLUMNS, CHECK, LEFT, UNCHANGED, checked_changes, employee_changes,
)
from commute_rewards.operators.rewards import compute_rewards
from commute_rewards.plans import jobs
from commute_rewards.plans.warehouse import (
    COMMUTE_CHANGES, EMPLOYEE_CHANGES, EMPLOYEES, GEOCODE_CACHE, HR_ROWS, NEXT_GEOCODE_CACHE, SPORT_ROWS,
    STORED_EMPLOYEES_SCHEMA, Warehouse,
)
from commute_rewards.policy import DEFAULT_POLICY, Policy

log = logging.getLogger("commute_rewards")


def refresh_employees(wh: Warehouse, hr_rows: DataFrame, geocode_cache: DataFrame, loaded_at: dt.datetime,
                      policy: Policy = DEFAULT_POLICY) -> dict[str, int]:
    """Bring the stored employees up to date from a new HR source and count who joined, left and changed.

    Leavers go, and only the commutes concerned are checked again. The employees and the list of changes are replaced
    in one commit; ``leavers`` then names the people to erase elsewhere.
    """
    employees = clean_employees(hr_rows).where(~blank_id("employee_id"))
    with wh.store.staged("compared_employees", employee_changes(wh.employees(), employees)) as compared:
        checked = checked_changes(compared, geocode_cache, policy)
        stamp = F.when(F.col("change") == F.lit(UNCHANGED), F.col("loaded_at")).otherwise(
            F.lit(loaded_at).cast("timestamp_ntz"))
        staying = checked.where(F.col("change") != F.lit(LEFT)).withColumn("loaded_at", stamp)
        wh.store.replace_tables({EMPLOYEES: staying.select(*STORED_EMPLOYEES_SCHEMA.names),
                                 EMPLOYEE_CHANGES: checked.select(*CHANGE_COLUMNS)}, note="refresh employees")
    counts = {r["change"]: r["count"] for r in wh.employee_changes().groupBy("change").count().collect()}
    log.info("employees refreshed: %s", counts)
    return counts


def leavers(wh: Warehouse) -> DataFrame:
    """IDs of the employees whom the latest refresh removed."""
    return wh.employee_changes().where(F.col("change") == F.lit(LEFT)).select("employee_id")


def rebuild_geocode_cache(wh: Warehouse, hr_rows: DataFrame, gazetteer: DataFrame, cached_at: dt.datetime,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Make the geocode cache anew from a gazetteer and return whose distance and status changed.

    The new cache and the comparison are written beside the old cache, which stays in use until both are complete.
    """
    employees = kept_employees(hr_rows, "transport_mode", "address")
    wh.store.replace_tables({NEXT_GEOCODE_CACHE: gazetteer_cache(employees, gazetteer, cached_at, policy)},
                            note="geocode cache rebuilt beside the old one")
    old = wh.geocode_cache()
    new = wh.store.read(NEXT_GEOCODE_CACHE, old.schema)
    wh.store.replace_tables({COMMUTE_CHANGES: recheck_commutes(employees, old, new, policy)},
                            note="commutes under both caches")
    wh.store.promote(NEXT_GEOCODE_CACHE, GEOCODE_CACHE, note="use the rebuilt geocode cache")
    return wh.commute_changes()


def rectify_employee(wh: Warehouse, activities: DataFrame, geocode_cache: DataFrame, employee_id: str,
                     corrections: Mapping[str, object], run_id: str, created_at: dt.datetime,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Correct one person's data everywhere and store the rewards that follow as a new run.

    The delivered rows and the stored employee take the corrections in one commit, so later runs keep them. The stored
    employee's commute is checked again. Earlier runs stay as they are, and so does every other employee. An unknown
    ID changes nothing.
    """
    hr_rows, sport_rows = corrected_sources(wh.hr_rows(), wh.sport_rows(), employee_id, corrections)
    if wh.hr_rows().where(F.col("employee_id") == F.lit(employee_id)).isEmpty():
        log.warning("no employee %s to correct", employee_id)
    else:
        tables = {HR_ROWS: hr_rows, SPORT_ROWS: sport_rows}
        if wh.store.has(EMPLOYEES):
            stored = corrected(wh.employees(), employee_id, {k: v for k, v in corrections.items() if k in HR_FIELDS})
            theirs = F.col("employee_id").eqNullSafe(F.lit(employee_id))
            checked = commute_checks(stored.where(theirs).drop(*CHECK), geocode_cache, policy)
            tables[EMPLOYEES] = stored.where(~theirs).unionByName(checked)
        wh.store.replace_tables(tables, note="correct one employee")
    rewards = compute_rewards(wh.hr_rows(), wh.sport_rows(), activities, geocode_cache, run_id, policy, created_at)
    jobs.run_snapshot_write(wh, rewards, run_id)
    return wh.rewards([run_id]).withColumn("rectified", F.col("employee_id") == F.lit(employee_id))
