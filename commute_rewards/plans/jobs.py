"""Jobs that write to the warehouse. Each returns a small DataFrame describing what it did."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, functions as F

from commute_rewards import schemas
from commute_rewards.operators import erasure, ledger as ledger_ops
from commute_rewards.operators.geo import geocode_cache_misses, validate_commutes
from commute_rewards.operators.ingest import (
    HR_HEADERS, SPORT_HEADERS, check_columns, clean_employees, clean_sports, constraint_violations, first_arrival,
    split_activities,
)
from commute_rewards.plans.warehouse import (
    ACTIVITIES, ACTIVITY_FEED, COMMUTE_CHECKS, EMPLOYEES, GEOCODE_CACHE, GEOCODE_MISSES, LEDGER, QUALITY_REPORTS,
    QUARANTINE, REWARDS, SPORT_ROWS, SPORTS, Warehouse,
)
from commute_rewards.policy import DEFAULT_POLICY, STATUS_ALERT, Policy

log = logging.getLogger("commute_rewards")


class StorageRulesError(ValueError):
    """Cleaned inputs would break storage rules; nothing was written.

    ``violations`` holds (table_name, rule, n_rows) for each broken rule.
    """

    def __init__(self, message: str, violations: list[tuple]):
        super().__init__(message)
        self.violations = violations


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled by the write itself, with no extra job."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def hr_ingest_job(wh: Warehouse, hr_rows: DataFrame) -> dict:
    """Check headers, clean HR rows and replace the employees table.

    Fails on a missing header, warns on extra ones, and reports how many
    repeated rows were dropped.
    """
    extras = check_columns(hr_rows, HR_HEADERS, "hr")
    if extras:
        log.warning("hr: unexpected columns ignored: %s", extras)
    counted_in, obs_in = _counted(hr_rows, "hr_rows")
    cleaned = (clean_employees(counted_in).withColumn("distance_km", F.lit(None).cast("double"))
               .withColumn("geo_status", F.lit(None).cast("string"))
               .withColumn("geo_reason", F.lit(None).cast("string"))
               .withColumn("loaded_at", F.lit(_now())))
    employees, obs = _counted(cleaned, "employees")
    wh.store.replace_tables({EMPLOYEES: employees}, note="hr ingest")
    written, rows_in = obs.get["rows"], obs_in.get["rows"]
    log.info("hr: %d rows read, %d employees written, %d repeated rows dropped", rows_in, written,
             rows_in - written)
    return {"rows_in": rows_in, "employees": written, "duplicates_dropped": rows_in - written}


def sports_ingest_job(wh: Warehouse, sport_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> dict:
    check_columns(sport_rows, SPORT_HEADERS, "sport")
    sports, obs = _counted(clean_sports(sport_rows, policy).withColumn("loaded_at", F.lit(_now())), "sports")
    wh.store.replace_tables({SPORTS: sports}, note="sports ingest")
    return {"sports": obs.get["rows"]}


def activity_ingest_job(wh: Warehouse, activities: DataFrame) -> dict:
    """Replace the activities table and its quarantine of rule-breaking rows in one commit."""
    valid, rejected = split_activities(activities)
    kept, obs_a = _counted(first_arrival(valid), "activities")
    bad, obs_q = _counted(rejected, "quarantine")
    wh.store.replace_tables({ACTIVITIES: kept, QUARANTINE: bad}, note="activity ingest")
    return {"activities": obs_a.get["rows"], "quarantined": obs_q.get["rows"]}


def full_refresh(wh: Warehouse, hr_rows: DataFrame, sport_rows: DataFrame, activities: DataFrame,
                 policy: Policy = DEFAULT_POLICY, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace employees, sports and activities together, stamped with the load time.

    Every sport row and the first HR row of each employee, salaries as
    delivered, are checked against the storage rules first; when any breaks
    one, nothing is written and ``StorageRulesError`` says which rules broke.
    Activities without valid times go to the quarantine table. The returned
    frame holds the rows written per table.
    """
    stamp = loaded_at or _now()
    employees = clean_employees(hr_rows)
    sports = clean_sports(sport_rows, policy)
    valid, rejected = split_activities(activities)
    acts = first_arrival(valid)
    violations = (constraint_violations(hr_rows, sport_rows, acts, policy)
                  .groupBy("table_name", "rule").agg(F.count("*").alias("n_rows")))
    broken = [tuple(r) for r in violations.collect()]  # at most one row per table and rule
    if broken:
        summary = ", ".join(f"{t}.{rule}={n}" for t, rule, n in broken)
        raise StorageRulesError(f"storage rules broken, nothing written: {summary}", broken)
    emp, o1 = _counted(employees.withColumn("distance_km", F.lit(None).cast("double"))
                       .withColumn("geo_status", F.lit(None).cast("string"))
                       .withColumn("geo_reason", F.lit(None).cast("string"))
                       .withColumn("loaded_at", F.lit(stamp)), "employees")
    sp, o2 = _counted(sports.withColumn("loaded_at", F.lit(stamp)), "sports")
    ac, o3 = _counted(acts, "activities")
    q, o4 = _counted(rejected, "quarantine")
    wh.store.replace_tables({EMPLOYEES: emp, SPORTS: sp, ACTIVITIES: ac, QUARANTINE: q}, note="full refresh")
    rows = [(EMPLOYEES, o1.get["rows"]), (SPORTS, o2.get["rows"]), (ACTIVITIES, o3.get["rows"]),
            (QUARANTINE, o4.get["rows"])]
    return wh.spark.createDataFrame(rows, "table_name string, rows_written bigint")


def run_snapshot_write(wh: Warehouse, rewards: DataFrame, run_id: str) -> int:
    """Replace one run's slice of the reward store and keep every other run.

    Rows are stamped with the run ID; an empty result still replaces the
    slice, so a rerun never leaves earlier rows of the run behind.
    """
    stamped = rewards.withColumn("run_id", F.lit(run_id)).select(*[f.name for f in schemas.REWARDS.fields])
    return wh.store.replace_slices(REWARDS, {run_id: stamped}, note=f"rewards of run {run_id}")


def reset_results(wh: Warehouse) -> DataFrame:
    """Empty the reward store and the ledger, keeping their schemas; inputs are untouched."""
    before_rewards = wh.rewards().count()
    before_ledger = wh.ledger().count()
    wh.store.drop_slices(REWARDS, list(wh.store.slices(REWARDS)), note="reset rewards")
    wh.store.replace_tables({LEDGER: wh.spark.createDataFrame([], schemas.RUN_LEDGER)}, note="reset ledger")
    rows = [("reward_history", before_rewards, wh.rewards().count()),
            ("run_ledger", before_ledger, wh.ledger().count())]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def cascade_erase_job(wh: Warehouse, ids: list[str] | None = None) -> DataFrame:
    """Erase people who left HR from every stored table that names them.

    Counts are computed on the current versions of the sources and rewards.
    Then the delivered and cleaned tables are rewritten in one commit, and in
    the next those runs' rewards that hold an erased person, so readers see
    each table either before or after. Folders of earlier versions stay until
    the operator's retention removes them.
    """
    hr, sports, acts, rewards = wh.hr_rows(), wh.sport_rows(), wh.activity_feed(), wh.rewards()
    id_df = (erasure.departed_ids(hr, sports, acts, rewards) if ids is None
             else erasure.erase_ids_frame(wh.spark, ids))
    held = {SPORT_ROWS: sports, ACTIVITY_FEED: acts, EMPLOYEES: wh.employees(), SPORTS: wh.sports(),
            ACTIVITIES: wh.activities(), QUARANTINE: wh.quarantine(), COMMUTE_CHECKS: wh.commute_checks()}
    # The rewrites must not recompute the IDs from tables that are being replaced.
    with wh.store.staged("ids_to_erase", id_df) as ids_on_disk:
        counts = erasure.erase_counts({"sport_rows": sports, "activities": acts, "reward_history": rewards},
                                      ids_on_disk).collect()
        wh.store.replace_tables({name: erasure.without_ids(rows, ids_on_disk) for name, rows in held.items()
                                 if wh.store.has(name)}, note="erase people")
        runs = rewards.join(ids_on_disk, "employee_id", "left_semi").select("run_id").distinct().collect()
        wh.store.rewrite_sliced(REWARDS, lambda df: erasure.without_ids(df, ids_on_disk), schemas.REWARDS,
                                "run_id", [r["run_id"] for r in runs], note="erase rewards")
    return wh.spark.createDataFrame([tuple(r) for r in counts],
                                    "table_name string, rows_removed bigint, rows_kept bigint")


def keyed_update(table: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set some columns by key; rows without a match keep their values.

    A matched NULL wins over the old value, which ``coalesce`` would not allow.
    """
    upd = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    j = table.join(upd, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns
                      else F.col(c) for c in table.columns])


def store_commute_checks(wh: Warehouse, commutes: DataFrame) -> int:
    """Write distance, status and reason onto the stored employees by ID."""
    employees = wh.employees()
    for c, kind in (("distance_km", "double"), ("geo_status", "string"), ("geo_reason", "string")):
        if c not in employees.columns:
            employees = employees.withColumn(c, F.lit(None).cast(kind))
    updated = keyed_update(employees, commutes, "employee_id", ["distance_km", "geo_status", "geo_reason"])
    return wh.store.replace_tables({EMPLOYEES: updated}, note="commute checks")


def validate_commutes_job(wh: Warehouse, hr_rows: DataFrame, geocode_cache: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, int]:
    """Validate every commute, store the results on the stored employees and record cache misses.

    The checks are computed once and written, the alert count filled by that
    write; the employee update and the returned rows read the written copy. Addresses the
    cache has never resolved are stored for the next cache fill. Returns the
    stored checks and the number of ALERTE statuses.
    """
    alerts = Observation("alerts")
    computed = validate_commutes(hr_rows, geocode_cache, policy).observe(
        alerts, F.count_if(F.col("geo_status") == F.lit(STATUS_ALERT)).alias("n"))
    wh.store.replace_tables({COMMUTE_CHECKS: computed,
                             GEOCODE_MISSES: geocode_cache_misses(hr_rows, geocode_cache, policy)},
                            note="commute checks and addresses to resolve")
    n_alerts = alerts.get["n"]
    checks = wh.commute_checks()
    store_commute_checks(wh, checks)
    log.info("commute checks: %d ALERTE statuses", n_alerts)
    return checks, n_alerts


def record_quality(wh: Warehouse, report: DataFrame, run_id: str, run_date: dt.datetime,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store a run's one-row quality report and upsert it into the ledger, before any gate acts on it.

    The report is computed once, written under the run, and the ledger update
    and the returned row read the written copy.
    """
    wh.store.replace_slices(QUALITY_REPORTS, {run_id: report.withColumn("run_id", F.lit(run_id))},
                            note=f"quality report of run {run_id}")
    stored = wh.store.read(QUALITY_REPORTS, report.withColumn("run_id", F.lit(run_id)).schema, [run_id])
    replace_ledger(wh, ledger_ops.upsert_quality(wh.ledger(), stored, run_id, run_date, policy),
                   note=f"quality of run {run_id}")
    return stored.drop("run_id")


def replace_ledger(wh: Warehouse, new_ledger: DataFrame, note: str) -> DataFrame:
    """Write the whole ledger as a new version and return it read back."""
    wh.store.replace_tables({LEDGER: new_ledger.select(*ledger_ops.LEDGER_COLUMNS)}, note=note)
    return wh.ledger()


def geocode_cache_fill(wh: Warehouse, hr_rows: DataFrame, gazetteer: DataFrame | None = None,
                       resolver=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Resolve each address missing from the cache once and append the result.

    Addresses come from ``geocode_cache_misses``, so each is resolved once. A
    ``gazetteer`` frame (address, lat, lon) is joined to them; otherwise a
    ``resolver`` function of a pandas Series of addresses, returning lat and
    lon columns, runs on the executors through ``mapInPandas``. An address that
    cannot be resolved is cached with NULL coordinates and is not retried. The
    new rows are committed as a new slice before anything joins them.
    """
    misses = geocode_cache_misses(hr_rows, wh.geocode_cache(), policy).select("address")
    if gazetteer is not None:
        # One row per address, so a gazetteer listing a place twice cannot duplicate cache rows. Only places with a
        # position count: one without must not hide another that has it.
        places = (gazetteer.where("lat IS NOT NULL AND lon IS NOT NULL")
                  .groupBy("address").agg(F.min(F.struct("lat", "lon")).alias("_p"))
                  .select("address", "_p.lat", "_p.lon"))
        resolved = misses.join(places, "address", "left")
    elif resolver is not None:
        def resolve(batches):
            for pdf in batches:
                out = resolver(pdf["address"])
                yield pdf.assign(lat=out["lat"].values, lon=out["lon"].values)
        resolved = misses.mapInPandas(resolve, "address string, lat double, lon double")
    else:
        resolved = misses.select("address", F.lit(None).cast("double").alias("lat"),
                                 F.lit(None).cast("double").alias("lon"))
    rows = resolved.select(
        F.concat(F.lit(policy.provider + "::"), F.col("address")).alias("cache_key"),
        F.lit(policy.provider).alias("provider"), "address", "lat", "lon",
        F.lit(_now()).alias("cached_at"))
    rows, obs = _counted(rows, "filled")
    key = f"fill-{dt.datetime.now().strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:6]}"
    wh.store.replace_slices(GEOCODE_CACHE, {key: rows}, note="geocode cache fill")
    return wh.spark.createDataFrame([(key, obs.get["rows"])], "slice string, rows_added bigint")
