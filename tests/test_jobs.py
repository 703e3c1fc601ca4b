"""Writes: reruns, resets, erasure, ledger rules, publishing and refresh, each in a new folder."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from commute_rewards import schemas
from commute_rewards.operators import ledger as ledger_ops, reports
from commute_rewards.operators.ingest import MissingColumnsError, activity_ingest
from commute_rewards.operators.quality import quality_report
from commute_rewards.operators.rewards import compute_rewards
from commute_rewards.plans import gated, jobs, publish, queries
from commute_rewards.plans.warehouse import Warehouse, seed_warehouse
from commute_rewards.policy import DEFAULT_POLICY
from commute_rewards.sources.tables import Sources
from commute_rewards.streaming import incremental
from commute_rewards.sources.store import TableStore

RUN = "20260601020000"
WHEN = dt.datetime(2026, 6, 1, 2, 0)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _rewards(spark, small):
    s = Sources(spark, small)
    return compute_rewards(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, RUN, created_at=WHEN)


def _counts_by_run(df):
    return {r.run_id: r["count"] for r in df.groupBy("run_id").count().collect()}


def test_snapshot_replaces_only_its_run(spark, small, scratch):
    wh = seed_warehouse(spark, small, scratch)
    before = _counts_by_run(wh.rewards())
    run = _rewards(spark, small)
    jobs.run_snapshot_write(wh, run, RUN)
    jobs.run_snapshot_write(wh, run, RUN)
    after = _counts_by_run(wh.rewards())
    assert after[RUN] == run.count()
    assert {k: v for k, v in after.items() if k != RUN} == before
    jobs.run_snapshot_write(wh, run.limit(0), RUN)
    assert RUN not in _counts_by_run(wh.rewards())
    # an all-digit run ID is still text when read back
    assert dict(wh.rewards().dtypes)["run_id"] == "string"


def test_reset_is_idempotent_and_keeps_inputs(spark, small, scratch):
    wh = seed_warehouse(spark, small, scratch)
    hr_before = wh.hr_rows().count()
    first = {r.table_name: r for r in jobs.reset_results(wh).collect()}
    assert first["reward_history"].rows_before > 0 and first["run_ledger"].rows_before == 44
    assert all(r.rows_after == 0 for r in first.values())
    second = {r.table_name: r for r in jobs.reset_results(wh).collect()}
    assert all(r.rows_before == 0 for r in second.values())
    assert wh.ledger().schema == schemas.RUN_LEDGER and wh.hr_rows().count() == hr_before


def test_cascade_erase_twice_removes_nothing_more(spark, data_root, scratch):
    wh = seed_warehouse(spark, f"{data_root}/sf0.01", scratch)
    first = {r.table_name: r for r in jobs.cascade_erase_job(wh).collect()}
    assert first["sport_rows"].rows_removed > 0
    second = {r.table_name: r for r in jobs.cascade_erase_job(wh).collect()}
    assert all(r.rows_removed == 0 for r in second.values())
    assert {t: r.rows_kept for t, r in second.items()} == {t: r.rows_kept for t, r in first.items()}


def test_cascade_erase_reaches_cleaned_tables_and_only_their_runs(spark, small, scratch):
    wh = seed_warehouse(spark, small, scratch)
    jobs.hr_ingest_job(wh, wh.hr_rows())
    jobs.sports_ingest_job(wh, wh.sport_rows())
    jobs.activity_ingest_job(wh, wh.activity_feed())
    gone = wh.rewards().where("employee_id IS NOT NULL").orderBy("run_id", "employee_id").first().employee_id
    runs = {r.run_id for r in wh.rewards().where(F.col("employee_id") == gone).select("run_id").distinct().collect()}
    before = wh.store.slices("rewards")
    jobs.cascade_erase_job(wh, [gone])
    for table in (wh.sport_rows(), wh.activity_feed(), wh.employees(), wh.sports(), wh.activities(), wh.rewards()):
        assert table.where(F.col("employee_id") == gone).count() == 0 < table.count()
    after = wh.store.slices("rewards")
    assert {k for k in before if before[k] != after.get(k)} == runs
    assert not os.listdir(f"{scratch}/ids_to_erase")


def test_record_run_refuses_known_id(spark, small, scratch):
    wh = seed_warehouse(spark, small, scratch)
    s = Sources(spark, small)
    report = quality_report(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)
    new, audit = ledger_ops.record_run(wh.ledger(), _rewards(spark, small), report, RUN, WHEN)
    ledger = jobs.replace_ledger(wh, new, "record")
    row = ledger.where(F.col("run_id") == RUN).first()
    assert row.status == "SUCCESS" and row.n_employees == _rewards(spark, small).count()
    assert json.loads(row.details_json)["ge_summary"]["total"] == 13
    assert audit.first().kpis.n_employees == row.n_employees
    with pytest.raises(ledger_ops.RunAlreadyRecordedError):
        ledger_ops.record_run(ledger, _rewards(spark, small), report, RUN, WHEN)
    assert wh.ledger().count() == 45


def test_finalize_twice_gives_same_ledger(spark, small, scratch):
    wh = seed_warehouse(spark, small, scratch)
    once = jobs.replace_ledger(wh, ledger_ops.finalize_runs(wh.ledger(), wh.rewards()), "f1")
    rows1 = sorted(map(tuple, once.collect()), key=str)
    twice = jobs.replace_ledger(wh, ledger_ops.finalize_runs(wh.ledger(), wh.rewards()), "f2")
    assert sorted(map(tuple, twice.collect()), key=str) == rows1
    assert once.where("status = 'DQ_CHECKED'").join(wh.rewards().select("run_id").distinct(), "run_id").count() == 0


def test_upsert_quality_updates_in_place(spark, small, scratch):
    wh = seed_warehouse(spark, small, scratch)
    report = spark.createDataFrame([(70, '{"score": 70}')], "score int, details_json string")
    jobs.replace_ledger(wh, ledger_ops.upsert_quality(wh.ledger(), report, RUN, WHEN), "u1")
    report2 = spark.createDataFrame([(90, '{"score": 90}')], "score int, details_json string")
    led = jobs.replace_ledger(wh, ledger_ops.upsert_quality(wh.ledger(), report2, RUN, WHEN + dt.timedelta(1)), "u2")
    row = led.where(F.col("run_id") == RUN).collect()
    assert len(row) == 1 and row[0].dq_score == 90 and row[0].run_date == WHEN and row[0].status == "DQ_CHECKED"
    assert led.count() == 45


def test_report_bundle_all_or_nothing(spark, small, scratch, monkeypatch):
    s = Sources(spark, small)
    run_id = s.reward_history.agg(F.max_by("run_id", "created_at")).first()[0]
    args = (s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, s.reward_history, s.run_ledger)
    path = publish.report_bundle(spark, scratch, run_id, *args)
    assert sorted(os.listdir(path)) == sorted(publish.REPORT_DATASETS)

    def broken(*a, **k):
        raise RuntimeError("made-up failure for the test")
    monkeypatch.setattr(reports, "run_history", broken)
    with pytest.raises(RuntimeError):
        publish.report_bundle(spark, scratch, run_id, *args, stamp=dt.datetime(2030, 1, 1))
    assert os.listdir(scratch) == [os.path.basename(path)]


def test_full_refresh_refuses_broken_rules(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    s = Sources(spark, small)
    with pytest.raises(jobs.StorageRulesError) as err:
        jobs.full_refresh(wh, s.hr_rows, s.sport_rows, s.activities)
    assert err.value.violations and wh.store.manifest() == (0, {})


@pytest.mark.parametrize(("table", "rule", "change"), [
    ("employee_sports", "pk_duplicate", lambda hr, sp: (hr, sp.unionByName(sp))),
    ("employee_sports", "fk_missing", lambda hr, sp: (hr, sp.withColumn("employee_id", F.lit("E-GONE")))),
    ("employee_sports", "pk_null", lambda hr, sp: (hr, sp.withColumn("employee_id", F.lit(None).cast("string")))),
    ("employees", "salary_precision", lambda hr, sp: (hr.withColumn("gross_salary", F.lit(2e9)), sp)),
    ("employees", "salary_precision", lambda hr, sp: (hr.withColumn("gross_salary", F.lit(100.005)), sp)),
])
def test_full_refresh_reports_instead_of_dropping(spark, scratch, table, rule, change):
    wh = Warehouse(spark, scratch)
    # One made-up employee with one sport, each time with one fault.
    hr = spark.createDataFrame([("E1", "Doe", "Kim", 30000.0, "f", 2)],
                               "employee_id string, last_name string, first_name string, gross_salary double, "
                               "source_file string, source_row int")
    for name in set(schemas.HR_ROWS.names) - set(hr.columns):
        hr = hr.withColumn(name, F.lit(None).cast("string"))
    sports = spark.createDataFrame([("E1", "Running", "s", 2)], schemas.SPORT_ROWS)
    hr, sports = change(hr, sports)
    with pytest.raises(jobs.StorageRulesError) as err:
        jobs.full_refresh(wh, hr, sports, spark.createDataFrame([], schemas.ACTIVITIES))
    assert {(t, r) for t, r, _ in err.value.violations} == {(table, rule)}
    assert wh.store.manifest() == (0, {})


def test_loads_check_the_headers_of_the_files(spark, small, scratch):
    s = Sources(spark, small)
    s.hr_rows.drop("transport_mode").withColumn("surprise", F.lit(1)).write.parquet(f"{scratch}/hr_rows.parquet")
    s.sport_rows.drop("declared_sport").write.parquet(f"{scratch}/sport_rows.parquet")
    verdicts = {(r.source, r.column_name): (r.verdict, r.blocking) for r in queries.column_contract(spark, scratch).collect()}
    assert verdicts["hr", "transport_mode"] == ("missing", True) == verdicts["sport", "declared_sport"]
    assert verdicts["hr", "surprise"] == ("extra", True) and verdicts["hr", "address"] == ("ok", True)
    for load in (queries.hr_ingest, queries.sports_ingest):
        with pytest.raises(MissingColumnsError):
            load(spark, scratch)


def test_full_refresh_writes_clean_inputs(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    s = Sources(spark, small)
    hr = s.hr_rows.where("gross_salary > 0 AND round(gross_salary, 2) = gross_salary AND last_name IS NOT NULL "
                         "AND first_name IS NOT NULL AND length(contract_type) <= 16")
    known = hr.select("employee_id").distinct()
    acts = s.activities.join(known, "employee_id", "left_semi")
    sports = s.sport_rows.join(known, "employee_id", "left_semi").dropDuplicates(["employee_id"])
    out = {r.table_name: r.rows_written for r in jobs.full_refresh(wh, hr, sports, acts).collect()}
    assert out["employee_sports"] == sports.count()
    assert out["employees"] == hr.select("employee_id").distinct().count()
    assert wh.employees().where(F.col("loaded_at").isNull()).count() == 0


def test_incremental_load_resumes_after_stop(spark, small, scratch):
    feed = Sources(spark, small).activities
    marks = incremental.arrival_marks(feed, 5)
    store = TableStore(spark, scratch)
    incremental.load_in_batches(store, feed, marks[:2])
    # a new process picks up from the committed mark; reloading a mark is a no-op
    restarted = TableStore(spark, scratch)
    incremental.load_batch(restarted, feed, marks[1])
    got = incremental.load_in_batches(restarted, feed, marks[2:])
    want = activity_ingest(feed)
    assert got.count() == want.count() == got.select("activity_id").distinct().count()
    assert got.exceptAll(want).count() == 0
    assert store.read("activity_quarantine", store.spark.createDataFrame([], incremental.QUARANTINE_SCHEMA).schema
                      ).count() > 0


def test_gated_run_resumes_after_a_stop(spark, small, scratch, monkeypatch):
    wh = seed_warehouse(spark, small, f"{scratch}/wh")
    lenient = DEFAULT_POLICY.with_(quality_threshold=0)

    def stop(*a, **k):
        raise RuntimeError("made-up failure for the test")
    with monkeypatch.context() as patched:
        patched.setattr(ledger_ops, "finalize_runs", stop)
        with pytest.raises(RuntimeError):
            gated.gated_run(wh, RUN, f"{scratch}/pub", lenient, run_date=WHEN)
    assert wh.ledger().where(F.col("run_id") == RUN).first().status == "DQ_CHECKED"
    rewards = wh.rewards([RUN]).toPandas()
    wh.store.replace_tables({"hr_rows": wh.hr_rows().limit(50)}, note="inputs change before the run is resumed")
    out = gated.gated_run(wh, RUN, f"{scratch}/pub", lenient, run_date=WHEN).first()
    report = spark.read.parquet(f"{out.bundle}/employee_report").where("row_hash IS NOT NULL")
    assert report.count() == len(rewards) == out.n_employees
    assert report.agg(F.sum("prime_amount")).first()[0] == out.cost_eur == rewards["prime_amount"].sum()
    led = wh.ledger().where(F.col("run_id") == RUN).first()
    assert out.blocking is False and out.n_messages == 4
    assert led.status == "SUCCESS" and led.n_employees == wh.rewards([RUN]).count() > 0
    assert [f"{scratch}/pub/reports/{name}" for name in os.listdir(f"{scratch}/pub/reports")] == [out.bundle]


def test_gated_run_on_stored_tables_gives_the_rewards_of_the_sources(spark, small, scratch):
    wh = seed_warehouse(spark, small, f"{scratch}/wh")
    gated.gated_run(wh, RUN, f"{scratch}/pub", DEFAULT_POLICY.with_(quality_threshold=0), run_date=WHEN)
    got, want = wh.rewards([RUN]), _rewards(spark, small)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_gated_run_blocks_below_threshold(spark, small, scratch):
    from commute_rewards.policy import DEFAULT_POLICY
    wh = seed_warehouse(spark, small, f"{scratch}/wh")
    strict = DEFAULT_POLICY.with_(quality_threshold=101)
    out = gated.gated_run(wh, RUN, f"{scratch}/pub", policy=strict, run_date=WHEN).first()
    assert out.blocking is True
    assert RUN not in _counts_by_run(wh.rewards())
    assert wh.ledger().where(F.col("run_id") == RUN).first().status == "DQ_CHECKED"


def test_commute_checks_update_stored_employees_by_id(spark, small, scratch):
    from commute_rewards.operators.geo import geocode_cache_misses, validate_commutes
    wh = seed_warehouse(spark, small, f"{scratch}/wh")
    jobs.hr_ingest_job(wh, wh.hr_rows())
    # A made-up stored employee that is not in HR keeps its earlier check.
    extra = wh.employees().limit(1).withColumn("employee_id", F.lit("X-NOT-IN-HR")).withColumn(
        "distance_km", F.lit(1.5)).withColumn("geo_status", F.lit("OK")).withColumn("geo_reason", F.lit("kept"))
    wh.store.replace_tables({"employees": wh.employees().unionByName(extra)}, note="test row")
    checks, n_alerts = jobs.validate_commutes_job(wh, wh.hr_rows(), wh.geocode_cache())
    want = validate_commutes(wh.hr_rows(), wh.geocode_cache())
    assert checks.exceptAll(want).count() == 0 and want.exceptAll(checks).count() == 0
    assert n_alerts == want.where(F.col("geo_status") == "ALERTE").count()
    stored = wh.employees()
    kept = stored.where(F.col("employee_id") == "X-NOT-IN-HR").first()
    assert (kept.distance_km, kept.geo_status, kept.geo_reason) == (1.5, "OK", "kept")
    joined = stored.select("employee_id", "distance_km", "geo_status", "geo_reason").join(
        want.select("employee_id", "distance_km", "geo_status", "geo_reason"), "employee_id")
    assert joined.count() == want.count()
    assert stored.select("employee_id", "distance_km", "geo_status", "geo_reason").join(
        want.select("employee_id"), "employee_id").exceptAll(
        want.select("employee_id", "distance_km", "geo_status", "geo_reason")).count() == 0
    misses = wh.store.read("geocode_misses", geocode_cache_misses(wh.hr_rows(), wh.geocode_cache()).schema)
    assert misses.count() == geocode_cache_misses(wh.hr_rows(), wh.geocode_cache()).count()


def test_quality_is_recorded_before_the_gate(spark, small, scratch):
    from commute_rewards.policy import DEFAULT_POLICY
    wh = seed_warehouse(spark, small, f"{scratch}/wh", {"run_ledger"})
    s = Sources(spark, small)
    strict = DEFAULT_POLICY.with_(quality_threshold=101)
    report = quality_report(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, strict)
    stored = jobs.record_quality(wh, report, RUN, WHEN, strict).first()
    assert stored.blocking is True
    row = wh.ledger().where(F.col("run_id") == RUN).first()
    assert row.status == "DQ_CHECKED" and row.dq_score == stored.score
    assert json.loads(row.details_json)["blocking"] is True
    jobs.record_quality(wh, report, RUN, WHEN, strict)
    assert wh.ledger().where(F.col("run_id") == RUN).count() == 1


def test_cache_fill_with_a_resolver_caches_failures_once(spark, scratch):
    import pandas as pd
    from commute_rewards.operators.geo import geocode_cache_misses
    wh = Warehouse(spark, f"{scratch}/wh")
    # Made-up HR rows; two share an address and one address cannot be resolved.
    hr = spark.createDataFrame(
        [("E1", "1 rue A 34000 Montpellier", "f", 2), ("E2", "1 rue A 34000 Montpellier", "f", 3),
         ("E3", "nowhere", "f", 4), ("E4", None, "f", 5)],
        "employee_id string, address string, source_file string, source_row int")
    wh.store.replace_slices("geocode_cache", {"seed": spark.createDataFrame([], schemas.GEOCODE_CACHE)})
    calls = spark.sparkContext.accumulator(0)

    def resolver(addresses: pd.Series) -> pd.DataFrame:
        calls.add(len(addresses))
        known = addresses == "1 rue A 34000 Montpellier"
        return pd.DataFrame({"lat": [43.6 if k else None for k in known],
                             "lon": [3.88 if k else None for k in known]})

    first = jobs.geocode_cache_fill(wh, hr, resolver=resolver).first()
    cache = {r["address"]: (r["lat"], r["lon"]) for r in wh.geocode_cache().collect()}
    assert first.rows_added == 3 and calls.value == 3
    assert cache["1 rue A 34000 Montpellier"] == (43.6, 3.88)
    assert cache["nowhere"] == (None, None) and cache[""] == (None, None)
    assert geocode_cache_misses(hr, wh.geocode_cache()).count() == 0
    assert jobs.geocode_cache_fill(wh, hr, resolver=resolver).first().rows_added == 0


def test_a_failed_write_commits_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    good = spark.range(5).withColumnRenamed("id", "n")
    store.replace_tables({"a": good}, note="first")
    before = store.manifest()
    bad = spark.range(5).select(F.raise_error(F.lit("made-up failure for the test")).alias("n"))
    with pytest.raises(Exception):
        store.replace_tables({"a": good.where("n > 2"), "b": bad, "c": good}, note="second")
    assert store.manifest() == before
    assert store.read("a", good.schema).count() == 5 and not store.has("b")
