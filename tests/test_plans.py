"""Physical plans: no Python on the hot paths, filters and projections reach the scan,
and results do not depend on how the inputs are partitioned."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from commute_rewards import schemas
from commute_rewards.operators import reports
from commute_rewards.operators.erasure import personal_data_export
from commute_rewards.operators.rewards import compute_rewards
from commute_rewards.plans import queries as q
from commute_rewards.sources.store import TableStore
from commute_rewards.sources.tables import Sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["validate_commutes", "compute_rewards", "quality_report",
                                  "employee_report", "expectation_suites",
                                  "constraint_violations"])
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_run_filter_reaches_scan(spark, sf001):
    plan = _plan(q.run_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan


def test_export_filter_reaches_scan(spark, sf001):
    s = Sources(spark, sf001)
    plan = _plan(personal_data_export(s.hr_rows, s.sport_rows, s.activities, s.reward_history))
    assert plan.count("EqualTo(employee_id,E00000042)") >= 4


def test_first_row_keeps_partial_aggregation(spark, sf001):
    from commute_rewards.operators.employees import kept_employees
    plan = _plan(kept_employees(Sources(spark, sf001).hr_rows))
    assert "partial_min" in plan


def test_rewards_do_not_depend_on_partitioning(spark, sf001):
    s = Sources(spark, sf001)
    base = compute_rewards(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, "r", created_at=None)
    cols = [c for c in base.columns if c != "created_at"]
    one = compute_rewards(s.hr_rows.coalesce(1), s.sport_rows.coalesce(1), s.activities.coalesce(1),
                          s.geocode_cache.coalesce(1), "r").select(*cols)
    many = compute_rewards(s.hr_rows.repartition(13), s.sport_rows.repartition(7), s.activities.repartition(17),
                           s.geocode_cache.repartition(5), "r").select(*cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_hot_employee_is_counted_exactly_and_combined_before_the_shuffle(spark):
    import datetime as dt
    from commute_rewards.operators.quality import people_facts
    from commute_rewards.operators.rewards import activity_counts
    from commute_rewards.schemas import ACTIVITIES
    # Made-up feed: one account holds a third of the rows, and every tenth row is re-sent.
    t = dt.datetime(2026, 1, 1)
    rows = [(i, "HOT" if i % 3 == 0 else f"E{i % 97:03d}", t, t, "Run", 1000, 600, None, t)
            for i in range(3000)]
    rows += [r[:8] + (t + dt.timedelta(hours=1),) for r in rows[::10]]
    feed = spark.createDataFrame(rows, ACTIVITIES).repartition(8)
    got = {r["employee_id"]: r["nb_activities"] for r in activity_counts(feed).collect()}
    assert got["HOT"] == 1000 and sum(got.values()) == 3000
    plan = _plan(activity_counts(feed))
    first_shuffle = plan.rfind("Exchange hashpartitioning")
    assert "HashAggregate(keys=[employee_id" in plan[first_shuffle:], plan
    hr = spark.createDataFrame([("HOT", 30000.0, "Marche/running", "2020-01-01", f"f{i}", i)
                                for i in range(300)] + [("E001", 30000.0, "Marche/running", "2020-01-01", "f", 999)],
                               "employee_id string, gross_salary double, transport_mode string, hire_date string, "
                               "source_file string, source_row int")
    sport = spark.createDataFrame([("HOT", "Running")], "employee_id string, declared_sport string")
    facts = people_facts(hr, sport).first()
    assert facts.v1 == 299 and facts.hr_id_dup == 300 and facts.v2 == 0
    assert "partial_count" in _plan(people_facts(hr, sport))


def test_latest_stored_activities_of_few_and_unknown_people(spark):
    """Made-up activities; the newest ones belong to nobody in HR."""
    hr = spark.createDataFrame([(who, who, who, "Sales") for who in "abcd"],
                               "employee_id string, first_name string, last_name string, business_unit string")
    day = dt.datetime(2026, 1, 1)
    rows = [(n, "abcdxx"[n % 6] if n < 60 else "x", day + dt.timedelta(days=n // 2), None, None, None, None, None, day)
            for n in range(80)]
    activities = spark.createDataFrame(rows, schemas.ACTIVITIES)
    for known in ("abcd", "ab", ""):
        want = sorted(((r[2], r[0]) for r in rows if r[1] in list(known)), reverse=True)[:3]
        got = reports.latest_activities(activities, hr.where(F.col("employee_id").isin(*known)), 3, cleaned=True)
        assert [(r.start_date, r.activity_id) for r in got.collect()] == want


def test_stored_hashes_take_little_more_than_their_bytes(spark, scratch):
    """A hash has 16 bytes, written as 32 characters."""
    store = TableStore(spark, scratch)
    store.replace_tables({"hashes": spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("row_hash"))})
    size = sum(file.stat().st_size for file in Path(scratch).rglob("*.parquet"))
    assert size < 50_000 * 24
