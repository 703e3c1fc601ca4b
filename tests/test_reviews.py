"""Wellness dates, the reward timeline, replayed runs, anonymous figures and typing repairs against plain Python."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import Window, functions as F

from commute_rewards import schemas
from commute_rewards.functions import typed_alike
from commute_rewards.operators import wellness_dates
from commute_rewards.operators.backfill import run_id_at
from commute_rewards.operators.misspellings import id_repairs
from commute_rewards.operators.timeline import REWARD
from commute_rewards.operators.wellness_dates import late_activity_claims, wellness_periods
from commute_rewards.plans import reviews
from commute_rewards.plans.warehouse import REWARDS, Warehouse
from commute_rewards.policy import DEFAULT_POLICY
from commute_rewards.sources.tables import Sources

START = dt.datetime(2025, 1, 1)
THREE = DEFAULT_POLICY.with_(min_activities=3)


def _rows(spark, schema, rows):
    """Rows of a source table from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def _people(spark, sports):
    hr = [{"source_file": "f", "source_row": n, "employee_id": who} for n, who in enumerate(sports)]
    declared = [{**row, "declared_sport": sports[row["employee_id"]]} for row in hr]
    return _rows(spark, schemas.HR_ROWS, hr), _rows(spark, schemas.SPORT_ROWS, declared)


def _random_activities(seed, people):
    draw = random.Random(seed)
    rows = []
    for n in range(400):
        start = START + dt.timedelta(days=draw.randrange(60))
        row = {"activity_id": n, "employee_id": draw.choice(people), "start_date": start,
               "loaded_at": start + dt.timedelta(days=draw.choice([0, 0, 1, 20]))}
        rows += [row] * draw.choice([1, 1, 2])
        if draw.random() < 0.1:
            rows.append(row | {"start_date": start + dt.timedelta(days=3), "loaded_at": start + dt.timedelta(days=30)})
    return rows


def _first_times(rows, who):
    mine = {}
    for row in rows:
        if row["employee_id"] == who:
            start, arrival = mine.get(row["activity_id"], (row["start_date"], row["loaded_at"]))
            mine[row["activity_id"]] = min(start, row["start_date"]), min(arrival, row["loaded_at"])
    return list(mine.values())


def test_wellness_periods_equal_a_count_day_by_day(spark):
    people = ["a", *"b" * 6, "c", None]
    rows = _random_activities(1, people)
    hr, sports = _people(spark, {"a": "Running", "b": "Tennis", "c": None})
    got = {(r.employee_id, r.valid_from): (r.valid_to, r.n_peak)
           for r in wellness_periods(hr, sports, _rows(spark, schemas.ACTIVITIES, rows), 5, THREE).collect()}
    want = {}
    for who in ("a", "b"):
        starts = [start for start, _ in _first_times(rows, who)]
        open_from, peak = None, 0
        for day in (START + dt.timedelta(days=n) for n in range(80)):
            count = sum(start <= day < start + dt.timedelta(days=5) for start in starts)
            if count >= 3:
                open_from, peak = open_from or day, max(peak, count)
            elif open_from:
                want[who, open_from] = day, peak
                open_from, peak = None, 0
    assert got == want and len(want) > 3


def test_late_claims_equal_a_count_per_run(spark):
    rows = _random_activities(2, [f"e{n}" for n in range(40)] + [None])
    hr, sports = _people(spark, {f"e{n}": "Running" if n else None for n in range(40)})
    runs = [{"run_id": f"r{n}", "employee_id": f"e{who}", "created_at": START + dt.timedelta(days=n),
             "eligible_wellness": (None, True, False)[who % 3]} for n in (5, 12, 30, 31) for who in range(40)]
    got = {(r.run_id, r.employee_id): (r.n_known, r.n_done, r.complete_at, r.owed) for r in late_activity_claims(
        _rows(spark, schemas.REWARDS, runs), hr, sports, _rows(spark, schemas.ACTIVITIES, rows), THREE).collect()}
    want = {}
    for run in runs:
        arrivals = sorted(a for s, a in _first_times(rows, run["employee_id"]) if s <= run["created_at"])
        known = sum(a <= run["created_at"] for a in arrivals)
        if run["employee_id"] != "e0" and known < 3 <= len(arrivals):
            want[run["run_id"], run["employee_id"]] = known, len(arrivals), arrivals[2], run["eligible_wellness"] is not True
    assert got == want and len(want) > 3


def test_timeline_rebuilds_every_run(spark, scratch):
    draw = random.Random(3)
    # Two runs finished at the same time, and their names don't follow their order.
    finished = {"z": 0, "b": 1, "a": 1, "m": 2, "c": 3, "empty": 4}
    rows = [{"run_id": run, "employee_id": f"e{who}", "created_at": START + dt.timedelta(days=day),
             "prime_amount": draw.choice([None, Decimal("1.00")]), "wellness_days": draw.choice([0, 5]),
             "reward_category": draw.choice(["A", "a"]) if who % 2 else None}
            for run, day in finished.items() for who in range(60) if draw.random() < 0.9]
    history = _rows(spark, schemas.REWARDS, rows)
    wh = Warehouse(spark, scratch)
    periods = reviews.store_reward_timeline(wh, history)
    assert periods.agg(F.sum("n_runs")).first()[0] == len(rows) > periods.count()
    for run in [*finished, "unknown"]:
        want = Counter((r["employee_id"], *[r[c] for c in REWARD]) for r in rows if r["run_id"] == run)
        assert Counter(map(tuple, reviews.rewards_from_timeline(wh, run).collect())) == want


def test_replaying_twice_stores_the_same_runs_and_keeps_others(spark, data_root, scratch):
    s, wh = Sources(spark, f"{data_root}/odd"), Warehouse(spark, scratch)
    dates = [dt.datetime(2025, 6, 1, 2), dt.datetime(2025, 7, 1, 2)]
    wh.store.replace_slices_by(REWARDS, s.reward_history, "run_id")
    others = wh.rewards().count()
    inputs = (s.hr_rows, s.sport_rows, s.activities, s.geocode_cache)
    first = Counter(map(tuple, reviews.backfill_history(wh, *inputs, dates).collect()))
    assert first and Counter(map(tuple, reviews.backfill_history(wh, *inputs, dates).collect())) == first
    assert wh.rewards().count() == others + sum(first.values())
    reviews.backfill_history(wh, s.hr_rows.limit(0), *inputs[1:], dates[:1])
    assert wh.rewards([run_id_at(dates[0])]).isEmpty() and not wh.rewards([run_id_at(dates[1])]).isEmpty()


def test_anonymous_figures_leave_out_small_units_and_widen_the_last_band(spark, scratch):
    ages = {"big": [20, 20, 30, 40, 41, 42, 50], "small": [20, 30], None: [60, 60, 60]}
    rows = [{"source_file": "f", "source_row": n, "employee_id": f"{unit}{n}", "business_unit": unit,
             "birth_date": f"{2026 - age}-01-01", "gross_salary": None if n == 2 else 100.0 * n,
             "transport_mode": "Marche/running" if n % 2 else None}
            for unit, those in ages.items() for n, age in enumerate(those)]
    figures, left_out = reviews.release_anonymous_figures(Warehouse(spark, scratch), _rows(spark, schemas.HR_ROWS, rows), 3)
    got = {(r.business_unit, r.age_from, r.age_to): (r.n_employees, r.n_active, r.avg_salary) for r in figures.collect()}
    assert got == {("big", 20, 30): (3, 1, None), ("big", 40, 50): (4, 2, 450.0), (None, 60, 60): (3, 1, None)}
    assert left_out == 2


def test_typing_repairs(spark):
    forms = spark.createDataFrame([("É 1 a",), ("é1A",), ("ế",), ("",), (None,)], "t string")
    assert [r[0] for r in forms.select(typed_alike("t")).collect()] == ["e1a", "e1a", "e", "", None]
    # Misspelt IDs made up for the test: "x1" is like two employees' and so stays unknown.
    hr, _ = _people(spark, {"E 1": None, "X1": None, "x 1": None, "ok": None})
    typed = spark.createDataFrame([("é1",), ("e1",), ("x1",), ("ok",), ("E 1",), (" ",), (None,), ("new",)], "employee_id string")
    assert sorted(map(tuple, id_repairs(hr, typed, typed).collect())) == [("e1", "E 1"), ("é1", "E 1")]


def test_a_very_active_account_is_spread_over_tasks(spark, monkeypatch):
    """Made-up activities of one employee on 60 days; no task may hold most of them."""
    hr, sports = _people(spark, {"E1": "Golf"})
    rows = [dict(activity_id=i, employee_id="E1", start_date=dt.datetime(2026, 1, 1) + dt.timedelta(hours=i),
                 loaded_at=dt.datetime(2026, 6, 1)) for i in range(1440)]
    counted, total = [], wellness_dates.running_total
    monkeypatch.setattr(wellness_dates, "running_total", lambda *args: counted.append(args[0]) or total(*args))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = wellness_periods(hr, sports, _rows(spark, schemas.ACTIVITIES, rows), 5, THREE).collect()
        a_day = Window.partitionBy("employee_id", F.to_date("at")).orderBy("at")
        in_order = counted[0].withColumn("place", F.row_number().over(a_day)).where("place > 0")
        held = [r["count"] for r in in_order.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert [r.n_peak for r in found] == [120]
    assert max(held) < sum(held) / 2
