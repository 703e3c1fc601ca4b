"""Refreshes, corrections, the rebuilt geocode cache and the sender of messages: repeats, stops and odd input."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commute_rewards import schemas
from commute_rewards.operators import rewards
from commute_rewards.plans import delivery, jobs, queries as q, upkeep
from commute_rewards.plans.warehouse import (
    DELIVERY_LOG, EMPLOYEES, GEOCODE_CACHE, HR_ROWS, OUTBOX, REWARDS, SPORT_ROWS, Warehouse, seed_warehouse,
)
from commute_rewards.sources.tables import Sources

WHEN = dt.datetime(2026, 6, 1, 2, 0)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture()
def employee_store(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    wh.store.replace_tables({EMPLOYEES: Sources(spark, small).stored_employees})
    return wh


def test_second_refresh_finds_nothing_to_change(spark, small, employee_store):
    s = Sources(spark, small)
    before = {r.employee_id for r in employee_store.employees().collect()}
    first = upkeep.refresh_employees(employee_store, s.hr_rows, s.geocode_cache, WHEN)
    assert first["joined"] > 0 and first["left"] > 0 and first["changed"] > 0
    gone = {r.employee_id for r in upkeep.leavers(employee_store).collect()}
    after = {r.employee_id for r in employee_store.employees().collect()}
    assert len(gone) == first["left"] and gone <= before and not gone & after
    second = upkeep.refresh_employees(employee_store, s.hr_rows, s.geocode_cache, WHEN + dt.timedelta(days=1))
    assert second == {"unchanged": len(after)}
    stamps = {r.loaded_at for r in employee_store.employees().select("loaded_at").distinct().collect()}
    assert WHEN + dt.timedelta(days=1) not in stamps


def test_refresh_keeps_old_checks_unless_address_or_mode_changed(spark, scratch):
    wh = Warehouse(spark, scratch)
    old = dt.datetime(2026, 5, 1)
    stored = [("raise", "a", Decimal("1.00"), "Marche/running", 99.0, "ALERTE", "old", old),
              ("mover", "a", Decimal("1.00"), "Marche/running", 99.0, "ALERTE", "old", old),
              ("never", "a", Decimal("1.00"), "Marche/running", None, None, None, old),
              ("gone", "a", Decimal("1.00"), "Marche/running", 99.0, "ALERTE", "old", old)]
    wh.store.replace_tables({EMPLOYEES: spark.createDataFrame(stored, schemas.STORED_EMPLOYEES)})
    blank = {f: None for f in schemas.HR_ROWS.names}
    people = [("raise", "a", 2.0), ("mover", "b", 1.0), ("never", "a", 1.0), ("new", None, 1.0), (" ", "a", 1.0)]
    hr = spark.createDataFrame([tuple({**blank, "employee_id": who, "address": where, "gross_salary": pay,
                                       "transport_mode": "Marche/running", "source_file": "f", "source_row": n}.values())
                                for n, (who, where, pay) in enumerate(people)], schemas.HR_ROWS)
    cache = spark.createDataFrame([("google::b", "google", "b", 43.5657, 3.9001, old)], schemas.GEOCODE_CACHE)
    assert upkeep.refresh_employees(wh, hr, cache, WHEN) == {"changed": 2, "unchanged": 1, "joined": 1, "left": 1}
    got = {r.employee_id: (r.change, r.distance_km, r.geo_status) for r in wh.employee_changes().collect()}
    assert got == {"raise": ("changed", 99.0, "ALERTE"), "mover": ("changed", 0.0, "OK"),
                   "never": ("unchanged", None, "INCONNU"), "new": ("joined", None, "INCONNU"),
                   "gone": ("left", None, None)}


def _by_id(df):
    return {r.employee_id: tuple(r) for r in df.collect()}


def test_correction_changes_one_person_and_keeps_earlier_runs(spark, small, scratch):
    s = Sources(spark, small)
    wh = seed_warehouse(spark, small, scratch, {HR_ROWS, SPORT_ROWS, REWARDS})
    jobs.hr_ingest_job(wh, wh.hr_rows())
    columns = [c for c in schemas.REWARDS.names if c not in ("run_id", "created_at")]
    plain = _by_id(rewards.compute_rewards(s.hr_rows, s.sport_rows, s.activities, s.geocode_cache, "x").select(columns))
    runs = wh.rewards().count()
    who = s.activities.groupBy("employee_id").count().join(
        wh.employees().where("transport_mode <> 'Marche/running'"), "employee_id").orderBy(
        F.desc("count"), "employee_id").first()["employee_id"]
    stored = _by_id(wh.employees())
    changes = {"gross_salary": 52_000.00, "transport_mode": "Marche/running", "declared_sport": None}
    for run in ("first", "second"):
        got = upkeep.rectify_employee(wh, s.activities, s.geocode_cache, who, changes, run, WHEN)
        assert [r.employee_id for r in got.where("rectified").collect()] == [who]
        new = _by_id(got.select(columns))
        assert {k for k in plain if plain[k] != new[k]} == {who} and set(new) == set(plain)
        theirs = got.where("rectified").first()
        assert not theirs.eligible_wellness and (theirs.prime_amount == Decimal("2600.00")) == theirs.eligible_prime
    assert wh.rewards().count() == runs + 2 * len(plain)
    now = _by_id(wh.employees())
    assert {k for k in stored if stored[k] != now[k]} == {who}
    assert wh.employees().where(F.col("employee_id") == who).first().geo_status in ("OK", "ALERTE", "INCONNU")


def test_correction_of_an_unknown_employee_changes_nothing(spark, small):
    plain = q.compute_rewards(spark, small)
    got = q.rectify_employee(spark, small, employee_id="nobody")
    assert got.where("rectified").isEmpty()
    assert got.drop("rectified").exceptAll(plain.select(got.drop("rectified").columns)).isEmpty()
    with pytest.raises(ValueError, match="last_name"):
        q.rectify_employee(spark, small, corrections={"last_name": "X"})


def test_old_geocode_cache_stays_until_the_new_one_is_complete(spark, small, scratch, monkeypatch):
    s = Sources(spark, small)
    wh = seed_warehouse(spark, small, scratch, {GEOCODE_CACHE})
    before = wh.geocode_cache().count()

    def fail(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken:
        broken.setattr(upkeep, "recheck_commutes", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            upkeep.rebuild_geocode_cache(wh, s.hr_rows, s.gazetteer, WHEN)
    assert wh.geocode_cache().count() == before
    upkeep.rebuild_geocode_cache(wh, s.hr_rows, s.gazetteer, WHEN)
    cache = wh.geocode_cache()
    assert {r.cached_at for r in cache.select("cached_at").distinct().collect()} == {WHEN}
    assert cache.count() == cache.select("address").distinct().count()
    assert cache.where("lat IS NULL").count() > 0  # failures are cached too


class Receiver:
    """Made up for the test: takes messages, and stops or refuses at given ones."""

    def __init__(self, refuse=(), stop_at=None):
        self.got, self.refuse, self.stop_at = [], set(refuse), stop_at

    def __call__(self, message_id, body):
        if message_id == self.stop_at:
            self.stop_at = None
            raise KeyboardInterrupt
        if message_id in self.refuse:
            self.refuse.remove(message_id)
            raise TimeoutError
        self.got.append(message_id)
        return 200


def test_restarted_sender_neither_repeats_nor_drops(spark, scratch):
    wh = Warehouse(spark, scratch)
    queued = [(i, "run", 10 - i // 2, f"text {i}", WHEN) for i in range(10)] + [(99, "other", 1, "text", WHEN)]
    wh.store.replace_tables({OUTBOX: spark.createDataFrame(queued, schemas.OUTBOX)})
    log = spark.createDataFrame([(1, 9, WHEN, 200), (1, 9, WHEN, 200), (2, 8, WHEN, 503)], schemas.DELIVERY_LOG)
    wh.store.replace_slices(DELIVERY_LOG, {"earlier": log})
    receiver = Receiver(refuse={6}, stop_at=4)
    with pytest.raises(KeyboardInterrupt):
        delivery.send_messages(wh, "run", receiver)
    assert receiver.got == [8, 7]  # 9 was delivered before, 6 timed out, the sender stopped at 4
    assert delivery.send_messages(wh, "run", receiver, most=2) == 2
    assert delivery.send_messages(wh, "run", receiver) == 5
    assert delivery.send_messages(wh, "run", receiver) == 0
    assert receiver.got == [8, 7, 6, 4, 5, 2, 3, 0, 1]
    state = {r.message_id: (r.state, r.n_attempts, r.send_order) for r in wh.delivery_state().collect()}
    assert state[9] == ("delivered", 1, None) and state[8] == ("delivered", 2, None)
    assert state[6] == ("delivered", 2, None) and state[4] == ("delivered", 2, None)
    assert state[99] == ("pending", 0, 1)
