"""Merged sessions, unrecorded rule changes, caller's expectations and alerts against plain Python."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from commute_rewards import schemas
from commute_rewards.operators.alerts import failure_alerts
from commute_rewards.operators.common import running_total
from commute_rewards.operators.expectations import Rule, caller_expectations
from commute_rewards.operators.rule_changes import rehash_unchanged_runs
from commute_rewards.operators.sessions import session_counts

DAY = dt.datetime(2025, 3, 1)


def _activities(spark, spans):
    rows = [(n, who, start, end, None, None, None, None, DAY) for n, (who, start, end) in enumerate(spans)]
    return spark.createDataFrame(rows, schemas.ACTIVITIES)


def _merged(spans):
    spans = sorted((s, e if e is not None and e >= s else s) for s, e in spans)
    count, latest = 0, None
    for start, end in spans:
        count += latest is None or start > latest
        latest = end if latest is None else max(latest, end)
    return count


def test_sessions_equal_a_plain_merge(spark):
    minutes = lambda m: DAY + dt.timedelta(minutes=m)
    spans = [("touch", minutes(0), minutes(10)), ("touch", minutes(10), minutes(20)),
             ("nested", minutes(0), minutes(60)), ("nested", minutes(5), minutes(6)), ("nested", minutes(30), minutes(61)),
             ("reversed", minutes(0), minutes(-60)), ("reversed", minutes(-30), minutes(-29)),
             ("endless", minutes(0), None), ("endless", minutes(0), None), ("endless", minutes(1), None),
             ("days", minutes(0), minutes(5000)), ("days", minutes(3000), minutes(3001)), ("days", minutes(5001), None),
             (None, minutes(0), minutes(1))]
    draw = random.Random(1)
    for who in ("a", "b", "c"):
        for _ in range(300):
            start = draw.randrange(20_000)
            length = draw.choice([None, -5, 0, 1, 10, 45, 3000 if draw.random() < 0.02 else 30])
            spans.append((who, minutes(start), None if length is None else minutes(start + length)))
    got = {r.employee_id: r.n_sessions for r in session_counts(_activities(spark, spans)).collect()}
    want = {who: _merged([(s, e) for w, s, e in spans if w == who]) for who in {w for w, _, _ in spans} - {None}}
    assert got == want
    assert (got["touch"], got["nested"], got["reversed"], got["endless"], got["days"]) == (1, 1, 2, 2, 2)


def test_running_total_over_many_ranges(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "b", None]), draw.randrange(100), n, draw.randrange(3)) for n in range(500)]
    df = spark.createDataFrame(rows, "k string, place int, n int, v int")
    got = {r.n: r.total for r in running_total(df, F.col("v"), ["k"], F.floor(F.col("place") / 7), ["place", "n"],
                                               "total").collect()}
    assert got == {n: sum(v2 for k2, p2, n2, v2 in rows if k2 == k and (p2, n2) <= (p, n)) for k, p, n, _ in rows}


def _audited(run, day, prime, days, category, fingerprint, version):
    return (run, "e", None if prime is None else Decimal(prime), days, category, fingerprint, version,
            DAY + dt.timedelta(days=day))


def test_rewards_meet_the_latest_run_with_the_same_fingerprint(spark):
    rows = [_audited("z", 0, "1", 5, "A", "f", "1"), _audited("b", 1, "9", 5, "B", "other", "1"),
            _audited("a", 2, "2", 5, "A", "f", "1"), _audited("c", 3, "2", 5, "A", "f", "2"),
            _audited("d", 4, None, 5, "A", "f", "3"), _audited("e", 5, None, 5, "a", "f", "3")]
    got = {r.run_after: (r.run_before, r.prime_before, r.prime_after, r.unrecorded)
           for r in rehash_unchanged_runs(spark.createDataFrame(rows, schemas.AUDITED_REWARDS)).collect()}
    assert got == {"a": ("z", Decimal("1.00"), Decimal("2.00"), True), "d": ("c", Decimal("2.00"), None, False),
                   "e": ("d", None, None, True)}


def test_expectations_share_and_rules_that_cannot_run(spark):
    rows = [("a", 1.0, 10, None)] * 2 + [("b", 2.0, 20, None)] * 7 + [(None, None, None, None)]
    table = spark.createDataFrame(rows, "name string, pay double, `odd.name` int, none string")
    rules = (Rule("between", "pay", 0.77, low=2, high=9), Rule("between", "pay", 0.78, low=2, high=9),
             Rule("not_null", "name", 0.9), Rule("not_null", "name", 0.91), Rule("unique", "name"),
             Rule("in_set", "none", values=("x",)), Rule("between", "name", low=1, high=2), Rule("between", "pay"),
             Rule("mystery", "pay"), Rule("not_null", "absent"), Rule("not_null", "odd.name", 0.5))
    got = {r.rule_no: (r.success, r.n_failing, r.suite_total, r.suite_passed)
           for r in caller_expectations({"t": table}, {"s": ("t", rules), "other": ("t", rules[:1])})
           .where("suite = 's'").collect()}
    assert [got[n][:2] for n in sorted(got)] == [
        (True, 2), (False, 2), (True, 1), (False, 1), (False, 9), (True, 0), (False, 9), (False, None), (False, None),
        (False, None), (True, 1)]
    assert {g[2:] for g in got.values()} == {(11, 4)}


def test_alerts_read_any_stored_details(spark):
    # Details as different versions may have stored them, made up for the test.
    details = {
        "good": '{"checks": [{"name": "A", "status": "OK"}, {"name": "B", "status": "ERREUR"}, {"name": "C"}]}',
        "nameless": '{"checks": [{"status": "ERREUR"}, {"name": null, "status": "x"}, "text", null, {"name": "D"}]}',
        "object": '{"checks": {"name": "A", "status": "ERREUR"}}', "cut": '{"checks": [{"name": "A"}', "none": None,
        "other": '{"kpis": 1}', "list": "[1, 2]", "empty": ""}
    rows = [(run, DAY, "1", None, 80, None, None, None, None, None, None, text) for run, text in details.items()]
    rows += [("low", DAY, "1", "success", 79, *[None] * 7), ("scoreless", DAY, "1", "DQ_CHECKED", *[None] * 8),
             ("fine", DAY, "1", "SUCCESS", 10, *[None] * 7)]
    got = {r.run_id: r for r in failure_alerts(spark.createDataFrame(rows, schemas.RUN_LEDGER)).collect()}
    assert "fine" not in got and len(got) == len(rows) - 1
    assert got["good"].failed_checks == ["B", "C"] and got["nameless"].failed_checks == ["D"]
    assert all(got[run].failed_checks == [] for run in ("object", "cut", "none", "other", "list", "empty"))
    assert (got["good"].reason, got["low"].reason, got["scoreless"].reason) == ("stopped", "blocked", "unknown")
    assert "good" in got["good"].message and "B, C" in got["good"].message
