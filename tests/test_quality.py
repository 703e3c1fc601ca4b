"""Weighted checks, score and gate on known scenarios, with frames built here."""

import datetime as dt

from commute_rewards.operators.quality import expectation_suites, quality_checks, score_report

HR = ("employee_id string, last_name string, first_name string, birth_date string, hire_date string, "
      "address string, contract_type string, business_unit string, gross_salary double, transport_mode string, "
      "source_file string, source_row int")
SPORTS = "employee_id string, declared_sport string, source_file string, source_row int"
ACTS = ("activity_id bigint, employee_id string, start_date timestamp_ntz, end_date timestamp_ntz, "
        "sport_type string, distance_m int, elapsed_seconds int, comment string, loaded_at timestamp_ntz")
GEO = "employee_id string, geo_status string"
T = dt.datetime(2025, 3, 1, 8, 0)


def _hr(i, eid, salary=40000.0, mode="Marche/running", hire="2015-01-01"):
    return (eid, "N", "P", "1980-01-01", hire, None, "CDI", "X", salary, mode, "hr.xlsx", i + 2)


def _run(spark, hr, sports=(), acts=(), geo=()):
    h = spark.createDataFrame(list(hr), HR)
    s = spark.createDataFrame(list(sports), SPORTS)
    a = spark.createDataFrame(list(acts), ACTS)
    g = spark.createDataFrame(list(geo) or [(r[0], "OK") for r in hr], GEO)
    checks = quality_checks(h, s, a, None, commutes=g)
    report = score_report(checks, expectation_suites(h, s, a)).first()
    return {r.ordinal: r for r in checks.collect()}, report


def _act(i, dist=1000):
    return (i, "E001", T, T + dt.timedelta(hours=1), "Running", dist, 3600, None, T)


def test_clean(spark):
    checks, rep = _run(spark, [_hr(0, "E001"), _hr(1, "E002")], [("E001", "Running", "s.xlsx", 2)], [_act(1)])
    assert rep.score == 100 and rep.blocking is False
    assert all(c.status == "OK" for c in checks.values()) and len(checks) == 7


def test_duplicate(spark):
    checks, rep = _run(spark, [_hr(0, "E001"), _hr(1, "E001")])
    assert rep.score == 80 and checks[1].status == "ERREUR" and checks[1].value == 1 and not rep.blocking


def test_negative_distance(spark):
    checks, rep = _run(spark, [_hr(0, "E001")], acts=[_act(1, -100)])
    assert rep.score == 90 and checks[6].status == "WARNING" and checks[6].value == 1
    assert checks[6].detail == "Controle coherence physique"


def test_bad_salaries(spark):
    checks, rep = _run(spark, [_hr(0, "E001", 0.0), _hr(1, "E002", -500.0)])
    assert rep.score == 80 and checks[3].status == "ERREUR" and checks[3].value == 2


def test_below_threshold_blocks(spark):
    hr = [_hr(0, "E001"), _hr(1, "E001", 0.0), _hr(2, "E003", mode="INCONNU")]
    checks, rep = _run(spark, hr)
    assert rep.score == 55 and rep.blocking is True
    assert rep.failed_checks == ["Doublons ID salarie (RH)", "Salaires invalides (null / <= 0)",
                                 "Modes de deplacement inconnus"]


def test_all_fail(spark):
    hr = [_hr(0, "E001"), _hr(1, "E001", 0.0), _hr(2, "E003", mode="INCONNU", hire="2099-01-01")]
    checks, rep = _run(spark, hr, sports=[("E999", "Judo", "s.xlsx", 2)], acts=[_act(1, -100)],
                       geo=[("E001", "ALERTE")])
    assert rep.score == 25 and rep.blocking is True and rep.n_failed == 7


def test_blank_ids_count_as_one_value(spark):
    checks, _ = _run(spark, [_hr(0, None), _hr(1, None), _hr(2, "  "), _hr(3, "E1")])
    assert checks[1].value == 2


def test_suites_ignore_nulls_and_pass_on_empty(spark):
    h = spark.createDataFrame([_hr(0, "E1", None, None), _hr(1, "E1", 600000.0)], HR)
    s = spark.createDataFrame([], SPORTS)
    a = spark.createDataFrame([], ACTS)
    rows = {(r.suite, r.rule_no): r for r in expectation_suites(h, s, a).collect()}
    assert rows[("employees", 2)].n_failing == 2 and rows[("employees", 3)].n_failing == 1
    assert rows[("employees", 4)].n_failing == 1 and rows[("employees", 5)].success
    assert all(r.success for (suite, _), r in rows.items() if suite != "employees")
    assert len(rows) == 13
