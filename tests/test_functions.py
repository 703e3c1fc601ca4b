"""Scalar expressions on small hand-built rows, including odd values."""

import datetime as dt

from commute_rewards.functions import (
    completed_years, duration_text, haversine_km, one_decimal, parse_typed_date, postal_code, pseudo_id,
)
from commute_rewards.operators.geo import commute_status


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_postal_code(spark):
    rows = [("1362 Avenue des Platanes, 34970 Lattes",), ("10 rue de Rivoli, 75001 Paris",),
            ("Boîte 12345 colis 67890",), ("Sans code postal",), (None,), ("123456 rue, 1234",),
            ("lot 54321, 34000 Ville",), ("x １２３４５ y",), ("abc12345 def",), ("A_12345",)]
    got = _one(spark, postal_code("a"), rows, "a string")
    assert got == ["34970", "75001", "12345", None, None, None, "54321", "１２３４５", None, None]


def test_parse_typed_date(spark):
    rows = [("1990-02-28",), (" 2001-05-07",), ("17/03/1968",), ("31/02/1990",), ("1988-13-01",),
            ("12.03.1979",), ("45123",), ("N/A",), ("",), (None,), ("29/02/2000",), ("29/02/1900",),
            ("2001-5-7",), ("2099-01-01",)]
    got = _one(spark, parse_typed_date("d"), rows, "d string")
    assert got == [dt.date(1990, 2, 28), dt.date(2001, 5, 7), dt.date(1968, 3, 17), None, None, None, None,
                   None, None, None, dt.date(2000, 2, 29), None, None, dt.date(2099, 1, 1)]


def test_completed_years_leap_day(spark):
    rows = [(dt.date(2000, 2, 29),), (dt.date(2001, 3, 1),), (dt.date(1990, 6, 1),), (dt.date(2030, 1, 1),)]
    assert _one(spark, completed_years("d", dt.date(2026, 2, 28)), rows, "d date") == [25, 24, 35, -3]
    assert _one(spark, completed_years("d", dt.date(2026, 3, 1)), rows, "d date")[0] == 26


def test_haversine_known_points(spark):
    rows = [(43.5657, 3.9001), (43.6108, 3.8767), (None, 3.0), (44.0, None)]
    got = _one(spark, haversine_km("lat", "lon", 43.5657, 3.9001), rows, "lat double, lon double")
    assert got[0] == 0.0 and got[2] is None and got[3] is None
    paris = _one(spark, haversine_km("lat", "lon", 43.6108, 3.8767), [(48.8566, 2.3522)], "lat double, lon double")
    assert 590 <= paris[0] <= 610
    one_degree = _one(spark, haversine_km("lat", "lon", 44.0, 3.0), [(43.0, 3.0)], "lat double, lon double")
    assert 110 <= one_degree[0] <= 112
    a = _one(spark, haversine_km("lat", "lon", 43.5, 3.9), [(48.0, 2.0)], "lat double, lon double")[0]
    b = _one(spark, haversine_km("lat", "lon", 48.0, 2.0), [(43.5, 3.9)], "lat double, lon double")[0]
    assert a == b


def test_one_decimal_uses_binary_value(spark):
    assert _one(spark, one_decimal("x"), [(12.35,), (10.0,), (1234.56,), (0.05,)], "x double") == \
        ["12.3", "10.0", "1234.6", "0.1"]


def test_commute_status_cases(spark):
    rows = [("Marche/running", 10.0), ("Marche/running", 15.0), ("Marche/running", 50.0),
            ("Marche/running", None), ("Marche/running", float("nan")), ("Vélo/Trottinette/Autres", 20.0),
            ("Vélo/Trottinette/Autres", 30.0), ("Transports en commun", 100.0), (None, 3.0),
            ("Marche/running ", 3.0), ("Marche/running", 12.35)]
    status, reason = commute_status()
    got = spark.createDataFrame(rows, "transport_mode string, distance_km double").select(
        status.alias("s"), reason.alias("r")).collect()
    assert [g.s for g in got] == ["OK", "OK", "ALERTE", "INCONNU", "INCONNU", "OK", "ALERTE", "N/A", "N/A",
                                  "N/A", "OK"]
    assert got[0].r == "10.0 km <= 15.0 km"
    assert got[2].r == "50.0 km > 15.0 km — déclaration suspecte"
    assert got[3].r == "Distance non calculable" and got[7].r == "Mode non contrôlé"
    assert got[10].r == "12.3 km <= 15.0 km"


def test_duration_text(spark):
    rows = [(0,), (60,), (1800,), (3600,), (4617,), (7200,), (59,), (100000,), (None,)]
    assert _one(spark, duration_text("s"), rows, "s int") == \
        ["0 min", "1 min", "30 min", "1h00", "1h16", "2h00", "0 min", "27h46", "0 min"]


def test_pseudo_id(spark):
    assert _one(spark, pseudo_id("e"), [("E001",)], "e string") == ["a6634568695c7bd7"]
