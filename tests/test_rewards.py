"""Reward rules on known fixture rows and on odd inputs."""

from decimal import Decimal

import numpy as np

from commute_rewards.operators.rewards import apply_reward_rules, fingerprint_text, row_hash
from commute_rewards.policy import DEFAULT_POLICY

INPUT_SCHEMA = ("employee_id string, gross_salary decimal(10,2), transport_mode string, declared_sport string, "
                "nb_activities int, geo_status string, business_unit string")
ROWS = [
    ("E001", Decimal("50000"), "Vélo/Trottinette/Autres", "Running", 20, "OK", "A"),
    ("E002", Decimal("40000"), "Marche/running", None, 0, "OK", "A"),
    ("E003", Decimal("60000"), "véhicule thermique/électrique", "Tennis", 30, "N/A", "B"),
    ("E004", Decimal("35000"), "Transports en commun", None, 0, "N/A", "B"),
    ("E005", Decimal("45000"), "Marche/running", "Natation", 18, "ALERTE", "B"),
    ("E006", Decimal("55000"), "Vélo/Trottinette/Autres", "Football", 15, "OK", "C"),
    ("E007", Decimal("42000"), "Vélo/Trottinette/Autres", "Rugby", 14, "OK", "C"),
]


def _ruled(spark, rows=ROWS, policy=DEFAULT_POLICY):
    return {r.employee_id: r for r in apply_reward_rules(spark.createDataFrame(rows, INPUT_SCHEMA), policy).collect()}


def test_benefit_matrix(spark):
    got = _ruled(spark)
    expected = {
        "E001": (Decimal("2500.00"), 5, "Prime + Bien-être"), "E002": (Decimal("2000.00"), 0, "Prime uniquement"),
        "E003": (Decimal("0.00"), 5, "Bien-être uniquement"), "E004": (Decimal("0.00"), 0, "Aucun avantage"),
        "E005": (Decimal("0.00"), 5, "Bien-être uniquement"), "E006": (Decimal("2750.00"), 5, "Prime + Bien-être"),
        "E007": (Decimal("2100.00"), 0, "Prime uniquement"),
    }
    for eid, (prime, days, cat) in expected.items():
        assert (got[eid].prime_amount, got[eid].wellness_days, got[eid].reward_category) == (prime, days, cat)
    assert [e for e, r in got.items() if r.geo_alert_prime] == ["E005"]
    assert sum(r.prime_amount for r in got.values()) == Decimal("9350.00")


def test_null_inputs_are_false(spark):
    rows = [("X1", None, "Marche/running", None, 0, "OK", None), ("X2", Decimal("1000"), None, "Judo", 15, None, None),
            ("X3", Decimal("1000"), "Marche/running", "Judo", 15, "INCONNU", None),
            ("X4", Decimal("1000"), "Marche/running", "Judo", 15, None, None)]
    got = _ruled(spark, rows)
    assert got["X1"].eligible_prime is True and got["X1"].prime_amount is None
    assert got["X2"].eligible_prime is False and got["X2"].geo_alert_prime is False
    assert got["X2"].eligible_wellness is True
    assert got["X3"].eligible_prime is False and got["X3"].geo_alert_prime is False
    assert got["X4"].eligible_prime is False and got["X4"].geo_alert_prime is False


def test_bonus_rounds_half_even_on_doubles(spark):
    # 41236.50 * 0.05 = 2061.825 in decimal, just below in binary
    rows = [("R1", Decimal("41236.50"), "Marche/running", None, 0, "OK", None),
            ("R2", Decimal("41236.57"), "Marche/running", None, 0, "OK", None)]
    got = _ruled(spark, rows)
    for eid, salary in (("R1", 41236.50), ("R2", 41236.57)):
        expected = Decimal(repr(float(np.rint(salary * 0.05 * 100) / 100))).quantize(Decimal("0.01"))
        assert got[eid].prime_amount == expected


def test_fingerprints(spark):
    rows = [("12345", Decimal("50000.00"), "Vélo/Trottinette/Autres", "Running", 20),
            ("E002", Decimal("40000.00"), "Marche/running", None, 0),
            ("X", None, None, None, 0), ("S", Decimal("41236.50"), "m", "s", 1), ("T", Decimal("41236.57"), "m", "s", 1)]
    df = spark.createDataFrame(rows, "employee_id string, gross_salary decimal(10,2), transport_mode string, "
                                     "declared_sport string, nb_activities int")
    got = df.select(fingerprint_text().alias("t"), row_hash().alias("h")).collect()
    assert got[0].h == "189d898e6ea0b80de27e1b5be454f634"
    assert got[1].t == "E002|40000.0|Marche/running|None|0" and got[1].h == "626a8f9947c0b922b31fe3409e8a93ed"
    assert got[2].t == "X|nan|None|None|0"
    assert got[3].t == "S|41236.5|m|s|1" and got[4].t == "T|41236.57|m|s|1"


def test_fifteen_activities_is_the_threshold(spark):
    rows = [("A", Decimal("1"), "x", "Judo", 14, "N/A", None), ("B", Decimal("1"), "x", "Judo", 15, "N/A", None)]
    got = _ruled(spark, rows)
    assert got["A"].eligible_wellness is False and got["B"].eligible_wellness is True


def test_rate_changes_amount_not_hash(spark):
    base, high = _ruled(spark), _ruled(spark, policy=DEFAULT_POLICY.with_(bonus_rate=0.07))
    assert high["E001"].prime_amount == Decimal("3500.00")
    assert all(base[e].row_hash == high[e].row_hash for e in base)
