"""Explicit schemas of the source tables and of the stored tables.

Tables are read with these schemas, so a run ID made only of digits stays
text. A column that the files lack reads as NULL; loads that must refuse such a
file read it with ``read_as_found`` and check its headers.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Decoded HR workbook rows, headers already mapped to canonical names.
HR_ROWS = _schema(
    ("employee_id", StringType()), ("last_name", StringType()), ("first_name", StringType()),
    ("birth_date", StringType()), ("hire_date", StringType()), ("address", StringType()),
    ("contract_type", StringType()), ("business_unit", StringType()),
    ("gross_salary", DoubleType()), ("transport_mode", StringType()), ("remark", StringType()),
    ("source_file", StringType()), ("source_row", IntegerType()),
)

SPORT_ROWS = _schema(
    ("employee_id", StringType()), ("declared_sport", StringType()),
    ("source_file", StringType()), ("source_row", IntegerType()),
)

ACTIVITIES = _schema(
    ("activity_id", LongType()), ("employee_id", StringType()),
    ("start_date", TimestampNTZType()), ("end_date", TimestampNTZType()),
    ("sport_type", StringType()), ("distance_m", IntegerType()),
    ("elapsed_seconds", IntegerType()), ("comment", StringType()),
    ("loaded_at", TimestampNTZType()),
)

GEOCODE_CACHE = _schema(
    ("cache_key", StringType()), ("provider", StringType()), ("address", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("cached_at", TimestampNTZType()),
)

REWARDS = _schema(
    ("run_id", StringType()), ("employee_id", StringType()), ("nb_activities", IntegerType()),
    ("eligible_prime", BooleanType()), ("prime_amount", DecimalType(10, 2)),
    ("eligible_wellness", BooleanType()), ("wellness_days", IntegerType()),
    ("reward_category", StringType()), ("geo_alert_prime", BooleanType()),
    ("row_hash", StringType()), ("pipeline_version", StringType()),
    ("created_at", TimestampNTZType()),
)

RUN_LEDGER = _schema(
    ("run_id", StringType()), ("run_date", TimestampNTZType()),
    ("pipeline_version", StringType()), ("status", StringType()), ("dq_score", IntegerType()),
    ("n_employees", IntegerType()), ("n_prime", IntegerType()), ("n_wellness", IntegerType()),
    ("total_cost_eur", DecimalType(12, 2)), ("n_geo_alerts", IntegerType()),
    ("duration_seconds", DecimalType(8, 2)), ("details_json", StringType()),
)

# Clean employees table, as written by the HR ingest.
EMPLOYEES = _schema(
    ("employee_id", StringType()), ("last_name", StringType()), ("first_name", StringType()),
    ("birth_date", DateType()), ("hire_date", DateType()), ("address", StringType()),
    ("postal_code", StringType()), ("contract_type", StringType()),
    ("business_unit", StringType()), ("gross_salary", DecimalType(10, 2)),
    ("transport_mode", StringType()),
)

EMPLOYEE_SPORTS = _schema(
    ("employee_id", StringType()), ("declared_sport", StringType()),
    ("source_file", StringType()), ("source_row", IntegerType()),
)

# Employees as the previous load left them, with the commute check of that time.
STORED_EMPLOYEES = _schema(
    ("employee_id", StringType()), ("address", StringType()), ("gross_salary", DecimalType(10, 2)),
    ("transport_mode", StringType()), ("distance_km", DoubleType()), ("geo_status", StringType()),
    ("geo_reason", StringType()), ("loaded_at", TimestampNTZType()),
)

# Positions of addresses from a source of its own, independent of the geocode cache.
GAZETTEER = _schema(
    ("place_id", LongType()), ("address", StringType()), ("lat", DoubleType()), ("lon", DoubleType()),
)

# Rewards of later runs, whose fingerprints stay the same while an employee's inputs do.
AUDITED_REWARDS = _schema(
    ("run_id", StringType()), ("employee_id", StringType()), ("prime_amount", DecimalType(10, 2)),
    ("wellness_days", IntegerType()), ("reward_category", StringType()), ("row_hash", StringType()),
    ("pipeline_version", StringType()), ("created_at", TimestampNTZType()),
)

OUTBOX = _schema(
    ("message_id", LongType()), ("run_id", StringType()), ("position", IntegerType()), ("body", StringType()),
    ("queued_at", TimestampNTZType()),
)

DELIVERY_LOG = _schema(
    ("attempt_id", LongType()), ("message_id", LongType()), ("attempted_at", TimestampNTZType()),
    ("http_status", IntegerType()),
)

SOURCE_SCHEMAS = {
    "hr_rows": HR_ROWS,
    "sport_rows": SPORT_ROWS,
    "activities": ACTIVITIES,
    "geocode_cache": GEOCODE_CACHE,
    "reward_history": REWARDS,
    "run_ledger": RUN_LEDGER,
    "stored_employees": STORED_EMPLOYEES,
    "gazetteer": GAZETTEER,
    "audited_rewards": AUDITED_REWARDS,
    "outbox": OUTBOX,
    "delivery_log": DELIVERY_LOG,
}
