"""The job's stored tables and how they are seeded from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from commute_rewards import schemas
from commute_rewards.sources.store import TableStore
from commute_rewards.sources.tables import Sources

# Stored table names and schemas. Rewards are sliced by run, one slice per run_id.
REWARDS = "rewards"
LEDGER = "run_ledger"
EMPLOYEES = "employees"
SPORTS = "employee_sports"
ACTIVITIES = "activities"
QUARANTINE = "activity_quarantine"
GEOCODE_CACHE = "geocode_cache"
HR_ROWS = "hr_rows"
SPORT_ROWS = "sport_rows"
ACTIVITY_FEED = "activity_feed"
COMMUTE_CHECKS = "commute_checks"
GEOCODE_MISSES = "geocode_misses"
QUALITY_REPORTS = "quality_reports"
EMPLOYEE_CHANGES = "employee_changes"
NEXT_GEOCODE_CACHE = "next_geocode_cache"
COMMUTE_CHANGES = "commute_changes"
OUTBOX = "outbox"
DELIVERY_LOG = "delivery_log"
DELIVERY_STATE = "delivery_state"
REWARD_PERIODS = "reward_periods"
RUN_ORDER = "run_order"
BONUS_CHANGES = "bonus_changes"
ANONYMOUS_RELEASE = "anonymous_release"
MISSPELT_CLAIMS = "misspelt_claims"

def _extended(schema: StructType, name: str, kind) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, kind, True)])


QUARANTINE_SCHEMA = _extended(schemas.ACTIVITIES, "broken_rules", ArrayType(StringType()))
STORED_EMPLOYEES_SCHEMA = StructType(list(schemas.EMPLOYEES.fields) + [
    StructField("distance_km", DoubleType(), True), StructField("geo_status", StringType(), True),
    StructField("geo_reason", StringType(), True), StructField("loaded_at", TimestampNTZType(), True)])
STORED_SPORTS_SCHEMA = _extended(schemas.EMPLOYEE_SPORTS, "loaded_at", TimestampNTZType())
COMMUTE_CHECKS_SCHEMA = StructType([
    StructField("employee_id", StringType(), True), StructField("transport_mode", StringType(), True),
    StructField("distance_km", DoubleType(), True), StructField("geo_status", StringType(), True),
    StructField("geo_reason", StringType(), True)])
EMPLOYEE_CHANGES_SCHEMA = ("employee_id string, change string, address string, gross_salary decimal(10,2), "
                           "transport_mode string, distance_km double, geo_status string, geo_reason string")
COMMUTE_CHANGES_SCHEMA = ("employee_id string, distance_before double, status_before string, distance_after double, "
                          "status_after string, changed boolean")
DELIVERY_STATE_SCHEMA = ("message_id bigint, run_id string, state string, n_attempts bigint, "
                         "delivered_at timestamp_ntz, send_order int")


class Warehouse:
    """Typed access to the stored tables of one deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def rewards(self, run_ids: list[str] | None = None) -> DataFrame:
        return self.store.read(REWARDS, schemas.REWARDS, run_ids)

    def ledger(self) -> DataFrame:
        return self.store.read(LEDGER, schemas.RUN_LEDGER)

    def hr_rows(self) -> DataFrame:
        return self.store.read(HR_ROWS, schemas.HR_ROWS)

    def sport_rows(self) -> DataFrame:
        return self.store.read(SPORT_ROWS, schemas.SPORT_ROWS)

    def activity_feed(self) -> DataFrame:
        return self.store.read(ACTIVITY_FEED, schemas.ACTIVITIES)

    def geocode_cache(self) -> DataFrame:
        return self.store.read(GEOCODE_CACHE, schemas.GEOCODE_CACHE)

    def employees(self) -> DataFrame:
        return self.store.read(EMPLOYEES, STORED_EMPLOYEES_SCHEMA)

    def sports(self) -> DataFrame:
        return self.store.read(SPORTS, STORED_SPORTS_SCHEMA)

    def activities(self) -> DataFrame:
        return self.store.read(ACTIVITIES, schemas.ACTIVITIES)

    def commute_checks(self) -> DataFrame:
        return self.store.read(COMMUTE_CHECKS, COMMUTE_CHECKS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE, QUARANTINE_SCHEMA)

    def employee_changes(self) -> DataFrame:
        """What the latest refresh changed, one row per stored or new employee."""
        return self.store.read(EMPLOYEE_CHANGES, EMPLOYEE_CHANGES_SCHEMA)

    def commute_changes(self) -> DataFrame:
        """Distances and statuses before and after the geocode cache was last rebuilt."""
        return self.store.read(COMMUTE_CHANGES, COMMUTE_CHANGES_SCHEMA)

    def outbox(self) -> DataFrame:
        return self.store.read(OUTBOX, schemas.OUTBOX)

    def delivery_log(self) -> DataFrame:
        return self.store.read(DELIVERY_LOG, schemas.DELIVERY_LOG)

    def delivery_state(self) -> DataFrame:
        return self.store.read(DELIVERY_STATE, DELIVERY_STATE_SCHEMA)


# Every table a warehouse can be seeded with from a folder of source tables.
SEEDED_TABLES = frozenset({HR_ROWS, SPORT_ROWS, ACTIVITY_FEED, LEDGER, GEOCODE_CACHE, REWARDS})


def seed_warehouse(spark: SparkSession, sources_dir: str, root: str,
                   tables: frozenset[str] | set[str] = SEEDED_TABLES) -> Warehouse:
    """Copy source tables into a fresh store: raw inputs, the cache, rewards by run, the ledger.

    Only the named tables are copied, so a job that touches the ledger alone
    does not rewrite the activity feed. Rewards are written in one
    partitioned job, one slice per run.
    """
    src = Sources(spark, sources_dir)
    wh = Warehouse(spark, root)
    whole = {HR_ROWS: lambda: src.hr_rows, SPORT_ROWS: lambda: src.sport_rows,
             ACTIVITY_FEED: lambda: src.activities, LEDGER: lambda: src.run_ledger}
    frames = {name: read() for name, read in whole.items() if name in tables}
    if frames:
        wh.store.replace_tables(frames, note="seed sources")
    if GEOCODE_CACHE in tables:
        wh.store.replace_slices(GEOCODE_CACHE, {"seed": src.geocode_cache}, note="seed cache")
    if REWARDS in tables:
        wh.store.replace_slices_by(REWARDS, src.reward_history, "run_id", note="seed rewards")
    return wh
