"""Read the job's input tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commute_rewards.schemas import SOURCE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(base, name))


def read_as_found(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with the columns its files really have, so that headers can be checked.

    Declared columns have their declared type.
    """
    path = table_path(base, name)
    declared = {field.name: field for field in SOURCE_SCHEMAS[name].fields}
    found = [declared.get(field.name, field) for field in spark.read.parquet(path).schema.fields]
    return spark.read.schema(StructType(found)).parquet(path)


class Sources:
    """Lazy handles on the input tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base, name)

    @property
    def hr_rows(self) -> DataFrame:
        return self._read("hr_rows")

    @property
    def sport_rows(self) -> DataFrame:
        return self._read("sport_rows")

    @property
    def delivered_hr_rows(self) -> DataFrame:
        """HR rows with the headers that were delivered."""
        return read_as_found(self.spark, self.base, "hr_rows")

    @property
    def delivered_sport_rows(self) -> DataFrame:
        """Sport declarations with the headers that were delivered."""
        return read_as_found(self.spark, self.base, "sport_rows")

    @property
    def activities(self) -> DataFrame:
        return self._read("activities")

    @property
    def geocode_cache(self) -> DataFrame:
        return self._read("geocode_cache")

    @property
    def reward_history(self) -> DataFrame:
        return self._read("reward_history")

    @property
    def run_ledger(self) -> DataFrame:
        return self._read("run_ledger")

    @property
    def delivered_activities(self) -> DataFrame:
        """The activity feed with the headers that were delivered."""
        return read_as_found(self.spark, self.base, "activities")

    @property
    def stored_employees(self) -> DataFrame:
        return self._read("stored_employees")

    @property
    def gazetteer(self) -> DataFrame:
        return self._read("gazetteer")

    @property
    def audited_rewards(self) -> DataFrame:
        return self._read("audited_rewards")

    @property
    def outbox(self) -> DataFrame:
        return self._read("outbox")

    @property
    def delivery_log(self) -> DataFrame:
        return self._read("delivery_log")
