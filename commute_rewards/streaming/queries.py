"""Ready-to-run streaming and incremental queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commute_rewards.operators.employees import employees_with_sport, kept_employees
from commute_rewards.session import scratch_folder
from commute_rewards.sources.store import TableStore
from commute_rewards.sources.tables import Sources
from commute_rewards.streaming import incremental


def incremental_activity_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed in four batches of arrival time into a new store and return what is stored."""
    feed = Sources(spark, sf_dir).activities
    store = TableStore(spark, scratch_folder(spark, "incremental_activity_load"))
    return incremental.load_in_batches(store, feed, incremental.arrival_marks(feed, 4))
