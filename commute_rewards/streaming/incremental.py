"""Incremental loading of the activity feed in batches of arrival time.

Each batch reads the feed rows that arrived after the last committed
high-water mark and up to a new mark, quarantines rule-breaking rows, keeps
each new activity's earliest valid arrival and ignores activities already
stored. The batch's activities, its quarantine and its mark are committed in
one manifest version, so a stop at any point resumes after the last committed
mark without losing or doubling rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from commute_rewards.operators.ingest import first_arrival, split_activities
from commute_rewards.schemas import ACTIVITIES
from commute_rewards.sources.store import TableStore

STORED = "activities"
QUARANTINE = "activity_quarantine"
MARKS = "load_marks"
MARK_SCHEMA = "seq long, high_water timestamp_ntz"
QUARANTINE_SCHEMA = ("activity_id bigint, employee_id string, start_date timestamp_ntz, end_date timestamp_ntz, "
                     "sport_type string, distance_m int, elapsed_seconds int, comment string, "
                     "loaded_at timestamp_ntz, broken_rules array<string>")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def committed_mark(store: TableStore) -> tuple[int, dt.datetime | None]:
    """(last batch number, last committed high-water mark); (0, None) before the first batch.

    Mark slices are keyed by the zero-padded batch number, so only the latest
    slice is read, however many batches have run.
    """
    slices = store.slices(MARKS)
    if not slices:
        return 0, None
    row = store.read(MARKS, _schema(store.spark, MARK_SCHEMA), [max(slices)]).first()
    return int(row["seq"]), row["high_water"]


def stored_activities(store: TableStore) -> DataFrame:
    return store.read(STORED, ACTIVITIES)


def load_batch(store: TableStore, feed: DataFrame, upto: dt.datetime) -> int:
    """Load feed rows with ``mark < loaded_at <= upto`` and commit them with the new mark."""
    seq, mark = committed_mark(store)
    if mark is not None and upto <= mark:
        return seq
    rows = feed.where(F.col("loaded_at") <= F.lit(upto))
    if mark is not None:
        rows = rows.where(F.col("loaded_at") > F.lit(mark))
    valid, rejected = split_activities(rows)
    known = stored_activities(store).select("activity_id")
    new = first_arrival(valid).join(known, "activity_id", "left_anti")
    key = f"load-{seq + 1:010d}"
    mark_row = store.spark.createDataFrame([(seq + 1, upto)], MARK_SCHEMA)
    store.commit_slices({STORED: {key: new}, QUARANTINE: {key: rejected}, MARKS: {key: mark_row}},
                        note=f"activity load {seq + 1} up to {upto.isoformat()}")
    return seq + 1


def load_in_batches(store: TableStore, feed: DataFrame, marks: list[dt.datetime]) -> DataFrame:
    """Run one batch per mark, in increasing order, and return the stored activities."""
    for upto in sorted(marks):
        load_batch(store, feed, upto)
    return stored_activities(store)


def arrival_marks(feed: DataFrame, n_batches: int = 4) -> list[dt.datetime]:
    """Batch boundaries at approximate quantiles of arrival time; the last one follows the last arrival."""
    secs = feed.select(F.unix_timestamp(F.col("loaded_at").cast("timestamp")).alias("t"))
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = secs.approxQuantile("t", probs, 0.001) if probs else []
    last = secs.agg(F.max("t")).first()[0]
    if last is None:
        return []
    utc = dt.timezone.utc
    return sorted({dt.datetime.fromtimestamp(int(c), utc).replace(tzinfo=None) for c in cuts + [last + 1]})
