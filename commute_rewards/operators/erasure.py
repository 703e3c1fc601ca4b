"""Data-subject operations: erasing people who left, and exporting what is held about one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import blank_id
from commute_rewards.operators.ingest import first_arrival

ERASABLE_TABLES = ("sport_rows", "activities", "reward_history")


def hr_ids(hr_rows: DataFrame) -> DataFrame:
    return hr_rows.where(~blank_id("employee_id")).select("employee_id").distinct()


def departed_ids(hr_rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Non-NULL employee IDs of the given tables that match no HR ID exactly."""
    ids = None
    for t in tables:
        part = t.where(F.col("employee_id").isNotNull()).select("employee_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct().join(hr_ids(hr_rows), "employee_id", "left_anti")


def erase_ids_frame(spark, ids) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "employee_id string")


def without_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The table minus the rows of the given employees; NULL IDs are kept."""
    return table.join(ids, "employee_id", "left_anti")


def erase_counts(tables: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Rows removed and kept per table when erasing ``ids``."""
    flagged = ids.select("employee_id", F.lit(True).alias("_erase"))
    out = None
    for name, t in tables.items():
        counts = (t.select("employee_id").join(flagged, "employee_id", "left")
                  .agg(F.count_if(F.col("_erase").isNotNull()).alias("rows_removed"),
                       F.count_if(F.col("_erase").isNull()).alias("rows_kept"))
                  .select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept"))
        out = counts if out is None else out.unionByName(counts)
    return out


def cascade_erase_counts(hr_rows, sport_rows, activities, reward_history, ids=None) -> DataFrame:
    """What erasing departed employees (or the given IDs) removes from each table."""
    tables = {"sport_rows": sport_rows, "activities": activities, "reward_history": reward_history}
    if ids is None:
        id_df = departed_ids(hr_rows, *tables.values())
    else:
        id_df = erase_ids_frame(hr_rows.sparkSession, ids)
    return erase_counts(tables, id_df)


def personal_data_export(hr_rows, sport_rows, activities, reward_history,
                         employee_id: str = "E00000042") -> DataFrame:
    """Every record held about one person, one JSON object per record.

    Each table is filtered on the ID at the scan; an activity sent several
    times appears once, as its first arrival.
    """
    who = F.col("employee_id") == F.lit(employee_id)
    ref = F.concat_ws(":", F.col("source_file"), F.col("source_row").cast("string"))
    record = lambda df: F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                  {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    hr = hr_rows.where(who)
    sp = sport_rows.where(who)
    acts = first_arrival(activities.where(who))
    rw = reward_history.where(who)
    return (hr.select(F.lit("hr_rows").alias("table_name"), ref.alias("row_ref"), record(hr).alias("record"))
            .unionByName(sp.select(F.lit("sport_rows").alias("table_name"), ref.alias("row_ref"),
                                   record(sp).alias("record")))
            .unionByName(acts.select(F.lit("activities").alias("table_name"),
                                     F.col("activity_id").cast("string").alias("row_ref"),
                                     record(acts).alias("record")))
            .unionByName(rw.select(F.lit("reward_history").alias("table_name"), F.col("run_id").alias("row_ref"),
                                   record(rw).alias("record"))))


# DuckDB reference SQL.
CASCADE_ERASE_SQL = """
WITH hr AS (SELECT DISTINCT employee_id FROM hr_rows WHERE employee_id IS NOT NULL AND trim(employee_id) <> ''),
ids AS (
  SELECT employee_id FROM sport_rows WHERE employee_id IS NOT NULL
  UNION SELECT employee_id FROM activities WHERE employee_id IS NOT NULL
  UNION SELECT employee_id FROM reward_history WHERE employee_id IS NOT NULL
  EXCEPT SELECT employee_id FROM hr
),
t AS (
  SELECT 'sport_rows' AS table_name, employee_id FROM sport_rows
  UNION ALL SELECT 'activities', employee_id FROM activities
  UNION ALL SELECT 'reward_history', employee_id FROM reward_history
)
SELECT table_name, CAST(count_if(employee_id IN (SELECT employee_id FROM ids)) AS BIGINT) AS rows_removed,
       CAST(count_if(employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM ids)) AS BIGINT) AS rows_kept
FROM t GROUP BY 1"""
