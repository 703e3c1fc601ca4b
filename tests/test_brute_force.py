"""Queries without reference SQL, checked against brute-force versions and exact round trips."""

import pandas as pd
from pyspark.sql import functions as F

from commute_rewards.operators import erasure, geo, ingest
from commute_rewards.operators.employees import kept_employees
from commute_rewards.operators.ingest import first_arrival
from commute_rewards.plans import queries as q
from commute_rewards.sources.tables import Sources


def test_column_contract_reports_missing_and_extra(spark):
    hr = spark.createDataFrame([], "employee_id string, last_name string, remark string")
    sport = spark.createDataFrame([], "employee_id string, declared_sport string")
    got = {(r["source"], r["column_name"]): (r["verdict"], r["blocking"])
           for r in ingest.column_contract(hr, sport).collect()}
    assert got[("hr", "employee_id")] == ("ok", True)
    assert got[("hr", "address")] == ("missing", True)
    assert got[("hr", "remark")] == ("extra", True)
    assert got[("sport", "declared_sport")] == ("ok", False)
    assert len([k for k in got if k[0] == "hr"]) == len(ingest.HR_HEADERS) + 1


def test_personal_export_round_trips_every_record(spark, sf001):
    s = Sources(spark, sf001)
    who = (s.activities.groupBy("employee_id").count().where(F.col("employee_id").isNotNull())
           .join(s.reward_history.select("employee_id").distinct(), "employee_id")
           .orderBy(F.desc("count"), "employee_id").first()["employee_id"])
    export = erasure.personal_data_export(s.hr_rows, s.sport_rows, s.activities, s.reward_history, who).cache()
    tables = {"hr_rows": s.hr_rows.where(F.col("employee_id") == who),
              "sport_rows": s.sport_rows.where(F.col("employee_id") == who),
              "activities": first_arrival(s.activities.where(F.col("employee_id") == who)),
              "reward_history": s.reward_history.where(F.col("employee_id") == who)}
    assert {r["table_name"] for r in export.select("table_name").distinct().collect()} <= set(tables)
    for name, rows in tables.items():
        parsed = (export.where(F.col("table_name") == name)
                  .select(F.from_json("record", rows.schema).alias("r")).select("r.*"))
        assert parsed.count() == rows.count()
        assert parsed.exceptAll(rows).count() == 0 and rows.exceptAll(parsed).count() == 0


def test_cache_fill_resolves_each_miss_once(spark, sf001):
    s = Sources(spark, sf001)
    misses = {r["address"] for r in geo.geocode_cache_misses(s.hr_rows, s.geocode_cache).collect()}
    added = q.geocode_cache_fill(spark, sf001)
    addresses = [r["address"] for r in added.collect()]
    assert len(addresses) == len(set(addresses))
    assert set(addresses) == misses


def test_kpi_summary_counts_every_row_of_the_report(spark, sf001):
    s = Sources(spark, sf001)
    summary = {r["ordinal"]: r["value"] for r in q.kpi_summary(spark, sf001).collect()}
    run_id = summary[1]
    kept = kept_employees(s.hr_rows, "employee_id").select("employee_id")
    run = s.reward_history.where(F.col("run_id") == run_id).join(kept, "employee_id").toPandas()
    assert int(summary[3]) == kept.count()
    assert int(summary[4]) == int(run["eligible_prime"].eq(True).sum())
    assert int(summary[5]) == int(run["eligible_wellness"].eq(True).sum())
    assert summary[8] == f"{run['prime_amount'].dropna().sum():.2f}"
