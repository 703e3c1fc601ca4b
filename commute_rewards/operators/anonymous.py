"""Employee figures for groups so large that nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

from commute_rewards.functions import rounded_salary
from commute_rewards.operators.employees import kept_employees
from commute_rewards.operators.privacy import EMPLOYEES_PSEUDO_SQL, years_since
from commute_rewards.policy import DEFAULT_POLICY, Policy

RELEASE_SCHEMA = ("business_unit string, contract_type string, age_from int, age_to int, n_employees bigint, "
                  "n_active bigint, avg_salary double")


def _band_starts(ages: str, least: int) -> Column:
    """Lowest age of each band, from the counts per age in ascending order.

    A band is closed as soon as it holds ``least`` employees. What is left over at the end joins the band before.
    """
    none_open = F.struct(F.lit(0).cast("long").alias("size"), F.array().cast("array<int>").alias("starts"))

    def add_age(bands: Column, age: Column) -> Column:
        size = bands["size"] + age["n"]
        return F.struct(
            F.when(size >= least, F.lit(0).cast("long")).otherwise(size).alias("size"),
            F.when(bands["size"] == 0, F.concat(bands["starts"], F.array(age["age"]))).otherwise(bands["starts"])
            .alias("starts"))

    def close(bands: Column) -> Column:
        return F.when(bands["size"] > 0, F.slice(bands["starts"], F.lit(1), F.size(bands["starts"]) - 1)).otherwise(
            bands["starts"])

    return F.aggregate(ages, none_open, add_age, close)


def anonymous_release(hr_rows: DataFrame, least: int = 5, policy: Policy = DEFAULT_POLICY,
                      left_out: Observation | None = None) -> DataFrame:
    """Figures per business unit, contract type and age band, each for at least ``least`` employees.

    Ages are those of ``employees_pseudo``. Units and contract types with fewer employees are left out altogether;
    ``left_out`` then tells how many people that were, once the result is written. Employees are counted per age
    first, so a group is no more than its different ages when its bands are drawn.
    """
    people = kept_employees(hr_rows, "business_unit", "contract_type", "birth_date", "gross_salary", "transport_mode")
    salary, group = rounded_salary("gross_salary"), ("business_unit", "contract_type")
    ages = people.groupBy(*group, years_since("birth_date", policy).alias("age")).agg(
        F.count("*").alias("n"), F.count_if(F.col("transport_mode").isin(*policy.active_modes)).alias("active"),
        F.count(salary).alias("paid"), F.sum(salary).alias("salaries"))
    units = ages.groupBy(*group).agg(
        F.sum("n").alias("size"), F.sort_array(F.collect_list(F.struct("age", "n", "active", "paid", "salaries"))).alias("ages"))
    if left_out is not None:
        small = F.when(F.col("size") < least, F.col("size")).otherwise(0)
        units = units.observe(left_out, F.coalesce(F.sum(small), F.lit(0)).alias("employees"))
    banded = (units.where(F.col("size") >= least).withColumn("starts", _band_starts("ages", least))
              .select(*group, "starts", F.inline("ages"))
              .withColumn("band", F.array_max(F.filter("starts", lambda start: start <= F.col("age")))))
    return banded.groupBy(*group, "band").agg(
        F.min("age").alias("age_from"), F.max("age").alias("age_to"), F.sum("n").alias("n_employees"),
        F.sum("active").alias("n_active"),
        F.when(F.sum("paid") >= least, F.sum("salaries").cast("double") / F.sum("paid")).alias("avg_salary")).drop("band")


# DuckDB reference SQL: one age after another, the size of the open band carried along.
ANONYMOUS_RELEASE_SQL = f"""WITH RECURSIVE people AS ({EMPLOYEES_PSEUDO_SQL}),
counts AS (SELECT business_unit AS u, contract_type AS c, age, count(*) AS n FROM people GROUP BY ALL),
ages AS (
  SELECT *, sum(n) OVER (PARTITION BY u, c) AS total, row_number() OVER (PARTITION BY u, c ORDER BY age) AS place
  FROM counts
),
walk AS (
  SELECT u, c, age, place, n AS size, 1 AS band FROM ages WHERE place = 1 AND total >= 5
  UNION ALL
  SELECT a.u, a.c, a.age, a.place, CASE WHEN w.size >= 5 THEN a.n ELSE w.size + a.n END,
         CASE WHEN w.size >= 5 THEN w.band + 1 ELSE w.band END
  FROM walk w JOIN ages a ON a.u IS NOT DISTINCT FROM w.u AND a.c IS NOT DISTINCT FROM w.c AND a.place = w.place + 1
),
bands AS (
  SELECT u, c, age, CASE WHEN band = max(band) OVER g AND first(size) OVER (PARTITION BY u, c ORDER BY place DESC) < 5
                         THEN band - 1 ELSE band END AS band
  FROM walk WINDOW g AS (PARTITION BY u, c)
)
SELECT p.business_unit, p.contract_type, min(p.age) AS age_from, max(p.age) AS age_to, count(*) AS n_employees,
       count_if(coalesce(transport_mode IN ('Marche/running', 'Vélo/Trottinette/Autres'), false)) AS n_active,
       CASE WHEN count(gross_salary) >= 5 THEN avg(gross_salary) END AS avg_salary
FROM people p JOIN bands b ON p.business_unit IS NOT DISTINCT FROM b.u AND p.contract_type IS NOT DISTINCT FROM b.c
     AND p.age = b.age
GROUP BY p.business_unit, p.contract_type, b.band"""
