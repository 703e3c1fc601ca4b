"""Home-to-office distance and the plausibility of each declared commute."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from commute_rewards.functions import blank_id, haversine_km, one_decimal
from commute_rewards.operators.employees import KEPT_EMPLOYEES_SQL, kept_employees
from commute_rewards.policy import (
    DEFAULT_POLICY, REASON_NOT_CHECKED, REASON_SUSPECT_SUFFIX, REASON_UNKNOWN, STATUS_ALERT,
    STATUS_NOT_CHECKED, STATUS_OK, STATUS_UNKNOWN, Policy,
)


def lookup_address(address) -> F.Column:
    """The cache key text of an address: a NULL address is looked up as ``""``."""
    return F.coalesce(F.col(address) if isinstance(address, str) else address, F.lit(""))


def provider_cache(geocode_cache: DataFrame, provider: str) -> DataFrame:
    """Cache rows of one provider; ``(provider, address)`` is unique in the cache."""
    return (geocode_cache.where(F.col("provider") == F.lit(provider))
            .select(F.col("address").alias("lookup_address"), "lat", "lon",
                    F.lit(True).alias("cached")))


def geocode_lookup(employees: DataFrame, geocode_cache: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Attach cached coordinates to each employee's exact home address.

    A left equi-join on the address text; the cache holds at most one row per
    address and provider, so the join never multiplies employees. The empty
    address shared by everyone without one is a hot key, which adaptive skew
    handling splits across tasks.
    """
    emp = employees.withColumn("lookup_address", lookup_address("address"))
    return (emp.join(provider_cache(geocode_cache, policy.provider), "lookup_address", "left")
            .withColumn("cached", F.coalesce(F.col("cached"), F.lit(False))))


def office_distance_km(lat="lat", lon="lon", policy: Policy = DEFAULT_POLICY) -> F.Column:
    return haversine_km(lat, lon, policy.office_lat, policy.office_lon, policy.earth_radius_km)


def commute_limit_km(transport_mode, policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Distance limit of an active mode, NULL for modes that are not checked."""
    mode = F.col(transport_mode) if isinstance(transport_mode, str) else transport_mode
    limit = F.lit(None).cast("double")
    for name, km in policy.active_mode_limits_km.items():
        limit = F.when(mode == F.lit(name), F.lit(float(km))).otherwise(limit)
    return limit


def commute_status(transport_mode="transport_mode", distance_km="distance_km",
                   policy: Policy = DEFAULT_POLICY) -> tuple[F.Column, F.Column]:
    """Status and reason of a commute; the first matching case wins."""
    d = F.col(distance_km) if isinstance(distance_km, str) else distance_km
    limit = commute_limit_km(transport_mode, policy)
    d_txt, l_txt = one_decimal(d), one_decimal(limit)
    status = (F.when(limit.isNull(), F.lit(STATUS_NOT_CHECKED))
              .when(d.isNull() | F.isnan(d), F.lit(STATUS_UNKNOWN))
              .when(d <= limit, F.lit(STATUS_OK))
              .otherwise(F.lit(STATUS_ALERT)))
    reason = (F.when(limit.isNull(), F.lit(REASON_NOT_CHECKED))
              .when(d.isNull() | F.isnan(d), F.lit(REASON_UNKNOWN))
              .when(d <= limit, F.concat(d_txt, F.lit(" km <= "), l_txt, F.lit(" km")))
              .otherwise(F.concat(d_txt, F.lit(" km > "), l_txt, F.lit(" km"),
                                  F.lit(REASON_SUSPECT_SUFFIX))))
    return status, reason


def commute_checks(employees: DataFrame, geocode_cache: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The employees with ``distance_km``, ``geo_status`` and ``geo_reason`` added.

    Every input column is kept, so a caller that needs salary or unit beside
    the status gets them from the same rows instead of joining back by ID.
    Stored employees keep the check that they carry.
    """
    if "geo_status" in employees.columns:
        return employees
    looked = geocode_lookup(employees, geocode_cache, policy)
    with_dist = looked.withColumn("distance_km", office_distance_km("lat", "lon", policy))
    status, reason = commute_status("transport_mode", "distance_km", policy)
    return with_dist.select(*employees.columns, "distance_km", status.alias("geo_status"),
                            reason.alias("geo_reason"))


def validate_commutes(hr_rows: DataFrame, geocode_cache: DataFrame,
                      policy: Policy = DEFAULT_POLICY, employees: DataFrame | None = None) -> DataFrame:
    """Distance, status and reason for every employee, passive modes included."""
    emp = kept_employees(hr_rows, "transport_mode", "address") if employees is None else employees
    return commute_checks(emp.select("employee_id", "transport_mode", "address"), geocode_cache, policy).select(
        "employee_id", "transport_mode", "distance_km", "geo_status", "geo_reason")


def haversine_distances(geocode_cache: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distance from every cached address to the office."""
    return geocode_cache.select("cache_key", office_distance_km("lat", "lon", policy).alias("distance_km"))


def geocode_cache_misses(hr_rows: DataFrame, geocode_cache: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct HR addresses never resolved for the provider, with how many employees use each.

    A cached failure counts as resolved, so failed lookups are not retried.
    """
    rows = hr_rows.select(lookup_address("address").alias("address"),
                          F.when(~blank_id("employee_id"), F.col("employee_id")).alias("employee_id"))
    known = geocode_cache.where(F.col("provider") == F.lit(policy.provider)).select("address")
    return (rows.join(known, "address", "left_anti")
            .groupBy("address").agg(F.count_distinct("employee_id").alias("n_employees"))
            .select(F.lit(policy.provider).alias("provider"), "address", "n_employees"))


def gazetteer_cache(addresses: DataFrame, gazetteer: DataFrame, cached_at: dt.datetime,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A geocode cache made from scratch: each address once, at its position in the gazetteer.

    The address is matched exactly. Of several places with a position the lowest ``place_id`` counts; an address without
    any is cached as a failure, with NULL coordinates.
    """
    placed = ~F.isnan(F.coalesce("lat", F.lit(float("nan")))) & ~F.isnan(F.coalesce("lon", F.lit(float("nan"))))
    places = (gazetteer.where(placed).groupBy(F.col("address").alias("lookup_address"))
              .agg(F.min(F.struct("place_id", "lat", "lon")).alias("place")))
    wanted = addresses.select(lookup_address("address").alias("lookup_address")).distinct()
    return wanted.join(places, "lookup_address", "left").select(
        F.concat(F.lit(policy.provider + "::"), F.col("lookup_address")).alias("cache_key"),
        F.lit(policy.provider).alias("provider"), F.col("lookup_address").alias("address"),
        F.col("place.lat").alias("lat"), F.col("place.lon").alias("lon"),
        F.lit(cached_at).cast("timestamp_ntz").alias("cached_at"))


def recheck_commutes(employees: DataFrame, old_cache: DataFrame, new_cache: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distance and status of every employee under two caches, and whether the status changed."""
    before = commute_checks(employees.select("employee_id", "transport_mode", "address"), old_cache, policy)
    before = before.select("employee_id", "transport_mode", "address", F.col("distance_km").alias("distance_before"),
                           F.col("geo_status").alias("status_before"))
    return commute_checks(before, new_cache, policy).select(
        "employee_id", "distance_before", "status_before", F.col("distance_km").alias("distance_after"),
        F.col("geo_status").alias("status_after"), (F.col("status_before") != F.col("geo_status")).alias("changed"))


def commute_status_counts(hr_rows: DataFrame, geocode_cache: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employees per declared mode and status, with their mean distance."""
    return (validate_commutes(hr_rows, geocode_cache, policy)
            .groupBy("transport_mode", "geo_status")
            .agg(F.count("*").alias("n_employees"), F.avg("distance_km").alias("mean_distance_km")))


def geo_alert_count(commutes: DataFrame) -> F.Column:
    return F.count_if(F.col("geo_status") == F.lit(STATUS_ALERT))


# DuckDB reference SQL.
VALIDATE_COMMUTES_BODY = """
looked AS (
  SELECT k.employee_id, k.transport_mode, c.lat, c.lon
  FROM kept k LEFT JOIN (SELECT * FROM geocode_cache WHERE provider = 'google') c
    ON c.address = coalesce(k.address, '')
),
hav AS (
  SELECT *, pow(sin((radians(43.5657) - radians(lat)) / 2), 2)
          + cos(radians(lat)) * cos(radians(43.5657)) * pow(sin((radians(3.9001) - radians(lon)) / 2), 2) AS h
  FROM looked
),
dist AS (
  SELECT employee_id, transport_mode,
         round(2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)), 2) AS distance_km,
         CASE transport_mode WHEN 'Marche/running' THEN 15.0 WHEN 'Vélo/Trottinette/Autres' THEN 25.0 END AS lim
  FROM hav
),
validate_commutes AS (
  SELECT employee_id, transport_mode, distance_km,
    CASE WHEN lim IS NULL THEN 'N/A' WHEN distance_km IS NULL THEN 'INCONNU'
         WHEN distance_km <= lim THEN 'OK' ELSE 'ALERTE' END AS geo_status,
    CASE WHEN lim IS NULL THEN 'Mode non contrôlé' WHEN distance_km IS NULL THEN 'Distance non calculable'
         WHEN distance_km <= lim THEN printf('%.1f', distance_km) || ' km <= ' || printf('%.1f', lim) || ' km'
         ELSE printf('%.1f', distance_km) || ' km > ' || printf('%.1f', lim) || ' km — déclaration suspecte'
    END AS geo_reason
  FROM dist
)"""

VALIDATE_COMMUTES_CTE = f"{KEPT_EMPLOYEES_SQL},{VALIDATE_COMMUTES_BODY}"

VALIDATE_COMMUTES_SQL = f"WITH {VALIDATE_COMMUTES_CTE} SELECT * FROM validate_commutes"

GEOCODE_LOOKUP_SQL = f"""WITH {KEPT_EMPLOYEES_SQL}
SELECT k.employee_id, coalesce(k.address, '') AS lookup_address, c.address IS NOT NULL AS cached, c.lat, c.lon
FROM kept k LEFT JOIN (SELECT * FROM geocode_cache WHERE provider = 'google') c
  ON c.address = coalesce(k.address, '')"""

HAVERSINE_DISTANCE_SQL = """
WITH hav AS (
  SELECT cache_key, lat, lon, pow(sin((radians(43.5657) - radians(lat)) / 2), 2)
          + cos(radians(lat)) * cos(radians(43.5657)) * pow(sin((radians(3.9001) - radians(lon)) / 2), 2) AS h
  FROM geocode_cache
)
SELECT cache_key, round(2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)), 2) AS distance_km FROM hav"""

GEOCODE_CACHE_MISSES_SQL = """
SELECT 'google' AS provider, coalesce(address, '') AS address,
       CAST(count(DISTINCT CASE WHEN trim(employee_id) <> '' THEN employee_id END) AS BIGINT) AS n_employees
FROM hr_rows
WHERE coalesce(address, '') NOT IN (SELECT address FROM geocode_cache WHERE provider = 'google')
GROUP BY 2"""

COMMUTE_STATUS_SQL = f"""WITH {VALIDATE_COMMUTES_CTE}
SELECT transport_mode, geo_status, CAST(count(*) AS BIGINT) AS n_employees, avg(distance_km) AS mean_distance_km
FROM validate_commutes GROUP BY 1, 2"""

STORE_COMMUTE_CHECKS_SQL = f"""WITH {VALIDATE_COMMUTES_CTE}
SELECT s.employee_id, s.address, s.gross_salary, s.transport_mode,
       CASE WHEN v.employee_id IS NULL THEN s.distance_km ELSE v.distance_km END AS distance_km,
       CASE WHEN v.employee_id IS NULL THEN s.geo_status ELSE v.geo_status END AS geo_status,
       CASE WHEN v.employee_id IS NULL THEN s.geo_reason ELSE v.geo_reason END AS geo_reason, s.loaded_at
FROM stored_employees s LEFT JOIN validate_commutes v USING (employee_id)"""

REGEOCODE_SQL = f"""WITH {VALIDATE_COMMUTES_CTE},
places AS (
  SELECT address, lat, lon FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY place_id) = 1
),
hav2 AS (
  SELECT k.employee_id, k.transport_mode, pow(sin((radians(43.5657) - radians(p.lat)) / 2), 2)
         + cos(radians(p.lat)) * cos(radians(43.5657)) * pow(sin((radians(3.9001) - radians(p.lon)) / 2), 2) AS h
  FROM kept k LEFT JOIN places p ON p.address = coalesce(k.address, '')
),
after AS (
  SELECT employee_id, round(2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)), 2) AS d,
         CASE transport_mode WHEN 'Marche/running' THEN 15.0 WHEN 'Vélo/Trottinette/Autres' THEN 25.0 END AS lim
  FROM hav2
),
judged AS (
  SELECT employee_id, d, CASE WHEN lim IS NULL THEN 'N/A' WHEN d IS NULL THEN 'INCONNU' WHEN d <= lim THEN 'OK'
                         ELSE 'ALERTE' END AS status FROM after
)
SELECT v.employee_id, v.distance_km AS distance_before, v.geo_status AS status_before, j.d AS distance_after,
       j.status AS status_after, v.geo_status <> j.status AS changed
FROM validate_commutes v JOIN judged j USING (employee_id)"""
