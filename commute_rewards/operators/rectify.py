"""Corrections to one person's data, laid over the sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

HR_FIELDS = ("address", "gross_salary", "transport_mode")
SPORT_FIELD = "declared_sport"


def check_corrections(corrections: Mapping[str, object]) -> None:
    unknown = set(corrections) - {*HR_FIELDS, SPORT_FIELD}
    if unknown:
        raise ValueError(f"no correction is possible for {sorted(unknown)}")


def corrected(rows: DataFrame, employee_id: str, corrections: Mapping[str, object]) -> DataFrame:
    """Rows with one employee's values replaced; a NULL correction replaces too, other columns stay."""
    theirs = F.coalesce(F.col("employee_id") == F.lit(employee_id), F.lit(False))
    return rows.withColumns({name: F.when(theirs, F.lit(value).cast(rows.schema[name].dataType)).otherwise(F.col(name))
                             for name, value in corrections.items() if name in rows.columns})


def corrected_sources(hr_rows: DataFrame, sport_rows: DataFrame, employee_id: str,
                      corrections: Mapping[str, object]) -> tuple[DataFrame, DataFrame]:
    """HR and sport rows as if they had been delivered with the corrections.

    All rows of the employee are corrected, so it does not matter which of them counts. A corrected sport takes the
    place of all their declarations, as they may have none.
    """
    check_corrections(corrections)
    hr_rows = corrected(hr_rows, employee_id, {k: v for k, v in corrections.items() if k in HR_FIELDS})
    if SPORT_FIELD in corrections:
        declared = hr_rows.sparkSession.createDataFrame(
            [(employee_id, corrections[SPORT_FIELD], "", 0)],
            "employee_id string, declared_sport string, source_file string, source_row int")
        others = sport_rows.where(~F.col("employee_id").eqNullSafe(F.lit(employee_id)))
        sport_rows = others.unionByName(declared, allowMissingColumns=True)
    return hr_rows, sport_rows
