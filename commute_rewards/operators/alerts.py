"""Alert messages for runs that did not finish."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.operators.ledger import STATUS_SUCCESS
from commute_rewards.policy import DEFAULT_POLICY, Policy

BLOCKED, STOPPED, UNKNOWN = "blocked", "stopped", "unknown"
EXPLANATIONS = {
    BLOCKED: "was blocked by the quality gate",
    STOPPED: "passed the quality gate but stopped before its end",
    UNKNOWN: "did not finish, and no quality score is stored",
}


def failed_check_names(details_json) -> F.Column:
    """Names of the stored checks that are not ``OK``, in stored order.

    The details come in several layouts, so each part is read on its own: text that is not JSON, details without a list
    of checks, and entries without a name give nothing.
    """
    checks = F.try_variant_get(F.try_parse_json(details_json), "$.checks", "array<variant>")
    named = F.transform(checks, lambda check: F.struct(
        F.try_variant_get(check, "$.name", "string").alias("name"),
        F.try_variant_get(check, "$.status", "string").alias("status")))
    failed = F.filter(named, lambda c: c["name"].isNotNull() & ~c["status"].eqNullSafe(F.lit("OK")))
    return F.coalesce(F.transform(failed, lambda c: c["name"]), F.array().cast("array<string>"))


def failure_alerts(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One alert per run that is not a success: blocked by its score, stopped later, or of unknown score."""
    reason = (F.when(F.col("dq_score") < policy.quality_threshold, F.lit(BLOCKED))
              .when(F.col("dq_score").isNotNull(), F.lit(STOPPED)).otherwise(F.lit(UNKNOWN)))
    explained = F.coalesce(*[F.when(F.col("reason") == F.lit(r), F.lit(text)) for r, text in EXPLANATIONS.items()])
    score = F.when(F.col("dq_score").isNotNull(), F.concat(F.lit(" Score: "), F.col("dq_score").cast("string"),
                                                           F.lit(f" (at least {policy.quality_threshold} needed).")))
    checks = F.when(F.size("failed_checks") > 0,
                    F.concat(F.lit(" Failed checks: "), F.array_join("failed_checks", ", "), F.lit(".")))
    message = F.concat(F.lit("Run "), F.col("run_id"), F.lit(" "), explained, F.lit("."),
                       F.coalesce(score, F.lit("")), F.coalesce(checks, F.lit("")))
    return (ledger.where(~F.col("status").eqNullSafe(F.lit(STATUS_SUCCESS)))
            .select("run_id", reason.alias("reason"), "dq_score",
                    failed_check_names("details_json").alias("failed_checks"))
            .withColumn("message", message))


# DuckDB reference SQL; the wording of the message is not part of it.
FAILURE_ALERTS_SQL = """
WITH r AS (
  SELECT run_id, dq_score, CASE WHEN json_valid(details_json) THEN CAST(details_json AS JSON) END AS d
  FROM run_ledger WHERE status IS DISTINCT FROM 'SUCCESS'
)
SELECT run_id, CASE WHEN dq_score < 80 THEN 'blocked' WHEN dq_score >= 80 THEN 'stopped' ELSE 'unknown' END AS reason,
       dq_score,
       CASE WHEN json_type(d, '$.checks') = 'ARRAY' THEN
         list_transform(list_filter(CAST(json_extract(d, '$.checks') AS JSON[]),
                                    lambda c: json_extract_string(c, '$.name') IS NOT NULL
                                              AND json_extract_string(c, '$.status') IS DISTINCT FROM 'OK'),
                        lambda c: json_extract_string(c, '$.name'))
       ELSE [] END AS failed_checks
FROM r"""
