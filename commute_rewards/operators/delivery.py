"""Delivery state of outbox messages, folded from the log of attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commute_rewards.operators.common import running_total

DELIVERED, FAILED, PENDING = "delivered", "failed", "pending"
HTTP_OK = 200
# Positions of a run that are numbered together in one task.
POSITIONS_AT_ONCE = 50_000


def delivery_state(outbox: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """One row per message: whether it was delivered, and its place among those still to send.

    A message is delivered once any attempt had status 200, whatever came later. Copies of a log row count once, and
    attempts for unknown messages not at all. ``send_order`` numbers the undelivered messages of a run by position,
    then ID.
    """
    attempts = delivery_log.groupBy("message_id").agg(
        F.count_distinct("attempt_id").alias("n_attempts"),
        F.min(F.when(F.col("http_status") == F.lit(HTTP_OK), F.col("attempted_at"))).alias("delivered_at"))
    delivered = F.col("delivered_at").isNotNull()
    rows = outbox.select("message_id", "run_id", "position").join(attempts, "message_id", "left").select(
        "message_id", "run_id", "position",
        F.when(delivered, F.lit(DELIVERED)).when(F.col("n_attempts") > 0, F.lit(FAILED)).otherwise(F.lit(PENDING))
        .alias("state"), F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"), "delivered_at")
    numbered = running_total(rows, F.when(delivered, F.lit(0)).otherwise(F.lit(1)), ["run_id"],
                             F.floor(F.col("position") / F.lit(POSITIONS_AT_ONCE)), ["position", "message_id"],
                             "send_order")
    return numbered.select("message_id", "run_id", "state", "n_attempts", "delivered_at",
                           F.when(~delivered, F.col("send_order")).cast("int").alias("send_order"))


# DuckDB reference SQL.
OUTBOX_DELIVERY_STATE_SQL = """
WITH tries AS (
  SELECT message_id, count(DISTINCT attempt_id) AS n, min(attempted_at) FILTER (WHERE http_status = 200) AS done
  FROM delivery_log GROUP BY 1
),
s AS (SELECT o.*, coalesce(t.n, 0) AS n, t.done FROM outbox o LEFT JOIN tries t USING (message_id))
SELECT message_id, run_id, CASE WHEN done IS NOT NULL THEN 'delivered' WHEN n > 0 THEN 'failed' ELSE 'pending' END AS state,
       CAST(n AS BIGINT) AS n_attempts, done AS delivered_at,
       CAST(CASE WHEN done IS NULL THEN row_number() OVER (PARTITION BY run_id, done IS NULL ORDER BY position, message_id)
            END AS INTEGER) AS send_order
FROM s"""
