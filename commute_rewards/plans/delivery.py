"""Sending the outbox: the stored delivery state, and a sender that resumes from it."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from commute_rewards import schemas
from commute_rewards.operators.delivery import delivery_state
from commute_rewards.plans.warehouse import DELIVERY_LOG, DELIVERY_STATE, Warehouse

log = logging.getLogger("commute_rewards")


def store_delivery_state(wh: Warehouse, outbox: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Fold the log of attempts into the stored state of every message and return it read back."""
    wh.store.replace_tables({DELIVERY_STATE: delivery_state(outbox, delivery_log)}, note="delivery state")
    return wh.delivery_state()


def next_messages(wh: Warehouse, run_id: str, most: int) -> DataFrame:
    """The first undelivered messages of a run, in the order to send them."""
    waiting = wh.delivery_state().where((F.col("run_id") == F.lit(run_id)) & F.col("send_order").between(1, most))
    return (wh.outbox().where(F.col("run_id") == F.lit(run_id)).select("message_id", "body")
            .join(waiting.select("message_id", "send_order"), "message_id").orderBy("send_order"))


def send_messages(wh: Warehouse, run_id: str, post: Callable[[int, str], int], most: int = 100) -> int:
    """Send up to ``most`` undelivered messages of a run and return how many were delivered.

    ``post`` takes a message's ID and text and returns an HTTP status; an error counts as a timeout. Messages go out
    one by one, in order. The outcome of every attempt is committed before this function ends, also when it is
    interrupted, and the state is folded anew from the log at each start, so the next sender carries on behind the last
    attempt. Only a process killed outright between sending and committing leaves attempts unrecorded, ``most`` at the
    worst; the receiver can tell such repeats by the message's ID.
    """
    store_delivery_state(wh, wh.outbox(), wh.delivery_log())
    outcomes = []
    try:
        for message in next_messages(wh, run_id, most).collect():
            attempt = [uuid.uuid4().int >> 65, message["message_id"], dt.datetime.now(), None]
            outcomes.append(attempt)
            try:
                attempt[3] = post(message["message_id"], message["body"])
            except Exception as error:
                log.warning("message %s was not delivered: %s", message["message_id"], error)
    finally:
        if outcomes:
            rows = wh.spark.createDataFrame([tuple(o) for o in outcomes], schemas.DELIVERY_LOG)
            wh.store.replace_slices(DELIVERY_LOG, {f"sent-{uuid.uuid4().hex}": rows}, note=f"attempts for run {run_id}")
    return sum(o[3] == 200 for o in outcomes)
