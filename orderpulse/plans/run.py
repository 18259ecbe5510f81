"""Whole alert runs: one batch run, restart, look-back, daily back-fill and an hour schedule.

A run computes its rows once and writes them to a staging partition, so the
outbox and the sent-log append read the same rows and never recompute the
plan.  The outbox is written and committed before the sent-log rows; a run
id whose sent step is committed is never run again, a run stopped half way
redoes only its unfinished steps.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, DEFAULT_SETTINGS, AlertSettings
from orderpulse.functions.text import ts_lit
from orderpulse.operators import messages
from orderpulse.plans.alert_plan import ENRICHED_COLUMNS, AlertPlan, attach_author_codes
from orderpulse.plans.latest_values import LatestValues
from orderpulse.plans.store import AlertStore
from orderpulse.sources.tables import SCHEMAS, SENT_COLUMNS, Tables

RUN_ROW_SCHEMA = StructType([f for f in SCHEMAS["notification_logs"].fields if f.name != "author_id"])


class RunStopped(RuntimeError):
    """Raised by a run told to stop after a step (used to exercise restarts)."""


def rule_counts(rows: DataFrame) -> dict[int, int]:
    """Rows per rule of a run: one small aggregate, at most one row per rule."""
    return {int(r["group_id"]): int(r["n"]) for r in rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).collect()}


def outbox_rows(rows: DataFrame, settings: AlertSettings, run_time: datetime, open_rules: list[int]) -> DataFrame:
    """Messages of a run's rows, limited to rules that have rows."""
    rows = rows.filter(F.col("group_id").isin(open_rules))
    need = messages.need_data_messages(rows, settings, run_time)
    digests = messages.user_digests(messages.digest_rows(rows, settings), settings, run_time)
    return messages.messages(need, digests, settings).select(
        F.col("group_id").cast("long").alias("group_id"), "user_id", "address", "subject", "body", "payload",
        F.expr("uuid()").alias("message_id"),
    )


def run_once(
    spark: SparkSession,
    t: Tables,
    store: AlertStore,
    run_id: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: AlertSettings = DEFAULT_SETTINGS,
    stop_after: str | None = None,
    latest_values: LatestValues | None = None,
) -> DataFrame:
    """Run the alert job once and return the sent-log rows it appended (with ``run_id``).

    ``t.notification_logs`` is ignored in favour of ``store.sent_log()``.  With
    ``latest_values``, ``t.order_logs`` needs to hold only rows at or after ``as_of``.
    ``stop_after`` ('staging' or 'outbox') stops the run after that step, as a
    crash would.
    """
    if store.committed(run_id, "sent"):
        return store.appended(run_id)
    if not store.committed(run_id, "staging"):
        plan = AlertPlan(t.replace(notification_logs=store.sent_log()), as_of, run_time, settings, latest_values)
        store.write_partition(plan.unsent.select(*ENRICHED_COLUMNS), "staging", run_id)
        store.commit(run_id, "staging", {})
    rows = attach_author_codes(store.staged(run_id, RUN_ROW_SCHEMA), settings).select(*SENT_COLUMNS)
    counts = rule_counts(rows)
    if stop_after == "staging":
        raise RunStopped(run_id)
    open_rules = [g for g, n in counts.items() if n > 0]
    if not store.committed(run_id, "outbox"):
        if open_rules:
            store.write_partition(outbox_rows(rows, settings, run_time, open_rules), "outbox", run_id)
        store.commit(run_id, "outbox", counts)
    if stop_after == "outbox":
        raise RunStopped(run_id)
    if open_rules:
        store.write_partition(rows, "sent", run_id)
    store.commit(run_id, "sent", counts)
    return store.appended(run_id)


def returned_rows(rows: DataFrame) -> DataFrame:
    """Appended rows in the shape a run reports them: ``group_id`` as int, then ``run_id``."""
    return rows.select(
        *[F.col(c).cast("int").alias(c) if c == "group_id" else F.col(c) for c in SENT_COLUMNS], "run_id"
    )


def run_with_restart(
    spark: SparkSession,
    t: Tables,
    store: AlertStore,
    run_id: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_time: datetime = DEFAULT_RUN_TIME,
    settings: AlertSettings = DEFAULT_SETTINGS,
    stop_after: str = "outbox",
) -> DataFrame:
    """A first attempt that stops after ``stop_after``, then a second one with the same run id."""
    try:
        run_once(spark, t, store, run_id, as_of, run_time, settings, stop_after=stop_after)
    except RunStopped:
        pass
    return run_once(spark, t, store, run_id, as_of, run_time, settings)


def hourly_id(day: date, hour: int, minute: int) -> str:
    """Stored id of an hourly run; the day keeps the runs of different days apart."""
    return f"{day}T{hour:02d}:{minute:02d}"


def hourly_appended(store: AlertStore, day: date) -> DataFrame:
    """Rows appended by the hourly runs of ``day``, with ``run_id`` as 'HH:MM'."""
    rows = store.appended().filter(F.col("run_id").startswith(f"{day}T"))
    return rows.withColumn("run_id", F.substring("run_id", 12, 5))


def run_hourly_day(
    spark: SparkSession,
    t: Tables,
    store: AlertStore,
    day: date,
    settings: AlertSettings = DEFAULT_SETTINGS,
    minute: int = 40,
) -> DataFrame:
    """The hourly schedule of one day: run h at h:<minute> sees log rows stamped before it.

    Runs go in order and each compares with the sent log left by the ones
    before, exactly as the production schedule does.
    """
    as_of = datetime(day.year, day.month, day.day)
    for h in range(24):
        run_time = as_of + timedelta(hours=h, minutes=minute)
        visible = t.order_logs.filter(F.col("timestamp") < ts_lit(run_time))
        run_once(spark, t.replace(order_logs=visible), store, hourly_id(day, h, minute), as_of, run_time, settings)
    return hourly_appended(store, day)
