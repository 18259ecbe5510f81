"""Daily back-fill: the hourly job replayed once per day over a span, in one pass.

Replaying day by day (run with ``as_of`` = D, append, next day) is exact
but costs one job per day.  The same result follows from one computation:

* Open orders, latest receipts and latest products do not depend on D.
* For rule k and order o let R be the order's latest resolver time and L the
  latest anchor trigger at or before R.  On day D the order is settled
  exactly when some anchor t satisfies D <= t <= R, i.e. when L >= D 00:00.
  So o is unsettled from day ``date(L) + 1`` on (from the first day when L
  is missing).
* A trigger row at time ts is a candidate on day D when D <= date(ts) and o
  is unsettled on D.  Rows sharing a sent-log key (time, order, label)
  share order and rule, hence the same first candidate day, so each key is
  sent on that day and found in the sent log on every later day.

Hence a row is sent on ``max(first_day, date(L) + 1)`` if that day is not
after ``date(ts)`` or ``last_day``, and unless the base sent log holds its
key.  Days that an earlier back-fill finished are never run again, so the row
then goes to the first unfinished day of that range.  Recipient codes and messages are then built per day.  ``backfill_daily_replay``
keeps the day-by-day form; tests check both agree.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from orderpulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, DEFAULT_SETTINGS, AlertSettings
from orderpulse.operators import messages, rules, sent
from orderpulse.plans.alert_plan import ENRICHED_COLUMNS, AlertPlan, attach_author_codes
from orderpulse.plans.run import RUN_ROW_SCHEMA, run_once
from orderpulse.plans.store import AlertStore
from orderpulse.sources.tables import SENT_COLUMNS, Tables, read_or_empty

RUN_CLOCK = DEFAULT_RUN_TIME - DEFAULT_AS_OF  # time of day at which a replayed day's messages are dated


def _midnight(d: date) -> datetime:
    return datetime(d.year, d.month, d.day)


def settled_until(plan: AlertPlan) -> DataFrame:
    """Per (order_id, group_id): the latest anchor trigger at or before the order's latest resolver."""
    out = None
    for r in plan.settings.rules:
        g = r.group_id
        last = plan.settlement.select("order_id", F.col(f"last_resolver_{g}").alias("_last")).filter(F.col("_last").isNotNull())
        anchors = plan.t.order_logs.filter(rules.anchor_condition(r, plan.as_of)).select("order_id", "timestamp")
        part = (
            anchors.join(last, "order_id")
            .filter(F.col("timestamp") <= F.col("_last"))
            .groupBy("order_id")
            .agg(F.max("timestamp").alias("settled_until"))
            .select("order_id", F.lit(g).cast("int").alias("group_id"), "settled_until")
        )
        out = part if out is None else out.unionByName(part)
    return out


def backfill_rows(t: Tables, base_sent: DataFrame, first_day: date, last_day: date,
                  settings: AlertSettings = DEFAULT_SETTINGS, days: list[date] | None = None) -> DataFrame:
    """Rows every replayed day appends, with ``run_id`` = the day as ``yyyy-MM-dd``; of the span, only ``days`` if given."""
    plan = AlertPlan(t.replace(notification_logs=base_sent), _midnight(first_day), settings=settings)
    receipt_rule = next(r for r in settings.rules if r.needs_receipt)
    receipts = plan._trigger_receipts.select(
        "order_id", F.lit(receipt_rule.group_id).cast("int").alias("group_id"), "receipt_id", "receipt", F.lit(True).alias("_has_receipt")
    )
    keep = (F.col("group_id") != receipt_rule.group_id) | F.col("_has_receipt").isNotNull()
    cands = (
        plan.all_triggers.join(receipts, ["order_id", "group_id"], "left")
        .filter(keep)
        .select(*rules.CANDIDATE_COLUMNS)
        .distinct()
    )
    enriched = cands.join(plan._trigger_products, "order_id", "left").select(*ENRICHED_COLUMNS)
    first_open = F.greatest(F.lit(first_day), F.coalesce(F.date_add(F.to_date("settled_until"), 1), F.lit(first_day)))
    dated = (
        enriched.join(settled_until(plan), ["order_id", "group_id"], "left")
        .withColumn("_day", first_open if days is None else F.array_min(F.filter(F.array(*map(F.lit, days)), lambda d: d >= first_open)))
        .filter((F.col("_day") <= F.to_date("timestamp")) & (F.col("_day") <= F.lit(last_day)))
        .drop("settled_until")
    )
    unsent = sent.drop_sent(dated, plan.sent_keys).withColumn("run_id", F.date_format("_day", "yyyy-MM-dd"))
    return unsent.select(*ENRICHED_COLUMNS, "run_id", "_day")


def _finish_runs(store: AlertStore, rows: DataFrame, settings: AlertSettings, run_ids: list[str]) -> None:
    """Write and commit the outbox, then the sent rows, of several runs from their stored rows."""
    staged = attach_author_codes(rows.filter(F.col("run_id").isin(run_ids)), settings, by=("run_id",))
    counts = {
        (r["run_id"], int(r["group_id"])): int(r["n"])
        for r in staged.groupBy("run_id", "group_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    unwritten = sorted(set(run_ids) - store.finished(run_ids, "outbox"))
    if unwritten:
        by = ("run_id",)
        new = staged.filter(F.col("run_id").isin(unwritten))
        need = messages.need_data_messages(new, settings, F.col("_run_time"), by=by)
        digests = messages.user_digests(messages.digest_rows(new, settings, by=by), settings, F.col("_run_time"), by=by)
        outbox = messages.messages(need, digests, settings, by=by).select(
            F.col("group_id").cast("long").alias("group_id"), "user_id", "address", "subject", "body", "payload",
            F.expr("uuid()").alias("message_id"), "run_id",
        )
        store.write_runs(outbox, "outbox")
        store.commit_runs("outbox", unwritten, {k: n for k, n in counts.items() if k[0] in unwritten})
    store.write_runs(staged.select(*SENT_COLUMNS, "run_id"), "sent")
    store.commit_runs("sent", run_ids, counts)


def run_together(store: AlertStore, run_ids: list[str], settings: AlertSettings,
                 compute: Callable[[DataFrame, list[str]], DataFrame]) -> None:
    """Run those of ``run_ids`` that are not finished yet, all at once; finished runs keep their rows.

    ``compute(sent_log, open_ids)`` returns the rows of the open runs: the
    candidate columns with product, ``run_id`` and ``_run_time`` (the time each
    run's messages are dated).  They are stored before anything is sent, and an
    earlier attempt that stopped after that is finished from its stored rows.
    """
    schema = StructType([*RUN_ROW_SCHEMA.fields, StructField("run_id", StringType()), StructField("_run_time", TimestampNTZType())])
    open_ids = sorted(set(run_ids) - store.finished(run_ids))
    started = store.commits().filter(F.col("step").startswith("batch ") & F.col("run_id").isin(open_ids))
    for (step,) in started.select("step").distinct().collect():  # at most one per attempt that stopped
        ids = [r["run_id"] for r in started.filter(F.col("step") == step).select("run_id").distinct().collect()]
        _finish_runs(store, read_or_empty(store.spark, store.path(f"batches/{step[6:]}"), schema), settings, ids)
        open_ids = sorted(set(open_ids) - set(ids))
    if open_ids:
        batch = uuid.uuid4().hex
        rows = compute(store.sent_log(), open_ids)
        rows.select(*ENRICHED_COLUMNS, "run_id", "_run_time").write.parquet(store.path(f"batches/{batch}"))
        store.commit_runs(f"batch {batch}", open_ids)
        _finish_runs(store, read_or_empty(store.spark, store.path(f"batches/{batch}"), schema), settings, open_ids)


def backfill_daily(spark: SparkSession, t: Tables, store: AlertStore, first_day: date, last_day: date,
                   settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Replay every day of [first_day, last_day]; writes each day's outbox and sent rows as its own run."""
    def compute(sent_log: DataFrame, open_ids: list[str]) -> DataFrame:
        rows = backfill_rows(t, sent_log, first_day, last_day, settings, [date.fromisoformat(d) for d in open_ids])
        return rows.withColumn("_run_time", F.col("_day").cast("timestamp_ntz") + F.lit(RUN_CLOCK))

    day_ids = [(first_day + timedelta(days=i)).isoformat() for i in range((last_day - first_day).days + 1)]
    run_together(store, day_ids, settings, compute)
    return store.appended().filter(F.col("run_id").isin(day_ids))


def backfill_daily_replay(spark: SparkSession, t: Tables, store: AlertStore, first_day: date, last_day: date,
                          settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Day-by-day replay with one full run per day (the literal schedule)."""
    d = first_day
    while d <= last_day:
        as_of = _midnight(d)
        run_once(spark, t, store, d.isoformat(), as_of, as_of + RUN_CLOCK, settings)
        d += timedelta(days=1)
    return store.appended()
