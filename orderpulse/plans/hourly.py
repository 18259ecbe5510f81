"""The hourly schedule of one day computed in one pass.

Run h (h = 0..23) starts at T_h = day + h hours + ``minute`` minutes, sees log
rows stamped before T_h, uses the day start as ``as_of`` and the sent log
left by the runs before it.  The runs are computed together:

* A log row stamped ts is first seen by run ``first_hour(ts)``, the least h
  with T_h > ts.
* With the day start fixed, settlement only grows: an order is settled for
  rule k from run ``first_hour(S)`` on, where S is its first resolver at or
  after its first anchor trigger of the day (any anchor-resolver pair implies
  one with the first anchor).
* The latest receipt or product as of run h is read from a small per-order
  table of change points (the hours at which a newer value becomes visible).
* A row is a candidate in run h when it is visible, its order unsettled and,
  for rule 3, a usable receipt is the latest one.  Rows sharing a sent-log key
  share order, rule and time, so the key is sent by the first run in which it
  is a candidate (with that run's receipt and product) and found in the sent
  log by every later run.

``tests/test_runs.py`` checks this against 24 sequential runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_SETTINGS, AlertSettings
from orderpulse.functions.text import ts_lit
from orderpulse.operators import rules, sent
from orderpulse.operators.latest import usable_receipts
from orderpulse.plans.alert_plan import ENRICHED_COLUMNS, AlertPlan
from orderpulse.plans.backfill import run_together
from orderpulse.plans.run import hourly_appended, hourly_id
from orderpulse.plans.store import AlertStore

HOURS = 24


def first_hour(ts: Column, first_run: datetime) -> Column:
    """Index of the first run (0..24) whose start lies after ``ts``; 24 means no run of the day sees it."""
    micros = F.timestamp_diff("MICROSECOND", ts_lit(first_run), ts)
    hour = ((micros - F.pmod(micros, F.lit(3_600_000_000))) / F.lit(3_600_000_000)).cast("int") + 1
    return F.when(ts < ts_lit(first_run), F.lit(0)).otherwise(F.least(hour, F.lit(HOURS)))


def latest_by_hour(kind_rows: DataFrame, first_run: datetime) -> DataFrame:
    """(order_id, h, status) of the latest rows of a kind as seen by each run h, ties kept."""
    rows = kind_rows.withColumn("_hv", first_hour(F.col("timestamp"), first_run)).filter(F.col("_hv") < HOURS)
    changes = rows.groupBy("order_id", "_hv").agg(F.max("timestamp").alias("_ts"))
    w = Window.partitionBy("order_id").orderBy("_hv")
    changes = (
        changes.withColumn("_latest", F.max("_ts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.coalesce(F.lead("_hv").over(w) - 1, F.lit(HOURS - 1)))
        .select("order_id", F.explode(F.sequence(F.col("_hv"), F.col("_until"))).alias("h"), F.col("_latest").alias("timestamp"))
    )
    return changes.join(rows.select("order_id", "timestamp", "status"), ["order_id", "timestamp"]).select("order_id", "h", "status")


def hourly_rows(t, base_sent: DataFrame, day: date, settings: AlertSettings = DEFAULT_SETTINGS, minute: int = 40,
                hours: Iterable[int] = range(HOURS)) -> DataFrame:
    """Rows that the runs of ``day`` at ``hours`` append, with ``run_id`` (see ``hourly_id``) and ``_run_time``."""
    as_of = datetime(day.year, day.month, day.day)
    first_run = as_of + timedelta(minutes=minute)
    last_run = first_run + timedelta(hours=HOURS - 1)
    log = t.order_logs.filter(F.col("timestamp") < ts_lit(last_run))
    plan = AlertPlan(t.replace(order_logs=log, notification_logs=base_sent), as_of, settings=settings)
    trig = plan.all_triggers.withColumn("_hv", first_hour(F.col("timestamp"), first_run))

    # first run in which each (order, rule) is settled
    anchors = None
    resolvers = None
    for r in settings.rules:
        a = trig.filter((F.col("group_id") == r.group_id) & F.col("status_id").isin(list(r.anchor_ids))).groupBy("order_id").agg(
            F.min("timestamp").alias("_first")
        ).withColumn("group_id", F.lit(r.group_id).cast("int"))
        res = log.filter(F.col(r.resolver_column).isin(list(r.resolver_values)) & (F.col("timestamp") >= ts_lit(as_of))).select(
            "order_id", F.col("timestamp").alias("_rts"), F.lit(r.group_id).cast("int").alias("group_id")
        )
        anchors = a if anchors is None else anchors.unionByName(a)
        resolvers = res if resolvers is None else resolvers.unionByName(res)
    settled = (
        resolvers.join(anchors, ["order_id", "group_id"])
        .filter(F.col("_rts") >= F.col("_first"))
        .groupBy("order_id", "group_id")
        .agg(F.min("_rts").alias("_s"))
        .select("order_id", "group_id", first_hour(F.col("_s"), first_run).alias("_settled_from"))
    )

    scope = trig.select("order_id")
    kind_rows = log.join(scope, "order_id", "left_semi")
    receipt_rule = next(r for r in settings.rules if r.needs_receipt)
    receipts = (
        latest_by_hour(kind_rows.filter(F.col("status_type") == settings.receipt_kind), first_run)
        .join(usable_receipts(t.receipt_logs), F.col("status") == F.col("receipt_id"))
        .select("order_id", "h", "receipt_id", "receipt")
        .distinct()
    )
    products = (
        latest_by_hour(kind_rows.filter(F.col("status_type") == settings.product_kind), first_run)
        .join(t.products.select(F.col("id").alias("status"), "product_name"), "status")
        .select("order_id", "h", "product_name")
    )

    per_hour = (
        trig.filter(F.col("_hv") < HOURS)
        .select(*rules.ALERT_COLUMNS, F.explode(F.sequence(F.col("_hv"), F.lit(HOURS - 1))).alias("h"))
        .filter(F.col("h").isin(list(hours)))
        .join(settled, ["order_id", "group_id"], "left")
        .filter(F.col("_settled_from").isNull() | (F.col("h") < F.col("_settled_from")))
        .drop("_settled_from")
    )
    plain = per_hour.filter(F.col("group_id") != receipt_rule.group_id).select(
        *rules.ALERT_COLUMNS, F.lit(None).cast("string").alias("receipt_id"), F.lit(None).cast("string").alias("receipt"), "h"
    )
    delivered = per_hour.filter(F.col("group_id") == receipt_rule.group_id).join(receipts, ["order_id", "h"]).select(
        *rules.CANDIDATE_COLUMNS, "h"
    )
    cands = plain.unionByName(delivered).distinct()
    first = Window.partitionBy(*sent.SENT_KEY)
    cands = cands.withColumn("_first_h", F.min("h").over(first)).filter(F.col("h") == F.col("_first_h")).drop("_first_h")
    enriched = cands.join(products, ["order_id", "h"], "left").select(*ENRICHED_COLUMNS, "h")
    unsent = sent.drop_sent(enriched, plan.sent_keys)
    unsent = unsent.withColumn("run_id", F.format_string(f"{day}T%02d:{minute:02d}", F.col("h"))).withColumn(
        "_run_time", ts_lit(first_run) + F.make_interval(hours=F.col("h"))
    )
    return unsent.select(*ENRICHED_COLUMNS, "run_id", "_run_time")


def hourly_day(spark: SparkSession, t, store: AlertStore, day: date, settings: AlertSettings = DEFAULT_SETTINGS,
               minute: int = 40) -> DataFrame:
    """Compute and commit the hourly runs of ``day`` not finished yet; returns the rows of all, with ``run_id`` 'HH:MM'."""
    def compute(sent_log: DataFrame, open_ids: list[str]) -> DataFrame:
        return hourly_rows(t, sent_log, day, settings, minute, [int(i[11:13]) for i in open_ids])

    run_together(store, [hourly_id(day, h, minute) for h in range(HOURS)], settings, compute)
    return hourly_appended(store, day)
