"""Named jobs: each takes a Spark session and the folder holding the tables.

Every job reads the operational tables from ``base_dir`` (``<name>.parquet``)
and returns a DataFrame; parameters default to the production defaults.  Jobs
that write (runs, outbox, sent log) keep their state in a fresh folder under
the session's shared checkpoint folder unless a ``state_root`` is given.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, DEFAULT_SETTINGS, AlertSettings
from orderpulse.functions.text import receipt_label as receipt_label_expr
from orderpulse.functions.text import recipient_address as address_expr
from orderpulse.operators import audit, history, latest, orders, overview, quality, reports, sent
from orderpulse.plans import backfill, delivery, hourly
from orderpulse.plans.alert_plan import AlertPlan
from orderpulse.plans.day_store import LogStores
from orderpulse.plans.latest_values import LatestValues
from orderpulse.plans.run import returned_rows, run_once, run_with_restart
from orderpulse.plans.store import AlertStore, new_state_root
from orderpulse.plans.versioned import VersionedTable
from orderpulse.sources.tables import SENT_COLUMNS, Tables, read_or_empty, read_tables


def _plan(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, run_time: datetime = DEFAULT_RUN_TIME,
          settings: AlertSettings = DEFAULT_SETTINGS) -> AlertPlan:
    return AlertPlan(read_tables(spark, base_dir), as_of, run_time, settings)


def _linked(order_base: str, receipt_base: str) -> AlertSettings:
    """Settings whose messages link to orders and receipts under these addresses."""
    return replace(DEFAULT_SETTINGS, order_base=order_base, receipt_base=receipt_base)


def _store(spark: SparkSession, t: Tables, name: str, state_root: str | None) -> AlertStore:
    return AlertStore(spark, state_root or new_state_root(spark, name), t.notification_logs)


# -- open orders ------------------------------------------------------------------
def open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _plan(spark, base_dir).open_orders


def order_entity_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.order_entity_label(read_tables(spark, base_dir).order_docs)


def open_orders_excluded(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    return orders.open_orders_excluded(read_tables(spark, base_dir), settings)


def open_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plan(spark, base_dir)
    return orders.open_order_events(p.t.order_logs, p.open_orders)


# -- triggers and settlement ----------------------------------------------------------
def need_data_triggers(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).triggers(1)


def decision_triggers(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).triggers(2)


def delivered_triggers(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).triggers(3)


def need_data_resolved(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).resolved(1)


def decision_resolved(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).resolved(2)


def delivered_resolved(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).resolved(3)


def resolved_orders(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).resolved_orders


def need_data_alerts(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).rule_alerts(1)


def decision_alerts(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).rule_alerts(2)


# -- receipts, products, candidates ---------------------------------------------------
def latest_receipt(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).latest_receipt


def delivered_with_receipt(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).delivered_with_receipt


def delivered_missing_receipt(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).delivered_missing_receipt


def alerts_union(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).alerts_union


def alerts_per_event_resolution(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).alerts_per_event


def latest_product(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).latest_product


def alerts_enriched(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).alerts_enriched


def latest_attribute_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.latest_attribute_values(read_tables(spark, base_dir).order_logs)


def current_order_status(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    return latest.current_order_status(read_tables(spark, base_dir).order_logs, settings.status_kind)


def latest_attribute_snapshot(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge the log rows that are new since the last call with this ``state_root`` into the stored latest values."""
    from orderpulse.streaming.latest_values import keep_latest_values

    root = state_root or new_state_root(spark, "latest-values")
    return keep_latest_values(spark, f"{base_dir.rstrip('/')}/order_logs.parquet", LatestValues(spark, f"{root}/values"), f"{root}/checkpoint")


def order_status_history(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    return history.order_status_history(read_tables(spark, base_dir).order_logs, settings.status_kind)


def order_overview(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    return overview.order_overview(read_tables(spark, base_dir), settings)


def _by_period(spark: SparkSession, report: DataFrame, period: str, name: str, state_root: str | None) -> DataFrame:
    """Write a report by ``period``, replacing the periods it has anew, and return all that are stored."""
    path = f"{state_root or new_state_root(spark, name)}/{name}"
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period).parquet(path)
    return read_or_empty(spark, path, report.schema).select(report.columns)


def order_progress_report(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS,
                          state_root: str | None = None) -> DataFrame:
    """Progress of orders, stored by month."""
    report = overview.order_progress_report(read_tables(spark, base_dir), settings)
    return _by_period(spark, report, "month", "progress", state_root)


def order_backlog_daily(spark: SparkSession, base_dir: str, first_day: date = date(2026, 10, 1), last_day: date = date(2026, 12, 31),
                        settings: AlertSettings = DEFAULT_SETTINGS, state_root: str | None = None) -> DataFrame:
    """Orders per status at the end of every day, stored by day."""
    report = overview.order_backlog_daily(read_tables(spark, base_dir), settings, first_day, last_day)
    return _by_period(spark, report, "day", "backlog", state_root)


def log_store_load(spark: SparkSession, base_dir: str, delivery: str = "first", state_root: str | None = None) -> DataFrame:
    """Load both logs of ``base_dir`` as one delivery into the stores by day, and describe the days they hold."""
    t = read_tables(spark, base_dir)
    stores = LogStores(spark, state_root or new_state_root(spark, "logs"))
    stores.load(t.order_logs, t.notification_logs, delivery)
    return stores.days()


def receipt_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.receipt_current_state(read_tables(spark, base_dir).receipt_logs)


def receipt_label(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_tables(spark, base_dir).receipt_logs
    return r.select("receipt_id", receipt_label_expr(F.col("number"), F.col("timestamp")).alias("receipt"))


# -- sent log ---------------------------------------------------------------------
def sent_log_scan(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return sent.sent_keys(read_tables(spark, base_dir).notification_logs, as_of).distinct()


def unsent_alerts(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).unsent


def unsent_repeated_keys(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return sent.repeated_keys(_plan(spark, base_dir, as_of).unsent)


def sent_log_compaction(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    """Put a sent log without repeated rows in place of the old one, and return it with the number of copies."""
    return _store(spark, read_tables(spark, base_dir), "compaction", state_root).compact_sent_log()


def sent_log_audit(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = read_tables(spark, base_dir)
    return audit.sent_log_audit(t.order_logs, t.notification_logs, settings.rules)


def alert_effect(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = read_tables(spark, base_dir)
    return audit.alert_effect(t.order_logs, t.notification_logs, settings.rules)


def sent_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sent_daily_counts(read_tables(spark, base_dir).notification_logs)


def sent_label_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sent_label_mismatch(read_tables(spark, base_dir).notification_logs)


# -- split, recipients ---------------------------------------------------------------
def split_counts(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    p = _plan(spark, base_dir, as_of)
    return reports.split_counts(p.unsent, p.settings.rules)


def rule_gates(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    p = _plan(spark, base_dir, as_of)
    return reports.rule_gates(p.unsent, p.settings.rules)


def user_codes(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).user_codes


def recipients(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _plan(spark, base_dir, as_of).recipients


def recipient_address(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    u = _plan(spark, base_dir, as_of).unsent.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return u.select("user_id", address_expr(F.col("user_id")).alias("address"))


# -- messages ------------------------------------------------------------------------
def digest_lines(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 order_base: str = DEFAULT_SETTINGS.order_base, receipt_base: str = DEFAULT_SETTINGS.receipt_base) -> DataFrame:
    return _plan(spark, base_dir, as_of, settings=_linked(order_base, receipt_base)).digest_lines


def need_data_messages(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       run_time: datetime = DEFAULT_RUN_TIME,
                       order_base: str = DEFAULT_SETTINGS.order_base, receipt_base: str = DEFAULT_SETTINGS.receipt_base) -> DataFrame:
    return _plan(spark, base_dir, as_of, run_time, _linked(order_base, receipt_base)).need_data_messages


def user_digests(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 run_time: datetime = DEFAULT_RUN_TIME,
                 order_base: str = DEFAULT_SETTINGS.order_base, receipt_base: str = DEFAULT_SETTINGS.receipt_base) -> DataFrame:
    return _plan(spark, base_dir, as_of, run_time, _linked(order_base, receipt_base)).user_digests


def user_digests_capped(spark: SparkSession, base_dir: str, cap: int = 50, as_of: datetime = DEFAULT_AS_OF,
                        run_time: datetime = DEFAULT_RUN_TIME,
                        order_base: str = DEFAULT_SETTINGS.order_base, receipt_base: str = DEFAULT_SETTINGS.receipt_base) -> DataFrame:
    return _plan(spark, base_dir, as_of, run_time, _linked(order_base, receipt_base)).user_digests_capped(cap)


def message_payload(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    run_time: datetime = DEFAULT_RUN_TIME,
                    order_base: str = DEFAULT_SETTINGS.order_base, receipt_base: str = DEFAULT_SETTINGS.receipt_base) -> DataFrame:
    return _plan(spark, base_dir, as_of, run_time, _linked(order_base, receipt_base)).messages.select("group_id", "user_id", "payload")


def top_recipients(spark: SparkSession, base_dir: str, k: int = 10, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.top_recipients(_plan(spark, base_dir, as_of).unsent, k)


def alert_load_by_branch(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    p = _plan(spark, base_dir, as_of)
    return reports.alert_load_by_branch(p.unsent, p.open_orders)


# -- data quality ------------------------------------------------------------------------
def lookup_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir)
    return quality.lookup_key_conflicts(t.users, t.products, t.branches, t.branch_hierarchy, t.order_docs)


def order_log_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_log_copies(read_tables(spark, base_dir).order_logs)


def log_quarantine(spark: SparkSession, base_dir: str, settings: AlertSettings = DEFAULT_SETTINGS,
                   state_root: str | None = None) -> DataFrame:
    """Set the log rows that the rules cannot use aside in a table of their own, in place of the last such list."""
    t = read_tables(spark, base_dir)
    rows = quality.log_quarantine(t.order_logs, t.receipt_logs, t.products, t.order_elements, settings)
    table = VersionedTable(spark, f"{state_root or new_state_root(spark, 'quarantine')}/quarantine", rows.schema)
    table.replace(rows)
    return table.read()


def daily_trigger_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plan(spark, base_dir)
    return reports.daily_trigger_counts(p.t.order_logs, p.open_order_ids, p.settings.rules)


def resolution_delay(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    p = _plan(spark, base_dir, as_of)
    return reports.resolution_delay(p.t.order_logs, p.settlement_open, p.settings.rules, as_of)


def unsent_alert_age(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    p = _plan(spark, base_dir, as_of, run_time)
    return reports.unsent_alert_age(p.unsent, p.settings.rules, run_time)


def run_metrics(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    p = _plan(spark, base_dir, as_of)
    all_triggers = None
    all_resolved = p.resolved_orders
    for r in p.settings.rules:
        part = p.triggers(r.group_id).select("group_id")
        all_triggers = part if all_triggers is None else all_triggers.unionByName(part)
    return reports.per_rule_counts(
        p.settings.rules,
        {
            "n_triggers": all_triggers,
            "n_resolved": all_resolved,
            "n_alerts": p.alerts_union,
            "n_enriched": p.alerts_enriched_unordered,
            "n_unsent": p.unsent,
            "n_messages": p.messages,
        },
    )


def order_alert_trace(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    p = _plan(spark, base_dir, as_of)
    keys = ["order_id", "group_id"]
    trig = None
    for r in p.settings.rules:
        part = p.triggers(r.group_id).select(*keys)
        trig = part if trig is None else trig.unionByName(part)
    counted = trig.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_triggers"))
    res = p.resolved_orders.withColumn("_resolved", F.lit(True))
    receipt_group = next(r.group_id for r in p.settings.rules if r.needs_receipt)
    receipts = p.latest_receipt.groupBy("order_id").agg(F.count(F.lit(1)).alias("_receipts")).withColumn(
        "group_id", F.lit(receipt_group).cast("int")
    )
    cands = p.alerts_union.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cands"))
    unsent_n = p.unsent.groupBy(*keys).agg(F.count(F.lit(1)).alias("_unsent"))
    out = (
        counted.join(res, keys, "left")
        .join(receipts, keys, "left")
        .join(cands, keys, "left")
        .join(unsent_n, keys, "left")
    )
    return out.select(
        "order_id",
        "group_id",
        "n_triggers",
        F.coalesce(F.col("_resolved"), F.lit(False)).alias("resolved"),
        F.when(F.col("group_id") == receipt_group, F.coalesce(F.col("_receipts"), F.lit(0))).cast("long").alias("n_receipts"),
        F.coalesce(F.col("_cands"), F.lit(0)).cast("long").alias("n_candidates"),
        F.coalesce(F.col("_unsent"), F.lit(0)).cast("long").alias("n_unsent"),
    )


# -- whole runs ------------------------------------------------------------------------
def alert_run_once(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, run_time: datetime = DEFAULT_RUN_TIME,
                   run_id: str = "run-1", state_root: str | None = None) -> DataFrame:
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "run", state_root)
    return returned_rows(run_once(spark, t, store, run_id, as_of, run_time))


def alert_run_restart(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, run_time: datetime = DEFAULT_RUN_TIME,
                      run_id: str = "run-1", stop_after: str = "outbox", state_root: str | None = None) -> DataFrame:
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "restart", state_root)
    return returned_rows(run_with_restart(spark, t, store, run_id, as_of, run_time, stop_after=stop_after))


def outbox_messages(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, run_time: datetime = DEFAULT_RUN_TIME,
                    run_id: str = "run-1", state_root: str | None = None) -> DataFrame:
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "outbox", state_root)
    run_once(spark, t, store, run_id, as_of, run_time)
    return store.outbox(run_id).select("group_id", "user_id", "address", "subject", "body", "payload", "run_id")


def sent_log_after_append(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          run_time: datetime = DEFAULT_RUN_TIME, run_id: str = "run-1", state_root: str | None = None) -> DataFrame:
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "append", state_root)
    run_once(spark, t, store, run_id, as_of, run_time)
    return store.sent_log().withColumn("group_id", F.col("group_id").cast("int"))


def alert_lookback_catchup(spark: SparkSession, base_dir: str, days: int = 3, as_of: datetime = DEFAULT_AS_OF,
                           run_time: datetime = DEFAULT_RUN_TIME, run_id: str | None = None, state_root: str | None = None) -> DataFrame:
    """One run from ``days`` earlier on; catch-ups at other run times, or with ids of their own, send what came in since."""
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "lookback", state_root)
    start = as_of - timedelta(days=days)
    rows = run_once(spark, t, store, run_id or f"lookback-{start:%Y-%m-%d}-{run_time:%Y-%m-%dT%H:%M:%S}", start, run_time)
    return returned_rows(rows).drop("run_id")


def alert_backfill_daily(spark: SparkSession, base_dir: str, first_day: date = date(2026, 10, 1),
                         last_day: date = date(2026, 12, 31), state_root: str | None = None) -> DataFrame:
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "backfill", state_root)
    return returned_rows(backfill.backfill_daily(spark, t, store, first_day, last_day))


def alert_run_hourly_day(spark: SparkSession, base_dir: str, day: date = date(2026, 12, 30),
                         state_root: str | None = None) -> DataFrame:
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "hourly", state_root)
    return returned_rows(hourly.hourly_day(spark, t, store, day))


def message_delivery(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, run_time: datetime = DEFAULT_RUN_TIME,
                     run_id: str = "run-1", transport: delivery.Transport | None = None, state_root: str | None = None) -> DataFrame:
    """Send the messages of a run, each once, and return the stored replies."""
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "delivery", state_root)
    run_once(spark, t, store, run_id, as_of, run_time)
    return delivery.deliver(store, run_id, transport or delivery.DryRunTransport())


def message_resend(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, run_time: datetime = DEFAULT_RUN_TIME,
                   run_id: str = "run-1", transport: delivery.Transport | None = None, state_root: str | None = None) -> DataFrame:
    """Send a run's messages, then once more those that the service refused; returns a row per message and attempt."""
    t = read_tables(spark, base_dir)
    store = _store(spark, t, "resend", state_root)
    run_once(spark, t, store, run_id, as_of, run_time)
    transport = transport or delivery.BusyTransport()
    delivery.deliver(store, run_id, transport)
    return delivery.deliver(store, run_id, transport)


# -- streams ---------------------------------------------------------------------------
def log_stream_ingest(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    """Ingest ``order_logs`` read as a stream into a deduplicated, date-partitioned log table."""
    from orderpulse.streaming.ingest import log_stream_ingest as ingest

    root = state_root or new_state_root(spark, "ingest")
    return ingest(spark, f"{base_dir.rstrip('/')}/order_logs.parquet", f"{root}/log", f"{root}/checkpoint")


def alert_run_stream(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     run_time: datetime = DEFAULT_RUN_TIME, state_root: str | None = None,
                     source_dir: str | None = None) -> DataFrame:
    """Alert run with ``order_logs`` read as a stream (``source_dir`` may hold it cut into files)."""
    from orderpulse.streaming.alerts import run_alert_stream

    t = read_tables(spark, base_dir)
    root = state_root or new_state_root(spark, "stream")
    store = AlertStore(spark, f"{root}/store", t.notification_logs)
    src = source_dir or f"{base_dir.rstrip('/')}/order_logs.parquet"
    rows = run_alert_stream(spark, src, t, store, f"{root}/log", f"{root}/checkpoint", as_of, run_time)
    return rows.select(*[F.col(c).cast("int").alias(c) if c == "group_id" else F.col(c) for c in SENT_COLUMNS[:-1]]).distinct()
