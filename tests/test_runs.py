"""Whole runs: idempotence, restart, back-fill, hourly schedule, streams."""

import collections
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderpulse import read_tables
from orderpulse.plans import backfill, jobs
from orderpulse.plans.alert_plan import AlertPlan
from orderpulse.plans.run import RunStopped, run_hourly_day, run_once
from orderpulse.plans.store import AlertStore
from orderpulse.sources.tables import SENT_COLUMNS
from orderpulse.streaming.alerts import run_alert_stream

NO_CODE = [c for c in SENT_COLUMNS if c != "author_id"]


def bag(df, cols=NO_CODE):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_run_once_appends_unsent_and_repeats_nothing(spark, base, state_root):
    t = read_tables(spark, base)
    store = AlertStore(spark, state_root, t.notification_logs)
    first = run_once(spark, t, store, "r1")
    expected = AlertPlan(t).unsent
    assert bag(first) == bag(expected)
    assert run_once(spark, t, store, "r1").count() == first.count()
    assert store.appended().count() == first.count()
    # a new run id over unchanged tables finds everything in the sent log
    assert run_once(spark, t, store, "r2").count() == 0
    counts = {(r["run_id"], r["step"]) for r in store.commits().collect()}
    assert ("r1", "sent") in counts and ("r1", "outbox") in counts


def test_author_codes_are_dense_per_rule(spark, base, state_root):
    rows = jobs.alert_run_once(spark, base, state_root=state_root).collect()
    for g in (2, 3):
        codes = {r["user_id"]: r["author_id"] for r in rows if r["group_id"] == g and r["user_id"] is not None}
        assert sorted(set(codes.values())) == [float(i) for i in range(len(set(codes.values())))]
    assert all(r["author_id"] is None for r in rows if r["group_id"] == 1)


def test_restart_after_outbox_equals_clean_run(spark, base, state_root):
    t = read_tables(spark, base)
    store = AlertStore(spark, state_root, t.notification_logs)
    with pytest.raises(RunStopped):
        run_once(spark, t, store, "r1", stop_after="outbox")
    assert store.appended().count() == 0
    outbox_before = store.outbox("r1").count()
    rows = run_once(spark, t, store, "r1")
    assert store.outbox("r1").count() == outbox_before
    clean = jobs.alert_run_once(spark, base, state_root=state_root + "-clean")
    assert bag(rows, SENT_COLUMNS) == bag(clean, SENT_COLUMNS)


def test_outbox_has_one_message_per_rule1_row_or_recipient(spark, base, state_root):
    out = jobs.outbox_messages(spark, base, state_root=state_root)
    unsent = AlertPlan(read_tables(spark, base)).unsent.filter(F.col("user_id").isNotNull())
    n1 = unsent.filter(F.col("group_id") == 1).count()
    n23 = unsent.filter(F.col("group_id") > 1).select("group_id", "user_id").distinct().count()
    assert out.count() == n1 + n23
    assert out.filter(F.col("payload").isNull()).count() == 0


def test_sent_log_after_append_keeps_old_rows(spark, base, state_root):
    t = read_tables(spark, base)
    after = jobs.sent_log_after_append(spark, base, state_root=state_root)
    old = t.notification_logs.count()
    assert after.count() == old + AlertPlan(t).unsent.count()


def test_backfill_set_form_equals_day_by_day_replay(spark, base, state_root):
    t = read_tables(spark, base)
    first, last = date(2026, 12, 20), date(2026, 12, 31)
    fast = backfill.backfill_daily(spark, t, AlertStore(spark, state_root + "-fast", t.notification_logs), first, last)
    slow = backfill.backfill_daily_replay(spark, t, AlertStore(spark, state_root + "-slow", t.notification_logs), first, last)
    assert bag(fast, NO_CODE + ["run_id"]) == bag(slow, NO_CODE + ["run_id"])
    assert fast.count() > 0


def test_lookback_equals_unsent_at_earlier_day_start(spark, base, state_root):
    wide = jobs.alert_lookback_catchup(spark, base, days=3, state_root=state_root)
    expected = bag(AlertPlan(read_tables(spark, base), datetime(2026, 12, 27)).unsent)
    assert bag(wide) == expected
    assert sum(expected.values()) > 0


def test_hourly_day_one_pass_equals_sequential_runs_and_laws(spark, base, state_root):
    from orderpulse.plans import hourly

    t = read_tables(spark, base)
    fast = hourly.hourly_day(spark, t, AlertStore(spark, state_root + "-fast", t.notification_logs), date(2026, 12, 30))
    slow = run_hourly_day(spark, t, AlertStore(spark, state_root + "-slow", t.notification_logs), date(2026, 12, 30))
    assert bag(fast, NO_CODE + ["run_id"]) == bag(slow, NO_CODE + ["run_id"])
    rows = fast.collect()
    per_key_runs = collections.defaultdict(set)
    for r in rows:
        per_key_runs[(r["timestamp"], r["order_id"], r["status"])].add(r["run_id"])
        assert r["timestamp"] < datetime(2026, 12, 30, int(r["run_id"][:2]), 40)
    assert all(len(v) == 1 for v in per_key_runs.values())


def test_stream_in_several_files_equals_batch(spark, base, state_root):
    log = spark.read.parquet(f"{base}/order_logs.parquet")
    src = f"{state_root}/log-files"
    log.repartition(4).write.parquet(src)
    streamed = jobs.alert_run_stream(spark, base, state_root=state_root + "-s", source_dir=src)
    batch = AlertPlan(read_tables(spark, base)).unsent.distinct()
    cols = [c for c in NO_CODE]
    assert {tuple(r) for r in streamed.select(*cols).collect()} == {tuple(r) for r in batch.select(*cols).collect()}


def rows_of(df):
    return {tuple(r) for r in df.select(*NO_CODE).collect()}


def test_stream_cut_by_time_and_restarted_equals_batch(spark, base, state_root):
    """Resolvers, receipts and products arrive in later batches than their triggers."""
    log = spark.read.parquet(f"{base}/order_logs.parquet")
    noon, src = F.lit(datetime(2026, 12, 30, 12)).cast("timestamp_ntz"), f"{state_root}/log-files"
    early = F.coalesce(F.col("timestamp") < noon, F.lit(True))
    log.filter(early).coalesce(1).write.parquet(src)
    log.filter(~early).repartition(2).write.mode("append").parquet(src)
    t = read_tables(spark, base)
    store = AlertStore(spark, f"{state_root}/store", t.notification_logs)
    args = spark, src, t, store, f"{state_root}/log", f"{state_root}/checkpoint"
    expected = rows_of(AlertPlan(t).unsent)
    assert rows_of(run_alert_stream(*args, max_files_per_trigger=1)) == expected
    n = store.appended().count()
    assert rows_of(run_alert_stream(*args, max_files_per_trigger=1)) == expected and store.appended().count() == n


def test_hourly_days_share_a_store(spark, base, state_root):
    from orderpulse.plans import hourly

    t = read_tables(spark, base)
    store = AlertStore(spark, state_root, t.notification_logs)
    first = bag(hourly.hourly_day(spark, t, store, date(2026, 12, 29)))
    second = hourly.hourly_day(spark, t, store, date(2026, 12, 30))
    assert first and bag(second) and bag(store.appended()) == first + bag(second)
    assert bag(hourly.hourly_day(spark, t, store, date(2026, 12, 29))) == first


def test_repeated_backfill_keeps_earlier_rows(spark, base, state_root):
    t = read_tables(spark, base)
    store = AlertStore(spark, state_root, t.notification_logs)
    part = t.replace(order_logs=t.order_logs.filter(F.pmod(F.xxhash64("order_id"), F.lit(10)) != 0))
    early = bag(backfill.backfill_daily(spark, part, store, date(2026, 12, 24), date(2026, 12, 29)), NO_CODE + ["run_id"])
    later = bag(backfill.backfill_daily(spark, t, store, date(2026, 12, 24), date(2026, 12, 31)), NO_CODE + ["run_id"])
    assert early and not early - later
    assert all(r[-1] > "2026-12-29" for r in later - early)
    nothing = AlertStore(spark, state_root + "-none", t.notification_logs)
    assert backfill.backfill_daily(spark, t, nothing, date(2020, 1, 1), date(2020, 1, 2)).count() >= 0


def test_messages_are_sent_once_and_repeated_until_accepted(spark, base, state_root):
    first = jobs.message_resend(spark, base, state_root=state_root)
    rows = first.collect()
    assert sorted(rows) == sorted(first.collect()) == sorted(jobs.message_resend(spark, base, state_root=state_root).collect())
    assert len({(r.message_id, r.attempt) for r in rows}) == len(rows)
    assert {(r.attempt, r.accepted, r.reply) for r in rows if r.group_id == 2} <= {(1, False, "busy"), (2, True, "ok")}
    assert {(r.attempt, r.reply) for r in rows if r.group_id != 2} == {(1, "ok")}
    assert len({r.message_id for r in rows}) == jobs.outbox_messages(spark, base, state_root=state_root).count()


def test_log_ingest_restart_adds_nothing(spark, base, state_root):
    from orderpulse.streaming.ingest import log_stream_ingest

    src = f"{state_root}/src"
    spark.read.parquet(f"{base}/order_logs.parquet").repartition(3).write.parquet(src)
    first = log_stream_ingest(spark, src, f"{state_root}/table", f"{state_root}/ckpt", max_files_per_trigger=1)
    n = first.count()
    again = log_stream_ingest(spark, src, f"{state_root}/table", f"{state_root}/ckpt2")
    assert again.count() == n == spark.read.parquet(f"{base}/order_logs.parquet").distinct().count()
