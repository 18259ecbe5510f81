"""Tables that jobs keep up to date: latest values, the compacted sent log, quarantined rows, monthly progress."""

import random

import pytest
from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_SETTINGS
from orderpulse.operators.quality import log_quarantine
from orderpulse.plans import jobs
from orderpulse.plans.alert_plan import AlertPlan
from orderpulse.plans.day_store import LogStores
from orderpulse.plans.latest_values import LatestValues
from orderpulse.plans.run import run_once
from orderpulse.plans.store import AlertStore
from orderpulse.plans.versioned import VersionedTable
from orderpulse.sources.tables import read_tables
from tests.builders import AS_OF, S, attr_row, frame, status_row, tables, ts


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def kinds_log():
    """A made-up log with ties, late rows, repeated rows, NULL values and NULL times."""
    rng = random.Random(7)
    rows = [attr_row(rng.choice([None, *[ts(d, 5) for d in range(1, 8)]]), rng.choice(["o1", "o2", "o3"]),
                     rng.choice(["receipt", "product"]), rng.choice(["v1", "v2", None])) for _ in range(120)]
    return rows + rows[:30]


@pytest.mark.parametrize("fold_at", [2, 50])
def test_latest_values_do_not_depend_on_batches(spark, state_root, fold_at):
    log, rng = kinds_log(), random.Random(8)
    latest, counts = {}, {}
    for when, _, order, _, value, kind in log:
        if when:
            latest[order, kind] = max(when, latest.get((order, kind), when))
    for when, _, order, _, value, kind in log:
        if when and when == latest[order, kind]:
            counts[order, kind, value, when] = counts.get((order, kind, value, when), 0) + 1
    expected = sorted(((*k, n) for k, n in counts.items()), key=repr)
    for attempt in range(2):
        rng.shuffle(log)
        cuts = sorted(rng.sample(range(len(log)), 3))
        values = LatestValues(spark, f"{state_root}/{attempt}", fold_at)
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(log)])):
            values.merge(frame(spark, "order_logs", log[a:b]), f"batch-{i}")
        assert rows_of(values.values()) == expected
        version = values.table.version
        values.merge(frame(spark, "order_logs", log[: cuts[0]]), "batch-0")
        assert values.table.version == version
        values.merge(frame(spark, "order_logs", []), "empty")
        assert rows_of(values.values()) == expected


def test_runs_take_receipts_and_products_from_the_stored_values(spark, data_dir, state_root):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    values = LatestValues(spark, state_root)
    late = F.col("timestamp") > F.lit("2026-12-20").cast("timestamp_ntz")
    values.merge(t.order_logs.filter(late), "new first")
    values.merge(t.order_logs.filter(~F.coalesce(late, F.lit(False))), "old rows late")
    whole = AlertPlan(t, AS_OF)
    today = AlertPlan(t.replace(order_logs=t.order_logs.filter(F.col("timestamp") >= F.lit("2026-12-30").cast("timestamp_ntz"))), AS_OF, latest_values=values)
    assert rows_of(today.latest_receipt) == rows_of(whole.latest_receipt)
    assert rows_of(today.latest_product) == rows_of(whole.latest_product)
    assert rows_of(today.unsent) == rows_of(whole.unsent) != []


def test_snapshot_job_merges_the_log_once(spark, data_dir, state_root):
    base = f"{data_dir}/sf0.001"
    first = rows_of(jobs.latest_attribute_snapshot(spark, base, state_root))
    assert rows_of(jobs.latest_attribute_snapshot(spark, base, state_root)) == first
    assert LatestValues(spark, f"{state_root}/values").table.versions().count() == 1


def test_readers_keep_their_version(spark, state_root):
    table = VersionedTable(spark, state_root, spark.range(0).schema)
    assert table.read().count() == table.version == 0
    table.replace(spark.range(3))
    before = table.read()
    spark.range(9).write.parquet(f"{state_root}/parts/left-by-a-stopped-writer")
    table.add(spark.range(3, 5), "b")
    table.add(spark.range(3, 5), "b")
    assert rows_of(table.read()) == [(i,) for i in range(5)]
    table.replace(table.read().filter("id > 3"))
    assert rows_of(table.read()) == [(4,)] and rows_of(before) == [(0,), (1,), (2,)]


def test_compaction_changes_no_run(spark, state_root):
    log = [status_row(ts(30, h), "o1", S["need_data"]) for h in range(4)]
    sent = [(ts(30, 0), "doc-1", "x", "o1", 1, "product_name to provide data", None, None, None, None, None, None)] * 3
    t = tables(spark, log[:2], sent=sent)
    store = AlertStore(spark, state_root, t.notification_logs)
    assert [r.n_copies for r in store.compact_sent_log().collect()] == [3]
    assert run_once(spark, t, store, "r1", AS_OF).count() == 1
    assert store.sent_log().count() == 2
    assert sorted(r.n_copies for r in store.compact_sent_log().collect()) == [1, 3]
    assert store.sent_log().count() == 2
    assert run_once(spark, t.replace(order_logs=frame(spark, "order_logs", log)), store, "r2", AS_OF).count() == 2
    assert store.sent_log().count() == 4
    assert sorted(r.n_copies for r in store.compact_sent_log().collect()) == [1, 1, 1, 3]
    assert run_once(spark, t, store, "r3", AS_OF).count() == 0


def test_reruns_replace_what_they_stored(spark, data_dir, state_root):
    base = f"{data_dir}/sf0.001"
    for job in (jobs.order_progress_report, jobs.order_backlog_daily, jobs.log_store_load, jobs.log_quarantine):
        first = rows_of(job(spark, base, state_root=state_root))
        assert first and rows_of(job(spark, base, state_root=state_root)) == first


def test_quarantine_does_not_sort_the_rows_of_a_busy_order(spark):
    """One made-up order holds the log; the ids it is compared with are too many to send to every task."""
    log = [status_row(ts(d % 28 + 1, d % 24), "busy", S["created"]) for d in range(200)]
    log += [attr_row(ts(3), "busy", kind, value) for kind in ("product", "receipt") for value in ("known", "gone", None)]
    t = tables(spark, log + log[:1], orders=("o1",), receipts=[("known", "RC-1", ts(2), 1, 1)] * 2, products=[("known", "Pump")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = log_quarantine(t.order_logs, t.receipt_logs, t.products, t.order_elements, DEFAULT_SETTINGS)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        counts = {r.reason: r["count"] for r in found.groupBy("reason").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert counts == {"unknown_order": 207, "null_value": 2, "dangling_product": 2, "dangling_receipt": 2}


def test_runs_read_both_logs_from_the_stores(spark, data_dir, state_root):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    stores = LogStores(spark, state_root)
    odd = F.xxhash64("order_id") % 2 == 0
    for delivery, part in (("b", odd), ("a", ~odd | F.col("order_id").isNull()), ("b", odd)):
        stores.load(t.order_logs.filter(part), t.notification_logs.filter(part), delivery)
    assert rows_of(stores.order_logs.read().drop("day")) == rows_of(t.order_logs)
    frame(spark, "order_logs", kinds_log()).withColumn("day", F.to_date("timestamp")).withColumn("delivery", F.lit("stopped")).write.mode(
        "append").partitionBy("delivery", "day").parquet(f"{state_root}/order_logs/rows")
    today = AlertPlan(stores.tables(t, AS_OF.date()), AS_OF, latest_values=stores.latest_values)
    assert rows_of(today.unsent) == rows_of(AlertPlan(t, AS_OF).unsent)
    plan = today.t.order_logs._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
