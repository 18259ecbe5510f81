"""Edge cases of triggers, settlement, latest values and the sent log, on hand-made rows."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from orderpulse import AlertPlan
from orderpulse.config import LABEL_APPROVED, LABEL_DENIED, SPECIAL_BRANCH, WATCHED_DIVISIONS
from orderpulse.operators import latest, rules
from tests.builders import AS_OF, BRANCH, K, S, USER, USER2, attr_row, status_row, tables, ts


def plan(spark, logs, **kw):
    return AlertPlan(tables(spark, logs, **kw), AS_OF)


def ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_resolver_at_same_instant_settles(spark):
    p = plan(spark, [status_row(ts(30, 9), "o1", S["need_data"]), status_row(ts(30, 9), "o1", S["data_provided"])])
    assert ids(p.resolved(1)) == ["o1"]
    assert p.rule_alerts(1).count() == 0


def test_resolver_before_trigger_does_not_settle(spark):
    p = plan(spark, [status_row(ts(30, 8), "o1", S["data_provided"]), status_row(ts(30, 9), "o1", S["need_data"])])
    assert p.resolved(1).count() == 0
    assert p.rule_alerts(1).count() == 1


def test_trigger_resolver_trigger_removes_whole_order(spark):
    logs = [
        status_row(ts(30, 1), "o1", S["need_data"], doc="d1"),
        status_row(ts(30, 2), "o1", S["data_provided"]),
        status_row(ts(30, 3), "o1", S["need_data"], doc="d2"),
    ]
    p = plan(spark, logs)
    assert p.rule_alerts(1).count() == 0
    # per event, only the trigger before the resolver is settled
    per_event = p.alerts_per_event.collect()
    assert [r["doc_type"] for r in per_event] == ["d2"]


def test_decision_denied_then_ordered_drops_approvals_too(spark):
    logs = [
        status_row(ts(30, 1), "o1", S["approved"], doc="a"),
        status_row(ts(30, 2), "o1", S["denied"], doc="d"),
        (ts(30, 3), "x", "o1", S["internal_order"], S["internal_order"], K["status"]),
        status_row(ts(30, 1), "o2", S["approved"]),
        (ts(30, 3), "x", "o2", S["external_order"], S["external_order"], K["status"]),
    ]
    p = plan(spark, logs, orders=("o1", "o2"))
    assert ids(p.resolved(2)) == ["o1"]
    rows = p.rule_alerts(2).collect()
    assert [(r["order_id"], r["status"]) for r in rows] == [("o2", LABEL_APPROVED)]


def test_decision_label_and_null_status_value(spark):
    logs = [
        status_row(ts(30, 1), "o1", S["denied"]),
        (ts(30, 2), "x", "o1", S["internal_order"], None, K["status"]),
    ]
    p = plan(spark, logs)
    assert p.resolved(2).count() == 0
    assert p.rule_alerts(2).first()["status"] == LABEL_DENIED


def test_day_start_boundary(spark):
    logs = [
        status_row(AS_OF, "o1", S["need_data"], doc="at"),
        status_row(AS_OF - timedelta(microseconds=1), "o1", S["need_data"], doc="before"),
        status_row(None, "o1", S["need_data"], doc="no-time"),
    ]
    p = plan(spark, logs)
    assert [r["doc_type"] for r in p.triggers(1).collect()] == ["at"]


def test_delivered_resolver_needs_day_start(spark):
    logs = [
        status_row(ts(30, 5), "o1", S["delivered"]),
        (ts(30, 5), "x", "o1", "863142f6-929e-42f4-9bde-44ff21f76a9d", S["received"], K["status"]),
    ]
    p = plan(spark, logs)
    assert ids(p.resolved(3)) == ["o1"]


def test_latest_receipt_ties_inactive_and_missing(spark):
    logs = [
        status_row(ts(30, 5), "o1", S["delivered"]),
        attr_row(ts(20), "o1", "receipt", "r-old"),
        attr_row(ts(29), "o1", "receipt", "r1"),
        attr_row(ts(29), "o1", "receipt", "r2"),
        status_row(ts(30, 5), "o2", S["delivered"]),
        attr_row(ts(20), "o2", "receipt", "r-old"),
        attr_row(ts(29), "o2", "receipt", "r-off"),
        status_row(ts(30, 5), "o3", S["delivered"]),
    ]
    receipts = [
        ("r-old", "RC-1", ts(1), 1, 1),
        ("r1", "RC-2", ts(2, 10, 5, 7), 1, 1),
        ("r2", None, None, 1, 1),
        ("r-off", "RC-4", ts(3), 0, 1),
    ]
    p = plan(spark, logs, orders=("o1", "o2", "o3"), receipts=receipts)
    got = sorted((r["order_id"], r["receipt_id"], r["receipt"]) for r in p.latest_receipt.collect())
    assert got == [("o1", "r1", "Receipt RC-2 from 02.12.2026 10:05:07"), ("o1", "r2", "Receipt  from  ")]
    assert p.delivered_with_receipt.count() == 2
    assert sorted(ids(p.delivered_missing_receipt)) == ["o2", "o3"]


def test_latest_product_from_before_day_start_and_missing(spark):
    logs = [
        status_row(ts(30, 5), "o1", S["need_data"]),
        attr_row(ts(2), "o1", "product", "p1"),
        attr_row(ts(1), "o1", "product", "p0"),
        status_row(ts(30, 5), "o2", S["need_data"]),
        attr_row(ts(2), "o2", "product", "nowhere"),
    ]
    p = plan(spark, logs, orders=("o1", "o2"), products=[("p1", "Pump"), ("p0", "Old"), ("p1", "Pump v2")])
    got = sorted((r["order_id"], r["product_name"]) for r in p.alerts_enriched.collect())
    assert got == [("o1", "Pump"), ("o1", "Pump v2"), ("o2", None)]
    body = p.need_data_messages.filter(F.col("order_id") == "o2").first()["body"]
    assert "Status set for product: None\n" in body


def test_union_deduplicates_identical_rows(spark):
    row = status_row(ts(30, 5), "o1", S["need_data"])
    p = plan(spark, [row, row])
    assert p.triggers(1).count() == 2
    assert p.alerts_union.count() == 1


def test_open_orders_hierarchy_and_users(spark):
    other = "b0000000-0000-4000-8000-000000000002"
    docs = [
        ("e-o1", "OR-1", None, BRANCH, USER),
        ("e-o2", None, ts(1, 8), SPECIAL_BRANCH, USER),
        ("e-o3", "OR-3", ts(1, 8), other, USER),
        ("e-o4", "OR-4", ts(1, 8), BRANCH, None),
    ]
    hierarchy = [(BRANCH, WATCHED_DIVISIONS[0]), (BRANCH, WATCHED_DIVISIONS[1]), (other, "unlisted")]
    t = tables(spark, [], orders=("o1", "o2", "o3", "o4"), docs=docs, hierarchy=hierarchy,
               branches=[(BRANCH, "Main"), (SPECIAL_BRANCH, "Special"), (other, "Other")])
    p = AlertPlan(t, AS_OF)
    rows = {r["order_id"]: r["order_label"] for r in p.open_orders.collect()}
    # special branch has no hierarchy row, o3's branch is unwatched, o4 has no author
    assert rows == {"o1": "Order OR-1 from  "}
    from orderpulse.operators.orders import open_orders_excluded
    reasons = {(r["order_id"], r["reason"]) for r in open_orders_excluded(t, p.settings).collect()}
    assert reasons == {("o2", "no_hierarchy"), ("o3", "unwatched_branch"), ("o4", "null_user")}


def test_user_with_two_names_gives_two_rows_one_digest(spark):
    logs = [status_row(ts(30, 5), "o1", S["approved"])]
    p = plan(spark, logs, users=[(USER, "Ann Lee"), (USER, "ANN  LEE ")])
    assert p.triggers(2).count() == 2
    recips = p.recipients.collect()
    assert sorted(r["user_name"] for r in recips) == ["ANN  LEE ", "Ann Lee"]
    assert len({r["author_id"] for r in recips}) == 1
    digests = p.user_digests.collect()
    assert len(digests) == 1 and digests[0]["user_name"] == "ANN  LEE " and digests[0]["n_lines"] == 2


def test_sent_log_null_keys_and_repeats(spark):
    from orderpulse.operators.sent import drop_sent

    cands = spark.createDataFrame([(ts(30), None, "L"), (ts(30), "o1", "L"), (ts(30), "o1", "L"), (ts(30), "o2", "L")],
                                  "timestamp timestamp_ntz, order_id string, status string")
    keys = spark.createDataFrame([(ts(30), None, "L"), (ts(30), "o1", "L"), (ts(30), "o1", "L"), (ts(30), "o2", "L ")],
                                 "timestamp timestamp_ntz, order_id string, status string")
    assert sorted(r["order_id"] for r in drop_sent(cands, keys).collect()) == ["o2"]


def test_denied_line_is_red_and_codes(spark):
    logs = [
        status_row(ts(30, 1), "o1", S["denied"]),
        status_row(ts(30, 2), "o2", S["approved"]),
    ]
    docs = [("e-o1", "OR-1", ts(1, 8), BRANCH, USER), ("e-o2", "OR-2", ts(1, 8), BRANCH, USER2)]
    p = plan(spark, logs, orders=("o1", "o2"), docs=docs)
    lines = {r["user_id"]: r["line"] for r in p.digest_lines.collect()}
    assert '<span style="color:red">**Purchase denied**</span>.' in lines[USER]
    assert lines[USER2].startswith("1. Order: [Order OR-2 from 01.12.2026 08:00:00](https://orders.example/?Orderid-doc-1)")
    assert "**Purchase approved**." in lines[USER2] and "span" not in lines[USER2]
    assert sorted(r["author_id"] for r in p.user_codes.collect()) == [0, 1]


def test_settlement_aggregate_equals_range_join(spark):
    rng = random.Random(7)
    kinds = [S["need_data"], S["data_provided"], S["denied"], S["approved"], S["delivered"], S["received"], S["internal_order"]]
    logs = []
    for i in range(400):
        order = f"o{rng.randrange(25)}"
        sid = rng.choice(kinds)
        when = None if rng.random() < 0.05 else ts(rng.randrange(27, 32), rng.randrange(24), rng.randrange(60))
        logs.append((when, "d", order, sid, sid, K["status"]))
    t = tables(spark, logs, orders=[f"o{i}" for i in range(25)])
    p = AlertPlan(t, AS_OF)
    log = t.order_logs
    for r in p.settings.rules:
        trig = p.triggers(r.group_id, keep_status_id=True).filter(F.col("status_id").isin(list(r.anchor_ids)))
        res = log.filter(F.col(r.resolver_column).isin(list(r.resolver_values)))
        if r.resolver_after_as_of:
            res = res.filter(F.col("timestamp") >= F.lit(AS_OF).cast("timestamp_ntz"))
        theta = (
            trig.alias("t").join(res.alias("c"), (F.col("t.order_id") == F.col("c.order_id")) & (F.col("c.timestamp") >= F.col("t.timestamp")))
            .select("t.order_id").distinct()
        )
        assert ids(theta) == ids(p.resolved(r.group_id)), r.name


def test_latest_rows_keeps_ties_and_skips_null_time(spark):
    df = spark.createDataFrame([("a", ts(1), 1), ("a", ts(1), 2), ("a", None, 3), ("b", None, 4)], "k string, timestamp timestamp_ntz, v int")
    assert sorted(r["v"] for r in latest.latest_rows(df, ["k"]).collect()) == [1, 2]


def test_rule_label_default(spark):
    from orderpulse.config import DECISION_RULE

    df = spark.createDataFrame([(S["approved"],), (S["denied"],)], "status_id string")
    assert [r[0] for r in df.select(rules.rule_label(DECISION_RULE)).collect()] == [LABEL_APPROVED, LABEL_DENIED]
