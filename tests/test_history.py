"""Next events, status periods, medians and the reports that use them, against plain loops."""

import random
import statistics
from datetime import date, timedelta

from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_SETTINGS, LABEL_DELIVERED, LABEL_DENIED, LABEL_NEED_DATA
from orderpulse.operators.audit import alert_effect, sent_log_audit
from orderpulse.operators.history import order_status_history, with_next_event
from orderpulse.operators.medians import exact_medians
from orderpulse.operators.overview import order_backlog_daily, order_progress_report
from tests.builders import BRANCH, S, USER, attr_row, status_row, tables, ts


def busy_log(seed, n=400):
    """A made-up log in which one order holds most rows, with equal times and repeated rows."""
    rng = random.Random(seed)
    names = ["need_data", "data_provided", "approved", "denied", "internal_order", "delivered", "received"]
    rows = []
    for _ in range(n):
        when = ts(rng.randrange(1, 12), rng.choice([0, 9, 23]), rng.choice([0, 59])) + timedelta(microseconds=rng.choice([0, 0, 1]))
        rows.append(status_row(rng.choice([when, when, when, None]), rng.choice(["busy"] * 8 + ["o1", "o2"]), S[rng.choice(names)]))
    return rows + rows[:20]


def test_next_event_equals_a_loop(spark):
    rng = random.Random(1)
    rows = {(rng.choice("aab"), ts(rng.randrange(1, 9), rng.randrange(24)), rng.random() < 0.2) for _ in range(300)}
    rows = list({(k, t): (k, t, e) for k, t, e in rows}.values())
    df = spark.createDataFrame(rows, "k string, timestamp timestamp_ntz, e boolean")
    expected = {(k, t): min((u for j, u, e in rows if j == k and e and u >= t), default=None) for k, t, _ in rows}
    got = with_next_event(df, ["k"], F.col("e"), "next").collect()
    assert len(got) == len(rows) and {(r.k, r.timestamp): r.next for r in got} == expected


def test_medians_equal_python(spark):
    rng = random.Random(2)
    groups = {("a", 1): [5], ("a", None): [-3, 9], (None, None): [7] * 5 + [8] * 5}
    groups[("b", 1)] = [rng.randrange(-10**11, 10**11) for _ in range(501)]
    groups[("b", 2)] = [3_600_000_000 + rng.randrange(2_000_000) for _ in range(500)]
    rows = [(*k, v) for k, values in groups.items() for v in values] + [("c", 1, None)]
    got = exact_medians(spark.createDataFrame(rows, "x string, y int, v long"), ["x", "y"], "v").collect()
    assert {(r.x, r.y): r.median for r in got} == {k: statistics.median(v) for k, v in groups.items()}
    assert len(got) == len(groups)


def test_status_periods_of_a_busy_order(spark):
    log = busy_log(3)
    held = {}
    for when, _, order, status, *_ in log:
        if when:
            held.setdefault(order, {}).setdefault(when, set()).add(status)
    expected = set()
    for order, by_time in held.items():
        times = sorted(by_time)
        for i, when in enumerate(times):
            for status in by_time[when]:
                if i and status in by_time[times[i - 1]]:
                    continue
                end = i
                while end < len(times) and status in by_time[times[end]]:
                    end += 1
                expected.add((order, status, when, times[end] if end < len(times) else None))
    got = order_status_history(tables(spark, log).order_logs, DEFAULT_SETTINGS.status_kind).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def sent_row(when, order, group, label):
    return (when, "doc", "Order 1", order, group, label, USER, "Ann Lee", None, None, None, None)


def test_effect_equals_nested_loops(spark):
    log = busy_log(4)
    waits = {S["need_data"]: (1, LABEL_NEED_DATA), S["denied"]: (2, LABEL_DENIED), S["delivered"]: (3, LABEL_DELIVERED)}
    settles = {1: {S["data_provided"]}, 2: {S["internal_order"], S["external_order"]}, 3: {S["received"]}}
    triggers = {(r[2], r[0], *waits[r[3]]) for r in log if r[0] and r[3] in waits}
    chosen = sorted(triggers)[::2]
    sent = [sent_row(t, o, g, f" {label.upper()} ") for o, t, g, label in chosen] + [sent_row(ts(30), None, 1, "Other")] * 2
    t = tables(spark, log, sent=sent)
    groups = {}
    for trigger in triggers:
        order, when, group, _ = trigger
        ends = [r[0] for r in log if r[0] and r[2] == order and r[0] >= when and (r[3] if group == 1 else r[4]) in settles[group]]
        groups.setdefault((group, trigger in chosen), []).append((min(ends) - when).total_seconds() if ends else None)
    got = {(r.group_id, r.sent): r for r in alert_effect(t.order_logs, t.notification_logs, DEFAULT_SETTINGS.rules).collect()}
    assert got.keys() == groups.keys()
    for key, delays in groups.items():
        settled = [d for d in delays if d is not None]
        assert (got[key].n_triggers, got[key].n_settled) == (len(delays), len(settled))
        assert abs(got[key].mean_delay - statistics.mean(settled)) < 1e-3
        assert abs(got[key].median_delay - statistics.median(settled)) < 1e-6
    audit = sent_log_audit(t.order_logs, t.notification_logs, DEFAULT_SETTINGS.rules).collect()
    assert sum(r.n_sent for r in audit) == len(sent)
    assert sum(r.n_triggers for r in audit) == sum(1 for r in log if r[0] and r[3] in {*waits, S["approved"]})
    assert {(r.order_id, r.timestamp, r.label) for r in audit if r.outcome == "sent"} == {(o, w, label) for o, w, _, label in chosen}
    assert [(r.order_id, r.label, r.n_sent) for r in audit if r.outcome == "no_trigger"] == [(None, "Other", 2)]


def test_nothing_settled_has_no_delay(spark):
    t = tables(spark, [status_row(ts(3), "o1", S["need_data"])])
    row = alert_effect(t.order_logs, t.notification_logs, DEFAULT_SETTINGS.rules).collect()
    assert [tuple(r) for r in row] == [(1, False, 1, 0, None, None)]


def test_progress_counts_from_the_first_row_of_any_kind(spark):
    log = [attr_row(ts(1, 6), "o1", "comment", "hello"), status_row(ts(1, 8), "o1", S["created"]), status_row(ts(2, 8), "o1", S["created"]),
           status_row(ts(1, 8), "o2", S["created"]), status_row(None, "o2", S["closed"])]
    t = tables(spark, log + log, orders=("o1",))
    got = {tuple(r)[1:] for r in order_progress_report(t, DEFAULT_SETTINGS).collect()}
    assert got == {(BRANCH, "Main", S["created"], 1, 2.0, 2.0), (None, None, S["created"], 1, 0.0, 0.0)}


def test_backlog_equals_a_loop_and_shuffles_little(spark):
    log = busy_log(5)
    docs = [("e-busy", "OR-1", ts(1), BRANCH, USER), ("e-busy", "OR-2", ts(1), "b2", USER), ("e-o1", "OR-3", ts(1), BRANCH, USER)]
    places = {"busy": [BRANCH, "b2"], "o1": [BRANCH], "o2": [None]}
    first, last = date(2026, 12, 4), date(2026, 12, 14)

    def held(day):
        found = set()
        for order, branches in places.items():
            times = [r[0] for r in log if r[0] and r[2] == order and r[0].date() <= day]
            found |= {(order, b, r[3]) for r in log if times and r[2] == order and r[0] == max(times) for b in branches}
        return found

    expected = set()
    for day in (first + timedelta(i) for i in range((last - first).days + 1)):
        now, before = held(day), held(day - timedelta(1))
        for branch, status in {k[1:] for k in now | before}:
            counts = [sum(k[1:] == (branch, status) for k in keys) for keys in (now, now - before, before - now)]
            expected.add((day, branch, "Main" if branch == BRANCH else None, status, *counts))
    report = order_backlog_daily(tables(spark, log, orders=("busy", "o1"), docs=docs), DEFAULT_SETTINGS, first, last)
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 12
    got = report.collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
