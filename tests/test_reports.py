"""What jobs report about one made-up day with an alert of every sort."""

from datetime import date

import pytest

from orderpulse.config import LABEL_APPROVED
from orderpulse.plans import jobs
from tests.builders import BRANCH, K, S, USER, USER2, attr_row, status_row, tables, ts, written


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """Orders: 1 waits for data, 2 got it, 3 and 7 were approved, 4 denied, 5 delivered, 6 delivered without a receipt."""
    log = [
        status_row(ts(29, 7), "o1", S["need_data"]),
        status_row(ts(30, 8), "o1", S["need_data"]),
        status_row(ts(30, 8), "o2", S["need_data"]),
        status_row(ts(30, 9, 30, 1), "o2", S["data_provided"]),
        status_row(ts(30, 9, 45), "o2", S["data_provided"]),
        status_row(ts(30, 10), "o3", S["approved"]),
        status_row(ts(30, 10, 30), "o7", S["approved"]),
        status_row(ts(30, 11), "o4", S["denied"]),
        status_row(ts(30, 12), "o5", S["delivered"]),
        status_row(ts(30, 12, 30), "o6", S["delivered"]),
        status_row(ts(30, 12), "closed", S["delivered"]),
        attr_row(ts(3, 1), "o5", "receipt", "r1"),
        attr_row(ts(3, 1), "o3", "product", "p1"),
    ]
    orders = [f"o{i}" for i in range(1, 8)]
    users = {"o4": USER2}
    t = tables(
        spark, log, orders,
        docs=[(f"e-{o}", f"OR-{o}", ts(1, 8), BRANCH, users.get(o, USER)) for o in orders],
        receipts=[("r1", "RC-1", ts(2, 9), 1, 1)],
        products=[("p1", "Pump"), ("p1", "Pump, large")],
        sent=[(ts(30, 10, 30), "doc-1", "x", "o7", 2, LABEL_APPROVED, USER, "Ann Lee", None, None, None, 0.0)],
    )
    return written(t, tmp_path_factory.mktemp("day"))


def event(day, hour, order, status, minute=0, second=0):
    return (ts(day, hour, minute, second), "doc-1", order, S[status], S[status], K["status"])


EXPECTED = {
    "open_order_events": [
        event(29, 7, "o1", "need_data"), event(30, 8, "o1", "need_data"), event(30, 8, "o2", "need_data"),
        event(30, 9, "o2", "data_provided", 30, 1), event(30, 9, "o2", "data_provided", 45), event(30, 10, "o3", "approved"),
        event(30, 10, "o7", "approved", 30), event(30, 11, "o4", "denied"), event(30, 12, "o5", "delivered"),
        event(30, 12, "o6", "delivered", 30), attr_row(ts(3, 1), "o5", "receipt", "r1"), attr_row(ts(3, 1), "o3", "product", "p1"),
    ],
    "unsent_repeated_keys": [(ts(30, 10), "o3", LABEL_APPROVED, 2)],
    "split_counts": [(1, 1, 5, True), (2, 3, 5, True), (3, 1, 5, True)],
    "rule_gates": [(1, True), (2, True), (3, True)],
    "recipient_address": [(USER, "44445555555555553333222211111111"), (USER2, "DDDDEEEEEEEEEEEECCCCBBBBAAAAAAAA")],
    "top_recipients": [(2, USER, 2, 1), (2, USER2, 1, 2), (3, USER, 1, 1)],
    "alert_load_by_branch": [(BRANCH, 1, 1, 1), (BRANCH, 2, 3, 2), (BRANCH, 3, 1, 1)],
    "daily_trigger_counts": [(date(2026, 12, 29), 1, 1, 1), (date(2026, 12, 30), 1, 2, 2), (date(2026, 12, 30), 2, 3, 3), (date(2026, 12, 30), 3, 2, 2)],
    "resolution_delay": [(1, "o2", ts(30, 8), ts(30, 9, 30, 1), 5401)],
    "unsent_alert_age": [(1, 1, 1, 1, ts(30, 8), 340), (2, 3, 2, 2, ts(30, 10), 220), (3, 1, 1, 1, ts(30, 12), 100)],
    "run_metrics": [(1, 2, 1, 1, 1, 1, 1), (2, 3, 0, 3, 4, 3, 2), (3, 2, 0, 1, 1, 1, 1)],
    "order_alert_trace": [
        ("o1", 1, 1, False, None, 1, 1), ("o2", 1, 1, True, None, 0, 0), ("o3", 2, 1, False, None, 1, 2), ("o4", 2, 1, False, None, 1, 1),
        ("o7", 2, 1, False, None, 1, 0), ("o5", 3, 1, False, 1, 1, 1), ("o6", 3, 1, False, 0, 0, 0),
    ],
}
NOTHING_TO_SEND = {
    "unsent_repeated_keys": [],
    "split_counts": [(1, 0, 0, True), (2, 0, 0, True), (3, 0, 0, True)],
    "rule_gates": [(1, False), (2, False), (3, False)],
    "unsent_alert_age": [(1, 0, 0, 0, None, None), (2, 0, 0, 0, None, None), (3, 0, 0, 0, None, None)],
    "run_metrics": [(1, 0, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0, 0)],
}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, day, name):
    assert rows_of(getattr(jobs, name)(spark, day)) == sorted(EXPECTED[name], key=repr)


@pytest.mark.parametrize("name", sorted(NOTHING_TO_SEND))
def test_report_of_a_quiet_day(spark, day, name):
    assert rows_of(getattr(jobs, name)(spark, day, as_of=ts(31))) == NOTHING_TO_SEND[name]


def test_lines_link_to_the_given_addresses(spark, day):
    links = {"order_base": "https://a.example/o", "receipt_base": "https://b.example/r"}
    order = "Order: [Order OR-{} from 01.12.2026 08:00:00](https://a.example/o?Orderid-doc-1)\nProduct: {}\n"
    approved = "Status set: **Purchase approved**."
    assert {(r.group_id, r.user_id, r.line_body) for r in jobs.digest_lines(spark, day, **links).collect()} == {
        (2, USER, order.format("o3", "Pump") + approved),
        (2, USER, order.format("o3", "Pump, large") + approved),
        (2, USER2, order.format("o4", "None") + 'Status set: <span style="color:red">**Purchase denied**</span>.'),
        (3, USER, order.format("o5", "None") + "Receipt: [Receipt RC-1 from 02.12.2026 09:00:00](https://b.example/r?Receiptid-r1)."),
    }
    assert all("https://a.example/o?" in r.payload for r in jobs.message_payload(spark, day, **links).collect())
