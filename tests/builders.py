"""Small hand-made tables for operator tests."""

from dataclasses import fields
from datetime import datetime

from orderpulse.config import KIND_IDS, SPECIAL_BRANCH, STATUS_IDS, WATCHED_DIVISIONS
from orderpulse.sources.tables import SCHEMAS, Tables

AS_OF = datetime(2026, 12, 30)
DIV = WATCHED_DIVISIONS[0]
S = STATUS_IDS
K = KIND_IDS
BRANCH = "b0000000-0000-4000-8000-000000000001"
USER = "11111111-2222-3333-4444-555555555555"
USER2 = "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee"


def ts(day, hour=0, minute=0, second=0, micro=0):
    return datetime(2026, 12, day, hour, minute, second, micro)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def status_row(when, order, status_id, doc="doc-1"):
    return (when, doc, order, status_id, status_id, K["status"])


def attr_row(when, order, kind, value, doc="doc-1"):
    return (when, doc, order, "863142f6-929e-42f4-9bde-44ff21f76a9d", value, K[kind])


def tables(spark, logs, orders=("o1",), receipts=(), products=(), sent=(), users=None, docs=None, hierarchy=None,
           branches=None, elements=None):
    elements = elements if elements is not None else [(o, f"e-{o}", 1) for o in orders]
    docs = docs if docs is not None else [(f"e-{o}", f"OR-{o}", ts(1, 8), BRANCH, USER) for o in orders]
    return Tables(
        order_logs=frame(spark, "order_logs", list(logs)),
        order_elements=frame(spark, "order_elements", elements),
        order_docs=frame(spark, "order_docs", docs),
        receipt_logs=frame(spark, "receipt_logs", list(receipts)),
        notification_logs=frame(spark, "notification_logs", list(sent)),
        branches=frame(spark, "branches", branches if branches is not None else [(BRANCH, "Main"), (SPECIAL_BRANCH, "Special")]),
        branch_hierarchy=frame(spark, "branch_hierarchy", hierarchy if hierarchy is not None else [(BRANCH, DIV)]),
        users=frame(spark, "users", users if users is not None else [(USER, "Ann Lee"), (USER2, "Bob Roe")]),
        products=frame(spark, "products", list(products)),
    )


def written(t, folder):
    """The tables as files in ``folder``, as jobs read them."""
    for f in fields(t):
        getattr(t, f.name).coalesce(1).write.parquet(f"{folder}/{f.name}.parquet")
    return str(folder)
