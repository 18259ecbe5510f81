"""Reports over whole orders: one row per order, and progress per branch and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import AlertSettings, KIND_IDS
from orderpulse.functions.text import order_label
from orderpulse.operators.history import status_changes_by_day
from orderpulse.operators.latest import latest_attribute_values
from orderpulse.operators.medians import exact_medians
from orderpulse.operators.orders import OPEN_STATUS
from orderpulse.sources.tables import Tables

#: Columns of an order's overview that list texts.
LISTS = ["labels", "branches", "authors", "statuses", "products", "receipts", "assignees"]


def _order_docs(t: Tables) -> DataFrame:
    """Every document of every order, by the entity that order lines and documents share."""
    lines = t.order_elements.select("order_id", "order_entity").distinct()
    return lines.join(t.order_docs, "order_entity")


def order_overview(t: Tables, settings: AlertSettings) -> DataFrame:
    """One row per order of the order lines or the log: whether it is open, what belongs to it, and its alerts.

    Lists hold distinct texts in order; ids that point nowhere add none.  All facts
    travel as rows of ``order_id, fact, text`` and meet in one aggregate, so an order
    with many facts of one sort does not multiply those of another.
    """
    docs = _order_docs(t)
    users = t.users.select("user_id", F.col("name").alias("text"))
    latest = latest_attribute_values(t.order_logs)
    of_kind = {kind: latest.filter(F.col("status_type") == F.lit(i)).select("order_id", "status") for kind, i in KIND_IDS.items()}
    status_rows = t.order_logs.filter((F.col("status_type") == F.lit(settings.status_kind)) & F.col("timestamp").isNotNull())
    # the latest status ids per order, kept as a set at the greatest time
    status_ids = status_rows.groupBy("order_id", "status_id").agg(F.max("timestamp").alias("at"))
    newest = Window.partitionBy("order_id").orderBy(F.col("at").desc())
    status_ids = status_ids.withColumn("rank", F.rank().over(newest)).filter(F.col("rank") == 1)
    texts = {
        "labels": docs.select("order_id", order_label(F.col("number"), F.col("date")).alias("text")),
        "branches": docs.join(t.branches, "branch_id").select("order_id", F.col("name").alias("text")),
        "authors": docs.join(users, "user_id").select("order_id", "text"),
        "statuses": status_ids.select("order_id", F.col("status_id").alias("text")),
        "products": of_kind["product"].join(t.products, F.col("status") == F.col("id")).select("order_id", F.col("product_name").alias("text")),
        "receipts": of_kind["receipt"].join(t.receipt_logs, F.col("status") == F.col("receipt_id")).select("order_id", F.col("number").alias("text")),
        "assignees": of_kind["assignee"].join(users, F.col("status") == F.col("user_id")).select("order_id", "text"),
    }
    facts = t.order_elements.groupBy("order_id").agg(F.max(F.coalesce(F.col("status") == OPEN_STATUS, F.lit(False))).alias("is_open"))
    facts = facts.unionByName(t.order_logs.groupBy("order_id").agg(F.max("timestamp").alias("last_change")), allowMissingColumns=True)
    alerts = t.notification_logs.select("order_id", "timestamp", "status").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    known = facts.withColumn("known", F.lit(True)).unionByName(alerts, allowMissingColumns=True)
    for name, rows in texts.items():
        known = known.unionByName(rows.distinct().withColumn("fact", F.lit(name)), allowMissingColumns=True)
    listed = [F.array_sort(F.collect_set(F.when(F.col("fact") == name, F.col("text")))).alias(name) for name in LISTS]
    gathered = known.groupBy("order_id").agg(
        F.max("known").alias("known"),
        F.coalesce(F.max("is_open"), F.lit(False)).alias("is_open"),
        *listed,
        F.max("last_change").alias("last_change"),
        F.coalesce(F.sum("n_alerts"), F.lit(0)).alias("n_alerts"),
    )
    return gathered.filter("known").select("order_id", "is_open", *LISTS, "last_change", "n_alerts")


def order_progress_report(t: Tables, settings: AlertSettings) -> DataFrame:
    """Per month, branch and status: how many orders first reached the status, and hours since they began.

    An order begins with its first log row of any kind.  It counts under every branch of
    its documents, or under a NULL branch.  Repeated rows change nothing.
    """
    status = F.when(F.col("status_type") == F.lit(settings.status_kind), F.col("status_id"))
    first = t.order_logs.filter("timestamp is not null").groupBy("order_id", status.alias("status_id")).agg(F.min("timestamp").alias("reached"))
    # at most one row per order and status is left here
    begun = first.withColumn("begun", F.min("reached").over(Window.partitionBy("order_id"))).filter("status_id is not null")
    branches = _order_docs(t).select("order_id", "branch_id").distinct()
    reached = begun.join(branches, "order_id", "left").select(
        F.trunc("reached", "month").alias("month"), "branch_id", "status_id", F.expr("timestampdiff(MICROSECOND, begun, reached)").alias("micros")
    )
    keys = ["month", "branch_id", "status_id"]
    counts = reached.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_orders"), (F.sum("micros") / F.count("micros") / 3.6e9).alias("mean_hours"))
    medians = exact_medians(reached, keys, "micros").select(*[F.col(k).alias(f"_{k}") for k in keys], (F.col("median") / 3.6e9).alias("median_hours"))
    same = F.col("month") == F.col("_month")
    for k in keys[1:]:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    names = t.branches.select("branch_id", F.col("name").alias("branch_name"))
    out = counts.join(medians, same).join(names, "branch_id", "left")
    return out.select("month", "branch_id", "branch_name", "status_id", "n_orders", "mean_hours", "median_hours")


def order_backlog_daily(t: Tables, settings: AlertSettings, first_day: date, last_day: date) -> DataFrame:
    """Per day, branch and status: orders that end the day in the status, and how many entered and left it.

    Only changes from one day's end to the next are counted.  Adding them up gives the
    orders of a day, which hold until the day of the next change.
    """
    changes = status_changes_by_day(t.order_logs, settings.status_kind).filter(F.col("day") <= F.lit(last_day))
    places = _order_docs(t).select("order_id", "branch_id").distinct()
    per_branch = changes.join(places, "order_id", "left").groupBy("branch_id", "status_id", F.col("day").alias("changed")).agg(
        F.count_if(F.col("change") > 0).alias("entered"), F.count_if(F.col("change") < 0).alias("left")
    )
    in_order = Window.partitionBy("branch_id", "status_id").orderBy("changed")
    spans = per_branch.select(
        "*",
        F.sum(F.col("entered") - F.col("left")).over(in_order).alias("n_orders"),
        F.greatest("changed", F.lit(first_day)).alias("since"),
        F.coalesce(F.date_sub(F.lead("changed").over(in_order), 1), F.lit(last_day)).alias("until"),
    ).filter("since <= until")
    daily = spans.withColumn("day", F.explode(F.sequence("since", "until")))
    for name in ("entered", "left"):
        daily = daily.withColumn(f"n_{name}", F.when(F.col("day") == F.col("changed"), F.col(name)).otherwise(0))
    names = t.branches.select("branch_id", F.col("name").alias("branch_name"))
    out = daily.filter("n_orders + n_entered + n_left > 0").join(names, "branch_id", "left")
    return out.select("day", "branch_id", "branch_name", "status_id", "n_orders", "n_entered", "n_left")
