"""Data-quality views of the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.config import ALERT_LABELS, KIND_IDS, STATUS_IDS, AlertSettings
from orderpulse.functions.text import meant_label
from orderpulse.sources.tables import LOG_COLUMNS


def order_log_copies(order_logs: DataFrame) -> DataFrame:
    """Log rows that occur more than once (all six columns equal, NULL equal to NULL)."""
    return order_logs.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") >= 2)


def sent_label_mismatch(notification_logs: DataFrame) -> DataFrame:
    """Sent rows whose label is not exactly one of the alert labels, with the label it was meant to be."""
    return notification_logs.filter(~F.coalesce(F.col("status").isin(list(ALERT_LABELS)), F.lit(False))).select(
        "timestamp", "order_id", "group_id", "status", meant_label(F.col("status")).alias("canonical")
    )


def lookup_key_conflicts(users: DataFrame, products: DataFrame, branches: DataFrame, branch_hierarchy: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Keys of lookup tables holding two or more distinct values (NULL is a value).

    Counted in two aggregation steps (key and value, then key) so a key with
    very many rows is reduced map-side.
    """
    specs = [
        ("users", users, "user_id", ["name"]),
        ("products", products, "id", ["product_name"]),
        ("branches", branches, "branch_id", ["name"]),
        ("branch_hierarchy", branch_hierarchy, "branch_id", ["division_id"]),
        ("order_docs", order_docs, "order_entity", ["number", "date", "branch_id", "user_id"]),
    ]
    out = None
    for name, df, key, values in specs:
        per_value = df.groupBy(F.col(key).cast("string").alias("key_value"), *values).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (
            per_value.groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("n_values"), F.sum("_n").alias("n_rows"))
            .filter(F.col("n_values") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "n_values", "n_rows")
        )
        out = per_key if out is None else out.unionByName(per_key)
    return out


def log_quarantine(order_logs: DataFrame, receipt_logs: DataFrame, products: DataFrame, order_elements: DataFrame, settings: AlertSettings) -> DataFrame:
    """Log rows the alert rules cannot use, one row per (log row, reason).

    Reasons that a row shows by itself come from one scan; ids that point nowhere
    are found by anti joins with the tables they should point to.  The parts are
    unioned, so a row with two reasons appears twice.

    One order or value can hold a large share of the log.  Known ids are therefore
    hashed, which needs memory for a task's ids only, where a sort would hold its log rows.
    """
    kind = F.col("status_type")
    own = {
        "null_time": F.col("timestamp").isNull(),
        "null_value": F.col("status").isNull(),
        "unknown_kind": ~F.coalesce(kind.isin(list(KIND_IDS.values())), F.lit(False)),
        "unknown_status": (kind == F.lit(settings.status_kind)) & ~F.coalesce(F.col("status_id").isin(list(STATUS_IDS.values())), F.lit(False)),
    }
    found = F.array_compact(F.array(*[F.when(condition, F.lit(reason)) for reason, condition in own.items()]))
    parts = [order_logs.withColumn("reason", F.explode(found))]
    receipt_ids = receipt_logs.select(F.col("receipt_id").alias("_rid")).distinct()
    receipt_rows = order_logs.filter(kind == F.lit(settings.receipt_kind))
    parts.append(
        receipt_rows.join(receipt_ids.hint("shuffle_hash"), F.col("status") == F.col("_rid"), "left_anti").withColumn("reason", F.lit("dangling_receipt"))
    )
    product_ids = products.select(F.col("id").alias("_pid")).distinct()
    product_rows = order_logs.filter(kind == F.lit(settings.product_kind))
    parts.append(
        product_rows.join(product_ids.hint("shuffle_hash"), F.col("status") == F.col("_pid"), "left_anti").withColumn("reason", F.lit("dangling_product"))
    )
    order_ids = order_elements.select("order_id").distinct()
    parts.append(order_logs.join(order_ids.hint("shuffle_hash"), "order_id", "left_anti").withColumn("reason", F.lit("unknown_order")))
    out = parts[0].select(*LOG_COLUMNS, "reason")
    for p in parts[1:]:
        out = out.unionByName(p.select(*LOG_COLUMNS, "reason"))
    return out
