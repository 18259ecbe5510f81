"""Latest value of an attribute per key, ties kept.

The log stores attributes (receipt, product, status, ...) as rows; the value
in force is the one written at the greatest time.  ``rank() = 1`` keeps every
row at that time; Catalyst turns the filter into a ``WindowGroupLimit`` that
runs before the shuffle, so each task ships only its own latest rows per key
and a key with very many rows is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.text import receipt_label


def latest_rows(df: DataFrame, keys: list[str], time_col: str = "timestamp") -> DataFrame:
    """Rows of ``df`` whose non-NULL ``time_col`` is the greatest of their key; ties all kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    return (
        df.filter(F.col(time_col).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_kind_values(order_logs: DataFrame, kind: str, scope_ids: DataFrame | None = None) -> DataFrame:
    """Latest log rows of attribute ``kind`` per order over all history.

    ``scope_ids`` (a frame with ``order_id``) limits the orders before ranking;
    the window cannot push that filter through by itself.
    """
    rows = order_logs.filter(F.col("status_type") == F.lit(kind))
    if scope_ids is not None:
        rows = rows.join(scope_ids, "order_id", "left_semi")
    return latest_rows(rows, ["order_id"])


def as_log_rows(values: DataFrame, scope_ids: DataFrame) -> DataFrame:
    """Stored latest values (with ``n_rows``) of scoped orders, each as often as the log holds it."""
    held = values.join(scope_ids, "order_id", "left_semi")
    return held.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_rows")))).select("order_id", "status")


def usable_receipts(receipt_logs: DataFrame) -> DataFrame:
    """Receipt rows that are active and reserved, with their label."""
    return receipt_logs.filter((F.col("active_mode") == 1) & (F.col("reserve_mode") == 1)).select(
        "receipt_id", receipt_label(F.col("number"), F.col("timestamp")).alias("receipt")
    )


def latest_receipt(latest: DataFrame, receipt_logs: DataFrame) -> DataFrame:
    """Usable receipt named by each order's latest receipt row (``order_id, status``).

    Ranked first, then joined to the active-and-reserved receipt rows: an
    inactive latest receipt gives no row even when an older one is active.
    """
    named = latest.select("order_id", F.col("status").alias("receipt_id"))
    return named.join(usable_receipts(receipt_logs), "receipt_id").select("order_id", "receipt_id", "receipt").distinct()


def latest_product(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Product name set by each order's latest product row (``order_id, status``); repeats multiply."""
    catalogue = products.select(F.col("id").alias("_pid"), "product_name")
    return latest.join(catalogue, F.col("status") == F.col("_pid")).select("order_id", "product_name")


def latest_attribute_values(order_logs: DataFrame) -> DataFrame:
    """Every order's value(s) of every attribute kind at the latest time."""
    return (
        latest_rows(order_logs, ["order_id", "status_type"])
        .select("order_id", "status_type", "status", F.col("timestamp").alias("updated_at"))
        .distinct()
    )


def current_order_status(order_logs: DataFrame, status_kind: str) -> DataFrame:
    """Status id(s) of every order's latest status row."""
    rows = order_logs.filter(F.col("status_type") == F.lit(status_kind))
    return latest_rows(rows, ["order_id"]).select("order_id", "status_id", F.col("timestamp").alias("updated_at")).distinct()


def receipt_current_state(receipt_logs: DataFrame) -> DataFrame:
    """Receipt log rows at each receipt's latest time, with whether the receipt is usable."""
    usable = F.coalesce((F.col("active_mode") == 1) & (F.col("reserve_mode") == 1), F.lit(False))
    return (
        latest_rows(receipt_logs, ["receipt_id"])
        .select("receipt_id", "number", "timestamp", "active_mode", "reserve_mode")
        .distinct()
        .withColumn("usable", usable)
    )
