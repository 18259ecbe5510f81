"""Alert run over the order log read as a stream.

An alert is not monotone in the log (a later row can settle it, a receipt
row can enable it), so nothing is sent while rows are still waiting.  Each
micro-batch merges its new rows into the stored latest values, appends them to
the log table (both idempotent) and records the order ids it touched.  Once the
available input is consumed, the batch alert job runs once for the touched orders.
It reads the log's days from the day start on; receipts and products, which may be
older, come from the latest values.

That run is named after the last batch it covers.  A start after a stop first
finishes a run that had begun, then covers all batches since the last finished
one, so nothing is sent or logged twice or left out.  Changes that reach an order only through
other tables (open status, receipt flags) are picked up by the next full batch run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderpulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, DEFAULT_SETTINGS, AlertSettings
from orderpulse.plans.latest_values import LatestValues
from orderpulse.plans.run import run_once
from orderpulse.plans.store import AlertStore
from orderpulse.sources.tables import Tables, read_or_empty
from orderpulse.streaming.ingest import append_new_log_rows, log_stream, new_log_rows, read_log_table

TOUCHED = StructType().add("order_id", "string").add("batch_id", "long")


def stored_latest_values(store: AlertStore) -> LatestValues:
    """The latest values of all orders whose rows the stream has seen."""
    return LatestValues(store.spark, store.path("latest_values"))


def start_touched_orders(spark: SparkSession, source_dir: str, store: AlertStore, log_table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that stores new log rows and the orders they touch (runs to the end of the input)."""

    values = stored_latest_values(store)
    stored = read_log_table(spark, log_table)
    if not values.table.version and not stored.isEmpty():
        values.merge(stored, "rows stored before")  # of a log table that is older than its latest values

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # merged first: rows already in the log table are not new when the batch is repeated
        values.merge(new_log_rows(batch, log_table), f"{checkpoint}/{batch_id}")
        append_new_log_rows(batch, log_table)
        touched = batch.select("order_id").distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
        touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(store.path("touched"))

    return (
        log_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _last_batch(store: AlertStore, step: str) -> int:
    """The last batch that a run whose ``step`` is committed covers; -1 if there is none."""
    runs = store.commits().filter((F.col("step") == step) & F.col("run_id").startswith("stream-"))
    last = runs.agg(F.max(F.substring("run_id", 8, 20).cast("long"))).first()[0]
    return -1 if last is None else last


def run_alert_stream(spark: SparkSession, source_dir: str, t: Tables, store: AlertStore, log_table: str, checkpoint: str,
                     as_of: datetime = DEFAULT_AS_OF, run_time: datetime = DEFAULT_RUN_TIME,
                     settings: AlertSettings = DEFAULT_SETTINGS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the available log, send what is due, and return the sent-log rows that all starts appended."""
    begun = _last_batch(store, "staging")
    if begun > _last_batch(store, "sent"):
        run_once(spark, t, store, f"stream-{begun}", as_of, run_time, settings)
    start_touched_orders(spark, source_dir, store, log_table, checkpoint, max_files_per_trigger).awaitTermination()
    touched = read_or_empty(spark, store.path("touched"), TOUCHED).filter(F.col("batch_id") > _last_batch(store, "sent"))
    last = touched.agg(F.max("batch_id")).first()[0]
    if last is not None:
        log = read_log_table(spark, log_table, as_of.date()).join(touched.select("order_id").distinct(), "order_id", "left_semi")
        run_once(spark, t.replace(order_logs=log), store, f"stream-{last}", as_of, run_time, settings,
                 latest_values=stored_latest_values(store))
    return store.appended().filter(F.col("run_id").startswith("stream-"))
