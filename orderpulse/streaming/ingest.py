"""Order log arriving as a stream, appended to a log table without copies.

Re-delivered copies can arrive any time later, so a watermark cannot bound
the deduplication.  Each micro-batch is deduplicated in itself and then
compared (null-safe, all six columns) with the rows already stored for the
event dates it touches; only new rows are appended, into ``event_date``
partitions.  Replaying a batch after a failure finds its rows already
present and appends nothing, which makes the sink idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from orderpulse.sources.tables import LOG_COLUMNS, SCHEMAS, read_or_empty


def read_log_table_with_dates(spark: SparkSession, path: str) -> DataFrame:
    """The stored log table with its partition column, empty when nothing was written yet."""
    return read_or_empty(spark, path, StructType([*SCHEMAS["order_logs"].fields, StructField("event_date", DateType())]))


def read_log_table(spark: SparkSession, path: str, since: date | None = None) -> DataFrame:
    """The stored log table, its six log columns only; with ``since``, only the folders of that day and later ones."""
    rows = read_log_table_with_dates(spark, path)
    return (rows if since is None else rows.filter(F.col("event_date") >= F.lit(since))).select(*LOG_COLUMNS)


def new_log_rows(batch: DataFrame, table_path: str) -> DataFrame:
    """Distinct rows of ``batch`` that the table does not hold yet, with their ``event_date``."""
    spark = batch.sparkSession
    rows = batch.select(*LOG_COLUMNS).distinct().withColumn("event_date", F.to_date("timestamp"))
    dates = [r["event_date"] for r in rows.select("event_date").distinct().collect()]
    stored = read_log_table_with_dates(spark, table_path)
    known_dates = [d for d in dates if d is not None]
    date_filter = F.col("event_date").isin(known_dates) if known_dates else F.lit(False)
    if any(d is None for d in dates):
        date_filter = date_filter | F.col("event_date").isNull()
    stored = stored.filter(date_filter).select(*[F.col(c).alias(f"_s_{c}") for c in LOG_COLUMNS])
    cond = None
    for c in LOG_COLUMNS:
        part = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = part if cond is None else cond & part
    return rows.join(stored, cond, "left_anti")


def append_new_log_rows(batch: DataFrame, table_path: str) -> None:
    """Append the rows of ``batch`` not yet in the table.

    The distinct event dates of a batch are collected to prune the stored
    table to the partitions the batch can meet (a short list: days, not rows).
    """
    new_log_rows(batch, table_path).write.mode("append").partitionBy("event_date").parquet(table_path)


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order log under ``source`` as a stream with the fixed log schema.

    ``source`` is a folder of Parquet files (new files are new rows), or a
    single Parquet file, which is then streamed from its folder with a
    file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS["order_logs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(SCHEMAS["order_logs"]).parquet(source).inputFiles()
    path = source.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(path.split("://")[-1]):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_log_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; it processes what is available and stops."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_log_rows(batch, table_path)

    return (
        log_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def log_stream_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream to the end of its input and return the log table."""
    start_log_ingest(spark, source_dir, table_path, checkpoint, max_files_per_trigger).awaitTermination()
    return read_log_table(spark, table_path)
