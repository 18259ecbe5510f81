"""The order log read as a stream into the stored table of latest attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.plans.latest_values import LatestValues
from orderpulse.streaming.ingest import log_stream


def keep_latest_values(spark: SparkSession, source: str, values: LatestValues, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the log rows that arrived since the last start, and return the latest values.

    The stream's checkpoint knows which files were read; a batch that is repeated after
    a stop is merged only once.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        values.merge(batch, f"{checkpoint}/{batch_id}")

    stream = log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return values.values()
