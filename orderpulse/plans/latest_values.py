"""Each order's latest attribute values as a stored table, kept up to date from new log rows.

A batch of log rows is first reduced to its own latest values.  The greatest time of
all batches together is the greatest of theirs, so the table is simply the parts of
all batches, reduced once more when read.  Late rows, any cut of the log and any order
of the batches thus give the same values, and no merged row is read from the log again.
Once there are many parts they are folded into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from orderpulse.operators.latest import latest_rows
from orderpulse.plans.versioned import VersionedTable

LATEST_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("status_type", StringType()),
        StructField("status", StringType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("n_rows", LongType()),
    ]
)


def _reduced(rows: DataFrame) -> DataFrame:
    """Rows at the latest time of their order and attribute kind, equal ones added up."""
    latest = latest_rows(rows, ["order_id", "status_type"], "updated_at")
    return latest.groupBy("order_id", "status_type", "status", "updated_at").agg(F.sum("n_rows").alias("n_rows"))


class LatestValues:
    """The stored latest values under ``root``; ``fold_at`` parts are folded into one."""

    def __init__(self, spark: SparkSession, root: str, fold_at: int = 50) -> None:
        self.table, self.fold_at = VersionedTable(spark, root, LATEST_SCHEMA), fold_at

    def merge(self, log_rows: DataFrame, batch_id: str) -> None:
        """Take in new rows of the order log; a batch id that was merged before is skipped.

        Within a part rows lie by attribute kind, so that a reader of one kind skips the others' row groups.
        """
        if self.table.has(batch_id):
            return
        counted = log_rows.select("order_id", "status_type", "status", F.col("timestamp").alias("updated_at"), F.lit(1).cast("long").alias("n_rows"))
        self.table.add(_reduced(counted).sortWithinPartitions("status_type", "order_id"), batch_id)
        if self.table.n_parts >= self.fold_at:
            self.table.replace(self.values().sortWithinPartitions("status_type", "order_id"))

    def values(self) -> DataFrame:
        """``order_id, status_type, status, updated_at, n_rows``: a row per value that holds at the latest time.

        ``n_rows`` counts the log rows that set the value at that time.
        """
        return _reduced(self.table.read()).select(*LATEST_SCHEMA.names)

    def of_kind(self, kind: str) -> DataFrame:
        """Latest values of one attribute kind; only its rows are read."""
        return _reduced(self.table.read().filter(F.col("status_type") == F.lit(kind))).select(*LATEST_SCHEMA.names)
