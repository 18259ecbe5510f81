"""The order log and the sent log as lasting stores by day, fed by deliveries.

A store keeps every row as delivered, copies and rows without a time included, under
``rows/delivery=<id>/day=<date>/``.  A delivery counts once its record under
``deliveries/`` exists, so a reader sees it whole or not at all, and one that is loaded
again under its own id adds nothing.  Within a day rows lie in order of the order they
belong to, which lets readers of some orders skip most of a file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.plans.latest_values import LatestValues
from orderpulse.sources.tables import SCHEMAS, Tables, read_or_empty


class DayStore:
    """Rows of table ``name`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), SCHEMAS[name]

    def deliveries(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/deliveries", StructType().add("delivery", "string"))

    def load(self, rows: DataFrame, delivery: str) -> None:
        """Add a delivery's rows; an earlier attempt that stopped half way is replaced."""
        if not self.deliveries().filter(F.col("delivery") == delivery).isEmpty():
            return
        by = ["day", "order_id", "timestamp"]  # the time splits an order that has most of a day's rows
        dated = rows.select(*self.schema.names, F.to_date("timestamp").alias("day"), F.lit(delivery).alias("delivery"))
        placed = dated.repartitionByRange(*by).sortWithinPartitions(*by)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery", "day").parquet(f"{self.root}/rows")
        self.spark.createDataFrame([(delivery,)], "delivery string").coalesce(1).write.mode("append").parquet(f"{self.root}/deliveries")

    def read(self, since: date | None = None) -> DataFrame:
        """All rows with their ``day``; with ``since``, only the folders of that day and later ones are read."""
        stored = read_or_empty(self.spark, f"{self.root}/rows", StructType([*self.schema.fields]).add("delivery", "string").add("day", "date"))
        if since is not None:
            stored = stored.filter(F.col("day") >= F.lit(since))
        return stored.join(self.deliveries().distinct(), "delivery", "left_semi").select(*self.schema.names, "day")

    def days(self) -> DataFrame:
        """Per day: rows, orders, and the least and greatest time."""
        per_order = self.read().groupBy("day", "order_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
        )
        return per_order.groupBy("day").agg(
            F.sum("n").alias("n_rows"), F.count("order_id").alias("n_orders"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
        )


class LogStores:
    """Both logs by day, and the latest attribute values of the order log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.order_logs = DayStore(spark, f"{root}/order_logs", "order_logs")
        self.notification_logs = DayStore(spark, f"{root}/notification_logs", "notification_logs")
        self.latest_values = LatestValues(spark, f"{root}/latest_values")

    def load(self, order_logs: DataFrame, notification_logs: DataFrame, delivery: str) -> None:
        self.latest_values.merge(order_logs, delivery)
        self.order_logs.load(order_logs, delivery)
        self.notification_logs.load(notification_logs, delivery)

    def tables(self, t: Tables, since: date) -> Tables:
        """``t`` with both logs from the stores, as far as a run that starts on ``since`` needs them.

        The run takes older receipts and products from ``latest_values``.
        """
        return t.replace(order_logs=self.order_logs.read(since).drop("day"), notification_logs=self.notification_logs.read(since).drop("day"))

    def days(self) -> DataFrame:
        parts = [getattr(self, name).days().withColumn("table_name", F.lit(name)) for name in ("order_logs", "notification_logs")]
        return parts[0].unionByName(parts[1]).select("table_name", "day", "n_rows", "n_orders", "first_time", "last_time")
