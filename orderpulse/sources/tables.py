"""Typed readers of the nine operational tables.

Each table is read with an explicit schema so that every job sees the same
column names and types whatever wrote the files.  Only the columns the alert
jobs use are selected, which lets Parquet prune the rest at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, TS = StringType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "order_logs": StructType(
        [
            StructField("timestamp", TS),
            StructField("doc_type", S),
            StructField("order_id", S),
            StructField("status_id", S),
            StructField("status", S),
            StructField("status_type", S),
        ]
    ),
    "order_elements": StructType(
        [StructField("order_id", S), StructField("order_entity", S), StructField("status", IntegerType())]
    ),
    "order_docs": StructType(
        [
            StructField("order_entity", S),
            StructField("number", S),
            StructField("date", TS),
            StructField("branch_id", S),
            StructField("user_id", S),
        ]
    ),
    "receipt_logs": StructType(
        [
            StructField("receipt_id", S),
            StructField("number", S),
            StructField("timestamp", TS),
            StructField("active_mode", IntegerType()),
            StructField("reserve_mode", IntegerType()),
        ]
    ),
    "notification_logs": StructType(
        [
            StructField("timestamp", TS),
            StructField("doc_type", S),
            StructField("order_entity", S),
            StructField("order_id", S),
            StructField("group_id", LongType()),
            StructField("status", S),
            StructField("user_id", S),
            StructField("user_name", S),
            StructField("receipt_id", S),
            StructField("receipt", S),
            StructField("product_name", S),
            StructField("author_id", DoubleType()),
        ]
    ),
    "branches": StructType([StructField("branch_id", S), StructField("name", S)]),
    "branch_hierarchy": StructType([StructField("branch_id", S), StructField("division_id", S)]),
    "users": StructType([StructField("user_id", S), StructField("name", S)]),
    "products": StructType([StructField("id", S), StructField("product_name", S)]),
}

LOG_COLUMNS = [f.name for f in SCHEMAS["order_logs"].fields]
SENT_COLUMNS = [f.name for f in SCHEMAS["notification_logs"].fields]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the schema of table ``name``."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as Parquet at ``path`` with the schema of ``name``."""
    return conform(spark.read.parquet(path), name)


@dataclass(frozen=True)
class Tables:
    """The operational tables one alert run reads."""

    order_logs: DataFrame
    order_elements: DataFrame
    order_docs: DataFrame
    receipt_logs: DataFrame
    notification_logs: DataFrame
    branches: DataFrame
    branch_hierarchy: DataFrame
    users: DataFrame
    products: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Tables(**values)


def read_tables(spark: SparkSession, base_dir: str, **overrides: str) -> Tables:
    """Read all nine tables from ``<base_dir>/<name>.parquet``.

    ``overrides`` maps a table name to another path, e.g. a sent log kept
    elsewhere than the operational snapshot.
    """
    base = base_dir.rstrip("/")
    dfs = {}
    for f in fields(Tables):
        path = overrides.get(f.name, f"{base}/{f.name}.parquet")
        dfs[f.name] = read_table(spark, path, f.name)
    return Tables(**dfs)
