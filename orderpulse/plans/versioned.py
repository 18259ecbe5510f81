"""Stored tables that change as a whole: readers see one version, never a mix of two.

A table lies under one root folder:

* ``parts/<id>/``  rows, written once and never changed
* ``versions/``    a record per version: its number, the parts it consists of, and
  the batch of rows that it took in

A version exists once its record does.  Readers take the parts of the latest one, so
a writer that stops half way leaves parts that nobody reads.  Parts of earlier
versions stay, as a query that began before a change may still read them.  There may
be any number of readers, but one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from orderpulse.sources.tables import read_or_empty

VERSION_SCHEMA = StructType().add("version", "long").add("parts", ArrayType(StringType())).add("batch_id", "string")


class VersionedTable:
    """The table of rows like ``schema`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def versions(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/versions", VERSION_SCHEMA)

    def _latest(self, version: int | None = None) -> tuple[int, list[str]]:
        known = self.versions() if version is None else self.versions().filter(F.col("version") == version)
        rows = known.orderBy(F.col("version").desc()).limit(1).collect()
        return (rows[0]["version"], list(rows[0]["parts"])) if rows else (0, [])

    @property
    def version(self) -> int:
        """Number of the latest version; 0 before the first."""
        return self._latest()[0]

    @property
    def n_parts(self) -> int:
        return len(self._latest()[1])

    def has(self, batch_id: str) -> bool:
        """Whether some version took in the batch."""
        return not self.versions().filter(F.col("batch_id") == batch_id).isEmpty()

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version, by default the latest; the frame keeps to it when later ones appear."""
        parts = self._latest(version)[1]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/parts/{p}" for p in parts])

    def _write(self, rows: DataFrame, keep: bool, batch_id: str | None) -> None:
        part = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(f"{self.root}/parts/{part}")
        version, parts = self._latest()
        record = (version + 1, [*(parts if keep else []), part], batch_id)
        self.spark.createDataFrame([record], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Make ``rows``, which may come from the present version, the whole table."""
        self._write(rows, False, batch_id)

    def add(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Add ``rows``; under a batch id that was taken in before, this does nothing."""
        if batch_id is None or not self.has(batch_id):
            self._write(rows, True, batch_id)
