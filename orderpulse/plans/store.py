"""Where runs keep their state: appended sent rows, outbox, commit records.

Layout under one root folder (a shared, cluster-visible path):

* ``sent/run_id=<id>/``    sent-log rows appended by a run
* ``outbox/run_id=<id>/``  messages a run hands to the mail service
* ``staging/run_id=<id>/`` the run's rows, written once so every later step
  reads the same data and lineage is cut
* ``batches/<batch>/``     rows of several runs that were computed together
* ``replies/run_id=<id>/`` the mail service's answers, a partition per attempt
* ``compacted/``           the sent log without repeated rows, as of its last compaction
* ``commits/``             one row per finished step (run_id, step, group_id, n_rows)

A step is finished only when its commit row exists.  Readers take only
committed partitions, so an attempt that stopped half way is invisible and
the next attempt with the same run id simply overwrites its partition.  The
sent log a run compares with is the base table plus every committed append;
after a compaction, the compacted table takes the place of all that it took in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from orderpulse.plans.versioned import VersionedTable
from orderpulse.sources.tables import SCHEMAS, SENT_COLUMNS, read_or_empty

COMMIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("step", StringType()),
        StructField("group_id", LongType()),
        StructField("n_rows", LongType()),
        StructField("committed_at", TimestampNTZType()),
    ]
)
COMPACTED_SCHEMA = StructType(SCHEMAS["notification_logs"].fields + [StructField("n_copies", LongType())])
SENT_APPEND_SCHEMA = StructType(SCHEMAS["notification_logs"].fields + [StructField("run_id", StringType())])
OUTBOX_SCHEMA = StructType(
    [
        StructField("group_id", LongType()),
        StructField("user_id", StringType()),
        StructField("address", StringType()),
        StructField("subject", StringType()),
        StructField("body", StringType()),
        StructField("payload", StringType()),
        StructField("message_id", StringType()),
        StructField("run_id", StringType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir);
    there is no local fallback, because a machine-local folder is not visible
    to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running alert jobs")
    return path.rstrip("/")


def new_state_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's state under the shared folder."""
    return f"{shared_dir(spark)}/orderpulse/{name}-{uuid.uuid4().hex[:12]}"


@dataclass
class AlertStore:
    """State of alert runs under ``root`` on top of the base sent log ``base_sent``."""

    spark: SparkSession
    root: str
    base_sent: DataFrame

    def path(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}"

    # -- commits -----------------------------------------------------------------
    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("commits"), COMMIT_SCHEMA)

    def committed(self, run_id: str, step: str) -> bool:
        rows = self.commits().filter((F.col("run_id") == run_id) & (F.col("step") == step)).limit(1).collect()
        return bool(rows)

    def commit(self, run_id: str, step: str, counts: dict[int, int]) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(run_id, step, int(g), int(n), now) for g, n in sorted(counts.items())] or [(run_id, step, None, 0, now)]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("commits"))

    def _committed_ids(self, step: str) -> DataFrame:
        return self.commits().filter(F.col("step") == step).select("run_id").distinct()

    # -- partitions ----------------------------------------------------------------
    def write_partition(self, df: DataFrame, part: str, run_id: str) -> None:
        """Write ``df`` as the ``run_id`` partition of ``part``, replacing an earlier attempt."""
        (
            df.withColumn("run_id", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.path(part))
        )

    def write_runs(self, df: DataFrame, part: str) -> None:
        """Write rows of several uncommitted runs at once (``df`` carries ``run_id``), one partition per run."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.path(part))
        )

    def finished(self, run_ids: list[str], step: str = "sent") -> set[str]:
        """Those of ``run_ids`` whose ``step`` is committed."""
        ids = self._committed_ids(step)
        return {r["run_id"] for r in ids.filter(F.col("run_id").isin(run_ids)).collect()}

    def commit_runs(self, step: str, run_ids: Iterable[str], counts: dict[tuple[str, int], int] | None = None) -> None:
        """Commit ``step`` of several runs at once, with their per-rule counts; runs without rows are committed too."""
        now, counts = datetime.now(timezone.utc).replace(tzinfo=None), counts or {}
        rows = [(run_id, step, g, n, now) for (run_id, g), n in sorted(counts.items())]
        rows += [(run_id, step, None, 0, now) for run_id in sorted(set(run_ids) - {r for r, _ in counts})]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("commits"))

    def appended(self, run_id: str | None = None) -> DataFrame:
        """Committed sent-log rows appended by runs (all runs, or one), with ``run_id``."""
        rows = read_or_empty(self.spark, self.path("sent"), SENT_APPEND_SCHEMA)
        rows = rows.join(self._committed_ids("sent"), "run_id", "left_semi")
        if run_id is not None:
            rows = rows.filter(F.col("run_id") == run_id)
        return rows.select(*SENT_COLUMNS, "run_id")

    def outbox(self, run_id: str | None = None) -> DataFrame:
        rows = read_or_empty(self.spark, self.path("outbox"), OUTBOX_SCHEMA)
        rows = rows.join(self._committed_ids("outbox"), "run_id", "left_semi")
        if run_id is not None:
            rows = rows.filter(F.col("run_id") == run_id)
        return rows.select(F.col("group_id").cast("int").alias("group_id"), "user_id", "address", "subject", "body", "payload", "message_id", "run_id")

    def staged(self, run_id: str, schema: StructType) -> DataFrame:
        rows = read_or_empty(self.spark, self.path("staging"), StructType(schema.fields + [StructField("run_id", StringType())]))
        return rows.filter(F.col("run_id") == run_id).drop("run_id")

    # -- compaction ------------------------------------------------------------------
    @property
    def compacted(self) -> VersionedTable:
        """Distinct sent-log rows with ``n_copies``; empty before the first compaction."""
        return VersionedTable(self.spark, self.path("compacted"), COMPACTED_SCHEMA)

    def _sent_parts(self) -> tuple[DataFrame, DataFrame]:
        """The sent log's compacted rows (or the base table) with ``n_copies``, and the runs appended since."""
        table = self.compacted
        last = table.versions().orderBy(F.col("version").desc()).limit(1).collect()
        new = self.appended()
        if not last:
            return self.base_sent.select(*SENT_COLUMNS, F.lit(1).cast("long").alias("n_copies")), new
        return table.read(last[0]["version"]), new.join(self._committed_ids(f"compacted {last[0]['batch_id']}"), "run_id", "left_anti")

    def compact_sent_log(self) -> DataFrame:
        """Replace the sent log by its distinct rows, each with the number of its copies.

        Runs committed meanwhile stay as they are.  Readers see the log before or after, never in between.
        """
        compaction = uuid.uuid4().hex
        run_ids = [r["run_id"] for r in self._committed_ids("sent").collect()]
        old, new = self._sent_parts()
        new = new.filter(F.col("run_id").isin(run_ids)).select(*SENT_COLUMNS, F.lit(1).cast("long").alias("n_copies"))
        rows = old.unionByName(new).groupBy(*SENT_COLUMNS).agg(F.sum("n_copies").alias("n_copies"))
        if run_ids:
            self.commit_runs(f"compacted {compaction}", run_ids)
        self.compacted.replace(rows, compaction)
        return self.compacted.read()

    def sent_log(self) -> DataFrame:
        """All rows sent so far, from the base table and committed runs: what the next run compares with."""
        old, new = self._sent_parts()
        return old.select(*SENT_COLUMNS).unionByName(new.select(*SENT_COLUMNS))
