"""Comparison with the sent log: what a run must still send."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.text import ts_lit

SENT_KEY = ["timestamp", "order_id", "status"]


def sent_keys(notification_logs: DataFrame, as_of: datetime) -> DataFrame:
    """(time, order, label) keys of sent alerts a run with day start ``as_of`` can meet.

    Candidates all lie at or after ``as_of`` and time is part of the key, so
    older rows are cut at the scan.
    """
    return notification_logs.filter(F.col("timestamp") >= ts_lit(as_of)).select(*SENT_KEY)


def drop_sent(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """Candidates with no sent row of equal (timestamp, order_id, status), NULL equal to NULL.

    A left anti join: it keeps the candidates' multiplicity and a repeated
    sent row removes nothing extra.
    """
    k = keys.select(*[F.col(c).alias(f"_sent_{c}") for c in SENT_KEY])
    cond = None
    for c in SENT_KEY:
        part = F.col(c).eqNullSafe(F.col(f"_sent_{c}"))
        cond = part if cond is None else cond & part
    return candidates.join(k, cond, "left_anti")


def repeated_keys(unsent: DataFrame) -> DataFrame:
    """Sent-log keys that occur in two or more unsent rows, with their count."""
    return (
        unsent.groupBy(*SENT_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") >= 2)
    )
