"""Events of an order in the order of time, without an order's whole history in one task.

One order can hold a large share of the log.  Its rows are therefore compared within a
day first; what reaches over days is found in a table with one row per order and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.numbering import number_within


def with_next_event(rows: DataFrame, keys: list[str], event: Column, out: str) -> DataFrame:
    """Add ``out``: the time of the first row of the same ``keys`` at or after this one for which ``event`` holds.

    ``rows`` have distinct and non-NULL ``keys`` and ``timestamp``.
    """
    own = F.when(event, F.col("timestamp"))
    same_day = Window.partitionBy(*keys, "_day").orderBy("timestamp").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    dated = rows.withColumn("_day", F.to_date("timestamp"))
    days = dated.groupBy(*keys, "_day").agg(F.min(own).alias("_first"))
    days = days.select(*keys, "_day", F.min("_first").over(later_days).alias("_later"))
    found = dated.withColumn(out, F.min(own).over(same_day)).join(days, [*keys, "_day"])
    return found.withColumn(out, F.coalesce(out, "_later")).drop("_day", "_later")


def order_status_history(order_logs: DataFrame, status_kind: str) -> DataFrame:
    """Periods in which an order had a status: ``order_id, status_id, valid_from, valid_to``.

    An order has the statuses logged at one time until its next time; a status logged at
    several times in a row has one period for them.  The present period has no end.
    Within a period a status's own count of times grows as fast as the order's, so
    their difference names the period.
    """
    rows = order_logs.filter((F.col("status_type") == F.lit(status_kind)) & F.col("timestamp").isNotNull())
    rows = rows.select("order_id", "status_id", "timestamp").distinct()
    day = F.to_date("timestamp")
    times = number_within(rows.select("order_id", "timestamp").distinct(), ["order_id"], [F.col("timestamp")], day, out="time_no")
    own = number_within(rows, ["order_id", "status_id"], [F.col("timestamp")], day, out="own_no")
    periods = (
        own.join(times, ["order_id", "timestamp"])
        .groupBy("order_id", "status_id", (F.col("time_no") - F.col("own_no")).alias("period"))
        .agg(F.min("timestamp").alias("valid_from"), (F.max("time_no") + 1).alias("time_no"))
    )
    ends = times.select("order_id", "time_no", F.col("timestamp").alias("valid_to"))
    return periods.join(ends, ["order_id", "time_no"], "left").select("order_id", "status_id", "valid_from", "valid_to")


def status_changes_by_day(order_logs: DataFrame, status_kind: str) -> DataFrame:
    """Statuses that an order ends a day with but not the day before (``change`` 1), and the reverse (-1).

    Returns ``order_id, day, status_id, change``.  Only the last time of every status on a
    day counts, so the log is cut down to these before an order's days meet in one task.
    """
    rows = order_logs.filter((F.col("status_type") == F.lit(status_kind)) & F.col("timestamp").isNotNull() & F.col("order_id").isNotNull())
    last = rows.groupBy("order_id", F.to_date("timestamp").alias("day"), "status_id").agg(F.max("timestamp").alias("at"))
    newest = F.max("at").over(Window.partitionBy("order_id", "day"))
    ends = last.repartition("order_id").withColumn("newest", newest).filter("at = newest")
    # in structs, as lists leave out a NULL status
    days = ends.groupBy("order_id", "day").agg(F.collect_list(F.struct("status_id")).alias("held"))
    before = F.lag("held").over(Window.partitionBy("order_id").orderBy("day"))
    days = days.withColumn("before", F.coalesce(before, F.array()))

    def changed(these: str, those: str, change: int) -> Column:
        return F.transform(F.array_except(these, those), lambda s: F.struct(s.status_id.alias("status_id"), F.lit(change).alias("change")))

    return days.select("order_id", "day", F.inline(F.concat(changed("held", "before", 1), changed("before", "held", -1))))
