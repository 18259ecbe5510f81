"""Exact medians of groups of any size.

A median function that holds a group's values in one task ends where groups do not fit
one.  Here the middle is narrowed down instead: values are counted per hour, then the
hour that holds the middle per second, then that second's microseconds.  Every count
table has a bounded number of rows per group, however many values there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Widths, in microseconds, of the ranges that values are counted in.
WIDTHS = (3_600_000_000, 1_000_000, 1)


def _range(width: int) -> Column:
    return F.expr(f"value div {width} - if(value < 0 and value % {width} <> 0, 1, 0)")


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` (double) of the whole-number column ``value``; an even count gives the mean of the middle two.

    NULL values do not count, and a group without others gives no row.  NULL keys form groups.
    """
    held = rows.select(F.struct(*keys).alias("key"), F.col(value).alias("value")).filter("value is not null")
    counted = held.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counted.groupBy("key").agg(F.sum("n").alias("total"))
    middle = F.array_distinct(F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")))
    wanted = total.select("key", F.lit(0).cast("long").alias("within"), F.explode(middle).alias("rank"))
    before = F.lit(0).cast("long")
    for width in WIDTHS:
        spread = counted.select("key", before.alias("within"), _range(width).alias("range"), "n")
        spread = spread.join(wanted.select("key", "within").distinct(), ["key", "within"], "left_semi")
        sizes = spread.groupBy("key", "within", "range").agg(F.sum("n").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("key", "within").orderBy("range"))
        sizes = sizes.select("key", "within", "range", (up_to - F.col("n")).alias("below"), up_to.alias("up_to"))
        found = wanted.join(sizes, ["key", "within"]).filter("rank > below and rank <= up_to")
        wanted = found.select("key", F.col("range").alias("within"), (F.col("rank") - F.col("below")).alias("rank"))
        before = _range(width)
    return wanted.groupBy("key").agg(F.avg("within").alias("median")).select("key.*", "median")
