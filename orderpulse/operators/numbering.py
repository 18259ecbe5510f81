"""Numbering inside groups without putting a whole group into one task.

A plain ``row_number() over (partition by user ...)`` sorts all rows of a
user in one task.  Here rows are first split into buckets (a column that
follows the order, e.g. trigger time cut into minutes, or a hash when the
order is free).  Each (group, bucket) is numbered locally in parallel, the
small table of bucket sizes gives every bucket its offset, and a join adds
the offset back.  The bucket-size table has one row per group and bucket,
so it stays small even for the busiest group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left_cols: list[str], right_prefix: str) -> Column:
    cond = None
    for c in left_cols:
        part = F.col(c).eqNullSafe(F.col(f"{right_prefix}{c}"))
        cond = part if cond is None else cond & part
    return cond


def number_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    out: str = "line_no",
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``out`` = 1..k inside each group of ``group_cols``.

    Rows are numbered by (``bucket``, ``order_cols``); when ``bucket`` never
    decreases along ``order_cols`` this equals numbering by ``order_cols``.
    NULL group values form a group of their own.
    """
    b = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    b = b.withColumn("_local", F.row_number().over(local_w))
    sizes = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(c).alias(f"_o_{c}") for c in group_cols + ["_bucket"]],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = b.join(offsets, _null_safe_on(group_cols + ["_bucket"], "_o_"))
    result = joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
    drop = ["_local", "_offset"] + [f"_o_{c}" for c in group_cols + ["_bucket"]]
    if not keep_bucket:
        drop.append("_bucket")
    return result.drop(*drop)


def dense_codes(keys: DataFrame, part_cols: list[str], key_col: str, buckets: int, out: str = "code") -> DataFrame:
    """One integer code per distinct non-NULL ``key_col`` inside each ``part_cols`` group.

    Codes run 0..k-1, each used once; a NULL key gets -1.  Keys are spread
    over ``buckets`` hash buckets, numbered locally and offset by the sizes of
    the buckets before them, so no task holds all keys of a group.
    """
    distinct = keys.select(*part_cols, key_col).distinct()
    present = distinct.filter(F.col(key_col).isNotNull())
    numbered = number_within(
        present,
        part_cols,
        [F.col(key_col)],
        F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets)),
        out="_pos",
    )
    coded = numbered.select(*part_cols, key_col, (F.col("_pos") - 1).cast("int").alias(out))
    missing = distinct.filter(F.col(key_col).isNull()).select(*part_cols, key_col, F.lit(-1).cast("int").alias(out))
    return coded.unionByName(missing)
