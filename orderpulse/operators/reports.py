"""Monitoring and history reports over alert stages and the sent log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import Rule
from orderpulse.functions.text import ts_lit
from orderpulse.operators.history import with_next_event
from orderpulse.operators.messages import DIGEST_RULES


def stack_rules(agg_row: DataFrame, rules: tuple[Rule, ...], fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn a one-row aggregate with columns ``<field>_<g>`` into one row per rule."""
    structs = [
        F.struct(F.lit(r.group_id).cast("int").alias("group_id"), *[F.col(f"{f}_{r.group_id}").alias(f) for f in fields])
        for r in rules
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("_r"), *keep).select("_r.*", *keep)


def counts_per_rule(df: DataFrame, rules: tuple[Rule, ...], name: str) -> DataFrame:
    """Rows of ``df`` per configured rule, 0 for a rule without rows (one global aggregate, no join)."""
    agg = df.agg(*[F.count(F.when(F.col("group_id") == r.group_id, F.lit(1))).alias(f"{name}_{r.group_id}") for r in rules])
    return stack_rules(agg, rules, [name])


def per_rule_counts(rules: tuple[Rule, ...], counts: dict[str, DataFrame]) -> DataFrame:
    """Several per-rule counts side by side (three-row frames joined on ``group_id``)."""
    out = None
    for name, df in counts.items():
        part = counts_per_rule(df, rules, name)
        out = part if out is None else out.join(part, "group_id")
    return out.orderBy("group_id")


def split_counts(unsent: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Unsent rows per rule, the total, and whether the parts add up to it."""
    aggs = [F.count(F.when(F.col("group_id") == r.group_id, F.lit(1))).alias(f"n_rows_{r.group_id}") for r in rules]
    agg = unsent.agg(*aggs, F.count(F.lit(1)).alias("n_total"))
    parts = None
    for r in rules:
        parts = F.col(f"n_rows_{r.group_id}") if parts is None else parts + F.col(f"n_rows_{r.group_id}")
    agg = agg.withColumn("parts_match", parts == F.col("n_total"))
    return stack_rules(agg, rules, ["n_rows"], keep=("n_total", "parts_match")).orderBy("group_id")


def rule_gates(unsent: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Whether each rule has unsent rows."""
    return counts_per_rule(unsent, rules, "n").select("group_id", (F.col("n") > 0).alias("open")).orderBy("group_id")


def sent_daily_counts(notification_logs: DataFrame) -> DataFrame:
    """Sent rows, distinct orders and distinct users per trigger day and rule."""
    return notification_logs.groupBy(F.to_date("timestamp").alias("day"), "group_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("user_id").alias("n_users"),
    )


def rule_of_status(rules: tuple[Rule, ...]) -> Column:
    expr = None
    for r in rules:
        cond = F.col("status_id").isin(list(r.trigger_ids))
        expr = F.when(cond, F.lit(r.group_id)) if expr is None else expr.when(cond, F.lit(r.group_id))
    return expr


def daily_trigger_counts(order_logs: DataFrame, open_ids: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Trigger rows of open orders per day and rule over the whole log."""
    all_ids = [i for r in rules for i in r.trigger_ids]
    rows = (
        order_logs.filter(F.col("timestamp").isNotNull() & F.col("status_id").isin(all_ids))
        .join(open_ids, "order_id", "left_semi")
        .select(F.to_date("timestamp").alias("day"), rule_of_status(rules).cast("int").alias("group_id"), "order_id")
    )
    per_order = rows.groupBy("day", "group_id", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_order.groupBy("day", "group_id").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_orders"))


def top_recipients(unsent: DataFrame, k: int) -> DataFrame:
    """Recipients with the k largest digests per rule; ties at the k-th size all kept."""
    sizes = (
        unsent.filter(F.col("group_id").isin(list(DIGEST_RULES)) & F.col("user_id").isNotNull())
        .groupBy("group_id", "user_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_lines"))
    )
    w = Window.partitionBy("group_id").orderBy(F.col("n_lines").desc())
    return sizes.withColumn("rank_no", F.rank().over(w)).filter(F.col("rank_no") <= k).select("group_id", "user_id", "n_lines", "rank_no")


def alert_load_by_branch(unsent: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Unsent rows and orders per branch and rule (a row counts once for each of its branches)."""
    branches = open_orders.select("order_id", F.col("order_label").alias("order_entity"), "branch_id").distinct()
    return (
        unsent.join(branches, ["order_id", "order_entity"])
        .groupBy("branch_id", "group_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders"))
    )


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (wall times, no zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding down, also for negative values."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def unsent_alert_age(unsent: DataFrame, rules: tuple[Rule, ...], run_time: datetime) -> DataFrame:
    """Backlog per rule: rows, orders, recipients, oldest trigger and its age in minutes at ``run_time``."""
    aggs = []
    for r in rules:
        g = r.group_id
        mine = F.col("group_id") == g
        aggs += [
            F.count(F.when(mine, F.lit(1))).alias(f"n_rows_{g}"),
            F.count_distinct(F.when(mine, F.col("order_id"))).alias(f"n_orders_{g}"),
            F.count_distinct(F.when(mine, F.col("user_id"))).alias(f"n_users_{g}"),
            F.min(F.when(mine, F.col("timestamp"))).alias(f"oldest_{g}"),
        ]
    stacked = stack_rules(unsent.agg(*aggs), rules, ["n_rows", "n_orders", "n_users", "oldest"])
    age = floor_div(micros_between(F.col("oldest"), ts_lit(run_time)), 60_000_000)
    return stacked.select("group_id", "n_rows", "n_orders", "n_users", "oldest", age.alias("max_age_minutes")).orderBy("group_id")


def resolution_delay(order_logs: DataFrame, settled: DataFrame, rules: tuple[Rule, ...], as_of: datetime) -> DataFrame:
    """Per settled order and rule: first anchor trigger, first resolver after it, and the delay in seconds."""
    out = None
    for r in rules:
        g = r.group_id
        first = settled.filter(F.col(f"last_resolver_{g}") >= F.col(f"first_anchor_{g}")).select(
            "order_id", F.col(f"first_anchor_{g}").alias("timestamp"), F.lit(True).alias("first"), F.lit(False).alias("resolves")
        )
        resolvers = order_logs.filter(
            F.col(r.resolver_column).isin(list(r.resolver_values)) & (F.col("timestamp") >= ts_lit(as_of))
        ).select("order_id", "timestamp", F.lit(False).alias("first"), F.lit(True).alias("resolves"))
        times = first.unionByName(resolvers).groupBy("order_id", "timestamp").agg(F.max("first").alias("first"), F.max("resolves").alias("resolves"))
        part = with_next_event(times, ["order_id"], F.col("resolves"), "first_resolution").filter("first").select(
            F.lit(g).cast("int").alias("group_id"),
            "order_id",
            F.col("timestamp").alias("first_trigger"),
            "first_resolution",
            floor_div(micros_between(F.col("timestamp"), F.col("first_resolution")), 1_000_000).alias("delay_seconds"),
        )
        out = part if out is None else out.unionByName(part)
    return out
