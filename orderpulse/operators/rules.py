"""Trigger events, settlement and per-rule alerts.

Settlement ("a resolver event lies at or after a trigger of the order") is
computed as one grouped aggregate over the log rather than a self join with a
range condition: an order is settled by rule k exactly when its latest
resolver time is at or after its earliest anchor trigger time.  Both sides
are partial aggregates, so one very busy order never lands whole in one task.
Because a resolver must follow a trigger and triggers lie at or after the day
start, only log rows at or after the day start are read at all.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import Rule
from orderpulse.functions.text import ts_lit

ALERT_COLUMNS = ["timestamp", "doc_type", "order_entity", "order_id", "group_id", "status", "user_id", "user_name"]
RECEIPT_COLUMNS = ["receipt_id", "receipt"]
CANDIDATE_COLUMNS = ALERT_COLUMNS + RECEIPT_COLUMNS


def rule_label(rule: Rule) -> Column:
    """Alert label of a trigger row, from its ``status_id``."""
    expr = None
    for status_id, label in rule.labels:
        cond = F.col("status_id") == F.lit(status_id)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(rule.default_label) if expr is None else expr.otherwise(F.lit(rule.default_label))


def trigger_rows(order_logs: DataFrame, rule: Rule, as_of: datetime) -> DataFrame:
    """Log rows that trigger ``rule`` at or after ``as_of`` (pushed down to the scan)."""
    return order_logs.filter(F.col("status_id").isin(list(rule.trigger_ids)) & (F.col("timestamp") >= ts_lit(as_of)))


def triggers(order_logs: DataFrame, orders: DataFrame, rule: Rule, as_of: datetime, keep_status_id: bool = False) -> DataFrame:
    """Trigger rows of ``rule`` paired with every open-order row of their order.

    An order with several open-order rows (two documents, a user with two
    names) yields one alert row per pair, as the message texts differ.
    """
    oo = orders.select(
        "order_id", F.col("order_label").alias("_label"), F.col("user_id").alias("_user_id"), F.col("user_name").alias("_user_name")
    )
    rows = trigger_rows(order_logs, rule, as_of).join(oo, "order_id")
    cols = [
        F.col("timestamp"),
        F.col("doc_type"),
        F.col("_label").alias("order_entity"),
        F.col("order_id"),
        F.lit(rule.group_id).cast("int").alias("group_id"),
        rule_label(rule).alias("status"),
        F.col("_user_id").alias("user_id"),
        F.col("_user_name").alias("user_name"),
    ]
    if keep_status_id:
        cols.append(F.col("status_id"))
    return rows.select(*cols)


def anchor_condition(rule: Rule, as_of: datetime) -> Column:
    """Log rows whose settlement ends a rule's alert: anchor triggers at or after ``as_of``."""
    return F.col("status_id").isin(list(rule.anchor_ids)) & (F.col("timestamp") >= ts_lit(as_of))


def all_triggers(order_logs: DataFrame, orders: DataFrame, rules: tuple[Rule, ...], as_of: datetime) -> DataFrame:
    """Trigger rows of every rule in one log scan and one join with open orders.

    Columns: the eight alert columns plus ``status_id``; a row whose status id
    triggers several rules appears once per rule.
    """
    oo = orders.select(
        "order_id", F.col("order_label").alias("_label"), F.col("user_id").alias("_user_id"), F.col("user_name").alias("_user_name")
    )
    ids = sorted({i for r in rules for i in r.trigger_ids})
    rows = order_logs.filter(F.col("status_id").isin(ids) & (F.col("timestamp") >= ts_lit(as_of))).join(oo, "order_id")
    per_rule = F.explode(
        F.array(
            *[
                F.when(F.col("status_id").isin(list(r.trigger_ids)), F.struct(F.lit(r.group_id).cast("int").alias("g"), rule_label(r).alias("s")))
                for r in rules
            ]
        )
    ).alias("_rule")
    return rows.select("*", per_rule).filter(F.col("_rule").isNotNull()).select(
        F.col("timestamp"),
        F.col("doc_type"),
        F.col("_label").alias("order_entity"),
        F.col("order_id"),
        F.col("_rule.g").alias("group_id"),
        F.col("_rule.s").alias("status"),
        F.col("_user_id").alias("user_id"),
        F.col("_user_name").alias("user_name"),
        F.col("status_id"),
    )


def _resolver(rule: Rule) -> Column:
    return F.col(rule.resolver_column).isin(list(rule.resolver_values)) & F.col("timestamp").isNotNull()


def settlement(order_logs: DataFrame, rules: tuple[Rule, ...], as_of: datetime) -> DataFrame:
    """Per order: earliest anchor trigger and latest resolver time of every rule.

    Columns ``order_id``, ``first_anchor_<g>``, ``last_resolver_<g>``.  One
    scan of the log rows at or after ``as_of`` (a resolver follows a trigger,
    which follows the day start) and one aggregate, partial before the
    shuffle, so an order with very many rows is reduced map-side.  Whether an
    order is open does not change its minima and maxima, so the scope to open
    orders is applied by the callers that need it.
    """
    relevant = None
    aggs = []
    for r in rules:
        a, res = anchor_condition(r, as_of), _resolver(r)
        cond = a | res
        relevant = cond if relevant is None else relevant | cond
        aggs.append(F.min(F.when(a, F.col("timestamp"))).alias(f"first_anchor_{r.group_id}"))
        aggs.append(F.max(F.when(res, F.col("timestamp"))).alias(f"last_resolver_{r.group_id}"))
    return order_logs.filter((F.col("timestamp") >= ts_lit(as_of)) & relevant).groupBy("order_id").agg(*aggs)


def trigger_order_ids(order_logs: DataFrame, rules: tuple[Rule, ...], as_of: datetime) -> DataFrame:
    """Orders with a trigger row of some rule at or after ``as_of`` (open or not)."""
    ids = sorted({i for r in rules for i in r.trigger_ids})
    return order_logs.filter(F.col("status_id").isin(ids) & (F.col("timestamp") >= ts_lit(as_of))).select("order_id")


def resolved(settled: DataFrame, rule: Rule) -> DataFrame:
    """Order ids settled under ``rule``: a resolver at or after an anchor trigger (ties count)."""
    g = rule.group_id
    return settled.filter(F.col(f"last_resolver_{g}") >= F.col(f"first_anchor_{g}")).select("order_id")


def resolved_orders(settled: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """All rules' settled orders as (group_id, order_id), from one pass over ``settled``."""
    flags = F.array(
        *[
            F.when(F.col(f"last_resolver_{r.group_id}") >= F.col(f"first_anchor_{r.group_id}"), F.lit(r.group_id).cast("int"))
            for r in rules
        ]
    )
    return (
        settled.select("order_id", F.explode(flags).alias("group_id"))
        .filter(F.col("group_id").isNotNull())
        .select("group_id", "order_id")
    )


def unsettled_all(trigger_df: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rows of ``all_triggers`` whose (order, rule) is not settled (repeats kept; callers dedupe)."""
    return trigger_df.join(resolved, ["order_id", "group_id"], "left_anti").select(*ALERT_COLUMNS)


def unsettled(trigger_df: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Trigger rows whose order is not settled; one row per distinct full row.

    Settlement is per order: one settled trigger removes every row of the order
    in that rule.
    """
    return trigger_df.join(resolved_ids, "order_id", "left_anti").select(trigger_df.columns).distinct()


def unsettled_per_event(trigger_df: DataFrame, settled: DataFrame, rule: Rule) -> DataFrame:
    """Trigger rows not followed by a resolver of their own rule (per event, not per order).

    ``trigger_df`` must carry ``status_id``.  Only anchor rows can be settled;
    a row is dropped when the order's latest resolver is at or after it.
    """
    g = rule.group_id
    last = settled.select("order_id", F.col(f"last_resolver_{g}").alias("_last"))
    dropped = F.col("status_id").isin(list(rule.anchor_ids)) & (F.col("_last") >= F.col("timestamp"))
    return (
        trigger_df.join(last, "order_id", "left")
        .filter(~F.coalesce(dropped, F.lit(False)))
        .select(*ALERT_COLUMNS)
    )


def with_empty_receipt(df: DataFrame) -> DataFrame:
    """Add NULL ``receipt_id`` and ``receipt`` so rule 1 and 2 rows align with rule 3."""
    return df.select(*ALERT_COLUMNS, F.lit(None).cast("string").alias("receipt_id"), F.lit(None).cast("string").alias("receipt"))
