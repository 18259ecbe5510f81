"""Sent alerts held against the events that call for them, over all history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import Rule
from orderpulse.functions.text import meant_label
from orderpulse.operators.history import with_next_event
from orderpulse.operators.medians import exact_medians
from orderpulse.operators.rules import rule_label


def _labels(rules: tuple[Rule, ...]) -> Column:
    """Labels of the alerts that a log row calls for, one per rule it triggers."""
    return F.array_compact(F.array(*[F.when(F.col("status_id").isin(list(r.trigger_ids)), rule_label(r)) for r in rules]))


def sent_log_audit(order_logs: DataFrame, notification_logs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per time, order and label: the log rows that call for the alert, the sent rows, and the outcome.

    ``outcome`` is ``sent``, ``never_sent`` or, for sent rows without a trigger,
    ``no_trigger``.  Sent labels count as the alert label they were meant to be.  Both
    tables go through one aggregate, so no key has to be matched with another.
    """
    key = ["timestamp", "order_id", "label"]
    triggers = order_logs.filter(F.col("timestamp").isNotNull()).select("timestamp", "order_id", F.explode(_labels(rules)).alias("label"))
    announced = notification_logs.select("timestamp", "order_id", F.coalesce(meant_label(F.col("status")), "status").alias("label"))
    both = triggers.withColumn("is_sent", F.lit(0)).unionByName(announced.withColumn("is_sent", F.lit(1)))
    counted = both.groupBy(*key).agg(F.sum(1 - F.col("is_sent")).alias("n_triggers"), F.sum("is_sent").alias("n_sent"))
    outcome = F.when(F.col("n_sent") == 0, "never_sent").when(F.col("n_triggers") == 0, "no_trigger").otherwise("sent")
    return counted.withColumn("outcome", outcome)


def _anchor_labels(rule: Rule) -> list[str]:
    return [dict(rule.labels).get(i, rule.default_label) for i in rule.anchor_ids]


def alert_effect(order_logs: DataFrame, notification_logs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per rule, for announced triggers and for others: how many were settled, and how long that took.

    A trigger is a time at which an order waits for something to be done: data missing, a
    purchase denied, goods delivered.  The order's first settling row at or after it settles
    it, and may settle several.  Repeated rows change nothing.  Delays are in seconds.
    """
    def tagged(rows: DataFrame, **conditions: list[Column]) -> DataFrame:
        per_rule = [F.struct(F.lit(r.group_id).cast("int").alias("group_id"), *[c[i].alias(n) for n, c in conditions.items()]) for i, r in enumerate(rules)]
        found = rows.filter(F.col("timestamp").isNotNull() & F.col("order_id").isNotNull())
        found = found.select("order_id", "timestamp", F.explode(F.array(*per_rule)).alias("rule")).select("order_id", "timestamp", "rule.*")
        return found.filter(" or ".join(conditions))

    no = [F.lit(False)] * len(rules)
    logged = tagged(
        order_logs,
        waits=[F.coalesce(F.col("status_id").isin(list(r.anchor_ids)), F.lit(False)) for r in rules],
        settles=[F.coalesce(F.col(r.resolver_column).isin(list(r.resolver_values)), F.lit(False)) for r in rules],
        sent=no,
    )
    label = meant_label(F.col("status"))
    announced = tagged(notification_logs, waits=no, settles=no, sent=[F.coalesce(label.isin(_anchor_labels(r)), F.lit(False)) for r in rules])
    key = ["order_id", "group_id"]
    times = logged.unionByName(announced).groupBy(*key, "timestamp").agg(*[F.max(c).alias(c) for c in ("waits", "settles", "sent")])
    triggers = with_next_event(times, key, F.col("settles"), "settled_at").filter("waits")
    delayed = triggers.select("group_id", "sent", F.expr("timestampdiff(MICROSECOND, timestamp, settled_at)").alias("delay")).checkpoint()
    groups = ["group_id", "sent"]
    counts = delayed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_triggers"), F.count("delay").alias("n_settled"), (F.sum("delay") / F.count("delay") / 1e6).alias("mean_delay")
    )
    medians = exact_medians(delayed, groups, "delay").withColumn("median_delay", F.col("median") / 1e6).drop("median")
    return counts.join(medians, groups, "left").select(*groups, "n_triggers", "n_settled", "mean_delay", "median_delay")
