"""The alert computation of one run, as a set of lazily built DataFrames.

``AlertPlan`` wires the operators together once, so every stage (open orders,
triggers, settlement, candidates, unsent rows, messages) is one DataFrame that
later stages and reports reuse.  Nothing runs until an action.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TIME, DEFAULT_SETTINGS, AlertSettings, Rule
from orderpulse.operators import latest, messages, orders, rules, sent
from orderpulse.operators.numbering import dense_codes
from orderpulse.plans.latest_values import LatestValues
from orderpulse.sources.tables import Tables

ENRICHED_COLUMNS = rules.CANDIDATE_COLUMNS + ["product_name"]


def attach_author_codes(rows: DataFrame, settings: AlertSettings, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``author_id`` (double, as the sent log stores it): a recipient code per rule 2 and 3, NULL for rule 1.

    ``by`` adds leading keys, e.g. ``run_id`` when rows of several runs are coded at once.
    """
    digest = rows.filter(F.col("group_id").isin(list(messages.DIGEST_RULES)))
    codes = dense_codes(digest, [*by, "group_id"], "user_id", settings.code_buckets, out="author_id").select(
        *[F.col(c).alias(f"_c_{c}") for c in (*by, "group_id", "user_id")], "author_id"
    )
    cond = F.col("user_id").eqNullSafe(F.col("_c_user_id"))
    for c in (*by, "group_id"):
        cond = cond & (F.col(c) == F.col(f"_c_{c}"))
    out = rows.join(codes, cond, "left").withColumn("author_id", F.col("author_id").cast("double"))
    return out.drop(*[f"_c_{c}" for c in (*by, "group_id", "user_id")])


class AlertPlan:
    """All stages of an alert run for tables ``t`` and day start ``as_of``.

    With ``latest_values``, the stored latest value of every order and kind,
    receipts and products come from there, and of the log only rows at or after
    ``as_of`` are read; without it they are searched in the whole log.
    """

    def __init__(
        self,
        t: Tables,
        as_of: datetime = DEFAULT_AS_OF,
        run_time: datetime = DEFAULT_RUN_TIME,
        settings: AlertSettings = DEFAULT_SETTINGS,
        latest_values: LatestValues | None = None,
    ) -> None:
        self.t = t
        self.latest_values = latest_values
        self.as_of = as_of
        self.run_time = run_time
        self.settings = settings

    # -- open orders -------------------------------------------------------
    @cached_property
    def open_orders(self) -> DataFrame:
        return orders.open_orders(self.t, self.settings)

    @cached_property
    def open_order_ids(self) -> DataFrame:
        return orders.open_order_ids(self.open_orders)

    # -- triggers and settlement ---------------------------------------------
    def rule(self, group_id: int) -> Rule:
        return self.settings.rule(group_id)

    @cached_property
    def all_triggers(self) -> DataFrame:
        """Trigger rows of every rule, with ``status_id`` (one log scan, one join)."""
        return rules.all_triggers(self.t.order_logs, self.open_orders, self.settings.rules, self.as_of)

    def triggers(self, group_id: int, keep_status_id: bool = False) -> DataFrame:
        rows = self.all_triggers.filter(F.col("group_id") == group_id)
        return rows if keep_status_id else rows.select(*rules.ALERT_COLUMNS)

    @cached_property
    def settlement(self) -> DataFrame:
        """Anchor and resolver times per order (all orders with such rows today)."""
        return rules.settlement(self.t.order_logs, self.settings.rules, self.as_of)

    @cached_property
    def triggered_open_ids(self) -> DataFrame:
        return self.all_triggers.select("order_id")

    @cached_property
    def settlement_open(self) -> DataFrame:
        """``settlement`` of open orders with a trigger today."""
        return self.settlement.join(self.triggered_open_ids, "order_id", "left_semi")

    def resolved(self, group_id: int) -> DataFrame:
        return rules.resolved(self.settlement_open, self.rule(group_id))

    @cached_property
    def resolved_orders(self) -> DataFrame:
        return rules.resolved_orders(self.settlement_open, self.settings.rules)

    @cached_property
    def _settled_pairs(self) -> DataFrame:
        # Unscoped: only used to remove rows from the (already scoped) triggers.
        return rules.resolved_orders(self.settlement, self.settings.rules)

    @cached_property
    def _trigger_scope(self) -> DataFrame:
        # Orders with any trigger today, open or not: a superset of every
        # scope the lookups need, read without repeating the open-order join.
        return rules.trigger_order_ids(self.t.order_logs, self.settings.rules, self.as_of)

    @cached_property
    def all_alerts(self) -> DataFrame:
        """Unsettled trigger rows of every rule (without receipt columns), repeats kept."""
        return rules.unsettled_all(self.all_triggers, self._settled_pairs)

    def rule_alerts(self, group_id: int) -> DataFrame:
        """Unsettled triggers of a rule (without receipt columns), one row per distinct row."""
        return self.all_alerts.filter(F.col("group_id") == group_id).distinct()

    # -- receipts and products -------------------------------------------------
    def _receipt_rule(self) -> Rule:
        return next(r for r in self.settings.rules if r.needs_receipt)

    def _latest_of_kind(self, kind: str, scope: DataFrame) -> DataFrame:
        """Values of ``kind`` (``order_id, status``) in force for the orders in ``scope``."""
        if self.latest_values is None:
            return latest.latest_kind_values(self.t.order_logs, kind, scope)
        return latest.as_log_rows(self.latest_values.of_kind(kind), scope)

    @cached_property
    def _trigger_receipts(self) -> DataFrame:
        scope = rules.trigger_order_ids(self.t.order_logs, (self._receipt_rule(),), self.as_of)
        return latest.latest_receipt(self._latest_of_kind(self.settings.receipt_kind, scope), self.t.receipt_logs)

    @cached_property
    def latest_receipt(self) -> DataFrame:
        """Usable latest receipt of open orders delivered today."""
        rule = self._receipt_rule()
        delivered = self.all_triggers.filter(F.col("group_id") == rule.group_id).select("order_id")
        return self._trigger_receipts.join(delivered, "order_id", "left_semi")

    def _with_receipt(self) -> DataFrame:
        rule = self._receipt_rule()
        alerts = self.all_alerts.filter(F.col("group_id") == rule.group_id)
        return alerts.join(self._trigger_receipts, "order_id").select(*rules.CANDIDATE_COLUMNS)

    @cached_property
    def delivered_with_receipt(self) -> DataFrame:
        return self._with_receipt().distinct()

    @cached_property
    def delivered_missing_receipt(self) -> DataFrame:
        rule = self._receipt_rule()
        with_receipt = self._trigger_receipts.select("order_id")
        return self.rule_alerts(rule.group_id).join(with_receipt, "order_id", "left_anti").select(*rules.ALERT_COLUMNS)

    @cached_property
    def alerts_union(self) -> DataFrame:
        """Distinct candidates of all rules; rule-3 rows carry their latest receipt or are dropped.

        The receipts join is a left join keyed by (order, rule) so the
        unsettled triggers are read once for all rules.  Repeats go before it:
        an order's distinct alerts and distinct receipts pair up only once, and
        Spark can still split a busy order's partition in the join.
        """
        rule = self._receipt_rule()
        receipts = self._trigger_receipts.select(
            "order_id", F.lit(rule.group_id).cast("int").alias("group_id"), "receipt_id", "receipt", F.lit(True).alias("_has_receipt")
        )
        joined = self.all_alerts.distinct().join(receipts, ["order_id", "group_id"], "left")
        keep = (F.col("group_id") != rule.group_id) | F.col("_has_receipt").isNotNull()
        return joined.filter(keep).select(*rules.CANDIDATE_COLUMNS)

    @cached_property
    def alerts_per_event(self) -> DataFrame:
        """Candidates when a resolver settles only the triggers at or before it."""
        parts = []
        for r in self.settings.rules:
            kept = rules.unsettled_per_event(self.triggers(r.group_id, keep_status_id=True), self.settlement, r)
            if r.needs_receipt:
                parts.append(kept.join(self._trigger_receipts, "order_id").select(*rules.CANDIDATE_COLUMNS))
            else:
                parts.append(rules.with_empty_receipt(kept))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()

    @cached_property
    def latest_product(self) -> DataFrame:
        """Latest product of every order with a candidate alert."""
        return self._trigger_products.join(self.alerts_union.select("order_id"), "order_id", "left_semi")

    @cached_property
    def _trigger_products(self) -> DataFrame:
        # Scoped to triggered orders, a superset of the alerted ones, so the
        # enrichment does not depend on the candidate set it enriches.
        return latest.latest_product(self._latest_of_kind(self.settings.product_kind, self._trigger_scope), self.t.products)

    @cached_property
    def alerts_enriched_unordered(self) -> DataFrame:
        return self.alerts_union.join(self._trigger_products, "order_id", "left").select(*ENRICHED_COLUMNS)

    @cached_property
    def alerts_enriched(self) -> DataFrame:
        """Candidates with product, in ascending rule.

        The tie-breaking columns only serve to give the range partitioner of
        the sort many split points; the order inside a rule carries no meaning.
        """
        return self.alerts_enriched_unordered.orderBy("group_id", "timestamp", "order_id", "doc_type", "user_id")

    # -- sent log ------------------------------------------------------------
    @cached_property
    def sent_keys(self) -> DataFrame:
        return sent.sent_keys(self.t.notification_logs, self.as_of)

    @cached_property
    def unsent(self) -> DataFrame:
        return sent.drop_sent(self.alerts_enriched_unordered, self.sent_keys)

    # -- recipients ------------------------------------------------------------
    @cached_property
    def user_codes(self) -> DataFrame:
        rows = self.unsent.filter(F.col("group_id").isin(list(messages.DIGEST_RULES)))
        return dense_codes(rows, ["group_id"], "user_id", self.settings.code_buckets, out="author_id")

    @cached_property
    def recipients(self) -> DataFrame:
        rows = self.unsent.filter(F.col("group_id").isin(list(messages.DIGEST_RULES))).select("group_id", "user_id", "user_name").distinct()
        codes = self.user_codes.select(F.col("group_id").alias("_g"), F.col("user_id").alias("_u"), "author_id")
        cond = (F.col("group_id") == F.col("_g")) & F.col("user_id").eqNullSafe(F.col("_u"))
        return rows.join(codes, cond).select("group_id", "user_id", "user_name", "author_id")

    @cached_property
    def run_rows(self) -> DataFrame:
        """Unsent rows with ``author_id`` as the sent log stores it (NULL for rule 1)."""
        return attach_author_codes(self.unsent, self.settings).select(*ENRICHED_COLUMNS, "author_id")

    # -- messages ----------------------------------------------------------------
    @cached_property
    def digest_rows(self) -> DataFrame:
        return messages.digest_rows(self.unsent, self.settings)

    @cached_property
    def digest_lines(self) -> DataFrame:
        return messages.digest_lines(self.digest_rows)

    @cached_property
    def user_digests(self) -> DataFrame:
        return messages.user_digests(self.digest_rows, self.settings, self.run_time)

    def user_digests_capped(self, cap: int) -> DataFrame:
        return messages.user_digests_capped(self.digest_rows, self.settings, self.run_time, cap)

    @cached_property
    def need_data_messages(self) -> DataFrame:
        return messages.need_data_messages(self.unsent, self.settings, self.run_time)

    @cached_property
    def messages(self) -> DataFrame:
        return messages.messages(self.need_data_messages, self.user_digests, self.settings)
