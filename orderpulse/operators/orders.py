"""Open orders of the watched branches and the log rows that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.config import AlertSettings
from orderpulse.functions.text import order_label
from orderpulse.sources.tables import Tables

OPEN_STATUS = 1
OPEN_ORDER_COLUMNS = ["order_id", "order_entity", "order_label", "branch_id", "branch_name", "user_id", "user_name"]


def order_entity_label(order_docs: DataFrame) -> DataFrame:
    """Label of every order document row: ``Order <number> from <dd.MM.yyyy> <HH:mm:ss>``."""
    return order_docs.select("order_entity", order_label(F.col("number"), F.col("date")).alias("order_label"))


def watched_branches(branch_hierarchy: DataFrame, settings: AlertSettings) -> DataFrame:
    """Branch ids with a hierarchy row in a watched division, or the special branch."""
    cond = F.col("division_id").isin(list(settings.watched_divisions)) | (
        F.col("branch_id") == F.lit(settings.special_branch)
    )
    return branch_hierarchy.filter(cond).select("branch_id")


def open_orders(t: Tables, settings: AlertSettings) -> DataFrame:
    """Open orders of watched branches with document label, branch and author.

    An order line with status 1 joins its documents on ``order_entity``; the
    document's branch must be known and watched, its author known and not a
    service account.  One row per distinct combination of the seven output
    columns, so repeated lines or hierarchy rows do not multiply it.  The
    hierarchy is a semi join (an existence test), the branch and user tables are
    small dimension joins that Catalyst broadcasts when their size allows.
    """
    lines = t.order_elements.filter(F.col("status") == OPEN_STATUS).select("order_id", "order_entity")
    docs = t.order_docs.select(
        "order_entity",
        order_label(F.col("number"), F.col("date")).alias("order_label"),
        "branch_id",
        "user_id",
    ).filter(~F.col("user_id").isin(list(settings.excluded_users)))
    branches = t.branches.select("branch_id", F.col("name").alias("branch_name"))
    users = t.users.select("user_id", F.col("name").alias("user_name"))
    return (
        lines.join(docs, "order_entity")
        .join(watched_branches(t.branch_hierarchy, settings), "branch_id", "left_semi")
        .join(branches, "branch_id")
        .join(users, "user_id")
        .select(*OPEN_ORDER_COLUMNS)
        .distinct()
    )


def open_orders_excluded(t: Tables, settings: AlertSettings) -> DataFrame:
    """Orders with an open line that ``open_orders`` leaves out, with the first failing check.

    Every pair of an open line and each of its documents (or no document) is
    tested in a fixed order; orders for which some pair passes every check are
    open orders and are not listed.
    """
    lines = t.order_elements.filter(F.col("status") == OPEN_STATUS).select("order_id", "order_entity").distinct()
    docs = t.order_docs.select("order_entity", "branch_id", "user_id", F.lit(True).alias("_has_doc"))
    known_branch = t.branches.select("branch_id").distinct().withColumn("_known_branch", F.lit(True))
    any_hierarchy = t.branch_hierarchy.select("branch_id").distinct().withColumn("_has_hier", F.lit(True))
    watched = watched_branches(t.branch_hierarchy, settings).distinct().withColumn("_watched", F.lit(True))
    known_user = t.users.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    pairs = (
        lines.join(docs, "order_entity", "left")
        .join(known_branch, "branch_id", "left")
        .join(any_hierarchy, "branch_id", "left")
        .join(watched, "branch_id", "left")
        .join(known_user, "user_id", "left")
    )
    reason = (
        F.when(F.col("_has_doc").isNull(), "no_document")
        .when(F.col("_known_branch").isNull(), "unknown_branch")
        .when(F.col("_has_hier").isNull(), "no_hierarchy")
        .when(F.col("_watched").isNull(), "unwatched_branch")
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("_known_user").isNull(), "unknown_user")
        .when(F.col("user_id").isin(list(settings.excluded_users)), "excluded_user")
    )
    checked = pairs.select("order_id", "order_entity", reason.alias("reason"))
    passing = checked.filter(F.col("reason").isNull()).select("order_id")
    return (
        checked.filter(F.col("reason").isNotNull())
        .join(passing, "order_id", "left_anti")
        .select("order_id", "order_entity", "reason")
        .distinct()
    )


def open_order_ids(orders: DataFrame) -> DataFrame:
    """Distinct ids of open orders (the key set every log read is scoped to)."""
    return orders.select("order_id").distinct()


def open_order_events(order_logs: DataFrame, orders: DataFrame) -> DataFrame:
    """All log rows of open orders, each once, all history.

    A semi join: several open-order rows of one order never multiply a log row.
    """
    return order_logs.join(open_order_ids(orders), "order_id", "left_semi").select(order_logs.columns)
