"""Message texts, digests and the JSON request of each message.

All text is built with column expressions.  A digest joins a recipient's
lines in two steps (per time bucket, then per recipient) so that the lines
of a very busy recipient are assembled by many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import (
    DENIED_SPAN,
    GENERATION_PREFIX,
    LABEL_DENIED,
    NEED_DATA_OPENING,
    NEED_DATA_STATUS_TEXT,
    AlertSettings,
    generation_time_text,
)
from orderpulse.functions.text import markdown_link, recipient_address, shown
from orderpulse.operators.numbering import number_within

DIGEST_RULES = (2, 3)


def order_link(settings: AlertSettings) -> Column:
    return markdown_link(F.col("order_entity"), settings.order_base, "Orderid", F.col("doc_type"), settings.null_text)


def receipt_link(settings: AlertSettings) -> Column:
    return markdown_link(F.col("receipt"), settings.receipt_base, "Receiptid", F.col("receipt_id"), settings.null_text)


def status_mark(settings: AlertSettings) -> Column:
    """Bold status; a denial is also red."""
    bold = F.concat(F.lit("**"), shown(F.col("status"), settings.null_text), F.lit("**"))
    return F.when(F.col("status") == F.lit(LABEL_DENIED), F.concat(F.lit(DENIED_SPAN[0]), bold, F.lit(DENIED_SPAN[1]))).otherwise(bold)


def line_body(settings: AlertSettings) -> Column:
    """Markdown of one digest line without its number: rule 2 shows the status, rule 3 the receipt."""
    head = F.concat(F.lit("Order: "), order_link(settings), F.lit("\nProduct: "), shown(F.col("product_name"), settings.null_text))
    decision = F.concat(head, F.lit("\nStatus set: "), status_mark(settings), F.lit("."))
    delivered = F.concat(head, F.lit("\nReceipt: "), receipt_link(settings), F.lit("."))
    return F.when(F.col("group_id") == 2, decision).otherwise(delivered)


def line_order(settings: AlertSettings) -> list[Column]:
    """Total order of a recipient's lines: trigger time first, then every text column."""
    return [
        F.col(c).asc_nulls_first()
        for c in ("timestamp", "order_id", "doc_type", "status", "receipt_id", "receipt", "product_name", "order_entity", "user_name")
    ]


def digest_rows(unsent: DataFrame, settings: AlertSettings, by: tuple[str, ...] = ()) -> DataFrame:
    """Unsent rule-2 and rule-3 rows numbered per (rule, recipient), with line text.

    ``by`` adds leading key columns (e.g. ``run_id`` when several runs are
    built at once).  Keeps the helper column ``_bucket`` (trigger time cut
    into ``number_bucket_seconds``) for assembling digests in parallel.
    """
    rows = unsent.filter(F.col("group_id").isin(list(DIGEST_RULES)))
    bucket_micros = settings.number_bucket_seconds * 1_000_000
    bucket = F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(bucket_micros))
    numbered = number_within(rows, [*by, "group_id", "user_id"], line_order(settings), bucket, keep_bucket=True)
    body = line_body(settings)
    return numbered.withColumn("line_body", body).withColumn(
        "line", F.concat(F.col("line_no").cast("string"), F.lit(". "), F.col("line_body"))
    )


def digest_lines(rows: DataFrame) -> DataFrame:
    return rows.select("group_id", "user_id", "line_no", "line_body", "line")


def generation_text(run_time: datetime | Column, settings: AlertSettings) -> Column:
    """Footer time of a message; ``run_time`` is a constant or a ``timestamp_ntz`` column."""
    if isinstance(run_time, datetime):
        return F.lit(generation_time_text(run_time, settings))
    local = run_time + F.make_interval(hours=F.lit(settings.local_offset_hours))
    return F.concat(F.date_format(local, "dd.MM.yyyy HH:mm:ss"), F.lit(settings.local_zone_label))


def _ordered_text(pairs: Column) -> Column:
    """Concatenate the ``text`` fields of an array of (pos, text) structs in ``pos`` order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["text"]), "")


def user_digests(
    rows: DataFrame, settings: AlertSettings, run_time: datetime | Column, part_size: int | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """One digest per (rule, recipient), or per cut of ``part_size`` lines when given.

    Lines are concatenated per time bucket first and the bucket texts per
    recipient second, both in line order.
    """
    rows = rows.filter(F.col("user_id").isNotNull())
    keys = [*by, "group_id", "user_id"]
    if part_size is not None:
        rows = rows.withColumn("part_no", (F.floor((F.col("line_no") - 1) / F.lit(part_size)) + 1).cast("int"))
        keys = keys + ["part_no"]
    chunk = rows.groupBy(*keys, "_bucket").agg(
        _ordered_text(F.collect_list(F.struct(F.col("line_no").alias("pos"), F.concat(F.col("line"), F.lit("\n")).alias("text")))).alias("text"),
        F.min("line_no").alias("pos"),
        F.count(F.lit(1)).alias("n"),
        F.min("user_name").alias("user_name"),
        *([F.min(run_time).alias("_run_time")] if isinstance(run_time, Column) else []),
    )
    if isinstance(run_time, Column):
        run_time = F.col("_run_time")
    digests = chunk.groupBy(*keys).agg(
        *([F.min("_run_time").alias("_run_time")] if isinstance(run_time, Column) else []),
        _ordered_text(F.collect_list(F.struct("pos", "text"))).alias("_lines"),
        F.sum("n").cast("int").alias("n_lines"),
        F.min("user_name").alias("user_name"),
    )
    subject = F.when(F.col("group_id") == 2, F.lit(settings.subjects[2])).otherwise(F.lit(settings.subjects[3]))
    greeting = F.when(F.col("group_id") == 2, F.lit(settings.greetings[2])).otherwise(F.lit(settings.greetings[3]))
    body = F.concat(
        greeting,
        F.col("_lines"),
        F.lit(settings.digest_closing + GENERATION_PREFIX),
        generation_text(run_time, settings),
    )
    out = digests.select(
        *keys,
        "user_name",
        recipient_address(F.col("user_id")).alias("address"),
        "n_lines",
        subject.alias("subject"),
        body.alias("body"),
    )
    return out


def user_digests_capped(rows: DataFrame, settings: AlertSettings, run_time: datetime, cap: int) -> DataFrame:
    """Digests cut into parts of at most ``cap`` lines, numbered from 1, with the part count."""
    if cap < 1:
        raise ValueError("cap must be a positive integer")
    parts = user_digests(rows, settings, run_time, part_size=cap)
    counts = (
        rows.filter(F.col("user_id").isNotNull())
        .groupBy("group_id", "user_id")
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(cap)).cast("int").alias("n_parts"))
    )
    return parts.join(counts, ["group_id", "user_id"]).select(
        "group_id", "user_id", "part_no", "n_parts", "n_lines", "user_name", "address", "subject", "body"
    )


def need_data_messages(unsent: DataFrame, settings: AlertSettings, run_time: datetime | Column, by: tuple[str, ...] = ()) -> DataFrame:
    """One rule-1 message per unsent rule-1 row with a known recipient (repeats kept)."""
    rows = unsent.filter((F.col("group_id") == 1) & F.col("user_id").isNotNull())
    body = F.concat(
        F.lit(NEED_DATA_OPENING),
        order_link(settings),
        F.lit(NEED_DATA_STATUS_TEXT),
        shown(F.col("product_name"), settings.null_text),
        F.lit(settings.need_data_closing + GENERATION_PREFIX),
        generation_text(run_time, settings),
    )
    return rows.select(
        *by,
        "user_id",
        "user_name",
        recipient_address(F.col("user_id")).alias("address"),
        "order_id",
        F.lit(settings.subjects[1]).alias("subject"),
        body.alias("body"),
    )


def payload_json(settings: AlertSettings) -> Column:
    """JSON request of a message row (needs ``subject``, ``body``, ``user_name``, ``address``)."""
    cc = F.array(
        *[
            F.struct(F.lit(r.name).alias("name"), F.lit(r.address).alias("address"), F.lit(r.type).alias("type"))
            for r in settings.cc_recipients
        ]
    )
    request = F.struct(
        F.lit(settings.sender_name).alias("senderName"),
        F.struct(F.col("subject").alias("subject"), F.col("body").alias("body")).alias("content"),
        F.array(
            F.struct(F.col("user_name").alias("name"), F.col("address").alias("address"), F.lit(0).alias("type"))
        ).alias("toRecipients"),
        cc.alias("ccRecipients"),
        F.lit(settings.priority).alias("priority"),
    )
    return F.to_json(request, {"ignoreNullFields": "false"})


def messages(need_data: DataFrame, digests: DataFrame, settings: AlertSettings, by: tuple[str, ...] = ()) -> DataFrame:
    """All messages of a run: group_id, user_id, user_name, address, subject, body, payload."""
    first = need_data.select(
        *by, F.lit(1).cast("int").alias("group_id"), "user_id", "user_name", "address", "subject", "body"
    )
    rest = digests.select(*by, "group_id", "user_id", "user_name", "address", "subject", "body")
    both = first.unionByName(rest)
    return both.withColumn("payload", payload_json(settings))
