"""Text and time expressions used in labels, links and messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.config import ALERT_LABELS


def ts_lit(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal: wall time without zone, like the log's times."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def concat_skip_null(*parts: Column) -> Column:
    """Concatenate text, treating NULL parts as empty text (never NULL itself)."""
    return F.concat_ws("", *parts)


def day_time_text(ts: Column) -> Column:
    """``dd.MM.yyyy HH:mm:ss`` of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "dd.MM.yyyy HH:mm:ss")


def document_label(prefix: str, number: Column, ts: Column) -> Column:
    """``<prefix><number> from <dd.MM.yyyy> <HH:mm:ss>``; missing parts give empty text."""
    return concat_skip_null(
        F.lit(prefix),
        number,
        F.lit(" from "),
        F.date_format(ts, "dd.MM.yyyy"),
        F.lit(" "),
        F.date_format(ts, "HH:mm:ss"),
    )


def order_label(number: Column, date: Column) -> Column:
    """Readable label of an order document."""
    return document_label("Order ", number, date)


def receipt_label(number: Column, ts: Column) -> Column:
    """Readable label of a receipt log row."""
    return document_label("Receipt ", number, ts)


def meant_label(status: Column) -> Column:
    """The alert label that ``status`` equals but for case and outer white space; NULL if there is none."""
    bare = F.lower(F.regexp_replace(status, r"(?U)^\s+|\s+$", ""))
    return F.element_at(F.create_map(*[F.lit(x) for label in ALERT_LABELS for x in (label.lower(), label)]), bare)


def recipient_address(user_id: Column) -> Column:
    """Mail address of a user: the id's 4th, 5th, 3rd, 2nd and 1st dash groups, upper case.

    Positions are taken from the text (1-based: 20-23, 25-end, 15-18, 10-13,
    1-8) so that ids of unusual length reorder the same way.
    """
    return F.upper(
        F.concat(
            F.substring(user_id, 20, 4),
            F.substring(user_id, 25, 1 << 30),
            F.substring(user_id, 15, 4),
            F.substring(user_id, 10, 4),
            F.substring(user_id, 1, 8),
        )
    )


def shown(value: Column, null_text: str) -> Column:
    """Text of a value as printed in messages; NULL prints as ``null_text``."""
    return F.coalesce(value.cast("string"), F.lit(null_text))


def markdown_link(text: Column, base: str, key: str, target: Column, null_text: str) -> Column:
    """``[text](<base>?<key>-<target>)`` with NULL parts printed as ``null_text``."""
    return F.concat(
        F.lit("["), shown(text, null_text), F.lit("]("), F.lit(f"{base}?{key}-"), shown(target, null_text), F.lit(")")
    )
