"""Hand-off of committed outbox messages to the mail service.

Delivery runs on the executors: ``mapInPandas`` passes each task a batch of
messages and the task posts them one by one through a ``Transport``.  The
replies are written as they come and committed per attempt, so reading them
sends nothing, and an accepted message is never sent again.  Every message has
a stored id, by which the service can drop one that a retried task posts again.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.plans.store import AlertStore
from orderpulse.sources.tables import read_or_empty

REPLY_SCHEMA = (
    "message_id string, attempt int, group_id int, user_id string, address string, subject string, accepted boolean, reply string"
)


class Message(NamedTuple):
    message_id: str
    attempt: int
    group_id: int
    payload: str


class Transport:
    """Posts one JSON request; returns whether the service accepted it, and its reply."""

    def send(self, message: Message) -> tuple[bool, str]:
        raise NotImplementedError


class DryRunTransport(Transport):
    """Sends nothing and accepts every well-formed message, e.g. for rehearsing a run."""

    def send(self, message: Message) -> tuple[bool, str]:
        json.loads(message.payload)
        return True, "dry-run"


class BusyTransport(Transport):
    """Sends nothing; refuses the first attempt of every rule-2 message, for rehearsing repeats."""

    def send(self, message: Message) -> tuple[bool, str]:
        busy = message.group_id == 2 and message.attempt == 1
        return not busy, "busy" if busy else "ok"


class HttpTransport(Transport):
    """POSTs the request as JSON to ``url`` with a per-message timeout in seconds."""

    def __init__(self, url: str, timeout: float = 15.0, headers: dict[str, str] | None = None) -> None:
        self.url, self.timeout, self.headers = url, timeout, dict(headers or {})

    def send(self, message: Message) -> tuple[bool, str]:
        headers = {"Content-Type": "application/json", "Idempotency-Key": message.message_id, **self.headers}
        req = urllib.request.Request(self.url, data=message.payload.encode("utf-8"), headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return 200 <= resp.status < 300, resp.read().decode("utf-8", "replace")
        except Exception as exc:  # the reply of a failed send is recorded, not raised
            return False, f"{type(exc).__name__}: {exc}"


def _sender(transport: Transport, attempt: int):
    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            replies = [transport.send(Message(m, attempt, int(g), p)) for m, g, p in zip(b["message_id"], b["group_id"], b["payload"])]
            out = b.drop(columns="payload").assign(attempt=attempt, accepted=[a for a, _ in replies], reply=[r for _, r in replies])
            yield out[["message_id", "attempt", "group_id", "user_id", "address", "subject", "accepted", "reply"]]

    return send_batches


def replies(store: AlertStore, run_id: str) -> DataFrame:
    """The stored reply to every message and attempt of a run."""
    schema = StructType.fromDDL(REPLY_SCHEMA + ", run_id string")
    done = store.commits().filter((F.col("run_id") == run_id) & F.col("step").startswith("replies "))
    done = done.select(F.substring("step", 9, 9).cast("int").alias("attempt")).distinct()
    rows = read_or_empty(store.spark, store.path("replies"), schema).filter(F.col("run_id") == run_id)
    return rows.join(done, "attempt", "left_semi").select(*schema.names[:-1])


def deliver(store: AlertStore, run_id: str, transport: Transport) -> DataFrame:
    """Post every committed outbox message of ``run_id`` not accepted yet; returns the replies to all attempts."""
    before = replies(store, run_id)
    todo = store.outbox(run_id).join(before.filter("accepted").select("message_id"), "message_id", "left_anti")
    if not todo.isEmpty():
        attempt = (before.agg(F.max("attempt")).first()[0] or 0) + 1
        todo = todo.select("message_id", "group_id", "user_id", "address", "subject", "payload")
        sent = todo.mapInPandas(_sender(transport, attempt), REPLY_SCHEMA).withColumns({"run_id": F.lit(run_id), "part": F.lit(attempt)})
        sent.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "part").parquet(store.path("replies"))
        store.commit(run_id, f"replies {attempt}", {})
    return replies(store, run_id)
