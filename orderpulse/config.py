"""Settings of an alert run: catalogue ids, rules, labels and message texts.

Everything that a deployment may change lives here as plain data; operators
receive an ``AlertSettings`` instance instead of reading globals.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Workflow status ids of the order log (values of ``order_logs.status_id``), by meaning.
STATUS_IDS = {
    "created": "d29db501-a82c-4c82-bd10-205bc392f3ad",
    "in_work": "6a8572fc-6619-429d-8c63-0b8d8886ec14",
    "need_data": "ab70cbfa-3d38-44e9-93ab-28c97eda60df",
    "data_provided": "ed2f03d8-06ce-4769-9bd1-11328c976a81",
    "approved": "c077dca9-5055-436d-8b25-bd12fd566462",
    "denied": "f2692cbc-0aba-4dad-82e8-81ce2ea0738b",
    "internal_order": "77fcaf27-3287-4cdc-a21d-400ab53cbd2e",
    "external_order": "023bfd6d-df4e-4b9f-ade9-66f6d02292f2",
    "delivered": "6dd68cf8-5e1c-40bf-88c0-08ed797798dd",
    "received": "0d8fbd35-326a-418d-875a-b1d62bb0509a",
    "closed": "bbc07513-8528-4580-82cc-1338feaf8452",
    "cancelled": "733e5603-5e15-400c-91e9-e6e33b5d52d3",
}
# ``status_id`` carried by attribute rows (receipt, product, comment, assignee).
ATTRIBUTE_ROW_STATUS_ID = "863142f6-929e-42f4-9bde-44ff21f76a9d"

# Attribute kinds of the order log (values of ``order_logs.status_type``).
KIND_IDS = {
    "status": "f647edc5-ee1a-4d3b-a005-a049aebc4dae",
    "receipt": "c54b4044-3427-4d6a-9baf-8a1a9c956091",
    "product": "f7c568cd-5aa0-42aa-9849-a9c2e2ebafba",
    "comment": "ca45dfff-4213-46a9-abe2-547098e07e82",
    "assignee": "2adba333-cb43-4e3c-bd5d-47b33a90fa2e",
}

# Divisions whose branches are watched, and one branch watched on its own.
WATCHED_DIVISIONS = (
    "ac527903-6e7e-4ce9-82df-3478d4662146",
    "6a6f0cc0-09fe-4ad1-b461-75b758aba2d5",
    "3712dee6-accd-4a0b-8467-02baf12832e7",
    "4e360133-a1ee-417d-8054-3c304c7891b9",
)
SPECIAL_BRANCH = "d2eadb46-2df9-485f-a3fe-5f0ae6aa4607"
# Service accounts that never receive alerts.
EXCLUDED_USERS = (
    "48a211ba-99b7-4ace-b404-5604096ae90e",
    "5b0e7c2a-91d4-4f6e-8a3b-2c7d9e1f0a64",
)

# Alert labels, stored in the sent log's ``status`` column: rule 1, rule 2 (two), rule 3.
LABEL_NEED_DATA = "product_name to provide data"
LABEL_APPROVED = "Purchase approved"
LABEL_DENIED = "Purchase denied"
LABEL_DELIVERED = "Order delivered"
ALERT_LABELS = (LABEL_NEED_DATA, LABEL_APPROVED, LABEL_DENIED, LABEL_DELIVERED)


@dataclass(frozen=True)
class Rule:
    """One alert rule, as data.

    A log row of an open order whose ``status_id`` is in ``trigger_ids`` and
    whose time is at or after the run's day start is a trigger.  The order is
    settled when some log row with ``resolver_column`` in ``resolver_values``
    lies at or after one of its triggers whose ``status_id`` is in
    ``anchor_ids``; with ``resolver_after_as_of`` that row must also lie at or
    after the day start.
    """

    group_id: int
    name: str
    trigger_ids: tuple[str, ...]
    labels: tuple[tuple[str, str], ...]  # (status_id, label) pairs tested in order
    default_label: str
    anchor_ids: tuple[str, ...]
    resolver_column: str
    resolver_values: tuple[str, ...]
    resolver_after_as_of: bool = False
    needs_receipt: bool = False


NEED_DATA_RULE = Rule(
    group_id=1,
    name="need_data",
    trigger_ids=(STATUS_IDS["need_data"],),
    labels=(),
    default_label=LABEL_NEED_DATA,
    anchor_ids=(STATUS_IDS["need_data"],),
    resolver_column="status_id",
    resolver_values=(STATUS_IDS["data_provided"],),
)
DECISION_RULE = Rule(
    group_id=2,
    name="decision",
    trigger_ids=(STATUS_IDS["approved"], STATUS_IDS["denied"]),
    labels=((STATUS_IDS["approved"], LABEL_APPROVED),),
    default_label=LABEL_DENIED,
    anchor_ids=(STATUS_IDS["denied"],),
    resolver_column="status",
    resolver_values=(STATUS_IDS["internal_order"], STATUS_IDS["external_order"]),
)
DELIVERED_RULE = Rule(
    group_id=3,
    name="delivered",
    trigger_ids=(STATUS_IDS["delivered"],),
    labels=(),
    default_label=LABEL_DELIVERED,
    anchor_ids=(STATUS_IDS["delivered"],),
    resolver_column="status",
    resolver_values=(STATUS_IDS["received"],),
    resolver_after_as_of=True,
    needs_receipt=True,
)

# Message texts.  Greetings, subjects and the rule-1 opening are fixed by the
# mail templates users know; the closing paragraphs are free to change.
SUBJECT_NEED_DATA = "Required to provide data in the order"
SUBJECT_DECISION = "Updating purchase statuses for an order"
SUBJECT_DELIVERED = "The goods arrived at the point of issue"
GREETING_DECISION = "Hello, \nAutomatic notification of purchase status updates for the following orders:\n"
GREETING_DELIVERED = "Hello, \nThe goods arrived at the point of issue for the following orders:\n"
NEED_DATA_OPENING = "Hello, \n\nFor the order"
NEED_DATA_STATUS_TEXT = " status: **Need to provide data** was set. \nStatus set for product: "
GENERATION_PREFIX = "Message generation time: "
DENIED_SPAN = ('<span style="color:red">', "</span>")


@dataclass(frozen=True)
class Recipient:
    name: str
    address: str
    type: int = 0


@dataclass(frozen=True)
class AlertSettings:
    """Everything an alert run needs besides its tables and its clock."""

    watched_divisions: tuple[str, ...] = WATCHED_DIVISIONS
    special_branch: str = SPECIAL_BRANCH
    excluded_users: tuple[str, ...] = EXCLUDED_USERS
    rules: tuple[Rule, ...] = (NEED_DATA_RULE, DECISION_RULE, DELIVERED_RULE)
    status_kind: str = KIND_IDS["status"]
    receipt_kind: str = KIND_IDS["receipt"]
    product_kind: str = KIND_IDS["product"]
    order_base: str = "https://orders.example/"
    receipt_base: str = "http://orders.example/"
    null_text: str = "None"
    local_offset_hours: int = 10
    local_zone_label: str = " (GMT+10)"
    sender_name: str = "System"
    priority: int = 2
    cc_recipients: tuple[Recipient, ...] = (
        Recipient("Alerts Desk", "alerts-desk@orders.example"),
        Recipient("Purchasing Supervisor", "purchasing-lead@orders.example"),
    )
    need_data_closing: str = "\nPurchasing goes on as soon as the order has these details.\n"
    digest_closing: str = "\n\nEach link leads to the order with its full history.\n"
    # Line numbering inside a digest is split into buckets of this many seconds
    # of trigger time so that one very busy recipient is numbered in parallel.
    number_bucket_seconds: int = 60
    # Recipient codes are assigned within this many hash buckets per rule.
    code_buckets: int = 64

    def rule(self, group_id: int) -> Rule:
        for r in self.rules:
            if r.group_id == group_id:
                return r
        raise KeyError(group_id)

    @property
    def subjects(self) -> dict[int, str]:
        return {1: SUBJECT_NEED_DATA, 2: SUBJECT_DECISION, 3: SUBJECT_DELIVERED}

    @property
    def greetings(self) -> dict[int, str]:
        return {2: GREETING_DECISION, 3: GREETING_DELIVERED}


DEFAULT_SETTINGS = AlertSettings()

# Default clock of a run: the day start that opens the trigger window and the
# wall time (UTC) at which messages are generated.
DEFAULT_AS_OF = datetime(2026, 12, 30, 0, 0)
DEFAULT_RUN_TIME = datetime(2026, 12, 30, 13, 40)


def generation_time_text(run_time: datetime, settings: AlertSettings = DEFAULT_SETTINGS) -> str:
    """Footer time of a message: run time moved to local time, with the zone label."""
    from datetime import timedelta

    local = run_time + timedelta(hours=settings.local_offset_hours)
    return local.strftime("%d.%m.%Y %H:%M:%S") + settings.local_zone_label
