"""Numbering, codes, digests and payloads."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from orderpulse.config import DEFAULT_SETTINGS
from orderpulse.operators.messages import digest_rows, user_digests, user_digests_capped
from orderpulse.operators.numbering import dense_codes, number_within
from orderpulse.plans import jobs

RUN_TIME = datetime(2026, 12, 30, 13, 40)


def test_number_within_is_dense_per_group(spark):
    rows = [("u1" if i % 3 else None, i, i // 7) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, v int, b long")
    out = number_within(df, ["g"], [F.col("v")], F.col("b")).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["v"], r["line_no"]))
    for pairs in by_group.values():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1))


def test_dense_codes(spark):
    df = spark.createDataFrame([(2, f"u{i % 40}") for i in range(200)] + [(3, "u1"), (3, None), (2, None)], "group_id int, user_id string")
    out = dense_codes(df, ["group_id"], "user_id", 7).collect()
    for g in (2, 3):
        codes = sorted(r["code"] for r in out if r["group_id"] == g and r["user_id"] is not None)
        assert codes == list(range(len(codes)))
    assert {r["code"] for r in out if r["user_id"] is None} == {-1}


def test_digest_lines_and_capped_parts(spark):
    t0 = datetime(2026, 12, 30, 1, 0)
    rows = [
        (t0.replace(minute=i % 60, second=i % 50), f"d{i}", f"Order OR-{i}", f"o{i}", 2 if i % 4 else 3, "Purchase denied" if i % 5 == 0 else "Purchase approved",
         "u1" if i % 2 else "u2", "Name", f"r{i}", f"Receipt {i}", None if i % 7 == 0 else f"P{i}")
        for i in range(60)
    ]
    schema = ("timestamp timestamp_ntz, doc_type string, order_entity string, order_id string, group_id int, status string, "
              "user_id string, user_name string, receipt_id string, receipt string, product_name string")
    unsent = spark.createDataFrame(rows, schema)
    d = digest_rows(unsent, DEFAULT_SETTINGS)
    full = {(r["group_id"], r["user_id"]): r for r in user_digests(d, DEFAULT_SETTINGS, RUN_TIME).collect()}
    capped = user_digests_capped(d, DEFAULT_SETTINGS, RUN_TIME, 4).collect()
    for key, digest in full.items():
        parts = sorted((r for r in capped if (r["group_id"], r["user_id"]) == key), key=lambda r: r["part_no"])
        assert sum(p["n_lines"] for p in parts) == digest["n_lines"]
        assert all(p["n_lines"] == 4 for p in parts[:-1]) and parts[0]["n_parts"] == len(parts)
        lines = [ln for ln in digest["body"].split("\n") if ln[:1].isdigit() and ". Order: " in ln]
        assert [int(ln.split(".")[0]) for ln in lines] == list(range(1, digest["n_lines"] + 1))
        assert digest["body"].endswith("Message generation time: 30.12.2026 23:40:00 (GMT+10)")
    big = {(r["group_id"], r["user_id"]): r["body"] for r in user_digests_capped(d, DEFAULT_SETTINGS, RUN_TIME, 1000).collect()}
    assert big == {k: v["body"] for k, v in full.items()}


def test_payload_fields(spark, data_dir):
    rows = jobs.message_payload(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for r in rows:
        p = json.loads(r["payload"])
        assert p["senderName"] == "System" and p["priority"] == 2
        assert set(p["content"]) == {"subject", "body"}
        assert len(p["toRecipients"]) == 1 and p["toRecipients"][0]["type"] == 0
        assert len(p["toRecipients"][0]["address"]) == 32
        assert all(c["type"] == 0 for c in p["ccRecipients"])


def test_delivery_dry_run(spark, data_dir, state_root):
    out = jobs.message_delivery(spark, f"{data_dir}/sf0.01", state_root=state_root).collect()
    assert out and all(r["accepted"] and r["reply"] == "dry-run" and r["attempt"] == 1 for r in out)
    assert len({r["message_id"] for r in out}) == len(out)
