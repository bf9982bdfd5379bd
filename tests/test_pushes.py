"""Pushed-record parsing and validation on hand-built records.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from blobtide.sources import pushes as P

BLOB = 131072
GOOD = {
    "commitment": "0x" + "ab" * 48,
    "versioned_hash": "0x01" + "cd" * 31,
    "data": "0x" + "00" * BLOB,
    "tx_hash": "0xt",
    "block_number": 7,
    "block_hash": "0xb",
    "slot": 64,
    "epoch": 2,
    "index": 0,
    "finalize": True,
}


def frame(spark, bodies):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, at, b) for i, b in enumerate(bodies)], "push_id bigint, received_at timestamp, body string"
    )


def params(spark):
    return spark.createDataFrame([("mainnet", 32)], "network string, slots_per_epoch int")


def test_scan_takes_zero_values_for_absent_fields(spark):
    rec = dict(GOOD)
    for k in ("commitment", "tx_hash", "block_number", "finalize"):
        rec.pop(k)
    rows = P.scan(frame(spark, [json.dumps(rec), '{"commitment": "0x1', "[1, 2]"])).orderBy("push_id").collect()
    assert (rows[0]["malformed"], rows[0]["commitment"], rows[0]["tx_hash"], rows[0]["block_number"], rows[0]["finalize"]) == (False, "", "", 0, False)
    assert rows[0]["slot"] == 64 and rows[0]["blob_index"] == 0
    assert rows[1]["malformed"] and rows[1]["commitment"] == "" and rows[1]["epoch"] == 0
    assert rows[2]["malformed"]


def test_first_failing_rule_wins(spark):
    def variant(**changes):
        rec = dict(GOOD)
        rec.update(changes)
        return json.dumps(rec)

    bodies = [
        variant(),
        "{truncated",
        variant(commitment="", versioned_hash=""),
        variant(versioned_hash=""),
        variant(data=""),
        variant(data="0x123"),
        variant(data="0xzz"),
        variant(data="00" * 10),
        variant(slot=0, epoch=0),
        variant(index=-1),
        variant(data="AB" * BLOB, epoch=5),
    ]
    got = [r["error"] for r in P.checked(frame(spark, bodies), params(spark)).orderBy("push_id").collect()]
    assert got == [
        None, "malformed", "commitment_required", "versioned_hash_required", "data_required",
        "invalid_hex", "invalid_hex", "wrong_size", "epoch_or_slot_required", "negative_index", None,
    ]


def test_warnings_never_reject(spark):
    bodies = [json.dumps(dict(GOOD, epoch=9))]
    row = P.checked(frame(spark, bodies), params(spark)).first()
    assert row["error"] is None and row["warn_epoch"] and row["warn_hash"]


def test_copies_count_once(spark):
    at = dt.datetime(2025, 1, 1)
    body = json.dumps(GOOD)
    df = spark.createDataFrame([(1, at, body), (1, at, body), (2, at, body)], "push_id bigint, received_at timestamp, body string")
    assert P.checked(df, params(spark)).count() == 2
    assert P.checked(df, params(spark)).where(F.col("data_cid").isNull()).count() == 0


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_body_is_read_once(spark):
    assert plan_of(P.checked(frame(spark, [json.dumps(GOOD)]), params(spark))).count("from_json(") == 1


def test_payloads_do_not_pass_the_json_reader(spark):
    hexed = "aB" * BLOB
    good = json.dumps(dict(GOOD, data="0x" + hexed))
    # Made-up bodies whose payload text stands in unusual places, or next to the mark.
    bodies = {
        good: "0x" + hexed,
        good.replace('"data": "0x', '"data"\t:\n"'): hexed,
        good[:-1] + ', "data": "0x12"}': "0x12",
        good[:-1] + ', "more": "' + P.MARK + '"}': "0x" + hexed,
        json.dumps({"tx_hash": {"data": hexed}, "data": "0x34"}): "0x34",
        '{"tx_hash": \'"data":"' + hexed + '"\'}': "",
        json.dumps({'a"data': hexed}): "",
        json.dumps(dict(GOOD, data=P.MARK)): P.MARK,
        good[:-1]: "",
    }
    rows = frame(spark, list(bodies))
    assert [r["data"] for r in P.parsed(rows).orderBy("push_id").collect()] == list(bodies.values())
    tx = [r["tx_hash"] for r in P.parsed(rows).orderBy("push_id").collect()]
    assert tx[4:6] == ['{"data":"' + hexed + '"}', '"data":"' + hexed + '"']
    errors = [r["error"] for r in P.checked(rows, params(spark)).orderBy("push_id").collect()]
    assert errors[:4] + errors[7:] == [None, None, "wrong_size", None, "invalid_hex", "malformed"]
    read = P.with_payload_apart(rows).orderBy("push_id").select(F.octet_length("body").alias("n")).collect()
    assert read[0]["n"] < 1000 and read[1]["n"] < 1000


def test_only_copied_records_are_shuffled(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, at, json.dumps(dict(GOOD, data="0x", slot=i))) for i in [*range(6), 3, 3, 5]] + [(None, at, "{}")] * 2
    copied = spark.createDataFrame(rows, "push_id bigint, received_at timestamp, body string")
    got = P.scan(copied)
    assert sorted((-1 if r.push_id is None else r.push_id, r.slot) for r in got.collect()) == [(-1, 0), *((i, i) for i in range(6))]
    assert "LeftAnti" in plan_of(got)
    assert "Aggregate" not in plan_of(P.scan(frame(spark, ["{}", "{}"])))
