"""Landed sidecar responses against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import os
import re

import pytest

from blobtide.plans import ingest
from blobtide.sources import landed
from tests.conftest import data_root


def latest_per_slot(spark, base):
    rows = {r["request_id"]: r for r in spark.read.parquet(f"{base}/sidecar_responses.parquet").collect()}
    spe = {r["network"]: r["slots_per_epoch"] for r in spark.read.parquet(f"{base}/chain_params.parquet").collect()}
    latest = {}
    for r in rows.values():
        k = (r["network"], r["slot"])
        if k not in latest or (r["fetched_at"], r["request_id"]) > (latest[k]["fetched_at"], latest[k]["request_id"]):
            latest[k] = r
    return latest, spe


def parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc.get("data") if isinstance(doc, dict) else None


def index_of(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return 0


def hex_ok(text):
    h = text[2:] if text.startswith("0x") else text
    return re.fullmatch(r"[0-9a-fA-F]*", h) is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sidecar_scan_and_fetch_status(spark, folder):
    base = os.path.join(data_root(), folder)
    latest, spe = latest_per_slot(spark, base)
    epochs = {(n, s // spe[n]) for n, s in latest}
    want_rows, want_status = set(), {}
    for n, e in epochs:
        slots = [latest.get((n, s)) for s in range(e * spe[n], (e + 1) * spe[n])]
        missed = sum(1 for r in slots if r is not None and r["status"] == 404)
        if any(r is None for r in slots):
            want_status[(n, e)] = ("missing_slot", missed, 0)
            continue
        if any(r["status"] not in (200, 404) for r in slots):
            want_status[(n, e)] = ("error", missed, 0)
            continue
        sidecars, bad = [], False
        for r in slots:
            if r["status"] != 200:
                continue
            data = parse(r["body"])
            if data is None:
                bad = True
                continue
            for sc in data:
                c = sc.get("kzg_commitment") or ""
                c_hex = c[2:] if c.startswith("0x") else c
                if not hex_ok(sc.get("blob") or "") or len(c_hex) % 2 == 1:
                    bad = True
                sidecars.append((n, e, r["slot"], index_of(sc.get("index")), sc.get("kzg_commitment"), sc.get("block_root"), sc.get("blob")))
        want_status[(n, e)] = ("bad_payload" if bad else "ok", missed, 0 if bad else len(sidecars))
        want_rows |= set(sidecars)
    got_status = {(r["network"], r["epoch"]): (r["status"], r["missed_slots"], r["blob_count"]) for r in ingest.epoch_fetch_status(spark, base).collect()}
    assert got_status == want_status
    got_rows = ingest.sidecar_scan(spark, base).collect()
    assert len(got_rows) == len({(r[0], r[2], r[3], r[4]) for r in got_rows})
    assert {tuple(r) for r in got_rows} == want_rows


def test_payload_reuse_counts(spark):
    from collections import Counter

    base = os.path.join(data_root(), "sf0.01")
    rows = ingest.content_address(spark, base).collect()
    got = {r["network"]: r for r in ingest.payload_reuse(spark, base).collect()}
    for net in {r["network"] for r in rows}:
        mine = [r for r in rows if r["network"] == net]
        counts = Counter(r["data_cid"] for r in mine)
        size = {r["data_cid"]: r["size_bytes"] for r in mine}
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        g = got[net]
        assert (g["sidecars"], g["distinct_payloads"]) == (len(mine), len(counts))
        assert g["total_bytes"] == sum(r["size_bytes"] for r in mine)
        assert g["stored_bytes"] == sum(size.values())
        assert g["saved_bytes"] == g["total_bytes"] - g["stored_bytes"]
        assert (g["hottest_cid"], g["hottest_count"]) == top


def test_landed_epoch_roots_agree_with_backfill(spark):
    from blobtide.plans.store import open_store
    from blobtide.session import Tables

    base = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, base)
    store = open_store(spark, base, "test-roots")
    empty = spark.createDataFrame([], t.epoch_rows.schema)
    store.replace("epoch_rows", empty)
    store.replace("blob_rows", spark.createDataFrame([], t.blob_rows.schema))
    result = ingest.index_landed_epochs_into(store, t.sidecar_responses, t.beacon_blocks, t.exec_blocks, t.chain_params)
    indexed = {(r["network"], r["epoch"]): r["cid"] for r in result.where("outcome = 'indexed'").collect()}
    roots = {(r["network"], r["epoch"]): r["cid"] for r in ingest.landed_epoch_roots(spark, base).collect()}
    assert roots == indexed


def test_normalize_and_content_address_match_hashlib(spark):
    import base64
    import hashlib

    def decode(text):
        h = text[2:] if text.startswith("0x") else text
        if len(h) % 2:
            h = "0" + h
        try:
            return bytes.fromhex(h)
        except ValueError:
            return None

    def cid(data):
        raw = bytes.fromhex("01551220") + hashlib.sha256(data).digest()
        return "b" + base64.b32encode(raw).decode().lower().rstrip("=")

    base = os.path.join(data_root(), "sf0.01")
    scanned = {(r["network"], r["slot"], r["blob_index"], r["commitment"]): r for r in ingest.sidecar_scan(spark, base).collect()}
    normalized = {(r["network"], r["slot"], r["blob_index"], r["commitment"]): r for r in ingest.sidecar_normalize(spark, base).collect()}
    addressed = {(r["network"], r["slot"], r["blob_index"], r["commitment"]): r for r in ingest.content_address(spark, base).collect()}
    assert normalized.keys() == scanned.keys()
    for key, s in scanned.items():
        data, c = decode(s["blob_hex"]), decode(s["commitment"])
        n = normalized[key]
        assert (bytes(n["data"]) if n["data"] is not None else None) == data
        vh = None if c is None else "0x01" + hashlib.sha256(c).hexdigest()[2:]
        assert n["versioned_hash"] == vh
        assert n["valid"] == (data is not None and c is not None)
        if n["valid"]:
            assert addressed[key]["data_cid"] == cid(data)
            assert addressed[key]["size_bytes"] == len(data)
        else:
            assert key not in addressed


def test_payloads_stay_where_they_are_read(spark):
    """Finding the sidecars that count shuffles no bodies, unless they are copies."""
    params = spark.createDataFrame([("made-up", 2)], "network string, slots_per_epoch int")
    body = '{"data": [{"index": "0", "blob": "0x00", "kzg_commitment": "0x01"}]}'
    rows = [(i, "made-up", s, status, body, i) for i, (s, status) in enumerate([(0, 200), (0, 200), (1, 404), (2, 200), (3, 500)])]
    schema = "request_id long, network string, slot long, status int, body string, fetched_at long"
    scanned = landed.sidecar_scan(spark.createDataFrame(rows, schema), params)
    assert [(r.request_id, r.slot) for r in scanned.collect()] == [(1, 0)]
    assert "hashpartitioning(request_id" not in scanned._jdf.queryExecution().executedPlan().toString()
    again = landed.sidecar_scan(spark.createDataFrame([*rows, rows[1]], schema), params)
    assert [(r.request_id, r.slot) for r in again.collect()] == [(1, 0)]
