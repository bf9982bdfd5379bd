"""Enrichment and pinning against plain-Python readings of the landed tables."""

from __future__ import annotations

import json
import os
import re

from blobtide.plans import graph, ingest
from tests.conftest import data_root


def latest(rows, key, keep):
    best = {}
    for r in rows:
        if not keep(r):
            continue
        k = key(r)
        if k not in best or (r["fetched_at"], r["request_id"]) > (best[k]["fetched_at"], best[k]["request_id"]):
            best[k] = r
    return best


def tx_index(spark, base):
    rows = spark.read.parquet(f"{base}/exec_blocks.parquet").collect()

    def result(r):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            return None
        return doc.get("result") if isinstance(doc, dict) and isinstance(doc.get("result"), dict) else None

    best = latest(rows, lambda r: (r["network"], r["block_hash"]), lambda r: result(r) is not None)
    out = {}
    for (net, bh), r in best.items():
        for tx in result(r).get("transactions") or []:
            for vh in tx.get("blobVersionedHashes") or []:
                out[(net, bh, vh.lower())] = tx.get("hash")
    return out


def test_blob_tx_index(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = {(r["network"], r["block_hash"], r["versioned_hash"]): r["tx_hash"] for r in ingest.blob_tx_index(spark, base).collect()}
    assert got == tx_index(spark, base)


def test_tx_enrich_all_or_nothing(spark):
    base = os.path.join(data_root(), "sf0.01")
    payloads = {(r["network"], r["block_root"]): r for r in ingest.execution_payload_scan(spark, base).collect()}
    index = tx_index(spark, base)
    normalized = {(r["network"], r["slot"], r["blob_index"], r["commitment"]): r for r in ingest.sidecar_normalize(spark, base).collect()}
    got = ingest.tx_enrich(spark, base).collect()
    assert len(got) == len(normalized)
    for r in got:
        n = normalized[(r["network"], r["slot"], r["blob_index"], r["commitment"])]
        p = payloads.get((r["network"], n["block_hash"]))
        tx = None
        if p is not None and p["has_payload"] and n["versioned_hash"] is not None:
            tx = index.get((r["network"], p["block_hash"], n["versioned_hash"].lower()))
        if tx is not None:
            assert (r["enriched"], r["tx_hash"], r["block_number"], r["block_hash"]) == (True, tx, p["block_number"] or 0, p["block_hash"])
        else:
            assert (r["enriched"], r["tx_hash"], r["block_number"], r["block_hash"]) == (False, "", 0, n["block_hash"])


def test_pin_plan_states(spark):
    base = os.path.join(data_root(), "sf0.01")
    pins = {r["cid"] for r in graph.pin_scan(spark, base).collect() if r["parseable"]}
    complete = {r["root"]: r["complete"] for r in graph.dag_closure(spark, base).collect()}
    epochs = sorted(spark.read.parquet(f"{base}/epoch_rows.parquet").collect(), key=lambda e: (e["epoch"], e["network"]))
    for limit in (0, 1):
        want, taken = {}, 0
        for e in epochs:
            if not re.fullmatch(r"b[a-z2-7]{58}", e["cid"]):
                want[e["epoch"]] = "unparseable"
            elif e["cid"] in pins:
                want[e["epoch"]] = "pinned"
            elif limit and taken >= limit:
                want[e["epoch"]] = "deferred"
            else:
                taken += 1
                want[e["epoch"]] = "to_pin" if complete.get(e["cid"]) else "incomplete"
        got = {r["epoch"]: r["state"] for r in graph.pin_existing(spark, base, limit=limit, dry_run=True).collect()}
        assert got == want, limit
