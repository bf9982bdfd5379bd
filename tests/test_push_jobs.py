"""Push jobs against plain-Python grouping of the checked records."""

from __future__ import annotations

import os

from blobtide.plans import push, reports
from blobtide.plans.store import open_store
from blobtide.session import Tables
from blobtide.sources import pushes as P
from tests.conftest import data_root


def checked(spark, base):
    t = Tables(spark, base)
    return P.checked(t.blob_pushes, t.chain_params).collect()


def test_dedupe_survivor(spark):
    base = os.path.join(data_root(), "sf0.01")
    best = {}
    for r in checked(spark, base):
        if r["error"] is not None:
            continue
        key = (r["epoch"], r["slot"], r["blob_index"], r["commitment"])
        order = (r["slot"], r["blob_index"], r["meta_cid"], r["push_id"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r["push_id"], r["meta_cid"])
    want = {k + (v[1], v[2]) for k, v in best.items()}
    got = {(r["epoch"], r["slot"], r["blob_index"], r["commitment"], r["push_id"], r["meta_cid"]) for r in push.dedupe_blobs(spark, base).collect()}
    assert got == want


def test_receipts_by_epoch(spark):
    base = os.path.join(data_root(), "sf0.01")
    cataloged = {r["epoch"] for r in Tables(spark, base).epoch_rows.collect()}
    rows = [r for r in checked(spark, base) if not r["malformed"] and r["epoch"] != 0]
    want = {}
    for e in {r["epoch"] for r in rows}:
        mine = [r for r in rows if r["epoch"] == e]
        acc = [r for r in mine if r["error"] is None]
        fin = [r["received_at"] for r in acc if r["finalize"]]
        first = min(fin) if fin else None
        late = sum(1 for r in acc if first is not None and r["received_at"] > first)
        want[e] = (len(acc), len(mine) - len(acc), len({(r["slot"], r["blob_index"], r["commitment"]) for r in acc}),
                   bool(fin), first, late, e in cataloged)
    got = {r["epoch"]: tuple(r)[1:] for r in push.push_receipts_by_epoch(spark, base).collect()}
    assert got == want


def test_receipts_read_each_body_once(spark, small_dir):
    receipts = push.push_receipts_by_epoch(spark, small_dir)
    assert "from_json(" not in receipts._jdf.queryExecution().optimizedPlan().toString()


def test_commitment_key_upsert_keeps_commitments_unique(spark):
    base = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, base)
    store = open_store(spark, base, "test-commitment-key")
    push.upsert_pushed_blobs(store, P.checked(t.blob_pushes, t.chain_params), t.chain_params, key="commitment")
    rows = store.read("blob_rows")
    assert rows.count() == rows.select("commitment").distinct().count()


def test_health_offenders_match_audits(spark):
    base = os.path.join(data_root(), "sf0.01")
    health = {r["check"]: r for r in reports.health_check(spark, base).collect()}
    pairs = {
        "blob_count_mismatch": reports.blob_count_mismatches,
        "size_mismatch": reports.size_mismatches,
        "orphan_blobs": reports.orphan_blobs,
        "network_mismatch": reports.network_mismatches,
        "meta_cid": reports.meta_cid_audit,
        "epoch_root": reports.epoch_root_audit,
    }
    for check, query in pairs.items():
        epochs = sorted({r["epoch"] for r in query(spark, base).collect()})
        h = health[check]
        assert h["offender_epochs"] == len(epochs), check
        assert list(h["samples"]) == epochs[:10], check
        assert h["status"] == ("PASS" if not epochs else h["status"])
    statuses = [r["status"] for c, r in health.items() if c != "overall" and r["status"] != "SKIP"]
    worst = "FAIL" if "FAIL" in statuses else "WARN" if "WARN" in statuses else "PASS"
    assert health["overall"]["status"] == worst


def test_offender_samples_agree_with_health(spark):
    base = os.path.join(data_root(), "sf0.01")
    health = {r["check"]: r for r in reports.health_check(spark, base).collect() if r["check"] != "overall"}
    samples = {r["check"]: r for r in reports.offender_samples(spark, base).collect()}
    assert set(samples) == {c for c, r in health.items() if r["offender_epochs"] > 0}
    for check, r in samples.items():
        assert list(r["samples"]) == list(health[check]["samples"])
        assert r["more"] == health[check]["more"]
        assert list(r["samples"]) == sorted(r["samples"]) and len(r["samples"]) <= 10
