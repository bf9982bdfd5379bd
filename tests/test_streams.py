"""Streaming jobs: a restarted stream ends with the same result as one run."""

from __future__ import annotations

import os

from blobtide.plans.store import open_store
from blobtide.sources import pushes as P
from blobtide.streaming import live, push
from tests.conftest import data_root


def test_push_stream_receipts_and_restart(spark):
    base = os.path.join(data_root(), "sf0.001")
    store = open_store(spark, base, "test-push-stream")
    params = store.read("chain_params")
    path = os.path.join(base, "blob_pushes.parquet")
    push.run_push_stream(spark, store, path, params).awaitTermination()
    first = sorted(tuple(r) for r in store.read("receipts").select(*push.RECEIPT_COLUMNS).collect())
    push.run_push_stream(spark, store, path, params).awaitTermination()
    second = sorted(tuple(r) for r in store.read("receipts").select(*push.RECEIPT_COLUMNS).collect())
    assert first == second
    accepted = P.checked(store.read("blob_pushes"), params).where("error is null")
    assert len(first) == accepted.count()
    assert {r[0] for r in first} == {r["push_id"] for r in accepted.select("push_id").collect()}


def test_live_stream_restart_keeps_outcomes(spark):
    base = os.path.join(data_root(), "sf0.001")
    store = open_store(spark, base, "test-live-stream")
    params = store.read("chain_params")
    tables = [store.read(n) for n in ("sidecar_responses", "beacon_blocks", "exec_blocks")]
    path = os.path.join(base, "finality_polls.parquet")
    live.run_live_stream(spark, store, path, params, *tables).awaitTermination()
    first = sorted(tuple(r) for r in live.live_outcomes(store).collect())
    cursors = sorted(tuple(r) for r in store.read("progress_cursors").collect())
    live.run_live_stream(spark, store, path, params, *tables).awaitTermination()
    assert sorted(tuple(r) for r in live.live_outcomes(store).collect()) == first
    assert sorted(tuple(r) for r in store.read("progress_cursors").collect()) == cursors
