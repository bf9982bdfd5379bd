"""Broken input and interrupted jobs: what fails stays out of the catalog, what is retried ends the same."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from blobtide.plans import ingest, maintain
from blobtide.plans.store import open_store
from blobtide.session import Tables
from blobtide.sources import landed
from blobtide.streaming import push
from tests.conftest import data_root

KEYS = ["network", "epoch"]


def test_a_cursor_stops_before_the_first_hole(spark):
    epochs = spark.createDataFrame([("a", e) for e in (3, 5, 6, 7, 9)] + [("b", 3)], "network string, epoch long")
    starts = spark.createDataFrame([("a", 5), ("b", 2), ("c", 1)], "network string, next long")
    assert [tuple(r) for r in ingest.before_first_hole(epochs, starts).collect()] == [("a", 7)]


def test_broken_epochs_fail_and_stay_uncataloged(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    ok = landed.epoch_fetch_status(t.sidecar_responses, t.chain_params).where("status = 'ok' and blob_count > 0")
    stored, fetched, fine = ok.orderBy(*KEYS).select(*KEYS).limit(3).collect()
    store = open_store(spark, t.base, "test-broken")
    store.replace("epoch_rows", t.epoch_rows.limit(0))
    # Deliberately corrupted for the test: a stored metadata CID, and commitments that are not hex.
    row = t.blob_rows.limit(1).withColumns(
        {"network": F.lit(stored["network"]), "epoch": F.lit(stored["epoch"]), "meta_cid": F.lit("broken")}
    )
    store.replace("blob_rows", row)
    hit = (F.col("network") == fetched["network"]) & (F.col("epoch") == fetched["epoch"])
    bad = F.regexp_replace("body", r'("kzg_commitment"\s*:\s*"0x)..', "$1zz")
    responses = landed.with_epoch(t.sidecar_responses, t.chain_params).withColumn("body", F.when(hit, bad).otherwise(F.col("body")))
    requested = spark.createDataFrame([stored, fetched, fine], "network string, epoch long")
    out = ingest.index_landed_epochs_into(
        store, responses.select(*t.sidecar_responses.columns), t.beacon_blocks, t.exec_blocks, t.chain_params, requested
    )
    got = {(r["network"], r["epoch"]): r["outcome"] for r in out.collect()}
    assert got == {tuple(stored): "failed", tuple(fetched): "failed", tuple(fine): "indexed"}
    assert [tuple(r) for r in store.read("epoch_rows").select(*KEYS).collect()] == [tuple(fine)]


def test_healing_leaves_no_difference(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    store = open_store(spark, t.base, "test-heal")
    out = maintain.refetch_and_heal_into(store, t.sidecar_responses, t.chain_params)
    assert out.where("outcome = 'healed'").count() > 0
    blobs = store.read("blob_rows")
    fresh = maintain.fresh_blobs(t.sidecar_responses, t.chain_params, blobs, blobs.select(*KEYS).distinct()).blobs
    assert fresh.groupBy(*KEYS, "commitment").count().where("count > 1").count() > 0
    assert maintain.diff_reasons(fresh, blobs).count() == 0
    rows = blobs.count()
    again = maintain.refetch_and_heal_into(store, t.sidecar_responses, t.chain_params)
    assert again.where("outcome = 'healed'").count() == 0 and store.read("blob_rows").count() == rows


def test_an_interrupted_push_batch_replays_to_the_same_receipts(spark, monkeypatch):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))

    def receipts(store):
        return sorted(tuple(r) for r in store.read("receipts").select(*push.RECEIPT_COLUMNS).collect())

    clean, broken = (open_store(spark, t.base, f"test-{n}") for n in ("clean", "broken"))
    push.process_batch(clean, t.chain_params, "mainnet", t.blob_pushes, 0)
    append = broken.append

    def stop_at_receipts(name, df):
        if name == "receipts":
            raise RuntimeError("stopped")
        append(name, df)

    monkeypatch.setattr(broken, "append", stop_at_receipts)
    with pytest.raises(RuntimeError, match="stopped"):
        push.process_batch(broken, t.chain_params, "mainnet", t.blob_pushes, 0)
    monkeypatch.undo()
    push.process_batch(broken, t.chain_params, "mainnet", t.blob_pushes, 0)
    assert receipts(broken) == receipts(clean)
    assert any(r[-1] for r in receipts(clean))
