"""Jobs that write: round trips, replays and repairs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blobtide.operators import audit, merge
from blobtide.plans import ingest, maintain, push
from blobtide.plans.store import open_store
from blobtide.session import Tables
from blobtide.sources import pushes as P
from tests.conftest import data_root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_blob_upsert_replay_changes_nothing(spark):
    base = folder("sf0.01")
    t = Tables(spark, base)
    store = open_store(spark, base, "test-upsert")
    records = P.checked(t.blob_pushes, t.chain_params)
    push.upsert_pushed_blobs(store, records, t.chain_params)
    first = rows(store.read("blob_rows").drop("created_at"))
    push.upsert_pushed_blobs(store, records, t.chain_params)
    assert rows(store.read("blob_rows").drop("created_at")) == first
    accepted = records.where("error is null").select("network", "epoch", "slot", "blob_index", "commitment").distinct()
    kept = store.read("blob_rows").select("network", "epoch", "slot", "blob_index", "commitment")
    assert accepted.join(kept, accepted.columns, "left_anti").count() == 0


def test_rollback_removes_rows_and_cursors(spark):
    base = folder("sf0.01")
    t = Tables(spark, base)
    n = t.epoch_rows.where("network = 'mainnet'").agg(F.min("epoch")).first()[0]
    result = maintain.rollback_catalog(spark, base, "mainnet", n)
    assert result.where((F.col("network") == "mainnet") & (F.col("epoch") > n)).count() == 0
    others = t.epoch_rows.where("network != 'mainnet'").count() + t.blob_rows.where("network != 'mainnet'").count()
    assert result.where("network != 'mainnet'").count() == others


def test_repair_clears_count_mismatches(spark):
    base = folder("sf0.01")
    store = open_store(spark, base, "test-repair")
    params = store.read("chain_params")
    out = maintain.repair_epochs_into(store, params, strict=False)
    repaired = out.where("outcome = 'repaired'").select("network", "epoch")
    left = audit.blob_count_mismatches(store.read("epoch_rows"), store.read("blob_rows"))
    assert left.join(repaired, ["network", "epoch"], "left_semi").count() == 0
    assert out.count() >= repaired.count()


def test_backfill_replay_skips_everything(spark):
    base = folder("sf0.001")
    t = Tables(spark, base)
    store = open_store(spark, base, "test-backfill")
    first = ingest.index_landed_epochs_into(store, t.sidecar_responses, t.beacon_blocks, t.exec_blocks, t.chain_params)
    done = {(r["network"], r["epoch"]) for r in first.where("outcome in ('indexed', 'rebuilt', 'skipped')").collect()}
    second = ingest.index_landed_epochs_into(store, t.sidecar_responses, t.beacon_blocks, t.exec_blocks, t.chain_params)
    again = {(r["network"], r["epoch"]): r["outcome"] for r in second.collect()}
    assert all(again[k] == "skipped" for k in done)
    blocks = store.read("dag_blocks")
    assert blocks.count() == blocks.select("cid").distinct().count()


def test_payload_rows_are_dealt_out_by_number(spark):
    """However well they compress, so that no task sorts a large share of them."""
    rows = spark.range(1000).withColumn("data", F.expr("repeat('0', 1000)"))
    dealt = merge.in_parts(rows, 1000, "id")
    assert dealt.rdd.getNumPartitions() == 5 and dealt.count() == 1000
    assert merge.in_parts(rows, 10**9, "id").rdd.getNumPartitions() == merge.MOST_PARTS


def test_payloads_keep_to_their_parts_however_many_shuffle_partitions_there_are(spark):
    table = spark.range(1000).withColumn("data", F.expr("repeat(cast(id as string), 10)"))
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", merge.MOST_PARTS + 11)
    try:
        joined = merge.join_in_parts(table, 1000, spark.range(0, 2000, 2), "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert rows(joined) == sorted(((i, str(i) * 10) for i in range(0, 1000, 2)), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert plan.count(", 5)") == 2 and f", {merge.MOST_PARTS + 11})" not in plan
