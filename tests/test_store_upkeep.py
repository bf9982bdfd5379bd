"""Garbage collection, catalog restore, archive import and padding removal against brute-force versions."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F
from blobtide.functions.decode import read_node
from blobtide.operators import nodes
from blobtide.plans import dag, garbage, padding, restore
from blobtide.plans.store import open_store
from tests.conftest import data_root
from tests.test_graph import cid_text, load

ZEROS = "bafkreihdwdcefgh4dqkjv67uzcmw7ojee6xedzdetojuzjevtenxquvyku"


@pytest.fixture(scope="module")
def base() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def blocks(spark, base) -> dict:
    return load(spark, base)[0]


def test_a_stopped_collection_changes_nothing(spark, base, blocks, monkeypatch):
    store = open_store(spark, base, "test-stop")
    monkeypatch.setattr(store, "_version", lambda name: 1 / 0 if name == "dag_blocks" and stopped else 0)
    stopped = False
    pins = spark.createDataFrame([], "cid string")
    fate = garbage.with_removal(pins, store.read("dag_blocks")).where("removed").count()
    assert fate == len(blocks)
    stopped = True
    with pytest.raises(ZeroDivisionError):
        store.supersede("dag_blocks", spark.createDataFrame([], "cid string"))
    monkeypatch.undo()
    assert store.read("dag_blocks").count() == len(blocks)


@pytest.mark.parametrize("threshold", [nodes.DEFAULT_THRESHOLD, 3])
def test_restored_epochs_build_the_same_cid(spark, threshold):
    """Blobs of two epochs, with a repeated payload, through nodes and back; made up for the test."""
    blob = lambda i, epoch: ("a", epoch, epoch * 32 + i // 2, i % 2, f"0x{i % 4:04x}", f"0x01{i % 4:04x}", f"0xt{i}", 7 + i, "0xb", 9, cid_text("01551220" + f"{i % 4:064x}"))
    schema = (
        "network string, epoch long, slot long, blob_index int, commitment string, versioned_hash string, "
        "tx_hash string, block_number long, block_hash string, size_bytes long, data_cid string"
    )
    rows = spark.createDataFrame([blob(i, 5) for i in range(6)] + [blob(i, 9) for i in range(2)], schema)
    params = spark.createDataFrame([("a", 32, 12, None)], "network string, slots_per_epoch int, seconds_per_slot int, genesis_time timestamp")
    built = nodes.with_metadata_node(rows).checkpoint()
    epochs, shards = nodes.epoch_nodes_from_occurrences(built, params, threshold)
    empty = nodes.empty_epoch_nodes(spark.createDataFrame([("a", 11)], "network string, epoch long"), params)
    stored = dag.block_rows(built, "meta_hex", "meta_cid").unionByName(dag.block_rows(epochs, "node_hex", "cid"))
    stored = stored.unionByName(dag.block_rows(shards, "shard_hex", "shard_cid")).unionByName(dag.block_rows(empty, "node_hex", "cid"))
    stored = stored.drop("children").checkpoint()
    wanted = {r["epoch"]: r["cid"] for r in epochs.select("epoch", "cid").unionByName(empty.select("epoch", "cid")).collect()}
    pins = spark.createDataFrame([(cid,) for cid in wanted.values()], "cid string")

    store = open_store(spark, None, "test-restore")
    back = restore.restore_catalog_into(store, pins, stored, params)
    fields = [c for c in rows.columns if c in back.columns]
    assert sorted(back.select(*fields).collect()) == sorted(rows.select(*fields).collect())
    again, _ = nodes.epoch_nodes_from_occurrences(back, params, threshold, ["epoch_cid"])
    assert {r["epoch_cid"]: r["cid"] for r in again.collect()} == {wanted[e]: wanted[e] for e in (5, 9)}
    assert {(r["epoch"], r["cid"]) for r in store.read("epoch_rows").collect()} == set(wanted.items())
    assert store.read("missing_nodes").count() == 0

    gone = built.orderBy("epoch", "slot", "blob_index").first()["meta_cid"]
    less = restore.restored_catalog(pins, stored.where(F.col("cid") != gone), params)
    assert less.blobs.count() == rows.count() - 1
    assert [(r["cid"], r["kind"]) for r in less.missing.collect()] == [(gone, "metadata")]


def test_damaged_nodes_are_nothing():
    nothing = {"epoch": None, "entries": None, "metadata": None}
    assert all(read_node(data) == nothing for data in (None, b"", b"\xa1", b"\xa1\x61", b"\x65abc", b"\x01", b"\xff\xff", b"\x81" * 5000))


def test_padding_comes_back(spark):
    payloads = [b"", b"\0" * 9, b"ab\0\0", b"ab", b"\x10\0", b"\x01", b"\0\0c\0d\0", b"\xff" * 70 + b"\0" * 500]
    rows = [(f"cid{i}", "raw", data) for i, data in enumerate(payloads)] + [("node", "dag-cbor", b"x\0")]
    store = open_store(spark, None, "test-padding")
    mapping = padding.trim_padding_into(store, spark.createDataFrame(rows, "cid string, codec string, data binary"))
    got = {r["cid"]: r for r in mapping.collect()}
    assert set(got) == {f"cid{i}" for i in range(len(payloads))}
    for i, data in enumerate(payloads):
        useful = data.rstrip(b"\0")
        assert (got[f"cid{i}"]["size_bytes"], got[f"cid{i}"]["unpadded_size"]) == (len(data), len(useful))
        assert got[f"cid{i}"]["trimmed_cid"] == cid_text("01551220" + hashlib.sha256(useful).hexdigest())
    assert got["cid0"]["trimmed_cid"] == got["cid1"]["trimmed_cid"] == ZEROS
    kept = store.read("dag_blocks").withColumnRenamed("cid", "trimmed_cid").select("trimmed_cid", "data")
    assert kept.count() == len({data.rstrip(b"\0") for data in payloads})
    back = mapping.join(kept, "trimmed_cid").select("cid", padding.padded(F.col("data"), F.col("size_bytes")).alias("data"))
    assert {r["cid"]: bytes(r["data"]) for r in back.collect()} == {f"cid{i}": data for i, data in enumerate(payloads)}


def test_each_catalog_partition_is_one_file(spark):
    store = open_store(spark, os.path.join(data_root(), "sf0.01"), "buckets")
    store.replace_partitions("blob_rows", store.read("blob_rows").repartition(5).withColumn("size_bytes", F.lit(1).cast("long")))
    folders = glob.glob(f"{store._path('blob_rows')}/network=*/epoch_bucket=*")
    assert folders and all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in folders)


def test_first_upsert_writes_each_partition_once_and_keeps_the_others(spark, tmp_path, monkeypatch):
    rows = [("a", 1, 10), ("a", 1023, 20), ("a", 1024, 30), ("b", 1, 40), (None, 1, 50)]
    schema = "network string, epoch long, size_bytes long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "blob_rows.parquet"))
    store = open_store(spark, str(tmp_path), "first")
    # The whole seed is not written first, to be overwritten in part.
    monkeypatch.setattr(store, "_materialize", None)
    store.replace_partitions("blob_rows", spark.createDataFrame([("a", 1, 11), ("a", 5, 12), ("c", 1, 60)], schema))
    got = {(r["network"], r["epoch"], r["size_bytes"]) for r in store.read("blob_rows").collect()}
    assert got == {("a", 1, 11), ("a", 5, 12), ("c", 1, 60), *rows[2:]}
