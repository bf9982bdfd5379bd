"""Payloads are stored without being sorted."""

from __future__ import annotations

import pytest

from blobtide.operators import merge
from blobtide.plans import dag, ingest
from blobtide.plans.store import Store, open_store
from blobtide.session import Tables, prepare

BLOCKS = "cid string, codec string, size_bytes long, data binary, children array<string>"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payloads_of_epochs_are_distinct_and_unsorted(spark, small_dir):
    t = Tables(spark, small_dir)
    payloads = ingest.index_epochs(t.sidecar_responses, t.chain_params).payloads
    assert "Sort" not in plan(payloads)
    assert 0 < payloads.count() == payloads.select("cid").distinct().count()


def test_tasks_after_a_shuffle_are_small(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    assert prepare(session).conf.get(key) == "4MB"
    session.conf.set(key, "16MB")
    assert prepare(session).conf.get(key) == "16MB"


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_new_blocks_are_stored_once_and_unsorted(spark, monkeypatch, broadcast):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", broadcast)
    staged, plans = Store.staged, []

    def noted(self, name, df):
        if "data" in df.columns:
            plans.append(plan(df))
        return staged(self, name, df)

    monkeypatch.setattr(Store, "staged", noted)
    store = open_store(spark, None, "payloads")
    # Made-up blocks: "a" comes three times, and "b" is stored before.
    first = [("b", "raw", 1, bytearray(b"b"), [])]
    more = [("a", "raw", 1, bytearray(b"a"), ["x", "y"])] * 3 + first + [("c", "raw", 1, bytearray(b"c"), [])]
    dag.store_new_blocks(store, spark.createDataFrame(first, BLOCKS))
    report = dag.store_new_blocks(store, spark.createDataFrame(more, BLOCKS).repartition(3))
    assert sorted(map(tuple, report.collect())) == [("a", True), ("b", False), ("c", True)]
    assert sorted((r["cid"], bytes(r["data"])) for r in store.read("dag_blocks").collect()) == [("a", b"a"), ("b", b"b"), ("c", b"c")]
    assert sorted(map(tuple, store.read("links").collect())) == [("a", 0, "x"), ("a", 1, "y")]
    assert plans and not any("Sort" in p for p in plans)
