"""Upkeep of page and root nodes: only what changed is built, and roots equal those of a full build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blobtide.plans import dag
from blobtide.plans.store import open_store

SIZE = 1000


@pytest.fixture
def store(spark):
    store = open_store(spark, None, "test-roots")
    # Made-up identifiers: well-formed text from a hash of the epoch.
    letters = F.translate(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 51), "0189", "ghij")
    epochs = spark.range(0, 4500, 50).select(
        F.lit("net").alias("network"), F.col("id").alias("epoch"), F.col("id").alias("size_bytes"),
        F.concat(F.lit("bafyrei"), letters, F.lit("a")).alias("cid"),
    )
    store.replace("epoch_rows", epochs)
    return store


def refreshed(store) -> dict:
    networks = store.spark.createDataFrame([("net",), ("empty",)], "network string")
    got = {r["network"]: r.asDict() for r in dag.root_refresh_into(store, networks, SIZE).collect()}
    _, full = dag.network_root_nodes(store.read("epoch_rows"), networks, SIZE)
    for row in full.collect():
        assert {k: row[k] for k in got[row["network"]]} == got[row["network"]]
    return got


def to_build(store) -> list[int]:
    _, changed = dag.kept_and_changed_pages(store, store.read("epoch_rows"), SIZE)
    return sorted(r["page_start"] for r in changed.collect())


def test_only_changed_pages_are_built(store):
    assert to_build(store) == [0, 1000, 2000, 3000, 4000]
    first = refreshed(store)
    assert first["net"]["page_count"] == 5 and first["empty"]["page_count"] == 0
    assert to_build(store) == [] and refreshed(store) == first
    epochs = store.read("epoch_rows")
    grown = F.when(F.col("epoch") == 2050, 7).otherwise(F.col("size_bytes")).alias("size_bytes")
    store.replace("epoch_rows", epochs.where("epoch < 4000").select("network", "epoch", grown, "cid"))
    assert to_build(store) == [2000]
    assert refreshed(store)["net"]["page_count"] == 4 and store.read("root_pages").count() == 4


def test_pages_whose_blocks_are_gone_are_built_again(store):
    first = refreshed(store)
    lost = store.read("root_pages").where("page_start = 1000").first()["cid"]
    store.supersede("dag_blocks", store.read("dag_blocks").where(F.col("cid") != lost))
    assert to_build(store) == [1000]
    assert refreshed(store) == first and store.read("dag_blocks").where(F.col("cid") == lost).count() == 1
