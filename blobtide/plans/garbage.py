"""Freeing the block store of blocks that no pin keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.plans import graph
from blobtide.plans.store import Store, open_store


def with_removal(pins: DataFrame, blocks: DataFrame) -> DataFrame:
    """(cid, codec, size_bytes, removed) of each block: it goes if no pinned CID is or reaches it."""
    kept = graph.reachable(pins, graph.block_edges(blocks)).withColumn("kept", F.lit(True))
    return blocks.select("cid", "codec", "size_bytes").join(kept, "cid", "left").select(
        "cid", "codec", "size_bytes", F.col("kept").isNull().alias("removed")
    )


def collect_garbage_into(store: Store, pins: DataFrame, dry_run: bool = False) -> DataFrame:
    """Drop what ``pins`` (cid) don't keep from the store's blocks and links; return all blocks with their fate.

    The catalog protects nothing.  The smaller store is written whole beside
    the old one, and one rename makes it current.  A stopped run has thus either
    changed nothing or all, and can be started again.  No other job may write
    blocks meanwhile.
    """
    blocks = store.read("dag_blocks")
    fate = store.staged("garbage", with_removal(pins, blocks))
    gone = fate.where("removed").select("cid")
    if dry_run or gone.isEmpty():
        return fate
    if store.has("links"):
        links = store.read("links")
        store.supersede("links", links.join(gone, links["parent"] == gone["cid"], "left_anti"))
    store.supersede("dag_blocks", blocks.join(gone, "cid", "left_anti"))
    return fate


def collect_garbage(spark: SparkSession, base: str, dry_run: bool = False) -> DataFrame:
    """Collect garbage in a new store that starts with the stored blocks; every CID of the pin listing is a recursive pin."""
    store = open_store(spark, base, "garbage")
    pins = graph.pin_set(spark.read.parquet(f"{base}/pin_listing.parquet")).where("parseable").select("cid")
    return collect_garbage_into(store, pins, dry_run)
