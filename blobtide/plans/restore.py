"""Rebuilding a lost catalog from pins and stored blocks.

Everything a catalog row says is also in the nodes: an epoch node names its
network, epoch and blobs, and a metadata node all fields of one blob.  The
blocks that pins reach are decoded once; epochs, shards and metadata nodes are
then put together by joins on their CIDs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.functions.decode import decoded_node
from blobtide.plans import graph
from blobtide.plans.ingest import offset_time
from blobtide.plans.store import Store, open_store
from blobtide.session import Tables


@dataclass
class Restored:
    """``blobs``: a row per occurrence; ``epochs``: a row per epoch node; ``missing``: linked nodes that aren't stored."""

    blobs: DataFrame
    epochs: DataFrame
    missing: DataFrame


def restored_catalog(pins: DataFrame, blocks: DataFrame, params: DataFrame) -> Restored:
    """Catalog rows of every epoch node among ``pins`` (cid) and the blocks below them.

    Two pinned versions of one epoch both appear, told apart by epoch_cid.
    A blob counts if its metadata node is stored; its payload needn't be.
    """
    nodes = blocks.where("codec = 'dag-cbor'")
    kept = graph.reachable(pins, graph.block_edges(nodes))
    decoded = (
        nodes.join(kept, "cid", "left_semi")
        .select("cid", decoded_node("data").alias("node"))
        .select("cid", "node.*")
        .where("epoch is not null or entries is not null or metadata is not null")
        .checkpoint()
    )
    epochs = decoded.where("epoch is not null").select(F.col("cid").alias("epoch_cid"), "epoch.*")
    shards = epochs.select("epoch_cid", F.explode("shards").alias("cid"))
    stored_shards = shards.join(decoded.where("entries is not null").select("cid", "entries"), "cid")
    links = (
        epochs.select("epoch_cid", F.inline("entries"))
        .unionByName(stored_shards.select("epoch_cid", F.inline("entries")))
        .join(epochs.select("epoch_cid", "network", "epoch"), "epoch_cid")
    )
    metadata = decoded.where("metadata is not null").select(F.col("cid").alias("meta_cid"), "metadata.*")
    times = F.broadcast(params.select(F.col("network"), "slots_per_epoch", "seconds_per_slot", "genesis_time"))
    blobs = links.join(metadata, "meta_cid").join(times, "network", "left")
    wanted = shards.select("epoch_cid", "cid", F.lit("shard").alias("kind")).unionByName(
        links.select("epoch_cid", F.col("meta_cid").alias("cid"), F.lit("metadata").alias("kind"))
    )
    return Restored(
        blobs.select(
            "epoch_cid", "network", "epoch", "versioned_hash", "occurrence", "meta_cid", "data_cid", "slot",
            offset_time(F.col("genesis_time"), F.col("slot"), F.col("seconds_per_slot")).alias("slot_time"),
            "blob_index", "commitment", "tx_hash", "block_number", "block_hash", "size_bytes",
        ),
        epochs.join(times, "network", "left").select(
            "epoch", "network", "slot",
            offset_time(F.col("genesis_time"), F.col("slot"), F.col("seconds_per_slot")).alias("epoch_time"),
            F.col("epoch_cid").alias("cid"), F.lit("").alias("car_path"), "blob_count", "size_bytes",
            F.current_timestamp().alias("created_at"),
        ),
        wanted.distinct().join(blocks.select("cid"), "cid", "left_anti"),
    )


def restore_catalog_into(store: Store, pins: DataFrame, blocks: DataFrame, params: DataFrame) -> DataFrame:
    """Write the restored ``blob_rows`` and ``epoch_rows``, and the missing nodes as ``missing_nodes``; return the blob rows."""
    found = restored_catalog(pins, blocks, params)
    store.replace("blob_rows", found.blobs.withColumn("created_at", F.current_timestamp()))
    store.replace("epoch_rows", found.epochs)
    store.replace("missing_nodes", found.missing)
    return store.read("blob_rows").select(*found.blobs.columns)


def restore_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The blob catalog that the pinned roots and the block store still determine, written to a new store."""
    t = Tables(spark, base)
    pins = graph.pin_set(t.pin_listing).where("parseable").select("cid")
    return restore_catalog_into(open_store(spark, None, "restored"), pins, t.dag_blocks, t.chain_params)
