"""Streaming ingestion of pushed blob records.

The stream reads pushed records (push_id, received_at, body) as files land
and processes each micro-batch with one batch function:

1. parse, validate and content-address every record where it is read;
   rejected records go to the quarantine table with their reason;
2. store payload and metadata blocks (idempotent by CID);
3. merge the accepted records into the blob catalog;
4. for every record flagged ``finalize``, build the epoch node as the
   catalog stood right after that record, write the epoch row of each
   epoch's latest flag and its blocks, raise the live cursor and refresh
   the network roots;
5. append one receipt per accepted record.

All state lives in the store's tables and the stream's checkpoint, so a
restarted stream resumes where it stopped.  Receipts are written last, and
records that have one are skipped.  The flagged epochs' catalog rows from before
a micro-batch are kept under its number, so a replay builds the same nodes
wherever the first attempt stopped.  Late records are
never dropped: a record for an already finalized epoch is stored and
cataloged and changes the epoch node at its next flag.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.operators import merge, nodes
from blobtide.plans import dag
from blobtide.plans.ingest import REPLACED, epoch_catalog_rows, move_cursor, upsert_blob_rows, upsert_epoch_rows
from blobtide.plans.push import OCCURRENCE_KEY, push_blob_rows
from blobtide.plans.store import Store, open_store
from blobtide.sources import pushes as P
from blobtide.streaming.files import file_stream

RECEIPT_COLUMNS = ["push_id", "data_cid", "meta_cid", "commitment", "epoch", "finalized", "epoch_cid"]
KEYS = ["network", "epoch"]


def checked_with_blocks(batch: DataFrame, params: DataFrame, network: str) -> DataFrame:
    """Checked records with the payload bytes and metadata node bytes kept."""
    rows = P.for_network(P.fields(batch), params, network)
    checked = P.with_checks(rows, keep_payload=True).drop("slots_per_epoch", "data_cid_hex", "data")
    return nodes.with_metadata_node(checked).withColumn("meta_cid", F.when(F.col("error").isNull(), F.col("meta_cid")))


def blocks_of(records: DataFrame) -> DataFrame:
    """Payload and metadata blocks of accepted records."""
    acc = records.where(F.col("error").isNull())
    raw = acc.select(
        F.col("data_cid").alias("cid"), F.lit("raw").alias("codec"),
        F.octet_length("payload").cast("long").alias("size_bytes"), F.col("payload").alias("data"),
        F.array().cast("array<string>").alias("children"),
    )
    meta = acc.select(
        F.col("meta_cid").alias("cid"), F.lit("dag-cbor").alias("codec"),
        F.col("meta_size").cast("long").alias("size_bytes"), F.unhex("meta_hex").alias("data"),
        F.array("data_cid").alias("children"),
    )
    return raw.unionByName(meta)


def epoch_versions(store_rows: DataFrame, accepted: DataFrame, flags: DataFrame) -> DataFrame:
    """Blob rows of each flagged epoch as they stand right after each flag.

    ``flags``: (network, epoch, flag_id, flag_at) of finalize records.  A
    version holds the catalog rows from before this batch plus the batch's
    accepted records up to and including the flag, which take effect one by
    one in (received_at, push_id) order: the last one of an occurrence counts.
    A version with a malformed metadata CID has no node and is left out.
    Versions are built per epoch, whose size the chain bounds.
    """
    upto = accepted.join(flags, KEYS).where(
        (F.col("received_at") < F.col("flag_at"))
        | ((F.col("received_at") == F.col("flag_at")) & (F.col("push_id") <= F.col("flag_id")))
    )
    survivors = merge.last_per_key(upto, [*OCCURRENCE_KEY, "flag_id"], ["received_at", "push_id"])
    cols = ["slot", "blob_index", "commitment", "versioned_hash", "meta_cid", "size_bytes"]
    before = store_rows.join(flags.select(*KEYS, "flag_id"), KEYS).select(*KEYS, "flag_id", *cols)
    merged = merge.merge_rows(
        before, survivors.select(*KEYS, "flag_id", *cols),
        [*OCCURRENCE_KEY, "flag_id"], ["versioned_hash", "meta_cid", "size_bytes"], [*KEYS, "flag_id", *cols],
    )
    broken = merged.where(~F.coalesce(cidf.is_cid_text(F.col("meta_cid")), F.lit(False)))
    return merged.join(broken.select(*KEYS, "flag_id").distinct(), [*KEYS, "flag_id"], "left_anti")


def process_batch(
    store: Store, params: DataFrame, network: str, batch: DataFrame, batch_id: int, threshold: int = nodes.DEFAULT_THRESHOLD
) -> None:
    """Index one micro-batch of pushed records into the store."""
    # Bodies are parsed, validated and hashed once per batch; the checked rows
    # (payload bytes included, hex text dropped) are written as a table.  The
    # record path reads its narrow columns alone, the block writes the rest.
    full = store.staged("pushes", checked_with_blocks(batch, params, network))
    records = new_records(store, full.drop("payload", "meta_hex", "meta_cid_hex")).checkpoint()
    store.append("quarantine", records.where(F.col("error").isNotNull()).select("push_id", "received_at", "error"))
    accepted = records.where(F.col("error").isNull())
    if accepted.isEmpty():
        return
    # Blocks are idempotent by CID, so copies and replays need no filtering
    # here.
    dag.store_new_blocks(store, blocks_of(full))

    flags = accepted.where("finalize").select(
        *KEYS, F.col("push_id").alias("flag_id"), F.col("received_at").alias("flag_at")
    ).checkpoint()
    before = store.written_once(
        f"push-{batch_id}", store.read("blob_rows").join(flags.select(*KEYS).distinct(), KEYS, "left_semi")
    )
    survivors = merge.last_per_key(accepted, OCCURRENCE_KEY, ["received_at", "push_id"])
    upsert_blob_rows(
        store, push_blob_rows(survivors, params).checkpoint(), OCCURRENCE_KEY, [*REPLACED, "size_bytes"]
    )

    versions = epoch_versions(before, accepted, flags)
    built, shards = nodes.epoch_nodes_from_occurrences(versions, params, threshold, ["flag_id"])
    built = built.checkpoint()
    if not flags.isEmpty():
        latest = merge.last_per_key(flags, KEYS, ["flag_at", "flag_id"]).select(*KEYS, "flag_id")
        final = built.join(latest, [*KEYS, "flag_id"], "left_semi")
        blocks = dag.block_rows(final, "node_hex", "cid", "children").unionByName(
            dag.block_rows(shards.join(latest, [*KEYS, "flag_id"], "left_semi"), "shard_hex", "shard_cid", "children")
        )
        dag.store_new_blocks(store, blocks)
        upsert_epoch_rows(store, epoch_catalog_rows(final.select(*KEYS, "cid", "blob_count", "size_bytes"), params).checkpoint())
        move_cursor(store, "live", final.groupBy("network").agg(F.max("epoch").alias("value")))
        dag.root_refresh_into(store, params)

    receipts = accepted.join(
        built.select(F.col("flag_id").alias("push_id"), F.col("cid").alias("epoch_cid")), "push_id", "left"
    ).select(
        "push_id", "data_cid", "meta_cid", "commitment", "epoch",
        F.col("finalize").alias("finalized"), "epoch_cid",
    )
    store.append("receipts", receipts)


def new_records(store: Store, records: DataFrame) -> DataFrame:
    """Drop copies within the batch and records already receipted or quarantined.

    Runs on the narrow columns (no payload), so the copy removal is a small
    shuffle.
    """
    one = merge.one_per_key(records, ["push_id"], ["received_at"])
    for name in ("receipts", "quarantine"):
        if store.has(name):
            one = one.join(store.read(name).select("push_id"), "push_id", "left_anti")
    return one


def run_push_stream(
    spark: SparkSession,
    store: Store,
    pushes_path: str,
    params: DataFrame,
    network: str = "mainnet",
    files_per_batch: int | None = None,
):
    """Start the stream over a landing folder (or file) of pushed records; returns the query."""
    source = file_stream(spark, pushes_path, files_per_batch)
    checkpoint = os.path.join(store.folder, "_checkpoints", "push")
    return (
        source.writeStream.foreachBatch(lambda df, batch_id: process_batch(store, params, network, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def push_ingest_stream(spark: SparkSession, base: str, network: str = "mainnet") -> DataFrame:
    """Stream every pushed record of ``base`` into a fresh store; return the receipts."""
    store = open_store(spark, base, "push-stream")
    params = store.read("chain_params")
    run_push_stream(spark, store, os.path.join(base, "blob_pushes.parquet"), params, network).awaitTermination()
    if not store.has("receipts"):
        return spark.createDataFrame([], "push_id bigint, data_cid string, meta_cid string, commitment string, epoch bigint, finalized boolean, epoch_cid string")
    return store.read("receipts").select(*RECEIPT_COLUMNS)
