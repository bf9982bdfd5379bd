"""Jobs over pushed blob records: scan, validate, deduplicate, upsert, finalize.

Pushed records carry no network; each job takes it as a parameter
(mainnet by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.operators import merge, nodes
from blobtide.plans import dag
from blobtide.plans.ingest import (
    BLOB_COLUMNS,
    blob_catalog_rows,
    epoch_catalog_rows,
    move_cursor,
    upsert_blob_rows,
    upsert_epoch_rows,
)
from blobtide.plans.store import Store, open_store
from blobtide.session import Tables
from blobtide.sources import pushes as P

KEYS = ["network", "epoch"]
OCCURRENCE_KEY = ["network", "epoch", "slot", "blob_index", "commitment"]
COMMITMENT_KEY = ["commitment"]


def blob_key(key: str) -> list[str]:
    if key == "occurrence":
        return OCCURRENCE_KEY
    if key == "commitment":
        return COMMITMENT_KEY
    raise ValueError("key must be 'occurrence' or 'commitment'")


def push_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of every distinct pushed record."""
    return P.scan(Tables(spark, base).blob_pushes)


def validated(spark: SparkSession, base: str, network: str = "mainnet") -> DataFrame:
    t = Tables(spark, base)
    return P.checked(t.blob_pushes, t.chain_params, network)


def quarantine(store: Store, records: DataFrame) -> None:
    """Append rejected records with their error to the quarantine table."""
    store.append(
        "quarantine",
        records.where(F.col("error").isNotNull()).select("push_id", "received_at", "error"),
    )


def push_validate(spark: SparkSession, base: str, network: str = "mainnet") -> DataFrame:
    """First failing rule per record (NULL when accepted) and the two warnings.

    Rejected records are written to the quarantine table of a fresh store.
    """
    records = validated(spark, base, network).select("push_id", "received_at", "error", "warn_epoch", "warn_hash")
    records = records.checkpoint()
    quarantine(open_store(spark, None, "push-validate"), records)
    return records.select("push_id", "error", "warn_epoch", "warn_hash")


def dedupe(records: DataFrame, key: list[str], latest_first: bool = False) -> DataFrame:
    """One accepted record per blob key with a fixed survivor.

    The survivor has the lowest (slot, blob_index, meta_cid); remaining ties
    go to the lowest push_id, or with ``latest_first`` to the latest
    received_at (then the highest push_id).  A ``min`` over a struct is
    aggregated map-side, so a key shared by many records (one hot payload
    under the commitment key) is reduced before the shuffle.
    """
    if latest_first:
        tail = [(-F.unix_micros("received_at")), (-F.col("push_id"))]
    else:
        tail = [F.col("push_id")]
    order = [F.col("slot"), F.col("blob_index"), F.col("meta_cid"), *tail]
    return merge.one_per_key(records, key, order)


def dedupe_blobs(spark: SparkSession, base: str, key: str = "occurrence", network: str = "mainnet") -> DataFrame:
    """Survivor per blob key among accepted pushed records."""
    acc = P.accepted(validated(spark, base, network))
    return dedupe(acc, blob_key(key)).select("commitment", "epoch", "slot", "blob_index", "push_id", "meta_cid")


def push_receipts_by_epoch(spark: SparkSession, base: str, network: str = "mainnet") -> DataFrame:
    """Per pushed epoch: accepted, rejected, distinct blobs, finalization and late records."""
    t = Tables(spark, base)
    rec = P.checked(t.blob_pushes, t.chain_params, network).where(~F.col("malformed") & (F.col("epoch") != 0))
    # Used several times below, so the narrow columns are kept and bodies are read once.
    rec = rec.select("epoch", "slot", "blob_index", "commitment", "received_at", "finalize", "error").checkpoint()
    ok = F.col("error").isNull()
    per_epoch = rec.groupBy("epoch").agg(
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_distinct(F.when(ok, F.struct("slot", "blob_index", "commitment"))).alias("distinct_blobs"),
        F.coalesce(F.bool_or(ok & F.col("finalize")), F.lit(False)).alias("finalized"),
        F.min(F.when(ok & F.col("finalize"), F.col("received_at"))).alias("first_finalize_at"),
    )
    late = (
        rec.where(ok)
        .select("epoch", "received_at")
        .join(per_epoch.select("epoch", "first_finalize_at"), "epoch")
        .groupBy("epoch")
        .agg(F.count_if(F.col("received_at") > F.col("first_finalize_at")).alias("late"))
    )
    cataloged = t.epoch_rows.select("epoch").distinct().withColumn("cataloged", F.lit(True))
    return (
        per_epoch.join(late, "epoch", "left")
        .join(cataloged, "epoch", "left")
        .select(
            "epoch", "accepted", "rejected", "distinct_blobs", "finalized", "first_finalize_at",
            F.coalesce("late", F.lit(0)).cast("long").alias("late"),
            F.coalesce("cataloged", F.lit(False)).alias("cataloged"),
        )
    )


# --------------------------------------------------------------------------
# Catalog writes from pushes


def push_blob_rows(records: DataFrame, params: DataFrame) -> DataFrame:
    """Catalog rows (all blob columns) of checked push records."""
    return blob_catalog_rows(records, params)


def upsert_pushed_blobs(store: Store, records: DataFrame, params: DataFrame, key: str = "occurrence") -> None:
    """Deduplicate accepted records and merge them into the blob catalog."""
    survivors = dedupe(P.accepted(records), blob_key(key), latest_first=True)
    upsert_blob_rows(store, push_blob_rows(survivors, params).checkpoint(), blob_key(key))


def blob_upsert(spark: SparkSession, base: str, key: str = "occurrence", network: str = "mainnet") -> DataFrame:
    """The blob catalog after merging the accepted pushed records into it."""
    t = Tables(spark, base)
    store = open_store(spark, base, "blob-upsert")
    upsert_pushed_blobs(store, P.checked(t.blob_pushes, t.chain_params, network), t.chain_params, key)
    return store.read("blob_rows").select(*[c for c in BLOB_COLUMNS if c not in ("slot_time", "created_at")])


def finalize_epochs_into(
    store: Store,
    params: DataFrame,
    requested: DataFrame | None = None,
    network: str | None = None,
    threshold: int = nodes.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build and save epoch nodes of the requested epochs from their blob rows.

    ``requested`` (network, epoch) defaults to every epoch with blob rows
    but no epoch row.  Outcome 'error' for an epoch with no blob rows or a
    malformed stored meta_cid, else 'finalized'.  Saves epoch and shard
    blocks, upserts epoch rows, raises the live cursor and refreshes the
    roots.
    """
    blobs = store.read("blob_rows")
    if network is not None:
        blobs = blobs.where(F.col("network") == network)
    if requested is None:
        requested = blobs.select(*KEYS).distinct().join(store.read("epoch_rows").select(*KEYS), KEYS, "left_anti")
    requested = requested.select(*KEYS).distinct()
    rows = blobs.join(requested, KEYS, "left_semi")
    valid = dag.valid_meta_epochs(rows)
    built, shards = nodes.epoch_nodes_from_occurrences(valid, params, threshold)
    result = (
        requested.join(built.select(*KEYS, "cid", "blob_count", "size_bytes"), KEYS, "left")
        .select(
            *KEYS,
            F.when(F.col("cid").isNull(), "error").otherwise("finalized").alias("outcome"),
            "cid", F.col("blob_count").cast("int"), "size_bytes",
        )
        .checkpoint()
    )
    blocks = dag.block_rows(built, "node_hex", "cid", "children").unionByName(
        dag.block_rows(shards, "shard_hex", "shard_cid", "children")
    )
    dag.store_new_blocks(store, blocks)
    done = result.where(F.col("outcome") == "finalized")
    upsert_epoch_rows(store, epoch_catalog_rows(done, params).checkpoint())
    move_cursor(store, "live", done.groupBy("network").agg(F.max("epoch").alias("value")))
    dag.root_refresh_into(store, params)
    return result


def finalize_pushed_epochs(spark: SparkSession, base: str, network: str | None = None) -> DataFrame:
    """Finalize every epoch with blob rows but no epoch row, in a fresh store seeded from ``base``."""
    store = open_store(spark, base, "finalize")
    return finalize_epochs_into(store, store.read("chain_params"), network=network)
