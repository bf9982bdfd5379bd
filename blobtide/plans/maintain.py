"""Catalog maintenance: pending work, re-fetch and heal, repair, upserts, rollback.

Every job that writes takes a fresh store seeded from the data folder, so
the given tables are never modified, and returns its outcomes as a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.operators import audit, merge, nodes
from blobtide.plans import dag, graph
from blobtide.plans.ingest import (
    BLOB_KEY,
    blob_catalog_rows,
    dag_blocks_of,
    epoch_catalog_rows,
    index_epochs,
    plan_backfill,
    upsert_blob_rows,
    upsert_epoch_rows,
)
from blobtide.plans.store import Store, open_store
from blobtide.session import Tables

KEYS = ["network", "epoch"]
SPAN_BUCKET = 4096


# --------------------------------------------------------------------------
# Pending work


def epoch_span(lo: F.Column, hi: F.Column, frame: DataFrame, width: int = SPAN_BUCKET) -> DataFrame:
    """Every integer epoch lo..hi of each row of ``frame``, spread over tasks.

    The span is cut into buckets of ``width`` epochs first and the buckets
    are repartitioned before they are expanded, so one long range does not
    land in a single task.  ``hi < lo`` gives nothing.
    """
    w = F.lit(width).cast("long")
    starts = frame.select(
        "network", lo.alias("lo"), hi.alias("hi"),
    ).where(F.col("lo") <= F.col("hi")).select(
        "network", "lo", "hi", F.explode(F.sequence(F.col("lo"), F.col("hi"), w)).alias("s")
    )
    return starts.repartition("network", "s").select(
        "network", F.explode(F.sequence(F.col("s"), F.least(F.col("s") + w - 1, F.col("hi")))).alias("epoch")
    )


def classify_pending(requested: DataFrame, epochs: DataFrame, blobs: DataFrame, skip_existing: bool = True) -> DataFrame:
    """action per requested (network, epoch): skip, rebuild or fetch."""
    has_epoch = epochs.select(*KEYS).distinct().withColumn("e", F.lit(True))
    has_blobs = blobs.select(*KEYS).distinct().withColumn("b", F.lit(True))
    j = requested.join(has_epoch, KEYS, "left").join(has_blobs, KEYS, "left")
    skip = F.lit(skip_existing) & F.coalesce("e", F.lit(False))
    action = F.when(skip, "skip").when(F.coalesce("b", F.lit(False)), "rebuild").otherwise("fetch")
    return j.select(*KEYS, action.alias("action"))


def pending_epochs(
    spark: SparkSession,
    base: str,
    network: str | None = None,
    lo: int | None = None,
    hi: int | None = None,
    skip_existing: bool = True,
) -> DataFrame:
    """Classify every epoch of a range; by default each network's cataloged span.

    With a network and bounds, every integer epoch lo..hi of it; otherwise
    every epoch between the lowest and highest epoch the catalog (epoch or
    blob rows) holds for each network.
    """
    t = Tables(spark, base)
    if network is not None and lo is not None and hi is not None:
        frame = spark.range(1).select(F.lit(network).alias("network"))
        requested = epoch_span(F.lit(lo).cast("long"), F.lit(hi).cast("long"), frame)
    else:
        known = t.epoch_rows.select(*KEYS).unionByName(t.blob_rows.select(*KEYS))
        if network is not None:
            known = known.where(F.col("network") == network)
        bounds = known.groupBy("network").agg(F.min("epoch").alias("mn"), F.max("epoch").alias("mx"))
        requested = epoch_span(F.col("mn"), F.col("mx"), bounds)
    return classify_pending(requested, t.epoch_rows, t.blob_rows, skip_existing).select("epoch", "action")


# --------------------------------------------------------------------------
# Re-fetch and compare


def fresh_blobs(responses: DataFrame, params: DataFrame, blobs: DataFrame, requested: DataFrame, keep_payloads: bool = False):
    """Re-read sidecars of requested epochs, keeping the stored transaction fields.

    Returns the ``Indexed`` build of the epochs whose fetch is complete.
    """
    return index_epochs(responses, params, requested, stored=blobs, keep_payloads=keep_payloads)


def diff_reasons(fresh: DataFrame, blobs: DataFrame) -> DataFrame:
    """One row per (fresh blob, reason): missing, data_cid, meta_cid.

    Each fresh blob is compared with its own catalog row (see
    ``merge.with_stored_row``); catalog-only rows are not flagged.
    """
    own = fresh.select(*KEYS, "commitment", "slot", "blob_index", "data_cid", "meta_cid")
    differs = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in ("data_cid", "meta_cid")]
    reasons = F.when(F.col("stored").isNull(), F.array(F.lit("missing"))).otherwise(F.array_compact(F.array(*differs)))
    return merge.with_stored_row(own, blobs, ["data_cid", "meta_cid"]).select(
        *KEYS, "commitment", "slot", "blob_index", F.explode(reasons).alias("reason")
    )


def epochs_with_blobs(blobs: DataFrame, network: str | None, lo: int | None, hi: int | None) -> DataFrame:
    df = blobs
    if network is not None:
        df = df.where(F.col("network") == network)
    if lo is not None:
        df = df.where(F.col("epoch") >= lo)
    if hi is not None:
        df = df.where(F.col("epoch") <= hi)
    return df.select(*KEYS).distinct()


def cid_diff(spark: SparkSession, base: str) -> DataFrame:
    """Differences between freshly computed blob CIDs and the catalog."""
    t = Tables(spark, base)
    requested = epochs_with_blobs(t.blob_rows, None, None, None)
    ix = fresh_blobs(t.sidecar_responses, t.chain_params, t.blob_rows, requested)
    return diff_reasons(ix.blobs, t.blob_rows)


def refetch_and_heal_into(
    store: Store,
    responses: DataFrame,
    params: DataFrame,
    network: str | None = None,
    lo: int | None = None,
    hi: int | None = None,
    threshold: int = nodes.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Re-read cataloged epochs, compare, and heal blocks, epoch rows and the blob rows of epochs that differ.

    Each fresh blob of such an epoch gets a row of its own, also where a
    commitment repeats, so a second run finds no difference.
    """
    blobs = store.read("blob_rows")
    requested = epochs_with_blobs(blobs, network, lo, hi).checkpoint()
    ix = fresh_blobs(responses, params, blobs, requested, keep_payloads=True)
    diffs = diff_reasons(ix.blobs, blobs).checkpoint()
    per_epoch = diffs.groupBy(*KEYS).agg(F.count("*").alias("diff_count"))
    fresh_epochs = ix.epochs.where(F.col("blob_count") > 0).select(*KEYS, "cid", "blob_count", "size_bytes")
    result = (
        requested.join(fresh_epochs, KEYS, "left")
        .join(per_epoch, KEYS, "left")
        .select(
            *KEYS,
            F.when(F.col("cid").isNull(), "fetch_failed")
            .when(F.coalesce("diff_count", F.lit(0)) > 0, "healed")
            .otherwise("unchanged").alias("outcome"),
            F.when(F.col("cid").isNotNull(), F.coalesce("diff_count", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("diff_count"),
            "cid", "blob_count", "size_bytes",
        )
        .checkpoint()
    )
    # 1. payload, metadata, shard and epoch blocks of the successful re-reads
    dag.store_new_blocks(store, dag_blocks_of(ix))
    # 2. all blob rows of epochs with a difference, by occurrence
    healed = result.where(F.col("outcome") == "healed").select(*KEYS)
    changed = merge.one_per_key(ix.blobs.join(healed, KEYS, "left_semi"), BLOB_KEY, ["meta_cid"])
    upsert_blob_rows(store, blob_catalog_rows(changed, params).checkpoint())
    # 3. epoch rows of every epoch re-read successfully
    rows = result.where(F.col("outcome") != "fetch_failed").select(*KEYS, "cid", "blob_count", "size_bytes")
    upsert_epoch_rows(store, epoch_catalog_rows(rows, params).checkpoint())
    # 4. one root refresh
    dag.root_refresh_into(store, params)
    return result.select(*KEYS, "outcome", "diff_count", "cid")


def refetch_and_heal(
    spark: SparkSession, base: str, network: str | None = None, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    store = open_store(spark, base, "heal")
    t = Tables(spark, base)
    return refetch_and_heal_into(store, t.sidecar_responses, t.chain_params, network, lo, hi)


# --------------------------------------------------------------------------
# Repair from stored rows


def repair_epochs_into(
    store: Store,
    params: DataFrame,
    strict: bool = True,
    dry_run: bool = False,
    threshold: int = nodes.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rebuild every epoch whose stored count disagrees with its blob rows."""
    epochs = store.read("epoch_rows")
    blobs = store.read("blob_rows")
    candidates = audit.blob_count_mismatches(epochs, blobs).select(*KEYS).checkpoint()
    if dry_run:
        return candidates.select(
            *KEYS, F.lit("planned").alias("outcome"), F.lit(None).cast("string").alias("cid"),
            F.lit(None).cast("int").alias("blob_count"), F.lit(None).cast("long").alias("size_bytes"),
        )
    rows = blobs.join(candidates, KEYS, "left_semi")
    built, shards = nodes.epoch_nodes_from_occurrences(dag.valid_meta_epochs(rows), params, threshold)
    # Blocks the rebuilt node reaches: each metadata block and what it links to.
    blocks = store.read("dag_blocks")
    stored = blocks.select("cid").withColumn("have", F.lit(True))
    metas = rows.select(*KEYS, F.col("meta_cid").alias("cid")).distinct()
    edges = graph.block_edges(blocks.join(metas.select("cid"), "cid", "left_semi")).select(
        F.col("parent").alias("meta"), F.col("child").alias("cid")
    )
    below = metas.join(edges, metas["cid"] == edges["meta"]).select(*KEYS, edges["cid"])
    needed = metas.unionByName(below)
    gaps = needed.join(stored, "cid", "left").groupBy(*KEYS).agg(
        F.bool_or(F.col("have").isNull()).alias("incomplete")
    )
    has_rows = rows.select(*KEYS).distinct().withColumn("rows", F.lit(True))
    outcome = (
        F.when(F.col("rows").isNull(), "failed_no_rows")
        .when(F.col("cid").isNull(), "failed_incomplete")  # a malformed metadata CID
        .when(F.lit(strict) & F.coalesce("incomplete", F.lit(False)), "failed_incomplete")
        .otherwise("repaired")
    )
    result = (
        candidates.join(has_rows, KEYS, "left")
        .join(built.select(*KEYS, "cid", "blob_count", "size_bytes"), KEYS, "left")
        .join(gaps, KEYS, "left")
        .withColumn("outcome", outcome)
        .select(
            *KEYS, "outcome",
            *[F.when(F.col("outcome") == "repaired", F.col(c)).alias(c) for c in ("cid", "blob_count", "size_bytes")],
        )
        .withColumn("blob_count", F.col("blob_count").cast("int"))
        .checkpoint()
    )
    repaired = result.where(F.col("outcome") == "repaired").select(*KEYS)
    new_blocks = dag.block_rows(built.join(repaired, KEYS, "left_semi"), "node_hex", "cid", "children").unionByName(
        dag.block_rows(shards.join(repaired, KEYS, "left_semi"), "shard_hex", "shard_cid", "children")
    )
    dag.store_new_blocks(store, new_blocks)
    fixed = result.where(F.col("outcome") == "repaired").select(*KEYS, "cid", "blob_count", "size_bytes")
    upsert_epoch_rows(store, epoch_catalog_rows(fixed, params).checkpoint())
    dag.root_refresh_into(store, params)
    return result


def repair_epochs(spark: SparkSession, base: str, strict: bool = True, dry_run: bool = False) -> DataFrame:
    store = open_store(spark, base, "repair")
    return repair_epochs_into(store, store.read("chain_params"), strict, dry_run)


# --------------------------------------------------------------------------
# Epoch upsert and rollback


def epoch_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The epoch catalog after merging the rows the backfill job would write."""
    t = Tables(spark, base)
    store = open_store(spark, base, "epoch-upsert")
    plan = plan_backfill(store, t.sidecar_responses, t.beacon_blocks, t.exec_blocks, t.chain_params)
    upsert_epoch_rows(store, plan.epoch_rows.checkpoint())
    return store.read("epoch_rows").select(
        "network", "epoch", "slot", "epoch_time", "cid", F.col("blob_count").cast("int"), "size_bytes"
    )


def rollback_into(store: Store, network: str, n: int) -> None:
    """Drop one network's epoch and blob rows above ``n`` and clear its cursors."""
    for name in ("epoch_rows", "blob_rows"):
        kept = store.read(name).where((F.col("network") == network) & (F.col("epoch") <= n)).checkpoint()
        store.rewrite_network(name, network, kept)
    cursors = store.read("progress_cursors")
    store.replace(
        "progress_cursors",
        cursors.where(~F.col("key").isin(f"live_{network}", f"backfill_{network}")),
    )


def rollback_catalog(spark: SparkSession, base: str, network: str = "mainnet", n: int | None = None) -> DataFrame:
    """Roll one network back to epoch ``n`` in a fresh store seeded from ``base``.

    Without ``n`` the network is rolled back to the middle of its cataloged
    span, (lowest + highest) div 2.
    """
    store = open_store(spark, base, "rollback")
    if n is None:
        span = store.read("epoch_rows").where(F.col("network") == network).agg(
            F.min("epoch").alias("lo"), F.max("epoch").alias("hi")
        ).first()
        n = 0 if span["lo"] is None else (span["lo"] + span["hi"]) // 2
    rollback_into(store, network, n)
    epochs = store.read("epoch_rows").select(
        F.lit("epoch").alias("kind"), F.col("epoch").cast("string").alias("id"), "network", "epoch"
    )
    blobs = store.read("blob_rows").select(F.lit("blob").alias("kind"), F.col("commitment").alias("id"), "network", "epoch")
    return epochs.unionByName(blobs)



# Reference SQL (DuckDB) over the tables registered as views under their names.
PENDING_EPOCHS_SQL = """
WITH known AS (SELECT network, epoch FROM epoch_rows UNION SELECT network, epoch FROM blob_rows),
bounds AS (SELECT network, min(epoch) AS mn, max(epoch) AS mx FROM known GROUP BY network),
span AS (SELECT network, unnest(generate_series(mn, mx)) AS epoch FROM bounds)
SELECT s.epoch,
  CASE WHEN EXISTS (SELECT 1 FROM epoch_rows e WHERE e.network = s.network AND e.epoch = s.epoch) THEN 'skip'
       WHEN EXISTS (SELECT 1 FROM blob_rows b WHERE b.network = s.network AND b.epoch = s.epoch) THEN 'rebuild'
       ELSE 'fetch' END AS action
FROM span s
"""

ROLLBACK_CATALOG_SQL = """
WITH cut AS (SELECT coalesce((min(epoch) + max(epoch)) // 2, 0) AS n FROM epoch_rows WHERE network = 'mainnet')
SELECT 'epoch' AS kind, CAST(epoch AS VARCHAR) AS id, network, epoch FROM epoch_rows
WHERE NOT (network = 'mainnet' AND epoch > (SELECT n FROM cut))
UNION ALL
SELECT 'blob', commitment, network, epoch FROM blob_rows
WHERE NOT (network = 'mainnet' AND epoch > (SELECT n FROM cut))
"""
