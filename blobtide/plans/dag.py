"""DAG nodes built from the stored catalog.

These functions recompute node bytes and CIDs from catalog rows: blob
metadata, the per-epoch index, shards, pages, network roots and range
roots.  Payloads are never read; links are built from stored CID text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.operators import merge, nodes
from blobtide.plans.store import Store, open_store
from blobtide.session import Tables

KEYS = ["network", "epoch"]


def valid_meta_epochs(blobs: DataFrame) -> DataFrame:
    """Blob rows of epochs whose every stored meta_cid is well-formed."""
    flagged = blobs.withColumn("ok", cidf.is_cid_text(F.col("meta_cid")))
    good = flagged.groupBy(*KEYS).agg(F.bool_and("ok").alias("ok")).where("ok").select(*KEYS)
    return blobs.join(good, KEYS, "left_semi")


def blob_metadata_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Metadata node CID and size of every blob row with a well-formed data CID."""
    rows = Tables(spark, base).blob_rows.where(cidf.is_cid_text(F.col("data_cid")))
    built = nodes.with_metadata_node(rows.withColumnRenamed("meta_cid", "stored_meta_cid"))
    return built.select(
        "commitment", "meta_cid", F.col("meta_size").alias("node_size"),
        (F.col("meta_cid") == F.col("stored_meta_cid")).alias("matches"),
    )


def occurrence_index(spark: SparkSession, base: str) -> DataFrame:
    """Per (network, epoch, versioned hash): ordered metadata CIDs of all occurrences."""
    rows = Tables(spark, base).blob_rows
    ordered = F.sort_array(F.collect_list(F.struct("slot", "blob_index", "meta_cid")))
    return (
        rows.groupBy(*KEYS, "versioned_hash")
        .agg(ordered.alias("occ"))
        .select(
            *KEYS, "versioned_hash",
            F.transform("occ", lambda o: o["meta_cid"]).alias("meta_cids"),
            F.size("occ").cast("int").alias("occurrences"),
        )
    )


def catalog_epoch_nodes(blobs: DataFrame, params: DataFrame, threshold: int = nodes.DEFAULT_THRESHOLD):
    """Epoch and shard nodes from stored blob rows (valid epochs only)."""
    return nodes.epoch_nodes_from_occurrences(valid_meta_epochs(blobs), params, threshold)


def epoch_nodes(spark: SparkSession, base: str, threshold: int = nodes.DEFAULT_THRESHOLD) -> DataFrame:
    """Epoch node CID per (network, epoch) of the blob catalog."""
    t = Tables(spark, base)
    built, _ = catalog_epoch_nodes(t.blob_rows, t.chain_params, threshold)
    return built.select(*KEYS, "cid", "blob_count", "size_bytes", "index_type", "node_size")


def sharded_index(spark: SparkSession, base: str) -> DataFrame:
    """Shard nodes of every epoch, whatever its size."""
    rows = valid_meta_epochs(Tables(spark, base).blob_rows)
    entries = nodes.occurrence_entries(rows, KEYS)
    shards = nodes.shard_nodes(entries, KEYS)
    return shards.select(
        *KEYS, "shard", "first_hash", "last_hash", "hash_count", F.col("shard_cid").alias("cid")
    )


def _valid_epoch_rows(epochs: DataFrame) -> DataFrame:
    return epochs.where(cidf.is_cid_text(F.col("cid")))


def epoch_pages(spark: SparkSession, base: str, page_size: int = nodes.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Page nodes over the cataloged epochs."""
    pages = nodes.page_nodes(_valid_epoch_rows(Tables(spark, base).epoch_rows), page_size)
    return pages.select("network", "page_start", "epoch_count", "first_epoch", "last_epoch", "cid", "node_size")


def network_root_nodes(epochs: DataFrame, params: DataFrame, page_size: int = nodes.DEFAULT_PAGE_SIZE):
    pages = nodes.page_nodes(_valid_epoch_rows(epochs), page_size)
    roots = nodes.root_nodes(pages, params, page_size)
    return pages, roots


def network_root(spark: SparkSession, base: str, page_size: int = nodes.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Paged root per network of the chain parameters."""
    t = Tables(spark, base)
    _, roots = network_root_nodes(t.epoch_rows, t.chain_params, page_size)
    return roots.select("network", "cid", "page_count", "latest_epoch", "total_size_bytes", "node_size")


def range_nodes(spark: SparkSession, base: str, ranges: DataFrame | None = None, window: int = 1000) -> DataFrame:
    """Unpaged roots over requested ranges (network, lo, hi).

    Without explicit ranges, each network's cataloged epochs are cut into
    aligned windows of ``window`` epochs and every non-empty window is a
    range.
    """
    epochs = _valid_epoch_rows(Tables(spark, base).epoch_rows)
    if ranges is None:
        start = F.col("epoch") - F.pmod(F.col("epoch"), F.lit(window).cast("long"))
        ranges = epochs.select("network", start.alias("lo")).distinct().withColumn("hi", F.col("lo") + (window - 1))
    built = nodes.range_nodes(epochs, ranges)
    return built.select("lo", "hi", "first_epoch", "last_epoch", "epoch_count", "total_size_bytes", "cid")


def block_rows(df: DataFrame, hex_col: str, cid_col: str, children_col: str | None = None) -> DataFrame:
    """Rows for the block store from built dag-cbor nodes."""
    kids = F.col(children_col) if children_col else F.array().cast("array<string>")
    return df.select(
        F.col(cid_col).alias("cid"),
        F.lit("dag-cbor").alias("codec"),
        (F.length(hex_col) / 2).cast("long").alias("size_bytes"),
        F.unhex(hex_col).alias("data"),
        kids.alias("children"),
    )


def store_new_blocks(store: Store, blocks: DataFrame, hash_only: bool = False) -> DataFrame:
    """Append blocks whose CID the store lacks; report (cid, stored).

    The blocks are staged as a table, so their bytes are computed once.  One row
    for each CID is chosen on narrow columns and matched against the stored
    CIDs; bytes are neither sorted nor, up to a large number of new blocks,
    shuffled.  The matched set is staged too, so the report reflects the store as it was before
    the write.  With ``children`` present, the parent-child
    links of new blocks are appended to the ``links`` table.
    """
    if hash_only:
        return blocks.select("cid").distinct().withColumn("stored", F.lit(False))
    cols = ["cid", "codec", "size_bytes", "data"]
    kids = [c for c in blocks.columns if c == "children"]
    staged = store.staged("blocks", blocks.select(*cols, *kids).withColumn("row", F.monotonically_increasing_id()))
    existing = store.read("dag_blocks").select("cid").distinct().withColumn("had", F.lit(True))
    first = staged.groupBy("cid").agg(F.min("row").alias("row"))
    report = store.staged("dag_blocks", first.join(existing, "cid", "left").withColumn("had", F.coalesce("had", F.lit(False))))
    new = merge.chosen_rows(staged, report.where(~F.col("had")), "row")
    new.select(*cols).write.mode("append").parquet(store._path("dag_blocks"))
    if kids:
        new.select(
            F.col("cid").alias("parent"), F.posexplode("children").alias("position", "child")
        ).write.mode("append").parquet(store._path("links"))
    return report.select("cid", (~F.col("had")).alias("stored"))


def page_states(epochs: DataFrame, page_size: int) -> DataFrame:
    """(network, page_start, state): a fingerprint of the epoch rows that each page links to."""
    one = F.xxhash64("epoch", "cid", "size_bytes").cast("decimal(20,0)")
    other = F.xxhash64("size_bytes", "cid", "epoch")
    state = F.concat_ws(":", F.lit(page_size), F.count("*"), F.sum(one), F.bit_xor(other))
    start = nodes.page_start(F.col("epoch"), page_size)
    return epochs.groupBy("network", start.alias("page_start")).agg(state.alias("state"))


def kept_and_changed_pages(store: Store, epochs: DataFrame, page_size: int) -> tuple[DataFrame, DataFrame]:
    """The recorded pages that still stand, and (network, page_start, state) of those to build.

    A page stands if its epochs are as they were and its block is still stored.
    """
    known, now = store.read("root_pages"), page_states(epochs, page_size)
    stored = store.read("dag_blocks").select("cid").join(known.select("cid"), "cid", "left_semi").distinct()
    kept = known.join(now, ["network", "page_start", "state"], "left_semi").join(stored, "cid", "left_semi")
    kept = store.staged("kept_pages", kept.select(*known.columns))
    return kept, store.staged("changed_pages", now.join(kept, ["network", "page_start"], "left_anti"))


def root_refresh_into(store: Store, params: DataFrame, page_size: int = nodes.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Bring page and root nodes in line with the store's epoch rows.

    Only pages whose epochs changed since the last refresh are built again.
    Writes the new page and root blocks, records each network's root in the
    ``roots`` table and the pages in ``root_pages``.  A refresh that stopped
    halfway is made good by the next.  Returns the roots table as written.
    """
    epochs = _valid_epoch_rows(store.read("epoch_rows"))
    size = nodes.effective_page_size(page_size)
    kept, changed = kept_and_changed_pages(store, epochs, size)
    keys = ["network", "page_start"]
    touched = epochs.withColumn("page_start", nodes.page_start(F.col("epoch"), size)).join(changed, keys, "left_semi")
    built = store.staged("built_pages", nodes.page_nodes(touched, size))
    pages = kept.unionByName(built.join(changed, keys).select(*kept.columns))
    roots = nodes.root_nodes(pages, params, size)
    blocks = block_rows(built, "node_hex", "cid", "children").unionByName(
        block_rows(roots, "node_hex", "cid", "children")
    )
    store_new_blocks(store, blocks)
    result = roots.select(
        "network", "cid", "latest_epoch", "total_size_bytes", F.col("page_size").cast("int"), "page_count"
    )
    store.replace("roots", result)
    if not changed.isEmpty() or kept.count() < store.read("root_pages").count():
        store.supersede("root_pages", pages)
    return store.read("roots")


def root_refresh(spark: SparkSession, base: str, page_size: int = nodes.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Refresh every network's paged root in a fresh store seeded from ``base``."""
    store = open_store(spark, base, "root-refresh")
    return root_refresh_into(store, store.read("chain_params"), page_size)


# Reference SQL (DuckDB) for the occurrence index over the blob_rows view.
OCCURRENCE_INDEX_SQL = """
SELECT network, epoch, versioned_hash,
       list(meta_cid ORDER BY slot, blob_index, meta_cid) AS meta_cids,
       CAST(count(*) AS INTEGER) AS occurrences
FROM blob_rows GROUP BY network, epoch, versioned_hash
"""
