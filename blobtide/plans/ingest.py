"""Indexing landed API responses: scans, enrichment, DAG blocks and backfill.

The backfill job reads every requested epoch's landed sidecar responses,
enriches the blobs with their transactions, builds metadata and epoch
nodes, and writes blocks, blob rows, epoch rows, the backfill cursor and
the network root, in that order, so an epoch row always follows its blobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.operators import catalog, merge, nodes
from blobtide.plans import dag
from blobtide.plans.store import Store, open_store
from blobtide.session import Tables, new_run_dir
from blobtide.sources import landed

KEYS = ["network", "epoch"]
BLOB_KEY = ["network", "epoch", "slot", "blob_index", "commitment"]
BLOB_COLUMNS = [
    "commitment", "epoch", "slot", "slot_time", "network", "blob_index", "data_cid", "meta_cid",
    "versioned_hash", "tx_hash", "block_number", "block_hash", "size_bytes", "created_at",
]
REPLACED = ["slot_time", "data_cid", "meta_cid", "versioned_hash", "tx_hash", "block_number", "block_hash", "created_at"]
EPOCH_COLUMNS = [
    "epoch", "network", "slot", "epoch_time", "cid", "car_path", "blob_count", "size_bytes", "created_at",
]


# --------------------------------------------------------------------------
# Query functions over landed responses


def sidecar_scan(
    spark: SparkSession, base: str, network: str | None = None, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """One row per sidecar of every fully fetched requested epoch (default: epochs with responses)."""
    t = Tables(spark, base)
    requested = landed.requested_epochs(t.sidecar_responses, t.chain_params, network, lo, hi)
    s = landed.sidecar_scan(t.sidecar_responses, t.chain_params, requested)
    return s.select("network", "epoch", "slot", "blob_index", "commitment", "block_root", "blob_hex")


def epoch_fetch_status(
    spark: SparkSession, base: str, network: str | None = None, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Per requested epoch: ok, missing_slot, error or bad_payload (default: epochs with responses)."""
    t = Tables(spark, base)
    requested = landed.requested_epochs(t.sidecar_responses, t.chain_params, network, lo, hi)
    return landed.epoch_fetch_status(t.sidecar_responses, t.chain_params, requested)


def sidecar_normalize(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    s = landed.sidecar_scan(t.sidecar_responses, t.chain_params)
    return s.select(
        "network", "epoch", "slot", "blob_index", "commitment", "versioned_hash", "data",
        "size_bytes", F.col("block_root").alias("block_hash"), "valid",
    )


def content_address(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    s = landed.sidecar_scan(t.sidecar_responses, t.chain_params, keep_payload=False)
    return s.where("valid").select("network", "slot", "blob_index", "commitment", "data_cid", "size_bytes")


def landed_epoch_roots(spark: SparkSession, base: str) -> DataFrame:
    """Per fully fetched epoch: blob count, bytes and root CID, from landed responses.

    Sidecars are parsed and hashed where they are read, enriched with their
    transactions through the beacon and execution blocks, turned into
    metadata nodes and rolled up into epoch nodes (empty epochs included).
    Nothing is written; this is the read-only core of the backfill job.
    """
    t = Tables(spark, base)
    ix = index_epochs(
        t.sidecar_responses, t.chain_params, None, t.beacon_blocks, t.exec_blocks, keep_payloads=False
    )
    return ix.epochs.select(
        "network", "epoch", F.col("blob_count").cast("int"), "size_bytes", "index_type", "cid"
    )


def payload_reuse(spark: SparkSession, base: str) -> DataFrame:
    """How much content addressing saves on the landed sidecars of each network.

    Over the sidecars of fully fetched epochs (as in ``content_address``):
    sidecars, distinct payloads, total bytes, bytes stored once per payload,
    bytes saved, and the most repeated payload with its count (lowest CID on
    ties).  The per-payload count is aggregated map-side, so the hot all-zero
    payload is reduced before the shuffle.
    """
    t = Tables(spark, base)
    s = landed.sidecar_scan(t.sidecar_responses, t.chain_params, keep_payload=False).where("valid")
    per_payload = s.groupBy("network", "data_cid").agg(
        F.count("*").alias("n"), F.max("size_bytes").alias("size_bytes")
    )
    return per_payload.groupBy("network").agg(
        F.sum("n").alias("sidecars"),
        F.count("*").alias("distinct_payloads"),
        F.sum(F.col("n") * F.col("size_bytes")).cast("long").alias("total_bytes"),
        F.sum("size_bytes").cast("long").alias("stored_bytes"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("data_cid").alias("cid"))).alias("_top"),
    ).select(
        "network", "sidecars", "distinct_payloads", "total_bytes", "stored_bytes",
        (F.col("total_bytes") - F.col("stored_bytes")).alias("saved_bytes"),
        F.col("_top.cid").alias("hottest_cid"),
        (-F.col("_top.neg")).cast("long").alias("hottest_count"),
    )


def execution_payload_scan(spark: SparkSession, base: str) -> DataFrame:
    return landed.execution_payloads(Tables(spark, base).beacon_blocks)


def blob_tx_index(spark: SparkSession, base: str) -> DataFrame:
    return landed.blob_tx_index(Tables(spark, base).exec_blocks)


def tx_enrich(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    s = landed.sidecar_scan(t.sidecar_responses, t.chain_params, keep_payload=False)
    e = landed.enriched_from(s.checkpoint(), t.beacon_blocks, t.exec_blocks)
    return e.select("network", "slot", "blob_index", "commitment", "enriched", "tx_hash", "block_number", "block_hash")


def chain_time(spark: SparkSession, base: str) -> DataFrame:
    """Epoch, first slot and wall-clock times of every blob row.

    A row of a network missing from the chain parameters fails the job.
    """
    t = Tables(spark, base)
    p = F.broadcast(t.chain_params.select(
        "network", "slots_per_epoch", "seconds_per_slot", "genesis_time", F.lit(True).alias("known")
    ))
    j = t.blob_rows.select("commitment", "network", "slot", "epoch").join(p, "network", "left")
    checked = j.withColumn(
        "known",
        F.when(F.col("known").isNull(), F.raise_error(F.concat(F.lit("unknown network: "), F.col("network")))).otherwise(F.col("known")),
    )
    first_slot = F.col("epoch") * F.col("slots_per_epoch")
    return checked.select(
        "commitment", "network", "slot", "epoch",
        F.expr("slot div slots_per_epoch").cast("long").alias("epoch_of_slot"),
        first_slot.cast("long").alias("first_slot"),
        offset_time(F.col("genesis_time"), F.col("slot"), F.col("seconds_per_slot")).alias("slot_time"),
        offset_time(F.col("genesis_time"), first_slot, F.col("seconds_per_slot")).alias("epoch_time"),
    ).where(F.col("known"))


def offset_time(genesis, slot, seconds_per_slot):
    """genesis + slot x seconds_per_slot; NULL without a genesis time."""
    return F.timestamp_micros(F.unix_micros(genesis) + slot.cast("long") * seconds_per_slot * F.lit(1_000_000))


# --------------------------------------------------------------------------
# Building the DAG of fetched epochs


@dataclass
class Indexed:
    """The build results of a set of fetched epochs."""

    status: DataFrame      # network, epoch, status, missed_slots, blob_count
    blobs: DataFrame       # one row per blob occurrence with its CIDs and node bytes
    epochs: DataFrame      # network, epoch, cid, blob_count, size_bytes, node_hex, children
    shards: DataFrame      # shard nodes of sharded epochs
    payloads: DataFrame | None  # cid, data of the distinct payloads of these epochs


def index_epochs(
    responses: DataFrame,
    params: DataFrame,
    requested: DataFrame | None = None,
    beacon_blocks: DataFrame | None = None,
    exec_blocks: DataFrame | None = None,
    threshold: int = nodes.DEFAULT_THRESHOLD,
    stored: DataFrame | None = None,
    keep_payloads: bool = True,
) -> Indexed:
    """Blobs and nodes of every requested epoch whose fetch status is 'ok'.

    With ``beacon_blocks`` and ``exec_blocks`` the blobs are enriched; with
    ``stored`` (blob rows) they keep the transaction fields of their catalog
    rows instead.  Otherwise blobs are unenriched.  Zero-blob 'ok' epochs get an
    empty epoch node.  Without ``keep_payloads`` the result has no payloads.
    """
    # Only the replies that count are parsed, and only once: the parsed rows are
    # written as a table, of which most steps read the narrow columns alone.
    replies = landed.replies_to_parse(responses, params, requested)
    folder = new_run_dir(responses.sparkSession, "sidecars")
    sidecars = landed.parse_sidecars(replies, params, keep_payloads).drop("blob_hex")
    sidecars.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    written = responses.sparkSession.read.parquet(folder)
    parsed = written.drop("data", "row")
    # A commitment that is not hex cannot be hashed, so it fails its epoch too.
    strict = parsed.withColumn("bad_payload", ~F.col("valid"))
    status = landed.epoch_fetch_status(responses, params, requested, strict)
    ok = status.where(F.col("status") == "ok").select(*KEYS)
    winners = landed.slot_winners(responses).where(F.col("status") == 200).select("network", "slot", "request_id")
    fetched = landed.distinct_sidecars(
        parsed.where(~F.col("unparseable"))
        .join(ok, KEYS, "left_semi")
        .join(winners, ["network", "slot", "request_id"], "left_semi")
    )
    narrow = fetched
    if beacon_blocks is not None and exec_blocks is not None:
        enriched = landed.enriched_from(narrow.checkpoint(), beacon_blocks, exec_blocks)
    elif stored is not None:
        enriched = (
            merge.with_stored_row(narrow, stored, ["tx_hash", "block_number", "block_hash"])
            .withColumn("tx_hash", F.coalesce("stored.tx_hash", F.lit("")))
            .withColumn("block_number", F.coalesce("stored.block_number", F.lit(0)).cast("long"))
            .withColumn("block_hash", F.coalesce("stored.block_hash", F.col("block_root")))
            .withColumn("enriched", F.col("stored").isNotNull())
            .drop("stored")
        )
    else:
        enriched = (
            narrow.withColumn("tx_hash", F.lit(""))
            .withColumn("block_number", F.lit(0).cast("long"))
            .withColumn("block_hash", F.col("block_root"))
            .withColumn("enriched", F.lit(False))
        )
    # The built blobs and nodes are narrow (no payload) and feed the
    # outcomes, the blocks and the catalog rows, so each is built once.
    blobs = nodes.with_metadata_node(enriched).checkpoint()
    built, shards = nodes.epoch_nodes_from_occurrences(blobs, params, threshold)
    built, shards = built.checkpoint(), shards.checkpoint()
    empties = nodes.empty_epoch_nodes(
        status.where((F.col("status") == "ok") & (F.col("blob_count") == 0)).select(*KEYS), params
    )
    cols = ["network", "epoch", "cid", "blob_count", "size_bytes", "index_type", "node_hex", "node_size", "children"]
    epochs = built.select(*cols).unionByName(empties.select(*cols))
    if not keep_payloads:
        return Indexed(status, blobs, epochs, shards, None)
    # One row for each payload of the fetched blobs is chosen on narrow columns,
    # so payloads that repeat stay where they are.
    needed = fetched.select("data_cid").where(F.col("data_cid").isNotNull()).distinct()
    first = written.groupBy("data_cid").agg(F.min("row").alias("row")).join(needed, "data_cid", "left_semi")
    payload_rows = merge.chosen_rows(written.select("row", F.col("data_cid").alias("cid"), "data"), first, "row").drop("row")
    return Indexed(status, blobs, epochs, shards, payload_rows)


def payload_blocks_of(ix: Indexed) -> DataFrame:
    """The distinct payload blocks (cid, codec, size_bytes, data, children) of indexed epochs."""
    return ix.payloads.select(
        "cid", F.lit("raw").alias("codec"), F.octet_length("data").cast("long").alias("size_bytes"),
        "data", F.array().cast("array<string>").alias("children"),
    )


def node_blocks_of(ix: Indexed) -> DataFrame:
    """Metadata, shard and epoch blocks of indexed epochs; some may repeat."""
    meta = ix.blobs.select(
        F.col("meta_cid").alias("cid"), F.lit("dag-cbor").alias("codec"),
        F.col("meta_size").cast("long").alias("size_bytes"), F.unhex("meta_hex").alias("data"),
        F.array("data_cid").alias("children"),
    )
    shards = dag.block_rows(ix.shards, "shard_hex", "shard_cid", "children")
    epochs = dag.block_rows(ix.epochs, "node_hex", "cid", "children")
    return meta.unionByName(shards).unionByName(epochs)


def dag_blocks_of(ix: Indexed) -> DataFrame:
    """All blocks (cid, codec, size_bytes, data, children) of indexed epochs."""
    return payload_blocks_of(ix).unionByName(node_blocks_of(ix))


def build_dag_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct blocks of every fully fetched epoch (unenriched), written with their links."""
    t = Tables(spark, base)
    ix = index_epochs(t.sidecar_responses, t.chain_params)
    # Payloads are distinct already, and no CID of a payload is one of a node.
    blocks = payload_blocks_of(ix).unionByName(node_blocks_of(ix).dropDuplicates(["cid"]))
    store = open_store(spark, None, "dag-blocks")
    blocks.select("cid", "codec", "size_bytes", "data").write.parquet(store._path("blocks"))
    blocks.select(F.col("cid").alias("parent"), F.posexplode("children").alias("position", "child")).write.parquet(
        store._path("links")
    )
    written = spark.read.parquet(store._path("blocks"))
    links = spark.read.parquet(store._path("links"))
    kids = links.groupBy("parent").agg(
        F.sort_array(F.collect_list(F.struct("position", "child"))).alias("k")
    ).select(F.col("parent").alias("cid"), F.transform("k", lambda x: x["child"]).alias("children"))
    return written.join(kids, "cid", "left").select(
        "cid", "codec", "size_bytes",
        F.coalesce(F.size("children"), F.lit(0)).cast("int").alias("child_count"),
        F.coalesce("children", F.array().cast("array<string>")).alias("children"),
    )


def block_sink(spark: SparkSession, base: str, hash_only: bool = False) -> DataFrame:
    """Write the fetched epochs' blocks into a store seeded with the block table."""
    t = Tables(spark, base)
    ix = index_epochs(t.sidecar_responses, t.chain_params)
    store = open_store(spark, base, "block-sink")
    return dag.store_new_blocks(store, dag_blocks_of(ix), hash_only=hash_only)


def empty_epoch_nodes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    status = landed.epoch_fetch_status(t.sidecar_responses, t.chain_params)
    empties = status.where((F.col("status") == "ok") & (F.col("blob_count") == 0)).select(*KEYS)
    return nodes.empty_epoch_nodes(empties, t.chain_params).select(*KEYS, "cid", "blob_count", "size_bytes")


# --------------------------------------------------------------------------
# Catalog writes


def blob_catalog_rows(blobs: DataFrame, params: DataFrame) -> DataFrame:
    """Catalog rows for built blobs (slot time from the chain parameters)."""
    p = F.broadcast(params.select("network", "seconds_per_slot", "genesis_time"))
    return blobs.join(p, "network").select(
        "commitment", "epoch", "slot",
        offset_time(F.col("genesis_time"), F.col("slot"), F.col("seconds_per_slot")).alias("slot_time"),
        "network", "blob_index", "data_cid", "meta_cid", "versioned_hash", "tx_hash", "block_number",
        "block_hash", "size_bytes", F.current_timestamp().alias("created_at"),
    )


def epoch_catalog_rows(epochs: DataFrame, params: DataFrame) -> DataFrame:
    """Catalog rows for built epoch nodes: slot = epoch x slots_per_epoch."""
    p = F.broadcast(params.select("network", "slots_per_epoch", "seconds_per_slot", "genesis_time"))
    first_slot = (F.col("epoch") * F.col("slots_per_epoch")).cast("long")
    return epochs.join(p, "network").select(
        "epoch", "network", first_slot.alias("slot"),
        offset_time(F.col("genesis_time"), first_slot, F.col("seconds_per_slot")).alias("epoch_time"),
        "cid", F.lit("").alias("car_path"), F.col("blob_count").cast("int"), "size_bytes",
        F.current_timestamp().alias("created_at"),
    )


def _touched(store: Store, name: str, updates: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Existing rows of the (network, epoch bucket) partitions an upsert touches.

    Those are the partitions of the updates and, when the key does not pin
    the partition (the commitment key), the partitions of existing rows that
    share a key with an update.  The join is on the partition columns, so
    untouched partitions are pruned at run time.
    """
    from blobtide.plans.store import epoch_bucket

    current = store.read_bucketed(name)
    keys = updates.select("network", epoch_bucket("epoch").alias("epoch_bucket"))
    if key is not None and not {"network", "epoch"} <= set(key):
        matched = current.join(updates.select(*key).distinct(), key, "left_semi").select("network", "epoch_bucket")
        keys = keys.unionByName(matched)
    keys = keys.distinct()
    return current.join(keys, ["network", "epoch_bucket"], "left_semi").drop("epoch_bucket")


def upsert_blob_rows(
    store: Store, updates: DataFrame, key: list[str] | None = None, replace: list[str] = REPLACED
) -> None:
    """Merge blob rows on the key, keeping identity fields on conflict."""
    key = key or BLOB_KEY
    merged = merge.merge_rows(_touched(store, "blob_rows", updates, key), updates, key, replace, BLOB_COLUMNS)
    store.replace_partitions("blob_rows", merged)


def upsert_epoch_rows(store: Store, updates: DataFrame) -> None:
    """Merge epoch rows on (network, epoch), replacing time, CID, count and size."""
    replace = ["epoch_time", "cid", "blob_count", "size_bytes", "created_at"]
    merged = merge.merge_rows(_touched(store, "epoch_rows", updates), updates, KEYS, replace, EPOCH_COLUMNS)
    store.replace_partitions("epoch_rows", merged)


def move_cursor(store: Store, kind: str, targets: DataFrame) -> None:
    """Raise ``<kind>_<network>`` cursors to ``targets`` (network, value), never lower."""
    current = store.read("progress_cursors")
    upd = targets.where(F.col("value").isNotNull()).select(
        F.concat(F.lit(f"{kind}_"), F.col("network")).alias("key"), F.col("value").cast("long").alias("new")
    )
    merged = current.join(upd, "key", "full_outer").select(
        "key", F.greatest(F.col("value"), F.col("new")).alias("value")
    )
    store.replace("progress_cursors", merged)


# --------------------------------------------------------------------------
# The backfill job


@dataclass
class Backfill:
    """A planned backfill: outcomes and everything it will write."""

    result: DataFrame      # network, epoch, outcome, cid, blob_count, size_bytes (checkpointed)
    blocks: DataFrame      # payload, metadata, shard and epoch blocks
    blob_rows: DataFrame   # catalog rows of the indexed epochs' blobs
    epoch_rows: DataFrame  # catalog rows of indexed and rebuilt epochs


def plan_backfill(
    store: Store,
    responses: DataFrame,
    beacon_blocks: DataFrame,
    exec_blocks: DataFrame,
    params: DataFrame,
    requested: DataFrame | None = None,
    threshold: int = nodes.DEFAULT_THRESHOLD,
) -> Backfill:
    """Classify and build the requested epochs against the store's catalog.

    outcome: 'skipped' (epoch row exists), 'rebuilt' (blob rows exist; the
    node is built from them), 'failed' (fetch incomplete or invalid, or a
    stored metadata CID malformed, so that no node can be built) or 'indexed'.  The outcomes are checkpointed, so they reflect the catalog
    as it was before anything is written.
    """
    if requested is None:
        requested = landed.requested_epochs(responses, params)
    requested = requested.select(*KEYS).distinct()
    epochs_now = store.read("epoch_rows").select(*KEYS).distinct().withColumn("has_epoch", F.lit(True))
    blobs_now = store.read("blob_rows")
    blob_keys = blobs_now.select(*KEYS).distinct().withColumn("has_blobs", F.lit(True))
    classified = (
        requested.join(epochs_now, KEYS, "left").join(blob_keys, KEYS, "left")
        .withColumn("has_epoch", F.coalesce("has_epoch", F.lit(False)))
        .withColumn("has_blobs", F.coalesce("has_blobs", F.lit(False)))
        .checkpoint()
    )
    to_fetch = classified.where(~F.col("has_epoch") & ~F.col("has_blobs")).select(*KEYS)
    to_rebuild = classified.where(~F.col("has_epoch") & F.col("has_blobs")).select(*KEYS)

    ix = index_epochs(responses, params, to_fetch, beacon_blocks, exec_blocks, threshold)
    rebuilt_rows = dag.valid_meta_epochs(blobs_now.join(to_rebuild, KEYS, "left_semi"))
    rebuilt, rebuilt_shards = nodes.epoch_nodes_from_occurrences(rebuilt_rows, params, threshold)
    cols = ["network", "epoch", "cid", "blob_count", "size_bytes", "node_hex", "children"]
    new_epochs = ix.epochs.select(*cols).unionByName(rebuilt.select(*cols))

    outcome = (
        F.when(F.col("has_epoch"), "skipped")
        .when(F.col("cid").isNull(), "failed")
        .when(F.col("has_blobs"), "rebuilt")
        .when(F.col("status") == "ok", "indexed")
        .otherwise("failed")
    )
    built = F.col("outcome").isin("indexed", "rebuilt")
    result = (
        classified.join(ix.status.select(*KEYS, "status"), KEYS, "left")
        .join(new_epochs.select(*KEYS, "cid", "blob_count", "size_bytes"), KEYS, "left")
        .select(*KEYS, outcome.alias("outcome"), "cid", F.col("blob_count").cast("int"), "size_bytes")
        .withColumn("cid", F.when(built, F.col("cid")))
        .withColumn("blob_count", F.when(built, F.col("blob_count")))
        .withColumn("size_bytes", F.when(built, F.col("size_bytes")))
        .checkpoint()
    )
    blocks = dag_blocks_of(ix).unionByName(dag.block_rows(rebuilt_shards, "shard_hex", "shard_cid", "children"))
    blocks = blocks.unionByName(dag.block_rows(rebuilt, "node_hex", "cid", "children"))
    done = result.where(built).select(*KEYS, "cid", "blob_count", "size_bytes")
    return Backfill(result, blocks, blob_catalog_rows(ix.blobs, params), epoch_catalog_rows(done, params))


def unbroken_prefix(result: DataFrame) -> DataFrame:
    """Per network, the highest epoch with no failed epoch at or below it (network, value)."""
    per_net = result.groupBy("network").agg(F.min(F.when(F.col("outcome") == "failed", F.col("epoch"))).alias("f"))
    return (
        result.join(per_net, "network")
        .where((F.col("outcome") != "failed") & (F.col("f").isNull() | (F.col("epoch") < F.col("f"))))
        .groupBy("network")
        .agg(F.max("epoch").alias("value"))
    )


def before_first_hole(epochs: DataFrame, starts: DataFrame) -> DataFrame:
    """Per network, the last of the epochs that follow each other from its start on (network, value).

    ``starts`` (network, next) has a row per network.  A network without its
    start epoch gets no row.
    """
    ahead = epochs.select(*KEYS).distinct().join(starts, "network").where(F.col("epoch") >= F.col("next"))
    followed = epochs.select("network", (F.col("epoch") - 1).alias("epoch"))
    ends = ahead.join(followed, KEYS, "left_anti").groupBy("network").agg(F.min("epoch").alias("value"))
    return ends.join(ahead.where(F.col("epoch") == F.col("next")), "network", "left_semi")


def backfill_starts(store: Store, params: DataFrame) -> DataFrame:
    """The epoch after each network's backfill cursor, or its start epoch without one (network, next)."""
    cursors = catalog.cursor_values(store.read("progress_cursors")).select("network", "backfill")
    after = F.when(F.col("backfill") > 0, F.col("backfill") + 1).otherwise(F.col("start_epoch"))
    return params.select("network", "start_epoch").join(cursors, "network", "left").select("network", after.alias("next"))


def apply_backfill(store: Store, plan: Backfill, params: DataFrame) -> None:
    """Write a planned backfill in crash-safe order.

    Blocks first, then blob rows, then epoch rows (an epoch row marks its
    epoch done), and one root refresh at the end.  Callers move their cursor
    afterwards.
    """
    dag.store_new_blocks(store, plan.blocks)
    upsert_blob_rows(store, plan.blob_rows.checkpoint())
    upsert_epoch_rows(store, plan.epoch_rows.checkpoint())
    dag.root_refresh_into(store, params)


def index_landed_epochs_into(
    store: Store,
    responses: DataFrame,
    beacon_blocks: DataFrame,
    exec_blocks: DataFrame,
    params: DataFrame,
    requested: DataFrame | None = None,
    threshold: int = nodes.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Index requested epochs into the store and return one outcome per epoch.

    The backfill cursor moves up to the first epoch that is not cataloged.
    """
    plan = plan_backfill(store, responses, beacon_blocks, exec_blocks, params, requested, threshold)
    apply_backfill(store, plan, params)
    move_cursor(store, "backfill", before_first_hole(store.read("epoch_rows"), backfill_starts(store, params)))
    return plan.result


def index_landed_epochs(
    spark: SparkSession,
    base: str,
    network: str | None = None,
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """Backfill landed epochs into a fresh store seeded from ``base``.

    With a network and an inclusive range, every epoch of it is requested
    (epochs without responses fail); by default every epoch with sidecar
    rows is.
    """
    t = Tables(spark, base)
    store = open_store(spark, base, "backfill")
    requested = landed.requested_epochs(t.sidecar_responses, t.chain_params, network, lo, hi)
    return index_landed_epochs_into(
        store, t.sidecar_responses, t.beacon_blocks, t.exec_blocks, t.chain_params, requested
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.
CHAIN_TIME_SQL = """
SELECT b.commitment, b.network, b.slot, b.epoch,
       b.slot // p.slots_per_epoch AS epoch_of_slot,
       b.epoch * p.slots_per_epoch AS first_slot,
       p.genesis_time + to_seconds(b.slot * p.seconds_per_slot) AS slot_time,
       p.genesis_time + to_seconds(b.epoch * p.slots_per_epoch * p.seconds_per_slot) AS epoch_time
FROM blob_rows b JOIN chain_params p ON p.network = b.network
"""

EXECUTION_PAYLOAD_SCAN_SQL = """
WITH latest AS (
  SELECT network, block_root, body FROM beacon_blocks WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY network, block_root ORDER BY fetched_at DESC, request_id DESC) = 1
),
p AS (
  SELECT network, block_root,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data.message.body.execution_payload.block_hash') END AS block_hash,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data.message.body.execution_payload.block_number') END AS num
  FROM latest
)
SELECT network, block_root, block_hash,
       CASE WHEN coalesce(block_hash <> '', false) THEN TRY_CAST(num AS BIGINT) END AS block_number,
       coalesce(block_hash <> '', false) AS has_payload
FROM p
"""
