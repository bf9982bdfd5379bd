"""Builders for the DAG nodes: blob metadata, epoch nodes, shards, pages, roots.

All functions are DataFrame to DataFrame and use only built-in
expressions.  A node's bytes are produced once as a hex column
(``*_hex``), and its CID and size are derived from that column.

Node layouts (keys listed here in encoded order):

* BlobMetadata: data (link to the raw payload), size, slot, epoch, index,
  txHash, blockHash, commitment, blockNumber, versionedHash
* EpochNode: slot (first slot of the epoch), blobs (index), epoch, network,
  blobCount, approximateSizeBytes
* inline index: type = "map", entries = {versioned hash: [metadata links]}
* sharded index: type = "hamt", shards = [shard links], shardSize = 256
* shard: {versioned hash: [metadata links]} for up to 256 hashes
* EpochPage: epochs = {decimal epoch: epoch link}
* NetworkRoot: type = "paged", pages = {decimal page start: page link},
  network, pageSize, latestEpoch, totalSizeBytes
* RangeNode: epochs = {decimal epoch: epoch link}, network, lastEpoch,
  firstEpoch, totalSizeBytes
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blobtide.functions import cbor
from blobtide.functions import cid as cidf
from blobtide.operators import ranges as ranges_mod

SHARD_SIZE = 256
DEFAULT_THRESHOLD = 5000
DEFAULT_PAGE_SIZE = 10000
MIN_PAGE_SIZE = 1000


def effective_page_size(page_size: int) -> int:
    """Page sizes below 1000 are raised to 1000."""
    return max(int(page_size), MIN_PAGE_SIZE)


# --------------------------------------------------------------------------
# Blob metadata


def metadata_node_hex(
    data_link_hex: Column,
    size: Column,
    slot: Column,
    epoch: Column,
    index: Column,
    tx_hash: Column,
    block_hash: Column,
    commitment: Column,
    block_number: Column,
    versioned_hash: Column,
) -> Column:
    """Hex encoding of a BlobMetadata node; text fields are taken verbatim."""
    return cbor.fixed_map(
        [
            ("data", data_link_hex),
            ("size", cbor.integer(size)),
            ("slot", cbor.integer(slot)),
            ("epoch", cbor.integer(epoch)),
            ("index", cbor.integer(index)),
            ("txHash", cbor.text(tx_hash)),
            ("blockHash", cbor.text(block_hash)),
            ("commitment", cbor.text(commitment)),
            ("blockNumber", cbor.integer(block_number)),
            ("versionedHash", cbor.text(versioned_hash)),
        ]
    )


def with_metadata_node(df: DataFrame, data_cid_col: str = "data_cid") -> DataFrame:
    """Add ``meta_hex``, ``meta_cid_hex``, ``meta_cid`` and ``meta_size``.

    Expects the catalog field names: data_cid (text), size_bytes, slot,
    epoch, blob_index, tx_hash, block_hash, commitment, block_number,
    versioned_hash.
    """
    node = metadata_node_hex(
        cidf.link_to_cid_text(F.col(data_cid_col)),
        F.col("size_bytes"),
        F.col("slot"),
        F.col("epoch"),
        F.col("blob_index"),
        F.col("tx_hash"),
        F.col("block_hash"),
        F.col("commitment"),
        F.col("block_number"),
        F.col("versioned_hash"),
    )
    return (
        df.withColumn("meta_hex", node)
        .withColumn("meta_cid_hex", cidf.cbor_cid_hex_of_node(F.col("meta_hex")))
        .withColumn("meta_cid", cidf.cid_text_from_hex(F.col("meta_cid_hex")))
        .withColumn("meta_size", cidf.node_size(F.col("meta_hex")))
    )


# --------------------------------------------------------------------------
# Epoch index


def occurrence_entries(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys..., versioned_hash) with the encoded list of links.

    ``occurrences`` needs versioned_hash, slot, blob_index and meta_cid (text).
    Occurrences are ordered by (slot, blob_index, meta_cid); repeats are kept.
    The result carries ``links_hex`` (a CBOR array of metadata links),
    ``occurrences`` and the ordered ``meta_cids``.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct("slot", "blob_index", "meta_cid"))
    )
    return (
        occurrences.groupBy(*keys, "versioned_hash")
        .agg(ordered.alias("occ"))
        .withColumn("meta_cids", F.transform("occ", lambda o: o["meta_cid"]))
        .withColumn("occurrences", F.size("meta_cids"))
        .withColumn(
            "links_hex",
            cbor.array_of(F.transform("meta_cids", lambda c: cidf.link_to_cid_text(c))),
        )
        .drop("occ")
    )


def _entry(key: Column, value_hex: Column, kids: Column | None = None) -> Column:
    return cbor.sorted_entry_struct(key, value_hex, kids)


def shard_nodes(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Cut each group's distinct versioned hashes into shards of 256.

    Hashes are ranked in plain lexicographic (byte) order within the group;
    shard n holds ranks 256n .. 256n+255.  Within a shard node the keys are
    encoded in dag-cbor order (length, then bytes).  Returns one row per
    (keys..., shard) with first_hash, last_hash, hash_count, shard_hex,
    shard_cid_hex and shard_cid.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("versioned_hash")) - 1
    ranked = entries.withColumn("shard", F.floor(rank / F.lit(SHARD_SIZE)).cast("int"))
    return (
        ranked.groupBy(*keys, "shard")
        .agg(
            F.min("versioned_hash").alias("first_hash"),
            F.max("versioned_hash").alias("last_hash"),
            F.count("*").cast("int").alias("hash_count"),
            F.collect_list(_entry(F.col("versioned_hash"), F.col("links_hex"), F.col("meta_cids"))).alias("ents"),
        )
        .withColumn("shard_hex", cbor.map_from_sorted_entries(F.col("ents")))
        .withColumn("children", cbor.children_of_sorted_entries(F.col("ents")))
        .withColumn("shard_cid_hex", cidf.cbor_cid_hex_of_node(F.col("shard_hex")))
        .withColumn("shard_cid", cidf.cid_text_from_hex(F.col("shard_cid_hex")))
        .drop("ents")
    )


def epoch_node_hex(
    first_slot: Column,
    index_hex: Column,
    epoch: Column,
    network: Column,
    blob_count: Column,
    size_bytes: Column,
) -> Column:
    return cbor.fixed_map(
        [
            ("slot", cbor.integer(first_slot)),
            ("blobs", index_hex),
            ("epoch", cbor.integer(epoch)),
            ("network", cbor.text(network)),
            ("blobCount", cbor.integer(blob_count)),
            ("approximateSizeBytes", cbor.integer(size_bytes)),
        ]
    )


def inline_index_hex(entries: Column) -> Column:
    """``{type: "map", entries: {...}}`` from an array of entry structs."""
    return cbor.fixed_map(
        [
            ("type", cbor.literal_text("map")),
            ("entries", cbor.map_from_sorted_entries(entries)),
        ]
    )


def sharded_index_hex(shard_links_hex: Column) -> Column:
    """``{type: "hamt", shards: [...], shardSize: 256}`` from ordered link hex."""
    return cbor.fixed_map(
        [
            ("type", cbor.literal_text("hamt")),
            ("shards", cbor.array_of(shard_links_hex)),
            ("shardSize", F.lit(cbor.head_literal(0, SHARD_SIZE))),
        ]
    )


def empty_index_hex() -> Column:
    return inline_index_hex(F.array().cast(cbor.EMPTY_ENTRIES))


def epoch_nodes_from_occurrences(
    occurrences: DataFrame,
    params: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    extra_keys: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Build epoch nodes (and shard nodes) from blob occurrences.

    ``occurrences``: network, epoch, slot, blob_index, versioned_hash,
    meta_cid, size_bytes; one row per occurrence (repeats kept).
    ``params``: network, slots_per_epoch (a dimension of a few rows).

    Returns ``(epochs, shards)``.  ``epochs`` has one row per (network,
    epoch): blob_count, size_bytes, index_type, node_hex, cid_hex, cid,
    node_size.  ``shards`` holds the shard nodes of sharded epochs.

    Shuffles: the occurrences are clustered once by (network, epoch); the
    per-hash, per-shard and per-epoch aggregations all reuse that
    partitioning.  Payloads never enter this plan.  ``extra_keys`` build
    several versions of one epoch side by side (one per extra key value).
    """
    keys = ["network", "epoch", *(extra_keys or [])]
    occ = occurrences.select(
        *keys, "slot", "blob_index", "versioned_hash", "meta_cid", "size_bytes"
    ).repartition(*keys)
    totals = occ.groupBy(*keys).agg(
        F.count("*").cast("int").alias("blob_count"),
        F.sum("size_bytes").cast("long").alias("size_bytes"),
    )
    entries = occurrence_entries(occ, keys)
    entries = entries.join(totals.select(*keys, "blob_count"), keys)
    inline_entries = entries.where(F.col("blob_count") < threshold)
    sharded_entries = entries.where(F.col("blob_count") >= threshold)

    inline = inline_entries.groupBy(*keys).agg(
        F.collect_list(_entry(F.col("versioned_hash"), F.col("links_hex"), F.col("meta_cids"))).alias("ents")
    ).select(
        *keys,
        inline_index_hex(F.col("ents")).alias("index_hex"),
        F.lit("map").alias("index_type"),
        cbor.children_of_sorted_entries(F.col("ents")).alias("children"),
    )

    shards = shard_nodes(sharded_entries.drop("blob_count"), keys)
    sharded = shards.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(
                F.struct("shard", cbor.link_from_cid_hex(F.col("shard_cid_hex")).alias("l"), F.col("shard_cid").alias("c"))
            )
        ).alias("sl")
    ).select(
        *keys,
        sharded_index_hex(F.transform("sl", lambda s: s["l"])).alias("index_hex"),
        F.lit("hamt").alias("index_type"),
        F.transform("sl", lambda s: s["c"]).alias("children"),
    )

    index = inline.unionByName(sharded)
    p = F.broadcast(params.select("network", "slots_per_epoch"))
    epochs = (
        totals.join(index, keys)
        .join(p, "network")
        .withColumn(
            "node_hex",
            epoch_node_hex(
                F.col("epoch") * F.col("slots_per_epoch"),
                F.col("index_hex"),
                F.col("epoch"),
                F.col("network"),
                F.col("blob_count"),
                F.col("size_bytes"),
            ),
        )
        .withColumn("cid_hex", cidf.cbor_cid_hex_of_node(F.col("node_hex")))
        .withColumn("cid", cidf.cid_text_from_hex(F.col("cid_hex")))
        .withColumn("node_size", cidf.node_size(F.col("node_hex")))
        .drop("index_hex", "slots_per_epoch")
    )
    return epochs, shards


def empty_epoch_nodes(epochs: DataFrame, params: DataFrame) -> DataFrame:
    """Nodes for scanned epochs with no blobs: an empty inline index.

    ``epochs``: network, epoch.  Adds blob_count 0, size_bytes 0, node_hex,
    cid_hex, cid and node_size.
    """
    p = F.broadcast(params.select("network", "slots_per_epoch"))
    return (
        epochs.join(p, "network")
        .withColumn("blob_count", F.lit(0))
        .withColumn("size_bytes", F.lit(0).cast("long"))
        .withColumn("index_type", F.lit("map"))
        .withColumn("children", F.array().cast("array<string>"))
        .withColumn(
            "node_hex",
            epoch_node_hex(
                F.col("epoch") * F.col("slots_per_epoch"),
                empty_index_hex(),
                F.col("epoch"),
                F.col("network"),
                F.lit(0),
                F.lit(0),
            ),
        )
        .withColumn("cid_hex", cidf.cbor_cid_hex_of_node(F.col("node_hex")))
        .withColumn("cid", cidf.cid_text_from_hex(F.col("cid_hex")))
        .withColumn("node_size", cidf.node_size(F.col("node_hex")))
        .drop("slots_per_epoch")
    )


# --------------------------------------------------------------------------
# Pages, network roots and range roots


def page_start(epoch: Column, page_size: int) -> Column:
    """(epoch div page_size) * page_size, in integer arithmetic."""
    return (epoch - F.pmod(epoch, F.lit(page_size).cast("long"))).cast("long")


def _epoch_link_entries(epoch: Column, cid_text: Column) -> Column:
    return _entry(epoch.cast("string"), cidf.link_to_cid_text(cid_text), F.array(cid_text))


def page_nodes(epochs: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page node per non-empty (network, page_start).

    ``epochs``: network, epoch, cid (well-formed text), size_bytes.
    page_start = (epoch div page_size) * page_size.  The page is bounded by
    page_size epochs, so each group is small whatever the data size.
    """
    ps = effective_page_size(page_size)
    return (
        epochs.withColumn("page_start", page_start(F.col("epoch"), ps))
        .groupBy("network", "page_start")
        .agg(
            F.count("*").cast("int").alias("epoch_count"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.sum("size_bytes").cast("long").alias("size_bytes"),
            F.collect_list(_epoch_link_entries(F.col("epoch"), F.col("cid"))).alias("ents"),
        )
        .withColumn(
            "node_hex",
            cbor.fixed_map([("epochs", cbor.map_from_sorted_entries(F.col("ents")))]),
        )
        .withColumn("children", cbor.children_of_sorted_entries(F.col("ents")))
        .withColumn("cid_hex", cidf.cbor_cid_hex_of_node(F.col("node_hex")))
        .withColumn("cid", cidf.cid_text_from_hex(F.col("cid_hex")))
        .withColumn("node_size", cidf.node_size(F.col("node_hex")))
        .drop("ents")
    )


def root_nodes(pages: DataFrame, networks: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One paged root per network of ``networks`` (network column).

    A network without pages gets a valid root with an empty page map and
    zeros.  The number of pages per network is epochs / page_size, so the
    per-network group stays small.
    """
    ps = effective_page_size(page_size)
    per_network = pages.groupBy("network").agg(
        F.count("*").cast("int").alias("page_count"),
        F.max("last_epoch").alias("latest_epoch"),
        F.sum("size_bytes").cast("long").alias("total_size_bytes"),
        F.collect_list(
            _entry(F.col("page_start").cast("string"), cbor.link_from_cid_hex(F.col("cid_hex")), F.array("cid"))
        ).alias("ents"),
    )
    empty = F.array().cast(cbor.EMPTY_ENTRIES)
    return (
        networks.select("network")
        .join(per_network, "network", "left")
        .select(
            "network",
            F.coalesce("page_count", F.lit(0)).alias("page_count"),
            F.coalesce("latest_epoch", F.lit(0).cast("long")).alias("latest_epoch"),
            F.coalesce("total_size_bytes", F.lit(0).cast("long")).alias("total_size_bytes"),
            F.coalesce("ents", empty).alias("ents"),
        )
        .withColumn("page_size", F.lit(ps))
        .withColumn("children", cbor.children_of_sorted_entries(F.col("ents")))
        .withColumn(
            "node_hex",
            cbor.fixed_map(
                [
                    ("type", cbor.literal_text("paged")),
                    ("pages", cbor.map_from_sorted_entries(F.col("ents"))),
                    ("network", cbor.text(F.col("network"))),
                    ("pageSize", cbor.integer(F.col("page_size"))),
                    ("latestEpoch", cbor.integer(F.col("latest_epoch"))),
                    ("totalSizeBytes", cbor.integer(F.col("total_size_bytes"))),
                ]
            ),
        )
        .withColumn("cid_hex", cidf.cbor_cid_hex_of_node(F.col("node_hex")))
        .withColumn("cid", cidf.cid_text_from_hex(F.col("cid_hex")))
        .withColumn("node_size", cidf.node_size(F.col("node_hex")))
        .drop("ents")
    )


def range_nodes(epochs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Unpaged roots over the epochs inside each inclusive range.

    ``epochs``: network, epoch, cid, size_bytes.  ``ranges``: network, lo, hi.
    Ranges with no epochs give no row; first and last epoch are those
    present.  The join is bucketed (see ``ranges.range_join``), so neither
    side needs to fit in memory.
    """
    joined = ranges_mod.range_join(
        epochs.select("network", "epoch", "cid", "size_bytes"), ranges, ["network"]
    )
    return (
        joined.groupBy("network", "lo", "hi")
        .agg(
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.count("*").cast("int").alias("epoch_count"),
            F.sum("size_bytes").cast("long").alias("total_size_bytes"),
            F.collect_list(_epoch_link_entries(F.col("epoch"), F.col("cid"))).alias("ents"),
        )
        .withColumn(
            "node_hex",
            cbor.fixed_map(
                [
                    ("epochs", cbor.map_from_sorted_entries(F.col("ents"))),
                    ("network", cbor.text(F.col("network"))),
                    ("lastEpoch", cbor.integer(F.col("last_epoch"))),
                    ("firstEpoch", cbor.integer(F.col("first_epoch"))),
                    ("totalSizeBytes", cbor.integer(F.col("total_size_bytes"))),
                ]
            ),
        )
        .withColumn("cid_hex", cidf.cbor_cid_hex_of_node(F.col("node_hex")))
        .withColumn("cid", cidf.cid_text_from_hex(F.col("cid_hex")))
        .withColumn("node_size", cidf.node_size(F.col("node_hex")))
        .withColumn("children", cbor.children_of_sorted_entries(F.col("ents")))
        .drop("ents")
    )
