"""Catalog reports: scans, summaries, rankings, cursors and reference rows.

Inputs are the catalog tables:

* ``epochs`` — network, epoch, slot, epoch_time, cid, blob_count,
  size_bytes (one row per network and epoch)
* ``blobs`` — one row per cataloged blob with its CIDs and chain fields
* ``cursors`` — key, value with keys ``live_<network>`` and
  ``backfill_<network>``; a stored 0 means unset where noted
* ``params`` — chain parameters, one row per network (fixed and tiny,
  so it is broadcast)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.operators import ranges


def cursor_values(cursors: DataFrame) -> DataFrame:
    """Pivot stored cursors to one row per network: live, backfill."""
    parsed = cursors.select(
        F.regexp_extract("key", r"^(live|backfill)_", 1).alias("kind"),
        F.regexp_replace("key", r"^(live|backfill)_", "").alias("network"),
        F.col("value").cast("long").alias("value"),
    ).where(F.col("kind") != "")
    return parsed.groupBy("network").agg(
        F.max(F.when(F.col("kind") == "live", F.col("value"))).alias("live"),
        F.max(F.when(F.col("kind") == "backfill", F.col("value"))).alias("backfill"),
    )


def epoch_catalog_scan(epochs: DataFrame, network: str | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """A network's epoch rows in epoch order, optionally within lo..hi."""
    df = epochs
    if network is not None:
        df = df.where(F.col("network") == network)
    if lo is not None:
        df = df.where(F.col("epoch") >= lo)
    if hi is not None:
        df = df.where(F.col("epoch") <= hi)
    return df.select(
        "epoch", "cid", "size_bytes", F.col("blob_count").cast("int"), "epoch_time"
    ).orderBy("epoch")


def blob_catalog_scan(blobs: DataFrame, network: str | None = None, epochs: DataFrame | None = None) -> DataFrame:
    """Blob rows of chosen epochs as builder input, with an epoch validity flag.

    ``epochs`` (network, epoch) selects epochs; by default every epoch with
    blob rows.  epoch_valid is true when every row of the epoch has a
    well-formed data_cid and meta_cid.
    """
    df = blobs
    if network is not None:
        df = df.where(F.col("network") == network)
    if epochs is not None:
        df = df.join(epochs.select("network", "epoch").distinct(), ["network", "epoch"], "left_semi")
    df = df.withColumn(
        "row_valid", cidf.is_cid_text(F.col("data_cid")) & cidf.is_cid_text(F.col("meta_cid"))
    )
    validity = df.groupBy("network", "epoch").agg(F.bool_and("row_valid").alias("epoch_valid"))
    return df.join(validity, ["network", "epoch"]).select(
        "network", "epoch", "slot", "blob_index", "commitment", "versioned_hash", "tx_hash",
        "block_number", "block_hash", "data_cid", "meta_cid", "size_bytes", "epoch_valid",
    )


def summary_report(epochs: DataFrame, cursors: DataFrame, params: DataFrame) -> DataFrame:
    """One summary row per network of the chain parameters."""
    agg = epochs.groupBy("network").agg(
        F.count("*").alias("epoch_count"),
        F.count_if(F.col("blob_count") == 0).alias("zero_blob_epochs"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.sum("blob_count").cast("long").alias("total_blobs"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.max(F.struct(F.col("blob_count"), (-F.col("epoch")).alias("neg_epoch"))).alias("peak"),
        F.min("epoch_time").alias("first_time"),
        F.max("epoch_time").alias("last_time"),
    )
    cur = cursor_values(cursors)
    base = F.broadcast(params.select("network")).join(agg, "network", "left").join(cur, "network", "left")
    n = F.coalesce(F.col("epoch_count"), F.lit(0)).cast("long")
    expected = F.when(n > 0, F.col("last_epoch") - F.col("first_epoch") + 1).otherwise(F.lit(0)).cast("long")
    return base.select(
        "network",
        n.alias("epoch_count"),
        F.coalesce("zero_blob_epochs", F.lit(0)).cast("long").alias("zero_blob_epochs"),
        "first_epoch",
        "last_epoch",
        expected.alias("expected_epochs"),
        (expected - n).alias("gap_count"),
        F.when(expected > 0, F.round(F.lit(100.0) * n / expected, 2)).otherwise(F.lit(0.0)).alias("coverage_pct"),
        F.coalesce("total_blobs", F.lit(0)).cast("long").alias("total_blobs"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.when(n > 0, F.round(F.col("total_blobs") / n, 1)).alias("mean_blobs"),
        F.when(n > 0, F.floor(F.col("total_bytes") / n)).cast("long").alias("mean_bytes"),
        F.coalesce(F.col("peak.blob_count"), F.lit(0)).cast("int").alias("peak_blob_count"),
        (-F.col("peak.neg_epoch")).alias("peak_epoch"),
        "first_time",
        "last_time",
        (F.unix_timestamp("last_time") - F.unix_timestamp("first_time")).cast("long").alias("elapsed_seconds"),
        F.col("live").alias("live_cursor"),
        F.col("backfill").alias("backfill_cursor"),
    )


def top_epochs(epochs: DataFrame, n: int = 10, network: str | None = None) -> DataFrame:
    """The n epochs with the most blobs (ties: epoch, then network)."""
    df = epochs if network is None else epochs.where(F.col("network") == network)
    top = df.select("network", "epoch", "blob_count", "size_bytes", "epoch_time").orderBy(
        F.desc("blob_count"), F.asc("epoch"), F.asc("network")
    ).limit(n)
    # At most n rows remain, so a global ranking window is cheap here.
    w = Window.orderBy(F.desc("blob_count"), F.asc("epoch"), F.asc("network"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "network", "epoch", F.col("blob_count").cast("int"), "size_bytes", "epoch_time",
    )


def monthly_stats(epochs: DataFrame) -> DataFrame:
    """Calendar-month (UTC) totals per network; rows without a time are left out."""
    return (
        epochs.where(F.col("epoch_time").isNotNull())
        .groupBy("network", F.date_trunc("month", "epoch_time").alias("month"))
        .agg(
            F.count("*").alias("epoch_count"),
            F.sum("blob_count").cast("long").alias("blob_count"),
            F.sum("size_bytes").cast("long").alias("size_bytes"),
        )
    )


def epoch_gap_ranges(epochs: DataFrame) -> DataFrame:
    """Runs of missing epochs between each network's lowest and highest epoch."""
    return ranges.gap_ranges(epochs, ["network"])


def resume_points(cursors: DataFrame, epochs: DataFrame, params: DataFrame) -> DataFrame:
    """Effective live and backfill cursors and the next epoch of each lane."""
    cur = cursor_values(cursors)
    highest = epochs.groupBy("network").agg(F.max("epoch").alias("max_epoch"))
    base = F.broadcast(params.select("network", "start_epoch")).join(cur, "network", "left").join(highest, "network", "left")
    live = F.coalesce(F.when(F.col("live") > 0, F.col("live")), F.col("max_epoch"))
    backfill = F.when(F.col("backfill") > 0, F.col("backfill"))
    return base.select(
        "network",
        live.cast("long").alias("live_cursor"),
        backfill.cast("long").alias("backfill_cursor"),
        F.coalesce(live + 1, F.col("start_epoch")).cast("long").alias("next_live"),
        F.coalesce(backfill + 1, F.col("start_epoch")).cast("long").alias("next_backfill"),
    )


def finalized_epochs(polls: DataFrame) -> DataFrame:
    """Highest finalized epoch per network over successful, parseable polls."""
    epoch = F.get_json_object("body", "$.data.finalized.epoch").try_cast("long")
    return (
        polls.where(F.col("status") == 200)
        .select("network", epoch.alias("finalized"))
        .where(F.col("finalized").isNotNull())
        .groupBy("network")
        .agg(F.max("finalized").alias("finalized"))
    )


def ingest_plan(polls: DataFrame, cursors: DataFrame, epochs: DataFrame, params: DataFrame) -> DataFrame:
    """Live lane at the finalized tip and a backfill lane behind it."""
    rp = resume_points(cursors, epochs, params)
    fin = finalized_epochs(polls)
    j = rp.join(fin, "network")
    live = j.select(
        "network", F.lit("live").alias("lane"),
        F.greatest("next_live", "finalized").alias("lo"), F.lit(None).cast("long").alias("hi"),
    )
    back = j.where(F.col("next_backfill") <= F.col("finalized") - 1).select(
        "network", F.lit("backfill").alias("lane"),
        F.col("next_backfill").alias("lo"), (F.col("finalized") - 1).alias("hi"),
    )
    return live.unionByName(back)


def blob_refs(blobs: DataFrame, lo: int | None = None, hi: int | None = None, meta: bool = False) -> DataFrame:
    """Reference rows: versioned hash to stored data (and metadata) CID."""
    df = blobs
    if lo is not None:
        df = df.where(F.col("epoch") >= lo)
    if hi is not None:
        df = df.where(F.col("epoch") <= hi)
    return df.select(
        F.col("versioned_hash").alias("blob_hash"),
        F.lit("ipfs").alias("storage"),
        F.col("data_cid").alias("data_reference"),
        (F.col("meta_cid") if meta else F.lit(None).cast("string")).alias("meta_reference"),
        "epoch",
        "blob_index",
    )


def store_usage(blocks: DataFrame, capacity: int = 0) -> DataFrame:
    """Object count, bytes used and percent of capacity of the block store."""
    agg = blocks.agg(
        F.count("*").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes_used"),
        F.count_if(F.col("codec") == "raw").alias("raw_objects"),
        F.count_if(F.col("codec") == "dag-cbor").alias("cbor_objects"),
    )
    pct = F.lit(0.0) if capacity == 0 else F.round(F.lit(100.0) * F.col("bytes_used") / F.lit(capacity), 2)
    return agg.select("objects", "bytes_used", pct.alias("percent"), "raw_objects", "cbor_objects")


def reference_messages(blobs: DataFrame, epochs: DataFrame) -> DataFrame:
    """One notification body per cataloged epoch with blob rows.

    The body lists versionedHash, dataCid and metaCid of each blob row in
    (slot, blob_index, meta_cid) order.  Groups are epochs, whose size the
    chain bounds.
    """
    rows = blobs.join(epochs.select("network", "epoch").distinct(), ["network", "epoch"], "left_semi")
    ref = F.struct(
        F.col("slot"), F.col("blob_index"), F.col("meta_cid"),
        F.struct(
            F.col("versioned_hash").alias("versionedHash"),
            F.col("data_cid").alias("dataCid"),
            F.col("meta_cid").alias("metaCid"),
        ).alias("r"),
    )
    return (
        rows.groupBy("network", "epoch")
        .agg(F.sort_array(F.collect_list(ref)).alias("refs"))
        .select(
            "network",
            "epoch",
            F.to_json(F.struct(F.transform("refs", lambda x: x["r"]).alias("references"))).alias("body"),
            F.size("refs").cast("int").alias("blob_count"),
        )
    )
