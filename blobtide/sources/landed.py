"""Landed beacon and execution API responses as DataFrames.

The raw tables hold one request per row with the JSON reply as text:

* ``sidecar_responses`` — blob sidecars per slot (network, slot, status,
  body, fetched_at, request_id)
* ``beacon_blocks`` — beacon blocks per block root
* ``exec_blocks`` — execution blocks (JSON-RPC replies) per block hash

Rows may be duplicated byte for byte and a request may be retried; the
latest response per request key (fetched_at, then request_id) counts.
Winners are chosen with an aggregation on narrow columns (partial
aggregation map-side), so the large sidecar bodies are never shuffled to
pick them: every 200 body is parsed and hashed where it is read, and only
the narrow per-blob results travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.functions.text import strip_0x
from blobtide.operators import merge

SIDECAR_BODY = (
    "struct<data:array<struct<block_root:string,index:string,slot:string,"
    "block_parent_root:string,proposer_index:string,blob:string,"
    "kzg_commitment:string,kzg_proof:string>>>"
)
BEACON_BODY = (
    "struct<data:struct<message:struct<body:struct<execution_payload:"
    "struct<block_hash:string,block_number:string>>>>>"
)
EXEC_BODY = (
    "struct<result:struct<transactions:array<struct<hash:string,type:string,"
    "blobVersionedHashes:array<string>>>>,error:struct<code:int,message:string>>"
)


# Replies named by network, slot and request that may be broadcast: under 10 MB.
BROADCAST_REPLIES = 100_000


def only_named(rows: DataFrame, names: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are among ``names``, found before their bodies are read on.

    Up to ``BROADCAST_REPLIES`` names are broadcast; more are joined.
    """
    names = names.select(*keys).distinct().checkpoint()
    return rows.join(F.broadcast(names) if names.count() <= BROADCAST_REPLIES else names, keys, "left_semi")


def decode_hex(col: Column) -> Column:
    """Bytes of hex text after an optional '0x'.

    Odd-length text is left-padded with '0'; any non-hex character gives
    NULL.  Letters may be in either case.
    """
    return F.unhex(strip_0x(col))


def versioned_hash(commitment_bytes: Column) -> Column:
    """'0x01' + the last 62 hex digits of the SHA-256 of the commitment."""
    return F.concat(F.lit("0x01"), F.substring(F.sha2(commitment_bytes, 256), 3, 62))


def with_epoch(df: DataFrame, params: DataFrame) -> DataFrame:
    """Attach slots_per_epoch and epoch = slot div slots_per_epoch.

    The chain parameter table holds one row per network and does not grow,
    so it is broadcast.
    """
    p = F.broadcast(params.select("network", "slots_per_epoch"))
    return df.join(p, "network").withColumn(
        "epoch", F.expr("slot div slots_per_epoch").cast("long")
    )


# --------------------------------------------------------------------------
# Blob sidecars


def slot_winners(responses: DataFrame) -> DataFrame:
    """Latest response per (network, slot): request_id and status."""
    win = responses.groupBy("network", "slot").agg(
        F.max(F.struct("fetched_at", "request_id", "status")).alias("w")
    )
    return win.select(
        "network", "slot",
        F.col("w.request_id").alias("request_id"),
        F.col("w.status").alias("status"),
    )


def replies_to_parse(responses: DataFrame, params: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """The latest 200 replies of the requested epochs' slots, so that no other body is parsed.

    They are chosen on narrow columns.  Each network's range of slots reaches
    the Parquet scan.  Up to ``BROADCAST_REPLIES`` exact replies are broadcast;
    beyond that, older replies in the range pass too, and callers drop their
    sidecars after parsing, as they must in any case.
    """
    if requested is None:
        requested = requested_epochs(responses, params)
    keys = ["network", "slot", "request_id"]
    wanted = (
        with_epoch(slot_winners(responses).where(F.col("status") == 200), params)
        .join(requested.select("network", "epoch").distinct(), ["network", "epoch"], "left_semi")
        .select(*keys)
        .checkpoint()
    )
    spans = wanted.groupBy("network").agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"), F.count("*").alias("n")).collect()
    inside = F.lit(False)
    for s in spans:
        inside = inside | ((F.col("network") == s["network"]) & F.col("slot").between(s["lo"], s["hi"]))
    near = responses.where(inside)
    if sum(s["n"] for s in spans) > BROADCAST_REPLIES:
        return near
    return near.join(F.broadcast(wanted), keys, "left_semi")


def parse_sidecars(responses: DataFrame, params: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per sidecar of every 200 response, decoded where it is read.

    Columns: network, slot, epoch, request_id, pos, blob_index, commitment,
    block_root, data_cid, size_bytes, versioned_hash, valid, bad_payload
    and, with ``keep_payload``, blob_hex and data.  ``valid`` means blob and
    commitment both decode; ``bad_payload`` means the blob text is not hex
    or the commitment has odd length.  Slot and epoch come from the request
    row.  An unparseable body yields one row with bad_payload set.
    """
    ok = responses.where(F.col("status") == 200)
    parsed = ok.select(
        "network", "slot", "request_id",
        F.from_json("body", SIDECAR_BODY).alias("b"),
        F.json_object_keys("body").isNull().alias("unparseable"),
    )
    exploded = parsed.select(
        "network", "slot", "request_id", "unparseable",
        F.posexplode_outer(F.when(~F.col("unparseable"), F.col("b.data"))).alias("pos", "s"),
    ).where(F.col("unparseable") | F.col("s").isNotNull())
    data = decode_hex(F.col("s.blob"))
    commitment = F.col("s.kzg_commitment")
    commitment_hex = strip_0x(commitment)
    c_bytes = F.unhex(commitment_hex)
    out = exploded.select(
        "network", "slot", "request_id", "pos", "unparseable",
        F.coalesce(F.col("s.index").try_cast("int"), F.lit(0)).alias("blob_index"),
        commitment.alias("commitment"),
        F.col("s.block_root").alias("block_root"),
        F.col("s.blob").alias("blob_hex"),
        data.alias("data"),
        c_bytes.alias("c_bytes"),
        (F.length(commitment_hex) % 2 == 1).alias("odd_commitment"),
    )
    out = (
        out.withColumn("valid", F.col("data").isNotNull() & F.col("c_bytes").isNotNull())
        .withColumn(
            "bad_payload",
            F.col("unparseable") | F.col("data").isNull() | F.coalesce(F.col("odd_commitment"), F.lit(True)),
        )
        .withColumn("data_cid_hex", F.when(F.col("data").isNotNull(), cidf.raw_cid_hex(F.col("data"))))
        .withColumn("data_cid", cidf.cid_text_from_hex(F.col("data_cid_hex")))
        .withColumn("size_bytes", F.octet_length("data").cast("long"))
        .withColumn("versioned_hash", F.when(F.col("c_bytes").isNotNull(), versioned_hash(F.col("c_bytes"))))
    )
    out = with_epoch(out, params)
    cols = list(NARROW)
    if keep_payload:
        cols += ["blob_hex", "data"]
    return out.select(*cols)


NARROW = [
    "network", "slot", "epoch", "request_id", "pos", "blob_index", "commitment", "block_root",
    "data_cid", "size_bytes", "versioned_hash", "valid", "bad_payload", "unparseable",
]


def distinct_sidecars(parsed: DataFrame) -> DataFrame:
    """Drop sidecars of copied response rows.

    Copies of a response share its request_id, so (request_id, position in
    the body) identifies a sidecar.  Callers apply this to narrow rows, so
    the shuffle carries no payload.
    """
    return parsed.dropDuplicates(["request_id", "pos"])


def requested_epochs(
    responses: DataFrame,
    params: DataFrame,
    network: str | None = None,
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """(network, epoch) pairs to scan.

    With a range, every integer epoch lo..hi of the network (an empty range
    gives none); otherwise every epoch with any response row.
    """
    if lo is not None and hi is not None:
        if network is None:
            raise ValueError("a range needs a network")
        if hi < lo:
            return params.sparkSession.createDataFrame([], "network string, epoch bigint")
        return (
            params.sparkSession.range(lo, hi + 1)
            .select(F.lit(network).alias("network"), F.col("id").alias("epoch"))
        )
    df = responses if network is None else responses.where(F.col("network") == network)
    return with_epoch(df.select("network", "slot"), params).select("network", "epoch").distinct()


def answered_slots(responses: DataFrame, params: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Per requested epoch: slots_per_epoch, slots_seen, slots_ok (latest reply 200 or 404) and missed_slots (404)."""
    if requested is None:
        requested = requested_epochs(responses, params)
    slots = with_epoch(slot_winners(responses), params).groupBy("network", "epoch").agg(
        F.count("*").alias("slots_seen"),
        F.count_if(F.col("status").isin(200, 404)).alias("slots_ok"),
        F.count_if(F.col("status") == 404).cast("int").alias("missed_slots"),
    )
    p = F.broadcast(params.select("network", "slots_per_epoch"))
    epochs = requested.select("network", "epoch").distinct().join(p, "network")
    return epochs.join(slots, ["network", "epoch"], "left").fillna(0, ["slots_seen", "slots_ok", "missed_slots"])


def epoch_fetch_status(
    responses: DataFrame,
    params: DataFrame,
    requested: DataFrame | None = None,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Per requested epoch: ok, missing_slot, error or bad_payload.

    missing_slot: a slot of the epoch has no response row; error: a slot's
    latest response is neither 200 nor 404; bad_payload: a winning 200 body
    holds a blob that is not hex or a commitment of odd length.
    missed_slots counts latest 404s; blob_count counts sidecars (0 unless ok).
    ``parsed`` reuses sidecars already parsed by ``parse_sidecars``.
    """
    answered = answered_slots(responses, params, requested)
    winners = with_epoch(slot_winners(responses), params)
    if parsed is None:
        parsed = parse_sidecars(responses, params)
    blobs = (
        distinct_sidecars(parsed.select(*NARROW))
        .join(winners.select("network", "slot", "request_id"), ["network", "slot", "request_id"], "left_semi")
        .groupBy("network", "epoch")
        .agg(
            F.count_if(~F.col("unparseable")).cast("int").alias("sidecars"),
            F.bool_or("bad_payload").alias("bad"),
        )
    )
    j = answered.join(blobs, ["network", "epoch"], "left")
    status = (
        F.when(F.col("slots_seen") < F.col("slots_per_epoch"), "missing_slot")
        .when(F.col("slots_ok") < F.col("slots_seen"), "error")
        .when(F.coalesce("bad", F.lit(False)), "bad_payload")
        .otherwise("ok")
    )
    return j.select(
        "network", "epoch", status.alias("status"),
        F.coalesce("missed_slots", F.lit(0)).cast("int").alias("missed_slots"),
        F.when(status == "ok", F.coalesce("sidecars", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("blob_count"),
    )


def latest_replies(responses: DataFrame, params: DataFrame, epochs: DataFrame) -> DataFrame:
    """The latest reply of each slot of the given epochs, if it has status 200, once each.

    Replies that do not count are found on narrow columns.  They are few, so
    they are broadcast, and the bodies of all others stay where they are read.
    """
    keys = ["network", "slot", "request_id"]
    named = responses.where((F.col("status") == 200) & F.col("request_id").isNotNull())
    replies = only_named(with_epoch(named, params), epochs, ["network", "epoch"])
    latest = slot_winners(responses).where(F.col("status") == 200).select(*keys)
    older = replies.select(*keys).distinct().join(latest, keys, "left_anti").checkpoint()
    if older.count() > BROADCAST_REPLIES:
        parts = -(-replies.select("slot").count() // merge.ROWS_OF_A_TASK)
        replies = replies.repartition(parts, *keys).join(latest, keys, "left_semi")
    else:
        replies = replies.join(F.broadcast(older), keys, "left_anti")
    return merge.without_copies(replies, "request_id").drop("slots_per_epoch", "epoch")


def sidecar_scan(responses: DataFrame, params: DataFrame, requested: DataFrame | None = None, keep_payload: bool = True) -> DataFrame:
    """Sidecars of epochs whose every slot has a latest 200 or 404 response."""
    # Whether an epoch is complete shows without its bodies, so only those that count are parsed, once.
    params = params.dropDuplicates(["network"])
    answered = answered_slots(responses, params, requested)
    usable = answered.where("slots_seen >= slots_per_epoch and slots_ok = slots_seen").select("network", "epoch")
    return parse_sidecars(latest_replies(responses, params, usable), params, keep_payload).where(~F.col("unparseable"))


# --------------------------------------------------------------------------
# Beacon and execution blocks


def execution_payloads(beacon_blocks: DataFrame) -> DataFrame:
    """Execution block hash and number per (network, block_root), latest 200 reply.

    Bodies are parsed where they are read; only the two extracted fields
    travel through the aggregation that picks the latest reply.
    """
    p = F.from_json(F.col("body"), BEACON_BODY)["data"]["message"]["body"]["execution_payload"]
    parsed = beacon_blocks.where(F.col("status") == 200).select(
        "network", "block_root", "fetched_at", "request_id",
        p["block_hash"].alias("block_hash"), p["block_number"].alias("number_text"),
    )
    latest = parsed.groupBy("network", "block_root").agg(
        F.max(F.struct("fetched_at", "request_id", "block_hash", "number_text")).alias("w")
    )
    block_hash = F.col("w.block_hash")
    has_payload = F.coalesce(block_hash != "", F.lit(False))
    return latest.select(
        "network", "block_root",
        block_hash.alias("block_hash"),
        F.when(has_payload, F.col("w.number_text").try_cast("long")).alias("block_number"),
        has_payload.alias("has_payload"),
    )


def blob_tx_index(exec_blocks: DataFrame) -> DataFrame:
    """Versioned hash (lowercased) to the last transaction listing it, per block."""
    parsed = exec_blocks.select(
        "network", "block_hash", "fetched_at", "request_id",
        F.from_json("body", EXEC_BODY)["result"].alias("result"),
    ).where(F.col("result").isNotNull())
    latest = parsed.groupBy("network", "block_hash").agg(
        F.max(F.struct("fetched_at", "request_id", "result")).alias("w")
    )
    txs = latest.select(
        "network", "block_hash", F.posexplode(F.col("w.result.transactions")).alias("tx_pos", "tx")
    )
    hashes = txs.select(
        "network", "block_hash", "tx_pos", F.col("tx.hash").alias("tx_hash"),
        F.explode(F.col("tx.blobVersionedHashes")).alias("vh"),
    )
    return hashes.groupBy("network", "block_hash", F.lower("vh").alias("versioned_hash")).agg(
        F.max_by("tx_hash", "tx_pos").alias("tx_hash")
    )


def enriched_from(blobs: DataFrame, beacon_blocks: DataFrame, exec_blocks: DataFrame) -> DataFrame:
    """``tx_enrich`` from landed replies, of which only those of the blobs' own blocks are parsed."""
    payloads = execution_payloads(only_named(beacon_blocks, blobs, ["network", "block_root"])).checkpoint()
    named = payloads.where("has_payload").select("network", "block_hash")
    return tx_enrich(blobs, payloads, blob_tx_index(only_named(exec_blocks, named, ["network", "block_hash"])))


def tx_enrich(blobs: DataFrame, payloads: DataFrame, tx_index: DataFrame) -> DataFrame:
    """Attach transaction fields to blobs, all or nothing per blob.

    ``blobs`` needs network, block_root and versioned_hash.  A blob is
    enriched when its block root has an execution payload and that block
    lists its versioned hash (compared in lower case).  Otherwise tx_hash is
    '', block_number 0 and block_hash the beacon block root.  Joins are
    keyed by block, never by the (possibly hot) blob hash alone.
    """
    p = payloads.select(
        "network", "block_root",
        F.col("block_hash").alias("el_block_hash"),
        F.col("block_number").alias("el_block_number"),
        "has_payload",
    )
    t = tx_index.select(
        "network",
        F.col("block_hash").alias("el_block_hash"),
        F.col("versioned_hash").alias("vh_lower"),
        F.col("tx_hash").alias("el_tx_hash"),
    )
    j = (
        blobs.withColumn("vh_lower", F.lower("versioned_hash"))
        .join(p, ["network", "block_root"], "left")
        .join(t, ["network", "el_block_hash", "vh_lower"], "left")
    )
    enriched = F.coalesce(F.col("has_payload"), F.lit(False)) & F.col("el_tx_hash").isNotNull()
    return (
        j.withColumn("enriched", enriched)
        .withColumn("tx_hash", F.when(enriched, F.col("el_tx_hash")).otherwise(F.lit("")))
        .withColumn(
            "block_number",
            F.when(enriched, F.coalesce(F.col("el_block_number"), F.lit(0))).otherwise(F.lit(0)).cast("long"),
        )
        .withColumn("block_hash", F.when(enriched, F.col("el_block_hash")).otherwise(F.col("block_root")))
        .drop("vh_lower", "el_block_hash", "el_block_number", "has_payload", "el_tx_hash")
    )
