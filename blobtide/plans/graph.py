"""The block graph: pins, root presence, reachability, path lookup and pinning.

The block store (``dag_blocks``: cid, codec, size_bytes, data) is a vertex
table; its edges are the links embedded in dag-cbor blocks.  Edges are
extracted once per job and checkpointed, and reachability is a breadth-first
walk of frontier joins, one per level, checkpointed at every level.  Reads
of the block store that need no bytes select only ``cid`` (and
``size_bytes``), so the Parquet scan skips the payload column.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.functions import links as L
from blobtide.functions import multibase
from blobtide.plans.store import open_store
from blobtide.session import Tables

PIN_BODY = "struct<Keys:map<string,struct<Type:string>>>"
BASE32_CID = r"^(b[a-z2-7]{58}|B[A-Z2-7]{58})\z"


# --------------------------------------------------------------------------
# Pins


def pin_set(listing: DataFrame) -> DataFrame:
    """Distinct pinned keys in canonical CID text (cid, parseable).

    Base32 keys of either case are lower-cased in Spark; the few keys in
    other forms go through the Arrow-batched canonicalizer.  Unparseable
    keys are kept verbatim.
    """
    keys = listing.select(F.explode(F.map_keys(F.from_json("body", PIN_BODY)["Keys"])).alias("key"))
    lower = F.lower(F.col("key"))
    hexed = cidf.cid_hex_from_text(lower)
    v1 = F.col("key").rlike(BASE32_CID) & hexed.startswith("01") & (F.substring(hexed, 5, 4) == "1220")
    base32 = keys.where(v1).select(lower.alias("cid"), F.lit(True).alias("parseable"))
    others = (
        keys.where(~v1)
        .withColumn("canon", multibase.canonical_cid(F.col("key")))
        .select(
            F.coalesce("canon", "key").alias("cid"),
            F.col("canon").isNotNull().alias("parseable"),
        )
    )
    return base32.unionByName(others).groupBy("cid").agg(F.bool_or("parseable").alias("parseable"))


def pin_scan(spark: SparkSession, base: str) -> DataFrame:
    return pin_set(Tables(spark, base).pin_listing)


def root_coverage(epochs: DataFrame, present_cids: DataFrame) -> DataFrame:
    """Per network: present, total, percent and the ascending missing epochs.

    The missing list holds epoch numbers of one network; epochs arrive at a
    fixed chain rate (225 a day on mainnet), so the list is bounded by the
    network's lifetime, not by the data volume.
    """
    found = present_cids.select("cid").distinct().withColumn("hit", F.lit(True))
    j = epochs.select("network", "epoch", "cid").join(found, "cid", "left")
    ok = cidf.is_cid_text(F.col("cid")) & F.coalesce(F.col("hit"), F.lit(False))
    agg = j.groupBy("network").agg(
        F.count_if(ok).alias("present"),
        F.count("*").alias("total"),
        F.sort_array(F.collect_list(F.when(~ok, F.col("epoch")))).alias("missing"),
    )
    pct = F.when(F.col("total") > 0, F.round(F.lit(100.0) * F.col("present") / F.col("total"), 2)).otherwise(F.lit(0.0))
    return agg.select("network", "present", "total", pct.alias("percent"), "missing")


def pin_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return root_coverage(t.epoch_rows, pin_set(t.pin_listing).where("parseable"))


def block_presence(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return root_coverage(t.epoch_rows, t.dag_blocks.select("cid"))


# --------------------------------------------------------------------------
# Edges and reachability


def block_edges(blocks: DataFrame) -> DataFrame:
    """(parent, position, child) for every link inside stored dag-cbor blocks."""
    return (
        blocks.where(F.col("codec") == "dag-cbor")
        .select(F.col("cid").alias("parent"), F.posexplode(L.children_hex(F.col("data"))).alias("position", "h"))
        .select("parent", "position", cidf.cid_text_from_hex(F.col("h")).alias("child"))
    )


def reachable(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct CIDs among ``start`` (cid) and whatever they reach over ``edges`` (parent, child).

    All start points share one visited set, so a block below many roots is
    visited once.  Use ``closure`` to know which root reaches what.
    """
    edges = edges.select("parent", "child").distinct().checkpoint()
    frontier = start.select("cid").distinct().checkpoint()
    seen = frontier
    while not frontier.isEmpty():
        found = frontier.join(edges, frontier["cid"] == edges["parent"]).select(F.col("child").alias("cid")).distinct()
        frontier = found.join(seen, "cid", "left_anti").checkpoint()
        seen = seen.unionByName(frontier)
    return seen


def closure(roots: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct blocks reachable from each root, with the fewest links to reach them.

    ``roots``: one column ``root``.  Returns root, cid, depth, present and
    complete (no reachable block of the root is missing).  Each level is a
    join of the new frontier with the edge table, minus the pairs already
    seen; the walk stops when a level adds nothing.
    """
    edges = block_edges(blocks).select("parent", "child").distinct().checkpoint()
    frontier = roots.select("root", F.col("root").alias("cid")).distinct().withColumn("depth", F.lit(0)).checkpoint()
    seen = frontier
    for depth in count(1):
        step = (
            frontier.join(edges, frontier["cid"] == edges["parent"])
            .select("root", F.col("child").alias("cid"))
            .distinct()
            .join(seen.select("root", "cid"), ["root", "cid"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if step.isEmpty():
            break
        seen = seen.unionByName(step)
        frontier = step
    stored = blocks.select("cid", F.col("size_bytes").alias("stored_size")).withColumn("present", F.lit(True))
    marked = seen.join(stored, "cid", "left").withColumn("present", F.coalesce("present", F.lit(False)))
    complete = marked.groupBy("root").agg(F.bool_and("present").alias("complete"))
    return marked.join(complete, "root").select("root", "cid", F.col("depth").cast("int"), "present", "complete", "stored_size")


def epoch_roots(epochs: DataFrame) -> DataFrame:
    return epochs.select(F.col("cid").alias("root")).where(F.col("root").isNotNull()).distinct()


def dag_closure(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return closure(epoch_roots(t.epoch_rows), t.dag_blocks).drop("stored_size")


def dag_stat(spark: SparkSession, base: str) -> DataFrame:
    """Per root: present distinct blocks, their total stored size, and missing blocks."""
    t = Tables(spark, base)
    c = closure(epoch_roots(t.epoch_rows), t.dag_blocks)
    return c.groupBy("root").agg(
        F.count_if("present").alias("block_count"),
        F.coalesce(F.sum(F.when(F.col("present"), F.col("stored_size"))), F.lit(0)).cast("long").alias("size_bytes"),
        F.count_if(~F.col("present")).alias("missing_count"),
    )


# --------------------------------------------------------------------------
# Path lookup


def labelled_edges(blocks: DataFrame) -> DataFrame:
    """(parent, path, child): each link of a stored dag-cbor block with its path inside it."""
    return (
        blocks.where(F.col("codec") == "dag-cbor")
        .select(F.col("cid").alias("parent"), F.explode(L.link_paths(F.col("data"))).alias("l"))
        .select("parent", F.col("l.path").alias("path"), cidf.cid_text_from_hex(F.col("l.child_hex")).alias("child"))
    )


def resolve_paths(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Resolve (root, path) requests to the CID of the link they name.

    At each hop the remaining path is split into every (prefix, rest) at a
    segment boundary and equi-joined with the labelled links of the current
    block on (parent, path); a hit with nothing left resolves the request,
    a hit with more left moves into the linked block.  The rest gets shorter
    with each hop, so the walk ends.  Unresolved requests get NULL.
    """
    edges = labelled_edges(blocks).checkpoint()
    reqs = requests.select("root", "path").distinct()
    state = reqs.select("root", "path", F.col("root").alias("cur"), F.col("path").alias("rest"))
    found = None
    while True:
        segs = F.split(F.col("rest"), "/")
        cuts = F.transform(
            F.sequence(F.lit(1), F.size(segs)),
            lambda k: F.struct(
                F.array_join(F.slice(segs, F.lit(1), k), "/").alias("prefix"),
                F.array_join(F.slice(segs, k + 1, F.greatest(F.size(segs) - k, F.lit(1))), "/").alias("remainder"),
                (k == F.size(segs)).alias("last"),
            ),
        )
        split = state.select("root", "path", "cur", F.explode(cuts).alias("c")).select(
            "root", "path", "cur", F.col("c.prefix").alias("prefix"),
            F.when(F.col("c.last"), F.lit("")).otherwise(F.col("c.remainder")).alias("remainder"),
        )
        hit = split.join(edges, (split["cur"] == edges["parent"]) & (split["prefix"] == edges["path"])).select(
            split["root"], split["path"], "remainder", "child"
        )
        done = hit.where(F.col("remainder") == "").select("root", "path", F.col("child").alias("cid"))
        found = done if found is None else found.unionByName(done)
        state = hit.where(F.col("remainder") != "").select(
            "root", "path", F.col("child").alias("cur"), F.col("remainder").alias("rest")
        ).checkpoint()
        if state.isEmpty():
            break
    return reqs.join(found.dropDuplicates(["root", "path"]), ["root", "path"], "left")


def dag_path_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Resolve blobs/entries/<versioned hash>/0/data from each blob's epoch root."""
    t = Tables(spark, base)
    reqs = t.blob_rows.select("network", "epoch", "versioned_hash").join(
        t.epoch_rows.select("network", "epoch", F.col("cid").alias("root")), ["network", "epoch"]
    ).select("root", F.concat(F.lit("blobs/entries/"), F.col("versioned_hash"), F.lit("/0/data")).alias("path"))
    return resolve_paths(reqs, t.dag_blocks)


# --------------------------------------------------------------------------
# Block fetch and pinning


def fetch_blocks(cids: DataFrame, blocks: DataFrame, strict: bool = False) -> DataFrame:
    """Bytes of each requested cid from the store, with a missing flag."""
    stored = blocks.select("cid", "size_bytes", "data")
    j = cids.select("cid").distinct().join(stored, "cid", "left").withColumn("missing", F.col("size_bytes").isNull())
    if strict:
        j = j.withColumn(
            "missing",
            F.when(F.col("missing"), F.raise_error(F.concat(F.lit("block missing: "), F.col("cid")))).otherwise(F.lit(False)),
        )
    return j.select("cid", "missing", "size_bytes", "data")


def block_fetch(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    t = Tables(spark, base)
    b = t.blob_rows
    cids = b.select(F.col("data_cid").alias("cid")).unionByName(b.select(F.col("meta_cid").alias("cid")))
    return fetch_blocks(cids, t.dag_blocks, strict)


def pin_plan(epochs: DataFrame, pins: DataFrame, blocks: DataFrame, limit: int = 0) -> DataFrame:
    """State of every epoch root: unparseable, pinned, to_pin, incomplete or deferred.

    Candidates (parseable, not pinned) are taken in epoch order; only the
    first ``limit`` (all when 0) are checked for a complete block graph.
    """
    pinned = pins.where("parseable").select("cid").distinct().withColumn("pinned", F.lit(True))
    e = epochs.select("network", "epoch", "cid").join(pinned, "cid", "left")
    parseable = cidf.is_cid_text(F.col("cid"))
    e = e.withColumn(
        "base_state",
        F.when(~parseable, "unparseable").when(F.coalesce("pinned", F.lit(False)), "pinned"),
    )
    candidates = e.where(F.col("base_state").isNull()).select("network", "epoch", "cid")
    chosen = candidates if limit <= 0 else candidates.orderBy("epoch", "network").limit(limit)
    chosen = chosen.select("network", "epoch", "cid").checkpoint()
    graph = closure(chosen.select(F.col("cid").alias("root")), blocks)
    complete = graph.select(F.col("root").alias("cid"), "complete").distinct()
    checked = chosen.join(complete, "cid", "left").select(
        "network", "epoch",
        F.when(F.coalesce("complete", F.lit(False)), "to_pin").otherwise("incomplete").alias("checked_state"),
    )
    return (
        e.join(checked, ["network", "epoch"], "left")
        .select(
            "network", "epoch", "cid",
            F.coalesce("base_state", "checked_state", F.lit("deferred")).alias("state"),
        )
    )


def pin_existing(spark: SparkSession, base: str, limit: int = 0, dry_run: bool = False) -> DataFrame:
    """Plan pinning of unpinned epoch roots and, unless dry_run, add the to_pin ones to the pin set."""
    t = Tables(spark, base)
    plan = pin_plan(t.epoch_rows, pin_set(t.pin_listing), t.dag_blocks, limit).checkpoint()
    if not dry_run:
        store = open_store(spark, None, "pins")
        store.append("pins", plan.where(F.col("state") == "to_pin").select("cid"))
    return plan


# Reference SQL (DuckDB) over the tables registered as views under their names.
BLOCK_PRESENCE_SQL = """
WITH j AS (
  SELECT e.network, e.epoch,
         regexp_full_match(e.cid, 'b[a-z2-7]{58}') AND EXISTS (SELECT 1 FROM dag_blocks d WHERE d.cid = e.cid) AS ok
  FROM epoch_rows e
)
SELECT network, count(*) FILTER (WHERE ok) AS present, count(*) AS total,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE ok) / count(*), 2) ELSE 0.0 END AS percent,
       coalesce(list(epoch ORDER BY epoch) FILTER (WHERE NOT ok), []) AS missing
FROM j GROUP BY network
"""

BLOCK_FETCH_SQL = """
WITH r AS (SELECT data_cid AS cid FROM blob_rows UNION SELECT meta_cid FROM blob_rows)
SELECT r.cid, d.cid IS NULL AS missing, d.size_bytes, d.data
FROM r LEFT JOIN dag_blocks d ON d.cid = r.cid
"""
