"""Catalog invariants, hash recomputation audits and the health report.

Every check is a lazy DataFrame of findings.  Blob rows are aggregated per
(network, epoch) before they meet the epoch table, so a hot epoch or
payload is reduced map-side and joins carry one row per epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.operators import catalog, nodes, ranges

KEYS = ["network", "epoch"]


def blob_totals(blobs: DataFrame) -> DataFrame:
    """Rows and summed size per (network, epoch) of the blob catalog."""
    return blobs.groupBy(*KEYS).agg(
        F.count("*").alias("rows"), F.sum("size_bytes").cast("long").alias("bytes")
    )


def empty_epochs(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Epoch rows with count 0 and no blob rows."""
    return (
        epochs.where(F.col("blob_count") == 0)
        .select(*KEYS)
        .join(blobs.select(*KEYS), KEYS, "left_anti")
    )


def empty_epoch_runs(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    return ranges.collapse_ranges(empty_epochs(epochs, blobs), ["network"])


def blob_count_mismatches(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    t = blob_totals(blobs)
    return (
        epochs.select(*KEYS, "blob_count")
        .join(t, KEYS, "left")
        .select(*KEYS, F.col("blob_count").cast("int").alias("stored"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("actual"))
        .where(F.col("stored") != F.col("actual"))
    )


def size_mismatches(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    t = blob_totals(blobs)
    return (
        epochs.select(*KEYS, "size_bytes")
        .join(t, KEYS, "left")
        .select(*KEYS, F.col("size_bytes").cast("long").alias("stored"),
                F.coalesce("bytes", F.lit(0)).cast("long").alias("actual"))
        .where(F.col("stored") != F.col("actual"))
    )


def orphan_blobs(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    t = blob_totals(blobs)
    return t.join(epochs.select(*KEYS), KEYS, "left_anti").select(
        *KEYS, F.col("rows").cast("long").alias("blob_count")
    )


def network_mismatches(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Orphaned blob groups whose epoch number exists under another network."""
    orphans = orphan_blobs(epochs, blobs).alias("o")
    other = epochs.select(F.col("network").alias("e_network"), F.col("epoch").alias("e_epoch")).distinct()
    return orphans.join(
        other,
        (F.col("o.epoch") == F.col("e_epoch")) & (F.col("o.network") != F.col("e_network")),
        "left_semi",
    ).select("epoch", "network", "blob_count")


def blob_index_anomalies(blobs: DataFrame, scope: str = "slot") -> DataFrame:
    """Groups whose blob indexes repeat ('duplicate') or skip ('gap')."""
    if scope == "slot":
        keys = [F.col("network"), F.col("epoch"), F.col("slot")]
    elif scope == "epoch":
        keys = [F.col("network"), F.col("epoch"), F.lit(None).cast("long").alias("slot")]
    else:
        raise ValueError("scope must be 'slot' or 'epoch'")
    g = blobs.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("blob_index").alias("distinct_indexes"),
        F.max("blob_index").cast("int").alias("max_index"),
    )
    kind = (
        F.when(F.col("row_count") != F.col("distinct_indexes"), "duplicate")
        .when(F.col("max_index") + 1 != F.col("distinct_indexes"), "gap")
    )
    return g.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "network", "epoch", "slot", "row_count", "distinct_indexes", "max_index", "kind"
    )


def _audited_blobs(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Blob rows of epochs that have an epoch row in the same network."""
    return blobs.join(epochs.select(*KEYS).distinct(), KEYS, "left_semi").withColumn(
        "well_formed", cidf.is_cid_text(F.col("data_cid")) & cidf.is_cid_text(F.col("meta_cid"))
    )


def meta_cid_audit(epochs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per epoch, blobs whose stored metadata CID differs from the recomputed one."""
    rows = _audited_blobs(epochs, blobs).withColumnRenamed("meta_cid", "stored_meta_cid")
    rebuilt = nodes.with_metadata_node(rows)
    bad = F.col("well_formed") & (F.col("meta_cid") != F.col("stored_meta_cid"))
    per_epoch = rebuilt.groupBy(*KEYS).agg(
        F.bool_or(~F.col("well_formed")).alias("malformed"),
        F.count_if(bad).alias("bad"),
    )
    return per_epoch.select(
        *KEYS,
        F.when(F.col("malformed"), F.lit(0)).otherwise(F.col("bad")).cast("long").alias("bad_blobs"),
        "malformed",
    ).where(F.col("malformed") | (F.col("bad_blobs") > 0))


def recomputed_roots(epochs: DataFrame, blobs: DataFrame, params: DataFrame, threshold: int = nodes.DEFAULT_THRESHOLD) -> DataFrame:
    """Epoch nodes rebuilt from the stored metadata CIDs of valid epochs."""
    rows = _audited_blobs(epochs, blobs)
    valid = rows.groupBy(*KEYS).agg(F.bool_and("well_formed").alias("ok")).where("ok").select(*KEYS)
    occ = rows.join(valid, KEYS, "left_semi")
    built, _ = nodes.epoch_nodes_from_occurrences(occ, params, threshold)
    return built


def epoch_root_audit(epochs: DataFrame, blobs: DataFrame, params: DataFrame, threshold: int = nodes.DEFAULT_THRESHOLD) -> DataFrame:
    built = recomputed_roots(epochs, blobs, params, threshold)
    return (
        epochs.select(*KEYS, F.col("cid").alias("stored"))
        .join(built.select(*KEYS, F.col("cid").alias("computed")), KEYS)
        .where(F.col("stored") != F.col("computed"))
    )


def cursor_audit(cursors: DataFrame, epochs: DataFrame, params: DataFrame) -> DataFrame:
    cur = catalog.cursor_values(cursors)
    last = epochs.groupBy("network").agg(F.max("epoch").alias("last"))
    base = F.broadcast(params.select("network")).join(cur, "network", "left").join(last, "network", "left").select(
        "network",
        F.coalesce("live", F.lit(0)).cast("long").alias("live"),
        F.coalesce("backfill", F.lit(0)).cast("long").alias("backfill"),
        F.coalesce("last", F.lit(0)).cast("long").alias("last_epoch"),
    )
    live = base.where(F.col("live") > F.col("last_epoch")).select(
        "network", F.lit("live_ahead").alias("issue"), F.col("live").alias("value"), "last_epoch"
    )
    back = base.where(
        (F.col("backfill") > F.col("live")) & (F.col("backfill") > F.col("last_epoch"))
    ).select("network", F.lit("backfill_ahead").alias("issue"), F.col("backfill").alias("value"), "last_epoch")
    return live.unionByName(back)


def unexplained_root_mismatches(epochs: DataFrame, blobs: DataFrame, params: DataFrame) -> DataFrame:
    roots = epoch_root_audit(epochs, blobs, params).select(*KEYS)
    bad_meta = meta_cid_audit(epochs, blobs).where(F.col("bad_blobs") > 0).select(*KEYS)
    unexplained = roots.subtract(bad_meta).withColumn("explained", F.lit(False))
    explained = roots.intersect(bad_meta).withColumn("explained", F.lit(True))
    return unexplained.unionByName(explained)


def remediation_plan(epochs: DataFrame, blobs: DataFrame, params: DataFrame) -> DataFrame:
    repair = blob_count_mismatches(epochs, blobs).select(*KEYS)
    refetch = (
        meta_cid_audit(epochs, blobs).where(F.col("bad_blobs") > 0).select(*KEYS)
        .union(epoch_root_audit(epochs, blobs, params).select(*KEYS))
        .distinct()
    )
    r1 = ranges.collapse_ranges(repair, ["network"]).withColumn("action", F.lit("repair"))
    r2 = ranges.collapse_ranges(refetch, ["network"]).withColumn("action", F.lit("refetch"))
    return r1.unionByName(r2).select("action", "network", "start_epoch", "end_epoch", "epoch_count")


# --------------------------------------------------------------------------
# Health report

SEVERITY_RANK = {"PASS": 0, "WARN": 1, "FAIL": 2}

# (check name, tier, severity when offenders exist)
CHECKS = [
    ("blob_count_mismatch", 0, "FAIL"),
    ("network_mismatch", 0, "FAIL"),
    ("orphan_blobs", 0, "FAIL"),
    ("size_mismatch", 0, "WARN"),
    ("epoch_gaps", 0, "WARN"),
    ("cursor", 0, "WARN"),
    ("blob_index", 0, "WARN"),
    ("meta_cid", 1, "FAIL"),
    ("epoch_root", 1, "FAIL"),
]


def _expand_gaps(gaps: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Lowest-epoch candidates and exact count of the missing epochs.

    A gap can be arbitrarily long, so only its first n epochs are expanded
    (enough for the n lowest samples).  Networks may miss the same epochs: of
    the gaps in order, each counts for what lies beyond all earlier ones.
    Only the gaps themselves, not their epochs, meet in one task.
    """
    cand = gaps.select(
        F.explode(F.sequence("gap_start", F.least("gap_end", F.col("gap_start") + (n - 1)))).alias("epoch")
    ).distinct()
    earlier = Window.orderBy("gap_start", "gap_end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("gap_start") - 1, F.max("gap_end").over(earlier))
    gaps = gaps.select(F.greatest(F.col("gap_end") - reached, F.lit(0)).alias("missing"))
    total = gaps.agg(F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("offenders"))
    return cand, total


def offending_epochs(epochs: DataFrame, blobs: DataFrame, cursors: DataFrame, params: DataFrame, n: int = 10, tier: int = 1) -> DataFrame:
    """Per check: offenders (distinct epochs), n lowest samples and extra flags.

    Columns: check, offenders, samples (array<bigint>), has_duplicate.  The
    findings of all checks are written once, then counted and sampled.
    """
    found = {
        "blob_count_mismatch": blob_count_mismatches(epochs, blobs),
        "network_mismatch": network_mismatches(epochs, blobs),
        "orphan_blobs": orphan_blobs(epochs, blobs),
        "size_mismatch": size_mismatches(epochs, blobs),
        "cursor": cursor_audit(cursors, epochs, params).select(F.col("value").alias("epoch")),
        "blob_index": blob_index_anomalies(blobs, "epoch"),
    }
    if tier >= 1:
        found["meta_cid"] = meta_cid_audit(epochs, blobs)
        found["epoch_root"] = epoch_root_audit(epochs, blobs, params)

    def rows(check: str, offenders: DataFrame) -> DataFrame:
        duplicate = F.col("kind") == "duplicate" if check == "blob_index" else F.lit(False)
        return offenders.select(F.lit(check).alias("check"), F.col("epoch").cast("long").alias("epoch"), duplicate.alias("dup"))

    every = reduce(DataFrame.unionByName, [rows(check, offenders) for check, offenders in found.items()])
    per_epoch = every.groupBy("check", "epoch").agg(F.bool_or("dup").alias("dup")).checkpoint()
    first_missing, n_missing = _expand_gaps(epoch_gap_ranges_for_health(epochs), n)
    counts = per_epoch.groupBy("check").agg(F.count("*").alias("offenders"), F.bool_or("dup").alias("has_duplicate"))
    gaps = F.lit("epoch_gaps").alias("check")
    counts = counts.unionByName(n_missing.select(gaps, "offenders", F.lit(False).alias("has_duplicate")))
    lowest = _lowest(per_epoch.select("check", "epoch").unionByName(first_missing.select(gaps, "epoch")), n)
    samples = F.coalesce("samples", F.array().cast("array<bigint>"))
    return counts.join(lowest, "check", "left").select("check", "offenders", "has_duplicate", samples.alias("samples"))


def epoch_gap_ranges_for_health(epochs: DataFrame) -> DataFrame:
    return ranges.gap_ranges(epochs, ["network"])


def _lowest(offenders: DataFrame, n: int) -> DataFrame:
    """The n lowest epochs of each check as one sorted array.

    Spark keeps the n lowest of each partition before the shuffle, so a check
    with very many offenders does not gather them in one task.
    """
    place = F.row_number().over(Window.partitionBy("check").orderBy("epoch"))
    lowest = offenders.withColumn("place", place).where(F.col("place") <= n)
    return lowest.groupBy("check").agg(F.sort_array(F.collect_list("epoch")).alias("samples"))


def health_check(epochs: DataFrame, blobs: DataFrame, cursors: DataFrame, params: DataFrame, tier: int = 1, n: int = 10) -> DataFrame:
    """One row per check plus an overall row with the worst status."""
    spark = epochs.sparkSession
    dims = spark.createDataFrame(
        [(name, t, sev) for name, t, sev in CHECKS], "check string, tier int, severity string"
    )
    found = offending_epochs(epochs, blobs, cursors, params, n=n, tier=tier)
    j = F.broadcast(dims).join(found, "check", "left")
    offenders = F.coalesce("offenders", F.lit(0)).cast("long")
    skipped = F.col("tier") > F.lit(tier)
    severity = (
        F.when(F.col("check") == "blob_index", F.when(F.col("has_duplicate"), "FAIL").otherwise("WARN"))
        .otherwise(F.col("severity"))
    )
    status = F.when(skipped, "SKIP").when(offenders == 0, "PASS").otherwise(severity)
    samples = F.when(skipped, F.array().cast("array<bigint>")).otherwise(
        F.coalesce("samples", F.array().cast("array<bigint>"))
    )
    rows = j.select(
        "check",
        "tier",
        status.alias("status"),
        F.when(skipped, F.lit(0)).otherwise(offenders).cast("long").alias("offender_epochs"),
        samples.alias("samples"),
    ).withColumn("more", F.col("offender_epochs") - F.size("samples"))
    rank = (
        F.when(F.col("status") == "FAIL", 2).when(F.col("status") == "WARN", 1).when(F.col("status") == "PASS", 0)
    )
    overall = rows.agg(
        F.max(rank).alias("r"),
        F.sum(F.when(F.col("status") != "SKIP", F.col("offender_epochs"))).alias("o"),
    ).select(
        F.lit("overall").alias("check"),
        F.lit(None).cast("int").alias("tier"),
        F.when(F.col("r") == 2, "FAIL").when(F.col("r") == 1, "WARN").otherwise("PASS").alias("status"),
        F.coalesce("o", F.lit(0)).cast("long").alias("offender_epochs"),
        F.array().cast("array<bigint>").alias("samples"),
    ).withColumn("more", F.col("offender_epochs"))
    return rows.unionByName(overall)


def offender_samples(epochs: DataFrame, blobs: DataFrame, cursors: DataFrame, params: DataFrame, n: int = 10) -> DataFrame:
    found = offending_epochs(epochs, blobs, cursors, params, n=n, tier=1)
    return found.where(F.col("offenders") > 0).select(
        "check", "samples", (F.col("offenders") - F.size("samples")).cast("long").alias("more")
    )
