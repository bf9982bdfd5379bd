"""Catalog reports and audits over a data folder.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blobtide.operators import audit, catalog, nodes
from blobtide.session import Tables


def epoch_catalog_scan(spark: SparkSession, base: str, network: str | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Epoch rows of a network (all networks by default) in epoch order."""
    return catalog.epoch_catalog_scan(Tables(spark, base).epoch_rows, network, lo, hi)


def blob_catalog_scan(spark: SparkSession, base: str, network: str | None = None) -> DataFrame:
    """Cataloged blob rows as builder input with per-epoch validity."""
    return catalog.blob_catalog_scan(Tables(spark, base).blob_rows, network)


def summary_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.summary_report(t.epoch_rows, t.progress_cursors, t.chain_params)


def top_epochs(spark: SparkSession, base: str, n: int = 10, network: str | None = None) -> DataFrame:
    return catalog.top_epochs(Tables(spark, base).epoch_rows, n, network)


def monthly_stats(spark: SparkSession, base: str) -> DataFrame:
    return catalog.monthly_stats(Tables(spark, base).epoch_rows)


def epoch_gap_ranges(spark: SparkSession, base: str) -> DataFrame:
    return catalog.epoch_gap_ranges(Tables(spark, base).epoch_rows)


def resume_points(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.resume_points(t.progress_cursors, t.epoch_rows, t.chain_params)


def ingest_plan(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.ingest_plan(t.finality_polls, t.progress_cursors, t.epoch_rows, t.chain_params)


def blob_refs(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None, meta: bool = False) -> DataFrame:
    return catalog.blob_refs(Tables(spark, base).blob_rows, lo, hi, meta)


def store_usage(spark: SparkSession, base: str, capacity: int = 0) -> DataFrame:
    return catalog.store_usage(Tables(spark, base).dag_blocks, capacity)


def empty_epochs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.empty_epochs(t.epoch_rows, t.blob_rows)


def empty_epoch_runs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.empty_epoch_runs(t.epoch_rows, t.blob_rows)


def blob_count_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.blob_count_mismatches(t.epoch_rows, t.blob_rows)


def size_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.size_mismatches(t.epoch_rows, t.blob_rows)


def network_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.network_mismatches(t.epoch_rows, t.blob_rows)


def orphan_blobs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.orphan_blobs(t.epoch_rows, t.blob_rows)


def blob_index_anomalies(spark: SparkSession, base: str, scope: str = "slot") -> DataFrame:
    return audit.blob_index_anomalies(Tables(spark, base).blob_rows, scope)


def meta_cid_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.meta_cid_audit(t.epoch_rows, t.blob_rows)


def epoch_root_audit(spark: SparkSession, base: str, threshold: int = nodes.DEFAULT_THRESHOLD) -> DataFrame:
    t = Tables(spark, base)
    return audit.epoch_root_audit(t.epoch_rows, t.blob_rows, t.chain_params, threshold)


def cursor_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.cursor_audit(t.progress_cursors, t.epoch_rows, t.chain_params)


def unexplained_root_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.unexplained_root_mismatches(t.epoch_rows, t.blob_rows, t.chain_params)


def remediation_plan(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.remediation_plan(t.epoch_rows, t.blob_rows, t.chain_params)


def health_check(spark: SparkSession, base: str, tier: int = 1) -> DataFrame:
    t = Tables(spark, base)
    return audit.health_check(t.epoch_rows, t.blob_rows, t.progress_cursors, t.chain_params, tier=tier)


def offender_samples(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    t = Tables(spark, base)
    return audit.offender_samples(t.epoch_rows, t.blob_rows, t.progress_cursors, t.chain_params, n=n)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each report returns over the tables,
# registered as views under their own names.  Tests compare the Spark
# queries with these.

EMPTY_EPOCHS_SQL = """
SELECT e.network, e.epoch
FROM epoch_rows e
WHERE e.blob_count = 0
  AND NOT EXISTS (SELECT 1 FROM blob_rows b WHERE b.network = e.network AND b.epoch = e.epoch)
"""

EMPTY_EPOCH_RUNS_SQL = f"""
WITH empty AS (SELECT DISTINCT network, epoch FROM ({EMPTY_EPOCHS_SQL})),
grouped AS (
  SELECT network, epoch, epoch - row_number() OVER (PARTITION BY network ORDER BY epoch) AS grp FROM empty
)
SELECT network, min(epoch) AS start_epoch, max(epoch) AS end_epoch, CAST(count(*) AS BIGINT) AS epoch_count
FROM grouped GROUP BY network, grp
"""

BLOB_COUNT_MISMATCHES_SQL = """
SELECT e.network, e.epoch, e.blob_count AS stored, CAST(coalesce(b.n, 0) AS BIGINT) AS actual
FROM epoch_rows e
LEFT JOIN (SELECT network, epoch, count(*) AS n FROM blob_rows GROUP BY network, epoch) b
  ON b.network = e.network AND b.epoch = e.epoch
WHERE e.blob_count <> coalesce(b.n, 0)
"""

SIZE_MISMATCHES_SQL = """
SELECT e.network, e.epoch, e.size_bytes AS stored, CAST(coalesce(b.s, 0) AS BIGINT) AS actual
FROM epoch_rows e
LEFT JOIN (SELECT network, epoch, sum(size_bytes) AS s FROM blob_rows GROUP BY network, epoch) b
  ON b.network = e.network AND b.epoch = e.epoch
WHERE e.size_bytes <> coalesce(b.s, 0)
"""

ORPHAN_BLOBS_SQL = """
SELECT b.network, b.epoch, count(*) AS blob_count
FROM blob_rows b
WHERE NOT EXISTS (SELECT 1 FROM epoch_rows e WHERE e.network = b.network AND e.epoch = b.epoch)
GROUP BY b.network, b.epoch
"""

NETWORK_MISMATCHES_SQL = """
SELECT b.epoch, b.network, count(*) AS blob_count
FROM blob_rows b
WHERE NOT EXISTS (SELECT 1 FROM epoch_rows e WHERE e.network = b.network AND e.epoch = b.epoch)
  AND EXISTS (SELECT 1 FROM epoch_rows e WHERE e.epoch = b.epoch AND e.network <> b.network)
GROUP BY b.epoch, b.network
"""

BLOB_INDEX_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT network, epoch, slot, count(*) AS row_count, count(DISTINCT blob_index) AS distinct_indexes,
         max(blob_index) AS max_index,
         CASE WHEN count(*) <> count(DISTINCT blob_index) THEN 'duplicate'
              WHEN max(blob_index) + 1 <> count(DISTINCT blob_index) THEN 'gap' END AS kind
  FROM blob_rows GROUP BY network, epoch, slot
) WHERE kind IS NOT NULL
"""

CURSORS_SQL = """
SELECT p.network,
  (SELECT max(value) FROM progress_cursors c WHERE c.key = 'live_' || p.network) AS live,
  (SELECT max(value) FROM progress_cursors c WHERE c.key = 'backfill_' || p.network) AS backfill
FROM chain_params p
"""

CURSOR_AUDIT_SQL = f"""
WITH c AS (
  SELECT k.network, coalesce(k.live, 0) AS live, coalesce(k.backfill, 0) AS backfill,
         coalesce((SELECT max(epoch) FROM epoch_rows e WHERE e.network = k.network), 0) AS last_epoch
  FROM ({CURSORS_SQL}) k
)
SELECT network, 'live_ahead' AS issue, live AS value, last_epoch FROM c WHERE live > last_epoch
UNION ALL
SELECT network, 'backfill_ahead', backfill, last_epoch FROM c WHERE backfill > live AND backfill > last_epoch
"""

EPOCH_GAP_RANGES_SQL = """
SELECT network, epoch + 1 AS gap_start, nxt - 1 AS gap_end, nxt - epoch - 1 AS missing
FROM (
  SELECT network, epoch, lead(epoch) OVER (PARTITION BY network ORDER BY epoch) AS nxt
  FROM (SELECT DISTINCT network, epoch FROM epoch_rows)
) WHERE nxt > epoch + 1
"""

SUMMARY_REPORT_SQL = f"""
WITH a AS (
  SELECT network, count(*) AS n, count(*) FILTER (WHERE blob_count = 0) AS zero,
         min(epoch) AS first_epoch, max(epoch) AS last_epoch,
         sum(blob_count) AS total_blobs, sum(size_bytes) AS total_bytes, max(blob_count) AS peak,
         min(epoch_time) AS first_time, max(epoch_time) AS last_time
  FROM epoch_rows GROUP BY network
),
pk AS (
  SELECT e.network, min(e.epoch) AS peak_epoch FROM epoch_rows e JOIN a ON a.network = e.network AND e.blob_count = a.peak
  GROUP BY e.network
),
x AS (
  SELECT p.network, coalesce(a.n, 0) AS n, coalesce(a.zero, 0) AS zero, a.first_epoch, a.last_epoch,
         CASE WHEN a.n > 0 THEN a.last_epoch - a.first_epoch + 1 ELSE 0 END AS expected,
         coalesce(a.total_blobs, 0) AS total_blobs, coalesce(a.total_bytes, 0) AS total_bytes,
         coalesce(a.peak, 0) AS peak, pk.peak_epoch, a.first_time, a.last_time, k.live, k.backfill
  FROM chain_params p
  LEFT JOIN a ON a.network = p.network
  LEFT JOIN pk ON pk.network = p.network
  LEFT JOIN ({CURSORS_SQL}) k ON k.network = p.network
)
SELECT network,
  CAST(n AS BIGINT) AS epoch_count, CAST(zero AS BIGINT) AS zero_blob_epochs, first_epoch, last_epoch,
  CAST(expected AS BIGINT) AS expected_epochs, CAST(expected - n AS BIGINT) AS gap_count,
  CASE WHEN expected > 0 THEN round(100.0 * n / expected, 2) ELSE 0.0 END AS coverage_pct,
  CAST(total_blobs AS BIGINT) AS total_blobs, CAST(total_bytes AS BIGINT) AS total_bytes,
  CASE WHEN n > 0 THEN round(total_blobs / n, 1) END AS mean_blobs,
  CASE WHEN n > 0 THEN CAST(floor(total_bytes / n) AS BIGINT) END AS mean_bytes,
  CAST(peak AS INTEGER) AS peak_blob_count, peak_epoch, first_time, last_time,
  CAST(epoch(last_time) - epoch(first_time) AS BIGINT) AS elapsed_seconds,
  live AS live_cursor, backfill AS backfill_cursor
FROM x
"""

TOP_EPOCHS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY blob_count DESC, epoch, network) AS INTEGER) AS rank,
       network, epoch, blob_count, size_bytes, epoch_time
FROM epoch_rows ORDER BY blob_count DESC, epoch, network LIMIT 10
"""

MONTHLY_STATS_SQL = """
SELECT network, date_trunc('month', epoch_time) AS month, count(*) AS epoch_count,
       CAST(sum(blob_count) AS BIGINT) AS blob_count, CAST(sum(size_bytes) AS BIGINT) AS size_bytes
FROM epoch_rows WHERE epoch_time IS NOT NULL GROUP BY network, date_trunc('month', epoch_time)
"""

RESUME_POINTS_SQL = f"""
WITH b AS (
  SELECT p.network, p.start_epoch,
    coalesce(CASE WHEN k.live > 0 THEN k.live END,
             (SELECT max(epoch) FROM epoch_rows e WHERE e.network = p.network)) AS live_cursor,
    CASE WHEN k.backfill > 0 THEN k.backfill END AS backfill_cursor
  FROM chain_params p LEFT JOIN ({CURSORS_SQL}) k ON k.network = p.network
)
SELECT network, CAST(live_cursor AS BIGINT) AS live_cursor, CAST(backfill_cursor AS BIGINT) AS backfill_cursor,
       CAST(coalesce(live_cursor + 1, start_epoch) AS BIGINT) AS next_live,
       CAST(coalesce(backfill_cursor + 1, start_epoch) AS BIGINT) AS next_backfill
FROM b
"""

INGEST_PLAN_SQL = f"""
WITH f AS (
  SELECT network, max(TRY_CAST(json_extract_string(body, '$.data.finalized.epoch') AS BIGINT)) AS fin
  FROM finality_polls WHERE status = 200 AND json_valid(body) GROUP BY network
),
r AS (SELECT * FROM ({RESUME_POINTS_SQL}))
SELECT r.network, 'live' AS lane, greatest(r.next_live, f.fin) AS lo, CAST(NULL AS BIGINT) AS hi
FROM r JOIN f ON f.network = r.network WHERE f.fin IS NOT NULL
UNION ALL
SELECT r.network, 'backfill', r.next_backfill, f.fin - 1
FROM r JOIN f ON f.network = r.network WHERE f.fin IS NOT NULL AND r.next_backfill <= f.fin - 1
"""

BLOB_REFS_SQL = """
SELECT versioned_hash AS blob_hash, 'ipfs' AS storage, data_cid AS data_reference,
       CAST(NULL AS VARCHAR) AS meta_reference, epoch, blob_index
FROM blob_rows
"""

STORE_USAGE_SQL = """
SELECT count(*) AS objects, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes_used, 0.0 AS percent,
       count(*) FILTER (WHERE codec = 'raw') AS raw_objects,
       count(*) FILTER (WHERE codec = 'dag-cbor') AS cbor_objects
FROM dag_blocks
"""

EPOCH_CATALOG_SCAN_SQL = """
SELECT epoch, cid, size_bytes, blob_count, epoch_time FROM epoch_rows
"""

BLOB_CATALOG_SCAN_SQL = """
WITH v AS (
  SELECT network, epoch,
         bool_and(regexp_full_match(data_cid, 'b[a-z2-7]{58}') AND regexp_full_match(meta_cid, 'b[a-z2-7]{58}')) AS epoch_valid
  FROM blob_rows GROUP BY network, epoch
)
SELECT b.network, b.epoch, b.slot, b.blob_index, b.commitment, b.versioned_hash, b.tx_hash, b.block_number,
       b.block_hash, b.data_cid, b.meta_cid, b.size_bytes, v.epoch_valid
FROM blob_rows b JOIN v ON v.network = b.network AND v.epoch = b.epoch
"""

BLOB_INDEX_ANOMALIES_BY_EPOCH_SQL = """
SELECT * FROM (
  SELECT network, epoch, CAST(NULL AS BIGINT) AS slot, count(*) AS row_count,
         count(DISTINCT blob_index) AS distinct_indexes, max(blob_index) AS max_index,
         CASE WHEN count(*) <> count(DISTINCT blob_index) THEN 'duplicate'
              WHEN max(blob_index) + 1 <> count(DISTINCT blob_index) THEN 'gap' END AS kind
  FROM blob_rows GROUP BY network, epoch
) WHERE kind IS NOT NULL
"""
