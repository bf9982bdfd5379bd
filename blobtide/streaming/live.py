"""Live indexing driven by a stream of finality polls.

Each micro-batch of polls raises the known finalized epoch of its networks
(it never moves back), and every epoch above the network's live cursor up
to that epoch is indexed once with the backfill rules (cataloged epochs
are skipped).  Blocks, blob rows, epoch rows, the live cursor and the
roots are written in that order, once per micro-batch.

State: the store's ``finality`` table (finalized epoch per network seen so
far), its cursors and catalog, the ``live_outcomes`` table and the stream
checkpoint.  An epoch that failed is tried again with later polls and does not
hold up those above it; any other outcome is final.  A restarted stream resumes
from the checkpoint.  A replayed batch may find its own epochs cataloged, so an
epoch counts as skipped only if it has no other outcome.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.operators import catalog, merge
from blobtide.plans.ingest import apply_backfill, move_cursor, plan_backfill, unbroken_prefix
from blobtide.plans.maintain import epoch_span
from blobtide.plans.store import Store, open_store
from blobtide.streaming.files import file_stream

KEYS = ["network", "epoch"]
OUTCOME_COLUMNS = ["network", "epoch", "outcome", "cid", "blob_count", "size_bytes"]


def pending_span(store: Store, params: DataFrame) -> DataFrame:
    """Epochs above each network's live cursor up to its finalized epoch."""
    fin = store.read("finality").groupBy("network").agg(F.max("finalized").alias("finalized"))
    cur = catalog.cursor_values(store.read("progress_cursors")).select("network", "live")
    base = (
        F.broadcast(params.select("network", "start_epoch"))
        .join(fin, "network")
        .join(cur, "network", "left")
        .withColumn(
            "next", F.when(F.col("live") > 0, F.col("live") + 1).otherwise(F.col("start_epoch"))
        )
    )
    return epoch_span(F.col("next").cast("long"), F.col("finalized").cast("long"), base)


def process_polls(
    store: Store,
    params: DataFrame,
    responses: DataFrame,
    beacon_blocks: DataFrame,
    exec_blocks: DataFrame,
    polls: DataFrame,
    batch_id: int,
) -> None:
    """Index everything newly finalized by one micro-batch of polls."""
    store.append("finality", catalog.finalized_epochs(polls))
    requested = pending_span(store, params)
    if store.has("live_outcomes"):
        earlier = store.read("live_outcomes").where((F.col("outcome") != "failed") & (F.col("batch") < batch_id))
        requested = requested.join(earlier.select(*KEYS), KEYS, "left_anti")
    requested = requested.checkpoint()
    if requested.isEmpty():
        return
    plan = plan_backfill(store, responses, beacon_blocks, exec_blocks, params, requested)
    store.append("live_outcomes", plan.result.withColumn("batch", F.lit(batch_id).cast("long")))
    apply_backfill(store, plan, params)
    move_cursor(store, "live", unbroken_prefix(live_outcomes(store)))


def run_live_stream(
    spark: SparkSession,
    store: Store,
    polls_path: str,
    params: DataFrame,
    responses: DataFrame,
    beacon_blocks: DataFrame,
    exec_blocks: DataFrame,
    files_per_batch: int | None = None,
):
    """Start the stream over a landing folder (or file) of finality polls; returns the query."""
    source = file_stream(spark, polls_path, files_per_batch)
    checkpoint = os.path.join(store.folder, "_checkpoints", "live")
    return (
        source.writeStream.foreachBatch(
            lambda df, batch_id: process_polls(store, params, responses, beacon_blocks, exec_blocks, df, batch_id)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def live_outcomes(store: Store) -> DataFrame:
    """The final outcome of every epoch the stream handled."""
    rows = store.read("live_outcomes")
    final = merge.one_per_key(rows, KEYS, [F.col("outcome") == "failed", F.col("outcome") == "skipped", "batch"])
    return final.select(*OUTCOME_COLUMNS)


def live_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the live stream over every finality poll of ``base`` into a fresh store."""
    store = open_store(spark, base, "live-stream")
    params = store.read("chain_params")
    t = {name: store.read(name) for name in ("sidecar_responses", "beacon_blocks", "exec_blocks")}
    run_live_stream(
        spark, store, os.path.join(base, "finality_polls.parquet"), params,
        t["sidecar_responses"], t["beacon_blocks"], t["exec_blocks"],
    ).awaitTermination()
    if not store.has("live_outcomes"):
        return spark.createDataFrame([], "network string, epoch bigint, outcome string, cid string, blob_count int, size_bytes bigint")
    return live_outcomes(store)
