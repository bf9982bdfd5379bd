"""Filling a mirror's block store from archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.plans import dag, graph
from blobtide.plans.export import export_epoch_archives
from blobtide.plans.store import Store, open_store
from blobtide.sources.car import car_files, car_scan


def incomplete(blocks: DataFrame) -> DataFrame:
    """CIDs (cid) that aren't stored, or from which links lead to one that isn't.

    "Missing" is passed upwards, from children to parents, so each block is
    met once, however many roots it lies under.
    """
    edges = graph.block_edges(blocks).select("parent", "child").distinct().checkpoint()
    absent = edges.select(F.col("child").alias("cid")).join(blocks.select("cid"), "cid", "left_anti")
    return graph.reachable(absent, edges.select(F.col("child").alias("parent"), F.col("parent").alias("child")))


def import_archives_into(store: Store, folder: str) -> DataFrame:
    """Store the intact blocks of all archives below ``folder``, and pin each root of which the store then holds everything.

    Returns (file, root, block_count, rejected_count, pinned) for each
    archive.  Blocks whose bytes don't match their CID are listed in the
    table ``rejected`` with their file.  File order and repeated imports make no difference.
    """
    spark = store.spark
    name = F.expr(f"substring(file, {len(folder.rstrip('/')) + 2})").alias("file")
    intact = F.sha2("data", 256) == F.substring(cidf.cid_hex_from_text(F.col("cid")), 9, 64)
    # Written as a table, so that the archives are read and hashed once.
    read = car_scan(spark, folder).select(name, "cid", "codec", "size_bytes", "data", intact.alias("intact"))
    blocks = store.staged("imported", read)
    dag.store_new_blocks(store, blocks.where("intact"))
    store.replace("rejected", blocks.where("not intact").select("file", "cid").distinct())
    rejected = store.read("rejected").groupBy("file").agg(F.count("*").alias("rejected_count"))
    stored = store.read("dag_blocks")
    archives = car_files(spark, folder).select(name, F.col("roots")[0].alias("root"), "block_count")
    broken = incomplete(stored).withColumnRenamed("cid", "root").withColumn("broken", F.lit(True))
    held = stored.select(F.col("cid").alias("root"), F.lit(True).alias("held"))
    result = (
        archives.join(rejected, "file", "left")
        .join(held, "root", "left")
        .join(broken, "root", "left")
        .select(
            "file", "root", "block_count", F.coalesce("rejected_count", F.lit(0)).cast("long").alias("rejected_count"),
            (F.col("held").isNotNull() & F.col("broken").isNull()).alias("pinned"),
        )
        .checkpoint()
    )
    pins = result.where("pinned").select(F.col("root").alias("cid")).distinct()
    store.append("pins", pins.join(store.read("pins"), "cid", "left_anti").checkpoint())
    return result


def import_archives(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Fill an empty mirror from ``folder``, or from newly exported archives of all cataloged epochs."""
    if folder is None:
        written = export_epoch_archives(spark, base).select("folder").first()
        folder = written["folder"] if written else None
    if folder is None:
        return spark.createDataFrame([], "file string, root string, block_count bigint, rejected_count bigint, pinned boolean")
    return import_archives_into(open_store(spark, None, "mirror"), folder)
