"""Session helpers: table loading, time zone and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Scan sizing, applied only where the session keeps Spark's defaults (an
# explicit setting always wins).  Payload tables hold zero-padded hex or
# binary payloads that compress many times over, so a split is sized on far
# fewer compressed bytes than the default 128 MB, the open cost is lowered
# so a small table still spreads over every core, and the vectorized reader
# decodes 64 rows at a time instead of 4096 (4096 payload rows of 256 KiB
# would be 1 GiB per task).  Nodes, CIDs and hashes take many times more
# memory in a sort than in a shuffle, so a task after a shuffle gets 4 MB of
# it instead of 64 MB.  The catalog has a folder for each 1024 epochs of a
# network, and a task lists many of them instead of one.
SPLIT_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": ({"134217728b", "128MB", "134217728"}, "32MB"),
    "spark.sql.files.openCostInBytes": ({"4194304b", "4MB", "4194304"}, "256KB"),
    "spark.sql.parquet.columnarReaderBatchSize": ({"4096"}, "64"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ({"67108864b", "64MB", "67108864"}, "4MB"),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": ({"10000"}, "32"),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Times are UTC throughout the catalog, so the session zone is set to UTC.
    Sizes of scan splits and of tasks after a shuffle are tuned for these tables unless already set.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, (defaults, value) in SPLIT_DEFAULTS.items():
        if spark.conf.get(key) in defaults:
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``checkpoint()`` usable: apply ``spark.checkpoint.dir`` if set.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is left alone, and a job that cuts lineage
    then fails with Spark's own message asking for the setting.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blobtide-"))


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


class Tables:
    """Lazy accessor for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = prepare(spark)
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.base, name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written state and cut lineage.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    with no setting gets a fresh folder of its own (as in tests); a cluster
    session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="blobtide-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one job run's written tables."""
    path = os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path
