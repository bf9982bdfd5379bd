"""The indexer's stored state: catalog tables, block store, pins and roots.

A store is a folder on shared storage.  It can be seeded from a folder of
existing Parquet tables (read-only); the seed is read until the store
first rewrites a table.

* ``epoch_rows`` and ``blob_rows`` are partitioned by network and epoch
  bucket.  Upserts compute the merged rows of the touched partitions,
  stage them, and then overwrite only those partitions (dynamic partition
  overwrite), so a merge never reads and writes the same files in one plan.
* ``dag_blocks``, ``pins``, ``outbox`` and ``quarantine`` are append-only:
  the seed table plus appended parts.  To shrink one, a new version is written
  beside it, which then takes the place of seed and parts.
* ``progress_cursors`` and ``roots`` are small (a few rows per network)
  and are rewritten whole through a staged copy.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from blobtide.session import prepare, shared_dir

EPOCH_BUCKET = 1024
PARTITIONED = {"epoch_rows", "blob_rows"}
# Tables a fresh store may lack; reading one gives an empty table.
EMPTY_SCHEMAS = {
    "dag_blocks": "cid string, codec string, size_bytes bigint, data binary",
    "links": "parent string, position int, child string",
    "pins": "cid string",
    "root_pages": "network string, page_start bigint, last_epoch bigint, size_bytes bigint, cid_hex string, cid string, state string",
}
APPEND_ONLY = {"dag_blocks", "pins", "outbox", "quarantine", "links", "archives", "receipts", "live_outcomes", "finality", "root_pages"}


def epoch_bucket(epoch) -> F.Column:
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return (e - F.pmod(e, F.lit(EPOCH_BUCKET).cast("long"))).cast("long")


def by_bucket(rows: DataFrame) -> DataFrameWriter:
    """A writer of catalog rows into their partitions, each the work of one task, so that files stay few."""
    rows = rows.withColumn("epoch_bucket", epoch_bucket("epoch"))
    return rows.repartition("network", "epoch_bucket").write.partitionBy("network", "epoch_bucket")


class Store:
    def __init__(self, spark: SparkSession, folder: str, seed: str | None = None):
        self.spark = prepare(spark)
        self.folder = folder
        self.seed = seed

    # ------------------------------------------------------------------ paths
    def _path(self, name: str) -> str:
        version = self._version(name)
        return os.path.join(self.folder, f"_versions/{name}/{version}" if version else name)

    def _version(self, name: str) -> int:
        """Number of the newest version of an append-only table; 0 if it was never superseded."""
        fs, at = self._file_system(os.path.join(self.folder, "_versions", name))
        if name not in APPEND_ONLY or not fs.exists(at):
            return 0
        return max((int(entry.getPath().getName()) for entry in fs.listStatus(at)), default=0)

    def _seed_path(self, name: str) -> str | None:
        if self.seed is None or self._version(name):
            return None
        p = os.path.join(self.seed, f"{name}.parquet")
        return p if self._exists(p) else None

    def _staging(self, name: str) -> str:
        return os.path.join(self.folder, "_staging", f"{name}-{uuid.uuid4().hex[:10]}")

    def _exists(self, path: str) -> bool:
        """Whether a path exists on whatever file system Spark finds it."""
        fs, at = self._file_system(path)
        return fs.exists(at)

    def _file_system(self, path: str):
        context = self.spark.sparkContext
        at = context._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(context._jsc.hadoopConfiguration()), at

    # ------------------------------------------------------------------ reads
    def has(self, name: str) -> bool:
        return self._exists(self._path(name)) or self._seed_path(name) is not None

    def read(self, name: str) -> DataFrame:
        own = self._path(name)
        seed = self._seed_path(name)
        if name in APPEND_ONLY:
            parts = []
            if seed is not None:
                parts.append(self.spark.read.parquet(seed))
            if self._exists(own):
                parts.append(self.spark.read.parquet(own))
            if not parts:
                if name in EMPTY_SCHEMAS:
                    return self.spark.createDataFrame([], EMPTY_SCHEMAS[name])
                raise FileNotFoundError(name)
            df = parts[0]
            for p in parts[1:]:
                df = df.unionByName(p, allowMissingColumns=True)
            return df
        if self._exists(own):
            df = self._read_own(name)
            return df.drop("epoch_bucket") if name in PARTITIONED else df
        if seed is not None:
            return self.spark.read.parquet(seed)
        raise FileNotFoundError(name)

    def _read_own(self, name: str) -> DataFrame:
        """The store's own copy of a table; an emptied table keeps the seed's columns."""
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException:
            seed = self._seed_path(name)
            if seed is None:
                raise
            schema = self.spark.read.parquet(seed).schema
            return self.spark.createDataFrame([], schema)

    def read_bucketed(self, name: str) -> DataFrame:
        """A partitioned table with its ``epoch_bucket`` partition column.

        Joining this on (network, epoch_bucket) with a small key set lets
        Spark prune partitions at run time, so an upsert reads only the
        partitions it touches.
        """
        own = self._path(name)
        if self._exists(own):
            df = self._read_own(name)
            if "epoch_bucket" in df.columns:
                return df
        return self.read(name).withColumn("epoch_bucket", epoch_bucket("epoch"))

    # ------------------------------------------------------------------ writes
    def staged(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows aside and read them back: a checkpoint whose columns can be read one by one."""
        path = self._staging(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def written_once(self, name: str, df: DataFrame) -> DataFrame:
        """The rows that the first attempt under this name wrote, whatever ``df`` gives by now."""
        path = self._path(f"_once/{name}")
        if not self._exists(path):
            stage = self._staging("once")
            df.write.parquet(stage)
            fs, target = self._file_system(path)
            fs.mkdirs(target.getParent())
            fs.rename(self._file_system(stage)[1], target)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(name))

    def supersede(self, name: str, df: DataFrame) -> None:
        """Let ``df`` take the place of an append-only table, seed included.

        It is written aside first, and one rename makes it current.  The former
        files stay for jobs that still read them, until the store's owner removes them.
        """
        stage = self._staging(name)
        df.write.parquet(stage)
        fs, target = self._file_system(os.path.join(self.folder, "_versions", name, str(self._version(name) + 1)))
        fs.mkdirs(target.getParent())
        if not fs.rename(self._file_system(stage)[1], target):
            raise RuntimeError(f"{target} could not be put in place")

    def replace(self, name: str, df: DataFrame) -> None:
        """Rewrite a table whole, through a staged copy.

        Catalog tables keep their (network, epoch bucket) partitioning.
        """
        stage = self._staging(name)
        df.write.parquet(stage)
        staged = self.spark.read.schema(df.schema).parquet(stage)
        if name in PARTITIONED:
            by_bucket(staged).mode("overwrite").parquet(self._path(name))
        else:
            staged.write.mode("overwrite").parquet(self._path(name))

    def _materialize(self, name: str) -> None:
        """Give a partitioned table its own copy before the first rewrite."""
        if self._exists(self._path(name)):
            return
        seed = self._seed_path(name)
        if seed is None:
            raise FileNotFoundError(name)
        by_bucket(self.spark.read.parquet(seed)).parquet(self._path(name))

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Overwrite the (network, epoch bucket) partitions present in ``rows``.

        ``rows`` must hold the complete new content of every partition it
        touches.  It is staged first, then written with dynamic partition
        overwrite; partitions it does not touch stay as they are.  The first
        time, they are copied from the seed beside the new ones.
        """
        staged = self.staged(name, rows)
        if not self._exists(self._path(name)):
            bucket = epoch_bucket("epoch").alias("_bucket")
            touched = staged.select(F.col("network").alias("_network"), bucket).distinct()
            same = F.col("network").eqNullSafe(F.col("_network")) & epoch_bucket("epoch").eqNullSafe(F.col("_bucket"))
            kept = self.read(name).join(touched, same, "left_anti")
            by_bucket(kept.unionByName(staged, allowMissingColumns=True)).parquet(self._path(name))
            return
        prev = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            by_bucket(staged).mode("overwrite").parquet(self._path(name))
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)

    def rewrite_network(self, name: str, network: str, rows: DataFrame) -> None:
        """Replace every partition of one network with ``rows``.

        Used when rows are removed: Spark's overwrite of the network's
        directory also empties partitions that lose all their rows, which a
        dynamic partition overwrite would leave untouched.
        """
        self._materialize(name)
        stage = self._staging(name)
        out = rows.where(F.col("network") == network).drop("network").withColumn(
            "epoch_bucket", epoch_bucket("epoch")
        )
        out.write.partitionBy("epoch_bucket").parquet(stage)
        target = os.path.join(self._path(name), f"network={_escape(network)}")
        staged = self.spark.read.schema(out.schema).parquet(stage)
        staged.write.mode("overwrite").partitionBy("epoch_bucket").parquet(target)


def _escape(value: str) -> str:
    """Partition directory escaping for the characters Spark escapes."""
    out = []
    for ch in value:
        if ch in '"%\'*/:=?\\\x7f{}[]^#' or ord(ch) < 0x20:
            out.append("%%%02X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


def open_store(spark: SparkSession, seed: str | None, label: str) -> Store:
    """A fresh store in the session's shared folder, seeded from ``seed``."""
    folder = os.path.join(shared_dir(spark), "stores", f"{label}-{uuid.uuid4().hex[:12]}")
    return Store(spark, folder, seed)
