"""A reproducible shuffle of all rows into shards.

Every row gets a global row number, and a Feistel network with cycle walking
permutes the numbers 0 to n-1.  The permuted number gives shard and slot:
``number % shards`` and ``number // shards``.  So shard sizes differ by one row
at most, slots have no gaps, and both can be computed for any row number, and
inverted, without looking at the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobtide.llm.words import mix
from blobtide.session import ensure_checkpoint_dir

ROUNDS = 6
BUCKET_ROWS = 100_000


class Permutation:
    """A keyed one-to-one map of 0 to n-1 onto itself."""

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
        self.keys = np.random.default_rng(seed).integers(0, 2**64, ROUNDS, dtype=np.uint64)

    def _pass(self, x: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """One walk through the network, whose domain is the next power of four."""
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        return right << half | left

    def _walk(self, x: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Walk on from numbers outside the range until all are inside."""
        out = self._pass(np.asarray(x).astype(np.uint64), keys)
        while len(outside := np.flatnonzero(out >= self.n)):
            out[outside] = self._pass(out[outside], keys)
        return out.astype(np.int64)

    def forward(self, x: np.ndarray) -> np.ndarray:
        return self._walk(x, self.keys)

    def inverse(self, x: np.ndarray) -> np.ndarray:
        """The network run backwards: halves leave it swapped, so the same pass with reversed keys undoes it."""
        return self._walk(x, self.keys[::-1])


def permuted(number: str | Column, n: int, seed: int) -> Column:
    permutation = Permutation(n, seed)

    @F.arrow_udf("long")
    def run(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(numbers.to_numpy(zero_copy_only=False)))

    return run(number)


def numbered(rows: DataFrame, column: str, key: list[str], n: int) -> DataFrame:
    """Add gapless row numbers from 0 that depend on the rows' keys alone.

    The ``n`` rows fall into hash buckets, which follow each other; only the
    buckets' counts, one for 100,000 rows, meet in one task.  Rows with equal keys take their
    numbers in any order.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(256 + n // BUCKET_ROWS))
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key))
    return (
        rows.withColumn("_inside", inside)
        .join(F.broadcast(counts), "_bucket")
        .withColumn(column, F.col("_before") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_before")
    )


def numbered_in_files(rows: DataFrame, column: str) -> DataFrame | None:
    """Add gapless row numbers from 0 by file name and position, without a shuffle of the rows.

    None if ``rows`` isn't the whole content of some files, each row once.
    """
    try:
        placed = rows.withColumns({"_file": F.col("_metadata.file_path"), "_at": F.col("_metadata.row_index")})
        files = placed.groupBy("_file").agg(
            F.count("*").alias("_n"), F.count_distinct("_at").alias("_different"), (F.max("_at") + 1).alias("_end")
        ).checkpoint()
    except AnalysisException:  # no files, or files of a kind that doesn't number its rows
        return None
    if not files.where("_n <> _different or _n <> _end").isEmpty():
        return None
    before = F.sum("_n").over(Window.orderBy("_name", "_file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("_name", F.substring_index("_file", "/", -1))
    files = files.select("_file", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(files), "_file").withColumn(column, F.col("_before") + F.col("_at")).drop("_file", "_at", "_before")


def into_shards(rows: DataFrame, shards: int, key: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    The result depends on the set of rows, ``key`` and ``seed``, not on files
    or partitions; nulls in the key count as a value of their own, and rows
    that are equal in it are dealt out one by one.  Input columns named shard
    or slot are replaced.  No rows give no rows.
    """
    rows = rows.drop("shard", "slot")
    n = rows.count()
    return _placed(numbered(rows, "_number", key, n), n, shards, seed)


def _placed(rows: DataFrame, n: int, shards: int, seed: int) -> DataFrame:
    with_place = rows.withColumn("_place", permuted("_number", n, seed))
    return with_place.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long")}
    ).drop("_number", "_place")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """All documents with shard and slot, in place of input columns of these names.

    Documents read from whole files are numbered where they stand, so texts
    aren't shuffled, and the same files give the same result.  Others are numbered by id and text; those equal
    in both are interchangeable.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    in_files = numbered_in_files(docs.drop("shard", "slot"), "_number")
    if in_files is not None:
        return _placed(in_files, docs.count(), shards, 0)
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    return into_shards(keyed, shards, ["doc_id", "_text"]).drop("_text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each row of ``documents`` in 24 shards of equally many rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = into_shards(docs, 24, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
