"""Importance resampling: draw the documents that look most like a target text collection.

Features are runs of words, counted in hash buckets.  A bucket's gain is the
log ratio of its share in the target to its share in the documents, and a
document weighs the sum of the gains of its features.  Random Gumbel noise on
top turns "take the highest" into a draw without replacement in proportion to
the weights.

The bucket is the CRC-32 of the feature.  CRCs are linear over XOR, so each
byte adds a value that only depends on the byte and its distance from the end
of the feature; a constant for the length is added last.  The CRCs of all
features of a slice of texts thus come from one table lookup for each byte and one
``bitwise_xor.reduceat``.  Features longer than the table are cut into blocks,
which are moved to their distance by repeated squaring and folded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobtide.llm.words import Slice, text_slices
from blobtide.session import ensure_checkpoint_dir

BUCKETS = 10_000
REACH = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Digits, letters and all bytes of characters beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _contributions() -> np.ndarray:
    """What byte b adds to a CRC at distance d from the end, at ``256 * d + b``."""
    zero = zlib.crc32(b"\0")
    table = np.empty((REACH, 256), dtype=np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zero for b in range(256)]
    for d in range(1, REACH):
        table[d] = table[0][table[d - 1] & 255] ^ (table[d - 1] >> 8)
    return table.ravel()


_TABLE = _contributions()
_OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)


def _moved(value: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Each value as if ``steps`` more blocks of ``REACH`` bytes followed."""
    value, steps = value.copy(), steps.copy()
    # A CRC before further bytes acts like its own four bytes in place of the first ones.
    by_byte = np.stack([_TABLE[256 * (REACH - 1 - k) :][:256] for k in range(4)])

    def once(x: np.ndarray) -> np.ndarray:
        parts = [by_byte[k][(x >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
        return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]

    while steps.any():
        odd = np.flatnonzero(steps & 1)
        value[odd] = once(value[odd])
        by_byte = once(by_byte)
        steps >>= 1
    return value


def span_crcs(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes of each span; spans are not empty and may overlap."""
    length = end - start
    if not len(length):
        return np.zeros(0, np.uint32)
    blocks = -(-length // REACH)
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(length)), blocks)
    after = first[span] + blocks[span] - 1 - np.arange(len(span))
    block_end = end[span] - after * REACH
    size = np.minimum(REACH, block_end - start[span])
    offset = np.cumsum(size) - size
    distance = np.repeat(offset + size - 1, size) - np.arange(offset[-1] + size[-1])
    byte = raw[np.repeat(block_end - 1, size) - distance]
    value = np.bitwise_xor.reduceat(_TABLE[256 * distance + byte], offset)
    if len(span) > len(length):
        value = np.bitwise_xor.reduceat(_moved(value, after), first)
    constant = _OF_LENGTH[np.minimum(length, REACH)]
    for n in np.unique(length[length > REACH]):
        constant[length == n] = zlib.crc32(bytes(int(n)))
    return value ^ constant


def features(part: Slice, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and row of every run of 1 to ``longest`` words joined by one space, and the number of words of each row."""
    raw = _LOWER[part.raw]
    inside = _IN_WORD[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[part.bounds] = True
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    length = np.flatnonzero(inside & (edge[1:] | ~after)) + 1 - start
    words = np.diff(np.searchsorted(start, part.bounds))
    row = np.repeat(np.arange(part.rows), words)
    # All words in turn, each with one space after it.
    begin = np.cumsum(length + 1) - length - 1
    joined = np.full(length.sum() + len(length), 32, dtype=np.uint8)
    joined[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = raw[inside]
    codes, rows = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
        last = first + n - 1
        codes.append(span_crcs(joined, begin[first], begin[last] + length[last]))
        rows.append(row[first])
    return np.concatenate(codes), np.concatenate(rows), words


def bucket_counts(texts: DataFrame, text_column: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one row for each bucket at most leaves a task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                count += np.bincount(features(part, longest)[0] % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], ["bucket", "n"])

    rows = texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


@dataclass
class Importance:
    """Gains of all buckets, in thousandths, and the settings that they were found with."""

    gains: np.ndarray
    longest: int
    seed: int

    def weight(self, text: str) -> Column:
        """(n_words, n_features, weight) of a text."""
        gains, longest = self.gains, self.longest

        @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
        def run(texts: pa.Array) -> pa.Array:
            found = [np.zeros((3, 0), dtype=np.int64)]
            for part in text_slices(texts):
                codes, rows, words = features(part, longest)
                weight = np.bincount(rows, gains[codes % np.uint32(len(gains))], part.rows)
                found.append(np.stack([words, np.bincount(rows, minlength=part.rows), weight.astype(np.int64)]))
            return pa.StructArray.from_arrays(map(pa.array, np.hstack(found)), ["n_words", "n_features", "weight"])

        return run(text)

    def noise(self, key: str) -> Column:
        """Gumbel noise in thousandths, from a hash of the seed and the key; a null key counts as an empty one."""
        name = F.concat(F.lit(f"{self.seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
        h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
        return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    text_column: str = "text",
    target_text: str = "text",
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> Importance:
    """Compare the features of all documents with those of all target texts."""
    s = bucket_counts(docs, text_column, longest, buckets)
    t = bucket_counts(target, target_text, longest, buckets)
    ratio = (t + 1.0) * (s.sum() + buckets) / ((s + 1.0) * (t.sum() + buckets))
    return Importance(np.floor(1000 * np.log(ratio)), longest, seed)


def numbered_in_order(rows: DataFrame, order: list[Column], column: str) -> DataFrame:
    """Add each row's place from 1 in a total order.

    Rows are dealt out by range and sorted; only one count for each partition meets
    in one task.  The sorted rows are written, so the places stay as they are
    if an executor is lost.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    put = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    put = put.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = put.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    counts = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return put.join(F.broadcast(counts), part == F.col("_part")).withColumn(column, place).drop("_at", "_part", "_before")


def ranked(docs: DataFrame, model: Importance, percent: int, least_words: int, id_column: str, text_column: str) -> DataFrame:
    """Rows (id, n_features, weight, score, rank); see ``importance_ranks``."""
    rows = docs.select(
        F.col(id_column).alias("id"), model.weight(text_column).alias("own"), model.noise(id_column).alias("noise")
    ).select(
        "id", "own.n_features", "own.weight", (F.col("own.weight") + F.col("noise")).alias("score"),
        (F.col("own.n_words") >= least_words).alias("enough"),
    )
    rows = numbered_in_order(rows, [F.desc("enough"), F.desc("score"), F.asc("id")], "place")
    # The rows are written by now, so this only counts.
    drawn = rows.where("enough").count() * percent // 100
    return rows.select("id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings,
) -> DataFrame:
    """One row per document: id, n_features, weight, score and, if it is drawn, its rank from 1.

    Drawn are ``percent`` of the documents with at least ``least_words``
    words, rounded down, by highest score; ties go to the lower id.  Null and
    empty texts have no features and weigh 0.  Repeated rows are ranked one
    by one, null ids before others.  Other columns are ignored.  ``settings``
    go to ``fit_importance``.
    """
    model = fit_importance(docs, target, text_column, **settings)
    return ranked(docs, model, percent, least_words, id_column, text_column)


def resampled_documents(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, **settings
) -> DataFrame:
    """The documents (doc_id, text, ...) that ``importance_ranks`` draws, with their own columns whatever their names.

    Texts aren't shuffled: the last drawn score and id decide for each row.
    Rows that are equal in both are drawn or left together.
    """
    model = fit_importance(docs, target, **settings)
    ranks = ranked(docs, model, percent, least_words, "doc_id", "text").where("rank is not null")
    last = ranks.agg(F.max(F.struct("rank", "score", "id")).alias("last")).first()["last"]
    if last is None:
        return docs.limit(0)
    own = model.weight("text")
    score = own["weight"] + model.noise("doc_id")
    first_of_equals = F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(last["id"]))
    drawn = (score > last["score"]) | ((score == last["score"]) & first_of_equals)
    return docs.where((own["n_words"] >= least_words) & drawn)


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of each row of ``documents`` when a tenth is drawn to resemble ``benchmark``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ranks = importance_ranks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return ranks.withColumnRenamed("id", "doc_id")
