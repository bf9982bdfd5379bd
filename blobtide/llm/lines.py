"""Removing lines that many documents repeat.

Almost all lines of a corpus occur once, and those shouldn't be shuffled.  So
a first pass puts the hashes of all lines into two Bloom filters: one of
hashes seen at least once, one of those seen again in another document.  The
filters are cut into sections by hash, which are built apart from each other.
Only lines that the second filter suspects are then counted by their
own text.  What the filters wrongly suspect costs a little work and changes nothing.

The second filter goes to every task.  It has ``2**FILTER_BITS`` bits at most,
64 MB, whatever the corpus.  Beyond some hundreds of millions of lines it
suspects more and more single lines, and more of them are counted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.session import ensure_checkpoint_dir

FILTER_BITS = 29
SECTION_BITS = 20
SPACE = b" \t\n\v\f\r"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """A line as it is compared: without outer white space, A-Z as a-z; None if it is shorter than ``shortest`` characters."""
    key = line.strip(SPACE).lower()
    if len(key) < shortest or not key.isascii() and len(key.decode()) < shortest:
        return None
    return key


def keys_of(text: str | None, shortest: int) -> set[bytes]:
    """The distinct keys of a text's lines."""
    found = {line_key(line, shortest) for line in (text or "").encode().split(b"\n")}
    return found - {None}


def places(keys: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Section of the filters for each key, and its two bits there."""
    code = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64)
    bits = np.stack([code >> np.uint64(SECTION_BITS), code]) & np.uint64((1 << SECTION_BITS) - 1)
    return (code >> np.uint64(64 - FILTER_BITS + SECTION_BITS)).astype(np.int64), bits.astype(np.int64)


def _seen(shortest: int):
    """For each batch and section of the filters, the bits of the batch's lines; bits of lines in two documents come twice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once: set[bytes] = set()
            again: set[bytes] = set()
            for text in batch.column(0):
                keys = keys_of(text.as_py(), shortest)
                again |= keys & once
                once |= keys
            section, bits = places([*once, *again])
            order = np.argsort(section, kind="stable")
            found, first = np.unique(section[order], return_index=True)
            offsets = pa.array(2 * np.append(first, len(order)), pa.int32())
            listed = pa.ListArray.from_arrays(offsets, pa.array(bits[:, order].T.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(found), listed], ["section", "bits"])

    return run


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build both filters section by section from sorted rows; yields the second one, packed and compressed."""

    def packed(section: int, again: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([section]), pa.array([zlib.compress(np.packbits(again).tobytes(), 1)])], ["section", "bits"]
        )

    now, once, again = None, np.zeros(0, bool), np.zeros(0, bool)
    for batch in batches:
        for section, bits in zip(batch["section"].to_pylist(), batch["bits"], strict=True):
            if section != now:
                if now is not None:
                    yield packed(now, again)
                now, once, again = section, *np.zeros((2, 1 << SECTION_BITS), dtype=bool)
            bits = bits.values.to_numpy()
            again[bits[once[bits]]] = True
            # Bits that a batch lists twice were in two of its documents, or in two of its lines.
            found, n = np.unique(bits, return_counts=True)
            again[found[n > 1]] = True
            once[found] = True
    if now is not None:
        yield packed(now, again)


class Suspects:
    """The filter of repeated lines."""

    def __init__(self, sections: Iterable[tuple[int, bytes]]):
        bits = np.zeros((1 << FILTER_BITS - SECTION_BITS, 1 << SECTION_BITS - 3), dtype=np.uint8)
        for section, packed in sections:
            bits[section] = np.frombuffer(zlib.decompress(packed), np.uint8)
        # While it is nearly empty, halves are laid over each other.
        while bits.shape[1] > 64 and np.bitwise_count(bits).sum(dtype=np.int64) < bits.size // 8:
            half = bits.shape[1] // 2
            bits = bits[:, :half] | bits[:, half:]
        self.bits = bits

    def among(self, keys: list[bytes]) -> list[bytes]:
        """Those of some keys that may be repeated."""
        section, bits = places(keys)
        bits &= 8 * self.bits.shape[1] - 1
        hit = self.bits[section, bits >> 3] << (bits & 7).astype(np.uint8) & 128
        return [keys[i] for i in np.flatnonzero(hit.all(axis=0))]


def suspected_lines(texts: DataFrame, text_column: str, shortest: int) -> Suspects:
    """Filter of the lines that two texts or more may hold."""
    sections = (
        texts.select(text_column)
        .mapInArrow(_seen(shortest), "section long, bits array<int>")
        .repartition("section")
        .sortWithinPartitions("section")
        .mapInArrow(_repeated, "section long, bits binary")
    )
    return Suspects(sections.toLocalIterator())


def repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 3, shortest: int = 20
) -> DataFrame:
    """Lines to drop, by document: (id, text_key, lines).

    These are the lines of at least ``shortest`` characters that ``least``
    documents or more hold, but for the document with the highest id among
    them.  Each row of ``docs`` is a document; a null id is the lowest.
    ``text_key`` is the xxhash64 of the text and tells rows with equal ids apart.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    suspects = spark.sparkContext.broadcast(suspected_lines(docs, text_column, shortest))

    @F.arrow_udf("array<string>")
    def suspected(texts: pa.Array) -> pa.Array:
        found = (suspects.value.among([*keys_of(text.as_py(), shortest)]) for text in texts)
        return pa.array([[key.decode() for key in keys] for keys in found], pa.list_(pa.string()))

    held = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.explode(suspected(text_column)).alias("line")
    ).checkpoint()
    # Written, so that the join below is free to broadcast it or to split the rows of a very common line.
    common = held.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= least).checkpoint()
    return (
        held.join(common, "line")
        .where(~F.col("id").eqNullSafe(F.col("last")))
        .groupBy("id", "text_key")
        .agg(F.collect_set("line").alias("lines"))
    )


def _without(text: Column, lines: Column, shortest: int) -> Column:
    """(n_lines, n_dropped, text) after dropping the lines with the given keys."""

    @F.arrow_udf("struct<n_lines: long, n_dropped: long, text: string>")
    def run(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts, dropped, strict=True):
            all_lines = (text.as_py() or "").encode().split(b"\n")
            kept = all_lines
            if keys.is_valid:
                gone = {key.encode() for key in keys.as_py()}
                kept = [line for line in all_lines if line_key(line, shortest) not in gone]
            out.append((len(all_lines), len(all_lines) - len(kept), b"\n".join(kept).decode()))
        n_lines, n_dropped, left = zip(*out, strict=True) if out else ((), (), ())
        columns = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(left, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_lines", "n_dropped", "text"])

    return run(text, lines)


def without_repeated_lines(docs: DataFrame, least: int = 3, shortest: int = 20) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) for each row of ``docs`` (doc_id, text), with repeated lines dropped.

    See ``repeated_lines`` for what is dropped; all other lines stay as they
    are, in order.  A null or empty text is one empty line.  Equal rows are
    treated alike.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    gone = repeated_lines(docs, least=least, shortest=shortest)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    return docs.join(gone, same, "left").select("doc_id", _without(F.col("text"), F.col("lines"), shortest).alias("own")).select(
        "doc_id", "own.*"
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of each row of ``documents``, and a hash of what stays."""
    kept = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
