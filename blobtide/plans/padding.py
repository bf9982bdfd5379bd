"""Storing blob payloads without their zero padding.

A payload always has the same length, and most of it is zeros at the end.
Only the bytes before are stored, once for each distinct content; the mapping
holds what it takes to restore a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.plans import dag
from blobtide.plans.store import Store, open_store
from blobtide.session import Tables


def unpadded_size(data: Column) -> Column:
    """Length without the zero bytes at the end.

    Of an odd number of hex digits left, the last one is half a byte whose
    other half is zero, and that byte stays.
    """
    return F.ceil(F.length(F.rtrim(F.hex(data), F.lit("0"))) / 2).cast("long")


def padded(data: Column, size: Column) -> Column:
    """The payload again: zero bytes appended up to ``size``."""
    return F.rpad(data, size.cast("int"), F.unhex(F.lit("00")))


def trim_padding_into(store: Store, blocks: DataFrame) -> DataFrame:
    """Write the trimmed payloads of all raw blocks into the store; return (cid, size_bytes, unpadded_size, trimmed_cid)."""
    sized = blocks.where("codec = 'raw'").select(
        "cid", F.length("data").cast("long").alias("size_bytes"), unpadded_size(F.col("data")).alias("unpadded_size"), "data"
    )
    trimmed = sized.withColumn("data", F.expr("substring(data, 1, int(unpadded_size))"))
    # Written before the CID text is built from the hash, so that the payload is read and hashed once.
    hashed = store.staged("trimmed", trimmed.withColumn("hex", cidf.raw_cid_hex(F.col("data"))))
    named = hashed.withColumn("trimmed_cid", cidf.cid_text_from_hex(F.col("hex")))
    dag.store_new_blocks(
        store,
        named.select(
            F.col("trimmed_cid").alias("cid"), F.lit("raw").alias("codec"), F.col("unpadded_size").alias("size_bytes"), "data"
        ),
    )
    return named.select("cid", "size_bytes", "unpadded_size", "trimmed_cid")


def trim_payload_padding(spark: SparkSession, base: str) -> DataFrame:
    """Map each stored payload to its trimmed form, which a new store then holds."""
    return trim_padding_into(open_store(spark, None, "trimmed"), Tables(spark, base).dag_blocks)
