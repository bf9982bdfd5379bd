"""CBOR expressions against a small test-only encoder, at integer and length boundaries."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blobtide.functions import cbor


def head(major: int, n: int) -> bytes:
    if n < 24:
        return bytes([major * 32 + n])
    for info, size in ((24, 1), (25, 2), (26, 4), (27, 8)):
        if n < 1 << (8 * size):
            return bytes([major * 32 + info]) + n.to_bytes(size, "big")
    raise ValueError(n)


def enc_int(n: int) -> bytes:
    return head(0, n) if n >= 0 else head(1, -1 - n)


def enc_text(s: str) -> bytes:
    raw = s.encode("utf-8")
    return head(3, len(raw)) + raw


BOUNDARIES = [0, 1, 23, 24, 255, 256, 65535, 65536, 2**32 - 1, 2**32, 2**63 - 1, -1, -24, -25, -256, -257, -(2**63)]


def test_integer_boundaries(spark):
    df = spark.createDataFrame([(n,) for n in BOUNDARIES], "n bigint")
    got = [bytes.fromhex(r[0]) for r in df.select(cbor.integer(F.col("n"))).collect()]
    assert got == [enc_int(n) for n in BOUNDARIES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=20))
def test_integers(spark, values):
    df = spark.createDataFrame([(n,) for n in values], "n bigint")
    got = [bytes.fromhex(r[0]) for r in df.select(cbor.integer(F.col("n"))).collect()]
    assert got == [enc_int(n) for n in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=300), min_size=1, max_size=10))
def test_texts(spark, values):
    df = spark.createDataFrame([(s,) for s in values], "s string")
    got = [bytes.fromhex(r[0]) for r in df.select(cbor.text(F.col("s"))).collect()]
    assert got == [enc_text(s) for s in values]


def test_map_keys_sort_by_length_then_bytes(spark):
    keys = ["zz", "a", "b", "aaa", "ab"]
    df = spark.createDataFrame([(0,)], "x int")
    entries = F.array(*[cbor.sorted_entry_struct(F.lit(k), F.lit(enc_int(i).hex())) for i, k in enumerate(keys)])
    got = bytes.fromhex(df.select(cbor.map_from_sorted_entries(entries)).first()[0])
    order = sorted(range(len(keys)), key=lambda i: (len(keys[i].encode()), keys[i].encode()))
    want = head(5, len(keys)) + b"".join(enc_text(keys[i]) + enc_int(i) for i in order)
    assert got == want
