"""Deterministic CBOR (dag-cbor) encoding as Spark column expressions.

Every node of the blob DAG is a CBOR map whose bytes are hashed into a
content identifier, so the encoding must be exact.  Spark has no CBOR
function, so nodes are assembled as hexadecimal text from built-in
expressions (``hex``, ``lpad``, ``concat``) and turned into bytes once with
``unhex``.  Everything stays inside whole-stage code generation; no Python
runs per row.

Rules used (RFC 8949 deterministic encoding, as dag-cbor requires):

* a head for major type ``m`` and argument ``n`` is the byte ``32*m + n``
  when ``n < 24``, else ``32*m + 24/25/26/27`` followed by ``n`` in
  1, 2, 4 or 8 big-endian bytes, whichever is shortest;
* unsigned integers are major type 0, negative integers major type 1
  (argument ``-1 - n``), text major type 3 (length in UTF-8 bytes),
  arrays major type 4 and maps major type 5;
* map keys are ordered by encoded length first, then bytewise;
* a link is tag 42 (``d8 2a``) over a 37-byte byte string (``58 25``):
  a zero byte followed by the 36 binary CID bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag 42, byte string of 37 bytes, multibase identity prefix 0x00.
LINK_PREFIX_HEX = "d82a582500"


def head_literal(major: int, n: int) -> str:
    """Hex of a CBOR head with a literal argument (used for fixed keys)."""
    base = major * 32
    if n < 24:
        return f"{base + n:02x}"
    if n < 1 << 8:
        return f"{base + 24:02x}{n:02x}"
    if n < 1 << 16:
        return f"{base + 25:02x}{n:04x}"
    if n < 1 << 32:
        return f"{base + 26:02x}{n:08x}"
    return f"{base + 27:02x}{n:016x}"


def text_literal(s: str) -> str:
    """Hex of a CBOR text string given as a Python literal."""
    raw = s.encode("utf-8")
    return head_literal(3, len(raw)) + raw.hex()


def head(major: int, n: Column) -> Column:
    """Hex of a CBOR head whose argument is a non-negative long column."""
    base = major * 32
    n = n.cast("long")
    return (
        F.when(n < 24, F.lpad(F.hex(n + F.lit(base)), 2, "0"))
        .when(n < 1 << 8, F.concat(F.lit(f"{base + 24:02x}"), F.lpad(F.hex(n), 2, "0")))
        .when(n < 1 << 16, F.concat(F.lit(f"{base + 25:02x}"), F.lpad(F.hex(n), 4, "0")))
        .when(n < 1 << 32, F.concat(F.lit(f"{base + 26:02x}"), F.lpad(F.hex(n), 8, "0")))
        .otherwise(F.concat(F.lit(f"{base + 27:02x}"), F.lpad(F.hex(n), 16, "0")))
    )


def integer(n: Column) -> Column:
    """Hex of a CBOR integer (shortest form; negative values as major type 1)."""
    n = n.cast("long")
    return F.when(n >= 0, head(0, n)).otherwise(head(1, F.lit(-1) - n))


def text(s: Column) -> Column:
    """Hex of a CBOR text string: head with the UTF-8 length, then the bytes."""
    return F.concat(head(3, F.octet_length(s)), F.hex(s))


def array_head(count: Column) -> Column:
    return head(4, count)


def map_head(count: Column) -> Column:
    return head(5, count)


def link_from_cid_hex(cid_hex: Column) -> Column:
    """Hex of a CBOR link given the 36 binary CID bytes as hex."""
    return F.concat(F.lit(LINK_PREFIX_HEX), cid_hex)


def fixed_map(entries: Sequence[tuple[str, Column]]) -> Column:
    """Hex of a CBOR map with literal keys.

    The keys are sorted here by the dag-cbor rule (byte length, then bytes),
    so callers may list them in any order.
    """
    ordered = sorted(entries, key=lambda kv: (len(kv[0].encode("utf-8")), kv[0].encode("utf-8")))
    parts: list[Column] = [F.lit(head_literal(5, len(ordered)))]
    for key, value_hex in ordered:
        parts.append(F.lit(text_literal(key)))
        parts.append(value_hex)
    return F.concat(*parts)


def literal_text(s: str) -> Column:
    return F.lit(text_literal(s))


ENTRY_TYPE = "struct<klen:int,k:string,kv:string,kids:array<string>>"
EMPTY_ENTRIES = f"array<{ENTRY_TYPE}>"


def sorted_entry_struct(key: Column, value_hex: Column, kids: Column | None = None) -> Column:
    """A struct that sorts map entries by the dag-cbor key order.

    ``sort_array`` over these structs orders by UTF-8 length, then by the
    key text (Spark compares strings bytewise).  ``kv`` carries the encoded
    ``key + value`` hex and ``kids`` the CIDs linked from the value, so the
    children of a node can be listed in encoded order.
    """
    return F.struct(
        F.octet_length(key).alias("klen"),
        key.cast("string").alias("k"),
        F.concat(text(key), value_hex).alias("kv"),
        (kids if kids is not None else F.array().cast("array<string>")).alias("kids"),
    )


def children_of_sorted_entries(entries: Column) -> Column:
    """Linked CIDs of a map's values, in encoded (sorted key) order."""
    return F.flatten(F.transform(F.sort_array(entries), lambda e: e["kids"]))


def map_from_sorted_entries(entries: Column, count: Column | None = None) -> Column:
    """Hex of a CBOR map from an array of ``sorted_entry_struct`` values.

    The array is sorted here; ``count`` defaults to its size.
    """
    sorted_entries = F.sort_array(entries)
    n = F.size(sorted_entries) if count is None else count
    body = F.array_join(F.transform(sorted_entries, lambda e: e["kv"]), "")
    return F.concat(map_head(n), F.coalesce(body, F.lit("")))


def array_of(items_hex: Column) -> Column:
    """Hex of a CBOR array from an (ordered) array of encoded item hex."""
    return F.concat(array_head(F.size(items_hex)), F.array_join(items_hex, ""))


def concat_all(parts: Iterable[Column]) -> Column:
    return F.concat(*list(parts))
