"""Content identifiers (CIDv1, sha2-256) as Spark column expressions.

A CID here is version 1 with a SHA-256 multihash.  Its binary form is
``01 <codec> 12 20 <32-byte digest>`` with codec ``55`` (raw) for payloads
and ``71`` (dag-cbor) for DAG nodes; its text form is ``b`` followed by the
lowercase, unpadded RFC 4648 base32 of those 36 bytes (59 characters).

Spark has no base32 function.  Encoding appends three zero hex digits to
the 72 hex digits (300 bits), converts five 15-digit chunks with
``conv(..., 16, 32)`` (60 bits = 12 base-32 digits each), and maps Spark's
base-32 digit alphabet ``0-9A-V`` to RFC 4648's ``a-z2-7``.  Decoding is
the same in reverse.  Both are built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's conv() digits for radix 32, and the RFC 4648 base32 alphabet,
# in the same digit order (value 0 to 31).
SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RFC4648_BASE32_LOWER = "abcdefghijklmnopqrstuvwxyz234567"

RAW_PREFIX_HEX = "01551220"
CBOR_PREFIX_HEX = "01711220"

# A well-formed CIDv1 in lowercase base32: 'b' and 58 characters.
CID_TEXT_PATTERN = r"^b[a-z2-7]{58}\z"


def cid_text_from_hex(cid_hex: Column) -> Column:
    """Text form ('b' + base32) of a CID given its 36 bytes as 72 hex digits."""
    padded = F.concat(F.upper(cid_hex), F.lit("000"))
    chunks = [
        F.lpad(F.conv(F.substring(padded, 1 + 15 * i, 15), 16, 32), 12, "0")
        for i in range(5)
    ]
    digits = F.translate(F.concat(*chunks), SPARK_BASE32_DIGITS, RFC4648_BASE32_LOWER)
    return F.concat(F.lit("b"), F.substring(digits, 1, 58))


def cid_hex_from_text(cid_text: Column) -> Column:
    """72 lowercase hex digits of the CID bytes of a base32 text CID.

    Only meaningful for well-formed input (see ``is_cid_text``).
    """
    body = F.concat(F.substring(F.lower(cid_text), 2, 58), F.lit("aa"))
    digits = F.translate(body, RFC4648_BASE32_LOWER, SPARK_BASE32_DIGITS)
    chunks = [
        F.lpad(F.conv(F.substring(digits, 1 + 12 * i, 12), 32, 16), 15, "0")
        for i in range(5)
    ]
    return F.lower(F.substring(F.concat(*chunks), 1, 72))


def is_cid_text(cid_text: Column) -> Column:
    """True when the text is a lowercase base32 CIDv1 of 59 characters."""
    return F.coalesce(cid_text.rlike(CID_TEXT_PATTERN), F.lit(False))


def raw_cid_hex(data: Column) -> Column:
    """CID bytes (hex) of a raw payload block."""
    return F.concat(F.lit(RAW_PREFIX_HEX), F.sha2(data, 256))


def cbor_cid_hex_of_node(node_hex: Column) -> Column:
    """CID bytes (hex) of a dag-cbor node given its encoding as hex."""
    return F.concat(F.lit(CBOR_PREFIX_HEX), F.sha2(F.unhex(node_hex), 256))


def raw_cid(data: Column) -> Column:
    return cid_text_from_hex(raw_cid_hex(data))


def cbor_cid(node_hex: Column) -> Column:
    return cid_text_from_hex(cbor_cid_hex_of_node(node_hex))


def node_size(node_hex: Column) -> Column:
    return (F.length(node_hex) / 2).cast("int")


def link_to_cid_text(cid_text: Column) -> Column:
    """Hex of a CBOR link to the CID given as text."""
    return F.concat(F.lit("d82a582500"), cid_hex_from_text(cid_text))
