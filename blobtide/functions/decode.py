"""Stored dag-cbor nodes as typed columns.

``decoded_node`` reads a block's bytes into one struct with three fields, of
which at most one is set:

* ``epoch``: an epoch node, with its index entries (inline) or shards;
* ``entries``: the versioned hashes of one shard with their metadata links;
* ``metadata``: a blob's metadata node.

Anything else, damaged bytes included, has none of them.  The reader is a
small helper for one block; finding and joining nodes is left to Spark.
"""

from __future__ import annotations

import base64
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Ship this module's code with each task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES = "array<struct<versioned_hash: string, occurrence: int, meta_cid: string>>"
EPOCH = (
    "struct<network: string, epoch: bigint, slot: bigint, blob_count: int, size_bytes: bigint, "
    f"shards: array<string>, entries: {ENTRIES}>"
)
METADATA = (
    "struct<data_cid: string, slot: bigint, blob_index: int, commitment: string, tx_hash: string, "
    "block_number: bigint, block_hash: string, size_bytes: bigint>"
)
NODE = f"struct<epoch: {EPOCH}, entries: {ENTRIES}, metadata: {METADATA}>"

EPOCH_KEYS = {"slot", "blobs", "epoch", "network", "blobCount", "approximateSizeBytes"}
METADATA_KEYS = {
    "data", "size", "slot", "epoch", "index", "txHash", "blockHash", "commitment", "blockNumber", "versionedHash",
}


class Link(str):
    """The text of a linked CID, told apart from other text."""


def _value(buf: bytes, at: int):
    """The item that begins at ``at``, and where it ends."""
    major, info = buf[at] >> 5, buf[at] & 31
    at += 1
    n = info
    if info > 23:
        size = 1 << info - 24
        n, at = int.from_bytes(buf[at : at + size], "big"), at + size
    match major:
        case 0:
            return n, at
        case 1:
            return -1 - n, at
        case 2 | 3:
            if at + n > len(buf):
                raise ValueError("the block ends within an item")
            raw = buf[at : at + n]
            return (raw.decode() if major == 3 else raw), at + n
        case 4:
            items = []
            for _ in range(n):
                item, at = _value(buf, at)
                items.append(item)
            return items, at
        case 5:
            fields = {}
            for _ in range(n):
                key, at = _value(buf, at)
                fields[key], at = _value(buf, at)
            return fields, at
        case 6 if n == 42:
            raw, at = _value(buf, at)
            return Link("b" + base64.b32encode(raw[1:]).decode().lower().rstrip("=")), at
    raise ValueError("not an item of these nodes")


def _entries(index: dict) -> list[dict]:
    return [
        {"versioned_hash": key, "occurrence": place, "meta_cid": str(link)}
        for key, links in index.items()
        for place, link in enumerate(links)
    ]


def _is_index(value: object) -> bool:
    return isinstance(value, dict) and all(
        isinstance(links, list) and all(isinstance(link, Link) for link in links) for links in value.values()
    )


def read_node(data: bytes | None) -> dict:
    """One block as the struct ``NODE``."""
    out: dict = {"epoch": None, "entries": None, "metadata": None}
    try:
        node, _ = _value(bytes(data or b""), 0)
    except (IndexError, ValueError, TypeError, RecursionError):
        return out
    if not isinstance(node, dict):
        return out
    if node.keys() == EPOCH_KEYS and isinstance(node["blobs"], dict):
        index = node["blobs"].get("entries", {})
        out["epoch"] = {
            "network": node["network"],
            "epoch": node["epoch"],
            "slot": node["slot"],
            "blob_count": node["blobCount"],
            "size_bytes": node["approximateSizeBytes"],
            "shards": list(map(str, node["blobs"].get("shards", []))),
            "entries": _entries(index) if _is_index(index) else [],
        }
    elif node.keys() == METADATA_KEYS:
        out["metadata"] = {
            "data_cid": str(node["data"]),
            "slot": node["slot"],
            "blob_index": node["index"],
            "commitment": node["commitment"],
            "tx_hash": node["txHash"],
            "block_number": node["blockNumber"],
            "block_hash": node["blockHash"],
            "size_bytes": node["size"],
        }
    elif _is_index(node):
        out["entries"] = _entries(node)
    return out


def _read_nodes(data: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(read_node, data)), columns=["epoch", "entries", "metadata"])


def decoded_node(data: str | Column) -> Column:
    """The blocks of a binary column as structs ``NODE``."""
    return pandas_udf(_read_nodes, NODE)(data)
