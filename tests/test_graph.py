"""Block graph queries against brute-force Python over the collected small tables."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re

import pytest
from blobtide.plans import graph
from tests.conftest import data_root

CID = re.compile(r"b[a-z2-7]{58}")


def cid_text(h: str) -> str:
    return "b" + base64.b32encode(bytes.fromhex(h)).decode().lower().rstrip("=")


def load(spark, base):
    blocks = {r["cid"]: (r["codec"], bytes(r["data"]), r["size_bytes"]) for r in spark.read.parquet(f"{base}/dag_blocks.parquet").collect()}
    epochs = spark.read.parquet(f"{base}/epoch_rows.parquet").collect()
    return blocks, epochs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pin_scan_canonical_keys(spark, folder):
    base = os.path.join(data_root(), folder)
    want = {}
    for r in spark.read.parquet(f"{base}/pin_listing.parquet").collect():
        try:
            keys = json.loads(r["body"]).get("Keys") or {}
        except ValueError:
            continue
        for k in keys:
            ok = bool(re.fullmatch(r"b[a-z2-7]{58}|B[A-Z2-7]{58}", k)) and k.lower().startswith("ba")
            canon = k.lower() if ok else k
            want[canon] = want.get(canon, False) or ok
    got = {r["cid"]: r["parseable"] for r in graph.pin_scan(spark, base).collect()}
    assert got == want


def test_pin_coverage_counts(spark):
    base = os.path.join(data_root(), "sf0.01")
    pins = {r["cid"] for r in graph.pin_scan(spark, base).collect() if r["parseable"]}
    _, epochs = load(spark, base)
    got = {r["network"]: (r["present"], r["total"], list(r["missing"])) for r in graph.pin_coverage(spark, base).collect()}
    for net in {e["network"] for e in epochs}:
        rows = [e for e in epochs if e["network"] == net]
        ok = [e for e in rows if CID.fullmatch(e["cid"] or "") and e["cid"] in pins]
        missing = sorted(e["epoch"] for e in rows if e not in ok)
        assert got[net] == (len(ok), len(rows), missing)


def test_dag_stat_sums_present_blocks(spark):
    base = os.path.join(data_root(), "sf0.001")
    closure = graph.dag_closure(spark, base).collect()
    sizes = {r["cid"]: r["size_bytes"] for r in spark.read.parquet(f"{base}/dag_blocks.parquet").select("cid", "size_bytes").collect()}
    want = {}
    for r in closure:
        n, s, m = want.get(r["root"], (0, 0, 0))
        if r["present"]:
            want[r["root"]] = (n + 1, s + sizes[r["cid"]], m)
        else:
            want[r["root"]] = (n, s, m + 1)
    got = {r["root"]: (r["block_count"], r["size_bytes"], r["missing_count"]) for r in graph.dag_stat(spark, base).collect()}
    assert got == want


def linked_chain(spark, length: int):
    """Blocks that each link to the next under "next"; the last one's child is not stored."""
    cids, rows, child = [], [], b"\x01\x55\x12\x20" + bytes(32)
    for i in range(length):
        data = b"\xa1\x64next\xd8\x2a\x58\x25\x00" + child
        child = b"\x01\x71\x12\x20" + hashlib.sha256(data).digest()
        rows.append((cid_text(child.hex()), "dag-cbor", len(data), data))
        cids.append(rows[-1][0])
    return cids[::-1], spark.createDataFrame(rows, "cid string, codec string, size_bytes long, data binary")


def test_deep_chains_are_walked_to_their_end(spark):
    cids, blocks = linked_chain(spark, 12)
    roots = spark.createDataFrame([(cids[0],)], "root string")
    reached = graph.closure(roots, blocks).collect()
    assert max(r["depth"] for r in reached) == 12 and len(reached) == 13
    assert not any(r["complete"] for r in reached)
    request = spark.createDataFrame([(cids[0], "/".join(["next"] * 9))], "root string, path string")
    assert graph.resolve_paths(request, blocks).first()["cid"] == cids[9]
