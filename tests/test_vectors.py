"""Content identifiers and hashes of known inputs, computed by the Spark expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.operators import nodes
from blobtide.sources import landed

BLOB = 131072


def payload(index: int) -> bytes:
    """The test payload: byte i is (i + index) mod 256."""
    return bytes((i + index) % 256 for i in range(BLOB))


def blob_frame(spark, rows):
    schema = (
        "network string, commitment string, versioned_hash string, tx_hash string, block_number bigint, "
        "block_hash string, slot bigint, epoch bigint, blob_index int, data binary"
    )
    df = spark.createDataFrame(rows, schema)
    return (
        df.withColumn("data_cid", cidf.raw_cid(F.col("data")))
        .withColumn("size_bytes", F.octet_length("data").cast("long"))
    )


def test_raw_cids(spark):
    df = spark.createDataFrame([(b"",), (bytes(BLOB),), (payload(0),)], "data binary")
    got = [r[0] for r in df.select(cidf.raw_cid(F.col("data"))).collect()]
    assert got == [
        "bafkreihdwdcefgh4dqkjv67uzcmw7ojee6xedzdetojuzjevtenxquvyku",
        "bafkreih2imrzxtxhxf6kmlyaptdijb2wbi46dh3u6po6osdnwp4y36heoe",
        "bafkreicz6qik4xqxsysbfyvo2t4blempmnetf4vl6ccpac5whdcnwalyka",
    ]


def test_cid_text_round_trip(spark):
    df = spark.createDataFrame([(payload(i),) for i in range(5)], "data binary")
    out = df.select(cidf.raw_cid_hex(F.col("data")).alias("h")).select(
        "h", cidf.cid_hex_from_text(cidf.cid_text_from_hex(F.col("h"))).alias("back")
    )
    assert all(r["h"] == r["back"] for r in out.collect())


def test_metadata_node(spark):
    rows = [("mainnet", "0xaabbccdd", "0x01bbccdd", "0xdeadbeef", 1_000_100, "0xblockhash", 3200, 100, 0, payload(0))]
    built = nodes.with_metadata_node(blob_frame(spark, rows)).select("meta_cid", "meta_size").first()
    assert built["meta_size"] == 184
    assert built["meta_cid"] == "bafyreihxvcay46zpyvsbgrtbiz3yzegf2fgwmbxyt5t7knzvyu24xwvszm"


def test_epoch_nodes(spark):
    params = spark.createDataFrame([("mainnet", 32)], "network string, slots_per_epoch int")
    rows = []
    for i in range(3):
        commitment = f"0x{i + 1:08x}"
        rows.append(("mainnet", commitment, "0x01" + commitment[4:], "0xdeadbeef", 1_000_100, "0xblockhash", 3200, 100, i, payload(i)))
    blobs = nodes.with_metadata_node(blob_frame(spark, rows))
    built, _ = nodes.epoch_nodes_from_occurrences(blobs, params)
    row = built.select("cid", "node_size", "blob_count").first()
    assert (row["node_size"], row["blob_count"]) == (254, 3)
    assert row["cid"] == "bafyreihtufqlgvre3xs6kpqas7t5oyjpthz5wcqfik7dzza6ujdi35so6i"

    empty = nodes.empty_epoch_nodes(spark.createDataFrame([("mainnet", 100)], "network string, epoch bigint"), params)
    e = empty.select("cid", "node_size").first()
    assert (e["cid"], e["node_size"]) == ("bafyreidkuxmdh363oy45xwfotfqkkwvtnex5sogkn7q6v2rijej6cbihby", 91)


def built_epochs(spark, first: int, last: int, n: int, threshold: int = nodes.DEFAULT_THRESHOLD):
    """Nodes of mainnet epochs with n blobs each."""
    params = spark.createDataFrame([("mainnet", 32)], "network string, slots_per_epoch int")
    rows = [
        ("mainnet", f"0x{i + 1:08x}", f"0x01{i + 1:06x}", "0xdeadbeef", 1_000_000 + e, "0xblockhash", 32 * e, e, i, payload(i))
        for e in range(first, last + 1)
        for i in range(n)
    ]
    return nodes.epoch_nodes_from_occurrences(nodes.with_metadata_node(blob_frame(spark, rows)), params, threshold)[0]


def test_sharded_epoch_node(spark):
    row = built_epochs(spark, 100, 100, 3, threshold=3).select("cid", "node_size").first()
    assert tuple(row) == ("bafyreigrd5jrfdd3aoexme7qjlvbmjl75iv3533jnqxlwp6iwgj5xltrd4", 149)


def test_range_node(spark):
    ranges = spark.createDataFrame([("mainnet", 100, 102)], "network string, lo long, hi long")
    row = nodes.range_nodes(built_epochs(spark, 100, 102, 2), ranges).select("cid", "node_size", "first_epoch").first()
    assert tuple(row) == ("bafyreiasbqchbzab426vkd5h2kqydvnq5cau7kdeca37p7i3jejlnq5pgm", 205, 100)


def test_page_and_root_nodes(spark):
    epochs = built_epochs(spark, 0, 99, 1).withColumn("network", F.lit("testnet"))
    pages = nodes.page_nodes(epochs).checkpoint()
    assert [tuple(r) for r in pages.select("cid", "node_size").collect()] == [
        ("bafyreihd7k4abfmwklvczpxdvw75kkounhc2bnqflea6mjqejyr42g4ol4", 4400)
    ]
    testnet = spark.createDataFrame([("testnet",)], "network string")
    root = nodes.root_nodes(pages, testnet).select("cid", "node_size", "page_count").first()
    assert tuple(root) == ("bafyreifyp5n2mcvq7mpa7jixgwzgxiiziva5ct2jjzyt2uxtz3tafpgvry", 124, 1)
    empty = nodes.root_nodes(pages.where("false"), testnet).select("cid", "node_size", "page_count").first()
    assert tuple(empty) == ("bafyreidrt4tvgev7lwd76kcf4d7vhhewvpdaxoexyww2tj2f3j46tpc5ay", 76, 0)


def test_epoch_cid_ignores_row_order_and_partitioning(spark):
    params = spark.createDataFrame([("mainnet", 32)], "network string, slots_per_epoch int")
    rows = []
    for i in range(40):
        commitment = f"0x{i % 7 + 1:08x}"
        rows.append(("mainnet", commitment, "0x01" + commitment[4:], "", 0, "0xroot", 3200 + i % 3, 100, i, payload(i % 5)))
    blobs = nodes.with_metadata_node(blob_frame(spark, rows))
    a, _ = nodes.epoch_nodes_from_occurrences(blobs, params)
    b, _ = nodes.epoch_nodes_from_occurrences(blobs.repartition(7).orderBy(F.rand(3)), params)
    assert a.select("cid").first()["cid"] == b.select("cid").first()["cid"]


def test_versioned_hash(spark):
    commitment = (
        "0xb28e4d255047f6e50b3d7548d37155b6e2289e82520aa6248d9fbe50e73b81d9"
        "f705cb3f2192d55caf54e26fb29c419a"
    )
    df = spark.createDataFrame([(commitment,), ("0xzz",)], "c string")
    got = [r[0] for r in df.select(
        F.when(landed.decode_hex(F.col("c")).isNotNull(), landed.versioned_hash(landed.decode_hex(F.col("c"))))
    ).collect()]
    assert got == ["0x0175f564b393e44640ecffddce4010a42c1c966413987d8a59a253ef64a0c5cf", None]
