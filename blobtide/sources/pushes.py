"""Pushed blob records: parse, validate and content-address JSON bodies.

``blob_pushes`` holds one pushed record per row (push_id, received_at,
body).  Copies of a row share its push_id; a redelivery carries a new
push_id and a later received_at.

Bodies carry the payload as about 256 KiB of hex text, so everything that
needs the payload (validity, decoded length, raw CID) is computed where the
row is read, and copies are dropped afterwards on the narrow columns: the
payload text itself never crosses a shuffle unless a caller asks for it.

A JSON reader takes longer for the payload than decoding and hashing it do.
A payload of a blob's size is therefore cut out of its body first, and the
JSON reader meets a short mark in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobtide.functions import cid as cidf
from blobtide.functions.text import strip_0x
from blobtide.operators import merge, nodes

BLOB_SIZE = 131072

# Stands for a payload cut out of its body.  It holds other characters than hex digits, and an even number of them.
MARK = "<payload>."

PUSH_BODY = (
    "struct<commitment:string,versioned_hash:string,data:string,tx_hash:string,"
    "block_number:bigint,block_hash:string,slot:bigint,epoch:bigint,index:int,finalize:boolean>"
)

# Validation rules in the order they are tested; the first failing one is
# the record's error.
RULES = [
    "malformed",
    "commitment_required",
    "versioned_hash_required",
    "data_required",
    "invalid_hex",
    "wrong_size",
    "epoch_or_slot_required",
    "negative_index",
]


def derived_versioned_hash(commitment: Column) -> Column:
    """'0x01' + the last 62 hex digits of SHA-256 over the decoded commitment."""
    raw = F.unhex(strip_0x(commitment))
    return F.when(raw.isNotNull(), F.concat(F.lit("0x01"), F.substring(F.sha2(raw, 256), 3, 62)))


def with_payload_apart(pushes: DataFrame) -> DataFrame:
    """Put ``MARK`` for the payload in each body, and add the payload as ``cut_text`` and, decoded, ``cut``.

    Cut out is the text in quotes after the first ``"data":`` (and ``0x``) if
    it is hex text of a blob's length.  Digits and mark are plain characters
    to JSON, so the body keeps its structure.  Bodies with anything nested,
    escaped or in single quotes before that text stay whole, like all others
    without such a payload; both columns are then null.
    """
    raw, size = F.col("_raw"), 2 * BLOB_SIZE
    name = F.octet_length(F.substring_index("body", '"data"', 1)) + 6
    lead = F.regexp_extract(F.substring(raw, F.col("_name") + 1, F.lit(40)).cast("string"), r'^[ \t\r\n]*:[ \t\r\n]*"(0x)?', 0)
    split = (
        pushes.withColumn("_raw", F.col("body").cast("binary"))
        .withColumn("_name", name)
        .withColumn("_lead", F.octet_length(lead))
        .withColumn("_start", F.col("_name") + F.col("_lead"))
        .withColumn("_before", F.substring(raw, F.lit(1), F.col("_start")).cast("string"))
        .withColumn("_text", F.substring(raw, F.col("_start") + 1, F.lit(size)).cast("string"))
        .withColumn("_after", F.substring(raw, F.col("_start") + size + 1, F.lit(2**31 - 1)).cast("string"))
        .withColumn("_decoded", F.unhex("_text"))
    )
    found = (
        (F.col("_lead") > 0) & (F.octet_length("_text") == size) & F.col("_decoded").isNotNull()
        & F.col("_after").startswith('"') & ~F.col("_after").contains(MARK)
        & F.col("_before").rlike(r"^[ \t\r\n]*\{[^{\['\\<]*$")
    )
    return split.withColumn("_found", found).select(
        "push_id", "received_at",
        F.when(F.col("_found"), F.concat("_before", F.lit(MARK), "_after")).otherwise(F.col("body")).alias("body"),
        F.when(F.col("_found"), F.col("_text")).alias("cut_text"),
        F.when(F.col("_found"), F.col("_decoded")).alias("cut"),
    )


def fields(pushes: DataFrame) -> DataFrame:
    """Typed fields of each pushed row, with zero values for absent fields.

    A body that is not a JSON object is malformed and all its fields take
    zero values.  Field names match exactly; unknown fields are ignored.
    ``data`` may hold ``MARK`` for the payload that stands in ``cut``.
    """
    # The body's struct is a column of its own, so all fields come from one reading of it.
    read = with_payload_apart(pushes).select(
        "push_id", "received_at", "cut_text", "cut",
        F.json_object_keys("body").isNull().alias("malformed"),
        F.from_json("body", PUSH_BODY).alias("_body"),
    )
    ok = ~F.col("malformed")

    def text(name: str) -> Column:
        return F.coalesce(F.when(ok, F.col("_body")[name]), F.lit("")).alias(name)

    def number(name: str, kind: str) -> Column:
        return F.coalesce(F.when(ok, F.col("_body")[name]), F.lit(0)).cast(kind)

    return read.select(
        "push_id", "received_at", "malformed",
        text("commitment"),
        text("versioned_hash"),
        text("data"),
        text("tx_hash"),
        number("block_number", "long").alias("block_number"),
        text("block_hash"),
        number("slot", "long").alias("slot"),
        number("epoch", "long").alias("epoch"),
        number("index", "int").alias("blob_index"),
        F.coalesce(F.when(ok, F.col("_body")["finalize"]), F.lit(False)).alias("finalize"),
        "cut_text", "cut",
    )


def parsed(pushes: DataFrame) -> DataFrame:
    """The typed fields of ``fields`` with the payload text in ``data``."""
    marked = F.col("cut_text").isNotNull() & F.col("data").isin(MARK, "0x" + MARK)
    data = F.when(marked, F.replace("data", F.lit(MARK), "cut_text")).otherwise(F.col("data"))
    return fields(pushes).withColumn("data", data).drop("cut_text", "cut")


def scan(pushes: DataFrame) -> DataFrame:
    """One row per distinct pushed record with its typed fields (payload text kept).

    Copies share a push_id, so they are dropped by push_id.
    """
    return parsed(merge.without_copies(pushes, "push_id"))


def for_network(records: DataFrame, params: DataFrame, network: str) -> DataFrame:
    """Tag records with the network and its slots_per_epoch.

    Pushed records carry no network; the job's network parameter applies,
    and its slots_per_epoch (one value of the fixed parameter table) becomes
    a literal of the plan.
    """
    row = params.where(F.col("network") == network).select("slots_per_epoch").first()
    spe = None if row is None else row["slots_per_epoch"]
    return records.withColumn("network", F.lit(network)).withColumn(
        "slots_per_epoch", F.lit(spe).cast("int")
    )


def with_checks(records: DataFrame, blob_size: int = BLOB_SIZE, keep_payload: bool = False) -> DataFrame:
    """Add error (first failing rule or NULL), warn_epoch, warn_hash and payload columns.

    ``records`` carry the columns of ``fields`` and slots_per_epoch.  Payload
    columns: data_len (decoded bytes), data_cid (raw CID of the decoded
    payload, accepted records only) and size_bytes; with ``keep_payload``
    also ``payload``, the decoded bytes of accepted records.
    """
    # The decoded payload is its own column, so every rule and the hash read
    # it once; Spark does not inline an expensive column used several times.
    staged = (
        records.withColumn("_hex", strip_0x(F.col("data")))
        .withColumn("_decoded", F.when(F.col("cut").isNotNull() & (F.col("_hex") == MARK), F.col("cut")).otherwise(F.unhex("_hex")))
        .withColumn("_even", F.octet_length("_hex") % 2 == 0)
        .drop("_hex", "cut_text", "cut")
        .withColumn("_hex_ok", F.col("_even") & F.col("_decoded").isNotNull())
        .withColumn("data_len", F.when(F.col("_hex_ok"), F.octet_length(F.col("_decoded"))).cast("long"))
    )
    error = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("commitment") == "", "commitment_required")
        .when(F.col("versioned_hash") == "", "versioned_hash_required")
        .when(F.col("data") == "", "data_required")
        .when(~F.col("_hex_ok"), "invalid_hex")
        .when(F.col("data_len") != blob_size, "wrong_size")
        .when((F.col("epoch") == 0) & (F.col("slot") == 0), "epoch_or_slot_required")
        .when(F.col("blob_index") < 0, "negative_index")
    )
    derived = derived_versioned_hash(F.col("commitment"))
    checked = (
        staged.withColumn("error", error)
        .withColumn("warn_epoch", F.coalesce(F.col("epoch") != F.expr("slot div slots_per_epoch"), F.lit(False)))
        .withColumn("warn_hash", F.coalesce(F.col("versioned_hash") != derived, F.lit(True)))
        .withColumn("payload", F.when(F.col("error").isNull(), F.col("_decoded")))
        .drop("_decoded", "_even", "_hex_ok")
        .withColumn("data_cid_hex", cidf.raw_cid_hex(F.col("payload")))
        .withColumn("data_cid", cidf.cid_text_from_hex(F.col("data_cid_hex")))
        .withColumn("size_bytes", F.coalesce(F.col("data_len"), F.lit(0)).cast("long"))
    )
    return checked if keep_payload else checked.drop("payload")


def checked(pushes: DataFrame, params: DataFrame, network: str = "mainnet", blob_size: int = BLOB_SIZE) -> DataFrame:
    """Distinct records with checks and CIDs, the payload text dropped.

    Parsing, validation and hashing run where each row is read; copies are
    then dropped on these narrow columns by push_id (a partial aggregation).
    """
    rows = for_network(fields(pushes), params, network)
    narrow = with_checks(rows, blob_size).drop("data", "slots_per_epoch", "data_cid_hex")
    narrow = nodes.with_metadata_node(narrow).drop("meta_hex", "meta_cid_hex", "meta_size")
    narrow = narrow.withColumn("meta_cid", F.when(F.col("error").isNull(), F.col("meta_cid")))
    return merge.one_per_key(narrow, ["push_id"], ["received_at"])


def accepted(records: DataFrame) -> DataFrame:
    return records.where(F.col("error").isNull())
