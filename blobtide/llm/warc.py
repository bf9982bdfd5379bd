"""Web archives (WARC): a writer that stores equal payloads once, and a Spark data source that reads them.

The writer is Spark's own text writer.  A record ends with two line breaks, so
they serve as line separator, and archives can go wherever Spark can write.
Each file is one gzip stream.

The source plans a partition for each file.  Filters on record type and header
columns are pushed into it: a record's headers are parsed first, and where they
fail the filters its payload is skipped undecoded.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from blobtide.llm.groups import broadcast_small
from blobtide.session import ensure_checkpoint_dir

LEAST_SHARED_BYTES = 1000
BATCH_BYTES = 4_000_000
END = "\r\n"
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def _lines(*lines: Column | str) -> Column:
    """Header lines; one with a null value is left out."""
    parts = [F.lit(line) if isinstance(line, str) else line for line in lines]
    return F.concat(F.concat_ws(END, *parts), F.lit(END + END))


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _page(number: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))


def records(pages: DataFrame) -> DataFrame:
    """One archive record (value) for each page (page_id, url, html).

    Of pages with equal payloads of at least 1,000 bytes the one with the
    highest id is a response, and the others revisit it.  Smaller ones, rows
    without id, and repeats of the highest id are responses.  A null html is
    an empty payload, a null url leaves the header out.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html")).withColumns(
        {"bytes": F.octet_length("html"), "digest": F.sha1(F.encode("html", "UTF-8"))}
    )
    shared = (
        pages.where(F.col("bytes") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("lowest"))
        .where("lowest < stored")
        .select("digest", "stored")
        .checkpoint()
    )
    # Copies are found on narrow rows, then joined to pages by id: no payload, however common, gathers its pages in one task.
    copies = pages.select("page_id", "digest").join(broadcast_small(shared, shared.count()), "digest")
    copies = copies.where("page_id < stored").distinct().checkpoint()
    rows = pages.join(broadcast_small(copies, copies.count()), ["page_id", "digest"], "left")
    again = F.coalesce(F.col("page_id") < F.col("stored"), F.lit(False))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _header("Content-Length", F.col("bytes")))
    rows = rows.withColumn("_block", F.when(again, http).otherwise(F.concat(http, "html")))
    head = _lines(
        "WARC/1.1",
        F.when(again, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        _header("WARC-Record-ID", _page(F.col("page_id"))),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, _header("WARC-Refers-To", _page(F.col("stored")))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        _header("Content-Length", F.octet_length("_block")),
    )
    return rows.select(F.concat(head, "_block").alias("value"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages as gzipped archives into a new folder."""
    records(pages).write.option("lineSep", END + END).option("compression", "gzip").text(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) and len(f.attribute) == 1 else None
            if name in HEADER_COLUMNS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        names = sorted(f.path for f in found if f.is_file and f.base_name[0] not in "._" and f.size)
        return [ArchiveFile(name) for name in names]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with io.BufferedReader(system.open_input_stream(partition.path), 1 << 20) as file:
            for row in self.parsed(file):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    def parsed(self, file: io.BufferedReader) -> Iterator[dict]:
        """The records whose headers pass the filters; the blocks of others are read over."""
        while version := file.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not an archive record: {version[:40]!r}")
            headers = _headers(file)
            length = int(headers["content-length"])
            row = {column: headers.get(name) for column, name in HEADER_COLUMNS.items()}
            if any(row[column] not in values for column, values in self.wanted.items()):
                while length > 0 and (skipped := len(file.read(min(length, 1 << 20)))):
                    length -= skipped
                continue
            block = file.read(length)
            if len(block) < length:
                raise ValueError(f"the archive ends within record {row['record_id']}")
            row["payload_length"], row["payload"] = None, block
            if headers.get("content-type", "").startswith("application/http"):
                inner = io.BytesIO(block)
                inner.readline()
                stated = _headers(inner).get("content-length")
                row["payload"] = inner.read()
                row["payload_length"] = int(stated) if stated else len(row["payload"])
            if row["record_type"] == "revisit":
                row["payload"] = None
            yield row


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line, by name in lower case."""
    out = {}
    while line := file.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


ARROW_SCHEMA = pa.schema(
    [(name, pa.string()) for name in HEADER_COLUMNS] + [("payload_length", pa.int64()), ("payload", pa.binary())]
)


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in HEADER_COLUMNS) + ", payload_length long, payload binary"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(dict(self.options))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder; switches on filter pushdown to Python sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return spark.read.format("warc").load(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return what a reader finds there for each page."""
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    found = read_archives(spark, path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).try_cast("long")

    stored = F.col("record_type") == "response"
    return found.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
