"""Aligning the tokens of two tokenizers on the same texts.

Both token sequences of a text cover the same bytes.  Each gives a sparse
incidence matrix, A (tokens by bytes) and B likewise, and the row products of
A with the transpose of B count the bytes that each pair of tokens shares: the
overlap links.  Where the two tokens of a link end at the same byte, the text
is cut; the tokens between two cuts form a group.  Products of the two
tokens-by-groups matrices link all tokens of a group.

How often two ids are linked in the whole corpus says how well they
match: see ``alignment_scores``.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobtide.llm.words import text_slices
from blobtide.session import ensure_checkpoint_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 17


@dataclass
class Csr:
    """A sparse matrix of counts by rows: those of row r are at ``at[r]:at[r + 1]``."""

    at: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    @property
    def height(self) -> int:
        return len(self.at) - 1

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(self.height), np.diff(self.at))

    def transposed(self) -> Csr:
        order = np.argsort(self.column, kind="stable")
        at = np.searchsorted(self.column[order], np.arange(self.width + 1))
        return Csr(at, self.row[order], self.value[order], self.height)

    def rows(self, low: int, high: int) -> Csr:
        part = slice(self.at[low], self.at[high])
        return Csr(self.at[low : high + 1] - self.at[low], self.column[part], self.value[part], self.width)

    def times(self, other: Csr) -> Csr:
        """The product, row by row: each entry of a row brings in the matching row of ``other``, and equal columns add up."""
        begin, size = other.at[self.column], np.diff(other.at)[self.column]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        entry = np.repeat(begin, size) + step
        key = np.repeat(self.row, size) * other.width + other.column[entry]
        value = np.repeat(self.value, size) * other.value[entry]
        if (np.diff(key) < 0).any():
            order = np.argsort(key, kind="stable")
            key, value = key[order], value[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        total = np.add.reduceat(value, new) if len(new) else value
        row, column = np.divmod(key[new], max(1, other.width))
        return Csr(np.searchsorted(row, np.arange(self.height + 1)), column, total, other.width)


def covering(ends: np.ndarray) -> Csr:
    """Incidence of neighbouring spans with the units that they cover, given where each ends."""
    n = int(ends[-1]) if len(ends) else 0
    return Csr(np.append(0, ends), np.arange(n), np.ones(n, np.int64), n)


class Vocabulary:
    """Token ids of texts after a space, and the bytes of each id."""

    def __init__(self, path: str):
        if path.endswith(".tiktoken"):
            with open(path, "rb") as file:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
            encoding = tiktoken.Encoding("tokens", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.encode = lambda texts: [encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]
            self.bytes = [b""] * (max(ranks.values()) + 1)
            for token, rank in ranks.items():
                self.bytes[rank] = token
        else:
            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            # The model puts the space in front by itself.
            self.encode = lambda texts: [np.array(ids, dtype=np.int64) for ids in pieces.encode(texts, num_threads=1)]
            self.bytes = [
                bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                for i, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
            ]
        self.length = np.array(list(map(len, self.bytes)))
        self.begin = np.cumsum(self.length) - self.length
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        #: Each id as decimal digits before a comma, a bar or a semicolon.
        self.names = [b"%d%c" % (i, sign) for sign in b",|;" for i in range(len(self.bytes))]

    def spelt(self, ids: np.ndarray) -> bytes:
        """The bytes of some tokens, one after the other."""
        size = self.length[ids]
        end = np.cumsum(size)
        return self.flat[np.repeat(self.begin[ids] - end + size, size) + np.arange(size.sum())].tobytes()


@cache
def vocabulary(path: str) -> Vocabulary:
    """One tokenizer for all tasks of a Python process."""
    return Vocabulary(path)


class Alignment:
    """Tokens of some texts, one text after the other, in both vocabularies."""

    def __init__(self, a: Vocabulary, b: Vocabulary, texts: list[str | None]):
        none = np.zeros(0, np.int64)
        lists_a, lists_b = ([none] * len(texts) for _ in range(2))
        filled = [i for i, text in enumerate(texts) if text]
        some = [texts[i] for i in filled]
        for i, text, x, y in zip(filled, some, a.encode(some), b.encode(some), strict=True):
            if a.spelt(x) == b.spelt(y) == b" " + text.encode():
                lists_a[i], lists_b[i] = x, y
        self.a, self.b = a, b
        #: Ids, where each text's begin, and the byte at which each token ends.
        self.ids_a, self.ids_b = (np.concatenate([none, *x]).astype(np.int64) for x in (lists_a, lists_b))
        self.at_a, self.at_b = (np.cumsum([0, *map(len, x)]) for x in (lists_a, lists_b))
        self.end_a, self.end_b = np.cumsum(a.length[self.ids_a]), np.cumsum(b.length[self.ids_b])
        self.overlaps = covering(self.end_a).times(covering(self.end_b).transposed())
        row, column = self.overlaps.row, self.overlaps.column
        together = self.end_a[row] == self.end_b[column]
        #: The last tokens of each group, which are the links that end together.
        self.last_a, self.last_b = row[together], column[together]

    def shared_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links (token of A, token of B) within groups, in blocks of A's tokens so that a long group needs no long list."""
        a, b = covering(self.last_a + 1).transposed(), covering(self.last_b + 1)
        size = np.diff(b.at)[a.column]
        block = np.cumsum(size) // 1_000_000
        for low, high in zip(*(np.searchsorted(block, np.unique(block), side) for side in ("left", "right")), strict=True):
            links = a.rows(low, high).times(b)
            yield links.row + low, links.column

    def group_names(self) -> list[bytes]:
        """For each text its groups as b'a1,a2|b1;a3|b2,b3'."""
        n_a, n_b = len(self.ids_a), len(self.ids_b)
        group_a = np.searchsorted(self.last_a, np.arange(n_a))
        group_b = np.searchsorted(self.last_b, np.arange(n_b))
        # A token's place when the groups stand in a row, each with A's tokens first.
        place_a = np.arange(n_a) + np.append(0, self.last_b + 1)[group_a]
        place_b = np.arange(n_b) + np.append(self.last_a + 1, 0)[group_b]
        name = np.empty(n_a + n_b, np.int64)
        name[place_a], name[place_b] = self.ids_a, self.ids_b + len(self.a.names)
        name[place_a[self.last_a]] += len(self.a.bytes)
        name[place_b[self.last_b]] += 2 * len(self.b.bytes)
        names = [*self.a.names, *self.b.names]
        words = list(map(names.__getitem__, name.tolist()))
        return [b"".join(words[low:high])[:-1] for low, high in pairwise((self.at_a + self.at_b).tolist())]


def _aligned(path_a: str, path_b: str):
    """Measures of each text, and how often its links that end together join each pair of ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabulary(path_a), vocabulary(path_b)
        for batch in batches:
            for part in text_slices(batch["text"], SLICE_BYTES):
                found = Alignment(a, b, batch["text"].slice(part.first, part.rows).to_pylist())
                n_links = np.diff(np.searchsorted(found.last_a, found.at_a))
                pair = found.ids_a[found.last_a] * len(b.bytes) + found.ids_b[found.last_b]
                row = np.repeat(np.arange(part.rows), n_links)
                key, n = np.unique(row * (len(a.bytes) * len(b.bytes)) + pair, return_counts=True)
                row, pair = np.divmod(key, len(a.bytes) * len(b.bytes))
                offsets = pa.array(np.searchsorted(row, np.arange(part.rows + 1)), pa.int32())
                lists = [
                    pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (*np.divmod(pair, len(b.bytes)), n)
                ]
                names = [hashlib.sha256(name).hexdigest() if name else "" for name in found.group_names()]
                counts = map(pa.array, (np.diff(found.at_a), np.diff(found.at_b), n_links))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, part.rows), *counts, pa.array(names, pa.string()), *lists],
                    ["id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b", "n"],
                )

    return run


def _linked(path_a: str, path_b: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabulary(path_a), vocabulary(path_b)

        def rows(kind: str, links_a: np.ndarray, links_b: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
            text = np.searchsorted(found.at_a, links_a, "right") - 1
            columns = [links_a - found.at_a[text], links_b - found.at_b[text], found.ids_a[links_a], found.ids_b[links_b], shared]
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text)), pa.array([kind] * len(text), pa.string()), *map(pa.array, columns)],
                ["id", "kind", "place_a", "place_b", "a", "b", "shared_bytes"],
            )

        for batch in batches:
            for part in text_slices(batch["text"], SLICE_BYTES):
                ids = batch["id"].slice(part.first, part.rows)
                found = Alignment(a, b, batch["text"].slice(part.first, part.rows).to_pylist())
                yield rows("overlap", found.overlaps.row, found.overlaps.column, found.overlaps.value)
                for links_a, links_b in found.shared_groups():
                    low = np.maximum(*(e[x] - v.length[i[x]] for e, x, v, i in (
                        (found.end_a, links_a, a, found.ids_a), (found.end_b, links_b, b, found.ids_b))))
                    high = np.minimum(found.end_a[links_a], found.end_b[links_b])
                    yield rows("group", links_a, links_b, np.maximum(0, high - low))

    return run


def _paths(tokenizer_dir: str | None, files: tuple[str, str]) -> list[str]:
    return [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file) for file in files]


def token_links(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_dir: str | None = None,
    files: tuple[str, str] = (RANK_FILE, PIECE_FILE),
) -> DataFrame:
    """All links between tokens: (id, kind, place_a, place_b, a, b, shared_bytes).

    ``kind`` is 'overlap' for tokens that share bytes and 'group' for tokens
    of one group; places count from 0 in the text.  Texts that
    ``alignment_scores`` gives no tokens have no links.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, kind string, place_a long, place_b long, a long, b long, shared_bytes long"
    return rows.mapInArrow(_linked(*_paths(tokenizer_dir, files)), schema)


def alignment_scores(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_dir: str | None = None,
    files: tuple[str, str] = (RANK_FILE, PIECE_FILE),
) -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, groups_sha256, n_links, n_best and count_sum.

    Links are those that end together.  The count of a pair of ids is the
    number of links between them in all texts.  ``n_best`` links have the
    highest count of their B id, ties included; ``count_sum`` adds up the
    counts of all.  Null and empty texts have no tokens, and neither have texts
    that either tokenizer doesn't give back byte for byte.  Repeated rows all
    count.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    path = f"{spark.sparkContext.getCheckpointDir()}/alignment-{uuid.uuid4().hex}"
    rows.mapInArrow(
        _aligned(*_paths(tokenizer_dir, files)),
        f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, n array<int>",
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("row", F.inline(F.arrays_zip("a", "b", "n")))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # A B id has at most as many rows here as A has ids.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    sums = (
        links.join(counts, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("best"), F.sum(F.col("n") * F.col("count")).alias("sum"))
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "groups_sha256", F.col("n_groups").alias("n_links"),
        F.coalesce("best", none).alias("n_best"), F.coalesce("sum", none).alias("count_sum"),
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of a byte-level and a piece vocabulary match in each row of ``documents``."""
    return alignment_scores(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
