"""Near-duplicate documents by a MinHash signature-coordinate inverted join.

Each text becomes the set of its five-word shingles, and each distinct set a
MinHash signature.  Every coordinate with its value is a posting list.  Two
sets over the similarity threshold agree on at least ``matches`` coordinates
with near certainty (see ``needed_matches``), so:

* values that only one set has are skipped, and so is a set with fewer than
  ``matches`` shared values;
* of its shared values, rarest first, a set is posted under all but the last
  ``matches - 1``: two sets that agree on enough coordinates then meet in at
  least one list (the prefix rule).  Long lists are thereby the last resort;
* in a list, collisions of whole signatures are counted, and sets with enough
  of them are gathered under one leader;
* sets under one leader are compared in full, and only exact links count.

Long lists and large groups are cut into blocks, and each pair of blocks is a
task of its own.  Tasks return a link to the lowest member, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.llm.groups import broadcast_small, components, lowest_reachable, whole_groups
from blobtide.llm.words import find_words, mix, shingle_sets, text_slices
from blobtide.session import ensure_checkpoint_dir

COORDINATES = 32
LIST_BLOCK = 1024
SHINGLES_BLOCK = 200_000
_SEEDS = np.random.default_rng(7).integers(0, 2**64, (2, 256), dtype=np.uint64) | np.uint64(1)


def needed_matches(threshold: float, coordinates: int, miss: float = 1e-6) -> int:
    """Most coordinates on which sets at the threshold agree with probability 1 - ``miss``."""
    below, least = 0.0, 0
    while True:
        below += math.comb(coordinates, least) * threshold**least * (1 - threshold) ** (coordinates - least)
        if below > miss:
            return max(1, least)
        least += 1


def signatures(codes: np.ndarray, at: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash values (rows by coordinates) of non-empty sets that begin at ``at``."""
    out = np.empty((len(at), coordinates), dtype=np.int32)
    for j in range(coordinates):
        value = ((codes ^ _SEEDS[0, j]) * _SEEDS[1, j]) >> np.uint64(33)
        out[:, j] = np.minimum.reduceat(value, at).astype(np.int32)
    return out


def _set_keys(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit key of each whole set."""
    return mix(np.add.reduceat(mix(codes), at)).astype(np.int64)


def _signed(size: int, coordinates: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                codes, at = shingle_sets(find_words(part, lower=True), size)
                count = np.diff(at)
                full = np.flatnonzero(count)
                key = np.zeros(part.rows, dtype=np.int64)
                values = np.zeros((0, coordinates), dtype=np.int32)
                if len(full):
                    key[full] = _set_keys(codes, at[full])
                    values = signatures(codes, at[full], coordinates)
                offsets = np.concatenate([[0], np.cumsum((count > 0) * coordinates)])
                rows = batch.slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["id"],
                        rows["text_key"],
                        pa.array(key, mask=count == 0),
                        pa.array(count),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel())),
                    ],
                    ["id", "text_key", "set_key", "n_shingles", "signature"],
                )

    return run


def _gathered(coordinates: int, matches: int):
    """Members of each posting list that collide often enough, under the lowest of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["post", "low", "high"]):
            n = table.num_rows
            posts = table["posts"].combine_chunks()
            flat = posts.flatten().to_numpy()
            row = np.repeat(np.arange(n), np.diff(posts.offsets.to_numpy()))
            values = np.full((n, coordinates), -1, dtype=np.int64)
            values[row, flat >> 32] = flat
            block, split = table["block"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
            found_a, found_b = [], []
            here = np.arange(n)
            for step in range(1, n):
                here = here[here < n - step]
                here = here[group[here] == group[here + step]]
                if not len(here):
                    break
                try_ = here[~split[here] | (block[here] != block[here + step])]
                a, b = values[try_], values[try_ + step]
                good = ((a == b) & (a >= 0)).sum(axis=1) >= matches
                found_a.append(try_[good])
                found_b.append(try_[good] + step)
            yield _led(table["set_key"].to_numpy(), found_a, found_b)

    return run


def _led(keys: np.ndarray, found_a: list, found_b: list) -> pa.RecordBatch:
    """(leader, set_key) for the members of each local component of at least two."""
    a = np.concatenate(found_a) if found_a else np.zeros(0, np.int64)
    b = np.concatenate(found_b) if found_b else np.zeros(0, np.int64)
    root = lowest_reachable(len(keys), a, b)
    member = np.unique(np.concatenate([a, b]))
    low = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(low, root[member], keys[member])
    pairs = np.unique(np.stack([low[root[member]], keys[member]], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["leader", "set_key"])


def _linked(size: int, threshold: float):
    """Exact links among the texts under one leader, as links to the lowest linked member."""
    percent = round(threshold * 100)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["leader", "low", "high"]):
            for g in range(group[-1] + 1):
                lo, hi = np.searchsorted(group, [g, g + 1])
                rows = table.slice(lo, hi - lo)
                keys = rows["set_key"].to_numpy()
                _, first = np.unique(keys, return_index=True)
                if len(first) < 2:
                    continue
                rows, keys = rows.take(first), keys[first]
                block = rows["block"].to_numpy()
                split = rows["low"][0].as_py() != rows["high"][0].as_py()
                codes, owner = [], []
                for part in text_slices(rows["text"].combine_chunks()):
                    found, at = shingle_sets(find_words(part, lower=True), size)
                    codes.append(found)
                    owner.append(np.repeat(np.arange(part.rows), np.diff(at)) + part.first)
                a, b = _similar(np.concatenate(codes), np.concatenate(owner), len(keys), percent)
                if split:
                    cross = block[a] != block[b]
                    a, b = a[cross], b[cross]
                yield _led(keys, [a], [b])

    return run


def _similar(codes: np.ndarray, owner: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with 100 * intersection >= percent * union, by counting common members over inverted lists."""
    sizes = np.bincount(owner, minlength=n)
    order = np.lexsort((owner, codes))
    codes, owner_at = codes[order], owner[order]
    begin = np.ones(len(codes), dtype=bool)
    begin[1:] = codes[1:] != codes[:-1]
    lists = np.cumsum(begin) - 1
    starts = np.append(np.flatnonzero(begin), len(codes))
    list_of = np.empty(len(codes), dtype=np.int64)
    list_of[order] = lists
    at = np.searchsorted(owner, np.arange(n + 1))
    found_a, found_b = [], []
    for x in range(n - 1):
        own = list_of[at[x] : at[x + 1]]
        lengths = starts[own + 1] - starts[own]
        own, lengths = own[lengths > 1], lengths[lengths > 1]
        if not len(own):
            continue
        ends = np.cumsum(lengths)
        index = np.arange(ends[-1]) + np.repeat(starts[own] - ends + lengths, lengths)
        common = np.bincount(owner_at[index], minlength=n)[x + 1 :]
        good = np.flatnonzero(100 * common >= percent * (sizes[x] + sizes[x + 1 :] - common)) + x + 1
        found_a.append(np.full(len(good), x))
        found_b.append(good)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _in_blocks(rows: DataFrame, blocks: str, key: str) -> DataFrame:
    """Give each row a block, and a copy for each pair of blocks that it belongs to."""
    return (
        rows.withColumn("block", F.expr(f"cast(pmod(xxhash64({key}), {blocks}) as int)"))
        .withColumn("other", F.explode(F.expr(f"sequence(0, cast({blocks} as int) - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 5,
    threshold: float = 0.75,
    coordinates: int = COORDINATES,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Texts are linked if the Jaccard similarity of their shingle sets reaches
    ``threshold`` (in whole percent); component_id is the lowest id reachable.
    A text with fewer than ``size`` words has its whole word sequence as only
    shingle.  Null, empty and blank texts have no shingles and link with
    nothing.  Repeated rows and ids stay as they are; a null id takes the
    component's lowest id, which is null only if all ids are.  Other columns
    are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    matches = needed_matches(threshold, coordinates)
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(
        _signed(size, coordinates),
        f"id {id_type}, text_key long, set_key long, n_shingles long, signature array<int>",
    ).checkpoint()
    filled = signed.where("set_key is not null")
    sets = filled.groupBy("set_key").agg(
        F.min(F.struct("id", "text_key", "n_shingles", "signature")).alias("one"), F.min("id").alias("lowest")
    )
    posts = sets.select(
        "set_key", F.explode(F.expr("transform(one.signature, (v, i) -> shiftleft(bigint(i), 32) + v)")).alias("post")
    )
    shared = posts.groupBy("post").agg(F.count("*").alias("members")).where("members > 1")
    listed = (
        posts.join(shared, "post")
        .groupBy("set_key")
        .agg(F.sort_array(F.collect_list(F.struct("members", "post"))).alias("found"))
        .where(F.size("found") >= matches)
        .select(
            "set_key",
            F.col("found.post").alias("posts"),
            F.explode(F.expr(f"slice(found, 1, size(found) - {matches - 1})")).alias("entry"),
        )
        .select("set_key", "posts", "entry.post", F.expr(f"ceil(entry.members / {LIST_BLOCK})").alias("blocks"))
    )
    by_list = ["post", "low", "high"]
    led = (
        _in_blocks(listed, "blocks", "set_key")
        .select("post", "low", "high", "block", "set_key", "posts")
        .repartition(*by_list)
        .sortWithinPartitions(*by_list)
        .mapInArrow(_gathered(coordinates, matches), "leader long, set_key long")
        .distinct()
        .checkpoint()
    )
    members = led.join(sets.select("set_key", "one.id", "one.text_key", "one.n_shingles"), "set_key")
    blocks = led.join(filled.select("set_key", "n_shingles").distinct(), "set_key").groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / SHINGLES_BLOCK).alias("blocks")
    )
    by_leader = ["leader", "low", "high"]
    same_text = (F.col("m.text_key") == F.col("t.text_key")) & F.col("m.id").eqNullSafe(F.col("t.id"))
    linked = (
        _in_blocks(members.join(blocks, "leader"), "blocks", "set_key")
        .alias("m")
        .join(texts.alias("t"), same_text)
        .select("leader", "low", "high", "block", "set_key", "text")
        .repartition(*by_leader)
        .sortWithinPartitions(*by_leader)
        .mapInArrow(_linked(size, threshold), "leader long, set_key long")
    )
    roots = components(linked, "leader", "set_key")
    member = sets.select(F.col("set_key").alias("node"), "lowest").join(roots, "node").checkpoint()
    by_root = member.groupBy("root").agg(F.min("lowest").alias("low")).checkpoint()
    lowest = member.join(broadcast_small(by_root, by_root.count()), "root").select(F.col("node").alias("set_key"), "low")
    return _result(signed, sets, lowest)


def _result(signed: DataFrame, sets: DataFrame, lowest: DataFrame) -> DataFrame:
    known = (
        sets.select("set_key", "lowest")
        .join(lowest, "set_key", "left")
        .select("set_key", F.coalesce("low", "lowest").alias("component_id"))
    )
    return (
        signed.join(known, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select("id", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document (doc_id, text, ...) of each component, that with the lowest id, with its own columns.

    Of rows that are equal in id and text one stays.  All rows without words
    stay, since they link with nothing.  Null ids are ids like others.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), "key").checkpoint()
    repeated = groups.where("kept and n_shingles > 0").groupBy("id").count().where("count > 1").select("id")
    gone = groups.where("not kept").select("id").union(repeated).distinct().checkpoint()
    n_gone, same = gone.count(), F.col("gone.id") == F.struct("docs.doc_id", F.xxhash64("docs.text"))
    docs = docs.alias("docs")
    stay = docs.join(broadcast_small(gone, n_gone).alias("gone"), same, "left_anti")
    again = docs.join(broadcast_small(repeated, n_gone).alias("gone"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return stay.union(again)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of each row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
