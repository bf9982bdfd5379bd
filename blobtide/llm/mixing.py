"""Mixing sources to target weights.

A source's documents are put in a keyed random order and cut into blocks of
about equal hash range.  Its target says how often the order is gone through:
some full passes, then part of one.  That gives each source an exact quota of
block draws.  A splitting tree deals the quotas out to the output shards: each
node halves its shards and draws, from the multivariate hypergeometric
distribution, how many of each source's blocks go to either half.  The result
is distributed as if all draws were shuffled and cut, but only one number per
source and shard is ever held.  Each shard then takes the next blocks of every
source's order, so no draw goes to two shards, and shuffles them locally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MOST_REPEATS = 3
BLOCK_ROWS = 1000
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Share out the sum of ``sizes`` by weight, at most ``most`` times its size to each.

    What is above a limit is shared out again by weight among the others
    until none is above.
    """
    total = float(sizes.sum())
    out = np.zeros(len(sizes))
    full = np.zeros(len(sizes), dtype=bool)
    while not full.all():
        open_ = ~full
        out[open_] = (total - out[full].sum()) * weights[open_] / weights[open_].sum()
        above = open_ & (out > most * sizes)
        if not above.any():
            break
        out[above] = most * sizes[above]
        full |= above
    return out


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal block draws out to shards (sources by shards): rows sum to the quotas, columns are equal up to one."""
    out = np.zeros((len(quotas), shards), dtype=np.int64)
    random = np.random.default_rng(seed)
    total = int(quotas.sum())
    ends = np.arange(shards + 1) * total // shards

    def split(low: int, high: int, left: np.ndarray) -> None:
        if high - low == 1:
            out[:, low] = left
            return
        middle = (low + high) // 2
        first = draw(left, int(ends[middle] - ends[low]))
        split(low, middle, first)
        split(middle, high, left - first)

    def draw(left: np.ndarray, n: int) -> np.ndarray:
        """One multivariate hypergeometric draw, source by source."""
        first, rest = np.zeros_like(left), int(left.sum())
        for i, own in enumerate(left.tolist()):
            rest -= own
            first[i] = random.hypergeometric(own, rest, n) if n and own + rest else 0
            n -= int(first[i])
        return first

    split(0, shards, quotas.astype(np.int64))
    return out


def _cut(rows: pd.DataFrame) -> pd.DataFrame:
    """End of a source's partial pass: documents in order as long as they fit, then later ones that still fit."""
    rows = rows.sort_values("order")
    left, upto, extra = rows["left"].iloc[0], -1, []
    whole = True
    for order, size in zip(rows["order"].tolist(), rows["size"].tolist(), strict=True):
        if size > left:
            whole = False
            continue
        left -= size
        if whole:
            upto = order
        else:
            extra.append(order)
    return pd.DataFrame({"place": [rows["place"].iloc[0]], "upto": [upto], "extra": [extra]})


def _shard_of(ends: np.ndarray, place: str, draw: Column) -> Column:
    """Output shard of a source's draw, given where each shard's draws end."""

    @F.arrow_udf("int")
    def run(places: pa.Array, draws: pa.Array) -> pa.Array:
        place_, draw_ = places.to_numpy(zero_copy_only=False), draws.to_numpy(zero_copy_only=False)
        out = np.zeros(len(place_), dtype=np.int32)
        for p in np.unique(place_):
            out[place_ == p] = np.searchsorted(ends[p], draw_[place_ == p], "right")
        return pa.array(out)

    return run(place, draw)


@dataclass
class Mix:
    """Documents with ``mix`` (source_size, target, place, block, draws, ...) and where each source's draws go."""

    docs: DataFrame
    ends: np.ndarray

    @property
    def shards(self) -> int:
        return self.ends.shape[1]


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    shard_words: int = 20_000_000,
    seed: int = 0,
) -> Mix:
    """Say how often each document is drawn so that sources take their target share of all words.

    Sources in code-point order, null last, weigh ``weights`` in turn.  A
    document is drawn 0 to 3 times; a source's drawn words fall short of its
    target by less than its longest document.  Texts without words are drawn
    like others and add nothing.  Equal rows are drawn alike.  An input column
    named mix is replaced; all others pass unchanged.  One row per source
    reaches the driver.
    """
    plan = _planned(docs.drop("mix"), weights, shard_words, seed)
    return Mix(plan.docs.select("row.*", "mix"), plan.ends)


def _planned(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), shard_words: int = 20_000_000, seed: int = 0) -> Mix:
    """``plan_mix`` with each document as one struct (row), so that no name of its columns can clash."""
    spark = docs.sparkSession
    docs = docs.select(
        "source",
        n_words("text").alias("_size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12).alias("_order"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    sources = docs.groupBy("source").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).toPandas()
    sources["missing"] = sources["source"].isna()
    sources = sources.sort_values(["missing", "source"], ignore_index=True)
    sizes = sources["size"].to_numpy(dtype=float)
    turn = np.resize(np.array(weights, dtype=float), len(sizes))
    target = capped_shares(sizes, turn)
    passes = np.floor(target / np.maximum(sizes, 1)).astype(np.int64)
    blocks = np.maximum(1, sources["rows"].to_numpy() // BLOCK_ROWS).astype(np.int64)

    def table(**columns: np.ndarray | list) -> DataFrame:
        """A row per source; ``source`` is null for the last place where some are missing."""
        names = [None if gone else name for name, gone in zip(sources["source"], sources["missing"], strict=True)]
        kinds = {"target": "double", "left": "double", "extra": "array<long>"}
        schema = "key string, " + ", ".join(f"{c} {kinds.get(c, 'long')}" for c in columns)
        values = [v.tolist() if isinstance(v, np.ndarray) else v for v in columns.values()]
        return spark.createDataFrame(list(zip(names, *values, strict=True)), schema)

    same = F.col("source").eqNullSafe(F.col("key"))
    place = np.arange(len(sizes))
    block = F.floor(F.col("_order") / F.lit(float(2**52)) * F.col("blocks")).cast("long")
    sized = docs.select("source", "_size", "_order")
    sized = sized.join(table(place=place, blocks=blocks, left=target - passes * sizes), same).withColumn("block", block)
    before = F.sum("size").over(Window.partitionBy("place").orderBy("block")) - F.col("size")
    last = (
        sized.groupBy("place", "block", "left")
        .agg(F.sum("_size").alias("size"))
        .withColumn("before", before)
        .where("before <= left")
        .groupBy("place")
        .agg(F.max(F.struct("block", (F.col("left") - F.col("before")).alias("left"))).alias("cut"))
        .select("place", "cut.block", "cut.left")
    )
    cuts = (
        sized.drop("left")
        .join(last, ["place", "block"])
        .groupBy("place", "block", "left", F.col("_order").alias("order"))
        .agg(F.sum("_size").alias("size"))
        .groupBy("place")
        .applyInPandas(_cut, "place long, upto long, extra array<long>")
        .join(last, "place")
        .toPandas()
        .sort_values("place")
    )
    ends = np.zeros((len(sizes), 1), dtype=np.int64)
    if len(sizes):
        shards = max(1, -int(-sizes.sum() // shard_words))
        ends = np.cumsum(split_quotas(passes * blocks + cuts["block"].to_numpy() + 1, shards, seed), axis=1)
    plan = table(
        place=place,
        source_size=sizes.astype(np.int64),
        target=target,
        passes=passes,
        blocks=blocks,
        cut=cuts["block"].to_numpy(),
        upto=cuts["upto"].to_numpy(),
        extra=[list(map(int, e)) for e in cuts["extra"]],
    )
    order = F.col("_order")
    in_cut = (order <= F.col("upto")) | F.array_contains("extra", order)
    more = F.when((block < F.col("cut")) | ((block == F.col("cut")) & in_cut), 1).otherwise(0)
    mixed = docs.join(plan, same).withColumn(
        "mix",
        F.struct(
            F.col("_size").alias("size"), "source_size", "target", "place", block.alias("block"), "blocks",
            (F.col("passes") + more).alias("draws"), order.alias("order"),
        ),
    )
    return Mix(mixed.select("row", "mix"), ends)


def _draws(plan: Mix) -> DataFrame:
    """A row for each draw (row, mix, pass), by shard and in random order within it."""
    drawn = plan.docs.where("mix.draws > 0").withColumn("pass", F.explode(F.expr("sequence(0, mix.draws - 1)")))
    drawn = drawn.withColumn("_shard", _shard_of(plan.ends, "mix.place", F.expr("pass * mix.blocks + mix.block")))
    return (
        drawn.repartitionById(plan.shards, "_shard")
        .sortWithinPartitions(F.xxhash64("mix.order", "pass"))
        .select("row", "mix", "pass")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the documents' own columns: a row for each draw, by shard and in random order within it.

    Null texts, repeated rows and the settings are treated as in ``plan_mix``.
    """
    return _draws(_planned(docs, **settings)).select("row.*")


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """What the mix holds of each row of ``docs`` (doc_id, source, text), counted in the mix itself.

    ``taken`` is the number of words of all its draws; ``shard`` and ``position``
    say where the first of them stands, and are null for rows that are not drawn.
    """
    plan = _planned(docs, **settings)
    own = ["row.doc_id", "mix.size", "row.source", "mix.source_size", "mix.target"]
    # The running number of a row holds its partition, which is its shard, above 33 bits for its place there.
    mixed = _draws(plan).withColumn("at", F.monotonically_increasing_id())
    # Equal rows are drawn alike, so each has an equal part of their words.
    drawn = (
        mixed.groupBy(*own, "mix.order")
        .agg(F.sum(n_words("row.text")).alias("words"), F.count_if(F.col("pass") == 0).alias("rows"), F.min("at").alias("at"))
        .withColumn("_", F.explode(F.expr("sequence(1, rows)")))
        .select(
            "doc_id", "size", "source", "source_size", "target",
            F.expr("words div rows").alias("taken"),
            F.shiftright("at", 33).cast("int").alias("shard"),
            F.col("at").bitwiseAND(F.lit(2**33 - 1)).alias("position"),
        )
    )
    left_out = plan.docs.where("mix.draws <= 0").select(*own, F.lit(0).cast("long").alias("taken"))
    return drawn.unionByName(left_out, allowMissingColumns=True)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all rows of ``documents`` and report how many words of each the mix holds."""
    return mix_report(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text"))
