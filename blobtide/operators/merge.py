"""Set-based upserts and batch deduplication.

A merge is a pure DataFrame function: a full outer join of the existing
rows with the updates on the key, choosing each column from the update
(replaced columns), from the existing row (kept columns), or from
whichever side exists.  A NULL in an update still replaces, unlike a
``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that may be broadcast, and the rows with payloads that one task sorts.
BROADCAST_KEYS = 100_000
ROWS_OF_A_TASK = 200
MOST_PARTS = 200


def merge_rows(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    replace: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Existing rows merged with updates on ``key``.

    On conflict the ``replace`` columns come from the update and every
    other column keeps the existing value; new keys are inserted with the
    update's values; untouched rows stay as they are.  Returns ``columns``.
    """
    e = existing.select(*columns).withColumn("_e", F.lit(True)).alias("e")
    u = updates.select(*columns).withColumn("_u", F.lit(True)).alias("u")
    cond = [F.col(f"e.{k}").eqNullSafe(F.col(f"u.{k}")) for k in key]
    j = e.join(u, cond, "full_outer")
    has_u = F.coalesce(F.col("u._u"), F.lit(False))
    has_e = F.coalesce(F.col("e._e"), F.lit(False))
    out = []
    for c in columns:
        if c in key:
            out.append(F.when(has_e, F.col(f"e.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
        elif c in replace:
            out.append(F.when(has_u, F.col(f"u.{c}")).otherwise(F.col(f"e.{c}")).alias(c))
        else:
            out.append(F.when(has_e, F.col(f"e.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
    return j.select(*out)


def one_per_key(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per key: the one with the smallest ``order`` tuple.

    Implemented as ``min`` over a struct, which Spark aggregates partially
    on the map side, so a key that holds a large share of the rows (one
    hot payload, say) is reduced before the shuffle instead of landing in
    one task as a window would.
    """
    rest = [c for c in df.columns if c not in key]
    ordering = [o if not isinstance(o, str) else F.col(o) for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(ordering)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*key).agg(F.min(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per key: the one with the largest ``order`` tuple (see ``one_per_key``)."""
    rest = [c for c in df.columns if c not in key]
    ordering = [o if not isinstance(o, str) else F.col(o) for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(ordering)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``, of rows that are copies where it is equal.

    Rows may carry payloads.  The keys that repeat are found on their own, and
    only their rows are shuffled, in parts of bounded size; all others pass
    where they are read.
    """
    repeated = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed(key, "_key").checkpoint()
    keys, n = repeated.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not keys:
        return rows
    if keys > BROADCAST_KEYS:
        return rows.repartition(-(-rows.select(key).count() // ROWS_OF_A_TASK), key).dropDuplicates([key])
    names, same = F.broadcast(repeated.select("_key")), F.col(key).eqNullSafe(F.col("_key"))
    copies = rows.join(names, same, "left_semi").repartition(-(-n // ROWS_OF_A_TASK), key)
    return rows.join(names, same, "left_anti").unionByName(copies.dropDuplicates([key]))


def in_parts(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Deal ``n`` rows with payloads out by key, so that no task has to sort a large share of them.

    Payloads compress so well that Spark would join the parts of a usual
    shuffle to very few.  Up to ``MOST_PARTS`` parts are written without being sorted first.
    """
    return rows.repartition(max(1, min(MOST_PARTS, -(-n // ROWS_OF_A_TASK))), *keys)


def join_in_parts(table: DataFrame, n: int, narrow: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``n`` rows with payloads with narrow ones, of which each part makes a hash table.

    The rows travel as one struct.  Otherwise Spark would deal them out over as many
    parts as its shuffles have, and beyond ``MOST_PARTS`` a task sorts its payloads in memory.
    """
    row = F.struct(*[c for c in table.columns if c != key]).alias("_row")
    joined = in_parts(table, n, key).select(key, row).join(narrow.hint("shuffle_hash"), key, how)
    return joined.select("*", "_row.*").drop("_row")


def chosen_rows(table: DataFrame, chosen: DataFrame, number: str) -> DataFrame:
    """Rows of a written table whose unique ``number`` is among ``chosen``, which is narrow.

    Rows may carry payloads, and none is sorted.  Up to ``BROADCAST_KEYS``
    numbers are broadcast; beyond that rows are dealt out evenly by number, and
    pass a hash table of the chosen ones of their part.
    """
    chosen = chosen.select(number).checkpoint()
    if chosen.count() <= BROADCAST_KEYS:
        return table.join(F.broadcast(chosen), number, "left_semi")
    return join_in_parts(table, table.select(number).count(), chosen, number, "left_semi")


def with_stored_row(fresh: DataFrame, stored: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``stored``: the ``fields`` of each fresh blob's row in the catalog, or null.

    That is the row of the same occurrence (network, epoch, slot, blob_index,
    commitment); only where there is none, the epoch's first row with the
    same commitment.
    """
    same = ["network", "epoch", "commitment"]
    occurrence = [*same, "slot", "blob_index"]
    rows = stored.select(*occurrence, F.struct(*fields).alias("row"))
    exact = rows.groupBy(*occurrence).agg(F.min("row").alias("exact"))
    first = rows.groupBy(*same).agg(F.min(F.struct("slot", "blob_index", "row")).alias("first"))
    joined = fresh.join(exact, occurrence, "left").join(first, same, "left")
    return joined.withColumn("stored", F.coalesce("exact", "first.row")).drop("exact", "first")
