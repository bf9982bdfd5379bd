"""Helpers for linking rows: whole groups out of Arrow batches, local and global connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut; with each table comes the group number of its rows."""
    held: list[pa.RecordBatch] = []

    def number(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        for key in keys:
            value = table[key].to_numpy()
            new[1:] |= value[1:] != value[:-1]
        return np.cumsum(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        group = number(table)
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield table.slice(0, cut), group[:cut]
        held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, number(table)


def lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the lowest node it reaches over the edges (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def broadcast_small(rows: DataFrame, n: int, most: int = 100_000) -> DataFrame:
    """Mark a side of ``n`` narrow rows for broadcast if they are few; else the join shuffles."""
    return F.broadcast(rows) if n <= most else rows


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an edge table: (node, root), with one root for all nodes of a component.

    Each pass gives every node the lowest root among its neighbours and then
    follows that root one step on, so the number of passes grows with the
    logarithm of the longest path.  Lineage is cut after each pass.
    """
    both = (
        edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
        .union(edges.select(F.col(b), F.col(a)))
        .where("node <> other")
        .distinct()
        .checkpoint()
    )
    roots = both.groupBy("node").agg(F.min("other").alias("root"))
    roots = roots.select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        near = (
            both.join(roots.select(F.col("node").alias("other"), "root"), "other")
            .groupBy("node")
            .agg(F.min("root").alias("near"))
        )
        met = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        beyond = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        following = (
            met.join(beyond, "root", "left")
            .select("node", "old", F.least("root", F.coalesce("next", "root")).alias("root"))
            .checkpoint()
        )
        changed = following.where("root <> old").limit(1).count()
        roots = following.select("node", "root")
        if not changed:
            return roots
