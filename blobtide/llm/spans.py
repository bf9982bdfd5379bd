"""Spans of pattern matches in texts, with DataFrame functions alone.

A span is a struct (start, rank, kind, end, match).  Positions count code
points from 0, and the end is exclusive.  ``rank`` orders kinds that start at
the same place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256
SPAN = "struct<start: int, rank: int, kind: string, end: int, match: string>"


@dataclass(frozen=True)
class Kind:
    """What to look for: a regular expression, some literal that every match holds, and a test of the match."""

    name: str
    pattern: str
    literal: str = ""
    valid: Callable[[Column], Column] | None = None


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed a single time, however often it is named."""
    return F.transform(F.array(value), use)[0]


def in_chunks(items: Column, use: Callable[[Column], Column]) -> Column:
    """An array of what ``use`` makes of each run of 256 items."""
    first = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))
    return F.transform(first, lambda i: once(F.slice(items, i, CHUNK), use))


def running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a position that begins at 0: ``step`` gives the next position and an output of type ``kind``.

    Appending to an array copies it.  Outputs are therefore gathered in chunks,
    and time stays almost in line with the number of items.
    """

    def begin(at: Column, out: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<{out}>").alias("out"))

    def more(state: Column, at: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), F.concat(state["out"], F.array(out)).alias("out"))

    def one(state: Column, item: Column) -> Column:
        at, out = step(state["at"], item)
        return more(state, at, out.cast(kind))

    def chunk(state: Column, some: Column) -> Column:
        return once(F.aggregate(some, begin(state["at"], kind), one), lambda done: more(state, done["at"], done["out"]))

    chunks = once(items, lambda all_: in_chunks(all_, lambda some: some))
    return F.flatten(F.aggregate(chunks, begin(F.lit(0), f"array<{kind}>"), chunk)["out"])


def spans_of(text: Column, pattern: Column, name: str, rank: int) -> Column:
    """All leftmost non-overlapping matches, from the pieces between them and their own lengths."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        return end, F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), end.alias("end"),
            part["match"].alias("match"),
        )

    # The last piece has no match after it.
    return running(F.filter(parts, lambda p: p["match"].isNotNull()), step, SPAN)


def spans_in(text: Column, kinds: list[Kind]) -> Column:
    """An array of the valid spans of all kinds, in order; a null text has none."""

    def valid(rank: int, kind: Kind) -> Column:
        likely = F.contains(text, F.lit(kind.literal)) if kind.literal else text.rlike(kind.pattern)
        found = F.when(likely, spans_of(text, F.lit(kind.pattern), kind.name, rank)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.filter(found, lambda span: kind.valid(span["match"])) if kind.valid else found

    return F.array_sort(F.concat(*[valid(rank, kind) for rank, kind in enumerate(kinds)]))


def with_spans(rows: DataFrame, text: str, kinds: list[Kind], column: str) -> DataFrame:
    """Add ``spans_in`` a text as a column, in place of an input column of that name."""
    return rows.withColumn(column, spans_in(F.col(text), kinds))


def listed(spans: str | Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(one, ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: str, spans: str, by: Column | None = None) -> Column:
    """The text with each span replaced ``by`` a string, or its kind in brackets; of overlapping spans the first counts."""

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        free = span["start"] >= at
        gap = F.struct(at.alias("after"), span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))
        return F.when(free, span["end"]).otherwise(at), F.when(free, gap)

    def cut(whole: Column, begin: Column, end: Column) -> Column:
        return F.substring(whole, begin + 1, end - begin)

    def chunk(some: Column) -> Column:
        """Finding a position takes time in line with it, so spans are cut from the piece of text that their chunk covers."""
        first = some[0]["after"]

        def one(piece: Column, gap: Column) -> Column:
            mark = F.concat(F.lit("["), gap["kind"], F.lit("]")) if by is None else by
            return F.concat(cut(piece, gap["after"] - first, gap["start"] - first), mark)

        piece = cut(F.col(text), first, F.element_at(some, -1)["end"])
        return once(piece, lambda p: F.array_join(F.transform(some, lambda gap: one(p, gap)), ""))

    def whole(gaps: Column) -> Column:
        last = F.coalesce(F.try_element_at(gaps, F.lit(-1))["end"], F.lit(0))
        return F.concat(F.array_join(in_chunks(gaps, chunk), ""), cut(F.col(text), last, F.length(text)))

    gaps = running(F.col(spans), step, "struct<after: int, start: int, end: int, kind: string>")
    return once(F.filter(gaps, lambda gap: gap.isNotNull()), whole)
