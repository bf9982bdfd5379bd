"""Missing epochs that several networks share count once."""

from __future__ import annotations

from blobtide.operators.audit import _expand_gaps


def test_overlapping_gaps_count_distinct_epochs(spark):
    rows = [("a", 1, 4, 4), ("b", 1, 4, 4), ("b", 3, 6, 4), ("a", 10, 10, 1), ("c", 2, 3, 2)]
    gaps = spark.createDataFrame(rows, "network string, gap_start long, gap_end long, missing long")
    lowest, total = _expand_gaps(gaps, 3)
    assert total.first()["offenders"] == 7
    assert sorted(r["epoch"] for r in lowest.collect()) == [1, 2, 3, 4, 5, 10]
