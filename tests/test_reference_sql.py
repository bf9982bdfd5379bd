"""Spark queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from blobtide.plans import  reports
from tests.helpers import duck, duck_rows, spark_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_index_anomalies_by_epoch(spark, folder):
    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    got, cols = spark_rows(reports.blob_index_anomalies(spark, base, scope="epoch"))
    want = duck_rows(duck(base), reports.BLOB_INDEX_ANOMALIES_BY_EPOCH_SQL, cols)
    assert got == want
