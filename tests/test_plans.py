"""Physical plans: roll-ups stay in the JVM and keep payloads out of shuffles."""

from __future__ import annotations

import os
import re

from blobtide.plans import dag, ingest, reports
from tests.conftest import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchange_inputs(df) -> list[str]:
    """The input column list of every shuffle in the formatted plan."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    blocks = re.split(r"\n\(\d+\) ", text)
    inputs = []
    for block in blocks:
        if block.startswith("Exchange") and "BroadcastExchange" not in block.splitlines()[0]:
            found = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block)
            if found:
                inputs.append(found.group(1))
    return inputs


def test_node_builders_run_in_the_jvm(spark):
    base = os.path.join(data_root(), "sf0.01")
    for df in (dag.epoch_nodes(spark, base), dag.blob_metadata_nodes(spark, base), dag.network_root(spark, base),
               reports.epoch_root_audit(spark, base)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_roll_up_shuffles_carry_no_payload(spark):
    base = os.path.join(data_root(), "sf0.01")
    df = ingest.landed_epoch_roots(spark, base)
    text = df._jdf.queryExecution().executedPlan().treeString()
    assert not any(node in text for node in PYTHON_NODES)
    inputs = exchange_inputs(df)
    assert inputs
    for cols in inputs:
        assert not re.search(r"\b(body|blob_hex|data)#", cols), cols
