"""Helpers for inspecting a DataFrame's physical plan."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def physical_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def estimated_bytes(df):
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def plan_operators(df):
    """Return the physical plan's operator names, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def scanned_columns(df):
    """Return the columns read by each scan in the physical plan."""
    schemas = re.findall(r"^ReadSchema: struct<(.*)>", physical_plan(df), re.MULTILINE)
    return sorted(sorted(re.findall(r"(\w+):", schema)) for schema in schemas)


def assert_scalable_plan(df):
    """Assert that the plan has no Cartesian products, nested loop joins or row-wise Python UDFs.

    A single-partition shuffle is only allowed directly after a partial aggregate.
    """
    nodes = re.split(r"^\(\d+\) ", physical_plan(df), flags=re.MULTILINE)
    for previous_node, node in zip(nodes, nodes[1:]):
        assert not node.startswith(
            ("CartesianProduct", "BroadcastNestedLoop", "BatchEvalPython")
        )
        if "Arguments: SinglePartition" in node:
            assert "partial_" in previous_node, node


def shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def stored_frames():
    """Yield a list that captures every DataFrame checkpointed or written inside the block."""
    captured_dfs = []
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def make_spy(method):
        return lambda df: captured_dfs.append(df) or method(df)

    with patch.multiple(
        DataFrame, checkpoint=make_spy(checkpoint), write=property(make_spy(write))
    ):
        yield captured_dfs
