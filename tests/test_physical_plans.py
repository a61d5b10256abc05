"""Tests for the physical plan properties that job performance on a large cluster depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from gleanery.operators import graph, skew
from gleanery.operators.ordering import OrderedScan
from gleanery.plans import get_all_queries
from gleanery.sources import tables
from tests.expected import loads


@pytest.fixture
def plan(spark, awkward_tables, capsys):
    def explain(query_name):
        get_all_queries()[query_name](spark, awkward_tables.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_at_scale(spark, awkward_tables, configure, monkeypatch, capsys):
    """Return a function that runs a query as if all tables were large.

    The function returns the result DataFrame and the plans of both the result and every Parquet write.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "input_bytes", lambda df: 2**40)
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain("formatted")
        or original_write(writer, path),
    )

    def explain(query_name):
        result_df = get_all_queries()[query_name](spark, awkward_tables.folder)
        result_df.explain("formatted")
        return result_df, capsys.readouterr().out

    return explain


def steps(plan, operator_name):
    """Return the detail sections of a formatted plan for the given physical operator."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


def count_shuffled_rows(node):
    """Return the total number of rows written by all shuffles in an executed plan."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    n_rows = metric.get().value() if metric.isDefined() else 0
    return n_rows + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_with_previous_shuffles_rows_once_after_slicing(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    scan = OrderedScan(["key"], ["id"])
    sliced_df = scan.slice(spark.range(1000).selectExpr("id", "id % 400 AS key"))
    lagged_df = scan.with_previous(sliced_df, "before", col("id"))
    assert len(lagged_df.collect()) == 1000
    assert (
        1000
        <= count_shuffled_rows(lagged_df._jdf.queryExecution().executedPlan())
        <= 1020
    )


def count_broadcast_rows(node):
    """Return the total number of rows collected by all broadcasts in an executed plan."""
    n_rows = (
        node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "BroadcastExchange"
        else 0
    )
    return n_rows + sum(
        count_broadcast_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_bfs_does_not_broadcast_visited_set_on_every_hop(spark, configure, monkeypatch):
    def count_and_materialize(df, path):
        df.collect()
        broadcast_counts.append(
            count_broadcast_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_materialize(df, path)

    configure({"spark.sql.adaptive.enabled": "false"})
    broadcast_counts = []
    original_materialize = graph.materialize_counted
    monkeypatch.setattr(graph, "materialize_counted", count_and_materialize)
    edges_df = spark.range(999, 1003).selectExpr(
        "id AS source", "id + 1 AS target", "id AS via"
    )
    assert (
        graph.breadth_first_search(
            spark.range(1000).toDF("node"), graph.make_edge_step(edges_df)
        ).count()
        == 1004
    )
    assert sum(broadcast_counts[1:]) < 100
