"""Tests for retention and cleanup of intermediate tables on shared storage."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.building import create_links_df, collect_sorted
from theragraph.algorithms.paths import reachable_pairs
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    new_scratch_dir,
    short_lived_workspace,
)


def count_stored_tables(df: DataFrame) -> int:
    workspace_dir = Path(
        new_scratch_dir(df.sparkSession, "probe").removeprefix("file:")
    ).parent
    return len(list(workspace_dir.rglob("table-*")))


def count_stored_rows(spark: SparkSession) -> int:
    workspace_dir = Path(new_scratch_dir(spark, "probe").removeprefix("file:")).parent
    return sum(
        pq.read_metadata(part_file).num_rows
        for part_file in workspace_dir.rglob("part-*.parquet")
    )


def test_retains_only_last_iteration_and_explicitly_kept_tables(spark):
    with short_lived_workspace(spark):
        iterations, state, retained_tables = (
            IterationWorkspace(spark),
            spark.range(1),
            [],
        )
        for _ in range(3):
            with iterations.next():
                state = materialize(state.selectExpr("id + 1 as id"))
                retained_tables.append(iterations.keep(state))
        assert count_stored_tables(state) == 1 + len(retained_tables)
        assert [collect_sorted(table) for table in (*retained_tables, state)] == [
            [(1,)],
            [(2,)],
            [(3,)],
            [(3,)],
        ]


def test_failed_iteration_preserves_previous_output(spark):
    iterations = IterationWorkspace(spark)
    with iterations.next():
        state = materialize(spark.range(1))
    with pytest.raises(RuntimeError), iterations.next():
        raise RuntimeError
    assert collect_sorted(state) == [(0,)]


def test_iterative_algorithm_cleans_up_intermediate_tables(spark):
    with short_lived_workspace(spark):
        pairs = reachable_pairs(
            create_links_df(spark, [(vertex, vertex + 1) for vertex in range(9)])
        )
        assert (pairs.count(), count_stored_tables(pairs)) == (45, 1)
