"""Materialize intermediate tables in the cluster's shared checkpoint directory so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from theragraph.concurrency import run_concurrently
from theragraph.session import is_local
from theragraph.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Dictionary encoding can compress repetitive data without bound, making a large table look small enough to
# broadcast. Snappy alone compresses by at most about 20x.
_TABLE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_temp_dir_override: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage. By default, its contents are deleted on application exit."""
    return f"{_get_current_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they do not accumulate in long-running jobs."""
    parent = _get_session_dir(spark)
    with FileSystem(spark, parent).folder_for_block(parent) as folder, _use_temp_dir(
        folder
    ):
        yield


class IterationWorkspace:
    """Scratch space for iterative algorithms that retains tables from at most two iterations."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_current_dir(spark)
        self._files = FileSystem(spark, self._parent)
        self._remove_previous: Callable[[], object] = lambda: None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration and, if it succeeds, delete the previous iteration's tables."""
        folder, cleanup = self._files.removable_folder(self._parent)
        with _use_temp_dir(folder):
            yield
        self._remove_previous()
        self._remove_previous = cleanup

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in the parent directory, where per-iteration cleanup does not delete them."""
        with _use_temp_dir(self._parent):
            return materialize(rows)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back in `spark`, which defaults to their own session.

    This truncates the lineage like `checkpoint()`. The result is also compressed and supports pruning, and Spark
    uses its on-disk size to choose a join strategy.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_dir(spark, "table")
    rows.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like `materialize`, but partition by `partition_col` to enable partition pruning."""
    path = new_scratch_dir(rows.sparkSession, "table")
    rows.write.options(**_TABLE_OPTIONS).partitionBy(partition_col).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(functools.partial(materialize, df) for df in dfs)
    )


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    table = materialize(rows.observe(observation, metric.alias("metric")))
    return table, observation.get["metric"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    return materialize_with_metric(rows, count("*"))


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@contextmanager
def _use_temp_dir(folder: str) -> Iterator[None]:
    token = _temp_dir_override.set(folder)
    try:
        yield
    finally:
        _temp_dir_override.reset(token)


def _get_current_dir(spark: SparkSession) -> str:
    return _temp_dir_override.get() or _get_session_dir(spark)


@functools.lru_cache(maxsize=8)
def _get_session_dir(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    return FileSystem(spark, root).folder_for_application(root)
