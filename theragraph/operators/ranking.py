"""Sorting, row numbering and top-k operations that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from theragraph.sources.workspace import materialize

Order = Sequence[Column | str]


def name_order(name_col: str, tiebreak_col: str) -> list[Column]:
    """Return sort expressions that order names by code point, with nulls last."""
    return [asc_nulls_last(name_col), asc(tiebreak_col)]


def sort_by_name(
    df: DataFrame, name_col: str, tiebreak_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the row's 1-based alphabetical rank within its group."""
    numbered = number_rows(df, within, name_order(name_col, tiebreak_col), "position")
    return numbered.withColumn("position", col("position").cast("int"))


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with `rank` as the first column. Only each task's top k rows are merged."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark pushes a constant limit on `row_number` below the shuffle, so each task shuffles at most k rows
    per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like `row_number` but for huge groups. `order_by` must be a total order.

    Rows are sorted globally, so a large group spans several partitions. A run is the part of a group in one
    partition. A row's number is its position in its run plus the total length of the group's earlier runs,
    so the window function only processes run lengths.
    """
    return number_runs(
        materialize(sort_into_runs(df, group_cols, order_by)), group_cols, output_col
    )


def sort_into_runs(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition and sort rows, adding `_run` and `_row` (step 1 of `number_rows`). Must be materialized."""
    run_key = struct(spark_partition_id().alias("_task"), *group_cols)
    return df.orderBy(*group_cols, *order_by).withColumns(
        {"_run": run_key, "_row": monotonically_increasing_id()}
    )


def number_runs(
    sorted_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of any complete groups from materialized `sort_into_runs` output (step 2 of `number_rows`)."""
    runs = sorted_df.groupBy("_run").agg(
        F.min("_row").alias("first_row"), count("*").alias("length")
    )
    cumulative_window = Window.partitionBy(
        *(f"_run.{column}" for column in group_cols)
    ).orderBy("_run._task")
    offset = (
        F.sum("length").over(cumulative_window) - col("length") - col("first_row") + 1
    )
    with_offsets = sorted_df.join(runs.select("_run", offset.alias("_shift")), "_run")
    return with_offsets.select(
        *sorted_df.drop("_run", "_row").columns,
        (col("_row") + col("_shift")).alias(output_col),
    )
