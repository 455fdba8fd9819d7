"""Common merge-on-read strategies for combining rows from multiple commits; see `store.Table`."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from theragraph.operators.dedup import keep_last
from theragraph.sources.store import COMMIT_COLUMN

MergeStrategy = Callable[[DataFrame], DataFrame]


def keep_latest(keys: Sequence[str]) -> MergeStrategy:
    """Return a strategy that deduplicates by key, keeping the row from the latest commit."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, COMMIT_COLUMN)]
        return keep_last(df, keys, value_cols, COMMIT_COLUMN).select(
            *df.drop(COMMIT_COLUMN).columns
        )

    return merge


def aggregate_by_key(keys: Sequence[str], **aggregations: str) -> MergeStrategy:
    """Return a strategy that applies an associative SQL aggregate to each named column, e.g. `row_count="sum"`."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(expr(f"{func}({name}) as {name}") for name, func in aggregations.items())
        )

    return merge
