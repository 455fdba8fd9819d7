"""Deduplication by key. Every function is an aggregation, so duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`."""
    return df.select(*columns).distinct()


def to_undirected(links: DataFrame) -> DataFrame:
    """Convert `(src, dst)` links to distinct undirected pairs with `src < dst`, dropping self-loops."""
    return (
        links.filter("src != dst")
        .selectExpr("least(src, dst) as src", "greatest(src, dst) as dst")
        .distinct()
    )


def compute_net_signs(signed_pairs: DataFrame, output_col: str = "sign") -> DataFrame:
    """Sum the signs of each pair into `output_col`. Expects distinct rows, so a pair with both signs nets to 0."""
    return signed_pairs.groupBy(*signed_pairs.drop("sign").columns).agg(
        F.sum("sign").cast("int").alias(output_col)
    )


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_col: str = "ord",
) -> DataFrame:
    """Return each key with the `value_cols` of its last row by `order_col`, even if they are null."""
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), order_col).alias("_last"))
        .select(*keys, "_last.*")
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "ord") -> DataFrame:
    """Return each key with the `order_col` value of its first occurrence."""
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col))


def find_duplicate_keys(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicated node keys with their row and distinct name counts, `ord` range and last name."""
    name_stats = nodes.groupBy(*keys, "name").agg(
        count("*").alias("rows"),
        F.min("ord").alias("first_seen"),
        F.max("ord").alias("last_seen"),
    )
    summary = name_stats.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        count("name").alias("name_count"),
        F.min("first_seen").alias("first_ord"),
        F.max("last_seen").alias("last_ord"),
        max_by("name", "last_seen").alias("kept_name"),
    )
    return summary.filter("row_count > 1")
