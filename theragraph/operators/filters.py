"""Filters and projections for node and edge DataFrames. None of them triggers a shuffle."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from theragraph.vocabulary import LABELS, OTHER_LABEL


def label_nodes(nodes: DataFrame, kinds: Sequence[str] = LABELS) -> DataFrame:
    """Add `label`: the node's kind if it is one of `kinds`, otherwise `OTHER_LABEL`."""
    kind = col("kind")
    return nodes.withColumn(
        "label", when(kind.isin(*kinds), kind).otherwise(OTHER_LABEL)
    )


def nodes_of_kind(nodes: DataFrame, kind: str) -> DataFrame:
    """Filter to nodes of exactly this kind and drop the `kind` column."""
    return nodes.filter(col("kind") == kind).drop("kind")


def edges_of_type(edges: DataFrame, types: Sequence[str]) -> DataFrame:
    """Filter to edges whose `metaedge` code is in `types`."""
    return edges.filter(col("metaedge").isin(*types))


def edges_from_prefix(edges: DataFrame, prefix: str) -> DataFrame:
    """Filter to edges whose source id starts with `prefix`, which identifies its kind without a join to nodes."""
    return edges.filter(col("source").startswith(prefix))


def classify_edges(edges: DataFrame, classes: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add `edge_class`, the first class that contains the edge's code, and drop unclassified edges."""
    filtered = edges_of_type(
        edges, [code for codes in classes.values() for code in codes]
    )
    matches = (
        when(col("metaedge").isin(*codes), name) for name, codes in classes.items()
    )
    return filtered.withColumn("edge_class", coalesce(*matches))


def orient_edges(edges: DataFrame, reverse_types: Sequence[str]) -> DataFrame:
    """Rename `source` to `anchor` and `target` to `neighbor`, swapping them for `reverse_types`."""
    is_reversed = col("metaedge").isin(*reverse_types)
    endpoints = {
        "anchor": when(is_reversed, col("target")).otherwise(col("source")),
        "neighbor": when(is_reversed, col("source")).otherwise(col("target")),
    }
    return edges.withColumns(endpoints).drop("source", "target")


def sign_edges(edges: DataFrame, up_code: str, down_code: str) -> DataFrame:
    """Filter to edges with either code and add `sign`: 1 for `up_code`, -1 for `down_code`."""
    return edges_of_type(edges, [up_code, down_code]).withColumn(
        "sign", when(col("metaedge") == up_code, 1).otherwise(-1)
    )


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into two `(metaedge, direction, id)` rows: 'out' for its source and 'in' for its target."""
    return edges.selectExpr(
        "metaedge", "stack(2, 'out', source, 'in', target) as (direction, id)"
    )


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Emit each `(src, dst)` link followed by its reverse, in a single pass."""
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(
        expr("stack(2, src, dst, dst, src)").alias("src", "dst"), *other_cols
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, dfs)
