"""Exact counts of distinct neighbours.

Edges are first deduplicated on the full pair, which distributes a hub's rows across all tasks. The aggregation
by node then only shuffles partial counts, one per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from theragraph.operators.dedup import distinct_rows
from theragraph.operators.filters import (
    classify_edges,
    explode_endpoints,
    edges_of_type,
)
from theragraph.operators.joins import lookup


def targets_by_class(
    edges: DataFrame, classes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return distinct `(source, edge_class, target)` rows, deduplicated across the edge codes of each class."""
    return distinct_rows(
        classify_edges(edges, classes), ["source", "edge_class", "target"]
    )


def count_by_class(targets: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count `targets_by_class` rows per source, returning `id` and a count column named after each class."""
    counts = (count_if(col("edge_class") == name).alias(name) for name in classes)
    return targets.groupBy(col("source").alias("id")).agg(*counts)


def degree_by_class(
    edges: DataFrame, classes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each source's distinct targets, returning `id` and a count column named after each edge class."""
    return count_by_class(targets_by_class(edges, classes), list(classes))


def distinct_in_degree(edges: DataFrame, types: Sequence[str]) -> DataFrame:
    """Count each target's distinct sources across all of `types`, returning `(id, degree)`."""
    pairs = distinct_rows(edges_of_type(edges, types), ["source", "target"])
    return count_rows(pairs, ["target"], "degree").withColumnRenamed("target", "id")


def typed_degrees(triples: DataFrame) -> DataFrame:
    """Compute node degrees from distinct triples, returning `(metaedge, direction, id, degree)`."""
    return count_rows(
        explode_endpoints(triples), ["metaedge", "direction", "id"], "degree"
    )


def degree_frequencies(degrees: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the degree distribution, returning `(*group_cols, degree, node_count)`."""
    return count_rows(degrees, [*group_cols, "degree"], "node_count")


def count_rows(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the row count per key as `output_col`."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def with_count(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per key to each row. Avoids a window, which would send all rows of a hot key to one task."""
    return lookup(df, count_rows(df, [key], output_col), key)
