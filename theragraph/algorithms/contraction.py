"""Graph contraction helpers that merge vertices into leaders and resolve the resulting groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from theragraph.operators.joins import lookup
from theragraph.sources.workspace import materialize


def relabel(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Relabel link endpoints using a `(vertex, leader)` mapping. Links with an unmapped endpoint are dropped."""
    for endpoint in ("src", "dst"):
        links = (
            lookup(links, leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return links


def resolve_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each vertex in the first `(vertex, leader)` mapping to its final leader through the later mappings.

    The mappings get progressively smaller, so they are composed in reverse order. Unmapped leaders are left unchanged.
    """
    *earlier_mappings, leaders = leader_mappings
    for mapping in reversed(earlier_mappings):
        joined = lookup(
            mapping, leaders.toDF("leader", "next_leader"), "leader", "left"
        )
        leaders = joined.selectExpr("vertex", "coalesce(next_leader, leader) as leader")
    return leaders


def assign_group_ids(leaders: DataFrame) -> DataFrame:
    """Replace `leader` with `group_id` (the smallest vertex sharing that leader) and `group_size`."""
    leaders = materialize(leaders)
    groups = leaders.groupBy("leader").agg(
        F.min("vertex").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(leaders, groups, "leader").drop("leader")
