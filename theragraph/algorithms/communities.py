"""Community detection by greedy modularity maximization, with multiple merges per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from theragraph.algorithms.contraction import resolve_leaders, relabel
from theragraph.operators.joins import lookup
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)


def find_communities(links: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each vertex's community as `(vertex, leader)`. `links` must be distinct and include both directions.

    In each iteration, every community selects the neighbour with the highest modularity gain. Mutual pairs merge,
    along with any community that selected either of them, so communities stay connected. If the additional merges
    cancel the gain, only the mutual pairs merge. The graph is then contracted, until no merge improves modularity.

    A `resolution` above 1 requires more links between communities than expected by chance, giving smaller communities.
    """
    weighted_links, total_weight = materialize_with_count(
        links.selectExpr("src", "dst", "1L as weight")
    )
    volumes, modularity = _compute_modularity(weighted_links, total_weight, resolution)
    iterations = IterationWorkspace(links.sparkSession)
    leader_mappings = [volumes.selectExpr("vertex", "vertex as leader")]
    while total_weight:
        with iterations.next():
            proposals, proposal_count = materialize_with_count(
                _select_merge_partners(
                    weighted_links, volumes, resolution / total_weight
                )
            )
            if not proposal_count:
                break
            mutual_pairs = proposals.join(
                proposals.toDF("partner", "vertex"), ["vertex", "partner"], "semi"
            )
            for candidate_merges in (proposals, mutual_pairs):
                leaders = iterations.keep(
                    _merge_stars(candidate_merges, mutual_pairs, volumes)
                )
                grouped_links = relabel(weighted_links, leaders).groupBy("src", "dst")
                merged_links = materialize(
                    grouped_links.agg(F.sum("weight").alias("weight"))
                )
                merged_volumes, merged_modularity = _compute_modularity(
                    merged_links, total_weight, resolution
                )
                if merged_modularity > modularity:
                    break
        weighted_links = merged_links
        volumes = merged_volumes
        modularity = merged_modularity
        leader_mappings.append(leaders)
    return resolve_leaders(leader_mappings)


def _compute_modularity(
    weighted_links: DataFrame, total_weight: int, resolution: float
) -> tuple[DataFrame, float]:
    """Return `(vertex, volume)` for each community, and the overall modularity."""
    volumes = weighted_links.groupBy(col("src").alias("vertex")).agg(
        expr("sum(weight) as volume"), expr("sum(if(src = dst, weight, 0)) as inside")
    )
    modularity_expr = expr(
        f"sum(inside / {total_weight} - {resolution}D * pow(volume / {total_weight}, 2))"
    )
    volumes, modularity = materialize_with_metric(volumes, modularity_expr)
    return volumes.drop("inside"), modularity


def _select_merge_partners(
    weighted_links: DataFrame, volumes: DataFrame, null_model_scale: float
) -> DataFrame:
    """Return the best `(vertex, partner)` merges. Ranking is symmetric, so the top link is always a mutual pair."""
    candidates = weighted_links.filter("src != dst")
    for endpoint in ("src", "dst"):
        candidates = lookup(
            candidates, volumes.toDF(endpoint, f"{endpoint}_volume"), endpoint
        )
    candidates = candidates.withColumn(
        "gain", expr(f"weight - double(src_volume) * dst_volume * {null_model_scale}D")
    )
    rank_key = "struct(gain, xxhash64(least(src, dst), greatest(src, dst)), dst)"
    return (
        candidates.filter("gain > 0")
        .groupBy("src")
        .agg(expr(f"max({rank_key}).dst"))
        .toDF("vertex", "partner")
    )


def _merge_stars(
    proposals: DataFrame, mutual_pairs: DataFrame, volumes: DataFrame
) -> DataFrame:
    assignments = lookup(
        proposals,
        mutual_pairs.selectExpr("partner", "least(vertex, partner) as leader"),
        "partner",
    )
    return volumes.join(assignments, "vertex", "left").selectExpr(
        "vertex", "coalesce(leader, vertex) as leader"
    )
