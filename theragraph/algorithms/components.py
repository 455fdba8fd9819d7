"""Weakly and strongly connected components.

Vertices may be of any sortable type. They are first assigned numeric IDs, which makes every iteration cheaper. A seeded
hash is collision-free on these IDs, so it also gives each iteration a new random order without ties.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from theragraph.algorithms.contraction import resolve_leaders, assign_group_ids, relabel
from theragraph.operators.dedup import distinct_rows, to_undirected
from theragraph.operators.filters import add_reverse_links, union_all
from theragraph.operators.joins import semi_join, lookup
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_STEPS_PER_CHECKPOINT = 5


def weak_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(vertex, group_id, group_size)` for distinct vertices, treating the links among them as undirected.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Every vertex merges into the first vertex of its
    neighbourhood in a random order. This removes a constant fraction of the vertices per iteration, even on long
    paths, and each iteration runs on the contracted graph from the previous one.
    """
    iterations = IterationWorkspace(links.sparkSession)
    leader_mappings = [_assign_vertex_ids(vertices)]
    while True:
        with iterations.next():
            links, link_count = materialize_with_count(
                to_undirected(relabel(links, leader_mappings[-1]))
            )
        if not link_count:
            return assign_group_ids(resolve_leaders(leader_mappings))
        src_priority = _random_priority("src", seed=len(leader_mappings))
        dst_priority = _random_priority("dst", seed=len(leader_mappings))
        leader_expr = min_by(
            when(src_priority < dst_priority, col("src")).otherwise(col("dst")),
            least(src_priority, dst_priority),
        )
        leader_mappings.append(
            materialize(
                add_reverse_links(links)
                .groupBy("src")
                .agg(leader_expr)
                .toDF("vertex", "leader")
            )
        )


def strong_components(links: DataFrame) -> DataFrame:
    """Return `(vertex, group_id, group_size)` for strongly connected components with more than one vertex.

    Each iteration labels every vertex with its first ancestor and first descendant in a random order. If both are
    the same vertex, that vertex identifies the component. Vertices in any other component share both labels, so
    links whose endpoints have different labels are dropped before the next iteration.
    """
    links, link_count = _trim(links.filter("src != dst").select("src", "dst"))
    vertex_ids = _assign_vertex_ids(distinct_rows(links, ["src"]))
    links = relabel(links, vertex_ids)
    assignments = []
    while link_count:
        labels = materialize(_propagate_min_labels(links, seed=len(assignments)))
        resolved = labels.filter("ancestor = descendant").select("vertex", "ancestor")
        roots = resolved.filter(
            col("ancestor") == _random_priority("vertex", seed=len(assignments))
        ).toDF("leader", "ancestor")
        assignments.append(
            lookup(resolved, roots, "ancestor").select("vertex", "leader")
        )

        unresolved = labels.filter("ancestor != descendant").select(
            "vertex", struct("ancestor", "descendant")
        )
        for endpoint in ("src", "dst"):
            links = lookup(
                links, unresolved.toDF(endpoint, f"{endpoint}_marks"), endpoint
            )
        links, link_count = _trim(
            links.filter("src_marks = dst_marks").select("src", "dst")
        )
    leader_mappings = (
        [vertex_ids, union_all(assignments)] if assignments else [vertex_ids]
    )
    return assign_group_ids(resolve_leaders(leader_mappings)).filter("group_size > 1")


def _assign_vertex_ids(vertices: DataFrame) -> DataFrame:
    """Assign each vertex a unique numeric ID, returned as a `(vertex, leader)` mapping with the ID as leader."""
    return materialize(
        vertices.toDF("vertex").withColumn("leader", monotonically_increasing_id())
    )


def _random_priority(vertex_col: str, seed: int) -> Column:
    """Return a seeded pseudorandom sort key for a numeric vertex ID."""
    return xxhash64(lit(seed), vertex_col)


def _trim(links: DataFrame) -> tuple[DataFrame, int]:
    """Repeatedly drop links with no predecessor or no successor, until an iteration removes less than 10%."""
    iterations = IterationWorkspace(links.sparkSession)
    with iterations.next():
        links, link_count = materialize_with_count(links)
    while link_count:
        with_predecessor = semi_join(links, links.selectExpr("dst as src"), "src")
        trimmed_links = semi_join(
            with_predecessor, links.selectExpr("src as dst"), "dst"
        )
        previous_count = link_count
        with iterations.next():
            links, link_count = materialize_with_count(trimmed_links)
        if link_count > 0.9 * previous_count:
            break
    return links, link_count


def _propagate_min_labels(links: DataFrame, seed: int) -> DataFrame:
    """Propagate minimum priorities forward and backward until convergence; return `(vertex, ancestor, descendant)`."""
    # Add self-loops so that each vertex also receives its own labels and each step needs only one join.
    routes = links.selectExpr(
        "stack(6, true, src, dst, true, src, src, true, dst, dst, "
        "false, dst, src, false, src, src, false, dst, dst) as (forward, vertex, receiver)"
    )
    routes = materialize(routes.distinct())
    labels = routes.filter("vertex = receiver").select(
        "forward", "vertex", _random_priority("vertex", seed).alias("mark")
    )
    group_keys = [col("forward"), col("receiver").alias("vertex")]
    agg_exprs = [
        expr("min(mark) as mark"),
        expr("min(mark) < min(mark) filter (where vertex = receiver) as moved"),
    ]
    iterations = IterationWorkspace(links.sparkSession)
    changed = True
    while changed:
        for _ in range(_STEPS_PER_CHECKPOINT):
            labels = (
                lookup(routes, labels, ["forward", "vertex"])
                .groupBy(*group_keys)
                .agg(*agg_exprs)
            )
        with iterations.next():
            labels, changed = materialize_with_metric(labels, count_if("moved"))
    return labels.groupBy("vertex").agg(
        expr("min(mark) filter (where forward) as ancestor"),
        expr("min(mark) filter (where not forward) as descendant"),
    )
