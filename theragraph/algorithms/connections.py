"""Shortest paths for a batch of vertex pairs in an undirected network.

Expanding a hub's neighbours separately for every pair is expensive. Instead, one shared BFS from the largest hubs gives
each pair its shortest path through any of them. A bidirectional search per pair then looks only for a shorter path
that avoids those hubs (Farhan, Wang, Lin and McKay, 2019).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from theragraph.algorithms.network import Network
from theragraph.algorithms.paths import multi_source_bfs
from theragraph.algorithms.tiles import Columns, Tiles, map_columns
from theragraph.functions.signatures import might_contain, bloom_signature
from theragraph.operators.filters import union_all
from theragraph.operators.joins import (
    anti_join,
    fan_out,
    hub_threshold,
    lookup,
    prefilter_for_join,
)
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_all,
    materialize_with_count,
    materialize_with_metric,
)

_VISIT_KEYS = ["pair", "forward", "vertex"]


def find_shortest_paths(
    network: Network, pairs: DataFrame, max_hubs: int = 8
) -> DataFrame:
    """Return `(start, goal, path)` for the distinct ID pairs that are connected by a path of any length.

    `path` lists the IDs along one shortest path, including both endpoints. One multi-source BFS from up to `max_hubs`
    hubs bounds the per-pair searches. The number of hubs does not affect the resulting path lengths.
    """
    vertex_pairs = pairs.toDF("start_id", "goal_id")
    for endpoint in ("start", "goal"):
        vertex_pairs = lookup(
            vertex_pairs,
            network.vertices.select("id", "vertex").toDF(f"{endpoint}_id", endpoint),
            f"{endpoint}_id",
        )
    vertex_pairs = materialize(
        vertex_pairs.select(
            monotonically_increasing_id().alias("pair"), "start", "goal"
        )
    )
    nontrivial_pairs = vertex_pairs.filter("start != goal")
    endpoints = nontrivial_pairs.selectExpr(
        "pair", "stack(2, true, start, false, goal) as (forward, vertex)"
    )

    hub_candidates = network.vertices.filter(
        col("degree") > hub_threshold(pairs.sparkSession)
    )
    hubs = materialize(
        hub_candidates.orderBy(desc("degree"), "id").limit(max_hubs).select("vertex")
    )
    non_hub_links = anti_join(
        anti_join(network.links, hubs.toDF("src"), "src"), hubs.toDF("dst"), "dst"
    )
    hub_paths, non_hub_links = materialize_all(
        _shortest_paths_via_hubs(endpoints, hubs, network), non_hub_links
    )

    endpoints = lookup(anti_join(endpoints, hubs, "vertex"), network.vertices, "vertex")
    non_hub_paths = _bidirectional_search(
        endpoints.selectExpr(*_VISIT_KEYS, "degree", "array(vertex) as trail"),
        non_hub_links,
        hub_paths,
    )

    zero_hop_paths = vertex_pairs.filter("start = goal").selectExpr(
        "pair", "array(start) as chain"
    )
    shortest_paths = _keep_shortest_path(
        union_all([zero_hop_paths, hub_paths, *non_hub_paths])
    )
    path_vertices = lookup(
        shortest_paths.selectExpr("pair", "posexplode(chain) as (at, vertex)"),
        network.vertices,
        "vertex",
    )
    paths = path_vertices.groupBy("pair").agg(
        expr("sort_array(collect_list((at, id))).id as path")
    )
    return paths.selectExpr(
        "element_at(path, 1) as start", "element_at(path, -1) as goal", "path"
    )


def _shortest_paths_via_hubs(
    endpoints: DataFrame, hubs: DataFrame, network: Network
) -> DataFrame:
    """Return `(pair, chain)` with each pair's shortest path through any of the hubs."""
    roots = sorted(row.vertex for row in hubs.collect())
    if not roots:
        return endpoints.limit(0).selectExpr("pair", "array(vertex) as chain")
    bfs_trees = _build_hub_bfs_trees(network, roots)
    hub_distances = lookup(endpoints, bfs_trees, "vertex").selectExpr(
        "pair", "hops", "posexplode(parents) as (hub, parent)"
    )
    path_lengths = (
        hub_distances.filter("parent >= 0")
        .groupBy("pair", "hub")
        .agg(expr("sum(hops) as hops"), expr("count(*) as n"))
    )
    best_hubs = (
        path_lengths.filter("n = 2")
        .groupBy("pair")
        .agg(expr(f"min_by(hub, hops * {len(roots)} + hub) as hub"))
    )

    active_paths = materialize(
        lookup(endpoints, best_hubs, "pair").selectExpr(
            "*", "cast(array() as array<bigint>) as trail"
        )
    )
    step_exprs = (
        "pair",
        "forward",
        "hub",
        "hops",
        "array_append(trail, vertex) as trail",
        "parents[hub] as vertex",
    )
    completed_paths, has_active_paths = [], True
    while has_active_paths:
        with_parents = lookup(
            active_paths,
            prefilter_for_join(bfs_trees, active_paths, "vertex"),
            "vertex",
        ).filter("parents[hub] >= 0")
        extended_paths, has_active_paths = materialize_with_metric(
            with_parents.selectExpr(*step_exprs), expr("count_if(hops > 0)")
        )
        completed_paths.append(extended_paths.filter("hops = 0"))
        active_paths = extended_paths.filter("hops > 0").drop("hops")
    half_paths = union_all(completed_paths)
    suffixes = half_paths.filter("not forward").selectExpr(
        "pair", "slice(reverse(trail), 2, size(trail)) as outward"
    )
    return (
        half_paths.filter("forward")
        .join(suffixes, "pair")
        .selectExpr("pair", "concat(trail, outward) as chain")
    )


def _build_hub_bfs_trees(network: Network, roots: list[int]) -> DataFrame:
    """Return `(vertex, hops, parents)` with the BFS parent for each root at distance `hops`, and -1 for other roots."""
    dtype = np.dtype((np.int64, (len(roots),)))
    tiles = Tiles.of(
        network.links.filter("src < dst"), network.vertex_count, dtype.itemsize
    )
    levels = multi_source_bfs(
        tiles, roots, dtype, np.maximum, lambda vertex: vertex + 1
    )
    levels_with_hops = [
        level.selectExpr("vertex", f"{hops} as hops", "gathered")
        for hops, level in enumerate(levels)
    ]

    def decode_parents(
        vertex: np.ndarray, hops: np.ndarray, gathered: np.ndarray
    ) -> Columns:
        return {"vertex": vertex, "hops": hops, "parents": gathered.view(np.int64) - 1}

    return materialize(
        map_columns(
            union_all(levels_with_hops),
            decode_parents,
            "vertex bigint, hops int, parents array<bigint>",
        )
    )


def _bidirectional_search(
    visited: DataFrame, links: DataFrame, known_paths: DataFrame
) -> list[DataFrame]:
    """Return one `(pair, chain)` DataFrame per path length, pruning pairs that cannot improve on `known_paths`.

    `visited` holds the last two BFS levels in each direction. Only the latest level, the frontier, has a `trail`.
    """
    iterations = IterationWorkspace(links.sparkSession)
    paths_by_length = []
    with iterations.next():
        visited, visited_count = materialize_with_count(visited)
    while visited_count:
        with iterations.next():
            paths_by_length.append(iterations.keep(_join_frontiers(visited, links)))
            next_hops = len(paths_by_length) + 1
            resolved_pairs = paths_by_length[-1].unionByName(
                known_paths.filter(size("chain") - 1 <= next_hops)
            )
            visited, visited_count = materialize_with_count(
                _expand_frontiers(anti_join(visited, resolved_pairs, "pair"), links)
            )
    return paths_by_length


def _join_frontiers(visited: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(pair, chain)` where a link connects a pair's frontiers, probing from its lower-degree endpoint."""
    frontiers = visited.filter("trail is not null").select(*_VISIT_KEYS, "trail")
    oriented_links = links.filter("(src_degree, src) < (dst_degree, dst)").selectExpr(
        "src as vertex", "dst"
    )
    opposite_signatures = frontiers.groupBy(
        "pair", (~col("forward")).alias("forward")
    ).agg(bloom_signature("vertex").alias("facing"))
    candidates = fan_out(
        lookup(frontiers, opposite_signatures, ["pair", "forward"]),
        oriented_links,
        "vertex",
    ).filter(might_contain("facing", "dst"))
    matches = lookup(
        candidates.selectExpr("pair", "not forward", "dst", "trail").toDF(
            *_VISIT_KEYS, "other"
        ),
        frontiers,
        _VISIT_KEYS,
    )
    path_expr = "if(forward, concat(trail, reverse(other)), concat(other, reverse(trail))) as chain"
    return _keep_shortest_path(matches.selectExpr("pair", path_expr))


def _expand_frontiers(visited: DataFrame, links: DataFrame) -> DataFrame:
    """Expand each pair's frontier with the lower total degree by one hop. Drop pairs with an empty frontier."""
    direction_expr = expr(
        "sum(degree) filter (where forward) <= sum(degree) filter (where not forward) as moving"
    )
    directions = materialize(
        visited.filter("trail is not null").groupBy("pair").agg(direction_expr).dropna()
    )
    with_direction = lookup(visited, directions, "pair")
    active_side, inactive_side = (
        with_direction.filter(f"forward {op} moving").select(*visited.columns)
        for op in ("=", "!=")
    )

    frontier = active_side.filter("trail is not null")
    expanded = fan_out(
        frontier, links.selectExpr("src as vertex", "dst", "dst_degree"), "vertex"
    )
    neighbours = expanded.groupBy("pair", "forward", "dst", "dst_degree").agg(
        expr("array_append(min(trail), dst)")
    )
    next_frontier = neighbours.toDF(*visited.columns).join(
        active_side.select(*_VISIT_KEYS), _VISIT_KEYS, "anti"
    )
    return union_all(
        [inactive_side, frontier.withColumn("trail", lit(None)), next_frontier]
    )


def _keep_shortest_path(paths: DataFrame) -> DataFrame:
    return paths.groupBy("pair").agg(expr("min((size(chain), chain)).chain as chain"))
