"""Shortest paths: breadth-first search, reachability and betweenness."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, sqrt, xxhash64

from theragraph.algorithms.network import Network
from theragraph.algorithms.tiles import VALUES, Columns, Tiles, map_columns
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows
from theragraph.operators.filters import union_all
from theragraph.operators.joins import fan_out, hub_threshold, lookup
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_all,
    materialize_with_count,
    materialize_with_metric,
)

# A path costs this much per hop of length plus 1 per link, so one sum orders paths by length, then link count.
_HOP_COST = 1 << 32


def breadth_first_search(
    sources: DataFrame,
    links: DataFrame,
    agg_expr: Column,
    group_keys: Sequence[str] = (),
    max_hops: int | None = None,
    symmetric: bool = False,
) -> list[DataFrame]:
    """Run one BFS per group from `(*group_keys, vertex, value)` rows, and return a DataFrame per level.

    Adds a `hops` column. `agg_expr` computes a vertex's value from those of its predecessors. If the links
    are `symmetric`, a step can revisit only the last two levels, so earlier ones are not read again.
    """
    keys = [*group_keys, "vertex"]
    adjacency = links.selectExpr("src as vertex", "dst")
    levels = [materialize(sources.withColumn("hops", lit(0)))]
    while max_hops is None or len(levels) <= max_hops:
        reached = (
            fan_out(levels[-1], adjacency, "vertex")
            .groupBy(*group_keys, col("dst").alias("vertex"))
            .agg(agg_expr)
        )
        visited = union_all(levels[-2:] if symmetric else levels).select(*keys)
        level, size = materialize_with_count(
            reached.join(visited, keys, "anti").withColumn("hops", lit(len(levels)))
        )
        if not size:
            break
        levels.append(level)
    return levels


def multi_source_bfs(
    tiles: Tiles,
    sources: Sequence[int],
    dtype: np.dtype,
    combine: np.ufunc,
    value_fn: Callable | None = None,
) -> list[DataFrame]:
    """Run BFS from a few sources at once, and return a `(vertex, value, gathered)` DataFrame per level.

    `value` and `gathered` are `dtype` arrays with one element per source, which is 0 unless the source is at that
    distance. `gathered` combines the values of the vertex's predecessors, and is 1 at the source itself. `value` is
    the same, or `value_fn(vertex)` if given, which must be positive.
    """

    def update_frontier(
        vertex: np.ndarray, visited: np.ndarray, gathered: np.ndarray
    ) -> Columns:
        discovered = np.where(visited > 0, 0, gathered)
        value = (
            discovered
            if value_fn is None
            else (discovered > 0) * value_fn(vertex)[:, None]
        )
        in_frontier = discovered.any(axis=1)
        return {
            "vertex": vertex[in_frontier],
            "value": value[in_frontier],
            "gathered": discovered[in_frontier],
        }

    def init_frontier(indices: np.ndarray) -> Columns:
        one_hot = np.eye(len(sources), dtype=dtype.base)[indices]
        return update_frontier(
            np.array(sources)[indices], np.zeros_like(one_hot), one_hot
        )

    schema = f"{VALUES}, gathered binary"
    levels = [
        materialize(
            map_columns(
                tiles.pieces.sparkSession.range(len(sources), numPartitions=1),
                init_frontier,
                schema,
            )
        )
    ]
    while True:
        reached = tiles.gather(
            levels[-1], union_all(levels[-2:]), dtype, combine, update_frontier, schema
        )
        level, size = materialize_with_count(reached)
        if not size:
            return levels
        levels.append(level)


def within_two_hops(starts: DataFrame, goals: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(owner, start, hops)` for the `(owner, vertex)` starts within two hops of a goal with the same owner.

    Uses a bidirectional search, one hop from each side over the symmetric links. Expanding a hub would repeat
    all its neighbours for each of its owners, so a pair that contains a hub is checked once for all owners,
    by expanding the other endpoint and looking for a link to the hub.
    """
    degrees = count_rows(links, ["src"], "degree")
    starts, goals = materialize_all(
        *(
            lookup(
                df.toDF("owner", column),
                degrees.toDF(column, f"{column}_degree"),
                column,
                "left",
            ).fillna(0)
            for df, column in ((starts, "start"), (goals, "goal"))
        )
    )
    threshold = hub_threshold(links.sparkSession)
    start_is_hub = col("start_degree") > threshold
    goal_is_hub = col("goal_degree") > threshold

    expanded_goals = _expand_one_hop(goals.filter(~goal_is_hub), "goal", links)
    goal_distances = expanded_goals.groupBy("owner", "middle").agg(
        F.min("hops").alias("rest")
    )
    matches = lookup(
        _expand_one_hop(starts.filter(~start_is_hub), "start", links),
        goal_distances,
        ["owner", "middle"],
    )
    distances = matches.selectExpr("owner", "start", "hops + rest as hops")

    if not (
        starts.filter(start_is_hub).isEmpty() and goals.filter(goal_is_hub).isEmpty()
    ):
        from_hubs = fan_out(goals, starts.filter(start_is_hub), "owner")
        to_hubs = fan_out(
            starts.filter(~start_is_hub), goals.filter(goal_is_hub), "owner"
        )
        distances = distances.unionByName(
            _hub_pairs_within_two_hops(from_hubs.unionByName(to_hubs), links)
        )
    return distances.groupBy("owner", "start").agg(F.min("hops").alias("hops"))


def reachable_pairs(links: DataFrame, length: str = "1") -> DataFrame:
    """Return `(src, dst, hops)` for each pair of distinct vertices joined by a path, with the minimum total `length`.

    Each iteration appends all known paths to those with the most links, which doubles the number of links covered.
    """
    workspace = IterationWorkspace(links.sparkSession)
    max_links = 1
    with workspace.next():
        cost = f"bigint({length}) * {_HOP_COST} + 1 as cost"
        pairs, frontier_size = materialize_with_count(
            links.filter("src != dst").selectExpr("src", "dst", cost)
        )
    while frontier_size:
        with workspace.next():
            frontier = pairs.filter(f"cost % {_HOP_COST} = {max_links}").toDF(
                "src", "middle", "before"
            )
            extended = fan_out(frontier, pairs.toDF("middle", "dst", "after"), "middle")
            paths = pairs.unionByName(
                extended.filter("src != dst").selectExpr(
                    "src", "dst", "before + after as cost"
                )
            )
            max_links *= 2
            shortest = paths.groupBy("src", "dst").agg(F.min("cost").alias("cost"))
            pairs, frontier_size = materialize_with_metric(
                shortest, expr(f"count_if(cost % {_HOP_COST} = {max_links})")
            )
    return pairs.selectExpr("src", "dst", f"int(cost div {_HOP_COST}) as hops")


def sampled_betweenness(network: Network, num_pivots: int) -> DataFrame:
    """Estimate `(vertex, betweenness, standard_error)` in an undirected network; omitted vertices score 0.

    Betweenness sums, over all pairs of other vertices, the fraction of their shortest paths through the vertex.
    Brandes' forward and backward passes run from a reproducible random sample of sources, all at once, and are
    scaled up (Brandes and Pich, 2007). The result is exact if there are at most `num_pivots` vertices.
    """
    pivots = [
        row.vertex
        for row in network.vertices.orderBy(xxhash64("id"), "id").take(num_pivots)
    ]
    dtype = np.dtype((np.float64, (max(len(pivots), 1),)))
    tiles = Tiles.of(
        network.links.filter("src < dst"), network.vertex_count, dtype.itemsize
    )
    levels = multi_source_bfs(tiles, pivots, dtype, np.add)

    def accumulate_dependencies(
        vertex: np.ndarray, path_counts: np.ndarray, successor_credit: np.ndarray
    ) -> Columns:
        on_level = path_counts.any(axis=1)
        path_counts, dependency = (
            path_counts[on_level],
            (path_counts * successor_credit)[on_level],
        )
        credit = np.divide(
            1 + dependency,
            path_counts,
            out=np.zeros_like(path_counts),
            where=path_counts > 0,
        )
        sums = {
            "dependency": dependency.sum(axis=1),
            "squares": np.square(dependency).sum(axis=1),
        }
        return {"vertex": vertex[on_level], "value": credit, **sums}

    schema = f"{VALUES}, dependency double, squares double"
    results = [
        levels[0]
        .limit(0)
        .selectExpr("vertex", "value", "0D as dependency", "0D as squares")
    ]
    for level in reversed(levels[1:]):
        results.append(
            materialize(
                tiles.gather(
                    results[-1], level, dtype, np.add, accumulate_dependencies, schema
                )
            )
        )

    population = max(network.vertex_count, 1)
    sample_size = min(num_pivots, population)
    mean = F.sum("dependency") / sample_size
    variance = (F.sum("squares") - sample_size * mean * mean) / max(sample_size - 1, 1)
    standard_error = sqrt(
        greatest(variance, lit(0.0)) * (1 - sample_size / population) / sample_size
    )
    # Halve the estimates because each pair is counted from both endpoints.
    return (
        union_all(results)
        .groupBy("vertex")
        .agg(
            (mean * population / 2).alias("betweenness"),
            (standard_error * population / 2).alias("standard_error"),
        )
    )


def _expand_one_hop(df: DataFrame, column: str, links: DataFrame) -> DataFrame:
    """Add `middle`, the vertex in `column` or one of its neighbours, and `hops`, the distance to it."""
    neighbors = fan_out(df, links.toDF(column, "middle"), column).selectExpr(
        *df.columns, "middle", "1 as hops"
    )
    return neighbors.unionByName(df.selectExpr("*", f"{column} as middle", "0 as hops"))


def _hub_pairs_within_two_hops(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(owner, start, hops)` for the start-goal pairs that are at most two hops apart."""
    hub = "if(start_degree > goal_degree, start, goal) as hub"
    other = "if(start_degree > goal_degree, goal, start) as other"
    pairs = materialize(pairs.selectExpr("owner", "start", hub, other))
    candidates = _expand_one_hop(distinct_rows(pairs, ["hub", "other"]), "other", links)
    linked = lookup(candidates, links.toDF("hub", "middle"), ["hub", "middle"], "semi")
    distances = linked.groupBy("hub", "other").agg(
        expr("if(hub = other, 0, min(hops) + 1) as hops")
    )
    return lookup(pairs, distances, ["hub", "other"]).select("owner", "start", "hops")
