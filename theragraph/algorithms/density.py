"""Local density metrics for an undirected network: triangle counts and k-core decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least

from theragraph.algorithms.network import Network, send
from theragraph.operators.degrees import count_rows
from theragraph.operators.joins import (
    fan_out,
    hashed,
    is_broadcastable,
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

_ITERATIONS_PER_CHECKPOINT = 3


def count_triangles(network: Network) -> DataFrame:
    """Return `(vertex, triangles)` for each vertex in at least one triangle.

    Links are oriented towards the higher-degree endpoint. This finds each triangle once, and bounds the
    out-degree of even the largest hub by the square root of the total link count.
    """
    oriented = network.links.filter("(src_degree, src) < (dst_degree, dst)").select(
        "src", "dst"
    )
    wedges = fan_out(
        oriented.toDF("low", "middle"), oriented.toDF("middle", "high"), "middle"
    )
    triangles = lookup(wedges, oriented.toDF("low", "high"), ["low", "high"], "semi")
    return count_rows(
        triangles.selectExpr("explode(array(low, middle, high)) as vertex"),
        ["vertex"],
        "triangles",
    )


def core_numbers(network: Network) -> DataFrame:
    """Return `(vertex, core)` for each non-isolated vertex.

    Each vertex starts at its degree and repeatedly takes the h-index of its neighbours' values. The values never
    increase, and converge to the core numbers (Montresor, De Pellegrini and Miorandi, 2013). Neighbours are
    counted per value, so only a small histogram is sorted for a hub.
    """
    return (
        _iterate_all_vertices(network)
        if is_broadcastable(network.links)
        else _iterate_active_vertices(network)
    )


def _iterate_all_vertices(network: Network) -> DataFrame:
    """Update every vertex in each iteration. With few links, this is faster than selecting the active vertices."""
    links = network.links.select("src", "dst")
    cores = network.vertices.selectExpr("vertex", "degree as core")
    workspace = IterationWorkspace(links.sparkSession)
    total = None
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            cores = _compute_h_indexes(send(links, cores).select("vertex", "core"))
        previous_total = total
        with workspace.next():
            cores, total = materialize_with_metric(cores, F.sum("core"))
        if total == previous_total:
            return cores


def _iterate_active_vertices(network: Network) -> DataFrame:
    """Update only the active vertices, so that only their links are shuffled.

    A vertex's value can decrease only after a neighbour's value has dropped below it.
    """
    links = network.links.select("src", "dst")
    cores = network.vertices.filter("degree > 0").selectExpr("vertex", "degree as core")
    messages = network.links.filter("dst_degree > 1").selectExpr(
        "dst as vertex", "dst_degree as before", "src_degree as core"
    )
    workspace = IterationWorkspace(links.sparkSession)
    while True:
        with workspace.next():
            estimates = _compute_h_indexes(
                messages.withColumn("core", least("core", "before"))
            )
            changed, changed_count = materialize_with_count(
                estimates.filter("core < before")
            )
            if not changed_count:
                return workspace.keep(cores)
            updated = cores.join(
                hashed(changed.selectExpr("vertex", "core as lower")), "vertex", "left"
            )
            notified = send(
                _prefilter_for_join(links, changed.selectExpr("vertex as src"), "src"),
                hashed(changed),
            )
            cores, change_bounds = materialize_all(
                updated.selectExpr("vertex", "least(core, lower) as core"),
                notified.groupBy("vertex").agg(
                    F.max("before").alias("highest"), F.min("core").alias("lowest")
                ),
            )
            candidates = _prefilter_for_join(cores, change_bounds, "vertex").join(
                hashed(change_bounds), "vertex"
            )
            active = materialize(
                candidates.filter("lowest < core and core <= highest").selectExpr(
                    "vertex as dst", "core as before"
                )
            )
            active_links = materialize(
                lookup(_prefilter_for_join(links, active, "dst"), hashed(active), "dst")
            )
            neighbors = _prefilter_for_join(
                cores, active_links.selectExpr("src as vertex"), "vertex"
            )
            messages = send(active_links, neighbors).select("vertex", "before", "core")


def _prefilter_for_join(df: DataFrame, other: DataFrame, join_key: str) -> DataFrame:
    """Prefilter `df` for a join with `other`, unless `other` is broadcast and `df` needs no shuffle anyway."""
    return (
        df
        if is_broadcastable(other)
        else prefilter_for_join(df, other.select(join_key), join_key)
    )


def _compute_h_indexes(messages: DataFrame) -> DataFrame:
    """Compute the h-index of the `core` values received by each `vertex`. Other columns are vertex attributes."""
    group_keys = messages.drop("core").columns
    cumulative_count = F.sum("count").over(
        Window.partitionBy("vertex").orderBy(desc("core"))
    )
    histogram = (
        messages.groupBy(*group_keys, "core")
        .count()
        .withColumn("supported", least("core", cumulative_count))
    )
    return histogram.groupBy(*group_keys).agg(F.max("supported").alias("core"))
