"""Transitive closure of a hierarchy that avoids duplicating a hub's descendants for each of its ancestors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from theragraph.algorithms.paths import reachable_pairs
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows
from theragraph.operators.joins import (
    anti_join,
    fan_out,
    hub_threshold,
    semi_join,
    lookup,
)
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_with_metric,
)


class TransitiveClosure:
    """Descendant sets for materialized `(vertex, length)` rows and parent-to-child `(src, dst, length)` links.

    Both inputs must be materialized. A vertex counts as `length` members, and a link as `length` hops.

    A hub is a vertex whose in-degree times out-degree exceeds the hub threshold. Its descendant set is stored once.
    Every other root references the largest hub set below it and stores only the members it reaches by other paths.
    """

    def __init__(self, vertices: DataFrame, links: DataFrame):
        self._lengths = vertices.toDF("member", "length")
        links = links.filter("src != dst")
        endpoints = links.selectExpr(
            "stack(2, src, true, dst, false) as (member, is_parent)"
        )
        degree_products = endpoints.groupBy("member").agg(
            expr("double(count_if(is_parent)) * count_if(not is_parent) as ways")
        )
        hubs = materialize(
            degree_products.filter(
                col("ways") > hub_threshold(links.sparkSession)
            ).select("member")
        )

        # Find paths that do not pass through a hub, although they may end at one.
        non_hub_paths = reachable_pairs(
            anti_join(links, hubs.toDF("src"), "src"), "length"
        ).toDF("root", "member", "hops")
        non_hub_paths = materialize(
            non_hub_paths.unionByName(_zero_hop_paths(self._lengths.select("member")))
        )
        hub_out_links = semi_join(links, hubs.toDF("src"), "src")
        hub_paths = _extend_hub_paths(
            _compose_paths(hub_out_links, non_hub_paths).unionByName(
                _zero_hop_paths(hubs)
            ),
            hubs,
        )
        self._hub_families = hub_paths.toDF("hub", "member", "level")

        paths_to_hubs = lookup(
            non_hub_paths,
            count_rows(hub_paths, ["root"], "size").toDF("member", "size"),
            "member",
        )
        largest_hub = expr(
            "max_by((member as hub, hops as hub_hops), (size, member)) as largest"
        )
        self._referred = materialize(
            paths_to_hubs.groupBy("root").agg(largest_hub).select("root", "largest.*")
        )
        paths_to_other_hubs = (
            lookup(paths_to_hubs, self._referred, "root")
            .filter("member != hub")
            .select("root", "member", "hops")
        )
        explicit_paths = lookup(
            _keep_min_hops(
                non_hub_paths.unionByName(
                    _compose_paths(paths_to_other_hubs, hub_paths)
                )
            ),
            self._referred,
            "root",
            "left",
        )
        self._listed = materialize(
            lookup(explicit_paths, self._hub_families, ["hub", "member"], "left")
        )

    def shapes(self) -> DataFrame:
        """Return `(root, size, depth)`, where `depth` is the maximum shortest-path distance to a descendant."""
        hub_members, explicit_members = (
            lookup(members, self._lengths, "member")
            for members in (self._hub_families, self._listed)
        )
        level_counts = fan_out(
            self._referred,
            hub_members.groupBy("hub", "level").agg(F.sum("length").alias("members")),
            "hub",
        )
        overlap_counts = explicit_members.groupBy("root", "level").agg(
            F.sum("length").alias("listed")
        )
        inherited_counts = level_counts.join(
            overlap_counts, ["root", "level"], "left"
        ).selectExpr(
            "root",
            "members - coalesce(listed, 0) as members",
            "hub_hops + level as hops",
        )
        explicit_counts = explicit_members.selectExpr(
            "root", "length as members", "least(hops, hub_hops + level) as hops"
        )
        member_counts = inherited_counts.filter("members > 0").unionByName(
            explicit_counts
        )
        return member_counts.groupBy("root").agg(
            F.sum("members").alias("size"), F.max("hops").alias("depth")
        )

    def with_hops(self, pairs: DataFrame) -> DataFrame:
        """Add a `hops` column with the shortest-path distance from `root` to `member`, or null if unreachable."""
        with_explicit_hops = lookup(
            pairs,
            self._listed.select("root", "member", "hops"),
            ["root", "member"],
            "left",
        )
        with_hub_hops = lookup(
            lookup(with_explicit_hops, self._referred, "root", "left"),
            self._hub_families,
            ["hub", "member"],
            "left",
        )
        return with_hub_hops.selectExpr(
            *pairs.columns, "least(hops, hub_hops + level) as hops"
        )

    def item_sets(self, items: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `(root, holder)` and materialized `(holder, kind, item)`; a root's items are its holders' union.

        `items` must be materialized, distinct (member, kind, item) rows. A holder is a member or a hub's descendant set.
        """
        member_items = items.toDF("member", "kind", "item")
        hub_items = distinct_rows(
            fan_out(member_items, self._hub_families, "member"), ["hub", "kind", "item"]
        )
        holder_items = member_items.selectExpr(
            "concat('m', member) as holder", "kind", "item"
        ).unionByName(
            hub_items.selectExpr("concat('h', hub) as holder", "kind", "item")
        )
        member_holders = self._listed.filter("level is null").selectExpr(
            "root", "concat('m', member) as holder"
        )
        return member_holders.unionByName(
            self._referred.selectExpr("root", "concat('h', hub) as holder")
        ), materialize(holder_items)


def _zero_hop_paths(vertices: DataFrame) -> DataFrame:
    return vertices.toDF("root").selectExpr("root", "root as member", "0 as hops")


def _compose_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join two `(root, member, hops)` path tables end to start and sum their hop counts."""
    joined = fan_out(
        prefixes.toDF("root", "middle", "before"),
        suffixes.toDF("middle", "member", "after"),
        "middle",
    )
    return joined.selectExpr("root", "member", "before + after as hops")


def _keep_min_hops(paths: DataFrame) -> DataFrame:
    return paths.groupBy("root", "member").agg(F.min("hops").alias("hops"))


def _extend_hub_paths(paths: DataFrame, hubs: DataFrame) -> DataFrame:
    """Extend hub paths through other hubs. Each iteration doubles the number of hubs a path can traverse."""
    convergence_metric = expr("concat_ws(' ', count(*), sum(hops))")
    iterations = IterationWorkspace(paths.sparkSession)
    with iterations.next():
        paths, current_metric = materialize_with_metric(
            _keep_min_hops(paths), convergence_metric
        )
    while not (
        paths_to_hubs := semi_join(paths.filter("hops > 0"), hubs, "member")
    ).isEmpty():
        previous_metric = current_metric
        with iterations.next():
            paths, current_metric = materialize_with_metric(
                _keep_min_hops(paths.unionByName(_compose_paths(paths_to_hubs, paths))),
                convergence_metric,
            )
        if current_metric == previous_metric:
            break
    return paths
