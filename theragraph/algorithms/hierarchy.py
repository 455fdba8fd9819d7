"""Descendant sets (each vertex plus all it can reach) in a hierarchy that may have multiple parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, count_if, desc

from theragraph.algorithms.closure import TransitiveClosure
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows
from theragraph.operators.joins import anti_join, fan_out, semi_join, lookup
from theragraph.operators.overlap import join_common_items, union_sizes
from theragraph.operators.ranking import number_rows
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)


class DescendantIndex:
    """An index of the descendant sets of distinct vertices, given distinct parent-to-child `(src, dst)` links.

    A unary chain is a path of single-child vertices that can be entered only at its head. Each chain is contracted
    to its tail (`foot`) for the transitive closure, and metrics for its other vertices are derived from their heights.
    This avoids enumerating the pairs along a chain. Any other vertex is a chain of length 1.
    """

    def __init__(self, vertices: DataFrame, links: DataFrame):
        links = materialize(links.filter("src != dst"))
        ranks = _rank_by_pointer_jumping(_find_unary_chain_links(links))
        assigned = lookup(vertices.toDF("root"), ranks, "root", "left").withColumn(
            "foot", coalesce("foot", "root")
        )
        positions = lookup(
            assigned, count_rows(ranks, ["foot"], "top"), "foot", "left"
        ).fillna(0, ["height", "top"])
        self._placed = materialize(
            positions.selectExpr("root", "foot", "height", "top - height as above")
        )

        tails = self._placed.filter("height = 0").selectExpr(
            "foot as src", "above + 1 as length"
        )
        tail_links = lookup(
            semi_join(links, tails, "src").toDF("src", "root"), self._placed, "root"
        )
        contracted_links = materialize(
            tail_links.selectExpr("src", "foot as dst", "height + 1 as length")
        )
        self._closure = TransitiveClosure(tails, contracted_links)
        # The only outgoing link of each multi-vertex chain, with the tail and length of the destination chain.
        self._exits = semi_join(
            contracted_links, tails.filter("length > 1"), "src"
        ).toDF("foot", "root", "length")

    def shapes(self) -> DataFrame:
        """Return `(root, size, depth)`, where depth is the maximum shortest-path distance to a descendant.

        On a cycle, the vertices higher in the chain are descendants too. The nearest of them is reached last,
        after `way_round` hops.
        """
        return_paths = self._closure.with_hops(
            self._exits.withColumnRenamed("foot", "member")
        )
        cycles = return_paths.selectExpr(
            "member as foot", "length - 1 + hops as way_round"
        )
        tail_shapes = (
            self._closure.shapes()
            .withColumnRenamed("root", "foot")
            .join(cycles, "foot", "left")
        )
        return lookup(self._placed, tail_shapes, "foot").selectExpr(
            "root",
            "size - if(way_round is null, above, 0) as size",
            "int(greatest(depth + height, if(above > 0, way_round, null))) as depth",
        )

    def count_items(self, items: DataFrame) -> DataFrame:
        """Return `(root, kind, items)`: distinct item counts per descendant set, from `(member, kind, item)` rows."""
        chain_items = lookup(items.toDF("root", "kind", "item"), self._placed, "root")
        min_heights = materialize(
            chain_items.groupBy("foot", "kind", "item").agg(
                F.min("height").alias("height")
            )
        )
        holders, sets = self._closure.item_sets(min_heights.drop("height"))
        holder_kinds = lookup(
            holders, distinct_rows(sets, ["holder", "kind"]), "holder"
        )
        owner_sets = materialize(
            holder_kinds.selectExpr(
                "(root as foot, kind) as owner", "(holder, kind) as set_id"
            )
        )
        totals = union_sizes(
            owner_sets, sets.selectExpr("(holder, kind)", "item")
        ).selectExpr("owner.*", "size as items")

        # Each total applies to the chain's head. For a lower vertex, subtract the items found only above it.
        upper_items = min_heights.filter("height > 0")
        downstream_holders = fan_out(holders, self._exits, "root").select(
            "foot", "holder"
        )
        inherited = materialize(
            join_common_items(downstream_holders, upper_items, sets, ["kind", "item"])
        )
        contributed = anti_join(upper_items, inherited, ["foot", "kind", "item"])
        entries = lookup(self._placed, totals, "foot").unionByName(
            contributed, allowMissingColumns=True
        )
        ranked = number_rows(
            entries,
            ["foot", "kind"],
            [desc("height"), asc_nulls_first("item")],
            "place",
        )
        return ranked.filter("item is null").selectExpr(
            "root", "kind", "items - (place - 1 - above) as items"
        )


def _find_unary_chain_links(links: DataFrame) -> DataFrame:
    """Return the links whose source has one child and whose destination has one parent and one child."""
    endpoints = links.selectExpr(
        "stack(2, src, 1, 0, dst, 0, 1) as (vertex, children, parents)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("children").alias("children"), F.sum("parents").alias("parents")
    )
    unary_vertices = materialize(degrees.filter("children = 1"))
    outgoing = semi_join(links, unary_vertices.selectExpr("vertex as src"), "src")
    return semi_join(
        outgoing,
        unary_vertices.filter("parents = 1").selectExpr("vertex as dst"),
        "dst",
    )


def _rank_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Return `(root, foot, height)`: each vertex's chain tail and its distance in hops, given non-branching links.

    Each iteration doubles the jump distance (Wyllie, 1979). Vertices on a cycle never reach a tail and are dropped.
    """
    workspace = IterationWorkspace(links.sparkSession)
    with workspace.next():
        initial_jumps = links.selectExpr(
            "src as root", "dst as foot", "1L as height", "false as arrived"
        )
        jumps, total_count = materialize_with_count(initial_jumps)
    previous_count, resolved_count = -1, 0
    while previous_count < resolved_count < total_count:
        joined = lookup(
            jumps,
            jumps.selectExpr("root as foot", "foot as further", "height as rest"),
            "foot",
            "left",
        )
        doubled = joined.selectExpr(
            "root",
            "coalesce(further, foot) as foot",
            "height + zeroifnull(rest) as height",
            "rest is null as arrived",
        )
        previous_count = resolved_count
        with workspace.next():
            jumps, resolved_count = materialize_with_metric(
                doubled, count_if("arrived")
            )
    return jumps.filter("arrived").drop("arrived")
