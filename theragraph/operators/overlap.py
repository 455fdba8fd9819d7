"""Exact set overlap operations that avoid a pair explosion on high-frequency items (hubs).

Sets are always represented as (owner, item) rows and are never collected into arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr

from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows
from theragraph.operators.filters import union_all
from theragraph.operators.joins import (
    anti_join,
    fan_out,
    hub_threshold,
    semi_join,
    lookup,
)
from theragraph.operators.ranking import number_rows, top_k_per_group
from theragraph.sources.workspace import materialize, materialize_with_count

# Tolerance on the pruning bounds, so that rounding errors cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9
_PAIR_COLUMNS = ("a", "b", "size_a", "size_b")


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return all `(a, b, shared, jaccard)` with a < b that meet the thresholds, given distinct (set, item) rows.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each set is sorted by ascending item frequency. If a
    match requires n shared items, at least one must precede the set's last n - 1 items (its tail). Only the prefixes
    are therefore joined, and hubs, which sort into the tails, are looked up only for the candidate pairs.
    """
    relaxed_jaccard = min_jaccard - _EPSILON
    index = materialize(
        _build_prefix_index(
            materialize(members.toDF("owner", "item")),
            relaxed_jaccard,
            min_shared,
            min_size,
        )
    )
    candidates = materialize(
        _find_prefix_candidates(index, relaxed_jaccard, min_shared)
    )

    probes = candidates.selectExpr(
        *_PAIR_COLUMNS, "stack(2, a, b, b, a) as (owner, other)"
    )
    tails = fan_out(probes, index.filter("in_tail").select("owner", "item"), "owner")
    tail_matches = lookup(
        tails, index.selectExpr("owner as other", "item", "in_tail"), ["other", "item"]
    )
    # An item in both tails matches from both sides, so count it from one side only.
    tail_counts = tail_matches.filter("owner = a or not in_tail").selectExpr(
        *_PAIR_COLUMNS, "1 as shared"
    )

    overlaps = (
        candidates.unionByName(tail_counts)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    scored = overlaps.selectExpr(
        "a", "b", "shared", "shared / (size_a + size_b - shared) as jaccard"
    )
    return scored.filter(
        (col("shared") >= min_shared) & (col("jaccard") >= min_jaccard)
    )


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    owner_cols: Sequence[str],
    min_shared: int,
    hub_size: int | None = None,
) -> DataFrame:
    """Join two item tables, keeping at least the owner pairs that share `min_shared` or more items.

    Such a pair still matches when the left owner's `min_shared - 1` largest hubs are deferred. These are then looked
    up only for matched pairs, which avoids cross joining a hub's owners. A pair gets either all its rows or none.
    A hub is an item with more than `hub_size` owners on the right (default: the session's `hub_threshold`).
    """
    left_owner, right_owner = owner_cols
    hubs = count_rows(right, on, "partners").filter(
        col("partners") > (hub_size or hub_threshold(left.sparkSession))
    )
    top_hubs = top_k_per_group(
        lookup(left, hubs, on), [left_owner], [desc("partners"), *on], min_shared - 1
    )
    deferred, deferred_count = materialize_with_count(top_hubs.select(*left.columns))
    if not deferred_count:
        return fan_out(left, right, on)
    matched = materialize(
        fan_out(anti_join(left, deferred, [left_owner, *on]), right, on)
    )
    probes = lookup(distinct_rows(matched, owner_cols), deferred, left_owner)
    return matched.unionByName(lookup(probes, right, [right_owner, *on]))


def union_sizes(owner_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return `(owner, size, largest)`, given materialized tables of distinct (owner, set) and (set, item) rows.

    `size` is the distinct item count across an owner's sets, and `largest` is its largest set (lowest id on ties).
    The largest set is only counted. Only the other sets are expanded, to find the items they add, so a huge set is
    not replicated per owner. Owners with no items are omitted.
    """
    owner_sets = owner_sets.toDF("owner", "set_id")
    members = members.toDF("set_id", "item")
    with_sizes = lookup(owner_sets, count_rows(members, ["set_id"], "size"), "set_id")
    largest = materialize(
        with_sizes.groupBy("owner").agg(
            expr("min_by(set_id, (-size, set_id)) as largest"),
            F.max("size").alias("size"),
        )
    )
    other_sets = lookup(owner_sets, largest.drop("size"), "owner").filter(
        "set_id != largest"
    )
    extra_items = anti_join(
        fan_out(other_sets, members, "set_id"),
        members.toDF("largest", "item"),
        ["largest", "item"],
    )
    extra_counts = count_rows(
        distinct_rows(extra_items, ["owner", "item"]), ["owner"], "added"
    )
    return largest.join(extra_counts, "owner", "left").selectExpr(
        "owner", "size + coalesce(added, 0) as size", "largest"
    )


def split_unions_into_layers(
    owner_sets: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the union of each owner's sets into three disjoint layers, sharing the large layers across owners.

    Takes materialized tables of distinct (owner, set) and (set, item) rows with string ids. Returns `(owner, layer)`
    and `(layer, item)`. The layers are the owner's largest set, the items added by its other hub sets, and those added
    by its small sets. Additive aggregates can then be computed once per layer, without replicating hubs per owner.
    """
    owner_sets = owner_sets.toDF("owner", "set_id")
    members = members.toDF("set_id", "item")
    with_sizes = lookup(owner_sets, count_rows(members, ["set_id"], "size"), "set_id")
    is_hub = f"size > {hub_threshold(owner_sets.sparkSession)}"
    hub_hashes = ", ".join(
        f"bit_xor(xxhash64({seed}, set_id)) filter (where {is_hub})" for seed in (1, 2)
    )
    layer_ids = with_sizes.groupBy("owner").agg(
        expr("concat('s', min_by(set_id, (-size, set_id))) as largest"),
        expr(f"concat_ws(':', 'h', {hub_hashes}) as hubs"),
        expr("concat('o', owner) as own"),
    )
    flagged = materialize(lookup(with_sizes, layer_ids, "owner")).withColumn(
        "is_largest", expr("concat('s', set_id) = largest")
    )

    largest_items = semi_join(members, flagged.filter("is_largest"), "set_id")
    layers = {
        "largest": largest_items.selectExpr("concat('s', set_id) as layer", "item")
    }
    for layer_col, predicate in (("hubs", is_hub), ("own", f"not {is_hub}")):
        layer_sets = distinct_rows(
            flagged.filter(f"not is_largest and {predicate}"),
            [*layers, layer_col, "set_id"],
        )
        extra_items = fan_out(layer_sets, members, "set_id")
        for prior_col, prior_items in layers.items():
            extra_items = lookup(
                extra_items,
                prior_items.toDF(prior_col, "item"),
                [prior_col, "item"],
                "anti",
            )
        layers[layer_col] = materialize(
            distinct_rows(extra_items, [layer_col, "item"]).toDF("layer", "item")
        )
    owner_layers = flagged.filter("is_largest").select(
        "owner", explode(array(*layers)).alias("layer")
    )
    return materialize(owner_layers), materialize(union_all(list(layers.values())))


def join_common_items(
    pairs: DataFrame, left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join two materialized item tables, restricted to the distinct (left owner, right owner) `pairs`.

    For each pair, the smaller set is expanded and its items are looked up in the larger one.
    """
    sides, with_sizes = list(zip(pairs.columns, (left, right), strict=True)), pairs
    for owner_col, items in sides:
        with_sizes = lookup(
            with_sizes, count_rows(items, [owner_col], f"{owner_col}_size"), owner_col
        )
    with_sizes = materialize(with_sizes)
    left_is_smaller = expr(
        " <= ".join(f"{owner_col}_size" for owner_col in pairs.columns)
    )

    def join_sides(
        condition: Column, smaller: tuple[str, DataFrame], larger: tuple[str, DataFrame]
    ) -> DataFrame:
        probes = fan_out(
            with_sizes.filter(condition).select(*pairs.columns), smaller[1], smaller[0]
        )
        return lookup(probes, larger[1], [larger[0], *on])

    return join_sides(left_is_smaller, *sides).unionByName(
        join_sides(~left_is_smaller, *reversed(sides))
    )


def find_identical_sets(members: DataFrame) -> DataFrame:
    """Return `(owner, original)`, mapping each set to the lowest id with the same items by 128-bit fingerprint."""
    fingerprint = expr(
        "struct(count(*), bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) as fingerprint"
    )
    fingerprints = members.toDF("owner", "item").groupBy("owner").agg(fingerprint)
    canonical_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("owner").alias("original")
    )
    return lookup(fingerprints, canonical_ids, "fingerprint").select(
        "owner", "original"
    )


def _build_prefix_index(
    members: DataFrame, min_jaccard: float, min_shared: int, min_size: int
) -> DataFrame:
    """Index the items that occur in multiple sets, with the item count `after` each and its set's `tail` length."""
    sizes = count_rows(members, ["owner"], "size").filter(
        col("size") >= max(min_size, min_shared)
    )
    with_counts = lookup(
        lookup(members, sizes, "owner"),
        count_rows(members, ["item"], "holders"),
        "item",
    )
    ranked = number_rows(with_counts, ["owner"], ["holders", "item"], "place")
    tail_expr = f"greatest({min_shared}, ceil(size * {min_jaccard}D)) - 1 as tail"
    index = ranked.filter("holders > 1").selectExpr(
        "owner", "item", "size", "size - place as after", tail_expr
    )
    return index.withColumn("in_tail", expr("after < tail"))


def _find_prefix_candidates(
    index: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Count shared prefix items per pair, pruning pairs whose remaining items cannot reach the required overlap."""
    prefixes = index.filter("not in_tail").select(
        "item", "owner", "size", "after", "tail"
    )
    left, right = (
        prefixes.toDF("item", side, f"size_{side}", f"after_{side}", f"tail_{side}")
        for side in "ab"
    )
    pair_filter = (
        f"a < b and least(size_a, size_b) >= {min_jaccard}D * greatest(size_a, size_b)"
    )
    pairs = (
        fan_out(left, right, "item")
        .filter(pair_filter)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            expr("count(*) as shared"),
            expr("min(least(after_a, after_b, greatest(tail_a, tail_b))) as room"),
        )
    )
    required_overlap = f"greatest({min_shared}, (size_a + size_b) * {min_jaccard / (1 + min_jaccard)}D)"
    return pairs.filter(f"shared + room >= {required_overlap}").drop("room")
