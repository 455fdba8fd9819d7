"""Clean and validate raw rows to produce the nodes and edges of a property graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    equal_null,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from theragraph.operators.dedup import distinct_rows, keep_last
from theragraph.operators.filters import explode_endpoints, edges_of_type, label_nodes
from theragraph.operators.joins import hashed, semi_join, lookup, prefilter_for_join
from theragraph.vocabulary import NODE_KEY, TRIPLE, Relation


def node_ids(nodes: DataFrame) -> DataFrame:
    """Return the distinct non-null node ids as `(id)`."""
    return distinct_rows(nodes.filter("id is not null"), ["id"])


def label_nodes_with_ids(nodes: DataFrame) -> DataFrame:
    """Drop rows with a null id and add `label`. The same id under two labels counts as two nodes."""
    return label_nodes(nodes.filter("id is not null"))


def clean_nodes(nodes: DataFrame) -> DataFrame:
    """Deduplicate nodes to one `(label, id, name)` row each, keeping the name from the last row."""
    return keep_last(label_nodes_with_ids(nodes), NODE_KEY, ["name"])


def drop_dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges whose endpoints both exist in `nodes`. Duplicate node ids never duplicate edges."""
    valid_edges = edges
    for endpoint in ("source", "target"):
        valid_edges = semi_join(
            valid_edges, nodes.selectExpr(f"id as {endpoint}"), endpoint
        )
    return valid_edges


def clean_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct triples that have a non-empty code and whose endpoints both exist in `nodes`."""
    return drop_dangling_edges(
        distinct_rows(edges.filter("metaedge != ''"), TRIPLE), nodes
    )


def filter_well_typed_edges(
    edges: DataFrame,
    nodes: DataFrame,
    relations: Sequence[Relation],
    output_id_col: str | None = None,
) -> DataFrame:
    """Return the distinct triples of `relations` whose endpoints have the node kinds their relation requires.

    If `output_id_col` is set, that node column replaces the endpoint ids. Nodes must then be unique by id and kind.
    """
    by_code = {code: relation for relation in relations for code in relation.codes}
    valid_edges = distinct_rows(edges_of_type(edges, list(by_code)), TRIPLE)
    for endpoint in ("source", "target"):
        kinds = [
            relation.source_kind if endpoint == "source" else relation.target_kind
            for relation in by_code.values()
        ]
        expected = valid_edges.withColumn(
            "kind", map_from_arrays(lit(list(by_code)), lit(kinds))[col("metaedge")]
        )
        endpoint_nodes = nodes.withColumnRenamed("id", endpoint)
        if output_id_col is None:
            valid_edges = semi_join(expected, endpoint_nodes, [endpoint, "kind"])
        else:
            valid_edges = (
                lookup(expected, hashed(endpoint_nodes), [endpoint, "kind"])
                .withColumn(endpoint, col(output_id_col))
                .select(*TRIPLE)
            )
    return valid_edges.select(*TRIPLE)


def check_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `reason`: why `clean_edges` would drop the edge, or null if the edge is valid."""
    joined = edges
    ids = hashed(node_ids(prefilter_for_join(nodes, explode_endpoints(edges), "id")))
    for endpoint in ("source", "target"):
        endpoint_ids = ids.select(
            col("id").alias(endpoint), lit(True).alias(f"has_{endpoint}")
        )
        joined = lookup(joined, endpoint_ids, endpoint, "left")
    source_missing = isnull("has_source")
    target_missing = isnull("has_target")
    reason = (
        when(coalesce("metaedge", lit("")) == "", "no_code")
        .when(source_missing & target_missing, "both_missing")
        .when(source_missing, "source_missing")
        .when(target_missing, "target_missing")
    )
    return joined.select(*edges.columns, reason.alias("reason"))


def check_kinds(edges: DataFrame, nodes: DataFrame, edge_types: DataFrame) -> DataFrame:
    """Validate edges against the codes and kinds in `edge_types`, adding `problem` (null if the edge is valid)."""
    declared_kinds = edge_types.selectExpr(
        "explode(array(source_kind, target_kind)) as kind"
    )
    # Collect only declared kinds, so the arrays stay bounded no matter how many kinds an id has.
    kinds = (
        semi_join(nodes, declared_kinds, "kind").groupBy("id").agg(collect_set("kind"))
    )
    joined = lookup(edges, edge_types, "metaedge", "left")
    for endpoint in ("source", "target"):
        joined = lookup(
            joined, kinds.toDF(endpoint, f"{endpoint}_kinds"), endpoint, "left"
        )

    def matches_kind(endpoint: str, role: str) -> Column:
        return coalesce(
            array_contains(f"{endpoint}_kinds", col(f"{role}_kind")), lit(False)
        )

    source_valid = matches_kind("source", "source")
    target_valid = matches_kind("target", "target")
    problem = (
        when(source_valid & target_valid, None)
        .when(isnull("source_kind"), "unknown_code")
        .when(
            matches_kind("source", "target") & matches_kind("target", "source"),
            "reversed",
        )
        .when(source_valid, "wrong_target")
        .when(target_valid, "wrong_source")
        .otherwise("wrong_both")
    )
    return joined.select(*edges.columns, problem.alias("problem"))


def compare_nodes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Determine the upsert `action` for each incoming node: inserted, renamed or unchanged.

    Both inputs must have one row per node. The existing node's name is added as `old_name`, and its other
    columns are passed through.
    """
    old_nodes = prefilter_for_join(existing, incoming, NODE_KEY).withColumnRenamed(
        "name", "old_name"
    )
    action = (
        when(isnull("_exists"), "inserted")
        .when(equal_null("name", "old_name"), "unchanged")
        .otherwise("renamed")
    )
    flagged = old_nodes.withColumn("_exists", lit(True))
    joined = incoming.select(*NODE_KEY, "name").join(flagged, list(NODE_KEY), "left")
    return joined.withColumn("action", action).drop("_exists")
