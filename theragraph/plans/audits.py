"""Data quality audits for records that a load silently drops, overwrites or accepts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    lag,
    lead,
    length,
    max_by,
    row_number,
    sort_array,
    substring_index,
    when,
)

from theragraph.functions.text import normalize_text
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows, keep_last, find_duplicate_keys
from theragraph.operators.edit_distance import find_fuzzy_matches
from theragraph.operators.filters import classify_edges, explode_endpoints
from theragraph.operators.ingest import check_edges, check_kinds, label_nodes_with_ids
from theragraph.operators.joins import fan_out, lookup
from theragraph.sources.store import Store, Table
from theragraph.sources.tables import (
    read_first_release,
    read_latest_release,
    read_table,
)
from theragraph.sources.workspace import materialize, new_scratch_dir
from theragraph.vocabulary import (
    ANATOMY_REGULATION,
    COMPOUND,
    COMPOUND_REGULATION,
    DISEASE,
    DISEASE_REGULATION,
    KIND_SEPARATOR,
    NODE_KEY,
    TRIPLE,
)

QUARANTINE = Table(
    "quarantine",
    "ord bigint, source string, metaedge string, target string, reason string",
)

# Shorter names produce too many false positives at edit distance 1.
MIN_COMPARED_NAME_LENGTH = 6


def find_kind_conflicts(nodes: DataFrame) -> DataFrame:
    """Find ids that have multiple labels or whose prefix does not match their latest kind."""
    kinds = (
        label_nodes_with_ids(nodes)
        .groupBy("id")
        .agg(
            max_by("kind", "ord").alias("last_kind"),
            sort_array(collect_set("label")).alias("labels"),
        )
    )
    prefix = when(
        col("id").contains(KIND_SEPARATOR), substring_index("id", KIND_SEPARATOR, 1)
    )
    with_prefix = kinds.select("id", prefix.alias("prefix_kind"), "last_kind", "labels")
    return with_prefix.filter(
        "size(labels) > 1 or prefix_kind is distinct from last_kind"
    )


def quarantine_edges(graph: Graph, store: Store) -> DataFrame:
    """Store and return the edge rows that a load drops, each with its rejection reason."""
    triple_stats = graph.edges.groupBy(*TRIPLE).agg(
        F.min("ord").alias("first_ord"), count("*").alias("copies")
    )
    checked = lookup(
        check_edges(graph.edges, graph.nodes),
        triple_stats.filter("copies > 1"),
        TRIPLE,
        "left",
    )
    rejected = checked.filter("reason is not null or ord > first_ord")
    return store.replace(QUARANTINE, rejected.fillna("duplicate", ["reason"]))


def find_missing_endpoints(graph: Graph, node_updates: DataFrame) -> DataFrame:
    """Find endpoint ids with no matching node, with the first load that adds each and a suggested correction."""
    endpoint_counts = (
        explode_endpoints(graph.edges)
        .filter("id is not null")
        .groupBy("id")
        .agg(
            expr("count_if(direction = 'out') as source_rows"),
            expr("count_if(direction = 'in') as target_rows"),
        )
    )
    first_loads = node_updates.groupBy("id").agg(
        F.min("load_no").alias("arrives_in_load")
    )
    suggestions = graph.nodes.groupBy(normalize_text("id").alias("loose_id")).agg(
        F.min("id").alias("suggested_id")
    )
    missing = endpoint_counts.join(graph.all_ids(), "id", "anti").join(
        first_loads, "id", "left"
    )
    return lookup(
        missing.withColumn("loose_id", normalize_text("id")),
        suggestions,
        "loose_id",
        "left",
    ).drop("loose_id")


def find_conflicting_regulation(edges: DataFrame) -> DataFrame:
    """Find pairs with both the up and down code of a regulation family, with row counts and the latest code."""
    families = {
        rel.source_kind: rel.codes
        for rel in (ANATOMY_REGULATION, COMPOUND_REGULATION, DISEASE_REGULATION)
    }
    is_up = col("metaedge").isin([up_code for up_code, _ in families.values()])
    classified = classify_edges(
        edges.filter("source is not null and target is not null"), families
    )
    pairs = classified.groupBy(
        col("edge_class").alias("family"), "source", "target"
    ).agg(
        count_if(is_up).alias("up_rows"),
        count_if(~is_up).alias("down_rows"),
        max_by("metaedge", "ord").alias("last_code"),
    )
    return pairs.filter("up_rows > 0 and down_rows > 0")


def find_similar_names(
    nodes: DataFrame, kinds: Sequence[str] = (COMPOUND, DISEASE)
) -> DataFrame:
    """Find id pairs of the same kind whose names are within edit distance 1, ignoring padding and case.

    Names are deduplicated before matching, so ids that share a name only add the cost of their output pairs.
    """
    filtered = nodes.filter(col("kind").isin(*kinds) & isnotnull("id"))
    names = keep_last(filtered, ["kind", "id"], ["name"]).withColumn(
        "name", normalize_text("name")
    )
    names = materialize(names.filter(length("name") >= MIN_COMPARED_NAME_LENGTH))
    distinct_names = distinct_rows(names, ["name"])
    matches = find_fuzzy_matches(distinct_names, distinct_names, max_edits=1).filter(
        "probe <= text"
    )
    with_probe_ids = fan_out(matches, names.toDF("kind", "one", "probe"), "probe")
    pairs = fan_out(
        with_probe_ids, names.toDF("kind", "other", "text"), ["kind", "text"]
    )
    return pairs.filter("distance > 0 or one < other").selectExpr(
        "kind", "least(one, other) as id_a", "greatest(one, other) as id_b", "distance"
    )


def build_name_history(nodes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of node names, valid from `from_load` (inclusive) to `to_load` (exclusive)."""
    per_load = keep_last(label_nodes_with_ids(nodes), [*NODE_KEY, "load_no"], ["name"])
    # After deduplication, a node has at most one row per load, however often it was delivered.
    node_window = Window.partitionBy(*NODE_KEY).orderBy("load_no")
    is_new = (row_number().over(node_window) == 1) | ~equal_null(
        "name", lag("name").over(node_window)
    )
    versions = per_load.withColumn("is_new", is_new).filter("is_new")
    return versions.select(
        *NODE_KEY,
        col("load_no").alias("from_load"),
        lead("load_no").over(node_window).alias("to_load"),
        "name"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each label and report which name a load keeps."""
    return find_duplicate_keys(
        label_nodes_with_ids(read_table(spark, data_dir, "raw_nodes")), NODE_KEY
    )


def node_kind_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose kind is resolved inconsistently by the graph load, the profile build and the counting jobs."""
    return find_kind_conflicts(read_table(spark, data_dir, "raw_nodes"))


def rejected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the edge rows that a graph load drops."""
    return quarantine_edges(
        read_first_release(spark, data_dir),
        Store(spark, new_scratch_dir(spark, "quarantine")),
    )


def missing_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids referenced by the first release's edges but missing from its nodes."""
    return find_missing_endpoints(
        read_first_release(spark, data_dir), read_table(spark, data_dir, "node_updates")
    )


def edge_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded edges with an unknown code or endpoints of the wrong kind."""
    graph = read_first_release(spark, data_dir)
    edge_types = read_table(spark, data_dir, "edge_types")
    # Violations are rare, so filter to them before removing duplicates and dangling edges.
    violations = check_kinds(
        graph.edges.select(*TRIPLE), graph.nodes, edge_types
    ).filter("problem is not null")
    violation_graph = Graph(graph.nodes, materialize(violations))
    return violation_graph.clean_edges().join(
        violation_graph.edges.distinct(), list(TRIPLE)
    )


def contradictory_regulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs recorded as both up- and down-regulated, which match the candidate rule in either direction."""
    return find_conflicting_regulation(read_table(spark, data_dir, "raw_edges"))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds and diseases that are likely duplicates with different ids."""
    return find_similar_names(read_table(spark, data_dir, "raw_nodes"))


def node_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of node names across loads, since the store overwrites earlier names."""
    return build_name_history(read_latest_release(spark, data_dir).nodes)
