"""Structural analyses of the full graph: degrees, observed schema, walks, connected components and centrality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from theragraph.algorithms.components import weak_components
from theragraph.algorithms.network import Network
from theragraph.algorithms.walks import pagerank
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows, degree_frequencies, typed_degrees
from theragraph.operators.joins import fan_out, lookup
from theragraph.sources.tables import read_first_release, read_table
from theragraph.sources.workspace import materialize
from theragraph.vocabulary import TRIPLE

_EDGE_SIGNATURE_COLUMNS = ["source_kind", "metaedge", "target_kind"]


def compute_degree_distribution(graph: Graph) -> DataFrame:
    """Count the nodes with exactly and at least each degree, per edge type and direction."""
    frequencies = degree_frequencies(
        typed_degrees(graph.clean_edges()), ["metaedge", "direction"]
    )
    # With n edges there are fewer than sqrt(2n) distinct degrees, so window partitions stay small.
    degree_window = Window.partitionBy("metaedge", "direction").orderBy(desc("degree"))
    return frequencies.withColumn(
        "nodes_at_least", F.sum("node_count").over(degree_window)
    )


def infer_edge_schema(graph: Graph, edge_types: DataFrame) -> DataFrame:
    """Infer each edge type's source and target kinds, with edge and node counts and a `declared` flag."""
    node_kinds = graph.entities().select("id", "kind")
    edges = distinct_rows(graph.edges.filter("metaedge != ''"), TRIPLE)
    for endpoint in ("source", "target"):
        edges = lookup(edges, node_kinds.toDF(endpoint, f"{endpoint}_kind"), endpoint)
    endpoints = edges.selectExpr(
        *_EDGE_SIGNATURE_COLUMNS,
        "stack(2, true, source, false, target) as (is_source, id)",
    )
    summary = (
        count_rows(endpoints, endpoints.columns, "edges")
        .groupBy(*_EDGE_SIGNATURE_COLUMNS)
        .agg(
            expr("sum(edges) filter (where is_source) as edge_count"),
            expr("count_if(is_source) as source_count"),
            expr("count_if(not is_source) as target_count"),
        )
    )
    joined = summary.join(
        edge_types.select(*_EDGE_SIGNATURE_COLUMNS, lit(True).alias("declared")),
        _EDGE_SIGNATURE_COLUMNS,
        "left",
    )
    return joined.fillna(False, ["declared"])


def count_two_hop_walks(graph: Graph, edge_types: DataFrame) -> DataFrame:
    """Count two-hop walks for each pair of declared edge types and directions, without enumerating them.

    The number of walks through a node is the product of two of its degrees. A node has at most two degree
    rows per declared edge type, so high-degree nodes do not skew the join.
    """
    degrees = materialize(
        typed_degrees(lookup(graph.clean_edges(), edge_types, "metaedge", "semi"))
    )
    first_hops = degrees.selectExpr(
        "id",
        "metaedge as first_code",
        "if(direction = 'in', 'out', 'in') as first_direction",
        "degree as ways_in",
    )
    second_hops = degrees.selectExpr(
        "id",
        "metaedge as second_code",
        "direction as second_direction",
        "degree as ways_out",
    )
    hop_pairs = fan_out(first_hops, second_hops, "id")
    metapaths = hop_pairs.groupBy(
        "first_code", "first_direction", "second_code", "second_direction"
    )
    return metapaths.agg(
        expr("sum(ways_in * ways_out) as walk_count"), expr("count(*) as middle_count")
    )


def find_graph_components(graph: Graph) -> DataFrame:
    """Return each node id with the minimum id and size of its weakly connected component."""
    edges = graph.edges.filter("metaedge != ''").selectExpr(
        "source as src", "target as dst"
    )
    return weak_components(graph.all_ids(), edges).toDF(
        "id", "component_id", "component_size"
    )


def compute_node_pagerank(graph: Graph) -> DataFrame:
    """Compute each node's out-degree and PageRank."""
    network = Network.of(materialize(graph.links().distinct()), graph.all_ids())
    return network.describe(pagerank(network)).withColumnRenamed("degree", "out_links")


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full in- and out-degree distribution of each edge type."""
    return compute_degree_distribution(read_first_release(spark, data_dir))


def metagraph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which node kinds each edge type connects, and how often."""
    return infer_edge_schema(
        read_first_release(spark, data_dir), read_table(spark, data_dir, "edge_types")
    )


def metapath_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-hop walks per metapath, to show which are well populated or have excessive fan-out."""
    return count_two_hop_walks(
        read_first_release(spark, data_dir), read_table(spark, data_dir, "edge_types")
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, revealing disconnected subgraphs and isolated nodes."""
    return find_graph_components(read_first_release(spark, data_dir))


def node_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for all nodes in the directed graph."""
    return compute_node_pagerank(read_first_release(spark, data_dir))
