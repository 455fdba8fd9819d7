"""Gene network analyses on the undirected interaction graph and the directed regulatory graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theragraph.algorithms.communities import find_communities
from theragraph.algorithms.components import strong_components
from theragraph.algorithms.contraction import assign_group_ids
from theragraph.algorithms.density import core_numbers, count_triangles
from theragraph.algorithms.network import Network
from theragraph.algorithms.paths import breadth_first_search, sampled_betweenness
from theragraph.graph import Graph
from theragraph.operators.degrees import count_rows
from theragraph.operators.filters import union_all
from theragraph.sources.tables import read_first_release
from theragraph.sources.workspace import materialize
from theragraph.vocabulary import BINDINGS, GENE, GENE_REGULATION


def build_interaction_network(graph: Graph, with_lone_genes: bool = False) -> Network:
    """Build the gene interaction network with numeric vertex ids for iterative algorithms."""
    return Network.of(
        materialize(graph.interactions()), graph.ids(GENE) if with_lone_genes else None
    )


def compute_gene_core_numbers(graph: Graph) -> DataFrame:
    """Compute each gene's degree and k-core number."""
    network = build_interaction_network(graph, with_lone_genes=True)
    return network.describe(core_numbers(network)).selectExpr(
        "id as gene_id", "degree", "int(coalesce(core, 0)) as core_number"
    )


def compute_clustering_coefficients(graph: Graph) -> DataFrame:
    """Compute each gene's degree, triangle count and local clustering coefficient."""
    network = build_interaction_network(graph, with_lone_genes=True)
    triangle_counts = network.describe(count_triangles(network)).fillna(
        0, ["triangles"]
    )
    clustering_expr = (
        "if(degree < 2, 0D, 2 * triangles / (degree * (degree - 1D))) as clustering"
    )
    return triangle_counts.selectExpr(
        "id as gene_id", "degree", "triangles", clustering_expr
    )


def find_feedback_loops(graph: Graph) -> DataFrame:
    """Find genes in feedback loops (strongly connected components), with each loop's minimum id and size."""
    return strong_components(graph.pairs(GENE_REGULATION)).toDF(
        "gene_id", "loop_id", "loop_size"
    )


def detect_gene_communities(graph: Graph) -> DataFrame:
    """Return each interacting gene's degree and community, identified by its minimum gene id."""
    edges = materialize(graph.interactions())
    degrees = count_rows(edges, ["src"], "degree").withColumnRenamed("src", "vertex")
    members = degrees.join(assign_group_ids(find_communities(edges)), "vertex")
    return members.selectExpr("vertex as gene_id", "degree", "group_id as community_id")


def estimate_gene_betweenness(graph: Graph, num_pivots: int = 64) -> DataFrame:
    """Return each interacting gene's degree and estimated betweenness centrality with its standard error."""
    network = build_interaction_network(graph)
    estimates = network.describe(sampled_betweenness(network, num_pivots))
    return estimates.fillna(0.0, ["betweenness", "standard_error"]).withColumnRenamed(
        "id", "gene_id"
    )


def find_downstream_genes(graph: Graph, max_hops: int = 3) -> DataFrame:
    """Find genes within `max_hops` downstream of each compound's targets, with the nearest such target."""
    seeds = graph.pairs(BINDINGS).selectExpr(
        "compound_id", "gene_id as vertex", "gene_id as via_target"
    )
    min_target = F.min("via_target").alias("via_target")
    levels = breadth_first_search(
        seeds,
        materialize(graph.pairs(GENE_REGULATION)),
        min_target,
        ["compound_id"],
        max_hops,
    )
    return union_all(levels).selectExpr(
        "compound_id", "vertex as gene_id", "hops", "via_target"
    )


def find_nearest_targets(graph: Graph) -> DataFrame:
    """Find each gene's nearest drug target (a gene bound by a compound), or nulls if none is reachable."""
    seeds = (
        graph.pairs(BINDINGS)
        .selectExpr("gene_id as vertex", "gene_id as nearest_target")
        .distinct()
    )
    min_target = F.min("nearest_target").alias("nearest_target")
    levels = breadth_first_search(
        seeds, materialize(graph.interactions()), min_target, symmetric=True
    )
    reachable_genes = union_all(levels).selectExpr(
        "vertex as gene_id", "hops", "nearest_target"
    )
    return graph.ids(GENE).join(reachable_genes, "gene_id", "left")


def gene_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the gene interaction network."""
    return compute_gene_core_numbers(read_first_release(spark, data_dir))


def gene_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangle counts and local clustering coefficients in the interaction network."""
    return compute_clustering_coefficients(read_first_release(spark, data_dir))


def regulatory_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of genes that all regulate one another, directly or indirectly."""
    return find_feedback_loops(read_first_release(spark, data_dir))


def gene_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interacting genes into densely connected communities."""
    return detect_gene_communities(read_first_release(spark, data_dir))


def approx_gene_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness centrality of genes in the interaction network."""
    return estimate_gene_betweenness(read_first_release(spark, data_dir))


def regulatory_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each compound's effect up to three regulatory hops from the genes it binds."""
    return find_downstream_genes(read_first_release(spark, data_dir))


def nearest_drug_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest drug target for each gene."""
    return find_nearest_targets(read_first_release(spark, data_dir))
