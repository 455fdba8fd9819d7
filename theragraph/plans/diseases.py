"""Per-disease graph analysis: subgraphs, subtype rollups, gene modules and candidate genes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from theragraph.algorithms.components import weak_components
from theragraph.algorithms.hierarchy import DescendantIndex
from theragraph.algorithms.walks import random_walk_with_restart
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.filters import orient_edges
from theragraph.operators.joins import lookup
from theragraph.operators.traversal import induced_links
from theragraph.plans.genes import build_interaction_network
from theragraph.sources.tables import read_first_release
from theragraph.sources.workspace import materialize
from theragraph.vocabulary import (
    BODY_SITES,
    DISEASE,
    DISEASE_GENES,
    INTERACTIONS,
    SUBTYPES,
    TREATMENTS,
    TRIPLE,
)


def extract_disease_subgraphs(graph: Graph) -> DataFrame:
    """Return the edges of the subgraph induced by each disease and its drugs, genes and body sites."""
    diseases = graph.ids(DISEASE).toDF("anchor")
    disease_edges = graph.restricted_to(
        TREATMENTS, DISEASE_GENES, BODY_SITES
    ).clean_edges()
    neighbors = lookup(
        orient_edges(disease_edges, TREATMENTS.codes), diseases, "anchor", "semi"
    ).select("anchor", "neighbor")
    members = materialize(
        neighbors.unionByName(
            diseases.selectExpr("anchor", "anchor as neighbor")
        ).distinct()
    )
    # All members are existing nodes, so edges between them need no further endpoint validation.
    edges = distinct_rows(graph.edges.filter("metaedge != ''"), TRIPLE)
    induced_edges = induced_links(members, edges.toDF("src", "metaedge", "dst"))
    return induced_edges.toDF("disease_id", "source", "metaedge", "target")


def roll_up_subtypes(graph: Graph) -> DataFrame:
    """Return each disease's subtype count, subtree depth, and drug and gene counts including its subtypes."""
    parent_child_links = graph.pairs(SUBTYPES).selectExpr("dst as src", "src as dst")
    drugs = graph.pairs(TREATMENTS).selectExpr(
        "disease_id", "'drug' as kind", "compound_id as item"
    )
    genes = graph.pairs(DISEASE_GENES).selectExpr(
        "disease_id", "'gene' as kind", "gene_id as item"
    )
    descendant_index = DescendantIndex(graph.ids(DISEASE), parent_child_links)
    counts = (
        descendant_index.count_items(drugs.unionByName(genes))
        .groupBy("root")
        .agg(
            *(
                expr(f"sum(if(kind = '{kind}', items, 0)) as {kind}_count")
                for kind in ("drug", "gene")
            )
        )
    )
    return (
        descendant_index.shapes()
        .join(counts, "root", "left")
        .fillna(0)
        .selectExpr(
            "root as disease_id",
            "size - 1 as subtype_count",
            "depth",
            "drug_count",
            "gene_count",
        )
    )


def find_gene_modules(graph: Graph) -> DataFrame:
    """Assign each disease's genes to modules, the connected components of their induced interaction subgraph.

    Vertices are keyed by (disease, gene), so a single run finds the modules of all diseases.
    """
    members = materialize(graph.pairs(DISEASE_GENES).toDF("owner", "gene"))
    links = induced_links(members, graph.pairs(INTERACTIONS)).selectExpr(
        "struct(owner, src as gene) as src", "struct(owner, dst as gene) as dst"
    )
    return weak_components(members.selectExpr("struct(owner, gene)"), links).selectExpr(
        "vertex.owner as disease_id",
        "vertex.gene as gene_id",
        "group_id.gene as module_id",
        "group_size as module_size",
    )


def propagate_disease_genes(
    graph: Graph,
    restart_prob: float = 0.5,
    min_score: float = 0.02,
    tolerance: float = 0.005,
) -> DataFrame:
    """Score candidate genes by a random walk with restart seeded at each disease's known genes.

    Returns every non-seed gene scoring at least `min_score`, and none scoring below `min_score - tolerance`.
    """
    network = build_interaction_network(graph)
    genes = network.vertices.selectExpr("id as gene_id", "vertex")
    known_genes = lookup(graph.pairs(DISEASE_GENES), genes, "gene_id")
    seeds = materialize(known_genes.selectExpr("disease_id as owner", "vertex"))
    scores = random_walk_with_restart(network, seeds, restart_prob, tolerance).filter(
        col("score") >= min_score - tolerance
    )
    candidate_genes = lookup(
        scores.join(seeds, ["owner", "vertex"], "anti"), genes, "vertex"
    )
    return candidate_genes.selectExpr("owner as disease_id", "gene_id", "score")


def disease_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subgraph around every disease."""
    return extract_disease_subgraphs(read_first_release(spark, data_dir))


def disease_subtype_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll drugs and genes up the disease hierarchy, so that parent diseases include their subtypes."""
    return roll_up_subtypes(read_first_release(spark, data_dir))


def disease_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each disease's genes into the connected components they form in the interaction network."""
    return find_gene_modules(read_first_release(spark, data_dir))


def disease_gene_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate genes for each disease by propagating from its known genes through the interaction network."""
    return propagate_disease_genes(read_first_release(spark, data_dir))
