"""Clustering of diseases that could share treatments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from theragraph.algorithms.communities import find_communities
from theragraph.algorithms.contraction import assign_group_ids, relabel
from theragraph.graph import Graph
from theragraph.operators.filters import add_reverse_links, orient_edges
from theragraph.operators.ingest import filter_well_typed_edges
from theragraph.sources.tables import read_first_release
from theragraph.sources.workspace import materialize
from theragraph.vocabulary import (
    BODY_SITES,
    DISEASE,
    DISEASE_GENES,
    SYMPTOMS,
    TREATMENTS,
)


def cluster_diseases(graph: Graph, resolution: float = 1.0) -> DataFrame:
    """Assign each disease to one cluster based on its traits: genes, body sites, symptoms and drugs.

    Runs community detection on the bipartite disease-trait graph, which avoids pairwise comparison of
    diseases. `cluster_id` is the cluster's smallest disease id. `cohesion` is the fraction of a disease's
    `trait_count` traits that are in its own community; a disease without traits is a singleton with null cohesion.
    A higher `resolution` gives smaller clusters.
    """
    edges = filter_well_typed_edges(
        graph.edges, graph.nodes, [DISEASE_GENES, BODY_SITES, SYMPTOMS, TREATMENTS]
    )
    disease_traits = orient_edges(edges, TREATMENTS.codes)
    # An id may be both a disease and a trait, so prefix it to get a separate vertex for each role.
    prefixed = disease_traits.selectExpr(
        "concat('d', anchor) as src", "concat('t', neighbor) as dst"
    )
    links = materialize(prefixed.distinct())
    communities = materialize(find_communities(add_reverse_links(links), resolution))

    trait_stats = (
        relabel(links.withColumn("vertex", col("src")), communities)
        .groupBy("vertex")
        .agg(expr("count(*) as trait_count"), expr("avg(int(src = dst)) as cohesion"))
    )
    clustered = assign_group_ids(communities.filter("vertex like 'd%'")).join(
        trait_stats, "vertex"
    )
    diseases = graph.ids(DISEASE).withColumn("vertex", expr("concat('d', disease_id)"))
    return diseases.join(clustered, "vertex", "left").selectExpr(
        "disease_id",
        "coalesce(substr(group_id, 2), disease_id) as cluster_id",
        "coalesce(group_size, 1) as cluster_size",
        "coalesce(trait_count, 0) as trait_count",
        "cohesion",
    )


def disease_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster diseases by their genes, body sites, symptoms and drugs."""
    return cluster_diseases(read_first_release(spark, data_dir))
