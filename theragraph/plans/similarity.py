"""Jaccard similarity of compounds and of diseases, based on their neighbor sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from theragraph.graph import Graph
from theragraph.operators.degrees import count_rows
from theragraph.operators.joins import fan_out, semi_join, lookup
from theragraph.operators.overlap import find_identical_sets, find_similar_sets
from theragraph.operators.traversal import exclude_linked
from theragraph.sources.tables import read_first_release
from theragraph.sources.workspace import materialize
from theragraph.vocabulary import (
    BODY_SITES,
    COMPOUND_GENES,
    DISEASE,
    DISEASE_GENES,
    PAIR,
    SYMPTOMS,
    TREATMENTS,
)


def find_similar_compounds(
    graph: Graph, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find all compound pairs whose sets of bound and regulated genes meet the similarity thresholds."""
    pairs = find_similar_sets(graph.pairs(COMPOUND_GENES), min_jaccard, min_shared)
    return pairs.toDF("compound_a", "compound_b", "shared_genes", "jaccard")


def find_similar_diseases(
    graph: Graph, min_jaccard: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Find all disease pairs whose sets of genes, body sites and symptoms meet the Jaccard and size thresholds."""
    features = (
        graph.restricted_to(DISEASE_GENES, BODY_SITES, SYMPTOMS)
        .links()
        .distinct()
        .toDF("disease_id", "trait")
    )
    pairs = find_similar_sets(
        graph.having_kind(features, "disease_id", DISEASE),
        min_jaccard,
        min_size=min_size,
    )
    return pairs.selectExpr("a as disease_a", "b as disease_b", "jaccard")


def recommend_drugs_by_similarity(
    graph: Graph, min_jaccard: float = 0.1, min_shared: int = 3
) -> DataFrame:
    """Recommend new drugs for each disease from diseases with similar genes, scored by summed similarity.

    Diseases with identical gene sets share one representative, which avoids a quadratic number of pairs.
    """
    genes = materialize(graph.pairs(DISEASE_GENES).toDF("original", "gene_id"))
    representatives = materialize(
        find_identical_sets(genes).toDF("disease_id", "original")
    )
    genes = semi_join(genes, representatives, "original")

    pairs = find_similar_sets(genes, min_jaccard, min_shared)
    self_matches = count_rows(genes, ["original"], "size").filter(
        col("size") >= min_shared
    )
    similarities = pairs.selectExpr(
        "stack(2, a, b, b, a) as (original, peer)", "jaccard"
    ).unionByName(
        self_matches.selectExpr("original", "original as peer", "1D as jaccard")
    )
    treatment_counts = count_rows(
        lookup(graph.pairs(TREATMENTS), representatives, "disease_id"),
        ["original", "compound_id"],
        "treated",
    )
    candidates = fan_out(
        similarities, treatment_counts.withColumnRenamed("original", "peer"), "peer"
    )
    scores = candidates.groupBy("original", "compound_id").agg(
        expr("sum(treated) as supporting_diseases"),
        expr("sum(treated * jaccard) as score"),
    )
    recommendations = fan_out(scores, representatives, "original").select(
        *PAIR, "supporting_diseases", "score"
    )
    return exclude_linked(recommendations, graph.edges, TREATMENTS)


def similar_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of compounds that act on similar sets of genes."""
    return find_similar_compounds(read_first_release(spark, data_dir))


def approx_similar_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of diseases with similar genes, body sites and symptoms, with no false negatives."""
    return find_similar_diseases(read_first_release(spark, data_dir))


def similar_disease_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend drugs for a disease from the treatments of diseases that share its genes."""
    return recommend_drugs_by_similarity(read_first_release(spark, data_dir))
