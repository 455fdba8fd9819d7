"""Recommend new target genes for compounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from theragraph.graph import Graph
from theragraph.learning.quality import count_found, report_quality
from theragraph.learning.shortlists import best_suggestions, popular_items
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows, with_count
from theragraph.operators.joins import hashed, lookup
from theragraph.operators.ranking import number_rows, top_k_per_group
from theragraph.sources.store import Store, Table
from theragraph.sources.tables import read_first_release, read_table
from theragraph.sources.workspace import (
    materialize,
    materialize_all,
    materialize_with_count,
    new_scratch_dir,
)
from theragraph.vocabulary import COMPOUND_GENES

LIKELY_TARGETS = Table(
    "likely_targets", "compound_id string, rank int, gene_id string, score double"
)

PROMISCUOUS_MIN_GENES = 100


def mechanism_classes(links: DataFrame, num_iterations: int = 4) -> DataFrame:
    """Cluster compounds by shared genes, returning `(owner, mechanism)` from materialized `(owner, item)` links.

    Uses label propagation. Each compound starts in its own class. In each iteration, genes take the class with the
    most weighted votes from their compounds, then compounds do the same from their genes. A gene's weight decreases
    with its degree and is zero at degree 1. Promiscuous compounds are also down-weighted so that their classes do not
    absorb the others. A class is labeled with the id of its initial compound, and ties go to the larger label.
    """
    degrees = lookup(
        with_count(links, "item", "owners"),
        count_rows(links, ["owner"], "items"),
        "owner",
    )
    # Integer sums do not depend on aggregation order, which keeps ties deterministic.
    weighted_links = materialize(
        degrees.selectExpr(
            "owner",
            "item",
            f"bigint(1e6 / sqrt(greatest(items, {PROMISCUOUS_MIN_GENES}))) as owner_vote",
            "if(owners > 1, bigint(1e6 / sqrt(owners)), 0) as item_vote",
        )
    )

    def propagate_labels(
        classes: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        votes = lookup(weighted_links, classes, source_col)
        vote_totals = votes.groupBy(target_col, "mechanism").agg(
            F.sum(f"{source_col}_vote").alias("votes")
        )
        return vote_totals.groupBy(target_col).agg(
            expr("max((votes, mechanism)).mechanism as mechanism")
        )

    classes = distinct_rows(links, ["owner"]).withColumn("mechanism", col("owner"))
    for _ in range(num_iterations):
        classes = materialize(
            propagate_labels(
                propagate_labels(classes, "owner", "item"), "item", "owner"
            )
        )
    return classes


def publish_likely_targets(
    graph: Graph, holdout_edges: DataFrame, store: Store, k: int = 10
) -> DataFrame:
    """Store the top `k` new genes for each compound with known targets, and report hits on the holdout edges.

    A gene's score is the fraction of the compound's class that targets it. Comparing a compound with its class,
    rather than with every compound that shares a gene, keeps the cost linear in the number of links. The report also
    counts the hits of a popularity baseline that recommends the most linked genes to every compound.

    The links are shuffled many times, so their ids are replaced with integer surrogate keys. Genes are numbered in id
    order, which breaks their ties. Compounds are numbered in hash order so that ties are not biased to any id range.
    """
    pairs = materialize(graph.pairs(COMPOUND_GENES))
    compounds, genes = materialize_all(
        *(distinct_rows(pairs, [id_col]) for id_col in COMPOUND_GENES.columns)
    )
    compounds, genes = materialize_all(
        number_rows(compounds, [], [xxhash64("compound_id"), "compound_id"], "owner"),
        number_rows(genes, [], ["gene_id"], "item"),
    )

    def encode_ids(df: DataFrame) -> DataFrame:
        with_owner = lookup(df, hashed(compounds), "compound_id")
        return lookup(with_owner, hashed(genes), "gene_id").select("owner", "item")

    links = materialize(encode_ids(pairs))
    classes = mechanism_classes(links)
    class_links = lookup(links, with_count(classes, "mechanism", "size"), "owner")
    scores = class_links.groupBy("mechanism", "item").agg(
        expr("count(*) / max(size) as score")
    )
    baseline = materialize(
        popular_items(
            classes.select("owner"), links, count_rows(links, ["item"], "score"), k
        )
    )
    top_k = materialize(
        best_suggestions(
            popular_items(classes, links, scores, k, within=["mechanism"]), baseline, k
        )
    )
    suggestions = store.replace(
        LIKELY_TARGETS,
        lookup(lookup(top_k, hashed(genes), "item"), hashed(compounds), "owner"),
    )

    holdout_links = encode_ids(Graph(graph.nodes, holdout_edges).pairs(COMPOUND_GENES))
    new_links, num_new_links = materialize_with_count(
        lookup(holdout_links, links, links.columns, "anti")
    )
    hits = count_found(top_k, new_links)
    baseline_hits = count_found(
        top_k_per_group(baseline, ["owner"], ["place"], k), new_links
    )
    report_quality(
        store,
        {"new_links": num_new_links, "found": hits, "found_by_baseline": baseline_hits},
    )
    return suggestions


def target_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new target genes for each compound, training on the first release."""
    store = Store(spark, new_scratch_dir(spark, "likely-targets"))
    return publish_likely_targets(
        read_first_release(spark, data_dir),
        read_table(spark, data_dir, "edge_updates"),
        store,
    )
