"""Enrichment analysis: find overlaps that are larger than expected by chance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
)

from theragraph.functions.stats import (
    HypergeometricParams,
    summed_overlap_p_values,
    with_overlap_p_value,
)
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows, with_count
from theragraph.operators.joins import semi_join, lookup, repartition_evenly
from theragraph.operators.overlap import join_overlapping
from theragraph.operators.traversal import exclude_linked
from theragraph.plans.candidates import (
    count_opposing_and_agreeing_genes,
    build_regulation_layers,
    build_rule_tables,
)
from theragraph.sources.tables import read_first_release
from theragraph.sources.workspace import (
    materialize,
    materialize_all,
    materialize_with_count,
)
from theragraph.vocabulary import (
    BINDINGS,
    DISEASE_GENES,
    MEMBERSHIPS,
    PAIR,
    SIDE_EFFECTS,
    TREATMENTS,
)

MIN_P_VALUE = 1e-300


def compute_pathway_enrichment(graph: Graph, min_shared: int = 2) -> DataFrame:
    """Test each disease's genes for enrichment in overlapping pathways, using all pathway genes as the background.

    `p_value` is the one-sided hypergeometric p-value, and `adjusted_p` is the Bonferroni-corrected value.
    """
    memberships, genes = materialize_all(
        graph.pairs(MEMBERSHIPS), graph.pairs(DISEASE_GENES)
    )
    universe_size, pathway_count = memberships.agg(
        count_distinct("gene_id"), count_distinct("pathway_id")
    ).first()
    pathway_sizes = count_rows(memberships, ["pathway_id"], "pathway_genes")
    annotated_genes = semi_join(genes, memberships, "gene_id")

    keys = ["disease_id", "pathway_id"]
    overlaps = count_rows(
        join_overlapping(annotated_genes, memberships, ["gene_id"], keys, min_shared),
        keys,
        "shared_genes",
    )
    overlaps = lookup(
        overlaps.filter(col("shared_genes") >= min_shared), pathway_sizes, "pathway_id"
    )
    overlaps = lookup(
        overlaps,
        count_rows(annotated_genes, ["disease_id"], "disease_genes"),
        "disease_id",
    )
    size_cols = ["shared_genes", "disease_genes", "pathway_genes"]
    p_values = with_overlap_p_value(overlaps, *size_cols, universe_size).select(
        *keys, *size_cols, greatest("p_value", lit(MIN_P_VALUE)).alias("p_value")
    )
    return p_values.withColumn(
        "adjusted_p", least(col("p_value") * pathway_count, lit(1.0))
    )


def compute_side_effect_lift(graph: Graph, min_compounds: int = 3) -> DataFrame:
    """Compute the lift (observed / expected co-occurrence) between binding a gene and causing a side effect."""
    bindings, effects = materialize_all(
        graph.pairs(BINDINGS), graph.pairs(SIDE_EFFECTS)
    )
    binding_compounds = distinct_rows(bindings, ["compound_id"])
    population, population_size = materialize_with_count(
        semi_join(binding_compounds, effects, "compound_id")
    )

    def filter_by_support(pairs: DataFrame, item_col: str, count_col: str) -> DataFrame:
        with_support = with_count(
            lookup(pairs, population, "compound_id", "semi"), item_col, count_col
        )
        return with_support.filter(col(count_col) >= min_compounds)

    join_inputs = materialize_all(
        filter_by_support(bindings, "gene_id", "binder_count"),
        filter_by_support(effects, "side_effect_id", "effect_count"),
    )
    cooccurrences = join_overlapping(
        *join_inputs, ["compound_id"], ["gene_id", "side_effect_id"], min_compounds
    )
    counts = count_rows(
        cooccurrences,
        ["gene_id", "side_effect_id", "binder_count", "effect_count"],
        "both_count",
    )
    return counts.filter(col("both_count") >= min_compounds).selectExpr(
        "gene_id",
        "side_effect_id",
        "both_count",
        "binder_count",
        "effect_count",
        f"both_count * {population_size}D / (double(binder_count) * effect_count) as lift",
    )


def estimate_candidate_significance(graph: Graph) -> DataFrame:
    """Test each candidate's opposing gene count against a degree-preserving random rewiring null model.

    Rewiring permutes the target genes of all compounds' up-regulation edges and, separately, their down-regulation
    edges. A compound's opposing edge count is then the sum of two hypergeometric variables, so `p_value`, the
    probability of at least the observed count, is exact over all rewirings and needs no sampling. Parallel edges
    created by rewiring each count, which makes the test conservative. `z_score` is null if the variance is zero.
    """
    sites, *sign_tables = build_rule_tables(graph)
    site_signs, regulation = materialize_all(*sign_tables)
    disease_layers, layers = build_regulation_layers(sites, site_signs, regulation)
    sign_count_exprs = [
        expr("count_if(sign > 0) as up"),
        expr("count_if(sign < 0) as down"),
    ]
    totals = regulation.agg(*sign_count_exprs).first()
    up, down = (
        HypergeometricParams(
            direction, f"opposing_{direction}", max(totals[direction], 1)
        )
        for direction in ("up", "down")
    )

    edge_counts = count_rows(regulation, ["gene_id", "sign"], "edges").withColumn(
        "sign", -col("sign")
    )
    layer_counts = (
        lookup(layers, edge_counts, ["gene_id", "sign"])
        .groupBy("layer", "sign")
        .agg(F.sum("edges").alias("edges"))
    )
    opposing_edge_counts = (
        lookup(disease_layers, layer_counts, "layer")
        .groupBy("disease_id")
        .agg(
            expr(f"sum(if(sign < 0, edges, 0)) as {up.marked}"),
            expr(f"sum(if(sign > 0, edges, 0)) as {down.marked}"),
        )
    )
    observed = exclude_linked(
        count_opposing_and_agreeing_genes(disease_layers, layers, regulation),
        graph.edges,
        TREATMENTS,
    )
    degrees = regulation.groupBy("compound_id").agg(*sign_count_exprs)
    candidates = materialize(
        lookup(
            lookup(observed, opposing_edge_counts, "disease_id"), degrees, "compound_id"
        )
    )

    param_cols = ["opposing_genes", up.draws, up.marked, down.draws, down.marked]
    p_values = summed_overlap_p_values(
        repartition_evenly(distinct_rows(candidates, param_cols)),
        "opposing_genes",
        up,
        down,
    )
    expected = up.mean + down.mean
    return lookup(candidates, p_values, param_cols).select(
        *PAIR,
        "opposing_genes",
        expected.alias("expected_genes"),
        try_divide(
            col("opposing_genes") - expected, sqrt(up.variance + down.variance)
        ).alias("z_score"),
        greatest("p_value", lit(MIN_P_VALUE)).alias("p_value"),
    )


def pathway_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which pathways are over-represented among each disease's genes."""
    return compute_pathway_enrichment(read_first_release(spark, data_dir))


def side_effect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genes whose binding is associated with a side effect, as a safety check on candidates."""
    return compute_side_effect_lift(read_first_release(spark, data_dir))


def candidate_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the statistical significance of each candidate's evidence under degree-preserving rewiring."""
    return estimate_candidate_significance(read_first_release(spark, data_dir))
