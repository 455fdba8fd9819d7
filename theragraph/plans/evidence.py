"""Evidence that a compound may treat a disease, based on the genes linked directly to the disease."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr

from theragraph.algorithms.paths import within_two_hops
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows, compute_net_signs
from theragraph.operators.degrees import count_rows, with_count
from theragraph.operators.filters import union_all
from theragraph.operators.joins import (
    anti_join,
    fan_out,
    hub_threshold,
    semi_join,
    lookup,
)
from theragraph.operators.overlap import (
    join_common_items,
    join_overlapping,
    split_unions_into_layers,
    union_sizes,
)
from theragraph.operators.ranking import top_k_per_group
from theragraph.operators.traversal import flag_linked
from theragraph.sources.tables import read_first_release
from theragraph.sources.workspace import (
    materialize,
    materialize_all,
    materialize_with_metric,
)
from theragraph.vocabulary import (
    ASSOCIATIONS,
    BINDINGS,
    COMPOUND_REGULATION,
    DISEASE,
    DISEASE_GENES,
    DISEASE_REGULATION,
    PAIR,
    TREATMENTS,
    Relation,
)

_DISEASE_GENE_KEYS = ["disease_id", "gene_id"]


def compute_reversal_scores(graph: Graph, min_shared: int = 2) -> DataFrame:
    """Score pairs from -1, where the compound mimics the disease's gene signature, to 1, where it reverses it."""

    def build_signatures(relation: Relation, entity: str) -> DataFrame:
        net_signs = compute_net_signs(graph.signed_pairs(relation), f"{entity}_sign")
        return with_count(
            net_signs.filter(f"{entity}_sign != 0"), f"{entity}_id", f"{entity}_size"
        )

    signatures = materialize_all(
        build_signatures(DISEASE_REGULATION, "disease"),
        build_signatures(COMPOUND_REGULATION, "compound"),
    )
    shared_genes = join_overlapping(*signatures, ["gene_id"], PAIR, min_shared)
    counts = shared_genes.groupBy(*PAIR, "disease_size", "compound_size").agg(
        expr("count_if(disease_sign != compound_sign) as reversed_genes"),
        expr("count_if(disease_sign = compound_sign) as mimicked_genes"),
    )
    scores = counts.filter(
        f"reversed_genes + mimicked_genes >= {min_shared}"
    ).selectExpr(
        *PAIR,
        "reversed_genes",
        "mimicked_genes",
        "(reversed_genes - mimicked_genes) / sqrt(double(disease_size) * compound_size) as score",
    )
    return flag_linked(scores, graph.edges, TREATMENTS, "known_drug")


def count_degree_weighted_paths(graph: Graph, damping: float = 0.4) -> DataFrame:
    """Compute raw and degree-weighted path counts (DWPC) for compound-binds-gene-associates-disease paths."""

    def add_degree_weights(pairs: DataFrame, weight_col: str) -> DataFrame:
        entity_col, gene_col = pairs.columns
        degrees = lookup(
            with_count(pairs, entity_col, "genes"),
            count_rows(pairs, [gene_col], "owners"),
            gene_col,
        )
        return degrees.selectExpr(
            entity_col,
            gene_col,
            f"pow(double(genes) * owners, {-damping}D) as {weight_col}",
        )

    bindings, associations = materialize_all(
        graph.pairs(BINDINGS), graph.pairs(ASSOCIATIONS)
    )
    paths = fan_out(
        add_degree_weights(bindings, "binding"),
        add_degree_weights(associations, "association"),
        "gene_id",
    )
    return paths.groupBy("compound_id", "disease_id").agg(
        expr("count(*) as path_count"),
        expr("sum(binding * association) as weighted_count"),
    )


def summarize_untreated_disease_targets(graph: Graph) -> DataFrame:
    """Count each untreated disease's genes, bound genes and binding compounds, and find its most often bound gene."""
    untreated = anti_join(graph.ids(DISEASE), graph.pairs(TREATMENTS), "disease_id")
    untreated, genes, bindings = materialize_all(
        untreated, graph.pairs(DISEASE_GENES), graph.pairs(BINDINGS)
    )
    genes = semi_join(genes, untreated, "disease_id")
    bound_genes = semi_join(genes, bindings, "gene_id")
    binding_stats = union_sizes(genes, bindings.select("gene_id", "compound_id"))
    return (
        untreated.join(
            count_rows(genes, ["disease_id"], "gene_count"), "disease_id", "left"
        )
        .join(
            count_rows(bound_genes, ["disease_id"], "bound_genes"), "disease_id", "left"
        )
        .join(
            binding_stats.toDF("disease_id", "compound_count", "best_gene"),
            "disease_id",
            "left",
        )
        .fillna(0)
    )


def count_targets_by_distance(graph: Graph) -> DataFrame:
    """For every known treatment, count the drug's targets by their distance from the disease's genes.

    Drugs with few targets use a per-target search. For hub drugs, the search expands from the disease's genes instead.
    """
    treatments, bindings, genes, links = materialize_all(
        graph.pairs(TREATMENTS),
        graph.pairs(BINDINGS),
        graph.pairs(DISEASE_GENES),
        graph.interactions(),
    )
    is_hub = col("targets") > hub_threshold(links.sparkSession)
    target_counts = lookup(
        treatments,
        count_rows(bindings, ["compound_id"], "targets"),
        "compound_id",
        "left",
    ).fillna(0)
    target_counts, hub_pair_count = materialize_with_metric(
        target_counts, count_if(is_hub)
    )

    targets = materialize(
        fan_out(target_counts.filter(~is_hub).select(*PAIR), bindings, "compound_id")
    )
    distances = within_two_hops(
        distinct_rows(targets, _DISEASE_GENE_KEYS), genes, links
    ).toDF(*_DISEASE_GENE_KEYS, "distance")
    target_distances = lookup(targets, distances, _DISEASE_GENE_KEYS)
    radius_counts = target_distances.selectExpr(
        *PAIR, "explode(sequence(distance, 2)) as radius", "1L as inside"
    )
    if hub_pair_count:
        radius_counts = radius_counts.unionByName(
            _count_targets_within_radius(
                target_counts.filter(is_hub).select(*PAIR), bindings, genes, links
            )
        )
    totals = radius_counts.groupBy(*PAIR).agg(
        *(expr(f"sum(if(radius = {r}, inside, 0)) as within_{r}") for r in range(3))
    )
    return (
        target_counts.join(totals, list(PAIR), "left")
        .fillna(0)
        .selectExpr(
            *treatments.columns,
            "within_0 as at_0",
            "within_1 - within_0 as at_1",
            "within_2 - within_1 as at_2",
            "targets - within_2 as farther",
        )
    )


def select_greedy_combinations(graph: Graph, max_compounds: int = 3) -> DataFrame:
    """Run greedy maximum coverage on all diseases at once, picking the compound reversing the most uncovered genes."""
    uncovered = _find_eligible_reversals(graph)
    selections = []
    for pick_no in range(1, max_compounds + 1):
        uncovered = materialize(uncovered)
        gains = count_rows(uncovered, PAIR, "new_genes")
        best_compounds = materialize(
            top_k_per_group(
                gains, ["disease_id"], [desc("new_genes"), "compound_id"], 1
            )
        )
        selections.append(
            best_compounds.selectExpr(
                "disease_id", f"{pick_no} as pick_no", "compound_id", "new_genes"
            )
        )
        covered = lookup(uncovered, best_compounds, PAIR, "semi").select(
            *_DISEASE_GENE_KEYS
        )
        uncovered = lookup(uncovered, covered, _DISEASE_GENE_KEYS, "anti")
    running_window = Window.partitionBy("disease_id").orderBy("pick_no")
    return union_all(selections).withColumn(
        "covered_genes", F.sum("new_genes").over(running_window)
    )


def signature_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score compounds by how well they reverse a disease's own gene signature."""
    return compute_reversal_scores(read_first_release(spark, data_dir))


def weighted_target_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link compounds to diseases through the genes they bind, down-weighting paths through hubs."""
    return count_degree_weighted_paths(read_first_release(spark, data_dir))


def untreated_disease_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which genes of each untreated disease are bound by existing compounds."""
    return summarize_untreated_disease_targets(read_first_release(spark, data_dir))


def treatment_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the proximity of each known drug's targets to its disease's genes in the interaction network."""
    return count_targets_by_distance(read_first_release(spark, data_dir))


def greedy_drug_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to three compounds per disease that together reverse many of its genes."""
    return select_greedy_combinations(read_first_release(spark, data_dir))


def _find_eligible_reversals(graph: Graph) -> DataFrame:
    """Return the distinct `(disease_id, compound_id, gene_id)` reversals of compounds eligible for greedy selection.

    Ties are broken by the smallest id, so a compound that reverses a single gene can be selected only if it has the
    minimum id among those reversing that gene. This avoids joining a hub gene's other compounds to all its diseases.
    """
    signatures, effects = materialize_all(
        graph.signed_pairs(DISEASE_REGULATION), graph.signed_pairs(COMPOUND_REGULATION)
    )
    min_ids = effects.groupBy("gene_id", (-col("sign")).alias("sign")).agg(
        F.min("compound_id").alias("compound_id")
    )
    min_id_reversals = lookup(signatures, min_ids, ["gene_id", "sign"]).select(
        *PAIR, "gene_id"
    )
    shared_genes = join_overlapping(
        compute_net_signs(signatures, "disease_sign"),
        compute_net_signs(effects, "compound_sign"),
        ["gene_id"],
        PAIR,
        min_shared=2,
    )
    return (
        shared_genes.filter("disease_sign * compound_sign <= 0")
        .select(*PAIR, "gene_id")
        .unionByName(min_id_reversals)
        .distinct()
    )


def _count_targets_within_radius(
    pairs: DataFrame, bindings: DataFrame, genes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return partial counts (`inside`) that sum to a pair's target count within each `radius` of the disease's genes.

    Neighborhoods are stored as shared layers, so a hub gene's neighbors are not duplicated for each disease.
    """
    genes = materialize(semi_join(genes, pairs, "disease_id"))
    vertices = (
        links.select("src").unionByName(genes.selectExpr("gene_id as src")).distinct()
    )
    links_with_self_loops = materialize(
        links.unionByName(vertices.selectExpr("src", "src as dst"))
    )
    disease_layers, layers = split_unions_into_layers(genes, links_with_self_loops)
    next_hop_mapping, next_hop_layers = split_unions_into_layers(
        layers, links_with_self_loops
    )
    two_hop_mapping = distinct_rows(
        lookup(disease_layers, next_hop_mapping.toDF("layer", "onward"), "layer"),
        ["owner", "onward"],
    )
    zero_hop_mapping = genes.selectExpr("disease_id", "disease_id as layer").distinct()
    neighborhoods = [
        (zero_hop_mapping, genes),
        (disease_layers, layers),
        split_unions_into_layers(materialize(two_hop_mapping), next_hop_layers),
    ]

    counts, join_keys = [], ["layer", "compound_id"]
    for radius, (disease_layers, layers) in enumerate(neighborhoods):
        pair_layers = lookup(
            pairs, disease_layers.toDF("disease_id", "layer"), "disease_id"
        )
        bound_genes = join_common_items(
            distinct_rows(pair_layers, join_keys),
            layers.toDF("layer", "gene_id"),
            bindings,
            ["gene_id"],
        )
        partial_counts = lookup(
            pair_layers, count_rows(bound_genes, join_keys, "inside"), join_keys
        )
        counts.append(
            materialize(
                partial_counts.selectExpr(*PAIR, f"{radius} as radius", "inside")
            )
        )
    return union_all(counts)
