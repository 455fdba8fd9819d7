"""Skew tests: jobs with small outputs must not materialize the ten billion pairs of each hub node."""

from pyspark.sql import DataFrame, SparkSession

from tests.building import collect_sorted
from theragraph.graph import Graph
from theragraph.plans import candidates, curation, diseases, enrichment, evidence
from theragraph.sources.workspace import materialize
from theragraph.streaming.refresh import CandidateRefreshJob
from theragraph.vocabulary import TRIPLE

SIZE = 100_000


def hub_graph(spark: SparkSession, *patterns: str) -> Graph:
    """Build a graph by expanding edge patterns like `Disease:{n} DlA Anatomy:hub` for each n in range(SIZE).

    `{digit}` expands to the last digit of n, and `{next}` to n + 1.
    """
    patterns_sql = ", ".join(f"'{pattern}'" for pattern in patterns)
    substitute_expr = (
        "replace(replace(pattern, '{n}', string(id)), '{next}', string(id + 1))"
    )
    parts_expr = (
        f"split(replace({substitute_expr}, '{{digit}}', string(id % 10)), ' ') as parts"
    )
    parts_df = (
        spark.range(SIZE)
        .selectExpr("id", f"explode(array({patterns_sql})) as pattern")
        .selectExpr(parts_expr)
    )
    edges = materialize(
        parts_df.selectExpr(*(f"parts[{i}] as {name}" for i, name in enumerate(TRIPLE)))
    )
    node_ids = edges.selectExpr("explode(array(source, target)) as id").distinct()
    return Graph(
        materialize(node_ids.selectExpr("id", "substring_index(id, ':', 1) as kind")),
        edges,
    )


def count_by(df: DataFrame, *columns: str) -> list[tuple]:
    return collect_sorted(df.groupBy(*columns).count())


def crowded_site(spark: SparkSession) -> Graph:
    patterns = (
        "Disease:{n} DlA Anatomy:hub",
        "Anatomy:hub AuG Gene:{n}",
        "Compound:{digit} CdG Gene:{n}",
    )
    return hub_graph(
        spark, *patterns, "Disease:{n} DlA Anatomy:{n}", "Anatomy:{n} AdG Gene:{n}"
    )


def test_shortlist_candidates_with_anatomy_hub(spark):
    shortlists = candidates.shortlist_candidates(crowded_site(spark))
    assert count_by(shortlists, "opposing_genes", "agreeing_genes") == [
        (SIZE // 10, 0, 9 * SIZE),
        (SIZE // 10, 1, SIZE),
    ]


def test_significance_and_conflict_dependence_with_anatomy_hub(spark):
    graph = crowded_site(spark)
    assert count_by(
        enrichment.estimate_candidate_significance(graph), "expected_genes", "z_score"
    ) == [(SIZE // 10, None, 10 * SIZE)]
    assert curation.find_conflict_dependent_candidates(graph).isEmpty()


def test_seed_candidate_stream_with_anatomy_hub(spark, tmp_path):
    job = CandidateRefreshJob(spark, str(tmp_path)).seed(crowded_site(spark))
    assert count_by(job.result(), "opposing_genes") == [(SIZE // 10, 10 * SIZE)]


def test_opposing_compounds_with_gene_hub(spark):
    patterns = (
        "Disease:{n} DlA Anatomy:{n}",
        "Anatomy:{n} AuG Gene:hub",
        "Compound:{n} CdG Gene:hub",
    )
    graph = hub_graph(spark, *patterns, "Compound:{n} CtD Disease:{n}")
    assert count_by(
        candidates.count_opposing_compounds(graph), "opposing_compounds", "recovered"
    ) == [(SIZE, 1, SIZE)]
    treatment_pairs = graph.edges.filter("metaedge = 'CtD'").selectExpr(
        "target as disease_id", "source as compound_id"
    )
    assert candidates.filter_opposing_pairs(graph, treatment_pairs).count() == SIZE


def test_target_distances_with_compound_hub(spark):
    patterns = (
        "Compound:hub CbG Gene:{n}",
        "Compound:hub CtD Disease:{n}",
        "Disease:{n} DaG Gene:{n}",
    )
    distances = evidence.count_targets_by_distance(
        hub_graph(spark, *patterns, "Gene:{n} GiG Gene:hub{digit}")
    )
    assert count_by(distances, "at_0", "at_1", "at_2", "farther") == [
        (1, 0, SIZE // 10 - 1, SIZE - SIZE // 10, SIZE)
    ]


def test_subtype_rollup_with_many_subtypes_and_parents(spark):
    patterns = (
        "Disease:{n} DsD Disease:hub",
        "Disease:hub DsD Disease:parent{n}",
        "Disease:{n} DaG Gene:{n}",
    )
    rolled_up = count_by(
        diseases.roll_up_subtypes(hub_graph(spark, *patterns)),
        "subtype_count",
        "depth",
        "gene_count",
    )
    assert rolled_up == [(0, 0, 1, SIZE), (SIZE, 1, SIZE, 1), (SIZE + 1, 2, SIZE, SIZE)]


def test_subtype_rollup_with_long_chain(spark):
    patterns = (
        "Disease:{n} DsD Disease:{next}",
        "Disease:{next} DaG Gene:{n}",
        "Compound:{digit} CtD Disease:{n}",
    )
    rolled_up = diseases.roll_up_subtypes(hub_graph(spark, *patterns)).selectExpr(
        "int(substring_index(disease_id, ':', -1)) as n",
        "subtype_count = n and depth = n and gene_count = n and drug_count = least(n + 1, 10) as as_expected",
    )
    assert count_by(rolled_up, "as_expected") == [(True, SIZE + 1)]


def test_shortest_paths_through_two_hubs_sharing_all_genes(spark):
    patterns = (
        "Compound:{n} CbG Gene:hub",
        "Gene:hub GiG Gene:{n}",
        "Anatomy:hub AeG Gene:{n}",
    )
    graph = hub_graph(
        spark, *patterns, "Disease:{n} DlA Anatomy:hub", "Compound:{n} CtD Disease:{n}"
    )
    treatment_pairs = graph.edges.filter("metaedge = 'CtD'").selectExpr(
        "source as compound_id", "target as disease_id"
    )
    assert count_by(
        curation.find_shortest_pair_paths(graph, treatment_pairs), "hops", "codes"
    ) == [(4, ["CbG", "GiG", "AeG", "DlA"], SIZE)]
