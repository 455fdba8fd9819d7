"""Evaluate the ML models on held-out data and on synthetic data with planted structure."""

import itertools
import math
import random
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pytest

from tests.brute_force import build_adjacency
from tests.building import create_graph, collect_sorted
from tests.comparing import select
from theragraph.learning import targets
from theragraph.learning.families import disease_clusters, cluster_diseases
from theragraph.learning.targets import mechanism_classes, publish_likely_targets
from theragraph.plans.enrichment import (
    candidate_significance,
    estimate_candidate_significance,
)
from theragraph.sources.store import Store
from theragraph.sources.tables import read_first_release, read_table
from theragraph.vocabulary import COMPOUND_GENES, Relation


def assert_full_lists(
    rows: list[tuple], known_items: Mapping[str, set], owners: set[str], items: set[str]
) -> None:
    """Assert each owner has ten unseen items (or all, if fewer), ranked from 1 with non-increasing scores."""
    rows_by_owner = {
        owner: list(group)
        for owner, group in itertools.groupby(rows, key=lambda row: row[0])
    }
    assert rows_by_owner.keys() <= owners
    for owner in owners:
        recommendations, unseen_items = rows_by_owner.get(
            owner, []
        ), items - known_items.get(owner, set())
        scores = [row[3] for row in recommendations]
        assert [row[1] for row in recommendations] == list(
            range(1, min(10, len(unseen_items)) + 1)
        )
        assert len({row[2] for row in recommendations} & unseen_items) == len(
            recommendations
        )
        assert scores == sorted(scores, reverse=True) and all(
            0 <= score <= 1 for score in scores
        )


def get_updated_pairs(data_dir: str, relation: Relation) -> set[tuple]:
    return set(
        select(
            f"source, target FROM edge_updates WHERE metaedge IN {relation.codes}",
            data_dir,
        )
    )


def generate_planted_clusters(num_clusters: int) -> list[tuple]:
    """Generate edges for clusters of five diseases, each linked to six of its cluster's eight genes."""
    rng = random.Random(3)
    return [
        (f"Disease::{cluster}-{member}", "DaG", f"Gene::{cluster}-{gene}")
        for cluster, member in itertools.product(range(num_clusters), range(5))
        for gene in rng.sample(range(8), 6)
    ]


@pytest.mark.parametrize(
    ("tables", "least_lift"), [("medium_dir", 5), ("awkward_dir", 0)]
)
def test_likely_targets_beat_popularity_baseline(
    request, spark, tmp_path, tables, least_lift
):
    data_dir = request.getfixturevalue(tables)
    store = Store(spark, str(tmp_path))
    edge_updates = read_table(spark, data_dir, "edge_updates")
    rows = collect_sorted(
        publish_likely_targets(read_first_release(spark, data_dir), edge_updates, store)
    )
    links = set(select("compound_id, gene_id FROM compound_genes", data_dir))
    known_targets = build_adjacency(links)
    gene_degrees = Counter(gene for _, gene in links)
    assert_full_lists(rows, known_targets, set(known_targets), set(gene_degrees))

    new_links = {
        (c, g)
        for c, g in get_updated_pairs(data_dir, COMPOUND_GENES)
        if c in known_targets and g in gene_degrees
    } - links
    popular_genes = sorted(gene_degrees, key=lambda gene: (-gene_degrees[gene], gene))
    baseline_hits = sum(
        g in [gene for gene in popular_genes if gene not in known_targets[c]][:10]
        for c, g in new_links
    )
    model_hits = len(new_links & {(row[0], row[2]) for row in rows})
    assert store.notes["quality"] == {
        "new_links": len(new_links),
        "found": model_hits,
        "found_by_baseline": baseline_hits,
    }
    assert model_hits >= least_lift * baseline_hits


def test_clustering_recovers_planted_clusters_despite_hub(spark):
    edges = generate_planted_clusters(12)
    edges += [
        (disease, "DlA", "Anatomy::hub")
        for disease in sorted({edge[0] for edge in edges})
    ]
    rows = cluster_diseases(
        create_graph(spark, [*edges, ("Disease::alone", "DsD", "Disease::0-0")])
    ).collect()
    for row in rows:
        if row.disease_id == "Disease::alone":
            assert row[1:] == ("Disease::alone", 1, 0, None)
        else:
            assert row[1:4] == (row.disease_id[:-1] + "0", 5, 7) and row.cohesion > 0.8
    assert len(rows) == 61


def test_diseases_with_identical_large_gene_sets_form_one_cluster(spark):
    associations = itertools.product(range(4), range(3), range(1000))
    edges = [
        (f"Disease::{cluster}-{member}", "DaG", f"Gene::{cluster}-{gene}")
        for cluster, member, gene in associations
    ]
    rows = cluster_diseases(create_graph(spark, edges)).collect()
    assert len(rows) == 12 and all(
        row[1:] == (row.disease_id[:-1] + "0", 3, 1000, 1.0) for row in rows
    )


def test_significance_matches_permutation_test(spark):
    rng = random.Random(4)
    site_genes = {f"Gene::{gene}" for gene in range(20)}
    target_pairs = [
        (f"Compound::{c}", f"Gene::{g}")
        for c in range(150)
        for g in rng.sample(range(100), 5)
    ]
    target_pairs += [("Compound::planted", gene) for gene in sorted(site_genes)[:5]]
    edges = [
        ("Disease::1", "DlA", "Anatomy::1"),
        *(("Anatomy::1", "AuG", gene) for gene in site_genes),
    ]
    graph = create_graph(
        spark, edges + [(compound, "CdG", gene) for compound, gene in target_pairs]
    )
    rows = {
        row.compound_id: row for row in estimate_candidate_significance(graph).collect()
    }
    assert {compound: row.opposing_genes for compound, row in rows.items()} == Counter(
        c for c, g in target_pairs if g in site_genes
    )

    target_genes = [gene for _, gene in target_pairs]
    null_overlaps = np.array(
        [
            len(site_genes.intersection(rng.sample(target_genes, 5)))
            for _ in range(20_000)
        ]
    )
    for row in rows.values():
        assert row.expected_genes == pytest.approx(null_overlaps.mean(), abs=0.05)
        assert row.p_value == pytest.approx(
            (null_overlaps >= row.opposing_genes).mean(), abs=0.04
        )
    assert (
        rows["Compound::planted"].p_value < 0.005
        and rows["Compound::planted"].z_score > 4
    )


def test_p_values_match_exact_null_distribution_with_outlier_compound(spark):
    rng = random.Random(5)
    site_regulations = {(f"Gene::{gene}", "ud"[gene % 2]) for gene in range(16)}
    target_pairs = [(c, gene) for c in range(60) for gene in rng.sample(range(40), 4)]
    compound_regulations = {
        (f"Compound::{c}", f"Gene::{gene}", rng.choice("ud"))
        for c, gene in target_pairs
    }
    compound_regulations |= {
        ("Compound::planted", f"Gene::{gene}", "du"[gene % 2]) for gene in range(7)
    }
    edges = [
        ("Disease::1", "DlA", "Anatomy::1"),
        *(
            ("Anatomy::1", f"A{direction}G", gene)
            for gene, direction in site_regulations
        ),
    ]
    rows = estimate_candidate_significance(
        create_graph(
            spark,
            edges
            + [
                (c, f"C{direction}G", gene)
                for c, gene, direction in compound_regulations
            ],
        )
    ).collect()

    def hypergeometric_pmf(compound: str, direction: str, opposite: str) -> list[float]:
        edge_flags = [
            (c == compound, (gene, opposite) in site_regulations)
            for c, gene, edge_direction in compound_regulations
            if edge_direction == direction
        ]
        draws, successes = map(sum, zip(*edge_flags))
        outcome_counts = [
            math.comb(successes, k) * math.comb(len(edge_flags) - successes, draws - k)
            for k in range(draws + 1)
        ]
        return [count / sum(outcome_counts) for count in outcome_counts]

    for row in rows:
        null_pmf = np.convolve(
            hypergeometric_pmf(row.compound_id, "u", "d"),
            hypergeometric_pmf(row.compound_id, "d", "u"),
        )
        assert row.p_value == pytest.approx(null_pmf[row.opposing_genes :].sum())
        assert row.expected_genes == pytest.approx(null_pmf @ np.arange(len(null_pmf)))
    assert [row.compound_id for row in rows if row.p_value < 0.001] == [
        "Compound::planted"
    ]


def test_significance_returns_one_row_per_candidate_on_edge_case_tables(
    spark, awkward_dir
):
    count_query = "disease_id, compound_id, count(DISTINCT gene_id) FROM regulation_paths WHERE opposing AND NOT known_drug"
    rows = candidate_significance(spark, awkward_dir).collect()
    assert sorted(row[:3] for row in rows) == select(
        f"{count_query} GROUP BY ALL ORDER BY ALL", awkward_dir
    )
    assert all(0 < row.p_value <= 1 and row.expected_genes >= 0 for row in rows)


def test_each_disease_has_one_cluster_on_edge_case_tables(spark, awkward_dir):
    rows = disease_clusters(spark, awkward_dir).collect()
    assert sorted(row[:1] for row in rows) == select(
        "* FROM diseases ORDER BY ALL", awkward_dir
    )
    members = build_adjacency((row.cluster_id, row.disease_id) for row in rows)
    assert all(
        row[1:3] == (min(members[row.cluster_id]), len(members[row.cluster_id]))
        for row in rows
    )


def test_likely_targets_train_on_numeric_ids_and_break_ties_by_id(
    spark, tmp_path, monkeypatch
):
    input_dtypes = []
    monkeypatch.setattr(
        targets,
        "mechanism_classes",
        lambda df: input_dtypes.extend(df.dtypes) or mechanism_classes(df),
    )
    graph = create_graph(
        spark, [(f"Compound::{n}", "CbG", f"Gene::{n}") for n in range(12)]
    )
    predictions = publish_likely_targets(
        graph, graph.edges, Store(spark, str(tmp_path)), k=3
    )
    assert input_dtypes == [("owner", "bigint"), ("item", "bigint")]
    ranked_genes = predictions.filter("compound_id = 'Compound::0'").select(
        "rank", "gene_id"
    )
    assert collect_sorted(ranked_genes) == [
        (1, "Gene::1"),
        (2, "Gene::10"),
        (3, "Gene::11"),
    ]
