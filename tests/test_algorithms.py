"""Test the graph algorithms against textbook reference implementations."""

import itertools
import random
from collections import Counter
from statistics import correlation

import pytest

from tests import brute_force
from tests.brute_force import bfs_distances, random_links, build_adjacency, symmetrize
from tests.building import create_df, create_links_df, collect_sorted
from tests.comparing import select
from theragraph.algorithms.communities import find_communities
from theragraph.algorithms.components import strong_components, weak_components
from theragraph.algorithms.contraction import assign_group_ids
from theragraph.algorithms.density import core_numbers
from theragraph.algorithms.hierarchy import DescendantIndex
from theragraph.algorithms.paths import reachable_pairs, within_two_hops
from theragraph.plans import diseases, genes, structure

CHAIN = {(i, i + 1) for i in range(200, 330)}


def test_weak_components_with_long_chain_hub_and_isolated_vertices(spark):
    edges = random_links(120, 90, seed=1) | CHAIN
    adjacency = build_adjacency(symmetrize(edges))
    components = {vertex: bfs_distances(vertex, adjacency) for vertex in range(340)}
    actual = weak_components(spark.range(340), create_links_df(spark, edges))
    assert collect_sorted(actual) == [
        (vertex, min(members), len(members)) for vertex, members in components.items()
    ]


def test_strong_components_of_chained_cycles(spark):
    cycle = {(100 + i, 100 + (i + 1) % 17) for i in range(17)}
    chained_two_cycles = {
        edge
        for i in range(200, 212, 2)
        for edge in ((i, i + 1), (i + 1, i), (i + 1, i + 2))
    }
    edges = (
        random_links(50, 100, seed=2)
        | cycle
        | chained_two_cycles
        | {(100, 200), (3, 100)}
    )
    adjacency = build_adjacency(edges)
    reachable = {vertex: bfs_distances(vertex, adjacency) for vertex in adjacency}
    sccs = {
        vertex: [
            other for other in reachable[vertex] if vertex in reachable.get(other, ())
        ]
        for vertex in reachable
    }
    expected = sorted(
        (vertex, min(members), len(members))
        for vertex, members in sccs.items()
        if len(members) > 1
    )
    assert collect_sorted(strong_components(create_links_df(spark, edges))) == expected


def test_weighted_shortest_paths_prefer_lower_weight_over_fewer_hops(spark):
    edges = create_df(
        spark,
        [(0, 5, 9), (0, 2, 2), *((i, i + 1, 1) for i in range(5))],
        "src int, dst int, length int",
    )
    assert collect_sorted(reachable_pairs(edges, "length")) == [
        (a, b, b - a) for a, b in itertools.combinations(range(6), 2)
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_descendant_index_with_chains_on_cycles_and_between_hubs(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    new_ids = itertools.count(100)
    cycle = {(50, 51), (51, 50)}
    cycle_with_tail = {(60, 61), (61, 62), (62, 61)}
    diamond = {(70, 71), (70, 72), (71, 72), (72, 73)}
    edges = set()
    for src, dst in sorted(
        random_links(25, 45, seed=5) | cycle | cycle_with_tail | diamond
    ):
        edges.update(
            itertools.pairwise(
                [src, *itertools.islice(new_ids, rng.choice((0, 1, 2, 5))), dst]
            )
        )
    vertices = range(next(new_ids))
    items = {
        (rng.choice(vertices), rng.choice("ab"), rng.randrange(30)) for _ in range(300)
    }

    index = DescendantIndex(spark.range(len(vertices)), create_links_df(spark, edges))
    reachable = {
        vertex: bfs_distances(vertex, build_adjacency(edges)) for vertex in vertices
    }
    assert collect_sorted(index.shapes()) == [
        (root, len(hops), max(hops.values())) for root, hops in reachable.items()
    ]
    rollup = {
        (root, kind, item)
        for root in vertices
        for member, kind, item in items
        if member in reachable[root]
    }
    counts = index.count_items(
        create_df(spark, items, "member bigint, kind string, item int")
    ).filter("items != 0")
    assert {(root, kind): count for root, kind, count in counts.collect()} == Counter(
        row[:2] for row in rollup
    )


def test_reachable_pairs_returns_shortest_distances(spark):
    edges = random_links(25, 45, seed=3) | {(i, i + 1) for i in range(100, 120)}
    adjacency = build_adjacency(edges)
    expected = sorted(
        (src, dst, hops)
        for src in adjacency
        for dst, hops in bfs_distances(src, adjacency).items()
        if hops
    )
    assert collect_sorted(reachable_pairs(create_links_df(spark, edges))) == expected


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_two_hop_distances_with_hubs_at_either_end(request, session):
    spark = request.getfixturevalue(session)
    edges = symmetrize(random_links(90, 110, seed=8))
    sources = random_links(90, 400, seed=9)
    targets = random_links(90, 150, seed=10)
    adjacency = build_adjacency(edges)
    targets_by_key = build_adjacency(targets)
    expected = [
        (key, src, min(distances))
        for key, src in sorted(sources)
        if (
            distances := [
                hops
                for dst, hops in bfs_distances(src, adjacency, 2).items()
                if dst in targets_by_key.get(key, ())
            ]
        )
    ]
    assert (
        collect_sorted(
            within_two_hops(
                *(create_links_df(spark, pairs) for pairs in (sources, targets, edges))
            )
        )
        == expected
    )


def test_communities_recover_cliques_on_a_ring(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    clique_edges = [
        pair for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges = symmetrize(
        [*clique_edges, *((clique[-1], (clique[-1] + 1) % 48) for clique in cliques)]
    )
    actual = assign_group_ids(find_communities(create_links_df(spark, edges)))
    assert collect_sorted(actual) == [
        (vertex, clique[0], 6) for clique in cliques for vertex in clique
    ]


def test_each_large_clique_converges_to_one_community(spark):
    edges = [
        pair
        for start in range(0, 1200, 120)
        for pair in itertools.permutations(range(start, start + 120), 2)
    ]
    actual = assign_group_ids(find_communities(create_links_df(spark, edges)))
    assert collect_sorted(actual) == [
        (vertex, vertex - vertex % 120, 120) for vertex in range(1200)
    ]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_node_pagerank(spark, data_dir):
    ids = [node_id for (node_id,) in select("id FROM entities ORDER BY id", data_dir)]
    edges = select("DISTINCT source, target FROM graph_edges", data_dir)
    out_degrees = Counter(source for source, _ in edges)
    actual = collect_sorted(structure.node_pagerank(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (node_id, out_degrees[node_id]) for node_id in ids
    ]
    assert [row[2] for row in actual] == pytest.approx(
        brute_force.personalized_pagerank(ids, edges, ids, 0.85), rel=1e-7
    )


def test_gene_cores(spark, data_dir):
    edges = select("* FROM interactions", data_dir)
    degrees = Counter(src for src, _ in edges)
    cores = brute_force.core_numbers(edges)
    expected = sorted(
        (gene, degrees[gene], cores.get(gene, 0))
        for (gene,) in select("* FROM genes", data_dir)
    )
    assert collect_sorted(genes.gene_cores(spark, data_dir)) == expected


def test_gene_communities_are_connected_modular_and_deterministic(
    spark, scattered_spark, medium_dir
):
    edges = set(select("* FROM interactions", medium_dir))
    actual = collect_sorted(genes.gene_communities(spark, medium_dir))
    communities = {gene: label for gene, _, label in actual}
    assert {gene: degree for gene, degree, _ in actual} == Counter(
        src for src, _ in edges
    )
    assert brute_force.modularity(edges, communities) > 0.65
    internal_adjacency = build_adjacency(
        edge for edge in edges if communities[edge[0]] == communities[edge[1]]
    )
    for label, members in build_adjacency(
        (label, gene) for gene, label in communities.items()
    ).items():
        assert (
            label == min(members)
            and bfs_distances(label, internal_adjacency).keys() == members
        )
    assert collect_sorted(genes.gene_communities(scattered_spark, medium_dir)) == actual


def test_gene_betweenness_estimates_approximate_exact_values(spark, data_dir):
    exact = brute_force.betweenness(select("* FROM interactions", data_dir))
    rows = genes.approx_gene_betweenness(spark, data_dir).collect()
    assert {row.gene_id for row in rows} == exact.keys()
    assert (
        correlation(
            [row.betweenness for row in rows], [exact[row.gene_id] for row in rows]
        )
        > 0.9
    )
    assert sum(row.betweenness for row in rows) == pytest.approx(
        sum(exact.values()), rel=0.1
    )


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_disease_gene_propagation_is_within_tolerance(spark, data_dir):
    edges = select("* FROM interactions", data_dir)
    vertices = sorted(build_adjacency(edges))
    exact = {}
    for disease, seeds in build_adjacency(
        select("* FROM genes_of_diseases", data_dir)
    ).items():
        if sources := seeds.intersection(vertices):
            scores = zip(
                vertices,
                brute_force.personalized_pagerank(vertices, edges, sources, follow=0.5),
            )
            exact.update(
                {
                    (disease, gene): score
                    for gene, score in scores
                    if score >= 0.015 and gene not in seeds
                }
            )

    actual = {
        row[:2]: row[2]
        for row in collect_sorted(diseases.disease_gene_propagation(spark, data_dir))
    }
    assert (
        {pair for pair, score in exact.items() if score >= 0.02}
        <= actual.keys()
        <= exact.keys()
    )
    assert all(-1e-12 <= exact[pair] - score < 0.005 for pair, score in actual.items())
