"""Test shortest paths between compound-disease pairs against a reference breadth-first search."""

import itertools

import pytest

from tests.brute_force import bfs_distances, random_links, build_adjacency
from tests.building import create_df, create_graph, collect_sorted
from theragraph.plans import curation
from theragraph.sources.tables import read_table


def test_shortest_paths_exclude_treatment_dangling_and_untyped_edges(spark):
    nodes = [(name, name, None) for name in ("c", "d", "g", "a", "treated", "alone")]
    valid = [
        ("c", "CuG", "g"),
        ("c", "CbG", "g"),
        ("a", "unlisted", "g"),
        ("d", "DlA", "a"),
        ("g", "GiG", "g"),
    ]
    excluded = [
        ("c", "CtD", "d"),
        ("c", "CpD", "treated"),
        ("c", "", "d"),
        ("c", None, "d"),
    ]
    dangling = [("c", "CbG", "unknown"), ("d", "DaG", "unknown")]
    pairs = [
        ("c", "d"),
        ("c", "d"),
        ("c", "treated"),
        ("alone", "alone"),
        ("unknown", "unknown"),
        ("c", None),
    ]
    pairs_df = create_df(spark, pairs, "compound_id string, disease_id string")
    assert collect_sorted(
        curation.find_shortest_pair_paths(
            create_graph(spark, valid + excluded + dangling, nodes), pairs_df
        )
    ) == [
        ("alone", "alone", 0, ["alone"], []),
        ("c", "d", 3, ["c", "g", "a", "d"], ["CbG", "unlisted", "DlA"]),
        ("c", "treated", None, None, None),
        ("unknown", "unknown", None, None, None),
    ]


def test_shortest_paths_for_reviewed_pairs_on_sample_data(spark, small_dir):
    ids = {row.id for row in read_table(spark, small_dir, "raw_nodes").collect()} - {
        None
    }
    edges = {
        (src, row.metaedge, dst)
        for row in read_table(spark, small_dir, "raw_edges").collect()
        if row.metaedge not in (None, "", "CtD", "CpD")
        and {row.source, row.target} <= ids
        for src, dst in ((row.source, row.target), (row.target, row.source))
    }
    adjacency = build_adjacency((src, dst) for src, _, dst in edges)
    reviews = (
        read_table(spark, small_dir, "pair_reviews")
        .select("compound_id", "disease_id")
        .dropna()
    )
    pairs = sorted(set(map(tuple, reviews.collect())))
    distances = {
        disease: bfs_distances(disease, adjacency)
        for disease in {disease for _, disease in pairs} & ids
    }

    actual = collect_sorted(curation.shortest_connections(spark, small_dir))
    assert [row[:3] for row in actual] == [
        (source, target, distances.get(target, {}).get(source))
        for source, target in pairs
    ]
    for compound, disease, length, path, codes in (
        row for row in actual if row[2] is not None
    ):
        assert (path[0], path[-1], len(codes)) == (compound, disease, length)
        assert set(zip(path[:-1], codes, path[1:], strict=True)) <= edges
