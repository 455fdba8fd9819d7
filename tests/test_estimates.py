"""Test sketch-based estimates against exact values."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import bfs_distances, build_adjacency, symmetrize
from tests.building import create_df, numbered, collect_sorted
from tests.comparing import select
from theragraph.plans import estimates
from theragraph.sources.store import Store
from theragraph.sources.tables import SCHEMAS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_graph_growth(spark, data_dir):
    exact = select(
        """l.load_no, metaedge, count(*),
        count(DISTINCT (source, target)), count(DISTINCT source), count(DISTINCT target)
        FROM (SELECT DISTINCT load_no FROM edge_rows) l JOIN edge_rows e ON e.load_no <= l.load_no
        SEMI JOIN edge_types USING (metaedge) WHERE source || target IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    actual = collect_sorted(estimates.approx_graph_growth(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(actual, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.04)


def test_running_totals_carry_over_loads_without_valid_rows_and_are_idempotent(
    spark, tmp_path
):
    edge_types = create_df(spark, [("GiG",), ("CtD",)], "metaedge string")
    edges = create_df(
        spark,
        numbered([(1, "", "GiG", "b", None), (2, "a", "odd", "b", None)]),
        SCHEMAS["edge_updates"],
    )
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        estimates.summarize_loads(store, edges, edge_types)
    assert collect_sorted(estimates.estimate_running_totals(store)) == [
        (1, "GiG", 1, 1, 1, 1),
        (2, "GiG", 1, 1, 1, 1),
    ]


def test_degree_quantiles(spark, data_dir):
    degrees = defaultdict(Counter)
    query = "DISTINCT source, metaedge, target FROM raw_edges WHERE source || target IS NOT NULL AND metaedge <> ''"
    for source, code, target in select(query, data_dir):
        degrees[code, "out"][source] += 1
        degrees[code, "in"][target] += 1
    rows = estimates.approx_degree_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(degrees)
    for row in rows:
        values = np.array(list(degrees[row[:2]].values()))
        assert (row.node_count, row.max_degree) == (len(values), values.max())
        for quantile, degree in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert degree in values
            assert (
                (values < degree).mean() - 0.001
                <= quantile
                <= (values <= degree).mean() + 0.001
            )


def test_candidate_pool(spark, data_dir):
    pools = build_adjacency(
        select("disease_id, compound_id FROM regulation_paths WHERE opposing", data_dir)
    )
    exact = {
        disease: len(pools.get(disease, ()))
        for (disease,) in select("* FROM diseases", data_dir)
    }
    assert dict(
        collect_sorted(estimates.approx_candidate_pool(spark, data_dir))
    ) == pytest.approx(exact, rel=0.07)


def test_neighborhood_sizes(spark, data_dir):
    adjacency = build_adjacency(
        symmetrize(select("source, target FROM graph_edges", data_dir))
    )
    rows = collect_sorted(estimates.approx_neighborhood_sizes(spark, data_dir))
    assert [row[:1] for row in rows] == select("id FROM entities ORDER BY id", data_dir)
    n_within_tolerance = 0
    for node, *sizes in rows:
        counts_by_distance = Counter(bfs_distances(node, adjacency, limit=3).values())
        exact = [
            sum(counts_by_distance[hops] for hops in range(max_hops + 1))
            for max_hops in (1, 2, 3)
        ]
        assert sizes[0] == exact[0] and sizes == sorted(sizes)
        assert exact[0] > 1 or sizes == [1, 1, 1]
        n_within_tolerance += sizes == pytest.approx(exact, rel=0.15)
    assert n_within_tolerance >= 0.98 * len(rows)
