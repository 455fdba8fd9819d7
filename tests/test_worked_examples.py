"""Query tests with hand-computed expected results, covering ties, nulls and boundary values."""

from datetime import UTC, datetime

import pytest

from tests.building import numbered, collect_sorted, write_tables
from theragraph.catalog import all_queries

FIXED_TIMESTAMP = datetime(2025, 4, 1, tzinfo=UTC)
KINDS = {
    "a": "Anatomy",
    "c": "Compound",
    "d": "Disease",
    "g": "Gene",
    "s": "Side Effect",
}


def parse_edges(edge_spec: str) -> list[tuple]:
    """Parse a compact edge spec into tuples, e.g. `c1,c2 CbG g1; d1 DaG g1` expands to three edges."""
    groups = (group.split() for group in edge_spec.split(";"))
    return [
        (src, code, dst)
        for sources, code, targets in groups
        for src in sources.split(",")
        for dst in targets.split(",")
    ]


def build_graph_tables(edge_spec: str) -> dict[str, list[tuple]]:
    """Build the raw node and edge tables, inferring each node's kind from the first letter of its ID."""
    edges = parse_edges(edge_spec)
    node_ids = sorted(
        {endpoint for source, _, target in edges for endpoint in (source, target)}
    )
    return {
        "raw_nodes": numbered(
            (node_id, node_id, KINDS[node_id[0]]) for node_id in node_ids
        ),
        "raw_edges": numbered(edges),
    }


@pytest.fixture
def result(spark, tmp_path):
    return lambda query_name, tables: collect_sorted(
        all_queries()[query_name](spark, write_tables(tmp_path, tables))
    )


def test_signature_reversal(result):
    # g5 is both up- and downregulated and is excluded from the signature, so c3 overlaps on only one gene.
    edges = "d1 DuG g1,g2,g3,g5; d1 DdG g4,g5; c1 CdG g1,g2,g6,g7; c2 CuG g1,g2,g3,g4; c3 CdG g1,g5; c2 CpD d1"
    expected = [("d1", "c1", 2, 0, 0.5, False), ("d1", "c2", 1, 3, -0.5, True)]
    assert result("signature_reversal", build_graph_tables(edges)) == expected


def test_weighted_target_paths(result):
    rows = result(
        "weighted_target_paths",
        build_graph_tables("c1 CbG g1,g1,g2; c2 CbG g1; d1 DaG g1,g2,g3; d2 DuG g1"),
    )
    assert [row[:3] for row in rows] == [("c1", "d1", 2), ("c2", "d1", 1)]
    assert [row[3] for row in rows] == pytest.approx([12**-0.4 + 6**-0.4, 6**-0.4])


def test_greedy_drug_combinations(result):
    # c1 and c2 tie in the first round. Then c3 covers more new genes than c2, and c2 wins the tie-break with c4.
    edges = "d1 DuG g1,g2,g3,g4,g5,g6,g7; c1 CdG g1,g2,g3; c2 CdG g2,g3,g4; c3 CdG g5,g6; c4 CdG g7; c0 CuG g7"
    expected = [("d1", 1, "c1", 3, 3), ("d1", 2, "c3", 2, 5), ("d1", 3, "c2", 1, 6)]
    assert result("greedy_drug_combinations", build_graph_tables(edges)) == expected


def test_similar_disease_drugs(result):
    # Gene overlap with d1: 3 of 30 for d2, 3 of 31 for d3, and only 2 for d4.
    d2_extra_genes, d3_extra_genes = (
        ",".join(f"g{d}x{i}" for i in range(count)) for d, count in ((2, 27), (3, 28))
    )
    gene_edges = f"d1,d2,d3 DaG g1,g2,g3; d2 DuG {d2_extra_genes}; d3 DdG {d3_extra_genes}; d4 DaG g1,g2"
    edges = f"{gene_edges}; c1 CtD d1,d2; c2 CpD d2; c3 CtD d3; c4 CtD d4"
    assert result("similar_disease_drugs", build_graph_tables(edges)) == [
        ("d1", "c2", 1, 0.1)
    ]


def test_side_effect_targets(result):
    # c6 has no side effects, so it is excluded from the population of five. s2 co-occurs with g1 only twice.
    edges = "c1,c2,c3,c4,c6 CbG g1; c5 CbG g2; c1,c2,c3 CcSE s1; c3,c4,c5 CcSE s2"
    assert result("side_effect_targets", build_graph_tables(edges)) == [
        ("g1", "s1", 3, 4, 3, 1.25)
    ]


def test_fragile_candidates(result):
    edges = "d1 DlA a1; a1 AuG g1,g2; a1 AdG g1; c1,c2,c4 CdG g1; c2,c3 CdG g2; c3 CuG g2; c4 CtD d1"
    assert result("fragile_candidates", build_graph_tables(edges)) == [
        ("d1", "c1"),
        ("d1", "c3"),
    ]


def test_review_consensus(result):
    reviews = [("c1", 1), ("c1", 0), ("c1", None), ("c2", None), ("c3", 1), (None, 1)]
    tables = build_graph_tables(
        "d1 DlA a1; a1 AuG g1; c1,c2 CdG g1; c3 CuG g1; c2 CtD d1"
    )
    tables["pair_reviews"] = numbered(
        (compound, "d1", FIXED_TIMESTAMP, verdict) for compound, verdict in reviews
    )
    assert result("review_consensus", tables) == [
        ("d1", "c1", 1, 1, 1, 0, True, False),
        ("d1", "c2", 0, 0, 1, None, False, True),
        ("d1", "c3", 1, 0, 0, 1, False, False),
    ]


def test_repairable_edges(result):
    tables = build_graph_tables("c1 CtD d1,d2; g1 GiG g1")
    raw_edges = [
        ("c1", "CtD", "d1"),
        (" C1", "ctd", "d1"),
        ("d2", "CtD", "c1"),
        ("c1", "CtD", "g1"),
        ("c1", "CtD", None),
    ]
    tables |= {
        "raw_edges": numbered(raw_edges),
        "edge_types": [("CtD", "Compound", "treats", "Disease")],
    }
    expected = [
        (*raw_edges[1], "c1", "CtD", "d1", False, False),
        (*raw_edges[2], "c1", "CtD", "d2", True, True),
    ]
    assert result("repairable_edges", tables) == expected


def test_rejected_edges(result):
    edges = [
        ("c1", "CtD", "d1"),
        ("x", "", "y"),
        (None, "CtD", "y"),
        ("C1", "CtD", "d1"),
        ("c1", "CtD", None),
    ]
    edges.append(edges[0])
    reasons = [
        None,
        "no_code",
        "both_missing",
        "source_missing",
        "target_missing",
        "duplicate",
    ]
    rows = result(
        "rejected_edges",
        build_graph_tables("c1 CtD d1") | {"raw_edges": numbered(edges)},
    )
    assert rows == [
        (*edge, reason) for edge, reason in zip(numbered(edges), reasons) if reason
    ]


def test_node_name_history(result):
    updates = [(4, "first"), (1, "passing"), (1, "first"), (2, None), (3, None)]
    tables = {
        "raw_nodes": [(0, "x", "first", "Pathway"), (1, None, "no id", "Gene")],
        "node_updates": numbered(
            (load_no, "x", name, "Symptom") for load_no, name in updates
        ),
    }
    expected = [
        ("Other", "x", 0, 2, "first"),
        ("Other", "x", 2, 4, None),
        ("Other", "x", 4, None, "first"),
    ]
    assert result("node_name_history", tables) == expected


def test_dispatch_requests(result):
    expected_by_request = {
        ("candidates", "\xa0d1\n"): ("ok", 2),
        ("candidates", "d2"): ("empty", 0),
        ("profile", "d2"): ("ok", 1),
        ("profile", "c1"): ("empty", 0),
        ("name", "D1"): ("empty", 0),
        ("name", " "): ("blank", None),
        ("Name", None): ("bad_command", None),
        (None, "d1"): ("bad_command", None),
    }
    tables = build_graph_tables(
        "d1 DlA a1,a2; a1,a2 AuG g1; c1,c2,c3 CdG g1; c3 CpD d1,d2"
    )
    tables["lookup_requests"] = 2 * numbered(
        (None, *request, None, FIXED_TIMESTAMP) for request in expected_by_request
    )
    assert result("dispatch_requests", tables) == numbered(expected_by_request.values())


def test_stream_popular_diseases(result):
    # 06:00 falls on a window boundary. Window starts are inclusive and ends are exclusive.
    boundary_time = datetime(2025, 4, 2, 6, tzinfo=UTC)
    payloads = [
        ("profile", f" Disease::{n}", boundary_time) for n in (1, 2, 3, 4, 5, 6, 6)
    ]
    payloads += [
        ("name", "Disease::5", boundary_time),
        ("profile", "Disease::5", None),
        ("profile", "Gene::1", boundary_time),
    ]
    requests = numbered((None, *payload, boundary_time) for payload in payloads)
    rows = result(
        "stream_popular_diseases", {"lookup_requests": [*requests, requests[4]]}
    )
    expected_ranking = [
        (1, "Disease::6", 2),
        *((n + 1, f"Disease::{n}", 1) for n in (1, 2, 3, 4)),
    ]
    actual = [
        ((boundary_time.timestamp() - row[0].timestamp()) / 3600, *row[1:])
        for row in rows
    ]
    assert actual == [
        (hours_before, *entry)
        for hours_before in (18, 12, 6, 0)
        for entry in expected_ranking
    ]


def test_reconcile_stores(result):
    # The edge to g2 arrives one load before its node, and d2 changes kind from Disease to Symptom.
    tables = build_graph_tables("d1 DaG g1; c1 CtD d2")
    tables["edge_updates"] = [(0, 1, "d1", "DuG", "g2", None)]
    tables["node_updates"] = [(0, 2, "g2", None, "Gene"), (1, 2, "d2", None, "Symptom")]
    assert result("reconcile_stores", tables) == [
        ("d1", "DuG", "g2", "profiles"),
        ("d2", "CtD", "c1", "graph"),
    ]


def test_serve_stored_candidates(result):
    tables = build_graph_tables(
        "d1 DlA a1; a1 AuG g1; c1,c2,c3,c4 CdG g1; c4 CtD d1,d2,d3"
    )
    names = {
        "d1": "flu",
        "d2": "flu",
        "d3": None,
        "c1": None,
        "c2": "same",
        "c3": "same",
    }
    tables["raw_nodes"] += [
        (100 + i, node_id, name, KINDS[node_id[0]])
        for i, (node_id, name) in enumerate(names.items())
    ]
    payloads = [
        ("name", "flu "),
        ("name", "flu"),
        ("name", "d1"),
        ("candidates", "d3"),
        ("profile", "d1"),
    ]
    tables["lookup_requests"] = numbered(
        (None, *payload, None, FIXED_TIMESTAMP) for payload in payloads
    )
    assert result("serve_stored_candidates", tables) == [
        ("candidates", "d3", None, []),
        ("name", "d1", "flu", [("c2", "same"), ("c3", "same"), ("c1", None)]),
        ("name", "d2", "flu", []),
    ]
