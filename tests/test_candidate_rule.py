"""Test the candidate rule on random graphs against a reference implementation using Python sets."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import create_graph, collect_sorted
from theragraph.plans.candidates import (
    RULE_RELATIONS,
    candidate_pairs,
    shortlist_candidates,
)
from theragraph.vocabulary import PAIR

POSSIBLE_EDGES = [
    (f"{relation.source_kind}::{source}", code, f"{relation.target_kind}::{target}")
    for relation in RULE_RELATIONS
    for code, source, target in itertools.product(relation.codes, range(4), range(4))
]


def reference_candidates(edges: list[tuple]) -> list[tuple]:
    def get_pairs(*codes: str) -> set[tuple]:
        return {(source, target) for source, code, target in edges if code in codes}

    return sorted(
        {
            (disease, compound)
            for anatomy_code, compound_code in (("AuG", "CdG"), ("AdG", "CuG"))
            for (disease, anatomy), (compound, gene) in itertools.product(
                get_pairs("DlA"), get_pairs(compound_code)
            )
            if (anatomy, gene) in get_pairs(anatomy_code)
            and (compound, disease) not in get_pairs("CtD", "CpD")
        }
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(chance=st.randoms(use_true_random=True), size=st.integers(25, 70))
def test_candidate_queries_match_reference_with_duplicate_edges(spark, chance, size):
    edges = chance.choices(POSSIBLE_EDGES, k=size)
    graph = create_graph(spark, edges + edges)
    expected = reference_candidates(edges)
    assert collect_sorted(candidate_pairs(graph)) == expected
    assert collect_sorted(candidate_pairs(graph, ["Disease::1"])) == [
        pair for pair in expected if pair[0] == "Disease::1"
    ]
    assert collect_sorted(shortlist_candidates(graph).select(*PAIR)) == expected
