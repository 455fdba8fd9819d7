"""Tests for block-partitioned message passing of vector values, checked against dense matrices."""

import numpy as np
import pytest

from tests.brute_force import random_links, build_adjacency
from tests.building import create_links_df
from theragraph.algorithms.balls import estimate_neighbourhood_sizes


def test_estimates_neighbourhood_sizes_for_star_graph_with_attached_path(spark):
    links = [(0, leaf) for leaf in range(1, 5000)] + [
        (5000, 1),
        (5000, 5001),
        (1, 0),
        (5002, 5002),
        (5002, 9999),
    ]
    sizes = {
        row[0]: row[1:]
        for row in estimate_neighbourhood_sizes(
            spark.range(5003), create_links_df(spark, links), 3, 9
        ).collect()
    }
    approx_total = pytest.approx(5000, rel=0.15)
    assert (
        len(sizes) == 5003
        and sizes[0] == (5000, approx_total, approx_total)
        and sizes[2] == (2, approx_total, approx_total)
    )
    assert [sizes[vertex] for vertex in (5000, 5001, 5002)] == [
        (3, 4, approx_total),
        (2, 3, 4),
        (1, 1, 1),
    ]
