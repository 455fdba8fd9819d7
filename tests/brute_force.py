"""Brute-force reference implementations for inputs that fit in memory."""

import itertools
import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def random_links(num_vertices: int, num_edges: int, seed: int) -> set[tuple[int, int]]:
    """Generate random directed edges, allowing self-loops. A third of the sampled edges point to vertex 0."""
    rng = random.Random(seed)
    return {
        (rng.randrange(num_vertices), rng.randrange(num_vertices) if i % 3 else 0)
        for i in range(num_edges)
    }


def symmetrize(edges: Iterable[tuple]) -> set[tuple]:
    return {pair for a, b in edges if a != b for pair in ((a, b), (b, a))}


def build_adjacency(edges: Iterable[tuple]) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return dict(adjacency)


def bfs_distances(
    source, adjacency: Mapping[object, set], limit: float = math.inf
) -> dict:
    """Return the hop count from `source` to each vertex within `limit` hops, ordered by increasing distance."""
    distances, frontier, hops = {source: 0}, {source}, 0
    while frontier and hops < limit:
        hops += 1
        frontier = (
            set().union(*(adjacency.get(vertex, ()) for vertex in frontier))
            - distances.keys()
        )
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def core_numbers(edges: Iterable[tuple]) -> dict:
    remaining = build_adjacency(edges)
    cores = {}
    core = 0
    while remaining:
        min_degree_vertex = min(remaining, key=lambda vertex: len(remaining[vertex]))
        core = cores[min_degree_vertex] = max(core, len(remaining[min_degree_vertex]))
        for neighbor in remaining.pop(min_degree_vertex):
            remaining[neighbor].remove(min_degree_vertex)
    return cores


def betweenness(edges: Iterable[tuple]) -> dict:
    adjacency = build_adjacency(edges)
    distances = {src: bfs_distances(src, adjacency) for src in adjacency}
    path_counts = {src: {src: 1} for src in adjacency}
    for src, dist in distances.items():
        for vertex in list(dist)[1:]:
            path_counts[src][vertex] = sum(
                path_counts[src][prev]
                for prev in adjacency[vertex]
                if dist[prev] == dist[vertex] - 1
            )
    centrality = dict.fromkeys(adjacency, 0.0)
    for a, b in itertools.combinations(adjacency, 2):
        for via in distances[a].keys() & distances[b].keys() - {a, b}:
            if distances[a][via] + distances[b][via] == distances[a][b]:
                centrality[via] += (
                    path_counts[a][via] * path_counts[b][via] / path_counts[a][b]
                )
    return centrality


def personalized_pagerank(
    vertices: Sequence, edges: Iterable[tuple], seeds: Iterable, follow: float
) -> np.ndarray:
    """Compute personalized PageRank by power iteration, with damping factor `follow` and teleportation to `seeds`."""
    vertex_index = {vertex: i for i, vertex in enumerate(vertices)}
    src, dst = np.array([(vertex_index[a], vertex_index[b]) for a, b in edges]).T
    transition_probs = follow / np.bincount(src)[src]
    teleport = np.bincount(
        [vertex_index[seed] for seed in seeds], minlength=len(vertex_index)
    )
    ranks = teleport = teleport / teleport.sum()
    for _ in range(math.ceil(math.log(1e-14, follow))):
        contributions = np.bincount(
            dst, transition_probs * ranks[src], minlength=len(vertex_index)
        )
        ranks = contributions + (1 - contributions.sum()) * teleport
    return ranks


def modularity(edges: set[tuple], community: Mapping) -> float:
    num_internal_edges = sum(community[a] == community[b] for a, b in edges)
    volumes = Counter(community[a] for a, _ in edges)
    return num_internal_edges / len(edges) - sum(
        (volume / len(edges)) ** 2 for volume in volumes.values()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def roc_auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)
