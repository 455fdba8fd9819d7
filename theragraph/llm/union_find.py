"""Connected components over 64-bit vertex ids, using partition-local union-find and graph contraction.

Each task runs union-find on a bounded batch of edges. Each vertex then merges into the root with the lowest random
priority among those assigned to it by any batch. This contracts at least as fast as merging into the first neighbor in
that order, so the number of iterations is logarithmic even for long chains (Boegeholz, Brand and Todor, 2020).
A vertex's full adjacency list is never collected.
"""

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from theragraph.algorithms.contraction import resolve_leaders, relabel
from theragraph.llm.batches import mix64
from theragraph.operators.dedup import to_undirected
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_with_count,
)

LINKS_PER_TASK = 500_000


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `(vertex, leader)` for each endpoint of the `(src, dst)` edges. `leader` is its component's root."""
    workspace = IterationWorkspace(edges.sparkSession)
    merges = []
    with workspace.next():
        edges, n_edges = materialize_with_count(to_undirected(edges))
    while n_edges:
        n_tasks = math.ceil(n_edges / links_per_task)
        find_roots = functools.partial(
            _find_local_roots, seed=len(merges), limit=links_per_task
        )
        roots = edges.coalesce(n_tasks).mapInArrow(
            find_roots, "vertex long, root long, draw long"
        )
        leaders = roots.groupBy("vertex").agg(min_by("root", "draw").alias("leader"))
        merges.append(materialize(leaders.coalesce(n_tasks)))
        with workspace.next():
            edges, n_edges = materialize_with_count(
                to_undirected(relabel(edges, merges[-1])).coalesce(n_tasks)
            )
    return resolve_leaders(merges) if merges else edges.toDF("vertex", "leader")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets containing `left[i]` and `right[i]` for all i. `roots` maps each element to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in (batches := iter(batches)):
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < limit
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("src", "dst") for batch in buffer]
        )
        hashes = mix64(endpoints.view(np.uint64) + seed).view(np.int64)
        priorities, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        vertices = endpoints[first_indices]
        roots = union_sets(np.arange(len(priorities)), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {"vertex": vertices, "root": vertices[roots], "draw": priorities[roots]}
        )
