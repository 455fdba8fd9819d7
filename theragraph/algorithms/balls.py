"""Approximate k-hop neighbourhood sizes using HyperLogLog sketches."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, xxhash64

from theragraph.algorithms.network import number_links, number_vertices
from theragraph.algorithms.tiles import VALUES, Columns, Tiles, map_columns
from theragraph.sources.workspace import materialize


def estimate_neighbourhood_sizes(
    ids: DataFrame, links: DataFrame, max_hops: int, precision: int
) -> DataFrame:
    """Return `(id, within_1, ..., within_<max_hops>)` for the undirected subgraph induced by the distinct `ids`.

    The one-hop count is exact. The others are estimated from sketches with 2^precision registers and never decrease
    with the hop count. Each iteration merges a vertex's sketch with its neighbours' (Boldi, Rosa and Vigna, 2011).
    """
    vertices, vertex_count = number_vertices(ids.toDF("id"))
    dtype = np.dtype((np.uint8, (1 << precision,)))
    tiles = Tiles.of(number_links(links, vertices), vertex_count, dtype.itemsize)

    def init_sketches(vertex: np.ndarray, hashed: np.ndarray) -> Columns:
        registers = np.zeros(len(vertex), dtype)
        high_bits = hashed.view(np.uint64) >> precision
        registers[np.arange(len(vertex)), hashed % dtype.itemsize] = np.bitwise_count(
            high_bits ^ (high_bits - 1)
        )
        return {"vertex": vertex, "value": registers}

    def merge_sketches(
        vertex: np.ndarray, own: np.ndarray, gathered: np.ndarray
    ) -> Columns:
        registers = np.maximum(own, gathered)
        return {"vertex": vertex, "value": registers, "size": _estimate(registers)}

    sketches = map_columns(
        vertices.select("vertex", xxhash64("id").alias("hashed")), init_sketches
    )
    degrees = vertices.join(materialize(tiles.degrees(vertices)), "vertex", "left")
    sizes = degrees.selectExpr("vertex", "id", "1 + coalesce(degree, 0) as within_1")
    for hops in range(1, max_hops + 1):
        state_schema = VALUES if hops < max_hops else "vertex bigint"
        sketches = materialize(
            tiles.gather(
                sketches,
                sketches,
                dtype,
                np.maximum,
                merge_sketches,
                f"{state_schema}, size bigint",
            )
        )
        if hops > 1:
            size_col = greatest(f"within_{hops - 1}", "size").alias(f"within_{hops}")
            sizes = sizes.join(sketches, "vertex").select(*sizes.columns, size_col)
    return sizes.drop("vertex")


def _estimate(registers: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each row's sketch, using linear counting for small sets (Flajolet et al., 2007)."""
    register_count = registers.shape[1]
    weights = (0.5 ** np.arange(65)).astype(np.float32)
    raw_estimate = (
        0.7213
        / (1 + 1.079 / register_count)
        * register_count**2
        / weights[registers].sum(axis=1)
    )
    zero_count = (registers == 0).sum(axis=1)
    linear_estimate = register_count * np.log(
        register_count / np.maximum(zero_count, 1)
    )
    return (
        np.where(
            (zero_count > 0) & (raw_estimate <= 2.5 * register_count),
            linear_estimate,
            raw_estimate,
        )
        .round()
        .astype(np.int64)
    )
