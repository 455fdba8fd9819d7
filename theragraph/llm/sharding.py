"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of co-located rows are processed in descending size order, and a min-heap assigns each to the least loaded shard.
A single heap does not scale to a large corpus, so groups are hash-partitioned into lanes of bounded size, each with its
own heap. The few groups too large to balance within a lane are scheduled first, recursively, and each lane starts with
an equal fraction of the resulting shard loads. With a single lane this is exactly the classic algorithm.
"""

import heapq
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from theragraph.llm.rows import ROW_KEY, fetch_rows, row_key
from theragraph.operators.joins import lookup
from theragraph.operators.ranking import number_rows
from theragraph.sources.workspace import materialize

DEFAULT_NUM_SHARDS = 40
# Storage overhead per record in bytes, excluding the text.
RECORD_OVERHEAD = 16
# Target number of groups per shard in each lane.
LANE_DEPTH = 256

# A group is large if it exceeds 1 / _HEADROOM of the mean load per shard and lane.
_HEADROOM = 4


def record_size(text: Column | str = "text") -> Column:
    """Return a document's stored size in bytes. A null text is treated as empty."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_groups_to_shards(
    groups: DataFrame, n_shards: int, lane_depth: int = LANE_DEPTH
) -> DataFrame:
    """Add a zero-based `shard` column to a materialized table of distinct `(group_id, size)` rows."""
    if n_shards < 1 or lane_depth < 2 * _HEADROOM:
        raise ValueError(
            f"there must be a shard, and lanes must be at least {2 * _HEADROOM} deep"
        )
    n_groups, total_size = groups.agg(count("*"), F.sum("size")).first()
    n_lanes = math.ceil(n_groups / (n_shards * lane_depth))
    if n_lanes <= 1:
        return _run_shard_assignment(groups, [0] * n_shards, 1)
    is_large = col("size") > total_size / (n_shards * n_lanes * _HEADROOM)
    large_groups = materialize(
        assign_groups_to_shards(groups.filter(is_large), n_shards, lane_depth)
    )
    loads = dict(large_groups.groupBy("shard").agg(F.sum("size")).collect())
    lane_loads = [loads.get(shard, 0) / n_lanes for shard in range(n_shards)]
    return large_groups.unionByName(
        _run_shard_assignment(groups.filter(~is_large), lane_loads, n_lanes)
    )


def plan_shards(
    df: DataFrame,
    item: Column,
    group_key: Column,
    size: Column,
    n_shards: int = DEFAULT_NUM_SHARDS,
    lane_depth: int = LANE_DEPTH,
) -> DataFrame:
    """Return `(item, size, shard, slot)` for each row, where `item` is any sortable row identifier.

    Rows with the same `group_key`, including null, get adjacent slots in one shard. Slots are contiguous from 0 within
    each shard, and duplicate rows each get their own slot. A null or negative size counts as 0. A group larger than the
    mean load gets a dedicated shard, and the rest are balanced across the other shards. Empty input returns an empty
    result.
    """
    # A hash collision is harmless: it only co-locates two groups.
    projected = df.select(
        item, xxhash64(group_key), greatest(size.cast("long"), lit(0))
    )
    items = materialize(projected.toDF("item", "group_id", "size"))
    groups = materialize(items.groupBy("group_id").agg(F.sum("size").alias("size")))
    assigned = lookup(
        items,
        materialize(assign_groups_to_shards(groups, n_shards, lane_depth).drop("size")),
        "group_id",
    )
    numbered = number_rows(assigned, ["shard"], ["group_id", "item"], "place")
    return numbered.selectExpr("item", "size", "shard", "place - 1 as slot")


def shard_documents(docs: DataFrame, n_shards: int = DEFAULT_NUM_SHARDS) -> DataFrame:
    """Add or replace the `shard` and `slot` columns, co-locating identical texts.

    Sizes come from `record_size`; see `plan_shards` for how nulls, duplicates and oversized groups are handled.
    """
    plan = plan_shards(docs, row_key(docs), col("text"), record_size(), n_shards)
    return fetch_rows(
        docs, materialize(plan.selectExpr(f"item as {ROW_KEY}", "shard", "slot"))
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet files to a new directory, partitioned by `shard` and sorted by `slot`."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _run_shard_assignment(
    groups: DataFrame, loads: list[float], n_lanes: int
) -> DataFrame:
    def schedule_lane(lane_key: tuple, table: pa.Table) -> pa.Table:
        # Rotate the tie-breaking order per lane so that leftover load does not accumulate on the same shards.
        offset = lane_key[0].as_py() * len(loads) // n_lanes
        heap = sorted(
            (load, (shard - offset) % len(loads), shard)
            for shard, load in enumerate(loads)
        )
        table = table.select(["group_id", "size"]).sort_by(
            [("size", "descending"), ("group_id", "ascending")]
        )
        assignments = []
        for size in table["size"].to_pylist():
            load, tiebreaker, shard = heap[0]
            heapq.heapreplace(heap, (load + size, tiebreaker, shard))
            assignments.append(shard)
        return table.append_column("shard", pa.array(assignments, pa.int32()))

    bucketed = groups.withColumn("lane", pmod(xxhash64("group_id"), lit(n_lanes)))
    return bucketed.groupBy("lane").applyInArrow(
        schedule_lane, "group_id long, size long, shard int"
    )
