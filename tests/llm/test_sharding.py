"""Test shard assignment against the sequential greedy algorithm, and load balance when it runs in parallel."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up import edge_case_documents, table, with_conflicting_columns
from theragraph.llm.queries import shard_manifest
from theragraph.llm.sharding import (
    assign_groups_to_shards,
    shard_documents,
    write_shards,
)

GROUP = "group_id long, size long"


def reference_shard_assignment(sizes: list[int], num_shards: int) -> dict[int, int]:
    loads, assignments = [0] * num_shards, {}
    for group in sorted(range(len(sizes)), key=lambda group: -sizes[group]):
        assignments[group] = loads.index(min(loads))
        loads[assignments[group]] += sizes[group]
    return assignments


def shard_loads(assignments: dict[int, int], sizes: list[int]) -> list[int]:
    loads = Counter()
    for group, shard in assignments.items():
        loads[shard] += sizes[group]
    return sorted(loads.values())


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_single_partition_matches_sequential_assignment(spark):
    sizes = random.Random(1).choices(range(1, 40), k=300)
    assignments = assign_groups_to_shards(
        table(spark, list(enumerate(sizes)), GROUP), 7
    )
    assert {
        row.group_id: row.shard for row in assignments.collect()
    } == reference_shard_assignment(sizes, 7)


def test_parallel_assignment_approximates_sequential_loads_under_skew(spark):
    rng = random.Random(2)
    sizes = [int(20 * rng.paretovariate(1.1)) for _ in range(20_000)]
    sizes.append(sum(sizes) // 2)
    assignments = assign_groups_to_shards(
        table(spark, list(enumerate(sizes)), GROUP), 8, lane_depth=32
    ).collect()
    assert sorted(row.group_id for row in assignments) == list(range(len(sizes)))
    loads = shard_loads({row.group_id: row.shard for row in assignments}, sizes)
    assert loads == pytest.approx(
        shard_loads(reference_shard_assignment(sizes, 8), sizes), rel=0.005
    )


def test_remainders_of_equal_sized_groups_are_spread_across_shards(spark):
    assignments = assign_groups_to_shards(
        table(spark, [(i, 1) for i in range(6000)], GROUP), 10, lane_depth=8
    )
    counts = [row["count"] for row in assignments.groupBy("shard").count().collect()]
    assert max(counts) - min(counts) <= 20


def test_preserves_columns_of_edge_case_rows(strained_spark, tmp_path):
    docs = with_conflicting_columns(
        table(strained_spark, edge_case_documents() + [(7, "same", "aa", "s0")] * 9)
    )
    sharded = shard_documents(docs, 4)
    assert sharded.columns == docs.columns
    write_shards(sharded, str(tmp_path / "shards"))
    rows = strained_spark.read.parquet(str(tmp_path / "shards")).collect()
    expected_df = docs.drop("shard", "slot")
    actual = Counter(str([row[name] for name in expected_df.columns]) for row in rows)
    assert actual == Counter(str(list(row)) for row in expected_df.collect())
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert_contiguous_slots(rows)


def test_shard_manifest_on_sample_data(spark, medium_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    }
    rows = shard_manifest(spark, medium_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text) + 16, zlib.crc32(text)) for i, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = shard_loads(
        {i: row.shard for i, row in enumerate(rows)}, [row.size for row in rows]
    )
    assert len(loads) == 40 and loads[-1] < 1.01 * loads[0]
    assert_contiguous_slots(rows)


def test_empty_input(spark):
    assert shard_documents(table(spark, [])).count() == 0
