"""Test atomic publishing of the three stores and the file layout that keeps lookups efficient."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import create_df, create_graph, collect_sorted, write_lines
from theragraph.operators.lookups import collect_keys_if_small
from theragraph.plans.profiles import describe_diseases
from theragraph.plans.releases import Release, publish
from theragraph.sources.candidate_store import CandidateStore
from theragraph.sources.profile_store import ProfileStore
from theragraph.sources.tables import read_first_release


def assert_disjoint_ranges(folder: Path, column: str) -> None:
    values_per_file = (
        pq.ParquetFile(file).read([column])[column].to_pylist()
        for file in folder.rglob("*.parquet")
    )
    ranges = sorted((min(values), max(values)) for values in values_per_file if values)
    assert len(ranges) > 1 and all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )


def test_interrupted_publish_keeps_previous_release(spark, tmp_path, monkeypatch):
    nodes = [
        "id\tname\tkind",
        "d\tflu\tDisease",
        "a\t\tAnatomy",
        "g\t\tGene",
        "c1\t\tCompound",
        "c2\t\tCompound",
    ]
    edges = [
        "source\tmetaedge\ttarget",
        "d\tDlA\ta",
        "a\tAuG\tg",
        "c1\tCdG\tg",
        "c2\tCdG\tg",
        "c2\tCtD\td",
    ]
    node_file = write_lines(tmp_path / "nodes.tsv", nodes)
    releases_dir = str(tmp_path / "releases")
    publish(spark, node_file, write_lines(tmp_path / "first.tsv", edges), releases_dir)

    def raise_interrupted(*args):
        raise InterruptedError

    monkeypatch.setattr(
        "theragraph.plans.releases.precompute_candidates", raise_interrupted
    )
    with pytest.raises(InterruptedError):
        publish(
            spark,
            node_file,
            write_lines(tmp_path / "second.tsv", edges[:2]),
            releases_dir,
        )
    current = Release.current(spark, releases_dir)
    assert (
        collect_sorted(current.summary()) == [("d", "flu", 1, 0, 1, 1)]
        and current.graph.edges().count() == 5
    )


def test_profile_files_have_disjoint_id_ranges(scattered_spark, small_dir, tmp_path):
    ProfileStore(scattered_spark, str(tmp_path)).rebuild(
        read_first_release(scattered_spark, small_dir)
    )
    assert_disjoint_ranges(tmp_path, "disease_id")


def test_profile_name_lookup_uses_index_unless_stale(scattered_spark, tmp_path):
    spark = scattered_spark
    store = ProfileStore(scattered_spark, str(tmp_path))
    store.rebuild(
        create_graph(
            spark,
            [],
            [(f"d{d}", f"name {d % 50}" if d else None, "Disease") for d in range(100)],
        )
    )
    store.index_names()
    assert_disjoint_ranges(tmp_path / "disease_names", "name")

    matched_ids = ProfileStore(spark, tmp_path.as_uri()).ids_named(["name 7"])
    assert all("/disease_names/" in file for file in matched_ids.inputFiles())
    plan = (
        describe_diseases(store, sorted(collect_keys_if_small(matched_ids)))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "In(disease_id, [d57,d7])" in plan and "Exchange" not in plan
    assert describe_diseases(
        store, collect_keys_if_small(store.ids_named(["unknown"]))
    ).isEmpty()

    store.rebuild(create_graph(spark, [], [("renamed", "name 7", "Disease")]))
    assert collect_sorted(store.ids_named(["name 7"])) == [("renamed",)]


def test_candidate_lookups_use_filter_pushdown(scattered_spark, tmp_path):
    diseases = create_df(
        scattered_spark,
        [(f"d{d}", f"name {d // 2}") for d in range(100)],
        "id string, name string",
    )
    pairs = [
        (f"d{d}", f"c{c}", f"{-c % 300:03d}")
        for d in range(100)
        for c in range(300 if d == 7 else 3)
    ]
    store = CandidateStore(scattered_spark, str(tmp_path))
    store.write(
        diseases,
        create_df(
            scattered_spark,
            pairs,
            "disease_id string, compound_id string, compound_name string",
        ),
    )
    assert_disjoint_ranges(tmp_path / "candidate_listings", "disease_id")
    assert_disjoint_ranges(tmp_path / "disease_directory", "term")

    id_lookup_plan = (
        store.listings(["d7"])._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "EqualTo(disease_id,d7)" in id_lookup_plan and "Exchange" not in id_lookup_plan
    )
    name_matches = store.answer(["name 3"], by_name=True)
    assert (
        "In(disease_id, [d6,d7])"
        in name_matches._jdf.queryExecution().executedPlan().toString()
    )
    assert [(row[0], len(row[2])) for row in collect_sorted(name_matches)] == [
        ("d6", 3),
        ("d7", 300),
    ]
    assert all(
        row.position == int(row.compound_name) + 1
        for row in store.numbered(["d7"]).collect()
    )
