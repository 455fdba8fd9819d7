"""Test store and workspace consistency after overwrites, reruns and interruptions."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.building import create_df, create_graph, numbered, collect_sorted
from theragraph.graph import Graph
from theragraph.operators.dedup import keep_last
from theragraph.plans.candidates import (
    candidate_pairs,
    refresh_candidate_pairs,
    read_candidate_pairs,
)
from theragraph.plans.loading import apply_loads, read_graph_elements
from theragraph.plans.profiles import replace_profiles
from theragraph.sources import folds
from theragraph.sources import store as store_module
from theragraph.sources.folds import aggregate_by_key, keep_latest
from theragraph.sources.graph_store import GraphStore
from theragraph.sources.profile_store import ProfileStore
from theragraph.sources.store import Store, Table
from theragraph.sources.tables import SCHEMAS, read_first_release, read_latest_release
from theragraph.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_all,
    get_shared_root,
    short_lived_workspace,
)

NUMBERS = Table("numbers", "id bigint")
TOTALS = Table(
    "totals", "id bigint, size bigint", fold=aggregate_by_key(["id"], size="sum")
)
SIZES = Table("sizes", "id bigint, size bigint", fold=keep_latest(["id"]))


def test_interrupted_transaction_commits_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace(NUMBERS, spark.range(2))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace(NUMBERS, spark.range(5))
        txn.notes["done"] = True
        raise InterruptedError
    for reader in (store, Store(spark, str(tmp_path))):
        assert collect_sorted(reader.read(NUMBERS)) == [(0,), (1,)]
        assert reader.notes == {}
        assert len(reader.unused_folders(NUMBERS)) == 1


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    snapshot = store.replace(NUMBERS, spark.range(2))
    store.replace(NUMBERS, snapshot.selectExpr("id + 10 as id"))
    assert collect_sorted(store.read(NUMBERS)) == [(10,), (11,)]
    assert collect_sorted(snapshot) == [(0,), (1,)]


def test_stale_writer_commit_is_rejected(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.replace(NUMBERS, spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(NUMBERS, spark.range(2))


def test_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    for size in (1, 3, 2, 2, 1):
        with Store(spark, str(tmp_path)).transaction() as txn:
            for table in (NUMBERS, TOTALS, SIZES):
                assert (
                    txn.append(
                        table, spark.range(size).selectExpr("id", f"{size}L as size")
                    ).count()
                    == size
                )
    store = Store(spark, str(tmp_path))
    assert len(store.folders(NUMBERS)) == 2
    assert Counter(row.id for row in store.read(NUMBERS).collect()) == {
        0: 5,
        1: 3,
        2: 1,
    }
    assert collect_sorted(store.read(TOTALS)) == [(0, 9), (1, 7), (2, 3)]
    assert collect_sorted(store.read(SIZES)) == [(0, 1), (1, 2), (2, 3)]


def test_graph_load_is_idempotent(spark, awkward_dir, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    graph = read_first_release(spark, awkward_dir)
    store.load(graph)
    after_first_load = collect_sorted(read_graph_elements(store))
    store.load(graph)
    assert collect_sorted(read_graph_elements(store)) == after_first_load
    assert collect_sorted(
        store.ledger().filter("load_no = 1").select("nodes_added", "edges_added")
    ) == [(0, 0)]


@pytest.mark.parametrize("pause_in_load", [0, 1, 4])
def test_resumed_load_matches_uninterrupted_run(spark, tmp_path, pause_in_load):
    first_release = create_graph(
        spark, [("a", "GiG", "a"), ("a", "GiG", "b")], [("a", "old", "Gene")]
    )
    updates = Graph(
        create_df(
            spark,
            numbered([(4, "b", "b", "Gene"), (1, "a", None, "Gene")]),
            SCHEMAS["node_updates"],
        ),
        create_df(
            spark,
            numbered((load_no, "b", "GiG", "a", None) for load_no in (1, 1, 4)),
            SCHEMAS["edge_updates"],
        ),
    )
    apply_loads(GraphStore(spark, str(tmp_path)), first_release, updates, pause_in_load)
    store = GraphStore(spark, str(tmp_path))
    assert store.next_load <= pause_in_load
    apply_loads(store, first_release, updates)
    assert collect_sorted(store.nodes()) == [
        ("Gene", "a", None, 0),
        ("Gene", "b", "b", 4),
    ]
    assert collect_sorted(store.edges()) == [("a", "GiG", "a", 0), ("b", "GiG", "a", 4)]
    assert collect_sorted(store.ledger()) == [
        (0, 1, 1, 1, 1, 1),
        (1, 0, 0, 2, 1, 1),
        (4, 1, 1, 0, 2, 2),
    ]


def test_release_without_diseases_empties_profile_store(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.rebuild(create_graph(spark, [("Disease::1", "DaG", "Gene::1")]))
    report = replace_profiles(
        store, create_graph(spark, [("Gene::1", "GiG", "Gene::1")])
    )
    assert collect_sorted(report) == [("Disease::1", "removed", None, None, None, None)]
    assert ProfileStore(spark, str(tmp_path)).read().isEmpty()


def test_refreshed_candidates_match_latest_release(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    latest_release = read_latest_release(spark, awkward_dir)
    refresh_candidate_pairs(store, read_first_release(spark, awkward_dir))
    assert {
        row.status for row in refresh_candidate_pairs(store, latest_release).collect()
    } == {"gained", "lost"}
    assert collect_sorted(read_candidate_pairs(store)) == collect_sorted(
        candidate_pairs(latest_release)
    )


def test_short_lived_workspace_removes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(3))
    with short_lived_workspace(spark):
        temp_tables = materialize_all(spark.range(1), spark.range(2))
        files = [
            Path(urlparse(file).path)
            for table in temp_tables
            for file in table.inputFiles()
        ]
        assert all(
            file.exists() and file.is_relative_to(urlparse(get_shared_root(spark)).path)
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_table.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {}
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(session)
    session.conf = {CHECKPOINT_DIR_KEY: "/shared"}
    assert get_shared_root(session) == "/shared"


def test_upsert_deduplicates_only_affected_nodes(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    genes = session.range(5000).selectExpr(
        "id as ord", "string(id) as id", "'old' as name", "'Gene' as kind"
    )
    store = GraphStore(session, str(tmp_path))
    input_counts = []
    store.upsert_nodes(genes, 0)
    store.upsert_nodes(genes.filter("ord < 2").replace("old", "new"), 1)
    with monkeypatch.context() as patch:
        patch.setattr(
            folds,
            "keep_last",
            lambda df, *args: input_counts.append(df.count()) or keep_last(df, *args),
        )
        store.upsert_nodes(genes.filter("ord = 0"), 2)
    assert input_counts == [2]
    assert collect_sorted(store.nodes().filter("id in ('0', '1')")) == [
        ("Gene", "0", "old", 0),
        ("Gene", "1", "new", 0),
    ]
