"""Tests for streaming jobs with failures, late-arriving data and duplicate rows."""

import dataclasses
import itertools
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.building import create_graph, collect_sorted, write_table
from theragraph.plans.profiles import describe_diseases
from theragraph.sources.profile_store import ProfileStore
from theragraph.sources.tables import SCHEMAS
from theragraph.streaming.counts import CompoundDegreesJob, DrugCountDistributionJob
from theragraph.streaming.ingest import EdgeMergeJob
from theragraph.streaming.refresh import CandidateRefreshJob, ProfileRefreshJob
from theragraph.streaming.requests import ProfileRequestJob, RequestSessionsJob

NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)


class FileStreamSource:
    """A Parquet streaming source backed by a directory that tests append input rows to."""

    def __init__(self, spark: SparkSession, base_dir: Path, table_name: str):
        self._folder = base_dir / table_name
        self._schema = SCHEMAS[table_name]
        self._files = itertools.count()
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def after(self, *rows: tuple) -> DataFrame:
        write_table(self._folder / f"{next(self._files)}.parquet", rows, self._schema)
        return self.stream


def edge(source: str, code: str, target: str, load_no: int = 1) -> tuple:
    return 0, load_no, source, code, target, NOON


def request(
    request_id: int, offset_minutes: float, argument: str = "Disease::1"
) -> tuple:
    return (
        request_id,
        1,
        "profile",
        argument,
        NOON + timedelta(minutes=offset_minutes),
        NOON,
    )


class CrashBeforeCommit(CompoundDegreesJob):
    def apply(self, batch_df, change):
        super().apply(batch_df, change)
        raise InterruptedError


class CrashAfterCommit(CompoundDegreesJob):
    def process_batch(self, batch_df, batch_id):
        super().process_batch(batch_df, batch_id)
        raise InterruptedError


@pytest.mark.parametrize("failing_job", [CrashBeforeCommit, CrashAfterCommit])
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, failing_job
):
    source = FileStreamSource(spark, tmp_path, "edge_updates")
    job_dir = str(tmp_path / "job")
    CompoundDegreesJob(spark, job_dir).catch_up(
        source.after(edge("Compound::1", "CbG", "a"))
    )
    with pytest.raises(StreamingQueryException):
        failing_job(spark, job_dir).catch_up(
            source.after(edge("Compound::1", "CbG", "b"))
        )
    job = CompoundDegreesJob(spark, job_dir)
    job.catch_up(source.after(*(edge("Compound::1", "CuG", gene) for gene in "abc")))
    assert collect_sorted(job.result()) == [("Compound::1", 3, 0)]


def test_seed_is_idempotent_and_empty_buckets_are_dropped(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "edge_updates")
    graph = create_graph(spark, [("Compound::1", "CtD", "Disease::1")])
    job = DrugCountDistributionJob(spark, str(tmp_path / "job")).seed(graph)
    assert collect_sorted(job.result()) == [(1, 1)]
    job.catch_up(
        source.after(
            edge("Compound::1", "CpD", "Disease::1"),
            edge("Compound::2", "CpD", "Disease::1"),
        )
    )
    assert collect_sorted(
        DrugCountDistributionJob(spark, job.folder).seed(graph).result()
    ) == [(2, 1)]


def test_edge_waits_for_missing_node_and_late_rows_lower_load_numbers(spark, tmp_path):
    node_source = FileStreamSource(spark, tmp_path, "node_updates")
    edge_source = FileStreamSource(spark, tmp_path, "edge_updates")
    job = EdgeMergeJob(spark, str(tmp_path / "job")).seed(
        create_graph(spark, [], [("a", "a", "Gene")])
    )
    job.catch_up(
        node_source.stream, edge_source.after(edge("a", "GiG", "b", load_no=3))
    )
    assert collect_sorted(job.result()) == [("a", "GiG", "b", 3, "waiting", None)]
    job.catch_up(node_source.after((0, 5, "b", "b", None)), edge_source.stream)
    assert collect_sorted(job.result()) == [("a", "GiG", "b", 3, "stored", 5)]
    job.catch_up(
        node_source.after((1, 2, "b", "b", None)),
        edge_source.after(edge("a", "GiG", "b", load_no=1)),
    )
    assert collect_sorted(job.result()) == [("a", "GiG", "b", 1, "stored", 2)]


def test_profile_orders_late_edges_by_load_number(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "edge_updates")
    nodes = [("d", "d", "Disease"), *((gene, gene, "Gene") for gene in "abc")]
    job = ProfileRefreshJob(spark, str(tmp_path / "job")).seed(
        create_graph(spark, [("d", "DaG", "c")], nodes)
    )
    job.catch_up(
        source.after(edge("d", "DaG", "a", load_no=2), edge("d", "DaG", "b", load_no=3))
    )
    job.catch_up(source.after(edge("d", "DaG", "b", load_no=1)))
    assert (
        describe_diseases(ProfileStore(spark, job.store.root), ["d"]).first().genes
        == "c, b, a"
    )


def test_candidate_is_added_when_path_completes_and_removed_by_treatment_edge(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "edge_updates")
    nodes = [
        ("d", "", "Disease"),
        ("a", "", "Anatomy"),
        ("g", "", "Gene"),
        ("c", "", "Compound"),
    ]
    job = CandidateRefreshJob(spark, str(tmp_path / "job")).seed(
        create_graph(spark, [("c", "CdG", "g")], nodes)
    )
    steps = [
        ([edge("d", "DlA", "a")], []),
        ([edge("a", "AuG", "g")], [("d", "c", 1)]),
        ([edge("a", "AdG", "g"), edge("c", "CuG", "g")], [("d", "c", 1)]),
        ([edge("c", "CpD", "d")], []),
    ]
    for edges, expected in steps:
        job.catch_up(source.after(*edges))
        assert collect_sorted(job.result()) == expected


def test_late_request_merges_sessions_and_duplicates_are_ignored(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "lookup_requests")
    job = RequestSessionsJob(spark, str(tmp_path / "job"))

    def collect_sessions() -> list[tuple]:
        return [
            (
                *(
                    (event_time.timestamp() - NOON.timestamp()) / 60
                    for event_time in row[1:3]
                ),
                row[3],
            )
            for row in collect_sorted(job.result())
        ]

    job.catch_up(source.after(request(1, 0), request(2, 60), request(3, 90.5)))
    assert collect_sessions() == [(0, 0, 1), (60, 60, 1), (90.5, 90.5, 1)]
    job.catch_up(source.after(request(4, 30), request(1, 0), request(5, -1)))
    assert collect_sessions() == [(-1, 60, 4), (90.5, 90.5, 1)]


def test_requests_are_served_once_from_current_profile_snapshot(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "lookup_requests")
    profile_store = ProfileStore(spark, str(tmp_path / "profiles"))
    job = ProfileRequestJob(spark, str(tmp_path / "job"), profile_store.folder)
    job.catch_up(source.after(request(1, 0), request(2, 0, " ")))
    profile_store.rebuild(create_graph(spark, [("Disease::1", "DaG", "Gene::1")]))
    job.catch_up(source.after(request(1, 0), request(3, 0)))
    assert [row[:2] for row in collect_sorted(job.result())] == [
        (1, "not_found"),
        (2, "blank"),
        (3, "found"),
    ]


@pytest.mark.parametrize("size", [2, 20])
def test_batch_writes_only_changed_candidate_counts(spark, tmp_path, size):
    diseases, genes = (
        [f"{kind}::{n}" for n in range(size)] for kind in ("Disease", "Gene")
    )
    seed_edges = [
        (disease, "DlA", anatomy)
        for disease in diseases
        for anatomy in ("Anatomy::a", "Anatomy::b")
    ]
    seed_edges += [("Anatomy::a", "AuG", gene) for gene in genes]
    seed_edges += [
        ("Compound::same", "CdG", genes[0]),
        ("Compound::more", "CdG", genes[0]),
    ]
    job = CandidateRefreshJob(spark, str(tmp_path / "job")).seed(
        create_graph(spark, seed_edges)
    )
    batch = edge("Anatomy::b", "AuG", genes[0]), edge("Compound::more", "CdG", genes[1])
    job.catch_up(FileStreamSource(spark, tmp_path, "edge_updates").after(*batch))
    expected_counts = [("Compound::more", 2), ("Compound::same", 1)]
    assert collect_sorted(job.result()) == sorted(
        (disease, *count) for disease in diseases for count in expected_counts
    )
    assert (
        job.store.read(dataclasses.replace(job.CANDIDATES, fold=None)).count()
        == 3 * size
    )
