"""Publish, reconcile and query the graph, profile and candidate stores."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from theragraph.concurrency import run_concurrently
from theragraph.operators.degrees import count_rows
from theragraph.operators.filters import edges_of_type, orient_edges, union_all
from theragraph.operators.requests import (
    CANDIDATES_COMMAND,
    NAME_COMMAND,
    requested_arguments,
)
from theragraph.plans.candidates import (
    build_first_release_candidate_store,
    precompute_candidates,
)
from theragraph.plans.loading import apply_loads
from theragraph.sources.candidate_store import CandidateStore
from theragraph.sources.graph_store import GraphStore
from theragraph.sources.line_archive import unpack_release
from theragraph.sources.profile_store import ProfileStore, list_lengths
from theragraph.sources.store import Store
from theragraph.sources.tables import (
    read_first_release,
    read_incremental_loads,
    read_latest_release,
    read_table,
)
from theragraph.sources.tsv import Paths, read_graph_files
from theragraph.sources.workspace import new_scratch_dir


class Release:
    """The graph, profile and candidate stores built from one set of input files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.graph = GraphStore(spark, f"{folder}/graph")
        self.profiles = ProfileStore(spark, f"{folder}/profiles")
        self.candidates = CandidateStore(spark, f"{folder}/candidates")

    @classmethod
    def current(cls, spark: SparkSession, releases_dir: str) -> "Release":
        """Open the most recently published release in `releases_dir`."""
        registry = Store(spark, releases_dir)
        if "release" not in registry.notes:
            raise FileNotFoundError(f"no release has been published in {releases_dir}")
        return cls(spark, f"{registry.root}/{registry.notes['release']}")

    def summary(self) -> DataFrame:
        """Return the name, list lengths and candidate count for each stored profile."""
        counts = count_rows(
            self.candidates.listings(), ["disease_id"], "candidate_count"
        )
        profiles = self.profiles.read().select("disease_id", "name", *list_lengths())
        return profiles.join(counts, "disease_id", "left").fillna(
            0, ["candidate_count"]
        )


def publish(
    spark: SparkSession, node_files: Paths, edge_files: Paths, releases_dir: str
) -> Release:
    """Build a release in a new subdirectory, then mark it current. An interrupted run does not affect readers."""
    registry = Store(spark, releases_dir)
    release_name = f"release-{uuid.uuid4().hex}"
    release = Release(spark, f"{registry.root}/{release_name}")
    input_graph = read_graph_files(spark, node_files, edge_files)
    run_concurrently(
        spark,
        lambda: release.graph.load(input_graph),
        lambda: release.profiles.rebuild(input_graph),
    )
    run_concurrently(
        spark,
        lambda: precompute_candidates(release.graph, release.candidates),
        release.profiles.index_names,
    )
    with registry.transaction() as txn:
        txn.notes["release"] = release_name
    return Release.current(spark, releases_dir)


def compare_stores(graph_store: GraphStore, profile_store: ProfileStore) -> DataFrame:
    """Return profile edges present in only one store, identified by `held_by`. Neither store is modified."""
    graph = graph_store.graph()
    shape = profile_store.shape
    edges = edges_of_type(
        graph.edges, [code for spec in shape.lists for code in spec.codes]
    )
    oriented = orient_edges(
        edges, [code for spec in shape.lists if spec.incoming for code in spec.codes]
    )
    graph_edges = graph.having_kind(oriented, "anchor", shape.kind).selectExpr(
        "anchor", "metaedge", "neighbor", "'graph'"
    )
    # Lists with a single edge type omit the `relation` field, so use a literal for those.
    relation_exprs = {
        spec.name: "entry.relation" if len(spec.codes) > 1 else f"'{spec.codes[0]}'"
        for spec in shape.lists
    }
    arrays_sql = ", ".join(
        f"transform({name}, entry -> ({expr} as code, entry.id as id))"
        for name, expr in relation_exprs.items()
    )
    profile_edges = profile_store.read().selectExpr(
        shape.key, f"inline(concat({arrays_sql}))", "'profiles'"
    )

    key_cols = [shape.key, "relation", "neighbor_id"]
    grouped_edges = (
        graph_edges.union(profile_edges).toDF(*key_cols, "holder").groupBy(*key_cols)
    )
    return grouped_edges.agg(
        F.expr("if(count(*) = 1, min(holder), null) as held_by")
    ).filter("held_by is not null")


def lookup_stored_candidates(store: CandidateStore, requests: DataFrame) -> DataFrame:
    """Look up the stored candidates for each disease requested by id or name, tagged with the command."""
    results = [
        store.answer(requested_arguments(requests, command), by_name).select(
            lit(command).alias("command"), "*"
        )
        for command, by_name in ((CANDIDATES_COMMAND, False), (NAME_COMMAND, True))
    ]
    return union_all(results)


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a release's files to all three stores, and return a per-disease summary."""
    return publish(
        spark, *unpack_release(spark, data_dir), new_scratch_dir(spark, "releases")
    ).summary()


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disease edges that differ between the incrementally loaded graph and the rebuilt profiles."""
    graph_store = GraphStore(spark, new_scratch_dir(spark, "graph"))
    profile_store = ProfileStore(spark, new_scratch_dir(spark, "profiles"))
    run_concurrently(
        spark,
        lambda: apply_loads(
            graph_store,
            read_first_release(spark, data_dir),
            read_incremental_loads(spark, data_dir),
        ),
        lambda: profile_store.rebuild(read_latest_release(spark, data_dir)),
    )
    return compare_stores(graph_store, profile_store)


def serve_stored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the logged lookups by disease id or name from precomputed listings, without querying the graph."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookup_stored_candidates(
        build_first_release_candidate_store(spark, data_dir), requests
    )
