"""Build, compare, read and export profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from theragraph.graph import Graph
from theragraph.operators.lookups import LookupKeys, lookup_by_id
from theragraph.operators.nesting import (
    ProfileShape,
    from_documents,
    neighbor_names,
    profile_entries,
    summarize_lists,
    to_documents,
)
from theragraph.operators.ranking import number_rows
from theragraph.operators.requests import PROFILE_COMMAND, requested_arguments
from theragraph.sources.exports import text_table
from theragraph.sources.line_archive import unpack_release
from theragraph.sources.profile_store import (
    COMPOUND_PROFILE,
    DISEASE_PROFILE,
    ProfileStore,
    list_lengths,
)
from theragraph.sources.store import Store
from theragraph.sources.tables import (
    read_first_release,
    read_latest_release,
    read_table,
)
from theragraph.sources.tsv import Paths, read_graph_files
from theragraph.sources.workspace import materialize, new_scratch_dir

DOCUMENTS = text_table("documents")


def build_profile_store(
    spark: SparkSession,
    node_files: Paths,
    edge_files: Paths,
    store_dir: str,
    multiline: bool = False,
) -> ProfileStore:
    """Build disease profiles from node and edge files, overwriting those in the store."""
    store = ProfileStore(spark, store_dir)
    codes = [code for spec in store.shape.lists for code in spec.codes]
    store.rebuild(read_graph_files(spark, node_files, edge_files, multiline, codes))
    return store


def describe_diseases(store: ProfileStore, disease_ids: LookupKeys = None) -> DataFrame:
    """Return the drug, gene and body site names for each requested disease. Unknown ids are omitted."""
    list_names = DISEASE_PROFILE.list_names
    profiles = lookup_by_id(store.read(), "disease_id", disease_ids)
    return summarize_lists(
        neighbor_names(profiles, list_names), list_names
    ).withColumnRenamed("name", "disease_name")


def replace_profiles(store: ProfileStore, release: Graph) -> DataFrame:
    """Rebuild a store from a new release, and report each profile as added, removed, changed or same."""
    content = struct("name", *DISEASE_PROFILE.list_names)
    previous_profiles = store.read().select("disease_id", content.alias("before"))
    status = (
        when(isnull("before"), "added")
        .when(isnull("name"), "removed")
        .when(col("before") == content, "same")
        .otherwise("changed")
    )
    joined = store.rebuild(release).join(previous_profiles, "disease_id", "full")
    return joined.select("disease_id", status.alias("status"), "name", *list_lengths())


def export_documents(store: ProfileStore, path: str) -> DataFrame:
    """Export the profiles as JSON Lines and read them back, keeping the raw JSON in `document`."""
    lines = to_documents(store.read(), store.shape).select(
        col("document").alias("line")
    )
    exported_lines = Store(lines.sparkSession, path).replace(DOCUMENTS, lines)
    return from_documents(exported_lines.toDF("document"), store.shape)


def build_flat_profiles(
    graph: Graph, shape: ProfileShape = DISEASE_PROFILE
) -> DataFrame:
    """Return one row per profile list entry. Unlike nested rows, this scales to nodes of any degree."""
    entries = profile_entries(materialize(graph.entities()), graph.edges, shape)
    return number_rows(
        entries, ["anchor", "list_name"], ["ord"], "position"
    ).selectExpr(
        f"anchor as {shape.key}",
        "list_name",
        "int(position) as position",
        "id as neighbor_id",
        "name as neighbor_name",
        "relation",
    )


def build_first_release_profile_store(
    spark: SparkSession, data_dir: str, shape: ProfileShape = DISEASE_PROFILE
) -> ProfileStore:
    """Build a profile store from the first release in a scratch directory."""
    store = ProfileStore(spark, new_scratch_dir(spark, "profiles"), shape)
    store.rebuild(read_first_release(spark, data_dir))
    return store


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one nested profile per disease from node and edge files."""
    return build_profile_store(
        spark, *unpack_release(spark, data_dir), new_scratch_dir(spark, "profiles")
    ).read()


def compound_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one nested profile per compound, with its diseases, genes and side effects."""
    return build_first_release_profile_store(spark, data_dir, COMPOUND_PROFILE).read()


def rebuild_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the first release's profiles with the latest release's, and report the differences."""
    return replace_profiles(
        build_first_release_profile_store(spark, data_dir),
        read_latest_release(spark, data_dir),
    )


def disease_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the logged profile requests from the profile store."""
    requested_ids = requested_arguments(
        read_table(spark, data_dir, "lookup_requests"), PROFILE_COMMAND
    )
    return describe_diseases(
        build_first_release_profile_store(spark, data_dir), requested_ids
    )


def profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the disease profiles as JSON documents."""
    documents = export_documents(
        build_first_release_profile_store(spark, data_dir),
        new_scratch_dir(spark, "documents"),
    )
    return documents.select("disease_id", "name", *list_lengths(), "document")


def disease_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease profiles as a flat table."""
    return build_flat_profiles(read_first_release(spark, data_dir))
