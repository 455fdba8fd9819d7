"""Intermediate tables of the main jobs, one query per operator, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from theragraph.functions import layouts
from theragraph.operators import (
    dedup,
    degrees,
    filters,
    ingest,
    lookups,
    nesting,
    ranking,
    traversal,
)
from theragraph.operators.requests import PROFILE_COMMAND, requested_arguments
from theragraph.plans import candidates, counts
from theragraph.plans.loading import read_graph_elements
from theragraph.sources import exports
from theragraph.sources.graph_store import GraphStore
from theragraph.sources.profile_store import DISEASE_PROFILE, ProfileStore
from theragraph.sources.tables import read_first_release, read_table
from theragraph.sources.workspace import new_scratch_dir
from theragraph.vocabulary import (
    ANATOMY_REGULATION,
    BODY_SITES,
    COMPOUND,
    COMPOUND_REGULATION,
    DISEASE,
    PAIR,
    TREATMENTS,
    TRIPLE,
    id_prefix,
)

_PROFILE_CLASSES = {spec.name: spec.codes for spec in DISEASE_PROFILE.lists}


# Loading the graph


def label_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node row the label it would have in the graph store."""
    return filters.label_nodes(read_table(spark, data_dir, "raw_nodes"))


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate nodes by id, keeping the last row."""
    return dedup.keep_last(
        read_table(spark, data_dir, "raw_nodes").filter("id is not null"),
        ["id"],
        ["name", "kind"],
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct triples in the raw edges."""
    return dedup.distinct_rows(read_table(spark, data_dir, "raw_edges"), TRIPLE)


def drop_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose source and target nodes both exist."""
    graph = read_first_release(spark, data_dir)
    return ingest.drop_dangling_edges(graph.edges, graph.nodes)


def write_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first release partitioned by node label and edge type, and return the store's contents."""
    return read_graph_elements(_build_first_release_store(spark, data_dir)).drop(
        "first_load"
    )


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edge updates, but no node updates, into the stored first release, and return the stored edges."""
    store = _build_first_release_store(spark, data_dir)
    store.merge_edges(read_table(spark, data_dir, "edge_updates"), store.next_load)
    return store.edges()


# Building profiles


def classify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify edges by the disease profile list they belong to."""
    return filters.classify_edges(
        read_table(spark, data_dir, "raw_edges"), _PROFILE_CLASSES
    )


def orient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the classified edges by their disease endpoint."""
    return filters.orient_edges(classify_edges(spark, data_dir), TREATMENTS.codes)


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first occurrence of each triple, which determines its position in a profile list."""
    return dedup.keep_first(read_table(spark, data_dir, "raw_edges"), TRIPLE)


def enrich_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the neighbor's name to each disease profile edge."""
    enriched = nesting.enrich_neighbors(
        orient_edges(spark, data_dir), read_first_release(spark, data_dir).entities()
    )
    return enriched.select("ord", "anchor", "id", "name", "relation")


def nest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate neighbors into lists for each disease with at least one entry."""
    graph = read_first_release(spark, data_dir)
    entries = nesting.profile_entries(graph.entities(), graph.edges, DISEASE_PROFILE)
    return nesting.nest_neighbors(entries, DISEASE_PROFILE)


def attach_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each disease to its possibly empty neighbor lists, producing profiles ready to be written."""
    diseases = filters.nodes_of_kind(
        read_first_release(spark, data_dir).entities(), DISEASE
    )
    return nesting.attach_lists(
        diseases, nest_neighbors(spark, data_dir), DISEASE_PROFILE
    )


def write_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first release's profiles to a store and read them back."""
    return ProfileStore(spark, new_scratch_dir(spark, "profiles")).write(
        attach_lists(spark, data_dir)
    )


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored profiles for the logged profile requests."""
    requested_ids = requested_arguments(
        read_table(spark, data_dir, "lookup_requests"), PROFILE_COMMAND
    )
    return lookups.lookup_by_id(
        write_profiles(spark, data_dir), "disease_id", requested_ids
    )


def neighbor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the neighbor names from each profile's lists."""
    return nesting.neighbor_names(
        attach_lists(spark, data_dir), DISEASE_PROFILE.list_names
    )


def summarize_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each profile's lists as they appear in a response."""
    return nesting.summarize_lists(
        neighbor_names(spark, data_dir), DISEASE_PROFILE.list_names
    )


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each profile as a JSON document."""
    return nesting.to_documents(attach_lists(spark, data_dir), DISEASE_PROFILE)


# Finding candidates


def nodes_of_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease nodes, where the candidate search starts."""
    return filters.nodes_of_kind(read_table(spark, data_dir, "raw_nodes"), DISEASE)


def edges_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatment edges used to exclude candidates."""
    return filters.edges_of_type(
        read_table(spark, data_dir, "raw_edges"), TREATMENTS.codes
    )


def sign_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound-gene regulation edges with their sign."""
    return filters.sign_edges(
        read_table(spark, data_dir, "raw_edges"), *COMPOUND_REGULATION.codes
    )


def expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the first hop, from each disease to its body sites."""
    graph = read_first_release(spark, data_dir)
    return traversal.expand(graph.ids(DISEASE), graph, traversal.Hop.along(BODY_SITES))


def match_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the first two hops, from each disease to the genes that its body sites regulate."""
    graph = read_first_release(spark, data_dir)
    hops = [
        traversal.Hop.along(BODY_SITES),
        traversal.Hop.along(ANATOMY_REGULATION, code="anatomy_code"),
    ]
    return traversal.match_path(graph, graph.ids(DISEASE), hops)


def exclude_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oppositely regulated genes for each disease-compound pair, excluding known treatments."""
    graph = read_first_release(spark, data_dir)
    candidate_genes = traversal.exclude_linked(
        candidates.find_opposing_regulation(graph), graph.edges, TREATMENTS
    )
    return candidate_genes.select(*PAIR, "gene_id", "sign")


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all compounds in the alphabetical order used by listings."""
    compounds = (
        read_first_release(spark, data_dir)
        .clean_nodes()
        .filter(col("label") == COMPOUND)
    )
    return ranking.sort_by_name(compounds.select("id", "name"), "name", "id")


# Counting


def edges_from_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose source id has the compound prefix, as used by the counting jobs."""
    return filters.edges_from_prefix(
        read_table(spark, data_dir, "raw_edges"), id_prefix(COMPOUND)
    )


def degree_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genes and diseases per compound."""
    return counts.compound_degrees(read_table(spark, data_dir, "raw_edges"))


def distinct_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct drugs per treated disease."""
    return degrees.distinct_in_degree(
        counts.compound_edges(read_table(spark, data_dir, "raw_edges")),
        TREATMENTS.codes,
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five diseases with the most drugs."""
    return ranking.top_k(
        distinct_in_degree(spark, data_dir),
        [desc("degree"), "id"],
        counts.REPORT_LENGTH,
    )


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add compound names to the degree counts, falling back to the compound id."""
    nodes = read_table(spark, data_dir, "raw_nodes")
    return lookups.resolve_names(
        degree_by_class(spark, data_dir),
        nodes,
        "compound_id",
        COMPOUND,
        "compound_name",
    )


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each compound in the degree counts as a line of the report's names section."""
    return exports.format_rows(resolve_names(spark, data_dir), layouts.COMPOUND_NAMES)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the formatted lines as a text report sorted by compound id, and read them back."""
    report_dir = exports.export_report(
        format_rows(spark, data_dir), ["compound_id"], new_scratch_dir(spark, "report")
    )
    return spark.read.text(report_dir, lineSep="\n").toDF("line")


def _build_first_release_store(spark: SparkSession, data_dir: str) -> GraphStore:
    store = GraphStore(spark, new_scratch_dir(spark, "graph"))
    store.load(read_first_release(spark, data_dir))
    return store
