"""Serve logged lookup requests. Queries are deduplicated so that each is evaluated only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from theragraph.concurrency import run_concurrently
from theragraph.functions.text import lower_ascii
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows
from theragraph.operators.edit_distance import find_fuzzy_matches
from theragraph.operators.filters import nodes_of_kind
from theragraph.operators.joins import fan_out, lookup
from theragraph.operators.lookups import LookupKeys, lookup_by_id
from theragraph.operators.requests import (
    CANDIDATES_COMMAND,
    COMMANDS,
    NAME_COMMAND,
    PROFILE_COMMAND,
    requested_arguments,
    requests_for,
    strip_arguments,
)
from theragraph.plans.candidates import (
    render_candidate_listing,
    count_opposing_compounds,
    build_first_release_rule_store,
)
from theragraph.plans.profiles import build_first_release_profile_store
from theragraph.sources.graph_store import GraphStore
from theragraph.sources.profile_store import ProfileStore
from theragraph.sources.tables import read_first_release, read_table
from theragraph.sources.workspace import materialize, materialize_all
from theragraph.vocabulary import DISEASE


def serve_requests(
    requests: DataFrame, profile_store: ProfileStore, graph_store: GraphStore
) -> DataFrame:
    """Validate each request, route it to its store, and return `(request_id, status, result_count)`."""
    join_keys = ["command", "argument"]
    unpivot_expr = f"stack(2, '{PROFILE_COMMAND}', disease_id, '{NAME_COMMAND}', name) as (command, argument)"
    profile_counts = count_rows(
        profile_store.read().selectExpr(unpivot_expr), join_keys, "found"
    )
    opposing_counts = count_opposing_compounds(
        graph_store.graph(), requested_arguments(requests, CANDIDATES_COMMAND)
    )
    candidate_counts = opposing_counts.selectExpr(
        f"'{CANDIDATES_COMMAND}' as command",
        "disease_id as argument",
        "opposing_compounds - recovered as found",
    )

    distinct_requests = distinct_rows(
        strip_arguments(requests), ["request_id", *join_keys]
    )
    results = lookup(
        distinct_requests,
        profile_counts.unionByName(candidate_counts),
        join_keys,
        "left",
    ).fillna(0, ["found"])
    error_status = when(
        col("command").isin(*COMMANDS), when(isnull("argument"), "blank")
    ).otherwise("bad_command")
    return results.select(
        "request_id",
        coalesce(error_status, when(col("found") == 0, "empty").otherwise("ok")).alias(
            "status"
        ),
        when(error_status.isNull(), col("found")).alias("result_count"),
    )


def match_names(diseases: DataFrame, requests: DataFrame) -> DataFrame:
    """Return `(disease_id, name, request_count)` for diseases that exactly match a requested name."""
    name_requests = distinct_rows(
        requests_for(requests, NAME_COMMAND), ["argument", "request_id"]
    )
    request_counts = count_rows(
        name_requests, ["argument"], "request_count"
    ).withColumnRenamed("argument", "name")
    return lookup(diseases, request_counts, "name").select(
        "disease_id", "name", "request_count"
    )


def find_closest_diseases(
    diseases: DataFrame, search_terms: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each distinct search term to the diseases with the minimum case-insensitive edit distance."""
    disease_names = diseases.filter("name != ''").select(
        "disease_id", "name", lower_ascii("name").alias("text")
    )
    queries = search_terms.toDF("search_text").withColumn(
        "probe", lower_ascii("search_text")
    )
    disease_names, queries = materialize_all(disease_names, queries)
    texts = distinct_rows(disease_names, ["text"])
    probes = distinct_rows(queries, ["probe"])

    # Most searches match exactly and can skip fuzzy matching, since distance 0 is already the minimum.
    exact_matches = probes.join(texts.toDF("probe"), "probe", "semi").selectExpr(
        "probe", "probe as text", "0 as distance"
    )
    fuzzy_matches = materialize(
        find_fuzzy_matches(
            probes.join(texts.toDF("probe"), "probe", "anti"), texts, max_edits
        )
    )
    min_distances = fuzzy_matches.groupBy("probe").agg(
        F.min("distance").alias("distance")
    )
    best_matches = exact_matches.unionByName(
        lookup(fuzzy_matches, min_distances, ["probe", "distance"], "semi")
    )

    results = fan_out(fan_out(best_matches, queries, "probe"), disease_names, "text")
    return results.selectExpr(
        "search_text", "disease_id", "name as disease_name", "distance"
    )


def get_neighbors(graph: Graph, start_ids: LookupKeys) -> DataFrame:
    """Return the incoming and outgoing one-hop neighbors of each start node, with their labels and names."""
    adjacency = graph.edges.filter("metaedge != ''").selectExpr(
        "stack(2, source, 'out', target, target, 'in', source) as (start_id, direction, neighbor_id)",
        "metaedge",
    )
    neighbors = graph.clean_nodes().toDF(
        "neighbor_label", "neighbor_id", "neighbor_name"
    )
    incident_edges = graph.having_kind(
        lookup_by_id(adjacency, "start_id", start_ids).distinct(), "start_id", None
    )
    enriched = lookup(incident_edges, neighbors, "neighbor_id")
    return enriched.select(
        "start_id",
        "direction",
        "metaedge",
        "neighbor_id",
        "neighbor_label",
        "neighbor_name",
    )


def dispatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and serve logged requests of all command types, returning a status for each."""
    profile_store, graph_store = run_concurrently(
        spark,
        lambda: build_first_release_profile_store(spark, data_dir),
        lambda: build_first_release_rule_store(spark, data_dir),
    )
    return serve_requests(_read_requests(spark, data_dir), profile_store, graph_store)


def candidate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a text listing for each disease in the logged candidate requests."""
    requested_ids = requested_arguments(
        _read_requests(spark, data_dir), CANDIDATES_COMMAND
    )
    return render_candidate_listing(
        build_first_release_rule_store(spark, data_dir), requested_ids
    )


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the diseases that exactly match the logged name requests."""
    return match_names(_read_diseases(spark, data_dir), _read_requests(spark, data_dir))


def fuzzy_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the logged name requests to the closest known diseases."""
    return find_closest_diseases(
        _read_diseases(spark, data_dir),
        requested_arguments(_read_requests(spark, data_dir), NAME_COMMAND),
    )


def expand_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors of each node requested by id."""
    requested_ids = requested_arguments(
        _read_requests(spark, data_dir), PROFILE_COMMAND, CANDIDATES_COMMAND
    )
    return get_neighbors(read_first_release(spark, data_dir), requested_ids)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def _read_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes_of_kind(
        read_first_release(spark, data_dir).entities(), DISEASE
    ).withColumnRenamed("id", "disease_id")
