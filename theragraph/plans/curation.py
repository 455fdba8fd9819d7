"""Curation reports: repairable edges, conflict-dependent candidates, and verdicts and paths for reviewed pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from theragraph.algorithms.connections import find_shortest_paths
from theragraph.algorithms.network import Network
from theragraph.functions.text import normalize_text
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows, compute_net_signs
from theragraph.operators.filters import add_reverse_links
from theragraph.operators.ingest import check_kinds
from theragraph.operators.joins import anti_join, semi_join, lookup, prefilter_for_join
from theragraph.operators.traversal import exclude_linked, flag_linked
from theragraph.plans.candidates import (
    candidate_pairs,
    filter_opposing_pairs,
    find_opposing_pairs,
)
from theragraph.sources.tables import read_first_release, read_table
from theragraph.sources.workspace import materialize, materialize_all
from theragraph.vocabulary import (
    ANATOMY_REGULATION,
    BODY_SITES,
    COMPOUND_REGULATION,
    PAIR,
    TREATMENTS,
    TRIPLE,
    Relation,
)


def repair_edges(graph: Graph, edge_types: DataFrame) -> DataFrame:
    """Return repairs for invalid triples that become valid once their padding, case or direction is corrected.

    A value is replaced only if it is unknown and matches exactly one known id or code under `normalize_text`. Endpoints
    are `swapped` only if their kinds are otherwise invalid. `is_new` is true if the repaired edge is not in the graph.
    """
    invalid_edges = check_kinds(
        graph.edges.select(*TRIPLE), graph.nodes, edge_types
    ).filter("problem is not null")
    triples, ids, codes = materialize_all(
        distinct_rows(invalid_edges, TRIPLE),
        graph.all_ids(),
        edge_types.select("metaedge"),
    )
    for column, canonical_values in zip(TRIPLE, (ids, codes, ids), strict=True):
        triples = _canonicalize_column(
            triples.withColumn(f"given_{column}", col(column)), column, canonical_values
        )

    raw_cols = [f"given_{column}" for column in TRIPLE]
    is_modified = array(*TRIPLE) != array(*raw_cols)
    repairable = check_kinds(triples, graph.nodes, edge_types).filter(
        when(isnull("problem"), is_modified).otherwise(col("problem") == "reversed")
    )
    repaired = repairable.withColumn("swapped", isnotnull("problem")).selectExpr(
        *raw_cols,
        "if(swapped, target, source) as source",
        "metaedge",
        "if(swapped, source, target) as target",
        "swapped",
    )
    repaired = materialize(repaired)
    existing = distinct_rows(
        prefilter_for_join(graph.edges, repaired, TRIPLE), TRIPLE
    ).withColumn("is_new", lit(False))
    return (
        lookup(repaired, existing, TRIPLE, "left")
        .select(*repaired.columns, "is_new")
        .fillna(True, ["is_new"])
    )


def find_conflict_dependent_candidates(graph: Graph) -> DataFrame:
    """Return candidates that no longer qualify once pairs recorded as both up- and down-regulated are excluded."""

    def get_conflict_free_pairs(relation: Relation) -> DataFrame:
        return compute_net_signs(graph.signed_pairs(relation)).filter("sign != 0")

    supported_pairs = find_opposing_pairs(
        graph.pairs(BODY_SITES),
        get_conflict_free_pairs(ANATOMY_REGULATION),
        get_conflict_free_pairs(COMPOUND_REGULATION),
    )
    return anti_join(candidate_pairs(graph), supported_pairs, PAIR)


def summarize_reviews(graph: Graph, reviews: DataFrame) -> DataFrame:
    """Return verdict counts, the latest verdict, and treatment and candidate flags for each reviewed pair."""
    reviews = reviews.dropna(subset=list(PAIR))
    verdicts = reviews.groupBy(*PAIR).agg(
        expr("count_if(verdict = 1) as in_favour"),
        expr("count_if(verdict = 0) as against"),
        expr("count_if(verdict is null) as pending"),
        expr(
            "max_by(verdict, (opened_at, review_id)) filter (where verdict in (0, 1)) as latest_verdict"
        ),
    )
    opposing_pairs = filter_opposing_pairs(graph, distinct_rows(reviews, PAIR))
    candidates = exclude_linked(opposing_pairs, graph.edges, TREATMENTS).withColumn(
        "is_candidate", lit(True)
    )
    summary = verdicts.join(candidates, list(PAIR), "left").fillna(
        False, ["is_candidate"]
    )
    return flag_linked(summary, graph.edges, TREATMENTS, "known_drug")


def find_shortest_pair_paths(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Find a shortest path for each distinct non-null compound-disease pair, returning `hops`, `path` and `codes`.

    Paths follow non-treatment edges in either direction. `path` lists the node ids, including endpoints, and `codes`
    lists the minimum edge code of each hop. All three are null if an id is unknown or no path exists.
    """
    keys = ["compound_id", "disease_id"]
    subgraph = Graph(
        graph.nodes, graph.edges.filter(~col("metaedge").isin(*TREATMENTS.codes))
    )
    pairs, links = materialize_all(
        distinct_rows(pairs, keys).dropna(), subgraph.adjacency()
    )
    paths = materialize(
        find_shortest_paths(Network.of(links, graph.all_ids()), pairs).toDF(
            *keys, "path"
        )
    )

    path_nodes = paths.selectExpr("*", "posexplode(path) as (at, src)")
    hops = materialize(
        path_nodes.selectExpr(*keys, "at", "src", "get(path, at + 1) as dst").dropna()
    )
    edges = add_reverse_links(
        subgraph.edges.filter("metaedge != ''").selectExpr(
            "source as src", "target as dst", "metaedge"
        )
    )
    path_edges = semi_join(
        prefilter_for_join(edges, hops.select("src", "dst"), ["src", "dst"]),
        hops,
        ["src", "dst"],
    )
    hop_codes = lookup(
        hops,
        path_edges.groupBy("src", "dst").agg(F.min("metaedge").alias("code")),
        ["src", "dst"],
    )
    codes = hop_codes.groupBy(*keys).agg(
        expr("sort_array(collect_list((at, code))).code as codes")
    )
    pair_paths = (
        pairs.join(paths, keys, "left")
        .join(codes, keys, "left")
        .withColumn("hops", array_size("path") - 1)
    )
    return pair_paths.selectExpr(
        *keys, "hops", "path", "if(hops = 0, array(), codes) as codes"
    )


def repairable_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a repair for each edge that is invalid only because of padding, case or direction."""
    return repair_edges(
        read_first_release(spark, data_dir), read_table(spark, data_dir, "edge_types")
    )


def fragile_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for which every opposing path uses a pair with conflicting regulation."""
    return find_conflict_dependent_candidates(read_first_release(spark, data_dir))


def review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize curator verdicts for each pair, along with its known treatment and candidate status."""
    return summarize_reviews(
        read_first_release(spark, data_dir), read_table(spark, data_dir, "pair_reviews")
    )


def shortest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path for each reviewed compound-disease pair, excluding treatment edges."""
    return find_shortest_pair_paths(
        read_first_release(spark, data_dir), read_table(spark, data_dir, "pair_reviews")
    )


def _canonicalize_column(
    df: DataFrame, column: str, canonical_values: DataFrame
) -> DataFrame:
    """Replace each value with its normalized match in the distinct `canonical_values`, if exactly one matches."""
    by_normalized_text = canonical_values.toDF("text").groupBy(
        normalize_text("text").alias("form")
    )
    canonical_lookup = by_normalized_text.agg(
        expr("if(count(*) = 1, min(text), null) as spelling")
    )
    joined = lookup(
        df.withColumn("form", normalize_text(column)), canonical_lookup, "form", "left"
    )
    return joined.withColumn(column, coalesce("spelling", column)).select(*df.columns)
