"""Low-cost graph profiling statistics, using fixed-size mergeable sketches instead of exact id sets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from theragraph.algorithms.balls import estimate_neighbourhood_sizes
from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_rows, typed_degrees
from theragraph.operators.filters import explode_endpoints
from theragraph.operators.joins import lookup, estimate_task_count
from theragraph.sources.folds import keep_latest
from theragraph.sources.store import Store, Table
from theragraph.sources.tables import read_first_release, with_load_order, read_table
from theragraph.sources.workspace import new_scratch_dir
from theragraph.vocabulary import (
    ANATOMY_REGULATION,
    BODY_SITES,
    COMPOUND_REGULATION,
    DISEASE,
    TRIPLE,
)

_SKETCH_COLUMNS = {"edge": TRIPLE, "source": ("source",), "target": ("target",)}

LOAD_SUMMARIES = Table(
    "load_summaries",
    "load_no bigint, metaedge string, row_count bigint, edge_sketch binary, source_sketch binary, target_sketch binary",
    fold=keep_latest(["load_no", "metaedge"]),
)


def summarize_loads(store: Store, edges: DataFrame, edge_types: DataFrame) -> None:
    """Store a row count and three sketches per load and declared edge type. `edges` must contain complete loads."""
    valid_edges = lookup(
        edges.filter("source is not null and target is not null"),
        edge_types,
        "metaedge",
        "semi",
    )
    summaries = valid_edges.groupBy("load_no", "metaedge").agg(
        count("*").alias("row_count"),
        *(
            _sketch(*columns, precision=14).alias(f"{name}_sketch")
            for name, columns in _SKETCH_COLUMNS.items()
        ),
    )
    # Write an empty summary for edge types missing from a load, so that their running totals carry forward.
    codes = edge_types.agg(collect_list("metaedge")).scalar()
    loads = distinct_rows(edges, ["load_no"]).withColumn("codes", codes)
    all_keys = loads.selectExpr("load_no", "explode(codes) as metaedge")
    with store.transaction() as txn:
        txn.append(
            LOAD_SUMMARIES,
            all_keys.join(summaries, ["load_no", "metaedge"], "left").fillna(
                0, ["row_count"]
            ),
        )


def estimate_running_totals(store: Store) -> DataFrame:
    """Return cumulative counts of rows and of distinct edges, sources and targets (~1% error) by edge type and load."""
    running_window = Window.partitionBy("metaedge").orderBy("load_no")
    estimates = (
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch").over(running_window)).alias(
            f"{name}_estimate"
        )
        for name in _SKETCH_COLUMNS
    )
    row_count = F.sum("row_count").over(running_window).alias("row_count")
    return (
        store.read(LOAD_SUMMARIES)
        .select("load_no", "metaedge", row_count, *estimates)
        .filter("row_count > 0")
    )


def estimate_degree_quantiles(edges: DataFrame) -> DataFrame:
    """Return the node count, maximum degree and approximate p50, p90 and p99 degree per edge type and direction."""
    valid_edges = edges.filter(
        "source is not null and target is not null and metaedge != ''"
    ).select(*TRIPLE)
    # Repartition before deduplicating so that each scan task avoids building a hash table of its entire split.
    if (
        num_tasks := estimate_task_count(valid_edges)
    ) > edges.sparkSession.sparkContext.defaultParallelism:
        valid_edges = valid_edges.repartition(num_tasks, *TRIPLE)
    triples = distinct_rows(valid_edges, TRIPLE)
    summary = (
        typed_degrees(triples)
        .groupBy("metaedge", "direction")
        .agg(
            count("*").alias("node_count"),
            F.max("degree").alias("max_degree"),
            percentile_approx("degree", [0.5, 0.9, 0.99], accuracy=10_000).alias(
                "picks"
            ),
        )
    )
    return summary.selectExpr(
        "* except (picks)", "picks[0] as p50", "picks[1] as p90", "picks[2] as p99"
    )


def find_hub_ids(edges: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return the ids that account for at least `1 / threshold_divisor` of all edge endpoints. Counts are exact."""
    total = edges.agg(count("source") + count("target")).first()[0]
    endpoint_counts = count_rows(
        explode_endpoints(edges).filter("id is not null"), ["id"], "mention_estimate"
    )
    hubs = endpoint_counts.filter(col("mention_estimate") * threshold_divisor >= total)
    return hubs.withColumn("total_mentions", lit(total).cast("bigint"))


def estimate_opposing_compound_counts(graph: Graph) -> DataFrame:
    """Estimate the number of opposing compounds per disease (~2% error).

    Compound sketches are built per gene, then merged per body site and per disease, so cost is linear in edge count.
    """
    by_opposite_sign = graph.signed_pairs(COMPOUND_REGULATION).groupBy(
        "gene_id", (-col("sign")).alias("sign")
    )
    gene_sketches = by_opposite_sign.agg(
        _sketch("compound_id", precision=12).alias("pool")
    )
    sketch_union = hll_union_agg("pool").alias("pool")
    site_gene_sketches = lookup(
        graph.signed_pairs(ANATOMY_REGULATION), gene_sketches, ["gene_id", "sign"]
    )
    site_sketches = site_gene_sketches.groupBy("anatomy_id").agg(sketch_union)
    disease_sketches = (
        lookup(graph.pairs(BODY_SITES), site_sketches, "anatomy_id")
        .groupBy("disease_id")
        .agg(sketch_union)
    )
    all_diseases = graph.ids(DISEASE).join(disease_sketches, "disease_id", "left")
    return all_diseases.selectExpr(
        "disease_id", "coalesce(hll_sketch_estimate(pool), 0) as pool_estimate"
    )


def estimate_neighborhood_sizes(graph: Graph) -> DataFrame:
    """Return each node's neighborhood size: exact for one hop, approximate (~5% error) for two and three hops."""
    return estimate_neighbourhood_sizes(
        graph.all_ids(), graph.coded_links(), max_hops=3, precision=9
    )


def approx_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the distinct edges, sources and targets of each edge type using stored load summaries."""
    store = Store(spark, new_scratch_dir(spark, "growth"))
    edge_types = read_table(spark, data_dir, "edge_types")
    summarize_loads(
        store, with_load_order(read_table(spark, data_dir, "raw_edges")), edge_types
    )
    summarize_loads(store, read_table(spark, data_dir, "edge_updates"), edge_types)
    return estimate_running_totals(store)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree quantiles for each edge type."""
    return estimate_degree_quantiles(read_table(spark, data_dir, "raw_edges"))


def approx_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hub ids that dominate an edge file before running path queries on it."""
    return find_hub_ids(read_table(spark, data_dir, "raw_edges"))


def approx_candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of opposing compounds per disease without enumerating the pairs."""
    return estimate_opposing_compound_counts(read_first_release(spark, data_dir))


def approx_neighborhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the two-hop and three-hop neighborhood sizes of every node."""
    return estimate_neighborhood_sizes(read_first_release(spark, data_dir))


def _sketch(*columns: str, precision: int) -> Column:
    """Build a HyperLogLog sketch with 2^precision registers, hashing values first so empty strings are not skipped."""
    return hll_sketch_agg(xxhash64(*columns), precision)
