"""Gene counts per compound and drug counts per disease.

These jobs read raw edge rows. Any source id with the compound prefix is treated as a compound, and endpoints are
not validated against the nodes, so the counts can differ from those of the stored graph; see `reconcile_counts`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from theragraph.concurrency import run_concurrently
from theragraph.functions import layouts
from theragraph.graph import Graph
from theragraph.operators.degrees import (
    degree_by_class,
    degree_frequencies,
    distinct_in_degree,
    targets_by_class,
)
from theragraph.operators.filters import edges_from_prefix, edges_of_type, union_all
from theragraph.operators.joins import semi_join, lookup
from theragraph.operators.lookups import resolve_names
from theragraph.operators.ranking import Order, number_rows, top_k
from theragraph.sources.exports import export_report, format_rows
from theragraph.sources.line_archive import unpack_release
from theragraph.sources.tables import read_first_release, read_table
from theragraph.sources.tsv import EDGE_FILES, NODE_FILES, Paths, TsvFiles
from theragraph.sources.workspace import materialize, new_scratch_dir
from theragraph.vocabulary import (
    COMPOUND,
    COMPOUND_GENES,
    DISEASE,
    GENE,
    TREATMENTS,
    TRIPLE,
    id_prefix,
)

REPORT_LENGTH = 5
COUNTED_CLASSES = {
    "gene_count": COMPOUND_GENES.codes,
    "disease_count": TREATMENTS.codes,
}

# The titles and layouts of the report's sections, in order.
REPORT_SECTIONS = (
    ("=== Q1: Top {k} drugs by gene count ===", layouts.COMPOUND_DEGREES),
    (
        "=== Q2: Diseases grouped by number of treating drugs (top {k}) ===",
        layouts.DRUG_COUNTS,
    ),
    ("=== Q3: Top {k} drug names by gene count ===", layouts.COMPOUND_NAMES),
)


def compound_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with a compound source and a non-null target."""
    return edges_from_prefix(edges, id_prefix(COMPOUND)).filter("target is not null")


def compound_degrees(edges: DataFrame) -> DataFrame:
    """Count distinct targets per compound, returning `(compound_id, gene_count, disease_count)`."""
    return degree_by_class(compound_edges(edges), COUNTED_CLASSES).withColumnRenamed(
        "id", "compound_id"
    )


def rank_compounds_by_gene_count(edges: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the top `k` compounds by gene count, with their `rank`."""
    return top_k(compound_degrees(edges), _gene_count_desc_order(), k)


def rank_drug_counts_by_frequency(
    edges: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the `k` most frequent per-disease drug counts as `(rank, drug_count, disease_count)`."""
    frequencies = degree_frequencies(
        distinct_in_degree(compound_edges(edges), TREATMENTS.codes)
    )
    return top_k(
        frequencies.toDF("drug_count", "disease_count"),
        [desc("disease_count"), "drug_count"],
        k,
    )


def rank_compounds_with_names(graph: Graph, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the top `k` compounds by gene count with `compound_name`, without shuffling the node table."""
    ranked = materialize(rank_compounds_by_gene_count(graph.edges, k))
    matching_nodes = semi_join(
        graph.nodes, ranked.selectExpr("compound_id as id"), "id"
    )
    return resolve_names(
        ranked, matching_nodes, "compound_id", COMPOUND, "compound_name"
    )


def write_count_report(
    spark: SparkSession,
    node_files: Paths,
    edge_files: Paths,
    report_path: str,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Write the three-section text report from raw files and return its rows as `(section, rank, line)`."""

    def read_edges() -> DataFrame:
        edges = compound_edges(
            TsvFiles.in_place(spark, edge_files, EDGE_FILES).by_position()
        )
        return materialize(
            edges_of_type(edges, COMPOUND_GENES.codes + TREATMENTS.codes).select(
                *TRIPLE
            )
        )

    def read_nodes() -> DataFrame:
        return TsvFiles.in_place(spark, node_files, NODE_FILES).by_position()

    graph = Graph(*run_concurrently(spark, read_nodes, read_edges))
    ranked_compounds = rank_compounds_with_names(graph, k)
    tables = (
        ranked_compounds,
        rank_drug_counts_by_frequency(graph.edges, k),
        ranked_compounds,
    )

    bodies, headings = [], []
    for section, (table, (title, layout)) in enumerate(
        zip(tables, REPORT_SECTIONS, strict=True), start=1
    ):
        bodies.append(
            format_rows(table, layout).select(
                lit(section).alias("section"), "rank", "line"
            )
        )
        separator = "\n" if headings else ""
        headings.append(f"{separator}{title.format(k=k)}\n{layout.headings()}")
    body = materialize(union_all(bodies))
    heading_rows = spark.tvf.posexplode(lit(headings)).selectExpr(
        "pos + 1 as section", "0 as rank", "col as line"
    )
    export_report(body.unionByName(heading_rows), ["section", "rank"], report_path)
    return body.orderBy("section", "rank")


def write_degree_report(graph: Graph, report_path: str) -> DataFrame:
    """Write the ranking of all compounds by gene count and return it with names and formatted lines."""
    ranked = number_rows(
        compound_degrees(graph.edges), [], _gene_count_desc_order(), "rank"
    )
    lines = format_rows(ranked, layouts.COMPOUND_DEGREES)
    export_report(lines, ["rank"], report_path)
    with_names = resolve_names(
        lines, graph.nodes, "compound_id", COMPOUND, "compound_name"
    )
    return with_names.select(
        "compound_id", "rank", "compound_name", "gene_count", "disease_count", "line"
    )


def count_drugs_per_disease(edges: DataFrame) -> DataFrame:
    """Count distinct drugs per treated disease: the total and those that treat, palliate or do both."""
    treats, palliates = (F.max(col("metaedge") == code) for code in TREATMENTS.codes)
    by_disease_and_drug = edges_of_type(
        compound_edges(edges), TREATMENTS.codes
    ).groupBy("target", "source")
    treatment_flags = by_disease_and_drug.agg(
        treats.alias("treats"), palliates.alias("palliates")
    )
    return treatment_flags.groupBy(col("target").alias("disease_id")).agg(
        expr("count(*) as drug_count"),
        expr("count_if(treats) as treating_count"),
        expr("count_if(palliates) as palliating_count"),
        expr("count_if(treats and palliates) as both_count"),
    )


def reconcile_counts(graph: Graph) -> DataFrame:
    """Return compounds whose raw counts include an edge with a missing or wrong-kind source or target node."""
    genes = graph.ids(GENE).selectExpr(
        "gene_id as target", "'gene_count' as edge_class", "true as fits"
    )
    diseases = graph.ids(DISEASE).selectExpr(
        "disease_id as target", "'disease_count' as edge_class", "true as fits"
    )
    targets = targets_by_class(compound_edges(graph.edges), COUNTED_CLASSES)
    flagged_targets = lookup(
        targets, genes.unionByName(diseases), ["target", "edge_class"], "left"
    )
    counts = flagged_targets.groupBy(col("source").alias("compound_id")).agg(
        *(
            expr(f"count_if(edge_class = '{name}') as {name}")
            for name in COUNTED_CLASSES
        ),
        *(
            expr(f"count_if(edge_class = '{name}' and fits) as fitting_{name}")
            for name in COUNTED_CLASSES
        ),
    )
    comparison = counts.join(
        graph.ids(COMPOUND).withColumn("known", lit(True)), "compound_id", "left"
    ).selectExpr(
        "compound_id",
        "known is not null as has_node",
        *COUNTED_CLASSES,
        *(f"if(known, fitting_{name}, 0) as graph_{name}" for name in COUNTED_CLASSES),
    )
    return comparison.filter(
        "gene_count != graph_gene_count or disease_count != graph_disease_count"
    )


def top_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five compounds by gene count."""
    return rank_compounds_by_gene_count(read_table(spark, data_dir, "raw_edges"))


def drug_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most frequent per-disease drug counts."""
    return rank_drug_counts_by_frequency(read_table(spark, data_dir, "raw_edges"))


def top_compound_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the top five compounds by gene count."""
    with_names = rank_compounds_with_names(read_first_release(spark, data_dir))
    return (
        with_names.select("rank", "compound_name", "gene_count")
        .orderBy("rank")
        .limit(REPORT_LENGTH)
    )


def count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three count queries on the raw files and write a text report."""
    return write_count_report(
        spark, *unpack_release(spark, data_dir), new_scratch_dir(spark, "report")
    )


def compound_degree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full ranking of compounds by gene count."""
    return write_degree_report(
        read_first_release(spark, data_dir), new_scratch_dir(spark, "report")
    )


def disease_drug_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the treating and palliating drugs of every treated disease."""
    return count_drugs_per_disease(read_table(spark, data_dir, "raw_edges"))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds whose counts from raw edges differ from their counts after node kind validation."""
    return reconcile_counts(read_first_release(spark, data_dir))


def _gene_count_desc_order() -> Order:
    return [desc("gene_count"), "compound_id"]
