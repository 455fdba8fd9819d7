"""Exact incremental counts over a stream of edges. Each micro-batch writes only its deltas."""

from pyspark.sql import DataFrame, SparkSession

from theragraph.graph import Graph
from theragraph.operators.dedup import distinct_rows
from theragraph.operators.degrees import count_by_class, count_rows
from theragraph.operators.filters import classify_edges, edges_of_type
from theragraph.operators.joins import semi_join, filter_new_rows
from theragraph.plans.counts import COUNTED_CLASSES, compound_edges
from theragraph.sources.folds import aggregate_by_key
from theragraph.sources.store import Table, Transaction
from theragraph.sources.tables import read_first_release
from theragraph.sources.workspace import new_scratch_dir
from theragraph.streaming.job import SeededStreamJob, StreamJob, deduplicate_stream
from theragraph.streaming.replay import Backlog, replay
from theragraph.vocabulary import TREATMENTS, TRIPLE

_DAILY_ACTIVITY_KEY = ("curated_on", "metaedge")


class CompoundDegreesJob(StreamJob):
    """Maintains distinct gene and disease counts per compound, deduplicating targets with Spark's streaming state."""

    DEGREES = Table(
        "compound_degrees",
        "compound_id string, gene_count bigint, disease_count bigint",
        fold=aggregate_by_key(["compound_id"], gene_count="sum", disease_count="sum"),
    )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        classified_edges = classify_edges(compound_edges(*streams), COUNTED_CLASSES)
        return deduplicate_stream(
            classified_edges.select("source", "edge_class", "target")
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        txn.append(
            self.DEGREES,
            count_by_class(batch, list(COUNTED_CLASSES)).withColumnRenamed(
                "id", "compound_id"
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.DEGREES)


class DrugCountDistributionJob(SeededStreamJob):
    """Maintains a histogram of drugs per disease. A disease moves to a new bucket when its drug count increases."""

    PAIRS = Table("treatments", "source string, target string")
    DRUGS = Table(
        "drug_counts",
        "target string, drugs bigint",
        fold=aggregate_by_key(["target"], drugs="sum"),
    )
    BUCKETS = Table(
        "distribution",
        "drug_count bigint, disease_count bigint",
        fold=aggregate_by_key(["drug_count"], disease_count="sum"),
    )

    def apply_seed(self, graph: Graph, txn: Transaction) -> None:
        self.apply(graph.edges, txn)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        key_columns = ["source", "target"]
        pairs = distinct_rows(
            edges_of_type(compound_edges(batch), TREATMENTS.codes), key_columns
        )
        new_pairs = txn.append(
            self.PAIRS, filter_new_rows(pairs, self.store.read(self.PAIRS), key_columns)
        )
        count_deltas = txn.append(
            self.DRUGS, count_rows(new_pairs, ["target"], "drugs")
        )
        previous_counts = semi_join(
            self.store.read(self.DRUGS), count_deltas, ["target"]
        ).toDF("target", "before")
        bucket_deltas = (
            count_deltas.join(previous_counts, "target", "left")
            .fillna(0)
            .selectExpr(
                "stack(2, before, -1, before + drugs, 1) as (drug_count, disease_count)"
            )
        )
        txn.append(
            self.BUCKETS, self.BUCKETS.fold(bucket_deltas.filter("drug_count > 0"))
        )

    def result(self) -> DataFrame:
        return self.store.read(self.BUCKETS).filter("disease_count > 0")


class EdgeActivityJob(StreamJob):
    """Maintains row counts and distinct edge counts per UTC curation date and edge type."""

    DAYS = Table(
        "daily_activity",
        "curated_on date, metaedge string, row_count bigint, edge_count bigint, last_load bigint",
        fold=aggregate_by_key(
            _DAILY_ACTIVITY_KEY, row_count="sum", edge_count="sum", last_load="max"
        ),
    )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (edges,) = streams
        utc_date_expr = "date_from_unix_date(int(floor(unix_seconds(curated_at) / 86400))) as curated_on"
        dated_edges = edges.dropna(subset=["curated_at", *TRIPLE]).selectExpr(
            utc_date_expr, *TRIPLE, "load_no"
        )
        row_deltas = dated_edges.selectExpr(
            *_DAILY_ACTIVITY_KEY,
            "1 as row_count",
            "0 as edge_count",
            "load_no as last_load"
        )
        edge_deltas = deduplicate_stream(dated_edges.drop("load_no")).selectExpr(
            *_DAILY_ACTIVITY_KEY, "0 as row_count", "1 as edge_count"
        )
        return row_deltas.unionByName(edge_deltas, allowMissingColumns=True)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        txn.append(self.DAYS, self.DAYS.fold(batch))

    def result(self) -> DataFrame:
        return self.store.read(self.DAYS)


def stream_compound_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each compound's distinct gene and disease counts from a stream of edges."""
    job = CompoundDegreesJob(spark, new_scratch_dir(spark, "compound-degrees"))
    return replay(job, Backlog.of_table(spark, data_dir, "raw_edges"))


def stream_drug_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the distribution of drugs per disease from streamed treatment edges."""
    job = DrugCountDistributionJob(spark, new_scratch_dir(spark, "drug-counts")).seed(
        read_first_release(spark, data_dir)
    )
    return replay(job, Backlog.of_table(spark, data_dir, "edge_updates"))


def stream_edge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily curation activity per edge type, counting late-arriving rows under their event date."""
    job = EdgeActivityJob(spark, new_scratch_dir(spark, "edge-activity"))
    return replay(job, Backlog.of_table(spark, data_dir, "edge_updates"))
