"""Streaming ingestion of nodes and edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from theragraph.graph import Graph
from theragraph.operators.dedup import keep_last
from theragraph.operators.degrees import count_rows
from theragraph.operators.ingest import check_edges, label_nodes_with_ids
from theragraph.operators.joins import semi_join, lookup
from theragraph.sources.folds import aggregate_by_key
from theragraph.sources.store import Table, Transaction
from theragraph.sources.tables import (
    LOAD_ORDER_TYPE,
    read_first_release,
    with_load_order,
)
from theragraph.sources.tsv import EDGE_FILES, TsvFiles, add_row_id
from theragraph.sources.workspace import materialize, new_scratch_dir
from theragraph.streaming.job import SeededStreamJob, StreamJob
from theragraph.streaming.replay import Backlog, replay
from theragraph.vocabulary import NODE_KEY, TRIPLE

_TRIPLE_SCHEMA = "source string, metaedge string, target string"


def _get_latest_nodes(rows: DataFrame) -> DataFrame:
    return keep_last(rows, NODE_KEY, ["name", "ord"])


class EdgeFileIngestJob(StreamJob):
    """Counts the lines and files that contain each distinct edge. Expects a stream from `scan_text`.

    Files must arrive atomically, so that each belongs to a single micro-batch and counts are additive across batches.
    """

    EDGES = Table(
        "edges",
        f"{_TRIPLE_SCHEMA}, line_count bigint, file_count bigint",
        fold=aggregate_by_key(TRIPLE, line_count="sum", file_count="sum"),
    )
    SKIPPED_FILES = Table("skipped_files", "file_name string, header string")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().process_batch(add_row_id(batch), batch_id)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        files = TsvFiles(batch, EDGE_FILES)
        edges = files.by_header_without_repeats().filter(
            "source != '' and metaedge != '' and target != ''"
        )
        counts_per_file = count_rows(
            edges, [*TRIPLE, "file_name"], "line_count"
        ).withColumn("file_count", lit(1))
        txn.append(self.EDGES, self.EDGES.fold(counts_per_file))
        if files.unusable_count:
            txn.append(self.SKIPPED_FILES, files.unusable())

    def result(self) -> DataFrame:
        return self.store.read(self.EDGES)

    def skipped_files(self) -> DataFrame:
        """Return the name and header of each file skipped for missing a required column."""
        return self.store.read(self.SKIPPED_FILES)


class NodeUpsertJob(SeededStreamJob):
    """Upserts each node's latest name by load order, so a late-arriving row never overwrites a newer one."""

    NODES = Table(
        "nodes",
        f"label string, id string, name string, ord {LOAD_ORDER_TYPE}",
        fold=_get_latest_nodes,
    )

    def apply_seed(self, graph: Graph, txn: Transaction) -> None:
        self.apply(graph.nodes, txn)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        txn.append(
            self.NODES, _get_latest_nodes(label_nodes_with_ids(with_load_order(batch)))
        )

    def result(self) -> DataFrame:
        return self.store.read(self.NODES).selectExpr(
            *NODE_KEY, "name", "ord.load_no as last_load"
        )


class EdgeMergeJob(SeededStreamJob):
    """Consumes a node stream and an edge stream, buffering each edge until both of its endpoints exist."""

    IDS = Table(
        "ids", "id string, load_no bigint", fold=aggregate_by_key(["id"], load_no="min")
    )
    STORED = Table(
        "edges",
        f"{_TRIPLE_SCHEMA}, first_load bigint",
        fold=aggregate_by_key(TRIPLE, first_load="min"),
    )
    WAITING = Table("waiting_edges", STORED.schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        nodes, edges = streams
        node_ids = nodes.filter("id is not null").select("id", "load_no")
        valid_edges = edges.filter(
            "source is not null and target is not null and metaedge != ''"
        )
        return node_ids.unionByName(
            valid_edges.select(*TRIPLE, "load_no"), allowMissingColumns=True
        )

    def apply_seed(self, graph: Graph, txn: Transaction) -> None:
        txn.append(
            self.IDS,
            self.IDS.fold(with_load_order(graph.nodes).filter("id is not null")),
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        incoming_ids = txn.append(
            self.IDS, self.IDS.fold(batch.filter("id is not null"))
        )
        node_ids = self.store.read(self.IDS).unionByName(incoming_ids)
        incoming_edges = batch.filter("id is null").selectExpr(
            *TRIPLE, "load_no as first_load"
        )
        checked_edges = materialize(
            check_edges(
                self.STORED.fold(
                    incoming_edges.unionByName(self.store.read(self.WAITING))
                ),
                node_ids,
            )
        )
        txn.replace(self.WAITING, checked_edges.filter("reason is not null"))

        # Rewrite an existing edge only to correct `first_load` when a row from an earlier load arrives late.
        valid_edges = checked_edges.filter("reason is null")
        existing_edges = semi_join(
            self.store.read(self.STORED), valid_edges, TRIPLE
        ).toDF(*TRIPLE, "stored_load")
        joined_edges = valid_edges.join(existing_edges, list(TRIPLE), "left")
        txn.append(
            self.STORED,
            joined_edges.filter("stored_load is null or first_load < stored_load"),
        )

    def result(self) -> DataFrame:
        stored_edges = self.store.read(self.STORED)
        for endpoint in ("source", "target"):
            stored_edges = lookup(
                stored_edges,
                self.store.read(self.IDS).toDF(endpoint, f"{endpoint}_load"),
                endpoint,
            )
        ready_load_expr = "greatest(first_load, source_load, target_load) as ready_load"
        pending_edges = self.store.read(self.WAITING).selectExpr(
            "*", "'waiting' as status", "null as ready_load"
        )
        return stored_edges.selectExpr(
            *TRIPLE, "first_load", "'stored' as status", ready_load_expr
        ).unionByName(pending_edges)


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest edge files from a landing directory into a table of distinct edges."""
    job = EdgeFileIngestJob(spark, new_scratch_dir(spark, "edge-files"))
    return replay(job, Backlog.of_archive(spark, data_dir, "edge_lines"))


def stream_node_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed node rows, which may arrive out of order, into the node table."""
    job = NodeUpsertJob(spark, new_scratch_dir(spark, "node-upserts")).seed(
        read_first_release(spark, data_dir)
    )
    return replay(job, Backlog.of_table(spark, data_dir, "node_updates"))


def stream_edge_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed edges into the graph, buffering each edge until both of its endpoints have arrived."""
    job = EdgeMergeJob(spark, new_scratch_dir(spark, "edge-merge")).seed(
        read_first_release(spark, data_dir)
    )
    return replay(
        job,
        *(
            Backlog.of_table(spark, data_dir, table)
            for table in ("node_updates", "edge_updates")
        ),
    )
