"""Storage for the incrementally loaded property graph. Nodes and edges are never deleted."""

import dataclasses

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from theragraph.graph import Graph
from theragraph.operators.degrees import count_rows
from theragraph.operators.ingest import check_edges, clean_nodes, compare_nodes
from theragraph.operators.joins import (
    is_broadcastable,
    prefilter_for_join,
    filter_new_rows,
)
from theragraph.sources.folds import keep_latest
from theragraph.sources.store import Store, Table
from theragraph.sources.tables import FIRST_LOAD
from theragraph.sources.workspace import materialize
from theragraph.vocabulary import NODE_KEY, TRIPLE

_EDGE_SCHEMA = "source string, metaedge string, target string, first_load bigint"
_LEDGER_COLUMNS = (
    "load_no",
    "nodes_added",
    "edges_added",
    "edge_rows_rejected",
    "total_nodes",
    "total_edges",
)
_REJECTED, _NAMES_FOLDER, _ODDLY_CODED = range(3)

NODES = Table(
    "nodes",
    "label string, id string, name string, first_load bigint",
    "label",
    keep_latest(NODE_KEY),
)
# All stored versions of each node. Read these to skip the merge when only ids are needed.
NODE_VERSIONS = dataclasses.replace(NODES, fold=None)
EDGES = Table("edges", _EDGE_SCHEMA, "metaedge")
# Unpartitioned: any string is a valid metaedge code, but not every string is a safe partition directory name.
NONSTANDARD_CODE_EDGES = Table("oddly_coded_edges", _EDGE_SCHEMA)
LEDGER = Table("ledger", ", ".join(f"{name} bigint" for name in _LEDGER_COLUMNS))


class GraphStore:
    """Stores nodes partitioned by label, edges partitioned by metaedge code, and a ledger of completed loads.

    A load consists of two commits, `upsert_nodes` followed by `merge_edges`, each writing only the delta. Both
    skip completed loads, so the same calls can safely be retried after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)

    @property
    def next_load(self) -> int:
        """The load number after the last completed load, or `FIRST_LOAD` if none has completed."""
        return self._store.notes.get("finished_load", FIRST_LOAD - 1) + 1

    def nodes(self) -> DataFrame:
        """Return nodes as `(label, id, name, first_load)`, unique by label and id."""
        return self._store.read(NODES).select(*NODE_KEY, "name", "first_load")

    def edges(self) -> DataFrame:
        """Return edges as `(source, metaedge, target, first_load)`, unique by triple."""
        edges = self._store.read(EDGES).select(*TRIPLE, "first_load")
        if self._store.folders(NONSTANDARD_CODE_EDGES):
            return edges.unionByName(self._store.read(NONSTANDARD_CODE_EDGES))
        return edges

    def ledger(self) -> DataFrame:
        """Return one row per completed load, with added and rejected counts and the resulting graph size."""
        return self._store.read(LEDGER)

    def graph(self) -> Graph:
        """Return the stored graph with `label` renamed to `kind`. Filters on `kind` or `metaedge` prune partitions."""
        return Graph(
            self.nodes().withColumnsRenamed({"label": "kind", "first_load": "ord"}),
            self.edges().withColumnRenamed("first_load", "ord"),
        )

    def load(self, batch: Graph, load_no: int | None = None) -> None:
        """Load a batch's nodes and then its edges. `load_no` defaults to `next_load`."""
        load_no = self.next_load if load_no is None else load_no
        self.upsert_nodes(batch.nodes, load_no)
        self.merge_edges(batch.edges, load_no)

    def upsert_nodes(self, df: DataFrame, load_no: int) -> None:
        """Insert new nodes and update the names of existing ones."""
        if load_no < self.next_load:
            return
        table, incoming = NODES, clean_nodes(df)
        if not is_broadcastable(self._store.read(NODE_VERSIONS)):
            # Merging versions requires a shuffle and sort, so first filter out nodes that are not in this load.
            incoming = materialize(incoming)
            table = dataclasses.replace(
                NODES,
                fold=lambda stored: NODES.fold(
                    prefilter_for_join(stored, incoming, NODE_KEY)
                ),
            )
        changes = compare_nodes(self._store.read(table), incoming).filter(
            "action != 'unchanged'"
        )
        upserts = changes.withColumn(
            "first_load", coalesce("first_load", _bigint_literal(load_no))
        )
        metrics = Observation()
        with self._store.transaction() as txn:
            inserted_count = expr("count_if(action = 'inserted') as inserted")
            txn.append(
                NODES,
                upserts.hint("rebalance", "label").observe(metrics, inserted_count),
            )
            txn.notes["nodes_added"] = (
                txn.notes.get("nodes_added", 0) + metrics.get["inserted"]
            )

    def merge_edges(self, df: DataFrame, load_no: int) -> None:
        """Insert new triples whose endpoints exist in the store, and mark the load as complete."""
        if load_no < self.next_load:
            return
        is_path_safe = col("metaedge").rlike(r"\A[A-Za-z0-9][ -~]{0,63}\z")
        status = (
            when(isnotnull("reason"), _REJECTED)
            .when(is_path_safe, _NAMES_FOLDER)
            .otherwise(_ODDLY_CODED)
        )
        # Count duplicates after the validation shuffle; otherwise each scan task would have to buffer its whole split.
        validated = check_edges(
            df.select(*TRIPLE), self._store.read(NODE_VERSIONS)
        ).withColumn("fate", status)
        triples = count_rows(validated, [*TRIPLE, "fate"], "copies")
        new_edges = filter_new_rows(triples, self.edges(), TRIPLE).withColumn(
            "first_load", _bigint_literal(load_no)
        )
        status_col, metrics = col("fate"), Observation()
        observed = new_edges.hint("rebalance", "metaedge").observe(
            metrics,
            count_if(status_col != _REJECTED).alias("added"),
            count_if(status_col == _ODDLY_CODED).alias("oddly_coded"),
            zeroifnull(F.sum(when(status_col == _REJECTED, col("copies")))).alias(
                "rejected"
            ),
        )
        with self._store.transaction() as txn:
            txn.append(EDGES, observed.filter(status_col == _NAMES_FOLDER))
            if metrics.get["oddly_coded"]:
                txn.append(
                    NONSTANDARD_CODE_EDGES,
                    new_edges.filter((status_col == _ODDLY_CODED) & ~is_path_safe),
                )

            metadata = txn.notes
            nodes_added = metadata.pop("nodes_added", 0)
            edges_added = metrics.get["added"]
            metadata["finished_load"] = load_no
            metadata["total_nodes"] = metadata.get("total_nodes", 0) + nodes_added
            metadata["total_edges"] = metadata.get("total_edges", 0) + edges_added
            entry = (load_no, nodes_added, edges_added, metrics.get["rejected"])
            txn.append(
                LEDGER,
                self._ledger_row(
                    *entry, metadata["total_nodes"], metadata["total_edges"]
                ),
            )

    def _ledger_row(self, *values: int) -> DataFrame:
        return (
            self._store.spark.range(1, numPartitions=1)
            .select(*map(_bigint_literal, values))
            .toDF(*_LEDGER_COLUMNS)
        )


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
