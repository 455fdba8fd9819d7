"""Initial and incremental loads into the graph store."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from theragraph.graph import Graph
from theragraph.operators.ingest import compare_nodes
from theragraph.sources.graph_store import GraphStore
from theragraph.sources.line_archive import unpack_release
from theragraph.sources.tables import (
    FIRST_LOAD,
    read_first_release,
    with_load_order,
    read_incremental_loads,
)
from theragraph.sources.tsv import Paths, read_graph_files
from theragraph.sources.workspace import materialize_partitioned, new_scratch_dir


def load_graph_files(
    spark: SparkSession,
    node_files: Paths,
    edge_files: Paths,
    store_dir: str,
    multiline: bool = False,
) -> GraphStore:
    """Merge node and edge files into a store. The load is idempotent."""
    store = GraphStore(spark, store_dir)
    store.load(read_graph_files(spark, node_files, edge_files, multiline))
    return store


def iter_loads(initial: Graph, updates: Graph) -> Iterator[tuple[int, Graph]]:
    """Yield `(load_no, graph)` for the first release and then each incremental load, in load order."""
    yield FIRST_LOAD, initial
    updates = Graph(
        materialize_partitioned(updates.nodes, "load_no"),
        materialize_partitioned(updates.edges, "load_no"),
    )
    load_numbers = (
        updates.nodes.select("load_no")
        .unionByName(updates.edges.select("load_no"))
        .distinct()
    )
    for load_no in sorted(row.load_no for row in load_numbers.collect()):
        load_filter = col("load_no") == load_no
        yield load_no, Graph(
            updates.nodes.filter(load_filter), updates.edges.filter(load_filter)
        )


def apply_loads(
    store: GraphStore, initial: Graph, updates: Graph, pause_in_load: int | None = None
) -> None:
    """Apply pending loads to a store, resuming where the previous run stopped.

    If `pause_in_load` is set, stop after upserting the nodes of the first load with at least that number,
    deferring the much larger edge merge to the next run.
    """
    for load_no, batch in iter_loads(initial, updates):
        store.upsert_nodes(batch.nodes, load_no)
        if pause_in_load is not None and load_no >= pause_in_load:
            return
        store.merge_edges(batch.edges, load_no)


def read_graph_elements(store: GraphStore) -> DataFrame:
    """Read a store's nodes and edges as one table: `(element, category, id, target, name, first_load)`."""
    nodes = store.nodes().selectExpr(
        "'node' as element",
        "label as category",
        "id",
        "'' as target",
        "name",
        "first_load",
    )
    edges = store.edges().withColumnsRenamed({"metaedge": "category", "source": "id"})
    return nodes.unionByName(
        edges.withColumn("element", lit("edge")), allowMissingColumns=True
    )


def load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load node and edge files into a graph store, and return its contents."""
    store = load_graph_files(
        spark, *unpack_release(spark, data_dir), new_scratch_dir(spark, "graph")
    )
    return read_graph_elements(store).drop("first_load")


def merge_graph_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first release, merge the incremental loads in order, and return the store's contents."""
    store = GraphStore(spark, new_scratch_dir(spark, "graph"))
    apply_loads(
        store,
        read_first_release(spark, data_dir),
        read_incremental_loads(spark, data_dir),
    )
    return read_graph_elements(store)


def resume_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loads in two runs, pausing mid-load and then resuming, and return the load ledger."""
    store_dir = new_scratch_dir(spark, "graph")
    initial = read_first_release(spark, data_dir)
    updates = read_incremental_loads(spark, data_dir)
    apply_loads(
        GraphStore(spark, store_dir), initial, updates, pause_in_load=FIRST_LOAD + 1
    )
    reopened_store = GraphStore(spark, store_dir)
    apply_loads(reopened_store, initial, updates)
    return reopened_store.ledger()


def upsert_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incremental node rows as one batch, and return each stored node's change status."""
    store = GraphStore(spark, new_scratch_dir(spark, "graph"))
    store.upsert_nodes(read_first_release(spark, data_dir).nodes, FIRST_LOAD)
    previous_nodes = store.nodes()
    store.upsert_nodes(
        with_load_order(read_incremental_loads(spark, data_dir).nodes), FIRST_LOAD + 1
    )
    return compare_nodes(previous_nodes, store.nodes()).drop("first_load")
