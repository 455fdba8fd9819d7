"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from theragraph.graph import Graph

SCHEMAS = {
    "raw_nodes": "ord bigint, id string, name string, kind string",
    "raw_edges": "ord bigint, source string, metaedge string, target string",
    "node_updates": "ord bigint, load_no bigint, id string, name string, kind string",
    "edge_updates": (
        "ord bigint, load_no bigint, source string, metaedge string, target string, curated_at timestamp"
    ),
    "node_lines": "ord bigint, file_name string, line string",
    "edge_lines": "ord bigint, file_name string, line string",
    "edge_types": "metaedge string, source_kind string, verb string, target_kind string",
    "lookup_requests": (
        "request_id bigint, caller_id bigint, command string, argument string, "
        "requested_at timestamp, logged_at timestamp"
    ),
    "pair_reviews": "review_id bigint, compound_id string, disease_id string, opened_at timestamp, verdict int",
}

FIRST_LOAD = 0
LOAD_ORDER_TYPE = "struct<load_no:bigint,ord:bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_first_release(spark: SparkSession, data_dir: str) -> Graph:
    """Read the initial release of the graph."""
    return Graph(
        read_table(spark, data_dir, "raw_nodes"),
        read_table(spark, data_dir, "raw_edges"),
    )


def read_incremental_loads(spark: SparkSession, data_dir: str) -> Graph:
    """Read the node and edge updates that follow the first release, each with its `load_no`."""
    return Graph(
        read_table(spark, data_dir, "node_updates"),
        read_table(spark, data_dir, "edge_updates"),
    )


def with_load_order(df: DataFrame) -> DataFrame:
    """Make `ord` comparable across loads. If the `load_no` column is missing, it defaults to `FIRST_LOAD`."""
    if "load_no" not in df.columns:
        df = df.withColumn("load_no", lit(FIRST_LOAD).cast("bigint"))
    return df.withColumn("ord", struct("load_no", "ord"))


def read_latest_release(spark: SparkSession, data_dir: str) -> Graph:
    """Union the first release and all incremental loads into one graph with a `load_no` on every row."""
    initial = read_first_release(spark, data_dir)
    updates = read_incremental_loads(spark, data_dir)
    return Graph(
        with_load_order(initial.nodes).unionByName(with_load_order(updates.nodes)),
        with_load_order(initial.edges).unionByName(
            with_load_order(updates.edges).drop("curated_at")
        ),
    )
