"""Helpers for building small test inputs and collecting results as plain Python values."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from theragraph.graph import Graph
from theragraph.sources.tables import SCHEMAS


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def create_links_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    """Create a `(src, dst)` edge DataFrame with integer vertex IDs."""
    return create_df(spark, sorted(edges), "src bigint, dst bigint")


def create_graph(
    spark: SparkSession, edges: Sequence[tuple], nodes: Sequence[tuple] | None = None
) -> Graph:
    """Create a graph, preserving row order. Nodes default to the edge endpoints, with the ID prefix as their kind."""
    if nodes is None:
        node_ids = sorted(
            {node_id for source, _, target in edges for node_id in (source, target)}
        )
        nodes = [
            (node_id, node_id.partition("::")[2], node_id.partition("::")[0])
            for node_id in node_ids
        ]
    return Graph(
        create_df(spark, numbered(nodes), SCHEMAS["raw_nodes"]),
        create_df(spark, numbered(edges), SCHEMAS["raw_edges"]),
    )


def numbered(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a zero-based index to each row."""
    return [(index, *row) for index, row in enumerate(rows)]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def write_table(path: Path, rows: Iterable[tuple], schema: str) -> None:
    """Write rows to a single Parquet file."""
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to `folder`. Any table missing from `tables` is written empty."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    """Write a UTF-8 text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def read_part_files(folder: str) -> str:
    """Return the concatenated text of the part files in `folder`, in file name order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
