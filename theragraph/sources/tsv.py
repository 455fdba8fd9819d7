"""Readers for node and edge TSV files with per-file headers.

Spark's CSV reader applies one header to all files, but source files differ in column order and count. They are
therefore scanned as splittable text, and each line is joined with its file's header.

A file too large for one writer may arrive as a `file_name=<name>` directory of ordered part files. It is read as
one logical file whose header is the first line of the first part.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    broadcast,
    col,
    expr,
    first,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    row_number,
    size,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from theragraph.concurrency import run_concurrently
from theragraph.functions.tsv import drop_carriage_return, split_plain, split_quoted
from theragraph.graph import Graph
from theragraph.operators.filters import edges_of_type
from theragraph.operators.joins import lookup
from theragraph.sources.filesystem import FileSystem
from theragraph.sources.workspace import materialize, materialize_with_metric
from theragraph.vocabulary import NODE_FIELDS, TRIPLE

logger = logging.getLogger(__name__)

# A file, directory or glob, or a list of these.
Paths = str | list[str]

# Hidden marker file for a directory whose files contain newlines inside quoted fields.
MULTILINE_MARKER = "_MULTILINE"

# The placeholder Spark uses in directory names for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_NAME_PARTITION_PATTERN = r"/file_name=([^/]*)/[^/]*$"
_MAX_NAMES_IN_WARNING = 20


@dataclass(frozen=True)
class FileSpec:
    """The expected columns for a file type.

    Parsing by header skips files that lack any `required` column. Parsing by position skips lines with missing
    fields, and also lines with extra fields unless `surplus_allowed` is set.
    """

    name: str
    fields: tuple[str, ...]
    required: tuple[str, ...]
    surplus_allowed: bool

    def is_usable(self, columns: Column) -> Column:
        """Check whether an array of column names contains all required columns."""
        return size(array_except(lit(list(self.required)), columns)) == 0


NODE_FILES = FileSpec("nodes", NODE_FIELDS, required=("id",), surplus_allowed=True)
EDGE_FILES = FileSpec("edges", TRIPLE, required=TRIPLE, surplus_allowed=False)


def scan_text(reader: DataFrameReader | DataStreamReader, paths: Paths) -> DataFrame:
    """Read UTF-8 files as `(path, block, line)` with a batch or streaming reader."""
    text = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    lines = text.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        drop_carriage_return(col("value")),
    )
    return lines.toDF("path", "block", "line")


def add_row_id(df: DataFrame) -> DataFrame:
    """Add a `row` id that increases within each file block. Must be applied to the scan before any shuffle."""
    return df.withColumn("row", monotonically_increasing_id())


class TsvFiles:
    """TSV files of one type, represented as lines with row ids. `ord` sorts rows by file name and then by line.

    `lines` and `by_header` use row ids to distinguish the header from its duplicates, so their input must be
    materialized to keep the ids stable across reads. The other readers can scan the source files directly.
    """

    def __init__(
        self, lines: DataFrame, kind: FileSpec, first_lines: DataFrame | None = None
    ):
        self.kind = kind
        self._lines = lines
        parts = _describe_parts(lines if first_lines is None else first_lines, kind)
        self._parts, self.unusable_count = materialize_with_metric(
            parts, expr("count_if(opens_file and not usable)")
        )

    @classmethod
    def open(cls, spark: SparkSession, paths: Paths, kind: FileSpec) -> "TsvFiles":
        """Scan the files under `paths`, assign row ids and materialize the lines in the workspace."""
        lines = materialize(add_row_id(scan_text(spark.read, paths)))
        # Aggregate the numeric row ids and join back, since aggregating strings would make Spark sort all lines.
        first_rows = (
            lines.filter("block = 0")
            .groupBy("path")
            .agg(F.min("row").alias("row"))
            .select("row")
        )
        return cls(lines, kind, lines.join(broadcast(first_rows), "row", "semi"))

    @classmethod
    def in_place(cls, spark: SparkSession, paths: Paths, kind: FileSpec) -> "TsvFiles":
        """Materialize only the header metadata, for use with `by_position` and `by_header_without_repeats`."""
        return cls(add_row_id(scan_text(spark.read, paths)), kind)

    def unusable(self) -> DataFrame:
        """Return `(file_name, header)` for files that lack a required column."""
        return self._parts.filter("opens_file and not usable").select(
            "file_name", "header"
        )

    def lines(self) -> DataFrame:
        """Return every line with its file's header: `(file_name, header, is_first, line)`."""
        return self._located(self._parts).select(
            "file_name", "header", "is_first", "line"
        )

    def by_header(self) -> DataFrame:
        """Parse non-empty lines after the header into `(file_name, ord, *fields)` by column name, respecting quotes.

        Missing columns and fields become empty strings. Files that lack a required column are skipped with a warning.
        """
        self._warn_of_unusable_files()
        return self._bind_by_header(
            self._located(self._parts.filter("usable")).filter("not is_first")
        )

    def by_header_without_repeats(self) -> DataFrame:
        """Like `by_header`, but also drop the repeated header lines found in concatenated files."""
        self._warn_of_unusable_files()
        return self._bind_by_header(
            self._located(self._parts.filter("usable")).filter("line != header")
        )

    def by_position(self) -> DataFrame:
        """Parse lines with a valid field count into `(file_name, ord, *fields)` by position, ignoring column names.

        Quotes are treated as literal text, and every line equal to the header is dropped.
        """
        df = (
            self._located(self._parts)
            .filter("line != header")
            .withColumn("values", split_plain("line"))
        )
        field_count = size("values")
        expected = len(self.kind.fields)
        valid_df = df.filter(
            field_count >= expected
            if self.kind.surplus_allowed
            else field_count == expected
        )
        fields = (
            get("values", index).alias(name)
            for index, name in enumerate(self.kind.fields)
        )
        return valid_df.select("file_name", "ord", *fields)

    def _located(self, parts: DataFrame) -> DataFrame:
        return lookup(self._lines, parts, "path").selectExpr(
            "*",
            "struct(file_name, part_no, block, row) as ord",
            "opens_file and row = first_row as is_first",
        )

    def _bind_by_header(self, lines: DataFrame) -> DataFrame:
        df = lines.filter("line != ''").withColumn("values", split_quoted(col("line")))
        fields = (
            f"coalesce(get(values, places.{name}), '') as {name}"
            for name in self.kind.fields
        )
        return df.selectExpr("file_name", "ord", *fields)

    def _warn_of_unusable_files(self) -> None:
        if self.unusable_count:
            names = [
                row.file_name
                for row in self.unusable()
                .orderBy("file_name")
                .take(_MAX_NAMES_IN_WARNING)
            ]
            logger.warning(
                "Skipping %d file(s) of %s without the columns %s, among them: %s",
                self.unusable_count,
                self.kind.name,
                ", ".join(self.kind.required),
                ", ".join(names),
            )


def scan_graph_files(
    spark: SparkSession, node_files: Paths, edge_files: Paths
) -> list[TsvFiles]:
    """Scan node files and edge files concurrently and return them in that order."""
    return run_concurrently(
        spark,
        lambda: TsvFiles.open(spark, node_files, NODE_FILES),
        lambda: TsvFiles.open(spark, edge_files, EDGE_FILES),
    )


def read_graph_files(
    spark: SparkSession,
    node_files: Paths,
    edge_files: Paths,
    multiline: bool = False,
    codes: Sequence[str] | None = None,
) -> Graph:
    """Read node and edge files by header. If `codes` is given, edges are filtered to them and are not materialized.

    With `multiline`, or in a directory containing `MULTILINE_MARKER`, quoted fields may contain newlines. Such files
    are not splittable, so each should be of moderate size, and all files of a type must have the same header, as
    exported files do.
    """

    def read(paths: Paths, kind: FileSpec, in_place: bool) -> DataFrame:
        if multiline or _has_multiline_marker(spark, paths):
            return _read_records(spark, paths, kind.fields)
        if in_place:
            return TsvFiles.in_place(spark, paths, kind).by_header_without_repeats()
        return TsvFiles.open(spark, paths, kind).by_header()

    nodes, edges = run_concurrently(
        spark,
        lambda: read(node_files, NODE_FILES, False),
        lambda: read(edge_files, EDGE_FILES, codes is not None),
    )
    return Graph(nodes, edges if codes is None else edges_of_type(edges, codes))


def _has_multiline_marker(spark: SparkSession, paths: Paths) -> bool:
    """Check whether any path or its parent directory contains `MULTILINE_MARKER`."""
    path_list = [paths] if isinstance(paths, str) else paths
    folders = {folder for path in path_list for folder in (path, f"{path}/..")}
    return any(
        FileSystem(spark, folder).last_match(f"{folder}/{MULTILINE_MARKER}")
        for folder in folders
    )


def _read_records(
    spark: SparkSession, paths: Paths, fields: Sequence[str]
) -> DataFrame:
    records = spark.read.csv(
        paths,
        sep="\t",
        lineSep="\n",
        escape='"',
        header=True,
        multiLine=True,
        enforceSchema=False,
    )
    sort_key = struct("_metadata.file_path", monotonically_increasing_id().alias("row"))
    return records.select(sort_key.alias("ord"), *fields).fillna("", list(fields))


def _describe_parts(lines: DataFrame, kind: FileSpec) -> DataFrame:
    """Return one row per physical file with its logical file's name, header and field indexes."""
    first_lines = (
        lines.filter("block = 0")
        .groupBy("path")
        .agg(F.min("row").alias("first_row"), min_by("line", "row").alias("first_line"))
    )
    path = col("path")
    is_part = path.rlike(_FILE_NAME_PARTITION_PATTERN)
    # Decode twice: paths are URI-encoded, and the writer also escapes partition values.
    partition_value = _unescape(
        _unescape(regexp_extract(path, _FILE_NAME_PARTITION_PATTERN, 1))
    )
    partition_value = when(partition_value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        partition_value
    )
    files_df = first_lines.withColumns(
        {
            "file_name": when(is_part, partition_value).otherwise(
                _unescape(substring_index(path, "/", -1))
            ),
            "file": when(is_part, regexp_replace(path, "/[^/]*$", "")).otherwise(path),
        }
    )
    part_order = ["file", length(path), path]
    file_window = Window.partitionBy("file_name", "file").orderBy(*part_order)
    parts = files_df.select(
        "path",
        "file_name",
        "first_row",
        row_number()
        .over(Window.partitionBy("file_name").orderBy(*part_order))
        .alias("part_no"),
        (row_number().over(file_window) == 1).alias("opens_file"),
        first("first_line").over(file_window).alias("header"),
    ).withColumn("columns", split_quoted(col("header")))
    columns = col("columns")
    field_indexes = struct(
        *(_last_index_of(columns, name).alias(name) for name in kind.fields)
    )
    return parts.withColumns(
        {"places": field_indexes, "usable": kind.is_usable(columns)}
    ).drop("columns")


def _last_index_of(columns: Column, name: str) -> Column:
    return (size(columns) - nullifzero(array_position(reverse(columns), name))).cast(
        "int"
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
