"""Read and unpack source files archived as tables of lines: `(ord, file_name, line)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, regexp_replace

from theragraph.concurrency import run_concurrently
from theragraph.functions.tsv import drop_carriage_return
from theragraph.operators.joins import lookup, estimate_task_count
from theragraph.sources.tables import read_table
from theragraph.sources.workspace import new_scratch_dir


def read_archived_lines(archive: DataFrame) -> DataFrame:
    """Return the same output as `TsvFiles.lines` without unpacking the archive.

    As in a file scan, a leading byte-order mark is treated as an encoding marker and stripped from the header.
    """
    lines = archive.withColumn("line", drop_carriage_return(col("line")))
    header = regexp_replace(min_by("line", "ord"), r"\A\uFEFF", "").alias("header")
    headers = lines.groupBy("file_name").agg(F.min("ord").alias("first_ord"), header)
    return lookup(lines, headers, "file_name").selectExpr(
        "file_name", "header", "ord = first_ord as is_first", "line"
    )


def unpack_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines as text files under a new directory.

    Each file becomes a directory of ordered part files, so large files can be written in parallel.
    """
    num_tasks = estimate_task_count(lines)
    partition_args = (
        [num_tasks]
        if num_tasks > lines.sparkSession.sparkContext.defaultParallelism
        else []
    )
    sorted_df = lines.repartitionByRange(
        *partition_args, "file_name", "ord"
    ).sortWithinPartitions("file_name", "ord")
    writer = sorted_df.select("file_name", "line").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("file_name").text(folder, lineSep="\n")


def unpack_archive_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Unpack an archive table into the workspace and return the output directory."""
    output_dir = new_scratch_dir(spark, table)
    unpack_lines(read_table(spark, data_dir, table), output_dir)
    return output_dir


def unpack_release(spark: SparkSession, data_dir: str) -> list[str]:
    """Unpack the node and edge archives concurrently and return their output directories in that order."""
    return run_concurrently(
        spark,
        lambda: unpack_archive_table(spark, data_dir, "node_lines"),
        lambda: unpack_archive_table(spark, data_dir, "edge_lines"),
    )
