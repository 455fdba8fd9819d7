"""Backfills that replay historical rows or files through a streaming job in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader

from theragraph.session import stream_session
from theragraph.sources.filesystem import FileSystem
from theragraph.sources.line_archive import unpack_archive_table
from theragraph.sources.tables import read_table
from theragraph.sources.tsv import scan_text
from theragraph.sources.workspace import new_scratch_dir
from theragraph.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


class Backlog:
    """Historical input staged in the workspace and moved, one directory at a time, to a stream's landing directory."""

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        read_stream: Callable[[DataStreamReader, str], DataFrame],
    ):
        self._files = FileSystem(spark, staging_dir)
        self._waiting = staging_dir
        self._names = self._files.names(staging_dir)
        self._landing = new_scratch_dir(spark, "landing")
        self._files.make_folder(self._landing)
        self.stream = read_stream(stream_session(spark).readStream, self._landing)

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, table: str) -> "Backlog":
        """Create a backlog by hash-partitioning an input table into similarly sized batches, ignoring row order."""
        df = read_table(spark, data_dir, table)
        staging_dir = new_scratch_dir(spark, table)
        partition_id = pmod(xxhash64(*df.columns), lit(NUM_REPLAY_BATCHES))
        df.withColumn("portion", partition_id).write.partitionBy("portion").parquet(
            staging_dir
        )

        def read_stream(reader: DataStreamReader, path: str) -> DataFrame:
            return reader.schema(df.schema).parquet(path, recursiveFileLookup=True)

        return cls(spark, staging_dir, read_stream)

    @classmethod
    def of_archive(cls, spark: SparkSession, data_dir: str, table: str) -> "Backlog":
        """Create a backlog from the files in a line archive. Each file is delivered atomically."""
        return cls(spark, unpack_archive_table(spark, data_dir, table), scan_text)

    def deliver(self, batch_index: int) -> None:
        """Move one batch of staged input to the landing directory."""
        for name in self._names[batch_index::NUM_REPLAY_BATCHES]:
            self._files.move(f"{self._waiting}/{name}", f"{self._landing}/{name}")


def replay(job: StreamJob, *backlogs: Backlog) -> DataFrame:
    """Run a job over all input in the backlogs and return its result.

    Like a scheduled job, it stops after each batch and restarts from its checkpoint for the next.
    """
    for batch_index in range(NUM_REPLAY_BATCHES):
        for backlog in backlogs:
            backlog.deliver(batch_index)
        job.catch_up(*(backlog.stream for backlog in backlogs))
    return job.result()
