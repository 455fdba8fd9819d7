"""Base classes and helpers for streaming jobs that apply each micro-batch to their tables exactly once."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from theragraph.graph import Graph
from theragraph.sources.store import Store, Transaction
from theragraph.sources.workspace import materialize, short_lived_workspace


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first micro-batch that contains it.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines them before the
    shuffle. In a stream, `current_timestamp` is the batch timestamp, so a row is new if its min and max are equal.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg(expr("min(_batch) = max(_batch) as _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    The batch ID is committed atomically with the batch's writes. If the job stops between that commit and Spark's
    checkpoint commit, Spark replays the batch and the job skips it as already applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = Store(spark, f"{folder}/tables")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations managed by Spark."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        """Write the changes for a prepared micro-batch. `self.store` still reads the pre-batch snapshot."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output table."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query from its last checkpoint, with an optional trigger such as `processingTime="1 minute"`."""
        self.store = Store(self.spark, self.store.root)
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.process_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if it has already been committed."""
        if batch_id <= self.store.notes.get("batch_id", -1):
            # Spark only updates its state store for batches that are fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_workspace(self.spark), self.store.transaction() as txn:
            # Use the job's session, since adaptive query execution is disabled in the streaming session.
            self.apply(materialize(batch, self.spark), txn)
            txn.notes["batch_id"] = batch_id


class SeededStreamJob(StreamJob):
    """A streaming job whose tables are initialized from an existing graph."""

    @abstractmethod
    def apply_seed(self, graph: Graph, txn: Transaction) -> None:
        """Write the initial table contents, before the first micro-batch."""

    def seed(self, graph: Graph) -> "SeededStreamJob":
        """Initialize the tables from a graph, unless a previous run has already seeded them."""
        if not self.store.notes.get("seeded"):
            with short_lived_workspace(self.spark), self.store.transaction() as txn:
                self.apply_seed(graph, txn)
                txn.notes["seeded"] = True
        return self
