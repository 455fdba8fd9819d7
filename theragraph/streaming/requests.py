"""Streaming jobs that process lookup requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from theragraph.operators.degrees import count_rows
from theragraph.operators.joins import semi_join, lookup
from theragraph.operators.ranking import top_k_per_group
from theragraph.operators.requests import (
    CANDIDATES_COMMAND,
    PROFILE_COMMAND,
    requests_for,
)
from theragraph.plans.profiles import build_first_release_profile_store
from theragraph.sources.folds import aggregate_by_key, keep_latest
from theragraph.sources.profile_store import LENGTH_COLUMNS, ProfileStore, list_lengths
from theragraph.sources.store import Table, Transaction
from theragraph.sources.workspace import new_scratch_dir
from theragraph.streaming.job import StreamJob, deduplicate_stream
from theragraph.streaming.replay import Backlog, replay
from theragraph.vocabulary import DISEASE, id_prefix

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
TOP_N_PER_WINDOW = 5
SESSION_GAP_SECONDS = 30 * 60

_WINDOW_KEY = ["window_start", "disease_id"]
_SESSION_KEY = ["caller_id", "session_start"]
_SESSION_COUNTS = ("request_count", "profile_requests", "candidate_requests")


class ProfileRequestJob(StreamJob):
    """Answers each profile request exactly once, using the profile store's contents at processing time."""

    ANSWERS = Table(
        "answers",
        "request_id bigint, status string, disease_name string, "
        "drug_count bigint, gene_count bigint, anatomy_count bigint",
    )

    def __init__(self, spark: SparkSession, folder: str, profile_folder: str):
        super().__init__(spark, folder)
        self.profile_folder = profile_folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return deduplicate_stream(
            requests_for(*streams, PROFILE_COMMAND).select("request_id", "argument")
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        profiles = ProfileStore(self.spark, self.profile_folder).read()
        summaries = profiles.select("disease_id", "name", *list_lengths())
        requested_summaries = semi_join(
            summaries.toDF("argument", "disease_name", *LENGTH_COLUMNS.values()),
            batch,
            ["argument"],
        )
        status = (
            when(isnull("argument"), "blank")
            .when(isnull("drug_count"), "not_found")
            .otherwise("found")
        )
        txn.append(
            self.ANSWERS,
            lookup(batch, requested_summaries, "argument", "left").withColumn(
                "status", status
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.ANSWERS)


class PopularDiseasesJob(StreamJob):
    """Maintains the top N most requested diseases per sliding window.

    Counts only increase, so only a window's previous top N and the diseases in the current batch need reranking.
    """

    COUNTS = Table(
        "request_counts",
        "window_start timestamp, disease_id string, request_count bigint",
        fold=aggregate_by_key(_WINDOW_KEY, request_count="sum"),
    )
    LEADERS = Table(
        "leaders",
        "window_start timestamp, rank int, disease_id string, request_count bigint",
        fold=keep_latest(["window_start", "rank"]),
    )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        requests = requests_for(*streams, PROFILE_COMMAND, CANDIDATES_COMMAND)
        disease_requests = requests.filter(
            isnotnull("requested_at") & col("argument").startswith(id_prefix(DISEASE))
        )
        return deduplicate_stream(
            disease_requests.selectExpr(
                "request_id", "requested_at", "argument as disease_id"
            )
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        windowed_requests = batch.withColumn(
            "window_start", window("requested_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"]
        )
        count_deltas = txn.append(
            self.COUNTS, count_rows(windowed_requests, _WINDOW_KEY, "request_count")
        )
        updated_counts = self.COUNTS.fold(
            semi_join(
                self.store.read(self.COUNTS), count_deltas, _WINDOW_KEY
            ).unionByName(count_deltas)
        )
        previous_top_n = semi_join(self.result(), count_deltas, "window_start").drop(
            "rank"
        )
        counts = (
            updated_counts.unionByName(previous_top_n)
            .groupBy(*_WINDOW_KEY)
            .agg(F.max("request_count").alias("request_count"))
        )
        sort_order = [desc("request_count"), "disease_id"]
        txn.append(
            self.LEADERS,
            top_k_per_group(counts, ["window_start"], sort_order, TOP_N_PER_WINDOW),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.LEADERS)


class RequestSessionsJob(StreamJob):
    """Sessionizes requests per caller. A late-arriving request may extend an existing session or merge two."""

    SESSIONS = Table(
        "sessions",
        "caller_id bigint, session_start timestamp, session_end timestamp, "
        "request_count bigint, profile_requests bigint, candidate_requests bigint",
        fold=keep_latest(_SESSION_KEY),
    )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (requests,) = streams
        valid_requests = requests.dropna(subset=["caller_id", "requested_at"])
        return deduplicate_stream(
            valid_requests.select("request_id", "caller_id", "command", "requested_at")
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        existing_sessions = semi_join(self.result(), batch, ["caller_id"]).withColumn(
            "stored", lit(True)
        )
        intervals = existing_sessions.unionByName(
            _aggregate_requests_by_time_bucket(batch).withColumn("stored", lit(False))
        )
        txn.append(self.SESSIONS, _build_session_upserts(intervals))

    def result(self) -> DataFrame:
        return self.store.read(self.SESSIONS).filter("request_count > 0")


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each streamed profile request exactly once from the stored profiles."""
    job = ProfileRequestJob(
        spark,
        new_scratch_dir(spark, "answers"),
        build_first_release_profile_store(spark, data_dir).folder,
    )
    return replay(job, Backlog.of_table(spark, data_dir, "lookup_requests"))


def stream_popular_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most requested diseases in sliding windows, to choose which answers to precompute."""
    job = PopularDiseasesJob(spark, new_scratch_dir(spark, "popular-diseases"))
    return replay(job, Backlog.of_table(spark, data_dir, "lookup_requests"))


def stream_request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each caller's streamed lookups into research sessions."""
    job = RequestSessionsJob(spark, new_scratch_dir(spark, "sessions"))
    return replay(job, Backlog.of_table(spark, data_dir, "lookup_requests"))


def _aggregate_requests_by_time_bucket(requests: DataFrame) -> DataFrame:
    """Pre-aggregate requests by caller and time bucket. A bucket is one session gap long, so it cannot span sessions.

    Downstream window functions then see one row per caller and bucket, regardless of request volume.
    """
    time_bucket = floor(unix_seconds("requested_at") / SESSION_GAP_SECONDS).alias(
        "slot"
    )
    partial_sessions = requests.groupBy("caller_id", time_bucket).agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        count("*").alias("request_count"),
        count_if(col("command") == PROFILE_COMMAND).alias("profile_requests"),
        count_if(col("command") == CANDIDATES_COMMAND).alias("candidate_requests"),
    )
    return partial_sessions.drop("slot")


def _build_session_upserts(intervals: DataFrame) -> DataFrame:
    """Merge existing (`stored`) sessions with new partial sessions and return the rows to upsert.

    The result contains the new and updated sessions, plus zero-count tombstones for stored sessions merged into them.
    """
    caller_window = Window.partitionBy("caller_id").orderBy("session_start", "stored")
    max_previous_end = F.max(unix_micros("session_end")).over(
        caller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        unix_micros("session_start") - max_previous_end
        <= SESSION_GAP_SECONDS * 1_000_000
    )
    flagged_intervals = intervals.withColumn(
        "opens", ~coalesce(is_within_gap, lit(False))
    )
    sessionized_intervals = flagged_intervals.withColumn(
        "session_no", count_if("opens").over(caller_window)
    )

    session_window = Window.partitionBy("caller_id", "session_no")
    merged_sessions = sessionized_intervals.withColumns(
        {
            "changed": ~F.min("stored").over(session_window),
            "absorbed": col("stored")
            & (col("session_start") > F.min("session_start").over(session_window)),
            "session_end": F.max("session_end").over(session_window),
            **{
                column: when(
                    col("opens"), F.sum(column).over(session_window)
                ).otherwise(0)
                for column in _SESSION_COUNTS
            },
        }
    )
    return merged_sessions.filter("changed and (opens or absorbed)")
