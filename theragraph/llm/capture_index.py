"""Build an index of web archive captures, globally sorted by URL key and time, using an external merge sort.

Tasks read the archives and write sorted runs of bounded length to shared storage. Spark then range-partitions the
entries, and one task per partition merges its slice of every run with a loser tree. Partitioning uses the full sort
key, so the captures of a hot URL are spread across several partitions.
"""

import functools
import itertools
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from theragraph.llm.warc import CAPTURE_SCHEMA, list_archives, read_records
from theragraph.operators.joins import lookup
from theragraph.session import task_count
from theragraph.sources.workspace import materialize, materialize_with_count

Item = TypeVar("Item")

CAPTURES_PER_TASK = 100_000

_SORT_COLUMNS = ("url_key", "captured_at", "page_id", "record_id")
# `part` is the run id before the merge and the partition id after it. `place` is the row index within the part.
_ENTRY_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        *CAPTURE_SCHEMA,
        ("part", pa.int64()),
        ("place", pa.int64()),
    ]
)
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.DOTALL,
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str) -> str:
    """Canonicalize a URL to a lowercase SURT-style key, so equivalent URLs match and a site's hosts sort together.

    `https://www.Example.org/a?y=1&x=2#top` becomes `org,example)/a?x=2&y=1`. Input without a host is only lowercased.
    """
    match = _URL_PATTERN.fullmatch(url.lower())
    if not match:
        return url.lower()
    scheme, host, port, path, query = match.groups("")
    reversed_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{'' if port == _DEFAULT_PORTS.get(scheme) else port}){path or '/'}{sorted_query}"


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree (Knuth, 1973), using one comparison per item per tree level.

    Each internal node stores the run that lost the comparison there. When the winning run advances to its next item,
    only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    num_runs = len(iterators)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def build_capture_index(
    spark: SparkSession, folder: str, captures_per_task: int = CAPTURES_PER_TASK
) -> DataFrame:
    """Return every capture in a folder of archives, with its `url_key` and 0-based global `position`.

    `captures` is the number of captures for the URL key, and `capture_no` is the 1-based row number within it. Ties on
    key and time are broken by page id (nulls first), then record id. Returns no rows if the folder has no archives.
    """
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    build_runs = functools.partial(_sorted_runs, length=captures_per_task)
    runs, num_captures = materialize_with_count(
        list_archives(spark, folder).mapInArrow(build_runs, schema)
    )
    num_partitions = max(math.ceil(num_captures / captures_per_task), task_count(spark))
    merged = materialize(
        runs.repartitionByRange(num_partitions, *_SORT_COLUMNS).mapInArrow(
            _merge_range, schema
        )
    )

    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        merged.groupBy("part").count().select("part", partition_offset.alias("earlier"))
    )
    index = lookup(merged, materialize(offsets), "part").withColumn(
        "position", expr("earlier + place")
    )
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("start"), count("*").alias("captures")
    )
    numbered = lookup(index, url_stats, "url_key").withColumn(
        "capture_no", expr("position - start + 1")
    )
    return numbered.select(
        "position", "url_key", "capture_no", "captures", *CAPTURE_SCHEMA.names
    )


def _sort_key(
    key: str, time: datetime | int, page_id: int | None, record_id: str
) -> tuple:
    """Return a Python sort key that matches Spark's ordering on `_SORT_COLUMNS`."""
    return key, time, -math.inf if page_id is None else page_id, record_id


def _sorted_runs(
    files: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    entries = (
        {"url_key": url_key(record.capture["url"]), **record.capture}
        for record in read_records(files)
    )
    run_id = TaskContext.get().partitionId() << 32
    while run := list(itertools.islice(entries, length)):
        run.sort(key=lambda entry: _sort_key(*(entry[name] for name in _SORT_COLUMNS)))
        yield from _to_partition_batches(
            pa.Table.from_pylist(run, _ENTRY_SCHEMA), run_id
        )
        run_id += 1


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    # A shuffle does not preserve row order, so restore each run by sorting on run id and row index.
    entries = pa.Table.from_batches(batches).sort_by(
        [("part", "ascending"), ("place", "ascending")]
    )
    columns = [
        entries[name].cast(pa.int64()) if name == "captured_at" else entries[name]
        for name in _SORT_COLUMNS
    ]
    keys = [
        (*key, row)
        for row, key in enumerate(
            map(_sort_key, *(column.to_pylist() for column in columns))
        )
    ]
    run_boundaries = [
        0,
        *(np.flatnonzero(np.diff(entries["part"].to_numpy())) + 1),
        len(keys),
    ]
    merged = merge_runs(
        [keys[start:end] for start, end in itertools.pairwise(run_boundaries)]
    )
    yield from _to_partition_batches(
        entries.take([key[-1] for key in merged]), TaskContext.get().partitionId()
    )


def _to_partition_batches(entries: pa.Table, part_id: int) -> list[pa.RecordBatch]:
    index_columns = [
        pa.array(np.full(len(entries), part_id)),
        pa.array(np.arange(len(entries))),
    ]
    return pa.table(
        [*entries.drop_columns(["part", "place"]).columns, *index_columns],
        _ENTRY_SCHEMA,
    ).to_batches()
