"""Test WARC write/read round trips, and the merged capture index against an in-memory sort."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

from tests.llm.made_up import (
    PAGE_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from theragraph.llm.capture_index import build_capture_index, merge_runs, url_key
from theragraph.llm.queries import archived_captures
from theragraph.llm.warc import read_archives, write_archives


def payload_digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://me@example.org:80", "org,example)/"),
        ("http://m.example.org:8080/a@b", "org,example,m:8080)/a@b"),
        ("about:Blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(strained_spark, tmp_path):
    # Synthetic payload that mimics the boundary between two WARC records.
    boundary_html = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    long_html = generate_text(random.Random(1), 200_000)
    rows = [
        (5, "http://example.org/a b\r\nX: y", boundary_html),
        (None, "http://example.org/", boundary_html),
        (3, None, None),
        (4, "", ""),
        (8, "http://example.org/long", long_html),
        (8, "http://example.org/long", long_html),
        (None, "http://example.org/alone", "alone"),
    ]
    archive_dir = str(tmp_path / "an archive")
    files = write_archives(
        with_conflicting_columns(table(strained_spark, rows, PAGE_SCHEMA)), archive_dir
    )
    assert files.agg(F.sum("records")).first()[0] == len(rows)
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "string(payload)",
        "payload_bytes",
        "payload_digest",
    )
    expected = [
        (
            5,
            "http://example.org/a%20b%0D%0AX:%20y",
            "response",
            None,
            boundary_html,
            boundary_html,
        ),
        (None, "http://example.org/", "revisit", 5, None, boundary_html),
        (3, "about:blank", "response", None, "", ""),
        (4, "about:blank", "revisit", 3, None, ""),
        (8, "http://example.org/long", "response", None, long_html, long_html),
        (8, "http://example.org/long", "revisit", 8, None, long_html),
        (None, "http://example.org/alone", "response", None, "alone", "alone"),
    ]
    actual = Counter(
        map(
            tuple,
            read_archives(strained_spark, archive_dir).selectExpr(*columns).collect(),
        )
    )
    assert actual == Counter(
        (*row[:-1], len(row[-1].encode()), payload_digest(row[-1])) for row in expected
    )
    index = build_capture_index(strained_spark, archive_dir).collect()
    assert sorted(row.position for row in index) == list(range(len(rows)))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (i, "http://example.org/", html)
        for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(table(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3)
    records = read_archives(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.refers_to for row in records] == [None] * 3 + [2]


def test_capture_index_merges_two_crawls_in_order(spark, tmp_path):
    rng = random.Random(2)
    hosts = ["hot.example.org"] * 10 + [
        f"{name}.example.org" for name in "abcdefghé😀ｚ"
    ]
    rows = [
        (i, f"https://{rng.choice(hosts)}/", str(rng.randrange(50)), rng.randrange(30))
        for i in range(600)
    ]
    for crawl in (rows[:250], rows[250:]):
        pages = table(spark, crawl, f"{PAGE_SCHEMA}, second long")
        write_archives(
            pages, str(tmp_path), timestamp_seconds("second"), max_file_bytes=10_000
        )
    index = (
        build_capture_index(spark, str(tmp_path), captures_per_task=40)
        .orderBy("position")
        .collect()
    )

    assert [row.position for row in index] == list(range(600))
    assert [row.page_id for row in index] == sorted(
        range(600), key=lambda i: (url_key(rows[i][1]), rows[i][3], i)
    )
    running_counts = Counter()
    totals = Counter(row.url_key for row in index)
    for row in index:
        running_counts[row.url_key] += 1
        assert (row.capture_no, row.captures) == (
            running_counts[row.url_key],
            totals[row.url_key],
        )
        record = gzip.decompress(
            (tmp_path / Path(row.file).name).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {row.record_id}".encode() in record
        )
    assert len({row.file for row in index}) > 10


def test_truncated_archive_raises(spark, tmp_path):
    # Synthetic record, intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")[:-9]
    )
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_archived_captures_on_sample_data(spark, medium_dir):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    min_ids = {row.html: row.page_id for row in sorted(pages, reverse=True)}
    record_info = {
        i: ("response", None) if min_ids[html] == i else ("revisit", min_ids[html])
        for i, _, html in pages
    }
    expected = [
        (i, len(html.encode()), payload_digest(html), *record_info[i])
        for i, _, html in pages
    ]
    assert sorted(
        row[:5] for row in archived_captures(spark, medium_dir).collect()
    ) == sorted(expected)


def test_empty_input(spark, tmp_path):
    assert (
        write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none")).count()
        == 0
    )
    assert build_capture_index(spark, str(tmp_path / "none")).count() == 0
