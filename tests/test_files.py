"""Test reading and writing TSV files."""

import csv
import itertools
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.building import (
    create_df,
    numbered,
    read_part_files,
    collect_sorted,
    write_lines,
)
from theragraph.functions.tsv import join_quoted, split_quoted
from theragraph.sources import tsv
from theragraph.sources.line_archive import unpack_lines
from theragraph.sources.tsv import EDGE_FILES, NODE_FILES, TsvFiles, scan_graph_files


def test_split_quoted_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a"\t\\', repeat=length)
    ]
    for line, fields in (
        create_df(spark, zip(lines), "line string")
        .select("line", split_quoted(col("line")))
        .collect()
    ):
        assert fields == next(csv.reader([line], delimiter="\t"))


def test_large_quoted_field_round_trips(spark):
    name = 'a"\t' * 200_000
    df = create_df(spark, [("x", name)], "id string, name string")
    assert df.select(split_quoted(join_quoted("id", "name"))).first()[0] == ["x", name]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_malformed_lines_by_header_and_by_position(spark, tmp_path, ending):
    # The lines are malformed on purpose.
    lines = [
        "id\tname\tkind",
        "a\t\tc",
        "a\tb",
        "a\tb\tc\td",
        'a\t"x ""y"""\tc',
        'a\t"x\ty"\tc',
        "id\tname\tkind",
        "",
    ]
    path = write_lines(tmp_path / "rows.tsv", lines, ending)

    def collect_in_order(df: DataFrame) -> list[str]:
        return ["|".join(row[2:]) for row in df.orderBy("ord").collect()]

    nodes, edges = scan_graph_files(spark, path, path)
    assert collect_in_order(nodes.by_header()) == [
        "a||c",
        "a|b|",
        "a|b|c",
        'a|x "y"|c',
        "a|x\ty|c",
        "id|name|kind",
    ]
    assert collect_in_order(nodes.by_position()) == [
        "a||c",
        "a|b|c",
        'a|"x ""y"""|c',
        'a|"x|y"',
    ]
    assert collect_in_order(edges.by_position()) == ["a||c", 'a|"x ""y"""|c']


@pytest.mark.parametrize(
    ("scan", "read"),
    [
        (TsvFiles.open, TsvFiles.by_header),
        (TsvFiles.in_place, TsvFiles.by_header_without_repeats),
    ],
)
def test_split_files_preserve_per_file_header_and_line_order(
    scattered_spark, tmp_path, scan, read
):
    write_lines(
        tmp_path / "z" / "a+1 %.tsv",
        ["id\tname", *(f"{i}\tfirst" for i in range(3000))],
    )
    write_lines(
        tmp_path / "b.tsv", ["name\tid", *(f"second\t{i}" for i in range(3000, 5000))]
    )
    rows = (
        read(scan(scattered_spark, str(tmp_path), NODE_FILES)).orderBy("ord").collect()
    )
    assert [row.id for row in rows] == [str(i) for i in range(5000)]
    assert {(row.file_name, row.name) for row in rows} == {
        ("a+1 %.tsv", "first"),
        ("b.tsv", "second"),
    }


def test_files_without_a_required_column_are_reported_and_skipped(
    spark, tmp_path, caplog
):
    write_lines(tmp_path / "good.tsv", ["target\tsource\tmetaedge", "b\ta\tCtD"])
    write_lines(tmp_path / "bad.tsv", ["source\tmetaedge", "a\tCtD"])
    files = TsvFiles.open(spark, str(tmp_path), EDGE_FILES)
    assert collect_sorted(files.by_header().drop("ord")) == [
        ("good.tsv", "a", "CtD", "b")
    ]
    assert collect_sorted(files.unusable()) == [("bad.tsv", "source\tmetaedge")]
    assert "bad.tsv" in caplog.text


def test_sort_parallelism_scales_with_archive_size(spark, tmp_path):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", 300_000 // parallelism)
    unpack_lines(
        session.range(1000).selectExpr(
            "id as ord", "'a' as file_name", "string(id) as line"
        ),
        f"{tmp_path}/f",
    )
    assert len(list(tmp_path.glob("f/*/part-*"))) > parallelism
    assert read_part_files(f"{tmp_path}/f/file_name=a").split() == list(
        map(str, range(1000))
    )


def test_header_detection_sorts_only_first_lines(spark, tmp_path, monkeypatch):
    row_counts, describe = [], tsv._describe_parts
    monkeypatch.setattr(
        tsv,
        "_describe_parts",
        lambda df, kind: row_counts.append(df.count()) or describe(df, kind),
    )
    paths = [
        write_lines(tmp_path / name, ["id", *map(str, range(50))])
        for name in ("a.tsv", "b.tsv")
    ]
    assert TsvFiles.open(spark, paths, NODE_FILES).by_header().count() == 100
    assert row_counts == [2]
