"""Comparing a query's rows with those of its SQL definition."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from theragraph.sources.tables import SCHEMAS
from theragraph.sql_definitions import load_sql_definitions, with_common_ctes

DEFINITIONS = load_sql_definitions()


def select(statement: str, data_dir: str) -> list[tuple]:
    """The rows of `SELECT statement`, which may use the definitions' common terms."""
    return _run_duckdb_query(with_common_ctes(f"SELECT {statement}"), data_dir)[1]


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> int:
    """Compare columns and rows, in any order and with rounding allowed for, and return the row count."""
    columns, expected_rows = _run_duckdb_query(DEFINITIONS[name], data_dir)
    assert result.columns == columns
    actual = _normalize_rows(row.values() for row in result.toArrow().to_pylist())
    expected = _normalize_rows(expected_rows)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected)
    return len(actual)


def _run_duckdb_query(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
            )
        relation = connection.sql(statement)
        return relation.columns, relation.fetchall()


def _normalize_rows(rows: Iterable[Iterable]) -> list[tuple]:
    plain = [tuple(map(_strip_timezone, row)) for row in rows]
    return sorted(
        plain,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8)
    return got == wanted
