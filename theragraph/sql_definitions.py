"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements are written for clarity, not scalability. They live in the `sql` directory next to their queries
and may use the common CTEs defined in `plans/sql/common_terms.sql`.
"""

from importlib import resources

_PACKAGE = resources.files("theragraph")
_SQL_DIRS = (_PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql")
_COMMON_CTES_PATH = _PACKAGE / "plans" / "sql" / "common_terms.sql"


def with_common_ctes(statement: str) -> str:
    """Prepend the common CTEs to make a statement self-contained."""
    return (
        f"WITH\n{_COMMON_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
    )


def load_sql_definitions() -> dict[str, str]:
    """Load each SQL definition as a self-contained statement, keyed by query name."""
    files = (
        file
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
        if file.name != _COMMON_CTES_PATH.name
    )
    sorted_files = sorted(files, key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): with_common_ctes(file.read_text("utf-8"))
        for file in sorted_files
    }
