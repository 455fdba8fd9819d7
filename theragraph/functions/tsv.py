"""Splitting and joining tab-separated lines with CSV quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long fields.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_TAB = rf'\t((?:"{_INSIDE_QUOTES}"?+)?+[^\t]*+)'
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})"?(.*)'


def split_plain(line: Column | str) -> Column:
    """Split a line on every tab, keeping empty fields. Quotes are treated as literal text."""
    return split(line, "\t", -1)


def split_quoted(line: Column) -> Column:
    """Split a line into fields. A field that starts with a quote may contain tabs and doubled quotes."""
    fields = regexp_extract_all(concat(lit("\t"), line), lit(_FIELD_AFTER_TAB), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split_plain(line)
    )


def join_quoted(*columns: str) -> Column:
    """Join columns into a TSV line, as the inverse of `split_quoted`. Nulls become empty fields."""
    return concat_ws("\t", *(_quote(coalesce(column, lit(""))) for column in columns))


def drop_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[\t"\r\n]'), quoted).otherwise(field)
