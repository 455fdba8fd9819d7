"""Look up rows by key or name, and resolve ids to names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from theragraph.operators.dedup import keep_last
from theragraph.operators.filters import nodes_of_kind
from theragraph.operators.joins import semi_join, lookup

# Keys to look up: a short list of values, a single-column DataFrame of any size, or None to match all rows.
LookupKeys = Sequence[str] | DataFrame | None

_MAX_IN_FILTER_VALUES = 1000


def lookup_by_id(df: DataFrame, key: str, values: LookupKeys) -> DataFrame:
    """Filter to rows whose `key` is in `values`. A list becomes a predicate that is pushed down to the scan."""
    if values is None:
        return df
    if isinstance(values, DataFrame):
        return semi_join(df, values.toDF(key), key)
    return df.filter(col(key).isin(*values))


def lookup_by_name(df: DataFrame, names: LookupKeys) -> DataFrame:
    """Filter to rows whose `name` is in `names`. Names need not be unique."""
    return lookup_by_id(df, "name", names)


def collect_keys_if_small(keys_df: DataFrame) -> LookupKeys:
    """Collect a single-column DataFrame to a list if it is small enough for predicate pushdown, else return it as is."""
    rows = keys_df.take(_MAX_IN_FILTER_VALUES + 1)
    return (
        [value for (value,) in rows] if len(rows) <= _MAX_IN_FILTER_VALUES else keys_df
    )


def attach_names(
    df: DataFrame, nodes: DataFrame, key: str, kind: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the name from the last node row of this kind whose id matches `key`, or null if unmatched."""
    names = keep_last(nodes_of_kind(nodes, kind), ["id"], ["name"]).toDF(
        key, output_col
    )
    return lookup(df, names, key, "left").select(*df.columns, output_col)


def resolve_names(
    df: DataFrame, nodes: DataFrame, key: str, kind: str, output_col: str
) -> DataFrame:
    """Like `attach_names`, but fall back to the id when the name is null. Empty names are preserved."""
    return attach_names(df, nodes, key, kind, output_col).withColumn(
        output_col, coalesce(output_col, key)
    )
