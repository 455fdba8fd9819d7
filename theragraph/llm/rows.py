"""Helpers for DataFrames with null or duplicate ids and arbitrary column names.

Operators that compare documents work on a narrow table of digests. Texts are shuffled at most once, by `fetch_rows`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, pmod, unhex, xxhash64

from theragraph.operators.degrees import count_rows
from theragraph.operators.joins import hub_threshold, lookup
from theragraph.operators.ranking import top_k_per_group

ROW_KEY = "row_key"

_SAMPLING_HASH_RANGE = 1 << 53


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix a lowercase `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def all_columns(df: DataFrame) -> list[Column]:
    """Return a reference to each column, quoted so that names may contain dots or backticks."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    return _flatten_struct(df.withColumn(temp_name, struct), temp_name)


def unpack_rows(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and add `extra_cols`, which replace fields with the same names."""
    if not extra_cols:
        return packed.select("row.*")
    temp_name = unique_column_name(packed.select("row.*"), "fields")
    return _flatten_struct(
        packed.select("row.*", F.struct(*extra_cols).alias(temp_name)), temp_name
    )


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of values of any type, distinguishing nulls from empty values."""
    parts = [
        part for value in values for part in (value.isNull(), value.cast("string"))
    ]
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(salt), *parts)), 16, "0") for salt in range(2))
        )
    )


def row_key(df: DataFrame) -> Column:
    """Return a digest of the entire row, shared only by exact duplicates."""
    return digest(*all_columns(df)).alias(ROW_KEY)


def fetch_rows(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join a materialized `plan` to `df` on `row_key`, returning the full rows plus the plan's other columns.

    Rows are deduplicated before the shuffle, and the join reuses that partitioning. A second shuffle is only needed
    when the plan has a skewed key, so that Spark can split it.
    """
    keyed = df.select(row_key(df), F.struct(*all_columns(df)).alias("row"))
    deduplicated = top_k_per_group(keyed, [ROW_KEY], [ROW_KEY], 1).drop("rank")
    skewed_keys = count_rows(plan, [ROW_KEY], "copies").filter(
        col("copies") > hub_threshold(df.sparkSession)
    )
    joined = (
        plan.join(deduplicated, ROW_KEY)
        if skewed_keys.isEmpty()
        else lookup(plan, deduplicated, ROW_KEY)
    )
    return unpack_rows(joined, *plan.drop(ROW_KEY).columns)


def training_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic training sample of at most `max_rows` rows, independent of partitioning."""
    sample_key = (
        pmod(xxhash64(*all_columns(df)), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )
    return (
        df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
