"""Equi-joins for skewed join keys.

A hot key (hub) causes two kinds of skew. With input skew, its rows create one oversized partition, which adaptive
query execution (AQE) can detect and split (`lookup`). With output skew, both sides have many rows for the key and
their product overloads one task, which AQE cannot detect because the input sizes look normal (`fan_out`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from theragraph.session import FORCE_SKEW_SPLIT, task_count
from theragraph.sources.workspace import materialize

# A `fan_out` task joins about this many rows of a hot key from each side.
TILE_ROWS_SETTING = "spark.theragraph.join.tileRows"
DEFAULT_TILE_ROWS = 1000

_NOOP_COALESCE_PARTITIONS = 1 << 24

# Prefilter a table if it is at least this many times the size of the other side of the join.
_PREFILTER_SIZE_RATIO = 3
_BLOOM_ROW_BYTES = 16
# A saturated Bloom filter matches every key, so it scales with the input. This scaling is capped at 16 MB.
_BLOOM_INPUT_BYTES_PER_WORD = 32
_MAX_SCALED_BLOOM_WORDS = 1 << 20

_TASKS_PER_SPLIT = 16
# Cap the task count because Spark can greatly overestimate the size of a join.
_MAX_ESTIMATED_TASKS = 10_000


def hub_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as a hot key."""
    return int(spark.conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold, based on the size of its source files.

    The estimate ignores reductions from filters and aggregations and multiplies the sizes of join inputs, so it
    tends to be too high. Only exploded DataFrames are underestimated; materialize those first.
    """
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def estimated_bytes(df: DataFrame) -> int:
    """Return the analyzed plan's size estimate, as used by `is_broadcastable`."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count that keeps partitions of `df` bounded, for steps that hold a partition in memory.

    Spark sizes tasks by compressed bytes, and text can be tens of times larger in a sort or a hash table.
    """
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(
        estimated_bytes(df) * _TASKS_PER_SPLIT // split_bytes + 1, _MAX_ESTIMATED_TASKS
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition distinct rows evenly across all tasks, ahead of a step that multiplies the row count.

    An explicit partition count stops AQE from coalescing partitions that are still small. Partitioning on a derived
    hash stops Spark from eliminating this shuffle after an earlier one on the same columns and coalescing that one.
    """
    return df.repartition(task_count(df.sparkSession), xxhash64(*df.columns))


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle, but it would reuse the
    partitioning of a table that was just grouped by the join key. Also, unless the session forces the split, no
    downstream step may depend on the join's partitioning. Large joins are planned to meet both conditions.
    """
    if is_broadcastable(df) or is_broadcastable(lookup_df):
        return df.join(lookup_df, _as_list(on), how)
    joined = _hide_partitioning(df).join(
        _hide_partitioning(lookup_df), _as_list(on), how
    )
    return (
        joined
        if df.sparkSession.conf.get(FORCE_SKEW_SPLIT) == "true"
        else _hide_partitioning(joined)
    )


def hashed(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a large table with few rows per key, if each partition fits in memory.

    Spark's default sort-merge join is slow for ids, which share a prefix and so always need a full comparison.
    """
    num_partitions = (
        df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    return (
        df.hint("shuffle_hash")
        if not is_broadcastable(df) and estimate_task_count(df) <= num_partitions
        else df
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in `keys_df`. Broadcastable keys avoid a shuffle of `df`."""
    return _filter_by_keys(df, keys_df, _as_list(on), "semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in `keys_df`, the complement of `semi_join`."""
    return _filter_by_keys(df, keys_df, _as_list(on), "anti")


def prefilter_for_join(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Prefilter a large table for a join with the much smaller `keys_df` by dropping unmatched keys during the scan.

    If `keys_df` is too large to broadcast, a Bloom filter is used instead, so some false positives remain.
    """
    if is_broadcastable(df):
        return df
    if is_broadcastable(keys_df):
        return semi_join(df, keys_df, on)
    should_prefilter = estimated_bytes(
        keys_df
    ) * _PREFILTER_SIZE_RATIO <= estimated_bytes(df)
    return _apply_bloom_filter(df, keys_df, _as_list(on)) if should_prefilter else df


def fan_out(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join of two DataFrames of distinct rows.

    If the right side is small enough, it is broadcast and the left side is repartitioned evenly. Otherwise hot
    keys are salted into tiles, so that no task outputs much more than the square of the tile size.
    """
    keys = _as_list(on)
    if not is_broadcastable(right):
        left = left if is_broadcastable(left) else materialize(left)
        right = materialize(prefilter_for_join(right, left, keys))
    if is_broadcastable(right):
        return repartition_evenly(left).join(broadcast(right), keys)
    return _salted_join(left, right, keys)


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows (assumed unique by key) whose key is not in `existing`.

    Existing keys are prefiltered, so a batch shuffles few unrelated rows.
    """
    existing_keys = existing.select(*keys)
    if not is_broadcastable(existing_keys):
        incoming = materialize(incoming)
    existing_keys = (
        semi_join(existing_keys, incoming, keys)
        if is_broadcastable(incoming)
        else prefilter_for_join(existing_keys, incoming, keys)
    )
    return incoming.join(existing_keys, list(keys), "anti")


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter `df` with a Bloom filter built from `keys_df`.

    Each key sets three bits in one word. The filter is sized to at least the broadcast threshold.
    """
    num_words = _broadcast_threshold(keys_df.sparkSession) // _BLOOM_ROW_BYTES
    # Equal values of different types have different hashes.
    if num_words < 1 or df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        return df
    num_words = max(
        num_words,
        min(
            estimated_bytes(keys_df) // _BLOOM_INPUT_BYTES_PER_WORD,
            _MAX_SCALED_BLOOM_WORDS,
        ),
    )
    key_hash = xxhash64(*keys)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    word_index = shiftrightunsigned(key_hash, 18) % num_words
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce, which moves no data."""
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    key_values = keys_df.select(*on)
    joined = (
        df.join(key_values, on, how)
        if is_broadcastable(key_values)
        else lookup(df, key_values.distinct(), on, how)
    )
    return joined.select(*df.columns)


def _salted_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Salt both sides and join: each row hashes to one salt on its side and is replicated for every salt of the other."""
    tile_rows = hub_threshold(left.sparkSession)
    tagged_keys = left.selectExpr(*keys, "true as _left").unionByName(
        right.selectExpr(*keys, "false as _left")
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("_left") / tile_rows).alias("_left_bands"),
        ceil(count_if(~col("_left")) / tile_rows).alias("_right_bands"),
    )
    hot_keys = materialize(salt_counts.filter("_left_bands > 1 or _right_bands > 1"))
    salted_keys = [*keys, "_left_band", "_right_band"]

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_salts, num_other_salts = (
            greatest(f"_{side}_bands", lit(1)) for side in (this_side, other_side)
        )
        salted = df.join(hot_keys, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_salts).alias(f"_{this_side}_band"),
            explode(sequence(lit(0), num_other_salts - 1)).alias(f"_{other_side}_band"),
        )
        return salted.repartition(task_count(df.sparkSession), *salted_keys)

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), salted_keys
    )
    return joined.drop("_left_band", "_right_band")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
