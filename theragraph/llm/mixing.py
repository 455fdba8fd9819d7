"""Temperature-based source mixing: each source is weighted by its token share raised to an exponent from 0 to 1.

Each source's documents are hashed into blocks, and every epoch visits the blocks in a new order until the source's
token quota is met. A source with n documents has about sqrt(n) blocks of sqrt(n) documents, so the cutoff in its last
epoch needs only two small cumulative sums: one across blocks and one within a block. Given the cutoff, each row's
sample count is computed independently. Texts are never sorted, and are not shuffled when there are few sources.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from theragraph.llm.corpus import WORD_PATTERN
from theragraph.llm.numerics import bisect
from theragraph.llm.rows import all_columns, unpack_rows
from theragraph.operators.joins import lookup
from theragraph.sources.workspace import materialize


class MixtureConfig(NamedTuple):
    """Configuration for source mixing.

    `entropy` is the target entropy of the weights, relative to that of uniform weights. `max_epochs` caps how often a
    source is repeated and takes precedence. `budget` is the mixture size as a multiple of the corpus token count.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 1.0
    seed: int = 0


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null. Used as the default proxy for the token count."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixtureConfig
) -> float:
    """Find the exponent that flattens the weights to the target entropy, or as far as `max_epochs` allows.

    `source_counts[i]` sources have `sizes[i]` tokens each. Entropy and repetition both fall as the exponent rises.
    """
    if not 0 <= config.entropy <= 1 or not 0 <= config.budget <= config.max_epochs:
        raise ValueError(
            "the entropy must lie between 0 and 1, and the budget between 0 and max_epochs"
        )
    if len(sizes) < 2:
        return 1.0
    shares = sizes / (sizes @ source_counts)

    def meets_constraints(exponent: float) -> bool:
        weights = shares**exponent / (shares**exponent @ source_counts)
        entropy = (
            -(weights * np.log(weights)) @ source_counts / math.log(source_counts.sum())
        )
        return (
            entropy <= config.entropy
            and config.budget * (weights / shares).max() <= config.max_epochs
        )

    return bisect(meets_constraints, 0.0, 1.0)


def mix_sources(
    docs_df: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Resample `(doc_id, text, source, ...)` rows to match the mixture weights, leaving their values unchanged.

    Each source gets its weighted share of the budget, exceeded only by the last document sampled. No document repeats
    until every document in its source has been sampled. A null source is treated as a separate source. Null or empty
    texts have no tokens and are sampled with their block, and sources with no tokens are dropped. Duplicate rows each
    count and are sampled together. Texts are never truncated, and empty input returns no rows.
    """
    return unpack_rows(_sample_documents(docs_df, config, tokens))


def schedule_mixture(
    docs_df: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the `mix_sources` rows with scheduling columns added, replacing columns of the same name.

    `epoch` and `turn` (the position of the row's block in that epoch) are zero-based. Ordering by `progress`
    interleaves the blocks so that every source keeps its `weight` throughout. `exponent` is the selected exponent.
    """
    sampled_df = _sample_documents(docs_df, config, tokens).withColumn(
        "progress", expr("(epoch + turn / blocks) * size / quota")
    )
    return unpack_rows(sampled_df, "epoch", "turn", "progress", "weight", "exponent")


def _sample_documents(
    docs_df: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    # Wrap the source in a struct for a null-safe join key: structs compare equal even when their fields are null.
    keys = [
        struct("source").alias("origin"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    ]
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    token_counts_df = materialize(docs_df.select(*keys, token_count.alias("tokens")))
    quotas_df = _compute_quotas(token_counts_df, config)
    plan_df = materialize(
        quotas_df.join(
            _find_budget_cutoffs(token_counts_df, quotas_df, config.seed),
            "origin",
            "left",
        )
    )

    joined_df = lookup(
        docs_df.select(*keys, struct(*all_columns(docs_df)).alias("row")),
        plan_df,
        "origin",
    )
    exploded_df = joined_df.withColumn(
        "epoch", explode(sequence(lit(0), "whole_epochs"))
    )
    in_budget = "epoch < whole_epochs or turn < last_turn or turn = last_turn and draw <= last_draw"
    return exploded_df.withColumn("turn", _block_position("epoch", config.seed)).filter(
        in_budget
    )


def _compute_quotas(token_counts_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's `size` and `quota` in tokens, plus its `weight`, `whole_epochs` and number of `blocks`."""
    totals_df = token_counts_df.groupBy("origin").agg(
        F.sum("tokens").alias("size"), count("*").alias("documents")
    )
    totals_df = materialize(totals_df.filter("size > 0"))
    # Safe to collect: t tokens give fewer than sqrt(2t) distinct sizes, regardless of the number of sources.
    histogram = totals_df.groupBy("size").count().toArrow().sort_by("size")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = choose_exponent(sizes, source_counts, config)
    return totals_df.selectExpr(
        "origin",
        "size",
        f"{exponent}D as exponent",
        f"pow(size, exponent) / {sizes**exponent @ source_counts}D as weight",
        f"bigint(round(weight * {config.budget * (sizes @ source_counts)}D)) as quota",
        "int(quota div size) as whole_epochs",
        "shiftleft(1L, int(ceil(log2(documents) / 2))) as blocks",
    )


def _block_position(epoch_col: str, seed: int) -> Column:
    """Return the position of a row's block in an epoch. An odd stride permutes a power-of-two number of blocks."""
    stride, offset = (
        f"pmod(xxhash64({seed}, {salt}, origin, {epoch_col}), blocks)"
        for salt in range(2)
    )
    return expr(f"(pmod(draw, blocks) * ({stride} | 1) + {offset}) % blocks")


def _find_budget_cutoffs(
    token_counts_df: DataFrame, quotas_df: DataFrame, seed: int
) -> DataFrame:
    """Return the `(origin, last_turn, last_draw)` cutoff for each source whose quota runs out mid-epoch."""
    last_epoch_df = lookup(token_counts_df, quotas_df, "origin").select(
        "origin",
        "draw",
        "tokens",
        _block_position("whole_epochs", seed).alias("turn"),
        expr("quota % size as room"),
    )
    block_cutoffs_df = materialize(
        _find_cutoff_per_key(last_epoch_df, ["origin"], "turn")
    )
    last_block_docs_df = lookup(
        last_epoch_df.drop("room"), block_cutoffs_df, ["origin", "turn"]
    )
    doc_cutoffs_df = _find_cutoff_per_key(
        last_block_docs_df, ["origin", "turn"], "draw"
    )
    return doc_cutoffs_df.selectExpr("origin", "turn as last_turn", "draw as last_draw")


def _find_cutoff_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """For each key, return the last `order_col` value reached with budget left, and that remaining budget as `room`."""
    totals_df = df.groupBy(*keys, "room", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - col("tokens")
    in_budget_df = totals_df.withColumn("room", col("room") - preceding_tokens).filter(
        "room > 0"
    )
    return in_budget_df.groupBy(*keys).agg(
        F.max(order_col).alias(order_col), F.min("room").alias("room")
    )
