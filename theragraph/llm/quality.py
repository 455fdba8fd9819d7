"""Document quality filtering: fixed thresholds, then robust outlier detection per language and source.

Uses only built-in Spark functions. The texts are scanned once to produce a narrow table of statistics.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from theragraph.llm.corpus import WORD_PATTERN
from theragraph.llm.robust_covariance import distance_quantile, fit_mcd, with_distances
from theragraph.operators.joins import semi_join, lookup
from theragraph.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Feature expressions mapped to their minimum standard deviations. The arcsine square root transform stabilizes the
# variance of a proportion. Most texts have no repetition, so the last two floors effectively set the outlier threshold.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
COUNTS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_non_letters".split()

_FEATURE_COLUMNS = [f"x{i}" for i in range(len(FEATURES))]
_LANG_SOURCE_STRATUM = "xxhash64(lang is null, lang, source is null, source)"
_LANG_STRATUM = "xxhash64(lang is null, lang)"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and the `COUNTS` over each full text. Counts are 0 for null or empty text.

    `word_chars` counts the code points in words. Only lines containing a word are counted, and `n_dup_lines` counts
    those that duplicate an earlier line. `n_repeat_words` counts the words covered by any window of `REPEAT_WINDOW`
    words that occurs more than once.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Stripping lowercase letters and whitespace removes most prose, which makes the three character counts cheap.
    stripped_text = regexp_replace(
        text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
    )
    nested_stats = docs.select(
        "doc_id",
        "lang",
        "source",
        _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_counts).alias(
            "words"
        ),
        _let(lines, _line_counts).alias("lines"),
        _let(stripped_text, _character_counts).alias("characters"),
    )
    stats = nested_stats.select(
        "doc_id", "lang", "source", "words.*", "lines.*", "characters.*"
    )
    return stats.withColumns({name: col(name).cast("long") for name in COUNTS})


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.9999,
    support_fraction: float = 0.75,
    min_documents: int = 30,
) -> DataFrame:
    """Return `doc_id`, the `COUNTS`, `base_failed`, `kept` and `distance` for each row. Extra columns are ignored.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Other texts are kept
    unless their squared Mahalanobis `distance` from the robust estimate for their language and source exceeds the
    `confidence` quantile expected for normally distributed data. Length is not a feature, so long texts are not
    penalized.

    A null language or source is treated as a separate value. Feature vectors are deduplicated before fitting, so
    duplicate texts and rows get the same result and cannot dominate the estimate. A source with fewer than
    `min_documents` distinct vectors falls back to the language-level model. If the language also has too few, the
    distance is null and the text is kept. Empty input returns an empty result.
    """
    base_failed_expr = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words as base_failed"
    feature_exprs = [
        f"if(base_failed, null, {feature}) as {name}"
        for name, feature in zip(_FEATURE_COLUMNS, FEATURES)
    ]
    features = materialize(text_statistics(docs)).selectExpr(
        "doc_id",
        *COUNTS,
        base_failed_expr,
        f"{_LANG_SOURCE_STRATUM} as own",
        f"{_LANG_STRATUM} as wider",
        *feature_exprs,
    )
    vectors = materialize(
        features.filter("not base_failed")
        .select("own", "wider", *_FEATURE_COLUMNS)
        .distinct()
    )
    strata = materialize(_choose_strata(vectors, min_documents))
    points = vectors.select(
        explode(array("own", "wider")).alias("stratum"), *_FEATURE_COLUMNS
    )
    models = fit_mcd(
        materialize(semi_join(points, strata, "stratum")),
        list(FEATURES.values()),
        support_fraction,
    )

    scored = with_distances(
        lookup(features, strata, "own", "left"), models, len(FEATURES), "left"
    )
    kept_expr = f"not base_failed and coalesce(distance <= {distance_quantile(confidence, len(FEATURES))}D, true) as kept"
    return scored.selectExpr(
        "doc_id", *COUNTS, "base_failed", kept_expr, "round(distance, 4) as distance"
    )


def _choose_strata(vectors: DataFrame, min_documents: int) -> DataFrame:
    """Return `(own, stratum)`, mapping each language and source to the most specific stratum with enough data."""
    sources = vectors.groupBy("own", "wider").count()
    languages = (
        sources.groupBy("wider")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") >= min_documents)
    )
    return lookup(sources, languages, "wider").selectExpr(
        "own", f"if(count >= {min_documents}, own, wider) as stratum"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _word_counts(words: Column) -> Column:
    count = size(words)
    repeat_count = when(
        (count > REPEAT_WINDOW) & _has_duplicate_window_hash(words),
        _count_repeated_words(words),
    ).otherwise(0)
    char_count = F.length(concat_ws("", words))
    return struct(
        count.alias("n_words"),
        char_count.alias("word_chars"),
        repeat_count.alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    count = size(lines)
    return struct(
        count.alias("n_lines"),
        (count - size(array_distinct(lines))).alias("n_dup_lines"),
    )


def _character_counts(marked: Column) -> Column:
    non_letters = F.length(regexp_replace(marked, r"\p{L}+", ""))
    symbols = F.length(marked) - F.length(
        regexp_replace(marked, f"{SYMBOL_PATTERN}+", "")
    )
    capitals = F.length(marked) - non_letters
    return struct(
        symbols.alias("n_symbols"),
        capitals.alias("n_capitals"),
        non_letters.alias("n_non_letters"),
    )


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two word windows share a hash. Each hash combines the hashes of two smaller windows."""

    def make_combiner(step: int) -> Callable[[Column], Column]:
        def hash_pairs(parts: Column) -> Column:
            count = size(parts) - step
            return zip_with(
                F.slice(parts, 1, count),
                F.slice(parts, step + 1, count),
                lambda a, b: xxhash64(a, b),
            )

        return hash_pairs

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = _let(hashes, make_combiner(step))
        width = width + step
    return size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting windows by text and comparing adjacent ones."""

    def build_window(start: Column) -> Column:
        text = concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["text"].isin(
                get(windows, index - 1)["text"], get(windows, index + 1)["text"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    windows = sort_array(
        transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)
    )
    return _let(_let(windows, find_duplicate_starts), count_covered_words)
