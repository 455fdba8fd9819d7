"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Texts are case-folded and tokenized into alphanumeric words. Each shingle is hashed to 64 bits and weighted by its
inverse document frequency (IDF) across items, which down-weights instructions shared by many items. A window matches
an item of the same length if their fingerprints are within a Hamming radius (`HammingIndex` has no false negatives)
and their exact similarity meets a threshold. Similarity is the weighted Dice coefficient: shared weight divided by
the mean of the two total weights.

Windows have a stride of one word. Those with too few benchmark shingles to meet the threshold are pruned before
fingerprinting, which avoids nearly all the work without changing the result.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from theragraph.llm.batches import (
    find_matching_indices,
    from_bits,
    start_offsets,
    mix64,
    split_words,
    make_text_udf,
    to_bits,
)
from theragraph.llm.hamming_index import HammingIndex
from theragraph.llm.rows import digest, unique_column_name
from theragraph.operators.filters import union_all
from theragraph.operators.joins import lookup
from theragraph.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_MAX_WEIGHT = 256
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_FILTER_BITS = 24
_WINDOW_BATCH_SIZE = 256
_LEAK_TYPE = pa.struct(
    {
        "similarity": pa.float64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "distance": pa.int32(),
    }
)


class MatchConfig(NamedTuple):
    """Settings for matching document windows to benchmark items.

    At a similarity of 0.8, two fingerprints differ by 13 bits on average, and by more than 20 in 1 of 70 cases.
    An index of about `index_shingles` shingles, at 50 bytes each, is sent to the executors. Larger benchmarks are split
    into several indexes, each requiring one pass over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 20
    index_shingles: int = 2_000_000


def hash_shingles(texts: Sequence[str], shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle hashes in order. Texts shorter than one shingle give an empty array."""
    words = split_words(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts],
        np.char.isalnum,
    )
    # Polynomial hash of each word's code points. Powers accumulate across the batch, so cancel each word's offset.
    powers = np.full(len(words.points), _HASH_MULTIPLIER, np.uint64).cumprod()
    inverse_powers = powers[::-1][words.starts] * pow(
        _HASH_MULTIPLIER, -len(powers), 1 << 64
    )
    word_hashes = mix64(
        np.add.reduceat(words.points * powers, words.starts) * inverse_powers
    )
    shingles = word_hashes
    for offset in range(1, shingle_words):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    shingles = mix64(shingles)
    counts = np.maximum(words.per_text - shingle_words + 1, 0)
    return [
        shingles[start : start + count]
        for start, count in zip(start_offsets(words.per_text), counts)
    ]


def window_fingerprints(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Compute the weighted SimHash of each window of `size` shingles using prefix sums. `starts` must be ascending."""
    span = slice(starts[0], starts[-1] + size)
    cum_votes = _prefix_sums(
        (2 * to_bits(shingles[span]).view(np.int8) - 1) * weights[span, None]
    )
    return from_bits(
        cum_votes[starts - starts[0] + size] > cum_votes[starts - starts[0]]
    )


class ItemIndex:
    """In-memory search index over benchmark items `(item_id, shingles, weights)`."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        shingles, weights = (
            items[name].combine_chunks() for name in ("shingles", "weights")
        )
        self._shingles = shingles.flatten().to_numpy().view(np.uint64)
        self._weights = weights.flatten().to_numpy()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self._starts = start_offsets(sizes)
        fingerprints = [
            window_fingerprints(self._shingles, self._weights, np.array([start]), size)[
                0
            ]
            for start, size in zip(self._starts, sizes)
        ]
        self._fingerprints = HammingIndex(
            np.array(fingerprints, np.uint64), sizes, config.radius
        )

        # Deduplicate on (shingle, item size).
        item_sizes = np.repeat(sizes, sizes)
        order = np.lexsort((item_sizes, self._shingles))
        is_duplicate = (np.diff(item_sizes[order]) == 0) & (
            np.diff(self._shingles[order]) == 0
        )
        order = np.delete(order, np.flatnonzero(is_duplicate))
        self._known = self._shingles[order]
        self._known_sizes, self._known_weights = item_sizes[order], self._weights[order]
        # A prefilter on the leading hash bits rejects nearly all non-benchmark shingles in one lookup.
        self._filter_shift = 64 - min(len(order).bit_length() + 6, _FILTER_BITS)
        self._filter = np.zeros(1 << 64 - self._filter_shift, bool)
        self._filter[self._known >> self._filter_shift] = True

    def leaks(self, shingles: np.ndarray) -> list[tuple]:
        """Return `(similarity, item_id, first_word, distance)` for the best window of each item found in a text."""
        best_matches = {}
        for similarity, item_idx, start, distance in self._verified_windows(shingles):
            if item_idx not in best_matches or similarity > best_matches[item_idx][0]:
                best_matches[item_idx] = (
                    similarity,
                    self._ids[item_idx],
                    start,
                    distance,
                )
        return list(best_matches.values())

    def _verified_windows(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[float, int, int, int]]:
        candidates = np.flatnonzero(
            self._filter.take((shingles >> self._filter_shift).view(np.int64))
        )
        candidate_indices, known_indices = find_matching_indices(
            self._known, shingles[candidates]
        )
        if not len(known_indices):
            return
        hit_positions = candidates[candidate_indices]
        sizes = self._known_sizes[known_indices]
        weights = np.full(len(shingles), _MAX_WEIGHT)
        weights[hit_positions] = self._known_weights[known_indices]

        for size in np.unique(sizes).tolist():
            window_size = min(size, len(shingles))
            for starts in self._promising_starts(
                weights, hit_positions[sizes == size], window_size
            ):
                matches = self._fingerprints.near(
                    window_fingerprints(shingles, weights, starts, window_size), size
                )
                for window_idx, item_idx, distance in sorted(matches):
                    window = slice(starts[window_idx], starts[window_idx] + window_size)
                    similarity = self._similarity(
                        shingles[window], weights[window], item_idx, size
                    )
                    if similarity >= self._matching.min_similarity:
                        yield similarity, item_idx, int(window.start), distance

    def _promising_starts(
        self, weights: np.ndarray, hit_positions: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of start offsets for windows that could meet the threshold if all their shingle hits matched."""
        min_overlap = (
            self._matching.min_similarity / (2 - self._matching.min_similarity) - 1e-9
        )
        if len(hit_positions) < min_overlap * size:
            return
        shared = np.zeros_like(weights)
        shared[hit_positions] = weights[hit_positions]
        shared = _prefix_sums(shared)
        total = _prefix_sums(weights)
        starts = np.flatnonzero(
            shared[size:] - shared[:-size]
            >= min_overlap * (total[size:] - total[:-size])
        )
        yield from filter(
            len,
            np.split(starts, np.flatnonzero(np.diff(starts // _WINDOW_BATCH_SIZE)) + 1),
        )

    def _similarity(
        self, shingles: np.ndarray, weights: np.ndarray, item_idx: int, size: int
    ) -> float:
        item_slice = slice(self._starts[item_idx], self._starts[item_idx] + size)
        weight_by_shingle = dict(zip(shingles.tolist(), weights.tolist()))
        shared_counts = Counter(shingles.tolist()) & Counter(
            self._shingles[item_slice].tolist()
        )
        shared_weight = sum(
            weight_by_shingle[shingle] * count
            for shingle, count in shared_counts.items()
        )
        return 2 * shared_weight / int(weights.sum() + self._weights[item_slice].sum())


def compute_shingle_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute `shingles` and their IDF `weights` for each distinct `(item_id, text)` with at least one shingle."""
    shingle_udf = make_text_udf(
        lambda texts: [
            hashes.view(np.int64) for hashes in hash_shingles(texts, shingle_words)
        ],
        pa.list_(pa.int64()),
    )
    shingled = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", shingle_udf("text").alias("shingles"))
    )
    items = materialize(shingled.withColumn("wording", xxhash64("shingles"))).filter(
        "size(shingles) > 0"
    )
    unique_texts, num_texts = materialize_with_count(
        items.drop("item_id").dropDuplicates(["wording"])
    )
    exploded = unique_texts.select(
        "wording", posexplode("shingles").alias("place", "shingle")
    )
    idf = log1p(num_texts / count_distinct("wording")) / math.log1p(max(num_texts, 1))
    weights = exploded.groupBy("shingle").agg(
        F.round(_MAX_WEIGHT * idf).cast("int").alias("weight")
    )
    ordered_weights = expr(
        "sort_array(collect_list((place, weight))).weight as weights"
    )
    return lookup(
        items,
        lookup(exploded, weights, "shingle").groupBy("wording").agg(ordered_weights),
        "wording",
    ).drop("wording")


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add or replace `output_col` with an array of the benchmark items found in each row's `text`.

    Each entry has the `similarity`, `item_id`, 0-based `first_word` and Hamming `distance` of the item's best window
    (the earliest on ties). Entries are sorted by similarity, then item id, both descending.

    A text shorter than an item is compared as a single window, and long texts are never truncated. Texts and items
    that are null or shorter than one shingle never match. Duplicate items count once, null item ids are preserved,
    and duplicate documents get the same result. An empty benchmark gives empty arrays, and empty `docs` gives no rows.
    """
    blocks = _split_index_blocks(
        compute_shingle_weights(benchmark, config.shingle_words), config.index_shingles
    )
    if len(blocks) == 1:
        return docs.withColumn(
            output_col, sort_array(_search_leaks(blocks[0], config), asc=False)
        )

    key_col = unique_column_name(docs, "text_key")
    match_col = unique_column_name(docs, "found")
    keyed = docs.withColumn(key_col, digest(col("text")))
    block_matches = (
        keyed.select(
            key_col, explode_outer(_search_leaks(block, config)).alias(match_col)
        )
        for block in blocks
    )
    matches = union_all([materialize(df.dropna()) for df in block_matches])
    matches_by_text = materialize(
        matches.groupBy(key_col).agg(collect_set(match_col).alias(match_col))
    )
    joined = lookup(keyed, matches_by_text, key_col, "left")
    return joined.withColumn(
        output_col, sort_array(coalesce(match_col, array()), asc=False)
    ).drop(key_col, match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which `mark_leaks` finds a benchmark item, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        mark_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _split_index_blocks(items: DataFrame, limit: int) -> list[DataFrame]:
    """Split items into blocks that exceed `limit` shingles by at most one small hash bucket of items."""
    items, total_shingles = materialize_with_metric(items, F.sum(F.size("shingles")))
    num_blocks = math.ceil((total_shingles or 1) / limit)
    if num_blocks == 1:
        return [items]
    bucketed = items.withColumn(
        "cell", pmod(xxhash64("item_id", "shingles"), lit(64 * num_blocks))
    )
    bucket_sizes = bucketed.groupBy("cell").agg(F.sum(F.size("shingles")).alias("size"))
    offset = F.sum("size").over(Window.orderBy("cell")) - col("size")
    with_block = materialize(
        lookup(
            bucketed,
            bucket_sizes.select("cell", floor(offset / limit).alias("block")),
            "cell",
        )
    )
    return [
        with_block.filter(col("block") == block_id) for block_id in range(num_blocks)
    ]


def _search_leaks(items: DataFrame, config: MatchConfig) -> Column:
    index = ItemIndex(items.toArrow(), config)

    def search(texts: list[str]) -> list[list[tuple]]:
        return [
            index.leaks(shingles)
            for shingles in hash_shingles(texts, config.shingle_words)
        ]

    return make_text_udf(search, pa.list_(_LEAK_TYPE))("text")


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, axis=0, dtype=np.int64, include_initial=True)
