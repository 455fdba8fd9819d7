"""NumPy and Arrow helpers for processing batches of text in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays use a few dozen bytes per character. This chunk size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 17
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """A tokenized batch: code points with a 0 after each word, word start offsets, and word counts per text."""

    points: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray


def chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts in order, in small chunks, without splitting any text. Nulls become empty strings."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield [text or "" for text in texts[start:end].to_pylist()]


def make_text_udf(
    func: Callable[[list[str]], Sequence], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `func` on chunks of texts. `func` must return one value per text.

    Spark's default 64 MB batches are held off-heap in several copies, so this sets a smaller batch size on the
    session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), return_type) for chunk in chunk_texts(texts)]
        )

    return arrow_udf(evaluate, from_arrow_type(return_type))


def split_words(
    texts: Sequence[str], is_word_character: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Tokenize texts into runs of characters that satisfy a predicate such as `numpy.char.isalpha`."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    in_word = is_word_character(
        np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(code_points)
    follows_word = np.roll(in_word, 1)
    is_start = in_word & ~follows_word
    keep_mask = in_word | follows_word
    cum_words = np.searchsorted(
        np.flatnonzero(is_start), np.cumsum([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        (code_points * in_word)[keep_mask],
        np.flatnonzero(is_start[keep_mask]),
        np.diff(cum_words, prepend=0),
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` where `queries[i] == sorted_values[j]`. Duplicate values are allowed."""
    starts = np.searchsorted(sorted_values, queries)
    counts = np.searchsorted(sorted_values, queries, "right") - starts
    value_indices = np.repeat(starts - start_offsets(counts), counts) + np.arange(
        counts.sum()
    )
    return np.repeat(np.arange(len(queries)), counts), value_indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, so that each output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ values >> 32) * _GOLDEN_RATIO
    return values ^ values >> 32


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into hashes. This is the inverse of `to_bits`."""
    return np.packbits(bits, bitorder="little").view("<u8")
