"""Near-duplicate document detection using SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, and `covering` clusters the distinct values. Texts are only
read to compute fingerprints and are not used in the search.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, min_by, struct

from theragraph.llm.batches import from_bits, make_text_udf, to_bits
from theragraph.llm.covering import group_fingerprints
from theragraph.llm.rows import ROW_KEY, fetch_rows, row_key
from theragraph.operators.joins import lookup
from theragraph.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches Spark's seed, so shingle hashes equal those from `xxhash64`.
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long. Each bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words is a single shingle. A null text or one with no words has fingerprint 0.
    """
    return make_text_udf(
        lambda texts: [_compute_fingerprint(value, shingle_words) for value in texts],
        pa.int64(),
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each `(doc_id, text)` row. Extra columns are ignored.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`. `component_id`
    is the minimum id in the connected component, and is null only if all of its ids are null. Links depend only on the
    text, so duplicate rows or ids each produce an output row. Texts are never truncated. Empty input returns an empty
    result.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    grouped = group_fingerprints(fingerprints, max_distance)
    component_ids = grouped.groupBy("group_id").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(grouped, component_ids, "group_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the minimum `doc_id` is kept. Null ids sort last, and ties are broken by the row digest.
    """
    fingerprints = materialize(
        docs.select(
            row_key(docs), "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    representative_key = min_by(
        ROW_KEY, struct(isnull("doc_id"), "doc_id", ROW_KEY)
    ).alias(ROW_KEY)
    representatives = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy("group_id")
        .agg(representative_key)
    )
    return fetch_rows(docs, materialize(representatives.select(ROW_KEY)))


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    normalized = b" ".join(text.encode().lower().split())
    if not normalized:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" %b " % normalized, np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    ends = boundaries[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalized[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)),
            np.uint64,
        )
        bit_counts += to_bits(hashes).sum(axis=0, dtype=np.uint16)
    return from_bits(2 * bit_counts > len(starts)).view(np.int64).item()
