"""Group 64-bit fingerprints by Hamming distance using covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of r + 1 bits. Each such vector v defines a mask: the positions whose
vector has an odd dot product with v. Any r positions span at most r dimensions, so some v is orthogonal to all of
them. Its mask excludes those positions, so two fingerprints that differ only there share a bucket. There are no false
negatives within distance r.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from theragraph.llm.union_find import find_component_roots, union_sets
from theragraph.operators.joins import lookup, repartition_evenly
from theragraph.sources.workspace import materialize, materialize_with_count

MAX_RADIUS = 7
MAX_BUCKET_SIZE = 4096

_BUCKET_KEY = "fingerprint & mask"


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return 2^(radius + 1) - 1 masks that include `base_mask`. For any `radius` other bits, some mask excludes them all."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    vectors = range(1, 2 << radius)
    assignments = list(
        zip(
            (bit for bit in range(64) if not base_mask >> bit & 1),
            itertools.cycle(vectors),
        )
    )
    return [
        base_mask
        | sum(
            1 << bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def spanning_links(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return `(src, dst)` edges over distinct fingerprints with the same connectivity as all pairs within `radius`.

    Each bucket emits fewer edges than it has members. Buckets larger than `max_bucket_size` are split by a second
    covering family over the bits that their mask excludes. At radius 4 those masks exclude at most 16 bits, so no task
    holds more than 65,536 members of a bucket, regardless of the size of a near-duplicate cluster.
    """
    masks = covering_masks(radius)
    entries = repartition_evenly(fingerprints).selectExpr(
        "fingerprint", f"explode({_sql_array_literal(masks)}) as mask"
    )
    keyed = entries.withColumn("key", expr(_BUCKET_KEY))
    oversized, num_oversized = materialize_with_count(
        keyed.groupBy("mask", "key").count().filter(col("count") > max_bucket_size)
    )
    if num_oversized:
        families_sql = ", ".join(
            _sql_array_literal(covering_masks(radius, mask)) for mask in masks
        )
        masks_sql = f"if(count is null, array(mask), map_from_arrays({_sql_array_literal(masks)}, array({families_sql}))[mask])"
        entries = lookup(keyed, oversized, ["mask", "key"], "left").selectExpr(
            "fingerprint", f"explode({masks_sql}) as mask"
        )
    buckets = entries.repartition(expr(_BUCKET_KEY), "mask").sortWithinPartitions(
        expr(_BUCKET_KEY), "mask"
    )
    return buckets.mapInArrow(
        functools.partial(_link_buckets, radius=radius), "src long, dst long"
    )


def group_fingerprints(
    df: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add a connected-component `group_id` to a materialized DataFrame, linking fingerprints within `radius` bits."""
    fingerprints = materialize(df.select("fingerprint").distinct())
    groups = find_component_roots(
        spanning_links(fingerprints, radius, max_bucket_size)
    ).toDF("fingerprint", "group_id")
    return lookup(df, groups, "fingerprint", "left").withColumn(
        "group_id", coalesce("group_id", "fingerprint")
    )


def _sql_array_literal(masks: list[int]) -> str:
    signed = np.array(masks, np.uint64).view(np.int64)
    return f"array({', '.join(f'{mask}L' for mask in signed)})"


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bucket_ids in _rebatch_by_bucket(batches):
        roots = _find_component_roots(fingerprints.view(np.uint64), bucket_ids, radius)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"src": fingerprints[roots[non_roots]], "dst": fingerprints[non_roots]}
        )


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to bucket boundaries. Yields fingerprints, sorted within each bucket, and their bucket ids."""
    fingerprints = masks = np.empty(0, np.int64)
    for batch in filter(len, batches):
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        bucket_ids = np.cumsum(
            np.r_[False, (np.diff(masks) != 0) | (np.diff(fingerprints & masks) != 0)]
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        candidates = np.flatnonzero(
            np.bincount(bucket_ids)[bucket_ids[:last_bucket_start]] > 1
        )
        yield fingerprints[
            candidates[np.lexsort((fingerprints[candidates], bucket_ids[candidates]))]
        ], bucket_ids[candidates]
        fingerprints = fingerprints[last_bucket_start:]
        masks = masks[last_bucket_start:]
    yield np.sort(fingerprints), np.zeros(len(fingerprints), np.int64)


def _find_component_roots(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its bucket.

    Compares members at increasing offsets, vectorized across buckets. Buckets are skipped once they form one component.
    """
    starts = np.searchsorted(bucket_ids, bucket_ids)
    ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    roots = np.arange(len(bucket_ids))
    active = np.arange(len(bucket_ids))
    offset = 1
    while len(active := active[active + offset < ends[active]]):
        matches = active[
            np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
            <= radius
        ]
        if (roots[matches] != roots[matches + offset]).any():
            roots = union_sets(roots, matches, matches + offset)
            active = active[np.isin(bucket_ids[active], bucket_ids[roots != starts])]
        offset += 1
    return roots
