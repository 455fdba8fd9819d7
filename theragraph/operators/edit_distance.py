"""Edit-distance join that finds every match without a cross join.

Each string is split into segments whose boundaries depend only on its length. Two edits affect at most two
segments, so the substrings before, between and after some pair of segments are unchanged. A hash of those
substrings is the blocking key, and only candidate pairs that share a key are compared. A key covers most of the
string, which keeps common suffixes such as "syndrome" from forming large buckets, and the number of keys does not
grow with string length.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from theragraph.operators.dedup import distinct_rows
from theragraph.operators.joins import fan_out, repartition_evenly
from theragraph.sources.workspace import materialize_all

_SEGMENTS_BY_MAX_EDITS = {1: 12, 2: 8}


class _EditPattern(NamedTuple):
    """Edits within two segments that change the length by `growth` and offset the substring between them by `shift`."""

    first: int
    last: int
    growth: int
    shift: int


def find_fuzzy_matches(
    probes: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return all `(probe, text, distance)` matches within 1 or 2 edits.

    Both inputs are single-column DataFrames of distinct strings. An edit inserts, deletes or replaces one code point.
    """
    if max_edits not in _SEGMENTS_BY_MAX_EDITS:
        raise ValueError(f"max_edits must be 1 or 2, not {max_edits}")
    num_segments = _SEGMENTS_BY_MAX_EDITS[max_edits]
    patterns = _enumerate_edit_patterns(num_segments, max_edits)
    aligned_patterns = [
        pattern for pattern in patterns if pattern.growth == pattern.shift == 0
    ]
    probe_keys, text_keys = materialize_all(
        _build_blocking_keys(probes.toDF("probe"), num_segments, patterns),
        _build_blocking_keys(texts.toDF("text"), num_segments, aligned_patterns),
    )
    candidates = distinct_rows(fan_out(probe_keys, text_keys, "key"), ["probe", "text"])
    return candidates.withColumn(
        "distance", levenshtein("probe", "text", max_edits)
    ).filter("distance >= 0")


def _enumerate_edit_patterns(num_segments: int, max_edits: int) -> list[_EditPattern]:
    """List all possible edit patterns. Two edits in one segment are treated as edits in two adjacent segments."""
    patterns = []
    for edited_segments in itertools.combinations(range(num_segments), max_edits):
        first, last = edited_segments[0], edited_segments[-1]
        for growth in range(-max_edits, max_edits + 1):
            shifts = (
                [offset for offset in (-1, 0, 1) if abs(growth - offset) <= 1]
                if last - first > 1
                else [0]
            )
            patterns += [_EditPattern(first, last, growth, shift) for shift in shifts]
    return patterns


def _build_blocking_keys(
    texts: DataFrame, num_segments: int, patterns: list[_EditPattern]
) -> DataFrame:
    """Build a blocking key per string and edit pattern by hashing the pre-edit length and the unedited substrings."""
    (text_col,) = texts.columns
    pattern_structs = ", ".join(f"struct{tuple(pattern)}" for pattern in patterns)
    exploded = repartition_evenly(texts).selectExpr(
        text_col,
        f"bigint(length({text_col})) as length",
        f"inline(array({pattern_structs})) as ({', '.join(_EditPattern._fields)})",
    )

    def segment_start(segment: str) -> str:
        return f"(({segment}) * (length - growth) div {num_segments})"

    prefix = f"left({text_col}, {segment_start('first')})"
    middle = f"substr({text_col}, {segment_start('first + 1')} + shift + 1, {segment_start('last')} - {segment_start('first + 1')})"
    suffix = f"right({text_col}, length - growth - {segment_start('last + 1')})"
    key_expr = (
        f"xxhash64(length - growth, first, last, {prefix}, {middle}, {suffix}) as key"
    )
    return exploded.filter("length >= growth").selectExpr(text_col, key_expr)
