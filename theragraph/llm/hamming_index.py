"""Exact search over 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

import itertools
import math

import numpy as np

from theragraph.llm.batches import find_matching_indices

_FEWEST_BLOCKS, _MOST_BLOCKS = 4, 8
_WIDEST_BLOCK = 64 // _FEWEST_BLOCKS


class HammingIndex:
    """Index for finding all fingerprints with a given label within a Hamming radius of a query.

    Fingerprints are split into blocks, with one lookup table per block. Per-block radii are chosen so that exceeding
    all of them exceeds the total radius, so probing each table within its own radius finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, labels: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        # Balance probes against false positives: a block should have about as many values as a label has fingerprints.
        target_width = math.log2(
            np.unique(labels, return_counts=True)[1].max(initial=2)
        )
        num_blocks = min(
            max(round(64 / target_width), _FEWEST_BLOCKS), _MOST_BLOCKS, radius + 1
        )
        self._tables = []
        for block in range(num_blocks):
            shift = 64 * block // num_blocks
            width = min(64 * (block + 1) // num_blocks - shift, _WIDEST_BLOCK)
            keys = _bucket_keys(fingerprints, labels, shift, width)
            order = np.argsort(keys)
            self._tables.append(
                (
                    shift,
                    width,
                    _bit_flip_masks(width, (radius - block) // num_blocks),
                    keys[order],
                    order,
                )
            )

    def near(self, queries: np.ndarray, label: int) -> set[tuple[int, int, int]]:
        """Return all matches as `(query index, stored fingerprint index, Hamming distance)` tuples."""
        matches = set()
        for shift, width, masks, keys, order in self._tables:
            probe_idx, key_idx = find_matching_indices(
                keys,
                (_bucket_keys(queries, label, shift, width)[:, None] ^ masks).ravel(),
            )
            query_idx = probe_idx // len(masks)
            stored_idx = order[key_idx]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[stored_idx]
            )
            is_match = distances <= self._radius
            matches.update(
                zip(
                    query_idx[is_match].tolist(),
                    stored_idx[is_match].tolist(),
                    distances[is_match].tolist(),
                )
            )
        return matches


def _bucket_keys(
    fingerprints: np.ndarray, labels: np.ndarray | int, shift: int, width: int
) -> np.ndarray:
    return (fingerprints >> shift & (1 << width) - 1).astype(np.int64) | labels << width


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in itertools.combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
