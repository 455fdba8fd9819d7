"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over named binary features.

Transition weights depend on the transition type, a small integer supplied for each position.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from theragraph.llm.batches import start_offsets

_LEARNING_RATE = 0.2
_MOMENTUM, _AVERAGING = 0.9, 0.99


class Chain(NamedTuple):
    """A sequence with feature names, an incoming transition type and, if known, a label for each position."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[int] = ()


class Crf(NamedTuple):
    """Model weights: emissions indexed by (feature, label) and transitions by (type, previous label, next label)."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray


class _Batch:
    """Concatenated chains. `layers[t]` holds the row indices at position t, for vectorizing across chains."""

    def __init__(self, chains: Sequence[Chain], features: dict[str, int]):
        self.lengths = np.array([len(chain.steps) for chain in chains], np.int64)
        self.steps = np.array(
            [step for chain in chains for step in chain.steps], np.int64
        )
        self.labels = np.array(
            [label for chain in chains for label in chain.labels], np.int64
        )
        feature_ids = [
            [features[name] for name in names if name in features]
            for chain in chains
            for names in chain.features
        ]
        self.present = np.zeros((len(feature_ids), len(features)), np.float32)
        rows = np.repeat(np.arange(len(feature_ids)), [len(ids) for ids in feature_ids])
        self.present[
            rows, [feature_id for ids in feature_ids for feature_id in ids]
        ] = 1
        starts = start_offsets(self.lengths)
        self.layers = [
            starts[self.lengths > t] + t for t in range(self.lengths.max(initial=0))
        ]


def fit_crf(
    chains: Sequence[Chain],
    num_labels: int,
    num_transition_types: int,
    l2: float = 1.0,
    iterations: int = 100,
) -> Crf:
    """Fit a CRF with Adam, maximizing conditional log-likelihood minus `l2 / 2` times the sum of squared weights."""
    feature_names = sorted(
        {name for chain in chains for names in chain.features for name in names}
    )
    weights = (
        np.zeros((len(feature_names), num_labels)),
        np.zeros((num_transition_types, num_labels, num_labels)),
    )
    model = Crf({name: i for i, name in enumerate(feature_names)}, *weights)
    batch = _Batch(chains, model.features)
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, iterations + 1):
        for weight, gradient, m, v in zip(
            weights, _gradients(model, batch), first_moments, second_moments
        ):
            gradient -= l2 * weight
            m += (1 - _MOMENTUM) * (gradient - m)
            v += (1 - _AVERAGING) * (gradient**2 - v)
            weight += (
                _LEARNING_RATE
                * m
                / (1 - _MOMENTUM**step)
                / (np.sqrt(v / (1 - _AVERAGING**step)) + 1e-8)
            )
    return model


def viterbi(model: Crf, chains: Sequence[Chain]) -> list[np.ndarray]:
    """Return each chain's most likely label sequence. Unknown features are ignored, and ties go to the lower label."""
    batch = _Batch(chains, model.features)
    best_scores = batch.present @ model.emission
    backpointers = np.zeros(best_scores.shape, np.int64)
    for rows in batch.layers[1:]:
        path_scores = (
            best_scores[rows - 1, :, None] + model.transition[batch.steps[rows]]
        )
        backpointers[rows] = path_scores.argmax(axis=1)
        best_scores[rows] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for rows in batch.layers[:0:-1]:
        labels[rows - 1] = backpointers[rows, labels[rows]]
    return [
        labels[start : start + length]
        for start, length in zip(start_offsets(batch.lengths), batch.lengths)
    ]


def _gradients(model: Crf, batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
    """Compute observed minus expected counts using forward-backward, with messages normalized to sum to 1."""
    scores = (batch.present @ model.emission.astype(np.float32)).astype(np.float64)
    node_potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    edge_potentials = np.exp(model.transition)
    forward = _normalized(node_potentials)
    backward = np.ones_like(node_potentials)
    for rows in batch.layers[1:]:
        forward_message = np.einsum(
            "ri,rij->rj", forward[rows - 1], edge_potentials[batch.steps[rows]]
        )
        forward[rows] = _normalized(forward_message * node_potentials[rows])
    for rows in batch.layers[:0:-1]:
        backward_message = np.einsum(
            "rij,rj->ri",
            edge_potentials[batch.steps[rows]],
            node_potentials[rows] * backward[rows],
        )
        backward[rows - 1] = _normalized(backward_message)

    observed = np.eye(scores.shape[1])[batch.labels]
    emission_grad = batch.present.T @ (
        observed - _normalized(forward * backward)
    ).astype(np.float32)
    transition_grad = np.zeros_like(edge_potentials)
    non_initial_rows = np.concatenate([np.empty(0, np.int64), *batch.layers[1:]])
    for transition_type, potentials in enumerate(edge_potentials):
        rows = non_initial_rows[batch.steps[non_initial_rows] == transition_type]
        left = forward[rows - 1]
        right = node_potentials[rows] * backward[rows]
        expected = (
            (left / (left @ potentials * right).sum(axis=1, keepdims=True)).T
            @ right
            * potentials
        )
        transition_grad[transition_type] = (
            observed[rows - 1].T @ observed[rows] - expected
        )
    return emission_grad.astype(np.float64), transition_grad


def _normalized(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
