"""A conditional random field (CRF) that uses loopy belief propagation for both training and inference."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Messages propagate one edge per sweep. A fixed count keeps a node's result independent of other graphs in the batch.
N_SWEEPS = 6

_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.05
_TRAINING_STEPS = 80
_MIN_FEATURE_COUNT = 10


class Graph(NamedTuple):
    """A graph with 64-bit feature keys of shape (n_templates, n_nodes) and a (2, n_edges) array per edge type."""

    features: np.ndarray
    edges: Sequence[np.ndarray]


class RandomField:
    """CRF log-potentials: unary `weights` by label and feature, and pairwise `couplings` by edge type and label pair."""

    def __init__(self, known_features: np.ndarray, n_labels: int, n_edge_types: int):
        self._known = pa.array(known_features)
        # The last column represents all out-of-vocabulary features and stays zero.
        self.weights = np.zeros((n_labels, len(known_features) + 1), np.float32)
        self.couplings = np.zeros((n_edge_types, n_labels, n_labels), np.float32)

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        count_mask: np.ndarray | bool = True,
    ) -> "RandomField":
        """Maximize the L2-regularized likelihood of `labels` with Adam, using expectations from belief propagation.

        Only features that occur at least `_MIN_FEATURE_COUNT` times where `count_mask` is set get weights.
        By default all occurrences count.
        """
        features, counts = np.unique(graph.features[count_mask], return_counts=True)
        model = cls(features[counts >= _MIN_FEATURE_COUNT], n_labels, len(graph.edges))
        feature_indices = model._columns(graph)
        one_hot_labels = np.eye(n_labels, dtype=np.float32)[:, labels]
        observed_pairs = np.array(
            [
                one_hot_labels[:, src] @ one_hot_labels[:, dst].T
                for src, dst in graph.edges
            ]
        )
        optimizers = _Adam(model.weights), _Adam(model.couplings)
        for learning_rate in np.linspace(
            _LEARNING_RATE, 0, _TRAINING_STEPS, endpoint=False
        ):
            marginals, expected_pairs = model._propagate(feature_indices, graph.edges)
            residuals = np.tile(one_hot_labels - marginals, len(feature_indices))
            weight_gradient = _sum_by_group(
                feature_indices.ravel(), residuals, model.weights.shape[1]
            )
            weight_gradient[:, -1] = 0
            for optimizer, gradient in zip(
                optimizers, (weight_gradient, observed_pairs - expected_pairs)
            ):
                optimizer.climb(gradient, learning_rate)
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal label probabilities, with shape (n_labels, n_nodes)."""
        return self._propagate(self._columns(graph), graph.edges)[0]

    def own_odds(self, graph: Graph) -> np.ndarray:
        """Return each node's label probabilities from its unary potentials only."""
        return _softmax(self._evidence(self._columns(graph)))

    def _evidence(self, feature_indices: np.ndarray) -> np.ndarray:
        return sum(
            self.weights.take(template_indices, axis=1)
            for template_indices in feature_indices
        )

    def _columns(self, graph: Graph) -> np.ndarray:
        indices = pc.index_in(graph.features.ravel(), self._known).fill_null(
            len(self._known)
        )
        return indices.to_numpy().reshape(graph.features.shape)

    def _propagate(
        self, feature_indices: np.ndarray, edges: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run loopy sum-product. Return the node marginals and the expected label-pair counts per edge type."""
        unary_scores = self._evidence(feature_indices)
        factors = np.exp(self.couplings)
        # List every edge in both directions: all forward edges first, then all reversed edges.
        senders, receivers = np.concatenate(
            [*edges, *(endpoints[::-1] for endpoints in edges)], axis=1
        )
        split_indices = np.cumsum([endpoints.shape[1] for endpoints in edges] * 2)[:-1]
        kernels = [*factors.transpose(0, 2, 1), *factors]

        beliefs = unary_scores
        messages = np.zeros((len(unary_scores), len(senders)), np.float32)
        for _ in range(N_SWEEPS):
            reverse_messages = np.roll(messages, len(senders) // 2, axis=1)
            cavities = np.split(
                _softmax(beliefs.take(senders, axis=1) - reverse_messages),
                split_indices,
                axis=1,
            )
            messages = np.log(
                np.concatenate(
                    [kernel @ cavity for kernel, cavity in zip(kernels, cavities)],
                    axis=1,
                )
            )
            beliefs = unary_scores + _sum_by_group(
                receivers, messages, unary_scores.shape[1]
            )

        expected_pairs = [
            factor
            * (
                (src_cavity / (src_cavity * (factor @ dst_cavity)).sum(axis=0))
                @ dst_cavity.T
            )
            for factor, src_cavity, dst_cavity in zip(
                factors, cavities, cavities[len(factors) :]
            )
        ]
        return _softmax(beliefs), np.array(expected_pairs)


class _Adam:
    """Adam-style optimizer that updates `params` in place by gradient ascent, with an L2 penalty."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = np.zeros_like(params)
        self._square = np.full_like(params, 1e-3)

    def climb(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient - _WEIGHT_DECAY * self._values
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        self._values += learning_rate * self._mean / np.sqrt(self._square)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, n_groups) for row in rows], np.float32)
