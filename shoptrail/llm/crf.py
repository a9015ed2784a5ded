"""A linear-chain conditional random field for batched sequence labelling.

Every token has the same number of features, each an index into a table of per-label weights.
Label 0 serves as the start and end state of every sequence.
"""

from dataclasses import dataclass

import numpy as np

from shoptrail.llm.arrays import sizes_to_offsets, segment_ids

# Score assigned to disallowed transitions.
LOG_ZERO = -1e4
# Number of tokens scored per block, chosen so the working set fits in the CPU cache.
BLOCK_SIZE = 1024


class PackedSequences:
    """Time-major token layout, longest sequence first, so each time step is a contiguous slice.

    `order` holds the token indices in packed order. For every step after the first, `moves` pairs
    slices of its tokens with slices of the preceding tokens.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        sequence_ids = segment_ids(offsets)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        position = np.arange(offsets[-1]) - offsets[sequence_ids]
        step_offsets = sizes_to_offsets(np.bincount(position))
        self.place = step_offsets[position] + rank[sequence_ids]
        self.order = np.empty_like(self.place)
        self.order[self.place] = np.arange(len(self.place))
        self.firsts, self.lasts = slice(0, len(lengths)), self.place[offsets[1:] - 1]
        step_offsets = step_offsets.tolist()
        self.moves = [
            (slice(lo, hi), slice(lo - start + prev_start, hi - start + prev_start))
            for prev_start, start, end in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
            for lo in range(start, end, BLOCK_SIZE)
            for hi in [min(lo + BLOCK_SIZE, end)]
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF with parameters `weights[feature, label]` and `transitions[from_label, to_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores shaped (labels, tokens) for features shaped (slots, tokens)."""
        scores = np.empty(
            (self.weights.shape[1], features.shape[1]), self.weights.dtype
        )
        for start in range(0, features.shape[1], BLOCK_SIZE):
            block = slice(start, start + BLOCK_SIZE)
            scores[:, block] = (
                self.weights.take(features[:, block], axis=0).sum(axis=0).T
            )
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each non-empty sequence using Viterbi decoding."""
        packed = PackedSequences(offsets)
        scores = self.emissions(features.take(packed.order, axis=1))
        scores[:, packed.firsts] += self.transitions[0][:, None]
        transition_scores = self.transitions[:, :, None]
        for curr, prev in packed.moves:
            scores[:, curr] += (scores[:, None, prev] + transition_scores).max(axis=0)
        labels = np.zeros(scores.shape[1], np.intp)
        labels[packed.lasts] = (
            scores[:, packed.lasts] + self.transitions[:, :1]
        ).argmax(axis=0)
        for curr, prev in reversed(packed.moves):
            labels[prev] = (scores[:, prev] + self.transitions[:, labels[curr]]).argmax(
                axis=0
            )
        return labels[packed.place]


def compute_expected_counts(
    model: LinearChainCRF, features: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts.

    Uses the forward-backward algorithm. Input and output tokens are in `packed` order.
    """
    scores = model.emissions(features)
    exp_emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(model.transitions)
    alpha = exp_emissions.copy()
    beta = np.repeat(exp_transitions[:, :1], exp_emissions.shape[1], axis=1)
    alpha[:, packed.firsts] *= exp_transitions[0][:, None]
    for curr, prev in packed.moves:
        alpha[:, curr] *= exp_transitions.T @ (
            alpha[:, prev] / alpha[:, prev].sum(axis=0)
        )
    transition_counts = np.zeros_like(exp_transitions)
    for curr, prev in reversed(packed.moves):
        message = exp_emissions[:, curr] * beta[:, curr]
        message /= message.sum(axis=0)
        beta[:, prev] = exp_transitions @ message
        normalizers = (alpha[:, prev] * beta[:, prev]).sum(axis=0)
        transition_counts += exp_transitions * (
            (alpha[:, prev] / normalizers) @ message.T
        )
    marginals = alpha * beta
    marginals /= marginals.sum(axis=0)
    transition_counts[0] += marginals[:, packed.firsts].sum(axis=1)
    transition_counts[:, 0] += marginals[:, packed.lasts].sum(axis=1)
    return marginals, transition_counts


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    allowed_transitions: np.ndarray,
    l2_penalty: float = 0.05,
    epochs: int = 120,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood of `labels` with Adam."""
    n_labels = len(allowed_transitions)
    packed = PackedSequences(offsets)
    active_features, features = np.unique(
        features[:, packed.order], return_inverse=True
    )
    padded = np.insert(labels, offsets, 0)
    observed = np.bincount(
        padded[:-1] * n_labels + padded[1:], minlength=n_labels**2
    ).reshape(n_labels, n_labels)
    one_hot = np.eye(n_labels)[:, labels[packed.order]]
    transition_mask = np.where(allowed_transitions, 0, LOG_ZERO)

    params, first_moment, second_moment = np.zeros(
        (3, len(active_features) + n_labels, n_labels)
    )
    for step in range(1, epochs + 1):
        model = LinearChainCRF(params[:-n_labels], params[-n_labels:] + transition_mask)
        marginals, expected = compute_expected_counts(model, features, packed)
        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(errors, len(features)), len(active_features)
            )
            for errors in marginals - one_hot
        ]
        grad = (
            np.vstack([np.transpose(weight_grads), expected - observed])
            + l2_penalty * params
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        params -= (
            0.2
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
    weights = np.zeros((feature_count, n_labels), np.float32)
    weights[active_features] = params[:-n_labels]
    return LinearChainCRF(
        weights, (params[-n_labels:] + transition_mask).astype(np.float32)
    )
