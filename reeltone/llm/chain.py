"""Linear-chain conditional random field (CRF) shared by both span taggers.

Tags use BIO encoding: tag 0 is outside, and label n has begin tag ``2n + 1`` and inside tag
``2n + 2``. The score of a tag sequence is the sum of its emissions and ``transitions[from, to]``.
Batched emissions have shape (step, tag, sequence).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

import numpy as np

OUTSIDE_TAG = 0
# Training requires the true tag to win by this margin (Gimpel and Smith, "Softmax-Margin CRFs",
# 2010), adds an auxiliary emission-only loss, and applies L2 regularization to the transitions.
# All three leave few ambiguous positions in ordinary text, which makes decoding cheap.
MARGIN = 2.0
UNCHAINED_WEIGHT = 0.1
TRANSITION_PENALTY = 0.02
CANDIDATE_RADIUS = 8
_ADAM_DECAYS = (0.9, 0.99)


def spans_to_tags(length: int, spans: Iterable[tuple[int, int, int]]) -> np.ndarray:
    """Encode ``(label, start, end)`` spans as a sequence of BIO tags."""
    tags = np.zeros(length, np.int64)
    for label, start, end in spans:
        tags[start:end] = 2 * label + 2
        tags[start : min(start + 1, end)] = 2 * label + 1
    return tags


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularized mean negative log-likelihood of ``tags`` and its gradients.

    Uses the forward-backward algorithm.
    """
    n_steps, n_tags, n_sequences = emissions.shape
    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(emissions.dtype)
    emissions = emissions - emissions.max(axis=1, keepdims=True) - MARGIN * one_hot
    exp_emissions = np.exp(emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    normalizers = exp_emissions.sum(axis=1, keepdims=True)
    aux_loss = np.log(normalizers).sum() - (one_hot * emissions).sum()
    d_aux = exp_emissions / normalizers - one_hot

    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    scales = np.empty((n_steps, 1, n_sequences))
    for t in range(n_steps):
        unscaled = (
            exp_emissions[t] * (exp_transitions.T @ forward[t - 1])
            if t
            else exp_emissions[t]
        )
        scales[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / scales[t]
    exp_emissions /= scales
    for t in range(n_steps - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    sum_axes = ([0, 2], [0, 2])
    observed = np.tensordot(one_hot[:-1], one_hot[1:], sum_axes)
    expected = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], sum_axes
    )
    loss = (
        np.log(scales).sum()
        - (one_hot * emissions).sum()
        - (observed * transitions).sum()
    )
    loss += UNCHAINED_WEIGHT * aux_loss
    d_emissions = forward * backward - one_hot + UNCHAINED_WEIGHT * d_aux
    return (
        loss / n_sequences + TRANSITION_PENALTY / 2 * np.square(transitions).sum(),
        (d_emissions / n_sequences).astype(emissions.dtype),
        (expected - observed) / n_sequences + TRANSITION_PENALTY * transitions,
    )


def optimize_adam(
    weights: list[np.ndarray],
    grad_fn: Callable[[], list[np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place using Adam, with a learning rate that decays to 0."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in _ADAM_DECAYS
    )
    for step in range(1, n_steps + 1):
        ema_rates = [(1 - decay) / (1 - decay**step) for decay in _ADAM_DECAYS]
        step_size = learning_rate * min(1.0, 2 * (1 - step / n_steps))
        for weight, grad, m, v in zip(
            weights, grad_fn(), first_moments, second_moments, strict=True
        ):
            m += ema_rates[0] * (grad - m)
            v += ema_rates[1] * (grad * grad - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-4)


def candidate_mask(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Flag the positions whose best tag may not be outside, flattened sequence by sequence.

    A run of other tags gains at most ``max_gain`` per transition, and at most the range of the
    transition scores where it is truncated. If the outside tag's margin outweighs those gains
    throughout a position's neighborhood, every optimal path tags that position as outside. Such
    positions split a text into segments that can be decoded in parallel, with the same result as
    decoding the full text.
    """
    max_gain = transitions.max() - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    safe_margin = 2 * max_gain + 2 * np.ptp(transitions) / (CANDIDATE_RADIUS + 1)
    margins = emissions[:, OUTSIDE_TAG] - emissions[:, OUTSIDE_TAG + 1 :].max(
        axis=1, initial=-np.inf
    )
    is_ambiguous = np.pad(
        (margins <= safe_margin).T.ravel(), CANDIDATE_RADIUS, constant_values=True
    )
    return reduce(
        or_,
        (is_ambiguous[i : i + margins.size] for i in range(2 * CANDIDATE_RADIUS + 1)),
    )


def viterbi_decode(
    positions: np.ndarray, emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding on the sorted ``positions``, treating all others as outside."""
    starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(positions))
    longest_first = np.argsort(-lengths)
    starts, lengths = starts[longest_first], lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=1)))

    # One array per time step, with a column for each segment that is still active.
    step_indices = [starts[:n] + step for step, n in enumerate(n_active.tolist())]
    scores = []
    trans_scores = transitions.astype(np.float64)[:, :, None]
    for idx in step_indices:
        best = (
            (scores[-1][:, None, : len(idx)] + trans_scores).max(axis=0)
            if scores
            else trans_scores[OUTSIDE_TAG]
        )
        scores.append(np.add(best, emissions[idx].T, order="C"))
    tags = np.empty(len(positions), np.int64)
    next_tags = np.full(len(starts), OUTSIDE_TAG)
    for idx, score in zip(reversed(step_indices), reversed(scores), strict=True):
        next_transitions = transitions[:, next_tags[: len(idx)]]
        tags[idx] = next_tags[: len(idx)] = (score + next_transitions).argmax(axis=0)
    return tags


def tags_to_spans(
    positions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the BIO ``tags`` at ``positions`` into each span's label, first and last position."""
    positions = positions[tags != OUTSIDE_TAG]
    tags = tags[tags != OUTSIDE_TAG]
    labels, is_inside = np.divmod(tags - 1, 2)
    is_start = (
        (is_inside == 0)
        | (np.diff(positions, prepend=-2) > 1)
        | (np.diff(labels, prepend=-1) != 0)
    )
    return labels[is_start], positions[is_start], positions[np.roll(is_start, -1)]
