"""Tests for the CRF and LSTM against brute-force path enumeration and numerical gradients."""

from itertools import product

import numpy as np
import pytest

from reeltone.llm import chain
from reeltone.llm.bilstm import BiLstm


def score(path, emissions, transitions):
    path = np.array(path)
    return (
        emissions[np.arange(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


def test_viterbi_returns_highest_scoring_path():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        emissions, transitions = rng.normal(0, 2, (6, 3)), rng.normal(0, 2, (3, 3))
        padded = np.pad(emissions, [(1, 1), (0, 0)])
        scores = {
            p: score((0, *p, 0), padded, transitions)
            for p in product(range(3), repeat=6)
        }
        tags = chain.viterbi_decode(np.arange(6), emissions, transitions)
        assert tuple(tags) == max(scores, key=scores.get)


def test_decoding_only_candidate_positions_matches_full_decoding():
    n_skipped = n_tagged = 0
    for seed in range(200):
        rng = np.random.default_rng(seed)
        emissions = rng.normal(0, 0.3, (400, 5))
        transitions = rng.normal(0, 1.5, (5, 5))
        transitions += 2 * np.eye(5)
        emissions[:, 0] += np.repeat(rng.uniform(-1, 9, 16), 25) - 30 * (
            rng.random(400) < 0.01
        )
        (positions,) = np.nonzero(chain.candidate_mask(emissions, transitions))
        tags = np.zeros(400, int)
        tags[positions] = chain.viterbi_decode(
            positions, emissions[positions], transitions
        )
        assert (
            tags == chain.viterbi_decode(np.arange(400), emissions, transitions)
        ).all()
        n_skipped = n_skipped + 400 - len(positions)
        n_tagged = n_tagged + np.count_nonzero(tags)
    assert min(n_skipped, n_tagged) > 5000


def test_loss_matches_brute_force_sum_over_paths():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, (5, 3))
    transitions = rng.normal(0, 1, (3, 3))
    tags = np.array([0, 1, 2, 2, 0])
    margin_emissions = emissions - chain.MARGIN * np.eye(3)[tags]

    def brute_force_nll(transition_scores):
        path_scores = [
            score(path, margin_emissions, transition_scores)
            for path in product(range(3), repeat=5)
        ]
        return np.logaddexp.reduce(path_scores) - score(
            tags, margin_emissions, transition_scores
        )

    loss, _, _ = chain.loss_and_gradients(
        emissions[:, :, None], transitions, tags[:, None]
    )
    assert loss == pytest.approx(
        brute_force_nll(transitions)
        + chain.UNCHAINED_WEIGHT * brute_force_nll(np.zeros((3, 3)))
        + chain.TRANSITION_PENALTY / 2 * (transitions**2).sum()
    )


def test_backprop_through_time_matches_finite_differences():
    rng = np.random.default_rng(2)
    shapes = [weight.shape for weight in BiLstm.untrained(5, 3, 4, 3, rng).weights()]
    network = BiLstm(*(rng.normal(0.2, 0.5, shape) for shape in shapes))
    symbols = rng.integers(5, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))

    def compute_loss():
        return chain.loss_and_gradients(
            network.emissions(symbols), network.transitions, tags
        )[0]

    base_loss, gradients = network.loss_and_gradients(symbols, tags)
    assert base_loss == pytest.approx(compute_loss())
    for weight, gradient in zip(network.weights(), gradients, strict=True):
        assert np.abs(gradient).max() > 1e-3
        for index in np.ndindex(weight.shape):
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weight[index] -= 1e-7


def test_spans_round_trip_through_tags():
    spans = [(0, 0, 2), (0, 2, 3), (1, 3, 6), (0, 8, 9)]
    span_types, starts, inclusive_ends = chain.tags_to_spans(
        np.arange(9), chain.spans_to_tags(9, spans)
    )
    assert list(zip(span_types, starts, inclusive_ends + 1, strict=True)) == spans
