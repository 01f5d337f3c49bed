"""A word-level Aho-Corasick automaton stored in flat arrays.

A ten-word pattern needs at most ten 13-byte states, compared with about sixty 50-byte states in a
character-level automaton. States are numbered in breadth-first order, so their incoming edge keys,
``parent * vocabulary size + word``, are sorted and a transition is a binary search.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

ROOT_STATE = 0
UNKNOWN = -1
# The input is split into lanes of this many words so NumPy can vectorize each step across lanes.
LANE_WORDS = 64


@dataclass(frozen=True)
class WordAutomaton:
    """Multi-pattern matcher. ``ends`` is sorted; ``ends[n]`` is the final state of ``patterns[n]``."""

    vocabulary: pa.Array
    edges: np.ndarray
    level_starts: np.ndarray
    fail: np.ndarray
    has_output: np.ndarray
    ends: np.ndarray
    patterns: np.ndarray

    @classmethod
    def build(
        cls, words: pa.Array, starts: np.ndarray, lengths: np.ndarray
    ) -> WordAutomaton:
        """Build an automaton from slices of ``words`` with the given starts and positive lengths."""
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        states = np.zeros(len(starts), np.int64)
        levels = [np.array([-1])]
        level_starts = [0, 1]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edge_keys = (
                states[is_active] * vocab_size + word_ids[starts[is_active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            states[is_active] = level_starts[-1] + edge_indices
            levels.append(edges)
            level_starts.append(level_starts[-1] + len(edges))

        edges = np.concatenate(levels)
        patterns = np.argsort(states)
        fail = np.zeros(len(edges), np.int32)
        has_output = np.zeros(len(edges), bool)
        has_output[states] = True
        arrays = (
            edges,
            np.array(level_starts),
            fail,
            has_output,
            states[patterns],
            patterns,
        )
        automaton = cls(encoded.dictionary, *arrays)
        # Each level's failure links depend only on those of shallower levels.
        for start, stop in pairwise(level_starts[2:]):
            parents, last_words = np.divmod(edges[start:stop], vocab_size)
            fail[start:stop] = automaton._step(fail[parents], last_words)
            has_output[start:stop] |= has_output[fail[start:stop]]
        return automaton

    def matches(self, words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the first word index, last word index and final state of every match.

        Matches never cross the text boundaries in ``bounds``.
        """
        word_ids = pc.index_in(words, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        states = self._states_along(np.insert(word_ids, bounds, UNKNOWN))
        states = np.delete(states, bounds + np.arange(len(bounds)))
        last_indices = np.arange(len(states))
        hits = [np.zeros((2, 0), np.int64)]
        while (has_output := self.has_output[states]).any():
            last_indices = last_indices[has_output]
            states = states[has_output]
            is_final = (
                self.ends.take(np.searchsorted(self.ends, states), mode="clip")
                == states
            )
            hits.append([last_indices[is_final], states[is_final]])
            states = self.fail[states]
        last_indices, states = np.concatenate(hits, axis=1)
        depths = np.searchsorted(self.level_starts, states, side="right") - 1
        return last_indices - depths + 1, last_indices, states

    def patterns_of(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the patterns that end in any of ``states``."""
        ranges = np.searchsorted(self.ends, np.unique(states)[:, None] + [0, 1])
        return np.concatenate([self.patterns[start:stop] for start, stop in ranges])

    def _states_along(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the automaton state after each word.

        A state depends on no more words than the longest pattern has, so lanes only need to
        overlap by that length.
        """
        overlap = len(self.level_starts) - 2
        padded = np.pad(
            word_ids, (overlap, -len(word_ids) % LANE_WORDS), constant_values=UNKNOWN
        )
        lanes = sliding_window_view(padded, overlap + LANE_WORDS)[::LANE_WORDS]
        states = [np.full(len(lanes), ROOT_STATE)]
        for step_ids in lanes.T:
            states.append(self._step(states[-1], step_ids))
        return np.transpose(states[overlap + 1 :]).ravel()[: len(word_ids)]

    def _step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links while no edge matches."""
        next_states = np.full(len(states), ROOT_STATE)
        lanes = np.flatnonzero(word_ids != UNKNOWN)
        current = states[lanes]
        while len(lanes):
            edge_keys = (
                current.astype(np.int64) * len(self.vocabulary) + word_ids[lanes]
            )
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_indices, mode="clip") == edge_keys
            next_states[lanes[has_edge]] = edge_indices[has_edge]
            needs_fallback = ~has_edge & (current != ROOT_STATE)
            lanes = lanes[needs_fallback]
            current = self.fail[current[needs_fallback]]
        return next_states
