"""Detect keys, tokens and passwords using regex rules and a linear-chain CRF.

The rules match assignments to well-known names, access key ids and long hexadecimal strings.
The CRF is trained on labelled spans to assign a BIO tag (begin, inside, outside) to each token,
and detects secrets that the rules miss. Its hashed features describe:

* the shape of the token, its neighbours, and the contiguous string that contains it;
* the neighbouring words, especially the last word and punctuation before that string;
* the file type, based on assignment density and line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reeltone.functions.draws import SEED
from reeltone.llm import chain
from reeltone.llm.batches import map_texts
from reeltone.llm.stored_arrays import load_arrays, save_arrays
from reeltone.llm.tagging import (
    RegexRule,
    Span,
    group_spans_by_text,
    find_spans,
    sample_excerpts,
)
from reeltone.llm.tokens import (
    DIGIT,
    GOLDEN_RATIO_64,
    BYTE_CHAR_FLAGS,
    LOWER,
    MARK,
    NON_ASCII,
    WORDS_AND_PUNCTUATION,
    Tokens,
    hash_to_buckets,
)

_SECRET_KEY_PATTERN = "(?i:(password|passwd|secret|token|api_?key))"
RULES = (
    RegexRule(
        "assign",
        _SECRET_KEY_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    RegexRule("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    RegexRule("hex", "[0-9a-f]{32,}"),
)
KINDS = tuple(rule.kind for rule in RULES)
LEARNED_KIND = "secret"

MAX_EXAMPLES = 5000
# Training excerpt length in characters, extended if needed to cover the excerpt's spans.
EXAMPLE_CHARS = 400
TRAINING_STEPS = 400
BATCH_SEQUENCES = 96
SEQUENCE_TOKENS = 16
LEARNING_RATE = 0.1
FEATURE_BITS = 17

_N_TAGS = 3
# Punctuation that can appear inside keys and therefore does not terminate a string.
_IS_JOINER_BYTE = np.isin(np.arange(256), list(b"+/_.-"))
_CHAR_CLASSES = BYTE_CHAR_FLAGS.replace(bytes([NON_ASCII]), bytes([LOWER]))
_COUNT_BINS = np.searchsorted(
    [0, 1, 2, 4, 7, 11, 15, 23, 31, 47], np.arange(64)
).astype(np.uint64)


@dataclass(frozen=True)
class SecretTagger:
    """CRF tagger with emission weights per feature bucket and tag, and tag transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        n_steps: int = TRAINING_STEPS,
        seed: int = SEED,
    ) -> SecretTagger:
        """Train on at most ``max_examples`` excerpts from a table of ``text`` and ``spans``.

        All spans count as secrets, regardless of kind. With no spans, the tagger detects nothing.
        """
        file_kind = map_texts("text", "bigint", lambda: _classify_texts)
        examples = sample_excerpts(
            labelled, max_examples, EXAMPLE_CHARS, seed, file_kind=file_kind
        )
        tokens = Tokens.split(
            [text.encode() for text, *_ in examples], WORDS_AND_PUNCTUATION
        )
        tags = _token_tags(tokens, examples)
        shapes = [(2**FEATURE_BITS, _N_TAGS), (_N_TAGS, _N_TAGS)]
        tagger = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        if not tags.any():
            return tagger
        file_kinds = np.array([kind for *_, kind in examples], np.uint64)
        features = np.stack(_extract_features(tokens, file_kinds))
        rng = np.random.default_rng(seed)
        # Plain words dominate the text and are learned quickly, so they are undersampled.
        hard_indices = np.flatnonzero(
            (tags % 2 == 1) | (tokens.ingredients() & DIGIT > 0)
        )

        def compute_batch_gradients() -> list[np.ndarray]:
            centres = [
                rng.choice(pool, BATCH_SEQUENCES // 2)
                for pool in (hard_indices, len(tags))
            ]
            window_offsets = np.arange(SEQUENCE_TOKENS)[:, None] - SEQUENCE_TOKENS // 2
            batch = (np.concatenate(centres) + window_offsets) % len(tags)
            return tagger.gradients(features[:, batch], tags[batch])

        chain.optimize_adam(
            [tagger.weights, tagger.transitions],
            compute_batch_gradients,
            n_steps,
            LEARNING_RATE,
        )
        return tagger

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretTagger:
        return cls(**load_arrays(spark, path))

    def gradients(self, features: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the CRF loss gradients for ``features`` of shape (family, step, sequence)."""
        emissions = self.weights[features].sum(axis=0).swapaxes(1, 2)
        _, d_emissions, d_transitions = chain.loss_and_gradients(
            emissions, self.transitions, tags
        )
        d_weights = np.zeros_like(self.weights)
        np.add.at(d_weights, features, d_emissions.swapaxes(1, 2))
        return [d_weights, d_transitions]

    def tag(self, texts: list[bytes]) -> list[list[Span]]:
        """Return the secret spans in each text, using Viterbi decoding."""
        tokens = Tokens.split(texts, WORDS_AND_PUNCTUATION)
        features = _extract_features(tokens, _infer_file_kinds(tokens))
        emissions = sum(self.weights.take(buckets, axis=0) for buckets in features)
        (candidates,) = np.nonzero(chain.candidate_mask(emissions, self.transitions))
        text_ids = tokens.text_numbers()
        positions = np.arange(len(tokens)) + text_ids
        tags = chain.viterbi_decode(
            positions[candidates], emissions[candidates], self.transitions
        )
        first_tokens, last_tokens = np.searchsorted(
            positions, chain.tags_to_spans(positions[candidates], tags)[1:]
        )
        byte_offsets = np.array([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        starts, ends = tokens.code_points(byte_offsets, text_ids[first_tokens]).tolist()
        return group_spans_by_text(
            len(texts),
            text_ids[first_tokens],
            [LEARNED_KIND] * len(starts),
            starts,
            ends,
        )


def find_secrets(
    docs: DataFrame, tagger: SecretTagger | None, *, text_column: str = "text"
) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (regex and tagger matches) to ``docs``.

    Each span has a ``kind`` (``secret`` for tagger matches) and code point offsets. Spans are
    sorted by start and kind. Without a tagger only the regex rules apply, and the result can be
    used as labels to train one. To redact secrets, pass the spans to
    :func:`reeltone.llm.spans.replace_spans`. No shuffle is required.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows get identical results. Empty input gives empty output.
    """
    return find_spans(docs, RULES, tagger, _start_kind_sort_key, text_column)


def _start_kind_sort_key(span: Span) -> tuple:
    return span.start, (*KINDS, span.kind).index(span.kind)


def _token_tags(
    tokens: Tokens, examples: list[tuple[str, list[Span], int]]
) -> np.ndarray:
    """Build BIO tags, marking every token that overlaps a labelled span."""
    token_spans = []
    for (text, spans, _), text_start in zip(examples, tokens.text_starts, strict=False):
        for span in spans:
            start, end = (
                text_start + len(text[:offset].encode()) for offset in span[1:]
            )
            first_token = np.searchsorted(tokens.ends, start, side="right")
            token_spans.append((0, first_token, np.searchsorted(tokens.starts, end)))
    return chain.spans_to_tags(len(tokens), token_spans)


def _extract_features(tokens: Tokens, file_kinds: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of each token, one array per feature family."""
    words = tokens.hashes()
    char_flags = tokens.ingredients()
    text_ids = tokens.text_numbers()
    lengths = tokens.ends - tokens.starts
    class_changes = _count_char_class_changes(tokens)
    first_bytes = np.frombuffer(tokens.data, np.uint8)[tokens.starts]
    is_punct = char_flags & MARK > 0
    is_adjacent = tokens.neighbors(tokens.ends, -1) == tokens.starts
    shapes = (
        char_flags << 9
        | _bin_counts(lengths) << 5
        | _bin_counts(class_changes) << 1
        | is_adjacent
    )

    is_joinable = ~is_punct | _IS_JOINER_BYTE[first_bytes]
    is_string_start = ~(is_adjacent & is_joinable & tokens.neighbors(is_joinable, -1))
    (string_starts,), string_ids = (
        np.nonzero(is_string_start),
        np.cumsum(is_string_start) - 1,
    )
    string_lengths = np.add.reduceat(lengths, string_starts)
    change_rate_bins = _bin_counts(
        12 * np.add.reduceat(class_changes, string_starts) // string_lengths
    )
    string_shapes = np.bitwise_or.reduceat(
        char_flags & 31, string_starts
    ) << 4 | _bin_counts(string_lengths)
    role_flags = (
        is_string_start
        + np.uint64(2) * np.roll(is_string_start, -1)
        + np.uint64(4) * is_punct
    )

    last_word_idx = np.maximum.accumulate(
        np.where(is_punct, -1, np.arange(len(tokens)))
    )
    prev_word_idx = np.append(-1, last_word_idx)[string_starts]
    prev_words = words[prev_word_idx] * (
        prev_word_idx >= tokens.bounds[text_ids[string_starts]]
    )
    punct_hashes = words * is_punct
    prev_punct = (
        tokens.neighbors(punct_hashes, -1)
        + tokens.neighbors(punct_hashes, -2) * GOLDEN_RATIO_64
    )[string_starts]
    string_file_kinds = file_kinds[text_ids[string_starts]]
    string_features = (
        string_shapes << 4 | change_rate_bins,
        string_shapes << 16 | string_file_kinds,
        prev_punct + _bin_counts(string_lengths),
        prev_punct * GOLDEN_RATIO_64 + prev_words,
        prev_words + (string_lengths > 7),
        words[string_starts],
    )
    token_features = (
        words,
        tokens.neighbors(words, -1),
        tokens.neighbors(words, 1),
        shapes,
        tokens.neighbors(shapes, -1) << 3 | role_flags,
        tokens.neighbors(shapes, 1) << 3 | role_flags,
        *(values[string_ids] << 3 | role_flags for values in string_features),
    )
    return [
        hash_to_buckets(values, FEATURE_BITS, family)
        for family, values in enumerate(token_features)
    ]


def _bin_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to a bin index below 16, on a roughly logarithmic scale."""
    return _COUNT_BINS.take(counts, mode="clip")


def _count_char_class_changes(tokens: Tokens) -> np.ndarray:
    """Count lowercase/uppercase/digit transitions per token, which are common in random keys."""
    char_classes = np.frombuffer(tokens.data.translate(_CHAR_CLASSES), np.uint8)
    pair_flags = char_classes[1:] | char_classes[:-1]
    (positions,) = np.nonzero((pair_flags & (pair_flags - 1) > 0) & (pair_flags < MARK))
    return np.bincount(
        np.searchsorted(tokens.ends, positions, side="right"), minlength=len(tokens)
    )


def _classify_texts(texts: list[bytes]) -> list[int]:
    return _infer_file_kinds(Tokens.split(texts, WORDS_AND_PUNCTUATION)).tolist()


def _infer_file_kinds(tokens: Tokens) -> np.ndarray:
    """Return a bitmask per text: bit 0 for high assignment density, bit 1 for short lines."""
    n_tokens = np.diff(tokens.bounds)
    first_bytes = np.frombuffer(tokens.data, np.uint8)[tokens.starts]
    (assignments,) = np.nonzero((first_bytes == ord("=")) | (first_bytes == ord(":")))
    n_assignments = np.diff(np.searchsorted(assignments, tokens.bounds))
    (line_ends,) = np.nonzero(np.frombuffer(tokens.data, np.uint8) == ord("\n"))
    n_lines = np.diff(np.searchsorted(line_ends, tokens.text_starts))
    return (20 * n_assignments > n_tokens) + np.uint64(2) * (16 * n_lines > n_tokens)
