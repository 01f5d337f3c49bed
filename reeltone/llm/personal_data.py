"""Finding personal data with base patterns and a character-level BiLSTM-CRF.

The patterns find well-formed e-mail and IP addresses and card and phone numbers. The tagger,
after Lample et al., "Neural Architectures for Named Entity Recognition" (2016), learns from
labelled spans and adds what they miss, such as local numbers and spelled-out addresses.

The network reads every character, in overlapping windows. Each character takes its scores from
the window in which it has context on both sides, and the CRF then decodes the whole text at
once, so windows cannot disagree and a span may cross any number of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from reeltone.functions.draws import SEED
from reeltone.llm import chain
from reeltone.llm.bilstm import BiLstm
from reeltone.llm.stored_arrays import load_arrays, save_arrays
from reeltone.llm.tagging import (
    RegexRule,
    Span,
    group_spans_by_text,
    find_spans,
    sample_excerpts,
)

MAX_EXAMPLES = 20_000
# Characters per training window. An excerpt with a longer span is split into several windows.
EXAMPLE_CHARS = 96
TRAINING_STEPS = 900
BATCH_EXAMPLES = 32
LEARNING_RATE = 0.02
N_INPUTS = 7
N_HIDDEN = 12

# Each inference window scores this many characters, with a margin of context on each side.
CORE_CHARS = 384
MARGIN_CHARS = 24
BATCH_WINDOWS = 2048

# One symbol per code point: letters are lowercased, digits share one, non-ASCII shares another.
PADDING, BEYOND_ASCII = 0, 128
_SYMBOL_TABLE = re.sub(
    rb"\d", b"0", bytes(min(b, BEYOND_ASCII) for b in range(256)).lower()
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone_number(match: re.Match) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
RULES = (
    RegexRule(
        "email",
        _EMAIL_LOCAL_CHAR + r"+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        opening=_EMAIL_LOCAL_CHAR,
    ),
    RegexRule(
        "ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip_address, opening="[0-9]"
    ),
    RegexRule("card", r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    RegexRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
KINDS = tuple(rule.kind for rule in RULES)


@dataclass(frozen=True)
class CharacterTagger:
    """A trained network and the span kinds it predicts; a few kilobytes in total."""

    network: BiLstm
    kinds: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        n_steps: int = TRAINING_STEPS,
        n_hidden: int = N_HIDDEN,
        seed: int = SEED,
    ) -> CharacterTagger:
        """Train on at most ``max_examples`` excerpts from a DataFrame of ``text`` and ``spans``.

        Labels may be of any kind. A tagger trained without any spans predicts none.
        """
        examples = sample_excerpts(labelled, max_examples, EXAMPLE_CHARS, seed)
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        rng = np.random.default_rng(seed)
        network = BiLstm.untrained(
            BEYOND_ASCII + 1, N_INPUTS, n_hidden, 2 * len(kinds) + 1, rng
        )
        windows = [
            w
            for text, spans in examples
            for w in _build_training_windows(text, spans, kinds, rng)
        ]
        symbols, tags = np.reshape(windows, (-1, 2, EXAMPLE_CHARS)).transpose(1, 2, 0)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(windows), size=BATCH_EXAMPLES)
            return network.loss_and_gradients(symbols[:, batch], tags[:, batch])[1]

        chain.optimize_adam(
            network.weights(), compute_gradients, n_steps if kinds else 0, LEARNING_RATE
        )
        return cls(network, kinds)

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, kinds=np.array(self.kinds, str), **vars(self.network))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CharacterTagger:
        arrays = load_arrays(spark, path)
        kinds = tuple(arrays.pop("kinds").tolist())
        return cls(BiLstm(**arrays), kinds)

    def tag(self, texts: list[bytes]) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch."""
        stream, text_starts = _pack_texts([_encode_symbols(text) for text in texts])
        windows = sliding_window_view(stream, CORE_CHARS + 2 * MARGIN_CHARS)[
            ::CORE_CHARS
        ]
        transitions = self.network.transitions
        positions = []
        scores = []
        for batch in np.array_split(
            np.arange(len(windows)), -(-len(windows) // BATCH_WINDOWS)
        ):
            emissions = self.network.emissions(windows[batch].T.copy())[
                MARGIN_CHARS:-MARGIN_CHARS
            ]
            is_text = windows[batch, MARGIN_CHARS:-MARGIN_CHARS] != PADDING
            is_candidate = chain.candidate_mask(emissions, transitions).reshape(
                is_text.shape
            )
            window, step = np.nonzero(is_candidate & is_text)
            positions.append(batch[window] * CORE_CHARS + step)
            scores.append(emissions[step, :, window])
        positions = np.concatenate(positions)
        tags = chain.viterbi_decode(positions, np.concatenate(scores), transitions)
        kinds, first_positions, last_positions = chain.tags_to_spans(positions, tags)
        text_indices = np.searchsorted(text_starts, first_positions, side="right") - 1
        starts, ends = (
            np.array([first_positions, last_positions + 1]) - text_starts[text_indices]
        ).tolist()
        return group_spans_by_text(
            len(texts), text_indices, [self.kinds[kind] for kind in kinds], starts, ends
        )


def find_personal_data(
    docs: DataFrame, tagger: CharacterTagger | None, *, text_column: str = "text"
) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (those plus the tagger's) to ``docs``.

    Spans have a ``kind`` and code point offsets, and are sorted by kind and start. Without a
    tagger only the regex rules apply, and that result can serve as training labels for one. To
    redact, pass the spans to :func:`reeltone.llm.spans.replace_spans`. No shuffle is required.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows get identical results. An empty input produces an empty
    result.
    """
    return find_spans(docs, RULES, tagger, _kind_start_sort_key, text_column)


def _kind_start_sort_key(span: Span) -> tuple:
    return (*KINDS, span.kind).index(span.kind), *span


def _encode_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text.translate(_SYMBOL_TABLE, _CONTINUATION_BYTES), np.uint8)


def _build_training_windows(
    text: str, spans: list[Span], kinds: tuple[str, ...], rng: np.random.Generator
) -> list[np.ndarray]:
    """Split the symbols and tags of an excerpt into training windows that overlap by half."""
    length = max(len(text), EXAMPLE_CHARS)
    offset = rng.integers(length - len(text) + 1)
    padded = np.full((2, length), PADDING, np.int16)
    padded[0, offset : offset + len(text)] = _encode_symbols(text.encode())
    padded[1] = chain.spans_to_tags(
        length, ((kinds.index(k), offset + a, offset + b) for k, a, b in spans)
    )
    last_start = length - EXAMPLE_CHARS
    return [
        padded[:, i : i + EXAMPLE_CHARS]
        for i in (*range(0, last_start, EXAMPLE_CHARS // 2), last_start)
    ]


def _pack_texts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pack texts into one stream, aligned to window cores and padded so none share context."""
    n_windows = [-(-(len(text) + MARGIN_CHARS) // CORE_CHARS) for text in texts]
    starts = CORE_CHARS * np.cumsum([0, *n_windows])
    stream = np.full(starts[-1] + 2 * MARGIN_CHARS, PADDING, np.uint8)
    for start, text in zip(starts + MARGIN_CHARS, texts, strict=False):
        stream[start : start + len(text)] = text
    return stream, starts
