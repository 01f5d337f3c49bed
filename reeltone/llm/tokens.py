"""Vectorized tokenization and hashing of text batches, with no per-token Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Lookup tables from byte to character class. A token is a run of bytes of one nonzero class.
NON_WHITESPACE = bytes(not bytes([b]).isspace() for b in range(256))
LETTERS_AND_DIGITS = bytes(bytes([b]).isalnum() or b > 127 for b in range(256))
WORDS_AND_PUNCTUATION = bytes(LETTERS_AND_DIGITS[b] or b * (b > 32) for b in range(256))

# Bit flags for the character types in a token.
LOWER = 1
UPPER = 2
DIGIT = 4
NON_ASCII = 8
MARK = 16
BYTE_CHAR_FLAGS = bytes(
    LOWER * c.islower()
    or UPPER * c.isupper()
    or DIGIT * c.isdigit()
    or NON_ASCII * (not c.isascii())
    or MARK * (c > b" ")
    for c in (bytes([b]) for b in range(256))
)

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_to_buckets(values: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Hash each value into one of ``2**bits`` buckets. ``seed`` selects the hash function."""
    multiplier = mix64(np.array([seed + 1], np.uint64)) | 1
    hashed = (values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64) * multiplier
    return (hashed >> (64 - bits)).view(np.int64)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``0 .. count - 1`` for each count in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass(frozen=True)
class Tokens:
    """Token offsets for a batch of texts, stored in ``data`` with a newline around each text."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The tokens of text n are at indices ``bounds[n]:bounds[n + 1]``.
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], class_table: bytes) -> Tokens:
        data = b"\n".join([b"", *texts, b"\n" * 8])
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        transitions = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[transitions] != 0)
        starts = transitions[start_indices]
        ends = transitions[start_indices + 1]
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, with A-Z lowercased."""
        windows = np.ndarray(
            (len(self.data) - 7,), "<u8", self.data.lower(), strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = windows[self.starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
        long_tokens = np.flatnonzero(sizes > 8)
        if len(long_tokens):
            n_extra = (sizes[long_tokens] - 1) >> 3
            token_indices = np.repeat(long_tokens, n_extra)
            offsets = 8 * (positions_within_groups(n_extra) + 1)
            masks = _PREFIX_MASKS[np.minimum(sizes[token_indices] - offsets, 8)]
            blocks = windows[self.starts[token_indices] + offsets] & masks
            blocks = mix64(blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_tokens] += np.add.reduceat(blocks, np.cumsum(n_extra) - n_extra)
        return mix64(hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64)

    def ingredients(self) -> np.ndarray:
        """Return each token's character type flags, with its first character's in the high bits."""
        byte_flags = np.frombuffer(self.data.translate(BYTE_CHAR_FLAGS), np.uint8)
        token_flags = np.bitwise_or.reduceat(byte_flags, self.starts)
        return byte_flags[self.starts].astype(np.uint64) << 5 | token_flags

    def neighbors(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value ``distance`` tokens ahead of each token, or 0 if outside its text."""
        shifted = np.roll(values, -distance)
        for step in range(abs(distance)):
            edge = (
                self.bounds[:-1] + step if distance < 0 else self.bounds[1:] - 1 - step
            )
            shifted[edge[np.diff(self.bounds) > step]] = 0
        return shifted

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        char_starts = self.text_starts - np.searchsorted(
            continuations, self.text_starts
        )
        return (
            offsets
            - np.searchsorted(continuations, offsets)
            - char_starts[text_indices]
        )
