"""Vectorized word tokenization and shingling for batches of texts.

A word is a sequence of digits, ASCII letters and non-ASCII characters. Only A-Z is lowercased.
"""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# SplitMix64 constants: 2^64 divided by the golden ratio, and the two finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: Column) -> Column:
    """Split a text column into an array of words, using the same rules as `TokenizedTexts`."""
    return regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts:
    """A batch of texts tokenized into words, in order of appearance.

    `data` holds the newline-terminated texts. `folded` holds the same bytes, lowercased and with
    separators replaced by spaces. `starts` and `ends` are each word's byte offsets into both. Text
    i begins at byte `text_starts[i]` and has `counts[i]` words, starting at word index `firsts[i]`.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_starts = pack_texts(lines)
        self.folded = (
            self.data.tobytes().translate(_NORMALIZATION_TABLE) + b" " * _CHUNK_BYTES
        )
        is_word_byte = np.frombuffer(self.folded, np.uint8) != _SPACE
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        self.lengths = self.ends - self.starts
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        num_windows = len(self.folded) - _CHUNK_BYTES + 1
        sliding_windows = np.ndarray(num_windows, "<u8", self.folded, strides=(1,))
        return (
            sliding_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._chunks(self.starts, self.lengths)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and prefix hash of each word with at least `length` bytes.

        `length` is the prefix size in bytes and must not exceed 8.
        """
        word_indices = np.flatnonzero(self.lengths >= length)
        return (
            word_indices,
            (self._heads[word_indices] & _PREFIX_MASKS[length]) * GOLDEN_GAMMA,
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self._heads)
        long_word_indices = np.flatnonzero(self.lengths > _CHUNK_BYTES)
        group_indices, chunk_indices = expand_counts(
            (self.lengths[long_word_indices] - 1) // _CHUNK_BYTES
        )
        word_indices = long_word_indices[group_indices]
        offsets = (chunk_indices + 1) * _CHUNK_BYTES
        chunks = self._chunks(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every `width`-word shingle within a text."""
        num_windows = max(len(self.starts) - width + 1, 0)
        hashes = self.hashes[:num_windows].copy()
        for offset in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + num_windows]
        start_indices = np.flatnonzero(
            self.texts[:num_windows] == self.texts[width - 1 :]
        )
        return start_indices, hashes[start_indices]
