"""Encode text with the `tokenizers` library, caching token ids to avoid re-encoding words."""

from __future__ import annotations

import json
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from tierlake.llm.tasks import iter_slices
from tierlake.llm.words import pack_texts, mix64

_CALL_BYTES = 16 * 1024

# Each cache slot stores a piece's bytes and length, and up to eight token ids in the narrowest
# dtype that fits the vocabulary. With 16-bit ids, the cache takes 40 MiB.
_SLOT_BITS = 20
_KEY_BYTES = 24
_SLOT_IDS = 8
_IDS_BYTES = 4 * _SLOT_IDS


def _byte_lookup_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTERS = string.ascii_letters.encode()
_IS_LETTER = _byte_lookup_table(_LETTERS)
_IS_OTHER_ASCII = _byte_lookup_table(bytes(range(0x80)).translate(None, _LETTERS))
# UTF-8 leading bytes that cannot start a whitespace character.
_IS_VISIBLE = _byte_lookup_table(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def _to_padded_matrix(
    values: pa.Array, width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the values padded or truncated to `width` bytes, and their full sizes."""
    data, offsets = pack_texts(values)
    matrix = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    sizes = np.diff(offsets)
    matrix[np.arange(width) >= sizes[:, None]] = fill_value
    return matrix, sizes


def _pack_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack sequences of 32-bit ids as binary values, which Arrow gathers faster than lists."""
    buffers = [
        None,
        pa.py_buffer(4 * np.append(0, np.cumsum(counts))),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)


class CachedEncoder:
    """A tokenizer with a fixed-size, direct-mapped cache.

    A plain byte-level BPE never merges a letter with a following non-letter ASCII character, or a
    word's leading space with the text before it. Texts are split at those boundaries, and the
    token ids of each piece are cached. Texts are not split for other tokenizers, or if they
    contain a special token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_keys = np.zeros((2**_SLOT_BITS, _KEY_BYTES), np.uint8).view(
            np.uint64
        )
        id_dtype = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0) + 1
        )
        self._memo_ids = np.zeros((2**_SLOT_BITS, _SLOT_IDS), id_dtype)
        self._no_id = np.iinfo(id_dtype).max
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._may_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            raw_bytes = data.tobytes()
            is_letter, is_other_ascii, is_visible = (
                np.frombuffer(raw_bytes.translate(table), bool)
                for table in (_IS_LETTER, _IS_OTHER_ASCII, _IS_VISIBLE)
            )
            is_boundary[1:-1] = is_letter[:-1] & is_other_ascii[1:]
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
            for special_token in (
                token for token in self._specials if token.encode() in raw_bytes
            ):
                for index in pc.indices_nonzero(
                    pc.match_substring(texts, special_token)
                ).to_pylist():
                    is_boundary[text_offsets[index] : text_offsets[index + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenized(self, pieces: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, int), minlength=len(pieces))
        return _pack_token_ids(np.array(encoding.ids, np.int32), counts)

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Return token ids for distinct pieces. A cache miss overwrites its slot if it fits."""
        keys, sizes = _to_padded_matrix(pieces, _KEY_BYTES, 0)
        keys[:, -1] = np.minimum(sizes, _KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = reduce(lambda acc, x: mix64(acc + x), keys.T, 0) >> 64 - _SLOT_BITS
        is_hit = (self._memo_keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = self._memo_ids[slots[hits]]
        is_valid = cached_ids != self._no_id
        chunks = [
            _pack_token_ids(cached_ids[is_valid].astype(np.int32), is_valid.sum(axis=1))
        ]
        uncached = pieces.take(misses)
        chunks += (
            self._tokenized(uncached[row_slice])
            for row_slice in iter_slices(uncached, _CALL_BYTES)
        )
        ids = pa.concat_arrays(chunks)

        padded_ids, id_bytes = _to_padded_matrix(
            ids[len(hits) :], _IDS_BYTES, self._no_id & 0xFF
        )
        cacheable = np.flatnonzero(
            (sizes[misses] < _KEY_BYTES) & (id_bytes <= _IDS_BYTES)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._memo_keys[target_slots] = keys[misses[cacheable[first_indices]]]
        self._memo_ids[target_slots] = padded_ids.view(np.uint32)[
            cacheable[first_indices]
        ]
        return ids.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by `end_id`."""
        data, text_offsets = pack_texts(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, *map(pa.py_buffer, (split_offsets, data))
        )
        pieces = pieces.dictionary_encode()
        ids, piece_offsets = pack_texts(
            self._ids(pieces.dictionary).take(pieces.indices)
        )
        token_offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4
        terminated_ids = np.insert(ids.view(np.int32), token_offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            pa.array(token_offsets + np.arange(len(token_offsets)), "int32"),
            terminated_ids,
        )
