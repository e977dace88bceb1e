"""BagMinHash signatures and exact weighted Jaccard similarity for bags of word shingles.

The weighted Jaccard similarity of two bags (multisets) is the sum of the element-wise minimum
counts divided by the sum of the maximum counts. It equals the probability that their signatures
match in any given slot (Ertl, "BagMinHash - minwise hashing algorithm for weighted sets", 2018).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tierlake.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64, expand_counts

# Arrival times are fixed-point integers, so their sums do not depend on batching.
_FIXED_POINT_SCALE = 2.0**40
_MAX_INT64 = np.iinfo(np.int64).max

# When few Poisson processes remain active, each draws multiple points per pass.
_POINTS_PER_PASS = 8192
_MAX_DRAWS = 64

_MATRIX_COLUMNS = 2048


class ShingleBags:
    """Shingle hashes for a batch of texts, sorted within each text and including duplicates.

    A text shorter than the shingle size yields a single shingle containing all its words. A text
    with no words has an empty bag.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        tokens = TokenizedTexts(texts)
        self.sizes = np.maximum(
            tokens.counts - shingle_size + 1, np.minimum(tokens.counts, 1)
        )
        self.bounds = np.append(0, np.cumsum(self.sizes))
        self.owners = np.repeat(np.arange(len(texts)), self.sizes)
        self._hashes = np.zeros(self.bounds[-1], np.uint64)

        is_short = tokens.counts < shingle_size
        self._hashes[~is_short[self.owners]] = tokens.shingles(shingle_size)[1]
        for offset in range(shingle_size - 1):
            short_text_idx = np.flatnonzero(is_short & (tokens.counts > offset))
            shingle_idx = self.bounds[short_text_idx]
            token_idx = tokens.firsts[short_text_idx] + offset
            self._hashes[shingle_idx] = (
                self._hashes[shingle_idx] * GOLDEN_GAMMA + tokens.hashes[token_idx]
            )
        for start, end in pairwise(self.bounds.tolist()):
            self._hashes[start:end].sort()

        is_run_start = np.ones(len(self._hashes) + 1, bool)
        is_run_start[1:-1] = self._hashes[1:] != self._hashes[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        self._distinct = run_starts[:-1]
        self._weights = np.diff(run_starts)

    def units(self) -> np.ndarray:
        """Hash each (shingle, occurrence index) pair, so set overlap equals multiset overlap."""
        return mix64(self._hashes) + expand_counts(self._weights)[1].astype(np.uint64)

    def signatures(self, signature_size: int, seed: int = 0) -> np.ndarray:
        """Compute BagMinHash signatures, one row of `signature_size` values per text.

        Weights are discretized into the intervals (0, 1], (1, 2], (2, 4] and so on. Each shingle
        has a Poisson process for every interval its count reaches, with the interval's width as
        the rate. Each point is assigned by bisection to a unit subinterval and accepted if the
        shingle's weight covers it. An accepted point maps to one signature slot, which keeps the
        minimum arrival time. A process stops once its time reaches the maximum value in its
        text's signature.
        """
        element_idx, levels = expand_counts(np.frexp(self._weights - 1)[1] + 1)
        lower_bounds = (1 << levels) >> 1
        widths, covered_weights = (
            np.maximum(lower_bounds, 1),
            self._weights[element_idx] - lower_bounds,
        )
        shingle_idx = self._distinct[element_idx]
        rng_states = mix64(
            self._hashes[shingle_idx] + (levels + 64 * seed).astype(np.uint64)
        )
        text_idx, last_times = self.owners[shingle_idx], np.zeros(
            len(shingle_idx), np.int64
        )

        min_times = np.full((len(self.sizes), signature_size), _MAX_INT64)
        draw_offset = 0
        while len(rng_states):
            num_draws = min(max(_POINTS_PER_PASS // len(rng_states), 1), _MAX_DRAWS)
            draw_idx = np.arange(draw_offset, draw_offset + num_draws, dtype=np.uint64)[
                :, None
            ]
            bits = mix64(rng_states + draw_idx * GOLDEN_GAMMA)
            uniform = ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40
            times = (np.log(uniform) * (-_FIXED_POINT_SCALE / widths)).astype(np.int64)
            times[0] += last_times
            times = times if num_draws == 1 else np.cumsum(times, axis=0)
            weight_offsets = ((bits * GOLDEN_GAMMA) >> 32).view(np.int64) & (widths - 1)
            slots = text_idx * signature_size + (
                ((bits.view(np.int64) & (2**24 - 1)) * signature_size) >> 24
            )
            accepted_times = np.where(
                weight_offsets < covered_weights, times, _MAX_INT64
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), accepted_times.ravel())

            active_idx = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
            rng_states, text_idx, widths, covered_weights, last_times = (
                values[active_idx]
                for values in (rng_states, text_idx, widths, covered_weights, times[-1])
            )
            draw_offset += num_draws
        return min_times

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact weighted Jaccard similarity for text pairs. Each text must have a word."""
        hashes_by_text = np.split(self.units(), self.bounds[1:-1])
        intersections = (
            np.intersect1d(hashes_by_text[a], hashes_by_text[b], True)
            for a, b in zip(left, right)
        )
        intersection_sizes = np.array(
            [len(intersection) for intersection in intersections]
        )
        return intersection_sizes / (
            self.sizes[left] + self.sizes[right] - intersection_sizes
        )

    def similarity_matrix(self) -> np.ndarray:
        """Compute exact weighted Jaccard similarity for all pairs of distinct texts.

        Intersection sizes come from a matrix product over the hashes found in multiple texts, so
        the diagonal is not meaningful.
        """
        hashes = self.units()
        sort_order = np.argsort(hashes)
        doc_freqs = np.unique(hashes, return_counts=True)[1]
        rows, (columns, _) = self.owners[sort_order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ], expand_counts(doc_freqs[doc_freqs > 1])
        matrix = np.zeros((len(self.sizes), len(self.sizes)))
        for block_start in range(0, np.count_nonzero(doc_freqs > 1), _MATRIX_COLUMNS):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + _MATRIX_COLUMNS])
            )
            incidence = np.zeros(
                (len(self.sizes), columns[block][-1] - block_start + 1), np.float32
            )
            incidence[rows[block], columns[block] - block_start] = 1
            matrix += incidence @ incidence.T
        # Divide in place, row by row, to avoid allocating two more matrices of the same size.
        for intersection_sizes, bag_size in zip(matrix, self.sizes):
            intersection_sizes /= bag_size + self.sizes - intersection_sizes
        return matrix


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per text and band by hashing the band index and its signature slice."""
    band_values = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(band_values.shape[2]):
        keys = mix64(keys + band_values[:, :, row])
    return keys.view(np.int64)
