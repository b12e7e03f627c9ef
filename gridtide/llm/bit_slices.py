"""Bit-sliced index for integer vectors, with arithmetic and top-k selection (Rinfret, O'Neil and O'Neil, 2001).

A bitmap stores one bit per row, packed into 64-bit words. A *slice* is the bitmap for one bit position of a value.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np


def to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def from_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


class BitSlicedAccumulator:
    """Carry-save adder for per-row sums of bitmaps. Carries are deferred until a bit position has three bitmaps."""

    def __init__(self, shape: tuple[int, ...]):
        self._zero = np.zeros(shape, np.uint64)
        self._digits = defaultdict(list)

    def add(self, bitmap: np.ndarray, bit_pos: int) -> None:
        """Add `2**bit_pos` to each row that is set in `bitmap`."""
        while len(self._digits[bit_pos]) == 2:
            first, second = self._digits[bit_pos]
            partial_sum = first ^ second
            self._digits[bit_pos] = [partial_sum ^ bitmap]
            bitmap = (first & second) | (partial_sum & bitmap)
            bit_pos = bit_pos + 1
        self._digits[bit_pos].append(bitmap)

    def slices(self) -> list[np.ndarray]:
        """Return the bit slices of the sum, least significant first."""
        slices = []
        while (bit_pos := len(slices)) <= max(self._digits, default=-1):
            if len(self._digits[bit_pos]) == 2:
                self.add(self._zero, bit_pos)
            slices.append(
                self._digits[bit_pos][0] if self._digits[bit_pos] else self._zero
            )
        return slices


@dataclass(frozen=True)
class SlicedIndex:
    """Bit-sliced index with rows sorted by `ids`.

    `slices[bit_pos, attribute]` encodes the attribute after subtracting its minimum, which is stored in `lows`.
    """

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "SlicedIndex":
        order = np.argsort(ids)
        minimums = vectors.min(axis=0)
        deltas = (vectors[order] - minimums).T
        bit_positions = range(int(deltas.max(initial=1)).bit_length())
        return cls(
            ids[order],
            minimums,
            np.stack([to_bitmaps((deltas >> pos) & 1 == 1) for pos in bit_positions]),
        )

    def top(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, row id and exact inner product of each query's top `k` rows, excluding self-matches.

        Slices are scanned from most to least significant, and a row is `selected` once it is guaranteed to be in
        the top `k`. Rows still `tied` at the end have exactly the cutoff score; the smallest ids fill any open slots.
        """
        slices = self._weighted_sum(weights)
        tied = to_bitmaps(self.ids != query_ids[:, None])
        selected = np.zeros_like(tied)
        for bits in reversed(slices):
            higher = tied & bits
            within_k = (
                np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
            )
            selected = np.where(within_k, selected | higher, selected)
            tied = np.where(within_k, tied ^ higher, higher)
        n_slots = k - np.bitwise_count(selected).sum(
            axis=1, keepdims=True, dtype=np.int32
        )
        is_tied = from_bitmaps(tied)
        queries, rows = np.nonzero(
            from_bitmaps(selected)
            | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_slots))
        )

        # Use Python integers, since a sum may overflow 64 bits before the offsets are removed.
        exact_weights = weights.astype(object)
        max_value = (1 << len(self.slices)) - 1
        scores = (
            exact_weights * self.lows.astype(object)
            + np.minimum(exact_weights, 0) * max_value
        ).sum(axis=1)[queries]
        for bit_pos, bits in enumerate(slices):
            scores += (
                bits[queries, rows // 64] >> (rows % 64).astype(np.uint64) & 1
            ).astype(object) << bit_pos
        return query_ids[queries], self.ids[rows], scores

    def _weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the bit slices of all inner products for each weight vector, offset by a constant per vector.

        Uses shift-and-add multiplication: an attribute's slices are added once per set bit of its weight, shifted
        by that bit's position. Negative weights use the complemented slices.
        """
        _, n_attributes, n_words = self.slices.shape
        zeros = np.zeros((len(self.slices), 1, n_words), np.uint64)
        operands = np.concatenate([self.slices, ~self.slices, zeros], axis=1)
        operand_ids = np.arange(n_attributes) + n_attributes * (weights < 0)
        magnitudes = np.abs(weights)
        total = BitSlicedAccumulator((len(weights), n_words))
        for shift in range(int(magnitudes.max(initial=0)).bit_length()):
            is_set = (magnitudes >> shift) & 1 == 1
            active_ids = np.sort(
                np.where(is_set, operand_ids, 2 * n_attributes), axis=1
            )[:, : is_set.sum(axis=1).max()]
            for indices in active_ids.T:
                for bit_pos, bitmaps in enumerate(operands):
                    total.add(bitmaps[indices], shift + bit_pos)
        return total.slices()
