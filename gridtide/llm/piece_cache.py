"""Cache token ids to avoid re-encoding frequent words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gridtide.llm.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    MIX_FIRST,
    binary_array,
    sizes_to_offsets,
    sliding_uint64,
)

# Cache keys are 16 bytes, with the last byte reserved for the piece length.
MAX_BYTES = 15
MAX_IDS = 8


class PieceCache:
    """Direct-mapped cache of token ids for short text pieces, with `2**bits` slots. Collisions evict the old entry.

    Keys contain the piece's raw bytes, so false hits are impossible. `pad_id` must be greater than any token id.
    """

    def __init__(self, bits: int, pad_id: int):
        self._shift = np.uint64(64 - bits)
        self._no_id = pad_id
        self._slots = np.zeros(
            1 << bits,
            [
                ("low", "u8"),
                ("high", "u8"),
                ("ids", np.min_scalar_type(pad_id), MAX_IDS),
            ],
        )

    def ids(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return token ids for the pieces delimited by `offsets`. Cache misses are deduplicated before `encode`."""
        low, high = _build_cache_keys(data, offsets)
        slots = (
            (low ^ (low >> np.uint64(29)) ^ high * MIX_FIRST) * GOLDEN_GAMMA
            >> self._shift
        ).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero((entries["low"] != low) | (entries["high"] != high))
        missed_pieces = binary_array(data, offsets).take(misses).dictionary_encode()
        encoded = encode(missed_pieces.dictionary).take(missed_pieces.indices)
        miss_ids = encoded.flatten().to_numpy()
        miss_counts = encoded.value_lengths().to_numpy()

        cached_ids = np.ascontiguousarray(entries["ids"])
        cached_ids[misses] = self._no_id
        valid_mask = cached_ids != self._no_id
        counts = np.bitwise_count(valid_mask.view(np.uint64)).ravel().astype(np.int64)
        insert_positions = np.repeat(sizes_to_offsets(counts)[misses], miss_counts)
        ids = np.insert(
            cached_ids.ravel().compress(valid_mask.ravel()), insert_positions, miss_ids
        )
        counts[misses] = miss_counts

        cacheable = (offsets[misses + 1] - offsets[misses] <= MAX_BYTES) & (
            miss_counts <= MAX_IDS
        )
        to_cache = misses[cacheable]
        self._store(
            slots[to_cache],
            low[to_cache],
            high[to_cache],
            miss_counts[cacheable],
            miss_ids[np.repeat(cacheable, miss_counts)],
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), ids.astype(np.int32))

    def _store(
        self,
        slots: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        counts: np.ndarray,
        ids: np.ndarray,
    ):
        entries = np.empty(len(slots), self._slots.dtype)
        entries["low"], entries["high"], entries["ids"] = low, high, self._no_id
        entries["ids"][np.arange(MAX_IDS) < counts[:, None]] = ids
        self._slots.put(slots, entries)


def _build_cache_keys(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's key as two uint64 values. Oversized pieces get a length that matches no stored key."""
    windows = sliding_uint64(data)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), MAX_BYTES + 1)
    low = windows[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip")
    high = windows[np.minimum(starts + 8, len(data))] & LOW_BYTE_MASKS[:-1].take(
        sizes - 8, mode="clip"
    )
    return low, high | sizes.view(np.uint64) << np.uint64(56)
