"""Vectorised word splitting and hashing over the raw bytes of an Arrow text column."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Ranges up to this length use vectorised hashing, eight bytes per step; longer ones are hashed individually.
SHORT_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * MIX_SECOND
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first value and wherever a value differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin where `is_run_start` is true."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each offset as one uint64, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive bounds, without copying the data."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class Words(NamedTuple):
    """The byte ranges of words. Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts:
    """A text column as one array of UTF-8 bytes, in which text `i` starts at `bounds[i]`. Null is treated as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each text where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def continuations(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def words(self) -> Words:
        """Split the texts into words on space, tab, line feed, vertical tab, form feed and carriage return."""
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 0x20) & (
            (self.data < 0x09) | (self.data > 0x0D)
        )
        word_before = is_word_byte[:-1]
        word_after = is_word_byte[1:]
        is_boundary = word_before != word_after
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & word_after)
        return Words(
            starts,
            np.flatnonzero(is_boundary & word_before),
            np.searchsorted(starts, self.bounds),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each range."""
        packed_bytes = sliding_uint64(self.data)
        sizes = ends - starts
        hashes = mix64(
            sizes.astype(np.uint64) * GOLDEN_GAMMA
            ^ (packed_bytes[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, SHORT_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                packed_bytes[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        view = memoryview(self.data)
        long_ranges = zip(starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_ranges),
            np.uint64,
        )
        return hashes

    def shingles(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `size`-word shingle hashes and their bounds per text. A shorter non-empty text yields one shingle."""
        counts = np.diff(words.bounds)
        padded_starts = words.bounds[:-1] + np.arange(len(self)) * size
        padded_hashes = np.zeros(words.bounds[-1] + (len(self) + 1) * size, np.uint64)
        padded_hashes[concat_ranges(padded_starts, counts)] = self.hashes(
            words.starts, words.ends
        )
        shingle_hashes = padded_hashes[:-size]
        for offset in range(1, size):
            shingle_hashes = (
                shingle_hashes * GOLDEN_GAMMA + padded_hashes[offset : offset - size]
            )
        counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
        return mix64(
            shingle_hashes[concat_ranges(padded_starts, counts)]
        ), sizes_to_offsets(counts)
