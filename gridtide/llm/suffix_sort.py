"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all groups of suffixes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridtide.llm.texts import (
    sizes_to_offsets,
    sliding_uint64,
    run_start_mask,
    concat_ranges,
    find_runs,
)

SHALLOW_BYTES = 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of `data` by their first `depth` bytes, within buckets of the given `sizes`.

    Every suffix must be at least `depth` bytes long. Returns the suffix array and a mask of the entries that
    differ from the previous entry or start a bucket.
    """
    rng = np.random.default_rng(0)
    suffix_array, is_group_start = _multikey_quicksort(
        data, starts, sizes, min(SHALLOW_BYTES, depth // 8 * 8), rng
    )
    _order_by_blind_tries(data, suffix_array, is_group_start, depth, rng)
    return suffix_array, is_group_start


def _multikey_quicksort(
    data: np.ndarray,
    suffixes: np.ndarray,
    sizes: np.ndarray,
    shallow_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `shallow_depth` bytes, eight at a time.

    Each group is partitioned around a pivot into less, equal and greater, and only the equal partition advances to
    the next bytes. A group is written to its output offset once it has one member or reaches `shallow_depth`.
    """
    packed_bytes = sliding_uint64(data, ">").astype(np.uint64)
    suffix_array = np.empty_like(suffixes)
    is_group_start = np.zeros(len(suffixes), bool)
    output_offsets, depths = sizes_to_offsets(sizes)[:-1], np.zeros_like(sizes)
    while True:
        is_active_group = (sizes > 1) & (depths < shallow_depth)
        finished = np.flatnonzero(~is_active_group & (sizes > 0))
        is_active_suffix = np.repeat(is_active_group, sizes)
        suffix_array[concat_ranges(output_offsets[finished], sizes[finished])] = (
            suffixes.compress(~is_active_suffix)
        )
        is_group_start[output_offsets[finished]] = True
        if not is_active_group.any():
            return suffix_array, is_group_start
        suffixes = suffixes.compress(is_active_suffix)
        output_offsets, sizes, depths = (
            column.compress(is_active_group)
            for column in (output_offsets, sizes, depths)
        )

        group_starts = sizes_to_offsets(sizes)[:-1]
        keys = packed_bytes[suffixes + np.repeat(depths, sizes)]
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        partition_masks = keys < pivots, keys == pivots, keys > pivots
        num_less, num_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in partition_masks[:2]
        )
        suffixes = np.concatenate([suffixes.compress(mask) for mask in partition_masks])
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + num_less,
                output_offsets + num_less + num_equal,
            ]
        )
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        depths = np.concatenate([depths, depths + 8, depths])


def _order_by_blind_tries(
    data: np.ndarray,
    suffix_array: np.ndarray,
    is_group_start: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> None:
    """Finish sorting, in place, each group of suffixes that share a shallow prefix.

    A blind trie stores no text, only the depth of each branching node and the byte of each branch. A group's trie
    is built one path at a time: a single comparison with a random leaf gives the depth and byte at which each
    suffix diverges from the path to that leaf. Suffixes are sorted by the traversal order of their branches, and
    each branch with several suffixes is then processed as a subtrie. A long common prefix is thus read once per
    path, not once per comparison.
    """
    prefixes = sliding_window_view(data, depth)
    pending = np.arange(len(suffix_array))
    while True:
        _, sizes = find_runs(is_group_start[pending])
        pending = pending[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        if not len(pending):
            return
        suffixes = suffix_array[pending]
        leaves = np.repeat(
            suffixes[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        branch_depths = np.zeros_like(suffixes)
        to_compare = np.flatnonzero(suffixes != leaves)
        branch_depths[to_compare] = (
            prefixes[suffixes[to_compare]] != prefixes[leaves[to_compare]]
        ).argmax(axis=1)
        branch_bytes = data[suffixes + branch_depths].astype(np.int64)
        side = np.sign(branch_bytes - data[leaves + branch_depths])
        # Shallower branches sort first on the left of the path and last on the right. The leaf itself has key zero.
        branch_keys = side * (depth - branch_depths) * 256 + branch_bytes * (side != 0)
        trie_ids = np.repeat(np.arange(len(sizes)), sizes)
        traversal_order = np.argsort(
            trie_ids * 512 * (depth + 1) + branch_keys, kind="stable"
        )
        suffix_array[pending], branch_keys = (
            suffixes[traversal_order],
            branch_keys[traversal_order],
        )
        is_group_start[pending] |= run_start_mask(branch_keys)
        pending = pending[branch_keys != 0]
