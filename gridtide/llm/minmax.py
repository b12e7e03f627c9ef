"""Shingling, min-max hash signatures, and exact Jaccard comparison within a block of documents."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtide.llm.frames import Columns
from gridtide.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    sizes_to_offsets,
    run_start_mask,
    find_runs,
    mix64,
)

# Maximum number of shared shingles per matrix multiplication.
MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: sets of `words`-word shingles with a Jaccard similarity of at least `percent`.

    Each LSH band holds the minimum and maximum under each of `band_permutations` permutations. The band count is
    chosen so that a pair exactly at the threshold matches in no band with probability at most `miss_rate`.
    """

    words: int = 5
    percent: int = 80
    band_permutations: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            self.words > 0
            and 0 < self.percent <= 100
            and self.band_permutations > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} has a value out of range")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** (2 * self.band_permutations)
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated into one array, and the size of each set."""
        texts = Texts(pc.ascii_lower(column))
        shingles, offsets = texts.shingles(texts.words(), self.words)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[offsets < len(shingles)]] = True
        return shingles[distinct_mask], np.diff(
            sizes_to_offsets(distinct_mask)[offsets]
        )

    def signatures(self, shingles: np.ndarray, set_starts: np.ndarray) -> np.ndarray:
        """Return one signature row per set in `set_starts`. Each uint64 packs a 32-bit minimum and maximum.

        Two sets match on either extreme with probability equal to their Jaccard similarity, so each permutation
        yields two estimates. These sample different elements of the union, which lowers the variance of their mean.
        """
        num_permutations = self.bands * self.band_permutations
        multipliers = (
            mix64(
                np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        hashes = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        min_max = np.empty((len(set_starts), num_permutations, 2), np.uint32)
        for index, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            min_max[:, index, 0] = np.minimum.reduceat(permuted, set_starts)
            min_max[:, index, 1] = np.maximum.reduceat(permuted, set_starts)
        return min_max.view(np.uint64)[:, :, 0]

    def sketch(self, rows: pa.RecordBatch) -> Columns:
        """Compute each document's set size, 128-bit `set_id` and LSH `buckets`. Empty sets get no buckets."""
        shingles, sizes = self.shingle_sets(rows["text"])
        non_empty = sizes > 0
        set_starts = sizes_to_offsets(sizes)[:-1][non_empty]
        set_ids = np.zeros((len(sizes), 2), np.uint64)
        set_ids[non_empty, 0] = np.add.reduceat(shingles, set_starts)
        set_ids[non_empty, 1] = np.add.reduceat(mix64(shingles), set_starts)
        banded = self.signatures(shingles, set_starts).reshape(
            len(set_starts), self.bands, self.band_permutations
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for index in range(self.band_permutations):
            buckets = mix64(buckets * GOLDEN_GAMMA + banded[:, :, index])
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "set_id": [set_id.tobytes() for set_id in set_ids],
            "buckets": pa.ListArray.from_arrays(
                sizes_to_offsets(non_empty * self.bands), buckets.ravel().view(np.int64)
            ),
        }

    def links(self, column: pa.Array) -> np.ndarray:
        """Return the near-duplicate adjacency matrix by exact Jaccard similarity. Every text must contain a word."""
        shingles, sizes = self.shingle_sets(column)
        sort_order = np.argsort(shingles)
        _, doc_freqs = find_runs(run_start_mask(shingles[sort_order]))
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)[sort_order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        doc_freqs = doc_freqs[doc_freqs > 1]
        offsets = sizes_to_offsets(doc_freqs)
        intersections = np.zeros((len(sizes), len(sizes)))
        for start in range(0, len(doc_freqs), MATRIX_COLUMNS):
            chunk = doc_freqs[start : start + MATRIX_COLUMNS]
            incidence = np.zeros((len(sizes), len(chunk)), np.float32)
            incidence[
                doc_indices[offsets[start] : offsets[start + len(chunk)]],
                np.repeat(np.arange(len(chunk)), chunk),
            ] = 1
            intersections += incidence @ incidence.T
        # Rearrange the Jaccard threshold using union = size_a + size_b - intersection.
        intersections *= 100 + self.percent
        intersections -= self.percent * sizes[:, None]
        return intersections >= self.percent * sizes


def label_components(adjacency: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest id in its connected component."""
    labels = node_ids.copy()
    unvisited = np.ones(len(node_ids), bool)
    for root in np.argsort(node_ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = node_ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
