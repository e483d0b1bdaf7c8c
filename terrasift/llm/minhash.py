"""Shingling, similarity sketches, LSH banding and exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from terrasift.llm.hashing import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    shingles,
    hash_whitespace_words,
)
from terrasift.llm.workers import to_list_array

SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "bands": pa.list_(pa.int64())}
)

_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_BITS = np.uint64(16)
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds the 64-bit hashes
    of its n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two texts are near-duplicates
    if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent. ``block_slots`` limits the
    number of texts that one task compares at once.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 40
    band_rows: int = 4
    block_slots: int = 512

    def __post_init__(self):
        if (
            min(
                self.shingle_words,
                self.n_bands,
                self.band_rows,
                self.block_slots,
                self.min_percent,
            )
            < 1
        ):
            raise ValueError("all settings must be positive")

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold shares no band. It drops sharply above the threshold."""
        return (1 - (self.min_percent / 100) ** self.band_rows) ** self.n_bands

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and one key per LSH band."""
        shingle_sets = self._sets(texts)
        sketches = compute_similarity_sketches(
            shingle_sets, self.n_bands * self.band_rows
        )
        band_keys = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            band_keys = mix64(
                band_keys * GOLDEN_RATIO_64 + sketches[:, row :: self.band_rows]
            )
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest()
            for hashes in shingle_sets.lists()
        ]
        bands = to_list_array(
            band_keys.ravel().view(np.int64), np.full(len(texts), self.n_bands)
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths, pa.array(digests, pa.binary()), bands],
            type=SIGNATURE_TYPE,
        )

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in self._sets(texts).lists()], pa.binary()
        )

    def linked_pairs(
        self, packed_sets: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all pairs of sets whose exact Jaccard similarity meets the threshold."""
        sets = RaggedArray(
            np.frombuffer(b"".join(packed_sets), np.uint64),
            np.array([len(packed) // 8 for packed in packed_sets]),
        )
        intersection_sizes = _compute_intersection_sizes(sets)
        union_sizes = sets.lengths[:, None] + sets.lengths - intersection_sizes
        left, right = np.nonzero(
            100 * intersection_sizes >= self.min_percent * union_sizes
        )
        return left[left < right], right[left < right]

    def _sets(self, texts: pa.Array) -> RaggedArray:
        return shingles(
            hash_whitespace_words(texts).hashes, self.shingle_words
        ).distinct()


def compute_similarity_sketches(sets: RaggedArray, n_bins: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the earliest round
    that hits it. From round ``n_bins`` onwards, each round assigns all elements to the next bin in turn, so every
    bin of a non-empty set gets filled. A set is finished once all its bins are filled, which takes one round for a
    large set. The probability that two sketches agree in a bin equals the Jaccard similarity, and the number of
    matching bins satisfies Chernoff bounds.
    """
    sketches = np.full((len(sets.lengths), n_bins), _EMPTY_BIN)
    elements, set_indices = sets.values, sets.owners
    n_rounds_done = 0
    while len(elements):
        # Later rounds cannot change a filled bin, so unfinished sets can safely run rounds in growing batches.
        rounds = np.arange(
            n_rounds_done, min(2 * n_rounds_done + 1, 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (rounds + np.uint64(1)) * GOLDEN_RATIO_64)
        bins = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_bins)) >> np.uint64(32)
        has_fixed_bin = rounds[:, 0] >= n_bins
        bins[has_fixed_bin] = rounds[has_fixed_bin] - np.uint64(n_bins)
        values = rounds << (np.uint64(64) - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(
            sketches.reshape(-1),
            (set_indices * n_bins + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        n_rounds_done += len(rounds)
        has_empty_bin = (sketches == _EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[has_empty_bin]
        set_indices = set_indices[has_empty_bin]
    return sketches


def _compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared elements. The diagonal is not meaningful."""
    n = len(sets.lengths)
    order = np.argsort(sets.values, kind="stable")
    equals_next = np.diff(sets.values[order]) == 0
    if n == 2:
        return np.full((2, 2), equals_next.sum())
    is_first = ~np.append(False, equals_next)
    is_shared = ~is_first | np.append(equals_next, False)
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((n, n), np.int64)
    chunk_width = max(1, _MAX_MATRIX_CELLS // n)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        low, high = np.searchsorted(columns, [start, start + chunk_width])
        incidence = np.zeros((n, columns[high - 1] - start + 1), np.float32)
        incidence[rows[low:high], columns[low:high] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
