"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) over the character multisets of words.

A multiset is encoded as a binary vector with one dimension per character and occurrence: "first e", "second e" and so
on. An insertion or deletion flips one bit, and a substitution flips two. Vectors within that Hamming distance are
guaranteed to share a signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrasift.llm.hashing import GOLDEN_RATIO_64, mix64
from terrasift.llm.workers import to_list_array

HAMMING_DISTANCE = 2

_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme that partitions the dimensions into ``n_groups`` groups of ``n_parts`` parts.

    Two vectors within ``HAMMING_DISTANCE`` differ in at most ``slack`` dimensions of some group, so they agree on at
    least ``n_parts - slack`` of its parts. Every combination of that many parts is enumerated, and the vector's
    projection onto each is one signature. More parts give more signatures and fewer false positives.
    """

    n_groups: int = 1
    n_parts: int = 4

    def __post_init__(self):
        if self.n_groups < 1 or self.n_parts <= self.slack:
            raise ValueError(
                f"the groups must hold more than {HAMMING_DISTANCE} parts in all"
            )

    @property
    def slack(self) -> int:
        return math.ceil((HAMMING_DISTANCE + 1) / self.n_groups) - 1

    def signatures(self, words: pa.Array) -> pa.ListArray:
        """Return the 64-bit hashes of each word's projections. Nulls are treated as empty strings."""
        part_hashes = self._part_hashes(words.fill_null("")).reshape(
            len(words), self.n_groups, self.n_parts
        )
        part_combinations = list(
            combinations(range(self.n_parts), self.n_parts - self.slack)
        )
        n_signatures = self.n_groups * len(part_combinations)
        projections = (
            part_hashes[:, :, part_combinations]
            .sum(axis=3)
            .reshape(len(words), n_signatures)
        )
        salted_hashes = mix64(
            projections + GOLDEN_RATIO_64 * np.arange(n_signatures, dtype=np.uint64)
        )
        return to_list_array(
            salted_hashes.view(np.int64).ravel(), np.full(len(words), n_signatures)
        )

    def _part_hashes(self, words: pa.Array) -> np.ndarray:
        """Sum the hashes of the non-zero dimensions for each word and part."""
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        word_indices = np.repeat(
            np.arange(len(words)), pc.utf8_length(words).to_numpy()
        )
        sorted_keys = np.sort(word_indices << _CODE_POINT_BITS | code_points)
        occurrences = np.arange(len(sorted_keys)) - np.searchsorted(
            sorted_keys, sorted_keys
        )
        code_points = sorted_keys % (1 << _CODE_POINT_BITS)
        hash_sums = np.zeros((len(words), self.n_groups * self.n_parts), np.uint64)
        dimensions = (occurrences + 1) << _CODE_POINT_BITS | code_points
        # Assign round-robin so that the characters of any alphabet, and repeats of one character, spread over all parts.
        np.add.at(
            hash_sums,
            (word_indices, (code_points + occurrences) % hash_sums.shape[1]),
            mix64(dimensions.astype(np.uint64)),
        )
        return hash_sums
