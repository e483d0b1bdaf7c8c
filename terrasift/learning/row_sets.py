"""Row bitsets with one bit per row, so that a tree split can route 64 rows in a single bitwise operation."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np

# Maps a feature index and a threshold to the bitset of rows whose value exceeds the threshold.
RowsAboveFn = Callable[[int, float], np.ndarray]

_MAX_SPARSE_FRACTION = 0.05


def make_rows_above_fn(values_by_feature: np.ndarray) -> RowsAboveFn:
    """Build a ``RowsAboveFn`` from one array per feature. Memoized because an ensemble has few distinct splits."""
    return cache(
        lambda feature, threshold: mask_to_bitset(
            values_by_feature[feature] > threshold
        )
    )


def mask_to_bitset(mask: np.ndarray) -> np.ndarray:
    bitset = np.zeros(-(-len(mask) // 64), np.uint64)
    packed_bytes = np.packbits(mask)
    bitset.view(np.uint8)[: len(packed_bytes)] = packed_bytes
    return bitset


def bitset_to_mask(bitset: np.ndarray, n_rows: int | None = None) -> np.ndarray:
    """Unpack a bitset into a mask with 1 for rows in the set and 0 otherwise."""
    return np.unpackbits(bitset.view(np.uint8), count=n_rows)


def bitset_to_indices(bitset: np.ndarray, share: float = 0.0) -> np.ndarray:
    """Return the row indices in a bitset. If ``share``, the fraction of bits set, is low, skip zero words and bytes."""
    if share > _MAX_SPARSE_FRACTION:
        return bitset_to_mask(bitset).view(bool).nonzero()[0]
    word_indices = (bitset != 0).nonzero()[0]
    packed_bytes = bitset.take(word_indices).view(np.uint8)
    byte_indices = (packed_bytes != 0).nonzero()[0]
    bit_indices = (
        bitset_to_mask(packed_bytes.take(byte_indices)).view(bool).nonzero()[0]
    )
    return (word_indices.take(byte_indices >> 3) * 64 + (byte_indices & 7) * 8).take(
        bit_indices >> 3
    ) + (bit_indices & 7)
