"""Apply BPE merges using a segment tree over the ranks of adjacent token pairs.

Leaf i represents the pair starting at position i and stores rank << 32 | i. Each internal node stores the minimum of
its children, so the root is the leftmost pair with the lowest rank. A merge updates three leaves: those of the pair's
left token, its right token and the preceding token. A piece of n bytes therefore takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from terrasift.llm.hashing import RaggedArray, concat_ranges

# Longer pieces are too rare within a batch to benefit from vectorised merging.
MAX_LOCKSTEP_LENGTH = 256

_MAX_LEAVES_PER_BATCH = 1 << 16
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = 1 << 62
_DELETED_TOKEN = -1


class MergeRules:
    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        """``merges`` holds the (left, right, merged) token ids of each rule, in rank order."""
        self._rank_of = {
            left << _POSITION_BITS | right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs, self._ranks = np.array(
            [*sorted(self._rank_of.items()), (_NO_MERGE, 0)]
        ).T.copy()
        self._merged = np.array([merged for _, _, merged in merges])

    def apply(self, pieces: RaggedArray) -> RaggedArray:
        """Merge the tokens of each piece until no rule applies."""
        tokens = pieces.values.astype(np.int64)
        starts = pieces.starts
        lengths = pieces.lengths
        for height in range(1, MAX_LOCKSTEP_LENGTH.bit_length()):
            length_bucket = np.flatnonzero(lengths >> (height - 1) == 1)
            for batch in np.array_split(
                length_bucket,
                (len(length_bucket) << height) // _MAX_LEAVES_PER_BATCH + 1,
            ):
                offsets = concat_ranges(lengths[batch])
                token_indices = np.repeat(starts[batch], lengths[batch]) + offsets
                padded_indices = (
                    np.repeat(np.arange(len(batch)) << height, lengths[batch]) + offsets
                )
                padded = np.full((len(batch) << height) + 1, _DELETED_TOKEN)
                padded[padded_indices] = tokens[token_indices]
                tokens[token_indices] = self._merge_in_step(
                    padded, padded_indices, height
                )[padded_indices]
        for piece in np.flatnonzero(lengths >= MAX_LOCKSTEP_LENGTH):
            piece_slice = slice(starts[piece], starts[piece] + lengths[piece])
            tokens[piece_slice] = self._merge_one(tokens[piece_slice].tolist())
        return RaggedArray(
            tokens[tokens != _DELETED_TOKEN].astype(np.int32),
            RaggedArray(tokens != _DELETED_TOKEN, lengths).sums(),
        )

    def _merge_in_step(
        self, tokens: np.ndarray, changed: np.ndarray, height: int
    ) -> np.ndarray:
        """Merge a batch of pieces, each padded to 2**height tokens. Each iteration pops the root of every piece's tree."""
        n = len(tokens) - 1
        next_pos = np.arange(1, n + 2)
        prev_pos = np.maximum(np.arange(-1, n), 0)
        levels = [np.full(n >> level, _NO_MERGE) for level in range(height + 1)]
        active_trees = np.arange(n >> height)
        right = changed[:0]
        while len(changed):
            pairs = tokens[changed] << _POSITION_BITS | tokens[next_pos[changed]]
            rule_indices = np.searchsorted(self._pairs, pairs)
            leaves = self._ranks[rule_indices] << _POSITION_BITS | changed
            levels[0][changed], levels[0][right] = (
                np.where(self._pairs[rule_indices] == pairs, leaves, _NO_MERGE),
                _NO_MERGE,
            )
            nodes = np.concatenate([changed, right])
            for child_level, parent_level in zip(levels, levels[1:]):
                min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_values

            active_trees = active_trees[levels[-1][active_trees] != _NO_MERGE]
            roots = levels[-1][active_trees]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = (
                self._merged[roots >> _POSITION_BITS],
                _DELETED_TOKEN,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([left, prev_pos[left]])
        return tokens

    def _merge_one(self, tokens: list[int]) -> list[int]:
        n = len(tokens)
        tokens.append(_DELETED_TOKEN)
        next_pos = list(range(1, n + 2))
        prev_pos = [0, *range(n)]
        tree = [_NO_MERGE] * (2 * n)
        changed: Sequence[int] = range(n)
        while True:
            for position in changed:
                rank = self._rank_of.get(
                    tokens[position] << _POSITION_BITS | tokens[next_pos[position]]
                )
                node = n + position
                min_value = (
                    _NO_MERGE if rank is None else rank << _POSITION_BITS | position
                )
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
            if tree[1] == _NO_MERGE:
                return tokens[:n]
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = (
                int(self._merged[tree[1] >> _POSITION_BITS]),
                _DELETED_TOKEN,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = left, right, prev_pos[left]
