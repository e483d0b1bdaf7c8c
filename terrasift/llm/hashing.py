"""Vectorised 64-bit hashing of words and shingles for batches of texts, computed on their UTF-8 bytes with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One variable-length list of values per text, stored in a single flat array."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start : start + n]
            for start, n in zip(self.starts.tolist(), self.lengths.tolist())
        ]

    def sums(self) -> np.ndarray:
        """Return the sum of each list of integers. Sums of hashes wrap around on overflow."""
        prefix_sums = np.cumsum(self.values)
        prefix_sums = np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])
        ends = np.cumsum(self.lengths)
        return prefix_sums[ends] - prefix_sums[ends - self.lengths]

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = RaggedArray(self.values.copy(), self.lengths)
        for values in sorted_lists.lists():
            values.sort()
        is_first = np.ones(len(sorted_lists.values), bool)
        is_first[1:] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.starts[self.lengths > 0]] = True
        return RaggedArray(
            sorted_lists.values[is_first], RaggedArray(is_first, self.lengths).sums()
        )


class HashedSpans(NamedTuple):
    """Hashes of the words or lines in a batch of texts, with their byte offsets into the batch's ``text_bytes``."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each n in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text (empty for null) plus a trailing newline, so that no word spans two texts."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    lengths = pc.binary_length(terminated).to_numpy().astype(np.int64)
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2], np.uint8, lengths.sum()), lengths
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(text: RaggedArray, mask: np.ndarray) -> HashedSpans:
    """Hash each maximal run of bytes selected by ``mask``, which must be false for the trailing newlines."""
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    padded = np.concatenate([text.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(text.values), "<u8", padded, strides=(1,))

    def hash_chunks(
        offsets: np.ndarray, span_ends: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(span_ends - offsets, 8)])
            + salt.astype(np.uint64) * GOLDEN_RATIO_64
        )

    # Each 8-byte chunk is salted with its distance from the end of the span. Most words fit in a single chunk.
    sizes = ends - starts
    hashes = hash_chunks(starts, ends, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) >> 3
    offsets = np.repeat(starts[long_spans] + 8, n_extra_chunks) + 8 * concat_ranges(
        n_extra_chunks
    )
    span_ends = np.repeat(ends[long_spans], n_extra_chunks)
    hashes[long_spans] += RaggedArray(
        hash_chunks(offsets, span_ends, span_ends - offsets), n_extra_chunks
    ).sums()
    return HashedSpans(
        RaggedArray(
            hashes, np.diff(np.searchsorted(starts, np.cumsum(text.lengths)), prepend=0)
        ),
        starts,
        ends,
    )


def hash_whitespace_words(texts: pa.Array) -> HashedSpans:
    """Hash the words separated by ASCII whitespace, after lowercasing ASCII letters."""
    text = text_bytes(pc.ascii_lower(texts))
    return hash_spans(text, ~is_space(text.values))


def hash_normalised_words(texts: pa.Array) -> HashedSpans:
    """Hash the runs of letters and digits, ignoring case and the punctuation between them."""
    text = text_bytes(
        pa.array([(value or "").casefold() for value in texts.to_pylist()], pa.string())
    )
    data = text.values
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # In UTF-8, Latin-1 symbols start with C2; general and CJK punctuation starts with E2 80, E2 81 or E3 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    lead_offsets = np.flatnonzero((data | 1) == 0xE3)
    punct_starts = lead_offsets[
        np.isin(
            data[lead_offsets].astype(int) << 8 | data[lead_offsets + 1],
            (0xE280, 0xE281, 0xE380),
        )
    ]
    is_word_byte[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return hash_spans(text, is_word_byte)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every n-gram of ``size`` words, in order. A shorter text yields one shingle; a text with no words, none."""
    # Zero-pad after each text so that the shingle of a short text does not extend into the next one.
    padded = np.zeros(len(words.values) + size * (len(words.lengths) + 1), np.uint64)
    padded[np.arange(len(words.values)) + size * words.owners] = words.values
    # Build the rolling hash by doubling: combine two half-width windows, then add one word if the target width is odd.
    rolling, width = padded, 1
    for bit in bin(size)[3:]:
        rolling = (
            rolling[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 2**64))
            + rolling[width:]
        )
        width = 2 * width
        if bit == "1":
            rolling = rolling[:-1] * GOLDEN_RATIO_64 + padded[width:]
            width = width + 1
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - size + 1, 1), 0)
    padded_starts = words.starts + size * np.arange(len(counts))
    return RaggedArray(
        mix64(rolling[np.repeat(padded_starts, counts) + concat_ranges(counts)]), counts
    )
