"""Detect benchmark items in training documents, including reformatted or lightly edited copies.

Every shingle of a document is looked up in an index of anchors: each item's rarest shingles, chosen so that any leak
contains at least one. Each candidate item is then verified by sliding an item-sized window over the document and
computing the exact weighted fraction of the item's shingles in it. The result equals that of a brute-force comparison
of every window with every item.

If the index fits the size limit, it is broadcast and the corpus is not shuffled. For larger benchmarks only a bitmap
prefilter is broadcast: shingles that pass it are joined to their items, and the matching documents are fetched for
verification. This takes two passes over the corpus, regardless of benchmark size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    least,
    lit,
    log1p,
    map_from_entries,
    md5,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from terrasift.llm.documents import (
    document_key,
    join_derived_columns,
    unique_column_name,
)
from terrasift.llm.hashing import RaggedArray, hash_normalised_words, shingles
from terrasift.llm.scratch import materialise, store_step
from terrasift.llm.workers import kernel_column, flat_map_kernel, to_list_array
from terrasift.operators.joins import join_lookup

# Maximum size of a broadcast index or bitmap, and the estimated index size per item word.
MAX_INDEX_BYTES = 64 * 1024 * 1024
BYTES_PER_WORD = 400
# Maximum number of candidate items that a document is verified against in a single row.
ITEMS_PER_ROW = 1000

# Weights are at least log 2, so scaling makes them exact integers and running sums accumulate no rounding error.
_WEIGHT_SCALE = 2**53
_SLOTS_PER_SHINGLE = 32
_BITS_PER_ANCHOR = 1024
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
    )
)


@dataclass(frozen=True)
class LeakCriteria:
    """An item-sized window of words is a leak if it contains at least ``min_similarity`` of the item's shingle weight.

    Windows may extend past either end of a text, so a text shorter than the item can also be a leak. An item shorter
    than a shingle is matched as a single sequence. Items with fewer than ``min_words`` words would match by chance, so
    they only match texts that contain no other words.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    min_words: int = 3

    def shingle_size(self, n_words: int) -> int:
        return (
            n_words
            if self.min_words <= n_words < self.shingle_words
            else self.shingle_words
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    test: LeakCriteria = LeakCriteria(),
    output_col: str = "leaks",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add an array of the items found in each text: ``item_id``, best ``similarity`` and its 0-based ``first_word``.

    Words are runs of letters and digits, compared case-insensitively. Shingles have the IDF weight
    log(1 + items / items containing the shingle), which down-weights shared prompt text. ``benchmark`` must have
    ``item_id`` and ``text``; it is deduplicated, and items without words never match.
    """
    spark = docs.sparkSession
    items = _compute_item_weights(benchmark, test)
    if (
        items.agg(F.sum("n_words")).first()[0] or 0
    ) * BYTES_PER_WORD <= max_index_bytes:
        index = _ItemIndex(items.toArrow().to_pylist(), test)
        return docs.withColumn(
            output_col, kernel_column(spark, index.find, "text", _LEAKS_TYPE)
        )
    texts = docs.select(document_key().alias("doc"), "text")
    leaks_by_doc = store_step(
        spark, partial(_find_leaks_by_join, texts, items, test, max_index_bytes)
    )
    return join_derived_columns(
        docs, leaks_by_doc, lambda row: {output_col: coalesce(row["leaks"], array())}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, test: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving the schema of ``docs``."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        find_leaks(docs, benchmark, test, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _compute_item_weights(benchmark: DataFrame, test: LeakCriteria) -> DataFrame:
    """Return each item's ``item_id``, ``text``, ``n_words`` and shingle ``weights`` (IDF over all items)."""
    items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    items = materialise(items.withColumn("item", struct("item_id", md5("text"))))
    schema = pa.schema({"n_words": pa.int64(), "shingle": pa.int64()})
    item_shingles = materialise(
        flat_map_kernel(
            items.select("item", "text"), partial(_distinct_shingles, test), schema
        )
    )
    idf = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    weights = (
        join_lookup(item_shingles, materialise(idf), ["shingle"])
        .groupBy("item", "n_words")
        .agg(
            map_from_entries(collect_list(struct("shingle", "weight"))).alias("weights")
        )
    )
    return materialise(items.join(weights, "item"))


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, test: LeakCriteria, max_table_bytes: int
) -> DataFrame:
    """Return ``doc`` and ``leaks`` for each text with at least one leak."""
    item_details = items.select("item", "item_id", "text", "weights")
    schema = pa.schema({"shingle": pa.int64()})
    anchors = materialise(
        flat_map_kernel(
            item_details, partial(_anchor_rows, test), schema, ["item_id", "weights"]
        )
    )
    prefilter = partial(
        _prefilter_shingles,
        _build_anchor_bitmap(anchors, max_table_bytes),
        _shingle_sizes(items, test),
    )
    hits = texts.withColumn(
        "hits",
        kernel_column(texts.sparkSession, prefilter, "text", pa.list_(pa.int64())),
    )
    hits = materialise(hits.select("doc", explode("hits").alias("shingle")))
    pairs = materialise(
        join_lookup(hits, anchors, ["shingle"], "inner")
        .select("doc", "item")
        .distinct()
    )

    chunk_id = floor(
        row_number().over(Window.partitionBy("doc").orderBy("item")) / ITEMS_PER_ROW
    )
    candidates = (
        join_lookup(pairs, item_details, ["item"], "inner")
        .withColumn("share", chunk_id)
        .groupBy("doc", "share")
        .agg(collect_list(struct("item_id", "text", "weights")).alias("items"))
    )
    candidate_docs = join_lookup(
        texts, materialise(candidates.drop("share")), ["doc"], "inner", prefilter=True
    )
    leaks = flat_map_kernel(
        candidate_docs,
        partial(_verify_candidates, test),
        pa.schema({"leak": _LEAKS_TYPE.value_type}),
        ["items"],
    )
    return leaks.groupBy("doc").agg(sort_array(collect_set("leak")).alias("leaks"))


def _shingle_sizes(items: DataFrame, test: LeakCriteria) -> set[int]:
    lengths = (
        items.select(least("n_words", lit(test.shingle_words))).distinct().collect()
    )
    return {test.shingle_size(length) for (length,) in lengths}


def _build_anchor_bitmap(anchors: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by the low bits of each anchor hash."""
    n_words = (
        1 << min(anchors.count() * _BITS_PER_ANCHOR // 64, max_bytes // 16).bit_length()
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("shingle", lit(64)).cast("int")
    )
    words = (
        anchors.groupBy(pmod(shiftright("shingle", 6), lit(n_words)))
        .agg(bit_or(bit_mask))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap


def _prefilter_shingles(
    table: np.ndarray, sizes: set[int], texts: pa.Array
) -> pa.ListArray:
    words = hash_normalised_words(texts).hashes
    shingle_arrays = [_signed_shingles(words, size) for size in sizes]
    hashes, row_idx = (
        np.concatenate(parts)
        for parts in zip(*((arr.values, arr.owners) for arr in shingle_arrays))
    )
    hit_idx = np.flatnonzero(
        table[(hashes >> 6) & (len(table) - 1)] >> (hashes & 63) & 1
    )
    hit_idx = hit_idx[np.argsort(row_idx[hit_idx], kind="stable")]
    return to_list_array(
        *RaggedArray(
            hashes[hit_idx], np.bincount(row_idx[hit_idx], minlength=len(texts))
        ).distinct()
    )


def _verify_candidates(
    test: LeakCriteria, texts: pa.Array, items: pa.ListArray
) -> tuple[np.ndarray, list]:
    indexes = (_ItemIndex(candidates.as_py(), test) for candidates in items)
    leaks = pa.concat_arrays(
        [index.find(texts[row : row + 1]) for row, index in enumerate(indexes)]
    )
    return leaks.value_parent_indices().to_numpy(), [leaks.flatten()]


def _signed_shingles(words: RaggedArray, size: int) -> RaggedArray:
    unsigned = shingles(words, size)
    return RaggedArray(unsigned.values.view(np.int64), unsigned.lengths)


def _compute_item_shingles(
    texts: pa.Array, test: LeakCriteria
) -> list[tuple[int, np.ndarray]]:
    """Return each item's word count and its shingles in text order."""
    words = hash_normalised_words(texts).hashes
    lengths = words.lengths.tolist()
    shingles_by_size = {
        size: _signed_shingles(words, size).lists()
        for size in set(map(test.shingle_size, lengths))
    }
    return [
        (length, shingles_by_size[test.shingle_size(length)][row])
        for row, length in enumerate(lengths)
    ]


def _distinct_shingles(test: LeakCriteria, texts: pa.Array) -> tuple[np.ndarray, list]:
    lengths, distinct = zip(
        *(
            (length, np.unique(hashes))
            for length, hashes in _compute_item_shingles(texts, test)
        )
    )
    rows = np.repeat(np.arange(len(texts)), [len(hashes) for hashes in distinct])
    return rows, [np.array(lengths)[rows], np.concatenate(distinct)]


def _anchor_rows(
    test: LeakCriteria, texts: pa.Array, item_ids: pa.Array, weights: pa.Array
) -> tuple[list, list]:
    items = _build_items(
        pa.table({"item_id": item_ids, "text": texts, "weights": weights}).to_pylist(),
        test,
    )
    rows, anchors = zip(
        *(
            (i, anchor)
            for i, item in enumerate(items)
            for anchor in item.anchors(test.min_similarity)
        )
    )
    return rows, [anchors]


def _build_items(rows: Sequence[Mapping], test: LeakCriteria) -> list[_BenchmarkItem]:
    item_shingles = _compute_item_shingles(
        pa.array([row["text"] for row in rows], pa.string()), test
    )
    return [
        _BenchmarkItem(row, hashes, test.shingle_size(length))
        for row, (length, hashes) in zip(rows, item_shingles)
    ]


class _BenchmarkItem:
    """A benchmark item's ``size``-word shingles in text order, with a weight for each distinct shingle."""

    def __init__(self, row: Mapping, ordered_shingles: np.ndarray, size: int):
        self.item_id = row["item_id"]
        self.in_order = ordered_shingles
        self.size = size
        self._weights = {
            shingle: int(weight * _WEIGHT_SCALE) for shingle, weight in row["weights"]
        }
        self._total = float(sum(self._weights.values()))

    def anchors(self, min_similarity: float) -> Iterator[int]:
        """Yield the rarest shingles until the remaining ones cannot reach ``min_similarity`` (prefix filtering)."""
        remaining_weight = sum(self._weights.values())
        for shingle in sorted(self._weights, key=self._weights.get, reverse=True):
            if remaining_weight / self._total < min_similarity:
                return
            yield shingle
            remaining_weight -= self._weights[shingle]

    def best_window(self, positions: Mapping[int, list[int]]) -> tuple[float, int]:
        """Return the similarity and start word of the earliest best window, given a text's shingle positions."""
        hits = sorted(
            (pos, shingle)
            for shingle in self._weights.keys() & positions.keys()
            for pos in positions[shingle]
        )
        window_size = len(self.in_order)
        window_counts = Counter()
        left = window_weight = best_weight = best_left = best_end_pos = 0
        for pos, shingle in hits:
            window_weight += 0 if window_counts[shingle] else self._weights[shingle]
            window_counts[shingle] += 1
            while hits[left][0] <= pos - window_size:
                _, evicted = hits[left]
                window_counts[evicted] -= 1
                window_weight -= 0 if window_counts[evicted] else self._weights[evicted]
                left += 1
            if window_weight > best_weight:
                best_weight = window_weight
                best_left = left
                best_end_pos = pos
        # Among the windows covering these hits, choose the one that best aligns the first hit with the item.
        pos, shingle = hits[best_left]
        return best_weight / self._total, max(
            pos - int(np.argmax(self.in_order == shingle)),
            best_end_pos - window_size + 1,
            0,
        )


class _ItemIndex:
    """An inverted index from anchor shingles to benchmark items, plus the set of all their shingles."""

    def __init__(self, rows: Sequence[Mapping], test: LeakCriteria):
        items = _build_items(rows, test)
        self._test = test
        self._sizes = {item.size for item in items}
        self._anchored: dict[int, list[_BenchmarkItem]] = {}
        for item in items:
            for shingle in item.anchors(test.min_similarity):
                self._anchored.setdefault(shingle, []).append(item)
        self._known = np.unique(
            np.concatenate([np.empty(0, np.int64), *(item.in_order for item in items)])
        )
        # Prefilter on the low hash bits so that nearly all of a text's shingles skip the binary search.
        self._is_taken = np.zeros(
            1 << (_SLOTS_PER_SHINGLE * len(self._known)).bit_length(), bool
        )
        self._is_taken[self._slots(self._known)] = True

    def find(self, texts: pa.Array) -> pa.ListArray:
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, positions in self._known_places(texts).items():
            for item in {
                item
                for shingle in positions
                for item in self._anchored.get(shingle, ())
            }:
                similarity, first_word = item.best_window(positions)
                if similarity >= self._test.min_similarity:
                    leaks[row].append((item.item_id, similarity, first_word))
        return pa.array(
            [
                sorted(row, key=lambda leak: (leak[0] is not None, leak))
                for row in leaks
            ],
            _LEAKS_TYPE,
        )

    def _known_places(self, texts: pa.Array) -> dict[int, dict[int, list[int]]]:
        """Return the word offsets at which indexed shingles occur, keyed by text row and then by shingle."""
        words = hash_normalised_words(texts).hashes
        positions = defaultdict(lambda: defaultdict(list))
        for size in self._sizes:
            hashes = _signed_shingles(words, size)
            idx = np.flatnonzero(self._is_taken[self._slots(hashes.values)])
            idx = idx[
                self._known.take(
                    np.searchsorted(self._known, hashes.values[idx]), mode="clip"
                )
                == hashes.values[idx]
            ]
            rows = hashes.owners[idx]
            hits = hashes.values[idx]
            for row, shingle, pos in zip(
                rows.tolist(), hits.tolist(), (idx - hashes.starts[rows]).tolist()
            ):
                positions[row][shingle].append(pos)
        return positions

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & (len(self._is_taken) - 1)
