"""Group the spelling variants in a corpus under their canonical form.

Two words are *near* if they differ by exactly one code point insertion, deletion or substitution. Only word counts are
shuffled from the corpus scan; all later steps operate on the vocabulary. Near words are found by an equi-join on their
PartEnum signatures and verified by edit distance, which gives the same result as an all-pairs comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    left,
    length,
    levenshtein,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from terrasift.llm.documents import bind, text_or_empty
from terrasift.llm.part_enum import PartEnum
from terrasift.llm.scratch import materialise, store_step
from terrasift.llm.workers import kernel_column
from terrasift.operators.joins import join_lookup

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
# Maximum size of a signature bucket for all-pairs comparison. Larger buckets are split without losing any matches.
MAX_BUCKET_WORDS = 256

_LONG_WORD_BYTES = 200
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class VariantRule:
    """Variant detection thresholds. Eligible words have at least ``min_length`` code points and ``min_count`` occurrences.

    A word is a variant of a near word that is at least ``dominance`` times as frequent.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self):
        if self.dominance <= 1:
            raise ValueError(
                "dominance must be above 1, or two words could be variants of each other"
            )


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, with ASCII letters lowercased.

    Null or empty texts produce no rows, duplicate rows are each counted, and other columns are dropped.
    """
    lowercased = translate(text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return docs.select(
        "doc_id", explode(regexp_extract_all(lowercased, lit(pattern), 0)).alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    rule: VariantRule = VariantRule(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Return one row for each distinct ``word`` in ``occurrences`` that is eligible under ``rule``.

    ``n`` is the word's occurrence count and ``n_near`` its number of near words. ``form``, with count ``form_n``, is the
    most frequent near word (ties broken by code-point order) if it meets the dominance ratio, otherwise null. ``root``
    is the end of the chain of forms. Null words and other columns are ignored, and empty input gives empty output.
    """
    eligible = occurrences.select("word").where(length("word") >= rule.min_length)
    words = materialise(
        eligible.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= rule.min_count)
    )
    word_forms = store_step(
        words.sparkSession,
        lambda: _with_canonical_forms(
            words, find_near_pairs(words, scheme), rule.dominance
        ),
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_near_pairs(
    words: DataFrame,
    scheme: PartEnum = PartEnum(),
    max_bucket_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return each near pair of distinct ``word`` values once, as row structs ``a`` and ``b`` with ``a.word < b.word``."""
    signatures = kernel_column(
        words.sparkSession, scheme.signatures, "word", pa.list_(pa.int64())
    )
    word_signatures = materialise(
        words.select(struct("*").alias("row"), signatures.alias("signatures"))
    )
    word = col("row.word")
    entries = (
        word_signatures.withColumn("half", explode(_half_hashes(word)))
        .withColumn("signature", explode("signatures"))
        .select("row", xxhash64("half", "signature").alias("bucket"))
    )
    skewed_buckets = materialise(
        entries.groupBy("bucket").count().where(col("count") > max_bucket_words)
    )
    split_keys = when(col("count").isNotNull(), _deletion_hashes(word))
    keyed_words = (
        join_lookup(entries, skewed_buckets, ["bucket"])
        .withColumn("split", explode_outer(split_keys))
        .select(xxhash64("bucket", "split").alias("_key"), "row.*")
        .hint("merge")
    )
    word_a, word_b = col("a.word"), col("b.word")
    is_near = (
        (col("a._key") == col("b._key"))
        & (word_a < word_b)
        & _is_one_edit_apart(word_a, word_b)
    )
    row_structs = (struct(f"{side}.*").dropFields("_key").alias(side) for side in "ab")
    return (
        keyed_words.alias("a")
        .join(keyed_words.alias("b"), is_near)
        .select(*row_structs)
        .distinct()
    )


def _half_hashes(word: Column) -> Column:
    """Hash the first and second half of a word, with half sizes computed for both its length and its length minus one.

    A single edit leaves one half of the shorter word unchanged. Adding these hashes to the join key separates anagrams,
    which have the same character multiset and therefore the same signatures.
    """
    lengths = [length(word), length(word) - 1]
    prefix_hashes = (
        xxhash64(lit("head"), left(word, shiftright(n, 1))) for n in lengths
    )
    suffix_hashes = (
        xxhash64(lit("tail"), right(word, shiftright(n + 1, 1))) for n in lengths
    )
    return array_distinct(array(*prefix_hashes, *suffix_hashes))


def _deletion_hashes(word: Column) -> Column:
    """Hash the word and each of its single-character deletions. Near words share at least one of these hashes."""
    positions = sequence(lit(1), length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1)))
    )


def _is_one_edit_apart(word_a: Column, word_b: Column) -> Column:
    """Check whether two distinct words have an edit distance of 1.

    Spark's ``levenshtein`` takes quadratic time, so long words are compared by their suffixes after the first mismatch.
    """
    char_matches = zip_with(
        split(word_a, ""), split(word_b, ""), lambda x, y: x.eqNullSafe(y)
    )

    def suffixes_match(pos: Column) -> Column:
        suffix_a = substr(word_a, pos + 1)
        suffix_b = substr(word_b, pos + 1)
        return (
            (suffix_a == suffix_b)
            | (suffix_a == substr(word_b, pos))
            | (substr(word_a, pos) == suffix_b)
        )

    suffix_check = bind(array_position(char_matches, False).cast("int"), suffixes_match)
    return when(
        octet_length(word_a) < _LONG_WORD_BYTES, levenshtein(word_a, word_b, 1) == 1
    ).otherwise(suffix_check)


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    symmetric_pairs = array(
        *(
            struct(col(src).alias("own"), col(dst).alias("near"))
            for src, dst in ("ab", "ba")
        )
    )
    sort_key = struct((-col("near.n")).alias("rarity"), col("near.word"))
    neighbours = (
        pairs.select(inline(symmetric_pairs))
        .groupBy(col("own.word").alias("word"))
        .agg(count("*").alias("n_near"), F.min(sort_key).alias("best"))
    )
    best_count = -col("best.rarity")
    is_dominant = best_count >= dominance * col("n")
    return words.join(neighbours, "word", "left").select(
        "word",
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_dominant, col("best.word")).alias("form"),
        when(is_dominant, best_count).alias("form_n"),
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, which doubles the distance covered per iteration."""
    pointers = word_forms.where(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = pointers.select(
            col("word").alias("root"), col("root").alias("onward")
        )
        joined = materialise(join_lookup(pointers, next_hops, ["root"]))
        if joined.where(col("onward").isNotNull()).isEmpty():
            return pointers
        pointers = joined.select("word", coalesce("onward", "root").alias("root"))
