"""Test spelling variant grouping against an all-pairs comparison. All words and misspellings are synthetic."""

import random
from itertools import permutations, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from terrasift.llm import jobs
from terrasift.llm.part_enum import PartEnum
from terrasift.llm.spelling import (
    VariantRule,
    group_variants,
    find_near_pairs,
    extract_word_occurrences,
)
from tests.helpers import frame, collect_tuples
from tests.llm.corpora import documents, stored, with_clashing_columns
from tests.llm.definitions import (
    is_one_edit_apart,
    tokenize_words,
    group_spelling_variants,
)

SCHEMES = [PartEnum(), PartEnum(1, 3), PartEnum(1, 7), PartEnum(2, 2), PartEnum(3, 1)]


@given(
    st.sampled_from(SCHEMES),
    st.text("abcé\0𝒜", max_size=12),
    st.text("abé", max_size=1),
    st.text(max_size=1),
)
def test_multisets_within_hamming_distance_two_share_signature(
    scheme, common, suffix, prefix
):
    left_signatures, right_signatures = scheme.signatures(
        pa.array([common + suffix, prefix + common[::-1]])
    ).to_pylist()
    assert set(left_signatures) & set(right_signatures)


def test_distant_multisets_share_no_signature_and_invalid_parameters_raise():
    left_signatures, right_signatures = (
        PartEnum().signatures(pa.array(["xyzabc", "xyz"])).to_pylist()
    )
    assert len(left_signatures) == 6 and not set(left_signatures) & set(
        right_signatures
    )
    with pytest.raises(ValueError, match="more than 2 parts"):
        PartEnum(1, 2)
    with pytest.raises(ValueError, match="dominance"):
        VariantRule(dominance=1)


@pytest.mark.parametrize(
    ("scheme", "max_bucket_words"), [(PartEnum(), 256), (PartEnum(2, 2), 3)]
)
def test_near_pairs_match_brute_force_on_dense_vocabulary(
    spark, large_table_plans, scheme, max_bucket_words
):
    dense_words = {
        "".join(letters)
        for length in range(6)
        for letters in product("aé𝒜", repeat=length)
    }
    words = sorted(
        dense_words
        | {
            "".join(letters)
            for length in (4, 5)
            for letters in permutations("abcde", length)
        }
    )
    pairs = find_near_pairs(
        frame(spark, "word string", zip(words)), scheme, max_bucket_words
    )
    expected = [
        (a, b) for a in words for b in words if a < b and is_one_edit_apart(a, b)
    ]
    assert sorted(collect_tuples(pairs.select("a.word", "b.word"))) == expected


def test_resolves_canonical_forms_with_ties_and_long_chains(spark):
    chain = {"b" * n + "a" * (9 - n): 3 * 2**n for n in range(10)}
    counts = {
        **chain,
        "colour": 5,
        "color": 10,
        "colours": 10,
        "équal": 8,
        "zqual": 8,
        "equal": 4,
        "rarer": 2,
    }
    occurrences = (
        [word for word, n in counts.items() for _ in range(n)]
        + ["tiny"] * 9
        + ["kolor"] * 6
    )
    random.Random(1).shuffle(occurrences)
    actual = {
        row.word: tuple(row)
        for row in group_variants(
            frame(spark, "word string", zip(occurrences))
        ).collect()
    }
    assert sorted(actual.values(), key=lambda row: row[0]) == group_spelling_variants(
        occurrences
    )
    assert actual["colour"] == ("colour", "color", "color", 5, 2, 10)
    assert actual["kolor"] == ("kolor", None, "kolor", 6, 1, None)
    assert actual["equal"][1] == "zqual"
    assert {actual[word][2] for word in chain} == {"b" * 9}


def test_handles_edge_case_documents(spark):
    long_word = "ab" * 20_000
    long_variants = [
        long_word[1:],
        long_word[:-1] + "é",
        long_word + "z",
        long_word[:-2] + "ba",
    ]
    texts = [
        None,
        "",
        "Éclair ÉCLAIR Éclair,éclair hello_world x×y×z",
        f"{long_word} {' '.join(long_variants)} " * 3,
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (None, texts[2]),
        (9, "hello " * 100_000 + "jello " * 3),
    ]
    actual = group_variants(
        with_clashing_columns(
            extract_word_occurrences(with_clashing_columns(documents(spark, rows)))
        )
    )
    expected = group_spelling_variants(
        word for _, text in rows for word in tokenize_words(text)
    )
    assert collect_tuples(actual.orderBy("word")) == expected
    assert ("éclair", "Éclair", "Éclair", 3, 1, 9) in expected and (
        long_word,
        None,
        long_word,
        3,
        3,
        None,
    ) in expected
    assert (
        group_variants(frame(spark, "word string, n int", [(None, 1)] * 3)).collect()
        == []
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    texts = stored(sample_dir, "documents", "doc_id", "text").values()
    expected = group_spelling_variants(
        word for text in texts for word in tokenize_words(text)
    )
    assert (
        collect_tuples(jobs.group_spellings(spark, sample_dir).orderBy("word"))
        == expected
    )
