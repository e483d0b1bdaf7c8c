"""Test benchmark contamination detection against a brute-force reference implementation."""

import pytest

from terrasift.llm import jobs
from terrasift.llm.decontamination import drop_contaminated, find_leaks
from tests.helpers import frame
from tests.llm.corpora import (
    TextGenerator,
    assert_input_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
)
from tests.llm.definitions import compute_contamination_scores

ITEM_SCHEMA = "item_id long, text string"
parametrize_join_strategies = pytest.mark.parametrize(
    "max_index_bytes", [2**26, 2**10], ids=["broadcast", "joined"]
)


@parametrize_join_strategies
def test_short_items_match_as_whole_sequences(spark, max_index_bytes):
    items = [
        (4, "one two three four"),
        (3, "Red, green, blue"),
        (2, "yes sir"),
        (1, "..."),
        (None, "x y z"),
    ]
    expected = {
        "So one two three four, red green blue.": [3, 4],
        "one two three": [],
        "yes sir, I": [],
        "Yes, sir!": [2],
    }
    expected |= {"w x y z": [None], "": [], None: []}
    docs_df = documents(spark, [(1, text) for text in expected] * 2)
    leaks_df = find_leaks(
        docs_df, frame(spark, ITEM_SCHEMA, items), max_index_bytes=max_index_bytes
    )
    rows = leaks_df.select("text", "leaks.item_id").collect()
    assert len(rows) == 2 * len(expected) and dict(rows) == expected


@parametrize_join_strategies
def test_finds_items_of_any_length_at_any_offset(spark, max_index_bytes):
    gen = TextGenerator(6)
    items = {length: gen.words(length) for length in [*range(5, 70), 150, 400]}
    texts = {
        length: f"{gen.words(length % 13)} {item} {gen.words(length % 2)}"
        for length, item in items.items()
    }
    texts |= {
        1000 + n: f"{gen.words(n)} {gen.edited(items[n], n // 2)}"
        for n in range(30, 70)
    }
    texts |= {
        2000 + n: f"{gen.words(n)} {items[n][: len(items[n]) // 2]} {gen.words(n)}"
        for n in range(30, 70)
    }
    texts[3000] = (
        f"{gen.words(100_000)} “{items[20].upper().replace(' ', ', ')}”—{gen.words(9)}"
    )
    benchmark_df = frame(spark, ITEM_SCHEMA, items.items())
    rows = find_leaks(
        documents(spark, texts.items()), benchmark_df, max_index_bytes=max_index_bytes
    ).collect()
    actual = {(row.doc_id, leak.item_id): leak for row in rows for leak in row.leaks}
    expected = {
        pair: score
        for pair, score in compute_contamination_scores(texts, items).items()
        if score >= 0.75
    }
    assert len(expected) == len(items) + 41
    assert {pair: leak.similarity for pair, leak in actual.items()} == pytest.approx(
        expected
    )
    assert actual[3000, 20].first_word == 100_000


def test_edited_truncated_and_padded_copies_match_brute_force(spark):
    gen = TextGenerator(12)
    items = {length: gen.words(length) for length in range(15, 70)} | {
        70: "tick tock tuck " * 9 + gen.words(9)
    }
    # Generate synthetic, perturbed copies of each item.
    copies = []
    for item in items.values():
        words = item.split()
        for size in (1, 3, 5, 6, 8, 12):
            offset = gen.rng.randrange(len(words) - size)
            padded = " ".join([*words[:offset], gen.words(size), *words[offset:]])
            variants = [gen.edited(item, *range(offset, offset + size)), padded]
            copies += [
                f"{gen.words(gen.rng.randrange(20))} {variant} {gen.words(9)}"
                for variant in variants
            ]
            copies += [" ".join(words[size:]), " ".join(words[:-size])]
    texts = dict(
        enumerate(
            [
                f"{gen.words(7)} {gen.edited(items[60], *range(9))} {gen.words(30)}",
                *copies,
            ]
        )
    )
    rows = find_leaks(
        documents(spark, texts.items()), frame(spark, ITEM_SCHEMA, items.items())
    ).collect()
    actual = {(row.doc_id, leak.item_id): leak for row in rows for leak in row.leaks}
    expected = {
        pair: score
        for pair, score in compute_contamination_scores(texts, items).items()
        if score >= 0.75
    }
    assert len(actual) == len(expected) < len(texts)
    assert {pair: leak.similarity for pair, leak in actual.items()} == pytest.approx(
        expected
    )
    assert actual[0, 60].first_word == 7


def test_ignores_shared_prompt_and_handles_null_empty_and_duplicate_rows(spark):
    gen = TextGenerator(7)
    prompt = gen.words(40)
    null_id_text = gen.words(12)
    items = [(n, f"{prompt} {n} {gen.words(8)}") for n in range(50)]
    benchmark_df = frame(
        spark,
        ITEM_SCHEMA,
        [*items, items[0], (50, None), (51, ""), (52, "the"), (None, null_id_text)],
    )
    rows = [
        (1, prompt),
        (2, items[0][1]),
        (2, items[0][1]),
        (3, None),
        (4, ""),
        (None, "the end"),
        (5, null_id_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, with_clashing_columns(benchmark_df))
    assert clean_df.columns == docs_df.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [1, 3, 4, None]
    assert_input_columns_preserved(clean_df.collect())


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "some words")]), frame(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_leaks(
            documents(spark, []),
            frame(spark, ITEM_SCHEMA, [(1, "one two three four five")]),
        ).collect()
        == []
    )


def test_flag_contaminated_job_matches_brute_force(spark, learning_dir):
    texts = stored(learning_dir, "documents", "doc_id", "text")
    items = stored(learning_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id
        for (doc_id, _), score in compute_contamination_scores(texts, items).items()
        if score >= 0.75
    }
    flags = dict(
        jobs.flag_contaminated(spark, learning_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert expected and flags == {doc_id: doc_id in expected for doc_id in texts}
