"""Substring deduplication removes only repeated paragraphs and passages from later documents."""

from collections import defaultdict

import pytest

from terrasift.llm import jobs
from terrasift.llm.documents import document_key
from terrasift.llm.substring_dedup import (
    PARAGRAPH_MINHASH,
    _find_similar_paragraphs,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    TextGenerator,
    assert_input_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
)
from tests.llm.definitions import (
    cluster_near_duplicates,
    ngrams,
    words_of,
    remove_repeated_ngrams,
)

text_generator = TextGenerator(5)
PARAGRAPH = text_generator.words(200)
PASSAGE = text_generator.words(50)
SHORT = text_generator.words(49)
OWN = text_generator.words(60)
# These edits are too dense for any long n-gram to match, so only paragraph-level similarity detects the duplicates.
EDITED_PARAGRAPH = text_generator.edited(PARAGRAPH, *range(32, 190, 33))
TWICE_EDITED_PARAGRAPH = text_generator.edited(EDITED_PARAGRAPH, *range(15, 170, 33))
SURROUNDING_TEXTS = {
    doc_id: (
        text_generator.words(text_generator.rng.randint(0, 300)),
        text_generator.words(150),
    )
    for doc_id in range(20, 60)
}
VERSE = text_generator.words(120)
EDITED_VERSE = text_generator.edited(VERSE, 39, 79)


def wrap_words(text, width, line_end="\n"):
    words = text.split()
    return line_end.join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


ROWS = [
    (1, f"intro\n{PARAGRAPH}\noutro"),
    (2, f"𝒜 start\n{EDITED_PARAGRAPH}\nfinish é"),
    (3, TWICE_EDITED_PARAGRAPH),
    (4, PASSAGE.replace(" ", "\n", 20)),
    (5, f"{text_generator.words(40)} one {SHORT} two {text_generator.words(40)}"),
    (6, f"{text_generator.words(40)} three {SHORT} four {text_generator.words(40)}"),
    (7, f"{OWN}\n{OWN}"),
    (7, f"{OWN}\n{OWN}"),
    (8, None),
    (9, ""),
    (10, f"{text_generator.words(100_000)}\n{PARAGRAPH}\nlast"),
    (11, wrap_words(VERSE, 40)),
    (
        12,
        f"{text_generator.words(45)}\n\n{wrap_words(EDITED_VERSE, 9)}\n\n{text_generator.words(45)}",
    ),
    (
        13,
        f"{text_generator.words(70)}\n"
        + wrap_words(text_generator.edited(VERSE, 41, 81), 30, "\n\n"),
    ),
    *(
        (doc_id, f"{before} <{doc_id} {PASSAGE} {doc_id}> {after}")
        for doc_id, (before, after) in SURROUNDING_TEXTS.items()
    ),
    (None, f"{PARAGRAPH}\nwithout an id"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = remove_repeated_passages(
        with_clashing_columns(documents(spark, ROWS))
    ).collect()
    assert len(rows) == len(ROWS)
    assert_input_columns_preserved(rows)
    return {row.doc_id: row for row in rows}


def test_transitive_near_duplicates_keep_only_first_paragraph(cleaned):
    expected = {1: ROWS[0][1], 2: "𝒜 start\nfinish é", 3: "", None: "without an id"}
    assert {doc_id: cleaned[doc_id].text for doc_id in expected} == expected
    assert cleaned[10].text == dict(ROWS)[10].replace(f"{PARAGRAPH}\n", "")
    assert [tuple(span) for span in cleaned[2].removed_spans] == [
        (11, 12 + len(EDITED_PARAGRAPH.encode()), 1)
    ]
    assert cleaned[1].shares_passage and cleaned[1].n_bytes_removed == 0


def test_removes_edited_passage_regardless_of_line_wrapping(cleaned):
    texts = dict(ROWS)
    assert cleaned[11].text == texts[11] and cleaned[11].shares_passage
    assert cleaned[12].text == texts[12].replace(f"{wrap_words(EDITED_VERSE, 9)}\n", "")
    assert cleaned[13].text == texts[13].splitlines(keepends=True)[0]
    assert [
        span.source_doc_id
        for doc_id in (12, 13)
        for span in cleaned[doc_id].removed_spans
    ] == [11, 11]


def test_removes_embedded_passage_at_exact_word_boundaries(cleaned):
    for doc_id, (before, after) in SURROUNDING_TEXTS.items():
        assert cleaned[doc_id].text == f"{before} <{doc_id}  {doc_id}> {after}"
        assert [span.source_doc_id for span in cleaned[doc_id].removed_spans] == [4]


def test_preserves_short_repeats_intra_document_repeats_and_missing_text(cleaned):
    for doc_id in range(5, 10):
        assert (cleaned[doc_id].text, cleaned[doc_id].shares_passage) == (
            dict(ROWS)[doc_id],
            False,
        )


def test_removes_only_previously_seen_ngrams_from_overlapping_and_periodic_excerpts(
    spark, large_table_plans
):
    generator = TextGenerator(11)
    sources = [
        generator.words(300).split(),
        ["ha"] * 100,
        ["tick", "tock", "tuck"] * 40,
    ]

    def sample_excerpt():
        words = generator.rng.choices(sources, [8, 1, 1])[0]
        start = generator.rng.randrange(len(words))
        return words[start : start + generator.rng.randint(1, 30)]

    # Any near-duplicate paragraphs formed by joining these lines are already covered by previously seen n-grams.
    texts = [
        "\n".join(
            word
            for _ in range(generator.rng.randint(0, 4))
            for word in sample_excerpt()
        )
        for _ in range(150)
    ]
    rows = [*enumerate(texts), *[(3, texts[3])] * 60]
    actual = remove_repeated_passages(
        documents(spark, rows), min_words=12, window_words=5
    ).collect()
    expected = remove_repeated_ngrams(texts, 12)
    doc_ngrams = [set(ngrams(words_of(text), 12)) for text in texts]
    assert len(actual) == len(rows)
    for row in actual:
        other_ngrams = set().union(
            *doc_ngrams[: row.doc_id], *doc_ngrams[row.doc_id + 1 :]
        )
        assert (words_of(row.text), row.shares_passage) == (
            expected[row.doc_id],
            bool(doc_ngrams[row.doc_id] & other_ngrams),
        )


def test_removes_embedded_near_duplicates_and_preserves_surrounding_text(spark):
    generator = TextGenerator(15)
    rows, expected = [], {}
    for doc_id in range(100):
        passage = generator.words(200)
        before = f"{generator.words(300)} <𝒜"
        after = f"é> {generator.words(300)}"
        edit_positions = [
            generator.rng.randrange(offset - 4, offset + 4)
            for offset in (40, 80, 120, 160)
        ]
        rewritten = (
            f"{generator.words(99)} {generator.edited(passage, *range(10, 200, 20))}"
        )
        rows += [
            (doc_id, f"{generator.words(300)} {passage} {generator.words(300)}"),
            (doc_id + 200, rewritten),
        ]
        rows += [
            (
                doc_id + 100,
                f"{before} {generator.edited(passage, *edit_positions)} {after}",
            )
        ]
        expected[doc_id + 100] = f"{before}  {after}"
    actual = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sum(actual[doc_id] == text for doc_id, text in expected.items()) >= 90
    assert all(
        actual[doc_id] == text for doc_id, text in rows if doc_id not in expected
    )


def test_paragraph_clusters_match_all_pairs_comparison(spark):
    generator = TextGenerator(16)
    paragraphs = []
    for _ in range(25):
        paragraph = generator.words(generator.rng.randint(50, 200))
        for _ in range(6):
            edit_positions = generator.rng.sample(
                range(len(paragraph.split())), generator.rng.randint(1, 5)
            )
            paragraph = generator.edited(paragraph, *edit_positions)
            paragraphs.append(paragraph)
    texts = dict(enumerate(generator.rng.sample(paragraphs, len(paragraphs))))
    keyed_df = documents(spark, texts.items()).select(
        document_key().alias("doc"), "text"
    )
    actual = dict(
        _find_similar_paragraphs(keyed_df, 50, PARAGRAPH_MINHASH)
        .select("doc.id", "source_id")
        .collect()
    )
    assert {
        doc_id: actual.get(doc_id, doc_id) for doc_id in texts
    } == cluster_near_duplicates(texts) and 50 < len(actual) < 140


def test_dedup_job_removes_long_repeated_ngrams_and_preserves_unique_documents(
    spark, learning_dir
):
    texts = stored(learning_dir, "documents", "doc_id", "text")
    actual = jobs.dedup_passages(spark, learning_dir).orderBy("doc_id").collect()
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in texts.items():
        for ngram in ngrams(words_of(text), 16):
            doc_ids_by_ngram[ngram].add(doc_id)
    overlapping_doc_ids = set().union(
        *(ids for ids in doc_ids_by_ngram.values() if len(ids) > 1)
    )
    for row, exact_dedup_words in zip(
        actual, remove_repeated_ngrams(texts.values(), 50), strict=True
    ):
        remaining = iter(exact_dedup_words)
        assert all(word in remaining for word in words_of(row.text))
        assert row.doc_id in overlapping_doc_ids or (row.text, row.shares_passage) == (
            texts[row.doc_id],
            False,
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
