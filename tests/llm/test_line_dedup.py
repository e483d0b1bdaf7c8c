"""Test the suffix array against brute force, and line deduplication against a reference implementation."""

import random
from collections import Counter
from itertools import pairwise, takewhile

import pytest

from terrasift.llm import jobs
from terrasift.llm.line_dedup import remove_repeated_lines, strip_repeated_lines
from terrasift.llm.suffix_array import build_suffix_array
from tests.helpers import frame
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
)
from tests.llm.definitions import without_repeated_lines

LONG_LINE = "a line that is long enough to count as a run all by itself"
# Each case is (doc_id, input text, expected text), ordered by doc_id.
EXAMPLE_CASES = [
    (1, f"a\nb\nc\n{LONG_LINE}", f"a\nb\nc\n{LONG_LINE}"),
    (2, "x\na\nb\nc\ny", "x\ny"),
    (3, "b\nnew\na", "new"),
    (4, "\n  b\r\n\n\tc\n\nend\n", "\n\nend\n"),
    (5, f"before\n{LONG_LINE}\nafter", "before\nafter"),
    (6, f"{LONG_LINE}\nafter", ""),
    (7, "ha\nha\nha\nha", "ha"),
    (8, None, None),
    (9, "", ""),
    (10, " \n\n \n", " \n\n \n"),
    (11, "same row\ntwice\na\nb", "same row\ntwice"),
    (11, "same row\ntwice\na\nb", "same row\ntwice"),
    (11, "same id\nb\nc", "same id"),
    (
        12,
        "\n".join(map(str, range(30_000))) + "\na\nb",
        "\n".join(map(str, range(30_000))),
    ),
    (13, "top\nShare this.\nmiddle\n§\nbottom", "top\nShare this.\nmiddle\n§\nbottom"),
    (14, "left\n§\nright", "left\nright"),
    *(
        (n, f"above {n}\nShare this.\nbelow {n}", f"above {n}\nbelow {n}")
        for n in range(20, 45)
    ),
    (None, "no id\nx\na", "no id"),
]


@pytest.fixture(scope="module")
def worked(spark):
    docs = with_clashing_columns(
        documents(spark, [row[:2] for row in EXAMPLE_CASES])
    ).selectExpr("*", "0 AS removed_runs")
    return remove_repeated_lines(docs).collect()


def test_keeps_first_occurrence_and_handles_edge_cases(worked):
    assert Counter((row.doc_id, row.text) for row in worked) == Counter(
        (row[0], row[2]) for row in EXAMPLE_CASES
    )
    assert_input_columns_preserved(worked)


def test_removed_runs_report_line_range_and_source(worked):
    rows_by_id = {row.doc_id: row for row in worked}
    assert [tuple(run) for run in rows_by_id[5].removed_runs] == [(1, 1, 3, 1)]
    assert [rows_by_id[doc_id].n_lines_removed for doc_id in range(1, 11)] == [
        0,
        3,
        2,
        3,
        1,
        2,
        3,
        0,
        0,
        0,
    ]


def test_removes_short_duplicate_lines_regardless_of_context_or_frequency(worked):
    runs = {row.doc_id: [tuple(run) for run in row.removed_runs] for row in worked}
    assert runs[13] == [] and runs[14] == [(1, 1, 2, 13)]
    assert all(runs[doc_id] == [(1, 1, 26, 13)] for doc_id in range(20, 45))


def test_spare_own_repeats_keeps_duplicates_within_earliest_document(spark):
    song = "verse\nla\nla la\nbridge\nla\nla la"
    rows = [(1, song), (2, "la\nla la\nhey\nhey\nla"), (3, "hey\nhey"), (4, None)]
    actual = strip_repeated_lines(documents(spark, rows), spare_own_repeats=True)
    assert dict(actual.collect()) == {1: song, 2: "hey\nhey", 4: None}


@pytest.mark.usefixtures("large_table_plans")
def test_highly_duplicated_corpus_matches_reference(spark):
    rng = random.Random(1)
    lines = ["a", "b", "c", "", "long"]
    weights = [9, 3, 1, 1, 1]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randrange(14))) for _ in range(80)
    ]
    texts += [max(texts, key=len)] * 40
    rng.shuffle(texts)
    actual = remove_repeated_lines(
        documents(spark, list(enumerate(texts))), min_lines=4, min_chars=4
    ).orderBy("doc_id")
    assert [row.text for row in actual.collect()] == without_repeated_lines(texts, 4, 4)


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(2)
    texts = ["a" * 19, "ab" * 9, *["abcab"] * 25]
    texts += ["".join(rng.choices("aab", k=rng.randint(1, 20))) for _ in range(25)]
    rows = [
        (doc, pos, letter.encode(), 1)
        for doc, text in enumerate(texts)
        for pos, letter in enumerate(text)
    ]
    suffix_rows = (
        build_suffix_array(
            frame(spark, "doc int, pos int, symbol binary, weight int", rows)
        )
        .orderBy("rank")
        .collect()
    )
    suffixes = [texts[row.doc][row.pos :] for row in suffix_rows]

    def common_prefix_length(left, right):
        return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right))))

    assert len({row["rank"] for row in suffix_rows}) == len(suffix_rows) == len(rows)
    assert [row.lcp for row in suffix_rows] == [
        0,
        *(common_prefix_length(*pair) for pair in pairwise(suffixes)),
    ]
    # Symbol order is arbitrary, so verify sorting by checking that suffixes sharing a prefix are contiguous.
    for prefix in {suffix[:size] for suffix in suffixes for size in range(1, 20)}:
        indices = [
            index for index, suffix in enumerate(suffixes) if suffix.startswith(prefix)
        ]
        assert indices[-1] - indices[0] + 1 == len(indices)


def test_corpus_without_duplicate_lines_is_unchanged(spark):
    rows = [(1, "one\ntwo"), (2, "three"), (3, None)]
    actual = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in actual] == rows


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    texts = stored(sample_dir, "documents", "doc_id", "text").values()
    actual = jobs.dedup_lines(spark, sample_dir).orderBy("doc_id").collect()
    assert [row.text for row in actual] == without_repeated_lines(texts)


def test_handles_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
