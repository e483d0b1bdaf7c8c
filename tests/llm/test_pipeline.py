"""Test that each pipeline stage processes the previous stage's output. All texts, including junk, are synthetic."""

import pytest

import corpus_pipeline
from terrasift import filesystem
from terrasift.llm import bpe
from terrasift.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.helpers import write_rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    TextGenerator,
    assert_input_columns_preserved,
    documents,
    with_clashing_columns,
)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    generator = TextGenerator(10)
    clean_texts = {
        doc_id: generator.prose(generator.rng.randint(3, 40)) for doc_id in range(600)
    }
    clean_texts[1] = generator.prose(12).replace("\n", " ")
    benchmark_text = generator.words(30)
    unique_text = generator.prose(10)
    question = generator.words(25)
    answer = generator.words(25)
    clean_texts[3] = "\n".join(generator.prose(6).replace("\n", " ") for _ in range(6))
    clean_texts[4] = f"{generator.prose(8)}\n{question}"
    texts_to_drop = [
        # After line deduplication, these two would no longer be detected as near-duplicate or contaminated.
        generator.edited(clean_texts[3], 5, 200),
        f"{generator.prose(8)}\n{question}\n{answer}",
        *(text.upper().replace(" ", "!! ") for text in list(clean_texts.values())[:90]),
        None,
        "",
        clean_texts[1],
        generator.edited(clean_texts[1], 40),
        f"{generator.prose(8)} {benchmark_text} {generator.prose(8)}",
    ]
    rows = [
        *clean_texts.items(),
        (2, clean_texts[2]),
        (None, f"{clean_texts[1]}\n{unique_text}"),
        *enumerate(texts_to_drop, 1000),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "bigint(NULL) AS n_chars"
    )
    with_clashing_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    write_rows(
        tmp_path,
        LABELS,
        [{"doc_id": doc_id, "quality": 1} for doc_id in [*range(0, 600, 2), 0, None]]
        + [{}],
    )
    write_rows(
        tmp_path,
        BENCHMARK,
        [
            {"item_id": 1, "text": benchmark_text},
            {"item_id": 2, "text": f"{question} {answer}"},
        ],
    )

    input_paths = []

    def with_input_checks(stage):
        def check_input(spark, docs, sf_dir):
            assert (
                docs.columns == DOCUMENTS.columns + COLLIDING_COLUMN_NAMES
                and docs.inputFiles()
            )
            assert not any(filesystem.exists(spark, path) for path in input_paths[1:])
            input_paths.append(docs.inputFiles()[0])
            return stage(spark, docs, sf_dir)

        return check_input

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_checks(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    actual = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), bpe.Vocabulary()
    ).collect()
    assert len(actual) == 601 and {row.doc_id: row.decoded for row in actual} == {
        **clean_texts,
        None: unique_text,
    }
    assert len(input_paths) == 5 and filesystem.exists(spark, input_paths[0])
    assert all(row.round_trips for row in actual)
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.decoded), len(row.token_ids))
        for row in actual
    )
    assert_input_columns_preserved(actual)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_ignores_stored_texts_with_same_ids(
    spark, tmp_path, name
):
    generator = TextGenerator(14)
    benchmark_text = generator.words(20)
    write_rows(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": benchmark_text} for doc_id in range(5)],
    )
    write_rows(tmp_path, BENCHMARK, [{"item_id": 1, "text": benchmark_text}])
    write_rows(tmp_path, LABELS, [])
    texts = {
        1: None,
        2: "",
        3: generator.words(100_000),
        4: benchmark_text[:60],
        None: generator.words(30),
    }
    docs = with_clashing_columns(documents(spark, texts.items())).selectExpr(
        "*", "0L AS n_chars", "7 AS decoded"
    )
    rows_by_id = {
        row.doc_id: row
        for row in dict(corpus_pipeline.STAGES)[name](
            spark, docs, str(tmp_path)
        ).collect()
    }
    assert set(rows_by_id) == {
        doc_id for doc_id, text in texts.items() if text or name != "quality_classifier"
    }
    assert_input_columns_preserved(list(rows_by_id.values()))
    for doc_id, row in rows_by_id.items():
        assert row.decoded == 7 and (
            row.round_trips if name == "bpe_encoding" else row.text == texts[doc_id]
        )
        assert row.n_chars == (len(texts[doc_id] or "") if name == "line_dedup" else 0)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        write_rows(tmp_path, table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
