"""Test Merkle tree fingerprints and edit detection against a reference implementation. All text is synthetic."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, explode, lit, repeat

from terrasift.llm import jobs
from terrasift.llm.fingerprints import (
    fingerprint_documents,
    first_difference,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from terrasift.llm.tables import DOCUMENTS
from tests.helpers import frame, write_rows
from tests.llm.corpora import (
    TextGenerator,
    assert_input_columns_preserved,
    documents,
    with_clashing_columns,
)

WHITESPACE_CHARS = " \t\n\x0b\f\r"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "a",
    "a\n",
    "a \n",
    ". . .",
    "𝒜é。中文！x",
    "# T\r\n\r\nOne. Two?\n  ## U\nEnd",
    "same\n" * 9,
]


def split_after(text, is_boundary):
    """Split ``text`` after each position where ``is_boundary`` is true, keeping trailing whitespace in each segment."""
    segments = []
    while text:
        end = next((i + 1 for i in range(len(text)) if is_boundary(text, i)), len(text))
        end = len(text) - len(text[end:].lstrip(WHITESPACE_CHARS))
        segments.append(text[:end])
        text = text[end:]
    return segments


def split_sentences(paragraph):
    def is_sentence_end(text, i):
        return i > 0 and (
            text[i] in "。！？"
            or text[i] in ".!?"
            and text[i + 1 : i + 2] in WHITESPACE_CHARS
        )

    return split_after(paragraph, is_sentence_end)


def split_paragraphs(text):
    return split_after(text or "", lambda text, i: text[i] == "\n")


def build_reference_tree(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    def build_parent(level, children):
        child_hashes = "".join(child["hash"] for child in children)
        n_chars = sum(child["n_chars"] for child in children)
        return {
            "hash": hash_node(level, child_hashes),
            "n_chars": n_chars,
            "children": children,
        }

    sections = []
    for line in split_paragraphs(text):
        node = build_parent(
            "paragraph",
            [
                {"hash": hash_node("sentence", sentence), "n_chars": len(sentence)}
                for sentence in split_sentences(line)
            ],
        )
        if not sections or node["hash"][0] in "0123" or line.startswith(("# ", "## ")):
            sections.append([])
        sections[-1].append(node)
    return build_parent(
        "document", [build_parent("section", section) for section in sections]
    )


def hashes(node):
    return {node["hash"]}.union(*map(hashes, node.get("children", ())))


def test_trees_match_reference_and_root_hashes_identify_equal_texts(spark):
    gen = TextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(gen.prose(n) for n in range(1, 60, 4)),
        gen.prose(3000),
    ]
    rows = [*enumerate(texts), (None, None), (3, texts[3]), (3, texts[4])]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn("tree", lit(1))
    actual = fingerprint_documents(docs_df).collect()
    assert len(actual) == len(rows) and len({row.fingerprint for row in actual}) == len(
        texts
    )
    for row in actual:
        assert row.tree.asDict(recursive=True) == build_reference_tree(row.text)
        assert (row.tree.n_chars, row.tree.hash) == (
            len(row.text or ""),
            row.fingerprint,
        )
    assert_input_columns_preserved(actual)
    assert fingerprint_documents(docs_df.limit(0)).collect() == []


def test_fingerprints_large_texts_without_python_udfs_or_shuffles(spark):
    large_texts = array(
        *(repeat(lit(segment), 100_000) for segment in ("x" * 20, "A b. ", "line\n"))
    )
    trees_df = fingerprint_documents(
        spark.range(1).select(explode(large_texts).alias("text"))
    )
    result_df = trees_df.select(
        "tree.n_chars", tree_similarity(col("tree"), col("tree"))
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (2_000_000, 1),
        (500_000, 1),
        (500_000, 1),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_tree_similarity_and_first_difference(spark):
    gen = TextGenerator(2)
    text = gen.prose(80)
    first_half = text[: len(text) // 2]
    variants = [
        text,
        gen.edited(text, 300),
        f"New start.\n{text}",
        first_half + gen.prose(40),
        gen.prose(80),
    ]
    pairs = [
        *((text, variant) for variant in variants),
        *((a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS),
        (None, ""),
    ]
    trees_df = frame(spark, "a string, b string", pairs).select(
        *(merkle_tree(col(side)).alias(side) for side in "ab")
    )
    actual = trees_df.select(
        tree_similarity(col("a"), col("b")), first_difference(col("a"), col("b"))
    ).collect()
    for (a, b), (similarity, start) in zip(pairs, actual):
        hashes_a = hashes(build_reference_tree(a))
        hashes_b = hashes(build_reference_tree(b))
        assert similarity == pytest.approx(
            2 * len(hashes_a & hashes_b) / (len(hashes_a) + len(hashes_b))
        )
        assert (similarity == 1) == (start is None) == ((a or "") == b)
        if start is not None:
            assert (
                a[:start] == b[:start]
                and len(split_paragraphs(os.path.commonprefix([a, b])[start:])) <= 1
            )
    identical, word_edited, line_added, half_replaced, unrelated = (
        row[0] for row in actual[:5]
    )
    assert (
        identical == 1
        and min(word_edited, line_added) > 0.9
        and 0.3 < half_replaced < 0.6
        and unrelated == 0
    )


def test_locate_edits_reports_added_and_removed_sentences(spark):
    gen = TextGenerator(3)
    old_texts = {doc_id: gen.prose(60) + "\n" for doc_id in range(7)} | {
        7: "Echo. " * 3,
        8: None,
    }
    lines = split_paragraphs(old_texts[2])
    new_texts = old_texts | {
        1: gen.edited(old_texts[1], 10, 400),
        2: "".join([*lines[:3], "A new paragraph.\n", *lines[4:]]),
        3: "".join(reversed(split_paragraphs(old_texts[3]))),
        4: None,
        7: "Echo. " * 5,
        9: "Brand new. Two sentences.",
    }
    del new_texts[5]
    snapshot_dfs = [
        fingerprint_documents(
            documents(spark, [*snapshot.items()] * 2 + [(None, snapshot[1])])
        )
        for snapshot in (old_texts, new_texts)
    ]
    edits = locate_edits(*map(with_clashing_columns, snapshot_dfs)).collect()

    def count_sentences(texts):
        return Counter(
            (doc_id, sentence_text)
            for doc_id in texts
            for line in split_paragraphs(texts[doc_id])
            for sentence_text in split_sentences(line)
        )

    for change, texts, other_texts in (
        ("removed", old_texts, new_texts),
        ("added", new_texts, old_texts),
    ):
        matching_edits = [row for row in edits if row.change == change]
        spans = Counter(
            (row.doc_id, texts[row.doc_id][row.start : row.end])
            for row in matching_edits
        )
        assert spans == count_sentences(texts) - count_sentences(other_texts)
        for row in matching_edits:
            section, paragraph, sentence = row.path
            leaf = build_reference_tree(texts[row.doc_id])["children"][section][
                "children"
            ][paragraph]["children"][sentence]
            assert leaf["n_chars"] == row.end - row.start
    assert {row.doc_id for row in edits} == {1, 2, 4, 5, 7, 9}
    assert locate_edits(*(df.limit(0) for df in snapshot_dfs)).collect() == []


def test_list_edits_compares_new_crawl_with_stored_fingerprints(spark, tmp_path):
    write_rows(
        tmp_path / "old", DOCUMENTS, [{"doc_id": 1, "text": "Kept. Cut. Kept too."}]
    )
    write_rows(tmp_path / "new", DOCUMENTS, [{"doc_id": 1, "text": "Kept. Kept too."}])
    jobs.list_fingerprints(spark, f"{tmp_path}/old").write.parquet(f"{tmp_path}/trees")
    (edit,) = jobs.list_edits(spark, f"{tmp_path}/new", f"{tmp_path}/trees").collect()
    assert (edit.change, edit.path, edit.start, edit.end) == (
        "removed",
        [0, 0, 1],
        6,
        11,
    )
