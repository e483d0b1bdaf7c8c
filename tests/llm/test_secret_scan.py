"""Test secret spans against a Python reference, and ownership-based classification. All credentials are fake."""

import random
from collections import Counter

from terrasift.llm import jobs
from terrasift.llm.tables import DOCUMENTS
from tests.helpers import collect_tuples, write_rows
from tests.llm.definitions import find_base_secret_spans, sha256

FILE_SCHEMA = "doc_id long, text string, project string, source string"


def test_base_spans_use_leftmost_matches_and_code_point_offsets(spark, tmp_path):
    rng = random.Random(9)
    fragments = ["token", "PassWD", "api_Key", "ſecret", "=", ": ", '"', " ", "\n"]
    fragments += ["AKIA", "Q7" * 4, "3fa9c0" * 2, "é", "𝒜"]
    texts = [
        "".join(
            rng.choices(fragments, [3, 2, 2, 1, 6, 2, 1, 1, 1, 3, 9, 9, 1, 2], k=60)
        )
        for _ in range(300)
    ]
    texts += [None, "", "token=token: abcdefg", "0" * 23, "0" * 24]
    texts += ["é" * 500_000 + ' token="' + "ab12" * 9, "a" * 10**5]
    texts.append(" ".join(f"{number:024x}" for number in range(5000)))
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    write_rows(
        tmp_path, DOCUMENTS, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )

    def summarize_spans(spans):
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(",".join(spans)), ",".join(spans)

    actual = jobs.list_secrets(spark, str(tmp_path))
    expected = Counter(
        (doc_id, *summarize_spans(find_base_secret_spans(text)))
        for doc_id, text in rows
    )
    assert Counter(collect_tuples(actual.select(actual.columns[:6]))) == expected


def test_extended_patterns_report_spans_only_for_live_secrets(spark, tmp_path):
    texts = [
        "db://me:k3Jd81Lq@host",
        "db://me:password@host",
        "Bearer aB3dE5gH7jK9mN1pQ",
    ]
    texts += ["db://me:w9Xc52Rt@host"] * 5
    write_rows(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": n, "text": text, "source": str(n)} for n, text in enumerate(texts)],
    )
    actual = (
        jobs.list_secrets(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "n_live", "n_example")
    )
    assert collect_tuples(actual) == [
        ("url:8:16", 1, 0),
        ("", 0, 0),
        ("bearer:7:24", 1, 0),
        *[("", 0, 1)] * 5,
    ]
