"""Test spelling groups and fingerprints against their reference SQL queries. The edge case texts are synthetic."""

import pytest

from terrasift.llm import jobs, jobs_sql
from terrasift.llm.tables import DOCUMENTS
from tests.helpers import assert_matches_sql, write_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\v\n",
    "\n# Title\r\nOne. Two!  Three?\n\n## Part\n句子。句子！ No end 𝒜",
    *["Éclair éclair ÉCLAIR Éclair Éclairs clair"] * 3,
    "colour " * 3 + "color. " * 6 + "colon\n" * 12 + "colors " * 12,
]


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_dir, tmp_path):
    if request.param == "sample":
        return sample_dir
    write_rows(
        tmp_path,
        DOCUMENTS,
        (
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
    )
    return str(tmp_path)


def test_spelling_groups_match_sql(spark, folder):
    assert_matches_sql(
        jobs.group_spellings(spark, folder), jobs_sql.SPELLING_GROUPS_SQL, folder
    )


def test_fingerprints_match_sql(spark, folder):
    assert_matches_sql(
        jobs.list_fingerprints(spark, folder).drop("tree"),
        jobs_sql.MERKLE_ROOTS_SQL,
        folder,
    )
