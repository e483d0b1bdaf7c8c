"""A refresh avoids repeated anti-joins and copies of its revisions, and handles edge-case rows correctly."""

import pytest

from terrasift.operators import enrichment
from terrasift.operators.revisions import without_revised
from terrasift.plans import revisions
from terrasift.sources.schemas import CATALOG_REVISIONS, HOST_SPECTYPES, PLANET_CATALOG
from tests.awkward_tables import START_TIME
from tests.helpers import (
    EARTH,
    assert_same_rows,
    frame,
    collect_tuples,
    with_read_count,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("large_table_plans")

PLANETS = [
    (None, 1),
    (None, 1),
    ("", 2),
    ("twin", 3),
    ("twin", 4),
    ("copied", None),
    ("copied", None),
]


@pytest.fixture
def data_dir(tmp_path):
    write_rows(
        tmp_path,
        PLANET_CATALOG,
        [{"pl_name": name, **EARTH} for name in ("withdrawn", "untouched")],
    )
    write_rows(tmp_path, HOST_SPECTYPES, [])
    retraction = {
        "revision_id": 1,
        "pl_name": "withdrawn",
        "revised_at": START_TIME,
        "received_at": START_TIME,
        "is_retracted": True,
    }
    write_rows(tmp_path, CATALOG_REVISIONS, [retraction])
    return str(tmp_path)


@pytest.mark.parametrize(
    "revised", [[], [None, "twin", "twin", "absent"], [""]], ids=str
)
def test_unrevised_planets_are_scanned_once_per_read(spark, revised):
    planets, read_count = with_read_count(
        frame(spark, "pl_name string, n int", PLANETS)
    )
    unrevised_df = without_revised(
        planets,
        frame(spark, "pl_name string", [(name,) for name in revised]),
        reread=True,
    )
    read_count.value = 0
    assert_same_rows(
        collect_tuples(unrevised_df), [row for row in PLANETS if row[0] not in revised]
    )
    assert read_count.value == len(PLANETS)


def test_medians_and_rewrite_each_scan_stored_table_once(spark, data_dir, monkeypatch):
    inputs = []
    for name in ("class_luminosities", "derive_columns"):
        step = getattr(enrichment, name)
        monkeypatch.setattr(
            enrichment,
            name,
            lambda df, *args, step=step: inputs.append(df) or step(df, *args),
        )
    report = revisions.refresh_enriched_catalog(spark, data_dir, f"{data_dir}/out")
    assert collect_tuples(report) == [("withdrawn", "removed", 1, None)]
    for planets in inputs[-2:]:
        plan = planets._jdf.queryExecution().optimizedPlan().toString()
        assert (
            "LeftAnti" not in plan
            and sum("Relation [pl_name" in line for line in plan.splitlines()) == 3
        )


def test_initial_upsert_reads_winning_revisions_without_copying(
    spark, data_dir, monkeypatch
):
    captured_revisions = []
    monkeypatch.setattr(
        revisions,
        "without_revised",
        lambda df, revisions_df: captured_revisions.append(revisions_df) or df,
    )
    revisions.upsert_catalog_revisions(spark, data_dir, f"{data_dir}/out")
    (path,) = captured_revisions[0].inputFiles()
    assert "/out/winning_revisions/" in path
