"""Upserting revisions produces the same stored tables regardless of how they are batched."""

import random

import pytest
from pyspark.sql.functions import lit

from terrasift import filesystem
from terrasift.plans import revisions, revisions_sql
from terrasift.plans.enrichment import get_enriched_table
from terrasift.sources.partitioned import PartitionedTable
from terrasift.sources.schemas import CATALOG_REVISIONS, HOST_SPECTYPES, PLANET_CATALOG
from tests.awkward_tables import START_TIME, catalog_rows, lookup_rows, revision_rows
from tests.helpers import (
    EARTH,
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    collect_tuples,
    write_rows,
)


@pytest.fixture
def deliveries(tmp_path):
    """Return three data directories containing the newer, the older and all revisions."""
    rng = random.Random(11)
    catalog = catalog_rows(rng)
    lookup = lookup_rows(rng)
    changes = sorted(revision_rows(rng), key=lambda row: row["revised_at"])
    batches = {"newer": changes[150:], "older": changes[:150], "all": changes}
    for name, batch in batches.items():
        for table, rows in (
            (PLANET_CATALOG, catalog),
            (HOST_SPECTYPES, lookup),
            (CATALOG_REVISIONS, batch),
        ):
            write_rows(tmp_path / name, table, rows)
    return [str(tmp_path / name) for name in batches]


def test_late_arriving_revisions_do_not_overwrite_newer_ones(
    spark, deliveries, tmp_path
):
    newer_dir, older_dir, all_dir = deliveries
    revisions.upsert_catalog_revisions(spark, newer_dir, f"{tmp_path}/out")
    for data_dir in (older_dir, all_dir):
        merged_df = revisions.upsert_catalog_revisions(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert_matches_sql(merged_df, revisions_sql.REVISED_CATALOG, all_dir)


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, deliveries, tmp_path
):
    newer_dir, older_dir, all_dir = deliveries
    revisions.refresh_enriched_catalog(spark, newer_dir, f"{tmp_path}/out")
    for data_dir in (older_dir, all_dir):
        changes = revisions.refresh_enriched_catalog(spark, data_dir, f"{tmp_path}/out")
        assert changes.isEmpty() == (data_dir == all_dir)
        stored_df = get_enriched_table(spark, f"{tmp_path}/out").read()
        assert_matches_sql(stored_df, revisions_sql.REBUILT_ENRICHED_CATALOG, all_dir)


def test_refresh_replayed_after_crash_at_commit_returns_same_report(
    spark, tmp_path, monkeypatch
):
    hot_planet = {**EARTH, "pl_insol": 9.0}
    planets = {
        "cooled": hot_planet,
        "heated": EARTH,
        "withdrawn": EARTH,
        "untouched": EARTH,
    }
    changes = {
        "cooled": EARTH,
        "heated": hot_planet,
        "withdrawn": {"is_retracted": True},
        "found": hot_planet,
    }
    write_rows(tmp_path, HOST_SPECTYPES, [])
    write_rows(
        tmp_path,
        PLANET_CATALOG,
        [{"pl_name": name, **row} for name, row in planets.items()],
    )
    defaults = {
        "revised_at": START_TIME,
        "received_at": START_TIME,
        "is_retracted": False,
    }
    batch = [
        {"revision_id": n, "pl_name": name, **defaults, **changes[name]}
        for n, name in enumerate(changes)
    ]
    write_rows(tmp_path, CATALOG_REVISIONS, batch)
    original_write_text = filesystem.write_text

    def crash_after_refresh_commit(spark, path, text):
        original_write_text(spark, path, text)
        if "checksum" in text:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(filesystem, "write_text", crash_after_refresh_commit)
        revisions.refresh_enriched_catalog(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(
        collect_tuples(
            revisions.refresh_enriched_catalog(spark, str(tmp_path), f"{tmp_path}/out")
        )
    ) == [
        ("cooled", "gained", 0, 1),
        ("found", "added", None, 0),
        ("heated", "lost", 1, 0),
        ("withdrawn", "removed", 1, None),
    ]
    assert get_enriched_table(spark, f"{tmp_path}/out").version() == 1


@pytest.mark.usefixtures("large_table_plans")
def test_full_refresh_builds_single_anti_join(spark, tmp_path, monkeypatch):
    hot_planet = {**EARTH, "pl_insol": 9.0}
    planets = [
        (None, EARTH),
        (None, hot_planet),
        ("twin", EARTH),
        ("twin", hot_planet),
        ("copied", EARTH),
        ("copied", EARTH),
    ]
    rows = [{"pl_name": name, **row, "st_lum": 0.0} for name, row in planets] + [
        {"pl_name": "filled", **EARTH}
    ]
    write_rows(tmp_path, PLANET_CATALOG, rows)
    write_rows(tmp_path, HOST_SPECTYPES, [])
    defaults = {
        "revised_at": START_TIME,
        "received_at": START_TIME,
        "is_retracted": False,
        **hot_planet,
        "st_lum": 1.0,
    }
    changes = [
        {**defaults, "revision_id": 1, "pl_name": None},
        {**defaults, "revision_id": 2, "pl_name": "twin"},
    ]
    write_rows(tmp_path, CATALOG_REVISIONS, changes * 2)
    anti_join, calls = revisions.without_revised, []
    monkeypatch.setattr(
        revisions,
        "without_revised",
        lambda *args, **kwargs: calls.append(args) or anti_join(*args, **kwargs),
    )

    report = revisions.refresh_enriched_catalog(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        collect_tuples(report), [(None, "lost", 1, 0), ("twin", "lost", 1, 0)]
    )
    stored_df = (
        get_enriched_table(spark, f"{tmp_path}/out")
        .read()
        .select("pl_name", "st_lum_lin_calc")
    )
    assert_same_rows(
        collect_tuples(stored_df),
        [(None, 10.0), ("twin", 10.0), ("copied", 1.0), ("filled", 10.0)],
    )
    assert len(calls) == 1


def test_update_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id")
    initial_df = table.replace(spark.range(200), n_partitions=8)
    updated_df = table.update(
        spark.range(1),
        lambda df: df.where("id != 0"),
        lambda old, new: {"rows": old.count()},
    )
    assert len(initial_df.inputFiles()) == len(updated_df.inputFiles()) == 8
    assert len(set(updated_df.inputFiles()) - set(initial_df.inputFiles())) == 1
    assert (initial_df.count(), updated_df.count()) == (200, 199) and 0 < table.note()[
        "rows"
    ] < 50

    n_remaining = 200 - table.note()["rows"]
    assert table.update(spark.range(1), lambda df: df.limit(0)).count() == n_remaining
    with pytest.raises(ValueError, match="had not named"):
        table.update(spark.range(1), lambda df: spark.range(50))
    repartitioned_df = table.update(spark.range(0), lambda df: df, n_partitions=3)
    assert (
        len(repartitioned_df.inputFiles()),
        repartitioned_df.count(),
        table.version(),
    ) == (3, n_remaining, 3)


def test_hot_key_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 8).withColumn("key", lit("hot"))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        assert (
            len(
                PartitionedTable(spark, str(tmp_path), "key")
                .replace(df, 4)
                .inputFiles()
            )
            >= 4
        )


def test_small_batches_rewrite_few_partitions_and_failed_batch_is_recovered(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    planets = [{"pl_name": f"p{n}", **EARTH, "st_lum": n / 100} for n in range(101)] + [
        {"pl_name": "filled", **EARTH}
    ]
    write_rows(tmp_path, PLANET_CATALOG, planets)
    write_rows(tmp_path, HOST_SPECTYPES, [])
    defaults = {
        "revised_at": START_TIME,
        "received_at": START_TIME,
        "is_retracted": False,
    }
    changes = [
        {**planets[n], **defaults, "revision_id": n, "pl_rade": 9.0} for n in range(4)
    ]
    # Only the last revision shifts the class median, which changes the value imputed for the planet with no luminosity.
    changes[3]["st_lum"] = 5.0
    tables = PartitionedTable(
        spark, f"{output_dir}/catalog", "pl_name"
    ), get_enriched_table(spark, output_dir)

    def apply_and_count_new_files(batch):
        write_rows(tmp_path, CATALOG_REVISIONS, batch)
        existing_files = {
            path
            for table in tables
            if table.exists()
            for path in table.read().inputFiles()
        }
        revisions.upsert_catalog_revisions(spark, data_dir, output_dir)
        revisions.refresh_enriched_catalog(spark, data_dir, output_dir)
        return [
            len(set(table.read().inputFiles()) - existing_files) for table in tables
        ]

    assert apply_and_count_new_files(changes[:1]) == [16, 16]
    assert apply_and_count_new_files(changes[:2]) == [1, 1]
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="note"):
        patch.delattr(PartitionedTable, "note")
        apply_and_count_new_files(changes[2:3])
    n_catalog_files, n_enriched_files = apply_and_count_new_files(changes[3:])
    assert n_catalog_files <= 2 and n_enriched_files <= 3
    write_rows(tmp_path, CATALOG_REVISIONS, changes)
    for table, sql in zip(
        tables, (revisions_sql.REVISED_CATALOG, revisions_sql.REBUILT_ENRICHED_CATALOG)
    ):
        assert_matches_sql(table.read(), sql, data_dir)
