"""Declared schemas of the input tables.

Columns prefixed with ``pl_`` describe a planet and ``st_`` its star; the ``_calc`` suffix marks imputed columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, required columns, column aliases and non-nullable columns."""

    name: str
    types: Mapping[str, DataType]
    spellings: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    never_null: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def spellings_of(self, column: str) -> tuple[str, ...]:
        """Return the accepted source names for ``column``, in order of preference."""
        return self.spellings.get(column, (column,))


PLANET_CATALOG = TableSpec(
    "planet_catalog",
    {
        "pl_name": STRING,
        "hostname": STRING,
        "discoverymethod": STRING,
        "disc_refname": STRING,  # citation
        "pl_orbper": DOUBLE,  # orbital period, days
        "pl_orbperlim": INT,  # orbital period limit flag
        "pl_orbsmax": DOUBLE,  # semi-major axis, au
        "pl_rade": DOUBLE,  # radius, Earth radii
        "pl_radj": DOUBLE,  # radius, Jupiter radii
        "pl_bmasse": DOUBLE,  # mass, Earth masses
        "pl_bmassj": DOUBLE,  # mass, Jupiter masses
        "pl_bmassprov": STRING,  # mass provenance
        "pl_dens": DOUBLE,  # g/cm3
        "pl_orbeccen": DOUBLE,
        "pl_insol": DOUBLE,  # flux, Earth = 1
        "pl_eqt": DOUBLE,  # equilibrium temperature, K
        "pl_tranmid": DOUBLE,  # transit midpoint, Julian day
        "ttv_flag": INT,  # transit timing variations observed
        "pl_occdep": DOUBLE,  # occultation depth
        "st_spectype": STRING,
        "st_teff": DOUBLE,  # K
        "st_rad": DOUBLE,  # Sun = 1
        "st_mass": DOUBLE,  # Sun = 1
        "st_met": DOUBLE,  # metallicity
        "st_lum": DOUBLE,  # log10 of luminosity, Sun = 0
        "st_dens": DOUBLE,  # g/cm3
    },
)

HOST_SPECTYPES = TableSpec(
    "host_spectypes", {"hostname": STRING, "st_spectype": STRING}
)

CATALOG_REVISIONS = TableSpec(
    "catalog_revisions",
    {
        "revision_id": BIGINT,
        "revised_at": TIMESTAMP,
        "received_at": TIMESTAMP,
        "is_retracted": BOOLEAN,
        **PLANET_CATALOG.types,
    },
    never_null=("revision_id", "revised_at", "received_at", "is_retracted", "pl_name"),
)

_CSV_LINE_COLUMNS = {"file_id": BIGINT, "line_no": BIGINT, "line_text": STRING}
CATALOG_CSV_LINES = TableSpec(
    "catalog_csv_lines", _CSV_LINE_COLUMNS, never_null=tuple(_CSV_LINE_COLUMNS)
)
REPORT_CSV_LINES = TableSpec(
    "report_csv_lines", _CSV_LINE_COLUMNS, never_null=tuple(_CSV_LINE_COLUMNS)
)

# Schema shared by the reporting CSV records and their warehouse table.
REPORT_TABLE = TableSpec(
    "dataframefinal",
    {
        "pl_name": STRING,
        "hostname": STRING,
        "discoverymethod": STRING,
        "pl_orbper": DOUBLE,
        "pl_orbperlim": INT,
        "pl_orbsmax": DOUBLE,
        "pl_rade": DOUBLE,
        "pl_radj": DOUBLE,
        "pl_bmasse": DOUBLE,
        "pl_bmassj": DOUBLE,
        "pl_bmassprov": STRING,
        "pl_dens": DOUBLE,
        "pl_orbeccen": DOUBLE,
        "pl_eqt": DOUBLE,
        "pl_tranmid": DOUBLE,
        "ttv_flag": INT,
        "pl_occdep": DOUBLE,
        "st_spectype": STRING,
        "masse_10_24kg": DOUBLE,
        "gravity_g_earth": DOUBLE,
        "score_roch": DOUBLE,  # rockiness
        "pl_type": STRING,
    },
    {
        "masse_10_24kg": ("Masse_(10^24kg)", "Masse_10^24kg", "masse_10_24kg"),
        "gravity_g_earth": ("Gravity_(G_earth)", "Gravity_G_earth"),
        "score_roch": ("Score_roch",),
    },
)

PLANET_EXPORT = TableSpec(
    "planet_export",
    {
        "row_id": BIGINT,
        "pl_name": STRING,
        "hostname": STRING,
        "pl_orbsmax_calc": DOUBLE,
        "pl_rade": DOUBLE,
        "pl_bmasse_calc": DOUBLE,
        "pl_dens_calc": DOUBLE,
        "pl_orbeccen": DOUBLE,
        "pl_insol_calc": DOUBLE,
        "pl_eqt_calc": DOUBLE,
        "st_spectype_group_en": STRING,  # star class
        "st_teff": DOUBLE,
        "st_rad": DOUBLE,
        "st_mass": DOUBLE,
        "st_met": DOUBLE,
        "st_lum": DOUBLE,
        "st_lum_lin_calc": DOUBLE,  # linear luminosity, Sun = 1
        "st_dens": DOUBLE,
        "gravity_g_earth_calc": DOUBLE,
        "masse_10_24kg_calc": DOUBLE,  # mass, 10^24 kg
        "pl_type": STRING,
        "sim_earth": DOUBLE,  # Earth similarity
        "eau_possible": INT,  # liquid water is possible
        "pt_habitable": INT,  # target label
    },
    {"masse_10_24kg_calc": ("masse_10_24kg_calc", "Masse_10^24kg_calc")},
)

PROBE_PLANETS = TableSpec(
    "probe_planets",
    {
        "pl_name": STRING,
        "pl_orbsmax_calc": DOUBLE,
        "pl_rade": DOUBLE,
        "pl_bmasse_calc": DOUBLE,
        "pl_dens_calc": DOUBLE,
        "pl_orbeccen": DOUBLE,
        "st_teff": DOUBLE,
        "st_rad": DOUBLE,
        "st_mass": DOUBLE,
        "st_met": DOUBLE,
        "st_lum_calc": DOUBLE,
        "st_dens": DOUBLE,
        "sim_earth": DOUBLE,
        "pl_insol_calc": DOUBLE,
        "pt_habitable": INT,
    },
)

MODEL_RUNS = TableSpec(
    "model_runs",
    {
        "model_id": BIGINT,
        "search_name": STRING,
        "model_family": STRING,
        "feature_set": STRING,
        "params": StructType()
        .add("n_estimators", INT)
        .add("max_depth", INT)
        .add("learning_rate", DOUBLE),
        "threshold": DOUBLE,
    },
)

MODEL_SCORES = TableSpec(
    "model_scores",
    {
        "score_id": BIGINT,
        "model_id": BIGINT,
        "stage": STRING,  # train, test or cv
        "repeat_no": INT,
        "fold_no": INT,
        "row_id": BIGINT,
        "pt_habitable": INT,
        "score": DOUBLE,
        "scored_at": TIMESTAMP,
    },
    never_null=(
        "score_id",
        "model_id",
        "stage",
        "repeat_no",
        "row_id",
        "pt_habitable",
        "scored_at",
    ),
)
