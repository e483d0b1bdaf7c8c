"""Generate a small, complete dataset of edge cases. All data, including the malformed CSV text, is synthetic.

Tables are skewed towards a single host, planet, file or score; numbers are null, zero, negative or non-finite;
names differ only in case or whitespace; revisions have tied timestamps, are duplicated and arrive out of order.
"""

import math
import random
from datetime import datetime, timedelta, timezone

from terrasift.sources import schemas
from tests.helpers import write_rows
from tests.solar_system import SOLAR_SYSTEM

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
EDGE_CASE_NUMBERS = [
    None,
    None,
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    -999.0,
]
HOSTS = [
    None,
    "",
    "Ora",
    "ora",
    " Ora",
    'O\'Neil, "Jr"',
    "ξ Dov",
    "𝒜 1",
    "ﬀ 1",
    *(f"H{n}" for n in range(12)),
]
SPECTRAL_TYPES = [
    "G2 V",
    " k1 ",
    "M3",
    "F8/G0",
    "K0 IIIb",
    "M dwarf",
    "DQ",
    "wd",
    "L2",
    "",
    "Ｇ4 V",
    "O7",
    "G8",
    "K5",
]
TYPICAL_RANGES = {
    "pl_orbsmax": (0.6, 1.4),
    "pl_rade": (0.8, 1.5),
    "pl_bmasse": (0.5, 4.2),
    "pl_dens": (4, 9),
    "pl_orbeccen": (0, 1.1),
    "pl_insol": (0.4, 1.6),
    "pl_eqt": (220, 300),
    "st_lum": (-0.3, 0.3),
    "st_met": (-0.5, 0.5),
    "gravity_g_earth": (0.7, 1.6),
    "sim_earth": (0, 1),
}
NUMBER_FIELDS = [
    "1.5",
    "2",
    "1.0",
    " 3.25 ",
    "-4e1",
    "+.5",
    "7.",
    '"8.5"',
    "",
    '""',
    "NA",
    '"N/A"',
    "nan",
    "None",
]
UNPARSEABLE_FIELDS = [
    "<0.5",
    '"1,25"',
    "1d",
    "0x10",
    "Infinity",
    "1e999",
    "3000000000",
    " NA",
    "1_0",
    " ",
    "٣",
]
TEXT_FIELDS = [
    "Transit",
    " Transit ",
    '"a, b"',
    '"say ""hi"""',
    '5" disc',
    '"x"y',
    "NULL",
    "",
    " ",
    "é\\",
    '""""',
]


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    builders = [
        (schemas.PLANET_CATALOG, catalog_rows),
        (schemas.HOST_SPECTYPES, lookup_rows),
        (schemas.CATALOG_REVISIONS, revision_rows),
        (schemas.CATALOG_CSV_LINES, catalog_line_rows),
        (schemas.REPORT_CSV_LINES, report_line_rows),
        (schemas.PLANET_EXPORT, export_rows),
        (schemas.MODEL_RUNS, model_rows),
        (schemas.MODEL_SCORES, score_rows),
        (schemas.PROBE_PLANETS, lambda _: list(SOLAR_SYSTEM)),
    ]
    for table, build_rows in builders:
        rows = build_rows(rng)
        rng.shuffle(rows)
        write_rows(folder, table, rows)


def catalog_rows(rng):
    rows = [_random_planet(rng, f"P{rng.randrange(300)}") for _ in range(400)]
    nan_duplicates = [
        {**row, "pl_dens": math.nan} for row in rows if row["pl_dens"] is None
    ]
    renamed_duplicates = [
        {**row, "pl_name": name} for row in rows[:40] for name in ("é twin", "Z twin")
    ]
    return rows + rows[:1] * 200 + nan_duplicates + renamed_duplicates


def lookup_rows(rng):
    rows = [
        {
            "hostname": rng.choice(HOSTS),
            "st_spectype": rng.choice([None, *SPECTRAL_TYPES]),
        }
        for _ in range(25)
    ]
    hot_key_rows = [
        {"hostname": host, "st_spectype": spectype}
        for host in ("Crowd", None)
        for spectype in ("G2 V", None, "G2 V")
    ]
    return rows + hot_key_rows * 3


def revision_rows(rng):
    rows = []
    for revision_id in rng.sample(range(-20, 1000), 200):
        name = "P1" if rng.random() < 0.3 else f"P{rng.randrange(200, 340)}"
        is_retracted = rng.random() < 0.2
        revised_at = START_TIME + timedelta(hours=6 * rng.randrange(12))
        rows.append(
            {
                **({"pl_name": name} if is_retracted else _random_planet(rng, name)),
                "revision_id": revision_id,
                "revised_at": revised_at,
                "received_at": revised_at
                + timedelta(seconds=rng.choice([-1.5, 0, 0.999999, 61.2, 3e7])),
                "is_retracted": is_retracted,
            }
        )
    return rows + rows[:30] + rows[:1] * 100


def catalog_line_rows(rng):
    return _random_csv_line_rows(rng, schemas.PLANET_CATALOG)


def report_line_rows(rng):
    return _random_csv_line_rows(rng, schemas.REPORT_TABLE)


def export_rows(rng):
    rows = []
    for row_id in range(-5, 400):
        star_class = rng.choice(
            ["M", "M", "M", "G", "K", "A", "Other", "White Dwarf", "m", ""]
        )
        row = {
            **_random_numeric_values(rng, schemas.PLANET_EXPORT),
            "row_id": row_id,
            "pl_name": f"E{rng.randrange(350)}",
            "st_spectype_group_en": star_class,
            "pl_type": rng.choice(
                ["Rocheuse", "Rocheuse", "Gazeuse/Mixte", "rocheuse", ""]
            ),
            "eau_possible": int(rng.random() < 0.7),
            "pt_habitable": int(rng.random() < 0.2),
            "st_rad": rng.choice([None, 0.1]),
            "st_dens": None,
        }
        null_column = {"Other": "st_met", "White Dwarf": "st_lum"}.get(
            star_class, "st_dens"
        )
        rows.append({**row, null_column: None})
    return rows


def model_rows(rng):
    thresholds = {1: 0.25, 2: None, 3: math.nan, 4: 0.0, 5: 1.0, 8: 0.5}
    return [
        {
            "model_id": model_id,
            "search_name": {3: None, 8: "unscored"}.get(model_id, "search"),
            "model_family": "forest",
            "feature_set": "forest",
            "params": rng.choice(
                [None, {"n_estimators": 200, "max_depth": 5, "learning_rate": None}]
            ),
            "threshold": threshold,
        }
        for model_id, threshold in thresholds.items()
    ]


def score_rows(rng):
    """Generate scores. Model 4 has no positives, 5 has no negatives, 6 is unregistered and 7 has only null or NaN."""
    rows = []
    for score_id in range(2500):
        model_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7])
        stage = rng.choice(["cv", "cv", "train", "test"])
        label = {4: 0, 5: 1}.get(model_id, int(rng.random() < 0.3))
        raw_score = rng.betavariate(1 + 4 * label, 4 - 2 * label)
        candidates = [
            raw_score,
            raw_score,
            round(raw_score, 1),
            0.25,
            0.25,
            0.5 + raw_score * 1e-12,
            raw_score * 1e-200,
        ]
        score = rng.choice(
            candidates if rng.random() < 0.9 else [None, math.nan, 0.0, -0.0, 1.0, 0.5]
        )
        rows.append(
            {
                "score_id": score_id,
                "model_id": model_id,
                "stage": stage,
                "repeat_no": rng.randrange(1 + model_id % 3) if stage == "cv" else 0,
                "fold_no": rng.choice([None, 0, 1, 2]) if stage == "cv" else None,
                "row_id": rng.choice([3, rng.randrange(450), rng.randrange(450)]),
                "pt_habitable": label,
                "score": rng.choice([None, math.nan]) if model_id == 7 else score,
                "scored_at": START_TIME
                + timedelta(days=rng.randrange(3), microseconds=rng.choice([-1, 0, 1])),
            }
        )
    return rows


def _random_numeric_values(rng, table):
    def random_value(name):
        low, high = TYPICAL_RANGES.get(name.removesuffix("_calc"), (1, 5))
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.3
            else round(rng.uniform(low, high), 1)
        )

    return {
        name: random_value(name)
        for name, data_type in table.types.items()
        if data_type == schemas.DOUBLE
    }


def _random_planet(rng, name):
    row = {
        **_random_numeric_values(rng, schemas.PLANET_CATALOG),
        "pl_name": name,
        "hostname": "Crowd" if rng.random() < 0.33 else rng.choice(HOSTS),
        "discoverymethod": rng.choice([None, "", "Transit", "Transit", "transit "]),
        "disc_refname": rng.choice(
            [
                None,
                "",
                'a "long", long ' * 1500,
                "two\nlines",
                "dos\r\nend\r",
                "back\\slash",
            ]
        ),
        "ttv_flag": rng.choice([None, 0, 1]),
        "st_spectype": None if rng.random() < 0.5 else rng.choice(SPECTRAL_TYPES),
    }
    return {**row, "st_lum": None} if row["st_spectype"] in ("DQ", "wd") else row


def _random_csv_line_rows(rng, table):
    def random_field(name):
        if name == "pl_name":
            return rng.choice(
                [f"P{rng.randrange(280, 320)}", f'"P{rng.randrange(20)}"', "NA"]
            )
        if table.types.get(name) == schemas.STRING:
            return rng.choice(TEXT_FIELDS)
        return rng.choice(UNPARSEABLE_FIELDS if rng.random() < 0.1 else NUMBER_FIELDS)

    def build_body(columns, n_lines):
        lines = [",".join(map(random_field, columns)) for _ in range(n_lines)]
        truncated_lines = [line[: rng.randrange(len(line))] for line in lines[::3]]
        return [
            *lines,
            *truncated_lines,
            lines[0],
            lines[0] + ",",
            "",
            " ",
            '"',
            '"' + 'x,""' * 6000 + '"',
        ]

    def build_header(columns, alias_index):
        return [
            table.spellings_of(name)[alias_index % len(table.spellings_of(name))]
            for name in columns
        ]

    all_columns = table.columns
    shuffled_columns = [*rng.sample(all_columns, len(all_columns)), "extra, with comma"]
    column_subset = [
        name for name in all_columns if name == "pl_name" or rng.random() < 0.5
    ]
    files = [
        [",".join(build_header(all_columns, 0)), *build_body(all_columns, 120)],
        [
            "\ufeff"
            + ",".join(f'"{name}"' for name in build_header(shuffled_columns, 1)),
            *build_body(shuffled_columns, 40),
        ],
        [",".join(build_header(column_subset, 2)), *build_body(column_subset, 20)],
        ["pl_name,ttv_flag,pl_rade,pl_rade,", "a, +1 ,1,2,", "b,-2,1.5,x"],
        [",".join(all_columns)],
        ["<html>", "", "Service unavailable, sorry", "</html>"],
        ["PL_NAME, pl_name", "a,b"],
        ['pl_name,"cut', "a,b"],
        ["", "pl_name", "a"],
    ]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        *rows,
        {"file_id": 99, "line_no": 5, "line_text": "a file, without a first line"},
    ]
