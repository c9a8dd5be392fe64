"""Fixtures that build two small datasets: one with edge cases and skew, and one with empty tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import INF, NAN

# Tables to inject edge cases into, each mapped to the column that gets a hot key.
SKEW_COLUMNS = {
    "diamonds": "dealer_id",
    "appraisals": "stone_id",
    "vehicles": "origin",
    "penguins": "species",
    "shoppers": "card_tier",
    "biopsies": "mean_texture",
    "screenings": "biopsy_id",
    "downloads": "file_name",
    "images": "class_code",
}
STATIC_TABLES = ("code_lists", "saved_networks")
NON_NULLABLE_COLUMNS = ("cohort", "data_split", "file_name", "fetched_at")
# All edge-case strings and malformed lines are synthetic test data.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "Pooled",
    "it's",
    'say "x",\r\ny',
    "ÉLAN  Vt",
    "VT",
    "Halvern  Roth",
]
EDGE_CASE_LINES = {
    "vehicles": [
        '20 4 100 oops 2000 15 75 1 "same car"',
        '20 4 100 ? 2000 15 75 1 "same car"',
        '\t+2E1 4. 100 "?" 2000. .5 75.0 1 "" ',
        '20 4 100 90 2000 15 75.5 1 "half year"',
        '20 4 1e999 90 2000 15 75 1 "overflow"',
        '20 4 100 90 2000 -0 75 1 "?"',
        '20 4 100 90 2000 15 75 1"no gap"',
    ],
    "penguins": [
        ",,,,,,,",
        '"a,b","",NA,"NA",.5,2E3, male,0002008',
        "a,b,1,1,1,1,c,1234567890",
        'a"b,,,,,,,',
        " ",
    ],
    "shoppers": [
        ",,,,",
        '"007","a""b",01,1.,+2',
        "1234567890123456789,x,1,1,1",
        "1,x,-1,1,1",
        "1,x,1,inf,1",
        "",
    ],
}


def inject_edge_cases(
    table: pa.Table, skew_column: str, rng: np.random.Generator
) -> pa.Table:
    """Inject nulls, edge-case values, skew and duplicates into a table.

    About a third of the rows get the same ``skew_column`` value, and about a fifth copy one row's non-key columns.
    """
    key, *columns = table.column_names
    rows = list({row[key]: row for row in table.to_pylist()}.values())
    template = dict(
        next(
            row
            for row in rows
            if None not in (row[name] for name in columns if name != "remarks")
        )
    )
    edge_values = {
        pa.float64(): [None, NAN, INF, -INF, 0.0, -0.0, -1.0],
        pa.string(): [None, *EDGE_CASE_STRINGS],
    }
    for row in rows:
        if rng.random() < 1 / 5:
            row.update({name: template[name] for name in columns})
        if rng.random() < 1 / 3:
            row[skew_column] = template[skew_column]
        name = rng.choice(columns)
        if rng.random() < 1 / 3 and name not in NON_NULLABLE_COLUMNS:
            dtype = table.schema.field(name).type
            choices = edge_values.get(
                dtype, [None, 0, -5] if pa.types.is_integer(dtype) else [None]
            )
            row[name] = choices[rng.integers(len(choices))]
    rows += rows[:40] * 2 if key in ("appraisal_id", "screening_id") else []
    return pa.Table.from_pylist(list(rng.permutation(rows)), table.schema)


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(11)
    tables = {
        name: pq.read_table(f"{tiny_dir}/{name}.parquet")
        for name in (*SKEW_COLUMNS, *STATIC_TABLES, "source_lines")
    }
    tables |= {
        name: inject_edge_cases(tables[name], skew_column, rng)
        for name, skew_column in SKEW_COLUMNS.items()
    }
    extra_lines = [
        (dataset, line)
        for dataset, lines in EDGE_CASE_LINES.items()
        for line in lines * 2
    ]
    extra_rows = [
        {
            "line_id": 2**40 + n,
            "download_id": -1,
            "line_no": n,
            "dataset": dataset,
            "line_text": line,
        }
        for n, (dataset, line) in enumerate(extra_lines, start=2)
    ]
    tables["source_lines"] = pa.concat_tables(
        [
            tables["source_lines"],
            pa.Table.from_pylist(extra_rows, tables["source_lines"].schema),
        ]
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in (*SKEW_COLUMNS, *STATIC_TABLES, "source_lines"):
        table = pq.read_table(Path(tiny_dir) / f"{name}.parquet")
        pq.write_table(
            table if name in STATIC_TABLES else table.slice(0, 0),
            folder / f"{name}.parquet",
        )
    return str(folder)
