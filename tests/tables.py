"""Small test tables. All people, addresses and corrupted values are synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from fleetledger.datasets import DATASETS, RENTALS

COLUMNS = {dataset.name: dataset.columns for dataset in DATASETS}
COLUMNS["raw_files"] = ("file_path", "dataset", "csv_text")

Tables = Mapping[str, Sequence[tuple]]


def write_archives(folder: Path, tables: Tables) -> str:
    """Append a Parquet file to each archive. Rows hold string columns, then the upload time."""
    for name, rows in tables.items():
        fields = [(column, pa.string()) for column in COLUMNS[name]]
        schema = pa.schema([*fields, ("uploaded_at", pa.timestamp("us"))])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        archive = folder / f"{name}.parquet"
        archive.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), archive / f"{uuid4().hex}.parquet"
        )
    return str(folder)


def read_archives(folder: Path) -> dict[str, list[tuple]]:
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(folder / f"{name}.parquet").to_pylist()
        ]
        for name in COLUMNS
    }


def write_csv(
    folder: Path,
    name: str,
    rows: Iterable[tuple],
    header: Sequence[str] = (),
    end: str = "\r\n",
) -> str:
    """Add one CSV file to a dataset's folder, omitting any upload timestamps."""
    header = header or COLUMNS[name]
    (folder / name).mkdir(parents=True, exist_ok=True)
    with (folder / name / f"{uuid4().hex}.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        lines = [header, *(row[: len(header)] for row in rows)]
        csv.writer(file, lineterminator=end).writerows(lines)
    return str(folder)


def _make_edge_case_rentals(rng: random.Random) -> list[tuple]:
    """Build overlapping rentals around a DST change and year end, with hot keys and dirty data."""

    def sample_value(typical: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical)

    vehicles = ["V1"] * 5 + [f"V{n}" for n in range(2, 12)]
    locations = ["1", "1", "2", "3", "4", "5", "6"]
    dirty_locations = [
        None,
        "",
        "007",
        " 2 ",
        "3.9",
        ".5",
        "-4",
        "+1",
        "LOC-7",
        "2147483648",
        "٣",
    ]
    dirty_times = [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-03-01",
        "2024-03-01T10:00:00",
        "soon",
    ]
    dirty_amounts = [
        None,
        "",
        "NaN",
        "$5",
        "5,20",
        "0",
        "-12.5",
        "1e2",
        " 1.005\t",
        "1e12",
        "9999",
    ]
    rows = []
    for i in range(500):
        base_date = rng.choice([datetime(2024, 2, 10), datetime(2024, 11, 10)])
        users = ["U1"] * 9 + [f"U{base_date.month + n}" for n in range(18)]
        start = base_date + timedelta(hours=2 * rng.randrange(700))
        end = start + timedelta(
            hours=sample_value([2, 4, 22, 48, 72], [0, -2, 0.005, 900, 2000])
        )
        uploaded_at = max(start, end).replace(hour=0, second=0) + timedelta(
            sample_value([1], [3, 15, 70])
        )
        row = (
            sample_value([f"T{i * 1000}"], [None, "", "T0", "manual"]),
            sample_value(users, [None, "", "u1", " U1", "Ünknown"]),
            sample_value(vehicles, [None, "", "v1", "UNASSIGNED"]),
            sample_value(locations, dirty_locations),
            sample_value(locations, dirty_locations),
            sample_value([str(start)], dirty_times),
            sample_value([str(end)], dirty_times),
            sample_value([f"{rng.randrange(30000) / 100:.2f}"], dirty_amounts),
        )
        rows.append((*row, uploaded_at))
        reuploaded_at = uploaded_at + timedelta(rng.choice([0, 1, 200]))
        if i % 9 == 0:
            rows.append((*row, reuploaded_at))
        if i % 13 == 0:
            rows.append((*row[:-1], rng.choice([None, "9.5", "100"]), reuploaded_at))
    before_1970 = ("1969-12-31 23:00:00", "1970-01-01 01:00:00")
    return [
        *rows,
        ("T-old", "U2", "V2", "6", "1", *before_1970, "8", datetime(2024, 12, 1)),
    ]


def _make_edge_case_dimensions(rng: random.Random) -> dict[str, list[tuple]]:
    """Build dimension rows with duplicate, null and unparseable keys, several per upload."""
    upload_times = [
        datetime(2024, 1, 1),
        datetime(2024, 3, 10, 2),
        datetime(2024, 12, 1, 0, 0, 0, 500),
    ]

    def make_table(size: int, *columns: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, (*columns, upload_times))) for _ in range(size)]
        return rows + rows[:3]

    emails = [f"box{n}@example.test" for n in range(40)]
    return {
        "vehicles": make_table(
            30,
            [None, "V99", *(f"V{n}" for n in range(1, 11))],
            ["Sedan", "SUV", "suv", " Van", None],
            ['Acme, "the best"', None],
            ["One", "Two"],
            ["2020", "'19"],
            ["45.00", "45.00", "80.125", "0", "45.00/day", None],
        ),
        "users": make_table(
            60,
            [None, "", "U1", *(f"U{n}" for n in range(30))],
            ["Zoë", "Zoë", " Al ", "\U0001f697", "Ａ", None],
            ["O'Neil, Jr.", None],
            [
                *emails,
                " BOX1@example.test ",
                "ÜX@example.test",
                "üx@example.test",
                " ",
                "",
                None,
            ],
            [
                "2024-02-15",
                "2024-03-10",
                "2024-11-30",
                "2023-02-29",
                "15.02.2024",
                None,
            ],
            ["Alton", None],
        ),
        "locations": make_table(
            14,
            ["1", "001", "2", "3", "4.0", "5", "7", "TBD", None],
            ["Airport, north", "Depot", None],
            ["Alton", "alton ", "A/B=c%20d", "Sainte-Hélène", "007", None],
            ["AA", "AA", "BB", None],
            ["X", "X", None],
            ["00501"],
        ),
    }


def _make_edge_case_files() -> list[tuple]:
    header = ",".join(RENTALS.columns)
    alternate_header = (
        '"user_id",vehicle_id,pickup_location_id,start_time,end_time,total_amount'
    )
    rental_files = [
        "",
        "\r\n\n",
        header,
        f'\n{header}\r\nT1,U1,V1,1,2,a,b,"5,20"\r\n\r\nT2, U2 \n,,,,,,,\n1,2,3,4,5,6,7,8,9\n',
        f'{alternate_header},user_id,rental_end_time,note\nU1,V1,7,a,b,"",U2,c,"x,y"',
        f"{header.upper()}\n1,2,3,4,5,6,7,8",
        "user_id, vehicle_id,total_amount\nU1,V1,5",
    ]
    files = [(RENTALS.name, text) for text in rental_files]
    files += [
        ("users", "email,user_id"),
        ("vehicles", "vehicle_type,vehicle_id"),
        ("notes", ""),
    ]
    return [
        (f"odd/{n}.csv", *file, datetime(2024, 1, 1)) for n, file in enumerate(files)
    ]


EDGE_CASE_TABLES = {
    RENTALS.name: _make_edge_case_rentals(random.Random(1)),
    **_make_edge_case_dimensions(random.Random(2)),
    "raw_files": _make_edge_case_files(),
}


def make_skewed_tables() -> Tables:
    """Return the edge-case tables plus a hot user and a hot vehicle repriced every other day."""
    days = [datetime(2024, 1, 1) + timedelta(days=2 * i) for i in range(180)]
    hot_key_rows = {
        RENTALS.name: [
            row
            for row in EDGE_CASE_TABLES[RENTALS.name]
            if row[2] == "V1" and row[1] != "U5"
        ]
        * 200,
        "vehicles": [
            ("V1", "Van", None, None, None, str(day.day), day) for day in days
        ],
        "users": [
            ("U5", f"Desk {day.month}", None, None, None, None, day) for day in days
        ]
        * 200,
    }
    return {
        name: rows + hot_key_rows.get(name, [])
        for name, rows in EDGE_CASE_TABLES.items()
    }
