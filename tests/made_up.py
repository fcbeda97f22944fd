"""Input tables for the tests. All names, records and malformed lines here are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gangway.passengers import CSV_HEADER
from gangway.sources.tables import SCHEMAS

HEADER = ",".join(CSV_HEADER.values())
START = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_EDGE_CASE_VALUES = {
    "survived": [None, 2, -1],
    "pclass": [None, 0, 4],
    "full_name": [
        None,
        "",
        "  ",
        "Mrs. and Mr. Fir",
        "Oak, mr. Ed",
        'Yew, "Gil" \\',
        "two\nlines",
        "Ж Mr．",
        "a\r\nb",
        "lone\rreturn",
        "#hash",
        '"',
        '""',
        "\\N",
        "null",
        "007",
        "x" * 9_000,
    ],
    "sex": [None, "", "Male"],
    "age": [None, math.nan, math.inf, -1.0, 0.0, -0.0, 17.99, 18.0, 64.99, 65.0, 130.0],
    "sibsp": [None, -1, 8],
    "parch": [None, 9],
    "ticket": [None, "", "openpass", "OPENPASS "],
    "fare": [None, math.nan, -math.inf, 0.0, -12.5, 1 / 3, 1e-7, 2_500.0],
    "cabin": [None, "", " B2", "c7", "𝐀1", "Ａ1", "B5 B7"],
    "embarked": [None, "", "s", "C ", "?"],
}

_MALFORMED_LINES = [
    "",
    " ",
    ",,,,,,,,,,,",
    ",,,,,,,,,,,,",
    '"","","","","","","","","","","",""',
    HEADER,
    HEADER.lower(),
    '1,0,3,"Cut, Mr. Short',
    "1,0,3,Loose, Mr. Comma,male,22,1,0,T,7.25,C1,S",
    '1,0,3,Bare "Quote",male,22,1,0,T,7.25,C1,S',
    '1,0,3,"After"wards,male,22,1,0,T,7.25,C1,S',
    '1,0,3, "Space",male,22,1,0,T,7.25,C1,S',
    '1,0,3,Tail,male,22,1,0,T,7.25,C1,S,"',
    '1,0,3,"Back\\",male,22,1,0,T,7.25,C1,S',
    '1,0,3,"""Doubled"", Mrs. ""Q""",female,22,1,0,"",7.25," ",S',
    '"+1","0","003","All, Miss. Quoted","female","2.e1","-1","0","T",".5","𝐀1","S"',
    '1,0,3,"' + 'long""' * 5_000 + '",male,22,1,0,T,7.25,C1,S',
    *[
        f"1,0,3,Age,male,{age},1,0,T,7.25,C1,S"
        for age in (
            "NaN",
            "nan",
            "-NaN",
            "Infinity",
            "1e999",
            "1d",
            " 5",
            "0x10",
            ".",
            "1e",
            "٣",
        )
    ],
    *[
        f"1,0,3,Count,male,22,{count},{count},T,7.25,C1,S"
        for count in (
            "1.0",
            "2147483647",
            "2147483648",
            "-2147483648",
            "1 ",
            "+",
            "1e2",
            "1_0",
        )
    ],
    "9223372036854775807,0,3,Big,male,22,1,0,T,7.25,C1,S",
    "9223372036854775808,0,3,Bigger,male,22,1,0,T,7.25,C1,S",
]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert ``rows`` to Arrow using the schema of input table ``name``, ignoring extra keys."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[dtype]) for n, dtype in fields])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a directory of three Parquet files and return the data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                to_arrow_table(name, rows[part::3]), table_dir / f"{part}.parquet"
            )
    return str(folder)


def make_passenger(
    rng: random.Random, passenger_id: int, dirt: float = 0.0, **overrides
) -> dict:
    """Generate a passenger whose survival probability depends on the features.

    ``dirt`` controls the rate of edge-case values.
    """
    sex = rng.choices(["male", "female", "unknown"], [5, 4, 1])[0]
    row = {
        "passenger_id": passenger_id,
        "pclass": rng.randint(1, 3),
        "full_name": f"Elm{rng.randint(1, 40)}, {rng.choice(['Mr.', 'Mrs.', 'Miss.', 'Dr.'])} Bo",
        "sex": sex,
        "age": rng.randint(2, 160) / 2,
        "sibsp": rng.randint(0, 2),
        "parch": rng.randint(0, 2),
        "ticket": "OPENPASS" if rng.random() < 1 / 3 else f"T{rng.randint(1, 400)}",
        "fare": rng.randint(500, 20_000) / 100,
        "cabin": f"{rng.choice('ABC')}{rng.randint(1, 30)}",
        "embarked": rng.choice("SSCQ"),
    }
    margin = 1.5 - 0.6 * row["pclass"] + 1.6 * (sex == "female") - 0.02 * row["age"]
    row["survived"] = int(rng.random() < 1 / (1 + math.exp(-margin)))
    for column, values in _EDGE_CASE_VALUES.items():
        if rng.random() < dirt * len(values) / 4:
            row[column] = rng.choice(values)
    return row | overrides


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate a small version of each input table, with edge cases that respect its keys."""
    rng = random.Random(7)
    ids = [*range(-5, 900), 2**40, 2**63 - 1]
    return {
        "passengers": [make_passenger(rng, i, dirt=0.08) for i in ids],
        "trial_passengers": _make_trials(rng),
        "manifest_lines": _make_manifest_lines(rng),
        "passenger_feed": _make_feed(rng),
        "outcome_reports": _make_reports(rng),
        "outside_scores": _make_scores(rng),
        "name_pool": [
            {"entry_id": 10 * i, "name_kind": kind, "name_text": text}
            for i, (kind, text) in enumerate(
                [
                    ("first", "Ada"),
                    ("last", "O'Fir"),
                    ("first", "Ada"),
                    ("first", "Жan"),
                    ("last", 'Elm, "Jr"'),
                    ("first", "Ada"),
                    ("last", "Oak"),
                ]
            )
        ],
    }


def _random_timestamp(rng: random.Random, days: int = 12) -> datetime | None:
    """Return a random timestamp, usually within a microsecond of a window boundary, or None."""
    if rng.random() < 0.05:
        return None
    offset_us = rng.choice([0, 0, -1, 1, 1_500_000, 7_200_000_000])
    return START + timedelta(hours=6 * rng.randrange(4 * days), microseconds=offset_us)


def _random_skewed_id(rng: random.Random, hot_key: int, low: int, high: int) -> int:
    return hot_key if rng.random() < 1 / 3 else rng.randint(low, high)


def _make_trials(rng: random.Random) -> list[dict]:
    sizes = {-2: 1_500, **dict.fromkeys(range(10, 48, 2), 150), 2**35: 200}
    rows = [
        make_passenger(rng, 3 * i, 0.03, trial=t)
        for t, n in sizes.items()
        for i in range(n)
    ]
    rows += [make_passenger(rng, i, trial=1, survived=1) for i in range(40)]
    rows += [make_passenger(rng, i, trial=2, cabin=None) for i in range(5)]
    rows += [make_passenger(rng, i, trial=3, parch=1) for i in range(80)]
    rows += [make_passenger(rng, i, trial=4, sex="male") for i in range(120)]
    rows += [
        make_passenger(rng, i, trial=5, age=float(i), survived=int(i < 30))
        for i in range(60)
    ]
    return [*rows, make_passenger(rng, 1, trial=6)]


def _make_feed(rng: random.Random) -> list[dict]:
    records = []
    for record_id in range(-3, 600):
        recorded_at = _random_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([0, 1, 1, 50]), microseconds=rng.choice([0, 1])
        )
        row = make_passenger(
            rng,
            _random_skewed_id(rng, 1_000, 800, 1_300),
            dirt=0.08,
            record_id=record_id,
        )
        if rng.random() < 0.05:
            row["sex"] = rng.choice(["F", "mäle"])
        records.append(
            row
            | {
                "recorded_at": recorded_at,
                "received_at": (recorded_at or START) + delay,
            }
        )
    return records + rng.sample(records, 50) + records[5:6] * 300


def _make_reports(rng: random.Random) -> list[dict]:
    reports = [
        {
            "report_id": report_id,
            "passenger_id": _random_skewed_id(rng, 1_000, 850, 1_350),
            "survived": rng.choice([0, 0, 0, 1, 1, 1, None, 2]),
            "reported_at": _random_timestamp(rng, days=20),
        }
        for report_id in range(450)
    ]
    return reports + rng.sample(reports, 40)


def _make_scores(rng: random.Random) -> list[dict]:
    models = {
        "fine": (1_500, lambda y: min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * y, 0.25)))),
        "Fine": (400, lambda y: rng.randint(2 * y, 8 + 2 * y) / 10),
        "crowded": (600, lambda y: 1 / (1 + math.exp(-rng.gauss(20 * y - 10, 30)))),
        "constant": (50, lambda y: 0.5),
        "reversed": (60, lambda y: 1.0 - y),
        "𝐀 perfect": (60, lambda y: y or -0.0),
        "Ａ invalid": (20, lambda y: 87.5),
        "": (3, lambda y: rng.random()),
        "survivors only": (40, lambda y: rng.random()),
    }
    rows = []
    for name, (n_rows, score_fn) in models.items():
        for _ in range(n_rows):
            label = 1 if name == "survivors only" else int(rng.random() < 0.4)
            rows.append(
                {
                    "score_id": len(rows),
                    "model_name": name,
                    "passenger_id": _random_skewed_id(rng, 7, 0, 1_000),
                    "survived": label if rng.random() < 0.95 else rng.choice([None, 2]),
                    "score": (
                        float(score_fn(label))
                        if rng.random() < 0.95
                        else rng.choice([None, math.nan, -1.0, math.inf])
                    ),
                    "scored_at": _random_timestamp(rng, days=25),
                }
            )
    return rows


def _make_manifest_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        values = ["" if row[name] is None else str(row[name]) for name in CSV_HEADER]
        return ",".join(f'"{value}"' if "," in value else value for value in values)

    files = {
        1: [HEADER, *[to_csv_line(make_passenger(rng, i)) for i in range(120)]],
        2: [HEADER, *_MALFORMED_LINES],
        3: [HEADER.upper()],
        4: [
            ",".join(f'"{name}"' for name in CSV_HEADER.values()),
            to_csv_line(make_passenger(rng, 2**33)),
        ],
        5: [
            'a,"b,""c""",,a',
            "1,2,3,4",
            '2147483648,1e3,,"99999999999999999999"',
            "x,y",
        ],
        6: ['"broken', to_csv_line(make_passenger(rng, 1, sex="F"))],
        7: ["", "5"],
        8: [
            HEADER + ",",
            to_csv_line(make_passenger(rng, 1, survived=None, cabin=None)),
        ],
        9: [f'"{HEADER}"', to_csv_line(make_passenger(rng, 1, age=None))],
    }
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        *rows,
        {
            "file_id": 2**34,
            "line_no": 2,
            "line_text": to_csv_line(make_passenger(rng, 1)),
        },
    ]
