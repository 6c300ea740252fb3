"""Generate a small synthetic test dataset with deliberately corrupted codes, numbers and CSV text.

Values are sampled from short lists of edge cases, so ties, duplicates and boundary values are common. A
third of the flights share one day, airport, airline and aircraft, and ids are sparse and partly negative.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from aeromart.schema import D_AIRLINES, D_AIRPORTS, D_TIME, F_FLIGHTS
from aeromart.sources import inputs
from tests.sample import HEADER
from tests.support import create_arrow_table

AIRLINES = [
    (40, "ZZ", "Zephyr Air"),
    (-3, "AB", 'Alpine "Blue", Ltd.'),
    (7, "ML", "Zephyr Air"),
    (8, "É7", "ZÉPHYR AIR"),
    (9, "UN", " Unused \\ Air "),
]
AIRPORTS = [
    (5, "NOR", "North Field", "Northtown", "NY", "USA", 43.123456785, -75.54321),
    (2, "EAS", "East Field, Regional", "Easton", None, "USA", 40.5, 179.9),
    (9, "SOU", "South Field", None, "TX", "USA", None, None),
    (70, "WES", "North Field", "Weston", "NY", None, 41.0, -179.9),
    (71, "END", "NORTH FIELD", "Endville", "PA", "USA", -0.000000005, 0.0),
    (72, "IDL", "x" * 255, "Idle", "PA", "USA", 90.0, 180.0),
]
DATES = [date(2014, 12, 31), date(2016, 2, 29), date(2015, 8, 31), date(2015, 9, 1)]
DATES += [date(2015, 1, day) for day in (1, 2, 3, 4, 7, 8, 9)]
DELAYS = [
    -61,
    -60,
    -60.5,
    -1,
    -0.9,
    -0.0,
    0,
    14,
    14.99,
    15,
    15,
    30,
    45,
    60,
    178,
    180,
    180.5,
    1500,
]
START_TIME = datetime(2015, 1, 1)


def write_edge_case_data(output_dir: Path) -> None:
    """Write every input table to ``output_dir``. The generated data is deterministic."""
    rng = Random(7)
    line_numbers = rng.sample(
        [*range(-300, 3000, 2), *range(2**40, 2**62, 2**55)], 1500
    )
    tables = {
        inputs.AIRLINES: AIRLINES,
        inputs.AIRPORTS: AIRPORTS,
        inputs.FLIGHTS: _flights(rng, line_numbers),
        inputs.FLIGHT_CORRECTIONS: _with_duplicates(
            rng, _generate_corrections(rng, line_numbers)
        ),
        inputs.AIRPORT_CHANGES: _with_duplicates(rng, _generate_airport_changes(rng)),
        inputs.FLIGHT_MESSAGES: _with_duplicates(rng, _generate_messages(rng)),
        inputs.FLIGHT_LINES: _generate_file_lines(rng),
        **{
            inputs.LEGACY_TABLES[table]: _with_duplicates(rng, rows)
            for table, rows in _generate_legacy_star_schema(rng).items()
        },
    }
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows),
            output_dir / f"{table.name}.parquet",
            row_group_size=400,
        )


def _choose_with_edge_cases(rng: Random, common_values: list, *edge_cases):
    return (
        rng.choice(common_values)
        if rng.random() < 0.94
        else rng.choice([None, *edge_cases])
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    return rng.sample(
        rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
    )


def _generate_flight(rng: Random) -> dict:
    flight_date = rng.choice(DATES)
    unknown_airports = (
        "10001",
        "10002",
        "123",
        "nor",
        " EAS",
        "NEW",
        "NEW",
        "ADD",
        "١٢٣٤٥",
    )
    return {
        "year": flight_date.year,
        "month": flight_date.month,
        "day": flight_date.day,
        "airline": _choose_with_edge_cases(
            rng, ["ZZ", "AB", "ML", "É7"], "zz", "AB ", "E7"
        ),
        "flight_number": _choose_with_edge_cases(rng, list(range(300))),
        "tail_number": _choose_with_edge_cases(rng, ["T1", "T2", "t1"], " "),
        "origin_airport": _choose_with_edge_cases(
            rng, ["NOR", "EAS", "SOU", "WES"], *unknown_airports
        ),
        "destination_airport": _choose_with_edge_cases(
            rng, ["NOR", "EAS", "SOU", "WES", "END"], *unknown_airports
        ),
        "scheduled_departure": _choose_with_edge_cases(
            rng, [0, 30, 100, 130, 159, 200, 201, 1130, 1200, 1230, 2300, 2330, 2359]
        ),
        "scheduled_time": _choose_with_edge_cases(
            rng, [29, 30, 60, 90, 120], 0, -30, -120, 3000
        ),
        "departure_delay": _choose_with_edge_cases(rng, DELAYS, 999_999.5, -999_999),
        "arrival_delay": _choose_with_edge_cases(rng, DELAYS, 999_999.5, -999_999),
        "air_time": _choose_with_edge_cases(
            rng, [59, 60, 60, 60.9, 61, 75, 76], 0, -5, 0.5, 900
        ),
        "distance": _choose_with_edge_cases(
            rng, [35, 36, 249, 250, 4700], 0, -1, 2**31 - 1
        ),
        "cancelled": _choose_with_edge_cases(rng, [0], 1, 2),
        "diverted": _choose_with_edge_cases(rng, [0], 1, -1),
        "cancellation_reason": rng.choice([None, "A", "B", "b"]),
        **{
            f"{cause}_delay": _choose_with_edge_cases(rng, [0, 0, 0, 15], -5)
            for cause in inputs.DELAY_CAUSES
        },
    }


def _flights(rng: Random, line_numbers: list[int]) -> list[dict]:
    hot_key = {
        "year": 2015,
        "month": 1,
        "day": 2,
        "airline": "ZZ",
        "origin_airport": "NOR",
        "tail_number": "T1",
    }
    rows = [
        _generate_flight(rng)
        | {"line_no": line}
        | (hot_key if rng.random() < 1 / 3 else {})
        for line in line_numbers
    ]
    rows[0] |= {"year": 2015, "month": 1, "day": 6, "air_time": None}
    rows[1] |= {
        "year": 2016,
        "month": 3,
        "day": 2,
        "origin_airport": "99999",
        "flight_number": None,
    }
    return rows + [
        row | {"line_no": 5001 + 2 * index} for index, row in enumerate(rows[:40] * 2)
    ]


def _generate_corrections(rng: Random, line_numbers: list[int]) -> list[dict]:
    rows = []
    for correction_id in rng.sample(range(1000), 300):
        change_kind = rng.choice(["upsert", "upsert", "upsert", "delete"])
        date_overrides = [{}] * 8 + [
            {"month": 2, "day": 30},
            {"year": 0},
            {"month": None},
            {"year": 2017, "day": 5},
        ]
        metadata = {
            "correction_id": correction_id,
            "received_at": START_TIME + timedelta(microseconds=rng.randrange(3)),
            "change_kind": change_kind,
            "line_no": rng.choice(line_numbers[:120] + list(range(1, 60, 2))),
        }
        rows.append(
            metadata
            | (
                _generate_flight(rng) | rng.choice(date_overrides)
                if change_kind == "upsert"
                else {}
            )
        )
    return rows


def _generate_airport_changes(rng: Random) -> list[tuple]:
    changes = [
        (
            change_id,
            START_TIME
            + timedelta(days=rng.randrange(5), microseconds=rng.choice([-1, 0, 0, 1])),
            _choose_with_edge_cases(
                rng, ["NOR", "EAS", "SOU", "NEW", "ADD", "nor"], "LONG"
            ),
            _choose_with_edge_cases(
                rng, ["North Field", "Renamed", "renamed"], "x" * 256
            ),
            _choose_with_edge_cases(rng, ["Northtown", None], "x" * 101),
            _choose_with_edge_cases(rng, ["NY"], "NYC"),
            _choose_with_edge_cases(rng, ["USA"], "FOUR"),
            _choose_with_edge_cases(rng, [43.123456785, 999.5], 1000.0),
            _choose_with_edge_cases(rng, [-75.54321], -1000.0),
        )
        for change_id in rng.sample(range(500), 90)
    ]
    return [*changes, (900, START_TIME, *AIRPORTS[3][1:])]


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    for message_id in rng.sample(range(-50, 5000), 700):
        event_at = START_TIME + timedelta(
            minutes=30 * rng.randrange(150), microseconds=rng.choice([-1, 0, 0, 0, 1])
        )
        lag = timedelta(
            seconds=rng.choice([-1.5, -0.5, 0, 3600, 3600.9, 3601, 250_000])
        )
        rows.append(
            (
                message_id,
                _choose_with_edge_cases(rng, [1] * 20 + list(range(2, 42)), -5, 2**60),
                rng.choice(
                    ["departed"] * 5 + ["arrived"] * 3 + ["cancelled", "Departed"]
                ),
                _choose_with_edge_cases(rng, [event_at]),
                event_at + lag,
                "ZZ",
                _choose_with_edge_cases(rng, ["NOR", "NOR", "EAS"], "nor", "NEW"),
                "SOU",
                _choose_with_edge_cases(rng, [-3, 14, 15, 16, 90]),
            )
        )
    return rows


def _generate_file_lines(rng: Random) -> list[tuple]:
    valid_row = dict(
        zip(HEADER.split(","), "2016,1,5,ZZ,NOR,EAS,-2.7,20.9,60,300,0,0".split(","))
    )
    edge_cases = [
        "",
        "NA",
        '"NULL"',
        "#N/A N/A",
        " NA",
        " 7 ",
        '"11.0"',
        "+1e1",
        "1.",
        ".5",
        "-0.9",
        "1e",
        "1 2",
        " ",
        "late",
    ]
    edge_cases += [
        "127.9",
        "128",
        "-128.9",
        "-129",
        "2147483647.5",
        "2147483648",
        "1e400",
        "Infinity",
        "0x10",
        "5d",
        "30",
    ]
    edge_cases += ['"a,""b"""', "nor"]
    remarks = [
        "",
        "plain",
        '"with, comma"',
        '"""quoted"""',
        '"' + "long, " * 2000 + '"',
        "遅延",
    ]

    def generate_csv_lines(columns: list[str]) -> list[str]:
        lines = [",".join(columns)]
        for _ in range(80):
            fields = [
                valid_row.get(column.strip('"')) or rng.choice(remarks)
                for column in columns
            ]
            fields = [
                rng.choice(edge_cases) if rng.random() < 0.07 else field
                for field in fields
            ]
            lines.append(
                ",".join(
                    _choose_with_edge_cases(
                        rng, [fields], fields[:5], fields + ["surplus"]
                    )
                    or []
                )
            )
        return lines

    plain_lines = generate_csv_lines(list(valid_row))
    files = {
        "b/plain.csv": plain_lines,
        "a/resent.csv": plain_lines,
        "a/reordered lines.csv": [plain_lines[0], *reversed(plain_lines[1:])],
        "shuffled.csv": generate_csv_lines(
            rng.sample([*valid_row, "REMARKS", "DAY"], 14)
        ),
        "quoted.csv": generate_csv_lines(
            [f'"{column}"' for column in ["REMARKS", *valid_row]]
        ),
        "lacking.csv": generate_csv_lines(
            [column.replace("AIR_TIME", "air_time") for column in valid_row]
        ),
        "header.csv": [HEADER],
        "header again.csv": [HEADER],
        "blank.csv": ["", "2016,1,5"],
    }
    return [
        (100 * line_index + file_index, file_name, line)
        for file_index, (file_name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]


def _generate_legacy_star_schema(rng: Random) -> dict:
    airlines = [
        (1, "ZZ", "Z"),
        (2, "AB", None),
        (2, None, "A"),
        (3, "ML", "M"),
        (3, "ml", "x" * 256),
        (None, "e7", ""),
    ]
    airlines += [
        (4, "É7", "E"),
        (5, "E\u03017", "E"),
        (6, "E7 ", "E"),
        (7, "LONG", "L"),
        (8, "😀😀😀", "S"),
    ]
    airports = [
        (1, "NOR", "N", "x" * 100, "NY", "USA", 999.999999994, -999.999999996),
        (2, "EAS", None, "x" * 101, "NYC", "FOUR", 1e300, None),
        (3, "SOU", "S"),
        (3, "WES", "W"),
        (4, "nor", "N"),
        (None, None, "X"),
    ]
    dates = [
        (1, date(2014, 1, 5)),
        (2, date(2014, 3, 9)),
        (3, date(2014, 3, 9)),
        (4, None),
        (None, date(2014, 1, 1)),
    ]
    dates += [(5, date(2014, 8, 1)), (5, date(2014, 8, 2))]
    facts = [
        (
            _choose_with_edge_cases(rng, list(range(600))),
            *(
                _choose_with_edge_cases(rng, [1, 1, 2, 2, 3, 4], 5, 7, 2**40)
                for _ in F_FLIGHTS.foreign_keys
            ),
            *(
                _choose_with_edge_cases(
                    rng, [-4, 0, 25], 2**31 - 1, 2**31, -(2**31), -(2**31) - 1
                )
                for _ in range(2)
            ),
            _choose_with_edge_cases(rng, [60.5]),
            _choose_with_edge_cases(rng, [300], 2**31),
            *(
                _choose_with_edge_cases(rng, [0], 127, 128, -128, -129)
                for _ in range(2)
            ),
        )
        for _ in range(400)
    ]
    return {D_AIRLINES: airlines, D_AIRPORTS: airports, D_TIME: dates, F_FLIGHTS: facts}
