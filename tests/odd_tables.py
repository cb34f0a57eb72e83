"""Small synthetic input tables covering edge cases such as ties, nulls, hot keys and NaN."""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.helpers import INF, NAN, at, write_rows
from weirwatch import schemas
from weirwatch.operators.export import HEADER_LINE
from weirwatch.sources.tables import TABLES

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
STATIONS = ["HUB"] * 5 + [
    "A",
    "a",
    "A ",
    "Ünter Weir",
    "\U0001f30a",
    "\uff5e",
    "",
    None,
]
DETERMINANDS = ["BOD ATU"] * 8 + ["Oil"] * 2
DETERMINANDS += ["oil", "Oil ", "Zero", "Negative", "pH/x=1", "", None]
VALUES = [
    0.0,
    -3.5,
    4.25,
    8.0,
    10.0,
    15.0,
    16.0,
    20.0,
    20.5,
    31.0,
    77.0,
    NAN,
    INF,
    -INF,
    None,
]
LIMITS = [
    ("BOD ATU", 20.0, 20.0),
    ("Oil", 10.0, None),
    ("Zero", 0.0, 0.0),
    ("Negative", -1.0, -1.0),
]

TIMESTAMP_STRINGS = [
    "2025-07-01T10:00:00",
    "2025-07-01 10:00",
    "2025-7-2",
    "20250703T081500",
]
TIMESTAMP_STRINGS += ["2025-07-09", "2025-07-01T10:00:00.25+01:00", "2025-07-04T23:30Z"]
TIMESTAMP_STRINGS += ["2025-02-30", "now", " 2025-07-01", "", None]
NUMBER_STRINGS = [
    "4.10",
    "20",
    "25.5",
    " 16 ",
    "1,240",
    "4.1e+00",
    "<0.5",
    "NaN",
    "7d",
    "",
    None,
]
COORDINATE_STRINGS = [
    "480000",
    "240000.7",
    "-15000.9",
    "0",
    "412,000",
    "9e9",
    "north",
    "",
    None,
]
EDGE_CASE_JSON_VALUES = [
    "480000.0",
    "4.8e5",
    "1.50",
    "2147483648",
    "-0",
    '"12"',
    '""',
    '"2025-7-9"',
    "null",
]
EDGE_CASE_JSON_VALUES += ["true", "[1, 2]", '{"id": "inner"}', '"\\u00b5"', "20250709"]


def _random_timestamp(rng):
    boundary_times = [
        NEW_YEAR,
        NEW_YEAR - timedelta(microseconds=1),
        NEW_YEAR + timedelta(days=89, hours=12),
    ]
    random_time = at(days=rng.randrange(-3, 20), minutes=rng.choice([0, 0, 30, 59.5]))
    return rng.choice(
        [*boundary_times, at(), at(), at(), at(days=-21000), None, *[random_time] * 10]
    )


def _random_id(rng, pool_size):
    return rng.choice(
        ["hot", "hot", "hot ", None, *[f"m{rng.randrange(pool_size)}"] * 6]
    )


def _reading(rng):
    station = rng.choice(STATIONS)
    raw_payloads = [
        '{"@id": "x", "sample.samplingPoint.notation": "AN-1"}',
        '{"@id": ""}',
        '{"@id": 7}',
    ]
    return {
        "id": _random_id(rng, 400),
        "sampling_point": station,
        "sample_time": _random_timestamp(rng),
        "determinand": rng.choice(DETERMINANDS),
        "value": rng.choice(VALUES),
        "unit": rng.choice(["mg/L", "mg/L", "MG/l", "µg/L", " mg/L", None]),
        "easting": rng.choice([480000, 489999, -1, -15000, None]),
        "northing": rng.choice([240000, 5, None]),
        "latitude": rng.choice([52.5, NAN, None]),
        "longitude": rng.choice([-0.25, 1e-7, INF, None]),
        "region": rng.choice([station, "E0_N0", "HUB", None]),
        "producer_region": rng.choice(["AN", "MD", "", None]),
        "raw_data": rng.choice([*raw_payloads, "[1]", '{"@id": "cut', None]),
        "violation": rng.choice([True, False, None]),
        "predicted_value": rng.choice(VALUES),
        "predicted_model": rng.choice(["random_forest", "online_sgd", None]),
    }


def _random_csv_fields(rng):
    return [
        _random_id(rng, 80),
        rng.choice(["point", "", None]),
        rng.choice(["AN-1", "AN-1", "SO-2", "an-1", "AN1", " NW-1", "TH-9", "", None]),
        rng.choice(STATIONS),
        rng.choice(TIMESTAMP_STRINGS),
        rng.choice(DETERMINANDS),
        rng.choice(NUMBER_STRINGS),
        rng.choice(["mg/L", "", None]),
        rng.choice(COORDINATE_STRINGS),
        rng.choice(COORDINATE_STRINGS),
        rng.choice(['say "hi", twice', "two\nlines \\", "null", None]),
    ]


def _random_csv_line(rng):
    quoted_fields = [
        '"' + (field or "").replace('"', '""') + '"'
        for field in _random_csv_fields(rng)
    ]
    line = ",".join(quoted_fields)
    invalid_lines = [
        HEADER_LINE,
        "",
        None,
        line[:-1],
        line + "x",
        line + ",more",
        ",".join(quoted_fields[:5]),
    ]
    return rng.choice([*invalid_lines, *[line] * 20])


def _random_payload(rng):
    short_keys = [
        "id",
        "ref",
        "code",
        "sampling_point",
        "sample_time",
        "determinand",
        "result",
    ]
    short_keys += ["unit", "easting", "northing"]
    keys = rng.choice([schemas.EXPORT_COLUMN_MAPPING] * 4 + [short_keys])
    payload = json.dumps(
        {**dict(zip(keys, _random_csv_fields(rng))), "_producer_region": "AN"}
    )
    invalid_payloads = [
        None,
        " \n",
        "{}",
        "null",
        "17",
        "no json",
        f"[{payload}]",
        payload[:-1],
        payload + "x",
    ]
    return rng.choice([*invalid_payloads, *[payload] * 50])


def _random_enriched_payload(rng, received_at):
    """Generate a reading as JSON, with some fields in nonconforming formats."""
    reading = {
        name: value
        for name, value in _reading(rng).items()
        if name in schemas.READING.names
    }
    lateness = timedelta(
        hours=rng.choice([0, 0, 0.5, 24, 25, 100, 170, 200, 400, -1, -1.5, -9000])
    )
    reading["sample_time"] = rng.choice(
        [*[received_at - lateness] * 20, at(days=-21000)]
    ).isoformat()
    json_fields = {name: json.dumps(value) for name, value in reading.items()}
    json_fields = {
        name: "1e999" if text.endswith(("NaN", "Infinity")) else text
        for name, text in json_fields.items()
    }
    json_fields["raw_data"] = rng.choice(
        ['{"@id": 1.50}', '{"a": [[[[[[[[{"b": "]:,"}]]]]]]]]}', "null"]
    )
    pairs = list(json_fields.items())
    pairs += [
        (rng.choice([*json_fields, "ID", "other"]), rng.choice(EDGE_CASE_JSON_VALUES))
        for _ in range(rng.randrange(2))
    ]
    payload = (
        "{"
        + rng.choice([",", " ,\n"]).join(f'"{name}": {text}' for name, text in pairs)
        + "}"
    )
    invalid_payloads = [
        None,
        "",
        "{ }",
        "null",
        "[{}]",
        payload[:-1],
        payload + "}",
        payload[:-1] + ",}",
    ]
    return rng.choice([*invalid_payloads, '{"value": NaN}', *[payload] * 80])


def generate_edge_case_rows(seed=7):
    """Generate the rows of every input table, ordered by their first column."""
    rng = random.Random(seed)

    def make_message_metadata(index):
        return {
            "msg_no": index**3 - 5,
            "received_at": at(hours=3 * index + rng.randrange(9)),
        }

    def make_pending_write(index):
        partial_reading = {
            name: value for name, value in _reading(rng).items() if rng.random() < 0.8
        }
        writer = rng.choice(["rules", "forecast", "other", None])
        return {
            "write_no": 10 * index,
            "queued_at": _random_timestamp(rng) or at(),
            "writer": writer,
            **partial_reading,
        }

    writes = [make_pending_write(index) for index in range(200)]
    return {
        "export_lines": [
            {"line_no": 3 * n, "line": _random_csv_line(rng)} for n in range(200)
        ],
        "lab_rows": [
            dict(zip(schemas.LAB_ROW.names, [2 * n, *_random_csv_fields(rng)]))
            for n in range(250)
        ],
        "raw_messages": [
            {**make_message_metadata(n), "payload": _random_payload(rng)}
            for n in range(300)
        ],
        "enriched_messages": [
            {**make_message_metadata(n), **_reading(rng)} for n in range(600)
        ],
        "stored_readings": [
            {**_reading(rng), "id": f"m{n}", "inserted_at": _random_timestamp(rng)}
            for n in range(200, 800)
        ],
        "pending_writes": sorted(writes + writes[::9], key=lambda row: row["write_no"]),
        "determinand_limits": [
            dict(zip(schemas.LIMIT.names, limit)) for limit in LIMITS
        ],
        "enriched_payloads": [
            {
                **metadata,
                "payload": _random_enriched_payload(rng, metadata["received_at"]),
            }
            for metadata in map(make_message_metadata, range(280))
        ],
    }


def write_tables(folder, tables):
    """Write the input tables as Parquet in random row order, since file order is not significant."""
    for name, schema in TABLES.items():
        rows = list(tables.get(name, []))
        random.Random(0).shuffle(rows)
        write_rows(folder / f"{name}.parquet", rows, schema)
    return str(folder)
