"""Generate small input tables in which every column is sampled from edge-case values.

All values are synthetic, including the malformed JSON and garbled strings.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {
    "corpus_words": {"word", "word_count", "corpus", "corpus_date"},
    "bike_trips": {"trip_id", "loaded_at"},
    "trip_reloads": {"trip_id", "loaded_at"},
    "all_types": {"int_req", "map_field"},
    "persons": {"person_id"},
    "json_files": {"arrived_at", "body"},
    "lineitem": {"l_orderkey"},
    "county_cases": set(),
    "county_revisions": set(),
}
#: Tables whose first column is a unique key.
KEYED_TABLES = (
    "bike_stations",
    "questions",
    "stories",
    "images",
    "json_files",
    "customer",
    "orders",
    "nation",
    "embeddings",
)

EXTREME_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "null",
        "007",
        "a,b",
        '"',
        'say "x"',
        "back\\",
        '\\"',
        "#hash",
    ),
    *(
        "line\nbreak",
        "cr\r\nlf",
        "\r",
        "nul\0",
        "\ufeffbom",
        "\u00e9",
        "e\u0301",
        "😀al",
        "\uffff",
    ),
    *(
        "spark",
        "spark",
        "Spark",
        "The",
        "o'clock",
        "50%_off",
        "Ashcraft",
        "Tymczak",
        "Pfister",
    ),
]
EXTREME_TIMESTAMPS = [
    *(
        "0001-01-10 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59.999999",
        "1996-01-01",
    ),
    *(
        "1997-12-31 23:59:59.999999",
        "2000-01-01",
        "2023-01-09 10:00:00",
        "2023-03-12 02:30:00",
    ),
    *("2023-12-31 23:59:59.999999", "2024-01-01", "2024-01-03", "2024-01-05 18:00:00"),
    *(
        "2024-01-05 18:00:00.000001",
        "2024-01-05 18:59:59",
        "2024-01-08",
        "9999-11-01 23:00:00",
    ),
]
EXTREME_DATES = [
    *(
        "0001-01-10",
        "1582-10-10",
        "1969-12-31",
        "2021-02-08",
        "2021-02-09",
        "2021-02-15",
    ),
    *("2024-01-05", "2024-02-29", "9999-11-01"),
]
EXTREME_INTEGERS = [
    -(2**63),
    2**63 - 1,
    -(2**31) - 1,
    2**31,
    -129,
    -1,
    0,
    1,
    127,
    128,
    2**53 + 1,
]
EXTREME_DOUBLES = [
    -0.0,
    0.5,
    -2.5,
    0.49999999999999994,
    5e-324,
    1e300,
    -1e308,
    2.0**52 + 1,
    711.0,
]
SPECIAL_DOUBLES = [math.nan, math.inf, -math.inf]

VALUES_BY_COLUMN = {
    "int_null": EXTREME_INTEGERS,
    "i": EXTREME_INTEGERS,
    "original_size": EXTREME_INTEGERS,
    "view_count": EXTREME_INTEGERS,
    "billing_run": [*EXTREME_INTEGERS, 10, 11, 99, 100],
    "tm": [-1, 0, 1, 86_399_999_999, 86_400_000_000, 2**63 - 1],
    "flt": EXTREME_DOUBLES + SPECIAL_DOUBLES,
    "corpus": [
        "gatheredverse",
        "gatheredverse",
        "kingdom",
        "Viking",
        "",
        "😀",
        "\uffff",
    ],
    "state_name": ["", "A", "a"],
    "county": ["", "Unknown", "😀", "\uffff"],
    "key": ["", "b", "B", "😀", "\uffff"],
    "subscriber_type": ["Customer", "Customer ", ""],
    "l_returnflag": ["A", "N", "a"],
    "o_orderstatus": ["O", "P", "F"],
    "license": ["https://licenses.example/by/2.0/"],
    "original_url": [
        "http://a.example/x",
        "https://",
        "HTTP://a.example",
        "https://a\nb/c",
        "",
    ],
    "station_geom": ["POINT(0 0)", "POINT(180 0)", "POINT(-122.4 37.8)", "POINT EMPTY"],
    "tags": ["", "|", "a|a|A", " a||b", "😀|\uffff"],
    "wake_up_time": [
        "7:5:3",
        "23:59:59.999999",
        "24:00:00",
        "1:2:3.",
        "1:2:3.1234567",
        "1:2:3\n",
    ],
    "member_since": [
        *("0001-1-1", "1582-10-10 1:2:3.4", "2023-03-12T02:30:00"),
        *("2023-02-29", "0000-1-1", "2023-01-01T", "2023-01-01 10:00:00Z"),
    ],
    "raw_value": [
        *(
            "",
            "  ",
            " +007 ",
            "-0",
            "1.",
            ".5",
            "1e3",
            "NaN",
            "\t1",
            "1\n",
            "٣",
            "TRUE",
            "yes",
        ),
        *(
            "9223372036854775807",
            "-9223372036854775809",
            "9999999999999999.995",
            "-0.005",
        ),
        *("1582-10-10", "2023-02-29", "2023-03-12 02:30:00", "2023-01-01 24:00:00"),
        "0." + "4" * 60,
    ],
    "json_f": [
        '{"key": "\\u00e9", "value": -9223372036854775808, "geo": {"zone": ""}, "tags": []}',
        '{"key": 1, "value": 9223372036854775808, "geo": [{"zone": "x"}], "tags": "[1]"}',
        '{"KEY": "x", "value": 1.0, "geo": {"zone": null}, "tags": [null, [1, 2]]}',
        '{"key": "null", "value": 1e2, "geo": "{}", "tags": {}}',
        *('{"key": "cut', '{"key": "x"} trailing', '[{"key": "x"}]', "null", ""),
    ],
    "service_reply": [
        '{"label_annotations": [{"description": "Bird", "score": 1}, {"score": 1}, null]}',
        '{"label_annotations": [{"description": "bird", "score": 0.91}]}',
        '{"label_annotations": [{"description": "Bird", "score": 0.9}]}',
        *('{"label_annotations": "Bird"}', '{"label_annotations": [{"desc', "[]", ""),
    ],
    "body": [
        '[{"col1": 1, "col2": "a\\u001eb"}, {"col1": "2", "col2": 3}, {"COL1": 4}]',
        '{"col1": 2147483648, "col2": true}',
        '{"col1": 1}\n{"col1": 2}',
        *('[{"col1": 1}, 2]', '[{"col1": 1},', '{"col2": "a\x1eb"}'),
        *("[[]]", "[]", "null", " \n", ""),
    ],
}


def write_tables(template_dir: Path, output_dir: Path, row_count: int) -> str:
    """Write tables of about ``row_count`` rows, using the table schemas in ``template_dir``."""
    for table in sorted({*NON_NULLABLE_COLUMNS, *KEYED_TABLES}):
        schema, rng = pq.read_schema(template_dir / f"{table}.parquet"), random.Random(
            table
        )
        required_columns = NON_NULLABLE_COLUMNS.get(table, set())
        rows = [
            _generate_record(rng, schema, required_columns) for _ in range(row_count)
        ]
        if table in KEYED_TABLES:
            key_field = schema.field(0)
            cast_key = str if pa.types.is_string(key_field.type) else int
            rows = [
                row | {key_field.name: cast_key(index)}
                for index, row in enumerate(rows)
            ]
        else:
            if "loaded_at" in schema.names:
                rows = list(
                    {(row["trip_id"], row["loaded_at"]): row for row in rows}.values()
                )
            rows += rows[:10]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def _generate_record(rng: random.Random, fields, required_columns=()) -> dict:
    return {
        f.name: _generate_value(
            rng, f.name, f.type, nullable=f.name not in required_columns
        )
        for f in fields
    }


def _generate_value(
    rng: random.Random, name: str, data_type: pa.DataType, nullable: bool = True
):
    if nullable and rng.random() < 0.12:
        return None
    if pa.types.is_struct(data_type):
        return _generate_record(rng, data_type)
    if pa.types.is_list(data_type):
        return [
            _generate_value(rng, name, data_type.value_type)
            for _ in range(rng.randrange(4))
        ]
    return rng.choice(
        VALUES_BY_COLUMN.get(name) or _get_values_for_type(name, data_type)
    )


def _get_values_for_type(name: str, data_type: pa.DataType) -> list:
    if pa.types.is_timestamp(data_type):
        return list(map(datetime.fromisoformat, EXTREME_TIMESTAMPS))
    if pa.types.is_date(data_type):
        return list(map(date.fromisoformat, EXTREME_DATES))
    if pa.types.is_decimal(data_type):
        unscaled_values = ("9" * data_type.precision, "1", "0", "5", "55555")
        return [
            Decimal(f"{sign}{digits}E-{data_type.scale}")
            for sign in "+-"
            for digits in unscaled_values
        ]
    if pa.types.is_floating(data_type):
        return [0.0, -1.5, 0.25, 0.25, 0.5, 8.0, 100.0, 1000.0, *SPECIAL_DOUBLES]
    if pa.types.is_integer(data_type):
        is_key = name.endswith(("key", "_id", "_number"))
        return (
            [*range(-1, 12), 999] if is_key else [-1, 0, 1, 1, 4, 9, 11, 250, 2**31 - 1]
        )
    if pa.types.is_boolean(data_type):
        return [True, False]
    return [b"", b"\0\xff"] if pa.types.is_binary(data_type) else EXTREME_STRINGS
