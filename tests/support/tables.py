"""Small input tables for tests. All rows are synthetic, and many are intentionally malformed."""

import json
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wordfall.sources.schemas import (
    RECORD_SCHEMA,
    RECORD_FIELDS,
    TABLE_SCHEMAS,
    to_struct_type,
)
from wordfall.sources.tables import create_literal_df


def table(spark, rows, schema, partitions=3):
    """Create a multi-partition DataFrame. `schema` is a DDL string or an input table name."""
    return create_literal_df(
        spark, rows, TABLE_SCHEMAS.get(schema, schema)
    ).repartition(partitions)


def make_lines_df(spark, texts):
    return table(spark, [(text,) for text in texts], "line string")


def sites(spark, positions):
    return table(spark, positions, "lat double, lon double")


def make_records_df(spark, rows):
    return table(spark, rows, RECORD_SCHEMA)


def make_point(*coordinates, kind="Point"):
    return {"coordinates": list(coordinates), "type": kind}


def make_record(
    id,
    lat=None,
    lon=None,
    geo=None,
    *,
    name="n",
    cls="L5",
    mass="1",
    fall="Found",
    year=None,
):
    return (id, name, cls, mass, fall, year, lat, lon, geo)


def make_timestamp(month, day=1, hour=0):
    return datetime(2024, month, day, hour)


def write_tables(folder, rows_by_table):
    """Write every input table to `folder`. Tables missing from `rows_by_table` are empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def write_table(path, name, rows):
    schema = to_struct_type(TABLE_SCHEMAS[name])
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)


EDGE_CASE_TEXTS = [
    "Listen, silent! ENLIST.",
    "  the\tthe  ",
    "",
    None,
    "?!",
    "a,b e.g. don't x:y",
    "end . Start",
    "Straße STRASSE",
    "one\r\ntwo three\rfour\n\nfive six\n",
    "tab\x0bfeed\x0cno\N{NO-BREAK SPACE}break",
    "\N{GRINNING FACE}a a\N{GRINNING FACE} \N{FULLWIDTH LATIN SMALL LETTER Z}",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT}",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked start",
    "z" * 5000,
    " ".join(["la"] * 30),
    *["p q"] * 11,
    *["r s"] * 10,
]

EDGE_CASE_RECORDS = [
    make_record(
        "1",
        "0",
        "0",
        make_point(0, 0),
        name="origin",
        mass="10",
        fall="Fell",
        year="1900",
    ),
    make_record(
        "10",
        "0",
        "1",
        make_point(1, 0.25),
        mass=" 21.5 ",
        year="1950-01-01T00:00:00.000",
    ),
    make_record(
        "9", "-0.0", "0.000", make_point(0.1, 0), mass="1.2E+03", year="ca. 1960"
    ),
    make_record("4", mass="12,5", year=""),
    make_record(
        "5", geo={"coordinates": None, "type": "Point"}, mass=None, fall=None, cls=None
    ),
    make_record(
        "6", "1.1", "5", make_point(5, 1.0), mass="-1", fall="fell", year="0987"
    ),
    make_record("7", "10", "179.9999", make_point(179.9), mass="7 g", fall="Found "),
    make_record("8", "10", "-179.9999", make_point(None, None), mass="NaN", fall=""),
    make_record(
        "11",
        "89.9999",
        "0",
        make_point(0, 89.9999, 12.0, kind=None),
        cls=None,
        mass="0",
    ),
    make_record(
        "12", "89.9999", "180", make_point(-180, 89.9999), cls=None, mass="1e999"
    ),
    make_record("13", "90", "20", make_point(90, 20), name="pole", cls="H4", mass=".5"),
    make_record(
        "14", "90", "-20", make_point(20, 90), name="pole", cls="H4", mass="5."
    ),
    make_record(
        "15", "-30.5", "+40", make_point(40, 30.5), name="Pole", cls="CM2", mass=""
    ),
    make_record("16", "244.1", "400", make_point(math.nan, math.inf), name=None),
    make_record("17", "12,5", "Infinity", make_point(3, 4)),
    make_record("18", "7°", None, make_point()),
    make_record("19", "0.3", "0.3", make_point(0.2, 0.2), mass="1200"),
    make_record("20", "3", "4", make_point(0, 0), mass="7d"),
    *[
        make_record(
            "21", "50.809", "8.766", make_point(8.766, 50.809), name="twin", fall="Fell"
        )
    ]
    * 3,
    make_record("21", "50.8090", " 8.766 ", None, name="twin", mass="2"),
    make_record("22", "50.81", "8.77", make_point(8.77, 50.81), name="twin"),
    make_record(
        None,
        "-50.809",
        "-171.234",
        make_point(-171.234, -50.809),
        name="twin",
        mass="9999",
    ),
    (None,) * 9,
]


def _to_json(rows):
    return json.dumps(
        [dict(zip(RECORD_FIELDS, row, strict=True)) for row in rows], indent=1
    )


_EDGE_CASE_FILES = [
    _to_json(EDGE_CASE_RECORDS[:13]),
    _to_json(EDGE_CASE_RECORDS[14:]),
    _to_json(EDGE_CASE_RECORDS[:13])[:-40],
    '[{"id": 7, "mass": 2.5, "extra": {"team": "a", "depth": 3}, "tags": ["x"], "ok": true}, {}]',
    "[]",
    "",
    None,
    "<html>Bad gateway</html>",
    '{"id": "1"}',
    '[{"id": "1"}, 2]',
]

_EDGE_CASE_CHANGES = [
    (
        1,
        "upsert",
        make_timestamp(1, 5),
        make_timestamp(1, 5),
        *make_record("21", "1", "1", make_point(2, 2), mass="3"),
    ),
    (2, "delete", make_timestamp(2, 5), make_timestamp(2, 5), "10", *[None] * 8),
    (
        3,
        "upsert",
        make_timestamp(1, 9),
        make_timestamp(3, 1),
        *make_record("10", fall="Fell"),
    ),
    (
        4,
        "upsert",
        make_timestamp(3, 2),
        make_timestamp(3, 2),
        *make_record("99", geo=make_point(1, 1), fall=None, mass="x"),
    ),
    (
        5,
        "upsert",
        make_timestamp(3, 2),
        make_timestamp(3, 2),
        *make_record("99", geo=make_point(1), fall=None, mass="8"),
    ),
    (6, "upsert", make_timestamp(3, 3), make_timestamp(3, 3), *make_record(None)),
    (7, "delete", make_timestamp(1, 1), make_timestamp(1, 1), "6", *[None] * 8),
    (8, "DELETE", make_timestamp(3, 9), make_timestamp(3, 31, 23), "6", *[None] * 8),
    (9, "delete", make_timestamp(3, 9), make_timestamp(3, 9), "404", *[None] * 8),
]

_EDGE_CASE_POSITIONS = [
    (8.766, 50.809),
    (8.766, 50.809),
    (0.0, 0.0),
    (200.0, 10.0),
    (180.0, 10.0),
    (-171.234, -50.809),
    (0.0, 90.0),
    (8.7661, 50.8091),
]

_EDGE_CASE_GENRES = [None, "news", "News"]

EDGE_CASE_TABLES = {
    "corpus_lines": [
        (
            i,
            i // 3,
            i % 3 + 1,
            _EDGE_CASE_GENRES[i // 2 % 3],
            None if i % 2 else make_timestamp(1, 2, 23),
            text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    + [
        (900, 90, 1, "wordless", make_timestamp(2), None),
        (901, 90, 2, "wordless", make_timestamp(2), "..."),
    ],
    "text_uploads": [
        (i, "same.txt", make_timestamp(i % 3 + 1), text)
        for i, text in [
            *enumerate([*EDGE_CASE_TEXTS, "new words", "\n"]),
            (0, EDGE_CASE_TEXTS[0]),
            (30, "r s"),
        ]
    ],
    "meteorites": EDGE_CASE_RECORDS,
    "meteorite_files": [
        (i, "f.json", make_timestamp(i % 2 + 1), text)
        for i, text in enumerate(_EDGE_CASE_FILES)
    ],
    "meteorite_updates": [
        *_EDGE_CASE_CHANGES,
        _EDGE_CASE_CHANGES[0],
        _EDGE_CASE_CHANGES[4],
    ],
    "extra_locations": [
        (i, ["Point", None, "point"][i % 3], lon, lat, make_timestamp(1))
        for i, (lon, lat) in enumerate(_EDGE_CASE_POSITIONS)
    ],
    "stations": [
        (i * 7, [None, "base"][i % 2], lon, lat)
        for i, (lon, lat) in enumerate([*_EDGE_CASE_POSITIONS, (math.nan, 1.0)])
    ],
}
