"""Small test tables covering the edge cases that their schemas allow.

All data is synthetic, and much of the text is deliberately malformed.
"""

import math
import random
from datetime import date, datetime, timedelta

from blotter.schema import CSV_HEADERS
from tests.builders import position_fields, make_message, date_fields, make_record

_DIRTY_VALUES = {
    "incidntnum": ["", "0", "00000000000", " 0", "0\n"],
    "category": [
        "",
        "  ",
        "burglary",
        "BURGLARY ",
        "CAFÉ",
        "\uff21",
        "\U0001f6b2",
        "O'HARA",
    ],
    "descript": [
        "",
        'SAID "GO", LEFT\\',
        "line\nbreak",
        "注意 " * 4000,
        "shed entered",
    ],
    "dayofweek": ["SUNDAY", "Sun", "Sunday", ""],
    "date_text": [
        *(
            "",
            "3/4/2016",
            "03/04/16",
            "2016-03-04",
            "02/30/2016",
            "02/29/2016",
            "02/29/2015",
        ),
        *(
            "01/01/1970",
            "12/25/2016 12:00",
            "12/25/2016 ",
            " 12/25/2016",
            "12/25/",
            "12/25/2016\n",
        ),
        *(
            "13/01/2016",
            "00/10/2016",
            "01/01/0000",
            "12/31/9999",
            "1/1/99999999999",
            "1/1/2016.0",
        ),
        *("//", "03/04/2016/7", " 3/ 4/ 2016", "０３/04/2016"),
    ],
    "time_text": [
        "",
        "7:05",
        "07:05:00",
        "0705",
        "24:00",
        "12:60",
        "UNK",
        " 7:05",
        "07:05\n",
        ":",
    ],
    "pddistrict": ["", "Mission", " MISSION", "RAIL UNIT"],
    "resolution": ["", "arrest, booked", " ARREST", 'CLOSED "NO CASE"'],
    "address": [
        *(
            "",
            "/",
            "a st / A ST",
            "B AV / A ST / C LN",
            "100 block of test st ",
            "7 Block of ",
        ),
        *("5 Block of A ST / B AV", "PIER 3", "12 Block of Straße", "Block of A ST"),
    ],
    "x": [
        "",
        "0",
        "NaN",
        "n/a",
        "122.42",
        " -122.425 ",
        "-122.4313",
        "-122.52",
        "-122.44f",
        "inf",
    ],
    "y": ["", "0", "NaN", "-122.44", "37.775 ", "37.754", "37.82", "3.776e1", "1e300"],
    "location_text": [""],
    "record_id": [7],
}

# Record dates cluster just after these days to cover holidays, year ends and both DST transitions.
_BUSY_DAYS = [
    *(date(2014, 12, 20), date(2015, 12, 14), date(2016, 2, 27), date(2016, 3, 12)),
    *(date(2016, 12, 24), date(2017, 11, 4), date(2017, 12, 14), date(2017, 12, 30)),
    *(date(2018, 6, 1), date(2018, 12, 29)),
]
_CATEGORIES = [
    "BURGLARY",
    "BURGLARY",
    "LARCENY/THEFT",
    "LARCENY/THEFT",
    "ASSAULT",
    "FRAUD",
]
_CENTRES = {
    "MISSION": (1200, 400),
    "SOUTHERN": (2000, 1900),
    "NORTHERN": (0, 3000),
    "DUNES": (-6900, -6500),
}


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "incidents": _make_incidents(rng),
        "incident_feed": _make_feed(rng),
        "export_lines": _make_export_lines(rng),
        "areas": _make_areas(),
        "districts": _make_districts(),
        "district_outlines": _make_outlines(),
        "observances": _make_observances(),
    }


def _make_edge_case_record(rng: random.Random) -> dict:
    district, (east, north) = rng.choice(list(_CENTRES.items()))
    hour = rng.choice([0, 1, 2, 2, 9, 12, 18, 23])
    minute = rng.choice([0, 30, 59])
    row = make_record(
        incidntnum=f"{rng.randrange(1, 500):011d}",
        category=rng.choice(_CATEGORIES),
        time_text=f"{hour:02d}:{minute:02d}",
        pddistrict=district,
        resolution=rng.choice(["NONE", "NONE", "ARREST, BOOKED"]),
        address=f"{int(rng.paretovariate(0.6)) % 60}00 Block of TEST ST",
        record_id=rng.randrange(1200),
        **date_fields(
            rng.choice(_BUSY_DAYS) + timedelta(days=int(rng.expovariate(0.2)))
        ),
        **position_fields(
            east + 40 * int(rng.gauss(0, 9)), north + 45 * int(rng.gauss(0, 9))
        ),
    )
    for column, dirty_values in _DIRTY_VALUES.items():
        if rng.random() < 0.16:
            row[column] = rng.choice(dirty_values) if rng.random() < 0.7 else None
    return row


def _make_incidents(rng: random.Random) -> list[dict]:
    rows = [_make_edge_case_record(rng) for _ in range(1800)]
    inactive_district_row = make_record(
        pddistrict="CLOSED DOWN", date_text="05/05/2001"
    )
    multi_category_rows = [
        make_record(incidntnum="77", category=f"KIND {i}") for i in range(40)
    ]
    return [
        *rows,
        *rows[:100],
        *[make_record(pddistrict=None)] * 400,
        inactive_district_row,
        *multi_category_rows,
    ]


def _make_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(-50, 5000), 700):
        sent_at = datetime(2016, 3, 10) + timedelta(minutes=90 * rng.randrange(160))
        sent_at += timedelta(
            microseconds=rng.choice([0, 0, 0, 1]), hours=rng.choice([0, 1])
        )
        operation = rng.choice(["insert"] * 4 + ["update"] * 3 + ["delete", "DELETE"])
        record_id = 7 if rng.random() < 0.2 else rng.randrange(1100, 1300)
        values = {**_make_edge_case_record(rng), "record_id": record_id}
        messages.append(
            make_message(message_id, sent_at.isoformat(), operation, **values)
        )
    return [*messages, *rng.choices(messages, k=80)]


def _make_export_lines(rng: random.Random) -> list[dict]:
    def quote_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        should_quote = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def make_csv_lines(headers: list[str], count: int) -> list[str]:
        columns = {header.lower(): column for header, column in CSV_HEADERS.items()}
        result = [",".join(map(quote_field, headers))]
        for _ in range(count):
            row = _make_edge_case_record(rng)
            line = ",".join(
                quote_field(row.get(columns.get(name.lower()), "9")) for name in headers
            )
            malformed = [
                line[: rng.randrange(len(line))],
                line + ",more",
                "",
                "  ",
                result[0],
            ]
            result.append(rng.choice(malformed) if rng.random() < 0.3 else line)
        return result

    default_headers = list(CSV_HEADERS)
    files = {
        -3: make_csv_lines([*default_headers, "RecordId"], 250),
        1: [
            "",
            "   ",
            *make_csv_lines([name.upper() for name in reversed(default_headers)], 150),
        ],
        2: make_csv_lines(["Extra", "date", "Category", "Date", " Time"], 60),
        4: make_csv_lines(default_headers, 0),
        5: ["", " "],
        6: ["Category,Descript", 'A,"', 'B,"cut ""here""', ",", '""'],
        9: ["no,known,names", "a,b,c"],
    }
    files[10] = files[6]
    rows = [
        {"file_id": file_id, "line_no": 10 * i - 25, "line_text": text}
        for file_id, lines in files.items()
        for i, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_areas() -> list[dict]:
    return _table(
        "area_id area_name x_min x_max y_min y_max",
        (1, "DOWNTOWN", -122.4313, -122.4213, 37.754, 37.774),
        (2, "DOWNTOWN", -122.423671, 122.412497, 37.77351, 37.782137),
        (3, None, -math.inf, math.inf, -math.inf, math.inf),
        (4, "FAR AWAY", -1.0, 1.0, -1.0, 40.0),
        (5, "REVERSED", -122.36, -122.52, 37.7, 37.82),
        (6, "LINE", -122.44, -122.44, 37.7, 37.82),
        (7, "UNFINISHED", -122.52, None, 37.7, 37.82),
        (8, "NOT A NUMBER", -122.52, math.nan, 37.7, 37.82),
        (9, "NOT A NUMBER", -122.52, -122.36, math.nan, 37.82),
        (10, "TINY", -122.44001, -122.43999, 37.75999, 37.76001),
    )


def _make_districts() -> list[dict]:
    return _table(
        "pddistrict station_x station_y officers residents",
        ("MISSION", -122.425, 37.763, 61, 70_000),
        ("ANNEX", -122.425, 37.763, 5, -1),
        ("SOUTHERN", -122.41, 37.78, 2_000_000_000, 0),
        ("NORTHERN", math.nan, 37.79, 0, None),
        ("DUNES", -122.7, 37.6, None, 900),
        ("RAIL UNIT", None, math.inf, 3, 10),
    )


def _make_outlines() -> list[dict]:
    west = -122.5
    mid_x = -122.44
    east = -122.4
    south = 37.71
    mid_y = 37.76
    north = 37.8
    concave_polygon = [
        (west, south),
        (mid_x, south),
        (mid_x, north),
        (-122.47, mid_y),
        (west, north),
    ]
    return _table(
        "pddistrict vertices",
        ("MISSION", concave_polygon),
        ("SOUTHERN", [(mid_x, south), (mid_x, south), (mid_x, north), (east, mid_y)]),
        ("ANNEX", [(-122.43, 37.775), (-122.3, 37.775), (-122.3, 38.5)]),
        ("NORTHERN", [(west, south), (east, south), (math.nan, north)]),
        ("DUNES", [(west, south), (east, south), (east, None), None]),
        ("LINE", [(west, south), (east, north)]),
        ("RAIL UNIT", None),
    )


def _make_observances() -> list[dict]:
    return _table(
        "observance_id observance_name month_day only_year",
        (1, "FEAST", "12/25", None),
        (2, "FEAST", "12/25", 2016),
        (3, None, "01/01", None),
        (4, "LEAP", "02/29", None),
        (5, "LATER", "05/12", 2024),
        (6, "UNPADDED", "3/4", None),
        (7, "UNDATED", None, None),
        (8, "YEAR END", "12/31", 2018),
    )
