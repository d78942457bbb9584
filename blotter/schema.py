"""Column names and schemas of the input tables."""

# Maps each header name in the published CSV exports to its column name.
CSV_HEADERS = {
    "IncidntNum": "incidntnum",
    "Category": "category",
    "Descript": "descript",
    "DayOfWeek": "dayofweek",
    "Date": "date_text",
    "Time": "time_text",
    "PdDistrict": "pddistrict",
    "Resolution": "resolution",
    "Address": "address",
    "X": "x",
    "Y": "y",
    "Location": "location_text",
}

TEXT_COLUMNS = tuple(CSV_HEADERS.values())
RECORD_COLUMNS = (*TEXT_COLUMNS, "record_id")

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TEXT_FIELDS_DDL = ", ".join(f"{name} string" for name in TEXT_COLUMNS)

TABLE_SCHEMAS = {
    "incidents": f"{_TEXT_FIELDS_DDL}, record_id bigint",
    "incident_feed": (
        "message_id bigint, sent_at timestamp_ntz, change_kind string, record_id bigint, "
        + _TEXT_FIELDS_DDL
    ),
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "areas": (
        "area_id bigint, area_name string, x_min double, x_max double, y_min double, y_max double"
    ),
    "districts": (
        "pddistrict string, station_x double, station_y double, officers int, residents int"
    ),
    "district_outlines": "pddistrict string, vertices array<struct<x: double, y: double>>",
    "observances": "observance_id bigint, observance_name string, month_day string, only_year int",
}
