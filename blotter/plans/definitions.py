"""DuckDB SQL fragments shared by the jobs' reference queries."""


def parse_date_sql(expr: str) -> str:
    """Return SQL that strictly parses an MM/dd/yyyy date, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')"
        f" AND {expr} NOT LIKE '%0000' THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"
    )


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a finite decimal number as a double, yielding null otherwise."""
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) AND NOT contains({expr}, '_') THEN {value} END"


def typed_records_sql(table: str) -> str:
    """Return a subquery that adds the parsed date, time and coordinates, and an in-city flag."""
    return f"""(
    SELECT *, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
        hour(clock)::INTEGER AS hour,
        coalesce(lon > -122.52 AND lon < -122.36 AND lat > 37.70 AND lat < 37.82, false) AS placed,
        TRY_CAST(floor(lon * 500) AS INTEGER) AS cell_x,
        TRY_CAST(floor(lat * 500) AS INTEGER) AS cell_y
    FROM (
        SELECT *, {parse_date_sql("date_text")} AS day,
            CASE WHEN regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN TRY_CAST(time_text AS TIME) END AS clock,
            {parse_number_sql("x")} AS lon, {parse_number_sql("y")} AS lat
        FROM {table}
    )
)"""


def metres(x_degrees: str, y_degrees: str) -> str:
    """Return SQL that converts a displacement in degrees to a distance in metres."""
    return f"sqrt((({x_degrees}) * 88000) ** 2 + (({y_degrees}) * 111000) ** 2)"


RECORDS = typed_records_sql("incidents")
NEW_REPORTS = typed_records_sql(
    "(SELECT DISTINCT * FROM incident_feed WHERE change_kind = 'insert')"
)

TEXT_COLUMN_LIST = (
    "incidntnum, category, descript, dayofweek, date_text, time_text, pddistrict, resolution,"
    " address, x, y, location_text"
)

LATEST_MESSAGES = """(
    SELECT * FROM incident_feed
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

MONTHS = """(
    SELECT (2015 + n // 12)::INTEGER AS year, (n % 12 + 1)::INTEGER AS month FROM range(48) r(n)
)"""
YEARS = "(SELECT n::INTEGER AS year FROM range(2015, 2019) r(n))"
HOURS = "(SELECT n::INTEGER AS hour FROM range(24) r(n))"
WEEKDAY_LIST = (
    "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"
)

MONTH_LABEL = (
    "string_split(date_text, '/')[1] || '/' || string_split(date_text, '/')[3]"
)
HOUR_LABEL = "string_split(time_text, ':')[1]"
SPLIT_MONTH, SPLIT_YEAR = (
    f"TRY_CAST(regexp_extract(string_split(date_text, '/')[{field}], '^ *([+-]?[0-9]+) *$', 1)"
    " AS INTEGER)"
    for field in (1, 3)
)

IN_BOX_A = "lon > -122.4313 AND lon < -122.4213 AND lat > 37.7540 AND lat < 37.7740"
IN_BOX_B = (
    "lon > -122.423671 AND lon < -122.412497 AND lat > 37.773510 AND lat < 37.782137"
)
IN_BOX_B_WIDE = (
    "lon > -122.423671 AND lon < 122.412497 AND lat > 37.773510 AND lat < 37.782137"
)
IN_AREA = (
    "x_min < lon AND lon < x_max AND y_min < lat AND lat < y_max"
    " AND NOT isnan(x_max) AND NOT isnan(y_max)"
)

# Splits the CSV line in line_text into fields and unquotes them.
CSV_FIELDS = """list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda field: if(
        field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field
    )
)"""

# Connected components: given nodes(id) and symmetric links(a, b), labels(id, root) maps each node
# to the lowest id in its component.
COMPONENT_LABELS_CTE = """
reach(id, root) AS (
    SELECT id, id FROM nodes WHERE id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, root FROM reach JOIN links ON a = id WHERE root < b
),
labels AS (SELECT id, min(root) AS root FROM reach GROUP BY id)"""
