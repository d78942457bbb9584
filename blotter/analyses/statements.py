"""Spark SQL templates for the area, month and hour analyses over the typed view.

Run one with ``run_sql(records, statement, bindings(years=[2016]))``.
"""

from collections.abc import Iterable
from typing import Any

from blotter.analyses import questions
from blotter.functions.geo import DOWNTOWN_A, Box

WEEKDAY_AREA_BY_DATE = """
SELECT incidentdate, dayofweek, count(*) AS count
FROM typed_incident_records
WHERE dayofweek = :weekday AND lon > :x_min AND lon < :x_max AND lat > :y_min AND lat < :y_max
GROUP BY incidentdate, dayofweek
ORDER BY incidentdate
"""

MONTHLY_COUNTS = """
SELECT year, month, count(*) AS count
FROM typed_incident_records
WHERE array_contains(:years, year)
GROUP BY year, month
ORDER BY year, month
"""

DATE_HOURLY_COUNTS = """
SELECT hour, date_text AS date, count(*) AS count
FROM typed_incident_records
WHERE array_contains(:dates, date_text)
GROUP BY hour, date_text
ORDER BY date, hour
"""

AREA_MONTH_HOURS = """
SELECT year, month, hour, count(*) AS count, min(incidentdate) AS first_date,
    avg(lon) AS mean_lon, avg(lat) AS mean_lat
FROM typed_incident_records
WHERE category = :category AND array_contains(:districts, pddistrict)
    AND lon > :x_min AND lon < :x_max AND lat > :y_min AND lat < :y_max
    AND array_contains(:years, year)
GROUP BY year, month, hour
"""


def bindings(
    years: Iterable[int] = questions.YEARS,
    dates: Iterable[str] = questions.VISIT_DATES,
    box: Box = DOWNTOWN_A,
    category: str = questions.THEFT,
    districts: Iterable[str] = questions.CENTRAL_DISTRICTS,
    weekday: str = "Sunday",
) -> dict[str, Any]:
    """Build the named SQL parameters. Lists bind as arrays, and ``box`` as its four bounds."""
    array_params = {
        "years": list(years),
        "dates": list(dates),
        "districts": list(districts),
    }
    return {**array_params, **vars(box), "category": category, "weekday": weekday}
