"""District comparisons: record volume, category mix, and hourly patterns for staffing and visits."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    min_by,
    sort_array,
    struct,
    year,
)

from blotter.analyses.questions import VISIT_DATES
from blotter.functions.temporal import parse_date
from blotter.functions.text import is_arrest
from blotter.operators.ranking import weighted_mode, get_top_k_per_group
from blotter.operators.series import apportion, fill_gaps
from blotter.operators.tally import largest_first
from blotter.operators.typed import count_by_day, filter_valid_time
from blotter.schema import WEEKDAYS


def weekday_hour_matrix(records: DataFrame) -> DataFrame:
    """Count records per district and hour, pivoted on ``dayofweek``, for shift planning."""
    weekday_counts = [
        expr(f"count_if(dayofweek = '{day}') AS {day.lower()}") for day in WEEKDAYS
    ]
    valid_weekday_records = records.filter(col("dayofweek").isin(*WEEKDAYS))
    return (
        filter_valid_time(valid_weekday_records)
        .groupBy("pddistrict", "hour")
        .agg(*weekday_counts)
    )


def district_category_year_cube(records: DataFrame) -> DataFrame:
    """Cube record counts and exact distinct incident numbers by district, category and year.

    ``level`` is a grouping ID that distinguishes subtotals from null keys. It is a bitmask of the
    rolled-up dimensions: 4 for district, 2 for category and 1 for year.

    A plain distinct count would shuffle every incident number eight times. Here each is shuffled
    once to collect its set of key combinations, whose size is bounded by the finest level of the
    cube. Incidents with the same set are then rolled up together.
    """
    keys = ["pddistrict", "category", "year"]
    records_with_year = records.withColumn("year", year(parse_date("date_text")))
    record_counts = records_with_year.groupBy(
        array(struct(*keys)).alias("cells")
    ).count()
    incident_counts = (
        records_with_year.filter("incidntnum IS NOT NULL")
        .groupBy("incidntnum")
        .agg(sort_array(collect_set(struct(*keys))).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("incident_numbers"))
    )
    masked_keys = ", ".join(
        f"if(level & {bit} = 0, cell.{key}, NULL) AS {key}"
        for key, bit in zip(keys, (4, 2, 1))
    )
    return (
        record_counts.unionByName(incident_counts, allowMissingColumns=True)
        .fillna(0)
        .withColumn("level", expr("explode(sequence(0, 7))"))
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({masked_keys}))))",
        )
        .groupBy("level", *keys)
        .agg(
            F.sum("count").alias("count"),
            F.sum("incident_numbers").alias("incident_numbers"),
        )
    )


def quietest_and_busiest_hours(
    records: DataFrame, dates: Iterable[str] = VISIT_DATES, window_hours: int = 3
) -> DataFrame:
    """Find each district's quietest and busiest window of hours, aggregated over the given dates.

    A window may wrap around midnight. Ties are broken by the earliest start hour.
    """
    filtered_records = records.filter(
        col("date_text").isin(list(dates)) & isnotnull("pddistrict")
    )
    window_counts = (
        filter_valid_time(filtered_records)
        .withColumn("back", expr(f"explode(sequence(0, {window_hours - 1}))"))
        .groupBy("pddistrict", expr("pmod(hour - back, 24)").alias("start"))
        .count()
    )
    return (
        fill_gaps(window_counts, ["pddistrict"], "start", 0, 23)
        .groupBy("pddistrict")
        .agg(
            expr(f"sum(count) div {window_hours}").alias("count"),
            min_by("start", struct("count", "start")).alias("quiet_start"),
            F.min("count").alias("quiet_count"),
            weighted_mode("start").alias("busy_start"),
            F.max("count").alias("busy_count"),
        )
    )


def patrol_allocation(records: DataFrame, districts: DataFrame) -> DataFrame:
    """Allocate each district's officers across the 24 hours in proportion to its record counts.

    ``assigned`` sums exactly to the district's officer count. ``top_category`` is the most frequent
    category in that hour. Districts with no officers or no records with a valid time are excluded.
    """
    hourly_counts = (
        filter_valid_time(records)
        .groupBy("pddistrict", "hour", "category")
        .count()
        .groupBy("pddistrict", "hour")
        .agg(
            F.sum("count").alias("count"),
            weighted_mode("category").alias("top_category"),
        )
    )
    staffed_districts = districts.filter("officers > 0").select(
        "pddistrict", "officers"
    )
    district_hours = fill_gaps(hourly_counts, ["pddistrict"], "hour", 0, 23).join(
        staffed_districts, "pddistrict"
    )
    return apportion(
        district_hours, ["pddistrict"], "officers", "hour", "assigned"
    ).select("pddistrict", "hour", "count", "assigned", "top_category")


def top_categories(records: DataFrame, k: int = 5) -> DataFrame:
    """Return each district's ``k`` most frequent categories and their ``share`` of its records.

    ``quotient`` is the location quotient: ``share`` divided by the category's citywide share, so 1
    means the district matches the city as a whole.
    """
    keys = ["pddistrict", "category"]
    counts = records.dropna(subset=keys).groupBy(*keys).count()
    city_total = counts.agg(F.sum("count")).scalar()
    city_share = F.sum("count").over(Window.partitionBy("category")) / city_total
    share = col("count") / F.sum("count").over(Window.partitionBy("pddistrict"))
    shares = counts.withColumn("city_share", city_share).withColumn("share", share)
    return get_top_k_per_group(
        shares, ["pddistrict"], largest_first("category"), k
    ).selectExpr(
        "pddistrict",
        "rank",
        "category",
        "count",
        "share",
        "share / city_share AS quotient",
    )


def yearly_rates(
    records: DataFrame,
    districts: DataFrame,
    first_year: int = 2015,
    last_year: int = 2018,
) -> DataFrame:
    """Compute yearly records per 1,000 residents, records per officer, and the arrest rate.

    Every district in ``districts`` gets a row for every year. A ratio is null unless its
    denominator is positive.
    """
    counts = (
        count_by_day(
            records,
            ["pddistrict", is_arrest().alias("arrested")],
            first_year,
            last_year,
        )
        .groupBy("pddistrict", year("day").alias("year"))
        .agg(
            F.sum("count").alias("count"),
            expr("sum(if(arrested, count, 0)) AS arrests"),
        )
    )
    return (
        districts.withColumn(
            "year", expr(f"explode(sequence({first_year}, {last_year}))")
        )
        .join(counts, ["pddistrict", "year"], "left")
        .fillna(0, "count")
        .selectExpr(
            "pddistrict",
            "year",
            "count",
            "CASE WHEN residents > 0 THEN 1000 * count / residents END AS per_1000_residents",
            "CASE WHEN officers > 0 THEN count / officers END AS per_officer",
            "try_divide(arrests, count) AS arrest_share",
        )
    )
