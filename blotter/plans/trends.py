"""Time series analysis jobs for incident counts."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import resolution, trends
from blotter.plans import definitions as sql
from blotter.sources.tables import read_incidents, read_table


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly count, share of the month and year-over-year change."""
    return trends.year_over_year(read_incidents(spark, data_dir))


MONTHLY_YEAR_OVER_YEAR_SQL = f"""
WITH used AS (SELECT category, year, month FROM {sql.RECORDS} WHERE year BETWEEN 2014 AND 2018),
counts AS (
    SELECT category, m.year, m.month,
        count(*) FILTER (u.year = m.year AND u.month = m.month) AS count,
        count(*) FILTER (u.year = m.year - 1 AND u.month = m.month) AS prior_count
    FROM used u, {sql.MONTHS} m GROUP BY ALL
)
SELECT *, (count - prior_count) / nullif(prior_count, 0) AS change,
    count / nullif(sum(count) OVER (PARTITION BY year, month), 0) AS share
FROM counts
"""


def category_shift_since_2015(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily rates to show which categories drove the 2015 rise and the 2018 fall."""
    return trends.category_shift(read_incidents(spark, data_dir))


CATEGORY_SHIFT_SINCE_2015_SQL = f"""
SELECT category, count(*) FILTER (year <= 2014) / 730 AS rate_before,
    count(*) FILTER (year BETWEEN 2015 AND 2017) / 1096 AS rate_peak,
    count(*) FILTER (year = 2018) / 365 AS rate_after,
    rate_peak / nullif(rate_before, 0) AS rise, rate_after / nullif(rate_peak, 0) AS fall
FROM {sql.RECORDS} WHERE year BETWEEN 2013 AND 2018 GROUP BY category
"""


def category_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the monthly counts of each district and category."""
    return trends.linear_trends(read_incidents(spark, data_dir))


CATEGORY_TREND_FIT_SQL = f"""
WITH series AS (
    SELECT pddistrict, category, step, count(*) FILTER ((year - 2015) * 12 + month - 1 = step) AS n
    FROM {sql.RECORDS}, range(48) r(step) WHERE year BETWEEN 2015 AND 2018 GROUP BY ALL
)
SELECT pddistrict, category, sum(n)::BIGINT AS count, covar_pop(n, step) / var_pop(step) AS slope,
    avg(n) - slope * 23.5 AS intercept, if(min(n) < max(n), corr(n, step) ** 2, NULL) AS r_squared
FROM series GROUP BY pddistrict, category
"""


def category_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest upward and downward level shift in each category."""
    return trends.level_shifts(read_incidents(spark, data_dir))


def _observed_series_sql(coverage_predicate: str) -> str:
    return f"""
used AS (SELECT *, year * 12 + month - 1 AS period FROM {sql.RECORDS} WHERE day IS NOT NULL),
coverage AS (SELECT period, year, month, count(DISTINCT day) AS days FROM used GROUP BY ALL),
observed AS (SELECT * FROM coverage WHERE {coverage_predicate}),
series AS (
    SELECT category, m.period, m.year, m.month, count(*) FILTER (u.period = m.period) AS count
    FROM (SELECT * FROM used SEMI JOIN observed USING (period)) u, observed m GROUP BY ALL
)"""


CATEGORY_LEVEL_SHIFTS_SQL = f"""
WITH {_observed_series_sql("2 * days >= (SELECT max(days) FROM coverage)")},
spans AS (
    SELECT a.category, s.year, s.month, sum(b.count)::BIGINT AS year_before,
        sum(a.count)::BIGINT AS year_after, count(*) AS months
    FROM observed s JOIN series a ON a.period - s.period BETWEEN 0 AND 11
    JOIN series b ON b.category IS NOT DISTINCT FROM a.category AND b.period = a.period - 12
    GROUP BY ALL
)
SELECT category, if(year_after > year_before, 'rise', 'fall') AS direction, year, month,
    year_before, year_after,
    abs(year_after - year_before) / sqrt(greatest(year_after + year_before, 1)) AS score, months
FROM spans WHERE score >= 3
QUALIFY row_number() OVER (PARTITION BY category, direction ORDER BY score DESC, year, month) = 1
"""


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly counts into trend, seasonal and remainder components."""
    return trends.seasonal_adjustment(read_incidents(spark, data_dir))


SEASONAL_ADJUSTMENT_SQL = f"""
WITH {_observed_series_sql("days >= 7")},
smoothed AS (
    SELECT a.category, a.year, a.month, a.count, CASE WHEN count(*) = 13
        THEN sum(b.count * if(abs(a.period - b.period) = 6, 1, 2)) / 24 END AS trend
    FROM series a
    JOIN series b ON b.category IS NOT DISTINCT FROM a.category AND abs(a.period - b.period) <= 6
    GROUP BY 1, 2, 3, 4
),
factors AS (
    SELECT category, month, avg(count / trend) AS factor FROM smoothed WHERE trend > 0 GROUP BY ALL
),
seasons AS (
    SELECT category, month,
        if(count(*) OVER own = 12, factor / nullif(avg(factor) OVER own, 0), NULL) AS seasonal
    FROM factors WINDOW own AS (PARTITION BY category)
)
SELECT a.*, seasonal, count / nullif(seasonal, 0) AS adjusted,
    adjusted / nullif(trend, 0) AS remainder
FROM smoothed a
LEFT JOIN seasons s ON s.category IS NOT DISTINCT FROM a.category AND s.month = a.month
"""


def daily_district_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts per district and flag spikes against a rolling baseline."""
    return trends.daily_spikes(read_incidents(spark, data_dir))


DAILY_DISTRICT_SPIKES_SQL = f"""
WITH daily AS (
    SELECT pddistrict, day, count(*) AS n FROM {sql.RECORDS}
    WHERE day IS NOT NULL AND pddistrict IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT pddistrict, DATE '2015-01-01' + i::INTEGER AS day
    FROM (SELECT DISTINCT pddistrict FROM daily), range(1461) r(i)
),
sums AS (
    SELECT c.pddistrict, c.day, coalesce(sum(n) FILTER (d.day = c.day), 0)::BIGINT AS count,
        coalesce(sum(n) FILTER (d.day < c.day), 0) AS s,
        coalesce(sum(n * n) FILTER (d.day < c.day), 0) AS q
    FROM calendar c
    LEFT JOIN daily d ON d.pddistrict = c.pddistrict AND d.day BETWEEN c.day - 28 AND c.day
    GROUP BY ALL
)
SELECT pddistrict, day, count, s / 28 AS baseline, sqrt(28 * q - s * s) / 28 AS deviation,
    28 * count > s AND (28 * count - s) * (28 * count - s) > 9 * (28 * q - s * s) AS is_spike
FROM sums
"""


def observance_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday or public event with the same weekday in the surrounding weeks."""
    observances = read_table(spark, data_dir, "observances")
    return trends.observance_uplift(read_incidents(spark, data_dir), observances)


OBSERVANCE_UPLIFT_SQL = f"""
WITH occasions AS (
    SELECT observance_id, observance_name, {sql.parse_date_sql("(month_day || '/' || year)")} AS day
    FROM observances, {sql.YEARS} WHERE coalesce(only_year, year) = year
)
SELECT observance_id, o.day, observance_name, count(*) FILTER (r.day = o.day) AS count,
    count(*) FILTER (abs(r.day - o.day) IN (7, 14, 21, 28)) / 8 AS baseline,
    count / nullif(baseline, 0) AS uplift
FROM occasions o LEFT JOIN {sql.RECORDS} r ON r.day BETWEEN o.day - 28 AND o.day + 28
WHERE o.day IS NOT NULL GROUP BY 1, 2, 3
"""


def downtown_sunday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Sunday counts across the three downtown bounding boxes, zero-filling gaps."""
    return trends.weekday_box_series(read_incidents(spark, data_dir))


DOWNTOWN_SUNDAY_COMPARISON_SQL = f"""
SELECT s.day, count(*) FILTER ({sql.IN_BOX_A}) AS box_a,
    count(*) FILTER ({sql.IN_BOX_B_WIDE}) AS box_b_wide, count(*) FILTER ({sql.IN_BOX_B}) AS box_b
FROM (SELECT DATE '2015-01-04' + 7 * i::INTEGER AS day FROM range(209) r(i)) s
LEFT JOIN {sql.RECORDS} r ON r.day = s.day AND dayofweek = 'Sunday'
GROUP BY 1 ORDER BY 1
"""


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of new reports still unresolved by day and category (Kaplan-Meier)."""
    return resolution.survival_curves(read_table(spark, data_dir, "incident_feed"))


TIME_TO_RESOLUTION_SQL = """
WITH messages AS (
    SELECT *, upper(trim(resolution, ' ')) AS outcome,
        row_number() OVER (PARTITION BY record_id ORDER BY sent_at, message_id) AS n
    FROM (SELECT DISTINCT * FROM incident_feed)
),
endings AS (
    SELECT * FROM messages WHERE n > 1 AND (change_kind = 'delete' OR outcome NOT IN ('', 'NONE'))
    QUALIFY n = min(n) OVER (PARTITION BY record_id)
),
cases AS (
    SELECT m.category, coalesce(e.change_kind != 'delete', false) AS solved,
        (epoch_us(coalesce(e.sent_at, (SELECT max(sent_at) FROM messages))) - epoch_us(m.sent_at))
            // 86400000000 AS days
    FROM messages m LEFT JOIN endings e USING (record_id)
    WHERE m.n = 1 AND m.change_kind = 'insert' AND m.outcome = 'NONE'
),
counts AS (
    SELECT category, days::INTEGER AS days,
        (sum(count(*)) OVER (PARTITION BY category ORDER BY cases.days DESC))::BIGINT AS at_risk,
        count(*) FILTER (solved) AS resolved, count(*) FILTER (NOT solved) AS censored
    FROM cases GROUP BY category, cases.days
)
SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY category ORDER BY days) AS open_share
FROM counts
"""
