"""Jobs that analyse addresses and streets."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import addresses
from blotter.plans import definitions as sql
from blotter.sources.tables import read_incidents


def top_addresses_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top ten addresses by record count, with their cumulative share."""
    return addresses.top_addresses(read_incidents(spark, data_dir))


TOP_ADDRESSES_PER_DISTRICT_SQL = """
WITH counts AS (
    SELECT pddistrict, address, count(*) AS count FROM incidents
    WHERE pddistrict IS NOT NULL AND address IS NOT NULL GROUP BY 1, 2
)
SELECT pddistrict, (row_number() OVER busiest)::INTEGER AS rank, address, count,
    sum(count) OVER busiest / sum(count) OVER (PARTITION BY pddistrict) AS running_share
FROM counts
WINDOW busiest AS (PARTITION BY pddistrict ORDER BY count DESC, address)
QUALIFY rank <= 10
"""


def address_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's concentration across addresses, including its Gini coefficient."""
    return addresses.concentration(read_incidents(spark, data_dir))


ADDRESS_CONCENTRATION_SQL = """
WITH counts AS (
    SELECT category, count(*) AS n, sum(n) OVER (PARTITION BY category) AS total,
        sum(n) OVER (PARTITION BY category ORDER BY n DESC, address) - n AS ahead
    FROM incidents WHERE address IS NOT NULL GROUP BY category, address
)
SELECT category, total::BIGINT AS count, count(*) AS addresses,
    count(*) FILTER (2 * ahead < total) AS half_addresses,
    (SELECT sum(abs(a.n - b.n)) FROM counts a JOIN counts b
     ON a.category IS NOT DISTINCT FROM b.category WHERE a.category IS NOT DISTINCT FROM c.category)
        / (2 * count(*) * total) AS gini
FROM counts c GROUP BY category, total
"""


def street_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per street, parsed from block and intersection addresses."""
    return addresses.street_counts(read_incidents(spark, data_dir))


STREET_COUNTS_SQL = """
WITH texts AS (
    SELECT row_number() OVER () AS id, trim(upper(replace(address, 'ß', 'SS')), ' ') AS text,
        regexp_matches(text, '^[0-9]+ BLOCK OF ') AS is_block
    FROM incidents
),
pieces AS (
    SELECT id, is_block, regexp_replace(text, '^[0-9]+ BLOCK OF ', '') AS piece
    FROM texts WHERE is_block
    UNION ALL
    SELECT id, is_block, unnest(string_split(text, '/'))
    FROM texts WHERE NOT is_block AND contains(text, '/')
)
SELECT trim(piece, ' ') AS street, count(DISTINCT id) FILTER (is_block) AS block_rows,
    count(DISTINCT id) FILTER (NOT is_block) AS corner_rows
FROM pieces WHERE street != '' GROUP BY 1
"""


def fill_missing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates with the most frequent ones for the same address."""
    return addresses.fill_missing_positions(read_incidents(spark, data_dir))


FILL_MISSING_POSITIONS_SQL = f"""
WITH usual AS (
    SELECT address, lon AS filled_x, lat AS filled_y, count(*) AS n
    FROM {sql.RECORDS} WHERE placed GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY n DESC, filled_x, filled_y) = 1
)
SELECT record_id, address, filled_x, filled_y, coalesce(n, 0) AS support
FROM {sql.RECORDS} LEFT JOIN usual USING (address) WHERE NOT placed
"""


def repeat_address_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between consecutive incidents at the same address."""
    return addresses.repeat_gaps(read_incidents(spark, data_dir))


REPEAT_ADDRESS_GAPS_SQL = f"""
WITH occasions AS (
    SELECT DISTINCT address, day + clock AS moment FROM {sql.RECORDS}
    WHERE address IS NOT NULL AND day + clock IS NOT NULL
),
gaps AS (
    SELECT address,
        date_diff('minute', lag(moment) OVER (PARTITION BY address ORDER BY moment), moment) AS gap
    FROM occasions
)
SELECT address, count(*) AS occasions, min(gap) AS shortest_gap, median(gap) AS median_gap,
    count(*) FILTER (gap <= 10080) AS within_week
FROM gaps GROUP BY 1 HAVING count(*) >= 2
"""
