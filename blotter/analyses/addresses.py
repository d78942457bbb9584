"""Address-level and street-level analyses.

Address cardinality grows with the data and is skewed: a single address, such as a reporting desk,
can account for a large share of all records. No analysis here sorts all rows of an address,
district or category in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    contains,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    median,
    regexp_replace,
    rlike,
    split,
    transform,
    trim,
    unix_date,
    upper,
    when,
)

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import minute_of_day, parse_date
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import get_first_per_group, get_top_k_per_group
from blotter.operators.tally import largest_first
from blotter.operators.typed import (
    with_columns_once,
    filter_within_city,
    with_coordinates,
)

_MINUTES_PER_DAY = 24 * 60
_MINUTES_PER_WEEK = 7 * _MINUTES_PER_DAY
_BLOCK_PREFIX = "^[0-9]+ BLOCK OF "


def top_addresses(records: DataFrame, k: int = 10) -> DataFrame:
    """Return each district's top ``k`` addresses by record count, with their cumulative share."""
    keys = ["pddistrict", "address"]
    counts = records.dropna(subset=keys).groupBy(*keys).count()
    totals = counts.groupBy("pddistrict").agg(F.sum("count").alias("total"))
    running_total = F.sum("count").over(
        Window.partitionBy("pddistrict").orderBy("rank")
    )
    return (
        get_top_k_per_group(counts, ["pddistrict"], largest_first("address"), k)
        .withColumn("running", running_total)
        .join(totals, "pddistrict")
        .selectExpr(
            "pddistrict", "rank", "address", "count", "running / total AS running_share"
        )
    )


def concentration(records: DataFrame) -> DataFrame:
    """Measure how concentrated each category is across the addresses where it occurs.

    ``half_addresses`` is the minimum number of addresses that cover half of its records. ``gini``
    is the Gini coefficient, from 0 for a uniform distribution towards 1. Both are computed from a
    histogram of per-address record counts. A category with n records has at most sqrt(2n) distinct
    counts, so only those are sorted.
    """
    histogram = (
        records.filter("address IS NOT NULL")
        .groupBy("category", "address")
        .agg(count("*").alias("load"))
        .groupBy("category", "load")
        .agg(count("*").alias("tied"), F.sum("load").alias("held"))
    )
    category_window = Window.partitionBy("category")
    descending_window = category_window.orderBy(desc("load"))
    ranked = histogram.withColumns(
        {
            "count": F.sum("held").over(category_window),
            "addresses": F.sum("tied").over(category_window),
            "busier": F.sum("tied").over(descending_window) - col("tied"),
            "held_by_busier": F.sum("held").over(descending_window) - col("held"),
        }
    )
    addresses_to_half = "(count - 2 * held_by_busier + 2 * load - 1) div (2 * load)"
    # Sum of pairwise differences: each address's count is added once per address with a lower count
    # and subtracted once per address with a higher count.
    pairwise_diffs = "CAST(held AS decimal(17, 0)) * (addresses - tied - 2 * busier)"
    return ranked.groupBy("category", "count", "addresses").agg(
        expr(f"sum(greatest(0, least(tied, {addresses_to_half}))) AS half_addresses"),
        expr(f"double(sum({pairwise_diffs})) / addresses / count AS gini"),
    )


def street_counts(records: DataFrame) -> DataFrame:
    """Count records per street, from blocks (``300 Block of A ST``) and corners (``A ST / B AV``).

    Case and surrounding spaces are ignored. A record counts once for each street in its address.
    """
    is_block = rlike("text", lit(_BLOCK_PREFIX))
    parts = when(is_block, array(regexp_replace("text", _BLOCK_PREFIX, ""))).when(
        contains("text", lit("/")), split("text", "/")
    )
    streets = array_remove(
        array_distinct(transform(parts, lambda part: trim(part))), ""
    )
    return (
        records.groupBy("address")
        .count()
        .withColumn("text", trim(upper("address")))
        .select(explode(streets).alias("street"), is_block.alias("is_block"), "count")
        .groupBy("street")
        .agg(
            expr("sum(if(is_block, count, 0)) AS block_rows"),
            expr("sum(if(is_block, 0, count)) AS corner_rows"),
        )
    )


def most_common_positions(
    records: DataFrame, city: City = CITY, weight: str | None = None
) -> DataFrame:
    """Return each address's most frequent in-city position, with its record count as ``support``.

    Args:
        weight: For pre-aggregated input, the column holding each row's record count.
    """
    position_counts = (
        filter_within_city(records.filter("address IS NOT NULL"), city)
        .groupBy("address", "lon", "lat")
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
    )
    most_common = get_first_per_group(
        position_counts, ["address"], largest_first("lon", "lat")
    )
    return most_common.toDF("address", "filled_x", "filled_y", "support")


def fill_missing_positions(records: DataFrame, city: City = CITY) -> DataFrame:
    """Impute missing or out-of-city positions with the most frequent position of the address.

    Only records that need imputation are returned. If the address has no in-city position either,
    the position is null and ``support`` is 0.
    """
    unlocated = with_coordinates(records).filter(
        ~city.bounds.holds("lon", "lat").eqNullSafe(True)
    )
    return (
        unlocated.join(
            broadcast_if_small(most_common_positions(records, city)), "address", "left"
        )
        .select("record_id", "address", "filled_x", "filled_y", "support")
        .fillna(0, "support")
    )


def repeat_gaps(records: DataFrame, bucket_days: int = 91) -> DataFrame:
    """Summarise the minutes between consecutive events at each address with at least two events.

    An event is a distinct valid date and time. Events are sorted within time buckets of
    ``bucket_days``, and gaps across buckets are computed from each bucket's first and last events.
    The exact median is safe to compute: it keeps one counter per distinct gap, and gaps that sum
    to the overall time range cannot have many distinct values.
    """
    day_start_minute = (
        unix_date(parse_date("date_text")).cast("long") * _MINUTES_PER_DAY
    )
    events = (
        with_columns_once(records, minute=day_start_minute + minute_of_day("time_text"))
        .select("address", "minute")
        .filter("address IS NOT NULL AND minute IS NOT NULL")
        .distinct()
        .withColumn("stretch", floor(col("minute") / (bucket_days * _MINUTES_PER_DAY)))
    )
    bucket_window = Window.partitionBy("address", "stretch").orderBy("minute")
    # Only the first and last events of each bucket get a null key and share a partition per address.
    interior_bucket = expr("if(previous IS NULL OR is_last, NULL, stretch)")
    boundary_window = Window.partitionBy("address", interior_bucket).orderBy("minute")
    previous_minute = coalesce("previous", lag("minute").over(boundary_window))
    return (
        events.withColumn("previous", lag("minute").over(bucket_window))
        .withColumn("is_last", lead("minute").over(bucket_window).isNull())
        .withColumn("gap", col("minute") - previous_minute)
        .filter("gap IS NOT NULL")
        .groupBy("address")
        .agg(
            (count("*") + 1).alias("occasions"),
            F.min("gap").alias("shortest_gap"),
            median("gap").alias("median_gap"),
            count_if(col("gap") <= _MINUTES_PER_WEEK).alias("within_week"),
        )
    )
