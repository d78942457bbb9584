"""Incident-level analyses. All offence rows of an incident share the same incident number."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    product,
    sort_array,
    when,
)

from blotter.functions.temporal import is_clock_time
from blotter.functions.text import is_arrest, is_incident_number
from blotter.operators.copies import split_duplicate_candidates
from blotter.operators.typed import with_day
from blotter.workspace import checkpoint


def collapse_to_incidents(records: DataFrame) -> DataFrame:
    """Aggregate records to one row per incident number, excluding placeholder numbers.

    ``count`` is the incident's row count and ``offences`` its distinct row count. ``categories``
    lists its distinct categories, sorted and joined by ``|``.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        records.filter(is_incident_number()), records.columns
    )
    deduplicated = duplicate_candidates.groupBy(*records.columns).count()
    offences = deduplicated.union(unique_rows.withColumn("count", lit(1)))
    categories = sort_array(collect_set("category"))
    return (
        with_day(offences)
        .select("incidntnum", "count", "category", "day", is_arrest().alias("arrested"))
        .groupBy("incidntnum")
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("offences"),
            when(count("category") > 0, array_join(categories, "|")).alias(
                "categories"
            ),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            bool_or("arrested").alias("arrested"),
        )
    )


def duplicate_reports(records: DataFrame) -> DataFrame:
    """Find offences that appear to have been filed under more than one incident number.

    Reports match if address, valid date, valid time, category and description are all equal. Each
    group of matches produces one row, with its number of ``incidents`` and the minimum and maximum
    incident number, so a large group costs no more than a small one.
    """
    keys = ["address", "day", "time_text", "category", "descript"]
    return (
        with_day(records.filter(is_incident_number() & is_clock_time("time_text")))
        .dropna(subset=keys)
        .groupBy(*keys, "incidntnum")
        .count()
        .groupBy(*keys)
        .agg(
            count("*").alias("incidents"),
            F.sum("count").alias("count"),
            F.min("incidntnum").alias("first_number"),
            F.max("incidntnum").alias("last_number"),
        )
        .filter("incidents > 1")
    )


def frequent_category_sets(
    records: DataFrame, min_incidents: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Mine frequent itemsets of two or more categories that co-occur in incidents, using FP-growth.

    ``support`` is the number of incidents containing every category in the set. ``lift`` is the
    ratio of that support to the support expected if the categories were independent.
    """
    baskets = checkpoint(
        records.filter(is_incident_number() & isnotnull("category"))
        .groupBy("incidntnum")
        .agg(collect_set("category").alias("items"))
        .select("items")
    )
    num_incidents, num_multi_category = baskets.selectExpr(
        "count(*)", "count_if(size(items) > 1)"
    ).first()
    min_support_count = max(
        min_incidents, ceil(Fraction(str(min_share)) * num_incidents), 1
    )

    # Single-category incidents cannot support a set of two or more, so they are not mined. FP-growth
    # takes its threshold as a fraction, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=min((min_support_count - 0.5) / max(num_multi_category, 1), 1.0)
    )
    itemsets = fp_growth.fit(baskets.filter("size(items) > 1")).freqItemsets

    item_counts = (
        baskets.select(explode("items").alias("member")).groupBy("member").count()
    )
    return (
        itemsets.filter(f"size(items) > 1 AND freq >= {min_support_count}")
        .withColumn("member", explode("items"))
        .join(item_counts, "member")
        .groupBy("items", "freq")
        .agg(product(col("count") / num_incidents).alias("by_chance"))
        .selectExpr(
            "array_join(sort_array(items), '|') AS categories",
            "size(items) AS size",
            "freq AS support",
            f"freq / {num_incidents} / by_chance AS lift",
        )
    )
