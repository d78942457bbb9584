"""Near-repeat analysis of offences that occur close together in space and time.

An *event* is a distinct position and valid date for one category within the city bounds, so
duplicate rows and multiple offences at the same position on the same day count once.
"""

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    expr,
    lag,
    month,
    unix_date,
    year,
)

from blotter.functions.geo import CITY, City
from blotter.operators.components import with_component
from blotter.operators.proximity import ProximityWindow, summarise_boxes
from blotter.operators.typed import filter_by_year_range, filter_within_city
from blotter.workspace import checkpoint

BURGLARY = "BURGLARY"


def near_repeat_share(
    records: DataFrame,
    category: str = BURGLARY,
    metres: float = 200,
    days: int = 7,
    city: City = CITY,
) -> DataFrame:
    """Compute the monthly count and share of events that are near repeats.

    A near repeat occurs 1 to ``days`` days after another event at most ``metres`` away.
    ``same_place`` counts those with such a predecessor at exactly the same position.
    """
    proximity = ProximityWindow(metres, -days, -1, city)
    events = checkpoint(
        proximity.with_box(_distinct_events(records, category, city), days_per_box=1)
    )

    def has_recent_predecessor(*partition_cols: str) -> Column:
        previous_day = lag("t").over(Window.partitionBy(*partition_cols).orderBy("t"))
        return (col("t") - previous_day <= days).eqNullSafe(True)

    # A recent event in the same grid square makes every event in a space-time box a near repeat,
    # so the box can skip the proximity search. In dense data this applies to most boxes.
    boxes = checkpoint(
        summarise_boxes(events)
        .withColumn("t", col("first.t"))
        .withColumn("settled", has_recent_predecessor("square_x", "square_y"))
    )
    matches = proximity.search(
        proximity.candidate_pairs(boxes.filter("NOT settled"), boxes), events
    )

    partial_counts = [
        boxes.selectExpr("t", "events", "if(settled, events, 0) AS near_repeats"),
        matches.select("event").distinct().selectExpr("event.t", "1L AS near_repeats"),
        events.select(
            "t", has_recent_predecessor("lon", "lat").cast("long").alias("same_place")
        ),
    ]
    day = date_from_unix_date("t")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_counts,
        )
        .groupBy(year(day).alias("year"), month(day).alias("month"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("events", "near_repeats", "same_place")
            )
        )
        .withColumn("share", expr("near_repeats / events"))
    )


def linked_series(
    records: DataFrame,
    category: str = BURGLARY,
    metres: float = 200,
    days: int = 7,
    city: City = CITY,
) -> DataFrame:
    """Find series of two or more events, transitively linked within ``metres`` and ``days``.

    Each series is identified by its earliest event, with ties broken by lowest x and then y.
    ``places`` is its number of distinct positions.
    """
    # All events in a space-time box are linked to each other, so boxes serve as the graph nodes.
    proximity = ProximityWindow(metres, -days, days, city)
    events = checkpoint(
        proximity.with_box(
            _distinct_events(records, category, city), days_per_box=days + 1
        )
    )
    boxes = checkpoint(summarise_boxes(events))
    box_components = checkpoint(_assign_components(boxes, events, proximity))

    place_counts = (
        events.join(box_components.select("box", "component"), "box")
        .groupBy("component")
        .agg(count_distinct("lon", "lat").alias("places"))
    )
    return (
        box_components.groupBy("component")
        .agg(
            F.min("first").alias("first"),
            F.max("last.t").alias("end"),
            F.sum("events").alias("events"),
        )
        .filter("events >= 2")
        .join(place_counts, "component")
        .selectExpr(
            "date_from_unix_date(first.t) AS first_date",
            "first.lon AS first_x",
            "first.lat AS first_y",
            "date_from_unix_date(end) AS last_date",
            "events",
            "places",
        )
    )


def _assign_components(
    boxes: DataFrame, events: DataFrame, proximity: ProximityWindow
) -> DataFrame:
    """Add each box's connected component ID as ``component``.

    Edges between the boxes' first and last events are cheap to find, and in dense data they connect
    nearly all boxes. The event-level search runs only on pairs still in different components.
    """
    endpoint_pairs = product(("first", "last"), repeat=2)
    endpoints_match = reduce(
        or_,
        (proximity.holds(f"a.{left}", f"b.{right}") for left, right in endpoint_pairs),
    )
    pairs = checkpoint(
        proximity.candidate_pairs(boxes, boxes)
        .filter("a.box < b.box")
        .select("a.box", "b.box", endpoints_match)
        .toDF("box", "other_box", "evident")
    )
    nodes = boxes.withColumn("node", col("box"))
    components = with_component(nodes, pairs.filter("evident").drop("evident"))

    def join_box_summaries(box_pairs: DataFrame) -> DataFrame:
        left_df = components.selectExpr("box", "struct(*) AS a")
        right_df = components.selectExpr("box AS other_box", "struct(*) AS b")
        return box_pairs.join(left_df, "box").join(right_df, "other_box")

    unresolved_pairs = join_box_summaries(pairs.filter("NOT evident")).filter(
        "a.component != b.component"
    )
    box_edges = (
        proximity.search(unresolved_pairs, events).select("box", "other_box").distinct()
    )
    component_edges = join_box_summaries(box_edges).select("a.component", "b.component")
    return with_component(
        components.drop("node").withColumnRenamed("component", "node"), component_edges
    )


def _distinct_events(records: DataFrame, category: str, city: City) -> DataFrame:
    filtered = filter_by_year_range(
        filter_within_city(records.filter(col("category") == category), city)
    )
    return filtered.select("lon", "lat", unix_date("day").alias("t")).distinct()
