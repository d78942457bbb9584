"""Spatiotemporal proximity search that avoids materializing every matching pair of events.

The city and the time range are fixed, so density increases with record count and the number of
nearby pairs grows quadratically. Events are therefore bucketed into *boxes*: grid cells small
enough that any two events in one are within the distance threshold, split into day ranges. Most
queries are resolved from one summary row per box. Box pairs with inconclusive summaries are
recursively subdivided into *parts* until a pair is entirely in range, entirely out of range, or
small enough to compare event by event.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct

from blotter.functions.geo import CITY, City
from blotter.operators.joins import broadcast_if_small
from blotter.workspace import checkpoint, checkpoint_and_reset_stats

# Parts with at most this many events are searched directly instead of being subdivided.
MAX_LEAF_EVENTS = 64

# Maximum subdivision depth. Each level divides a part's side length by four, so at this depth
# parts are narrower than double precision can resolve.
_CUTS = 20

_EXTENT_AGGREGATES = {
    "west": "min(lon)",
    "east": "max(lon)",
    "south": "min(lat)",
    "north": "max(lat)",
}


@dataclass(frozen=True)
class ProximityWindow:
    """Match condition: another event is at most ``metres`` away and within a day offset range.

    Negative offsets mean the other event is earlier. Events must have ``lon`` and ``lat`` within
    the city, and a day number ``t``.
    """

    metres: float
    from_day: int
    to_day: int
    city: City = CITY

    def __post_init__(self) -> None:
        if self.metres <= 0 or self.from_day > self.to_day:
            raise ValueError("A reach needs a positive distance and at least one day.")

    def holds(self, event: str, other: str) -> Column:
        """Return whether struct column ``other`` is within the window of struct column ``event``."""
        distance = self.city.metres(
            expr(f"{event}.lon - {other}.lon"), expr(f"{event}.lat - {other}.lat")
        )
        in_day_range = expr(
            f"{other}.t - {event}.t BETWEEN {self.from_day} AND {self.to_day}"
        )
        return in_day_range & (distance <= self.metres)

    def with_box(self, events: DataFrame, days_per_box: int) -> DataFrame:
        """Add the grid cell indices ``square_x`` and ``square_y``, and the box ID ``box``."""
        # Keep the cell diagonal just under the distance threshold to allow for floating-point error.
        cell_size = self.metres / math.sqrt(2) * 0.999
        x_scale = self.city.metres_per_x / cell_size
        y_scale = self.city.metres_per_y / cell_size
        bounds = self.city.bounds
        num_cols = int((bounds.x_max - bounds.x_min) * x_scale) + 1
        num_rows = int((bounds.y_max - bounds.y_min) * y_scale) + 1
        box_id_sql = f"(floor(t / {days_per_box}) * {num_cols} + square_x) * {num_rows} + square_y"
        return events.selectExpr(
            "*",
            f"floor((lon - {bounds.x_min}D) * {x_scale}D) AS square_x",
            f"floor((lat - {bounds.y_min}D) * {y_scale}D) AS square_y",
        ).withColumn("box", expr(box_id_sql))

    def candidate_pairs(
        self, source_boxes: DataFrame, target_boxes: DataFrame
    ) -> DataFrame:
        """Return summaries ``a`` and ``b`` of different boxes where ``b`` may be in range of ``a``.

        The window spans at most two grid cells in each direction. Blocks of 4x4 cells serve as the
        join key, so each box probes only a few blocks and matches a bounded number of boxes.
        """
        days_per_block = max(-self.from_day, self.to_day) + 1
        sources = source_boxes.select(struct("*").alias("a"))
        for block_col, low, high, block_size in (
            ("block_x", "a.square_x - 2", "a.square_x + 2", 4),
            ("block_y", "a.square_y - 2", "a.square_y + 2", 4),
            (
                "block_t",
                f"a.first.t + {self.from_day}",
                f"a.last.t + {self.to_day}",
                days_per_block,
            ),
        ):
            block_range_sql = f"sequence(floor(({low}) / {block_size}), floor(({high}) / {block_size}))"
            sources = sources.withColumn(block_col, expr(f"explode({block_range_sql})"))
        targets = target_boxes.selectExpr(
            "struct(*) AS b",
            "floor(square_x / 4) AS block_x",
            "floor(square_y / 4) AS block_y",
            f"floor(first.t / {days_per_block}) AS block_t",
        )
        return (
            sources.join(targets, ["block_x", "block_y", "block_t"])
            .filter(f"b.last.t - a.first.t >= {self.from_day}")
            .filter(f"b.first.t - a.last.t <= {self.to_day}")
            .filter(self._may_reach_b("a.west", "a.east", "a.south", "a.north"))
            .filter("a.box != b.box")
            .select("a", "b")
        )

    def search(
        self, pairs: DataFrame, events: DataFrame, leaf_events: int = MAX_LEAF_EVENTS
    ) -> DataFrame:
        """Find the events in each pair's box ``a`` that match at least one event in its box ``b``.

        Returns ``event``, ``box`` and ``other_box``. The result may contain duplicates.
        """
        root_part_sql = "named_struct('box', {}, 't', 0, 'x', 0L, 'y', 0L) AS {}".format
        events = events.selectExpr("t", "lon", "lat", root_part_sql("box", "part"))
        pairs = pairs.selectExpr(
            root_part_sql("a.box", "part"), root_part_sql("b.box", "other"), "b"
        )
        matches = []
        for depth in range(_CUTS + 1):
            pairs = checkpoint(pairs)
            is_leaf = expr(f"b.events <= {leaf_events} OR {depth} = {_CUTS}")
            matches.append(self._compare(pairs.filter(is_leaf), events))
            pairs_to_split = pairs.filter(~is_leaf).select("part", "other")
            if pairs_to_split.isEmpty():
                break
            events = checkpoint_and_reset_stats(
                self._cut(events, pairs_to_split, self.metres / 4 ** (depth + 1))
            )
            pairs = checkpoint_and_reset_stats(
                self._pairs_within(pairs_to_split, events)
            )
            confirmed_pairs = (
                pairs.filter("sure").select("part", "other_box").distinct()
            )
            matches.append(
                events.join(confirmed_pairs, "part").select(
                    *events.columns, "other_box"
                )
            )
            pairs = pairs.join(confirmed_pairs, ["part", "other_box"], "left_anti")
        columns = ["struct(t, lon, lat) AS event", "part.box", "other_box"]
        return reduce(DataFrame.union, (df.selectExpr(*columns) for df in matches))

    def _compare(self, pairs: DataFrame, events: DataFrame) -> DataFrame:
        """Return events in each ``part`` that match an event in ``other``, adding ``other_box``."""
        pairs = pairs.selectExpr(
            "part", "other", "struct(b.west, b.east, b.south, b.north) AS b"
        )
        target_parts = broadcast_if_small(pairs.selectExpr("other AS part").distinct())
        targets = events.join(target_parts, "part").selectExpr(
            "part AS target_part", "struct(t, lon, lat) AS target"
        )
        sources = (
            events.join(broadcast_if_small(pairs, store=False), "part")
            .filter(self._may_reach_b("lon", "lon", "lat", "lat"))
            .selectExpr("*", "struct(t, lon, lat) AS event", "other.box AS other_box")
        )
        is_match = expr("other = target_part") & self.holds("event", "target")
        return sources.join(targets, is_match, "left_semi")

    def _cut(self, events: DataFrame, pairs: DataFrame, cell_size: float) -> DataFrame:
        """Assign the pairs' events to a finer ``part`` of their ``parent``: one cell on one day."""
        bounds = self.city.bounds
        x_sql = (
            f"floor((lon - {bounds.x_min}D) * {self.city.metres_per_x / cell_size}D)"
        )
        y_sql = (
            f"floor((lat - {bounds.y_min}D) * {self.city.metres_per_y / cell_size}D)"
        )
        parent_parts = pairs.selectExpr(
            "explode(array(part, other)) AS part"
        ).distinct()
        return events.join(broadcast_if_small(parent_parts), "part").selectExpr(
            "t",
            "lon",
            "lat",
            "part AS parent",
            f"named_struct('box', part.box, 't', t, 'x', {x_sql}, 'y', {y_sql}) AS part",
        )

    def _pairs_within(self, pairs: DataFrame, events: DataFrame) -> DataFrame:
        """Return candidate pairs of child parts, flagged ``sure`` if they are entirely in range."""
        parts = events.groupBy("parent", "part").agg(*_count_and_extent_columns())
        sources = parts.selectExpr("parent AS part", "struct(*) AS a")
        targets = parts.selectExpr("parent AS other", "struct(*) AS b")
        max_distance = self.city.metres(
            expr("greatest(a.east - b.west, b.east - a.west)"),
            expr("greatest(a.north - b.south, b.north - a.south)"),
        )
        return (
            pairs.join(sources, "part")
            .join(targets, "other")
            .filter(f"b.part.t - a.part.t BETWEEN {self.from_day} AND {self.to_day}")
            .filter(self._may_reach_b("a.west", "a.east", "a.south", "a.north"))
            .select("a.part", "b.part", "b.part.box", "b", max_distance <= self.metres)
            .toDF("part", "other", "other_box", "b", "sure")
        )

    def _may_reach_b(self, west: str, east: str, south: str, north: str) -> Column:
        """Return whether a rectangle is within ``metres`` of the bounding box of ``b``."""
        x_gap = expr(f"greatest({west} - b.east, b.west - {east}, 0D)")
        y_gap = expr(f"greatest({south} - b.north, b.south - {north}, 0D)")
        return self.city.metres(x_gap, y_gap) <= self.metres


def summarise_boxes(events: DataFrame) -> DataFrame:
    """Aggregate each box to its ``events`` count, extent, and ``first`` and ``last`` event."""
    return events.groupBy("box", "square_x", "square_y").agg(
        *_count_and_extent_columns(),
        expr("min(struct(t, lon, lat)) AS first"),
        expr("max(struct(t, lon, lat)) AS last"),
    )


def _count_and_extent_columns() -> list[Column]:
    return [
        count("*").alias("events"),
        *(expr(f"{v} AS {k}") for k, v in _EXTENT_AGGREGATES.items()),
    ]
