"""Bounding boxes, distances and grid cells. ``x`` is longitude and ``y`` latitude, in degrees."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import floor, sqrt

from blotter.functions.text import ColumnOrName, as_column


@dataclass(frozen=True)
class Box:
    """A bounding box with exclusive bounds: points on its edges are outside."""

    x_min: float
    x_max: float
    y_min: float
    y_max: float

    def holds(self, x: ColumnOrName, y: ColumnOrName) -> Column:
        """Check that numeric coordinates are strictly inside. Never true for null or NaN."""
        x, y = as_column(x), as_column(y)
        return (x > self.x_min) & (x < self.x_max) & (y > self.y_min) & (y < self.y_max)


# The three definitions of downtown in use. The wide box has a positive east bound, so it includes
# everything east of its west edge. It is kept because published figures were computed with it.
DOWNTOWN_A = Box(x_min=-122.4313, x_max=-122.4213, y_min=37.7540, y_max=37.7740)
DOWNTOWN_B = Box(x_min=-122.423671, x_max=-122.412497, y_min=37.773510, y_max=37.782137)
DOWNTOWN_B_WIDE = replace(DOWNTOWN_B, x_max=122.412497)


@dataclass(frozen=True)
class City:
    """A city's valid coordinate bounds, planar distance scale and grid resolution.

    The bounds limit the number of grid cells regardless of the number of records. Jobs that hold a
    table of cells in memory rely on this limit.
    """

    bounds: Box
    metres_per_x: float
    metres_per_y: float
    cells_per_degree: int = 500

    def cell(
        self, x: ColumnOrName = "lon", y: ColumnOrName = "lat"
    ) -> dict[str, Column]:
        """Return the ``cell_x`` and ``cell_y`` grid columns for a position inside the bounds."""
        return {
            "cell_x": floor(as_column(x) * self.cells_per_degree).try_cast("int"),
            "cell_y": floor(as_column(y) * self.cells_per_degree).try_cast("int"),
        }

    @property
    def cell_columns(self) -> range:
        """The range of ``cell_x`` values inside the bounds."""
        return self._cells_between(self.bounds.x_min, self.bounds.x_max)

    @property
    def cell_rows(self) -> range:
        """The range of ``cell_y`` values inside the bounds."""
        return self._cells_between(self.bounds.y_min, self.bounds.y_max)

    def metres(self, x_degrees: Column, y_degrees: Column) -> Column:
        """Convert a displacement in degrees to a Euclidean distance in metres."""
        dx = x_degrees * self.metres_per_x
        dy = y_degrees * self.metres_per_y
        return sqrt(dx * dx + dy * dy)

    def _cells_between(self, low: float, high: float) -> range:
        # Round so that floating-point error cannot add a cell when a bound lies on a grid line.
        start, end = (round(bound * self.cells_per_degree, 6) for bound in (low, high))
        return range(math.floor(start), math.ceil(end))


CITY = City(
    bounds=Box(x_min=-122.52, x_max=-122.36, y_min=37.70, y_max=37.82),
    metres_per_x=88_000.0,
    metres_per_y=111_000.0,
)
