"""Infer district boundaries from the locations of each district's records."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.functions.geo import CITY, City
from blotter.operators.grid import CELL, generate_all_cells, with_cell
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import weighted_mode
from blotter.workspace import checkpoint

# Cells of about 90 by 110 metres, fine enough to follow a boundary along a street.
STREET_GRID = replace(CITY, cells_per_degree=1000)


@dataclass(frozen=True)
class DistrictMap:
    """Maps every grid cell to a district by a weighted vote of the surrounding cells.

    Each cell with records has one vote, split among districts in proportion to its records, so a
    reporting desk cannot dominate nearby cells. Votes are aggregated at each level of a quadtree
    whose root covers the city, with coarser levels weighted exponentially less. Local data
    therefore takes precedence where it exists, and every cell gets a prediction.

    Attributes:
        cells: ``cell_x``, ``cell_y`` and the ``predicted`` district.
    """

    cells: DataFrame
    grid: City = STREET_GRID

    @classmethod
    def fit(cls, training: DataFrame, grid: City = STREET_GRID) -> Self:
        """Fit the map on raw records with reliable district labels."""
        quadtree_keys = ["level", "square_x", "square_y"]
        counts = with_cell(training, grid).groupBy(*CELL, "pddistrict").count()
        share = col("count") / F.sum("count").over(Window.partitionBy(*CELL))
        votes = (
            _with_quadtree_levels(
                counts.withColumn("vote", (share * 1_000_000).cast("long")), grid
            )
            .groupBy(*quadtree_keys, "pddistrict")
            .agg(F.sum("vote").alias("votes"))
        )
        cells = (
            _with_quadtree_levels(generate_all_cells(training.sparkSession, grid), grid)
            .join(votes, quadtree_keys)
            .groupBy(*CELL, "pddistrict")
            .agg(expr("sum(votes / pow(16, level)) AS score"))
            .groupBy(*CELL)
            .agg(weighted_mode("pddistrict", "score").alias("predicted"))
        )
        return cls(checkpoint(cells), grid)

    def predict(self, records: DataFrame) -> DataFrame:
        """Return the records within the city bounds, with a ``predicted`` district column."""
        cells = broadcast_if_small(self.cells, store=False)
        joined = with_cell(records, self.grid).join(cells, CELL, "left")
        return joined.select(*records.columns, "predicted")

    def save(self, path: str) -> None:
        """Write the map to a new directory."""
        self.cells.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, grid: City = STREET_GRID) -> Self:
        """Load a saved map. ``grid`` must match the one used for fitting."""
        return cls(spark.read.parquet(path), grid)


def _with_quadtree_levels(cells: DataFrame, grid: City) -> DataFrame:
    columns, rows = grid.cell_columns, grid.cell_rows
    max_level = max(len(columns), len(rows)).bit_length()
    return cells.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    ).selectExpr(
        "*",
        f"shiftright(cell_x - {columns.start}, level) AS square_x",
        f"shiftright(cell_y - {rows.start}, level) AS square_y",
    )
