"""Weekly outbreak detection with Kulldorff's space-time permutation scan statistic.

Records are first aggregated by grid cell and week, so the size of every later stage is bounded by
the number of cells and weeks, regardless of the record count.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr

from blotter.functions.geo import CITY, City
from blotter.operators.grid import CELL, expand_to_neighbours, with_cell
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import get_first_per_group
from blotter.operators.typed import filter_by_year_range
from blotter.workspace import checkpoint

# Days from the Unix epoch to the first Monday after it.
_EPOCH_MONDAY_OFFSET = 4


def weekly_outbreaks(
    records: DataFrame,
    max_radius: int = 2,
    max_weeks: int = 4,
    min_count: int = 5,
    city: City = CITY,
) -> DataFrame:
    """For each week with records, find the highest-scoring space-time window ending in that week.

    A candidate window is a square of cells over consecutive weeks. Its ``expected`` count is the
    square's overall share of records times the total for those weeks. Its observed count must exceed
    that and be at least ``min_count``. ``score`` is the Poisson log-likelihood ratio. Ties are
    broken by smaller ``radius``, then fewer ``weeks``, then lower cell coordinates.
    """
    radii = range(max_radius + 1)
    durations = range(1, max_weeks + 1)
    week = expr(f"int(floor((unix_date(day) - {_EPOCH_MONDAY_OFFSET}) / 7)) AS week")
    counts = checkpoint(
        with_cell(filter_by_year_range(records), city).groupBy(*CELL, week).count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 1

    week_window = Window.orderBy("week")
    trailing_totals = [
        F.sum("count").over(week_window.rangeBetween(1 - weeks, 0))
        for weeks in durations
    ]
    weekly_totals = counts.groupBy("week").agg(F.sum("count").alias("count"))
    weekly_totals = weekly_totals.select(
        "week", array(*trailing_totals).alias("in_span")
    )
    square_totals = _square_window_sums(
        counts.groupBy(*CELL).agg(F.sum("count").alias("count")), radii, city
    )

    # A week's records contribute to the windows that end in that week and in the following weeks.
    sum_exprs = [
        f"sum(if(age < {w}, in_{r}, 0)) AS in_{r}_{w}"
        for r, w in product(radii, durations)
    ]
    window_counts = (
        _square_window_sums(counts, radii, city, "week")
        .withColumn("age", expr(f"explode(sequence(0, {max_weeks - 1}))"))
        .groupBy(*CELL, expr("week + age AS week"))
        .agg(*map(expr, sum_exprs))
        .filter(f"in_{max_radius}_{max_weeks} >= {min_count}")
    )
    stack_rows = [
        f"{r}, {w}, in_{r}_{w}, in_{r}, in_span[{w - 1}]"
        for r, w in product(radii, durations)
    ]
    candidates = (
        window_counts.join(broadcast_if_small(weekly_totals), "week")
        .join(broadcast_if_small(square_totals), CELL)
        .selectExpr(
            f"date_from_unix_date(7 * week + {_EPOCH_MONDAY_OFFSET}) AS week_start",
            *CELL,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (radius, weeks, count, square, span)",
        )
        .withColumn("expected", expr(f"double(square) * span / {total}"))
        .filter(f"count >= {min_count} AND count > expected")
        .drop("square", "span")
    )
    outside_term = f"({total} - count) * ln(({total} - count) / ({total} - expected))"
    scored = candidates.withColumn(
        "score", expr(f"count * ln(count / expected) + {outside_term}")
    )
    return get_first_per_group(
        scored, ["week_start"], [desc("score"), "radius", "weeks", *CELL]
    )


def _square_window_sums(
    counts: DataFrame, radii: range, city: City, *keys: str
) -> DataFrame:
    """Compute ``in_<radius>``, the count in the square around each city cell, one axis at a time."""
    sums = counts.withColumns({f"in_{radius}": col("count") for radius in radii})
    offsets = range(-radii[-1], radii[-1] + 1)
    for axis_offsets in (product(offsets, [0]), product([0], offsets)):
        radius_sums = (
            expr(f"sum(if(abs(dx + dy) <= {r}, in_{r}, 0)) AS in_{r}") for r in radii
        )
        sums = (
            expand_to_neighbours(sums, axis_offsets)
            .groupBy(*CELL, *keys)
            .agg(*radius_sums)
        )
    for column, cell_range in zip(CELL, (city.cell_columns, city.cell_rows)):
        sums = sums.filter(col(column).between(cell_range[0], cell_range[-1]))
    return sums
