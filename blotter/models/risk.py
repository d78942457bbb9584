"""A self-exciting risk model in which each offence raises the nearby rate for several days.

This is the space-time Hawkes process of Mohler et al., "Self-exciting point process modeling of
crime" (2011), discretised to grid cells and days. A cell's expected daily count is a sum of terms
with non-negative rates. The *background* terms are a constant and the long-run mean counts of the
cell and of its eight neighbours. The *trigger* terms are the recent offence counts in the cell and
in those neighbours, bucketed by lag in days.
"""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, nvl, unix_date

from blotter.analyses.repeats import BURGLARY
from blotter.functions.geo import CITY, City
from blotter.operators.grid import (
    CELL,
    generate_all_cells,
    expand_to_neighbours,
    with_cell,
)
from blotter.operators.typed import count_by_day, filter_by_year_range
from blotter.workspace import checkpoint

_ZONES = ("here", "around")
_LAGS = ((1, 2), (3, 7), (8, 14))

BACKGROUND_TERMS = ("constant", *(f"level_{zone}" for zone in _ZONES))
TRIGGER_TERMS = {
    f"{zone}_{min_lag}_{max_lag}": (zone, min_lag, max_lag)
    for zone in _ZONES
    for min_lag, max_lag in _LAGS
}


@dataclass(frozen=True)
class RiskModel:
    """Maximum-likelihood fit to one category's records, deduplicated by position and date.

    Records are aggregated to counts per cell and day, so the row count is bounded by the grid size
    and date range. Window functions derive the terms from those counts, and each Newton step
    requires one aggregation.

    Attributes:
        rates: Each term's rate. For a trigger term, the extra offences per cell and day caused by
            one offence.
        shares: The share of all offences attributed to each term.
        outlook: The value of every term in every cell on the day after the observation period.
    """

    rates: dict[str, float]
    shares: dict[str, float]
    outlook: DataFrame

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        category: str = BURGLARY,
        until: datetime.date | None = None,
        city: City = CITY,
    ) -> Self:
        """Fit the model on raw records dated on or before ``until``.

        ``until`` defaults to the latest record date that is not in the future. A day counts as
        observed if it has a record of any category, so observed days with no matching offences
        lower the rates, while days outside the table's date range do not.
        """
        last_day, num_days = _get_observation_period(records, until)
        offences = with_cell(
            filter_by_year_range(records.filter(col("category") == category)), city
        )
        counts = checkpoint(
            offences.filter(unix_date("day") <= last_day)
            .groupBy(*CELL, unix_date("day").alias("t"))
            .agg(count_distinct("lon", "lat").alias("count"))
        )
        terms = checkpoint(_compute_terms(counts, last_day, num_days, city))

        exposures = _compute_exposures(
            terms, last_day, num_days * len(city.cell_columns) * len(city.cell_rows)
        )
        attributed_counts = _fit_poisson_model(terms.filter("here > 0"), exposures)
        return cls(
            rates={
                term: count / exposures[term]
                for term, count in attributed_counts.items()
            },
            shares={
                term: count / sum(attributed_counts.values())
                for term, count in attributed_counts.items()
            },
            outlook=terms.filter(col("t") == last_day + 1),
        )

    def next_day(self) -> DataFrame:
        """Return each cell's expected offences on the next day: ``background`` + ``triggered``."""

        def weighted_sum_sql(terms: Iterable[str]) -> str:
            return " + ".join(
                f"{self.rates.get(term, 0.0)}D * {term}" for term in terms
            )

        return self.outlook.selectExpr(
            "date_from_unix_date(t) AS day",
            *CELL,
            f"{weighted_sum_sql(BACKGROUND_TERMS)} AS background",
            f"{weighted_sum_sql(TRIGGER_TERMS)} AS triggered",
        ).withColumn("risk", expr("background + triggered"))


def _get_observation_period(
    records: DataFrame, until: datetime.date | None
) -> tuple[int, int]:
    """Return the last day, in days since the Unix epoch, and the number of observed days."""
    observed_days = count_by_day(records, []).filter(
        col("day") <= (until or datetime.date.today())
    )
    last_day, num_days = observed_days.agg(
        unix_date(nvl(lit(until), F.max("day"))), F.count("*")
    ).first()
    return last_day or 0, num_days or 1


def _compute_terms(
    counts: DataFrame, last_day: int, num_days: int, city: City
) -> DataFrame:
    """Compute every term for cell-days with a nearby offence and for all cells on the next day."""
    grid = generate_all_cells(counts.sparkSession, city)
    neighbourhood_counts = (
        expand_to_neighbours(counts)
        .join(grid, CELL, "left_semi")
        .groupBy(*CELL, "t")
        .agg(
            expr("sum(if(dx = 0 AND dy = 0, count, 0)) AS here"),
            expr("sum(if(dx = 0 AND dy = 0, 0, count)) AS around"),
        )
    )
    next_day_rows = grid.selectExpr(
        *CELL, f"{last_day + 1} AS t", "0L AS here", "0L AS around"
    )
    partition_sql = "PARTITION BY cell_x, cell_y"
    # Exclude the current day from each level to avoid leakage: a lone offence would predict itself.
    level_exprs = [
        f"(sum({zone}) OVER ({partition_sql}) - {zone}) / {num_days} AS level_{zone}"
        for zone in _ZONES
    ]
    trigger_exprs = [
        f"coalesce(sum({zone}) OVER ({partition_sql} ORDER BY t"
        f" RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING), 0) AS {term}"
        for term, (zone, min_lag, max_lag) in TRIGGER_TERMS.items()
    ]
    cell_days = neighbourhood_counts.union(next_day_rows.filter(counts.exists()))
    return cell_days.selectExpr("*", "1 AS constant", *level_exprs, *trigger_exprs)


def _compute_exposures(
    terms: DataFrame, last_day: int, num_cell_days: int
) -> dict[str, float]:
    """Sum each term over all cells and observed days, omitting terms with zero exposure."""
    sums = terms.selectExpr(
        *(f"sum({zone}) AS level_{zone}" for zone in _ZONES),
        *(
            f"sum({zone} * greatest(least({max_lag}, {last_day} - t) - {min_lag} + 1, 0)) AS {term}"
            for term, (zone, min_lag, max_lag) in TRIGGER_TERMS.items()
        ),
        f"max({num_cell_days}) AS constant",
    )
    return {
        term: float(total) for term, total in sums.first().asDict().items() if total
    }


def _fit_poisson_model(
    events: DataFrame, exposures: dict[str, float], max_steps: int = 200
) -> dict[str, float]:
    """Maximise the Poisson likelihood and return the offence count attributed to each term."""
    if not exposures:
        return {}
    term_names = list(exposures)
    scale = np.array(list(exposures.values()))
    events = checkpoint(events.groupBy(*term_names).agg(F.sum("here").alias("here")))
    attributed_counts = np.full(
        len(term_names), exposures["level_here"] / len(term_names)
    )
    for _ in range(max_steps):
        neg_hessian = _compute_negative_hessian(
            events, term_names, attributed_counts / scale
        ) / np.outer(scale, scale)
        gradient = neg_hessian @ attributed_counts - 1
        step = _newton_step(neg_hessian, gradient, lowest=-0.95 * attributed_counts)
        attributed_counts += step
        if gradient @ step < 0.05:
            return dict(zip(term_names, attributed_counts.tolist()))
    raise RuntimeError(f"The risk model has not converged in {max_steps} steps.")


def _compute_negative_hessian(
    events: DataFrame, term_names: list[str], rates: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood's negative Hessian with respect to the rates in one aggregation."""
    intensity_sql = " + ".join(
        f"{rate}D * {name}" for name, rate in zip(term_names, rates.tolist())
    )
    weighted = events.selectExpr("*", f"here / pow({intensity_sql}, 2) AS weight")
    upper_indices = np.triu_indices(len(term_names))
    sums = weighted.selectExpr(
        *(
            f"sum(weight * {term_names[i]} * {term_names[j]})"
            for i, j in zip(*upper_indices)
        )
    )
    neg_hessian = np.zeros((len(term_names), len(term_names)))
    neg_hessian[upper_indices] = neg_hessian.T[upper_indices] = sums.first()
    return neg_hessian


def _newton_step(
    neg_hessian: np.ndarray, gradient: np.ndarray, lowest: np.ndarray
) -> np.ndarray:
    """Maximise the quadratic approximation by coordinate ascent, keeping every rate positive."""
    step = np.zeros_like(gradient)
    for _ in range(300):
        for i, row in enumerate(neg_hessian):
            step[i] = max(
                lowest[i], step[i] + (gradient[i] - row @ step) / max(row[i], 1e-300)
            )
    return step
