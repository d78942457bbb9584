"""Data for the standard bar charts. Rendering is left to the caller's plotting library."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from blotter.analyses import questions
from blotter.operators.ranking import union_with_positions
from blotter.operators.tally import (
    Tally,
    largest_first,
    smallest_first,
    run_counts_in_one_pass,
)
from blotter.sources.local import collect_to_pandas


class Chart(NamedTuple):
    """Bar chart of a single-key count, ordered by count and then by label, nulls last."""

    question: Callable[[], Tally]
    tallest_first: bool = False
    logarithmic: bool = False

    def bars(self, counts: DataFrame) -> DataFrame:
        """Return the ``label``, ``count`` and ``height`` of each bar, in plot order."""
        order = largest_first if self.tallest_first else smallest_first
        height = expr("log10(count)" if self.logarithmic else "double(count)")
        return (
            counts.toDF("label", "count")
            .withColumn("height", height)
            .orderBy(*order("label"))
        )


CHARTS = {
    "category_counts": Chart(
        questions.category_counts, tallest_first=True, logarithmic=True
    ),
    "district_counts": Chart(
        questions.district_counts, tallest_first=True, logarithmic=True
    ),
    "months_by_volume": Chart(questions.months_by_volume),
    "hours_by_volume": Chart(questions.hours_by_volume),
}


def chart_series(records: DataFrame) -> DataFrame:
    """Compute the bars of all standard charts in a single scan of the raw records."""
    return bars(
        run_counts_in_one_pass(
            records, {name: chart.question() for name, chart in CHARTS.items()}
        )
    )


def bars(counts_by_chart: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per bar from precomputed counts: chart, 1-based position, label, count, height."""
    series = {name: chart.bars(counts_by_chart[name]) for name, chart in CHARTS.items()}
    return union_with_positions(series, "chart").orderBy("chart", "position")


def local_charts(series: DataFrame, max_bars: int = 100_000) -> dict[str, pd.DataFrame]:
    """Collect each chart's bars into a pandas DataFrame in plot order, ready for ``plot.bar``."""
    pdf = collect_to_pandas(series, max_bars).sort_values("position")
    return {
        name: pdf[pdf["chart"] == name].drop(columns="chart").reset_index(drop=True)
        for name in CHARTS
    }
