"""Run all standard analyses in a single pass over the records."""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.analyses import charts
from blotter.analyses.questions import standard_questions
from blotter.operators.ranking import union_with_positions
from blotter.operators.tally import Tally, run_counts_in_one_pass
from blotter.sources.exports import read_exports
from blotter.sources.views import DEFAULT_VIEW, register_view


class Report:
    """Results of all standard analyses.

    Args:
        records: Raw incident records, scanned once when the report is constructed.
        overrides: Count specs that replace or extend the standard ones, keyed by name.

    Attributes:
        results: A typed, ordered DataFrame for each analysis, keyed by name.
    """

    def __init__(
        self, records: DataFrame, overrides: Mapping[str, Tally] | None = None
    ) -> None:
        self._tallies = {**standard_questions(), **(overrides or {})}
        self.results = run_counts_in_one_pass(records, self._tallies)

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        path: str,
        overrides: Mapping[str, Tally] | None = None,
        view: str = DEFAULT_VIEW,
    ) -> Self:
        """Build a report from the CSV exports at ``path``, registering them as ``view`` for SQL."""
        register_view(read_exports(spark, path), view)
        return cls(spark.table(view), overrides)

    def chart_series(self) -> DataFrame:
        """Return the data series for the standard bar charts."""
        return charts.bars(self.results)

    def combined(self) -> DataFrame:
        """Union all results into one table of analysis, 1-based position, string keys and count."""
        max_keys = max(len(spec.keys) for spec in self._tallies.values())
        aliases = [f"key_{index}" for index in range(1, max_keys + 1)]
        sections = {}
        for name, spec in self._tallies.items():
            keys = [f"`{key}`" for key in spec.keys] + ["NULL"] * (
                max_keys - len(spec.keys)
            )
            key_exprs = (
                f"CAST({key} AS string) AS {alias}" for key, alias in zip(keys, aliases)
            )
            ordered = (
                self.results[name]
                if spec.order
                else self.results[name].orderBy(*spec.keys)
            )
            sections[name] = ordered.selectExpr(*key_exprs, "count")
        return union_with_positions(sections, "analysis").orderBy(
            "analysis", "position"
        )

    def write(self, output_dir: str) -> None:
        """Write each analysis and the chart series as CSV to new subfolders of ``output_dir``."""
        for name, result in {
            **self.results,
            "chart_series": self.chart_series(),
        }.items():
            result.write.csv(
                f"{output_dir}/{name}",
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
