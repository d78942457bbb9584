"""Predict the probability that a record ends in an arrest."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, when

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import parse_hour
from blotter.functions.text import is_arrest
from blotter.operators.typed import with_coordinates
from blotter.workspace import checkpoint

_FEATURE_COLUMNS = ["kind", "dayofweek", "clock_hour", "pddistrict", "zone"]
_ZONES_PER_DEGREE = 50


@dataclass(frozen=True)
class ArrestModel:
    """Logistic regression on category, weekday, hour, district and a coarse zone of the city.

    Identical examples are pre-aggregated into weighted rows, so each optimiser iteration scans the
    distinct combinations instead of every record. Feature hashing fixes the model's size and lets
    it score values that were not seen in training.
    """

    fitted: PipelineModel
    city: City = CITY

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        l2_penalty: float = 1.0,
        city: City = CITY,
        max_steps: int = 1000,
    ) -> Self:
        """Fit the model on raw records with a non-null resolution.

        ``l2_penalty`` applies to the summed loss, so its effect shrinks as the training set grows.
        Raises ``RuntimeError`` if the optimiser reaches ``max_steps`` iterations.
        """
        examples = checkpoint(
            _with_features(training.filter("resolution IS NOT NULL"), city)
            .groupBy(*_FEATURE_COLUMNS, is_arrest().cast("double").alias("label"))
            .count()
        )
        total_count = examples.agg(F.sum("count")).first()[0]
        if total_count is None:
            return cls(PipelineModel([]), city)
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=1 << 15
        )
        regression = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=l2_penalty / total_count,
            standardization=False,
            maxIter=max_steps,
            tol=1e-4,
        )
        pipeline_model = Pipeline(stages=[hasher, regression]).fit(examples)
        if pipeline_model.stages[-1].summary.totalIterations >= max_steps:
            raise RuntimeError(
                f"The arrest model has not converged in {max_steps} steps."
            )
        return cls(pipeline_model, city)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add a ``probability`` column, which is 0.5 if the training set was empty."""
        if not self.fitted.stages:
            return records.withColumn("probability", lit(0.5))
        scored = self.fitted.transform(_with_features(records, self.city))
        arrest_probability = vector_to_array("probability")[1]
        return scored.select(*records.columns, arrest_probability.alias("probability"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.fitted.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, city: City = CITY) -> Self:
        """Load a saved model. ``city`` must match the one used for fitting."""
        return cls(PipelineModel.read().session(spark).load(path), city)


def _with_features(records: DataFrame, city: City) -> DataFrame:
    zone = concat_ws(
        " ", *replace(city, cells_per_degree=_ZONES_PER_DEGREE).cell().values()
    )
    return with_coordinates(records).withColumns(
        {
            "kind": concat_ws(" ", lit("category"), "category"),
            "clock_hour": parse_hour("time_text").cast("string"),
            "zone": when(city.bounds.holds("lon", "lat"), zone),
        }
    )
