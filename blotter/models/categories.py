"""Predict a record's category from its place and time or from its description."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    when,
)

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import parse_hour
from blotter.models.bayes import NaiveBayes
from blotter.operators.grid import encode_cell_id
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import weighted_mode
from blotter.operators.typed import with_coordinates
from blotter.workspace import checkpoint

_PLACE_TIME_COLUMNS = ["_hour", "_area", "_cell"]
_PLACE_TIME_FEATURES = "array('hour ' || _hour, _area || ' ' || _cell) AS features"


@dataclass(frozen=True)
class PlaceTimeClassifier:
    """Naive Bayes classifier that predicts the category from the hour and grid cell.

    Falls back to the district when a record has no valid coordinates. Using both features would
    double-count the location, which lowers held-out accuracy.
    """

    bayes: NaiveBayes
    city: City = CITY

    @classmethod
    def fit(
        cls, training: DataFrame, smoothing: float = 100, city: City = CITY
    ) -> Self:
        """Fit the model on raw records with a non-null category."""
        examples = (
            _with_place_time_columns(training.filter("category IS NOT NULL"), city)
            .groupBy(*_PLACE_TIME_COLUMNS, col("category").alias("label"))
            .count()
        )
        return cls(
            NaiveBayes.fit(examples.selectExpr("*", _PLACE_TIME_FEATURES), smoothing),
            city,
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, scoring each distinct hour and place only once."""
        keyed = _with_place_time_columns(records, self.city)
        distinct_inputs = (
            keyed.select(*_PLACE_TIME_COLUMNS)
            .distinct()
            .selectExpr("*", _PLACE_TIME_FEATURES)
        )
        predictions = broadcast_if_small(
            self.bayes.predict(distinct_inputs, *_PLACE_TIME_COLUMNS)
        )
        return keyed.join(predictions, _PLACE_TIME_COLUMNS, "left").select(
            *records.columns, "predicted"
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.bayes.weights.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, city: City = CITY) -> Self:
        """Load a saved model. ``city`` must match the one used for fitting."""
        return cls(NaiveBayes(spark.read.parquet(path)), city)


@dataclass(frozen=True)
class DescriptionClassifier:
    """Case-insensitive classifier that predicts the category from the description.

    Most descriptions are standard phrases, so those seen often enough in training map to their most
    frequent category in a lookup table. The rest fall back to bag-of-words naive Bayes.
    """

    phrases: DataFrame
    bayes: NaiveBayes

    @classmethod
    def fit(
        cls, training: DataFrame, min_phrase_count: int = 3, smoothing: float = 100
    ) -> Self:
        """Fit the model on raw records with a non-null category."""
        text_counts = checkpoint(
            _with_normalized_text(training.filter("category IS NOT NULL"))
            .groupBy("text", col("category").alias("label"))
            .count()
        )
        phrases = (
            text_counts.groupBy("text")
            .agg(
                weighted_mode("label").alias("predicted"),
                F.sum("count").alias("sightings"),
            )
            .filter(col("sightings") >= min_phrase_count)
            .drop("sightings")
        )
        return cls(phrases, NaiveBayes.fit(_with_word_features(text_counts), smoothing))

    def predict(self, records: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, scoring each distinct description only once."""
        keyed = _with_normalized_text(records)
        texts = checkpoint(
            keyed.select("text").distinct().join(self.phrases, "text", "left")
        )
        unmatched = texts.filter("predicted IS NULL").select(
            "text", sha2("text", 256).alias("key")
        )
        bayes_predictions = unmatched.join(
            self.bayes.predict(_with_word_features(unmatched), "key"), "key"
        ).drop("key")
        predictions = broadcast_if_small(
            texts.filter("predicted IS NOT NULL").union(bayes_predictions)
        )
        return keyed.join(predictions, "text", "left").select(
            *records.columns, "predicted"
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.phrases.write.parquet(f"{path}/phrases")
        self.bayes.weights.write.parquet(f"{path}/words")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        word_model = NaiveBayes(spark.read.parquet(f"{path}/words"))
        return cls(spark.read.parquet(f"{path}/phrases"), word_model)


def _with_place_time_columns(records: DataFrame, city: City) -> DataFrame:
    """Add the non-null hour, cell and area columns used by ``PlaceTimeClassifier``."""
    geocoded = with_coordinates(records).withColumns(city.cell())
    in_bounds = city.bounds.holds("lon", "lat")
    district = concat_ws(" ", lit("district"), "pddistrict")
    return geocoded.withColumns(
        {
            "_hour": coalesce(parse_hour("time_text"), lit(-1)),
            "_cell": when(in_bounds, encode_cell_id()).otherwise(0),
            "_area": when(in_bounds, "cell").otherwise(district),
        }
    )


def _with_normalized_text(records: DataFrame) -> DataFrame:
    return records.withColumn("text", expr("coalesce(lower(descript), '')"))


def _with_word_features(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all("text", lit(r"[\p{L}\p{N}]+"), 0)
    return texts.withColumn("features", array_distinct(words))
