"""Jobs that fit a model. Prediction jobs train on data before 2018 and score the rest."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.temporal import parse_hour
from blotter.functions.text import is_arrest
from blotter.models import beats, forecasts, posts, profiles
from blotter.models.arrests import ArrestModel
from blotter.models.boundaries import DistrictMap
from blotter.models.categories import DescriptionClassifier, PlaceTimeClassifier
from blotter.models.risk import RiskModel
from blotter.operators.typed import with_day, with_listed_flag
from blotter.sources.tables import read_incidents, read_table

_EARLIER = "day < DATE '2018-01-01'"
_LATER = "day >= DATE '2018-01-01'"


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout record's category from location and hour, alongside the actual label."""
    records = with_day(read_incidents(spark, data_dir).filter("category IS NOT NULL"))
    scored = PlaceTimeClassifier.fit(records.filter(_EARLIER)).predict(
        records.filter(_LATER)
    )
    hour = parse_hour("time_text").alias("hour")
    return scored.select("record_id", "category", hour, "predicted")


def predict_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout record's arrest probability, alongside the actual outcome."""
    records = with_day(read_incidents(spark, data_dir).filter("resolution IS NOT NULL"))
    scored = ArrestModel.fit(records.filter(_EARLIER)).predict(records.filter(_LATER))
    return scored.select(
        "record_id", "category", is_arrest().alias("arrested"), "probability"
    )


def classify_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category from the description for holdout and unlabelled records."""
    records = with_day(read_incidents(spark, data_dir))
    to_score = records.filter(f"category IS NULL OR {_LATER}")
    scored = DescriptionClassifier.fit(records.filter(_EARLIER)).predict(to_score)
    return scored.select("record_id", "descript", "category", "predicted")


def predict_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the district from coordinates for holdout records and those without a known one."""
    districts = read_table(spark, data_dir, "districts")
    records = with_listed_flag(with_day(read_incidents(spark, data_dir)), districts)
    to_score = records.filter(f"NOT listed OR {_LATER}")
    scored = DistrictMap.fit(records.filter(f"listed AND {_EARLIER}")).predict(to_score)
    return scored.select("record_id", "x", "y", "pddistrict", "predicted")


def forecast_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's daily record counts for 2018 a year ahead, to plan staffing."""
    districts = read_table(spark, data_dir, "districts")
    return forecasts.forecast_district_daily_counts(
        read_incidents(spark, data_dir), districts
    )


def forecast_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 50 busiest grid cells for each month of 2018, to direct patrols."""
    return forecasts.hotspots(read_incidents(spark, data_dir))


def self_exciting_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day burglaries per grid cell, assuming each burglary raises nearby risk."""
    return RiskModel.fit(read_incidents(spark, data_dir)).next_day()


def patrol_post_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate 20 patrol posts to minimise the distance from incidents to their nearest post."""
    return posts.locate_city_posts(read_incidents(spark, data_dir))


def district_median_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's geometric median, which minimises mean distance to its incidents."""
    return posts.locate_district_posts(read_incidents(spark, data_dir))


def balanced_patrol_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each district into contiguous, compact, load-balanced beats and allocate officers."""
    districts = read_table(spark, data_dir, "districts")
    return beats.build_patrol_beats(read_incidents(spark, data_dir), districts)


def address_hour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into four groups by hour-of-day distribution, to schedule patrols."""
    return profiles.cluster_addresses(read_incidents(spark, data_dir))
