"""A DataFrame-backed naive Bayes classifier with no limit on feature or label cardinality."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, expr, log, when

from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import weighted_mode
from blotter.workspace import checkpoint

# Appended to every example, so this feature's counts equal the label counts.
_BIAS_FEATURE = ""


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes classifier.

    Attributes:
        weights: The ``evidence`` for each observed (``feature``, ``label``) pair, and the label's
            ``log_prior``. Both are decimals, so their sums do not depend on row order.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float) -> Self:
        """Fit on ``label``, ``features`` (distinct, non-empty strings) and ``count`` columns.

        Each feature's label distribution is smoothed with ``smoothing`` pseudo-counts distributed
        according to the prior. Rare features therefore carry little weight, and rare labels are
        not inflated as they would be by Laplace smoothing.
        """
        counts = checkpoint(
            _explode_features(examples)
            .groupBy("feature", "label")
            .agg(F.sum("count").alias("count"))
        )
        is_prior = col("feature") == _BIAS_FEATURE
        total_count = counts.filter(is_prior).agg(F.sum("count")).scalar()
        priors = counts.filter(is_prior).select(
            "label", (col("count") / total_count).alias("prior")
        )

        # Evidence is log(smoothed probability / prior), up to a term shared by all labels. It is 0
        # for unseen pairs, so among labels with no evidence only the most frequent can be predicted.
        evidence = when(is_prior, 0).otherwise(
            expr(f"log1p(count / ({smoothing} * prior))")
        )
        fallback_label = counts.filter(is_prior).agg(weighted_mode("label")).scalar()
        pruned_counts = counts.filter(~is_prior | (col("label") == fallback_label))
        weights = pruned_counts.join(priors, "label").select(
            "feature",
            "label",
            evidence.cast("decimal(8, 6)").alias("evidence"),
            log("prior").cast("decimal(8, 6)").alias("log_prior"),
        )
        return cls(weights)

    def predict(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the ``predicted`` label per row, given ``features`` and short, unique ``keys``."""
        # Rows fan out by feature and label, so input size is a poor guide to the partitions needed.
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        return (
            _explode_features(
                df.select(*keys, "features").repartition(num_partitions, *keys)
            )
            .join(broadcast_if_small(self.weights), "feature")
            .groupBy(*keys, "label")
            .agg(expr("sum(evidence) + max(log_prior) AS score"))
            .groupBy(*keys)
            .agg(weighted_mode("label", "score").alias("predicted"))
        )


def _explode_features(df: DataFrame) -> DataFrame:
    features = array_append("features", _BIAS_FEATURE)
    return df.withColumn("feature", explode(features)).drop("features")
