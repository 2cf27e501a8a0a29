"""Classifier that detects stationary tags from one day's pings, trained on field check labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_date
from radiotrace.functions.signal import activity_aggregates
from radiotrace.scaling.sequences import with_row_number
from radiotrace.sources.versions import publish, read_published

# Model features per tag-day. None uses data from after the end of that day.
FEATURES = {
    "pings": "ln(n_pings)",
    "nodes": "ln(n_nodes)",
    "spread": "ln(1 + nvl(sd_rssi, 0))",
    "single_ping": "double(n_pings = 1)",
}


def build_labelled_days(
    detections: DataFrame, checks: DataFrame, zone: str
) -> DataFrame:
    """Aggregate activity per tag-day, with the latest non-null field check result as ``label``."""
    labels = (
        checks.filter("stationary IS NOT NULL")
        .groupBy("tag_id", F.expr("check_date AS local_date"))
        .agg(F.expr("max_by(stationary, check_id) AS label"))
    )
    return (
        detections.groupBy("tag_id", local_date("ping_time", zone).alias("local_date"))
        .agg(*activity_aggregates())
        .join(labels, ["tag_id", "local_date"], "left")
    )


@dataclass(frozen=True)
class StationaryModel:
    """A logistic regression on ``FEATURES``. Without weights it always predicts the base rate."""

    base_rate: float
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, tag_days: DataFrame) -> StationaryModel:
        """Train on the labelled tag-days. Weights are fitted only if both classes are present."""
        examples = tag_days.filter("label IS NOT NULL").select(
            F.expr("double(label) AS label"),
            array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})")).alias(
                "features"
            ),
        )
        [(base_rate,)] = examples.selectExpr("nvl(avg(label), 0D)").collect()
        if base_rate in (0.0, 1.0):
            return cls(base_rate)
        lr_model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
        return cls(
            base_rate,
            lr_model.intercept,
            tuple(lr_model.coefficients.toArray().tolist()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StationaryModel:
        """Load the model most recently saved to ``path``."""
        [row] = read_published(spark, path).collect()
        if row.features != list(FEATURES):
            raise ValueError(
                f"The model in {path} was trained on other features: {row.features}"
            )
        return cls(row.base_rate, row.intercept, tuple(row.weights))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a single-row table."""
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(self.base_rate).alias("base_rate"),
            F.lit(self.intercept).alias("intercept"),
            F.lit(list(FEATURES)).alias("features"),
            F.lit(list(self.weights)).cast("array<double>").alias("weights"),
        )
        publish(model_df, path)

    def score(self, tag_days: DataFrame) -> DataFrame:
        """Add the ``probability`` that the tag was stationary and the ``predicted`` class."""
        terms = [
            f"({w!r}D) * {feature}"
            for w, feature in zip(self.weights, FEATURES.values())
        ]
        log_odds = " + ".join([f"({self.intercept!r}D)", *terms])
        probability = (
            f"1 / (1 + exp(-({log_odds})))" if terms else f"{self.base_rate!r}D"
        )
        scored = tag_days.withColumn("probability", F.expr(probability))
        return scored.withColumn("predicted", F.expr("probability >= 0.5"))


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics: class counts, ``accuracy``, ``brier`` score and ``auc``.

    The area under the ROC curve is the probability that a stationary day scores higher than a
    moving one. It is computed exactly from the rank sum of the stationary days, with tied scores
    assigned their mean rank.
    """
    scores = scored.filter("label IS NOT NULL").selectExpr(
        "probability", "label", "predicted", "xxhash64(*) AS tie_break"
    )
    stats_by_score = (
        with_row_number(scores, ["probability", "tie_break"], "rank")
        .groupBy("probability")
        .agg(
            F.expr("avg(rank) AS rank"),
            F.expr("count_if(label) AS still"),
            F.expr("count_if(NOT label) AS moving"),
            F.expr("count_if(label = predicted) AS correct"),
            F.expr("sum(pow(probability - double(label), 2)) AS error"),
        )
    )
    return stats_by_score.selectExpr(
        "nvl(sum(still), 0) AS n_stationary",
        "nvl(sum(moving), 0) AS n_moving",
        "sum(correct) / sum(still + moving) AS accuracy",
        "sum(error) / sum(still + moving) AS brier",
        "try_divide(try_divide(sum(still * rank), sum(still)) - (sum(still) + 1) / 2, sum(moving))"
        " AS auc",
    )
