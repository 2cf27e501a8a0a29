"""Train the stationary-tag model and evaluate it on held-out days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.models.stationary import StationaryModel, build_labelled_days, quality
from radiotrace.operators.tracking import filter_before_report_day
from radiotrace.session import checkpoint
from radiotrace.sources.versions import publish
from radiotrace.study import Study


def train_and_score(
    detections: DataFrame,
    checks: DataFrame,
    holdout_start: date,
    folder: str,
    study: Study,
) -> DataFrame:
    """Train on labels before ``holdout_start`` and score the complete days from that date on.

    The model is saved to ``FOLDER/model``, where ``StationaryModel.load`` can read it to score
    later days. Evaluation metrics for the holdout set are published to ``FOLDER/quality``.
    """
    days = checkpoint(
        build_labelled_days(
            filter_before_report_day(detections, study), checks, study.zone
        )
    )
    is_holdout = F.col("local_date") >= holdout_start
    model = StationaryModel.fit(days.filter(~is_holdout))
    model.save(detections.sparkSession, f"{folder}/model")
    scored = model.score(days.filter(is_holdout))
    publish(quality(scored), f"{folder}/quality")
    return scored.select("tag_id", "local_date", "label", "probability", "predicted")
