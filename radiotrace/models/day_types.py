"""Unsupervised clustering of tag-days into activity types, without hand-tuned thresholds."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.session import checkpoint, run_concurrently

_FEATURE_EXPRS = ("ln(n_pings)", "ln(n_nodes)", "nvl(sd_rssi, 0)")


def cluster_days(
    daily_df: DataFrame, n_clusters: int = 3, n_starts: int = 4
) -> DataFrame:
    """Add a ``cluster`` column to daily activity, numbered from 0 by ascending mean node count.

    K-means runs on the standardised log ping count, log node count and RSSI standard deviation. It
    can converge to a poor local optimum, so the best of several initialisations is kept.
    """
    daily_df = checkpoint(daily_df)
    [feature_stats] = daily_df.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}), min({feature}) < max({feature}))"
            for feature in _FEATURE_EXPRS
        )
    ).collect()
    scaled_exprs = [
        f"({feature} - ({mean!r}D)) / {stddev!r}D"
        for feature, (mean, stddev, has_variance) in zip(_FEATURE_EXPRS, feature_stats)
        if has_variance
    ]
    if not scaled_exprs:
        return daily_df.withColumn("cluster", F.lit(0))
    features_df = daily_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )

    estimators = (
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=5e-3)
        for seed in range(n_starts)
    )
    models = run_concurrently(
        daily_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    predictions_df = min(
        models, key=lambda model: model.summary.trainingCost
    ).transform(features_df)

    clusters = (
        predictions_df.groupBy("prediction")
        .agg(F.expr("avg(n_nodes) AS nodes"))
        .collect()
    )
    sorted_clusters = sorted(clusters, key=lambda row: (row.nodes, row.prediction))
    rank_map_entries = ", ".join(
        f"{row.prediction}, {rank}" for rank, row in enumerate(sorted_clusters)
    )
    return predictions_df.selectExpr(
        *daily_df.columns, f"map({rank_map_entries})[prediction] AS cluster"
    )
