"""Log-distance path loss models and RSSI-based tag position estimation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import to_micros
from radiotrace.functions.geometry import METRES_PER_DEGREE, distance_m
from radiotrace.operators.roster import get_active_tags, with_deployment_times
from radiotrace.operators.sightings import get_final_window_pings
from radiotrace.operators.tracking import get_tracked_pings
from radiotrace.scaling.buckets import apply_in_buckets
from radiotrace.scaling.intervals import flatten_intervals, join_spans
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.session import checkpoint
from radiotrace.study import Study


class PathLossModel(NamedTuple):
    """The model ``rssi = intercept + slope * log10(metres)``, with its ``rmse`` in decibels."""

    intercept: float
    slope: float
    rmse: float


# Typical values for a small tag near the ground, used as the prior for a study's own fit.
OPEN_GRASSLAND = PathLossModel(intercept=-40.0, slope=-25.0, rmse=4.0)
# A fit with this many samples has the same weight as its prior.
PRIOR_SAMPLES = 10

_FIT_COLUMNS = {
    "tag_id": "string",
    "last_ping": "bigint",
    "n_nodes": "bigint",
    "lon": "double",
    "lat": "double",
    "radius_m": "double",
    "residual_db": "double",
}
_TAG_POWER_SD_DB = 3.0
# Typical distance from a tag to the weighted centroid of the nodes that detect it, as a fraction
# of their longest estimated range.
_SPREAD_AMONG_NODES = 0.25
_GRID_OFFSETS = np.linspace(-1.0, 1.0, 41)
_NODE_BATCH_SIZE = 256


def fit_path_loss(
    detections: DataFrame, roster: DataFrame, node_map: DataFrame, study: Study
) -> DataFrame:
    """Fit a least-squares regression of RSSI on log distance for each station.

    Samples are the pings in the warm-up period after each release, when the bird's position is
    known. If releases overlap, the later roster entry takes precedence. A fit requires at least
    three samples and two distinct distances.
    """
    releases = with_deployment_times(roster, study.zone).dropna(
        subset=["tag_id", "deployed_at", "longitude", "latitude"]
    )
    intervals = releases.selectExpr(
        "tag_id",
        "struct(roster_row, longitude, latitude) AS release",
        "unix_micros(deployed_at) + 1 AS start",
        f"start + {to_micros(study.warm_up)} AS stop",
    )
    spans = checkpoint(
        flatten_intervals(intervals, "tag_id", "release").select("*", "release.*")
    )
    spans = spans.drop("release")
    pings = join_spans(
        detections, spans, "tag_id", "ping_time", "inner", small=fits_broadcast(spans)
    )
    distance = distance_m("longitude", "latitude", "lon", "lat")
    return (
        join_lookup(pings, node_map, ["node_id"], spread_by="ping_time")
        .withColumn("x", F.log10(F.greatest(distance, F.lit(1.0))))
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr(
                "if(count(*) >= 3 AND min(x) < max(x), regr_slope(rssi, x), NULL) AS slope"
            ),
            F.expr("struct(avg(x) AS x, avg(rssi) AS rssi) AS mean"),
            F.expr("struct(var_pop(x) AS x, var_pop(rssi) AS rssi) AS variance"),
        )
        .selectExpr(
            "station_id",
            "n_samples",
            "mean.rssi - slope * mean.x AS intercept",
            "slope",
            "sqrt(abs(variance.rssi - slope * slope * variance.x)) AS rmse",
        )
    )


def shrink_path_loss(
    path_loss: DataFrame, nodes: DataFrame, prior: PathLossModel = OPEN_GRASSLAND
) -> DataFrame:
    """Add to ``nodes`` the regularized path loss parameters for each node's ``station_id``.

    Each station's fit is shrunk towards the study-wide fit, which is shrunk towards ``prior``.
    Shrinkage decreases as the sample count grows. Fits without a negative slope are ignored.
    """
    valid_fits = path_loss.where("slope < 0")

    def shrink_to_prior(
        weighted_sum: str, n_samples: str, prior_mean: Column
    ) -> Column:
        total, n = (F.expr(f"nvl({value}, 0)") for value in (weighted_sum, n_samples))
        return (total + PRIOR_SAMPLES * prior_mean) / (n + PRIOR_SAMPLES)

    means = [
        shrink_to_prior(
            f"sum(n_samples * {name})", "sum(n_samples)", F.lit(value)
        ).alias(name)
        for name, value in prior._asdict().items()
    ]
    study_fit = valid_fits.agg(F.struct(*means)).scalar()
    return nodes.join(valid_fits, "station_id", "left").withColumns(
        {
            name: shrink_to_prior(f"n_samples * {name}", "n_samples", study_fit[name])
            for name in PathLossModel._fields
        }
    )


def estimate_tag_positions(
    window_pings: DataFrame,
    node_map: DataFrame,
    path_loss: DataFrame,
    prior: PathLossModel = OPEN_GRASSLAND,
    range_limits_m: tuple[float, float] = (10.0, 10_000.0),
) -> DataFrame:
    """Estimate one position per tag from its mean RSSI at the mapped nodes that detected it.

    Candidate positions are weighted by the likelihood of the observed RSSI, allowing for variation
    in tag transmit power, and by their proximity to the nodes' weighted centroid. The estimate is
    their weighted mean, which remains stable when only one or two nodes leave the bearing
    ambiguous; the radius then reflects that uncertainty.

    Args:
        window_pings: Pings from a window in which each tag was stationary, with ``latest_ping``.
        path_loss: The result of ``fit_path_loss``; see ``shrink_path_loss`` for it and ``prior``.
        range_limits_m: The minimum and maximum range inferred from an RSSI value. Ranges set the
            origin and extent of the search; the RSSI values themselves are never clipped.

    Returns:
        ``tag_id``, ``last_ping``, ``n_nodes``, ``lon``, ``lat``, ``radius_m`` (the expected error)
        and ``residual_db`` (the RMS difference between observed and predicted RSSI).
    """
    calibrated_nodes = shrink_path_loss(checkpoint(path_loss), node_map, prior)
    signals = checkpoint(
        window_pings.groupBy(
            "tag_id", F.unix_micros("latest_ping").alias("last_ping"), "node_id"
        )
        .agg(F.expr("avg(rssi) AS rssi"))
        .join(calibrated_nodes, "node_id")
        .select(
            "tag_id",
            "last_ping",
            "node_id",
            "rssi",
            "lon",
            "lat",
            *PathLossModel._fields,
        )
    )
    schema = ", ".join(" ".join(column) for column in _FIT_COLUMNS.items())

    def fit_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_tag_positions(pdf, range_limits_m)

    positions = apply_in_buckets(
        signals,
        ["tag_id"],
        signals.count(),
        fit_bucket,
        schema,
        rows_worth_a_task=1_000,
    )
    return positions.withColumn("last_ping", F.timestamp_micros("last_ping"))


def estimate_last_positions(
    detections: DataFrame,
    roster: DataFrame,
    node_map: DataFrame,
    study: Study,
    window: str = "1 hours",
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``estimate_tag_positions`` on each active tag's final window and flag ``lost`` tags.

    A tag is lost if it was deployed before yesterday and has no detection since the start of
    yesterday. Pings dated after the report day are clock errors and are ignored. A tag that was
    never detected, or last detected only by unmapped nodes, keeps its row with a null position.
    """
    detections_to_date = detections.where(
        F.col("ping_time") < study.midnight(study.days_back(-1))
    )
    final_pings = get_final_window_pings(
        get_tracked_pings(detections_to_date, roster, study, tags=tags),
        study.zone,
        window,
    )
    final_pings = checkpoint(
        final_pings.select("tag_id", "latest_ping", "node_id", "rssi")
    )
    positions = estimate_tag_positions(
        final_pings, node_map, fit_path_loss(detections, roster, node_map, study)
    )
    active_tags = get_active_tags(roster, study.season).select("tag_id", "deploy_date")
    if tags is not None:
        active_tags = active_tags.where(F.col("tag_id").isin(list(tags)))
    no_recent_ping = F.coalesce(
        F.col("last_ping") < study.midnight(study.yesterday), F.lit(True)
    )
    last_pings = final_pings.selectExpr("tag_id", "latest_ping AS last_ping").distinct()
    return (
        active_tags.join(last_pings, "tag_id", "left")
        .join(positions.drop("last_ping"), "tag_id", "left")
        .fillna(0, ["n_nodes"])
        .withColumn("lost", no_recent_ping & (F.col("deploy_date") < study.yesterday))
        .drop("deploy_date")
    )


def _fit_tag_positions(
    signals: pd.DataFrame, range_limits_m: tuple[float, float]
) -> pd.DataFrame:
    signals = signals.sort_values(
        ["tag_id", "rssi", "node_id"], ascending=[True, False, True]
    )
    values = signals[["lon", "lat", "rssi", "intercept", "slope", "rmse"]].to_numpy()
    last_pings = signals["last_ping"].to_numpy()
    positions = [
        (
            tag_id,
            last_pings[indices[0]],
            len(indices),
            *_locate(*values[indices].T, range_limits_m),
        )
        for tag_id, indices in signals.groupby("tag_id").indices.items()
    ]
    return pd.DataFrame(positions, columns=list(_FIT_COLUMNS))


def _locate(
    lon: np.ndarray,
    lat: np.ndarray,
    rssi: np.ndarray,
    intercept: np.ndarray,
    slope: np.ndarray,
    rmse: np.ndarray,
    range_limits_m: tuple[float, float],
) -> tuple[float, float, float, float]:
    """Estimate a position by coarse-to-fine grid search, given nodes in descending RSSI order.

    Positions are complex numbers in metres east and north. A node mapped out of range of the others
    is treated as an outlier: it is excluded from the fit but included in the residual.
    """
    metres_per_lon_degree = METRES_PER_DEGREE * max(
        np.cos(np.radians(np.median(lat))), 1e-6
    )
    nodes = (lon - lon[0]) * metres_per_lon_degree + 1j * (
        lat - lat[0]
    ) * METRES_PER_DEGREE
    ranges = 10 ** np.clip((rssi - intercept) / slope, *np.log10(range_limits_m))
    median_position = np.median(nodes.real) + 1j * np.median(nodes.imag)
    is_inlier = np.abs(nodes - median_position) <= 3 * ranges.max()
    is_inlier[np.argmax(is_inlier)] = True
    centroid = np.average(nodes, weights=is_inlier / ranges)
    max_range = ranges[is_inlier].max()
    precision = is_inlier / np.maximum(rmse, 1.0) ** 2

    def compute_residuals(candidates: np.ndarray, batch: slice) -> np.ndarray:
        distances = np.maximum(np.abs(candidates[:, None] - nodes[batch]), 1.0)
        return rssi[batch] - intercept[batch] - slope[batch] * np.log10(distances)

    estimate, half_width = centroid, 2 * max_range
    for _ in range(2):
        candidates = (
            estimate
            + half_width * (_GRID_OFFSETS[:, None] + 1j * _GRID_OFFSETS).ravel()
        )
        cost, residual_sum = np.zeros((2, len(candidates)))
        for start in range(0, len(nodes), _NODE_BATCH_SIZE):
            batch = slice(start, start + _NODE_BATCH_SIZE)
            residuals = compute_residuals(candidates, batch)
            cost += residuals**2 @ precision[batch]
            residual_sum += residuals @ precision[batch]
        cost -= residual_sum**2 / (precision.sum() + _TAG_POWER_SD_DB**-2)
        cost += np.abs((candidates - centroid) / (_SPREAD_AMONG_NODES * max_range)) ** 2
        weights = np.exp((cost.min() - cost) / 2)
        estimate = np.average(candidates, weights=weights)
        radius = np.sqrt(
            np.average(np.abs(candidates - estimate) ** 2, weights=weights)
        )
        half_width = max(3 * radius, half_width / 10)
    rms_residual = np.sqrt(
        np.mean(compute_residuals(np.array([estimate]), slice(None)) ** 2)
    )
    return (
        lon[0] + estimate.real / metres_per_lon_degree,
        lat[0] + estimate.imag / METRES_PER_DEGREE,
        radius,
        rms_residual,
    )
