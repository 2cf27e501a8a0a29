"""Civil dawn and dusk from the sunrise equation."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Terms of the sunrise equation. Angles are in degrees unless passed to a trigonometric function;
# times are in days since 2000-01-01 12:00 UTC. Civil twilight is 6 degrees below the horizon.
_SOLAR_TERM_EXPRS = (
    "datediff(local_date, DATE '2000-01-01') + 0.0009D - lon / 360 AS mean_noon",
    "357.5291D + 0.98560028D * mean_noon AS anomaly",
    "anomaly + 1.9148D * sin(radians(anomaly)) + 0.02D * sin(radians(2 * anomaly))"
    " + 0.0003D * sin(radians(3 * anomaly)) + 282.9372D AS ecliptic_lon",
    "asin(sin(radians(23.4397D)) * sin(radians(ecliptic_lon))) AS declination",
    "mean_noon + 0.0053D * sin(radians(anomaly))"
    " - 0.0069D * sin(radians(2 * ecliptic_lon)) AS solar_noon",
    "try_divide(sin(radians(-6)) - sin(radians(lat)) * sin(declination),"
    " cos(radians(lat)) * cos(declination)) AS cos_hour_angle",
    "CASE WHEN abs(lon) <= 180 AND abs(lat) < 90 AND abs(cos_hour_angle) <= 1"
    " THEN degrees(acos(cos_hour_angle)) / 360 END AS half_day",
)
_J2000_EPOCH_SECONDS = 946_728_000


def with_twilight(df: DataFrame) -> DataFrame:
    """Add ``dawn`` and ``dusk`` timestamps computed from ``local_date``, ``lon`` and ``lat``.

    Both are floored to whole seconds. They are null for invalid coordinates, and on polar days
    and nights, when the sun never crosses the civil twilight elevation.
    """
    return df.selectExpr("*", *_SOLAR_TERM_EXPRS).selectExpr(
        *df.columns,
        f"timestamp_seconds(floor((solar_noon - half_day) * 86400) + {_J2000_EPOCH_SECONDS}) AS dawn",
        f"timestamp_seconds(floor((solar_noon + half_day) * 86400) + {_J2000_EPOCH_SECONDS}) AS dusk",
    )
