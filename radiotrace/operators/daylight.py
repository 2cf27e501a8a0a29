"""Twilight times and day/night filters. In daylight, sleep cannot explain a stationary tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_time, round_local_time, shift_timestamp
from radiotrace.functions.solar import with_twilight
from radiotrace.operators.tracking import filter_before_report_day
from radiotrace.scaling.joins import join_lookup, get_shuffle_partitions
from radiotrace.session import checkpoint
from radiotrace.study import Study

_DAYLIGHT_CONDITION = "local_hour >= first_light AND local_hour <= last_light"


def compute_station_twilight(stations: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute dawn and dusk for every station on every local date that has a ping.

    The number of dates is bounded by the date range, so they are passed as a scalar subquery.
    """
    dates = (
        pings.select("local_date").distinct().agg(F.collect_list("local_date")).scalar()
    )
    repartitioned = stations.repartition(
        get_shuffle_partitions(stations.sparkSession), "station_id"
    )
    station_days = repartitioned.withColumn("dates", dates).selectExpr(
        "station_id", "lon", "lat", "explode(dates) AS local_date"
    )
    return with_twilight(station_days).drop("lon", "lat")


def filter_recent_daylight_pings(pings: DataFrame, study: Study) -> DataFrame:
    """Keep pings from recent full days whose ``local_hour`` is in daylight at the study site."""
    first_day = study.days_back(study.recent_days)
    days = pings.sparkSession.range(study.recent_days, numPartitions=1).selectExpr(
        f"date_add(DATE '{first_day}', int(id)) AS local_date",
        f"{study.site_lon}D AS lon",
        f"{study.site_lat}D AS lat",
    )
    # Safe to broadcast: one row per lookback day, regardless of data volume.
    daylight_bounds = F.broadcast(_with_twilight(days, study))
    return (
        _with_local_hour(filter_before_report_day(pings, study, since=first_day), study)
        .filter(F.col("ping_time") > study.midnight(first_day))
        .join(daylight_bounds, "local_date")
        .filter(_DAYLIGHT_CONDITION)
    )


def filter_daylight_pings_by_station(
    pings: DataFrame, stations: DataFrame, study: Study
) -> DataFrame:
    """Keep pings whose ``local_hour`` is in daylight at their tag's station."""
    return _with_station_twilight(
        _with_local_hour(pings, study), stations, study
    ).filter(_DAYLIGHT_CONDITION)


def filter_night_pings_by_station(
    pings: DataFrame, stations: DataFrame, study: Study
) -> DataFrame:
    """Keep pings between dusk and dawn at their tag's station, adding the date the ``night`` began.

    Falls back to the study site's coordinates if a station or its position is unknown.
    """
    site_coords = {"lon": study.site_lon, "lat": study.site_lat}
    return (
        _with_station_twilight(
            pings, stations.dropna(subset=list(site_coords)), study, site_coords
        )
        .filter("ping_time < dawn OR ping_time > dusk")
        .withColumn("night", F.expr("if(ping_time < dawn, local_date - 1, local_date)"))
    )


def _with_station_twilight(
    pings: DataFrame,
    stations: DataFrame,
    study: Study,
    default_coords: dict[str, float] | None = None,
) -> DataFrame:
    """Join twilight times to pings, computing them once per station and date, not per ping."""
    keys = ["station_id", "local_date"]
    station_days = pings.select(*keys).distinct().join(stations, "station_id", "left")
    station_days = (
        station_days.fillna(default_coords) if default_coords else station_days
    ).select(*keys, "lon", "lat")
    return join_lookup(
        pings,
        checkpoint(_with_twilight(station_days, study)),
        keys,
        spread_by="ping_time",
    )


def _with_local_hour(pings: DataFrame, study: Study) -> DataFrame:
    return pings.withColumn(
        "local_hour", round_local_time("ping_time", study.zone, "1 hour")
    )


def _with_twilight(days: DataFrame, study: Study) -> DataFrame:
    """Add ``dawn``, ``dusk`` and the local-time bounds within which an hour counts as daylight."""
    daylight_bounds = {
        "first_light": local_time("dawn", study.zone),
        "last_light": local_time(
            shift_timestamp("dusk", -study.dusk_margin), study.zone
        ),
    }
    return with_twilight(days).withColumns(daylight_bounds).drop("lon", "lat")
