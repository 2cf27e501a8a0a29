"""Tests for local time conversion, rounding and parsing of manually entered timestamps."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from radiotrace.functions import clock
from radiotrace.functions.solar import with_twilight
from radiotrace.session import settings as session_settings
from tests.support import STUDY, assert_rows, local, table, utc


def evaluate(spark, data_type, values, expression):
    df = table(spark, f"i int, x {data_type}", list(enumerate(values)))
    return df.select("i", expression.alias("y")).toArrow().sort_by("i")["y"].to_pylist()


@pytest.mark.parametrize(
    ("unit", "cases"),
    [
        (
            "1 hours",
            {"01 10:29:59": "01 10:00", "01 10:30": "01 11:00", "01 23:30": "02 00:00"},
        ),
        ("6 hours", {"01 14:59:59": "01 12:00", "01 15:00": "01 18:00"}),
        ("4 minutes", {"01 10:01:59.999999": "01 10:00", "01 10:02": "01 10:04"}),
        ("7 minutes", {"01 10:57:59": "01 10:56", "01 10:58": "01 11:00"}),
        ("5 hours", {"01 21:59": "01 20:00", "01 22:00": "02 00:00"}),
        (
            "2 days",
            {"01 23:59": "01 00:00", "02 00:00": "03 00:00", "31 11:59": "31 00:00"},
        ),
    ],
)
def test_rounds_half_up_to_nearest_boundary(spark, unit, cases):
    instants = [local(f"2023-05-{text}") for text in cases]
    rounded = evaluate(
        spark, "timestamp", instants, clock.round_local_time("x", STUDY.zone, unit)
    )
    assert rounded == [
        datetime.fromisoformat(f"2023-05-{text}") for text in cases.values()
    ]


def test_day_boundaries_reset_each_month(spark):
    round_expr = clock.round_local_time("x", STUDY.zone, "2 days")
    assert evaluate(spark, "timestamp", [local("2023-05-31 13:00")], round_expr) == [
        datetime(2023, 6, 1)
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    moments=strategies.lists(
        strategies.datetimes(datetime(1960, 1, 1), datetime(2035, 1, 1)),
        min_size=1,
        max_size=30,
    ),
    hours=strategies.integers(1, 24),
)
def test_rounding_matches_brute_force(spark, moments, hours):
    instants = [utc(moment.isoformat()) for moment in moments]

    def find_nearest(instant):
        local_time = instant.astimezone(ZoneInfo(STUDY.zone)).replace(tzinfo=None)
        midnight = datetime.combine(local_time, datetime.min.time())
        boundaries = [midnight + timedelta(hours=h) for h in (*range(0, 24, hours), 24)]
        return min(
            reversed(boundaries), key=lambda boundary: abs(boundary - local_time)
        )

    round_expr = clock.round_local_time("x", STUDY.zone, f"{hours} hours")
    assert evaluate(spark, "timestamp", instants, round_expr) == [
        find_nearest(t) for t in instants
    ]


@pytest.mark.parametrize("unit", ["0 hours", "2 weeks", "90 minutes", "soon"])
def test_rejects_unsupported_rounding_unit(spark, unit):
    with pytest.raises(ValueError):
        clock.round_local_time("x", STUDY.zone, unit)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_local_timestamps_and_dates_ignore_session_time_zone(spark, session_zone):
    cases = {
        "2023-06-01 8:05": utc("2023-06-01 12:05"),
        "2023-06-01 08:05": utc("2023-06-01 12:05"),
        "2023-03-12 2:30": utc("2023-03-12 07:30"),
        "2023-11-05 1:30": utc("2023-11-05 05:30"),
        **dict.fromkeys(
            ["2023-02-30 8:05", "2023-06-01 24:00", "2023-06-01 8:5", "lost", ""]
        ),
        **dict.fromkeys(
            ["2023-06-01 8:05\n", " 2023-06-01 8:05", "2023-06-01 8:05:00", None]
        ),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        parsed = evaluate(
            spark, "string", cases, clock.parse_local_timestamp(F.col("x"), STUDY.zone)
        )
        late_evening = [utc("2024-01-02 03:00"), utc("1969-12-31 03:00")]
        dates = evaluate(
            spark, "timestamp", late_evening, clock.local_date("x", STUDY.zone)
        )
    assert parsed == list(cases.values())
    assert dates == [date(2024, 1, 1), date(1969, 12, 30)]


def test_parses_station_timestamps_as_utc(spark):
    cases = {
        "2023-06-01 08:05:09": utc("2023-06-01 08:05:09"),
        "2023-06-01T08:05:09.25Z": utc("2023-06-01 08:05:09.25"),
        **dict.fromkeys(
            ["2023-06-01", "2023-06-01 08:05:09+02:00", "2023-13-01 08:05:09", "Time"]
        ),
    }
    assert evaluate(spark, "string", cases, clock.parse_utc("x")) == list(
        cases.values()
    )


def test_twilight_handles_summer_winter_polar_day_and_invalid_coordinates(spark):
    summer = date(2023, 6, 21)
    winter = date(2024, 1, 28)
    expected = [
        (
            summer,
            -78.12,
            38.98,
            local("2023-06-21 05:16:09"),
            local("2023-06-21 21:14:47"),
        ),
        (
            winter,
            -78.12,
            38.98,
            local("2024-01-28 06:55:29"),
            local("2024-01-28 17:57:33"),
        ),
        (summer, 0.0, 80.0, None, None),
        (summer, 0.0, 90.0, None, None),
        (summer, 200.0, 40.0, None, None),
        (summer, None, 40.0, None, None),
    ]
    locations = table(spark, "local_date date, lon double, lat double", expected)
    assert_rows(with_twilight(locations), expected)
