"""Configuration shared by all jobs in a study."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Limits:
    """Low-activity thresholds for ping count, node count and RSSI standard deviation."""

    max_pings: int
    max_nodes: int = 2
    sd_below: float = 3.05


@dataclass(frozen=True)
class Study:
    """Configuration for one field season as of a given report day.

    Attributes:
        season: Year in which the tags of interest were deployed.
        report_day: The current, incomplete local day. Reports look back from this date.
        zone: Time zone used for roster timestamps and day boundaries.
        site_lon, site_lat: Location used to compute dawn and dusk, in WGS84 degrees.
        warm_up: Period excluded after a tag's first ping, while the bird is still being handled.
        dusk_margin: How long before dusk birds settle, which marks the end of daylight hours.
        recent_days: Number of complete days covered by the hourly views.
        low_day, low_hour: Thresholds for classifying a day or an hour as stationary.
    """

    season: int = 2023
    report_day: date = date(2023, 6, 20)
    zone: str = "America/New_York"
    site_lon: float = -78.12
    site_lat: float = 38.98
    warm_up: timedelta = timedelta(hours=1)
    dusk_margin: timedelta = timedelta(hours=1)
    recent_days: int = 2
    low_day: Limits = Limits(max_pings=60)
    low_hour: Limits = Limits(max_pings=6)

    @property
    def yesterday(self) -> date:
        """The last complete day before the report day."""
        return self.days_back(1)

    @property
    def survey_months(self) -> tuple[str, ...]:
        """The months in which the receivers are deployed (May and June), as ``yyyy-MM``."""
        return (f"{self.season}-05", f"{self.season}-06")

    def days_back(self, days: int) -> date:
        """Return the date ``days`` days before the report day."""
        return self.report_day - timedelta(days=days)

    def midnight(self, day: date) -> datetime:
        """Return the start of a local date as a UTC datetime."""
        return datetime.combine(day, time(), ZoneInfo(self.zone)).astimezone(
            timezone.utc
        )
