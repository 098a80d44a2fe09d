"""Time ranges and UTC calendar dates, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def instant(text: str) -> Column:
    """Timestamp literal for an ISO date or date-time read as UTC."""
    t = text.strip().replace(" ", "T")
    if len(t) == 10:
        t += "T00:00:00"
    if not (t.endswith("Z") or "+" in t[10:] or "-" in t[10:]):
        t += "Z"
    return F.lit(t).cast("timestamp")


@dataclass(frozen=True)
class TimeRange:
    """Half-open range [start, end) of UTC instants."""

    start: str
    end: str

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return (c >= instant(self.start)) & (c < instant(self.end))

    def label(self) -> str:
        return f"{self.start}_{self.end}".replace(":", "").replace(" ", "T")


# The two snapshot days of the partnership: training and scoring.
TRAINING_DAY = TimeRange("2025-09-23", "2025-09-24")
INFERENCE_DAY = TimeRange("2025-09-24", "2025-09-25")
SEPTEMBER = TimeRange("2025-09-01", "2025-10-01")


def as_range(value: TimeRange | tuple[str, str] | None, default: TimeRange) -> TimeRange:
    if value is None:
        return default
    if isinstance(value, TimeRange):
        return value
    start, end = value
    return TimeRange(start, end)


def utc_date(spark: SparkSession, col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    if zone in ("UTC", "Etc/UTC", "Z", "GMT", "+00:00"):
        return F.to_date(c)
    local = c.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(zone), F.lit("UTC"), local))
