"""Time periods for filtering table reads and pruning partitions."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.clock import (
    DAY,
    HOUR,
    TimestampLike,
    epoch_hour,
    epoch_micros,
    duration_micros,
    add_duration,
)
from cartwake.operators.selection import filter_time_range

HOURS_PER_DAY = DAY // HOUR


@dataclass(frozen=True)
class Period:
    """An inclusive time range from `start` to `end`, restricted to the given epoch `hours`.

    Omitted fields impose no restriction. Lake tables list only the partitions in the period, so
    read cost does not grow with the table's history.
    """

    start: TimestampLike | None = None
    end: TimestampLike | None = None
    hours: frozenset[int] | None = None

    @classmethod
    def of_dates(cls, start: date | None, end: date | None) -> Self:
        """Return a period covering whole UTC dates from `start` to `end`, inclusive."""
        return cls(
            start and datetime.combine(start, time.min),
            end and datetime.combine(end, time.max),
        )

    @classmethod
    def around(
        cls, df: DataFrame, time_column: str, margin: timedelta = timedelta(0)
    ) -> Self:
        """Return a period covering the hours within `margin` of any timestamp in `df`.

        Only distinct hours are collected, so the result is bounded by time span, not row count.
        Unlike a min/max range, the set stays small when one clock is off by years.
        """
        bounds = (
            epoch_hour(add_duration(time_column, sign * margin)) for sign in (-1, 1)
        )
        hours_df = df.select(F.explode(F.sequence(*bounds))).distinct()
        return cls(hours=frozenset(row[0] for row in hours_df.collect()))

    @classmethod
    def dates_in(cls, df: DataFrame, time_column: str) -> Self:
        """Return a period covering the whole UTC dates present in `df`."""
        days = {hour // HOURS_PER_DAY for hour in cls.around(df, time_column).hours}
        return cls(hours=frozenset(hour for day in days for hour in _hours_in_day(day)))

    def touches_hour(self, hour: int) -> bool:
        """Return whether the period overlaps the given epoch hour."""
        return (
            (self.hours is None or hour in self.hours)
            and (
                self.start is None
                or hour >= epoch_micros(self.start) // duration_micros(HOUR)
            )
            and (
                self.end is None
                or hour <= epoch_micros(self.end) // duration_micros(HOUR)
            )
        )

    def touches_day(self, day: int) -> bool:
        """Return whether the period overlaps the given epoch day."""
        return any(map(self.touches_hour, _hours_in_day(day)))

    def select(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter `df` to the rows whose `time_column` falls within the period."""
        if self.hours is not None:
            df = df.filter(epoch_hour(time_column).isin(sorted(self.hours)))
        return filter_time_range(df, time_column, self.start, self.end)


ALL_TIME = Period()


def _hours_in_day(day: int) -> range:
    return range(day * HOURS_PER_DAY, (day + 1) * HOURS_PER_DAY)
