"""Inclusive date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from `start` to `end`, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}:{self.end}"

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing `day`."""
        month_start = day.replace(day=1)
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        return cls(month_start, next_month_start - timedelta(days=1))

    @property
    def label(self) -> str:
        """A path-safe name for the period."""
        return f"{self.start}_{self.end}"

    def covers(self, column: str) -> Column:
        """Test whether a date or timestamp column is in the period. Supports predicate pushdown."""
        return F.col(column).cast("date").between(self.start, self.end)

    def days(self) -> list[date]:
        """Return every date in the period, in order."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def months(self) -> list[Period]:
        """Split the period at calendar month boundaries."""
        days_by_month = [
            list(days) for _, days in groupby(self.days(), lambda day: day.month)
        ]
        return [Period(days[0], days[-1]) for days in days_by_month]

    def full_weeks(self) -> Period:
        """Trim the period to complete Monday-to-Sunday weeks."""
        monday = self.start + timedelta(days=-self.start.weekday() % 7)
        sunday = self.end - timedelta(days=self.end.isoweekday() % 7)
        if monday > sunday:
            raise ValueError(f"no full week lies between {self.start} and {self.end}")
        return Period(monday, sunday)

    def following_month(self) -> Period:
        """Return the one-month period starting the day after `end`.

        If `end` is the last day of a month, this is the next calendar month.
        """
        start = self.end + timedelta(days=1)
        return Period(start, self.end + timedelta(days=Period.month_of(start).end.day))


# Default analysis period for the jobs.
STUDY_PERIOD = Period(date(2022, 9, 1), date(2022, 10, 31))
