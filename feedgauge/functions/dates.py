"""Report periods and weekday arithmetic. Weekdays are Monday to Friday, holidays included."""

from dataclasses import dataclass
from datetime import date, timedelta

from feedgauge.functions.sql import literal

DAILY_WINDOW_DAYS = 15
MONTHLY_WINDOW_DAYS = 365


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def contains(self, column: str) -> str:
        """Return a SQL predicate that tests whether a date is in the period."""
        return f"{column} BETWEEN {literal(self.start)} AND {literal(self.end)}"

    def days(self) -> list[date]:
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def weekdays(self) -> list[date]:
        return [day for day in self.days() if day.weekday() < 5]

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        return sorted({day.replace(day=1) for day in self.days()})

    def years(self) -> list[int]:
        return list(range(self.start.year, self.end.year + 1))


def daily_window(as_of: date, days: int = DAILY_WINDOW_DAYS) -> Period:
    """Return the period covered by the daily report for ``as_of``."""
    return Period(as_of - timedelta(days), as_of)


def monthly_window(as_of: date, days: int = MONTHLY_WINDOW_DAYS) -> Period:
    """Return the period covered by the monthly report for ``as_of``."""
    return Period(as_of - timedelta(days), as_of)


def is_weekday(day: str) -> str:
    return f"weekday({day}) < 5"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def next_weekday(day: str) -> str:
    """Return the next weekday, skipping weekends. ``day`` must be a weekday."""
    return f"date_add({day}, IF(weekday({day}) = 4, 3, 1))"


def previous_weekday(day: str) -> str:
    """Return the previous weekday, skipping weekends. ``day`` must be a weekday."""
    return f"date_sub({day}, IF(weekday({day}) = 0, 3, 1))"


def weekday_number(day: str) -> str:
    """Return a sequential weekday index with no gaps at weekends."""
    weeks = f"(datediff({day}, DATE '1970-01-05') - weekday({day})) DIV 7"
    return f"({weeks} * 5 + weekday({day}))"
