"""The trading calendar: weekdays excluding holidays, each with twelve half-hour cutoffs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import clock
from barloom.functions.frames import comma_join
from barloom.operators.bars import filter_usable_session_rows

DateRange = tuple[date, date]
EMPTY_DATE_RANGE = (date(1970, 1, 4), date(1970, 1, 3))

_MAX_RANGES = 32


@dataclass(frozen=True)
class Calendar:
    """The cutoffs of all trading days from ``start`` to ``end``, inclusive."""

    start: datetime
    end: datetime
    holidays: frozenset[date] = frozenset()

    @classmethod
    def between(
        cls,
        lower_bound: date,
        upper_bound: date,
        holidays: frozenset[date] = frozenset(),
    ) -> Calendar:
        """Create a calendar between two bounds, each either a whole date or a single cutoff."""
        start = (
            lower_bound
            if isinstance(lower_bound, datetime)
            else datetime.combine(lower_bound, clock.FIRST_CUTOFF)
        )
        end = (
            upper_bound
            if isinstance(upper_bound, datetime)
            else datetime.combine(upper_bound, clock.LAST_CUTOFF)
        )
        return cls(start, end, holidays)

    @property
    def first(self) -> date:
        return self.start.date()

    @property
    def last(self) -> date:
        return self.end.date()

    @property
    def dates(self) -> list[date]:
        """The trading dates, in ascending order."""
        days = (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )
        return [day for day in days if day.weekday() < 5 and day not in self.holidays]

    @property
    def last_cutoff(self) -> datetime:
        """The last cutoff on a trading day, or ``end`` if there is no trading day."""
        return min(
            self.end,
            datetime.combine(max(self.dates, default=self.last), clock.LAST_CUTOFF),
        )

    def is_holiday(self, day: str) -> str:
        """Return a SQL predicate that is true when ``day`` is an exchange holiday."""
        return (
            f"{day} IN ({comma_join(map(clock.datetime_literal, sorted(self.holidays)))})"
            if self.holidays
            else "false"
        )

    def is_trading_day(self, day: str) -> str:
        """Return a SQL predicate that is true when ``day`` is one of this calendar's trading dates."""
        in_range = f"{day} >= {clock.datetime_literal(self.first)} AND {day} <= {clock.datetime_literal(self.last)}"
        return f"({in_range} AND weekday({day}) < 5 AND NOT {self.is_holiday(day)})"

    def week_opening(self, monday: str) -> str:
        """Return a SQL expression for ``monday``, or the following Tuesday if it is a holiday."""
        return f"if({self.is_holiday(monday)}, date_add({monday}, 1), {monday})"

    def on_each_date(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per trading ``date``."""
        date_sequence = f"sequence({clock.datetime_literal(self.first)}, {clock.datetime_literal(self.last)})"
        return df.selectExpr("*", f"explode({date_sequence}) AS date").filter(
            self.is_trading_day("date")
        )

    def cutoffs(self, spark: SparkSession) -> DataFrame:
        """Return one row per cutoff, with the anchor date of its option week and the position exit dates."""
        slots = spark.range(
            clock.slot_at_or_after(self.start), clock.slot_at_or_before(self.end) + 1
        )
        cutoffs = clock.with_hour_columns(
            slots.selectExpr(f"{clock.slot_cutoff('id')} AS cutoff")
        )
        return cutoffs.filter(self.is_trading_day("date")).selectExpr(
            "cutoff",
            "date",
            f"{self.week_opening(clock.week_start('date_sub(date, 1)'))} AS week_anchor",
            f"{clock.add_weekdays('date', 1)} AS exit_1d",
            f"{clock.add_weekdays('date', 3)} AS exit_3d",
        )


def session_span(bars: DataFrame) -> DateRange:
    """Return the first and last date with a session bar, or ``EMPTY_DATE_RANGE`` if there is none."""
    min_millis, max_millis = (
        filter_usable_session_rows(bars).selectExpr("min(t)", "max(t)").first()
    )
    return (
        EMPTY_DATE_RANGE
        if min_millis is None
        else (
            clock.to_exchange_datetime(min_millis).date(),
            clock.to_exchange_datetime(max_millis).date(),
        )
    )


def extend_span(span: DateRange, dates: Sequence[date]) -> DateRange:
    """Extend a date range to include ``dates``."""
    all_dates = [*dates, *(() if span == EMPTY_DATE_RANGE else span)]
    return (min(all_dates), max(all_dates)) if all_dates else span


def shift_date(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping the result to ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def expand_dates(
    dates: Iterable[date], days_before: int, days_after: int
) -> list[date]:
    """Expand each date by ``days_before`` and ``days_after``, and return the distinct dates in order."""
    return sorted(
        {
            shift_date(day, offset)
            for day in dates
            for offset in range(-days_before, days_after + 1)
        }
    )


def holiday_dates(holidays: DataFrame) -> frozenset[date]:
    """Collect the holiday table into a set. It has at most one row per calendar day, regardless of market data size."""
    return frozenset(
        row.holiday_date for row in holidays.select("holiday_date").collect()
    )


def filter_date_range(
    df: DataFrame,
    start_date: date | None,
    end_date: date | None,
    epoch_millis: str = "t",
) -> DataFrame:
    """Filter rows to an inclusive range of exchange dates, using predicates that are pushed down to the scan."""
    if start_date is not None:
        df = df.filter(f"{epoch_millis} >= {_midnight_epoch_millis(start_date)}")
    if end_date is not None:
        df = df.filter(
            f"{epoch_millis} < {_midnight_epoch_millis(end_date + timedelta(1))}"
        )
    return df


def filter_near_dates(bars: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter bars to the ascending ``dates``, using range predicates on ``t`` that are pushed down to the scan.

    Only the widest gaps are excluded, so bars from other dates remain if more than ``_MAX_RANGES`` ranges are needed.
    """
    widest_gaps = sorted(
        ((later - earlier).days, earlier, later) for earlier, later in pairwise(dates)
    )[1 - _MAX_RANGES :]
    bounds = sorted(
        [
            *dates[:1],
            *(
                day
                for width, *endpoints in widest_gaps
                if width > 1
                for day in endpoints
            ),
            *dates[-1:],
        ]
    )
    ranges = (
        (
            _midnight_epoch_millis(start_date),
            _midnight_epoch_millis(shift_date(end_date, 1)),
        )
        for start_date, end_date in zip(bounds[::2], bounds[1::2])
    )
    return bars.filter(
        " OR ".join(f"t >= {start} AND t < {end}" for start, end in ranges) or "false"
    )


def _midnight_epoch_millis(day: date) -> int:
    return clock.to_epoch_millis(datetime(day.year, day.month, day.day))
