"""Scopes: per-column filter conditions that define the part of a table a run reads or overwrites.

A condition is a single value, a list of values, a ``Span`` or a ``Prefix``. Two lists match their Cartesian product.
For specific combinations, use a slash-separated composite key: ``{"date/bucket": ["2024-01-02/7", "2024-03-05/1"]}``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import clock
from barloom.functions.frames import aggregate, comma_join

# Maps each period-start column to its unit in Spark's `trunc`.
PERIODS = {"week_start": "WEEK", "month_start": "MONTH", "year_start": "YEAR"}

# Matches partition values that Spark does not escape in directory names.
_PLAIN_NAME = re.compile(r"[\w-]+", re.ASCII)


@dataclass(frozen=True)
class Span:
    """An inclusive range of dates or cutoffs from ``first`` to ``last``. A bound of None is unbounded."""

    first: date | None = None
    last: date | None = None


@dataclass(frozen=True)
class Prefix:
    """A condition that matches strings starting with ``text``."""

    text: str


def in_scope(scope: Mapping[str, object]) -> Column:
    """Return a predicate that is true for rows matching every condition in the scope."""
    return (
        reduce(
            and_,
            (_build_key_predicate(key, condition) for key, condition in scope.items()),
        )
        if scope
        else F.lit(True)
    )


def filter_to_scope(rows: DataFrame, **scope: object) -> DataFrame:
    """Return the rows that match the scope."""
    return rows.filter(in_scope(scope))


def get_covering_scope(rows: DataFrame, *keys: str) -> dict[str, list]:
    """Collect each key's distinct values into a scope. Intended for low-cardinality keys such as dates and hours."""
    return (
        aggregate(
            rows,
            [],
            **{key: f"sort_array(collect_set({_key_to_sql(key)}))" for key in keys},
        )
        .first()
        .asDict()
    )


def get_key_columns(*keys: str) -> set[str]:
    """Return the columns referenced by the given scope keys."""
    return {column for key in keys for column in key.split("/")}


def build_week_span(first_week: date | None, last_week: date | None) -> Span:
    """Return the date range from ``first_week`` through the end of ``last_week``. Both must be Mondays, if given."""
    for week_start in (first_week, last_week):
        if week_start and week_start.weekday():
            raise ValueError(
                f"a week must start on a Monday, not on {week_start:%A %Y-%m-%d}"
            )
    return Span(first_week, last_week and last_week + timedelta(6))


def build_hour_scope(start: datetime, end: datetime) -> dict[str, object]:
    """Return a scope on ``date`` and ``hour`` from the clock hour of ``start`` through that of ``end``."""
    if start.date() == end.date():
        return {"date": start.date(), "hour": list(range(start.hour, end.hour + 1))}
    return {
        "date": Span(start.date(), end.date()),
        clock.at_hour("date", "hour"): Span(clock.hour_start(start), end),
    }


def build_partition_predicate(condition: object) -> Callable[[str], bool] | None:
    """Return a predicate on partition directory values, or None if the condition is unsupported or prunes nothing."""
    if isinstance(condition, Span):
        if condition == Span() or isinstance(
            condition.first or condition.last, datetime
        ):
            return None
        return (
            lambda value: str(condition.first or date.min)
            <= value
            <= str(condition.last or date.max)
        )
    values = {str(value) for value in get_condition_values(condition)}
    return values.__contains__ if all(map(_PLAIN_NAME.fullmatch, values)) else None


def get_condition_values(condition: object) -> list:
    """Return a condition's values as a list."""
    return list(condition) if isinstance(condition, (list, tuple, set)) else [condition]


def to_period_condition(date_condition: object, column: str) -> object:
    """Convert a date condition to a condition on one of the ``PERIODS`` columns."""

    def get_period_start(day: date) -> date:
        if column == "week_start":
            return day - timedelta(day.weekday())
        return (
            day.replace(day=1)
            if column == "month_start"
            else day.replace(month=1, day=1)
        )

    if isinstance(date_condition, Span):
        return Span(
            date_condition.first and get_period_start(date_condition.first),
            date_condition.last,
        )
    return {get_period_start(day) for day in get_condition_values(date_condition)}


def _key_to_sql(key: str) -> str:
    """Return the SQL expression for a scope key, concatenating the columns of a composite key."""
    return f"concat_ws('/', {comma_join(key.split('/'))})" if "/" in key else key


def _build_key_predicate(key: str, condition: object) -> Column:
    if isinstance(condition, Span):
        bounds = ((">=", condition.first), ("<=", condition.last))
        return F.expr(
            " AND ".join(
                f"{key} {op} {clock.datetime_literal(bound)}"
                for op, bound in bounds
                if bound
            )
            or "true"
        )
    if isinstance(condition, Prefix):
        return F.col(key).startswith(condition.text)
    values = get_condition_values(condition)
    if values and isinstance(values[0], date):
        return F.expr(f"{key} IN ({comma_join(map(clock.datetime_literal, values))})")
    return F.expr(_key_to_sql(key)).isin(values)
