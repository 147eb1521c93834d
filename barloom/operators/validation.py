"""Validate published alert prices against the open prices of five-minute bars."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    aggregate,
    with_columns,
    latest_per_key,
    salted_lookup_join,
)
from barloom.functions.numeric import double, finite_or_null, relative_difference
from barloom.operators.bars import IS_USABLE

TOLERANCE = 0.01
REPORT_COLUMNS = ("validation_price", "validation_pct", "validation")


class ValidationFailed(Exception):
    """Raised when at least one alert price does not match the market."""


def five_minute_opens(minute_bars: DataFrame) -> DataFrame:
    """Return each usable five-minute bar's open (``validation_price``) and start (``cutoff``), including corrections."""
    return minute_bars.filter(f"multiplier = 5 AND {IS_USABLE}").selectExpr(
        "symbol",
        f"{clock.exchange_time('t')} AS cutoff",
        "bar_id",
        "o AS validation_price",
    )


def validate_prices(
    alerts: DataFrame, open_prices: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``REPORT_COLUMNS``. An alert passes only if both prices exist, with a relative difference below ``tolerance``."""
    joined = salted_lookup_join(
        alerts,
        latest_per_key(open_prices, ["symbol", "cutoff"], "bar_id"),
        ["symbol", "cutoff"],
    )
    relative_error = (
        f"abs({relative_difference('validation_price', finite_or_null('alert_price'))})"
    )
    return with_columns(
        joined,
        alert_price=finite_or_null("alert_price"),
        validation_pct=relative_error,
        validation=f"if({relative_error} < {double(tolerance)}, 'PASS', 'FAIL')",
    ).selectExpr(*alerts.columns, *REPORT_COLUMNS)


def slot_status(report: DataFrame) -> DataFrame:
    """Count the alerts per cutoff that passed, failed, and failed because the market price was missing."""
    return aggregate(
        report,
        ["cutoff"],
        passed="count_if(validation = 'PASS')",
        failed="count_if(validation = 'FAIL')",
        unpriced="count_if(validation_price IS NULL)",
        slot_ok="bool_and(validation = 'PASS')",
    )


def count_by_status(report: DataFrame) -> dict[str, int]:
    """Return the number of alerts per validation status."""
    return (
        report.selectExpr(
            *[f"count_if(validation = '{s}') AS {s}" for s in ("PASS", "FAIL")]
        )
        .first()
        .asDict()
    )


def raise_on_failures(counts: Mapping[str, int]) -> None:
    """Raise ``ValidationFailed`` if any alert failed."""
    if counts["FAIL"]:
        raise ValidationFailed(
            f"{counts['FAIL']} of {sum(counts.values())} alert prices do not match the market"
        )
