"""Cleaning, resampling and merging of OHLCV bars.

Duplicate and refetched bars are deduplicated map-side and shuffled by symbol *and* time, so a skewed symbol is spread
across the cluster. Resampling reduces it further, to at most 7 hourly rows and one daily row per trading day, before
any window function runs over its hourly or daily history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    aggregate,
    array,
    with_columns,
    explode,
    latest_per_key,
    select,
    struct,
)
from barloom.functions.numeric import finite_or_null

OHLCV = ("o", "h", "l", "c", "v")
BAR_VALUES = (*OHLCV, "vw", "n")

# A valid bar has finite, positive prices and a finite, non-negative volume. Null where a value is missing.
IS_USABLE = " AND ".join(
    [
        *(f"{price} > 0" for price in "ohlc"),
        "v >= 0",
        *(f"{x} < double('inf')" for x in OHLCV),
    ]
)


def ohlcv(condition: str | None = None) -> dict[str, str]:
    """Return the aggregate expressions that roll bars up into one, optionally filtered by ``condition``."""
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    agg_exprs = {
        "o": "min_by(o, t)",
        "h": "max(h)",
        "l": "min(l)",
        "c": "max_by(c, t)",
        "v": "sum(v)",
    }
    return {name: sql + filter_clause for name, sql in agg_exprs.items()}


def filter_usable_session_rows(bars: DataFrame) -> DataFrame:
    """Keep valid bars that start in the regular session, without deduplicating."""
    return bars.filter(f"{IS_USABLE} AND {clock.in_session('t')}")


def standing_rows(bars: DataFrame) -> DataFrame:
    """Keep the valid row with the highest ``bar_id`` per symbol and start time. Invalid refetches never replace it."""
    valid_bars = bars.filter(IS_USABLE).selectExpr("symbol", "t", "bar_id", *BAR_VALUES)
    return latest_per_key(valid_bars, ["symbol", "t"], "bar_id")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars with ``standing_rows`` and drop ``bar_id``."""
    return standing_rows(bars).drop("bar_id")


def filter_regular_session(deduplicated_bars: DataFrame) -> DataFrame:
    """Filter deduplicated bars to the regular session and add exchange-time columns. Holidays are not removed."""
    session_df = deduplicated_bars.filter(clock.in_session("t"))
    value_exprs = {
        name: finite_or_null(name) if name == "vw" else name for name in BAR_VALUES
    }
    return select(session_df, "symbol", "t", **clock.exchange_clock("t"), **value_exprs)


def session_bars(bars: DataFrame) -> DataFrame:
    """Clean raw bars and filter to the regular session. The result is the input to every equity feature."""
    return filter_regular_session(deduplicate_bars(bars))


def resample(session_df: DataFrame, *bucket_columns: str) -> DataFrame:
    """Aggregate to one bar per symbol and bucket, with its ``bar_count``. Empty buckets are omitted."""
    return aggregate(
        session_df, ["symbol", *bucket_columns], **ohlcv(), bar_count="count(*)"
    )


def hourly_bars(session_df: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and clock hour. The 09:00 bar covers only the first half hour of the session."""
    return with_columns(
        resample(session_df, "date", "hour"), ts=clock.at_hour("date", "hour")
    )


def daily_bars(session_df: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and date."""
    return resample(session_df, "date")


def clock_aligned_bars(session_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Resample to several ``width_minutes`` in one pass. Buckets are aligned to midnight and start at ``ts``."""
    bucketed = with_columns(
        explode(session_df, "width_minutes", array(widths)),
        start=clock.bucket_start("width_minutes"),
    )
    bars = resample(bucketed, "width_minutes", "date", "start")
    return with_columns(
        bars, ts="timestampadd(MINUTE, start, CAST(date AS TIMESTAMP_NTZ))"
    ).drop("start")


def latest_bars(session_df: DataFrame) -> DataFrame:
    """Return the latest session bar for each symbol, which helps to spot stale feeds."""
    return latest_per_key(
        session_df.selectExpr("symbol", "t", "ts", *OHLCV), ["symbol"], "t"
    ).drop("t")


def merge_bars(stored: DataFrame, incoming: DataFrame, revision: int) -> DataFrame:
    """Upsert incoming bars into stored bars, keyed by symbol and start time.

    A fetched bar never overwrites a ``from_page`` bar or one with a higher ``bar_id``. Each side must have one row per
    key. New or changed bars get the given ``revision`` and an ``action`` of 'inserted' or 'updated'; all other bars
    keep their existing ``revision`` and ``action``.
    """
    join_keys = ["symbol", "t"]
    value_struct = struct(*BAR_VALUES)
    target = select(
        stored,
        *join_keys,
        "action",
        "revision",
        was_page="from_page",
        old_id="bar_id",
        old=value_struct,
    )
    source = select(
        incoming, *join_keys, is_page="from_page", new_id="bar_id", new=value_struct
    )
    joined = with_columns(
        target.join(source, join_keys, "full"),
        new="if(NOT is_page AND (was_page OR old_id > new_id), NULL, new)",
    )
    is_unchanged = "new IS NULL OR new <=> old"
    return select(
        joined,
        "symbol",
        "t",
        **{name: f"coalesce(new, old).{name}" for name in BAR_VALUES},
        bar_id="greatest(old_id, new_id)",
        from_page="greatest(was_page, is_page)",
        action=f"CASE WHEN {is_unchanged} THEN action WHEN old IS NULL THEN 'inserted' ELSE 'updated' END",
        revision=f"if({is_unchanged}, revision, {revision:d})",
    )
