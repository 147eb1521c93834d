"""Intraday metrics at each full hour: partial daily bars, volume run rates, leaderboards and price lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import clock
from barloom.functions.frames import (
    aggregate,
    array,
    with_columns,
    inline,
    salted_lookup_join,
    select,
    struct,
    top_n_per_group,
)
from barloom.functions.numeric import (
    relative_difference,
    simple_return,
    round_half_even,
)
from barloom.operators.bars import ohlcv

SESSION_HOURS = 7
_CLOSE_LAGS = (1, 3, 5)

# Maps each leaderboard to its ranking metric and whether it sorts descending.
BOARDS = {
    "gainers": ("close_diff", True),
    "losers": ("close_diff", False),
    "most_actives": ("v", True),
    "vdiff_gain": ("v_diff_pct", True),
    "vdiff_loss": ("v_diff_pct", False),
}


def partial_days(session: DataFrame, count_current_hour: bool = False) -> DataFrame:
    """Aggregate a partial daily bar for each symbol and full-hour cutoff that has an earlier bar that day.

    Also adds ``close_1``, ``close_3`` and ``close_5`` (closes lagged by trading days), ``close_diff`` (the return since
    ``close_1``, to four decimals), ``adjusted_volume`` (the volume run rate projected to a full day) and ``v_diff_pct``
    (the run rate relative to the previous day's). The last two are null on a symbol's first two days.
    The run rate is per clock hour since 09:00; ``count_current_hour`` also counts the hour starting at the cutoff.
    """
    partial_bars = array(
        struct(hour=hour, **ohlcv(f"hour < {hour}")) for hour in clock.FULL_HOURS
    )
    daily_df = aggregate(
        session,
        ["symbol", "date"],
        close="max_by(c, t)",
        volume="sum(v)",
        hours=partial_bars,
    )
    window = "OVER (PARTITION BY symbol ORDER BY date)"
    daily_df = with_columns(
        daily_df,
        **{f"close_{lag}": f"lag(close, {lag}) {window}" for lag in _CLOSE_LAGS},
        previous_volume=f"if(row_number() {window} > 2, lag(volume) {window}, NULL)",
    )
    volume_per_hour = f"v / (hour - {clock.OPEN_HOUR - count_current_hour})"
    return with_columns(
        inline(daily_df, "hours")
        .filter("o IS NOT NULL")
        .drop("hours", "close", "volume"),
        cutoff=clock.at_hour("date", "hour"),
        close_diff=round_half_even(simple_return("c", "close_1"), 4),
        adjusted_volume=f"if(previous_volume IS NULL, NULL, {volume_per_hour} * {SESSION_HOURS})",
        v_diff_pct=relative_difference(
            volume_per_hour, f"previous_volume / {SESSION_HOURS}"
        ),
    )


def leaderboards(partial_days_df: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` symbols for each of the ``BOARDS`` at each cutoff, breaking ties by ascending symbol."""
    board_structs = array(
        struct(
            board=repr(board),
            measure=metric,
            sort_key=f"-{metric}" if descending else metric,
        )
        for board, (metric, descending) in BOARDS.items()
    )
    entries_df = inline(partial_days_df, board_structs).filter("measure IS NOT NULL")
    ranked_df = top_n_per_group(
        entries_df, ["cutoff", "board"], "sort_key, symbol", top_n
    )
    return ranked_df.select("cutoff", "board", "position", "symbol", "measure")


def index_excess(session: DataFrame, index_symbol: str) -> DataFrame:
    """Compare each symbol's ``close_diff`` with the index's one-, three- and five-day returns at the same cutoff.

    All three comparisons use the symbol's one-day return divided by 100, for compatibility with the older models.
    """
    return_exprs = {
        f"index_{lag}D": simple_return("c", f"close_{lag}") for lag in _CLOSE_LAGS
    }
    index_df = with_columns(
        partial_days(session.filter(F.col("symbol") == index_symbol)), **return_exprs
    ).select("cutoff", *return_exprs)
    diff_exprs = {
        f"index_diff{suffix}": relative_difference("close_diff / 100", name)
        for name, suffix in zip(return_exprs, ("", "3", "5"))
    }
    joined_df = partial_days(session).join(index_df, "cutoff", "left")
    return select(
        joined_df, "symbol", "cutoff", "close_diff", *return_exprs, **diff_exprs
    )


def with_market_prices(alerts: DataFrame, session: DataFrame) -> DataFrame:
    """Add ``hour_open``, ``prior_hour_close`` and ``day_close`` to each alert. Prices are not forward-filled."""
    hourly_aggs = [
        ohlcv(f"hour = {hour}")
        for hour in range(clock.OPEN_HOUR, clock.OPEN_HOUR + SESSION_HOURS)
    ]
    daily_prices_df = aggregate(
        session.withColumnRenamed("date", "_date"),
        ["symbol", "_date"],
        opens=array(aggs["o"] for aggs in hourly_aggs),
        closes=array(aggs["c"] for aggs in hourly_aggs),
        day_close="max_by(c, t)",
    )
    return select(
        salted_lookup_join(
            with_columns(alerts, _date="to_date(cutoff)"),
            daily_prices_df,
            ["symbol", "_date"],
        ),
        *alerts.columns,
        hour_open=f"get(opens, hour(cutoff) - {clock.OPEN_HOUR})",
        prior_hour_close=f"get(closes, hour(cutoff) - {clock.OPEN_HOUR + 1})",
        day_close="day_close",
    )
