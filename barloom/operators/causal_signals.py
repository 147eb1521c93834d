"""Point-in-time wavelet and volume-cycle signals, computed at each cutoff from its own history window only.

Both transforms look ahead within a series and are anchored at its start, so no cutoff can reuse another's values.
Rather than copying the history for each cutoff, a symbol's bars are shuffled once per block of dates, and the task
transforms them once per distinct window start. Only the last few coefficients are computed for every cutoff.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    repartition_for_compute,
    explode,
    comma_join,
    select,
)
from barloom.functions.numeric import price_range
from barloom.functions.signals import (
    WindowEndWaveletFeatures,
    window_end_cycle_features,
    daubechies,
)
from barloom.operators.calendar import Calendar, filter_date_range
from barloom.operators.point_in_time import HistoryWindow

CYCLE_COLUMNS = (
    "daily_cycle",
    "weekly_cycle",
    "cycle_difference",
    "volume_cycle_z_scores",
    "daily_volume_cycle_strength",
    "weekly_volume_cycle_strength",
)
WAVELET_COLUMNS = tuple(
    f"{series}_detail_{signal}"
    for series in ("v", "range_volatility", "std_volatility")
    for signal in ("1_anomaly", "4_anomaly", "1_to_4_ratio")
)
SIGNAL_COLUMNS = (*CYCLE_COLUMNS, *WAVELET_COLUMNS)

_MIN_BARS = 70  # one weekly cycle
_BATCH_CUTOFFS = 1024


def signals_at_cutoffs(
    session_df: DataFrame, calendar: Calendar, history: HistoryWindow
) -> DataFrame:
    """Compute ``SIGNAL_COLUMNS`` at the last bar of the window for each symbol and cutoff with enough history."""
    wavelet_features = WindowEndWaveletFeatures(daubechies(8))
    min_bars = max(history.min_bars, _MIN_BARS)
    days = np.repeat(np.array(calendar.dates, "datetime64[D]"), clock.SLOTS_PER_DAY)
    minutes = 60 * clock.FIRST_CUTOFF.hour + clock.SLOT_MINUTES * (
        np.arange(len(days)) % clock.SLOTS_PER_DAY
    )
    cutoffs = (days + minutes.astype("timedelta64[m]")).astype("datetime64[us]")
    in_calendar = (cutoffs >= np.datetime64(calendar.start)) & (
        cutoffs <= np.datetime64(calendar.end)
    )
    blocks = np.where(
        in_calendar,
        (days - np.datetime64(calendar.first)).astype(int) // history.block_days,
        -1,
    )
    window_start_dates = days - history.days

    def compute_block_signals(bars: pa.Table) -> pa.Table:
        bars, in_block = bars.sort_by("ts"), blocks == bars["block"][0].as_py()
        ts, volumes, ranges, closes = (
            bars[name].to_numpy() for name in ("ts", "v", "span", "c")
        )
        returns = closes[1:] / closes[:-1] - 1
        starts, ends = np.searchsorted(
            ts, window_start_dates[in_block]
        ), np.searchsorted(ts, cutoffs[in_block])
        has_min_bars = ends - starts >= min_bars
        starts, lengths = starts[has_min_bars], (ends - starts)[has_min_bars, None]
        values = np.empty((len(starts), len(SIGNAL_COLUMNS)))
        for batch in (
            slice(offset, offset + _BATCH_CUTOFFS)
            for offset in range(0, len(starts), _BATCH_CUTOFFS)
        ):
            unique_starts, inverse_indices = np.unique(
                starts[batch], return_inverse=True
            )
            series = [
                (
                    x.take(
                        unique_starts[:, None] + np.arange(window_lengths.max()),
                        mode="clip",
                    ),
                    inverse_indices[:, None],
                    window_lengths,
                )
                for x, window_lengths in (
                    (volumes, lengths[batch]),
                    (ranges, lengths[batch]),
                    (returns, lengths[batch] - 1),
                )
            ]
            wavelet_columns = (
                column for windows in series for column in wavelet_features.of(*windows)
            )
            values[batch] = np.hstack(
                [*window_end_cycle_features(*series[0]), *wavelet_columns]
            )
        columns = {
            name: pa.array(column, mask=~np.isfinite(column))
            for name, column in zip(SIGNAL_COLUMNS, values.T)
        }
        symbol = pa.repeat(bars["symbol"][0], len(values))
        return pa.table(
            {"symbol": symbol, "cutoff": cutoffs[in_block][has_min_bars], **columns}
        )

    bars = filter_date_range(
        session_df, calendar.first - timedelta(history.days), calendar.last
    )
    day_offset = f"datediff(date, {clock.datetime_literal(calendar.first)})"
    max_day_offset = max((calendar.last - calendar.first).days, 0)
    start_offset = f"greatest({day_offset}, 0)"
    end_offset = f"least({day_offset} + {history.days}, {max_day_offset})"
    block_bars = explode(
        bars,
        "block",
        f"sequence({start_offset} div {history.block_days}, {end_offset} div {history.block_days})",
    )
    block_bars = select(
        block_bars, "symbol", "block", "ts", "v", "c", span=price_range("h", "l", "c")
    )
    schema = f"symbol string, cutoff timestamp_ntz, {comma_join(f'{name} double' for name in SIGNAL_COLUMNS)}"
    return (
        repartition_for_compute(block_bars, "symbol", "block")
        .groupBy("symbol", "block")
        .applyInArrow(compute_block_signals, schema)
    )
