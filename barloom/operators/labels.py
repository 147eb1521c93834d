"""Forward-return labels: the maximum, minimum and closing return after an alert, over four horizons.

An alert's price *path* covers the bars from 10:00 to the close, through the fourth weekday after the alert; holidays
count as weekdays. ``_max`` and ``_min`` are relative to the path's first open, and ``_pct`` to the alert price. All
twelve labels are null if there is no bar by the next weekday's close.

Matching alerts to later bars is a range join, rewritten here as an equi-join: one short path is built per symbol and
weekday, then evaluated once per distinct start slot of that day's alerts. Only the outcomes are joined to the alerts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import clock
from barloom.functions.frames import (
    aggregate,
    with_columns,
    explode,
    repartition_for_memory,
    salted_lookup_join,
    select,
    struct,
)
from barloom.functions.numeric import finite_or_null, relative_difference
from barloom.operators.bars import OHLCV, resample
from barloom.session import get_broadcast_threshold, estimate_size_bytes

# Day horizons end at the close N weekdays later; hour horizons span N traded hours.
DAY_HORIZONS = {"one": 1, "three": 3}
HOUR_HORIZONS = {"twoH": 2, "fourH": 4}
HORIZONS = (*DAY_HORIZONS, *HOUR_HORIZONS)
LABELS = tuple(
    f"{horizon}_{metric}" for horizon in HORIZONS for metric in ("max", "min", "pct")
)

PATH_WEEKDAYS = 4
PATH_DAYS = 6  # maximum number of calendar days spanned by four weekdays
_FIRST_MINUTE = clock.FULL_HOURS[0] * 60


@dataclass(frozen=True)
class PathSpec:
    """Defines price paths of ``minutes``-minute bars. Every possible bar has a consecutive slot index (``place``).

    A path starts at the bar containing the cutoff or, if ``causal``, at the first bar starting at or after the cutoff.
    """

    minutes: int
    causal: bool = False

    @property
    def _per_day(self) -> int:
        return (clock.CLOSE_MINUTE - _FIRST_MINUTE) // self.minutes

    def _place_in_day(self, minute: str, rounding_func: str = "floor") -> str:
        return f"int({rounding_func}(({minute} - {_FIRST_MINUTE}) / {self.minutes}))"

    @property
    def first_place(self) -> str:
        """SQL for the intraday slot index at which the path for a row's ``cutoff`` starts."""
        minute = "hour(cutoff) * 60 + minute(cutoff) + second(cutoff) / 60"
        clamped_slot = f"least(greatest({self._place_in_day(minute, 'ceil' if self.causal else 'floor')}, 0), {self._per_day})"
        return f"if(weekday(cutoff) < 5, {clamped_slot}, {self._per_day})"

    def step(self, day: str, minute: str, **prices: str) -> str:
        """Return SQL for a path element: a struct of a bar's slot and ``o``/``h``/``l``/``c``, or null before 10:00."""
        slot = f"{clock.weekday_number(day)} * {self._per_day} + {self._place_in_day(minute)}"
        return f"if({minute} >= {_FIRST_MINUTE}, {struct(place=slot, **prices)}, NULL)"

    def with_path(self, df: DataFrame, steps: str, weekday_number: str) -> DataFrame:
        """Add the ``path`` starting on ``weekday_number``, built from a sorted ``steps`` array that covers it.

        The path struct holds one array per price field and ``traded``, a bitmask of the slots that have a bar.
        """
        num_slots = (PATH_WEEKDAYS + 1) * self._per_day
        df = with_columns(df, origin=f"{weekday_number} * {self._per_day}")
        df = with_columns(
            df,
            path=f"filter({steps}, s -> s.place >= origin AND s.place < origin + {num_slots})",
        )
        traded_mask = "aggregate(path.place, 0L, (mask, place) -> mask | shiftleft(1L, place - origin))"
        return with_columns(
            df,
            path=struct(
                traded=traded_mask, **{field: f"path.{field}" for field in "ohlc"}
            ),
        )

    def with_horizons(self, df: DataFrame, start_slot: str | None = None) -> DataFrame:
        """Add ``path_start``, the start index in ``path`` for a row's ``cutoff``, and the end index of each horizon.

        ``path_start`` is null if the row cannot be labelled. Pass ``start_slot`` for rows without a cutoff.
        """

        def count_bars_before(slot: object) -> str:
            return f"bit_count(path.traded & (shiftleft(1L, {slot}) - 1))"

        df = with_columns(
            df,
            path_start=count_bars_before(start_slot or self.first_place),
            **{
                f"{name}_end": count_bars_before((days + 1) * self._per_day)
                for name, days in DAY_HORIZONS.items()
            },
        )
        return with_columns(
            df,
            path_start="if(path_start < one_end, path_start, NULL)",
            path_open="get(path.o, path_start)",
            **{
                f"{name}_end": f"least(path_start + {hours * 60 // self.minutes}, bit_count(path.traded))"
                for name, hours in HOUR_HORIZONS.items()
            },
        )


# The "hour" anchor starts a path at the alert's clock hour, so a half-past alert includes the preceding half hour;
# the deployed models were trained that way. The "cutoff" anchor excludes all data from before the alert.
ANCHORS = {"hour": PathSpec(60), "cutoff": PathSpec(clock.SLOT_MINUTES, causal=True)}
HOURLY_PATHS = ANCHORS["hour"]


def label_columns(alert_price: str, data_end: date) -> dict[str, str]:
    """Return SQL for ``LABELS`` and ``label_complete`` (data covers three more weekdays). Requires horizon columns."""
    return _labels(_outcomes(), alert_price, data_end)


def _outcomes() -> dict[str, str]:
    """Return SQL for each horizon's maximum return, minimum return and last close. Requires horizon columns."""
    exprs = {}
    for name in HORIZONS:
        highs, lows, closes = (
            f"slice(path.{field}, path_start + 1, {name}_end - path_start)"
            for field in "hlc"
        )
        exprs[f"_{name}_max"] = relative_difference(f"array_max({highs})", "path_open")
        exprs[f"_{name}_min"] = relative_difference(f"array_min({lows})", "path_open")
        exprs[f"_{name}_close"] = f"try_element_at({closes}, -1)"
    return exprs


def _labels(
    outcomes: Mapping[str, str], alert_price: str, data_end: date
) -> dict[str, str]:
    exprs = {}
    for name in HORIZONS:
        exprs[f"{name}_max"] = outcomes[f"_{name}_max"]
        exprs[f"{name}_min"] = outcomes[f"_{name}_min"]
        exprs[f"{name}_pct"] = relative_difference(
            outcomes[f"_{name}_close"], alert_price
        )
    return {**exprs, "label_complete": is_complete(data_end)}


def is_complete(data_end: date) -> str:
    """Return a SQL predicate for whether data through ``data_end`` covers the longest horizon after ``cutoff``."""
    return f"{clock.add_weekdays('to_date(cutoff)', max(DAY_HORIZONS.values()))} <= {clock.datetime_literal(data_end)}"


def with_labels(
    alerts: DataFrame,
    session: DataFrame,
    data_end: date,
    anchor: str = "hour",
    *,
    skewed: bool = True,
) -> DataFrame:
    """Add the twelve ``LABELS`` and ``label_complete`` to rows with ``symbol``, ``cutoff`` and ``alert_price``.

    Pass ``skewed=False`` to skip salting the join when each symbol and hour is known to have few rows.
    """
    path_spec = ANCHORS[anchor]
    day_keys = ["symbol", "_weekday"]
    keyed_alerts = with_columns(
        alerts,
        _weekday=clock.weekday_number("to_date(cutoff)"),
        _place=path_spec.first_place,
    )
    join_keys = [*day_keys, "_place"]

    # Filtering to alerted symbols only pays off as a broadcast join; otherwise Spark would shuffle before cleaning.
    symbols_df = alerts.select("symbol").distinct()
    if estimate_size_bytes(symbols_df) <= get_broadcast_threshold(alerts.sparkSession):
        session = session.join(F.broadcast(symbols_df), "symbol", "left_semi")
    bucketed_bars = select(
        session,
        "symbol",
        "date",
        "t",
        *OHLCV,
        start=clock.bucket_start(path_spec.minutes),
    )
    # Encode each start slot as a sentinel bar with a negative start, so one shuffle co-locates it with its symbol's bars.
    sentinel_bars = select(
        keyed_alerts, "symbol", date="to_date(cutoff)", start="~_place"
    ).distinct()
    bars = resample(
        repartition_for_memory(
            bucketed_bars.unionByName(sentinel_bars, allowMissingColumns=True), "symbol"
        ),
        "date",
        "start",
    )
    daily_df = aggregate(
        with_columns(bars, _weekday=clock.weekday_number("date")),
        day_keys,
        steps=f"collect_list({path_spec.step('date', 'start', o='o', h='h', l='l', c='c')})",
        places="collect_set(if(start < 0, int(~start), NULL))",
    )
    forward_window = f"OVER (PARTITION BY symbol ORDER BY _weekday RANGE BETWEEN CURRENT ROW AND {PATH_WEEKDAYS} FOLLOWING)"
    alert_days_df = with_columns(
        daily_df, later=f"collect_list(sort_array(steps)) {forward_window}"
    ).filter("size(places) > 0")

    start_slots_df = explode(
        path_spec.with_path(alert_days_df, "flatten(later)", "_weekday"),
        "_place",
        "places",
    )
    outcomes_df = select(
        path_spec.with_horizons(start_slots_df, "_place"), *join_keys, **_outcomes()
    )
    joined_df = (
        salted_lookup_join(keyed_alerts, outcomes_df, join_keys)
        if skewed
        else keyed_alerts.join(outcomes_df, join_keys, "left")
    )
    outcome_cols = {name: name for name in _outcomes()}
    return select(
        joined_df,
        *alerts.columns,
        **_labels(outcome_cols, finite_or_null("alert_price"), data_end),
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows for which ``with_labels`` found a price path."""
    return df.filter("one_max IS NOT NULL")


def filter_unlabelled(df: DataFrame) -> DataFrame:
    """Return the rows for which ``with_labels`` found no price path, dropping the ``LABELS`` columns."""
    return df.filter("one_max IS NULL").drop(*LABELS)
