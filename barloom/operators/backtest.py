"""Backtest each alert against every option contract its strategy could have bought.

Matching every alert to the later bars of dozens of contracts would be a large range join. Instead, the returns from
buying at each traded bar's open are computed once, with windows partitioned by contract. Each alert then only looks up
the first bar at or after its cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    CUMULATIVE_FRAME,
    with_columns,
    latest_per_key,
    salted_lookup_join,
    select,
)
from barloom.functions.numeric import simple_return
from barloom.operators.labels import DAY_HORIZONS
from barloom.operators.options import filter_standard_contracts

RETURNS = tuple(
    f"{horizon}_{stat}" for horizon in DAY_HORIZONS for stat in ("max", "min", "pct")
)

_CONTRACT = ["symbol", "contract"]


def contract_returns(alerts: DataFrame, option_bars: DataFrame) -> DataFrame:
    """Return one row per alert and distinct id in its Friday ``contracts``, with its ``position`` and the ``RETURNS``.

    A contract is bought at the open of its first bar with volume that starts at or after the cutoff. If there is none
    that day, ``entry_ts``, ``entry_price`` and the returns are null. It is held through the first or third weekday
    after entry, but never past expiry. Returns are measured to the highest high, the lowest low and the last close.
    """
    # Duplicate ids occur only when both expiries are equal and the whole list repeats, so deduplication keeps positions.
    explode_expr = "posexplode(array_distinct(contracts)) AS (place, contract)"
    alert_contracts = alerts.selectExpr(
        "alert_id", "symbol", "strategy", "cutoff", explode_expr
    )
    lookup_keys = with_columns(
        alert_contracts.select(*_CONTRACT, "cutoff").distinct(), date="to_date(cutoff)"
    )

    valid_bars = with_columns(
        filter_standard_contracts(option_bars),
        symbol="underlying",
        contract="substring(contract, 3)",
    )
    valid_bars = valid_bars.filter(
        "date <= expiration_date AND weekday(expiration_date) = 4"
    )
    dedup_keys = [*_CONTRACT, "date", "t"]
    traded_bars = latest_per_key(
        valid_bars.select(*dedup_keys, "bar_id", *"ohlcv"), dedup_keys, "bar_id"
    ).filter("v > 0")
    entries = _compute_entry_returns(
        traded_bars.join(
            lookup_keys.select(*_CONTRACT).distinct(), _CONTRACT, "left_semi"
        )
    )

    is_first_entry = "cutoff <= entry_ts AND coalesce(earlier_ts < cutoff, true)"
    first_entries = lookup_keys.join(entries, [*_CONTRACT, "date"]).filter(
        is_first_entry
    )
    joined = salted_lookup_join(
        alert_contracts,
        first_entries.drop("date", "earlier_ts"),
        [*_CONTRACT, "cutoff"],
    )
    output_columns = (
        "symbol",
        "strategy",
        "cutoff",
        "entry_ts",
        "entry_price",
        *RETURNS,
    )
    return joined.selectExpr(
        "alert_id", "contract", "place + 1 AS position", *output_columns
    )


def _compute_entry_returns(traded_bars: DataFrame) -> DataFrame:
    """Compute the returns from buying at each bar's open, and ``earlier_ts``, the start of that day's previous bar."""
    rest_of_day_window = "PARTITION BY symbol, contract, date ORDER BY t DESC"
    weekday_window = "PARTITION BY symbol, contract ORDER BY weekday_number RANGE BETWEEN 1 FOLLOWING AND"
    forward_exprs, return_exprs = {}, {}
    for horizon, days in DAY_HORIZONS.items():
        for stat, forward_agg, intraday_agg, combine_fn in (
            ("max", "max(h)", "max(h)", "greatest"),
            ("min", "min(l)", "min(l)", "least"),
            ("pct", "max_by(c, t)", "first(c)", "coalesce"),
        ):
            forward_exprs[f"{horizon}_{stat}"] = (
                f"{forward_agg} OVER ({weekday_window} {days} FOLLOWING)"
            )
            return_exprs[f"{horizon}_{stat}"] = simple_return(
                f"{combine_fn}({horizon}_{stat}, {intraday_agg} OVER ({rest_of_day_window} {CUMULATIVE_FRAME}))",
                "o",
            )
    timestamped_bars = with_columns(
        traded_bars,
        entry_ts=clock.exchange_time("t"),
        weekday_number=clock.weekday_number("date"),
    )
    entry_exprs = {
        "entry_price": "o",
        "earlier_ts": f"lead(entry_ts) OVER ({rest_of_day_window})",
    }
    return select(
        with_columns(timestamped_bars, **forward_exprs),
        *_CONTRACT,
        "date",
        "entry_ts",
        **entry_exprs,
        **return_exprs,
    )
