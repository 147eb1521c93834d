"""Job that publishes the legacy retrospective daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions.frames import round_doubles
from barloom.market import Market
from barloom.operators import bars, retrospective
from barloom.session import materialize
from barloom.sources.store import TableLayout, Store

DAILY_TABLE = TableLayout("daily_indicators", by=("date",), folders=("month_start",))
PLACES = 3


def build_daily_table(market: Market, store: Store, *, hour: int = 15) -> DataFrame:
    """Publish the daily table rounded to three decimal places, and return it unrounded.

    Some columns depend on a symbol's full history, so every run overwrites the whole table.
    """
    daily_bars = bars.daily_bars(market.session())
    indicators_df = materialize(
        retrospective.daily_table(daily_bars, hour), "daily-table"
    )
    store.table(DAILY_TABLE).replace(round_doubles(indicators_df, PLACES))
    return indicators_df
