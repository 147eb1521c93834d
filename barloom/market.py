"""Inputs shared by all jobs: market data tables, ticker universes and the trading calendar."""

from __future__ import annotations

from copy import copy
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.series import Series
from barloom.operators import features
from barloom.operators.bars import filter_regular_session, session_bars
from barloom.operators.calendar import (
    Calendar,
    DateRange,
    holiday_dates,
    session_span,
    filter_date_range,
)
from barloom.operators.point_in_time import HistoryWindow
from barloom.sources.arrivals import Arrivals, FileDelivery, detect_changed_dates
from barloom.sources.schemas import TABLE_SCHEMAS
from barloom.sources.store import Store


class Market:
    """The input tables, read from ``<folder>/<table>.parquet`` unless passed in as DataFrames.

    ``benchmark`` is the symbol used as a proxy for the whole market. ``index`` is the main index fund, whose options
    give the market-wide put/call ratio.
    """

    BENCHMARK = "ZMKT"
    INDEX = "ZIDX"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        benchmark: str = BENCHMARK,
        index: str = INDEX,
        **tables: DataFrame,
    ):
        if unknown := set(tables) - set(TABLE_SCHEMAS):
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self.benchmark = benchmark
        self.index = index
        self._tables = tables
        self._given = frozenset(tables)
        self._bars_are_standing = False
        self._span: DateRange | None = None

    def table(self, name: str) -> DataFrame:
        """Return a raw input table. Its file listing is cached on first use and refreshed after each ``arrivals``."""
        if name not in self._tables:
            if self.folder is None:
                raise ValueError(
                    f"no folder and no DataFrame was given for the table {name!r}"
                )
            self._tables[name] = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._tables[name]

    def arrivals(self, name: str, store: Store, job: str) -> Arrivals:
        """Return the data from files added to an input table since the last checkpoint of ``job`` in ``store``.

        A table passed as a DataFrame has no files to track, so bars are compared by date and other rows are all new.
        """
        checkpoint_name = f"{job}/{name}"
        if self.folder is not None and name not in self._given:
            self._tables.pop(name, None)
            return FileDelivery(
                store, checkpoint_name, {name: f"{self.folder}/{name}.parquet"}
            ).of(name)
        df = self.table(name)
        return (
            detect_changed_dates(store, checkpoint_name, df)
            if "bar_id" in df.columns
            else Arrivals(df, False, lambda: None)
        )

    def session(self) -> DataFrame:
        """Return cleaned half-hour bars for the regular session."""
        return (
            filter_regular_session(self.table("bars"))
            if self._bars_are_standing
            else session_bars(self.table("bars"))
        )

    def half_hours(self) -> Series:
        """Return the half-hour session bars as one series per symbol."""
        return Series.of(self.session(), source=self.table("bars"))

    def session_minutes(self) -> DataFrame:
        """Return cleaned one-minute bars for the regular session."""
        return session_bars(self.table("minute_bars").filter("multiplier = 1"))

    def minutes(self) -> Series:
        """Return the one-minute session bars as one series per symbol."""
        return Series.of(
            self.session_minutes(),
            source=self.table("minute_bars").filter("multiplier = 1"),
        )

    def with_standing_bars(self, bars: DataFrame, span: DateRange) -> Market:
        """Return a copy backed by stored bars that are already validated and deduplicated, with a known ``span``."""
        market = self._with(bars=bars)
        market._bars_are_standing, market._span = True, span
        return market

    def only(self, symbols: DataFrame) -> Market:
        """Return a copy with the half-hour and minute bars filtered to ``symbols``."""
        table_names = ("bars", "minute_bars")
        return self._with(
            **{
                name: self.table(name).join(symbols, "symbol", "left_semi")
                for name in table_names
            }
        )

    def _with(self, **tables: DataFrame) -> Market:
        market = copy(self)
        market._tables, market._given = self._tables | tables, self._given.union(tables)
        return market

    def alerts(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return logged alerts deduplicated by ``alert_id``, optionally within an inclusive date range."""
        alerts = self.table("alert_log")
        if start_date:
            alerts = alerts.filter(f"cutoff >= TIMESTAMP_NTZ '{start_date}'")
        if end_date:
            alerts = alerts.filter(
                f"cutoff < TIMESTAMP_NTZ '{end_date + timedelta(1)}'"
            )
        return alerts.dropDuplicates(["alert_id"])

    def universe(self, name: str) -> DataFrame:
        """Return the distinct ``symbol`` values of a ticker universe, without normalizing them."""
        return (
            self.table("universes")
            .filter(F.col("universe") == name)
            .select("symbol")
            .distinct()
        )

    def snapshots(
        self,
        calendar: Calendar,
        history: HistoryWindow,
        universe: str | None = None,
        **options,
    ) -> DataFrame:
        """Compute feature snapshots for a universe or all symbols. ``options`` are passed to ``features.snapshots``."""
        symbols = None if universe is None else self.universe(universe)
        return features.snapshots(
            self.session(),
            calendar,
            history,
            self.benchmark,
            symbols=symbols,
            **options,
        )

    @cached_property
    def holidays(self) -> frozenset[date]:
        return holiday_dates(self.table("holidays"))

    @property
    def span(self) -> DateRange:
        """The first and last date with a session bar for any symbol."""
        self._span = self._span or session_span(self.table("bars"))
        return self._span

    def data_end(self, since: date | None) -> date:
        """Return the last date with a session bar, provided it is on or after ``since``. Older bars are not scanned."""
        if since is None or self._span:
            return self.span[1]
        return session_span(filter_date_range(self.table("bars"), since, None))[1]

    def calendar(self, start: date | None = None, end: date | None = None) -> Calendar:
        """Return the trading calendar between two dates or cutoffs. A missing bound is inferred from the bars."""
        return Calendar.between(
            start or self.span[0], end or self.span[1], self.holidays
        )
