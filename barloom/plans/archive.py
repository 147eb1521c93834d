"""Jobs that process the CSV snapshot archive, which is treated as read-only.

Each job reads from the ``archive`` directory if one is given, and otherwise from the ``snapshot_files`` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.market import Market
from barloom.operators import alerts
from barloom.sources import archive as csv
from barloom.sources.scopes import Prefix, Span, filter_to_scope
from barloom.sources.store import TableLayout, Store

FEATURE_SETS = ("small", "big")
ALERT_LISTS = ("gainers", "losers")
FEATURE_SET_COLUMNS = (*csv.CORE_COLUMNS, "return_vol_8H", "range_volatility")

TYPED_ROWS = TableLayout("archive/typed", by=("dataset", "date"))
REJECTED_LINES = TableLayout(
    "quarantine/archive_lines", by=("dataset", "date"), folders=("year_start",)
)
REPAIRED = TableLayout(
    "archive/repaired", by=("desk", "date", "slot"), folders=("date",)
)
CONSOLIDATED = TableLayout(
    "archive/consolidated", by=("desk", "date", "slot"), folders=("date",)
)
ALERTS = TableLayout(
    "archive/alerts", by=("universe", "date", "alert_type", "slot"), folders=("date",)
)
ENRICHED_ALERTS = TableLayout(
    "archive/enriched_alerts", by=("date", "alert_type", "slot"), folders=("date",)
)


def _files(
    market: Market,
    archive: str | None,
    first: date | None,
    last: date | None,
    prefix: str = "",
) -> DataFrame:
    """Load the snapshot files for a date range."""
    files = (
        csv.read_folder(market.spark, archive, prefix, first, last)
        if archive
        else market.table("snapshot_files")
    )
    return csv.snapshot_files(files, first, last)


def _publish(
    store: Store, layout: TableLayout, rows: DataFrame, **scope: object
) -> DataFrame:
    return (
        store.table(layout)
        .replace(clock.with_slot_columns(rows), **scope)
        .read(**scope)
        .drop("date", "slot")
    )


def scan(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    prefix: str = "",
    archive: str | None = None,
) -> DataFrame:
    """Parse the files under the directory ``prefix`` into one typed table and quarantine malformed lines."""
    path_scope = {"file_path": Prefix(prefix.strip("/") + "/")} if prefix else {}
    lines = csv.split_lines(
        filter_to_scope(_files(market, archive, first, last, prefix), **path_scope)
    )
    store.table(REJECTED_LINES).replace(
        clock.with_slot_columns(csv.get_rejected_lines(lines)),
        date=Span(first, last),
        **path_scope,
    )
    return _publish(
        store, TYPED_ROWS, csv.parse_rows(lines), date=Span(first, last), **path_scope
    )


def repair(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Write repaired copies of the corrupted datasets. Reads the originals, so reruns never swap columns twice."""
    repaired = csv.parse_rows(
        csv.split_lines_with_repaired_header(_files(market, archive, first, last)),
        keep_other_cells=True,
    )
    return _publish(store, REPAIRED, repaired, date=Span(first, last))


def backfill_alerts(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    universes: Sequence[str] | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Apply the alert rules to the archived trend snapshots for each ticker universe, preserving all stored columns."""
    universe_scope = {} if universes is None else {"universe": universes}
    lines = csv.split_lines(
        filter_to_scope(_files(market, archive, first, last, "trend"), dataset="trend")
    )
    trend_alerts = alerts.trend_alerts(csv.parse_rows(lines, keep_other_cells=True))
    universe_symbols = filter_to_scope(
        market.table("universes"), **universe_scope
    ).distinct()
    return _publish(
        store,
        ALERTS,
        trend_alerts.join(universe_symbols, "symbol"),
        date=Span(first, last),
        **universe_scope,
    )


def enrich_alerts(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Write the archived gainer and loser lists with their stored features, preferring the ``small`` set over ``big``."""
    files = _files(market, archive, first, last)
    alert_lists = csv.parse_datasets(files, *ALERT_LISTS)
    stored_features = csv.parse_datasets(files, *FEATURE_SETS)
    enriched = alerts.with_stored_features(
        alert_lists, stored_features, FEATURE_SETS, FEATURE_SET_COLUMNS
    )
    return _publish(store, ENRICHED_ALERTS, enriched, date=Span(first, last))


def consolidate(
    market: Market,
    store: Store,
    *,
    first: date | None = None,
    last: date | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Write both stored feature sets with a common schema, as one numbered snapshot per desk and slot."""
    stored_features = csv.parse_datasets(
        _files(market, archive, first, last), *FEATURE_SETS
    )
    consolidated = alerts.consolidate(
        stored_features, FEATURE_SETS, FEATURE_SET_COLUMNS
    )
    return _publish(store, CONSOLIDATED, consolidated, date=Span(first, last))
