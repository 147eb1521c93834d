"""Repairs and end-of-day runs avoid redundant work. All prices are synthetic."""

from __future__ import annotations

import threading
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom import Market, Store
from barloom.functions import clock
from barloom.functions.frames import with_columns, select
from barloom.operators import term_structure
from barloom.plans import nightly
from barloom.plans.tails import LookbackState
from barloom.sources.scopes import Span, filter_to_scope
from barloom.sources.store import TableLayout, Table
from tests.support.compare import assert_same_rows
from tests.support.reads import capture_scan_metrics


def test_partitions_with_no_remaining_rows_are_cleared_concurrently(
    spark, store, monkeypatch
):
    def write_empty_after_barrier(self, partition) -> None:
        barrier.wait(30)
        original_write_empty(self, partition)

    barrier = threading.Barrier(2)
    original_write_empty = Table._write_empty
    df = select(spark.range(3), "id", date="date_add(DATE '2024-01-02', int(id))")
    table = store.table(TableLayout("days", by=("date",))).replace(df)
    monkeypatch.setattr(Table, "_write_empty", write_empty_after_barrier)
    assert [row.id for row in table.replace(df.filter("id = 1")).read().collect()] == [
        1
    ]


def test_nightly_update_scans_option_bars_once(spark, market, store, tmp_path: Path):
    for name in nightly.FEEDS:
        market.table(name).write.parquet(str(tmp_path / "landed" / name))
    with capture_scan_metrics(spark) as metrics:
        nightly.update(market, store, landing=str(tmp_path / "landed"))
    assert 0 < metrics.of("landed/option_bars") <= market.table("option_bars").count()


@pytest.mark.parametrize("count", [0, 1, 6])
def test_dates_in_range_sql_matches_filter_without_higher_order_function(spark, count):
    dates = [date(2024, 1, 2) + timedelta(2 * i) for i in range(count)]
    offsets = {"after": "id % 15", "through": "id div 15"}
    bounds = {
        name: f"date_add(DATE '2023-12-31', int(nullif({offset}, 14)))"
        for name, offset in offsets.items()
    }
    ranges_df = select(spark.range(225), **bounds)
    actual_sql = term_structure.dates_in_range_sql(dates[::-1], "after", "through")
    expected_sql = (
        f"filter({clock.date_array(dates)}, mark -> mark > after AND mark <= through)"
    )
    assert (
        "->" not in actual_sql
        and ranges_df.filter(f"NOT {actual_sql} <=> {expected_sql}").isEmpty()
    )


def test_lookback_state_advance_reuses_revised_rows_with_same_result(
    spark, market, tmp_path: Path, monkeypatch
):
    def advance_state(name: str, revised_from: date | None):
        state = LookbackState(Store(spark, str(tmp_path)), name, read_inputs)
        state.advance(dates[:10])
        if revised_from:
            state.revise(
                filter_to_scope(changed_df, date=Span(revised_from)), revised_from
            )
        benchmark_row_counts.clear()
        state.advance(dates[10:])
        return state.table.read()

    def read_inputs(span: Span, symbols):
        return filter_to_scope(
            (
                input_df
                if symbols is None
                else input_df.join(symbols, "symbol", "left_semi")
            ),
            date=span,
        )

    def with_last_use_spy(df):
        benchmark_row_counts.append(df.filter(f"symbol = '{Market.BENCHMARK}'").count())
        return original_with_last_use(df)

    input_dir = str(tmp_path / "inputs")
    benchmark_row_counts = []
    original_with_last_use = term_structure.with_last_use
    term_structure.build_input_rows(
        market.session_minutes(), market.session()
    ).write.parquet(input_dir)
    input_df = spark.read.parquet(input_dir)
    dates = market.calendar().dates
    changed_df = with_columns(
        filter_to_scope(input_df, symbol=Market.BENCHMARK), is_minute="false"
    ).select("symbol", "is_minute", "date")
    monkeypatch.setattr(term_structure, "with_last_use", with_last_use_spy)
    baseline_df = advance_state("plain", None)
    assert benchmark_row_counts != [0]
    assert_same_rows(advance_state("revised", dates[3]), baseline_df)
    assert benchmark_row_counts == [0]
