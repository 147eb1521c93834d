"""Incremental daily runs read only new files and the data they affect, and match a full rebuild."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom import Market, Store
from barloom.operators import term_structure
from barloom.operators.calendar import filter_near_dates
from barloom.plans import alert_history, option_history
from barloom.sources.arrivals import FileDelivery
from barloom.sources.store import Table
from tests.support.compare import assert_same_rows, connect
from tests.support.made_up import (
    make_bar,
    half_hours,
    append_input_file,
    append_input_tables,
    table,
    make_random_walk_bars,
    weekdays,
)
from tests.support.reads import capture_scan_metrics


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def page(response_id: int, symbol: str, closes: dict[str, float]) -> dict:
    results = [
        {"t": make_bar(start)["t"], "c": close} for start, close in closes.items()
    ]
    return {
        "response_id": response_id,
        "symbol": symbol,
        "body": json.dumps({"results": results}),
    }


def stop(*_arguments) -> None:
    raise KeyboardInterrupt


def test_ledger_tracks_files_by_name_size_and_mtime_only_after_record(
    spark, store, tmp_path
):
    def get_delivery() -> FileDelivery:
        return FileDelivery(
            store,
            "job",
            {"bars": str(input_dir), "minute_bars": str(tmp_path / "not yet")},
        )

    input_dir = tmp_path / "a [b] {c}"
    append_input_file(input_dir, "bars", [make_bar("2024-01-02 10:00")])
    assert (
        get_delivery().of("bars").dates == [date(2024, 1, 2)]
        and get_delivery().of("minute_bars").rows.isEmpty()
    )
    get_delivery().record()
    assert get_delivery().is_empty
    append_input_file(
        input_dir / "later",
        "bars",
        [make_bar("2024-01-03 10:00"), make_bar("2024-01-04 10:00")],
    )
    assert get_delivery().of("bars").dates == [date(2024, 1, 3), date(2024, 1, 4)]
    get_delivery().record()
    (input_dir / "0.parquet").write_bytes((input_dir / "later/0.parquet").read_bytes())
    assert get_delivery().of("bars").rows.count() == 2


def test_list_contracts_rerun_does_not_rescan_option_bars(spark, market, store):
    date_range = {"first": date(2024, 4, 11), "last": date(2024, 4, 11)}
    expected = alert_history.list_contracts(market, store, **date_range).toArrow()
    with capture_scan_metrics(spark) as metrics:
        rerun_df = alert_history.list_contracts(market, store, **date_range)
    assert metrics.of("contract_listings") and not metrics.of("option_bars.parquet")
    assert_same_rows(rerun_df, expected)


def test_daily_term_structure_reads_one_day_and_lookback_state_even_for_sparse_symbol(
    spark, store, tmp_path
):
    def make_bar_tables(symbol: str, dates: list[date]) -> dict[str, list[dict]]:
        minutes = [
            datetime.combine(day, time(9, 40)) + timedelta(minutes=9 * k)
            for day in dates
            for k in range(20)
        ]
        return {
            "bars": make_random_walk_bars(
                rng,
                symbol,
                [
                    start
                    for day in dates
                    for start in half_hours(13, day)[:: len(symbol)]
                ],
            ),
            "minute_bars": [
                {**row, "multiplier": 1}
                for row in make_random_walk_bars(rng, symbol, minutes)
            ],
        }

    def run_and_verify(day: date):
        market = Market(spark, str(tmp_path))
        with capture_scan_metrics(spark) as metrics:
            stored_df = alert_history.merge_term_structure(
                market, store, first=day, last=day
            )
        expected_df = term_structure.term_structure(
            market.minutes(), market.session()
        ).filter(f"date(cutoff) = '{day}'")
        assert_same_rows(
            stored_df.select(*expected_df.columns).dropna(
                subset=["return_vol_450M", "return_vol_30D"]
            ),
            expected_df,
        )
        return metrics

    rng, (*prior_days, wednesday, thursday) = np.random.default_rng(3), weekdays(134)
    append_input_tables(tmp_path, **make_bar_tables("A", prior_days), alert_log=[])
    append_input_tables(tmp_path, **make_bar_tables("THIN", prior_days[::4]))
    alert_history.merge_term_structure(
        Market(spark, str(tmp_path)), store, first=prior_days[-12]
    )

    append_input_tables(tmp_path, **make_bar_tables("A", [wednesday]))
    append_input_tables(tmp_path, **make_bar_tables("THIN", [wednesday]))
    metrics = run_and_verify(wednesday)
    assert metrics.most_in_a_task("bars.parquet") <= 40
    assert 0 < metrics.most_in_a_task("_tails/as_of") <= 2 * (451 + 17 + 31)

    late_tables = {
        "bars": [make_bar(half_hours(1, prior_days[-6])[0], 70.0, symbol="THIN")]
    }
    append_input_tables(
        tmp_path,
        **late_tables,
        minute_bars=[
            make_bar(half_hours(1, prior_days[-3])[0], 70.0, symbol="A", multiplier=1)
        ],
    )
    append_input_tables(tmp_path, **make_bar_tables("A", [thursday]))
    append_input_tables(tmp_path, **make_bar_tables("THIN", [thursday]))
    run_and_verify(thursday)


def test_option_snapshot_backfill_scans_only_the_missing_day(spark, store, tmp_path):
    def append_option_bars(day: date) -> None:
        friday = day + timedelta(4 - day.weekday())
        start = datetime.combine(day, time(10))
        contracts = [
            f"O:AAA{friday:%y%m%d}C000{strike}000" for strike in ("09", "10", "11")
        ]
        append_input_tables(
            tmp_path,
            option_bars=[
                make_bar(start, underlying="AAA", contract=contract)
                for contract in contracts
            ],
        )

    def run_backfill() -> int:
        return option_history.backfill_daily(
            Market(spark, str(tmp_path)), store, first=days[1], last=days[-1]
        ).count()

    days = weekdays(15)
    members = [{"universe": "options", "symbol": symbol} for symbol in ("AAA", "NEVER")]
    append_input_tables(
        tmp_path,
        bars=list(map(make_bar, half_hours(13 * 15))),
        universes=members,
        holidays=[],
    )
    for day in days[:7] + days[8:]:
        append_option_bars(day)
    assert run_backfill() == 3 * 13
    with capture_scan_metrics(spark) as metrics:
        assert run_backfill() == 3 * 13
    assert not metrics.of("bars.parquet")
    append_option_bars(days[7])
    with capture_scan_metrics(spark) as metrics:
        assert run_backfill() == 3 * 14
    assert 3 <= metrics.of("option_bars.parquet") <= 2 * 3


def test_hourly_repair_reports_gap_reasons_rebuilds_incrementally_and_matches_backfill(
    spark, tmp_path, monkeypatch
):
    def make_option_bar(
        symbol: str, day: date, hour: int = 10, strike: int = 10, **fields
    ) -> dict:
        contract = f"O:{symbol}240105C{strike * 1000:08d}"
        return make_bar(
            datetime.combine(day, time(hour)),
            underlying=symbol,
            contract=contract,
            **fields,
        )

    def make_closing_bar(symbol: str, day: date, close: float = 10.0) -> dict:
        return make_bar(datetime.combine(day, time(15)), close, symbol=symbol)

    def repair_and_get_gaps() -> set[tuple]:
        return set(
            map(
                tuple,
                option_history.repair_hourly(market, store, **date_range).collect(),
            )
        )

    def make_full_day_gaps(symbol: str, day: date, reason: str) -> set[tuple]:
        return {(symbol, day, hour, True, reason) for hour in range(10, 16)}

    monday, tuesday, wednesday, thursday = days = weekdays(4)
    input_dir = tmp_path / "in"
    date_range = {"first": monday, "last": thursday}
    members = [{"universe": "options", "symbol": symbol} for symbol in ("AAA", "BBB")]
    closes = [
        make_closing_bar(symbol, day) for symbol in ("AAA", "BBB") for day in days
    ][:-1]
    market = Market(
        spark,
        append_input_tables(input_dir, universes=members, holidays=[], bars=closes),
    )
    store = Store(spark, str(tmp_path / "out"), buckets=4)
    append_input_tables(
        input_dir, option_bars=[make_option_bar("BBB", day) for day in days]
    )
    append_input_tables(
        input_dir,
        option_bars=[
            make_option_bar("AAA", monday, 11, strike=99),
            make_option_bar("AAA", monday, 12),
        ],
    )
    append_input_tables(
        input_dir,
        option_bars=[
            make_option_bar("AAA", wednesday),
            make_option_bar("AAA", thursday),
        ],
    )
    persistent_gaps = {
        ("AAA", monday, 10, False, "no_bars"),
        ("AAA", monday, 11, False, "none_wanted"),
    }
    no_close_gaps = make_full_day_gaps("BBB", thursday, "no_close")
    assert (
        repair_and_get_gaps()
        == persistent_gaps
        | no_close_gaps
        | make_full_day_gaps("AAA", tuesday, "no_bars")
    )
    with capture_scan_metrics(spark) as metrics:
        assert len(repair_and_get_gaps()) == 14
    assert not metrics.of("bars.parquet")

    files_before = list_data_files(f"{store.root}/option_snapshots/hourly")
    append_input_tables(input_dir, option_bars=[make_option_bar("AAA", tuesday)])
    with capture_scan_metrics(spark) as metrics:
        assert repair_and_get_gaps() == persistent_gaps | no_close_gaps
    assert metrics.most_in_a_task("option_bars.parquet") == 1
    assert (
        len(list_data_files(f"{store.root}/option_snapshots/hourly") ^ files_before)
        == 1
    )

    restated_bars = [
        make_closing_bar("BBB", thursday),
        make_closing_bar("BBB", monday, close=500.0),
    ]
    append_input_tables(
        input_dir,
        bars=restated_bars,
        option_bars=[make_option_bar("AAA", wednesday, v=7.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "extend_folders", stop)
        repair_and_get_gaps()
    assert repair_and_get_gaps() == persistent_gaps | make_full_day_gaps(
        "BBB", monday, "none_wanted"
    )
    rebuilt_df = option_history.backfill_hourly(
        market, Store.scratch(spark), **date_range
    )
    assert_same_rows(
        store.table(option_history.HOURLY_SNAPSHOTS).read().select(*rebuilt_df.columns),
        rebuilt_df,
    )


def test_filter_near_dates_keeps_all_requested_dates_regardless_of_gaps(spark):
    days = weekdays(200)
    bars_df = table(
        spark, "bars", [make_bar(datetime.combine(day, time(23, 59))) for day in days]
    )
    date_lists = [], days[::9], days[::2]
    matched = [
        {days[row.bar_id - 1] for row in filter_near_dates(bars_df, dates).collect()}
        for dates in date_lists
    ]
    assert matched[:2] == [set(), set(days[::9])] and set(days[::2]) < matched[2] < set(
        days
    )
