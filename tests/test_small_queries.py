"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, time

import pytest

from barloom import Market
from barloom.plans import alert_history
from barloom.queries import alerts, archive, bars, indicators, options, research
from tests.support.made_up import (
    parse_timestamp,
    make_bar,
    make_daily_bars,
    append_input_tables,
    weekdays,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        df = query(spark, append_input_tables(tmp_path, **tables)).select(*columns)
        return [tuple(row) for row in df.sort(*columns).collect()]

    return run_query


def make_alert(cutoff: str, strategy: str = "gainers_call", **fields) -> dict:
    return {
        "symbol": "AAA",
        "strategy": strategy,
        "cutoff": parse_timestamp(cutoff),
        "alert_price": 10.0,
        **fields,
    }


def option(start: str, contract: str, price: float = 1.0, **fields) -> dict:
    return make_bar(
        start, price, underlying=contract[:-15], contract=f"O:{contract}", **fields
    )


def make_experiment(strategy: str, score: float, **fields) -> dict:
    metrics = dict.fromkeys(
        ("median_gross_accuracy", "median_tp", "tp_avg", "gross_accuracy"), score
    )
    return {"strategy": strategy, **metrics, **fields}


def test_latest_predictions_returns_latest_batch_per_strategy(run):
    log = [make_alert("2024-01-02 11:00", hosted_score=score) for score in (0.1, None)]
    log += [
        make_alert("2024-01-02 10:00", strategy, symbol="BBB", hosted_score=0.3)
        for strategy in ("gainers_call", "old")
    ]
    actual = run(
        alerts.latest_predictions, "strategy", "alert_id", "hosted_score", alert_log=log
    )
    assert actual == [("gainers_call", 2, None), ("old", 4, 0.3)]


def test_mover_alerts_require_move_above_two_and_a_half_percent(run):
    actual = run(
        alerts.mover_alerts,
        "alert_type",
        "alert_price",
        "close_diff",
        bars=make_daily_bars([40, 41, 82, 41]),
    )
    assert actual == [("gt", 82, 1.0)] * 5 + [("lt", 41, -0.5)] * 5


def test_closing_alerts_normalize_move_by_five_day_mean(run):
    closes = make_daily_bars([100, 100, 100, 100, 100, 110, 110, 99])
    actual = run(alerts.closing_alerts, "date", "alert_type", "cd_vol", bars=closes)
    assert actual == [
        (date(2024, 1, 8), "cdvol_gainers", 5.0),
        (date(2024, 1, 10), "cdvol_losers", -2.5),
    ]


def test_price_lookup_does_not_forward_fill(run):
    session_bars = [
        make_bar(f"2024-01-02 {start}", price)
        for start, price in {"10:00": 1.0, "10:30": 2.0, "11:30": 3.0}.items()
    ]
    log = [
        make_alert(f"2024-01-0{cutoff}")
        for cutoff in ("2 10:30", "2 11:00", "2 14:00", "3 10:00")
    ]
    columns = ("alert_id", "hour_open", "prior_hour_close", "day_close")
    actual = run(alerts.price_lookup, *columns, bars=session_bars, alert_log=log)
    assert actual == [
        (1, 1, None, 3),
        (2, 3, 2, 3),
        (3, None, None, 3),
        (4, None, None, None),
    ]


def test_enrich_pcr_joins_index_fund_ratios_on_alert_hour(run):
    volumes = [("10:00", "C", 100.0), ("10:00", "P", 50.0), ("11:00", "P", 150.0)]
    option_bars = [
        option(f"2024-01-02 {start}", f"ZIDX240105{side}00010000", v=volume)
        for start, side, volume in volumes
    ]
    log = [
        make_alert("2024-01-02 10:30"),
        make_alert("2024-01-02 11:00", "losers_put"),
        make_alert("2024-01-03 10:00"),
    ]
    columns = ("alert_id", "PCR_H", "PCR_D", "PCR_H_change")
    excluded_alert = make_alert("2024-01-02 10:00", "volume_call")
    actual = run(
        options.enrich_pcr,
        *columns,
        option_bars=option_bars,
        alert_log=[*log, excluded_alert],
    )
    assert actual == [(1, 0.5, 0.5, None), (2, 2.0, 1.25, 3.0), (3, None, None, None)]


def test_union_snapshots_matches_columns_by_name_and_orders_small_before_big(run):
    bodies = {
        "big": "range_volatility,symbol\n3,A\n",
        "small": "symbol,return_vol_8H\nB,1\nA,2\n",
    }
    files = [
        {"file_path": f"{name}/desk/2023/01/02/10.csv", "body": body}
        for name, body in bodies.items()
    ]
    columns = ("position", "source", "symbol", "return_vol_8H", "range_volatility")
    actual = run(archive.union_snapshots, *columns, snapshot_files=files)
    assert actual == [
        (0, "small", "B", 1, None),
        (1, "small", "A", 2, None),
        (2, "big", "A", None, 3),
    ]


def test_top_experiments_averages_top_ten_runs(run):
    runs = [
        make_experiment("s", float(score), num_features=score if score % 2 else None)
        for score in range(1, 13)
    ]
    actual = run(
        research.top_experiments,
        "run_ids",
        "mean_num_features",
        "mean_tp_avg",
        experiments=runs,
    )
    assert actual == [(list(range(12, 2, -1)), 7.0, 7.5)]


def test_feature_shortlist_combines_top_25_features_per_strategy(run):
    names = [f"f{k:02}" for k in range(25)]
    runs = [
        make_experiment("b", 2.0, features=str(names)),
        make_experiment("b", 1.0, features="['cut']"),
    ]
    runs.append(make_experiment("a", 1.0, features="['f00']"))
    actual = run(research.feature_shortlist, "feature", "strategies", experiments=runs)
    assert actual == [("f00", ["a", "b"]), *((name, ["b"]) for name in names[1:])]


def test_rolling_argmax_breaks_ties_by_earliest_row_in_window(run):
    actual = run(
        indicators.rolling_argmax,
        "date",
        "max_30",
        "rows_since",
        bars=make_daily_bars([9, 1, 9, *[1] * 29, 2]),
    )
    assert [row[1:] for row in actual] == [(None, None)] * 29 + [
        (9, 29),
        (9, 28),
        (9, 29),
        (2, 0),
    ]


def test_option_backtest_enters_at_next_open_and_never_holds_past_expiry(
    spark, store, tmp_path
):
    near = "AAA240105C00011000"
    far = "AAA240112C00011000"
    option_bars = [
        option("2024-01-04 10:00", near, 50.0),
        option("2024-01-04 11:00", near, 60.0, v=0.0),
    ]
    for contract in (near, far):
        starts = (
            datetime.combine(day, time(12)) for day in weekdays(5, date(2024, 1, 4))
        )
        option_bars += [
            option(str(start), contract, price)
            for start, price in zip(starts, (2.0, 3.0, 1.0, 4.0, 99.0))
        ]
    log = [
        make_alert("2024-01-04 10:30"),
        make_alert("2024-01-04 12:30"),
        make_alert("2024-01-04 10:00", "losers_put"),
    ]
    market = Market(
        spark, append_input_tables(tmp_path, option_bars=option_bars, alert_log=log)
    )
    for monday in (date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 1)):
        alert_history.backtest_options(
            market, store, first_week=monday, last_week=monday
        )
    returns_df = (
        store.table(alert_history.OPTION_RETURNS).read().sort("alert_id", "position")
    )
    actual_df = returns_df.select(
        "contract",
        "entry_price",
        "one_min",
        "one_pct",
        "three_max",
        "three_min",
        "three_pct",
    )
    no_entry_rows = [(contract, *[None] * 6) for contract in (far, near)]
    assert actual_df.collect() == [
        (far, 2, 0, 0.5, 1, -0.5, 1),
        (near, 2, 0, 0.5, 0.5, 0, 0.5),
        *no_entry_rows,
    ]
