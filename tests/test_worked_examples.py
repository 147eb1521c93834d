"""Small test cases with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from barloom import Market
from barloom.functions import clock
from barloom.functions.contracts import HOURLY_BAND, WEEKLY_BAND
from barloom.functions.numeric import round_half_even
from barloom.functions.series import Series
from barloom.operators import (
    alerts,
    bars,
    indicators,
    intraday,
    labels,
    options,
    profiles,
    put_call,
    retrospective,
    validation,
)
from barloom.operators.calendar import Calendar
from barloom.operators.term_structure import term_structure
from barloom.plans import option_history
from tests.support.made_up import (
    parse_timestamp,
    make_bar,
    make_daily_bars,
    half_hours,
    table,
)

NAN, INF = float("nan"), float("inf")


def column(df, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*order_by).collect()]


def value(spark, sql: str):
    return spark.range(1).selectExpr(sql).first()[0]


def session(spark, rows: list[dict]):
    return bars.session_bars(table(spark, "bars", rows))


def option(start: str, contract: str, **fields) -> dict:
    return make_bar(start, underlying="AAA", contract=contract, **fields)


def test_session_includes_open_and_excludes_close_and_weekends(spark):
    starts = [
        "2024-03-08 09:00",
        "2024-03-08 09:30",
        "2024-03-08 15:30",
        "2024-03-08 16:00",
        "2024-03-09 10:00",
    ]
    rows = [
        *map(make_bar, starts),
        make_bar(starts[0], t=2**62),
        make_bar(starts[0], t=-(2**62)),
    ]
    assert column(session(spark, rows), "ts", "t") == [
        parse_timestamp(starts[1]),
        parse_timestamp(starts[2]),
    ]


def test_session_opens_at_0930_across_dst_transition(spark):
    rows = [
        make_bar("2024-03-08 09:30", t=1709908200000),
        make_bar("2024-03-08 09:30", t=1710163800000),
    ]
    assert column(session(spark, rows), "ts", "t") == [
        parse_timestamp("2024-03-08 09:30"),
        parse_timestamp("2024-03-11 09:30"),
    ]


def test_correction_replaces_entire_bar_and_invalid_refetch_is_ignored(spark):
    start = "2024-03-08 10:00"
    invalid_bars = [
        make_bar(start, 12.0, **overrides)
        for overrides in ({"c": NAN}, {"h": INF}, {"o": 0.0}, {"v": -1.0}, {"l": None})
    ]
    (row,) = session(
        spark,
        [make_bar(start, 10.0), make_bar(start, 11.0, vw=NAN, n=None), *invalid_bars],
    ).collect()
    assert (row.c, row.vw, row.n) == (11.0, None, None)


def test_round_half_even_scales_in_double_precision(spark):
    assert [value(spark, round_half_even(x, 3)) for x in ("0.5015D", "0.0625D")] == [
        0.501,
        0.062,
    ]


@pytest.mark.parametrize(
    ("day", "count", "expected"),
    [
        ("2024-04-15", 3, date(2024, 4, 18)),
        ("2021-06-01", 4, date(2021, 6, 7)),
        ("2024-04-13", 1, date(2024, 4, 15)),
    ],
)
def test_add_weekdays(spark, day, count, expected):
    assert value(spark, clock.add_weekdays(f"DATE '{day}'", count)) == expected


def test_calendar_skips_holidays_and_moves_the_week_anchor(spark):
    calendar = Calendar.between(
        date(2024, 4, 12),
        date(2024, 4, 17),
        frozenset({date(2024, 4, 8), date(2024, 4, 17)}),
    )
    rows = calendar.cutoffs(spark).collect()
    assert len(rows) == 3 * 12
    assert {row.date.day: row.week_anchor.day for row in rows} == {12: 9, 15: 9, 16: 15}
    assert calendar.last_cutoff == parse_timestamp("2024-04-16 15:30")


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([10, 11, 10, 12], [None, None, 50, 75]),
        ([1, 2, 3, 4], [None, None, 100, 100]),
        ([5] * 4, [None] * 4),
    ],
)
def test_rsi_counts_the_first_row_as_unchanged(spark, closes, expected):
    daily_df = bars.daily_bars(session(spark, make_daily_bars(closes)))
    assert column(retrospective.daily_table(daily_df), "rsi3", "date") == expected


def test_flat_prices_give_exact_zeros_and_no_breakout(spark):
    indicator_names = ["macd", "macd_15MA_diff", "bb_spread", "bb_category"]
    daily_df = bars.daily_bars(session(spark, make_daily_bars([0.1] * 25)))
    assert tuple(
        indicators.daily_indicators(daily_df, indicator_names)
        .orderBy("date")
        .collect()[-1][2:]
    ) == (0, None, 0, 0)


def test_macd_matches_recursive_ema_over_long_history(spark):
    closes = [100 + (i * 37 % 23) + i / 50 for i in range(2500)] + [150.0] * 700
    fast_ema = closes[0]
    slow_ema = closes[0]
    signal = 0.0
    expected = []
    for close in closes:
        fast_ema = fast_ema + 2 / 13 * (close - fast_ema)
        slow_ema = slow_ema + 2 / 27 * (close - slow_ema)
        signal += 0.2 * (fast_ema - slow_ema - signal)
        expected.append(fast_ema - slow_ema - signal)
    result_df = indicators.daily_indicators(
        bars.daily_bars(session(spark, make_daily_bars(closes))), indicators.MACD
    )
    assert column(result_df, "macd", "date") == pytest.approx(expected, abs=1e-12)
    # After 700 flat rows, only the slow EMA is still converging, with a decay factor of 25 / 27 per row.
    expected_ma_diff = 15 / sum((27 / 25) ** lag for lag in range(15)) - 1
    assert column(result_df, "macd_15MA_diff", "date")[-1] == pytest.approx(
        expected_ma_diff
    )


def test_alert_thresholds_are_strict_and_null_matches_nothing(spark):
    cd_vol_values = [0.36, 0.361, -0.21, -0.211, None]
    rows = [(cd_vol, 1.0, 0.078) for cd_vol in cd_vol_values] + [(1.0, 0.0, 0.079)]
    snapshot_df = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in alerts.TREND_INPUTS)
    )
    matches = {
        (row.cd_vol, row.alert_type)
        for row in alerts.trend_alerts(snapshot_df).collect()
    }
    assert matches == {
        (0.361, "cdvol_gainers"),
        (-0.211, "cdvol_losers"),
        (None, "volume_diff"),
    }


def test_label_horizons_span_weekends(spark):
    prices = {
        start: 100.0 + i for i, start in enumerate(half_hours(13 * 5, date(2024, 1, 5)))
    }
    cutoffs = [
        "2024-01-05 15:30",
        "2024-01-06 11:00",
        "2024-01-03 12:00",
        "2024-01-11 15:00:20",
    ]
    alert_rows = [
        {"symbol": "AAA", "cutoff": parse_timestamp(cutoff), "alert_price": 100.0}
        for cutoff in cutoffs
    ]
    bars_df = session(
        spark, [make_bar(start, price) for start, price in prices.items()]
    )

    def collect_labels(anchor: str) -> list:
        labeled_df = labels.with_labels(
            table(spark, "alert_log", alert_rows), bars_df, date(2024, 1, 11), anchor
        )
        return labeled_df.orderBy("alert_id").collect()

    def approx_return(start: str, base_price: float = 100.0):
        return pytest.approx(prices[parse_timestamp(start)] / base_price - 1)

    friday, saturday, before_first_bar, latest = collect_labels("hour")
    assert friday.twoH_max == approx_return(
        "2024-01-08 10:30", base_price=prices[parse_timestamp("2024-01-05 15:00")]
    )
    assert (friday.one_pct, friday.three_pct) == (
        approx_return("2024-01-08 15:30"),
        approx_return("2024-01-10 15:30"),
    )
    assert (saturday.twoH_pct, saturday.one_pct) == (
        approx_return("2024-01-08 11:30"),
        approx_return("2024-01-08 15:30"),
    )
    assert all(before_first_bar[name] is None for name in labels.LABELS)
    assert friday.label_complete and not latest.label_complete

    friday, _, _, latest = collect_labels("cutoff")
    assert friday.twoH_max == approx_return(
        "2024-01-08 11:00", base_price=prices[parse_timestamp("2024-01-05 15:30")]
    )
    assert latest.twoH_max == 0


def test_contract_ids_are_parsed_from_the_right(spark):
    valid_ids = ["O:C240604C00451000", "O:PCP1240604P00000500"]
    invalid_ids = [
        "O:AAA240230C00451000",
        "O:AAA240604C00451000\n",
        "o:AAA240604C00451000",
        "O:240604C00451000",
        "",
    ]
    option_bars_df = table(
        spark,
        "option_bars",
        [option("2024-06-03 10:00", contract) for contract in valid_ids + invalid_ids],
    )
    parsed_df = (
        options.contract_bars(option_bars_df)
        .orderBy("root")
        .select("root", "option_type", "strike", "days_to_expiration")
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        ("C", "call", 451.0, 1),
        ("PCP1", "put", 0.5, 1),
    ]
    assert options.find_invalid_contracts(option_bars_df).count() == len(invalid_ids)


def test_daily_volume_sums_cumulative_hourly_snapshots(spark):
    call_id = "O:AAA240607C00010000"
    trades = [
        option("2024-06-03 09:00", call_id, v=5.0),
        option("2024-06-03 11:00", call_id, v=7.0),
    ]
    contract_bars_df = options.contract_bars(
        table(spark, "option_bars", [*trades, option("2024-06-03 16:00", call_id)])
    )
    snapshots_df = options.hourly_snapshots(contract_bars_df)
    assert column(snapshots_df, "volume", "hour") == [5, 12, 12, 12, 12, 12]
    assert column(
        options.hourly_snapshots(contract_bars_df, False), "volume", "hour"
    ) == [5, 5, 12, 12, 12, 12]
    last_hour = put_call.compute_ratios(snapshots_df).filter("hour = 15").first()
    assert (last_hour.call_volume_D, last_hour.put_volume_D, last_hour.PCR_D) == (
        65,
        None,
        None,
    )


def test_pooled_ratios_and_changes_respect_lookback_window(spark):
    put_volumes = {"2024-05-06": 900.0, "2024-06-03": 100.0, "2024-06-04": 300.0}
    trades = [
        option(f"{day} 15:00", "O:AAA240607P00010000", v=volume)
        for day, volume in put_volumes.items()
    ]
    trades += [
        option(f"{day} 15:00", "O:AAA240607C00010000", v=100.0) for day in put_volumes
    ]
    snapshots_df = options.hourly_snapshots(
        options.contract_bars(table(spark, "option_bars", trades))
    )
    assert column(
        put_call.compute_pooled_ratios(snapshots_df), "ten_day_pcr", "date"
    ) == [9, 5, 2]
    features_df = put_call.compute_features(
        put_call.compute_ratios(snapshots_df), lookback_days=27
    )
    assert (
        column(features_df, "PCR_D_change", "date")
        == column(features_df, "PCR_H_change", "date")
        == [None, None, 2]
    )


def test_strike_grids_use_double_precision(spark):
    assert value(spark, WEEKLY_BAND.half_units("10D")) == list(range(14, 26))
    assert value(spark, HOURLY_BAND.half_units("170D"))[0] == 2 * 118


def test_price_validation_passes_only_below_one_percent_deviation(spark):
    cutoff = "2024-03-08 10:00"
    prices = {"A": 100.0, "B": 100.0, "C": 100.0, "D": NAN, "E": 0.0}
    alert_rows = [
        {"symbol": symbol, "cutoff": parse_timestamp(cutoff), "alert_price": price}
        for symbol, price in prices.items()
    ]
    opens = {"A": 100.5, "B": 101.0, "D": 100.0, "E": 100.0}
    minute_bars_df = table(
        spark,
        "minute_bars",
        [
            make_bar(cutoff, o, symbol=symbol, multiplier=5)
            for symbol, o in opens.items()
        ],
    )
    report_df = validation.validate_prices(
        table(spark, "alert_log", alert_rows),
        validation.five_minute_opens(minute_bars_df),
    )
    assert column(report_df, "validation", "symbol") == [
        "PASS",
        "FAIL",
        "FAIL",
        "FAIL",
        "FAIL",
    ]
    validation.raise_on_failures(
        validation.count_by_status(report_df.filter("symbol = 'A'"))
    )
    with pytest.raises(validation.ValidationFailed, match="4 of 5"):
        validation.raise_on_failures(validation.count_by_status(report_df))


def test_market_raises_on_unknown_or_missing_tables(spark):
    with pytest.raises(ValueError, match="ticks"):
        Market(spark, ticks=spark.range(1))
    with pytest.raises(ValueError, match="bars"):
        Market(spark).session()


def test_wednesday_expiry_schedule_for_each_policy(spark):
    universe_rows = [
        {"universe": name, "symbol": "FUND"}
        for name in ("options", "index", "index_mwf")
    ]
    underlyings_df = options.underlyings(
        table(spark, "universes", universe_rows), "options"
    )
    schedule = options.expiry_schedule(
        underlyings_df, Calendar.between(date(2024, 4, 3), date(2024, 4, 3))
    ).collect()
    days_by_policy = {row.policy: [] for row in schedule}
    for row in sorted(schedule):
        days_by_policy[row.policy].append(row.expiration_date.day)
    assert days_by_policy == {
        "three_fridays": [5, 12, 19],
        "mon_wed_fri": [3, 5, 8, 10, 12, 15, 17, 19, 22, 24],
        "two_weeks": [1, 3, 5, 8, 10, 12],
        "index_daily": [3, 5, 10, 12, 15, 17],
        "live_chain": [3, 4, 5, 8, 9, 10, 11, 12, 15, 16, 17, 18, 19, 22, 23],
        "alert_pair": [5, 12],
    }


def test_selects_strictly_otm_contracts_listed_by_alert_date_nearest_first(spark):
    first_seen_by_strike = {
        9: "2024-01-02",
        8: "2024-04-03",
        10: "2024-04-02",
        7: "2024-04-04",
    }
    option_bars_df = table(
        spark,
        "option_bars",
        [
            option(f"{day} 10:00", f"O:AAA240405P{strike:05d}000")
            for strike, day in first_seen_by_strike.items()
        ],
    )
    alert = {
        "symbol": "AAA",
        "cutoff": parse_timestamp("2024-04-03 11:00"),
        "alert_price": 10.0,
    }
    alerts_df = table(
        spark,
        "alert_log",
        [{**alert, "strategy": name} for name in ("losers_put", "gainers_call")],
    )
    result_df = options.with_otm_contracts(
        alerts_df, options.friday_listings(options.filter_usable_rows(option_bars_df))
    )
    expected_puts = [
        "AAA240412P00009000",
        "AAA240412P00008000",
        "AAA240405P00009000",
        "AAA240405P00008000",
    ]
    assert column(result_df, "contracts", "alert_id") == [expected_puts, []]


def test_moneyness_filter_keeps_at_the_money_calls_and_puts(spark):
    chain = [
        option("2024-04-03 15:00", f"O:AAA240405{option_type}{strike:05d}000")
        for option_type in "CP"
        for strike in (9, 10, 12)
    ]
    snapshots_df = options.hourly_snapshots(
        options.contract_bars(table(spark, "option_bars", chain))
    )
    filtered_rows = options.exclude_in_the_money(
        snapshots_df, bars.hourly_bars(session(spark, [make_bar("2024-04-03 15:00")]))
    ).collect()
    distances = sorted(
        (row.option_type, row.strike, row.distance) for row in filtered_rows
    )
    assert distances == [
        ("call", 10, 0),
        ("call", 12, 2),
        ("put", 9, 1),
        ("put", 10, 0),
    ]


@pytest.mark.parametrize(
    ("backfill", "strikes"),
    [
        (
            option_history.backfill_hourly,
            [76.5, 77, 84.5, 85, 114.5, 115, 124.5, 125, 142.5],
        ),
        (option_history.backfill_daily, [85, 114.5]),
        (option_history.backfill_weekly, [75, 76.5, 77, 84.5, 85, 114.5, 115, 124.5]),
    ],
)
def test_backfills_center_strike_band_on_same_day_or_monday_close(
    spark, store, backfill, strikes
):
    listed_strikes = [
        74.5,
        75,
        76.5,
        77,
        84.5,
        85,
        100.25,
        114.5,
        115,
        124.5,
        125,
        142.5,
        143,
    ]
    contract_ids = [
        f"O:AAA240405C{int(strike * 1000):08d}" for strike in listed_strikes
    ]
    contract_ids += [
        "O:AAA240404C00100000",
        "O:AAA240503C00100000",
        "O:AAA1240405C00100000",
    ]
    market = Market(
        spark,
        bars=table(
            spark,
            "bars",
            [
                make_bar("2024-04-01 15:30", 100.0),
                make_bar("2024-04-03 15:30", 109.999),
            ],
        ),
        option_bars=table(
            spark,
            "option_bars",
            [option("2024-04-03 15:00", contract) for contract in contract_ids],
        ),
        universes=table(spark, "universes", [{"universe": "options", "symbol": "AAA"}]),
        holidays=table(spark, "holidays", []),
    )
    selected_contracts = column(backfill(market, store), "contract", "contract")
    assert [int(contract[-8:]) / 1000 for contract in selected_contracts] == strikes


def test_volume_pace_and_excess_return_over_index(spark):
    bar_rows = [
        *make_daily_bars([10, 10, 11]),
        *make_daily_bars([50, 50, 51], symbol="IDX"),
    ]
    noon_filter = "symbol = 'AAA' AND cutoff = TIMESTAMP_NTZ '2024-01-03 12:00'"
    for count_current_hour, hours in ((False, 3), (True, 4)):
        pace = (
            intraday.partial_days(
                session(spark, bar_rows), count_current_hour=count_current_hour
            )
            .filter(noon_filter)
            .first()
        )
        assert (pace.adjusted_volume, pace.v_diff_pct) == pytest.approx(
            (700 / hours, 7 / hours - 1)
        )
    excess = (
        intraday.index_excess(session(spark, bar_rows), "IDX")
        .filter(noon_filter)
        .first()
    )
    assert (excess.close_diff, excess.index_1D, excess.index_diff) == pytest.approx(
        (0.1, 0.02, -0.95)
    )
    assert excess.index_3D is excess.index_diff3 is None


def test_range_volatility_uses_high_low_or_open_close_range(spark):
    series = Series(
        session(spark, [make_bar("2024-01-02 10:00", o=10.0, h=12.0, l=6.0, c=8.0)])
    )
    for open_to_close, expected in ((False, 0.75), (True, 0.2)):
        formulas = indicators.half_hour_formulas(open_to_close)
        assert (
            indicators.half_hour_indicators(
                series, ["range_volatility"], formulas
            ).first()[-1]
            == expected
        )


def test_garman_klass_of_one_doubling_and_one_flat_day(spark):
    bar_rows = [
        make_bar("2024-01-02 10:00", o=10.0, h=20.0, l=10.0, c=20.0),
        make_bar("2024-01-03 10:00"),
    ]
    # Variance is (0.5 - 0.386294) * ln(2) ** 2 = 0.054630 on day 1 and 0 on day 2, so volatility is sqrt(126 * 0.054630).
    row = retrospective.garman_klass(bars.daily_bars(session(spark, bar_rows))).first()
    assert (row.day_count, row.volatility) == (2, pytest.approx(2.62363, abs=1e-5))


def test_dispersion_uses_population_stddev_without_lookahead(spark):
    alert_df = table(
        spark,
        "alert_log",
        [{"symbol": "AAA", "cutoff": parse_timestamp("2024-01-04 10:00")}],
    )
    daily_df = bars.daily_bars(session(spark, make_daily_bars([100, 110, 99, 99, 500])))
    row = retrospective.with_dispersion(alert_df, daily_df).first()
    assert (row.oneD_stddev50, row.threeD_stddev50, row.fiveD_stddev50) == (
        pytest.approx((0.02 / 3) ** 0.5),
        0,
        None,
    )


def test_term_structure_requires_full_windows_ending_before_cutoff(spark):
    closes = [10.0] * 16 + [20.0] * 15
    minute_bars = [
        make_bar(f"2024-01-02 14:{29 + i}", close, multiplier=1)
        for i, close in enumerate(closes)
    ]
    minute_bars.append(make_bar("2024-01-02 15:00", 99.0, multiplier=1))
    market = Market(
        spark,
        minute_bars=table(spark, "minute_bars", minute_bars),
        bars=table(spark, "bars", []),
    )
    (row,) = term_structure(market.minutes(), market.session()).collect()
    assert (row.cutoff, row.return_vol_60M, row.volume_vol_30M) == (
        parse_timestamp("2024-01-02 15:00"),
        None,
        0,
    )
    assert (row.return_vol_15M, row.return_vol_30M) == pytest.approx((1 / 15, 1 / 30))


def test_universe_diff_is_bidirectional_and_case_sensitive(spark):
    symbols_by_universe = {
        "one": ["A", "A", "B"],
        "two": ["B", "a"],
        "same": ["B", "a"],
    }
    universes_df = table(
        spark,
        "universes",
        [
            {"universe": name, "symbol": symbol}
            for name, symbols in symbols_by_universe.items()
            for symbol in symbols
        ],
    )
    assert sorted(map(tuple, profiles.universe_diff(universes_df).collect())) == [
        ("one", "same", "A"),
        ("one", "two", "A"),
        ("same", "one", "a"),
        ("two", "one", "a"),
    ]
