"""Physical plans use joins, shuffles and scans that scale to a large cluster."""

from __future__ import annotations

import re
from datetime import date

import pytest

from barloom.operators import labels, options, put_call, retrospective, term_structure
from barloom.operators.alerts import TREND_INPUTS
from barloom.operators.bars import daily_bars
from barloom.operators.features import FAMILIES
from barloom.operators.point_in_time import TRAINING_HISTORY
from barloom.operators.profiles import column_coverage
from barloom.queries import alerts, bars
from barloom.session import scoped_defaults

NEVER = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InArrow",
    "SinglePartition",
)


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 5000,
    }
    with scoped_defaults(spark, settings):
        yield explain


def test_alert_joins_are_all_one_sided_equi_joins(market, plan):
    alerts_df = market.alerts()
    session_df = market.session()
    option_bars_df = market.table("option_bars")
    ratios_df = put_call.compute_ratios(
        options.hourly_snapshots(options.contract_bars(option_bars_df))
    )
    for df in (
        labels.with_labels(alerts_df, session_df, date(2024, 4, 12)),
        retrospective.with_dispersion(alerts_df, daily_bars(session_df)),
        options.with_otm_contracts(
            alerts_df,
            options.friday_listings(options.filter_usable_rows(option_bars_df)),
        ),
        put_call.with_market_features(alerts_df, put_call.compute_features(ratios_df)),
        term_structure.merge_with_alerts(
            alerts_df, term_structure.term_structure(market.minutes(), session_df)
        ),
    ):
        plan_text = plan(df)
        assert not [
            pattern for pattern in (*NEVER, "FullOuter") if pattern in plan_text
        ]


def test_features_and_labels_use_one_shuffle_and_one_sort_after_cleaning(market, plan):
    columns = [name for family in FAMILIES.values() for name in family]
    calendar = market.calendar(date(2024, 4, 8), date(2024, 4, 9))
    plan_text = plan(
        market.snapshots(
            calendar,
            TRAINING_HISTORY,
            columns=columns,
            labels_through=date(2024, 4, 12),
        )
    )
    assert [
        plan_text.count(node) for node in ("Exchange ", "- Sort ", "FileScan", "Join")
    ] == [2, 1, 1, 0]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(t,.*LessThan\(t,", plan_text
    )


def test_deduplication_uses_partial_aggregation_and_column_pruning(market, plan):
    plan_text = plan(market.session().select("symbol", "ts", "v"))
    assert plan_text.count("partial_max_by") == 1
    assert (
        "struct<bar_id:bigint,symbol:string,t:bigint,o:double,h:double,l:double,c:double,v:double>"
        in plan_text
    )


def test_option_bars_are_filtered_by_universe_and_expiry_before_any_shuffle(
    market, plan
):
    members_df = options.underlyings(market.table("universes"), "options")
    closes_df = options.join_daily_closes(
        members_df, market.calendar(), options.closes(market.session())
    )
    plan_text = plan(
        options.select_hourly_contract_bars(
            options.filter_member_rows(market.table("option_bars"), members_df),
            closes_df,
        )
    )
    scan_stage = plan_text[: plan_text.index("option_bars.parquet")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert (
        re.search(r"BroadcastHashJoin .*LeftSemi", scan_stage)
        and "weekday(expiration_date" in scan_stage
    )


def test_leaderboards_apply_group_limit_before_shuffle(spark, small_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* 50, Partial", plan(alerts.leaderboards(spark, small_dir))
    )
