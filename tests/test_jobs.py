"""End-to-end job tests covering partial runs, reruns and recovery after an interruption."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.compute as pc
import pytest

from barloom import Market, cli
from barloom.operators.validation import ValidationFailed
from barloom.plans import alert_history, archive, daily, option_history
from barloom.queries.sql import build_statement
from barloom.sources.arrivals import PAGE_KEY, select_pages_to_merge
from tests.support.compare import assert_same_rows, run_duckdb_query, connect
from tests.support.made_up import parse_timestamp, make_bar, table

CUTOFF = parse_timestamp("2024-04-11 15:00")
THURSDAY = date(2024, 4, 4)
FRIDAY = date(2024, 4, 5)


def stop(*_args, **_kwargs):
    raise KeyboardInterrupt


def page(bar: dict) -> dict:
    """Build a synthetic vendor response containing one bar."""
    fields = {name: bar[name] for name in ("t", "o", "h", "l", "c", "v", "vw", "n")}
    return {"symbol": bar["symbol"], "body": json.dumps({"results": [fields]})}


def assert_stored_matches_query(stored_df, data_dir: str, query_name: str) -> None:
    expected = run_duckdb_query(data_dir, query_name)
    assert expected.num_rows
    assert_same_rows(stored_df.select(*expected.column_names), expected)


def test_archive_rerun_for_one_desk_preserves_other_desks(market, store, small_dir):
    archive.scan(market, store)
    assert {
        row.dataset
        for row in archive.scan(market, store, prefix="trend/desk00000").collect()
    } == {"trend"}
    assert_stored_matches_query(
        store.table(archive.TYPED_ROWS).read(), small_dir, "snapshot_scan"
    )


def test_archive_repair_is_idempotent(spark, store, medium_dir):
    archive.repair(Market(spark, medium_dir), store)
    assert_stored_matches_query(
        archive.repair(Market(spark, medium_dir), store), medium_dir, "schema_repair"
    )


def test_null_id_pages_are_always_merged_and_null_symbol_pages_only_once(spark):
    def make_pages():
        return table(spark, "bar_responses", [dict(zip(PAGE_KEY, key)) for key in keys])

    keys = [("AAA", None), ("AAA", 1), (None, 2), ("BBB", 3)]
    assert set(
        select_pages_to_merge(make_pages(), make_pages()).select(*PAGE_KEY).collect()
    ) == set(keys[:2])


def test_contract_lists_include_late_arriving_option_bars(
    spark, market, store, small_dir
):
    initial_df = market.table("option_bars").where("bar_id % 3 = 0")
    alert_history.list_contracts(
        Market(spark, small_dir, option_bars=initial_df),
        store,
        first=FRIDAY,
        last=FRIDAY,
    )
    assert_stored_matches_query(
        alert_history.list_contracts(market, store), small_dir, "otm_contracts"
    )


def test_stored_daily_table_is_rounded_to_three_decimals(market, store):
    unrounded = daily.build_daily_table(market, store).toArrow().to_pandas()
    assert_same_rows(
        store.table(daily.DAILY_TABLE).read(), unrounded.round(3), atol=0, rtol=0
    )


@pytest.mark.parametrize(
    ("job", "options", "complaint"),
    [
        (option_history.backfill_weekly, {"first_week": THURSDAY}, "Monday"),
        (daily.build_daily_table, {"hour": 9}, "hour"),
    ],
)
def test_invalid_parameters_raise_value_error(market, store, job, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        job(market, store, **options)


def test_cli_runs_price_validation_and_quality_gate(spark, small_dir, tmp_path):
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    assert cli.main(["validate-prices", *path_args]) == 0
    assert cli.main(["price-gate", *path_args]) == 1
    assert cli.main(["price-gate", *path_args, "--last", "2020-01-01"]) == 0
