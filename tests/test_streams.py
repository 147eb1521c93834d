"""Tests that streaming results match batch results regardless of micro-batch boundaries, crashes and restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom import Market, Store
from barloom.streaming.corrected import PriceValidation, SessionBars
from tests.support import brute_force
from tests.support.compare import to_arrow_table, connect
from tests.support.made_up import parse_timestamp, make_bar, half_hours, table
from tests.support.reads import capture_scan_metrics


def connect_without_late_bars(data_dir: str):
    db = connect(data_dir)
    db.sql(
        f"CREATE OR REPLACE VIEW bars AS SELECT * FROM '{data_dir}/bars.parquet' WHERE {brute_force.ON_TIME_PREDICATE}"
    )
    return db


def compute_batch_alerts(db):
    features = brute_force.replay_features(db, 70, 1, brute_force.BAR_CLOSES_SQL)
    return brute_force.alerts(brute_force.with_derived_inputs(features.round(6)))


def compute_batch_scores(db):
    snapshots = brute_force.build_live_snapshots(db).merge(
        db.sql(brute_force.BAR_CLOSES_SQL).df(), on=["symbol", "cutoff"]
    )
    scores = brute_force.compute_scores(
        db, to_arrow_table(brute_force.build_model_inputs(snapshots))
    ).to_pandas()
    return scores[~scores.strategy.str.startswith("all_")]


def list_data_files(store, layout) -> set[Path]:
    return set(Path(str(store.table(layout).path)).rglob("part-*"))


def crash_on_second_call(monkeypatch, target, method_name: str, after: bool) -> None:
    """Patch a method to raise on its second call. If ``after`` is true, the original method runs first."""
    original_method = getattr(target, method_name)
    calls = []

    def failing_method(*args, **kwargs):
        calls.append(method_name)
        if len(calls) != 2 or after:
            original_method(*args, **kwargs)
        if len(calls) == 2:
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(target, method_name, failing_method)


def test_late_minute_bar_rewrites_only_its_hour_partition(spark, store):
    def make_minute_events(*rows: dict):
        return job.events(
            table(spark, "minute_bars", [{**row, "multiplier": 1} for row in rows])
        )

    job = SessionBars(Market(spark), store)
    starts = [f"2024-01-0{day} {hour}:05" for day in (2, 3) for hour in (10, 11)]
    job.process(
        make_minute_events(
            *(make_bar(start, symbol=symbol) for start in starts for symbol in "AB")
        ),
        0,
    )
    files_before = list_data_files(store, job.RESULT)
    job.process(
        make_minute_events(
            *(make_bar(start, 11.0, symbol="A", bar_id=99) for start in starts[::3])
        ),
        1,
    )
    rewritten_partitions = {
        file.parent.name for file in list_data_files(store, job.RESULT) - files_before
    }
    assert rewritten_partitions == {"period=2024-01-02T10", "period=2024-01-03T11"}
    assert sorted(row.c for row in job.result().collect()) == [10] * 12 + [11] * 4


def test_late_minute_bar_scans_only_its_log_bucket(spark, tmp_path):
    def process_batch(num_buckets: int, batch_id: int, rows: list[dict]) -> SessionBars:
        job = SessionBars(
            Market(spark), Store(spark, str(tmp_path), buckets=num_buckets)
        )
        job.process(
            job.events(
                table(spark, "minute_bars", [{**row, "multiplier": 1} for row in rows])
            ),
            batch_id,
        )
        return job

    job = process_batch(
        8,
        0,
        [
            make_bar(f"2024-01-02 {hour}:05", symbol=f"S{i}")
            for hour in (10, 11)
            for i in range(40)
        ],
    )
    files_before = list_data_files(job.store, job.RESULT)
    with capture_scan_metrics(spark) as scan_metrics:
        process_batch(
            3, 1, [make_bar("2024-01-02 10:05", 11.0, symbol="S0", bar_id=999)]
        )
    assert 0 < scan_metrics.of("/minutes") < 15 and not scan_metrics.of(
        "session_bars/bars"
    )
    assert len(list_data_files(job.store, job.RESULT) - files_before) == 1
    assert sorted(row.c for row in job.result().collect()) == [10] * 158 + [11] * 2


def test_compaction_merges_affected_hour_into_one_deduplicated_file(spark, store):
    def process_batch(batch_id: int, start: str) -> None:
        job.process(
            job.events(table(spark, "minute_bars", [make_bar(start, multiplier=1)])),
            batch_id,
        )

    job = SessionBars(Market(spark), store)
    job.compact_every = 3
    process_batch(0, "2024-01-02 11:00")
    other_hour_files = list_data_files(store, job.LOG)
    for _ in range(2):
        process_batch(1, "2024-01-02 10:01")
    assert len(list_data_files(store, job.LOG) - other_hour_files) == 2
    process_batch(2, "2024-01-02 10:02")
    assert len(
        list_data_files(store, job.LOG) - other_hour_files
    ) == 1 and other_hour_files < list_data_files(store, job.LOG)
    assert store.table(job.LOG).read().count() == 3
    assert sorted(row.bar_count for row in job.result().collect()) == [1, 1, 2, 2]


def test_out_of_session_batches_are_noops_with_or_without_compaction(spark, store):
    job = SessionBars(Market(spark), store)
    job.compact_every = 2
    for batch_id, hour in enumerate(["07", "08", "10", "17", "18"]):
        job.process(
            job.events(
                table(
                    spark,
                    "minute_bars",
                    [make_bar(f"2024-01-02 {hour}:00", multiplier=1)],
                )
            ),
            batch_id,
        )
    assert store.table(job.LOG).read().count() == 1
    assert [row.bar_count for row in job.result().collect()] == [1, 1]


def test_late_price_rewrites_only_its_date_partition(spark, store):
    job = PriceValidation(Market(spark), store)
    cutoffs = [parse_timestamp(f"2024-01-0{day} 10:00") for day in (2, 3)]
    alerts_df = table(
        spark,
        "alert_log",
        [
            {"symbol": "AAA", "cutoff": cutoff, "alert_price": 10.0}
            for cutoff in cutoffs
        ],
    )
    price_df = table(spark, "minute_bars", [make_bar(cutoffs[0], multiplier=5)])
    job.process(job.events(alerts_df, price_df.limit(0)), 0)
    files_before = list_data_files(store, job.REPORT)
    job.process(job.events(alerts_df.limit(0), price_df), 1)
    assert {
        file.parent.name for file in list_data_files(store, job.REPORT) - files_before
    } == {"date=2024-01-02"}
    assert [row.slot_ok for row in job.result().orderBy("cutoff").collect()] == [
        True,
        False,
    ]
