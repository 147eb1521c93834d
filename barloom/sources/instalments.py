"""Process long date ranges in batches to limit how much intermediate data is on disk at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import with_columns
from barloom.operators.calendar import Calendar
from barloom.session import (
    CODEGEN_SETTINGS,
    SHUFFLE_CLEANUP_SETTINGS,
    estimate_input_partitions,
    scoped_defaults,
    new_scratch_path,
)
from barloom.sources.files import SharedPath

BAR_BYTES_PER_BATCH = (
    4 * 2**20
)  # Input size per batch; the derived features are about 30 times larger
_MAX_BATCHES = 8
_MIN_DATES_PER_BATCH = 5
_BATCH_COLUMN = "instalment"

# Each task writes all batch partitions concurrently to avoid a sort, so per-writer buffers are kept small.
_STAGING_SETTINGS = (
    CODEGEN_SETTINGS
    | SHUFFLE_CLEANUP_SETTINGS
    | {"spark.sql.maxConcurrentOutputFileWriters": _MAX_BATCHES + 1}
)
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.row.count.limit": "5000",
}


def split_date_batches(dates: Sequence[date], bars: DataFrame) -> list[Sequence[date]]:
    """Split ascending dates into at most eight contiguous batches, or just one if there are few dates or ``bars``."""
    num_batches = max(
        min(
            estimate_input_partitions(bars, BAR_BYTES_PER_BATCH),
            len(dates) // _MIN_DATES_PER_BATCH,
            _MAX_BATCHES,
        ),
        1,
    )
    return [
        dates[start:end]
        for start, end in pairwise(
            len(dates) * i // num_batches for i in range(num_batches + 1)
        )
    ]


def process_in_batches(
    rows: DataFrame,
    calendar: Calendar,
    bars: DataFrame,
    process_batch: Callable[[DataFrame, Calendar], None],
) -> None:
    """Stage ``rows`` once, split into date batches by ``cutoff``, and call ``process_batch`` on each.

    The batches cover the whole calendar, including non-trading days. Each staged partition is deleted once processed.
    """
    split_dates = [dates[0] for dates in split_date_batches(calendar.dates, bars)[1:]]
    date_ranges = zip(
        [calendar.start, *split_dates],
        [*(start_date - timedelta(1) for start_date in split_dates), calendar.end],
    )
    boundary_flags = [
        f"int(to_date(cutoff) >= {clock.datetime_literal(start_date)})"
        for start_date in split_dates
    ]
    spark = rows.sparkSession
    with_batch_id = with_columns(
        rows, **{_BATCH_COLUMN: " + ".join(["0", *boundary_flags])}
    )
    staging_dir = SharedPath(
        spark, new_scratch_path(spark, "instalments")
    ).new_temporary_folder()
    try:
        with scoped_defaults(spark, _STAGING_SETTINGS):
            with_batch_id.write.options(**_STAGING_WRITE_OPTIONS).partitionBy(
                _BATCH_COLUMN
            ).parquet(str(staging_dir))
        staged = spark.read.schema(with_batch_id.schema).parquet(str(staging_dir))
        for batch_id, (start_date, end_date) in enumerate(date_ranges):
            batch_calendar = Calendar.between(start_date, end_date, calendar.holidays)
            process_batch(
                staged.filter(f"{_BATCH_COLUMN} = {batch_id}").drop(_BATCH_COLUMN),
                batch_calendar,
            )
            staging_dir.discard_partition(_BATCH_COLUMN, batch_id)
    finally:
        staging_dir.discard()
