"""Synthetic market data for tests. All symbols and prices are fictitious."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.clock import to_epoch_millis
from barloom.sources.schemas import TABLE_SCHEMAS

FIRST_DAY = date(2023, 11, 1)
LAST_DAY = date(2024, 4, 12)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _assign_ids(table_name: str, rows: list[dict], start: int = 1) -> list[dict]:
    first_column, dtype = TABLE_SCHEMAS[table_name].replace(",", " ").split()[:2]
    return (
        [{first_column: row_id, **row} for row_id, row in enumerate(rows, start)]
        if dtype == "bigint"
        else rows
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create an input DataFrame from dicts. Missing columns are null; missing IDs default to the 1-based row number."""
    return spark.createDataFrame(
        _assign_ids(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_input_file(
    table_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> None:
    """Write rows to a new Parquet file in ``table_dir``. Generated IDs increase from one file to the next."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    if isinstance(rows, list):
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        rows = pa.Table.from_pylist(
            _assign_ids(table_name, rows, file_index * 10**6 + 1), schema
        )
    pq.write_table(rows, table_dir / f"{file_index}.parquet")


def append_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the given tables in a market data directory."""
    for table_name, rows in tables.items():
        append_input_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_bar(
    start: str | datetime, price: float = 10.0, delay: float = 31, **fields
) -> dict:
    """Create a bar that begins at ``start`` (exchange local time) and is fetched ``delay`` minutes later."""
    start_ms = to_epoch_millis(
        parse_timestamp(start) if isinstance(start, str) else start
    )
    fetched_at = datetime.fromtimestamp(start_ms / 1000 + delay * 60, timezone.utc)
    prices = dict.fromkeys(("o", "h", "l", "c", "vw"), price)
    return {
        "symbol": "AAA",
        "t": start_ms,
        **prices,
        "v": 100.0,
        "n": 1,
        "fetched_at": fetched_at,
        **fields,
    }


def weekdays(count: int, start_date: date = date(2024, 1, 1)) -> list[date]:
    days = (start_date + timedelta(offset) for offset in range(2 * count + 3))
    return [day for day in days if day.weekday() < 5][:count]


def half_hours(count: int, start_date: date = date(2024, 1, 1)) -> list[datetime]:
    """Return the start times of consecutive 30-minute session bars."""
    session_opens = (
        datetime.combine(day, time(9, 30))
        for day in weekdays(count // 13 + 1, start_date)
    )
    return [
        start + timedelta(minutes=30 * k) for start in session_opens for k in range(13)
    ][:count]


def make_daily_bars(closes: list[float], symbol: str = "AAA") -> list[dict]:
    """Create one bar per weekday with the given closing prices."""
    days = weekdays(len(closes))
    return [
        make_bar(datetime.combine(day, time(10)), float(close), symbol=symbol)
        for day, close in zip(days, closes)
    ]


def make_random_walk_bars(
    rng: np.random.Generator,
    symbol: str,
    start_times: list[datetime],
    pinned: range = range(0),
) -> list[dict]:
    rows, close = [], 50.0
    for index, start in enumerate(start_times):
        open_price = close
        if index in pinned:
            rows.append(make_bar(start, close, symbol=symbol, h=close + 0.03, v=700.0))
            continue
        close = round(close * float(np.exp(rng.normal(0, 0.006))), 5)
        high = max(open_price, close) + rng.uniform(0, 0.2)
        low = min(open_price, close) - rng.uniform(0, 0.2)
        volume = 0.0 if rng.random() < 0.003 else float(rng.integers(100, 9000))
        rows.append(
            make_bar(start, close, symbol=symbol, o=open_price, h=high, l=low, v=volume)
        )
    return rows


def make_edge_case_bars() -> list[dict]:
    """Generate five months of bars, including refetches. Each symbol covers a different lookback edge case."""
    rng = np.random.default_rng(7)
    grid = [start for start in half_hours(1600, FIRST_DAY) if start.date() <= LAST_DAY]
    thin_days = {day for day in weekdays(120, FIRST_DAY) if rng.random() < 0.45}
    off_grid = {
        start + timedelta(minutes=int(m))
        for start in grid
        for m in rng.integers(0, 30, rng.poisson(0.3))
    }
    rows = [
        *make_random_walk_bars(
            rng, "ZMKT", [start for start in grid[60:] if rng.random() < 0.5]
        ),
        *make_random_walk_bars(
            rng,
            "THIN",
            [
                start
                for start in grid
                if start.date() in thin_days and rng.random() < 0.4
            ],
        ),
        *make_random_walk_bars(rng, "GONE", grid[:480]),
        *make_random_walk_bars(rng, "HALT", grid[:250] + grid[1250:]),
        *make_random_walk_bars(rng, "FLAT", grid[900:], pinned=range(60, 560)),
        *make_random_walk_bars(rng, "SKEW", sorted(off_grid)),
        *make_random_walk_bars(rng, "ONCE", grid[700:701]),
    ]
    for row in rng.choice(rows, 120, replace=False):
        delay = timedelta(minutes=int(rng.choice([0, 29, 30, 3000])))
        overrides = rng.choice(
            [
                {"c": row["l"]},
                {"c": None},
                {"v": -1.0},
                {"h": float("nan")},
                {"v": 50_000.0},
            ]
        )
        rows.append({**row, **overrides, "fetched_at": row["fetched_at"] + delay})
    rows += [
        make_bar(start, symbol="THIN")
        for start in ("2024-01-06 11:00", "2024-01-08 09:00", "2024-01-08 16:00")
    ]
    rows = [{**row, "bar_id": bar_id} for bar_id, row in enumerate(rows)]
    return rows + rows[::50]


def write_edge_case_market(data_dir: Path, sample_dir: str) -> str:
    """Write the edge-case bars and matching universes to ``data_dir``, copying the other tables from the sample."""
    bars = make_edge_case_bars()
    symbols = [
        *sorted({row["symbol"] for row in bars} - {"ZMKT"}),
        "NOBARS",
        "thin",
        "THIN",
    ]
    overrides = {
        "bars": bars,
        "universes": [
            {"universe": u, "symbol": s} for u in ("trend", "live") for s in symbols
        ],
    }
    for table_name in TABLE_SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        output_table = (
            pa.Table.from_pylist(overrides[table_name], sample.schema)
            if table_name in overrides
            else sample
        )
        pq.write_table(output_table, data_dir / f"{table_name}.parquet")
    return str(data_dir)
