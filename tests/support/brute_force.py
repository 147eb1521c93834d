"""Brute-force reference implementations for results that no single SQL statement produces.

Point-in-time features are computed naively: copy the history for each cutoff, run each indicator
family's full-history SQL over that copy, and keep the latest row.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from duckdb import DuckDBPyConnection as Database

from barloom.queries.sql import build_statement
from tests.support.columns import FEATURE_FAMILIES, MODEL_INPUTS

ROUNDING_TOLERANCE = (
    1.01e-6  # near a tie, rounding to six decimal places may go either way
)
ON_TIME_PREDICATE = "epoch_us(fetched_at) <= (t + 3600000) * 1000"

_STATEMENT_BY_FAMILY = {
    name: "macd_histogram" if name == "macd" else name for name in FEATURE_FAMILIES
}
_CALENDAR_CUTOFFS_SQL = "SELECT symbol, unnest((SELECT list(cutoff) FROM calendar)) AS cutoff FROM clean GROUP BY symbol"
BAR_CLOSES_SQL = "SELECT symbol, ts + INTERVAL 30 MINUTE AS cutoff, ts AS through FROM clean WHERE ts::TIME <= TIME '15:00'"


def replay_features(
    db: Database, lookback_days: int, min_bars: int, cutoffs_sql: str | None = None
) -> pd.DataFrame:
    """Compute all unrounded features, including benchmark columns, for each symbol and cutoff."""
    db.sql(f"CREATE OR REPLACE TABLE clean AS {build_statement('session_bars')}")
    db.sql(f"CREATE OR REPLACE TABLE calendar AS {build_statement('trading_calendar')}")
    cutoffs_sql = (
        cutoffs_sql
        or f"SELECT *, cutoff - INTERVAL 1 MICROSECOND AS through FROM ({_CALENDAR_CUTOFFS_SQL})"
    )
    db.sql(
        f"CREATE OR REPLACE TABLE copies AS SELECT row_number() OVER () AS copy, * FROM ({cutoffs_sql})"
    )
    db.sql(f"""
        CREATE OR REPLACE TABLE session_bars AS
        SELECT b.* REPLACE (copy AS symbol)
        FROM copies k JOIN clean b ON b.symbol = k.symbol AND ts <= through AND date >= cutoff::DATE - {lookback_days}
        QUALIFY count(*) OVER (PARTITION BY copy) >= {min_bars}
    """)
    features = db.sql("""
        SELECT copy, k.symbol, cutoff, hour(cutoff) AS hour, minute(cutoff) AS minute,
            day(ts) AS day, month(ts) AS month, c AS alert_price, vw, n
        FROM copies k JOIN session_bars b ON b.symbol = copy
        QUALIFY row_number() OVER (PARTITION BY copy ORDER BY ts DESC) = 1
    """).df()
    for family, name in _STATEMENT_BY_FAMILY.items():
        order_column = "ts" if name.startswith(("volume", "hourly")) else "date"
        latest_rows = db.sql(f"""
            SELECT symbol AS copy, {", ".join(FEATURE_FAMILIES[family])} FROM ({build_statement(name, given=["session_bars"])})
            QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {order_column} DESC) = 1
        """)
        features = features.merge(latest_rows.df(), on="copy")
    db.sql("DROP TABLE session_bars")

    benchmark = features[["cutoff"]].merge(
        features[features.symbol == "ZMKT"], on="cutoff", how="left"
    )
    for name, column in (
        ("diff_H", "price_change_absolute_H"),
        ("diff_D", "price_change_absolute_D"),
        ("5d_diff", "price_5Ddiff"),
        ("20d_diff", "price_20Ddiff"),
    ):
        features[f"bench_{name}"] = (features[column] - benchmark[column]) / features[
            column
        ].replace(0, np.nan)
    return features.drop(columns="copy").assign(
        date=features.cutoff.dt.date,
        bench_5d=benchmark.price_5Ddiff,
        bench_20d=benchmark.price_20Ddiff,
        bench_range_vol=benchmark.price_range_D,
    )


def members(db: Database, df: pd.DataFrame, universe: str) -> pd.DataFrame:
    """Filter rows to the symbols in the given universe."""
    return df[
        df.symbol.isin(
            db.sql(f"SELECT symbol FROM universes WHERE universe = '{universe}'")
            .df()
            .symbol
        )
    ]


def build_live_snapshots(db: Database) -> pd.DataFrame:
    """Build the live universe's rounded snapshot at each cutoff, including the derived model inputs."""
    return with_derived_inputs(members(db, replay_features(db, 70, 1), "live").round(6))


def with_derived_inputs(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(
        cd_vol=(df.price_change_D / df.return_vol_5D.replace(0, np.nan)).round(3),
        year=df.cutoff.dt.year,
        day_of_month=df.cutoff.dt.day,
        day_of_week=df.cutoff.dt.weekday,
    )


def build_training_set(db: Database) -> pd.DataFrame:
    """Build the training table with one column per feature."""
    features = members(db, replay_features(db, 112, 100), "trend")
    db.register("unlabelled", features[["symbol", "cutoff", "alert_price"]])
    db.sql("""
        CREATE OR REPLACE TABLE logged_alerts AS
        SELECT row_number() OVER () AS alert_id, *, cutoff::DATE AS date FROM unlabelled
    """)
    labels = (
        db.sql(build_statement("forward_labels", given=["logged_alerts"]))
        .df()
        .drop(columns="alert_id")
    )
    return features.merge(labels, on=["symbol", "cutoff"]).round(6)


def flat(table: pa.Table) -> pa.Table:
    """Flatten a snapshot's feature family arrays into one column per feature."""
    for field in table.schema:
        if pa.types.is_list(field.type):
            names = [
                name
                for name in FEATURE_FAMILIES.get(field.name, MODEL_INPUTS)
                if name not in table.column_names
            ]
            values = table[field.name].combine_chunks().flatten()
            assert len(values) == len(names) * table.num_rows
            for index, name in enumerate(names):
                table = table.append_column(
                    name, values.take(np.arange(index, len(values), len(names)))
                )
            table = table.drop_columns(field.name)
    return table


def build_model_inputs(snapshots: pd.DataFrame) -> pd.DataFrame:
    inputs = snapshots.assign(month=snapshots.cutoff.dt.month)[
        list(MODEL_INPUTS)
    ].astype(float)
    return pd.concat([snapshots[["symbol", "cutoff"]], inputs], axis=1)


def alerts(snapshots: pd.DataFrame) -> pd.DataFrame:
    rules = {
        "cdvol_gainers": snapshots.cd_vol > 0.36,
        "cdvol_losers": snapshots.cd_vol < -0.21,
        "volume_diff": snapshots.volume_14_56MA_diff > 0.078,
    }
    return pd.concat(
        [snapshots[mask].assign(alert_type=name) for name, mask in rules.items()]
    )


def traverse_tree(tree: list | None, inputs: dict) -> float:
    """Evaluate a decision tree on one row of inputs and return the leaf value."""
    node_index = 0
    while tree and node_index < len(tree) and tree[node_index]:
        node = tree[node_index]
        if node["feature"] is None:
            return node["leaf"] or 0.0
        value = inputs.get(node["feature"])
        go_left = (
            node["missing_left"]
            if value is None or node["threshold"] is None
            else value < node["threshold"]
        )
        node_index = 2 * node_index + (1 if go_left else 2)
    return 0.0


def compute_scores(db: Database, inputs: pa.Table) -> pa.Table:
    """Score each input row with every strategy it is routed to, one tree and one row at a time."""
    configs_by_week: dict = {}
    for config in (
        db.sql("SELECT * FROM model_configs ORDER BY config_id")
        .to_arrow_table()
        .to_pylist()
    ):
        configs_by_week.setdefault(config["week_start"], {}).setdefault(
            config["strategy"], config
        )
    predictions = []
    for row in inputs.to_pylist():
        day = row["cutoff"].date()
        cd_vol = row["cd_vol"] or 0.0
        strategy_prefixes = (
            "all_",
            *(["gain_"] if cd_vol > 0.36 else []),
            *(["lose_"] if cd_vol < -0.21 else []),
        )
        features = {name: row[name] for name in MODEL_INPUTS}
        for strategy, config in configs_by_week.get(
            day - timedelta(day.weekday()), {}
        ).items():
            if strategy.startswith(strategy_prefixes) and config["trees"] is not None:
                margin = sum(traverse_tree(tree, features) for tree in config["trees"])
                predictions.append(
                    {
                        **{
                            name: row[name]
                            for name in (
                                "symbol",
                                "cutoff",
                                "return_vol_5D",
                                "return_vol_10D",
                            )
                        },
                        "strategy": strategy,
                        "classifier_prediction": 1 / (1 + math.exp(-margin)),
                        "recent_date": day,
                        "target_pct": config["target_value"],
                    }
                )
    return pa.Table.from_pylist(predictions)


def acf(series: np.ndarray, n_lags: int) -> np.ndarray:
    centred = series - series.mean()
    return np.correlate(centred, centred, "full")[len(series) - 1 :][:n_lags] / (
        centred @ centred
    )


def find_peak_lags(corr: np.ndarray) -> list[int]:
    """Return the lags of strict local maxima, sorted by descending autocorrelation."""
    return sorted(
        (k for k in range(1, len(corr) - 1) if corr[k - 1] < corr[k] > corr[k + 1]),
        key=lambda k: -corr[k],
    )
