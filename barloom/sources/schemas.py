"""Explicit schemas for the input tables. Neither batch nor streaming reads use schema inference."""

_BAR_FIELDS = "t bigint, o double, h double, l double, c double, v double, vw double, n bigint, fetched_at timestamp"

CHAIN_CONTRACT_SCHEMA = """struct<
    break_even_price: double, implied_volatility: double, open_interest: bigint,
    day: struct<change: double, change_percent: double, open: double, high: double, low: double, close: double,
                previous_close: double, vwap: double, volume: bigint, last_updated: bigint>,
    details: struct<ticker: string, contract_type: string, exercise_style: string, expiration_date: date,
                    shares_per_contract: int, strike_price: double>,
    greeks: struct<delta: double, gamma: double, theta: double, vega: double>,
    last_quote: struct<ask: double, bid: double, midpoint: double, timeframe: string, ask_size: bigint,
                       bid_size: bigint, ask_exchange: bigint, bid_exchange: bigint, last_updated: bigint>,
    underlying_asset: struct<ticker: string, timeframe: string, price: double, change_to_break_even: double,
                             last_updated: bigint>
>"""

TREE_NODE_SCHEMA = (
    "struct<feature: string, threshold: double, missing_left: boolean, leaf: double>"
)

TABLE_SCHEMAS = {
    "bars": f"bar_id bigint, symbol string, {_BAR_FIELDS}",
    "minute_bars": f"bar_id bigint, symbol string, multiplier int, {_BAR_FIELDS}",
    "option_bars": f"bar_id bigint, underlying string, contract string, {_BAR_FIELDS}",
    "bar_responses": "response_id bigint, symbol string, fetched_at timestamp, http_status int, body string",
    "chain_responses": (
        "response_id bigint, underlying string, expiration_date date, contract_type string, "
        f"captured_at timestamp, http_status int, results array<{CHAIN_CONTRACT_SCHEMA}>"
    ),
    "published_pcr": "point_id bigint, symbol string, window_days int, x string, value double",
    "alert_log": (
        "alert_id bigint, symbol string, strategy string, cutoff timestamp_ntz, alert_price double, "
        "hosted_score double, published_at timestamp"
    ),
    "snapshot_files": "file_path string, modified_at timestamp, body string",
    "experiments": (
        "run_id bigint, strategy string, median_gross_accuracy double, median_tp double, tp_avg double, "
        "gross_accuracy double, num_features int, features string"
    ),
    "universes": "universe string, symbol string",
    "model_configs": (
        f"config_id bigint, week_start date, strategy string, target_value double, trees array<array<{TREE_NODE_SCHEMA}>>"
    ),
    "holidays": "holiday_date date",
}

# Sort keys that define arrival order for each continuously ingested table.
ARRIVAL_ORDER = {
    "bars": ("fetched_at", "bar_id"),
    "minute_bars": ("fetched_at", "bar_id"),
    "option_bars": ("fetched_at", "bar_id"),
    "chain_responses": ("captured_at", "response_id"),
    "alert_log": ("published_at", "alert_id"),
}
