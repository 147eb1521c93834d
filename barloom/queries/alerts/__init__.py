"""Queries over the log of published alerts, and the hourly movers and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.market import Market
from barloom.operators import alerts, bars, intraday
from barloom.operators.labels import LABELS
from barloom.operators.retrospective import DISPERSIONS, RANGE_MEANS
from barloom.plans import alert_history, nightly
from barloom.sources.store import Store

_ALERT_KEY_COLUMNS = ("alert_id", "symbol", "cutoff")


def closing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols with an unusually large move at each day's close, relative to their recent volatility."""
    return alerts.closing_alerts(bars.daily_bars(Market(spark, data_dir).session()))


def mover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols more than 2.5 percent above or below their previous close, at each full hour."""
    return alerts.mover_alerts(intraday.partial_days(Market(spark, data_dir).session()))


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly top-50 lists: gainers, losers, most active, and strongest and weakest volume pace."""
    return intraday.leaderboards(
        intraday.partial_days(Market(spark, data_dir).session())
    )


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its hour's open, the previous hour's close and the day's close."""
    market = Market(spark, data_dir)
    return intraday.with_market_prices(
        market.alerts().selectExpr(*_ALERT_KEY_COLUMNS), market.session()
    )


def price_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each alert price is within one percent of the market's five-minute open."""
    return alert_history.validate_prices(
        Market(spark, data_dir), Store.scratch(spark)
    ).drop("date", "slot")


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best, worst and closing return after each alert, over two hours, four hours, one day and three days."""
    labelled_df = alert_history.label_alerts(
        Market(spark, data_dir), Store.scratch(spark)
    )
    return labelled_df.selectExpr(*_ALERT_KEY_COLUMNS, *LABELS, "label_complete")


def causal_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward labels anchored at the alert's own half hour, so that none uses a bar from before the alert."""
    labelled_df = alert_history.label_alerts(
        Market(spark, data_dir), Store.scratch(spark), anchor="cutoff"
    )
    return labelled_df.selectExpr(*_ALERT_KEY_COLUMNS, *LABELS, "label_complete")


def return_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its symbol's long-run return dispersion and average daily range."""
    enriched_df = alert_history.add_dispersion(
        Market(spark, data_dir), Store.scratch(spark)
    )
    return enriched_df.selectExpr(*_ALERT_KEY_COLUMNS, *DISPERSIONS, *RANGE_MEANS)


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of the alerts and the volatility term structure."""
    return alert_history.merge_term_structure(
        Market(spark, data_dir), Store.scratch(spark)
    ).drop("date", "hour")


def otm_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with the out-of-the-money contracts of its strategy's option type, for the next two expiries."""
    contracts_df = alert_history.list_contracts(
        Market(spark, data_dir), Store.scratch(spark)
    )
    return contracts_df.selectExpr(
        "alert_id", "symbol", "option_type", "expiry_1wk", "expiry_2wk", "contracts"
    )


def option_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry price and best, worst and closing return of each alert's contracts, over one and three days."""
    return alert_history.backtest_options(
        Market(spark, data_dir), Store.scratch(spark)
    ).drop("date")


def nightly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its labels, volatility terms, contracts and option volumes after three end-of-day runs."""
    return nightly.replay_nightly_runs(
        Market(spark, data_dir), Store.scratch(spark)
    ).drop("alert_price", "date")


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch of hosted-model scores for each strategy."""
    return alert_history.combine_predictions(
        Market(spark, data_dir), Store.scratch(spark)
    )
