"""Streaming jobs that accept arbitrarily late corrections.

No watermark could safely evict their state, so it is kept in tables instead of the state store. Each micro-batch is
appended to a time-partitioned event log; the affected rows are then recomputed from the log and overwritten in the
result. The cost of a batch depends only on the periods it touches, not on how long the stream has been running.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import with_columns
from barloom.operators import bars, options, put_call, validation
from barloom.sources import responses
from barloom.sources.scopes import get_covering_scope
from barloom.sources.store import TableLayout
from barloom.streaming.feeds import StreamJob

log = logging.getLogger(__name__)

# Composite date-hour key. Separate filters would match every affected hour on every affected date.
_PERIOD_SQL = "format_string('%sT%02d', string(date), hour)"


class EventLogJob(StreamJob):
    """A job that persists its events to a ``LOG`` table and whose result is unaffected by duplicate events."""

    LOG: TableLayout
    compact_every = 16

    def remember(self, batch: DataFrame, batch_id: int, **scope: object) -> DataFrame:
        """Append a batch to the log and return all events in ``scope``, the periods affected by the batch.

        Most batches only append files. Every ``compact_every`` batches, the affected periods are compacted and
        deduplicated instead, so that a short trigger interval does not accumulate small files.
        """
        log_table = self.store.table(self.LOG)
        if (batch_id + 1) % self.compact_every:
            return log_table.extend_folders(batch).read(**scope)
        return log_table.merge(batch, DataFrame.distinct, **scope).read(**scope)


class SessionBars(EventLogJob):
    """Aggregate a feed of one-minute bars into half-hour and hourly session bars.

    The log and the result are both partitioned by hour and symbol bucket. Each batch rebuilds result partitions from
    the log alone, so it never reads the result and needs no staging copy to recover from a partial write.
    """

    name = "session_bars"
    tables = ("minute_bars",)
    WIDTHS = (30, 60)
    LOG = TableLayout(
        "streams/session_bars/minutes", by=("date", "period"), bucketed_by="symbol"
    )
    RESULT = TableLayout(
        "streams/session_bars/bars", by=("date", "period"), bucketed_by="symbol"
    )

    def events(self, minute_bars: DataFrame) -> DataFrame:
        valid_bars = bars.filter_usable_session_rows(
            minute_bars.filter("multiplier = 1")
        )
        return with_columns(
            with_columns(
                valid_bars, date=clock.exchange_date("t"), hour=clock.exchange_hour("t")
            ),
            period=_PERIOD_SQL,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        log_table = self.store.table(self.LOG)
        minute_bars = self.remember(
            batch,
            batch_id,
            **get_covering_scope(batch, "date", "period"),
            **log_table.folders_of(batch),
        )
        resampled_bars = with_columns(
            bars.clock_aligned_bars(bars.session_bars(minute_bars), self.WIDTHS),
            hour="hour(ts)",
        )
        self.store.table(self.RESULT, log_table.buckets).replace_folders(
            with_columns(resampled_bars, period=_PERIOD_SQL)
        )

    def result(self) -> DataFrame:
        result_df = self.store.table(self.RESULT).read()
        return result_df.selectExpr(
            "symbol", "width_minutes", "ts", *bars.OHLCV, "bar_count"
        )


class PutCallRatios(EventLogJob):
    """Compute hourly put/call ratios per underlying from a feed of option chains. Failed responses are skipped."""

    name = "put_call"
    tables = ("chain_responses",)
    LOG = TableLayout("streams/put_call/captures", by=("date", "period"))
    RESULT = TableLayout(
        "streams/put_call/ratios",
        by=("date", "period", "underlying"),
        folders=("date", "period"),
    )

    def events(self, chain_responses: DataFrame) -> DataFrame:
        unused_columns = [
            name
            for name in (*responses.CHAIN_DAY_FIELDS, "strike_price")
            if name != "volume"
        ]
        contracts = responses.chain_contracts(
            chain_responses, self.market.universe(options.INDEX_UNIVERSE)
        )
        return with_columns(contracts.drop(*unused_columns), period=_PERIOD_SQL)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hour_scope = get_covering_scope(batch, "date", "period")
        current_contracts = responses.standing_contracts(
            self.remember(batch, batch_id, **hour_scope)
        )
        self.store.table(self.RESULT).replace(
            with_columns(put_call.chain_ratios(current_contracts), period=_PERIOD_SQL),
            **hour_scope,
        )

    def result(self) -> DataFrame:
        return self.store.table(self.RESULT).read().drop("period")


class PriceValidation(EventLogJob):
    """Compute a pass/fail status per slot from feeds of alerts and five-minute bars, which may arrive in any order.

    An alert fails validation until its bar arrives. Failing slots are flagged and logged without stopping the stream.
    """

    name = "price_validation"
    tables = ("alert_log", "minute_bars")
    LOG = TableLayout("streams/price_validation/events", by=("date",))
    REPORT = TableLayout(
        "streams/price_validation/report", by=("date", "slot"), folders=("date",)
    )
    RESULT = TableLayout(
        "streams/price_validation/slots", by=("date",), folders=("week_start",)
    )

    def events(self, alerts: DataFrame, minute_bars: DataFrame) -> DataFrame:
        """Union the two streams so that they share a single checkpoint."""
        prices = alerts.select("alert_id", "symbol", "cutoff", "alert_price")
        combined_df = prices.unionByName(
            validation.five_minute_opens(minute_bars), allowMissingColumns=True
        )
        return with_columns(
            combined_df.filter("cutoff IS NOT NULL"), date="to_date(cutoff)"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        date_scope = get_covering_scope(batch, "date")
        slots = batch.select("cutoff").distinct()
        events = self.remember(batch, batch_id, **date_scope).join(
            slots, "cutoff", "left_semi"
        )
        alerts = (
            events.filter("alert_id IS NOT NULL")
            .select("alert_id", "symbol", "cutoff", "alert_price")
            .distinct()
        )
        open_prices = events.filter("alert_id IS NULL").select(
            "symbol", "cutoff", "bar_id", "validation_price"
        )
        validated_df = clock.with_slot_columns(
            validation.validate_prices(alerts, open_prices)
        )
        report = (
            self.store.table(self.REPORT)
            .replace_keys(validated_df, slots, **date_scope)
            .read(**date_scope)
        )

        status = with_columns(
            validation.slot_status(report.join(slots, "cutoff", "left_semi")),
            date="to_date(cutoff)",
        )
        result_df = (
            self.store.table(self.RESULT)
            .replace_keys(status, slots, **date_scope)
            .read(**date_scope)
        )
        if failed_slot_count := result_df.filter("NOT slot_ok").count():
            log.warning(
                "batch %d leaves %d slots with failing alert prices",
                batch_id,
                failed_slot_count,
            )

    def result(self) -> DataFrame:
        return self.store.table(self.RESULT).read().drop("date")
