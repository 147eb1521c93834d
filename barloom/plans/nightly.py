"""End-of-day job that ingests newly landed files and incrementally updates the alert history.

The history enriches every logged alert with forward labels, volatility terms, a contract list and option volumes. A run
reads only the new files to determine which symbols and dates changed. Each stage then derives the stale terms, option
snapshots or alerts from those changes, and reads and rewrites only the surrounding date partitions.

Every stage is idempotent and files are recorded in the ledger last, so an interrupted run can safely be retried.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import (
    aggregate,
    array,
    with_columns,
    latest_per_key,
    salted_lookup_join,
    select,
)
from barloom.market import Market
from barloom.operators import bars, labels, options, term_structure
from barloom.operators.calendar import (
    EMPTY_DATE_RANGE,
    Calendar,
    expand_dates,
    shift_date,
    extend_span,
)
from barloom.plans.option_history import UNIVERSE
from barloom.plans.tails import LookbackState
from barloom.session import materialize, run_concurrently
from barloom.sources.arrivals import FileDelivery
from barloom.sources.schemas import ARRIVAL_ORDER
from barloom.sources.scopes import Span, get_covering_scope, filter_to_scope
from barloom.sources.store import TableLayout, Store

log = logging.getLogger(__name__)

FEEDS = ("bars", "minute_bars", "option_bars", "alert_log")


def _date_partitioned_layout(
    name: str, key: str, date_column: str = "date"
) -> TableLayout:
    return TableLayout(
        f"nightly/{name}",
        by=(date_column, key),
        folders=(date_column,),
        bucketed_by=key,
    )


BARS = _date_partitioned_layout("bars", "symbol")
MINUTE_BARS = _date_partitioned_layout("minute_bars", "symbol")
OPTION_BARS = _date_partitioned_layout("option_bars", "underlying")
LISTINGS = _date_partitioned_layout(
    "contract_listings", "underlying", "expiration_date"
)
TERMS = _date_partitioned_layout("term_structure", "symbol")
OPTION_SNAPSHOTS = _date_partitioned_layout("option_snapshots", "underlying")
ALERT_HISTORY = _date_partitioned_layout("alert_history", "symbol")

_NAME = "nightly"
_ALERT_COLUMNS = ("alert_id", "symbol", "strategy", "cutoff", "alert_price", "date")
_LISTING_DAYS = (
    6  # Maximum days from an alert to the Friday expiry whose strikes it lists
)


def update(
    market: Market, store: Store, *, landing: str, universe: str = UNIVERSE
) -> DataFrame:
    """Ingest the new files in ``<landing>/<table>/``, recompute the affected rows, and return the alert history.

    The tables are ``bars``, ``minute_bars``, ``option_bars`` and ``alert_log``. ``market`` supplies only the ticker
    lists and holidays. After every run, the store matches a full rebuild from all landed rows.
    """
    delivery = FileDelivery(
        store, _NAME, {table: f"{landing}/{table}" for table in FEEDS}
    )
    members = options.underlyings(market.table("universes"), universe)
    (universe_hash,) = members.selectExpr("bit_xor(xxhash64(*))").first()
    settings = [universe_hash, *map(str, sorted(market.holidays))]
    previous_state = store.read_note(_NAME)
    has_new_settings = previous_state.get("settings") != settings
    if has_new_settings or not delivery.is_empty:
        old_span = (
            tuple(map(date.fromisoformat, previous_state["span"]))
            if previous_state
            else EMPTY_DATE_RANGE
        )
        if has_new_settings:
            store.write_note(_NAME, span=old_span)
        run = _NightlyRun(store, delivery, old_span)
        calendar = Calendar.between(*run.span, market.holidays)
        revise_snapshots = partial(
            run.revise_snapshots, members, calendar, has_new_settings
        )
        stale_keys = run_concurrently(store.spark, run.revise_terms, revise_snapshots)
        run_concurrently(
            store.spark, partial(run.revise_alerts, stale_keys), run.advance_tails
        )
        store.write_note(_NAME, span=run.span, settings=settings)
        delivery.record()
    return store.table(ALERT_HISTORY).read()


def replay_nightly_runs(
    market: Market, store: Store, *, universe: str = UNIVERSE
) -> DataFrame:
    """Replay the market's stored tables in three batches, running the end-of-day job after each.

    The batches contain the rows that arrived before, on and after the last trading date.
    """
    landing = f"{store.root}/landing"
    last_day = clock.datetime_literal(market.calendar().last_cutoff.date())

    def write_batch(table: str, comparison: str) -> None:
        arrival_date = clock.exchange_date(f"unix_millis({ARRIVAL_ORDER[table][0]})")
        batch_df = market.table(table).filter(
            f"coalesce({arrival_date}, {last_day}) {comparison} {last_day}"
        )
        batch_df.write.mode("append").parquet(f"{landing}/{table}")

    for comparison in "<=>":
        run_concurrently(
            store.spark, *(partial(write_batch, table, comparison) for table in FEEDS)
        )
        history = update(market, store, landing=landing, universe=universe)
    return history


class _NightlyRun:
    """A single run. The constructor upserts a delivery into the base tables; the methods refresh the derived tables.

    ``changed`` holds the ``symbol`` and ``date`` keys with new rows for each ``source``, and ``dates`` lists those
    dates by source. For listings, the date is the expiration date.
    """

    def __init__(
        self, store: Store, delivery: FileDelivery, old_span: tuple[date, date]
    ):
        self.store = store
        half_hour_bars, minute_bars, option_bars, alert_log = (
            delivery.of(table).rows for table in FEEDS
        )
        half_hour_bars = _select_session_bars(half_hour_bars)
        minute_bars = _select_session_bars(minute_bars.filter("multiplier = 1"))
        # Four steps share this result, and materializing it is cheaper than reparsing the contract IDs.
        option_bars = materialize(
            options.filter_standard_contracts(option_bars).select(
                *options.DEDUPLICATED_BAR_COLUMNS, "expiration_date"
            ),
            "option-rows",
        )
        listings = materialize(options.friday_listings(option_bars), "listings")
        self.alerts = clock.with_hour_columns(alert_log).select(*_ALERT_COLUMNS)

        new_rows_by_source = {
            "bars": half_hour_bars,
            "minutes": minute_bars,
            "options": with_columns(option_bars, symbol="underlying"),
            "listings": with_columns(
                listings, symbol="underlying", date="expiration_date"
            ),
            "alerts": self.alerts,
        }
        key_dfs = (
            select(df, "symbol", "date", source=repr(name))
            for name, df in new_rows_by_source.items()
        )
        self.changed = materialize(
            reduce(DataFrame.union, key_dfs).filter("date IS NOT NULL").distinct(),
            "changed-days",
        )
        source_dates = aggregate(
            self.changed, ["source"], dates="sort_array(collect_set(date))"
        ).collect()
        self.dates = {name: [] for name in new_rows_by_source} | dict(source_dates)
        self.old_span, self.span = old_span, extend_span(old_span, self.dates["bars"])
        log.info(
            "dates with new rows: %s",
            {name: len(dates) for name, dates in self.dates.items()},
        )

        run_concurrently(
            store.spark,
            partial(self._merge, BARS, "bars", half_hour_bars, _deduplicate_bars),
            partial(
                self._merge, MINUTE_BARS, "minutes", minute_bars, _deduplicate_bars
            ),
            partial(
                self._merge,
                OPTION_BARS,
                "options",
                option_bars.select(*options.DEDUPLICATED_BAR_COLUMNS),
                options.standing_rows,
            ),
            partial(
                self._merge, LISTINGS, "listings", listings, options.friday_listings
            ),
        )
        self.tails = LookbackState(store, "nightly/tails", self._term_inputs)

    def revise_terms(self) -> DataFrame:
        """Recompute the terms whose windows contain a changed row, and return their symbols and dates."""
        changed_keys = select(
            self._of("bars", "minutes"),
            "symbol",
            "date",
            is_minute="source = 'minutes'",
        )
        dates = self.dates["bars"] + self.dates["minutes"]
        if not dates and self.store.table(TERMS).exists():
            return changed_keys.select("symbol", "date")
        input_df, stale_ranges = self.tails.revise(
            changed_keys, min(dates, default=date.max)
        )
        terms = with_columns(
            term_structure.compute_terms_from_inputs(input_df), date="to_date(cutoff)"
        )
        terms = (
            terms.join(stale_ranges, "symbol")
            .filter("date BETWEEN stale_from AND stale_until")
            .select(*terms.columns)
        )
        terms = materialize(terms, "terms")
        updated_keys = terms.select("symbol", "date").distinct()
        self.store.table(TERMS).replace_keys(
            terms, updated_keys, **get_covering_scope(terms, "date")
        )
        return updated_keys

    def advance_tails(self) -> None:
        """Checkpoint the lookback state for the next run."""
        self.tails.advance(self.dates["bars"] + self.dates["minutes"])

    def revise_snapshots(
        self, members: DataFrame, calendar: Calendar, full_refresh: bool
    ) -> DataFrame:
        """Rebuild the daily option snapshots that are new to the calendar, or whose bars or reference close changed.

        Returns the symbols and dates whose alerts are affected. A new ticker list or holiday requires ``full_refresh``.
        """
        new_dates = [
            day
            for day in calendar.dates
            if full_refresh or not self.old_span[0] <= day <= self.old_span[1]
        ]
        nearby_dates_sql = (
            "explode(sequence(date_sub(date, {}), date_add(date, {})))".format(
                *options.CLOSE_LOOKUP_DAYS
            )
        )
        candidate_dfs = [
            select(
                self._of("bars"),
                underlying="symbol",
                date=nearby_dates_sql,
                priced_on="date",
            ),
            select(
                self._of("options"), underlying="symbol", date="date", priced_on="NULL"
            ),
            select(
                members,
                "underlying",
                date=f"explode({clock.date_array(new_dates)})",
                priced_on="NULL",
            ),
        ]
        stale_days = options.with_pricing_day(
            reduce(DataFrame.union, candidate_dfs).join(members, "underlying"), calendar
        )
        stale_days = stale_days.filter(
            f"{calendar.is_trading_day('date')} AND coalesce(priced_on = pricing_day, true)"
        )
        stale_days = materialize(
            stale_days.drop("priced_on").distinct(), "stale-snapshots"
        )
        scope = get_covering_scope(stale_days, "date", "pricing_day")
        table = self.store.table(OPTION_SNAPSHOTS)
        if full_refresh:
            table.clear()
        if scope["date"] or not table.exists():
            keys = stale_days.select("underlying", "date")
            symbols = select(stale_days, symbol="underlying").distinct()
            closes = options.closes(self._session(BARS, symbols, scope["pricing_day"]))
            option_bars = options.with_contract_parts(
                self.store.table(OPTION_BARS).read_keys(keys, date=scope["date"])
            )
            selected_bars = options.select_daily_contract_bars(
                option_bars,
                options.join_pricing_day_closes(stale_days, closes),
                are_standing=True,
            )
            table.replace_keys(
                options.daily_snapshots(selected_bars), keys, date=scope["date"]
            )
        if full_refresh and (history := self.store.table(ALERT_HISTORY)).exists():
            return history.read().select("symbol", "date")
        return select(stale_days, symbol="underlying", date="date")

    def revise_alerts(self, stale_keys: Sequence[DataFrame]) -> None:
        """Enrich and upsert new alerts, plus those matching ``stale_keys`` or affected by a changed bar or listing."""
        table = self.store.table(ALERT_HISTORY)
        alerts = self.alerts
        if table.exists():
            affected_keys = [
                select(
                    self._of(source),
                    "symbol",
                    date=f"explode(sequence(date_sub(date, {lookback_days}), date))",
                )
                for source, lookback_days in (
                    ("bars", labels.PATH_DAYS),
                    ("listings", _LISTING_DAYS),
                )
            ]
            keys = reduce(DataFrame.union, [*affected_keys, *stale_keys]).distinct()
            alerts = alerts.union(
                table.read_keys(keys, **get_covering_scope(keys, "date")).select(
                    *_ALERT_COLUMNS
                )
            )
            if self.span[1] != self.old_span[1]:
                start_date = (
                    None
                    if self.old_span == EMPTY_DATE_RANGE
                    else shift_date(self.old_span[1], -labels.PATH_DAYS)
                )
                incomplete_df = table.read(date=Span(start_date, self.span[1])).filter(
                    "NOT label_complete"
                )
                alerts = alerts.union(
                    incomplete_df.filter(labels.is_complete(self.span[1])).select(
                        *_ALERT_COLUMNS
                    )
                )
        alerts = materialize(alerts.dropDuplicates(["alert_id"]), "stale-alerts")
        dates = get_covering_scope(alerts, "date")["date"]
        if dates or not table.exists():
            table.replace_keys(
                self._described(alerts, dates),
                alerts.select("alert_id", "symbol", "date"),
                date=dates,
            )

    def _described(self, alerts: DataFrame, dates: list[date]) -> DataFrame:
        """Build enriched history rows for ``alerts`` from the stored partitions around ``dates``."""
        keys = select(alerts, "symbol", underlying="symbol")

        def read_partitions(layout: TableLayout, days_after: int = 0) -> DataFrame:
            table = self.store.table(layout)
            return table.read(
                **{layout.by[0]: expand_dates(dates, 0, days_after)},
                **table.folders_of(keys),
            )

        def add_labels() -> DataFrame:
            labelled_df = labels.with_labels(
                alerts,
                bars.filter_regular_session(read_partitions(BARS, labels.PATH_DAYS)),
                self.span[1],
            )
            return with_columns(
                labelled_df, label_complete="if(one_max IS NULL, NULL, label_complete)"
            )

        def get_terms() -> DataFrame:
            terms_df = select(
                read_partitions(TERMS),
                "symbol",
                "cutoff",
                terms=array(term_structure.TERM_COLUMNS),
            )
            null_terms_sql = (
                f"array_repeat(double(NULL), {len(term_structure.TERM_COLUMNS)})"
            )
            joined_df = salted_lookup_join(alerts, terms_df, ["symbol", "cutoff"])
            return select(
                joined_df,
                "alert_id",
                term_structure=f"coalesce(terms, {null_terms_sql})",
            )

        def get_contracts() -> DataFrame:
            return options.with_otm_contracts(
                alerts, read_partitions(LISTINGS, _LISTING_DAYS)
            ).select("alert_id", "contracts")

        def get_volumes() -> DataFrame:
            volume_aggs = {
                f"{side}_volume": f"sum(volume) FILTER (WHERE option_type = '{side}')"
                for side in ("call", "put")
            }
            daily_volumes = aggregate(
                with_columns(read_partitions(OPTION_SNAPSHOTS), symbol="underlying"),
                ["symbol", "date"],
                **volume_aggs,
            )
            return (
                salted_lookup_join(alerts, daily_volumes, ["symbol", "date"])
                .select("alert_id", *volume_aggs)
                .fillna(0.0, list(volume_aggs))
            )

        def make_materialize_task(
            build_df: Callable[[], DataFrame],
        ) -> Callable[[], DataFrame]:
            return lambda: materialize(build_df(), "alert-columns")

        enrichment_dfs = run_concurrently(
            self.store.spark,
            *map(
                make_materialize_task,
                (add_labels, get_terms, get_contracts, get_volumes),
            ),
        )
        return reduce(lambda acc, df: acc.join(df, "alert_id"), enrichment_dfs)

    def _of(self, *sources: str) -> DataFrame:
        return filter_to_scope(self.changed, source=sources)

    def _merge(
        self,
        layout: TableLayout,
        source: str,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        table = self.store.table(layout)
        dates = self.dates[source]
        if dates or not table.exists():
            table.merge(rows, deduplicate, **{layout.by[0]: dates})

    def _session(
        self, layout: TableLayout, symbols: DataFrame | None, dates: object
    ) -> DataFrame:
        table = self.store.table(layout)
        return bars.filter_regular_session(
            table.read(date=dates)
            if symbols is None
            else table.read_keys(symbols, date=dates)
        )

    def _term_inputs(self, dates: Span, symbols: DataFrame | None) -> DataFrame:
        return term_structure.build_input_rows(
            *(self._session(layout, symbols, dates) for layout in (MINUTE_BARS, BARS))
        )


def _select_session_bars(raw_bars: DataFrame) -> DataFrame:
    session_bars = bars.filter_usable_session_rows(raw_bars)
    return select(
        session_bars,
        "symbol",
        "t",
        "bar_id",
        *bars.BAR_VALUES,
        date=clock.exchange_date("t"),
    )


def _deduplicate_bars(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["symbol", "date", "t"], "bar_id")
