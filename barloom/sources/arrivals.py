"""Change detection for landing tables, whose ids and arrival times have no ordering guarantee.

Each job keeps a ledger of processed files and reads only new ones. The ledger is updated after the job's output is
written, so a failed run reprocesses the same files on retry.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import clock
from barloom.functions.frames import aggregate, with_columns, select
from barloom.operators.calendar import filter_date_range
from barloom.session import materialize, scoped_defaults
from barloom.sources.files import SharedPath, get_listing_settings, escape_glob
from barloom.sources.schemas import TABLE_SCHEMAS
from barloom.sources.scopes import get_covering_scope, filter_to_scope
from barloom.sources.store import LOAD_COLUMN, TableLayout, Store

PAGE_KEY = ("symbol", "response_id")


@dataclass(frozen=True)
class Arrivals:
    """A batch of all new ``rows`` in a table, possibly with some old ones. ``record`` marks them as processed."""

    rows: DataFrame
    is_empty: bool
    record: Callable[[], None]

    @cached_property
    def dates(self) -> list[date]:
        """The exchange dates covered by ``rows``, which must contain bars."""
        return (
            []
            if self.is_empty
            else get_covering_scope(
                select(self.rows, date=clock.exchange_date("t")), "date"
            )["date"]
        )


class FileDelivery:
    """The files in the tables' ``folders`` that are not yet in the ledger. Discovery lists files without reading them.

    A file whose size or modification time has changed counts as new. A missing directory is treated as empty.
    """

    def __init__(self, store: Store, ledger_name: str, folders: Mapping[str, str]):
        self.spark = store.spark
        self.ledger = store.table(
            TableLayout(f"ledgers/{ledger_name}", by=(), folders=(LOAD_COLUMN,))
        )
        paths = {
            table: SharedPath(self.spark, folder) for table, folder in folders.items()
        }
        self._folders = {table: path.qualified() for table, path in paths.items()}
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        with scoped_defaults(self.spark, get_listing_settings(self.spark)):
            listing = reader.load(
                [escape_glob(str(path)) for path in paths.values() if path.exists()]
            )
        file_metadata = select(
            listing, "path", "length", modified="unix_millis(modificationTime)"
        )
        self._files = self.ledger.lacking(
            file_metadata, *file_metadata.columns
        ).toArrow()

    @property
    def is_empty(self) -> bool:
        return not self._files.num_rows

    def of(self, table: str) -> Arrivals:
        """Return the rows from the new files of ``table``."""
        folder = self._folders[table]
        reader = self.spark.read.schema(TABLE_SCHEMAS[table])
        paths = [
            path
            for path in self._files["path"].to_pylist()
            if f"{path}/".startswith(f"{folder}/")
        ]
        if paths and paths != [folder]:
            reader = reader.option("basePath", folder)
        return Arrivals(
            reader.parquet(*map(escape_glob, paths)), not paths, self.record
        )

    def record(self) -> None:
        """Mark all new files as processed in a single ledger append."""
        if not self.is_empty:
            self.ledger.append(self.spark.createDataFrame(self._files))


def detect_changed_dates(store: Store, ledger_name: str, bars: DataFrame) -> Arrivals:
    """Return the bars for dates whose ids have changed, for sources without files. Detection scans two columns."""
    note_name = f"ledgers/{ledger_name}"
    bars = with_columns(bars, date=clock.exchange_date("t"))
    previous_digests = store.read_note(note_name)
    digest_rows = (
        aggregate(bars, ["date"], digest="concat_ws(':', count(*), sum(hash(bar_id)))")
        .dropna()
        .collect()
    )
    digests = {day.isoformat(): digest for day, digest in digest_rows}
    changed_dates = sorted(
        day
        for day, digest in digest_rows
        if previous_digests.get(day.isoformat()) != digest
    )
    if previous_digests:
        bars = filter_to_scope(
            filter_date_range(bars, min(changed_dates, default=None), None),
            date=changed_dates,
        )
    return Arrivals(
        bars.drop("date"),
        not changed_dates,
        lambda: store.write_note(note_name, **digests),
    )


def select_pages_to_merge(
    responses: DataFrame, merged_keys: DataFrame, incoming: DataFrame | None = None
) -> DataFrame:
    """Select responses whose ``PAGE_KEY`` is not in ``merged_keys``, plus those with the same symbol and a higher id.

    The highest id takes precedence for a bar regardless of arrival order, so it is reread with late-arriving responses.
    New keys are taken from ``incoming``, which defaults to all responses. A response with a null id cannot be matched
    and is always treated as new.
    """
    keys = (responses if incoming is None else incoming).select(*PAGE_KEY)
    join_condition = [
        keys.symbol.eqNullSafe(merged_keys.symbol),
        keys.response_id == merged_keys.response_id,
    ]
    new_keys = keys.join(merged_keys, join_condition, "left_anti").withColumnRenamed(
        "symbol", "new_symbol"
    )
    min_new_ids = materialize(
        aggregate(
            new_keys, ["new_symbol"], floor="min(struct(response_id)).response_id"
        ),
        "new-pages",
    )
    (global_min,) = min_new_ids.selectExpr("min(struct(floor))").first()
    if global_min is None:
        return responses.limit(0)
    if global_min.floor is not None:
        # The join implies this bound, but only an explicit filter is pushed down to skip files of older responses.
        responses = responses.filter(F.col("response_id") >= global_min.floor)
    return responses.join(
        min_new_ids,
        F.expr("symbol <=> new_symbol AND (floor IS NULL OR response_id >= floor)"),
        "semi",
    )
