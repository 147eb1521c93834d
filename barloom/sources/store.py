"""The output store: partitioned tables where a rerun overwrites exactly the rows in its scope.

A table is keyed by its ``by`` columns. Coarse keys, usually the date, become partition columns; the rest sort the rows
within files so that Parquet statistics can skip data. This keeps a backfill from writing a tiny file per slot and
symbol. ``Store(..., folder_per_key=True)`` partitions by every key, for consumers that read by path.

With ``Store(..., buckets=64)``, tables that are updated per symbol get an extra partition level, a hash of the symbol.
Reading or replacing a set of symbols then touches only their buckets, and each bucket only on its affected dates.

A *scope* selects the rows that a run owns, as keyword arguments: ``environment="prod"``, ``date=Span(first, last)``
or ``strategy=["a", "b"]``. One writer per table at a time is assumed.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.frames import aggregate, with_columns, select
from barloom.session import (
    CODEGEN_SETTINGS,
    SHUFFLE_CLEANUP_SETTINGS,
    scoped_defaults,
    new_scratch_path,
    run_concurrently,
)
from barloom.sources.files import FILE_LISTING_SCHEMA, SharedPath, get_listing_settings
from barloom.sources.scopes import (
    PERIODS,
    get_key_columns,
    in_scope,
    get_condition_values,
    build_partition_predicate,
    to_period_condition,
    get_covering_scope,
)

LOAD_COLUMN = "load"
BUCKET_COLUMN = "bucket"

_SMALL_FILE_BYTES = 8 * 2**20
_MAX_CONCURRENT_DELETES = 16

# File-open overhead makes small partitions costlier than their size suggests, so keep them in separate tasks.
_WRITE_SETTINGS = (
    CODEGEN_SETTINGS
    | SHUFFLE_CLEANUP_SETTINGS
    | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
)

_FORMAT_OPTIONS = {
    # Dictionary encoding does not help the doubles that dominate most tables; it is enabled per string column.
    "parquet": {"parquet.enable.dictionary": "false"},
    "csv": {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {},
}


@dataclass(frozen=True)
class TableLayout:
    """A table's name, key columns (``by``) and partition columns (``folders``, which default to all keys).

    Besides a key, a partition column may be ``week_start``, ``month_start`` or ``year_start``, which are derived from
    ``date`` and suit tables with few rows per day, or ``LOAD_COLUMN``, which enables appends. These are hidden from
    readers, as is the bucket column that a store may derive from ``bucketed_by``.

    ``compression`` overrides the session's codec, for tables where size matters more than speed.
    """

    name: str
    by: tuple[str, ...]
    folders: tuple[str, ...] = ()
    format: str = "parquet"
    bucketed_by: str | None = None
    compression: str | None = None


class Store:
    """An output directory containing tables and small JSON notes that track progress.

    ``buckets`` applies only to new tables. An existing table keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        folder_per_key: bool = False,
        buckets: int = 1,
    ):
        if buckets < 1:
            raise ValueError(f"a table needs at least one bucket, not {buckets}")
        self.spark = spark
        self.root = SharedPath(spark, root_dir)
        self.folder_per_key = folder_per_key
        self.buckets = buckets

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "store"))

    def table(
        self,
        layout: TableLayout,
        buckets: int | None = None,
        prepartitioned: bool = False,
    ) -> Table:
        """Return the table for a layout. For a new table, ``buckets`` overrides the store's bucket count.

        Set ``prepartitioned`` to skip the shuffle on write when rows are already clustered by the partition columns.
        """
        if self.folder_per_key or not layout.folders:
            layout = replace(
                layout,
                folders=layout.by
                + ((LOAD_COLUMN,) if LOAD_COLUMN in layout.folders else ()),
            )
        return Table(
            self.root / layout.name, layout, buckets or self.buckets, prepartitioned
        )

    def read_note(self, name: str) -> dict:
        """Return the values last saved by ``write_note`` under ``name``, or an empty dict if there are none."""
        note_path = self.root / f"_notes/{name}.json"
        return json.loads(note_path.read_text()) if note_path.exists() else {}

    def write_note(self, name: str, **values: object) -> None:
        (self.root / f"_notes/{name}.json").write_text(json.dumps(values, default=str))


class Table:
    """A table in a store. Write methods return the table so that ``read`` can be chained."""

    def __init__(
        self,
        path: SharedPath,
        layout: TableLayout,
        buckets: int = 1,
        prepartitioned: bool = False,
    ):
        self.spark = path.spark
        self.path = path
        self._gathered = prepartitioned
        self._schema_file = path / "_schema.json"
        if layout.bucketed_by and self.exists():
            buckets = next(
                (
                    field.metadata["buckets"]
                    for field in self._schema()
                    if field.name == BUCKET_COLUMN
                ),
                1,
            )
        self.buckets = buckets if layout.bucketed_by else 1
        self.layout = (
            replace(layout, folders=(*layout.folders, BUCKET_COLUMN))
            if self.buckets > 1
            else layout
        )
        self._hidden = [name for name in self.layout.folders if name not in layout.by]

    def exists(self) -> bool:
        return self._schema_file.exists()

    def read(self, **scope: object) -> DataFrame:
        """Read the rows in a scope, using the schema they were written with."""
        columns = [
            f"`{name}`" for name in self._schema().names if name not in self._hidden
        ]
        return self.read_folders(**scope).filter(in_scope(scope)).selectExpr(*columns)

    def read_keys(self, keys: DataFrame, **scope: object) -> DataFrame:
        """Read the rows in a scope that match ``keys``, scanning only the buckets for those keys."""
        rows = self.read(**scope, **self.folders_of(keys))
        return rows.join(keys, keys.columns, "left_semi").select(*rows.columns)

    def folders_of(self, rows: DataFrame) -> dict[str, list]:
        """Return a scope for the buckets of ``rows``; empty if the table is unbucketed or they lack the bucket key.

        If the rows include other partition columns, such as the date, each bucket matches only in those partitions.
        """
        if self.buckets == 1 or self.layout.bucketed_by not in rows.columns:
            return {}
        bucketed_df = self._with_bucket(rows)
        return get_covering_scope(
            bucketed_df,
            BUCKET_COLUMN,
            "/".join(
                name for name in self.layout.folders if name in bucketed_df.columns
            ),
        )

    def read_folders(self, **scope: object) -> DataFrame:
        """Read all rows of the partitions that overlap a scope, including the partition columns."""
        reader = self.spark.read.schema(self._schema()).options(
            **_FORMAT_OPTIONS[self.layout.format]
        )
        return self._load(reader.format(self.layout.format), scope)

    def replace(self, rows: DataFrame, **scope: object) -> Table:
        """Overwrite a scope with ``rows``, preserving all rows outside it."""
        if get_key_columns(*scope) <= set(self.layout.folders):
            return self._replace(rows, scope)
        return self._replace(
            rows, scope, spare=lambda df: df.filter(~in_scope(scope).eqNullSafe(True))
        )

    def clear(self, **scope: object) -> Table:
        """Delete all rows in a scope."""
        return (
            self.replace(self.read_folders(**scope).limit(0), **scope)
            if self.exists()
            else self
        )

    def replace_keys(self, rows: DataFrame, keys: DataFrame, **scope: object) -> Table:
        """Replace all existing rows that match ``keys`` with ``rows``. Supports any number of keys.

        Every row must match one of the keys, and the scope must cover them all.
        """
        scope |= self.folders_of(keys)
        return self._replace(
            rows, scope, spare=lambda df: df.join(keys, keys.columns, "left_anti")
        )

    def merge(
        self,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        **scope: object,
    ) -> Table:
        """Merge ``rows`` into their partitions, applying ``reduce_fn`` to the union. The scope must cover them."""
        if self.exists():
            self._finish_interrupted_rewrites()
            scope |= self.folders_of(rows)
            if self._files(scope).inputFiles():
                return self._rewrite(
                    reduce_fn(
                        rows.unionByName(
                            self.read_folders(**scope).select(*rows.columns)
                        )
                    )
                )
        return self.replace_folders(reduce_fn(rows))

    def replace_folders(self, rows: DataFrame) -> Table:
        """Overwrite only the partitions present in ``rows``. Large partitions are split across tasks."""
        return self._write(rows, "overwrite")

    def extend_folders(self, rows: DataFrame) -> Table:
        """Append files to the partitions present in ``rows``. Not idempotent, so readers must tolerate duplicates."""
        self._finish_interrupted_rewrites()
        return self._write(rows, "append")

    def update(
        self, transform_fn: Callable[[DataFrame], DataFrame], **scope: object
    ) -> Table:
        """Rewrite a scope's partitions by applying ``transform_fn``, which must not leave any partition empty."""
        self._finish_interrupted_rewrites()
        return self._rewrite(transform_fn(self.read_folders(**scope)))

    def compact(
        self,
        reduce_fn: Callable[[DataFrame], DataFrame],
        max_small_files: int = 1,
        **scope: object,
    ) -> Table:
        """Compact the partitions in a scope that have too many small files, applying ``reduce_fn`` to their rows.

        Fragmentation is detected from file sizes, so an already compact scope costs only a file listing. Each
        partition is allowed ``max_small_files`` small files.
        """
        partition_columns = self.layout.folders
        is_fragmented = (
            f"count(*) > {max_small_files} + sum(length) div {_SMALL_FILE_BYTES}"
        )
        fragmented_scope = get_covering_scope(
            aggregate(
                self._files(scope), partition_columns, crowded=is_fragmented
            ).filter("crowded"),
            *partition_columns,
        )
        return (
            self.update(reduce_fn, **fragmented_scope)
            if all(fragmented_scope.values())
            else self
        )

    def append(self, rows: DataFrame) -> Table:
        """Append rows as new partitions, each committed atomically, without modifying existing files."""
        if LOAD_COLUMN not in self.layout.folders:
            raise ValueError(f"{self.layout.name} is not laid out for appending")
        return self.replace_folders(
            with_columns(rows, **{LOAD_COLUMN: f"'{uuid.uuid4().hex}'"})
        )

    def lacking(self, rows: DataFrame, *key_columns: str, **scope: object) -> DataFrame:
        """Return the rows whose key is not yet in the table. Pass a scope to avoid a full table scan."""
        if not self.exists():
            return rows
        self._finish_interrupted_rewrites()
        existing_keys = self.read(**scope).select(*key_columns).distinct()
        return rows.join(existing_keys, list(key_columns), "left_anti").select(
            *rows.columns
        )

    def ensure_folders(self, **scope: object) -> Table:
        """Write an empty file for each missing partition listed in the scope, to record that the run took place."""
        segments_by_level = [
            [
                f"{key}={quote(str(value), safe='')}"
                for value in get_condition_values(scope[key])
            ]
            for key in self.layout.folders
        ]
        for partition_dir in (
            self.path / "/".join(segments)
            for segments in itertools.product(*segments_by_level)
        ):
            if not partition_dir.exists():
                self._write_empty(partition_dir)
        return self

    def _replace(
        self,
        rows: DataFrame,
        scope: dict,
        spare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Table:
        """Overwrite the partitions that overlap a scope with ``rows`` plus the existing rows selected by ``spare``."""
        if not self.exists():
            return self.replace_folders(rows)
        self._finish_interrupted_rewrites()
        old_files = self._files(scope)
        if not old_files.inputFiles():
            return self.replace_folders(rows)
        if spare:
            self._rewrite(
                rows.unionByName(
                    spare(self.read_folders(**scope)), allowMissingColumns=True
                )
            )
        else:
            self.replace_folders(rows)
        # A partition that still contains an old file received no rows in this write and must be truncated.
        stale_partitions = (
            old_files.selectExpr("regexp_replace(path, '/[^/]*$', '')")
            .distinct()
            .collect()
        )
        cleanup_tasks = [
            partial(self._write_empty, SharedPath(self.spark, path))
            for (path,) in stale_partitions
        ]
        for offset in range(0, len(cleanup_tasks), _MAX_CONCURRENT_DELETES):
            run_concurrently(
                self.spark, *cleanup_tasks[offset : offset + _MAX_CONCURRENT_DELETES]
            )
        return self

    def _files(self, scope: dict) -> DataFrame:
        """Snapshot a scope's file listing. A later action returns the files that still exist, without opening them."""
        partition_fields = [self._schema()[name] for name in self.layout.folders]
        reader = self.spark.read.schema(
            StructType([*StructType.fromDDL(FILE_LISTING_SCHEMA), *partition_fields])
        )
        return self._load(
            reader.format("binaryFile").option("ignoreMissingFiles", "true"), scope
        )

    def _load(self, reader: DataFrameReader, scope: dict) -> DataFrame:
        partition_scope = {
            key: condition
            for key, condition in scope.items()
            if get_key_columns(key) <= set(self.layout.folders)
        }
        if "date" in scope:
            partition_scope |= {
                name: to_period_condition(scope["date"], name)
                for name in self._hidden
                if name in PERIODS
            }
        with scoped_defaults(self.spark, get_listing_settings(self.spark)):
            return reader.load(
                self._narrowest(partition_scope), basePath=str(self.path)
            ).filter(in_scope(partition_scope))

    def _narrowest(self, partition_scope: dict[str, object]) -> list[str]:
        """Return the paths to load, pruning leading partition levels by name so pruned directories are never listed."""
        paths = [str(self.path)]
        for key in itertools.takewhile(
            partition_scope.__contains__, self.layout.folders
        ):
            predicate = build_partition_predicate(partition_scope[key])
            if not predicate:
                break
            child_paths = (
                path
                for parent in paths
                for path in SharedPath(self.spark, parent).glob(f"{key}=*")
            )
            paths = [path for path in child_paths if predicate(path.rpartition("=")[2])]
        return paths

    def _with_folders(self, rows: DataFrame) -> DataFrame:
        if period_exprs := {
            name: f"trunc(date, '{unit}')"
            for name, unit in PERIODS.items()
            if name in self._hidden
        }:
            rows = with_columns(rows, **period_exprs)
        return self._with_bucket(rows) if self.buckets > 1 else rows

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        bucketed_df = with_columns(
            rows,
            **{
                BUCKET_COLUMN: f"int(pmod(xxhash64({self.layout.bucketed_by}), {self.buckets}))"
            },
        )
        return bucketed_df.withMetadata(BUCKET_COLUMN, {"buckets": self.buckets})

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._schema_file.read_text()))

    def _record_schema(self, schema: StructType) -> None:
        """Save the schema before the data so empty or partially written tables are readable. Evolution is additive."""
        existing = self._schema() if self.exists() else StructType()
        merged = StructType(
            [
                *existing,
                *(
                    field
                    for field in schema.toNullable()
                    if field.name not in existing.names
                ),
            ]
        )
        if merged != existing:
            self._schema_file.write_text(merged.json())

    def _writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": "true"
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
        options = _FORMAT_OPTIONS[self.layout.format] | dictionary_options
        if self.layout.compression:
            options["compression"] = self.layout.compression
        return rows.write.mode(mode).format(self.layout.format).options(**options)

    def _write(self, rows: DataFrame, mode: str) -> Table:
        rows = self._with_folders(rows)
        partition_columns = self.layout.folders
        self._record_schema(rows.schema)
        partitioned_df = (
            rows if self._gathered else rows.hint("rebalance", *partition_columns)
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *dict.fromkeys(partition_columns + self.layout.by)
        )
        writer = (
            self._writer(sorted_df, mode)
            .partitionBy(*partition_columns)
            .option("partitionOverwriteMode", "dynamic")
        )
        with scoped_defaults(self.spark, _WRITE_SETTINGS):
            writer.save(str(self.path))
        return self

    def _write_empty(self, partition_dir: SharedPath) -> None:
        null_exprs = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
            for field in self._schema()
        }
        empty_df = select(self.spark.range(0, numPartitions=1), **null_exprs).drop(
            *self.layout.folders
        )
        self._writer(empty_df, "overwrite").save(str(partition_dir))

    def _rewrite(self, rows: DataFrame) -> Table:
        """Overwrite partitions with rows read from them, using a staging copy for crash recovery."""
        staging_dir = (self.path / "_pending").new_temporary_folder()
        with scoped_defaults(self.spark, CODEGEN_SETTINGS):
            rows.write.parquet(str(staging_dir), compression=self.layout.compression)
        (staging_dir / "_READY").write_text("")
        self._publish(
            staging_dir, self.spark.read.schema(rows.schema).parquet(str(staging_dir))
        )
        staging_dir.discard()
        return self

    def _finish_interrupted_rewrites(self) -> None:
        for marker in self.path.glob("_pending/*/_READY"):
            staging_dir = SharedPath(self.spark, marker).parent
            if not (staging_dir / "_PUBLISHED").exists():
                self._publish(staging_dir, self.spark.read.parquet(str(staging_dir)))

    def _publish(self, staging_dir: SharedPath, rows: DataFrame) -> None:
        self.replace_folders(rows)
        (staging_dir / "_PUBLISHED").write_text("")
