"""Readers for the CSV snapshot archive, laid out as ``dataset/desk/yyyy/MM/dd/HH[-30].csv``.

Headers have changed over the years, and Spark's CSV reader resolves columns by position. Each file is therefore read
as one row and its columns are resolved by name, which handles all schema versions in a single pass. Large files are
read in parallel and split into one row per chunk of up to 1,000 lines, each starting with the header.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    comma_join,
    select,
    ensure_min_partitions,
)
from barloom.functions.numeric import finite_or_null
from barloom.session import materialize
from barloom.sources.files import SharedPath, escape_glob
from barloom.sources.schemas import TABLE_SCHEMAS
from barloom.sources.scopes import Span, filter_to_scope

CORE_COLUMNS = ("alert_price", "price_change_D", "return_vol_5D", "return_vol_10D")
_ONE_DAY = ("one_max", "one_min", "one_pct")
_THREE_DAYS = ("three_max", "three_min", "three_pct")
LABEL_COLUMNS = _ONE_DAY + _THREE_DAYS
VALUE_COLUMNS = (
    *CORE_COLUMNS,
    "range_volatility",
    "volume_14_56MA_diff",
    "volume_cycle_z_scores",
    "price_change_absolute_H",
    "return_vol_8H",
    "rsi",
    "H_L",
    "DMplus",
    *LABEL_COLUMNS,
)
ORIGIN_COLUMNS = ("file_path", "line", "dataset", "desk", "cutoff")

WHOLE_FILE_BYTES = 16 * 2**20

_LINES_PER_CHUNK = 1000
_CSV_HEADER_NAMES = {
    name: "H-L" if name == "H_L" else name for name in ("symbol", *VALUE_COLUMNS)
}
_PATH_PATTERN = r"^[^/]+/[^/]+/(?!0000)\d{4}/\d{2}/\d{2}/\d{2}(-30)?\.csv\z"
_PATH_DEPTH = 6
_DECIMAL_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def read_folder(
    spark: SparkSession,
    archive_dir: str,
    prefix: str = "",
    start_date: date | None = None,
    end_date: date | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read an archive directory as one row per file, like the ``snapshot_files`` table.

    ``prefix`` is a path prefix such as ``trend/desk1``. If both dates are given, only months in that range are listed.
    Missing files are ignored. An unreadable file fails the run, because skipping it would erase its stored rows.

    Files larger than ``whole_file_bytes`` are split into several rows, each with its line offset in ``lines_before``.
    """
    directories = SharedPath(spark, archive_dir).glob(
        _build_folder_glob(prefix, start_date, end_date)
    )
    if not directories:
        return spark.createDataFrame([], TABLE_SCHEMAS["snapshot_files"])
    reader = spark.read.format("binaryFile").option("ignoreMissingFiles", "true")
    files = select(
        reader.load(directories, recursiveFileLookup=True, pathGlobFilter="*.csv"),
        "path",
        "length",
        file_path=f"substring_index(path, '/', -{_PATH_DEPTH})",
        modified_at="modificationTime",
        body="string(content)",
    )
    files = snapshot_files(files, start_date, end_date)
    small_files = select(
        files.filter(f"length <= {whole_file_bytes}"),
        "file_path",
        "modified_at",
        "body",
        lines_before="0",
    )
    large_paths = [
        escape_glob(row.path)
        for row in files.filter(f"length > {whole_file_bytes}").select("path").collect()
    ]
    return (
        small_files.union(_read_in_chunks(spark, large_paths))
        if large_paths
        else small_files
    )


def _read_in_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files in chunks. The per-file window for offsets and headers shuffles only chunk sizes and first lines."""
    lines = select(
        spark.read.option("ignoreMissingFiles", "true").text(paths, lineSep="\n"),
        "value",
        file_path=f"url_decode(replace(substring_index(_metadata.file_path, '/', -{_PATH_DEPTH}), '+', '%2B'))",
        modified_at="_metadata.file_modification_time",
        block="_metadata.file_block_start",
        place="monotonically_increasing_id()",
    )
    chunk_key = ["file_path", "modified_at", "block", "part"]
    sorted_lines_expr = "sort_array(collect_list(struct(place, value))).value"
    chunks = materialize(
        aggregate(
            with_columns(lines, part=f"place div {_LINES_PER_CHUNK}"),
            chunk_key,
            lines=sorted_lines_expr,
        ),
        "file-parts",
    )
    window = "OVER (PARTITION BY file_path ORDER BY block, part)"
    chunk_metadata = select(
        chunks,
        *chunk_key,
        before=f"sum(size(lines)) {window} - size(lines)",
        header=f"first(lines[0]) {window}",
    )
    body_expr = r"concat_ws('\n', if(before > 0, header, NULL), lines)"
    return select(
        chunks.join(chunk_metadata, chunk_key),
        *chunk_key[:2],
        body=body_expr,
        lines_before="int(greatest(before - 1, 0))",
    )


def _build_folder_glob(
    prefix: str, start_date: date | None, end_date: date | None
) -> str:
    """Build a glob for the directories that may contain files matching the prefix and date range."""
    segments = [segment for segment in prefix.split("/") if segment]
    if not (start_date and end_date and start_date <= end_date) or len(segments) > 2:
        return "/".join(segments) or "*"
    dataset, desk = [*segments, "*", "*"][:2]
    months = {
        f"{start_date + timedelta(days):%Y/%m}"
        for days in range((end_date - start_date).days + 1)
    }
    return f"{dataset}/{desk}/{{{','.join(sorted(months))}}}"


def snapshot_files(
    files: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Parse ``dataset``, ``desk`` and ``cutoff`` from paths. Drop invalid paths and optionally filter by date."""
    year, month, day = (
        f"try_cast(split_part(file_path, '/', {k}) AS INT)" for k in (3, 4, 5)
    )
    hour = "try_cast(left(split_part(file_path, '/', 6), 2) AS INT)"
    parsed = with_columns(
        files.filter(f"file_path RLIKE r'{_PATH_PATTERN}'"),
        dataset="split_part(file_path, '/', 1)",
        desk="split_part(file_path, '/', 2)",
        cutoff=f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, if(endswith(file_path, '-30.csv'), 30, 0), 0)",
    )
    valid_files = with_columns(
        parsed.filter("cutoff IS NOT NULL"), date="to_date(cutoff)"
    )
    return filter_to_scope(valid_files, date=Span(start_date, end_date)).drop("date")


def split_lines(files: DataFrame, header_expr: str = "header") -> DataFrame:
    """Explode ``snapshot_files`` into one row per data line, with its ``cells`` and the index of each known column.

    ``header_expr`` is a SQL expression that can rename the columns in the ``header`` array before they are resolved.
    """
    with_lines = with_columns(
        ensure_min_partitions(files), lines=r"split(body, r'\r?\n|\r\z')"
    ).drop("body")
    with_header = with_columns(
        with_columns(with_lines, header="split(lines[0], ',')"), header=header_expr
    )
    index_exprs = {
        f"_at_{name}": f"int(array_position(header, '{csv_name}')) - 1"
        for name, csv_name in _CSV_HEADER_NAMES.items()
    }
    lines = (
        with_columns(with_header, **index_exprs)
        .selectExpr("*", "posexplode(lines) AS (line, _text)")
        .drop("lines")
    )
    return with_columns(
        with_columns_no_pushdown(
            lines.filter("line > 0"), cells="split(_text, ',')"
        ).drop("_text"),
        line="line + lines_before" if "lines_before" in files.columns else "line",
        symbol="get(cells, _at_symbol)",
        problem="""CASE
            WHEN size(cells) != size(header) THEN 'cell_count'
            WHEN coalesce(get(cells, _at_symbol), '') = '' THEN 'no_symbol'
        END""",
    )


def parse_rows(lines: DataFrame, keep_other_cells: bool = False) -> DataFrame:
    """Parse valid lines into typed rows. Missing columns and malformed or non-finite numbers become null.

    If ``keep_other_cells`` is set, all other named columns are kept as strings in the ``other_cells`` map.
    """
    columns = [f"{_cast_cell_sql(name)} AS {name}" for name in VALUE_COLUMNS]
    if keep_other_cells:
        known_headers = comma_join(map(repr, ["", *_CSV_HEADER_NAMES.values()]))
        is_extra_column = f"(x, k) -> x.header NOT IN ({known_headers}) AND array_position(header, x.header) = k + 1"
        columns.append(
            f"map_from_entries(filter(arrays_zip(header, cells), {is_extra_column})) AS other_cells"
        )
    return lines.filter("problem IS NULL").selectExpr(
        *ORIGIN_COLUMNS, "symbol", *columns
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that ``parse_rows`` drops, with their source path and rejection reason."""
    rejected = lines.filter("problem IS NOT NULL AND cells != array('')")
    return rejected.selectExpr(
        *ORIGIN_COLUMNS, "problem", "array_join(cells, ',') AS text"
    )


def parse_datasets(files: DataFrame, *datasets: str) -> DataFrame:
    """Parse the given datasets in ``snapshot_files`` into typed rows."""
    return parse_rows(split_lines(filter_to_scope(files, dataset=datasets)))


def split_lines_with_repaired_header(files: DataFrame) -> DataFrame:
    """Split the two malformed datasets into lines using a repaired header. Cell values are unchanged.

    ``merged`` files have leftover index columns and most columns duplicated as ``_x`` and ``_y``; ``_x`` is used.
    ``swapped`` files have the one-day and three-day label column names swapped.
    """
    label_mapping = dict(zip(_ONE_DAY + _THREE_DAYS, _THREE_DAYS + _ONE_DAY))
    swap_clauses = " ".join(
        f"WHEN dataset = 'swapped' AND name = '{old}' THEN '{new}'"
        for old, new in label_mapping.items()
    )
    header_expr = f"""transform(header, name -> CASE
        WHEN name = '' OR startswith(name, 'Unnamed:') THEN NULL
        WHEN dataset = 'merged' AND endswith(name, '_y') THEN NULL
        WHEN dataset = 'merged' AND endswith(name, '_x') THEN left(name, length(name) - 2)
        {swap_clauses}
        ELSE name
    END)"""
    return split_lines(
        filter_to_scope(files, dataset=("merged", "swapped")), header_expr
    )


def _cast_cell_sql(column: str) -> str:
    cell = f"get(cells, _at_{column})"
    if column == "DMplus":
        return f"CASE lower({cell}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"if({cell} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({cell} AS DOUBLE)')}, NULL)"
