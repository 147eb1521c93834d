"""Tests for vendor pages, option chains and CSV files. All payloads are synthetic, many deliberately malformed."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from barloom.session import scoped_defaults
from barloom.sources import archive
from tests.support.compare import assert_same_rows
from tests.support.made_up import parse_timestamp, table
from tests.support.reads import capture_scan_metrics

REJECTION_REASONS = {
    None: "empty",
    " \t\r\n": "empty",
    "<html>Bad gateway</html>": "malformed",
    '{"results":[{"t":1}': "malformed",
    '{"results":[{"t":1}]} and more': "malformed",
    '{"results":[{"t":1}]}{"results":[]}': "malformed",
    '{"results":[{"t":1,"o":1}]},"x":{}': "malformed",
    '{"results":[{"t":7}]},"complete":true} junk': "malformed",
    '{"results":[{"t":7}]},{"_seal":"0"}] junk': "malformed",
    '{"results":[{"t":7}]},{}': "malformed",
    '{"results":[{"t":7}]}],"parts":[{}': "malformed",
    '{"results":[{"t":7,}]}': "malformed",
    '{"results":[{"t":07}]}': "malformed",
    '{"results":[{"t":7}],"note":"\\x"}': "malformed",
    '[{"results":[{"t":1}]}]': "malformed",
    "{'results':[{'t':1}]}": "malformed",
    '{"results":[{"t":NaN}]}': "malformed",
    "null": "malformed",
    "{}": "no_results",
    '{"results":null}': "no_results",
    '{"results":[]}': "no_results",
    '{"results":"[1]"}': "no_results",
    '{"results":{"t":1}}': "no_results",
    '{"Results":[{"t":1}]}': "no_results",
    ' {"results":[null]}\n': None,
    '{"results":[{"t":1,"z":1,"z":2}]}': None,
    '{"_seal":[1],"_corrupt_record":1,"note":"\\\\\\"\\\\","results":[1]}': None,
}


def make_snapshot_files(spark, bodies: dict[str, str]):
    rows = [{"file_path": path, "body": body} for path, body in bodies.items()]
    return archive.snapshot_files(table(spark, "snapshot_files", rows))


def test_ignores_malformed_snapshot_paths(spark):
    valid_paths = ["a/b/2023/02/28/09-30.csv"]
    invalid_paths = [
        "a/b/2023/02/30/10.csv",
        "a/b/2023/02/28/24.csv",
        "a/b/2023/02/28/10.csv.tmp",
        "a/2023/02/28/10.csv",
        "x",
    ]
    rows = (
        make_snapshot_files(spark, dict.fromkeys(valid_paths + invalid_paths, ""))
        .select("dataset", "desk", "cutoff")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        ("a", "b", parse_timestamp("2023-02-28 09:30"))
    ]


def test_maps_columns_by_name_and_rejects_invalid_lines(spark):
    expected_values = {
        "1.5e-2": 0.015,
        ".5": 0.5,
        "-3.": -3.0,
        "inf": None,
        "nan": None,
        "1e999": None,
        "1d": None,
        "": None,
    }
    body = (
        "H-L,symbol,DMplus,H-L,note\r\n"
        + "".join(f"{text},S,tRuE,7,x\r\n" for text in expected_values)
        + "1,,,,\r\n\r\n1,S"
    )
    lines_df = archive.split_lines(
        make_snapshot_files(
            spark, {"trend/d/2023/01/02/10.csv": body, "trend/d/2023/01/02/11.csv": ""}
        )
    )
    rows = archive.parse_rows(lines_df, keep_other_cells=True).orderBy("line").collect()
    assert [row.H_L for row in rows] == list(expected_values.values())
    assert (rows[0].line, rows[0].DMplus, rows[0].rsi, rows[0].other_cells) == (
        1,
        True,
        None,
        {"note": "x"},
    )
    rejected_rows = archive.get_rejected_lines(lines_df).collect()
    assert {(row.line, row.problem) for row in rejected_rows} == {
        (9, "no_symbol"),
        (11, "cell_count"),
    }


def test_header_repair_remaps_columns_without_changing_values(spark):
    malformed_files = {
        "merged/d/2023/01/02/10.csv": ",Unnamed: 0,symbol,alert_price_y,alert_price_x,rsi_x\n0,0,S,2,,3\n",
        "swapped/d/2023/01/02/10.csv": ",symbol,one_max,three_max\n0,S,3,1\n",
    }
    merged, swapped = (
        archive.parse_rows(
            archive.split_lines_with_repaired_header(
                make_snapshot_files(spark, malformed_files)
            )
        )
        .orderBy("dataset")
        .collect()
    )
    assert (merged.alert_price, merged.rsi, swapped.one_max, swapped.three_max) == (
        None,
        3,
        1,
        3,
    )


@pytest.mark.parametrize(
    ("prefix", "first", "last"),
    [
        ("", None, None),
        ("trend", date(2022, 12, 15), date(2023, 3, 20)),
        ("absent", None, None),
    ],
)
def test_folder_source_matches_table_source(
    spark, medium_dir, tmp_path, prefix, first, last
):
    path = f"{medium_dir}/snapshot_files.parquet"
    for file in pq.read_table(path).to_pylist():
        (tmp_path / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["file_path"]).write_bytes(file["body"].encode())
    folder_df = archive.snapshot_files(
        archive.read_folder(spark, str(tmp_path), prefix, first, last)
    )
    table_df = archive.snapshot_files(
        spark.read.parquet(path).filter(f"file_path LIKE '{prefix}%'"), first, last
    )
    parsed_dfs = [
        archive.parse_rows(archive.split_lines(df)) for df in (folder_df, table_df)
    ]
    if prefix == "absent":
        assert all(df.isEmpty() for df in parsed_dfs)
    else:
        assert_same_rows(*parsed_dfs)


def test_splitting_large_file_across_tasks_preserves_rows_and_line_numbers(
    spark, tmp_path
):
    lines = [
        "" if i % 97 == 0 else f"{i},é{i}" + ",1.5" * (1 + (i % 89 == 0))
        for i in range(5000)
    ]
    bodies = {
        "trend/a +%20/2023/01/02/10.csv": "\r\n".join([",symbol,rsi", *lines]),
        "trend/d/2023/01/02/10.csv": "\n".join(["rsi,symbol,H-L", *lines, ""]),
        "trend/d/2023/01/02/11.csv": "symbol,rsi\nSMALL,7\n",
    }
    for path, body in bodies.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body.encode())
    with scoped_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": 20_000}
    ), capture_scan_metrics(spark) as scan_metrics:
        chunks_df = archive.read_folder(spark, str(tmp_path), whole_file_bytes=1000)
    assert (
        scan_metrics.of("/10.csv") == 10_002
        and scan_metrics.most_in_a_task("/10.csv") < 2000
    )
    split_file_df = archive.split_lines(archive.snapshot_files(chunks_df))
    whole_file_df = archive.split_lines(make_snapshot_files(spark, bodies))
    for transform in (archive.parse_rows, archive.get_rejected_lines):
        assert_same_rows(transform(split_file_df), transform(whole_file_df))
