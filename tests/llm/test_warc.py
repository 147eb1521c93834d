"""Test WARC archive round trips and compatibility with a standard Zstandard decoder. All pages are synthetic."""

from __future__ import annotations

import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.seekable import SeekableReader, SeekableWriter
from barloom.llm.warc import Archive, Layout
from tests.llm.made_up import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    index_by_key,
    generate_words,
)
from tests.support.compare import assert_same_rows

HTML = [
    *EDGE_CASE_TEXTS,
    *["é" * 50, "s" * 99] * 3,
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    *(" ".join(generate_words(page_id, 200)) for page_id in range(60)),
]
PAGES = [
    (page_id, f"https://example.com/{page_id}", html)
    for page_id, html in enumerate(HTML)
]


def make_pages_table(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "an archive"


@pytest.fixture(scope="module")
def archive(spark, folder):
    layout = Layout(frame_bytes=3000, bundle_bytes=8000)
    return Archive(spark, f"file://{folder}").write(
        make_pages_table(spark, PAGES), datetime(2024, 5, 6, tzinfo=UTC), layout
    )


def test_round_trip(archive):
    records = index_by_key(archive.records(), "record_id")
    assert len(records) == len(PAGES)
    for record in records.values():
        _, url, html = PAGES[record["page_id"]]
        payload = records[record["refers_to"] or record["record_id"]]["payload"]
        assert (record["url"], payload) == (url, (html or "").encode())
        assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()
    assert sorted(
        record["page_id"] for record in records.values() if record["payload"] is None
    ) == [12, 14]


def test_standard_zstd_decoder_reads_bundles(archive, folder):
    bundles = list((folder / "bundles").iterdir())
    assert len(bundles) > 3 and all(
        bundle.name.endswith(".warc.zst") for bundle in bundles
    )
    stream = io.BytesIO(b"".join(bundle.read_bytes() for bundle in bundles))
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.count(
        b"WARC-Date: 2024-05-06T00:00:00Z"
    ) == len(PAGES)


def test_fetch_reads_records_at_nonzero_frame_and_offset(spark, archive):
    requested_ids = (
        archive.index().filter("frame > 0 AND offset > 0").select("record_id")
    )
    fetched = index_by_key(
        archive.fetch(
            requested_ids.union(requested_ids).union(
                spark.sql("VALUES 'unknown', NULL")
            )
        ),
        "record_id",
    )
    records = index_by_key(archive.records(), "record_id")
    assert len(fetched) == requested_ids.count() > 10 and all(
        record == records[record_id] for record_id, record in fetched.items()
    )


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive.write(make_pages_table(spark, PAGES[:1]))


def test_handles_duplicate_rows_null_ids_and_unsafe_urls(spark, tmp_path):
    html = "h" * 100
    rows = [
        (1, None, html),
        (1, None, html),
        (None, "http://a/b c\r\nX: é", html),
        (2, "http://a/", html),
    ]
    records = (
        Archive(spark, str(tmp_path))
        .write(make_pages_table(spark, rows))
        .records()
        .collect()
    )
    assert Counter(
        (record.page_id, record.record_type, record.url) for record in records
    ) == {
        (1, "response", "about:blank"): 2,
        (None, "response", "http://a/b%20c%0D%0AX:%20%C3%A9"): 1,
        (2, "revisit", "http://a/"): 1,
    }


def test_corruption_is_isolated_to_one_frame():
    writer = SeekableWriter(frame_bytes=10, level=1)
    positions = [
        writer.add(record) for record in (b"first ", b"frame", b"second frame")
    ]
    content = writer.finish()
    # Flip a bit to deliberately corrupt the first frame.
    content[12] ^= 1
    reader = SeekableReader(io.BytesIO(content))
    assert positions == [(0, 0), (0, 6), (1, 0)] and reader.frame(1) == b"second frame"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(content[:-1]))


def test_query_matches_sql(spark, tmp_path):
    make_pages_table(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW pages AS SELECT * FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)), expected, key=["page_id"]
    )
