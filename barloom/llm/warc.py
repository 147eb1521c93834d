"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each record id to a
bundle, a frame and an offset in that frame. Tasks read and write bundles through PyArrow, so the folder must be on a
file system that PyArrow supports and all executors share. Bundles are content-addressed and become visible only after
Spark commits the index, so task retries and executor loss cannot corrupt an archive.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.functions.frames import aggregate, with_columns, select
from barloom.llm.batches import Batches, slice_batches
from barloom.llm.seekable import SeekableReader, SeekableWriter
from barloom.llm.tables import materialize_for_join
from barloom.session import get_shuffle_partitions
from barloom.sources.files import SharedPath
from barloom.sources.task_files import TaskFolder

MIN_REVISIT_BYTES = 100

# Defined by the WARC 1.1 standard: the revisit profile and the characters allowed unescaped in a URI.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"

_INDEX = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Layout:
    """Uncompressed frame size, bundle size and compression level. Each lookup decompresses one frame."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**26
    level: int = 3


@dataclass(frozen=True)
class Archive:
    """A WARC archive stored in ``folder``.

    Records are read as ``record_id``, ``page_id``, ``record_type``, ``url``, ``payload_digest`` (hexadecimal SHA-256)
    and ``payload``. Revisit records have a null payload, and ``refers_to`` is the id of the record that stores it.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime | None = None,
        layout: Layout = Layout(),
    ) -> Archive:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not already hold an archive.

        The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least 100 bytes are deduplicated: the
        smallest ``page_id`` is written as a response and the rest as revisit records. Duplicate rows produce identical
        records, and a row with a null id is always a response. URLs are percent-encoded as needed; a null URL becomes
        ``about:blank``. Records larger than a frame are not split. Extra columns are ignored, and empty input produces
        an empty archive.
        """
        payload_expr = "binary(coalesce(string(html), ''))"
        pages_df = select(
            pages_df, page_id="bigint(page_id)", url="string(url)", payload=payload_expr
        )
        pages_df = with_columns(pages_df, digest="sha2(payload, 256)")
        eligible_df = pages_df.where(f"length(payload) >= {MIN_REVISIT_BYTES}")
        duplicates_df = aggregate(
            eligible_df, ["digest"], original="min(page_id)", last="max(page_id)"
        ).where("original < last")
        pages_df = pages_df.join(
            materialize_for_join(duplicates_df.drop("last"), "shared-payloads"),
            "digest",
            "left",
        )
        folder = self._absolute_folder()
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(batches: Batches) -> Batches:
            rows = (
                page
                for batch in slice_batches(batches, "payload")
                for page in batch.to_pylist()
            )
            while index_rows := _write_bundle(rows, folder, date, layout):
                yield pa.RecordBatch.from_pylist(index_rows, _INDEX)

        pages_df.mapInArrow(write_bundles, from_arrow_schema(_INDEX)).write.parquet(
            f"{folder}/index"
        )
        return self

    def index(self) -> DataFrame:
        """Read the index that maps each ``record_id`` to its ``page_id``, ``bundle``, ``frame`` and ``offset``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX)).parquet(
            f"{self.folder}/index"
        )

    def records(self) -> DataFrame:
        """Read all records by scanning the frames in each bundle's seek table."""
        folder = self._absolute_folder()

        def scan_bundles(batches: Batches) -> Batches:
            for bundle in (
                name for batch in batches for name in batch["bundle"].to_pylist()
            ):
                with TaskFolder(folder).open(bundle) as file:
                    reader = SeekableReader(file)
                    for frame_index in range(len(reader)):
                        yield pa.RecordBatch.from_pylist(
                            list(_parse_records(reader.frame(frame_index))), _RECORDS
                        )

        bundles_df = (
            self.index()
            .select("bundle")
            .distinct()
            .repartition(get_shuffle_partitions(self.spark))
        )
        return bundles_df.mapInArrow(scan_bundles, from_arrow_schema(_RECORDS))

    def fetch(self, record_ids_df: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames they are in. Unknown and null ids are ignored."""
        folder = self._absolute_folder()

        def read_records(batches: Batches) -> Batches:
            entries = (entry for batch in batches for entry in batch.to_pylist())
            for bundle, bundle_entries in groupby(
                entries, key=lambda entry: entry["bundle"]
            ):
                with TaskFolder(folder).open(bundle) as file:
                    reader = SeekableReader(file)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, key=lambda entry: entry["frame"]
                    ):
                        frame = reader.frame(frame_index)
                        records = [
                            next(_parse_records(frame, entry["offset"]))
                            for entry in frame_entries
                        ]
                        yield pa.RecordBatch.from_pylist(records, _RECORDS)

        entries_df = (
            self.index()
            .join(record_ids_df.select("record_id"), "record_id", "left_semi")
            .drop("record_id", "page_id")
        )
        sorted_df = entries_df.repartition("bundle").sortWithinPartitions(
            "bundle", "frame"
        )
        return sorted_df.mapInArrow(read_records, from_arrow_schema(_RECORDS))

    def _absolute_folder(self) -> str:
        return SharedPath(self.spark, self.folder).qualified()


def _write_bundle(
    pages: Iterable[dict], folder: str, date: str, layout: Layout
) -> list[dict]:
    """Consume pages until a bundle is full, write it and return its index rows (empty if ``pages`` is exhausted)."""
    writer = SeekableWriter(layout.frame_bytes, layout.level)
    index_rows = []
    for page in pages:
        record_id = _record_id(page["page_id"], page["digest"])
        frame, offset = writer.add(_serialize_record(page, record_id, date))
        index_rows.append(
            {
                "record_id": record_id,
                "page_id": page["page_id"],
                "frame": frame,
                "offset": offset,
            }
        )
        if len(writer) >= layout.bundle_bytes:
            break
    if not index_rows:
        return []
    content = writer.finish()
    bundle_path = f"bundles/{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    TaskFolder(folder).write(bundle_path, [content])
    return [{**entry, "bundle": bundle_path} for entry in index_rows]


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{digest}").urn


def _serialize_record(page: dict, record_id: str, date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<{_record_id(original_id, page['digest'])}>" if is_revisit else None
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_records(frame: bytes, offset: int = 0) -> Iterator[dict]:
    """Parse the records in a frame, starting at ``offset``."""
    while offset < len(frame):
        header_end = frame.index(_BLANK_LINE, offset)
        fields = dict(
            line.split(": ", 1)
            for line in frame[offset:header_end].decode().split("\r\n")[1:]
        )
        start = header_end + len(_BLANK_LINE)
        end = start + int(fields["Content-Length"])
        is_revisit = fields["WARC-Type"] == "revisit"
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "record_type": fields["WARC-Type"],
            "url": fields["WARC-Target-URI"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "refers_to": fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
            "payload": (
                None
                if is_revisit
                else frame[frame.index(_BLANK_LINE, start) + len(_BLANK_LINE) : end]
            ),
        }
        offset = end + len(_BLANK_LINE)
