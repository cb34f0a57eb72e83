"""Write and read web pages as indexed WARC 1.1 archives, with one gzip member per record."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.archive_files import GzipMemberReader, GzipMemberWriter
from weirwatch.llm.capture_index import CaptureIndex
from weirwatch.llm.execution import get_shuffle_partitions, with_group_minimum
from weirwatch.llm.rows import map_records
from weirwatch.sources.folders import Folder, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Files are split into byte ranges of this size. One task reads a range's records in offset order.
READ_SPAN_BYTES = 1 << 20

_HEADER_TERMINATOR = b"\r\n\r\n"
_CAPTURE_SCHEMA = "url string, digest string, is_response boolean, file string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


@dataclass(frozen=True)
class WebArchive:
    """A folder on shared storage with WARC files in ``records`` and their index in ``index``."""

    folder: Folder

    @property
    def index(self) -> CaptureIndex:
        """The index used to look up captures to pass to :meth:`read`."""
        return CaptureIndex(self.folder / "index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``, and build the index.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of
        at least ``min_revisit_bytes`` are deduplicated: the lowest id is written as a response,
        and higher ids as revisits that refer to it. Duplicate rows each get a record, and a row
        with a null id is always a response. A null URL is indexed as an empty one. Other input
        columns are ignored. Empty input produces an empty archive. Archives are write-once; a
        second write raises ``FileExistsError``.
        """
        if self.index.exists():
            raise FileExistsError(f"{self.folder.path} already holds an archive")
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
        df = pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"), payload
        )
        can_deduplicate = (F.length("payload") >= min_revisit_bytes) & F.col(
            "page_id"
        ).isNotNull()
        df = with_group_minimum(
            df.withColumn("digest", F.sha2("payload", 256)),
            "original",
            F.when(can_deduplicate, F.struct("page_id", "url")),
            key="digest",
            spread_by="page_id",
        )
        original = F.when(
            F.col("original.page_id") < F.col("page_id"), F.col("original")
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_records, folder=self._records.create().uri(), date=date
        )
        df = df.select(
            "page_id", "url", "payload", "digest", original.alias("original")
        )
        captures = materialize(
            map_records(df, write_partition, _CAPTURE_SCHEMA), "captures"
        )
        self.index.build(_with_payload_locations(captures), block_lines)

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch captures found in the index, using one range read per response and two per revisit.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's id, for a
        revisit) and the full ``payload``, as parsed from the records.
        """
        span = F.floor(F.col("record.offset") / READ_SPAN_BYTES)
        partitioned = captures.repartition(
            get_shuffle_partitions(captures), F.col("record.file"), span
        )
        reads = partitioned.sortWithinPartitions("record").select(
            "url", "record", "response"
        )
        return map_records(
            reads, partial(_read_records, folder=self._records.uri()), _RECORD_SCHEMA
        )

    @property
    def _records(self) -> Folder:
        return self.folder / "records"


def _with_payload_locations(captures: DataFrame) -> DataFrame:
    """Add each capture's location as ``record``, and a revisit's payload location as ``response``."""
    df = captures.withColumn("record", F.struct("file", "offset", "length"))
    response_location = F.when(F.col("is_response"), F.col("record"))
    df = with_group_minimum(
        df, "response", response_location, key="digest", spread_by="record"
    )
    revisit_target = F.when(~F.col("is_response"), F.col("response"))
    return df.select("url", "digest", "record", revisit_target.alias("response"))


def _write_records(pages: Iterator[tuple], folder: str, date: str) -> Iterator[tuple]:
    with GzipMemberWriter(folder, ".warc.gz") as writer:
        for page_id, url, payload, digest, original in pages:
            warc_headers = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                "WARC-Date": date,
                "WARC-Target-URI": _escape_target_uri(url),
                "WARC-Payload-Digest": f"sha256:{digest}",
                "WARC-Page-ID": page_id,
                "Content-Type": "application/http;msgtype=response",
            }
            if original:
                warc_headers |= {
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original["page_id"],
                }
            http_headers = {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            }
            block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
                b"" if original else payload
            )
            warc_headers["Content-Length"] = len(block)
            location = writer.append(
                _encode_header("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR
            )
            yield url, digest, not original, *location


def _read_records(reads: Iterator[tuple], folder: str) -> Iterator[tuple]:
    with GzipMemberReader(folder) as record_reader, GzipMemberReader(
        folder
    ) as response_reader:
        for url, record, response in reads:
            warc_headers, payload = _parse_record(record_reader.read(*record.values()))
            if response:
                payload = _parse_record(response_reader.read(*response.values()))[1]
            raw_ids = (
                warc_headers.get(name)
                for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
            )
            page_id, refers_to = (
                None if raw_id is None else int(raw_id) for raw_id in raw_ids
            )
            yield page_id, url, warc_headers["WARC-Type"], refers_to, payload


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url or "about:blank", safe=string.punctuation)


def _encode_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _HEADER_TERMINATOR


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP body."""
    header_bytes, _, rest = record.partition(_HEADER_TERMINATOR)
    warc_headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return (
        warc_headers,
        rest[
            rest.index(_HEADER_TERMINATOR)
            + len(_HEADER_TERMINATOR) : int(warc_headers["Content-Length"])
        ],
    )
