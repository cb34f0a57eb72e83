import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import generate_text, sorted_rows
from weirwatch.llm.capture_index import url_key
from weirwatch.llm.warc import WebArchive
from weirwatch.sources.folders import Folder

SCHEMA = "page_id long, url string, html string"
DUPLICATE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\n" + generate_text(0, 40)
PAGES = [
    *(
        (n, f"https://www.site{n % 5}.example/{n}", generate_text(n, 30))
        for n in range(1, 60)
    ),
    *((n, "http://busy.example/", DUPLICATE_HTML) for n in range(100, 140)),
    (100, "http://busy.example/", DUPLICATE_HTML),
    (None, "http://no-id.example/", DUPLICATE_HTML),
    *((n, None, None) for n in (200, 201)),
    (202, "", ""),
    *(
        (n, "http://odd.example/a b\r\nX: 1/ü?b=2&a=1#top", "x" * 99)
        for n in (203, 204)
    ),
    *((n, f"http://edge.example/{n}", "é" * 50) for n in (206, 205)),
    (207, "http://long.example/", generate_text(7, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    web_archive = WebArchive(Folder(spark, str(tmp_path_factory.mktemp("web archive"))))
    pages_df = spark.createDataFrame(PAGES, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    web_archive.write(pages_df, datetime(2025, 3, 1, tzinfo=UTC), block_lines=4)
    return web_archive


def expected_record(page_id, url, html):
    payload = (html or "").encode()
    original_id = min(
        n
        for n, _, other_html in PAGES
        if n is not None and (other_html or "") == (html or "")
    )
    if len(payload) >= 100 and page_id is not None and original_id < page_id:
        return page_id, url, "revisit", original_id, payload
    return page_id, url, "response", None, payload


def test_all_pages_round_trip(spark, archive):
    records = archive.read(
        archive.index.find_urls(spark.createDataFrame(PAGES, SCHEMA))
    ).collect()
    actual = [(*row[:4], bytes(row.payload)) for row in records]
    assert sorted_rows(actual) == sorted_rows(expected_record(*page) for page in PAGES)


def test_writes_standard_warc_files(archive):
    record_types = []
    for file in Path(archive.folder.path, "records").glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            block = remaining[: int(fields["Content-Length"])]
            remaining = remaining[int(fields["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            assert fields["WARC-Date"] == "2025-03-01T00:00:00Z" and "X" not in fields
            payload = block.partition(b"\r\n\r\n")[2]
            remaining = remaining[4:]
            record_types.append(fields["WARC-Type"])
            if record_types[-1] == "response":
                assert (
                    fields["WARC-Payload-Digest"]
                    == f"sha256:{hashlib.sha256(payload).hexdigest()}"
                )
            else:
                assert payload == b"" and "WARC-Refers-To-Target-URI" in fields
    assert sorted(record_types) == sorted(expected_record(*page)[2] for page in PAGES)


def test_lookups_by_url_and_by_host(spark, archive):
    urls = [
        "HTTP://site2.example:80/7#end",
        "https://site2.example/7",
        "http://a.aa/",
        "http://z.zz/",
    ]
    matches_df = archive.index.find_urls(spark.createDataFrame(zip(urls), "url string"))
    assert [row.url for row in matches_df.collect()] == ["https://www.site2.example/7"]
    host_records_df = archive.read(archive.index.find_prefix("example,site3)"))
    assert sorted(row.page_id for row in host_records_df.collect()) == list(
        range(3, 60, 5)
    )


def test_lookup_reads_only_matching_index_block(spark, work):
    archive = WebArchive(work)
    archive.write(spark.createDataFrame(PAGES[:59], SCHEMA), block_lines=4)
    # Deliberately corrupt the first block of each shard so that reading it fails.
    for file in Path(work.path, "index").glob("*.cdx.gz"):
        file.write_bytes(b"damaged" + file.read_bytes()[7:])
    assert archive.index.find_prefix("example,site4)/9").count() == 1
    with pytest.raises(Exception, match="header check"):
        archive.index.find_prefix("").count()


@pytest.mark.parametrize(
    "url, key",
    [
        ("http://user@WWW.Example.org:443/A?y=1&x=2#z", "org,example)/a?x=2&y=1"),
        ("blog.example.org:8080", "org,example,blog:8080)/"),
        (None, ")/"),
    ],
)
def test_url_key_canonicalizes_urls(spark, url, key):
    assert spark.range(1).select(url_key(F.lit(url).cast("string"))).first()[0] == key


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, work):
    archive = WebArchive(work)
    empty_df = spark.createDataFrame([], SCHEMA)
    archive.write(empty_df)
    assert archive.read(archive.index.find_prefix("")).collect() == []
    with pytest.raises(FileExistsError):
        archive.write(empty_df)
