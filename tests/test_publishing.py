"""Check the publishers' message contents, ordering and run reports."""

import json
import math

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, index_by_key
from weirwatch import schemas
from weirwatch.jobs import publishing
from weirwatch.operators import export
from weirwatch.plans import ingest
from weirwatch.sources.feeds import FolderFeed
from weirwatch.sources.folders import read_published
from weirwatch.sources.tables import read_table


@pytest.fixture
def lines(spark, odd_tables):
    return export.split_lines(read_table(spark, odd_tables, "export_lines"))


def read_rows_in_file_order(folder):
    files = sorted(folder.rglob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def to_wire_value(column, value):
    if column == "raw_data":
        try:
            return dict(json.loads(value).items())
        except (TypeError, ValueError, AttributeError):
            return None
    if column == "sample_time":
        return value and value.replace(tzinfo=None).isoformat()
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_region_partitions_are_written_in_send_order(work, tmp_path, lines):
    report = publishing.publish_by_region(lines, FolderFeed(work / "raw"), work)
    assert (
        report["total"] == export.accepted_records(lines).count()
        and report["sent"]["SW"] == 0
    )
    for region, count in report["sent"].items():
        rows = read_rows_in_file_order(
            tmp_path / "raw/export/batch-00000000" / f"by_producer_region={region}"
        )
        assert [row["send_no"] for row in rows] == list(range(1, count + 1))
    rejected_df = read_published(work / "rejected_lines", schemas.EXPORT_LINE)
    assert report["rejected_lines"] > 0
    assert_same_rows(rejected_df, export.rejected_lines(lines))


def test_applies_region_filter_and_limit_and_continues_numbering(work, lines):
    feed = FolderFeed(work / "raw")
    report = publishing.publish_by_region(
        lines, feed, work, regions=["AN", "SW"], limit=4
    )
    assert report["sent"] == {"AN": 4, "SW": 0} and feed.read().count() == 4
    sent_count = publishing.publish_in_file_order(lines, feed, work)["sent"]
    messages = index_by_key(feed.read(publishing.NUMBERED_MESSAGE), "msg_no")
    record_numbers = [messages[msg_no]["record_no"] for msg_no in sorted(messages)]
    assert record_numbers == [None] * 4 + list(range(1, sent_count + 1))
    with pytest.raises(ValueError, match="unknown regions"):
        publishing.publish_by_region(lines, feed, work, regions=["XX"])


def test_messages_are_sorted_by_key_and_message_number(
    spark, work, tmp_path, odd_tables
):
    df = read_table(spark, odd_tables, "enriched_messages")
    assert publishing.publish_readings(df, FolderFeed(work / "feed"), work) == {
        "published": 600
    }
    sort_keys = [
        (row["msg_key"] or "", row["msg_no"])
        for row in read_rows_in_file_order(tmp_path / "feed")
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 600


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_enriched_messages_round_trip(spark, request, source):
    data_dir = request.getfixturevalue(source)
    rows = index_by_key(read_table(spark, data_dir, "enriched_messages"), "msg_no")
    messages = index_by_key(ingest.enriched_message_encode(spark, data_dir), "msg_no")
    assert messages.keys() == rows.keys()
    for msg_no, row in rows.items():
        assert messages[msg_no]["msg_key"] == (
            row["sampling_point"] or row["id"] or None
        )
        expected = {
            name: to_wire_value(name, row[name]) for name in schemas.READING.names
        }
        assert json.loads(messages[msg_no]["payload"]) == expected
