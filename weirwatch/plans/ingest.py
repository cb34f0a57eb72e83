"""Ingestion queries that turn the laboratory export and raw feed into enriched messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.numbers import parse_number, parse_whole_number
from weirwatch.functions.times import iso_text, parse_time
from weirwatch.jobs import publishing
from weirwatch.operators import enrich, export, quality
from weirwatch.operators.events import decode_readings
from weirwatch.operators.geodesy import shift_to_wgs84
from weirwatch.plans.inputs import stream_through
from weirwatch.sources.feeds import FolderFeed
from weirwatch.sources.folders import publish, create_scratch_folder
from weirwatch.sources.tables import read_table
from weirwatch.streaming.decoding import Decode
from weirwatch.streaming.preprocess import Preprocess

PUBLISHED_AT = datetime(2025, 10, 1)


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export into string columns, quarantining lines with malformed quoting."""
    lines = export.split_lines(read_table(spark, data_dir, "export_lines"))
    publish(
        export.rejected_lines(lines), create_scratch_folder(spark, "rejected-lines")
    )
    return export.accepted_records(lines)


def region_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export to a raw feed in time order per region, and return the messages."""
    lines = export.split_lines(read_table(spark, data_dir, "export_lines"))
    work_dir = create_scratch_folder(spark, "region-feed")
    feed = FolderFeed(work_dir / "raw")
    publishing.publish_by_region(lines, feed, work_dir, published_at=PUBLISHED_AT)
    messages = feed.read(schema=publishing.REGION_MESSAGE)
    return messages.select(
        "line_no", "producer_region", "send_no", "msg_key", "payload"
    )


def legacy_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export in file order, matching the legacy loader, and return the messages."""
    lines = export.split_lines(read_table(spark, data_dir, "export_lines"))
    work_dir = create_scratch_folder(spark, "legacy-feed")
    feed = FolderFeed(work_dir / "raw")
    publishing.publish_in_file_order(lines, feed, work_dir)
    messages = feed.read(schema=publishing.NUMBERED_MESSAGE)
    return messages.select("line_no", "record_no", "msg_key", "payload")


def region_feed_first_n(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` records per producer region in send order; 0 means no limit."""
    records = export.with_sender_and_time(read_table(spark, data_dir, "lab_rows"))
    return export.with_send_order(records, "row_no", limit).select(
        "producer_region",
        F.col("send_no").cast("int"),
        "row_no",
        "source_id",
        "sample_time",
    )


def region_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per producer region and in total."""
    return export.count_records_by_region(read_table(spark, data_dir, "lab_rows"))


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields as strings from raw messages whose payload is a JSON object."""
    fields = enrich.resolve_fields(read_table(spark, data_dir, "raw_messages"))
    return fields.filter("is_object").select("msg_no", *enrich.FIELD_KEYS)


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw messages to a dead-letter folder with their rejection reason."""
    rejected_df = enrich.dead_letters(read_table(spark, data_dir, "raw_messages"))
    return publish(rejected_df, create_scratch_folder(spark, "dead-letters"))


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse results and coordinates as numbers, returning null for invalid values."""
    return read_table(spark, data_dir, "lab_rows").select(
        "row_no",
        parse_number("result").alias("value"),
        parse_whole_number("easting").alias("easting"),
        parse_whole_number("northing").alias("northing"),
    )


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sample times as UTC timestamps and format them as ISO 8601 strings."""
    records = read_table(spark, data_dir, "lab_rows")
    parsed_df = records.select(
        "row_no", parse_time("sample_date_time").alias("sample_time")
    )
    return parsed_df.withColumn("iso_text", iso_text("sample_time"))


def grid_to_lat_lon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert National Grid coordinates to latitude and longitude on the Airy 1830 ellipsoid."""
    coordinates_df = enrich.locate_records(read_table(spark, data_dir, "lab_rows"))
    return coordinates_df.select("row_no", "latitude", "longitude")


def grid_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert National Grid coordinates to WGS84 latitude and longitude, as used by web maps."""
    return shift_to_wgs84(grid_to_lat_lon(spark, data_dir))


def region_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a station, 10 km grid cell and region to each record."""
    regions_df = enrich.assign_regions(read_table(spark, data_dir, "lab_rows"))
    return regions_df.select("row_no", "sampling_point", "grid_cell", "region")


def preprocess_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed through the preprocessing stage and decode its output."""
    work_dir = create_scratch_folder(spark, "preprocess")
    job = stream_through(Preprocess(work_dir), data_dir, "raw_messages")
    return decode_readings(job.feed.read()).select(
        "msg_no", "msg_key", *schemas.READING.names
    )


def enriched_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every enriched JSON message into a typed reading, reporting any errors."""
    job = stream_through(
        Decode(create_scratch_folder(spark, "decode")), data_dir, "enriched_payloads"
    )
    return job.readings.read().drop("received_at")


def enriched_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all enriched rows in bulk as keyed JSON messages, and return the messages."""
    work_dir = create_scratch_folder(spark, "enriched-replay")
    feed = FolderFeed(work_dir / "enriched")
    publishing.publish_readings(
        read_table(spark, data_dir, "enriched_messages"), feed, work_dir
    )
    return feed.read().select("msg_no", "msg_key", "payload")


def ingest_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with missing or unparseable fields per producer region."""
    return quality.delivery_profile(read_table(spark, data_dir, "lab_rows"))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate measurement ids, classified as redeliveries or corrections."""
    return quality.find_duplicate_ids(read_table(spark, data_dir, "enriched_messages"))
