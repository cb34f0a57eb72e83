"""Jobs that publish exports and stored readings to feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.regions import PRODUCER_REGIONS
from weirwatch.functions.times import timestamp_literal, iso_text
from weirwatch.jobs.reporting import report
from weirwatch.operators import export
from weirwatch.operators.events import (
    encode_readings,
    reading_key,
    nullify_invalid_raw_data,
)
from weirwatch.operators.series import SLICE, Series, row_number
from weirwatch.sources.feeds import Feed
from weirwatch.sources.folders import Folder, publish, materialize

REGION_MESSAGE = schemas.record(
    schemas.MESSAGE,
    line_no=schemas.LONG,
    producer_region=schemas.TEXT,
    send_no=schemas.LONG,
)
NUMBERED_MESSAGE = schemas.record(
    schemas.MESSAGE, line_no=schemas.LONG, record_no=schemas.LONG
)


def _select_with_part_key(messages_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Select the given columns plus ``part``, the slice number zero-padded to sort in send order."""
    return messages_df.select(
        *column_names, F.lpad(F.col(SLICE).cast("string"), 5, "0").alias("part")
    )


def publish_by_region(
    lines_df: DataFrame,
    feed: Feed,
    output: Folder,
    regions: Sequence[str] = PRODUCER_REGIONS,
    limit: int = 0,
    published_at: datetime | None = None,
) -> dict:
    """Publish the records of ``regions`` to the raw feed, in time order within each region.

    ``lines_df`` is a parsed export; its rejected lines are written under ``output``. A non-zero
    ``limit`` caps the number of records per region. Message numbers are assigned round-robin
    across regions, so each region can also be published by a separate job.
    """
    if unknown := set(regions) - set(PRODUCER_REGIONS):
        raise ValueError(
            f"unknown regions {sorted(unknown)}; choose from {PRODUCER_REGIONS}"
        )
    now = timestamp_literal(published_at or datetime.now(timezone.utc))
    region = F.col("producer_region")
    region_position = F.array_position(F.lit(list(PRODUCER_REGIONS)), region)
    num_regions = len(PRODUCER_REGIONS)
    round_offset = (feed.last_msg_no() + num_regions - 1) // num_regions
    producer_metadata = {
        "_producer_region": region,
        "_producer_timestamp": F.concat(iso_text(now), F.lit("+00:00")),
    }
    columns = {
        "msg_no": (round_offset + F.col("send_no") - 1) * num_regions + region_position,
        "received_at": now,
        "msg_key": F.coalesce("point_notation", "point_ref", "source_id"),
        "payload": export.record_payload(**producer_metadata),
    }
    lines_df = materialize(export.with_sender_and_time(lines_df), "export")
    rejected_count = publish(
        export.rejected_lines(lines_df), output / "rejected_lines"
    ).count()
    records_df = export.accepted_records(lines_df).filter(region.isin(list(regions)))
    messages_df = export.with_send_order(records_df, "line_no", limit).withColumns(
        columns
    )
    output_df = _select_with_part_key(messages_df, REGION_MESSAGE.names)
    feed.publish(output_df, "export", group_by=["producer_region", "part"])
    record_counts = dict.fromkeys(regions, 0) | dict(
        records_df.groupBy(region).count().collect()
    )
    sent_counts = {
        name: min(count, limit or count) for name, count in record_counts.items()
    }
    return report(
        output,
        "publish",
        sent=sent_counts,
        total=sum(sent_counts.values()),
        rejected_lines=rejected_count,
    )


def publish_in_file_order(lines_df: DataFrame, feed: Feed, output: Folder) -> dict:
    """Publish records unchanged (legacy loader), keyed by source ID or, if null, record number."""
    columns = {
        "msg_no": feed.last_msg_no() + F.col("record_no"),
        "received_at": F.current_timestamp(),
        "msg_key": F.coalesce("source_id", F.col("record_no").cast("string")),
        "payload": export.record_payload(),
    }
    lines_df = materialize(lines_df, "export")
    rejected_count = publish(
        export.rejected_lines(lines_df), output / "rejected_lines"
    ).count()
    records_df = export.accepted_records(lines_df)
    numbered_df = (
        Series.cut(records_df, [], ["line_no"]).running(record_no=row_number()).rows
    )
    messages_df = _select_with_part_key(
        numbered_df.withColumns(columns), NUMBERED_MESSAGE.names
    )
    feed.publish(messages_df, "export", group_by=["part"])
    return report(
        output, "publish_legacy", sent=records_df.count(), rejected_lines=rejected_count
    )


def publish_readings(readings_df: DataFrame, feed: Feed, output: Folder) -> dict:
    """Replay enriched readings as messages, grouped by key and in their original order.

    Rows are range-partitioned by key and message number, so a high-volume station spans several
    consecutive files.
    """
    partitioned_df = readings_df.repartitionByRange(reading_key(), "msg_no")
    messages_df = encode_readings(nullify_invalid_raw_data(partitioned_df))
    feed.publish(messages_df.sortWithinPartitions("msg_key", "msg_no"), "replay")
    return report(output, "publish_readings", published=readings_df.count())
