"""DuckDB SQL equivalents of the queries in :mod:`weirwatch.plans.readings`."""

from weirwatch.plans.ingest_sql import (
    EXPORT_CSV_SCAN,
    GRID_TO_WGS84,
    PRODUCER_REGION,
    readings,
)
from weirwatch.plans.shared_sql import (
    DATA_COLUMNS,
    PENDING,
    READING_COLUMNS,
    STORED,
    finite,
    build_severity_sql,
    merged,
    last_non_null_aggs,
)

_DATA = ", ".join(DATA_COLUMNS)

STATE_UPSERT_STREAM = f"SELECT * FROM {merged()}"

UPSERT_OVERWRITE = f"""
WITH newest AS (
    SELECT id, {_DATA}, arg_min(queued_at, write_no) OVER (PARTITION BY id) AS first_queued
    FROM {PENDING} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_no DESC) = 1
)
SELECT * FROM {STORED} ANTI JOIN newest USING (id)
UNION ALL
SELECT w.* EXCLUDE (first_queued), if(s.id IS NULL, first_queued, s.inserted_at)
FROM newest w LEFT JOIN {STORED} s ON s.id = w.id
"""

UPSERT_INSERT_ONLY = f"""
SELECT * FROM {STORED}
UNION ALL
SELECT id, {_DATA}, queued_at FROM {PENDING} ANTI JOIN stored_readings USING (id)
WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_no) = 1
"""

_OUTPUT_COLUMNS = [
    "determinand",
    "value",
    "violation",
    "predicted_value",
    "predicted_model",
]

TWO_WRITER_MERGE = f"""
SELECT id, {last_non_null_aggs(_OUTPUT_COLUMNS, "write_no")},
    count(DISTINCT write_no) FILTER (writer = 'rules') AS rule_writes,
    count(DISTINCT write_no) FILTER (writer = 'forecast') AS forecast_writes,
    max(write_no) AS last_write_no
FROM pending_writes WHERE id IS NOT NULL GROUP BY id
"""

_CHANGED = ", ".join(
    f"CASE WHEN m.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in sorted(DATA_COLUMNS)
)

UPSERT_CHANGE_LOG = f"""
SELECT id, if(is_new, 'inserted', if(changed_columns = '', 'unchanged', 'updated')) AS action,
    changed_columns
FROM (
    SELECT m.id, s.id IS NULL AS is_new, concat_ws(',', {_CHANGED}) AS changed_columns
    FROM {merged()} m LEFT JOIN {STORED} s ON s.id = m.id
    WHERE m.id IN (SELECT id FROM pending_writes))
"""

STORED_PAYLOAD_LOOKUP = """
SELECT id, coalesce(source ->> '$."@id"', id) AS source_id,
    source ->> '$."sample.samplingPoint.notation"' AS notation, source_id <> id AS id_differs
FROM (SELECT id, try_cast(raw_data AS JSON) AS source FROM stored_readings)
"""

_RECORD_FIELDS = f"""(
    SELECT line_no, source_id AS id, coalesce(point_label, point_notation) AS sampling_point,
        sample_date_time AS time_text, determinand_label AS determinand, result AS result_text,
        unit_label AS unit, easting AS easting_text, northing AS northing_text,
        {PRODUCER_REGION} AS producer_region
    FROM ({EXPORT_CSV_SCAN}) WHERE source_id IS NOT NULL)"""

EXPORT_BACKFILL = f"""
SELECT id, {last_non_null_aggs(READING_COLUMNS, "line_no")},
    arg_max(coalesce(severity >= 1, false), line_no) AS violation
FROM {build_severity_sql(readings(_RECORD_FIELDS, "line_no"))} GROUP BY id
"""

STATE_TABLE_PUBLISH = f"""
SELECT date_trunc('month', sample_time)::DATE AS month_start, determinand,
    count(*) AS reading_count,
    count(*) FILTER (violation) AS flagged_count, min(sample_time) AS first_time,
    max(sample_time) AS last_time
FROM {STORED} GROUP BY ALL
"""

_FINITE = ", ".join(
    f"{finite(name)} AS {name}"
    for name in ("value", "latitude", "longitude", "predicted_value")
)

DATABASE_TABLE_SYNC = f"""
SELECT determinand, count(*) AS reading_count, count(*) FILTER (violation) AS flagged_count,
    count(predicted_value) AS forecast_count, avg(value) AS mean_value
FROM {merged(*(f"(SELECT * REPLACE ({_FINITE}) FROM {table})" for table in (STORED, PENDING)))}
GROUP BY determinand
"""

STATION_SAMPLING_GAPS = f"""
SELECT sampling_point, count(*) AS visit_count, max(sample_time) AS last_time,
    max(hours) AS longest_gap_hours,
    first(gap_start ORDER BY hours DESC NULLS LAST, gap_start DESC) AS longest_gap_start
FROM (
    SELECT *, lag(sample_time) OVER (PARTITION BY sampling_point ORDER BY sample_time) AS gap_start,
        (epoch_us(sample_time) - epoch_us(gap_start)) / 3600e6 AS hours
    FROM (SELECT DISTINCT sampling_point, sample_time FROM {STORED})
    WHERE sampling_point IS NOT NULL AND sample_time IS NOT NULL)
GROUP BY sampling_point
"""

STATION_POSITION_AUDIT = f"""
WITH lab_rows AS (
    SELECT id AS row_no, easting::VARCHAR AS easting, northing::VARCHAR AS northing
    FROM stored_readings
), offsets AS (
    SELECT sampling_point, 2 * 6371.0088 * asin(sqrt(
        sin(radians(s.latitude - g.latitude) / 2) ^ 2
        + sin(radians(s.longitude - g.longitude) / 2) ^ 2
            * cos(radians(s.latitude)) * cos(radians(g.latitude)))) AS km
    FROM stored_readings s JOIN ({GRID_TO_WGS84}) g ON g.row_no = s.id
    WHERE sampling_point IS NOT NULL AND isfinite(s.latitude + s.longitude + g.latitude)
)
SELECT sampling_point, count(*) AS reading_count, avg(km) AS mean_offset_km,
    max(km) AS max_offset_km
FROM offsets GROUP BY sampling_point
"""
