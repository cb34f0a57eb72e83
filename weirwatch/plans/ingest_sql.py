"""DuckDB SQL equivalents of the queries in :mod:`weirwatch.plans.ingest`."""

from weirwatch.plans.shared_sql import (
    ENRICHED,
    RAW,
    READING_COLUMNS,
    finite,
    build_severity_sql,
)
from weirwatch.schemas import EXPORT_COLUMN_MAPPING

_SPACE = r"[\s\x{0b}\x{85}\p{Z}]*"
_DECIMAL = rf"^{_SPACE}([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_SPACE}$"
_TIME = (
    r"^(\d{4}-\d\d?-\d\d?)"
    r"(?:[T ](\d\d):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?$"
)
_COMPACT_TIME = r"'^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)$', '\1-\2-\3T\4:\5:\6'"
_CELL = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

PRODUCER_REGION = """CASE WHEN regexp_matches(point_notation, '^(AN|SO|SW|NW)-')
    THEN left(point_notation, 2) ELSE 'MD' END"""


def _decimal(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '{_DECIMAL}', 1) AS DOUBLE)"


def _number(expr: str) -> str:
    return finite(_decimal(f"replace({expr}, ',', '')"))


def _whole(expr: str) -> str:
    return f"try_cast(trunc({_number(expr)}) AS INTEGER)"


def _coordinate(expr: str) -> str:
    return f"CASE WHEN {_decimal(expr)} BETWEEN -2e6 AND 2e6 THEN {_decimal(expr)} END"


def _time(expr: str) -> str:
    def extract_group(group: int) -> str:
        return f"regexp_extract(regexp_replace({expr}, {_COMPACT_TIME}), '{_TIME}', {group})"

    def extract_int(group: int) -> str:
        return f"('0' || {extract_group(group)})::BIGINT"

    offset_minutes = f"({extract_int(7)} * 60 + {extract_int(8)})"
    return f"""CASE WHEN {extract_int(2)} < 24 AND {offset_minutes} <= 18 * 60 AND {expr} NOT LIKE '0000%' THEN
        try_strptime({extract_group(1)}, '%Y-%m-%d') + to_microseconds(rpad({extract_group(5)}, 6, '0')::BIGINT
            + 1000000 * ({extract_int(4)} + 60 * ({extract_int(3)} + 60 * {extract_int(2)}
                - if({extract_group(6)} = '-', -1, 1) * {offset_minutes}))) END"""


def grid_cell(easting: str, northing: str) -> str:
    """Build a SQL expression for the code of the 10 km grid cell containing a point."""
    easting, northing = (
        f"(floor(trunc({coord}) / 10000) * 10000)::BIGINT"
        for coord in (easting, northing)
    )
    return f"'E' || {easting} || '_N' || {northing}"


def _with_lat_lon(relation: str, easting: str, northing: str) -> str:
    """Build a subquery that adds ``east``, ``north``, ``latitude`` and ``longitude`` columns."""
    footpoint_sql = f"""
        SELECT *, {_coordinate(easting)} AS east, {_coordinate(northing)} AS north,
            6377563.396e0 * 0.9996012717e0 AS major, 6356256.909e0 * 0.9996012717e0 AS minor,
            (major - minor) / (major + minor) AS n, radians(49) AS origin, origin AS foot
        FROM {relation}"""
    for _ in range(8):
        footpoint_sql = f"""
        SELECT * REPLACE (foot + (north + 100000 - minor * (
            (1 + n + 5 / 4 * (n ^ 2 + n ^ 3)) * (foot - origin)
            - 3 * (n + n ^ 2 + 7 / 8 * n ^ 3) * sin(foot - origin) * cos(foot + origin)
            + 15 / 8 * (n ^ 2 + n ^ 3) * sin(2 * (foot - origin)) * cos(2 * (foot + origin))
            - 35 / 24 * n ^ 3 * sin(3 * (foot - origin)) * cos(3 * (foot + origin))
        )) / major AS foot) FROM ({footpoint_sql})"""
    return f"""(
        SELECT *, tan(foot) AS t, 1 - (minor / major) ^ 2 AS e2,
            (1 - e2 * sin(foot) ^ 2) / (1 - e2) AS ratio,
            (east - 400000) * sqrt(1 - e2 * sin(foot) ^ 2) / major AS d,
            degrees(foot - t * ratio * (d ^ 2 / 2
                - d ^ 4 / 24 * (4 + ratio + 12 * t ^ 2 - 9 * t ^ 2 * ratio)
                + d ^ 6 / 720 * (61 + 90 * t ^ 2 + 45 * t ^ 4))) AS latitude,
            degrees((d - d ^ 3 / 6 * (ratio + 2 * t ^ 2)
                + d ^ 5 / 120 * (5 + 28 * t ^ 2 + 24 * t ^ 4)
                - d ^ 7 / 5040 * (61 + 662 * t ^ 2 + 1320 * t ^ 4 + 720 * t ^ 6)) / cos(foot)) - 2
                AS longitude
        FROM ({footpoint_sql}))"""


def readings(relation: str, passthrough_columns: str) -> str:
    """Build a subquery that parses string fields into readings, keeping ``passthrough_columns``."""
    return f"""(
        SELECT {passthrough_columns}, id, sampling_point, {_time("time_text")} AS sample_time, determinand,
            {_number("result_text")} AS value, unit, {_whole("easting_text")} AS easting,
            {_whole("northing_text")} AS northing, latitude, longitude,
            coalesce(sampling_point, {grid_cell("east", "north")}) AS region, producer_region
        FROM {_with_lat_lon(relation, "easting_text", "northing_text")})"""


def _first_non_empty(*keys: str) -> str:
    """Build a SQL expression for the first non-empty JSON value among ``keys``.

    Floating-point values are extracted by regex because ``->>`` would reformat them.
    """
    value_exprs = (f"""nullif(CASE WHEN json_type(payload, '$."{key}"') = 'DOUBLE'
            THEN regexp_extract(payload, '"{key}": *([-+.0-9eE]+)', 1)
            ELSE payload ->> '$."{key}"' END, '')""" for key in keys)
    return f"coalesce({', '.join(value_exprs)})"


_CELLS = ", ".join(
    f"nullif(cells[{index}], '') AS {name}"
    for index, name in enumerate(EXPORT_COLUMN_MAPPING.values(), 1)
)
_MEMBERS = ", ".join(
    f"'{header}', {name}" for header, name in EXPORT_COLUMN_MAPPING.items()
)
_OBJECTS = (
    "raw_messages WHERE if(json_valid(payload), json_type(payload) = 'OBJECT', false)"
)

EXPORT_CSV_SCAN = f"""
SELECT line_no, {_CELLS} FROM (
    SELECT line_no, [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '({_CELL}),', 1)] AS cells
    FROM export_lines
    WHERE line NOT IN ('', '{",".join(EXPORT_COLUMN_MAPPING)}')
        AND regexp_full_match(line || ',', '(?:{_CELL},)+'))
"""

REGION_FEED_PUBLISH = f"""
SELECT line_no, producer_region,
    row_number() OVER (PARTITION BY producer_region ORDER BY sent_by NULLS FIRST, line_no)
        AS send_no,
    coalesce(point_notation, point_ref, source_id) AS msg_key,
    json_object({_MEMBERS}, '_producer_region', producer_region,
        '_producer_timestamp', '2025-10-01T00:00:00+00:00')::VARCHAR AS payload
FROM (
    SELECT *, {PRODUCER_REGION} AS producer_region, {_time("sample_date_time")} AS sent_by
    FROM ({EXPORT_CSV_SCAN}))
"""

LEGACY_FEED_PUBLISH = f"""
SELECT line_no, row_number() OVER (ORDER BY line_no) AS record_no,
    coalesce(source_id, record_no::VARCHAR) AS msg_key, json_object({_MEMBERS})::VARCHAR AS payload
FROM ({EXPORT_CSV_SCAN})
"""

REGION_FEED_FIRST_N = f"""
SELECT producer_region,
    row_number() OVER (
        PARTITION BY producer_region ORDER BY sample_time NULLS FIRST, row_no
    )::INTEGER AS send_no,
    row_no, source_id, sample_time
FROM (
    SELECT *, {PRODUCER_REGION} AS producer_region, {_time("sample_date_time")} AS sample_time
    FROM lab_rows)
QUALIFY send_no <= 100
"""

REGION_LOAD_SUMMARY = f"""
SELECT producer_region,
    (SELECT count(*) FROM lab_rows WHERE producer_region IN ('TOTAL', {PRODUCER_REGION})) AS message_count
FROM unnest(['AN', 'SO', 'SW', 'NW', 'MD', 'TOTAL']) AS regions (producer_region)
"""

MESSAGE_FIELDS = f"""
WITH objects AS MATERIALIZED (SELECT * FROM {_OBJECTS})
SELECT msg_no, {_first_non_empty("@id", "id")} AS id,
    {_first_non_empty("sample.samplingPoint.label", "sample.samplingPoint.notation", "sampling_point")}
        AS sampling_point,
    {_first_non_empty("sample.sampleDateTime", "sampleDateTime", "sample_time")} AS time_text,
    {_first_non_empty("determinand.label", "determinand")} AS determinand,
    {_first_non_empty("result")} AS result_text,
    {_first_non_empty("determinand.unit.label", "unit")} AS unit,
    {_first_non_empty("sample.samplingPoint.easting", "easting")} AS easting_text,
    {_first_non_empty("sample.samplingPoint.northing", "northing")} AS northing_text,
    {_first_non_empty("_producer_region")} AS producer_region
FROM objects
"""

MESSAGE_DEAD_LETTERS = rf"""
SELECT msg_no, received_at, CASE
        WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'malformed'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN {_first_non_empty("@id", "id")} IS NULL THEN 'no_id'
    END AS reason, payload
FROM {RAW} WHERE reason IS NOT NULL
"""

CLEAN_NUMBERS = f"""
SELECT row_no, {_number("result")} AS value, {_whole("easting")} AS easting,
    {_whole("northing")} AS northing
FROM lab_rows
"""

CLEAN_TIMESTAMPS = f"""
SELECT row_no, {_time("sample_date_time")} AS sample_time,
    replace(strftime(sample_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_text
FROM lab_rows
"""

GRID_TO_LAT_LON = f"""
SELECT row_no, latitude, longitude FROM {_with_lat_lon("lab_rows", "easting", "northing")}
"""

GRID_TO_WGS84 = f"""
WITH centred AS MATERIALIZED (
    SELECT row_no, radians(latitude) AS lat, radians(longitude) AS lon,
        1 - (6356256.909e0 / 6377563.396e0) ^ 2 AS airy_e2,
        6377563.396e0 / sqrt(1 - airy_e2 * sin(lat) ^ 2) AS radius,
        radius * cos(lat) * cos(lon) AS x, radius * cos(lat) * sin(lon) AS y,
        radius * (1 - airy_e2) * sin(lat) AS z
    FROM ({GRID_TO_LAT_LON})
), shifted AS MATERIALIZED (
    SELECT row_no, 1 - 20.4894e-6 AS k, radians(0.1502 / 3600) AS rx, radians(0.2470 / 3600) AS ry,
        radians(0.8421 / 3600) AS rz, 446.448 + k * x - rz * y + ry * z AS x2,
        -125.157 + rz * x + k * y - rx * z AS y2, 542.060 - ry * x + rx * y + k * z AS z2,
        1 - (6356752.314245e0 / 6378137) ^ 2 AS e2
    FROM centred
)
SELECT row_no,
    degrees(list_reduce(range(9)::DOUBLE[], lambda guess, step: atan2(
        z2 + e2 * 6378137 * sin(guess) / sqrt(1 - e2 * sin(guess) ^ 2), sqrt(x2 ^ 2 + y2 ^ 2)
    ))) AS latitude,
    degrees(atan2(y2, x2)) AS longitude
FROM shifted
"""

REGION_ASSIGN = f"""
SELECT row_no, coalesce(nullif(point_label, ''), nullif(point_notation, '')) AS sampling_point,
    {grid_cell(_coordinate("easting"), _coordinate("northing"))} AS grid_cell,
    coalesce(sampling_point, grid_cell) AS region
FROM lab_rows
"""

_FIELDS_AND_PAYLOAD = (
    f"({MESSAGE_FIELDS}) JOIN (SELECT msg_no, payload FROM {RAW}) USING (msg_no)"
)

PREPROCESS_STREAM = f"""
SELECT msg_no, coalesce(sampling_point, id) AS msg_key, id, {", ".join(READING_COLUMNS)},
    payload AS raw_data
FROM {readings(_FIELDS_AND_PAYLOAD, "msg_no, payload")}
"""

_LEGACY_FIELDS = rf"""(
    SELECT * REPLACE (
        {_first_non_empty("@id")} AS id,
        {_first_non_empty("sample.samplingPoint.label", "sampling_point")} AS sampling_point,
        regexp_replace({_first_non_empty("sample.sampleDateTime", "sampleDateTime")}, '^.{{8,9}}$', '')
            AS time_text)
    FROM {_FIELDS_AND_PAYLOAD})"""

LEGACY_READINGS = f"""
SELECT id, sampling_point, sample_time, determinand, value, unit, latitude, longitude, region,
    CASE WHEN limit_value IS NOT NULL THEN coalesce(severity > 1, false) END AS violation
FROM {build_severity_sql(readings(_LEGACY_FIELDS, "msg_no"), "legacy_limit")}
WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_no DESC) = 1
"""

INGEST_QUALITY_PROFILE = f"""
SELECT {PRODUCER_REGION} AS producer_region, count(*) AS row_count,
    count(*) FILTER (coalesce(source_id, '') = '') AS no_id,
    count(*) FILTER (concat(point_label, point_notation) = '') AS no_station,
    count(*) FILTER (coalesce(sample_date_time, '') = '') AS no_time,
    count(*) FILTER (sample_date_time <> '' AND {_time("sample_date_time")} IS NULL) AS bad_time,
    count(*) FILTER (coalesce(result, '') = '') AS no_value,
    count(*) FILTER (result <> '' AND {_number("result")} IS NULL) AS bad_value,
    count(*) FILTER ({_coordinate("easting")} IS NULL OR {_coordinate("northing")} IS NULL)
        AS no_position
FROM lab_rows GROUP BY 1
"""

REPEATED_ID_REPORT = f"""
SELECT id, count(*) AS message_count,
    count(DISTINCT (sampling_point, sample_time, determinand, value)) AS version_count,
    min(msg_no) AS first_msg_no, max(msg_no) AS last_msg_no,
    if(version_count = 1, 'redelivered', 'corrected') AS kind
FROM {ENRICHED} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
