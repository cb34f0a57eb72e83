"""DuckDB SQL equivalents of the queries in :mod:`weirwatch.plans.limits`."""

from weirwatch.plans.ingest_sql import grid_cell
from weirwatch.plans.shared_sql import (
    ENRICHED,
    LEVEL,
    STORED,
    TARGET,
    finite,
    build_severity_sql,
)

_CHECKED = f"(SELECT * FROM {build_severity_sql(STORED)} WHERE severity IS NOT NULL)"
_CRITICAL = "count(*) FILTER (severity >= 1)"
_WARNING = "count(*) FILTER (severity >= 0.8 AND severity < 1)"

LIMIT_CHECK = f"""
SELECT msg_no, limit_value, severity, {LEVEL} AS violation_level,
    violation_level = 'critical' AS is_violation,
    CASE WHEN limit_value <> 0 THEN map([determinand], [{{
        'value': value, 'limit': limit_value, 'severity': severity,
        'is_violation': is_violation, 'level': violation_level
    }}]) END AS violations
FROM {build_severity_sql(ENRICHED)}
"""

LIMIT_CHECK_LEGACY = f"""
SELECT msg_no, limit_value, severity,
    CASE WHEN limit_value IS NOT NULL THEN coalesce(severity > 1, false) END AS violation
FROM {build_severity_sql(ENRICHED, "legacy_limit")}
"""

VIOLATION_STREAM = f"""
SELECT msg_no, id, sampling_point, sample_time, determinand, value, unit, limit_value, severity,
    coalesce(severity >= 1, false) AS is_violation, {LEVEL} AS violation_level,
    region, producer_region, latitude, longitude
FROM {build_severity_sql(ENRICHED)} WHERE limit_value IS NOT NULL
"""

RULE_COUNTERS_STREAM = f"""
SELECT count(*) AS processed, count(limit_value) AS published, {_CRITICAL} AS violations,
    {_WARNING} AS warnings, count(*) FILTER ({TARGET}) AS predictions
FROM {build_severity_sql(ENRICHED)}
"""

STATION_STATUS_STREAM = f"""
SELECT sampling_point, determinand, msg_no, sample_time, value, severity, {LEVEL} AS violation_level
FROM {build_severity_sql(ENRICHED)}
WHERE sampling_point IS NOT NULL AND sample_time IS NOT NULL AND severity IS NOT NULL
QUALIFY 1 = row_number()
    OVER (PARTITION BY sampling_point, determinand ORDER BY sample_time DESC, msg_no DESC)
"""

DETERMINAND_BREACH_SUMMARY = f"""
SELECT determinand, count(*) AS reading_count, count(severity) AS checked_count,
    {_CRITICAL} AS critical_count, {_WARNING} AS warning_count,
    avg({finite("value")}) AS mean_value, max(severity) AS max_severity
FROM {build_severity_sql(STORED)} GROUP BY determinand
"""

STATION_BREACH_RANKING = f"""
SELECT producer_region,
    row_number() OVER (
        PARTITION BY producer_region ORDER BY {_CRITICAL} DESC, sampling_point
    )::INTEGER AS position,
    sampling_point, count(*) AS checked_count, {_CRITICAL} AS critical_count,
    max(severity) AS max_severity
FROM {_CHECKED} WHERE sampling_point IS NOT NULL
GROUP BY producer_region, sampling_point HAVING critical_count > 0 QUALIFY position <= 10
"""

REGION_MONTHLY_COMPLIANCE = f"""
SELECT producer_region, date_trunc('month', sample_time)::DATE AS month_start, determinand,
    count(*) AS checked_count, {_CRITICAL} AS critical_count, {_WARNING} AS warning_count,
    (checked_count - critical_count) / checked_count AS compliance
FROM {_CHECKED} WHERE sample_time IS NOT NULL GROUP BY 1, 2, 3
"""

GRID_CELL_BREACH_MAP = f"""
SELECT {grid_cell("easting", "northing")} AS grid_cell,
    count(DISTINCT sampling_point) AS station_count, count(*) AS checked_count,
    {_CRITICAL} AS critical_count, max(severity) AS max_severity
FROM {_CHECKED} WHERE easting IS NOT NULL AND northing IS NOT NULL GROUP BY 1
"""

BREACH_EPISODES = f"""
SELECT arg_min(id, place) AS first_id, sampling_point, determinand, min(sample_time) AS start_time,
    max(sample_time) AS end_time, count(*) AS reading_count, max(severity) AS peak_severity,
    max(place) = max(series_length) AS ongoing
FROM (
    SELECT *, count(*) OVER (PARTITION BY sampling_point, determinand) AS series_length,
        row_number() OVER (PARTITION BY sampling_point, determinand ORDER BY sample_time, id)
            AS place,
        row_number() OVER (
            PARTITION BY sampling_point, determinand, severity >= 1 ORDER BY sample_time, id
        ) AS place_among_alike
    FROM {_CHECKED} WHERE sampling_point IS NOT NULL AND sample_time IS NOT NULL)
WHERE severity >= 1 GROUP BY sampling_point, determinand, place - place_among_alike
"""

RULE_PROFILE_DIFF = f"""
SELECT determinand,
    CASE WHEN {finite("value")} IS NULL OR legacy_limit IS NULL THEN 'unknown'
        WHEN legacy_limit > 0 AND value / legacy_limit > 1 THEN 'violation' ELSE 'ok'
    END AS legacy_verdict,
    CASE WHEN isfinite(value) AND current_limit > 0 AND value / current_limit >= 1
        THEN 'violation' ELSE 'ok'
    END AS current_verdict,
    count(*) AS message_count
FROM enriched_messages LEFT JOIN determinand_limits USING (determinand) GROUP BY ALL
"""

STORED_FLAG_RECHECK = f"""
SELECT id, violation AS old_flag, coalesce(severity >= 1, false) AS new_flag, severity
FROM {build_severity_sql(STORED)} WHERE old_flag IS DISTINCT FROM new_flag
"""

LIMIT_COVERAGE_AUDIT = """
SELECT determinand, unit, reading_count, has_limit,
    CASE WHEN NOT has_limit THEN (
        SELECT min(l.determinand) FROM determinand_limits l
        WHERE lower(regexp_replace(l.determinand, '[^A-Za-z0-9]', '', 'g'))
            = lower(regexp_replace(labels.determinand, '[^A-Za-z0-9]', '', 'g'))
    ) END AS near_label,
    has_limit AND NOT regexp_full_match(coalesce(unit, ''), '[mM][gG]/[lL]') AS unit_suspect
FROM (
    SELECT determinand, unit, count(*) AS reading_count, count(current_limit) > 0 AS has_limit
    FROM stored_readings LEFT JOIN determinand_limits USING (determinand) GROUP BY ALL
) labels
"""

UNIT_CONVERSION_IMPACT = f"""
SELECT determinand, unit, count(*) AS checked_count, {_CRITICAL} AS critical_count,
    count(*) FILTER (value / per_mg / limit_value >= 1) AS converted_critical_count
FROM {_CHECKED} JOIN (
    VALUES ('', 1e-3), ('[\u00b5\u03bcuU]', 1e3), ('[nN]', 1e6)
) prefixes (prefix, per_mg) ON regexp_full_match(unit, prefix || '[gG]/[lL]')
GROUP BY determinand, unit
"""
