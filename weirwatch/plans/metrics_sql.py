"""DuckDB SQL that computes exact results for the queries in :mod:`weirwatch.plans.metrics`."""

from weirwatch.plans.shared_sql import ENRICHED, STORED, USABLE, VALUE_RANGE, merged

_HOUR = "determinand, date_trunc('hour', sample_time) AS window_start"

HOURLY_METRICS_STREAM = f"""
SELECT {_HOUR}, count(*) AS reading_count, {VALUE_RANGE} FROM {ENRICHED} WHERE {USABLE} GROUP BY ALL
"""

HOURLY_METRICS_CUTOFF_STREAM = f"""
SELECT determinand, window_start, count(value) AS reading_count,
    count(*) - count(value) AS late_count, {VALUE_RANGE}
FROM (
    SELECT {_HOUR}, CASE WHEN received_at <= window_start + INTERVAL 25 HOUR THEN value END AS value
    FROM {ENRICHED} m WHERE {USABLE})
GROUP BY ALL
"""

HOURLY_TABLE_REFRESH = f"""
WITH after_merge AS {merged()}, changed AS (
    SELECT m.id FROM after_merge m LEFT JOIN {STORED} s ON s.id = m.id
    WHERE s.id IS NULL OR m.determinand IS DISTINCT FROM s.determinand
        OR m.sample_time IS DISTINCT FROM s.sample_time OR m.value IS DISTINCT FROM s.value
), touched AS (
    SELECT {_HOUR} FROM after_merge SEMI JOIN changed USING (id) WHERE {USABLE}
    UNION
    SELECT {_HOUR} FROM {STORED} SEMI JOIN changed USING (id) WHERE {USABLE}
)
SELECT determinand, window_start, count(value) AS reading_count, {VALUE_RANGE}
FROM touched LEFT JOIN (SELECT {_HOUR}, value FROM after_merge WHERE {USABLE})
    USING (determinand, window_start)
GROUP BY ALL
"""

METRICS_ROLLUP = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, determinand,
        date_trunc('{grain}', sample_time)::TIMESTAMP AS period_start, count(*) AS reading_count,
        {VALUE_RANGE}
    FROM {STORED} WHERE {USABLE} GROUP BY ALL""" for grain in ("hour", "day", "month"))

EXACT_ACTIVE_STATIONS = f"""
SELECT producer_region, sample_time::DATE AS sample_day, count(*) AS message_count,
    count(DISTINCT sampling_point) AS station_count
FROM {ENRICHED} WHERE sample_time IS NOT NULL AND sampling_point IS NOT NULL GROUP BY ALL
"""
