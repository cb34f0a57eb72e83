"""DuckDB reference SQL for :mod:`weirwatch.plans.dashboard`."""

from weirwatch.plans.metrics_sql import HOURLY_METRICS_STREAM
from weirwatch.plans.shared_sql import STORED, finite, merged
from weirwatch.schemas import PANEL_ROW

_SINCE = "sample_time >= TIMESTAMP '2025-01-01'"
_BETWEEN = f"{_SINCE} AND sample_time <= TIMESTAMP '2025-03-31 12:00:00'"
_LIVE_SINCE = "sample_time >= TIMESTAMP '2025-06-24'"


def _nullify_non_finite(readings: str) -> str:
    return f"(SELECT * REPLACE ({finite('value')} AS value) FROM {readings})"


def _series(readings: str, time_filter: str) -> str:
    return f"""
    SELECT id, sample_time, value,
        CASE WHEN value >= 20 THEN 'red' WHEN value >= 15 THEN 'yellow'
            WHEN value < 15 THEN 'green' END AS band
    FROM {_nullify_non_finite(readings)} WHERE determinand = 'BOD ATU' AND {time_filter} ORDER BY sample_time"""


def _violation_count(readings: str, time_filter: str) -> str:
    return f"""
    SELECT count(*) AS violation_count, if(count(*) >= 1, 'red', 'green') AS band
    FROM {readings} WHERE violation AND {time_filter}"""


def _records(readings: str, time_filter: str) -> str:
    return f"SELECT count(*) AS record_count FROM {readings} WHERE {time_filter}"


def _top_determinands(readings: str, time_filter: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY avg(value) DESC NULLS FIRST, determinand NULLS LAST)::INTEGER
            AS position,
        determinand, avg(value) AS avg_value,
        CASE WHEN avg_value >= 20 THEN 'red' WHEN avg_value >= 10 THEN 'yellow'
            WHEN avg_value < 10 THEN 'green' END AS band
    FROM {_nullify_non_finite(readings)} WHERE {time_filter} GROUP BY determinand QUALIFY position <= 10"""


def _recent_records(readings: str, time_filter: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY sample_time DESC, id)::INTEGER AS position, id, sample_time,
        sampling_point, determinand, value, predicted_value, predicted_model,
        if(violation, 'YES', 'NO') AS violation
    FROM {readings} WHERE {time_filter} QUALIFY position <= 50"""


DASH_TARGET_SERIES = _series(STORED, _BETWEEN)
DASH_VIOLATION_COUNT = _violation_count(STORED, _SINCE)
DASH_RECORD_COUNT = _records(STORED, _SINCE)
DASH_TOP_DETERMINANDS = _top_determinands(STORED, _SINCE)
DASH_RECENT_RECORDS = _recent_records(STORED, _SINCE)

DASH_SERIES_REDUCERS = f"""
SELECT determinand, count(*) AS point_count, count(value) AS value_count, sum(value) AS sum_value,
    avg(value) AS mean_value, max(value) AS max_value,
    last(value ORDER BY sample_time, id) FILTER (value IS NOT NULL) AS last_value
FROM {_nullify_non_finite(STORED)} WHERE {_BETWEEN} GROUP BY determinand
"""

DASH_HOURLY_SERIES = f"""
SELECT window_start, avg_value, min_value, max_value FROM ({HOURLY_METRICS_STREAM})
WHERE determinand = 'BOD ATU' AND window_start >= TIMESTAMP '2025-07-15 09:30:00'
ORDER BY window_start
"""

DASH_LIVE_TOTALS_STREAM = f"""
SELECT count(*) AS record_count, count(*) FILTER (violation) AS violation_count
FROM {merged()} WHERE {_SINCE}
"""

_LIVE_PANELS = {
    "dash_target_series": _series(
        "live", f"{_LIVE_SINCE} AND sample_time <= '2025-07-08'"
    ),
    "dash_violation_count": _violation_count("live", _LIVE_SINCE),
    "dash_record_count": _records("live", _LIVE_SINCE),
    "dash_top_determinands": _top_determinands("live", _LIVE_SINCE),
    "dash_recent_records": _recent_records("live", _LIVE_SINCE),
}
_PANELS_UNION = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS panel, * FROM ({panel_sql})"
    for name, panel_sql in _LIVE_PANELS.items()
)

DASH_LIVE_REFRESH_STREAM = f"""
WITH live AS {merged()} SELECT {", ".join(PANEL_ROW.names)} FROM ({_PANELS_UNION})
"""
