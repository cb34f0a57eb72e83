"""DuckDB SQL equivalents of :mod:`weirwatch.plans.series`."""

from weirwatch.plans.shared_sql import ENRICHED, STORED, TARGET, USABLE

_TIMED = "determinand = 'BOD ATU' AND sample_time IS NOT NULL"
_FEATURES = ("unix_time", "prev_value", "hour", "day_of_week", "month")


def _features(prev_value: str) -> str:
    return f"""epoch_us(sample_time) / 1e6 AS unix_time, coalesce({prev_value}, 0) AS prev_value,
        hour(sample_time)::INTEGER AS hour, (isodow(sample_time) - 1)::INTEGER AS day_of_week,
        month(sample_time)::INTEGER AS month"""


_LAGGED = _features("lag(value) OVER (ORDER BY sample_time, id)")
_LATEST_KNOWN_VALUE = """arg_max(value, (sample_time, msg_no))
    OVER (ORDER BY msg_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SERVING_FEATURES = f"""
SELECT msg_no, {_features(_LATEST_KNOWN_VALUE)}, value FROM {ENRICHED} WHERE {TARGET}
"""

PREVIOUS_VALUE_BY_STATION = f"""
WITH timed AS (
    SELECT *, CASE WHEN sampling_point <> '' THEN 'station' WHEN region <> '' THEN 'region'
        ELSE 'none' END AS scope
    FROM {STORED} WHERE {_TIMED}
), candidates AS (
    SELECT scope, place, sample_time, arg_max(value, id) AS value
    FROM (
        SELECT unnest(['station', 'region']) AS scope, unnest([sampling_point, region]) AS place,
            sample_time, id, value
        FROM timed WHERE isfinite(value))
    GROUP BY ALL
)
SELECT r.id, r.scope, c.value AS prev_value, c.sample_time AS prev_time
FROM timed r ASOF LEFT JOIN candidates c ON r.scope = c.scope
    AND if(r.scope = 'station', r.sampling_point, r.region) = c.place
    AND r.sample_time > c.sample_time
"""

PREVIOUS_VALUE_GLOBAL = f"""
WITH targets AS (SELECT * FROM {STORED} WHERE {TARGET})
SELECT r.id, coalesce(c.value, 0) AS prev_value, c.sample_time AS prev_time
FROM targets r ASOF LEFT JOIN (
    SELECT sample_time, arg_max(value, id) AS value FROM targets GROUP BY sample_time
) c ON r.sample_time > c.sample_time
"""

PREVIOUS_VALUE_STREAM = f"""
WITH placed AS (SELECT * FROM {ENRICHED} WHERE {_TIMED} AND sampling_point <> '')
SELECT m.msg_no, m.sampling_point, last(c.value ORDER BY c.sample_time, c.msg_no) AS prev_value,
    max(c.sample_time) AS prev_time
FROM placed m LEFT JOIN (SELECT * FROM placed WHERE isfinite(value)) c
    ON c.sampling_point = m.sampling_point AND c.msg_no < m.msg_no AND c.sample_time < m.sample_time
GROUP BY m.msg_no, m.sampling_point
"""

LATEST_VALUE_BY_DETERMINAND = f"""
SELECT determinand, id, sampling_point, sample_time, value FROM {STORED} WHERE {USABLE}
QUALIFY row_number() OVER (PARTITION BY determinand ORDER BY sample_time DESC, id DESC) = 1
"""

TRAINING_GATE_COUNTS = f"""
SELECT determinand, count(*) FILTER (isfinite(value)) AS value_count,
    count(*) FILTER ({USABLE}) AS usable_count, usable_count >= 500 AS ready
FROM stored_readings WHERE determinand IS NOT NULL GROUP BY determinand
"""

TRAINING_FEATURES = f"SELECT id, {_LAGGED}, value FROM {STORED} WHERE {TARGET}"

LATEST_TRAINING_ROWS = f"""
SELECT row_number() OVER (ORDER BY sample_time, id)::INTEGER AS position, id, {_LAGGED}, value
FROM (SELECT * FROM {STORED} WHERE {TARGET} ORDER BY sample_time DESC, id DESC LIMIT 50000)
"""

FEATURE_SCALER_FIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS row_count, avg({name}) AS mean,
        if(min({name}) = max({name}), 1, stddev_pop({name})) AS scale
    FROM ({TRAINING_FEATURES}) HAVING count(*) > 0""" for name in _FEATURES)

_SCALED = ", ".join(
    f"(SELECT (m.{name} - mean) / scale FROM scaling WHERE feature = '{name}') AS z_{name}"
    for name in _FEATURES
)

SCALED_FEATURES = f"""
WITH scaling AS MATERIALIZED ({FEATURE_SCALER_FIT})
SELECT msg_no, {_SCALED} FROM ({SERVING_FEATURES}) m
"""

RUNNING_TIME_STATS = f"""
SELECT msg_no, n, origin / 1e6 + mean AS mean_seconds,
    if(n = 1, 1, greatest(deviation, 1e-6)) AS std_seconds, (seconds - mean) / std_seconds AS x
FROM (
    SELECT *, count(*) OVER so_far AS n, avg(seconds) OVER so_far AS mean,
        stddev_samp(seconds) OVER so_far AS deviation
    FROM (
        SELECT msg_no, first(epoch_us(sample_time)) OVER (ORDER BY msg_no) AS origin,
            (epoch_us(sample_time) - origin) / 1e6 AS seconds
        FROM {ENRICHED} WHERE {TARGET})
    WINDOW so_far AS (ORDER BY msg_no))
"""
