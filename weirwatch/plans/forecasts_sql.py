"""DuckDB reference SQL for the :mod:`weirwatch.plans.forecasts` queries that run no model."""

from weirwatch.plans.shared_sql import STORED, build_severity_sql

FORECAST_ERROR_BY_MODEL = f"""
SELECT predicted_model, date_trunc('month', sample_time)::DATE AS month_start,
    count(*) AS forecast_count, avg(predicted_value - value) AS bias,
    avg(abs(predicted_value - value)) AS mae, sqrt(avg((predicted_value - value) ^ 2)) AS rmse
FROM {STORED} WHERE sample_time IS NOT NULL AND isfinite(value) AND isfinite(predicted_value)
GROUP BY ALL
"""

FORECAST_BREACH_AGREEMENT = f"""
SELECT predicted_model, count(*) FILTER (measured AND foreseen) AS hits,
    count(*) FILTER (measured AND NOT foreseen) AS misses,
    count(*) FILTER (foreseen AND NOT measured) AS false_alarms,
    count(*) FILTER (NOT measured AND NOT foreseen) AS quiet,
    hits / nullif(hits + misses, 0) AS hit_rate,
    hits / nullif(hits + false_alarms, 0) AS alarm_precision
FROM (
    SELECT predicted_model, severity >= 1 AS measured,
        predicted_value / limit_value >= 1 AS foreseen
    FROM {build_severity_sql(STORED)} WHERE severity IS NOT NULL AND isfinite(predicted_value))
GROUP BY predicted_model
"""
