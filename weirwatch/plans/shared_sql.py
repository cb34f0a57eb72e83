"""DuckDB SQL fragments shared by the ``*_sql`` modules. Timestamps are returned as naive UTC."""


def _in_utc(table: str, *timestamp_cols: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


RAW = _in_utc("raw_messages", "received_at")
ENRICHED = _in_utc("enriched_messages", "received_at", "sample_time")
STORED = _in_utc("stored_readings", "sample_time", "inserted_at")
PENDING = _in_utc("pending_writes", "queued_at", "sample_time")

USABLE = "determinand IS NOT NULL AND sample_time IS NOT NULL AND isfinite(value)"
TARGET = f"determinand = 'BOD ATU' AND {USABLE}"

READING_COLUMNS = (
    "sampling_point sample_time determinand value unit easting northing latitude longitude region "
    "producer_region"
).split()
DATA_COLUMNS = [
    *READING_COLUMNS,
    "raw_data",
    "violation",
    "predicted_value",
    "predicted_model",
]

VALUE_RANGE = (
    "avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value"
)
LEVEL = """CASE WHEN severity >= 1 THEN 'critical' WHEN severity >= 0.8 THEN 'warning'
    ELSE 'none' END"""


def finite(expr: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def last_non_null_aggs(columns: list[str], order_by: str) -> str:
    """Build aggregate expressions that return the last non-null value of each column."""
    return ", ".join(
        f"last({name} ORDER BY {order_by}) FILTER ({name} IS NOT NULL) AS {name}"
        for name in columns
    )


def merged(stored: str = STORED, pending: str = PENDING) -> str:
    """Build a subquery that merges pending writes into the stored readings, column by column."""
    coalesced_cols = ", ".join(
        f"coalesce(w.{name}, s.{name}) AS {name}" for name in DATA_COLUMNS
    )
    return f"""(
        SELECT id, {coalesced_cols}, if(s.id IS NULL, w.queued_at, s.inserted_at) AS inserted_at
        FROM {stored} s FULL JOIN (
            SELECT id, {last_non_null_aggs(DATA_COLUMNS, "write_no")},
                arg_min(queued_at, write_no) AS queued_at
            FROM {pending} WHERE id IS NOT NULL GROUP BY id
        ) w USING (id))"""


def build_severity_sql(source: str, limit_col: str = "current_limit") -> str:
    """Build a subquery that adds ``limit_value`` and ``severity`` columns to ``source``."""
    return f"""(
        SELECT r.*, CASE WHEN isfinite(value) THEN {limit_col} END AS limit_value,
            CASE WHEN isfinite(value) AND {limit_col} > 0 THEN value / {limit_col} END AS severity
        FROM {source} r LEFT JOIN determinand_limits l ON r.determinand = l.determinand)"""
