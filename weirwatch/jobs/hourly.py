"""Incremental refresh of the hourly aggregate table when readings are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weirwatch.operators import metrics
from weirwatch.operators.execution import caching
from weirwatch.sources.keyed_table import KeyedTable


def refresh_hourly_aggregates(
    stored_df: DataFrame, pending_df: DataFrame, table: KeyedTable
) -> DataFrame:
    """Upsert the hours changed by pending writes, delete those left empty, and return both.

    ``stored_df`` holds the readings before those writes, and initializes the table if it is missing.
    """
    table.create(metrics.hourly_metrics(stored_df))
    with caching() as cache:
        return table.upsert(
            metrics.recompute_changed_hours(stored_df, pending_df, cache), "refresh"
        )
