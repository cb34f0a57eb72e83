"""As-of lookups that find the previous value for every reading.

To avoid a self-join, each reading appears in a sorted series once as a query row and, if it has a
value, again as a candidate row. Queries sort before candidates with the same timestamp, so a
running maximum finds the latest candidate that is strictly earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import is_finite
from weirwatch.functions.text import filled
from weirwatch.operators.execution import PersistFn
from weirwatch.operators.series import RunningAggregate, Series
from weirwatch.operators.visibility import find_latest_visible


def _candidate_struct(tiebreaker: str) -> Column:
    """Build a reading's candidate struct, which sorts by time and then by ``tiebreaker``."""
    return F.struct(
        F.unix_micros("sample_time").alias("micros"),
        F.col(tiebreaker).alias("tie"),
        "value",
    )


def _explode_lookup_roles(df: DataFrame) -> DataFrame:
    roles = F.when(is_finite("value"), F.lit([False, True])).otherwise(F.lit([False]))
    return df.withColumn("offers", F.explode(roles))


def _find_preceding_candidate(
    df: DataFrame, group_cols: list[str], order_col: str, *tiebreakers: str
) -> DataFrame:
    """Return the query rows with ``found``, the latest candidate with a smaller ``order_col``."""
    series = Series.cut(df, group_cols, [order_col, "offers", *tiebreakers])
    return series.running(found=RunningAggregate(F.max, F.col("offer"))).rows.filter(
        ~F.col("offers")
    )


def _select_previous_value(matches: DataFrame, *columns: str) -> DataFrame:
    return matches.select(
        *columns,
        F.col("found.value").alias("prev_value"),
        F.timestamp_micros("found.micros").alias("prev_time"),
    )


def _role_struct(scope: Column, location: Column, is_candidate: bool) -> Column:
    return F.struct(
        scope.alias("scope"),
        location.alias("place"),
        F.lit(is_candidate).alias("offers"),
    )


def _query_role() -> Column:
    station = filled("sampling_point")
    region = filled("region")
    scope = F.when(station.isNotNull(), "station").when(region.isNotNull(), "region")
    return _role_struct(scope.otherwise("none"), F.coalesce(station, region), False)


def _candidate_roles() -> list[Column]:
    locations = {"station": filled("sampling_point"), "region": filled("region")}
    return [
        _role_struct(F.lit(scope), location, True)
        for scope, location in locations.items()
    ]


def previous_value_at_station(readings: DataFrame) -> DataFrame:
    """Find each reading's previous value at its station, or in its region if it has no station.

    Readings must have a sample time. Returns ``id``, ``determinand``, ``sample_time`` and ``value``
    along with ``scope``, ``prev_value`` and ``prev_time``.
    """
    columns = ["id", "determinand", "sample_time", "value"]
    exploded_df = (
        readings.select(*columns, F.inline(F.array(_query_role(), *_candidate_roles())))
        .filter(~F.col("offers") | (F.col("place").isNotNull() & is_finite("value")))
        .withColumn("offer", F.when(F.col("offers"), _candidate_struct("id")))
    )
    matches = _find_preceding_candidate(
        exploded_df, ["determinand", "scope", "place"], "sample_time", "id"
    )
    return _select_previous_value(matches, *columns, "scope")


def previous_value_any_station(readings: DataFrame) -> DataFrame:
    """Find the previous value of each reading's determinand at any station, defaulting to 0.

    Readings must have a sample time.
    """
    exploded_df = _explode_lookup_roles(readings).withColumn(
        "offer", F.when(F.col("offers"), _candidate_struct("id"))
    )
    matches = _find_preceding_candidate(
        exploded_df, ["determinand"], "sample_time", "id"
    )
    return _select_previous_value(matches, "id").fillna({"prev_value": 0.0})


def previous_value_as_of_arrival(
    messages: DataFrame, history: DataFrame, persist: PersistFn
) -> DataFrame:
    """Find each message's previous value at its ``place``, among the rows that arrived before it.

    Both inputs need ``place``, ``sample_time``, ``msg_no`` and ``value``. Messages must have a
    sample time, and all of ``history`` must have arrived before them. Returns ``msg_no``,
    ``place``, ``prev_value`` and ``prev_time``.
    """
    unbounded = F.lit(None).cast("long")

    def build_candidates(df: DataFrame, valid_from: Column) -> DataFrame:
        candidate = (
            _candidate_struct("msg_no")
            .withField("since", valid_from)
            .withField("until", unbounded)
        )
        return df.filter(is_finite("value")).select(
            "place", "sample_time", candidate.alias("offer")
        )

    queries = messages.select("msg_no", "place", "sample_time")
    history_candidates = build_candidates(history, unbounded)
    new_candidates = build_candidates(messages, F.col("msg_no"))
    matches = find_latest_visible(
        queries, history_candidates.union(new_candidates), ["place"], persist
    )
    return _select_previous_value(matches, "msg_no", "place")


def previous_value_as_of_version(
    messages: DataFrame, versions: DataFrame, persist: PersistFn
) -> DataFrame:
    """Like :func:`previous_value_at_station`, against the table as of just before each message.

    Messages must have a sample time. ``versions`` holds the table's usable readings, where
    ``since`` is the ``msg_no`` that wrote the row and ``until`` is the one that overwrote it.
    Either is null if that write is not in ``messages``. Returns ``msg_no``, ``prev_value`` and
    ``prev_time``.
    """
    candidate = (
        _candidate_struct("id")
        .withField("since", F.col("since"))
        .withField("until", F.col("until"))
    )
    roles = F.inline(F.array(*_candidate_roles()))
    candidates = versions.select("sample_time", candidate.alias("offer"), roles)
    queries = messages.select("msg_no", "sample_time", F.inline(F.array(_query_role())))
    valid_candidates = candidates.filter(F.col("place").isNotNull())
    matches = find_latest_visible(
        queries.drop("offers"),
        valid_candidates.drop("offers"),
        ["scope", "place"],
        persist,
    )
    return _select_previous_value(matches, "msg_no")


def latest_per_group(
    df: DataFrame, group_cols: list[str], tiebreaker: str, *columns: str
) -> DataFrame:
    """Return the latest row per group by ``sample_time``, then by highest ``tiebreaker``."""
    latest = F.max(F.struct("sample_time", tiebreaker, *columns)).alias("newest")
    return df.groupBy(*group_cols).agg(latest).select(*group_cols, "newest.*")
