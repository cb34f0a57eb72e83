"""Bitemporal as-of lookups: a match must be earlier in sample time and known at arrival time.

A *query* has a ``msg_no``. A *candidate* (the ``offer`` column) is visible to queries with
``since < msg_no <= until``; a null bound is unbounded. Each query matches the greatest visible
candidate in its series with an earlier ``sample_time``.

A running maximum over time finds the greatest earlier candidate, which is almost always visible.
The remaining queries are resolved with a segment tree over arrival order. A candidate is assigned
to the few nodes that cover its visibility interval, and a query to the nodes that contain it.
Within a node every candidate is visible to every query, so a running maximum applies again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.times import utc_date
from weirwatch.operators.execution import PersistFn, is_small
from weirwatch.operators.series import SLICE, RunningAggregate, Series

_MIN_LONG = -(2**63)


def find_latest_visible(
    queries: DataFrame, candidates: DataFrame, by: list[str], persist: PersistFn
) -> DataFrame:
    """Return ``msg_no``, ``by`` and the matching candidate (``found``, or null) for each query.

    Both inputs must have the ``by`` columns and ``sample_time``. The ``offer`` column is a struct
    that sorts by time first and has the fields ``since`` and ``until``.
    """
    scanned_df = _with_preceding_max(
        persist(
            queries.unionByName(
                _prune_candidates(candidates, queries, by), allowMissingColumns=True
            )
        ),
        by,
        found=F.col("offer"),
        fallback=F.when(_is_always_visible(), F.col("offer")),
    )
    scanned_df = persist(scanned_df)
    msg_no = F.col("msg_no")
    is_hidden = (F.col("found.since") >= msg_no) | (F.col("found.until") < msg_no)
    resolved_df = scanned_df.filter(~F.coalesce(is_hidden, F.lit(False))).select(
        "msg_no", *by, "found"
    )
    if scanned_df.filter(is_hidden).isEmpty():
        return resolved_df
    unresolved_df = scanned_df.filter(is_hidden).select(*queries.columns, "fallback")
    nodes_df = _explode_tree_nodes(
        persist(
            _with_query_rank(
                unresolved_df, candidates.filter(~_is_always_visible()), by, persist
            )
        ),
        by,
    )
    matches_df = _with_preceding_max(
        persist(nodes_df), [*by, "level", "node"], found=F.col("offer")
    )
    best_match = F.greatest(F.max("found"), F.max("fallback")).alias("found")
    return resolved_df.unionByName(matches_df.groupBy("msg_no", *by).agg(best_match))


def _is_always_visible() -> Column:
    return F.col("offer.since").isNull() & F.col("offer.until").isNull()


def _prune_candidates(
    candidates: DataFrame, queries: DataFrame, by: list[str]
) -> DataFrame:
    """Drop candidates that no query can match, if the query keys are small enough to broadcast.

    Series without queries are dropped. On days when a series has no query, its always-visible
    candidates are reduced to their maximum.
    """
    day = utc_date("sample_time").alias("day")
    query_keys_df = queries.select(*by, day, F.lit(True).alias("asked")).distinct()
    if not is_small(query_keys_df):
        return candidates
    relevant_df = candidates.join(F.broadcast(query_keys_df), by, "left_semi").select(
        "*", day
    )
    flagged_df = relevant_df.join(F.broadcast(query_keys_df), [*by, "day"], "left")
    dedup_key = F.when(F.col("asked") | ~_is_always_visible(), F.col("offer"))
    max_candidate = F.max(F.struct("sample_time", "offer")).alias("greatest")
    return (
        flagged_df.groupBy(*by, "day", dedup_key)
        .agg(max_candidate)
        .select(*by, "greatest.*")
    )


def _with_preceding_max(
    df: DataFrame, by: list[str], **value_cols: Column
) -> DataFrame:
    """Return the query rows with the maximum of each of ``value_cols`` at earlier sample times."""
    tiebreakers = {
        "is_offer": F.col("offer").isNotNull(),
        "tie": F.xxhash64("msg_no", "offer"),
    }
    series = Series.cut(df.withColumns(tiebreakers), by, ["sample_time", *tiebreakers])
    scanned_df = series.running(
        **{name: RunningAggregate(F.max, col) for name, col in value_cols.items()}
    ).rows
    return scanned_df.filter(~F.col("is_offer")).drop(SLICE, "offer", *tiebreakers)


def _with_query_rank(
    queries: DataFrame, candidates: DataFrame, by: list[str], persist: PersistFn
) -> DataFrame:
    """Return one row per query and per candidate bound, ranked in reverse arrival order.

    ``rank`` is a running count of the series' queries. Query ranks start at 1 in each series, so
    the depth of its segment tree depends only on its own query count.
    """
    bounds = F.array("offer.until", F.coalesce("offer.since", F.lit(_MIN_LONG)))
    bounds_df = candidates.select(
        "*", F.posexplode(bounds).alias("kind", "moment")
    ).dropna(subset="moment")
    events_df = queries.withColumns(
        {"kind": F.lit(2), "moment": F.col("msg_no")}
    ).unionByName(bounds_df, True)
    events_df = events_df.withColumns(
        {"countdown": F.bitwise_not("moment"), "tie": F.xxhash64("offer")}
    )
    is_query = F.col("offer").isNull().cast("long")
    series = Series.cut(persist(events_df), by, ["countdown", "kind", "tie"])
    return series.running(
        rank=RunningAggregate(F.sum, is_query, includes_own_row=True)
    ).rows


def _explode_tree_nodes(ranked_df: DataFrame, by: list[str]) -> DataFrame:
    """Explode queries and candidates to one row per segment tree ``node`` (``rank >> level``)."""

    def explode_levels(rank_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.length(F.bin(rank_col)) - 1))

    def to_node_index(rank: Column) -> Column:
        return F.call_function("shiftright", rank, F.col("level"))

    queries = ranked_df.filter(F.col("offer").isNull()).withColumn(
        "level", explode_levels("rank")
    )
    queries = queries.withColumn("node", to_node_index(F.col("rank")))
    # A candidate is visible to ranks strictly between "after" and "end".
    intervals_df = (
        ranked_df.filter(F.col("offer").isNotNull())
        .groupBy(*by, "sample_time", "offer")
        .agg(
            F.max(F.when(F.col("kind") == 0, F.col("rank")).otherwise(0)).alias(
                "after"
            ),
            (F.max("rank") + 1).alias("end"),
        )
    )
    low = to_node_index(F.col("after")) + 1
    high = to_node_index(F.col("end"))
    boundary_nodes = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    candidates = intervals_df.withColumn("level", explode_levels("end")).filter(
        low < high
    )
    candidates = candidates.withColumn("node", F.explode(boundary_nodes)).dropna(
        subset="node"
    )
    key_cols = [*by, "level", "node", "sample_time"]
    queries = queries.select(*key_cols, "msg_no", "fallback")
    candidates = candidates.select(*key_cols, "offer")
    return queries.unionByName(candidates, allowMissingColumns=True)
