"""Detect calendar period boundaries in a message feed."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.times import utc_date

Period = Literal["day", "week", "month", "quarter", "year"]


def find_period_start_messages(
    messages: DataFrame, period: Period, state: dict
) -> list[int]:
    """Return the ``msg_no`` of each message received in a later UTC period than all before it.

    Weeks begin on Monday. ``state`` is updated in place to track the latest period across calls.
    One row per period is collected to the driver.
    """
    received_date = utc_date("received_at")
    period_start = F.unix_date(
        received_date if period == "day" else F.trunc(received_date, period)
    ).alias("start")
    period_rows = (
        messages.groupBy(period_start).agg(F.min("msg_no").alias("first")).collect()
    )
    start_msg_nos = []
    for period_start, first_msg_no in sorted(period_rows, key=lambda row: row["first"]):
        if period_start > state.get(period, period_start - 1):
            state[period] = period_start
            start_msg_nos.append(first_msg_no)
    return start_msg_nos
