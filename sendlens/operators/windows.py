"""Fact windows: which campaigns and flows a report range covers, and for which days.

A campaign is reported when it was sent near the range, and then over a fixed
window around its send date, whatever the range. A flow is reported over the
range cut into 31-day windows, each window judged on its own by the flow's
creation time and draft or archived state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlens.functions.times import as_date, midnight, utc_timestamp

# Campaign rules: sent within [start - 2, end + 7] days; window [send - 2, send + 28].
SEND_LEAD_DAYS = 2
SEND_TAIL_DAYS = 7
WINDOW_LEAD_DAYS = 2
WINDOW_TAIL_DAYS = 28
# Flow windows: starts 31 days apart, each 31 days long at most.
FLOW_WINDOW_STEP = 31
FLOW_WINDOW_SPAN = 30
INACTIVE_STATUSES = ("draft", "archived")


def _lit_date(value) -> Column:
    return F.lit(as_date(value))


def campaign_sends(campaigns: DataFrame) -> DataFrame:
    """``campaign_id, sent_at, send_date`` of campaigns with a readable send time."""
    sent = utc_timestamp("sent_at")
    return (
        campaigns.select(F.col("id").alias("campaign_id"), sent.alias("sent_at"))
        .where(F.col("sent_at").isNotNull())
        .withColumn("send_date", F.to_date("sent_at"))
    )


def eligible_campaigns(campaigns: DataFrame, start, end,
                       lead: int = SEND_LEAD_DAYS, tail: int = SEND_TAIL_DAYS) -> DataFrame:
    """Campaigns whose UTC send date lies in ``[start - lead, end + tail]``; status is ignored."""
    lo = as_date(start) - dt.timedelta(days=lead)
    hi = as_date(end) + dt.timedelta(days=tail)
    return campaign_sends(campaigns).where(F.col("send_date").between(F.lit(lo), F.lit(hi)))


def campaign_windows(sends: DataFrame, lead: int = WINDOW_LEAD_DAYS,
                     tail: int = WINDOW_TAIL_DAYS) -> DataFrame:
    """``campaign_id, window_start, window_end`` around each send date, ends included."""
    return sends.select(
        "campaign_id",
        F.date_sub("send_date", lead).alias("window_start"),
        F.date_add("send_date", tail).alias("window_end"),
    )


def campaign_event_bounds(start, end) -> tuple[dt.date, dt.date]:
    """Widest event days any eligible campaign window can reach, for scan pruning."""
    return (
        as_date(start) - dt.timedelta(days=SEND_LEAD_DAYS + WINDOW_LEAD_DAYS),
        as_date(end) + dt.timedelta(days=SEND_TAIL_DAYS + WINDOW_TAIL_DAYS),
    )


def window_starts(range_start: Column, range_end: Column) -> Column:
    """Array of window starts ``range_start + 31k`` up to ``range_end``."""
    return F.sequence(range_start, range_end, F.expr(f"INTERVAL {FLOW_WINDOW_STEP} DAYS"))


def window_end(window_start: Column, range_end: Column) -> Column:
    return F.least(F.date_add(window_start, FLOW_WINDOW_SPAN), range_end)


def split_ranges(ranges: DataFrame) -> DataFrame:
    """Cut each ``(range_start, range_end)`` into windows without gap or overlap.

    Reversed ranges are swapped first. The windows are generated on each row,
    so no join or driver loop is involved.
    """
    ordered = ranges.select(
        F.least("range_start", "range_end").alias("range_start"),
        F.greatest("range_start", "range_end").alias("range_end"),
    ).where(F.col("range_start").isNotNull() & F.col("range_end").isNotNull())
    return ordered.select(
        "range_start", "range_end",
        F.explode(window_starts(F.col("range_start"), F.col("range_end"))).alias("window_start"),
    ).withColumn("window_end", window_end(F.col("window_start"), F.col("range_end")))


def window_of_day(day: Column, start) -> Column:
    """Start of the report window holding ``day`` for a range beginning at ``start``."""
    s = _lit_date(start)
    k = F.floor(F.datediff(day, s) / F.lit(FLOW_WINDOW_STEP)).cast("int")
    return F.date_add(s, k * F.lit(FLOW_WINDOW_STEP))


def flow_state(flows: DataFrame) -> DataFrame:
    """Flow columns the window rules read, with times parsed as UTC."""
    return flows.select(
        F.col("id").alias("flow_id"),
        "status",
        utc_timestamp("created").alias("created"),
        utc_timestamp("updated").alias("updated"),
    )


def flow_windows(flows: DataFrame, start, end, include_partial: bool = False) -> DataFrame:
    """Pair each flow with the report windows it keeps.

    A flow skips a window when it was created after the window starts (or,
    with ``include_partial``, after the window's last day), or when its
    lower-cased status is draft or archived and it was last updated at or
    before the window start. A null in any compared value never skips.
    """
    a, b = as_date(start), as_date(end)
    if a > b:
        a, b = b, a
    state = flow_state(flows)
    paired = state.select(
        "flow_id", "status", "created", "updated",
        F.explode(window_starts(F.lit(a), F.lit(b))).alias("window_start"),
    ).withColumn("window_end", window_end(F.col("window_start"), F.lit(b)))
    opens = midnight(F.col("window_start"))
    if include_partial:
        too_new = F.col("created") >= midnight(F.date_add("window_end", 1))
    else:
        too_new = F.col("created") > opens
    stale = F.lower("status").isin(*INACTIVE_STATUSES) & (F.col("updated") <= opens)
    keep = ~F.coalesce(too_new, F.lit(False)) & ~F.coalesce(stale, F.lit(False))
    return paired.where(keep).select("flow_id", "window_start", "window_end")
