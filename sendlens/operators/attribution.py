"""Tie events to campaigns or flows, and keep those inside their entity's window.

Attribution is already stamped on every event; the metric rules only say which
property to read. Attributed metrics (orders, product views, checkouts) read
``attributed_message`` / ``attributed_flow``; the others read ``message`` /
``flow``. A null property means no entity: there is no fallback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlens.operators.joins import CATALOG_ROW_LIMIT, join_dimension, sized_broadcast
from sendlens.operators.windows import window_of_day

# Entity kind -> (output id column, direct property, attributed property).
ENTITY_PROPERTIES = {
    "campaign": ("campaign_id", "message", "attributed_message"),
    "flow": ("flow_id", "flow", "attributed_flow"),
}


def tracked_metrics(spec: DataFrame) -> DataFrame:
    """``metric_id, attributed, has_count, has_value`` of the tracked metrics.

    The metric rules are a catalog of a few dozen rows; they are broadcast
    after a size check like any other dimension.
    """
    return sized_broadcast(
        spec.where(F.col("tracked")).select(
            "metric_id",
            F.coalesce(F.col("attributed"), F.lit(False)).alias("attributed"),
            F.coalesce(F.array_contains("measures", "count"), F.lit(False)).alias("has_count"),
            F.coalesce(F.array_contains("measures", "value"), F.lit(False)).alias("has_value"),
        ),
        CATALOG_ROW_LIMIT,
    )


def event_scan(events: DataFrame, first_day: dt.date | None = None,
               last_day: dt.date | None = None) -> DataFrame:
    """Events limited to ``[first_day, last_day]`` by a filter the Parquet scan can push down."""
    out = events
    if first_day is not None:
        out = out.where(F.col("ts") >= F.lit(dt.datetime.combine(first_day, dt.time())))
    if last_day is not None:
        out = out.where(F.col("ts") < F.lit(dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())))
    return out


def events_of_days(events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Events of the listed days, by a filter the Parquet scan can push down: one range per run of days."""
    runs: list[list[dt.date]] = []
    for day in sorted(set(days)):
        if runs and day - runs[-1][1] == dt.timedelta(days=1):
            runs[-1][1] = day
        else:
            runs.append([day, day])
    listed = F.lit(False)
    for first, last in runs:
        after = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
        listed |= (F.col("ts") >= F.lit(dt.datetime.combine(first, dt.time()))) & (F.col("ts") < F.lit(after))
    return events.where(listed)


def attributed_events(events: DataFrame, spec: DataFrame, entity: str,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Events of tracked metrics that name an entity, before removing repeats.

    Columns: ``event_id, ts, date, metric_id, <entity id>, amount, has_count,
    has_value`` and any ``extra`` event columns.
    """
    id_col, direct, attributed = ENTITY_PROPERTIES[entity]
    metrics = tracked_metrics(spec)
    joined = events.select(
        "event_id", "ts", "metric_id", "amount", direct, attributed, *extra
    ).join(metrics, "metric_id")
    return (
        joined.withColumn(
            id_col, F.when(F.col("attributed"), F.col(attributed)).otherwise(F.col(direct))
        )
        .where(F.col(id_col).isNotNull())
        .select(
            "event_id", "ts", F.to_date("ts").alias("date"), "metric_id", id_col, "amount",
            "has_count", "has_value", *extra,
        )
    )


def attribute_events(events: DataFrame, spec: DataFrame, entity: str) -> DataFrame:
    """One row per distinct event tied to an entity: ``event_id, ts, metric_id, <id>, amount``.

    Repeated rows of an event are exact copies, so they are removed after the
    cheap filters, on the smaller set.
    """
    id_col = ENTITY_PROPERTIES[entity][0]
    return (
        attributed_events(events, spec, entity)
        .dropDuplicates(["event_id"])
        .select("event_id", "ts", "metric_id", id_col, "amount")
    )


def campaign_events_in_windows(events: DataFrame, spec: DataFrame, windows: DataFrame,
                               extra: tuple[str, ...] = ()) -> DataFrame:
    """Attributed campaign events whose day lies in their campaign's window.

    ``windows`` holds ``campaign_id, window_start, window_end`` (one row per
    campaign). It is joined on ``campaign_id`` with the day condition, so an
    event matches one window at most. Repeats are not removed here.
    """
    ev = attributed_events(events, spec, "campaign", extra)
    return join_dimension(ev, windows, ["campaign_id"]).where(
        F.col("date").between(F.col("window_start"), F.col("window_end"))
    )


def flow_events_in_windows(events: DataFrame, spec: DataFrame, windows: DataFrame, start,
                           extra: tuple[str, ...] = ()) -> DataFrame:
    """Attributed flow events in a window their flow keeps.

    The window holding an event's day is computed from the day itself, so the
    join is an equi-join on ``(flow_id, window_start)``; the end check drops
    days past the range. Repeats are not removed here.
    """
    ev = attributed_events(events, spec, "flow", extra).withColumn(
        "window_start", window_of_day(F.col("date"), start)
    )
    return join_dimension(ev, windows, ["flow_id", "window_start"]).where(
        F.col("date") <= F.col("window_end")
    )


def entity_events_in_windows(events: DataFrame, spec: DataFrame, campaign_windows: DataFrame,
                             flow_windows: DataFrame, start: dt.date) -> DataFrame:
    """Attributed events of campaigns and flows in their windows, from one pass over the events.

    The entity is a struct ``entity`` of ``entity_kind`` and ``entity_id``; an event that names
    a campaign and a flow gives a row for each. ``start`` is the first day of the report range
    the flow windows were cut from. Repeats are not removed here.
    """
    slots = {"campaign": F.lit(start), "flow": window_of_day(F.col("date"), start)}

    def named(kind: str) -> Column:
        _, direct, attributed = ENTITY_PROPERTIES[kind]
        return F.struct(F.struct(F.lit(kind).alias("entity_kind"), F.when(F.col("attributed"), F.col(attributed)).otherwise(
            F.col(direct)).alias("entity_id")).alias("entity"), slots[kind].alias("slot"))

    def keyed(windows: DataFrame, kind: str, slot: Column) -> DataFrame:
        entity = F.struct(F.lit(kind).alias("entity_kind"), F.col(ENTITY_PROPERTIES[kind][0]).alias("entity_id"))
        return windows.select(entity.alias("entity"), slot.alias("slot"), "window_start", "window_end")

    properties = [p for _, *pair in ENTITY_PROPERTIES.values() for p in pair]
    tracked = events.select("event_id", F.to_date("ts").alias("date"), "metric_id", "amount", *properties).join(
        tracked_metrics(spec), "metric_id")
    per_entity = tracked.select("event_id", "date", "metric_id", "amount", "has_count", "has_value",
                                F.inline(F.array(*map(named, ENTITY_PROPERTIES)))).where(F.col("entity.entity_id").isNotNull())
    windows = keyed(campaign_windows, "campaign", F.lit(start)).unionByName(keyed(flow_windows, "flow", F.col("window_start")))
    return join_dimension(per_entity, windows, ["entity", "slot"]).where(
        F.col("date").between(F.col("window_start"), F.col("window_end")))
