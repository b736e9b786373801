"""The stored event log: one clean copy of every landed event, laid out by event day.

Events land in arrival order, with repeats and late ones, so a job that needs a few days
would have to read every landing. The stored log holds each event once, in the folder of
the day it happened. It grows in batches, one per month of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.plans.common import fresh_warehouse, landed
from sendlens.sources.catalog import TABLES
from sendlens.sources.warehouse import Warehouse

EVENT_LOG = TABLES["event_log"]


def landing_months(landings: DataFrame, landed_at: str) -> list[dt.date]:
    """First days of the calendar months in which rows landed, in order: a bounded list."""
    months = landings.select(F.trunc(F.to_date(landed_at), "month").alias("m")).distinct()
    return sorted(r.m for r in months.collect() if r.m is not None)


def landed_in_month(landings: DataFrame, landed_at: str, month: dt.date) -> DataFrame:
    """Rows that landed in a month, by a filter the Parquet scan can push down."""
    after = (month + dt.timedelta(days=32)).replace(day=1)
    start, end = (dt.datetime.combine(d, dt.time()) for d in (month, after))
    return landings.where((F.col(landed_at) >= F.lit(start)) & (F.col(landed_at) < F.lit(end)))


def log_events(wh: Warehouse, events: DataFrame) -> int:
    """Add a batch of landed events to the stored log; events it holds already are left out."""
    return wh.insert_missing(events.withColumn("date", F.to_date("ts")), EVENT_LOG)


def log_landed_months(wh: Warehouse, events: DataFrame, stop_after: int | None = None) -> int:
    """Bring the stored log up to date, month of arrival by month; return the number of months read.

    The last month read before is read again, since more of it may have landed since; events
    that are stored already change nothing. ``stop_after`` ends the run early, as a stop would.
    """
    done = wh.finished("event_log")
    todo = [m for m in landing_months(events, "received_at") if not done or m.isoformat() >= done[-1]]
    for month in todo[:stop_after]:
        log_events(wh, landed_in_month(events, "received_at", month))
        wh.finish("event_log", month.isoformat())
    return len(todo[:stop_after])


def load_event_log(spark: SparkSession, base: str) -> DataFrame:
    """Store the landed events once each by event day; return the stored log."""
    wh = fresh_warehouse(spark, "event_log")
    log_landed_months(wh, landed(spark, base, "marketing_events"))
    return wh.read(EVENT_LOG)


EVENT_LOG_SQL = (
    "SELECT DISTINCT ON (event_id) event_id, ts, received_at, profile_id, metric_id, amount, message, flow, "
    "attributed_message, attributed_flow, props, CAST(ts AS DATE) AS \"date\" FROM marketing_events"
)
