"""Campaign facts from two streams: events, and the campaign records that say which events count.

An event can land before the record of its campaign. Both sides of the join are therefore
streams: an event waits in the join's state until a record of its campaign with a fitting send
date arrives, for ``WAIT_DAYS`` at most. Records are few and small; they stay in the state, so
that events may come any time later. Matched events are stored once each by event day, and the
days a batch touches are counted anew from them. A batch that is repeated after a stop finds its
events stored and gives the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.operators import attribution as attr
from sendlens.operators import windows as win
from sendlens.operators.facts import daily_facts
from sendlens.sources.catalog import TABLES
from sendlens.sources.warehouse import Warehouse
from sendlens.streaming.metrics import RunTotals, run_until_caught_up, utc_instant

WAIT_DAYS = 30
SPREAD = 16  # tasks over which the events of one campaign are dealt
MATCHED = TABLES["matched_events"]


def record_windows(records: DataFrame, start, end) -> DataFrame:
    """Fact windows of campaign records that count for a range, with the time each record landed."""
    # The window rules carry an id through as it is, so the landing time travels inside it.
    named = records.select(F.struct("id", utc_instant("landed_at").alias("landed")).alias("id"), "sent_at")
    windows = win.campaign_windows(win.eligible_campaigns(named, start, end))
    return windows.select(F.col("campaign_id.id").alias("record_id"), F.col("campaign_id.landed").alias("landed"), "window_start", "window_end")


def matched_events(events: DataFrame, records: DataFrame, spec: DataFrame, start, end, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Stream of attributed events with a record of their campaign whose window holds their day.

    An event gives a row for every such record. Neither stream needs to be ahead: rows are late
    only when both have moved on.
    """
    spread = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    known = record_windows(records, start, end).withWatermark("landed", f"{wait_days} days").withColumn("copy", F.explode(spread))
    tied = attr.attributed_events(events, spec, "campaign", ("received_at",)).withColumn("received", utc_instant("received_at")) \
        .withWatermark("received", f"{wait_days} days").withColumn("dealt", F.pmod(F.xxhash64("event_id"), F.lit(SPREAD)).cast("int"))
    fits = ((F.col("campaign_id") == F.col("record_id")) & (F.col("dealt") == F.col("copy"))
            & F.col("date").between(F.col("window_start"), F.col("window_end"))
            & (F.col("landed") <= F.col("received") + F.expr(f"INTERVAL {int(wait_days)} DAYS")))
    return tied.join(known, fits).select(*MATCHED.columns)


def store_matches(wh: Warehouse, batch: DataFrame) -> None:
    """Store newly matched events and restate the facts of their days from all events stored for them."""
    events, path = wh.materialize(batch, "matched_batch")  # the streams are read once
    days = [r[0].isoformat() for r in events.select("date").distinct().collect()]
    if days:
        wh.insert_missing(events, MATCHED)
        wh.merge(daily_facts(wh.read(MATCHED, days), "campaign_id"), TABLES["campaign_metrics"].by_day())
    wh.discard(path)


def stream_matched_facts(events: DataFrame, records: DataFrame, spec: DataFrame, wh: Warehouse, checkpoint: str, start, end,
                         wait_days: int = WAIT_DAYS) -> None:
    """Run (or resume) the stream until it has caught up; the table ``stream_runs`` tells how many rows came too late."""
    totals = RunTotals()
    wh.spark.streams.addListener(totals)
    query = matched_events(events, records, spec, start, end, wait_days).writeStream.foreachBatch(
        lambda batch, _: store_matches(wh, batch)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_caught_up([query], wh, totals)
    wh.spark.streams.removeListener(totals)
