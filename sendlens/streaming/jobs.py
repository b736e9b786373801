"""Streaming jobs over the landed tables, run until caught up, and the late-data backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.operators.attribution import events_of_days
from sendlens.operators.facts import daily_facts
from sendlens.operators.merge import union_batches
from sendlens.plans import metrics as m
from sendlens.plans.common import REPORT_END, REPORT_START, fresh_warehouse, landed, latest
from sendlens.plans.campaign_store import CAMPAIGN_SPEC
from sendlens.sources.catalog import TABLES, TableSpec
from sendlens.sources.landed import table_path
from sendlens.sources.warehouse import Warehouse
from sendlens.streaming import landings as ld
from sendlens.streaming import metrics as sm
from sendlens.streaming import waiting

LATENESS_DAYS = 30
CAMPAIGN_FACTS = TABLES["campaign_metrics"]


def run_campaign_stream(spark: SparkSession, base: str, wh: Warehouse, start=REPORT_START,
                        end=REPORT_END, source: str | None = None, table: TableSpec = CAMPAIGN_FACTS) -> None:
    events = sm.event_stream(spark, source or table_path(base, "marketing_events"))
    campaigns = latest(spark, base, "campaign_records", m.SEND_COLUMNS)
    sm.stream_campaign_facts(events, campaigns, landed(spark, base, "metric_spec"), wh,
                             f"{wh.location}/_checkpoints/campaign_facts", start, end, LATENESS_DAYS, table=table)


def stream_campaign_metrics(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Campaign facts kept current from the event stream; the table once caught up."""
    wh = fresh_warehouse(spark, "stream_campaign_metrics")
    run_campaign_stream(spark, base, wh, start, end)
    return wh.read(CAMPAIGN_FACTS)


def run_events_and_records(spark: SparkSession, events: DataFrame, records: DataFrame, base: str, wh: Warehouse,
                           start=REPORT_START, end=REPORT_END) -> None:
    """Run (or resume) the campaign fact stream from streams of events and campaign records until caught up."""
    waiting.stream_matched_facts(events, records, landed(spark, base, "metric_spec"), wh, f"{wh.location}/_checkpoints/matched",
                                 start, end)


def stream_events_and_campaigns(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Campaign facts kept current from two streams; events wait for their campaign's record."""
    wh = fresh_warehouse(spark, "events_and_campaigns")
    run_events_and_records(spark, sm.event_stream(spark, table_path(base, "marketing_events")),
                           sm.landed_stream(spark, table_path(base, "campaign_records"), "campaign_records"), base, wh, start, end)
    return wh.read(CAMPAIGN_FACTS)


def stream_flow_metrics(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Flow facts kept current from the event stream; the table once caught up."""
    wh = fresh_warehouse(spark, "stream_flow_metrics")
    events = sm.event_stream(spark, table_path(base, "marketing_events"))
    flows = latest(spark, base, "flow_records", m.FLOW_STATE_COLUMNS)
    sm.stream_flow_facts(events, flows, landed(spark, base, "metric_spec"), wh,
                         f"{wh.location}/_checkpoints/flow_facts", start, end, LATENESS_DAYS)
    return wh.read(TABLES["flow_metrics"])


def backfill_campaign_days(spark: SparkSession, base: str, wh: Warehouse, start=REPORT_START,
                           end=REPORT_END) -> DataFrame:
    """Restate the campaign days touched by events that landed too late for the stream.

    The days come from the ``late_events`` table the stream keeps; only their events are
    read and aggregated again. In a fact table laid out by day the files of other days stay as
    they are. Returns the campaign days that were restated.
    """
    # One value per calendar day: a bounded list, used to read only those days.
    touched = [r[0] for r in wh.read(TABLES["late_events"]).select(F.to_date("ts")).distinct().collect()]
    ev = m.campaign_window_events(
        events_of_days(landed(spark, base, "marketing_events"), touched), latest(spark, base, "campaign_records", m.SEND_COLUMNS),
        landed(spark, base, "metric_spec"), start, end, extra=("received_at",))
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")
    days = ev.where(late).select("campaign_id", "date").distinct()
    days, path = wh.materialize(days, "restated_days")
    facts = daily_facts(ev.join(days, ["campaign_id", "date"], "left_semi"), "campaign_id")
    wh.merge(facts, CAMPAIGN_FACTS)
    wh.merge(days, TABLES["restated_days"])
    wh.discard(path)
    return wh.read(TABLES["restated_days"])


def backfill_late_events(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The streamed campaign fact table after restating days touched by too-late events."""
    wh = fresh_warehouse(spark, "backfill_late_events")
    run_campaign_stream(spark, base, wh, start, end, table=CAMPAIGN_FACTS.by_day())
    backfill_campaign_days(spark, base, wh, start, end)
    return wh.read(CAMPAIGN_FACTS)


def stream_export_facts(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """Fact tables kept current from landed export files; both kinds in one long frame."""
    wh = fresh_warehouse(spark, "stream_export_facts")
    stream = sm.landed_stream(spark, source or table_path(base, "metric_exports"), "metric_exports")
    ld.run_stream(stream, lambda df: ld.apply_export_batch(wh, df), f"{wh.location}/_checkpoints/exports")
    out = []
    for kind in ("campaign", "flow"):
        t = wh.read(TABLES[f"{kind}_metrics"])
        out.append(t.select(F.lit(kind).alias("entity_kind"), F.col(f"{kind}_id").alias("entity_id"),
                            "date", "metric_id", "measure", "values"))
    return union_batches(*out)


def stream_campaign_landings(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """The campaign table kept current from landed campaign pages."""
    wh = fresh_warehouse(spark, "stream_campaign_landings")
    stream = sm.landed_stream(spark, source or table_path(base, "campaign_records"), "campaign_records")
    ld.run_stream(stream, lambda df: ld.apply_campaign_batch(wh, df), f"{wh.location}/_checkpoints/campaigns")
    return wh.read(CAMPAIGN_SPEC)
