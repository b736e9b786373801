"""Keep daily campaign and flow facts current as events arrive.

The event stream is attributed and windowed like the batch job (the campaign
and flow windows are static, joined to the stream), repeated event rows are
dropped within the watermark, and counts and amount sums are kept as state
per entity, metric and day (a one-day tumbling window on event time). Each
micro-batch emits the running totals of the days it touched; they replace the
stored figures by key upsert, so a restart that re-emits totals never adds
twice.

Lateness: the watermark trails the largest event time seen by ``lateness``.
Because events arrive in landing order, an event that landed within
``lateness`` of happening is never behind the watermark; later ones may be
dropped, and are listed in a ``late_events`` table for a batch backfill.
With two stateful steps (deduplication, then totals) Spark judges late rows
against the previous batch's watermark, which only makes dropping rarer.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from sendlens.operators import attribution as attr
from sendlens.operators import windows as win
from sendlens.operators.facts import long_facts
from sendlens.operators.joins import join_dimension
from sendlens.sources.catalog import LANDED, TABLES, TableSpec
from sendlens.sources.warehouse import Warehouse

LATENESS = "30 days"


def event_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed event files under ``source`` (a folder, a file or a glob) as a stream."""
    return landed_stream(spark, source, "marketing_events", files_per_trigger)


def landed_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files of ``table`` under ``source`` as a stream, with the declared schema.

    ``source`` may also be one file, which is then read as a single landing.
    """
    reader = spark.readStream.schema(LANDED[table])
    if source.endswith(".parquet") and "/" in source:
        # A one-alternative glob names exactly that file; the stream source lists globs as given.
        folder, name = source.rsplit("/", 1)
        source = f"{folder}/{{{name}}}"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def utc_instant(ts_ntz: str) -> Column:
    """The instant of a UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    return F.concat(F.col(ts_ntz).cast("string"), F.lit("Z")).cast("timestamp")


def _stateful_totals(events: DataFrame, id_col: str, lateness: str) -> DataFrame:
    """Running totals per entity, metric and UTC day, with late rows and repeats dropped.

    The one-day window on event time lets the state of days behind the
    watermark be evicted; it maps one to one onto the UTC ``date`` key.
    """
    timed = events.withColumn("event_time", utc_instant("ts")).withWatermark("event_time", lateness)
    once = timed.dropDuplicatesWithinWatermark(["event_id"])
    return (
        once.groupBy(id_col, F.window("event_time", "1 day").alias("day"), "date", "metric_id",
                     "has_count", "has_value")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"))
        .drop("day")
    )


def _sink(warehouse: Warehouse, spec: TableSpec, id_col: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.merge(long_facts(batch, id_col), spec)

    return apply


def _late_sink(warehouse: Warehouse):
    """List each batch's late events; an event listed before is left out, so a repeated batch adds none."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        events, path = warehouse.stage(batch, TABLES["late_events"])  # the source is read once
        warehouse.insert_missing(events, TABLES["late_events"])
        warehouse.discard(path)

    return apply


class RunTotals(StreamingQueryListener):
    """Batches, input rows and rows dropped as late of every query run, added up as reports arrive."""

    def __init__(self):
        self.totals: dict[str, list[int]] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = event.progress
        total = self.totals.setdefault(str(report.runId), [0, 0, 0])
        dropped = sum(int(op.numRowsDroppedByWatermark or 0) for op in report.stateOperators)
        for i, n in enumerate((1, int(report.numInputRows or 0), dropped)):
            total[i] += n

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))


def run_until_caught_up(queries, warehouse: Warehouse, totals: RunTotals) -> None:
    """Wait for the queries; then record each run's batches, input rows and rows dropped as late."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    until = time.monotonic() + 60
    while not {str(q.runId) for q in queries} <= totals.ended:  # reports arrive after the query has ended
        if time.monotonic() > until:
            raise TimeoutError("the progress reports of a finished stream did not arrive")
        time.sleep(0.05)
    rows = [(str(q.runId), q.name or str(q.id), *totals.totals.get(str(q.runId), [0, 0, 0])) for q in queries]
    spec = TABLES["stream_runs"]
    warehouse.merge(warehouse.spark.createDataFrame(rows, spec.schema), spec)


def start_late_listing(events: DataFrame, warehouse: Warehouse, checkpoint: str, lateness_days: int,
                       once: bool = True):
    """List events that landed more than ``lateness_days`` after they happened."""
    late = events.where(
        F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    ).select("event_id", "ts", "received_at", "metric_id")
    w = late.writeStream.foreachBatch(_late_sink(warehouse)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if once else w).start()


def stream_campaign_facts(events: DataFrame, campaigns: DataFrame, spec: DataFrame, warehouse: Warehouse,
                          checkpoint: str, start, end, lateness_days: int = 30, once: bool = True,
                          table: TableSpec = TABLES["campaign_metrics"]) -> None:
    """Run (or resume) the campaign fact stream into ``table``; with ``once`` it stops when caught up."""
    # The static side is computed once, not in every micro-batch.
    windows, path = warehouse.materialize(win.campaign_windows(win.eligible_campaigns(campaigns, start, end)),
                                          "stream_campaign_windows")
    ev = join_dimension(attr.attributed_events(events, spec, "campaign"), windows, ["campaign_id"]).where(
        F.col("date").between(F.col("window_start"), F.col("window_end")))
    running = _stateful_totals(ev, "campaign_id", f"{int(lateness_days)} days")
    totals = RunTotals()
    warehouse.spark.streams.addListener(totals)
    w = (running.writeStream.outputMode("update")
         .foreachBatch(_sink(warehouse, table, "campaign_id"))
         .option("checkpointLocation", f"{checkpoint}/facts"))
    q = (w.trigger(availableNow=True) if once else w).start()
    late = start_late_listing(events, warehouse, f"{checkpoint}/late", lateness_days, once)
    if once:
        run_until_caught_up([q, late], warehouse, totals)
        warehouse.spark.streams.removeListener(totals)
        warehouse.discard(path)


def stream_flow_facts(events: DataFrame, flows: DataFrame, spec: DataFrame, warehouse: Warehouse,
                      checkpoint: str, start, end, lateness_days: int = 30, once: bool = True) -> None:
    """Run (or resume) the flow fact stream over the range's windows."""
    windows, path = warehouse.materialize(win.flow_windows(flows, start, end), "stream_flow_windows")
    timed = attr.attributed_events(events, spec, "flow").withColumn("window_start", win.window_of_day(F.col("date"), start))
    ev = join_dimension(timed, windows, ["flow_id", "window_start"]).where(F.col("date") <= F.col("window_end"))
    running = _stateful_totals(ev, "flow_id", f"{int(lateness_days)} days")
    totals = RunTotals()
    warehouse.spark.streams.addListener(totals)
    w = (running.writeStream.outputMode("update")
         .foreachBatch(_sink(warehouse, TABLES["flow_metrics"], "flow_id"))
         .option("checkpointLocation", f"{checkpoint}/facts"))
    q = (w.trigger(availableNow=True) if once else w).start()
    late = start_late_listing(events, warehouse, f"{checkpoint}/late", lateness_days, once)
    if once:
        run_until_caught_up([q, late], warehouse, totals)
        warehouse.spark.streams.removeListener(totals)
        warehouse.discard(path)
