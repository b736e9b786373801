"""Daily campaign and flow facts from the event log, and the jobs that store them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.functions.times import as_date, report_range
from sendlens.operators import attribution as attr
from sendlens.operators import windows as win
from sendlens.operators.facts import daily_facts
from sendlens.plans import sqlparts as q
from sendlens.plans.common import REPORT_END, REPORT_START, Tables, fresh_warehouse, landed, latest, latest_records, tables_as_of
from sendlens.sources.catalog import TABLES
from sendlens.sources.warehouse import Warehouse

CAMPAIGN_FACT_COLUMNS = ["campaign_id", "date", "metric_id", "measure", "values"]
FLOW_FACT_COLUMNS = ["flow_id", "date", "metric_id", "measure", "values"]
# Record fields the window rules read.
SEND_COLUMNS = ("sent_at",)
FLOW_STATE_COLUMNS = ("status", "created", "updated")


# ---- campaign facts --------------------------------------------------------

def campaign_windows_for_range(campaigns: DataFrame, start, end) -> DataFrame:
    """Windows of the campaigns eligible for ``[start, end]``."""
    return win.campaign_windows(win.eligible_campaigns(campaigns, start, end))


def campaign_window_events(events: DataFrame, campaigns: DataFrame, spec: DataFrame, start, end,
                           extra: tuple[str, ...] = ()) -> DataFrame:
    """Attributed events inside their eligible campaign's window (repeats not yet removed).

    The event scan is bounded by the widest window any eligible campaign can
    have, a filter the Parquet reader applies to row groups.
    """
    lo, hi = win.campaign_event_bounds(start, end)
    scan = attr.event_scan(events, lo, hi)
    return attr.campaign_events_in_windows(scan, spec, campaign_windows_for_range(campaigns, start, end), extra)


def compute_campaign_facts(events: DataFrame, campaigns: DataFrame, spec: DataFrame,
                           start, end) -> DataFrame:
    """Campaign facts ``campaign_id, date, metric_id, measure, values`` for a report range."""
    a, b = sorted((as_date(start), as_date(end)))
    return daily_facts(campaign_window_events(events, campaigns, spec, a, b), "campaign_id")


def campaign_facts(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Campaign facts for a range from the landed tables under ``base``, not stored."""
    return compute_campaign_facts(
        landed(spark, base, "marketing_events"), latest(spark, base, "campaign_records", SEND_COLUMNS),
        landed(spark, base, "metric_spec"), start, end,
    )


def store_campaign_facts(spark: SparkSession, base: str, warehouse: Warehouse,
                         start=REPORT_START, end=REPORT_END) -> int:
    """Upsert one run's campaign facts into the warehouse; nothing is written when empty."""
    return warehouse.merge(campaign_facts(spark, base, start, end), TABLES["campaign_metrics"])


def campaign_metrics(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily count and value facts per campaign for campaigns sent around a report range.

    The facts are upserted into the ``campaign_metrics`` table of a new
    warehouse, and the stored table is returned.
    """
    wh = fresh_warehouse(spark, "campaign_metrics")
    store_campaign_facts(spark, base, wh, start, end)
    return wh.read(TABLES["campaign_metrics"])


def campaign_metrics_trailing(spark: SparkSession, base: str, as_of: str | dt.date = REPORT_END,
                              days: int = 30, start=None, end=None) -> DataFrame:
    """Campaign facts for the trailing ``days`` up to ``as_of``, unless both dates are given."""
    a, b = report_range(as_of=as_of, days=days, start=start, end=end)
    wh = fresh_warehouse(spark, "campaign_metrics_trailing")
    store_campaign_facts(spark, base, wh, a, b)
    return wh.read(TABLES["campaign_metrics"])


def eligible_campaigns(spark: SparkSession, base: str, start=dt.date(2025, 3, 1),
                       end=dt.date(2025, 3, 31)) -> DataFrame:
    """Campaigns sent near ``[start, end]``: ``campaign_id, sent_at, send_date``."""
    return win.eligible_campaigns(latest(spark, base, "campaign_records", SEND_COLUMNS), start, end)


def campaign_windows(spark: SparkSession, base: str) -> DataFrame:
    """The fact window of every sent campaign, independent of any report range."""
    return win.campaign_windows(win.campaign_sends(latest(spark, base, "campaign_records", SEND_COLUMNS)))


def attribute_campaign_events(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct tracked event tied to a campaign, with no time filter."""
    return attr.attribute_events(landed(spark, base, "marketing_events"),
                                 landed(spark, base, "metric_spec"), "campaign")


def campaign_events_in_windows(spark: SparkSession, base: str, start=REPORT_START,
                               end=REPORT_END) -> DataFrame:
    """Distinct attributed events inside their eligible campaign's window."""
    ev = campaign_window_events(
        landed(spark, base, "marketing_events"), latest(spark, base, "campaign_records", SEND_COLUMNS),
        landed(spark, base, "metric_spec"), start, end,
    )
    return ev.dropDuplicates(["event_id"]).select("event_id", "campaign_id", "date", "metric_id", "amount")


def _attributed_distinct(spark: SparkSession, base: str) -> DataFrame:
    ev = attr.attributed_events(landed(spark, base, "marketing_events"),
                                landed(spark, base, "metric_spec"), "campaign")
    return ev.groupBy("campaign_id", "date", "metric_id", "has_value", "event_id").agg(
        F.first("amount", ignorenulls=True).alias("amount")
    )


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events (not people) per campaign, metric and day, over all attributed events."""
    return _attributed_distinct(spark, base).groupBy("campaign_id", "date", "metric_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def daily_values(spark: SparkSession, base: str) -> DataFrame:
    """Exact amount sums per campaign, metric and day for value metrics; all signs kept."""
    return (
        _attributed_distinct(spark, base).where(F.col("has_value"))
        .groupBy("campaign_id", "date", "metric_id")
        .agg(F.sum("amount").cast("double").alias("value"))
    )


def rerun_campaign_metrics(spark: SparkSession, base: str,
                           first=(dt.date(2025, 1, 1), dt.date(2025, 3, 31)),
                           second=(dt.date(2025, 3, 1), dt.date(2025, 6, 30))) -> DataFrame:
    """Fact table after a run for ``first`` then an overlapping run for ``second``.

    The second run restates its keys; keys only the first run produced stay.
    """
    wh = fresh_warehouse(spark, "rerun_campaign_metrics")
    store_campaign_facts(spark, base, wh, *first)
    store_campaign_facts(spark, base, wh, *second)
    return wh.read(TABLES["campaign_metrics"])


def write_clustered_facts(spark: SparkSession, base: str, start=REPORT_START,
                          end=REPORT_END) -> DataFrame:
    """Store campaign facts partitioned by month and ordered by key; return them read back."""
    wh = fresh_warehouse(spark, "clustered_facts")
    wh.replace(campaign_facts(spark, base, start, end), TABLES["campaign_metrics"])
    return wh.read(TABLES["campaign_metrics"])


# ---- flow facts ------------------------------------------------------------

def flow_window_events(events: DataFrame, flows: DataFrame, spec: DataFrame, start, end,
                       include_partial: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attributed flow events in a window their flow keeps (repeats not yet removed)."""
    a, b = sorted((as_date(start), as_date(end)))
    windows = win.flow_windows(flows, a, b, include_partial)
    return attr.flow_events_in_windows(attr.event_scan(events, a, b), spec, windows, a, extra)


def compute_flow_facts(events: DataFrame, flows: DataFrame, spec: DataFrame, start, end,
                       include_partial: bool = False) -> DataFrame:
    """Flow facts ``flow_id, date, metric_id, measure, values`` over the range's windows."""
    return daily_facts(flow_window_events(events, flows, spec, start, end, include_partial), "flow_id")


def flow_facts(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return compute_flow_facts(
        landed(spark, base, "marketing_events"), latest(spark, base, "flow_records", FLOW_STATE_COLUMNS),
        landed(spark, base, "metric_spec"), start, end,
    )


def store_flow_facts(spark: SparkSession, base: str, warehouse: Warehouse,
                     start=REPORT_START, end=REPORT_END) -> int:
    return warehouse.merge(flow_facts(spark, base, start, end), TABLES["flow_metrics"])


def flow_metrics(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily count and value facts per flow over the range's windows, stored and read back."""
    wh = fresh_warehouse(spark, "flow_metrics")
    store_flow_facts(spark, base, wh, start, end)
    return wh.read(TABLES["flow_metrics"])


def rerun_flow_metrics(spark: SparkSession, base: str,
                       first=(dt.date(2025, 1, 1), dt.date(2025, 3, 31)),
                       second=(dt.date(2025, 3, 1), dt.date(2025, 6, 30))) -> DataFrame:
    """Flow fact table after two overlapping runs, each cutting windows from its own range."""
    wh = fresh_warehouse(spark, "rerun_flow_metrics")
    store_flow_facts(spark, base, wh, *first)
    store_flow_facts(spark, base, wh, *second)
    return wh.read(TABLES["flow_metrics"])


def entity_windows(tables: Tables, start, end) -> tuple[DataFrame, DataFrame]:
    """Windows of the campaigns and of the flows that count for a range, by the latest records."""
    a, b = sorted((as_date(start), as_date(end)))
    return (campaign_windows_for_range(latest_records(tables("campaign_records"), SEND_COLUMNS), a, b),
            win.flow_windows(latest_records(tables("flow_records"), FLOW_STATE_COLUMNS), a, b))


def entity_facts(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Campaign and flow facts of a range from the landed tables under ``base``, not stored."""
    return compute_entity_facts(tables_as_of(spark, base), start, end)


def compute_entity_facts(tables: Tables, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Campaign and flow facts of a range from one scan of the events, not stored.

    Columns: ``entity_kind, entity_id, date, metric_id, measure, values``.
    """
    a, b = sorted((as_date(start), as_date(end)))
    events = attr.entity_events_in_windows(
        attr.event_scan(tables("marketing_events"), *win.campaign_event_bounds(a, b)), tables("metric_spec"),
        *entity_windows(tables, a, b), a)
    return facts_of_entities(events)


def facts_of_entities(events: DataFrame) -> DataFrame:
    return daily_facts(events, "entity").select("entity.*", "date", "metric_id", "measure", "values")


def split_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Windows of every distinct requested range in the landed metric exports."""
    ex = landed(spark, base, "metric_exports")
    pairs = ex.select(
        F.try_to_date(F.col("start_date"), "yyyy-MM-dd").alias("a"),
        F.try_to_date(F.col("end_date"), "yyyy-MM-dd").alias("b"),
    )
    return win.split_ranges(pairs.select(F.col("a").alias("range_start"), F.col("b").alias("range_end"))
                            ).dropDuplicates(["range_start", "range_end", "window_start"])


def flow_windows(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Each flow paired with the report windows it is eligible for."""
    return win.flow_windows(latest(spark, base, "flow_records", FLOW_STATE_COLUMNS), start, end)


def flow_windows_include_partial(spark: SparkSession, base: str, start=REPORT_START,
                                 end=REPORT_END) -> DataFrame:
    """Flow windows where a flow created during a window still counts for it."""
    return win.flow_windows(latest(spark, base, "flow_records", FLOW_STATE_COLUMNS), start, end,
                            include_partial=True)


def attribute_flow_events(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct tracked event tied to a flow, with no time filter."""
    return attr.attribute_events(landed(spark, base, "marketing_events"),
                                 landed(spark, base, "metric_spec"), "flow")


def flow_events_in_windows(spark: SparkSession, base: str, start=REPORT_START,
                           end=REPORT_END) -> DataFrame:
    """Distinct attributed events in a window their flow keeps."""
    ev = flow_window_events(
        landed(spark, base, "marketing_events"), latest(spark, base, "flow_records", FLOW_STATE_COLUMNS),
        landed(spark, base, "metric_spec"), start, end,
    )
    return ev.dropDuplicates(["event_id"]).select(
        "event_id", "flow_id", "window_start", "date", "metric_id", "amount"
    )


# ---- the same results in SQL ---------------------------------------------

CAMPAIGN_FACTS_SQL = f"SELECT * FROM {q.campaign_facts('2025-01-01', '2025-06-30')}"
FLOW_FACTS_SQL = f"SELECT * FROM {q.flow_facts('2025-01-01', '2025-06-30')}"
TRAILING_CAMPAIGN_FACTS_SQL = f"SELECT * FROM {q.campaign_facts('2025-05-31', '2025-06-30')}"

_SEND = q.utc("sent_at")
ELIGIBLE_CAMPAIGNS_SQL = (
    f"SELECT id AS campaign_id, {_SEND} AS sent_at, CAST({_SEND} AS DATE) AS send_date "
    f"FROM {q.latest('campaign_records')} WHERE CAST({_SEND} AS DATE) BETWEEN DATE '2025-02-27' AND DATE '2025-04-07'"
)
CAMPAIGN_WINDOWS_SQL = (
    f"SELECT id AS campaign_id, CAST({_SEND} AS DATE) - 2 AS window_start, CAST({_SEND} AS DATE) + 28 AS window_end "
    f"FROM {q.latest('campaign_records')} WHERE {_SEND} IS NOT NULL"
)
SPLIT_RANGES_SQL = (
    "WITH p AS (SELECT DISTINCT least(a, b) AS range_start, greatest(a, b) AS range_end FROM "
    "(SELECT TRY_CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS a, "
    "TRY_CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS b FROM metric_exports) WHERE a IS NOT NULL AND b IS NOT NULL) "
    "SELECT range_start, range_end, window_start, least(window_start + 30, range_end) AS window_end FROM "
    "(SELECT range_start, range_end, CAST(unnest(generate_series(range_start, range_end, INTERVAL 31 DAY)) AS DATE) "
    "AS window_start FROM p)"
)
FLOW_WINDOWS_SQL = f"SELECT * FROM {q.flow_windows('2025-01-01', '2025-06-30')}"
FLOW_WINDOWS_INCLUDE_PARTIAL_SQL = f"SELECT * FROM {q.flow_windows('2025-01-01', '2025-06-30', True)}"
ATTRIBUTED_CAMPAIGN_EVENTS_SQL = f"SELECT event_id, ts, metric_id, campaign_id, amount FROM {q.attributed('campaign')}"
ATTRIBUTED_FLOW_EVENTS_SQL = f"SELECT event_id, ts, metric_id, flow_id, amount FROM {q.attributed('flow')}"
CAMPAIGN_WINDOW_EVENTS_SQL = (
    "SELECT event_id, campaign_id, d AS \"date\", metric_id, amount FROM "
    f"{q.campaign_window_events('2025-01-01', '2025-06-30')}"
)
FLOW_WINDOW_EVENTS_SQL = (
    "SELECT event_id, flow_id, window_start, d AS \"date\", metric_id, amount FROM "
    f"{q.flow_window_events('2025-01-01', '2025-06-30')}"
)
DAILY_COUNTS_SQL = (
    f"SELECT campaign_id, d AS \"date\", metric_id, count(*) AS events FROM {q.attributed('campaign')} GROUP BY ALL"
)
DAILY_VALUES_SQL = (
    f"SELECT campaign_id, d AS \"date\", metric_id, CAST(sum(amount) AS DOUBLE) AS \"value\" "
    f"FROM {q.attributed('campaign')} WHERE has_value GROUP BY ALL"
)
RERUN_CAMPAIGN_FACTS_SQL = (
    f"WITH a AS {q.campaign_facts('2025-01-01', '2025-03-31')}, b AS {q.campaign_facts('2025-03-01', '2025-06-30')} "
    "SELECT * FROM b UNION ALL SELECT * FROM a WHERE (campaign_id, \"date\", metric_id, measure) NOT IN "
    "(SELECT (campaign_id, \"date\", metric_id, measure) FROM b)"
)
RERUN_FLOW_FACTS_SQL = (
    f"WITH a AS {q.flow_facts('2025-01-01', '2025-03-31')}, b AS {q.flow_facts('2025-03-01', '2025-06-30')} "
    "SELECT * FROM b UNION ALL SELECT * FROM a WHERE (flow_id, \"date\", metric_id, measure) NOT IN "
    "(SELECT (flow_id, \"date\", metric_id, measure) FROM b)"
)
