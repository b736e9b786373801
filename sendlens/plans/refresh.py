"""The whole warehouse sync for one report range.

Order: replace flows, upsert flow facts, upsert campaigns with their audience
tables, upsert campaign facts. Every write checks keys, required columns and
text lengths first and publishes as one change; a second run over the same
input leaves every table as it was. The facts of both kinds come from one scan of
the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.operators.merge import union_batches
from sendlens.plans import loads
from sendlens.plans import metrics as m
from sendlens.plans.common import REPORT_END, REPORT_START, Tables, fresh_warehouse, tables_as_of
from sendlens.sources.catalog import TABLES
from sendlens.sources.warehouse import Warehouse


def store_facts(wh: Warehouse, facts: DataFrame, kind: str) -> int:
    """Upsert the facts of one entity kind (campaign or flow)."""
    rows = facts.where(F.col("entity_kind") == kind).withColumnRenamed("entity_id", f"{kind}_id")
    return wh.merge(rows, TABLES[f"{kind}_metrics"])


def refresh(spark: SparkSession, base: str, wh: Warehouse, start=REPORT_START, end=REPORT_END) -> None:
    """Run the sync into ``wh`` from the landed tables under ``base``."""
    refresh_from(tables_as_of(spark, base), wh, start, end)


def refresh_from(tables: Tables, wh: Warehouse, start=REPORT_START, end=REPORT_END) -> None:
    """Run the sync into ``wh`` from landed tables; while no flow has landed, the flows table stays as it is."""
    facts, path = wh.materialize(m.compute_entity_facts(tables, start, end), "entity_facts")
    if not tables("flow_records").isEmpty():
        loads.load_flow_records(wh, tables("flow_records"))
    store_facts(wh, facts, "flow")
    loads.load_campaign_records(wh, tables("campaign_records"))
    store_facts(wh, facts, "campaign")
    wh.discard(path)


def stored_facts(wh: Warehouse) -> DataFrame:
    """All stored facts in one long form with ``entity_kind`` and ``entity_id``."""
    out = []
    for kind in ("flow", "campaign"):
        t = wh.read(TABLES[f"{kind}_metrics"])
        out.append(t.select(F.lit(kind).alias("entity_kind"), F.col(f"{kind}_id").alias("entity_id"),
                            "date", "metric_id", "measure", "values"))
    return union_batches(*out)


def refresh_warehouse(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Sync an empty warehouse for the range; return all stored facts."""
    wh = fresh_warehouse(spark, "refresh_warehouse")
    refresh(spark, base, wh, start, end)
    return stored_facts(wh)


REFRESHED_FACTS_SQL = (
    "SELECT 'flow' AS entity_kind, flow_id AS entity_id, \"date\", metric_id, measure, \"values\" FROM "
    f"{m.q.flow_facts('2025-01-01', '2025-06-30')} UNION ALL "
    "SELECT 'campaign', campaign_id, \"date\", metric_id, measure, \"values\" FROM "
    f"{m.q.campaign_facts('2025-01-01', '2025-06-30')}"
)
