"""Audit the stored warehouse for ids that point at nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendlens.operators.references import REFERENCES, dangling_references
from sendlens.plans import loads
from sendlens.plans import sqlparts as q
from sendlens.plans.common import REPORT_END, REPORT_START, fresh_warehouse, landed
from sendlens.plans.refresh import refresh
from sendlens.sources.catalog import TABLES
from sendlens.sources.warehouse import Warehouse


def stored_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored tables that refer to others or are referred to."""
    names = {ref.split(".")[0] for ref in REFERENCES} | set(REFERENCES.values())
    return {name: wh.read(TABLES[name]) for name in sorted(names)}


def audit_warehouse_references(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Stored ids without a row in the table they refer to, after a sync of the range."""
    wh = fresh_warehouse(spark, "references")
    refresh(spark, base, wh, start, end)
    loads.load_metric_records(wh, landed(spark, base, "metric_records"))
    return dangling_references(stored_tables(wh) | {"templates": landed(spark, base, "stored_templates")})


# ---- the same result in SQL ------------------------------------------------

_STORED = {
    "campaigns": f"({loads.LOADED_CAMPAIGNS_SQL})",
    "flows": f"({loads.LOADED_FLOWS_SQL})",
    "metrics": f"({loads.METRIC_CATALOG_SQL})",
    "templates": "stored_templates",
    "campaign_metrics": q.campaign_facts("2025-01-01", "2025-06-30"),
    "flow_metrics": q.flow_facts("2025-01-01", "2025-06-30"),
    "campaign_includes": f"(SELECT DISTINCT campaign_id, id FROM ({loads.CAMPAIGN_INCLUDES_SQL}) WHERE id IS NOT NULL)",
    "campaign_excludes": f"(SELECT DISTINCT campaign_id, id FROM ({loads.CAMPAIGN_EXCLUDES_SQL}) WHERE id IS NOT NULL)",
}
DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{ref}' AS reference, {ref.split('.')[1]} AS missing_id, count(*) AS \"rows\" FROM {_STORED[ref.split('.')[0]]} "
    f"WHERE {ref.split('.')[1]} NOT IN (SELECT id FROM {_STORED[target]}) GROUP BY ALL"
    for ref, target in REFERENCES.items())
