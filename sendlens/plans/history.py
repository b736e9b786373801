"""The stored history of campaign and flow names and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.operators.history import continued, versions
from sendlens.plans.common import fresh_warehouse, landed
from sendlens.plans.event_log import landed_in_month, landing_months
from sendlens.sources.catalog import TABLES
from sendlens.sources.warehouse import Warehouse

HISTORY = TABLES["record_history"]


def record_landings(campaigns: DataFrame, flows: DataFrame) -> DataFrame:
    """Landed campaign and flow records as ``entity_kind, entity_id, landed_at, name, status``."""
    def of(records: DataFrame, kind: str) -> DataFrame:
        return records.select(F.lit(kind).alias("entity_kind"), F.col("id").alias("entity_id"), "landed_at", "name", "status")
    return of(campaigns, "campaign").unionByName(of(flows, "flow"))


def add_landings(wh: Warehouse, landings: DataFrame) -> int:
    """Close the versions that later landings end, and add the new ones."""
    if not wh.exists(HISTORY.name):
        return wh.merge(versions(landings), HISTORY)
    return wh.merge(continued(wh.read(HISTORY).where("valid_to is null"), landings), HISTORY)


def store_record_history(spark: SparkSession, base: str) -> DataFrame:
    """Names and states of campaigns and flows with the time each version held, built month of landing by month."""
    wh = fresh_warehouse(spark, "record_history")
    landings = record_landings(landed(spark, base, "campaign_records"), landed(spark, base, "flow_records"))
    for month in landing_months(landings, "landed_at"):
        add_landings(wh, landed_in_month(landings, "landed_at", month))
    return wh.read(HISTORY)


RECORD_HISTORY_SQL = (
    "WITH r AS (SELECT DISTINCT 'campaign' AS entity_kind, id AS entity_id, landed_at, name, status FROM campaign_records "
    "UNION ALL SELECT DISTINCT 'flow', id, landed_at, name, status FROM flow_records), "
    "c AS (SELECT * FROM r WINDOW w AS (PARTITION BY entity_kind, entity_id ORDER BY landed_at) QUALIFY row_number() OVER w = 1 "
    "OR name IS DISTINCT FROM lag(name) OVER w OR status IS DISTINCT FROM lag(status) OVER w) "
    "SELECT entity_kind, entity_id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY entity_kind, entity_id "
    "ORDER BY landed_at) AS valid_to, name, status FROM c"
)
