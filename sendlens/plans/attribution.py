"""Compare the attribution stamped on orders with one computed from clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.operators.joins import sized_broadcast
from sendlens.operators.last_click import CLICK_DAYS, compare_sources, last_clicks, source_of
from sendlens.plans.common import landed

ORDER_METRIC = "Placed Order"
CLICK_METRIC = "Clicked Email"


def orders_and_clicks(events: DataFrame, spec: DataFrame) -> DataFrame:
    """Orders with their stamped source, and clicks that name a flow or a message."""
    kinds = spec.where(F.col("name").isin(ORDER_METRIC, CLICK_METRIC)).select(
        "metric_id", (F.col("name") == ORDER_METRIC).alias("is_order"))
    found = events.join(sized_broadcast(kinds), "metric_id")
    source = F.when(F.col("is_order"), source_of("attributed_flow", "attributed_message")).otherwise(source_of("flow", "message"))
    return found.select("event_id", "profile_id", "ts", "is_order", source.alias("source"),
                        F.when(F.col("is_order"), F.col("amount")).alias("amount")) \
        .where(F.col("is_order") | (F.col("source.kind") != "none"))


def last_click_attribution(spark: SparkSession, base: str, days: int = CLICK_DAYS) -> DataFrame:
    """Orders and revenue per campaign and flow, as stamped on the orders and by the last click before them."""
    events = orders_and_clicks(landed(spark, base, "marketing_events"), landed(spark, base, "metric_spec"))
    return compare_sources(last_clicks(events, days))


_EVENTS_SQL = (
    "(SELECT e.*, s.name AS metric FROM (SELECT DISTINCT ON (event_id) * FROM marketing_events) e "
    "JOIN metric_spec s USING (metric_id))"
)
LAST_CLICK_SQL = (
    f"WITH e AS {_EVENTS_SQL}, o AS (SELECT * FROM e WHERE metric = '{ORDER_METRIC}'), "
    f"c AS (SELECT * FROM e WHERE metric = '{CLICK_METRIC}' AND coalesce(flow, message) IS NOT NULL), "
    "l AS (SELECT o.event_id, arg_max({'k': CASE WHEN c.flow IS NULL THEN 'campaign' ELSE 'flow' END, "
    "'i': coalesce(c.flow, c.message)}, (c.ts, c.event_id)) AS s FROM o JOIN c ON o.profile_id = c.profile_id "
    "AND c.ts BETWEEN o.ts - INTERVAL 5 DAY AND o.ts GROUP BY o.event_id), "
    "sides AS (SELECT CASE WHEN attributed_flow IS NOT NULL THEN 'flow' WHEN attributed_message IS NOT NULL THEN 'campaign' "
    "ELSE 'none' END AS k, coalesce(attributed_flow, attributed_message, '') AS i, 1 AS st, 0 AS cl, amount FROM o UNION ALL "
    "SELECT coalesce(l.s.k, 'none'), coalesce(l.s.i, ''), 0, 1, amount FROM o LEFT JOIN l USING (event_id)) "
    "SELECT k AS entity_kind, i AS entity_id, CAST(sum(st) AS BIGINT) AS stamped_orders, "
    "CAST(coalesce(sum(amount) FILTER (st = 1), 0) AS DECIMAL(28,2)) AS stamped_revenue, CAST(sum(cl) AS BIGINT) AS clicked_orders, "
    "CAST(coalesce(sum(amount) FILTER (cl = 1), 0) AS DECIMAL(28,2)) AS clicked_revenue FROM sides GROUP BY ALL"
)
