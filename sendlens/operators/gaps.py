"""Fill the holes that failed metric exports leave, from the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlens.operators.attribution import ENTITY_PROPERTIES, tracked_metrics
from sendlens.operators.facts import daily_facts
from sendlens.operators.joins import join_dimension

REQUEST = ["entity_kind", "entity_id", "metric_id", "measure", "start_date", "end_date"]


def failed_requests(exports: DataFrame) -> DataFrame:
    """Requests of which no export has exactly one segment with a point, with the number of tries."""
    usable = F.coalesce((F.size("results") == 1) & (F.size(F.get("results", F.lit(0))["data"]) > 0), F.lit(False))
    return exports.groupBy(*REQUEST).agg(F.max(usable).alias("usable"), F.count(F.lit(1)).alias("exports")) \
        .where(~F.col("usable")).drop("usable")


def missing_days(requests: DataFrame) -> DataFrame:
    """Days of the requests, once each: ``entity, metric_id, date`` with the measures asked for. Ranges that end before they start have none."""
    first, last = (F.try_to_date(F.substring(c, 1, 10)) for c in ("start_date", "end_date"))
    days = F.when(first <= last, F.sequence(first, last))
    return requests.select(F.struct("entity_kind", "entity_id").alias("entity"), "metric_id", "measure", F.explode(days).alias("date")) \
        .groupBy("entity", "metric_id", "date").agg(F.collect_set("measure").alias("wanted"))


def facts_of_days(events: DataFrame, spec: DataFrame, days: DataFrame) -> DataFrame:
    """Facts of the listed days from the events tied to their entities: ``entity_kind, entity_id, date, metric_id, measure, values``.

    The events are read once for campaigns and flows. A day is listed once, so each event matches one row of it at most.
    """
    def tied(kind: str) -> Column:
        _, direct, attributed = ENTITY_PROPERTIES[kind]
        return F.struct(F.lit(kind).alias("entity_kind"), F.when(F.col("attributed"), F.col(attributed)).otherwise(F.col(direct)).alias("entity_id"))

    properties = [p for _, *pair in ENTITY_PROPERTIES.values() for p in pair]
    per_entity = events.select("event_id", F.to_date("ts").alias("date"), "metric_id", "amount", *properties) \
        .join(tracked_metrics(spec), "metric_id") \
        .select("event_id", "date", "metric_id", "amount", "has_count", "has_value", F.explode(F.array(*map(tied, ENTITY_PROPERTIES))).alias("entity")) \
        .where(F.col("entity.entity_id").isNotNull())
    asked = join_dimension(per_entity, days, ["entity", "metric_id", "date"]).withColumns({
        f"has_{measure}": F.col(f"has_{measure}") & F.array_contains("wanted", measure) for measure in ("count", "value")})
    return daily_facts(asked, "entity").select("entity.entity_kind", "entity.entity_id", "date", "metric_id", "measure", "values")
