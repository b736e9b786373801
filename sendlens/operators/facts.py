"""Daily count and value facts from attributed events, in long form.

The aggregation runs in two steps. The first groups on the fact key plus
``event_id``: it removes repeated event rows, and because ``event_id`` is in
the shuffle key a hot campaign's events spread over all tasks. The second
groups on the fact key alone and receives only partial aggregates. Money is
summed as DECIMAL and cast to DOUBLE last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive(values: Column) -> Column:
    """True for figures above zero; NaN and null are not."""
    return F.coalesce((values > 0) & ~F.isnan(values), F.lit(False))


def per_event(events: DataFrame, id_col: str) -> DataFrame:
    """One row per distinct event at the fact grain."""
    return events.groupBy(id_col, "date", "metric_id", "has_count", "has_value", "event_id").agg(
        F.first("amount", ignorenulls=True).alias("amount")
    )


def daily_totals(events: DataFrame, id_col: str) -> DataFrame:
    """``<id>, date, metric_id, has_count, has_value, events, amount`` per entity, day and metric."""
    return per_event(events, id_col).groupBy(
        id_col, "date", "metric_id", "has_count", "has_value"
    ).agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"))


def long_facts(totals: DataFrame, id_col: str) -> DataFrame:
    """Unpivot totals into ``<id>, date, metric_id, measure, values``, keeping positive figures.

    ``count`` rows exist for metrics measured by count, ``value`` rows for
    metrics measured by value; zero, negative and null figures are dropped.
    """
    measures = F.array(
        F.when(F.col("has_count"), F.struct(F.lit("count").alias("measure"),
                                              F.col("events").cast("double").alias("values"))),
        F.when(F.col("has_value"), F.struct(F.lit("value").alias("measure"),
                                              F.col("amount").cast("double").alias("values"))),
    )
    return (
        totals.select(id_col, "date", "metric_id", F.explode(measures).alias("m"))
        .where(F.col("m").isNotNull())
        .select(id_col, "date", "metric_id", "m.measure", "m.values")
        .where(positive(F.col("values")))
    )


def daily_facts(events: DataFrame, id_col: str) -> DataFrame:
    """Facts of windowed, attributed events: aggregate once, unpivot, keep positives."""
    return long_facts(daily_totals(events, id_col), id_col)
