"""The seven dashboard KPIs, pivoted from long facts by metric name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlens.operators.joins import CATALOG_ROW_LIMIT, sized_broadcast

# KPI name, metric name in the metric rules, measure, and output type.
KPIS = [
    ("value", "Placed Order", "value", "double"),
    ("count", "Placed Order", "count", "int"),
    ("recipients", "Received Email", "count", "int"),
    ("clicks", "Clicked Email", "count", "int"),
    ("opens", "Opened Email", "count", "int"),
    ("unsubscribed", "Unsubscribed", "count", "int"),
    ("spam", "Marked Email as Spam", "count", "int"),
]
KPI_NAMES = [k[0] for k in KPIS]
# Money figures are summed as decimals, so totals do not depend on the order of addition.
MONEY = "decimal(38,6)"


def named_facts(facts: DataFrame, spec: DataFrame) -> DataFrame:
    """Facts with their metric name (the metric rules are a small fixed catalog)."""
    names = sized_broadcast(spec.select("metric_id", F.col("name").alias("metric_name")), CATALOG_ROW_LIMIT)
    return facts.join(names, "metric_id", "left")


def kpi_sums(kpis=KPIS) -> list[Column]:
    """Aggregate expressions summing each KPI, zero when no fact matches."""
    out = []
    for name, metric, measure, typ in kpis:
        hit = (F.col("metric_name") == metric) & (F.col("measure") == measure)
        figure = F.col("values").cast(MONEY) if typ == "double" else F.col("values")
        out.append(F.coalesce(F.sum(F.when(hit, figure)), F.lit(0)).cast(typ).alias(name))
    return out


def money_sum(col: str) -> Column:
    """Order-independent sum of money figures: exact decimal addition, double result."""
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def kpi_wide(facts: DataFrame, spec: DataFrame, by: list[str]) -> DataFrame:
    """One row per ``by`` group having any fact, with the seven KPIs."""
    return named_facts(facts, spec).groupBy(*by).agg(*kpi_sums())


def zero_filled(df: DataFrame, kpis=KPIS) -> list[Column]:
    """KPI columns of a left-joined frame with missing totals as zero."""
    return [F.coalesce(F.col(n), F.lit(0)).cast(t).alias(n) for n, _, _, t in kpis]
