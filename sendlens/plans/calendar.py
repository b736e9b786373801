"""Calendar table, calendar attributes of facts, and the clipped calendar windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlens.functions.calendar import DATE_DIMENSION_COLUMNS, calendar_columns, week_columns
from sendlens.functions.times import as_date
from sendlens.plans import sqlparts as q
from sendlens.plans.common import REPORT_END, REPORT_START, fresh_warehouse, landed
from sendlens.plans.metrics import campaign_facts
from sendlens.sources.catalog import TableSpec
from sendlens.sources.warehouse import Warehouse

DATE_DIMENSION = TableSpec(
    "date_dimension",
    T.StructType([T.StructField(n, t, True) for n, t in DATE_DIMENSION_COLUMNS]),
    ("the_date",),
    limits={"the_day_suffix": 2, "the_day_name": 10, "the_month_name": 10, "mmyyyy": 6,
            "style101": 10, "style103": 10, "style112": 8, "style120": 10},
)
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_YEARS = 30


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, generated across tasks."""
    a, b = as_date(start), as_date(end)
    n = (b - a).days + 1
    return spark.range(0, n, numPartitions=max(1, min(64, n // 4096 + 1))).select(
        F.date_add(F.lit(a), F.col("id").cast("int")).alias("d")
    )


def calendar_span(events: DataFrame, start=CALENDAR_START, years: int = CALENDAR_YEARS) -> tuple[dt.date, dt.date]:
    """``start`` to 30 years later less a day, widened to the event days where they fall outside."""
    a = as_date(start)
    after = dt.date(a.year + years, a.month, 1) + dt.timedelta(days=a.day - 1)  # 29 February may become 1 March
    b = after - dt.timedelta(days=1)
    lo, hi = events.select(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    if lo is not None:
        a, b = min(a, lo), max(b, hi)
    return a, b


def date_dimension(spine: DataFrame, date_col: str = "d", week_rule: str = "january_first") -> DataFrame:
    return spine.select(*calendar_columns(F.col(date_col), week_rule).values())


def build_calendar(wh: Warehouse, events: DataFrame, start=CALENDAR_START) -> None:
    """Write the calendar table once; an existing table is left as it is."""
    if wh.exists(DATE_DIMENSION.name):
        return
    a, b = calendar_span(events, start)
    wh.append(date_dimension(date_spine(wh.spark, a, b)), DATE_DIMENSION)


def build_date_dimension(spark: SparkSession, base: str, start=CALENDAR_START) -> DataFrame:
    """The 34-column calendar from ``start`` for 30 years, stored once and read back."""
    wh = fresh_warehouse(spark, "date_dimension")
    build_calendar(wh, landed(spark, base, "marketing_events"), start)
    return wh.read(DATE_DIMENSION)


def date_dimension_sunday_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Week number and 53-week flag under the rule that counts Sundays."""
    a, b = calendar_span(landed(spark, base, "marketing_events"))
    d = F.col("d")
    w = week_columns(d, "sunday_count")
    return date_spine(spark, a, b).select(
        d.alias("the_date"), w["the_week"].cast("int").alias("the_week"),
        w["has53_weeks"].cast("int").alias("has53_weeks"))


def date_attributes_for_facts(spark: SparkSession, base: str, start=REPORT_START,
                              end=REPORT_END) -> DataFrame:
    """Campaign facts with the 33 calendar columns of their date, computed in place."""
    facts = campaign_facts(spark, base, start, end)
    cols = calendar_columns(F.col("date"))
    cols.pop("the_date")
    return facts.select("campaign_id", "date", "metric_id", "measure", "values", *cols.values())


# ---- calendar windows over the dates present -------------------------------

def present_dates(events: DataFrame) -> DataFrame:
    """Distinct event days: the only dates the clipped calendar sees."""
    return events.select(F.to_date("ts").alias("the_date")).distinct()


def weekday_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Occurrence number of each present date's weekday within its month."""
    d = present_dates(landed(spark, base, "marketing_events"))
    w = Window.partitionBy(F.year("the_date"), F.month("the_date"), F.dayofweek("the_date")).orderBy("the_date")
    return d.select("the_date", F.row_number().over(w).cast("int").alias("ordinal"))


def week_of_month_clipped(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of each present date's week within its month."""
    d = present_dates(landed(spark, base, "marketing_events"))
    week = week_columns(F.col("the_date"))["the_week"]
    w = Window.partitionBy(F.year("the_date"), F.month("the_date")).orderBy("wk")
    return d.withColumn("wk", week).select(
        "the_date", F.dense_rank().over(w).cast("int").alias("week_of_month"))


def period_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Last present date of each month and first and last of each quarter."""
    d = present_dates(landed(spark, base, "marketing_events"))
    month = Window.partitionBy(F.year("the_date"), F.month("the_date"))
    quarter = Window.partitionBy(F.year("the_date"), F.quarter("the_date"))
    return d.select(
        "the_date",
        F.max("the_date").over(month).alias("last_of_month"),
        F.min("the_date").over(quarter).alias("first_of_quarter"),
        F.max("the_date").over(quarter).alias("last_of_quarter"),
    )


# ---- the same results in SQL ---------------------------------------------

_DAYS = "(SELECT DISTINCT CAST(ts AS DATE) AS the_date FROM marketing_events)"

WEEKDAY_ORDINAL_SQL = (
    f"SELECT the_date, CAST(row_number() OVER (PARTITION BY year(the_date), month(the_date), "
    f"dayofweek(the_date) ORDER BY the_date) AS INTEGER) AS ordinal FROM {_DAYS}"
)
WEEK_OF_MONTH_CLIPPED_SQL = (
    f"SELECT the_date, CAST(dense_rank() OVER (PARTITION BY year(the_date), month(the_date) ORDER BY "
    f"(dayofyear(the_date) + dayofweek(date_trunc('year', the_date)) + 1 - 2) // 7 + 1) AS INTEGER) "
    f"AS week_of_month FROM {_DAYS}"
)
PERIOD_BOUNDS_SQL = (
    f"SELECT the_date, max(the_date) OVER (PARTITION BY year(the_date), month(the_date)) AS last_of_month, "
    f"min(the_date) OVER (PARTITION BY year(the_date), quarter(the_date)) AS first_of_quarter, "
    f"max(the_date) OVER (PARTITION BY year(the_date), quarter(the_date)) AS last_of_quarter FROM {_DAYS}"
)
_SPAN = ("(SELECT CAST(unnest(generate_series(least(DATE '2019-01-01', (SELECT min(CAST(ts AS DATE)) FROM "
         "marketing_events)), greatest(DATE '2048-12-31', (SELECT max(CAST(ts AS DATE)) FROM marketing_events)), "
         "INTERVAL 1 DAY)) AS DATE) AS d)")
SUNDAY_WEEKS_SQL = (
    f"SELECT d AS the_date, CAST((dayofyear(d) + 7 - (dayofweek(d) + 1)) // 7 + 1 AS INTEGER) AS the_week, "
    f"CAST(dayofweek(make_date(year(d), 1, 1)) = 0 OR dayofweek(make_date(year(d), 12, 31)) = 0 AS INTEGER) "
    f"AS has53_weeks FROM {_SPAN}"
)
def _calendar_sql(d: str = "d") -> str:
    """The calendar columns of date expression ``d`` other than the_date, in SQL."""
    return (
        f"CAST(day({d}) AS INTEGER) AS the_day, CASE WHEN day({d}) IN (1, 21, 31) THEN 'st' WHEN day({d}) IN (2, 22) "
        f"THEN 'nd' WHEN day({d}) IN (3, 23) THEN 'rd' ELSE 'th' END AS the_day_suffix, dayname({d}) AS the_day_name, "
        f"CAST(dayofweek({d}) + 1 AS INTEGER) AS the_day_of_week, CAST((day({d}) - 1) // 7 + 1 AS TINYINT) AS the_day_of_week_in_month, "
        f"CAST(dayofyear({d}) AS INTEGER) AS the_day_of_year, CAST(dayofweek({d}) IN (0, 6) AS INTEGER) AS is_weekend, "
        f"CAST((dayofyear({d}) + dayofweek(date_trunc('year', {d})) + 1 - 2) // 7 + 1 AS INTEGER) AS the_week, "
        f"CAST(weekofyear({d}) AS INTEGER) AS the_iso_week, CAST({d} - CAST(dayofweek({d}) AS INTEGER) AS DATE) AS the_first_of_week, "
        f"CAST({d} + CAST(6 - dayofweek({d}) AS INTEGER) AS DATE) AS the_last_of_week, "
        f"CAST((day({d}) + dayofweek(date_trunc('month', {d})) + 1 - 2) // 7 + 1 AS TINYINT) AS the_week_of_month, "
        f"CAST(month({d}) AS INTEGER) AS the_month, monthname({d}) AS the_month_name, CAST(date_trunc('month', {d}) AS DATE) AS the_first_of_month, "
        f"last_day({d}) AS the_last_of_month, CAST(last_day({d}) + 1 AS DATE) AS the_first_of_next_month, "
        f"last_day(CAST({d} + INTERVAL 1 MONTH AS DATE)) AS the_last_of_next_month, CAST(quarter({d}) AS INTEGER) AS the_quarter, "
        f"CAST(date_trunc('quarter', {d}) AS DATE) AS the_first_of_quarter, "
        f"last_day(CAST(date_trunc('quarter', {d}) + INTERVAL 2 MONTH AS DATE)) AS the_last_of_quarter, "
        f"CAST(year({d}) AS INTEGER) AS the_year, CAST(isoyear({d}) AS INTEGER) AS the_iso_year, CAST(date_trunc('year', {d}) AS DATE) AS the_first_of_year, "
        f"make_date(year({d}), 12, 31) AS the_last_of_year, dayofyear(make_date(year({d}), 12, 31)) = 366 AS is_leap_year, "
        f"CAST(NOT (dayofyear(make_date(year({d}), 12, 31)) = 366 AND dayofweek(make_date(year({d}), 1, 1)) = 6) AS INTEGER) "
        f"AS has53_weeks, CAST(weekofyear(make_date(year({d}), 12, 31)) = 53 AS INTEGER) AS has53_iso_weeks, "
        f"strftime({d}, '%m%Y') AS mmyyyy, strftime({d}, '%m/%d/%Y') AS style101, strftime({d}, '%d/%m/%Y') AS style103, "
        f"strftime({d}, '%Y%m%d') AS style112, strftime({d}, '%Y-%m-%d') AS style120"
    )


DATE_DIMENSION_SQL = f"SELECT d AS the_date, {_calendar_sql('d')} FROM {_SPAN}"
DATE_ATTRIBUTES_SQL = (
    f"SELECT f.campaign_id, f.\"date\", f.metric_id, f.measure, f.\"values\", {_calendar_sql('f.\"date\"')} "
    f"FROM {q.campaign_facts('2025-01-01', '2025-06-30')} f"
)
