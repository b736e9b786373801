"""Last-click attribution: hand-worked ties and limits, and agreement with SQL."""

import datetime as dt

from pyspark.sql import functions as F
from support import assert_same_rows

from sendlens.operators.last_click import compare_sources, last_clicks
from sendlens.plans import attribution

NOON = dt.datetime(2025, 3, 10, 12)
SCHEMA = ("event_id long, profile_id long, ts timestamp_ntz, is_order boolean, source struct<kind: string, id: string>, "
          "amount decimal(18,2)")


def clicked(spark, rows):
    found = last_clicks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.event_id for r in found}) == len(found)
    return {r.event_id: r.clicked.id for r in found}


def click(event, ts, name, profile=1):
    return (event, profile, ts, False, ("campaign", name), None)


def order(event, ts, profile=1, amount=None):
    return (event, profile, ts, True, ("none", ""), amount)


def test_the_latest_click_within_five_days_wins(spark):
    second, days = dt.timedelta(seconds=1), dt.timedelta(days=5)
    assert clicked(spark, [
        click(1, NOON - days, "edge"), order(2, NOON), order(3, NOON + second),
        click(4, NOON, "same time", 2), click(5, NOON, "same time, later id", 2), order(3 + 10, NOON, 2), order(3 + 10, NOON, 2),
        click(6, NOON + second, "after", 3), order(14, NOON, 3),
        click(7, NOON - dt.timedelta(hours=30), "older", 4), click(8, NOON - dt.timedelta(hours=2), "newer", 4), order(15, NOON, 4),
        click(9, NOON - dt.timedelta(hours=30), "other person", 5), order(16, NOON, 6),
    ]) == {2: "edge", 3: "", 13: "same time, later id", 14: "", 15: "newer", 16: ""}


def test_a_busy_profile_is_spread_over_tasks(spark):
    hours = spark.range(4000).select(
        F.col("id").alias("event_id"), F.lit(1).cast("long").alias("profile_id"),
        (F.lit(NOON) + F.make_dt_interval(hours=F.col("id").cast("int") % 400)).alias("ts"), (F.col("id") % 2 == 0).alias("is_order"),
        F.struct(F.lit("campaign").alias("kind"), F.lit("c").alias("id")).alias("source"), F.lit(1).cast("decimal(18,2)").alias("amount"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = last_clicks(hours).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 1000


def test_both_sides_add_up_to_the_same_orders(spark, base):
    found = attribution.last_click_attribution(spark, base)
    assert_same_rows(found, base, attribution.LAST_CLICK_SQL)
    assert found.agg(*[F.sum(c) for c in ("stamped_orders", "stamped_revenue")]).first() == \
        found.agg(*[F.sum(c) for c in ("clicked_orders", "clicked_revenue")]).first()


def test_no_orders_give_no_rows(spark):
    assert compare_sources(last_clicks(spark.createDataFrame([click(1, NOON, "c")], SCHEMA))).count() == 0
