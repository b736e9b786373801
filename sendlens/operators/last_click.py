"""Last-click attribution: an as-of join of orders with the clicks before them.

Orders and clicks of one person meet by person and hour, so the events of a very busy
profile spread over many tasks. Within an hour, a running maximum over time finds the
latest click before each order. Hours are then summed up to one row each, and a second
running maximum over these rows finds the latest click of an earlier hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLICK_DAYS = 5


def source_of(flow: str, message: str) -> Column:
    """``kind, id`` of what an event belongs to: its flow, else its campaign, else neither."""
    return F.struct(
        F.when(F.col(flow).isNotNull(), "flow").when(F.col(message).isNotNull(), "campaign").otherwise("none").alias("kind"),
        F.coalesce(flow, message, F.lit("")).alias("id"))


def last_clicks(events: DataFrame, days: int = CLICK_DAYS) -> DataFrame:
    """Each order with the source of the latest click up to ``days`` days before it.

    ``events`` holds ``event_id, profile_id, ts, is_order, source`` (kind and id) and
    ``amount``, repeats allowed. A click at the time of the order counts, and so does one
    exactly ``days`` days earlier; of clicks at the same time the largest event_id wins.
    Clicks without a source must be left out. Returns ``event_id, amount, stamped, clicked``,
    one row per order.
    """
    hour = F.date_trunc("hour", "ts")
    click = F.when(~F.col("is_order"), F.struct("ts", "event_id", "source"))
    # One shuffle by person and hour serves the removal of repeats, the first running maximum and the sums.
    placed = events.withColumn("hour", hour).repartition("profile_id", "hour") \
        .dropDuplicates(["profile_id", "hour", "event_id"]).withColumn("click", click)
    earlier = Window.partitionBy("profile_id", "hour").orderBy("ts", "is_order", "event_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    orders = placed.withColumn("same_hour", F.max("click").over(earlier)).where("is_order")
    before = Window.partitionBy("profile_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = placed.groupBy("profile_id", "hour").agg(F.max("click").alias("last"), F.max("is_order").alias("ordered")) \
        .withColumn("earlier_hour", F.max("last").over(before)).where("ordered")
    found = F.coalesce("same_hour", "earlier_hour")
    recent = found.getField("ts") >= F.col("ts") - F.expr(f"INTERVAL {int(days)} DAYS")
    none = F.struct(F.lit("none").alias("kind"), F.lit("").alias("id"))
    return orders.join(hours.select("profile_id", "hour", "earlier_hour"), ["profile_id", "hour"]).select(
        "event_id", "amount", F.col("source").alias("stamped"),
        F.when(recent, found.getField("source")).otherwise(none).alias("clicked"))


def compare_sources(orders: DataFrame) -> DataFrame:
    """Orders and revenue per source, by the stamped and by the clicked attribution."""
    sides = F.explode(F.array(*[F.struct(F.col(side).alias("source"), *[
        F.lit(int(side == other)).cast("long").alias(other) for other in ("stamped", "clicked")])
        for side in ("stamped", "clicked")])).alias("s")
    money = F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))
    zero = F.lit(0).cast("decimal(18,2)")

    def totals(side: str) -> list[Column]:
        return [F.sum(side).alias(f"{side}_orders"),
                F.sum(F.when(F.col(side) == 1, F.col("money")).otherwise(zero)).cast("decimal(28,2)").alias(f"{side}_revenue")]

    return orders.select(money.alias("money"), sides).select("money", "s.*").groupBy(
        F.col("source.kind").alias("entity_kind"), F.col("source.id").alias("entity_id")
    ).agg(*totals("stamped"), *totals("clicked"))
