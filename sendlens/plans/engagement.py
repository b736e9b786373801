"""How people move through campaigns, how many emails they bear, and where open campaigns are heading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sendlens.functions.kpis import MONEY, kpi_wide, money_sum, named_facts, zero_filled
from sendlens.operators import templates as tpl
from sendlens.operators import windows as win
from sendlens.plans import metrics as m
from sendlens.plans import sqlparts as q
from sendlens.plans.common import REPORT_END, REPORT_START, landed, latest, latest_records, tables_as_of
from sendlens.plans.creatives import CLEARED_TEMPLATES
from sendlens.plans.reports import CAMPAIGN_KPI_TOTALS, ZERO_KPIS

FUNNEL = {"received": "Received Email", "opened": "Opened Email", "clicked": "Clicked Email", "ordered": "Placed Order"}
REACTIONS = {"opened": "Opened Email", "clicked": "Clicked Email", "unsubscribed": "Unsubscribed", "spam": "Marked Email as Spam",
             "ordered": "Placed Order"}
REVENUE = "decimal(28,2)"
WINDOW_DAYS = win.WINDOW_TAIL_DAYS  # a campaign of this age is finished


def funnel_steps(events: DataFrame) -> DataFrame:
    """Per campaign, the people who reached each step in order, and the revenue after the click.

    ``events`` holds ``campaign_id, profile_id, event_id, ts, metric_name, amount``. A step counts from the first
    event at or after the step before it. One shuffle by campaign and person serves the removal of repeats, the
    running steps and the first totals, so a campaign sent to millions is spread over all tasks.
    """
    # The frame holds all events up to the same time, so equal times count as in order.
    so_far = Window.partitionBy("campaign_id", "profile_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = events.repartition("campaign_id", "profile_id").dropDuplicates(["campaign_id", "profile_id", "event_id"])
    before = F.lit(True)
    for step, metric in FUNNEL.items():
        steps = steps.withColumn(f"at_{step}", before & (F.col("metric_name") == metric)) \
            .withColumn(step, F.max(f"at_{step}").over(so_far))
        before = F.col(step)
    people = steps.groupBy("campaign_id", "profile_id").agg(
        *[F.max(s).cast("long").alias(s) for s in FUNNEL], F.sum(F.when(F.col("at_ordered"), F.col("amount"))).alias("revenue"))
    return people.groupBy("campaign_id").agg(*[F.sum(s).alias(s) for s in FUNNEL], F.sum("revenue").alias("revenue"))


def campaign_funnel(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per eligible campaign: people who received, then opened, then clicked, then ordered, and the revenue that followed."""
    campaigns = latest(spark, base, "campaign_records", m.SEND_COLUMNS)
    spec = landed(spark, base, "metric_spec").where(F.col("name").isin(*FUNNEL.values()))
    events = m.campaign_window_events(landed(spark, base, "marketing_events"), campaigns, spec, start, end, extra=("profile_id",))
    found = funnel_steps(named_facts(events, spec))
    return win.eligible_campaigns(campaigns, start, end).select("campaign_id").join(found, "campaign_id", "left").select(
        "campaign_id", *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for s in FUNNEL],
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))


def weekly_email_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Per number of emails a person got in an ISO week: how many such weeks, and in how many the person reacted.

    Repeats are removed in the first step, keyed by event, so a person with very many events is spread over tasks.
    """
    spec = landed(spark, base, "metric_spec").where(F.col("name").isin(FUNNEL["received"], *REACTIONS.values()))
    events = named_facts(landed(spark, base, "marketing_events").select(
        "event_id", "profile_id", F.trunc(F.to_date("ts"), "week").alias("week"), "metric_id", "amount"), spec)
    one = events.where(F.col("metric_name").isNotNull()).groupBy("profile_id", "week", "event_id", "metric_name").agg(
        F.first("amount", ignorenulls=True).alias("amount"))
    weeks = one.groupBy("profile_id", "week").agg(
        F.count_if(F.col("metric_name") == FUNNEL["received"]).alias("emails"),
        *[F.max(F.col("metric_name") == metric).cast("long").alias(name) for name, metric in REACTIONS.items()],
        F.sum(F.when(F.col("metric_name") == REACTIONS["ordered"], F.col("amount"))).alias("revenue"))
    return weeks.where("emails > 0").groupBy("emails").agg(
        F.count(F.lit(1)).alias("person_weeks"), *[F.sum(name).alias(name) for name in REACTIONS],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"))


def project_facts(facts: DataFrame, sends: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected final figures of campaigns whose window is open on ``as_of``.

    Finished campaigns show which share of a figure is in at each age; an open campaign's figure so far is divided
    by the share at its age. Without such a share the projection is null.
    """
    aged = facts.join(sends.select("campaign_id", "send_date", F.date_diff(F.lit(as_of), "send_date").alias("age")), "campaign_id") \
        .where((F.col("date") <= F.lit(as_of)) & (F.col("age") >= 0)).withColumn("figure", F.col("values").cast(MONEY))
    day = F.date_diff("date", "send_date")
    arrived = [F.sum(F.when(day <= age, F.col("figure"))).cast("double") / F.sum("figure").cast("double") for age in range(WINDOW_DAYS)]
    shares = aged.where(F.col("age") >= WINDOW_DAYS).groupBy("metric_id", "measure").agg(F.array(*arrived).alias("shares"))
    running = aged.where(F.col("age") < WINDOW_DAYS).groupBy("campaign_id", "metric_id", "measure", "age").agg(
        money_sum("values").alias("so_far"))
    return running.join(shares, ["metric_id", "measure"], "left").select(
        "campaign_id", "metric_id", "measure", "age", "so_far",
        (F.col("so_far") / F.nullif(F.get("shares", F.col("age")), F.lit(0.0))).alias("projected"))


def project_open_campaigns(spark: SparkSession, base: str, start=REPORT_START, as_of: dt.date = dt.date(2025, 5, 31)) -> DataFrame:
    """Figures so far and expected final figures of the campaigns open on ``as_of``, from what had landed by then."""
    table = tables_as_of(spark, base, as_of + dt.timedelta(days=1))
    campaigns = latest_records(table("campaign_records"), m.SEND_COLUMNS)
    facts = m.compute_campaign_facts(table("marketing_events"), campaigns, table("metric_spec"), start, as_of)
    return project_facts(facts, win.eligible_campaigns(campaigns, start, as_of), as_of)


def creative_performance(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """KPI totals per email template over the eligible campaigns that used it, beside its stored image.

    Totals are taken per campaign first, so a template used by most campaigns costs one row for each of them.
    """
    campaigns = latest(spark, base, "campaign_records", (*m.SEND_COLUMNS, "template_id"))
    spec = landed(spark, base, "metric_spec")
    totals = kpi_wide(m.compute_campaign_facts(landed(spark, base, "marketing_events"), campaigns, spec, start, end), spec, ["campaign_id"])
    used = campaigns.where(F.col("template_id").isNotNull()).select(F.col("id").alias("campaign_id"), "template_id") \
        .join(win.eligible_campaigns(campaigns, start, end).select("campaign_id"), "campaign_id", "left_semi")
    names = [n for n in totals.columns if n != "campaign_id"]
    sums = used.join(totals, "campaign_id", "left").groupBy("template_id").agg(
        F.count(F.lit(1)).alias("campaigns"), *[(money_sum(n) if n == "value" else F.sum(n)).alias(n) for n in names])
    stored = landed(spark, base, "stored_templates").select(
        "file_id", "id", "updated", "name", "image_path", F.col("image_blob").isNotNull().alias("has_blob"))
    images = tpl.clear_dangling_paths(stored, landed(spark, base, "image_files")).groupBy(F.col("id").alias("template_id")).agg(
        F.max_by(F.struct("name", "image_path", (F.col("image_path").isNotNull() | F.col("has_blob")).alias("has_image")),
                 F.struct("updated", "file_id")).alias("t"))
    return sums.join(images, "template_id", "left").select(
        "template_id", "t.name", "t.image_path", F.coalesce("t.has_image", F.lit(False)).alias("has_image"), "campaigns",
        *zero_filled(sums))


# ---- the same results in SQL ---------------------------------------------

_NAMED = f"(SELECT e.*, s.name FROM {q.campaign_window_events('2025-01-01', '2025-06-30')} e JOIN metric_spec s USING (metric_id))"


def _reached(step: str, metric: str, before: str) -> str:
    return (f"{step} AS (SELECT e.campaign_id, e.profile_id, min(e.ts) AS t FROM e JOIN {before} b ON e.campaign_id = b.campaign_id "
            f"AND e.profile_id = b.profile_id AND e.ts >= b.t WHERE e.name = '{metric}' GROUP BY ALL)")


def _people(step: str) -> str:
    return f"(SELECT count(*) FROM {step} x WHERE x.campaign_id = w.campaign_id) AS {step}"


CAMPAIGN_FUNNEL_SQL = (
    f"WITH e AS {_NAMED}, received AS (SELECT campaign_id, profile_id, min(ts) AS t FROM e WHERE name = 'Received Email' GROUP BY ALL), "
    f"{_reached('opened', 'Opened Email', 'received')}, {_reached('clicked', 'Clicked Email', 'opened')}, "
    f"{_reached('ordered', 'Placed Order', 'clicked')}, r AS (SELECT e.campaign_id, sum(e.amount) AS v FROM e JOIN clicked c "
    "ON e.campaign_id = c.campaign_id AND e.profile_id = c.profile_id AND e.ts >= c.t WHERE e.name = 'Placed Order' GROUP BY ALL) "
    f"SELECT w.campaign_id, {_people('received')}, {_people('opened')}, {_people('clicked')}, {_people('ordered')}, "
    f"CAST(coalesce(r.v, 0) AS DECIMAL(28, 2)) AS revenue FROM {q.campaign_windows('2025-01-01', '2025-06-30')} w LEFT JOIN r USING (campaign_id)"
)
WEEKLY_EMAIL_PRESSURE_SQL = (
    "WITH w AS (SELECT profile_id, date_trunc('week', ts) AS week, count(*) FILTER (WHERE name = 'Received Email') AS emails, "
    + ", ".join(f"CAST(coalesce(bool_or(name = '{metric}'), false) AS INTEGER) AS {name}" for name, metric in REACTIONS.items())
    + ", sum(amount) FILTER (WHERE name = 'Placed Order') AS revenue "
    f"FROM {q.DISTINCT_EVENTS} JOIN metric_spec USING (metric_id) GROUP BY ALL) SELECT emails, count(*) AS person_weeks, "
    + ", ".join(f"CAST(sum({name}) AS BIGINT) AS {name}" for name in REACTIONS)
    + ", CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue FROM w WHERE emails > 0 GROUP BY emails"
)
OPEN_CAMPAIGNS_SQL = (
    "WITH marketing_events AS (SELECT * FROM main.marketing_events WHERE received_at < DATE '2025-06-01'), "
    "campaign_records AS (SELECT * FROM main.campaign_records WHERE landed_at < DATE '2025-06-01'), "
    "f AS (SELECT x.*, DATE '2025-05-31' - (w.ws + 2) AS age, x.\"date\" - (w.ws + 2) AS at, CAST(x.\"values\" AS DECIMAL(38, 6)) AS v "
    f"FROM {q.campaign_facts('2025-01-01', '2025-05-31')} x JOIN {q.campaign_windows('2025-01-01', '2025-05-31')} w USING (campaign_id) "
    "WHERE x.\"date\" <= DATE '2025-05-31'), o AS (SELECT campaign_id, metric_id, measure, age, CAST(sum(v) AS DOUBLE) AS so_far FROM f "
    "WHERE age BETWEEN 0 AND 27 GROUP BY ALL), s AS (SELECT a.age, f.metric_id, f.measure, "
    "CAST(sum(v) FILTER (WHERE f.at <= a.age) AS DOUBLE) / CAST(sum(v) AS DOUBLE) AS share "
    "FROM f, (SELECT DISTINCT age FROM o) a WHERE f.age >= 28 GROUP BY ALL) "
    "SELECT o.campaign_id, o.metric_id, o.measure, CAST(o.age AS INTEGER) AS age, o.so_far, o.so_far / nullif(s.share, 0) AS projected "
    "FROM o LEFT JOIN s ON o.age = s.age AND o.metric_id = s.metric_id AND o.measure = s.measure"
)
_KPI_SUMS = ", ".join(
    f"CAST(sum(CAST(z.\"{n}\" AS DECIMAL(38, 6))) AS DOUBLE) AS \"{n}\"" if n == "value" else f"CAST(sum(z.\"{n}\") AS INTEGER) AS \"{n}\""
    for n in ("value", "count", "recipients", "clicks", "opens", "unsubscribed", "spam"))
CREATIVE_PERFORMANCE_SQL = (
    f"WITH k AS ({CAMPAIGN_KPI_TOTALS}), w AS {q.campaign_windows('2025-01-01', '2025-06-30')}, "
    f"z AS (SELECT c.template_id, {ZERO_KPIS} FROM {q.latest('campaign_records')} c JOIN w ON w.campaign_id = c.id "
    "LEFT JOIN k ON k.campaign_id = c.id WHERE c.template_id IS NOT NULL), "
    f"t AS (SELECT * FROM {CLEARED_TEMPLATES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, file_id DESC) = 1) "
    "SELECT z.template_id, any_value(t.name) AS name, any_value(t.image_path) AS image_path, "
    "coalesce(bool_or(t.image_path IS NOT NULL OR t.image_blob IS NOT NULL) FILTER (WHERE t.id IS NOT NULL), false) AS has_image, "
    f"count(*) AS campaigns, {_KPI_SUMS} FROM z LEFT JOIN t ON t.id = z.template_id GROUP BY z.template_id"
)
