"""Dashboard reports over the facts, and audits of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.functions.kpis import KPI_NAMES, KPIS, kpi_wide, money_sum, zero_filled
from sendlens.operators import attribution as attr
from sendlens.operators.joins import CATALOG_ROW_LIMIT, sized_broadcast
from sendlens.operators import exports as ex
from sendlens.operators import records as rec
from sendlens.operators import windows as win
from sendlens.plans import metrics as m
from sendlens.plans import sqlparts as q
from sendlens.plans.exports import CAMPAIGN_EXPORT_FACTS_SQL
from sendlens.plans.common import REPORT_END, REPORT_START, landed, latest

SECONDS_PER_DAY = 86_400


def campaign_kpis(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The seven KPIs per campaign and day."""
    return kpi_wide(m.campaign_facts(spark, base, start, end), landed(spark, base, "metric_spec"),
                    ["campaign_id", "date"])


def flow_kpis(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The seven KPIs per flow and day."""
    return kpi_wide(m.flow_facts(spark, base, start, end), landed(spark, base, "metric_spec"),
                    ["flow_id", "date"])


def campaign_performance_report(spark: SparkSession, base: str, start=REPORT_START,
                                end=REPORT_END) -> DataFrame:
    """Per eligible campaign: name, subject, send time, audience size and KPI totals."""
    campaigns = latest(spark, base, "campaign_records", ("name", "subject", "num_recipients", "sent_at", "lists"))
    spec = landed(spark, base, "metric_spec")
    events = landed(spark, base, "marketing_events")
    totals = kpi_wide(m.compute_campaign_facts(events, campaigns, spec, start, end), spec, ["campaign_id"])
    eligible = win.eligible_campaigns(campaigns, start, end).select("campaign_id", "sent_at")
    info = campaigns.select(F.col("id").alias("campaign_id"), "name", "subject",
                            F.coalesce(F.col("num_recipients"), F.lit(0)).cast("long").alias("num_recipients"))
    return eligible.join(info, "campaign_id").join(totals, "campaign_id", "left").select(
        "campaign_id", "name", "subject", "sent_at", "num_recipients", *zero_filled(totals))


def flow_performance_report(spark: SparkSession, base: str, start=REPORT_START,
                            end=REPORT_END) -> DataFrame:
    """Per flow: name and status beside KPI totals over the report range."""
    flows = latest(spark, base, "flow_records")
    spec = landed(spark, base, "metric_spec")
    facts = m.compute_flow_facts(landed(spark, base, "marketing_events"), flows, spec, start, end)
    totals = kpi_wide(facts, spec, ["flow_id"])
    info = rec.flow_rows(flows).select(F.col("id").alias("flow_id"), "name", "status")
    return info.join(totals, "flow_id", "left").select("flow_id", "name", "status", *zero_filled(totals))


def monthly_kpis(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """KPI totals per calendar month for campaigns and for flows."""
    spec = landed(spark, base, "metric_spec")
    facts = m.entity_facts(spark, base, start, end) \
        .withColumn("the_year", F.year("date")).withColumn("the_month", F.month("date"))
    return kpi_wide(facts, spec, ["entity_kind", "the_year", "the_month"])


def list_performance(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """KPI totals per included list over the eligible campaigns sent to it.

    Totals are taken per campaign first, so the list join works on one row
    per campaign rather than on facts; hot lists aggregate map-side.
    """
    campaigns = latest(spark, base, "campaign_records", ("name", "subject", "num_recipients", "sent_at", "lists"))
    spec = landed(spark, base, "metric_spec")
    events = landed(spark, base, "marketing_events")
    totals = kpi_wide(m.compute_campaign_facts(events, campaigns, spec, start, end), spec, ["campaign_id"])
    eligible = win.eligible_campaigns(campaigns, start, end).select("campaign_id")
    pairs = (rec.audience_rows(campaigns, "include").where(F.col("id").isNotNull())
             .select("campaign_id", F.col("id").alias("list_id")).distinct()
             .join(eligible, "campaign_id", "left_semi"))
    j = pairs.join(totals, "campaign_id", "left")
    return j.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.coalesce(money_sum(n) if n == "value" else F.sum(n), F.lit(0)).cast("double" if n == "value" else "int")
          .alias(n) for n in KPI_NAMES])


def weekly_engagement(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Engagement and orders per ISO week across campaigns."""
    spec = landed(spark, base, "metric_spec")
    facts = kpi_wide(m.campaign_facts(spark, base, start, end), spec, ["campaign_id", "date"])
    wk = facts.select(F.extract(F.lit("YEAROFWEEK"), "date").alias("iso_year"),
                      F.weekofyear("date").alias("iso_week"), "*")
    return wk.groupBy("iso_year", "iso_week").agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        F.sum("recipients").cast("long").alias("recipients"),
        F.sum("opens").cast("long").alias("opens"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("count").cast("long").alias("orders"),
        money_sum("value").alias("revenue"),
    )


def export_event_reconciliation(spark: SparkSession, base: str, start=REPORT_START,
                                end=REPORT_END, tolerance: float = 1e-9) -> DataFrame:
    """Campaign facts from events beside those landed as exports, key by key."""
    key = ["campaign_id", "date", "metric_id", "measure"]
    a = m.campaign_facts(spark, base, start, end).withColumnRenamed("values", "event_value")
    b = ex.export_facts(landed(spark, base, "metric_exports"), "campaign").withColumnRenamed(
        "values", "export_value")
    j = a.join(b, key, "full_outer")
    ev, xv = F.col("event_value"), F.col("export_value")
    close = F.abs(ev - xv) <= F.lit(tolerance) * F.greatest(F.abs(ev), F.abs(xv))
    status = (F.when(ev.isNull(), "exports_only").when(xv.isNull(), "events_only")
              .when(close, "equal").otherwise("differ"))
    return j.select(*key, "event_value", "export_value", status.alias("status"))


def _delay_micros():
    """Landing delay in microseconds; wall-clock arithmetic on UTC times, so no zone shifts."""
    return F.expr("""
        bigint(1000000 * (86400 * extract(DAY FROM received_at - ts) + 3600 * extract(HOUR FROM received_at - ts)
        + 60 * extract(MINUTE FROM received_at - ts) + extract(SECOND FROM received_at - ts)))""")


def late_event_days(spark: SparkSession, base: str, tolerance_days: int = 30) -> DataFrame:
    """Per event day: distinct events, late ones, too-late ones and the largest delay."""
    ev = landed(spark, base, "marketing_events").select(
        F.to_date("ts").alias("date"), "event_id", _delay_micros().alias("delay_us"))
    one = ev.groupBy("date", "event_id").agg(F.max("delay_us").alias("delay_us"))
    day_us = SECONDS_PER_DAY * 1_000_000
    return one.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_us") > day_us).alias("late"),
        F.count_if(F.col("delay_us") > tolerance_days * day_us).alias("too_late"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def event_metric_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per metric id in events: volume, time span, and catalog and rule status."""
    ev = landed(spark, base, "marketing_events").select("metric_id", "event_id", "ts")
    one = ev.groupBy("metric_id", "event_id").agg(F.min("ts").alias("ts"))
    per = one.groupBy("metric_id").agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"),
                                       F.max("ts").alias("last_ts"))
    spec = sized_broadcast(
        landed(spark, base, "metric_spec").select("metric_id", "tracked", F.lit(True).alias("in_spec")),
        CATALOG_ROW_LIMIT)
    names = latest(spark, base, "metric_records").select(F.col("id").alias("metric_id"), "name")
    return per.join(spec, "metric_id", "left").join(names, "metric_id", "left").select(
        "metric_id", "events", "first_ts", "last_ts",
        F.coalesce(F.col("in_spec"), F.lit(False)).alias("in_spec"),
        F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"), "name")


def approx_campaign_reach(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END,
                          rsd: float | None = None) -> DataFrame:
    """Distinct people per eligible campaign and tracked metric within its window.

    By default the count is exact, in two aggregation steps: the first is
    keyed by (campaign, metric, profile), so a campaign sent to millions is
    spread over all tasks by profile, and the second counts the surviving
    rows per (campaign, metric) with map-side partial counts. HyperLogLog++
    sketches (``rsd`` given) use less shuffle, but at small counts their
    error can exceed a few percent of the true value.
    """
    ev = m.campaign_window_events(landed(spark, base, "marketing_events"),
                                  latest(spark, base, "campaign_records", m.SEND_COLUMNS),
                                  landed(spark, base, "metric_spec"), start, end, extra=("profile_id",))
    if rsd is not None:
        return ev.groupBy("campaign_id", "metric_id").agg(
            F.approx_count_distinct("profile_id", rsd).cast("double").alias("people"))
    people = ev.select("campaign_id", "metric_id", "profile_id").distinct()
    return people.groupBy("campaign_id", "metric_id").agg(F.count(F.lit(1)).cast("double").alias("people"))


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).alias(f"{num}_per_{den}")


def campaign_engagement_rates(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per eligible campaign: engagement totals and the rates dashboards show beside them.

    Rates divide by receipts (or by opens for clicks per open) and are null
    when the divisor is zero. Totals cover the campaign's whole window.
    """
    campaigns = latest(spark, base, "campaign_records", m.SEND_COLUMNS)
    spec = landed(spark, base, "metric_spec")
    events = landed(spark, base, "marketing_events")
    totals = kpi_wide(m.compute_campaign_facts(events, campaigns, spec, start, end), spec, ["campaign_id"])
    eligible = win.eligible_campaigns(campaigns, start, end).select("campaign_id")
    t = eligible.join(totals, "campaign_id", "left").select("campaign_id", *zero_filled(totals))
    return t.select(
        "campaign_id", "recipients", "opens", "clicks", "unsubscribed", "spam",
        F.col("count").alias("orders"), F.col("value").alias("revenue"),
        _rate("opens", "recipients").alias("open_rate"),
        _rate("clicks", "recipients").alias("click_rate"),
        _rate("clicks", "opens").alias("click_to_open_rate"),
        _rate("unsubscribed", "recipients").alias("unsubscribe_rate"),
        _rate("spam", "recipients").alias("spam_rate"),
        _rate("value", "recipients").alias("revenue_per_recipient"),
    )


def attribution_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per day and attributed value metric: how much was tied to a campaign, a flow or neither.

    Counts and amount sums over distinct events of tracked metrics that are
    attributed and measured by value (orders). Shows how much revenue the
    campaign and flow facts can explain. Repeats are removed in the first
    aggregation step, keyed by event.
    """
    spec = attr.tracked_metrics(landed(spark, base, "metric_spec")).where(
        F.col("attributed") & F.col("has_value")).select("metric_id")
    ev = landed(spark, base, "marketing_events").select(
        "event_id", F.to_date("ts").alias("date"), "metric_id", "amount", "attributed_message", "attributed_flow")
    # A flow's orders carry the id of the flow's own message, which is no campaign.
    campaigns = landed(spark, base, "campaign_records").select(F.col("id").alias("campaign")).distinct()
    tied = attr.join_dimension(ev.where(F.col("attributed_message").isNotNull()).select("event_id", F.col("attributed_message").alias("campaign")),
                               campaigns, ["campaign"]).select("event_id", F.lit(True).alias("known")).distinct()
    ev = ev.join(tied, "event_id", "left")
    one = ev.join(spec, "metric_id").groupBy("date", "metric_id", "event_id").agg(
        F.first("amount", ignorenulls=True).alias("amount"),
        F.max(F.coalesce("known", F.lit(False))).alias("to_campaign"),
        F.max(F.col("attributed_flow").isNotNull()).alias("to_flow"))
    neither = ~F.col("to_campaign") & ~F.col("to_flow")

    def money(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast("double")

    return one.groupBy("date", "metric_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("to_campaign")).alias("campaign_events"),
        F.count_if(F.col("to_flow")).alias("flow_events"),
        F.count_if(neither).alias("unattributed_events"),
        money(F.lit(True)).alias("amount"),
        money(F.col("to_campaign")).alias("campaign_amount"),
        money(F.col("to_flow")).alias("flow_amount"),
        money(neither).alias("unattributed_amount"),
    )


# ---- the same results in SQL ---------------------------------------------

def _kpis_sql(facts: str, by: list[str], typed: bool = True) -> str:
    """KPI totals of a facts query grouped by ``by``, missing facts as zero."""
    cols = []
    for name, metric, measure, typ in KPIS:
        figure = 'CAST(f."values" AS DECIMAL(38, 6))' if typ == "double" else 'f."values"'
        total = f"coalesce(sum(CASE WHEN s.name = '{metric}' AND f.measure = '{measure}' THEN {figure} END), 0)"
        cols.append(f"CAST({total} AS {'DOUBLE' if typ == 'double' else 'INTEGER'}) AS \"{name}\"")
    keys = ", ".join(f"f.{b}" for b in by)
    return (f"SELECT {keys}, {', '.join(cols)} FROM {facts} f LEFT JOIN metric_spec s USING (metric_id) "
            f"GROUP BY {keys}")


_CAMPAIGN_FACTS = q.campaign_facts("2025-01-01", "2025-06-30")
_FLOW_FACTS = q.flow_facts("2025-01-01", "2025-06-30")
ZERO_KPIS = ", ".join(
    f"CAST(coalesce(k.\"{n}\", 0) AS {'DOUBLE' if t == 'double' else 'INTEGER'}) AS \"{n}\"" for n, _, _, t in KPIS)

CAMPAIGN_KPI_TOTALS = _kpis_sql(_CAMPAIGN_FACTS, ["campaign_id"])
CAMPAIGN_KPIS_SQL = _kpis_sql(_CAMPAIGN_FACTS, ["campaign_id", "\"date\""])
FLOW_KPIS_SQL = _kpis_sql(_FLOW_FACTS, ["flow_id", "\"date\""])
MONTHLY_KPIS_SQL = _kpis_sql(
    f"(SELECT 'campaign' AS entity_kind, CAST(year(\"date\") AS INTEGER) AS the_year, "
    f"CAST(month(\"date\") AS INTEGER) AS the_month, metric_id, "
    f"measure, \"values\" FROM {_CAMPAIGN_FACTS} UNION ALL "
    f"SELECT 'flow', CAST(year(\"date\") AS INTEGER), CAST(month(\"date\") AS INTEGER), "
    f"metric_id, measure, \"values\" FROM {_FLOW_FACTS})", ["entity_kind", "the_year", "the_month"])
CAMPAIGN_PERFORMANCE_SQL = (
    f"WITH k AS ({_kpis_sql(_CAMPAIGN_FACTS, ['campaign_id'])}), c AS {q.latest('campaign_records')} "
    f"SELECT c.id AS campaign_id, c.name, c.subject, {q.utc('c.sent_at')} AS sent_at, "
    f"coalesce(c.num_recipients, 0) AS num_recipients, {ZERO_KPIS} FROM c LEFT JOIN k ON k.campaign_id = c.id "
    f"WHERE CAST({q.utc('c.sent_at')} AS DATE) BETWEEN DATE '2024-12-30' AND DATE '2025-07-07'"
)
FLOW_PERFORMANCE_SQL = (
    f"WITH k AS ({_kpis_sql(_FLOW_FACTS, ['flow_id'])}), f AS {q.latest('flow_records')} "
    f"SELECT f.id AS flow_id, f.name, f.status, {ZERO_KPIS} FROM f LEFT JOIN k ON k.flow_id = f.id"
)
LIST_PERFORMANCE_SQL = (
    f"WITH k AS ({_kpis_sql(_CAMPAIGN_FACTS, ['campaign_id'])}), "
    f"e AS {q.campaign_windows('2025-01-01', '2025-06-30')}, "
    f"p AS (SELECT DISTINCT r.id AS campaign_id, a.id AS list_id FROM (SELECT id, unnest(lists) AS a FROM "
    f"{q.latest('campaign_records')}) r WHERE a.id IS NOT NULL AND r.id IN (SELECT campaign_id FROM e)) "
    "SELECT p.list_id, count(*) AS campaigns, "
    + ", ".join(f"CAST(coalesce(sum(CAST(k.\"{n}\" AS DECIMAL(38, 6))), 0) AS DOUBLE) AS \"{n}\"" if t == "double"
                else f"CAST(coalesce(sum(k.\"{n}\"), 0) AS INTEGER) AS \"{n}\"" for n, _, _, t in KPIS)
    + " FROM p LEFT JOIN k USING (campaign_id) GROUP BY p.list_id"
)
WEEKLY_ENGAGEMENT_SQL = (
    f"WITH k AS ({_kpis_sql(_CAMPAIGN_FACTS, ['campaign_id', '\"date\"'])}) "
    "SELECT CAST(isoyear(\"date\") AS INTEGER) AS iso_year, CAST(weekofyear(\"date\") AS INTEGER) AS iso_week, "
    "count(DISTINCT campaign_id) AS campaigns, CAST(sum(recipients) AS BIGINT) AS recipients, "
    "CAST(sum(opens) AS BIGINT) AS opens, CAST(sum(clicks) AS BIGINT) AS clicks, "
    "CAST(sum(\"count\") AS BIGINT) AS orders, CAST(sum(CAST(\"value\" AS DECIMAL(38, 6))) AS DOUBLE) AS revenue "
    "FROM k GROUP BY ALL"
)
EXPORT_EVENT_RECONCILIATION_SQL = (
    f"WITH a AS {_CAMPAIGN_FACTS}, b AS ({CAMPAIGN_EXPORT_FACTS_SQL}) "
    "SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id, coalesce(a.\"date\", b.\"date\") AS \"date\", "
    "coalesce(a.metric_id, b.metric_id) AS metric_id, coalesce(a.measure, b.measure) AS measure, "
    "a.\"values\" AS event_value, b.\"values\" AS export_value, CASE WHEN a.\"values\" IS NULL THEN 'exports_only' "
    "WHEN b.\"values\" IS NULL THEN 'events_only' WHEN abs(a.\"values\" - b.\"values\") <= 1e-9 * "
    "greatest(abs(a.\"values\"), abs(b.\"values\")) THEN 'equal' ELSE 'differ' END AS status "
    "FROM a FULL OUTER JOIN b ON a.campaign_id = b.campaign_id AND a.\"date\" = b.\"date\" "
    "AND a.metric_id = b.metric_id AND a.measure = b.measure"
)
LATE_EVENT_DAYS_SQL = (
    "SELECT CAST(ts AS DATE) AS \"date\", count(*) AS events, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000) AS late, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 30 * 86400000000) AS too_late, "
    "CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds "
    f"FROM {q.DISTINCT_EVENTS} GROUP BY ALL"
)
EVENT_METRIC_AUDIT_SQL = (
    "SELECT e.metric_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts, "
    "any_value(s.metric_id) IS NOT NULL AS in_spec, coalesce(any_value(s.tracked), false) AS tracked, "
    f"any_value(r.name) AS name FROM {q.DISTINCT_EVENTS} e LEFT JOIN metric_spec s USING (metric_id) "
    f"LEFT JOIN {q.latest('metric_records')} r ON r.id = e.metric_id GROUP BY e.metric_id"
)
CAMPAIGN_REACH_SQL = (
    "SELECT campaign_id, metric_id, CAST(count(DISTINCT profile_id) AS DOUBLE) AS people "
    f"FROM {q.campaign_window_events('2025-01-01', '2025-06-30')} GROUP BY ALL"
)

ENGAGEMENT_RATES_SQL = (
    f"WITH k AS ({_kpis_sql(_CAMPAIGN_FACTS, ['campaign_id'])}), e AS {q.campaign_windows('2025-01-01', '2025-06-30')}, "
    f"t AS (SELECT e.campaign_id, {ZERO_KPIS} FROM e LEFT JOIN k USING (campaign_id)) "
    "SELECT campaign_id, recipients, opens, clicks, unsubscribed, spam, \"count\" AS orders, \"value\" AS revenue, "
    "CASE WHEN recipients > 0 THEN opens / recipients END AS open_rate, "
    "CASE WHEN recipients > 0 THEN clicks / recipients END AS click_rate, "
    "CASE WHEN opens > 0 THEN clicks / opens END AS click_to_open_rate, "
    "CASE WHEN recipients > 0 THEN unsubscribed / recipients END AS unsubscribe_rate, "
    "CASE WHEN recipients > 0 THEN spam / recipients END AS spam_rate, "
    "CASE WHEN recipients > 0 THEN \"value\" / recipients END AS revenue_per_recipient FROM t"
)

ATTRIBUTION_COVERAGE_SQL = (
    "WITH e AS (SELECT CAST(ts AS DATE) AS d, metric_id, amount, c.id IS NOT NULL AS c, "
    f"attributed_flow IS NOT NULL AS f FROM {q.DISTINCT_EVENTS} JOIN {q.TRACKED} s USING (metric_id) "
    "LEFT JOIN (SELECT DISTINCT id FROM campaign_records) c ON c.id = attributed_message "
    "WHERE s.attributed AND s.has_value) "
    "SELECT d AS \"date\", metric_id, count(*) AS events, count(*) FILTER (WHERE c) AS campaign_events, "
    "count(*) FILTER (WHERE f) AS flow_events, count(*) FILTER (WHERE NOT c AND NOT f) AS unattributed_events, "
    "CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount, "
    "CAST(coalesce(sum(amount) FILTER (WHERE c), 0) AS DOUBLE) AS campaign_amount, "
    "CAST(coalesce(sum(amount) FILTER (WHERE f), 0) AS DOUBLE) AS flow_amount, "
    "CAST(coalesce(sum(amount) FILTER (WHERE NOT c AND NOT f), 0) AS DOUBLE) AS unattributed_amount "
    "FROM e GROUP BY ALL"
)
