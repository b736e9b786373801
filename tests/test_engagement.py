"""Hand-worked funnels, email weeks and projections. All people, events and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

from sendlens.plans.engagement import creative_performance, funnel_steps, project_facts, weekly_email_pressure
from sendlens.sources.catalog import LANDED

NOON = dt.datetime(2025, 3, 10, 12)
EVENTS = "campaign_id string, profile_id long, event_id long, ts timestamp_ntz, metric_name string, amount decimal(18,2)"
FACTS = "campaign_id string, date date, metric_id string, measure string, values double"


def funnel(spark, *people):
    """Each person is a list of (hour, metric name, amount)."""
    rows, number = [], 0
    for person, events in enumerate(people):
        for hour, name, amount in events:
            number += 1
            rows.append(("c", person, number, NOON + dt.timedelta(hours=hour), name, amount and Decimal(amount)))
    return tuple(funnel_steps(spark.createDataFrame(rows + rows[:1], EVENTS)).drop("campaign_id").first())


RECEIVED, OPENED, CLICKED, ORDERED = "Received Email", "Opened Email", "Clicked Email", "Placed Order"


def test_steps_count_in_order_and_equal_times_count(spark):
    same_time = [(0, ORDERED, "5.00"), (0, CLICKED, None), (0, OPENED, None), (0, RECEIVED, None)]
    click_before_open = [(0, RECEIVED, None), (1, CLICKED, None), (2, OPENED, None), (3, ORDERED, "100.00")]
    never_received = [(0, OPENED, None), (1, CLICKED, None), (2, ORDERED, "100.00")]
    assert funnel(spark, same_time, click_before_open, never_received) == (2, 2, 1, 1, Decimal("5.00"))


def test_revenue_starts_at_the_click_and_takes_refunds(spark):
    person = [(0, RECEIVED, None), (1, OPENED, None), (2, ORDERED, "50.00"), (3, CLICKED, None), (4, ORDERED, "10.00"),
              (5, ORDERED, "-2.50"), (6, ORDERED, None)]
    assert funnel(spark, person) == (1, 1, 1, 1, Decimal("7.50"))
    assert funnel(spark, person[:4]) == (1, 1, 1, 0, None)


def test_open_campaigns_are_scaled_by_the_finished_ones(spark):
    as_of, day = dt.date(2025, 5, 31), dt.timedelta(days=1)
    old, new, unsent = as_of - 28 * day, as_of - 2 * day, as_of + day
    sends = spark.createDataFrame([("done", old), ("open", new), ("later", unsent)], "campaign_id string, send_date date")
    facts = spark.createDataFrame([
        ("done", old - day, "m", "count", 1.0), ("done", old + 2 * day, "m", "count", 2.0), ("done", old + 3 * day, "m", "count", 9.0),
        ("done", old + 5 * day, "late", "count", 4.0),
        ("open", new, "m", "count", 3.0), ("open", as_of + day, "m", "count", 50.0),
        ("open", new, "late", "count", 3.0), ("open", new, "unknown", "count", 3.0), ("later", as_of, "m", "count", 1.0)], FACTS)
    found = {r.metric_id: (r.campaign_id, r.age, r.so_far, r.projected) for r in project_facts(facts, sends, as_of).collect()}
    assert found == {"m": ("open", 2, 3.0, 12.0), "late": ("open", 2, 3.0, None), "unknown": ("open", 2, 3.0, None)}


def test_templates_show_their_latest_row_and_all_their_campaigns(spark, tmp_path):
    sent, file = "2025-03-10 09:00:00", "/renders/new.jpg"
    tables = {
        "campaign_records": [{"id": i, "landed_at": NOON, "sent_at": at, "template_id": t} for i, at, t in [
            ("a", sent, "T"), ("b", sent, "T"), ("c", sent, "t"), ("d", sent, None), ("e", "2024-01-01 09:00:00", "old")]],
        "marketing_events": [{"event_id": n, "ts": NOON, "profile_id": n, "metric_id": "o", "message": c} for n, c in enumerate("aabd")],
        "metric_spec": [{"metric_id": "o", "name": OPENED, "tracked": True, "attributed": False, "measures": ["count"]}],
        "stored_templates": [{"file_id": f, "id": "T", "updated": NOON, "name": f, "image_path": path} for f, path in [
            ("1", file), ("2", "/renders/gone.jpg")]],
        "image_files": [{"path": file}],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, LANDED[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = creative_performance(spark, str(tmp_path)).select("template_id", "name", "image_path", "has_image", "campaigns", "opens", "value")
    assert {tuple(r) for r in found.collect()} == {("T", "2", None, False, 2, 3, 0.0), ("t", None, None, False, 1, 0, 0.0)}


def test_weeks_run_from_monday_and_repeated_events_count_once(spark, tmp_path):
    sunday, monday = dt.datetime(2025, 3, 9, 23, 59), dt.datetime(2025, 3, 10)
    events = [(1, 1, sunday, RECEIVED, None), (2, 1, monday, RECEIVED, None), (2, 1, monday, RECEIVED, None), (3, 1, NOON, RECEIVED, None),
              (4, 1, monday, ORDERED, "3.00"), (4, 1, monday, ORDERED, "3.00"), (5, 1, NOON, ORDERED, "-1.00"), (6, 2, NOON, ORDERED, "9.00"),
              (7, 3, NOON, RECEIVED, None), (8, 3, monday, OPENED, None), (9, 3, sunday, CLICKED, None)]
    spark.createDataFrame([{"event_id": e, "profile_id": p, "ts": ts, "metric_id": name, "amount": amount and Decimal(amount)}
                           for e, p, ts, name, amount in events], LANDED["marketing_events"]).write.parquet(f"{tmp_path}/marketing_events.parquet")
    spark.createDataFrame([{"metric_id": name, "name": name} for name in (RECEIVED, OPENED, CLICKED, ORDERED)], LANDED["metric_spec"]) \
        .write.parquet(f"{tmp_path}/metric_spec.parquet")
    # emails, person_weeks, opened, clicked, unsubscribed, spam, ordered, revenue
    assert {tuple(r) for r in weekly_email_pressure(spark, str(tmp_path)).collect()} == {
        (1, 2, 1, 0, 0, 0, 0, Decimal("0.00")), (2, 1, 0, 0, 0, 0, 1, Decimal("2.00"))}
