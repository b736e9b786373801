"""Hand-worked boundary cases of the business rules, on small frames built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sendlens.functions.calendar import calendar_columns
from sendlens.operators import attribution as attr
from sendlens.operators import merge as mg
from sendlens.operators import windows as win
from sendlens.operators.facts import daily_facts
from sendlens.sources.catalog import LANDED

D = dt.date
TS = dt.datetime


def frame(spark, table, rows):
    names = LANDED[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LANDED[table])


def campaign(ident, sent_at):
    return {"id": ident, "landed_at": TS(2024, 2, 1), "name": "n", "status": "Sent", "status_label": "sent",
            "status_id": 1, "message_type": "email", "sent_at": sent_at}


def test_campaign_windows_around_range(spark):
    rows = [campaign("a", None), campaign("b", "2024-01-07 23:59:59"), campaign("c", "2024-01-08 00:00:00"),
            campaign("d", "2024-01-27 23:59:59"), campaign("e", "2024-01-28 00:00:00"),
            campaign("f", "2024-01-08T01:00:00+02:00")]
    got = win.campaign_windows(win.eligible_campaigns(frame(spark, "campaign_records", rows),
                                                       "2024-01-10", "2024-01-20")).collect()
    assert {r.campaign_id: (r.window_start, r.window_end) for r in got} == {
        "c": (D(2024, 1, 6), D(2024, 2, 5)),
        "d": (D(2024, 1, 25), D(2024, 2, 24)),
    }


def test_split_ranges_cases(spark):
    ends = [D(2024, 1, 1), D(2024, 1, 31), D(2024, 2, 1), D(2024, 3, 15)]
    ranges = spark.createDataFrame([(D(2024, 1, 1), e) for e in ends], "range_start date, range_end date")
    got = {}
    for r in win.split_ranges(ranges).collect():
        got.setdefault(r.range_end, []).append((r.window_start, r.window_end))
    assert sorted(got[D(2024, 1, 1)]) == [(D(2024, 1, 1), D(2024, 1, 1))]
    assert sorted(got[D(2024, 1, 31)]) == [(D(2024, 1, 1), D(2024, 1, 31))]
    assert sorted(got[D(2024, 2, 1)]) == [(D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 1))]
    assert sorted(got[D(2024, 3, 15)]) == [(D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 3, 2)),
                                           (D(2024, 3, 3), D(2024, 3, 15))]


def test_split_ranges_swaps_reversed(spark):
    ranges = spark.createDataFrame([(D(2024, 2, 1), D(2024, 1, 1))], "range_start date, range_end date")
    got = sorted((r.window_start, r.window_end) for r in win.split_ranges(ranges).collect())
    assert got == [(D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 1))]


def flow(ident, status, created, updated):
    return {"id": ident, "landed_at": TS(2024, 2, 1), "name": ident, "object": "flow", "status": status,
            "created": created, "updated": updated}


def test_flow_eligibility(spark):
    rows = [
        flow("live_on_start", "live", "2024-01-10 00:00:00", "2024-01-20 00:00:00"),
        flow("live_after_start", "live", "2024-01-10 00:00:01", None),
        flow("draft_stale", "Draft", "2024-01-01 00:00:00", "2024-01-10 00:00:00"),
        flow("archived_fresh", "ARCHIVED", "2024-01-01 00:00:00", "2024-01-11 00:00:00"),
        flow("draft_no_update", "draft", "2024-01-01 00:00:00", None),
        flow("null_status", None, "2024-01-01 00:00:00", None),
        flow("draft_trailing_space", "draft ", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
    ]
    got = {r.flow_id for r in win.flow_windows(frame(spark, "flow_records", rows), "2024-01-10", "2024-01-10").collect()}
    assert got == {"live_on_start", "archived_fresh", "draft_no_update", "null_status", "draft_trailing_space"}


def test_flow_include_partial_counts_flows_created_during_window(spark):
    rows = [flow("mid", "live", "2024-01-20 00:00:00", None), flow("after", "live", "2024-02-10 00:00:00", None)]
    got = {r.flow_id for r in win.flow_windows(frame(spark, "flow_records", rows), "2024-01-10", "2024-02-09",
                                               include_partial=True).collect()}
    assert got == {"mid"}


MERGE_SCHEMA = "key int, version int, text string"
TARGET = [(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, None, "d")]
SOURCE = [(2, 1, None), (3, 2, "x"), (4, 2, "y"), (5, 1, "z")]


def merged(spark, fn, *args):
    t = spark.createDataFrame(TARGET, MERGE_SCHEMA)
    s = spark.createDataFrame(SOURCE, MERGE_SCHEMA)
    return sorted(tuple(r) for r in fn(t, s, ["key"], *args).collect())


def test_upsert(spark):
    assert merged(spark, mg.upsert) == [(1, 1, "a"), (2, 1, None), (3, 2, "x"), (4, 2, "y"), (5, 1, "z")]


def test_insert_missing(spark):
    assert merged(spark, mg.insert_missing) == [(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, None, "d"), (5, 1, "z")]


def test_upsert_changed(spark):
    assert merged(spark, mg.upsert_changed, ["version"]) == [
        (1, 1, "a"), (2, 1, "b"), (3, 1, "x"), (4, None, "d"), (5, 1, "z")]


def test_upsert_is_idempotent(spark):
    t = spark.createDataFrame(TARGET, MERGE_SCHEMA)
    s = spark.createDataFrame(SOURCE, MERGE_SCHEMA)
    once = mg.upsert(t, s, ["key"])
    assert sorted(map(tuple, mg.upsert(once, s, ["key"]).collect())) == sorted(map(tuple, once.collect()))


SPEC = [
    {"metric_id": "po", "name": "Placed Order", "tracked": True, "attributed": True, "measures": ["count", "value"]},
    {"metric_id": "re", "name": "Received Email", "tracked": True, "attributed": False, "measures": ["count"]},
    {"metric_id": "vp", "name": "Viewed Product", "tracked": False, "attributed": True, "measures": ["count"]},
]


def event(eid, metric, amount=None, message=None, attributed_message=None, day=10):
    return {"event_id": eid, "ts": TS(2024, 1, day, 12), "received_at": TS(2024, 1, day, 13), "profile_id": 1,
            "metric_id": metric, "amount": None if amount is None else Decimal(amount), "message": message,
            "attributed_message": attributed_message}


def campaign_facts(spark, events):
    ev = frame(spark, "marketing_events", events)
    windows = spark.createDataFrame([("C1", D(2024, 1, 1), D(2024, 1, 31)), ("C2", D(2024, 1, 1), D(2024, 1, 31))],
                                    "campaign_id string, window_start date, window_end date")
    facts = daily_facts(attr.campaign_events_in_windows(ev, frame(spark, "metric_spec", SPEC), windows),
                        "campaign_id")
    return sorted((r.campaign_id, r.metric_id, r.measure, r.values) for r in facts.collect())


def test_opposite_orders_count_but_give_no_value(spark):
    got = campaign_facts(spark, [event(1, "po", "10", attributed_message="C1"),
                                 event(2, "po", "-10", attributed_message="C1")])
    assert got == [("C1", "po", "count", 2.0)]


def test_attribution_reads_the_property_the_metric_names(spark):
    got = campaign_facts(spark, [
        event(1, "po", "5", message="C1", attributed_message="C2"),
        event(2, "po", "5", message="C1", attributed_message=None),
        event(3, "re", None, message="C1", attributed_message="C2"),
        event(4, "vp", None, message="C1", attributed_message="C1"),
        event(5, "unknown", None, message="C1"),
    ])
    assert got == [("C1", "re", "count", 1.0), ("C2", "po", "count", 1.0), ("C2", "po", "value", 5.0)]


def test_repeated_event_rows_count_once(spark):
    row = event(7, "re", None, message="C1")
    assert campaign_facts(spark, [row, row, row]) == [("C1", "re", "count", 1.0)]


def test_money_is_summed_exactly(spark):
    rows = [event(i, "po", "0.10", attributed_message="C1") for i in range(10)]
    assert campaign_facts(spark, rows) == [("C1", "po", "count", 10.0), ("C1", "po", "value", 1.0)]


def export(eid, results):
    return {"export_id": eid, "landed_at": TS(2024, 2, 1), "entity_kind": "campaign", "entity_id": "C1",
            "metric_id": "po", "measure": "value", "start_date": "2024-01-01", "end_date": "2024-01-31",
            "results": results}


def point(day, *values):
    return {"date": f"2024-01-{day:02d} 00:00:00", "values": list(values)}


def stored(ident, updated, path=None, blob=None):
    return {"file_id": f"f-{ident}", "id": ident, "updated": updated, "created": TS(2023, 1, 1), "name": ident,
            "image_path": path, "html": "<p>stored</p>", "image_blob": blob}


def incoming(ident, updated):
    return {"id": ident, "landed_at": TS(2024, 2, 1), "name": ident, "updated": updated,
            "created": "2023-01-01 00:00:00", "html": "<p>incoming</p>"}


CALENDAR = [
    # date, day of week, week, ISO week, ISO year, week of month, leap, 53 weeks, 53 ISO weeks
    (D(2020, 12, 31), 5, 53, 53, 2020, 5, True, 1, 1),
    (D(2021, 1, 1), 6, 1, 53, 2020, 1, False, 1, 0),
    (D(2023, 1, 1), 1, 1, 52, 2022, 1, False, 1, 0),
    (D(2024, 2, 29), 5, 9, 9, 2024, 5, True, 1, 0),
    (D(2024, 12, 30), 2, 53, 1, 2025, 5, True, 1, 0),
    (D(2028, 12, 31), 1, 54, 52, 2028, 6, True, 0, 0),
]


def test_calendar_rows(spark):
    days = spark.createDataFrame([(c[0],) for c in CALENDAR], "d date")
    cols = calendar_columns(F.col("d"))
    names = ["the_date", "the_day_of_week", "the_week", "the_iso_week", "the_iso_year", "the_week_of_month",
             "is_leap_year", "has53_weeks", "has53_iso_weeks"]
    got = sorted(tuple(r) for r in days.select(*[cols[n] for n in names]).collect())
    assert got == sorted(CALENDAR)


def test_calendar_day_names_and_formats(spark):
    r = spark.createDataFrame([(D(2024, 3, 22),)], "d date").select(*calendar_columns(F.col("d")).values()).first()
    assert (r.the_day_suffix, r.the_day_name, r.the_month_name) == ("nd", "Friday", "March")
    assert (r.mmyyyy, r.style101, r.style103, r.style112, r.style120) == (
        "032024", "03/22/2024", "22/03/2024", "20240322", "2024-03-22")
    assert (r.the_first_of_week, r.the_last_of_week, r.the_last_of_quarter) == (
        D(2024, 3, 17), D(2024, 3, 23), D(2024, 3, 31))


def test_unreadable_start_date_raises():
    import pytest

    from sendlens.functions.times import as_date, report_range

    with pytest.raises(ValueError):
        as_date("2024-13-45")
    assert as_date("20210101") == D(2021, 1, 1)
    assert report_range(as_of="2025-06-30", days=30) == (D(2025, 5, 31), D(2025, 6, 30))
    assert report_range(start="2025-02-01", end="2025-01-01") == (D(2025, 1, 1), D(2025, 2, 1))


def test_zoned_text_is_converted_to_utc(spark):
    from sendlens.functions.times import utc_timestamp

    df = spark.createDataFrame([("2025-03-01T09:00:00-05:00",), ("2025-03-01 09:00:00",), ("garbage",),
                                ("2025-03-01T09:00:00Z",)], "s string")
    got = [r[0] for r in df.select(utc_timestamp("s")).collect()]
    assert got == [TS(2025, 3, 1, 14), TS(2025, 3, 1, 9), None, TS(2025, 3, 1, 9)]
