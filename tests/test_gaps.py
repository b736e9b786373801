"""Failed export requests and the facts that replace them. All exports and events are made up for the tests."""

import datetime as dt
from decimal import Decimal

from sendlens.operators.gaps import facts_of_days, failed_requests, missing_days
from sendlens.sources.catalog import LANDED

DAY = dt.datetime(2025, 3, 10, 12)
POINT = {"date": "2025-03-10", "values": [0.0]}


def exports(spark, *tries):
    """Each try is (entity id, measure, first day, last day, segments)."""
    rows = [{"export_id": i, "landed_at": DAY, "entity_kind": "campaign", "entity_id": e, "metric_id": "m", "measure": measure,
             "start_date": f"2025-03-{a}", "end_date": f"2025-03-{b}", "results": segments}
            for i, (e, measure, a, b, segments) in enumerate(tries)]
    return spark.createDataFrame(rows, LANDED["metric_exports"])


def test_a_request_fails_only_if_no_try_gave_one_segment_with_points(spark):
    good, empty = {"data": [POINT]}, {"data": []}
    found = failed_requests(exports(
        spark, ("retried", "count", 10, 12, None), ("retried", "count", 10, 12, [good]), ("null", "count", 10, 12, None),
        ("none", "count", 10, 12, []), ("two", "count", 10, 12, [good, good]), ("empty", "count", 10, 12, [empty]),
        ("empty", "count", 10, 12, [{"data": None}])))
    assert {(r.entity_id, r.exports) for r in found.collect()} == {("null", 1), ("none", 1), ("two", 1), ("empty", 2)}


def test_days_in_several_failed_requests_count_once(spark):
    failed = failed_requests(exports(spark, ("c", "count", 10, 12, None), ("c", "count", 11, 14, None), ("c", "value", 12, 12, None),
                                     ("c", "value", 20, 10, None)))
    spec = spark.createDataFrame([("m", "Placed Order", True, True, ["count", "value"])], LANDED["metric_spec"])
    events = spark.createDataFrame([
        {"event_id": i, "ts": DAY + dt.timedelta(days=d), "metric_id": "m", "amount": Decimal(amount), "attributed_message": "c"}
        for i, d, amount in [(1, -1, "1"), (2, 1, "2"), (2, 1, "2"), (3, 2, "4"), (4, 2, "8"), (5, 4, "16"), (6, 5, "32")]],
        LANDED["marketing_events"])
    found = {(r.entity_id, r.date.day, r.measure): r["values"] for r in facts_of_days(events, spec, missing_days(failed)).collect()}
    assert found == {("c", 11, "count"): 1.0, ("c", 12, "count"): 2.0, ("c", 12, "value"): 12.0, ("c", 14, "count"): 1.0}
