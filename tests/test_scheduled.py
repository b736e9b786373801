"""Repeated syncs: stopping and going on, restating only what new rows touch, and dangling ids."""

import datetime as dt

from support import assert_same_rows, rows_of_spark, rows_of_sql, same_rows

from sendlens.operators.references import dangling_references
from sendlens.plans import refresh, references, scheduled
from sendlens.plans.common import fresh_warehouse, tables_as_of
from sendlens.sources.catalog import TABLES


def test_a_stopped_series_goes_on_with_the_first_unfinished_run(spark, small):
    wh = fresh_warehouse(spark, "series")
    assert scheduled.run_refreshes(spark, small, wh, stop_after=2) == 2
    # A run that stopped before it was noted has stored its facts; it is done again.
    scheduled.refresh_as_of(spark, small, wh, scheduled.MONTH_ENDS[2])
    assert scheduled.run_refreshes(spark, small, wh) == len(scheduled.MONTH_ENDS) - 2
    found = refresh.stored_facts(wh)
    assert_same_rows(found, small, scheduled.SCHEDULED_FACTS_SQL)
    before = rows_of_spark(found)
    assert scheduled.run_refreshes(spark, small, wh) == 0
    scheduled.refresh_as_of(spark, small, wh, scheduled.MONTH_ENDS[-1])
    assert same_rows(rows_of_spark(refresh.stored_facts(wh)), before)


def test_restating_landed_months_ends_with_the_facts_of_a_full_sync(spark, small):
    since = dt.date(2025, 5, 1)
    wh = fresh_warehouse(spark, "restated")
    assert scheduled.restate_landed_months(spark, small, wh, since, stop_after=1) == 1
    scheduled.restate_landed_months(spark, small, wh, since)
    stored = {r[:5]: r[5] for r in rows_of_spark(refresh.stored_facts(wh))}
    full = {r[:5]: r[5] for r in rows_of_sql(small, refresh.REFRESHED_FACTS_SQL)}
    assert all(abs(stored[key] - value) < 1e-6 for key, value in full.items())


def test_a_month_restates_only_the_days_it_touches(spark, small):
    now = tables_as_of(spark, small)
    none = now("marketing_events").where("false")
    assert scheduled.touched_facts(now, now, none, "2025-01-01", "2025-06-30").count() == 0
    one = now("marketing_events").where("ts >= '2025-03-14' AND ts < '2025-03-15'")
    days = {r.date for r in scheduled.touched_facts(now, now, one, "2025-01-01", "2025-06-30").collect()}
    assert days == {dt.date(2025, 3, 14)}


def test_dangling_ids_are_counted_once_per_reference(spark):
    def table(rows, *columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))

    found = dangling_references({
        "campaigns": table([("c1", "t1"), ("c2", "T1"), ("c3", None)], "id", "template_id"),
        "templates": table([("t1",)], "id"),
        "flows": table([], "id"),
        "metrics": table([("m",), ("unused",)], "id"),
        "campaign_metrics": table([("c1", "m"), ("gone", "m"), ("gone", "x"), (None, "m")], "campaign_id", "metric_id"),
        "flow_metrics": table([("f", "x")], "flow_id", "metric_id"),
    })
    assert {tuple(r) for r in found.collect()} == {
        ("campaigns.template_id", "T1", 1), ("campaign_metrics.campaign_id", "gone", 2), ("campaign_metrics.metric_id", "x", 1),
        ("flow_metrics.metric_id", "x", 1), ("flow_metrics.flow_id", "f", 1)}


def test_audit_of_the_stored_warehouse_agrees_with_sql(spark, base):
    assert_same_rows(references.audit_warehouse_references(spark, base), base, references.DANGLING_REFERENCES_SQL)
    assert set(TABLES) >= {target for target in references.REFERENCES.values()}
