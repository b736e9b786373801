"""Physical plans of the fact jobs: one pruned event scan, no Python, bounded broadcasts."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from sendlens.operators.attribution import events_of_days
from sendlens.plans import metrics
from sendlens.plans.common import landed


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("Location:") and f"/{table}.parquet" in line)


def test_campaign_facts_scan_events_once_with_pushed_time_filter(spark, small):
    plan = formatted(metrics.campaign_facts(spark, small))
    assert scans_of(plan, "marketing_events") == 1
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "props" not in plan.split("ReadSchema:")[1].splitlines()[0]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_flow_facts_scan_events_once_and_join_on_equality(spark, small):
    plan = formatted(metrics.flow_facts(spark, small))
    assert scans_of(plan, "marketing_events") == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_campaign_facts_shuffle_events_twice_and_broadcast_small_sides(spark, small):
    plan = formatted(metrics.campaign_facts(spark, small))
    tree = plan.split("\n\n")[0]
    # Rule and window tables are broadcast; the events are shuffled once by (fact key, event)
    # and once more, after partial aggregation, by the fact key.
    assert tree.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in tree
    event_side = tree.split("BroadcastHashJoin")[0]
    assert event_side.count("Exchange") == 2


def test_facts_of_both_kinds_scan_events_once(spark, small):
    plan = formatted(metrics.entity_facts(spark, small))
    assert scans_of(plan, "marketing_events") == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_backfill_reads_listed_days_only(spark, small):
    events = landed(spark, small, "marketing_events")
    days = [dt.date(2025, 2, 1), dt.date(2025, 3, 5), dt.date(2025, 2, 2)]
    picked = events_of_days(events, days)
    assert "PushedFilters: [Or(" in formatted(picked)
    assert picked.count() == events.where(F.to_date("ts").isin(days)).count() > 0
    assert events_of_days(events, []).count() == 0
