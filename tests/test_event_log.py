"""The stored event log and tables laid out by day: what a batch touches, repeats and restarts."""

import datetime as dt

from pyspark.sql import functions as F
from support import assert_same_rows

from sendlens.plans import event_log as el
from sendlens.plans.common import fresh_warehouse, landed
from sendlens.sources.catalog import LANDED, TABLES
from sendlens.sources.warehouse import CROWDED, TASK_ROWS


def events(spark, rows):
    """Landed events from ``(event_id, ts, received_at)``."""
    schema = LANDED["marketing_events"]
    full = [{"event_id": i, "ts": t, "received_at": r, "profile_id": 1, "metric_id": "m", "message": "x" * 300} for i, t, r in rows]
    return spark.createDataFrame([tuple(e.get(c) for c in schema.fieldNames()) for e in full], schema)


def day(n, month=1):
    return dt.datetime(2025, month, n, 12)


def files_by_day(wh, spec=el.EVENT_LOG):
    out = {}
    for f in wh.read(spec).inputFiles():
        out.setdefault(f.split("day=")[1].split("/")[0], set()).add(f)
    return out


def test_log_holds_every_landed_event_once(spark, base):
    assert_same_rows(el.load_event_log(spark, base), base, el.EVENT_LOG_SQL)


def test_a_batch_leaves_the_files_of_other_days_and_repeats_change_nothing(spark):
    wh = fresh_warehouse(spark, "log_days")
    assert el.log_events(wh, events(spark, [(1, day(1), day(1)), (2, day(2), day(2)), (2, day(2), day(2))])) == 2
    before = files_by_day(wh)
    late = events(spark, [(2, day(2), day(2)), (3, day(2), day(1, 2)), (4, day(1, 2), day(1, 2))])
    assert el.log_events(wh, late) == 2
    after = files_by_day(wh)
    assert after["2025-01-01"] == before["2025-01-01"] and before["2025-01-02"] < after["2025-01-02"]
    assert el.log_events(wh, late) == 0 and files_by_day(wh) == after
    assert sorted(r.event_id for r in wh.read(el.EVENT_LOG).collect()) == [1, 2, 3, 4]
    assert [r.event_id for r in wh.read(el.EVENT_LOG, ["2025-01-01"]).collect()] == [1]


def test_days_of_many_batches_are_joined_without_loss(spark):
    wh = fresh_warehouse(spark, "log_crowded")
    for n in range(CROWDED + 1):
        assert el.log_events(wh, events(spark, [(n, day(1), day(1)), (0, day(1), day(1))])) == 1
    assert len(files_by_day(wh)["2025-01-01"]) < CROWDED
    assert sorted(r.event_id for r in wh.read(el.EVENT_LOG).collect()) == list(range(CROWDED + 1))


def test_a_large_batch_is_sorted_by_several_tasks(spark):
    wh, schema = fresh_warehouse(spark, "log_large"), LANDED["marketing_events"]
    given = {"event_id": F.col("id"), "ts": F.lit(day(1)), "received_at": F.lit(day(1)), "profile_id": F.lit(1), "metric_id": F.lit("m")}
    batch = spark.range(3 * TASK_ROWS).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
    assert el.log_events(wh, batch) == 3 * TASK_ROWS
    assert len(files_by_day(wh)["2025-01-01"]) >= 3
    assert el.log_events(wh, batch) == 0


def test_a_stopped_load_goes_on_without_loss_or_repeats(spark, small):
    wh, source = fresh_warehouse(spark, "log_resumed"), landed(spark, small, "marketing_events")
    months = el.landing_months(source, "received_at")
    assert el.log_landed_months(wh, source, stop_after=2) == 2
    # A stop between storing a month and noting it: the month is read again and changes nothing.
    el.log_events(wh, el.landed_in_month(source, "received_at", months[2]))
    assert el.log_landed_months(wh, source) == len(months) - 1
    assert_same_rows(wh.read(el.EVENT_LOG), small, el.EVENT_LOG_SQL)


def test_restated_days_leave_the_files_of_other_days(spark):
    wh, spec = fresh_warehouse(spark, "fact_days"), TABLES["campaign_metrics"]
    facts = lambda rows: spark.createDataFrame(rows, spec.schema)
    wh.merge(facts([("C1", dt.date(2025, 1, n), "m", "count", 1.0) for n in (1, 2, 3)]), spec.by_day())
    before = files_by_day(wh, spec)
    wh.merge(facts([("C1", dt.date(2025, 1, 2), "m", "count", 5.0)]), spec)  # the table keeps its layout
    after = files_by_day(wh, spec)
    assert {d for d in before if before[d] != after[d]} == {"2025-01-02"}
    assert {r.date.day: r["values"] for r in wh.read(spec).collect()} == {1: 1.0, 2: 5.0, 3: 1.0}
    assert wh.read(spec).where(F.col("date") == dt.date(2025, 1, 2)).count() == 1
