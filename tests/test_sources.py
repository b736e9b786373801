"""Landed JSON pages and warehouse writes."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sendlens.operators.constraints import ConstraintError
from sendlens.operators.merge import union_batches
from sendlens.plans.common import fresh_warehouse
from sendlens.sources.catalog import TABLES
from sendlens.sources.landed import read_pages


def write_pages(pages) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, page in enumerate(pages):
        with open(os.path.join(folder, f"page-{i}.json"), "w") as f:
            f.write(json.dumps(page) + "\n")
    return folder


def test_flow_pages_read_as_records(spark):
    # Made-up flow pages for the test.
    folder = write_pages([
        {"page": 1, "end": 2, "total": 3, "data": [
            {"id": "F1", "name": "Welcome", "object": "flow", "status": "live", "archived": False,
             "created": "2024-01-01 00:00:00", "updated": "2024-02-01 00:00:00"},
            {"id": "F2", "name": "Winback", "object": "flow", "status": "draft", "archived": None,
             "created": "2024-01-02 00:00:00", "updated": None}]},
        {"page": 2, "end": 2, "total": 3, "data": [
            {"id": "F3", "name": "Browse", "object": "flow", "status": "Manual", "archived": True,
             "created": "2024-01-03 00:00:00", "updated": "2024-01-04 00:00:00"}]},
    ])
    rows = read_pages(spark, folder, "flow").collect()
    assert sorted(r.id for r in rows) == ["F1", "F2", "F3"]


def test_campaign_page_keeps_boolean_segmentation_as_text(spark):
    folder = write_pages([{"page": 1, "end": 1, "total": 1, "data": [
        {"id": "C1", "name": "Sale", "is_segmented": True, "lists": [{"object": "list", "id": "L1"}]}]}])
    row = read_pages(spark, folder, "campaign").first()
    assert row.is_segmented == "true" and row.lists[0].id == "L1"


def test_page_without_data_is_an_error(spark):
    folder = write_pages([{"page": 1, "end": 1, "total": 0}])
    with pytest.raises(Exception, match="without a data array"):
        read_pages(spark, folder, "metric").collect()


def facts(spark, rows):
    return spark.createDataFrame(rows, "campaign_id string, date date, metric_id string, measure string, values double")


def test_merge_rewrites_only_touched_months_and_is_idempotent(spark):
    import datetime as dt

    wh = fresh_warehouse(spark, "merge_test")
    spec = TABLES["campaign_metrics"]
    wh.merge(facts(spark, [("C1", dt.date(2025, 1, 5), "m", "count", 1.0),
                           ("C1", dt.date(2025, 2, 5), "m", "count", 2.0)]), spec)
    january = sorted(wh.read(spec, ["2025-01"]).inputFiles())
    wh.merge(facts(spark, [("C1", dt.date(2025, 2, 5), "m", "count", 3.0),
                           ("C2", dt.date(2025, 2, 6), "m", "count", 4.0)]), spec)
    again = sorted(wh.read(spec, ["2025-01"]).inputFiles())
    assert january == again
    first = sorted(tuple(r) for r in wh.read(spec).collect())
    assert first == [("C1", dt.date(2025, 1, 5), "m", "count", 1.0), ("C1", dt.date(2025, 2, 5), "m", "count", 3.0),
                     ("C2", dt.date(2025, 2, 6), "m", "count", 4.0)]
    wh.merge(facts(spark, [("C1", dt.date(2025, 2, 5), "m", "count", 3.0)]), spec)
    assert sorted(tuple(r) for r in wh.read(spec).collect()) == first
    assert wh.merge(facts(spark, []), spec) == 0


def test_sink_refuses_repeated_keys_and_long_text(spark):
    import datetime as dt

    wh = fresh_warehouse(spark, "refuse_test")
    spec = TABLES["campaign_metrics"]
    with pytest.raises(ConstraintError):
        wh.merge(facts(spark, [("C1", dt.date(2025, 1, 5), "m", "count", 1.0)] * 2), spec)
    with pytest.raises(ConstraintError):
        wh.merge(facts(spark, [("C1", dt.date(2025, 1, 5), "m" * 51, "count", 1.0)]), spec)
    assert not wh.exists(spec.name)


def test_replace_refuses_empty_flows(spark):
    wh = fresh_warehouse(spark, "flows_test")
    spec = TABLES["flows"]
    empty = spark.createDataFrame([], spec.schema)
    with pytest.raises(ValueError):
        wh.replace(empty, spec, allow_empty=False)
    assert not wh.exists(spec.name)


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(1, 2.0)], "k int, b double")
    rows = union_batches(a, b, a).orderBy(F.col("a").asc_nulls_last()).collect()
    assert [tuple(r) for r in rows] == [(1, "x", None), (1, "x", None), (1, None, 2.0)]


def test_load_quarantines_over_long_campaigns_and_keeps_the_rest(spark):
    import datetime as dt

    from sendlens.plans.loads import load_campaign_records
    from sendlens.sources.catalog import LANDED

    def record(ident, name, landed, lists):
        row = {f: None for f in LANDED["campaign_records"].fieldNames()}
        row.update(id=ident, landed_at=landed, name=name, status="Sent", status_label="sent", status_id=1,
                   message_type="email", sent_at="2025-03-01 10:00:00", is_segmented="TRUE", lists=lists)
        return tuple(row[f] for f in LANDED["campaign_records"].fieldNames())

    audience = {"object": "list", "id": "L1", "name": "Newsletter", "list_type": "list", "folder": None,
                "person_count": 10}
    rows = [
        record("C1", "Spring sale", dt.datetime(2025, 3, 1), [audience, dict(audience, name="Renamed")]),
        record("C1", "Spring sale, final", dt.datetime(2025, 3, 2), [audience, dict(audience, id=None)]),
        record("C2", "x" * 256, dt.datetime(2025, 3, 1), [audience]),
    ]
    wh = fresh_warehouse(spark, "quarantine_test")
    load_campaign_records(wh, spark.createDataFrame(rows, LANDED["campaign_records"]))
    campaigns = {r.id: r for r in wh.read(TABLES["campaigns"]).collect()}
    assert set(campaigns) == {"C1"}
    assert campaigns["C1"].name == "Spring sale, final" and campaigns["C1"].is_segmented == 1
    assert campaigns["C1"].num_recipients == 0
    includes = [(r.campaign_id, r.id, r.name) for r in wh.read(TABLES["campaign_includes"]).collect()]
    assert sorted(includes) == [("C1", "L1", "Newsletter"), ("C2", "L1", "Newsletter")]
    quarantined = spark.read.parquet(f"{wh.location}/_quarantine/campaigns").collect()
    assert [r.id for r in quarantined] == ["C2"]


def test_table_functions_round_trip(spark):
    import datetime as dt

    from sendlens.session import fresh_location
    from sendlens.sources.warehouse import append_table, merge_table, read_table, replace_table

    location = fresh_location(spark, "table_functions")
    rows = [("C1", dt.date(2025, 1, 5), "m", "count", 1.0)]
    assert merge_table(facts(spark, rows), location, "campaign_metrics") == 1
    assert replace_table(facts(spark, rows + [("C2", dt.date(2025, 1, 6), "m", "count", 2.0)]), location,
                         "campaign_metrics") == 2
    append_table(facts(spark, [("C3", dt.date(2025, 2, 1), "m", "count", 3.0)]), location, "campaign_metrics")
    assert sorted(r.campaign_id for r in read_table(spark, location, "campaign_metrics").collect()) == [
        "C1", "C2", "C3"]


def test_a_failed_write_leaves_every_old_row(spark, monkeypatch):
    import datetime as dt

    from sendlens.sources import fs

    spec = TABLES["campaign_metrics"]
    for table, old, new in [
        (spec, facts(spark, [("C1", dt.date(2025, 1, 5), "m", "count", 1.0)]), facts(spark, [("C2", dt.date(2025, 1, 6), "m", "count", 2.0)])),
        (TABLES["metrics"], spark.createDataFrame([("a", "A")], "id string, name string"), spark.createDataFrame([("b", "B")], "id string, name string")),
    ]:
        wh = fresh_warehouse(spark, "broken_write")
        wh.merge(old, table)
        before = wh.read(table).collect()
        for part in ("_write", "_switch"):
            with monkeypatch.context() as m:
                m.setattr(wh, part, lambda *a, **k: (_ for _ in ()).throw(OSError("disk full")))
                for write in (wh.merge, wh.replace, wh.append):
                    with pytest.raises(OSError):
                        write(new, table)
            assert wh.read(table).collect() == before
        wh.merge(new, table)
        assert wh.read(table).count() == 2
        assert fs.child_names(spark, f"{wh.path(table.name)}/_versions")


def test_tables_do_not_need_success_markers(spark):
    import datetime as dt

    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(key, "false")
    try:
        wh, spec = fresh_warehouse(spark, "no_markers"), TABLES["campaign_metrics"]
        for name in ("C1", "C2"):
            wh.merge(facts(spark, [(name, dt.date(2025, 1, 5), "m", "count", 1.0)]), spec)
        assert sorted(r.campaign_id for r in wh.read(spec).collect()) == ["C1", "C2"]
    finally:
        conf.unset(key)


def test_named_batches_are_appended_once_and_leave_other_files(spark):
    import datetime as dt

    wh, spec = fresh_warehouse(spark, "named_batches"), TABLES["campaign_metrics"]
    wh.append(facts(spark, [("C1", dt.date(2025, 1, 5), "m", "count", 1.0)]), spec, "one")
    files = set(wh.read(spec).inputFiles())
    for _ in range(2):
        wh.append(facts(spark, [("C2", dt.date(2025, 1, 5), "m", "count", 1.0)]), spec, "two")
    assert wh.read(spec).count() == 2 and files < set(wh.read(spec).inputFiles())


def test_quarantined_rows_are_kept_once(spark):
    wh = fresh_warehouse(spark, "quarantine_twice")
    bad = spark.createDataFrame([("x", "y" * 300)], "id string, name string")
    wh.quarantine(bad, "campaigns")
    wh.quarantine(bad, "campaigns")
    assert spark.read.parquet(f"{wh.location}/_quarantine/campaigns").count() == 1


def test_join_without_broadcast_spreads_a_hot_key(spark):
    from sendlens.operators.joins import join_dimension

    events = spark.range(4000).select(F.col("id").alias("event_id"), F.lit("hot").alias("k"))
    dim = spark.createDataFrame([("hot", 1), ("cold", 2)], "k string, v int")
    joined = join_dimension(events, dim, ["k"], limit=0)
    assert joined.count() == 4000 and joined.columns == join_dimension(events, dim, ["k"]).columns
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = join_dimension(events, dim, ["k"], limit=0).groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) > 4 and max(r["count"] for r in sizes) < 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_times_with_offsets_do_not_depend_on_the_session_zone(spark):
    from sendlens.functions.times import utc_timestamp

    texts = spark.createDataFrame([("2025-11-02T01:30:00-05:00",), ("2025-03-09T02:30:00+00:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [str(r[0]) for r in texts.select(utc_timestamp("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == ["2025-11-02 06:30:00", "2025-03-09 02:30:00"]


def test_calendar_may_start_on_a_leap_day(spark):
    import datetime as dt

    from sendlens.plans.calendar import calendar_span

    events = spark.createDataFrame([], "ts timestamp_ntz")
    assert calendar_span(events, "2020-02-29") == (dt.date(2020, 2, 29), dt.date(2050, 2, 28))
