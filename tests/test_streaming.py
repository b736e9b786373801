"""Streaming jobs against their batch counterparts, with files landing over several runs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sendlens.plans import loads, metrics
from sendlens.plans.common import fresh_warehouse, landed, latest
from sendlens.sources.catalog import TABLES
from sendlens.streaming import jobs
from sendlens.streaming import landings as ld
from sendlens.streaming import metrics as sm
from support import rows_of_spark, same_rows

START, END = "2025-01-01", "2025-06-30"


def land_in_files(src: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    """Split a landed table, in its row (arrival) order, into numbered files; return their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"landing-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path)
    return paths


def facts_by_key(df, id_col):
    return {(r[id_col], r.date, r.metric_id, r.measure): r["values"] for r in df.collect()}


@pytest.fixture(scope="module")
def landing_dirs(small):
    """Event files split into two landings: the first files, and the rest added later."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = os.path.join(root, "all")
    os.makedirs(staging)
    paths = land_in_files(os.path.join(small, "marketing_events.parquet"), staging, 4)
    return root, paths


def test_campaign_stream_resumes_and_matches_batch_within_tolerance(spark, small, landing_dirs):
    root, paths = landing_dirs
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    wh = fresh_warehouse(spark, "stream_test")
    campaigns = latest(spark, small, "campaign_records", metrics.SEND_COLUMNS)
    spec = landed(spark, small, "metric_spec")

    def run():
        sm.stream_campaign_facts(sm.event_stream(spark, inbox, files_per_trigger=1), campaigns, spec, wh,
                                 f"{wh.location}/_checkpoints/c", START, END)

    for p in paths[:2]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    run()
    for p in paths[2:]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    run()
    run()  # nothing new: must change nothing
    streamed = facts_by_key(wh.read(TABLES["campaign_metrics"]), "campaign_id")
    batch = facts_by_key(metrics.campaign_facts(spark, small, START, END), "campaign_id")

    events = landed(spark, small, "marketing_events")
    late = events.where(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 30 DAYS"))
    late_keys = {(r.d,) for r in late.select(F.to_date("ts").alias("d")).distinct().collect()}
    for key, value in streamed.items():
        if key[3] == "count":
            assert value <= batch.get(key, 0.0) or (key[1],) in late_keys or key not in batch
    for key, value in batch.items():
        if (key[1],) not in late_keys:
            assert streamed.get(key) == pytest.approx(value), key

    listed = wh.read(TABLES["late_events"]).count()
    assert listed == late.dropDuplicates(["event_id"]).count()

    restated = jobs.backfill_campaign_days(spark, small, wh, START, END)
    assert {r.date for r in restated.select("date").distinct().collect()} <= {r.d for r in late.select(F.to_date("ts").alias("d")).distinct().collect()}
    after = facts_by_key(wh.read(TABLES["campaign_metrics"]), "campaign_id")
    for key, value in batch.items():
        assert after.get(key) == pytest.approx(value), key
    assert set(after) >= set(batch)


def test_campaign_landing_stream_never_rolls_back(spark, small):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_in_files(os.path.join(small, "campaign_records.parquet"), inbox, 3, reverse=True)
    wh = fresh_warehouse(spark, "landing_stream_test")
    stream = sm.landed_stream(spark, inbox, "campaign_records", files_per_trigger=1)
    ld.run_stream(stream, lambda df: ld.apply_campaign_batch(wh, df), f"{wh.location}/_checkpoints/c")
    assert same_rows(rows_of_spark(wh.read(TABLES["campaigns"])), rows_of_spark(loads.load_campaigns(spark, small)))
    batch = loads.upsert_campaign_audiences(spark, small)
    for kind in ("include", "exclude"):
        rows = batch.where(F.col("kind") == kind).drop("kind")
        assert same_rows(rows_of_spark(wh.read(TABLES[f"campaign_{kind}s"])), rows_of_spark(rows))


def test_replay_resumes_after_a_stop(spark, small):
    from sendlens.streaming.replay import replay_by_day

    wh = fresh_warehouse(spark, "replay_test")
    records = landed(spark, small, "campaign_records")
    assert replay_by_day(wh, records, stop_after_days=2) == 2
    replay_by_day(wh, records)
    assert same_rows(rows_of_spark(wh.read(TABLES["campaigns"])), rows_of_spark(loads.load_campaigns(spark, small)))
    assert replay_by_day(wh, records) == 0


def test_replay_holds_each_day_and_its_jobs_do_not_grow_with_the_days(spark):
    import datetime as dt

    from sendlens.sources.catalog import LANDED
    from sendlens.streaming.replay import replay_by_day

    def records(days):
        """Made up: C0 is renamed daily, each day adds a campaign, and C1 gets an over-long name on the third day."""
        rows = [(i, name, dt.datetime(2025, 1, 1) + dt.timedelta(days=d, hours=h)) for d in range(days) for i, name, h in
                [("C0", f"early {d}", 1), ("C0", f"late {d}", 2), (f"C{d + 1}", "x", 3), *([("C1", "y" * 300, 4)] if d == 2 else [])]]
        full = [{"id": i, "name": n, "landed_at": t, "status": "Sent", "status_label": "Sent", "message_type": "email", "status_id": 1}
                for i, n, t in rows]
        schema = LANDED["campaign_records"]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in full], schema)

    def names(wh):
        return {r.id: r.name for r in wh.read(TABLES["campaigns"]).collect()}

    wh = fresh_warehouse(spark, "replay_days")
    for d in range(4):
        assert replay_by_day(wh, records(4), stop_after_days=1) == 1
        others = {f"C{n + 1}": "x" for n in range(d + 1) if n > 0 or d < 2}
        assert names(wh) == {"C0": f"late {d}"} | others
    assert wh.spark.read.parquet(f"{wh.location}/_quarantine/campaigns").count() == 1

    def jobs(days):
        group = f"replay of {days} days"
        spark.sparkContext.setJobGroup(group, group)
        assert replay_by_day(fresh_warehouse(spark, "replay_jobs"), records(days)) == days
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(12) <= jobs(3) + 5


def write_events(path: str, rows: list[dict]) -> None:
    import datetime as dt
    from decimal import Decimal

    import pyarrow as pa

    schema = pa.schema([
        ("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("received_at", pa.timestamp("us")),
        ("profile_id", pa.int64()), ("metric_id", pa.string()), ("amount", pa.decimal128(18, 2)),
        ("message", pa.string()), ("attributed_message", pa.string()), ("flow", pa.string()),
        ("attributed_flow", pa.string()), ("props", pa.string()),
    ])
    full = [{**{f.name: None for f in schema}, "profile_id": 1, **r} for r in rows]
    for r in full:
        r["amount"] = None if r["amount"] is None else Decimal(r["amount"])
        assert isinstance(r["ts"], dt.datetime)
    pq.write_table(pa.Table.from_pylist(full, schema=schema), path)


def test_lateness_rule_keeps_events_within_tolerance(spark):
    import datetime as dt

    ts = dt.datetime
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up events for the test: one campaign, receipts only.
    write_events(os.path.join(inbox, "landing-000.parquet"), [
        {"event_id": 1, "ts": ts(2025, 3, 1, 9), "received_at": ts(2025, 3, 1, 9), "metric_id": "re", "message": "C1"},
        {"event_id": 2, "ts": ts(2025, 5, 1, 9), "received_at": ts(2025, 5, 1, 9), "metric_id": "re", "message": "C2"},
    ])
    write_events(os.path.join(inbox, "landing-001.parquet"), [
        # A repeat of event 2 counts once.
        {"event_id": 2, "ts": ts(2025, 5, 1, 9), "received_at": ts(2025, 5, 1, 9), "metric_id": "re", "message": "C2"},
        {"event_id": 5, "ts": ts(2025, 5, 2, 9), "received_at": ts(2025, 5, 2, 9), "metric_id": "re", "message": "C2"},
    ])
    write_events(os.path.join(inbox, "landing-002.parquet"), [
        # 42 days late: behind the watermark, may be dropped, and is listed as late.
        {"event_id": 3, "ts": ts(2025, 3, 20, 9), "received_at": ts(2025, 5, 2, 9), "metric_id": "re",
         "message": "C1"},
        # 28 days late: within the tolerance, must be counted.
        {"event_id": 4, "ts": ts(2025, 4, 5, 9), "received_at": ts(2025, 5, 3, 9), "metric_id": "re",
         "message": "C3"},
    ])
    spec = spark.createDataFrame([("re", "Received Email", True, False, ["count"])],
                                 "metric_id string, name string, tracked boolean, attributed boolean, "
                                 "measures array<string>")
    campaigns = spark.createDataFrame(
        [("C1", ts(2025, 3, 2), "2025-03-01 08:00:00"), ("C2", ts(2025, 5, 2), "2025-05-01 08:00:00"),
         ("C3", ts(2025, 4, 2), "2025-04-04 08:00:00")],
        "id string, landed_at timestamp_ntz, sent_at string")
    wh = fresh_warehouse(spark, "lateness_test")
    sm.stream_campaign_facts(sm.event_stream(spark, inbox, files_per_trigger=1), campaigns, spec, wh,
                             f"{wh.location}/_checkpoints/c", "2025-01-01", "2025-06-30")
    got = {(r.campaign_id, r.date): r["values"] for r in wh.read(TABLES["campaign_metrics"]).collect()}
    assert got[("C2", dt.date(2025, 5, 1))] == 1.0
    assert got[("C3", dt.date(2025, 4, 5))] == 1.0
    assert got[("C1", dt.date(2025, 3, 1))] == 1.0
    # Late rows are judged against the watermark of the batch before (largest event time seen, 2 May,
    # less 30 days), so the 20 March event is dropped and the 5 April one is kept.
    assert ("C1", dt.date(2025, 3, 20)) not in got
    assert {r.event_id for r in wh.read(TABLES["late_events"]).collect()} == {3}
    runs = wh.read(TABLES["stream_runs"]).collect()
    assert sum(r.input_rows for r in runs) == 12
    assert sum(r.dropped_late_rows for r in runs) == 1


def test_flow_stream_resumes_and_matches_batch_within_tolerance(spark, small, landing_dirs):
    _, paths = landing_dirs
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = fresh_warehouse(spark, "flow_stream_test")
    flows = latest(spark, small, "flow_records", metrics.FLOW_STATE_COLUMNS)
    spec = landed(spark, small, "metric_spec")

    def run():
        sm.stream_flow_facts(sm.event_stream(spark, inbox, files_per_trigger=1), flows, spec, wh,
                             f"{wh.location}/_checkpoints/f", START, END)

    for i, p in enumerate(paths):
        os.link(p, os.path.join(inbox, os.path.basename(p)))
        if i in (1, len(paths) - 1):
            run()
    streamed = facts_by_key(wh.read(TABLES["flow_metrics"]), "flow_id")
    batch = facts_by_key(metrics.flow_facts(spark, small, START, END), "flow_id")
    events = landed(spark, small, "marketing_events")
    late_days = {r.d for r in events.where(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 30 DAYS"))
                 .select(F.to_date("ts").alias("d")).distinct().collect()}
    for key, value in batch.items():
        if key[1] not in late_days:
            assert streamed.get(key) == pytest.approx(value), key
    for key in set(streamed) - set(batch):
        assert key[1] in late_days or key[3] == "value"


def test_events_wait_for_the_record_of_their_campaign(spark, small):
    import datetime as dt

    from sendlens.sources.catalog import LANDED

    rules = {r.name: r for r in landed(spark, small, "metric_spec").collect()}
    opened = rules["Opened Email"].metric_id
    events, records = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    at = lambda day: dt.datetime(2025, 3, day, 9)

    def event(ident, day, campaign):
        return {"event_id": ident, "ts": at(day), "received_at": at(day), "metric_id": opened, "amount": None, "message": campaign}

    def record(name, **values):
        schema = LANDED["campaign_records"]
        row = {"status": "Sent", "status_label": "sent", "status_id": 1, "message_type": "email", "name": "n", **values}
        df = spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames())], schema)
        df.coalesce(1).write.mode("append").parquet(f"{records}/{name}")

    def run():
        jobs.run_events_and_records(spark, sm.event_stream(spark, events), sm.landed_stream(spark, f"{records}/*", "campaign_records"),
                                    small, wh, START, END)
        return {(r.campaign_id, r.date.day): r["values"] for r in wh.read(TABLES["campaign_metrics"]).collect()}

    wh = fresh_warehouse(spark, "waiting_events")
    record("other", id="C2", landed_at=at(1), sent_at="2025-03-01 08:00:00")
    write_events(f"{events}/1.parquet", [event(1, 2, "C1"), event(1, 2, "C1"), event(2, 2, "C2")])
    assert run() == {("C2", 2): 1.0}
    record("late", id="C1", landed_at=at(3), sent_at="2025-03-01 08:00:00")
    record("unsent", id="C3", landed_at=at(3), sent_at=None)
    write_events(f"{events}/2.parquet", [event(3, 2, "C1"), event(4, 4, "C3"), event(2, 2, "C2")])
    assert run() == {("C2", 2): 1.0, ("C1", 2): 2.0}
    assert run() == {("C2", 2): 1.0, ("C1", 2): 2.0}
