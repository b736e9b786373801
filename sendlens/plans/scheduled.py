"""Syncs as production runs them: again and again into one warehouse, from what has landed so far.

Two ways to keep the warehouse current. :func:`run_refreshes` computes a trailing range anew
on each run. :func:`restate_landed_months` finds out which days and entities the newly landed
rows touch and restates only these. Both note every finished run in the warehouse, so that a
stopped series goes on with the first unfinished one; doing a run again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.functions.times import as_date
from sendlens.operators import attribution as attr
from sendlens.plans import loads
from sendlens.plans import metrics as m
from sendlens.plans.common import LANDED_AT, REPORT_END, REPORT_START, Tables, fresh_warehouse, tables_as_of
from sendlens.plans.event_log import landed_in_month, landing_months
from sendlens.plans.refresh import refresh_from, store_facts, stored_facts
from sendlens.sources.warehouse import Warehouse

MONTH_ENDS = tuple(dt.date(2025, month + 1, 1) - dt.timedelta(days=1) for month in range(1, 7))
TRAILING_DAYS = 30


def after(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=1)


# ---- a trailing range on every run ------------------------------------------

def run_refreshes(spark: SparkSession, base: str, wh: Warehouse, as_of_dates=MONTH_ENDS, days: int = TRAILING_DAYS,
                  stop_after: int | None = None) -> int:
    """Sync the trailing ``days`` up to each as-of date, from rows landed by the end of that date.

    Dates whose run has finished are passed over; returns the number of runs done.
    ``stop_after`` ends the series early, as a stop would.
    """
    done = wh.finished("refreshes")
    todo = [d for d in sorted(map(as_date, as_of_dates)) if d.isoformat() not in done][:stop_after]
    for as_of in todo:
        refresh_as_of(spark, base, wh, as_of, days)
        wh.finish("refreshes", as_of.isoformat())
    return len(todo)


def refresh_as_of(spark: SparkSession, base: str, wh: Warehouse, as_of: dt.date, days: int = TRAILING_DAYS) -> None:
    """One run of the series: metric catalog, flows, campaigns, audiences and facts."""
    tables = tables_as_of(spark, base, after(as_of))
    loads.load_metric_records(wh, tables("metric_records"))
    refresh_from(tables, wh, as_of - dt.timedelta(days=days), as_of)


def run_scheduled_refreshes(spark: SparkSession, base: str, as_of_dates=MONTH_ENDS,
                            days: int = TRAILING_DAYS) -> DataFrame:
    """All stored facts after a series of syncs with a trailing range, each seeing what had landed by then."""
    wh = fresh_warehouse(spark, "scheduled_refreshes")
    run_refreshes(spark, base, wh, as_of_dates, days)
    return stored_facts(wh)


# ---- only what new rows touch ------------------------------------------------

def days_of(df: DataFrame, day) -> list[dt.date]:
    """Distinct days of a column: one value per calendar day, a bounded list."""
    return [r[0] for r in df.select(day).distinct().collect() if r[0] is not None]


def touched_facts(before: Tables, now: Tables, landed: DataFrame, start, end) -> DataFrame:
    """Facts of a range that newly landed rows can have changed, computed from all rows ``now``.

    These are all facts of the days on which ``landed`` events happened, and all facts of
    campaigns and flows whose windows the new records changed. Only the events of such days
    are read.
    """
    start, end = sorted((as_date(start), as_date(end)))
    windows = m.entity_windows(now, start, end)
    changed = [w.exceptAll(old) for w, old in zip(windows, m.entity_windows(before, start, end))]
    spec = now("metric_spec")

    def events(days: list[dt.date], campaigns: DataFrame, flows: DataFrame) -> DataFrame:
        return attr.entity_events_in_windows(attr.events_of_days(now("marketing_events"), days), spec, campaigns, flows, start)

    of_new_events = events(days_of(landed, F.to_date("ts")), *windows)
    window_days = F.explode(F.sequence("window_start", "window_end"))
    of_changed_windows = events([d for w in changed for d in days_of(w, window_days)], *changed)
    # An event may come from both; the facts count each event once.
    return m.facts_of_entities(of_new_events.unionByName(of_changed_windows))


def restate_month(spark: SparkSession, base: str, wh: Warehouse, month: dt.date, start=REPORT_START, end=REPORT_END) -> None:
    """Restate what the rows that landed in a month touch: tables of new records, then facts."""
    before = tables_as_of(spark, base, month)
    now = tables_as_of(spark, base, after(month + dt.timedelta(days=31)).replace(day=1))
    new = {name: landed_in_month(now(name), at, month) for name, at in LANDED_AT.items()}
    facts, path = wh.materialize(touched_facts(before, now, new["marketing_events"], start, end), "touched_facts")
    if not new["flow_records"].isEmpty():
        loads.load_flow_records(wh, now("flow_records"))
    if not new["campaign_records"].isEmpty():
        loads.load_campaign_records(wh, new["campaign_records"])
    for kind in ("flow", "campaign"):
        store_facts(wh, facts, kind)
    wh.discard(path)


def restate_landed_months(spark: SparkSession, base: str, wh: Warehouse, since: dt.date, start=REPORT_START,
                          end=REPORT_END, stop_after: int | None = None) -> int:
    """Bring a warehouse up to date with the rows landed since a month's first day, month by month.

    An empty warehouse is first filled from the rows landed before. The last month done is
    done again, since more of it may have landed since. Returns the number of months done.
    """
    if not wh.finished("landed_months"):
        refresh_from(tables_as_of(spark, base, since), wh, start, end)
        wh.finish("landed_months", (since - dt.timedelta(days=1)).replace(day=1).isoformat())
    tables, last = tables_as_of(spark, base), wh.finished("landed_months")[-1]
    months = {x for name in ("marketing_events", "campaign_records", "flow_records") for x in landing_months(tables(name), LANDED_AT[name])}
    todo = sorted(x for x in months if x >= since and x.isoformat() >= last)[:stop_after]
    for month in todo:
        restate_month(spark, base, wh, month, start, end)
        wh.finish("landed_months", month.isoformat())
    return len(todo)


def refresh_changed_days(spark: SparkSession, base: str, since: dt.date = dt.date(2025, 6, 1), start=REPORT_START,
                         end=REPORT_END) -> DataFrame:
    """All stored facts after a full sync and monthly updates that restate only what new rows touch."""
    wh = fresh_warehouse(spark, "changed_days")
    restate_landed_months(spark, base, wh, since, start, end)
    return stored_facts(wh)


# ---- the same results in SQL ---------------------------------------------

def _facts_as_of_sql(as_of: dt.date, days: int) -> str:
    start = as_of - dt.timedelta(days=days)
    seen = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {at} < TIMESTAMP '{after(as_of)}')" for t, at in LANDED_AT.items())
    return (
        f"SELECT * FROM (WITH {seen} SELECT DATE '{as_of}' AS run, 'flow' AS entity_kind, flow_id AS entity_id, \"date\", metric_id, "
        f"measure, \"values\" FROM {m.q.flow_facts(start.isoformat(), as_of.isoformat())} UNION ALL SELECT DATE '{as_of}', 'campaign', "
        f"campaign_id, \"date\", metric_id, measure, \"values\" FROM {m.q.campaign_facts(start.isoformat(), as_of.isoformat())})"
    )


SCHEDULED_FACTS_SQL = (
    "SELECT * EXCLUDE (run) FROM (" + " UNION ALL ".join(_facts_as_of_sql(d, TRAILING_DAYS) for d in MONTH_ENDS) + ") "
    "QUALIFY row_number() OVER (PARTITION BY entity_kind, entity_id, \"date\", metric_id, measure ORDER BY run DESC) = 1"
)
